"""Sets of word shingles of whole texts, and their MinHash signatures."""

from __future__ import annotations

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
#: Shingles hashed under all permutations at once; bounds the memory for long texts.
TOGETHER = 4096


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``width`` words.

    A to Z count as lower case and ASCII white space parts words.  A text of fewer words has its
    whole sequence as one shingle, a text without words none.
    """
    words = text.encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    if not width:
        return hashes
    mixed = hashes[: len(words) - width + 1] + np.uint64(width)
    for k in range(1, width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + hashes[k : len(mixed) + k]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


class Signer:
    """MinHash signatures of ``size`` components, of which the low 16 bits are kept."""

    def __init__(self, size: int, seed: int = 0):
        random = np.random.default_rng(seed)
        self.factors = random.integers(0, 2**32, size, np.uint32) | np.uint32(1)
        self.masks = random.integers(0, 2**32, size, np.uint32)

    def sign(self, shingles: np.ndarray) -> np.ndarray:
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), 2**32 - 1, np.uint32)
        for start in range(0, len(short), TOGETHER):
            drawn = (short[start : start + TOGETHER, None] ^ self.masks) * self.factors
            np.minimum(least, drawn.min(axis=0), out=least)
        return least.astype(np.uint16)
