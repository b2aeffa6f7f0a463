"""Encoding to and decoding from the pieces of a sentencepiece vocabulary, in numpy arrays."""

from __future__ import annotations

import re
from functools import cache, partial
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewatch.llm.tokens import slices
from pacewatch.session import ship_package

#: Stands for a space in the vocabulary's pieces.
SPACE = "▁"
NONE = np.iinfo(np.int32).max
APART = -1
#: Words whose ids a worker remembers before it starts afresh; bounds its memory.
REMEMBERED = 400_000
#: Bytes of text, or ids, that are worked on and handed on together; bounds a worker's memory.
TOGETHER = 1_000_000


class PieceDecoder:
    """Decodes as the sentencepiece library does with the model ``path``."""

    def __init__(self, path: str):
        self.library = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.vocab_size()
        spelled = [
            None if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
            else bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(map(model.id_to_piece, range(self.size)))
        ]
        # The second half is for the first id of a text, which loses the space put before it.
        self.spelling = pa.array(spelled + [s and s.removeprefix(b" ") for s in spelled], pa.large_binary())

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Texts of many lists of ids, the k-th from ``bounds[k]`` to ``bounds[k + 1]``.

        Lists with special ids or broken characters go to the library, which has its own marks for them.
        """
        starts = bounds[:-1][np.diff(bounds) > 0]
        rows = ids.astype(np.int64)
        rows[starts] += self.size
        pieces = self.spelling.take(pa.array(rows))
        special = np.append(0, np.cumsum(pieces.is_null().to_numpy(zero_copy_only=False)))[bounds]
        offsets = np.frombuffer(pieces.buffers()[1], np.int64)[bounds].tolist()
        data, texts = pieces.buffers()[2].to_pybytes() if len(ids) else b"", []
        for k, (a, b) in enumerate(zip(offsets, offsets[1:])):
            try:
                text = data[a:b].decode() if special[k] == special[k + 1] else None
            except UnicodeDecodeError:
                text = None
            texts.append(self.library.decode(ids[bounds[k] : bounds[k + 1]].tolist()) if text is None else text)
        return texts


class PieceCodec(PieceDecoder):
    """Encodes and decodes as the sentencepiece library does with the byte-pair model ``path``.

    The characters of many words stand in one flat array.  Every round finds the best-ranked
    pair of each word, merges its places from the left and compacts the array; words without a
    pair leave it.  The model must keep texts unnormalised, fall back to bytes and hold no piece
    that joins a word to the space after it.  Loading checks that, and that the ids of all its
    pieces and of runs of spaces equal the library's.
    """

    def __init__(self, path: str):
        super().__init__(path)
        model, size = self.library, self.size
        names = [model.id_to_piece(i) for i in range(size)]
        byte = np.array([model.is_byte(i) for i in range(size)])
        special = np.array([model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)])
        merged = {names[i]: i for i in np.flatnonzero(~(byte | special)).tolist()}
        scores = np.array([model.get_score(i) for i in range(size)])
        order = sorted(merged.values(), key=lambda i: -scores[i])
        if any(SPACE in p.lstrip(SPACE) for p in merged) or byte.sum() != 256:
            raise ValueError(f"{path} joins words or lacks bytes")
        # What follows the first space of a run: more spaces and a word.  Runs of spaces merge
        # last and from the left, so long ones fall apart into their longest piece.
        longest = max(len(p) for p in merged if not p.strip(SPACE))
        self.words = re.compile(f" ( {{{longest - 1}}}(?= )| *[^ ]*)")
        rank = np.full(size, -1, np.int64)
        rank[order] = np.unique(-scores[order], return_inverse=True)[1]
        pairs = sorted(
            (merged[p[:k]] * size + merged[p[k:]], rank[i], i)
            for p, i in merged.items() for k in range(1, len(p)) if p[:k] in merged and p[k:] in merged
        )
        self.pairs, ranks, pieces = (np.array(x, np.int64) for x in zip(*pairs))
        self.ranks, self.pieces = ranks.astype(np.int32), pieces.astype(np.int32)
        # Ranks whose merge can bring up a pair as good; their places are merged one by one.
        self.alone = np.zeros(len(order), bool)
        for part in (self.pairs // size, self.pairs % size):
            self.alone[rank[part[ranks <= rank[part]]]] = True

        letters = {c: k for k, c in enumerate(sorted(set("".join(merged))), 1)}
        self.letter = np.zeros(0x110000, np.int32)
        self.symbol = np.full(0x110000, -1, np.int32)
        for c, k in letters.items():
            self.letter[ord(c)] = k
            self.symbol[ord(c)] = merged.get(c, -1)
        self.letter[32], self.symbol[32] = self.letter[ord(SPACE)], self.symbol[ord(SPACE)]
        # Ranks of neighbouring characters: NONE if they are no piece, and APART if no piece holds
        # them side by side, so that words fall apart there.
        self.first = np.full((len(letters) + 1, len(letters) + 1), APART, np.int32)
        for p in merged:
            for pair in zip(p, p[1:]):
                self.first[letters[pair[0]], letters[pair[1]]] = NONE
        for p, i in merged.items():
            if len(p) == 2 and p[0] in merged and p[1] in merged:
                self.first[letters[p[0]], letters[p[1]]] = rank[i]
        self.byte_ids = np.flatnonzero(byte)[np.argsort([int(names[i][3:5], 16) for i in np.flatnonzero(byte)])]

        self.known: dict[str, bytes] = {}

        texts = [p.replace(SPACE, " ") for p in merged] + [" " * k + end for k in range(3 * longest) for end in ("", "a")]
        if self.encode(texts) != [np.array(ids, np.int32).tobytes() for ids in model.encode(texts, num_threads=1)]:
            raise ValueError(f"{path} isn't a byte-pair model of plain texts")

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of neighbouring pieces, NONE where they form no piece, and what they form."""
        key = left * np.int64(self.size) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NONE), self.pieces[at]

    def _characters(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbols of a text, characters outside the vocabulary as bytes; ranks with the next; symbols per character."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        symbols, letters = self.symbol[codes], self.letter[codes]
        ranks = np.append(self.first[letters[:-1], letters[1:]], np.int32(APART))
        sizes = np.ones(len(codes), np.int64)
        if len(strange := np.flatnonzero(symbols < 0)):
            raw = [chr(c).encode() for c in codes[strange].tolist()]
            sizes[strange] = [len(r) for r in raw]
            symbols, ranks = np.repeat(symbols, sizes), np.repeat(ranks, sizes)
            hidden = symbols < 0
            symbols[hidden] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
            ranks[hidden] = APART
        return symbols, ranks, sizes

    def _merge(self, words: list[str]) -> None:
        """Remember the ids of new words, which lack their first space."""
        symbols, rank, sizes = self._characters(" " + " ".join(words))
        starts = np.cumsum([0, *map(len, words[:-1])]) + np.arange(len(words))
        starts = np.append(np.cumsum(np.append(0, sizes))[starts], len(symbols))
        rank[starts[1:] - 1] = APART
        out = np.full(len(symbols), -1, np.int32)
        ends = rank == APART
        part = np.cumsum(np.append(False, ends[:-1]), dtype=np.int32)
        place = np.arange(len(symbols), dtype=np.int32)
        rank[ends] = NONE
        while len(symbols):
            first = np.flatnonzero(np.diff(part, prepend=-1))
            lengths = np.diff(np.append(first, len(part)))
            best = np.minimum.reduceat(rank, first)
            is_open = best < NONE
            if not is_open.all():
                done = np.repeat(~is_open, lengths)
                out[place[done]] = symbols[done]
                symbols, part, place, rank = (x[~done] for x in (symbols, part, place, rank))
                best, lengths = best[is_open], lengths[is_open]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == np.repeat(best, lengths))
            # Of overlapping places every second one, from the left.
            count = np.arange(len(hits))
            run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) != 1, count, 0))
            leftmost = np.diff(part[hits], prepend=-1) > 0
            hits = hits[((count - run) % 2 == 0) & (leftmost | ~self.alone[rank[hits]])]
            symbols[hits] = self._pair(symbols[hits], symbols[hits + 1])[1]
            rank[hits] = rank[hits + 1]  # NONE at the end of a part
            stay = np.ones(len(symbols), bool)
            stay[hits + 1] = False
            symbols, part, place, rank = (x[stay] for x in (symbols, part, place, rank))
            hits -= np.arange(len(hits))  # their places among the symbols that stay
            for left in (hits[hits > 0] - 1, hits[hits < len(symbols) - 1]):
                left = left[part[left] == part[left + 1]]
                rank[left] = self._pair(symbols[left], symbols[left + 1])[0]
        kept = out >= 0
        bounds = (4 * np.append(0, np.cumsum(kept))[starts]).tolist()
        ids = out[kept].tobytes()
        self.known.update(zip(words, map(ids.__getitem__, map(slice, bounds, bounds[1:]))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian 32-bit integers, without begin or end ids."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        texts = [t.replace(SPACE, " ") if SPACE in t else t for t in texts]
        split = [[] if not t else self.words.findall(" " + t) if "  " in t or t[0] == " " else t.split(" ") for t in texts]
        if new := list(set(filterfalse(self.known.__contains__, chain.from_iterable(split)))):
            self._merge(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@cache
def codec(path: str) -> PieceCodec:
    """The worker's codec for a model file, loaded once."""
    return PieceCodec(path)


@cache
def decoder(path: str) -> PieceDecoder:
    """The worker's decoder for a model file, loaded once; it lacks the larger tables for encoding."""
    return PieceDecoder(path)


def id_lists(packed: list[bytes]) -> pa.ListArray:
    """Packed ids as an Arrow column of lists."""
    ends = np.cumsum([0, *(len(x) // 4 for x in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(packed), np.int32)))


def _encoded(batches, path: str):
    for batch in batches:
        for part in slices(batch, pc.binary_length(batch.column("text")), TOGETHER):
            packed = codec(path).encode([text or "" for text in part.column("text").to_pylist()])
            yield pa.record_batch([part.column("doc_id"), id_lists(packed)], ["doc_id", "ids"])


def _decoded(batches, path: str):
    for batch in batches:
        for part in slices(batch, pc.list_value_length(batch.column("ids")), TOGETHER):
            lists = part.column("ids").fill_null([])
            bounds = lists.offsets.to_numpy()
            ids = lists.values.to_numpy(zero_copy_only=False)[bounds[0] : bounds[-1]]
            texts = decoder(path).decode(ids, bounds - bounds[0])
            yield pa.record_batch([part.column("doc_id"), lists, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Piece ids of every whole text: doc_id, ids (array of int).

    The ids equal those of the sentencepiece library for the model file, without begin and end.
    A missing or empty text has none; repeated rows and a missing ``doc_id`` stay; an empty
    table stays empty; other columns are left out.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(partial(_encoded, path=model), "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Texts of lists of piece ids: doc_id, ids, text.

    Texts equal those of the library's decode.  Missing or empty ids give an empty text.
    """
    ship_package(encoded.sparkSession)
    lists = encoded.select("doc_id", F.col("ids").cast("array<int>").alias("ids"))
    return lists.mapInArrow(partial(_decoded, path=model), "doc_id long, ids array<int>, text string")
