"""Token ids of whole texts, exactly as the tokenizers library gives them.

Texts of Latin letters are encoded by the ranks of the vocabulary's tokens.  Otherwise, as words
recur and the usual vocabularies never join text across the start of a run of white space, each
distinct word is encoded once per worker, and a text's ids are the joined ids of its words.
Vocabularies that part texts in another way are left to the library as a whole.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer
from tokenizers.models import BPE

#: White space as Unicode defines it; the library splits by the same characters.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUNS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
EDGES = re.compile(f"[{SPACE}]|$").match
#: Latin letters and the marks after them, which the vocabularies' patterns always part.
PLAIN = re.compile(r"([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+)([!-/:-@\[-`{-~]*)").fullmatch
#: Characters beyond Latin letters, whose kinds may differ between versions of Unicode.
UNUSUAL = re.compile("[^\x00-\u024f]").search
#: Characters beyond those whose kind and lower case are told here: Latin letters (but for the
#: dotted capital I, which has two characters in lower case), numerals and common punctuation.
FOREIGN = re.compile("[^\x00-\u012f\u0131-\u017f\u2010-\u2027]").search
LOWER, NUMERALS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\u017f", "0-9\xb2\xb3\xb9\xbc-\xbe"
#: What parts lower-case words besides spaces: contractions, single numerals and runs of marks.
JOINTS = re.compile(f"[^ {LOWER}](?:(?<=')(?:[stmd]|re|ve|ll)|(?<![{NUMERALS}])[^ {LOWER}{NUMERALS}]+)?")
#: Words remembered by a worker before it starts afresh; bounds its memory.
REMEMBERED = 500_000


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


#: How byte-level vocabularies part a text, and those of lower-case words.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LOWER_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _parting(settings: dict) -> str | None:
    """The pattern by which a vocabulary parts texts, if it is one of the two above."""
    first = settings["pre_tokenizer"] or {}
    first = first.get("pretokenizers", [first])[0]
    if settings["normalizer"] is None and first.get("use_regex") and not first["add_prefix_space"]:
        return BYTE_LEVEL
    steps = [step["type"] for step in (settings["normalizer"] or {}).get("normalizers", [])]
    known = steps == ["NFC", "Replace", "Lowercase"] and first.get("pattern") == {"Regex": LOWER_WORDS}
    return LOWER_WORDS if known else None


def _parted(text: str) -> str:
    """A text without foreign characters in lower case, with a space after each part of it."""
    for white in "\t\n\v\f\r\x85\xa0":
        text = text.replace(white, " ")
    return JOINTS.sub(r" \g<0> ", text.lower()) + " "


class _Pieces(dict):
    """Packed ids of pieces of text, encoded at their first use."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, piece: str) -> bytes | None:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[piece] = self.encode(piece)
        return found


class TextEncoder:
    """Encodes whole texts to packed ids with the vocabulary file ``path``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.lower = "Lowercase" in repr(self.tokenizer.normalizer)
        self.runs = _Pieces(self._run)
        self.words = _Pieces(self._word)
        # Printable stand-ins of the bytes, as byte-level vocabularies spell them.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.spelling = {b: chr(256 + i) for i, b in enumerate(hidden)}
        settings = json.loads(self.tokenizer.to_str())
        self.parting = _parting(settings)
        self.special = [token["content"] for token in settings["added_tokens"]]
        self.ranks = self._ranks(settings["model"]) if self.parting else None

    def _spaced(self, vocab: dict, merges: list, end: str) -> tuple[dict, list]:
        """A vocabulary that marks the ends of words, with a space for the mark, which joins the last byte first."""
        space = self.spelling[32]

        def spell(token: str) -> str:
            return token.removesuffix(end) + space if token.endswith(end) else token

        singles = sorted((t for t, i in vocab.items() if i < 256), key=vocab.get)
        merges = [(t, space) for t in singles] + [(left, spell(right)) for left, right in merges]
        return {spell(t): i for t, i in vocab.items()}, merges

    def _ranks(self, model: dict) -> tiktoken.Encoding | None:
        """The vocabulary as ranks of byte strings, which encode a whole text in one fast call.

        Both ways agree if ids follow the order of the merges and every token merges to itself.
        """
        vocab, end, pattern, merging = model["vocab"], model["end_of_word_suffix"], BYTE_LEVEL, self.model
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        if bool(end) != (self.parting == LOWER_WORDS):
            return None
        if end:
            vocab, merges = self._spaced(vocab, merges, end)
        joined = ["".join(m) for m in merges]
        tokens = {t: i for t, i in vocab.items() if i < 256 + len(joined)}
        if [tokens.get(m) for m in joined] != [*range(256, 256 + len(joined))]:
            return None
        if end:
            pattern, merging = "[^ ]+ ", BPE(vocab, merges)
        if any([t.id for t in merging.tokenize(t)] != [i] for t, i in tokens.items()):
            return None
        value = {chr(b): b for b in range(256) if b not in self.spelling} | {c: b for b, c in self.spelling.items()}
        ranks = {bytes(map(value.__getitem__, t)): i for t, i in tokens.items()}
        return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def _letters(self, letters: str, before: str) -> bytes:
        """Ids of Latin letters, with ``before`` as spelled in front; one unit for the merges."""
        letters = letters.lower() if self.lower else letters
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self.spelling)
        return packed([t.id for t in self.model.tokenize(before + letters)])

    def _run(self, piece: str) -> bytes:
        """Ids of any piece that begins where a run of white space or the text does."""
        if plain := PLAIN(piece):
            letters, marks = plain.groups()
            return self.runs[letters] + self.runs[marks] if marks else self._letters(letters, "")
        return packed(self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def _word(self, word: str) -> bytes | None:
        """Ids of a word and the one space before it; None if white space touches its ends."""
        if plain := PLAIN(word):
            letters, marks = plain.groups()
            if marks:
                return self.words[letters] + self.runs[marks]
            return self._letters(letters, "" if self.lower else self.spelling[32])
        if EDGES(word) or EDGES(word[-1]):
            return None
        last, line, first = word.partition("\n")
        if line and not EDGES(last[-1]) and not EDGES(first):
            return self.words[last] + self.runs[line] + self.runs[first]
        return self._run(" " + word)

    def encode(self, text: str) -> bytes:
        """The packed ids of a whole text, without special tokens added."""
        lower = self.parting == LOWER_WORDS
        beyond = FOREIGN if lower else UNUSUAL
        if self.ranks and not beyond(text) and not any(token in text for token in self.special):
            return packed(self.ranks.encode_ordinary(_parted(text) if lower else text))
        if self.parting is None:
            return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        first, *rest = text.split(" ")
        ids = list(map(self.words.__getitem__, rest))
        if None in ids or (first and EDGES(first[-1])):
            return b"".join(map(self.runs.__getitem__, RUNS.findall(text)))
        return self.runs[first] + b"".join(ids)


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def slices(batch: pa.RecordBatch, sizes: pa.Array, most: int):
    """The rows of a batch in slices whose ``sizes`` sum up to ``most``, or of one larger row."""
    ends = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(start, end - start)
        start = end


def grouped(texts: pa.Array, characters: int):
    """The texts of a column in groups of about so many characters; missing ones are empty."""
    group, held = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        held += len(group[-1])
        if held > characters:
            yield group
            group, held = [], 0
    yield group
