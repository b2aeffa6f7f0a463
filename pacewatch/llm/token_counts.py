"""Exact token counts of whole texts for sentencepiece vocabularies, by merging arrays."""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewatch.session import ship_package

#: Stands for a space in the vocabulary's pieces.
SPACE = "▁"
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")
NONE = np.iinfo(np.int32).max
#: Words whose counts a worker remembers before it starts afresh; bounds its memory.
REMEMBERED = 1_000_000
#: Characters of text whose new words are merged together.
TOGETHER = 8_000_000


class PieceCounter:
    """Counts the tokens that a byte-pair vocabulary of sentencepiece gives.

    Characters of many words stand in one ragged array.  Each round applies the best pair of
    every word at once, until no word has a pair left; the symbols that remain are the tokens.
    Only vocabularies without text normalisation are supported, and no piece may join a word
    to the space after it, so words can be counted apart.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [
            i for i in range(model.vocab_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        ]
        pieces = {model.id_to_piece(i): model.get_score(i) for i in plain}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the vocabulary joins words across spaces")
        names = {p: i for i, p in enumerate({*pieces, *(c for p in pieces for c in p)})}
        order = {s: r for r, s in enumerate(sorted(set(pieces.values()), reverse=True))}
        self.width = len(names)
        pairs = sorted(
            (names[p[:k]] * self.width + names[p[k:]], order[score], names[p])
            for p, score in pieces.items() for k in range(1, len(p)) if p[:k] in names and p[k:] in names
        )
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        self.names = np.full(0x110000, -1, np.int64)
        # A character that is no piece itself falls back to its UTF-8 bytes.
        self.sizes = np.repeat(np.array([1, 2, 3, 4], np.int64), [0x80, 0x780, 0xF800, 0x100000])
        for name, i in names.items():
            if len(name) == 1:
                self.names[ord(name)] = i
                if name in pieces:
                    self.sizes[ord(name)] = 1
        self.known: dict[str, int] = {}

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of neighbouring symbols; NONE where they form no piece."""
        key = np.where((left < 0) | (right < 0), -1, left * self.width + right)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = self.pairs[at] == key
        return np.where(found, self.ranks[at], NONE), self.merged[at]

    def count(self, words: list[str], one_by_one: bool = False) -> np.ndarray:
        """Tokens of each word, which must not be empty.

        Equal pairs of a word are merged in the same round.  If that brings up a better pair,
        the word is counted again with one merge a round, which is the vocabulary's own order.
        """
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), lengths)
        totals = np.bincount(word, self.sizes[codes], len(words)).astype(np.int64)
        again = np.zeros(len(words), bool)
        symbol = self.names[codes]
        rank, merged = self._look_up(symbol, np.append(symbol[1:], -1))
        rank[np.cumsum(lengths) - 1] = NONE
        while True:
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts) if len(starts) else rank
            open_words = np.repeat(best < NONE, sizes)
            best = np.repeat(best, sizes)[open_words]
            word, symbol, rank, merged = (x[open_words] for x in (word, symbol, rank, merged))
            if not len(word):
                break
            hits = np.flatnonzero(rank == best)
            places = np.arange(len(hits))
            if one_by_one:
                hits = hits[np.diff(word[hits], prepend=-1) > 0]
            else:  # of overlapping pairs, every second one
                run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) != 1, places, 0))
                hits = hits[(places - run) % 2 == 0]
            several = np.bincount(word[hits], minlength=len(words))
            totals -= several
            symbol[hits] = merged[hits]
            stay = np.ones(len(word), bool)
            stay[hits + 1] = False
            hits -= np.arange(len(hits))  # their places among the symbols that stay
            rank[np.flatnonzero(~stay) - 1] = rank[~stay]
            word, symbol, rank, merged, best = (x[stay] for x in (word, symbol, rank, merged, best))
            near = np.unique(np.concatenate([hits, np.maximum(hits - 1, 0)]))
            near = near[near < len(word) - 1]
            near = near[word[near] == word[near + 1]]
            rank[near], merged[near] = self._look_up(symbol[near], symbol[near + 1])
            better = near[(rank[near] < best[near]) & (several[word[near]] > 1)]
            again[word[better]] = True
        if again.any():
            places = np.flatnonzero(again)
            totals[places] = self.count([words[i] for i in places], one_by_one=True)
        return totals

    def count_texts(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text, without begin or end tokens."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = []
        for text in texts:
            spaced = SPACE + text.replace(" ", SPACE)
            split.append([] if not text else WORDS.findall(spaced) if SPACE * 2 in spaced else
                         [SPACE + w for w in spaced[1:].split(SPACE)])
        new = list(set().union(*split) - self.known.keys())
        if new:
            self.known.update(zip(new, self.count(new).tolist()))
        return [sum(map(self.known.__getitem__, words)) for words in split]


_counters: dict[str, PieceCounter] = {}


def _counted(batches, path: str):
    if path not in _counters:
        _counters[path] = PieceCounter(path)
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
        counts, texts, held = [], [], 0
        for text in batch.column("text"):
            texts.append(text.as_py() or "")
            held += len(texts[-1])
            if held > TOGETHER:
                counts += _counters[path].count_texts(texts)
                texts, held = [], 0
        counts += _counters[path].count_texts(texts)
        yield pa.record_batch(
            [batch.column("doc_id"), sizes, pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
        )


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """UTF-8 bytes and tokens of every whole text: doc_id, n_bytes, n_tokens (long).

    Counts equal those of the sentencepiece library for the same file.  A missing or empty text
    has none of either; repeated rows are counted one by one; an empty table stays empty.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_counted, path=vocabulary), "doc_id long, n_bytes long, n_tokens long"
    )
