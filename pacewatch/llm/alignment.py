"""How two vocabularies cut the same texts: groups of tokens that cover the same bytes.

Equal texts are tokenised once.  Which tokens stand for each other is counted over the whole
corpus, and every document is measured by how usual its own links are.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pacewatch.llm.piece_encoding import PieceCodec
from pacewatch.llm.storage import stored
from pacewatch.llm.tokens import TextEncoder, grouped
from pacewatch.session import ship_package

#: Characters of text that are aligned together; bounds a worker's memory.
TOGETHER = 1_000_000
#: Kinds of links up to which their counts are sent to all executors, about 200 MB; beyond, the join is shuffled.
SENT_LINKS = 4_000_000
ALIGNED = (
    "text_key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "links array<long>, times array<int>"
)


def _marks(size: int) -> pa.Array:
    """Ids in decimal, each followed by a comma, a bar and a semicolon in turn."""
    return pa.array([f"{i}{mark}" for i in range(size) for mark in ",|;"])


class Aligner:
    """Aligns the tokens of a byte-level vocabulary (A) with the pieces of a sentencepiece model (B)."""

    def __init__(self, byte_level: str, pieces: str):
        self.a, self.b = TextEncoder(byte_level), PieceCodec(pieces)
        # Strings of special tokens in a text are ordinary text.
        self.a.tokenizer.encode_special_tokens = True
        value = {chr(b): b for b in range(256) if b not in self.a.spelling} | {c: b for b, c in self.a.spelling.items()}
        tokens = sorted(self.a.tokenizer.get_vocab(with_added_tokens=False).items(), key=lambda item: item[1])
        self.bytes_a = pa.array([bytes(map(value.__getitem__, t)) for t, _ in tokens], pa.large_binary())
        self.bytes_b = self.b.spelling[: self.b.size]
        self.marks = _marks(max(len(self.bytes_a), self.b.size))

    @staticmethod
    def _spelled(ids: np.ndarray, bounds: np.ndarray, table: pa.Array) -> tuple[np.ndarray, list[bytes]]:
        """Bytes of each token, and the joined bytes of each text."""
        if not len(ids):
            return np.zeros(0, np.int64), [b""] * (len(bounds) - 1)
        taken = table.take(pa.array(ids))
        offsets = np.frombuffer(taken.buffers()[1], np.int64)[: len(ids) + 1]
        data, at = taken.buffers()[2].to_pybytes(), offsets[bounds].tolist()
        return np.diff(offsets), [data[x:y] for x, y in zip(at, at[1:])]

    def align(self, texts: list[str]) -> list[pa.Array]:
        """The columns of ALIGNED from n_a on, for whole texts with a space put before them."""
        packed = [self.a.encode(" " + t) if t else b"" for t in texts], self.b.encode(texts)
        ids = [np.frombuffer(b"".join(p), np.int32) for p in packed]
        bounds = [np.cumsum([0, *(len(x) // 4 for x in p)]) for p in packed]
        (size_a, whole_a), (size_b, whole_b) = map(self._spelled, ids, bounds, (self.bytes_a, self.bytes_b))
        same = np.array([a == b == b" " + t.encode() for a, b, t in zip(whole_a, whole_b, texts)], bool)
        if not same.all():  # texts that a vocabulary doesn't keep have no tokens
            keep = [np.repeat(same, np.diff(x)) for x in bounds]
            ids, (size_a, size_b) = [i[k] for i, k in zip(ids, keep)], [s[k] for s, k in zip((size_a, size_b), keep)]
            bounds = [np.append(0, np.cumsum(np.diff(x) * same)) for x in bounds]
        (a, b), (bound_a, bound_b) = ids, bounds

        # A group ends where a token of either side does.
        end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
        ends = np.zeros((2, size_a.sum() + 1), bool)
        ends[0, end_a], ends[1, end_b] = True, True
        last_a, last_b = ends[1, end_a], ends[0, end_b]
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        start_a = np.append(0, np.flatnonzero(last_a) + 1)
        start_b = np.append(0, np.flatnonzero(last_b) + 1)
        n_groups = np.diff(np.append(0, np.cumsum(last_a))[bound_a])

        # Every token of A with every token of B in its group.
        partners = np.diff(start_b)[group_a]
        before = np.append(0, np.cumsum(partners))
        n_links = np.diff(before[bound_a])
        other = np.arange(before[-1]) + np.repeat(start_b[group_a] - before[:-1], partners)
        width = len(self.bytes_a) * self.b.size
        link = np.repeat(a.astype(np.int64) * self.b.size, partners) + b[other]
        found, times = np.unique(np.repeat(np.arange(len(texts)) * width, n_links) + link, return_counts=True)
        link_ends = np.searchsorted(found, np.arange(len(texts) + 1) * width).astype(np.int32)

        # "a1,a2|b1;a3|b2,b3": the tokens of both sides in the order of their groups.
        marked = np.empty(len(a) + len(b), np.int64)
        marked[np.arange(len(a)) + start_b[group_a]] = a * np.int64(3) + last_a
        marked[np.arange(len(b)) + start_a[group_b + 1]] = b * np.int64(3) + 2 * last_b
        shown = self.marks.take(pa.array(marked))
        at = np.frombuffer(shown.buffers()[1], np.int32)[bound_a + bound_b].tolist() if len(marked) else [0] * len(bound_a)
        data = shown.buffers()[2].to_pybytes() if len(marked) else b""
        groups = [data[x : max(x, y - 1)].decode() for x, y in zip(at, at[1:])]
        counts = [pa.array(np.asarray(n, np.int64)) for n in (np.diff(bound_a), np.diff(bound_b), n_groups, n_links)]
        return [
            *counts, pa.array(groups, pa.string()),
            pa.ListArray.from_arrays(link_ends, pa.array(found % width)),
            pa.ListArray.from_arrays(link_ends, pa.array(times.astype(np.int32))),
        ]


_aligners: dict[tuple, Aligner] = {}


def _aligned(batches, byte_level: str, pieces: str):
    key = byte_level, pieces
    if key not in _aligners:
        _aligners[key] = Aligner(*key)
    names = [field.split()[0] for field in ALIGNED.split(", ")]
    for batch in batches:
        done = 0
        for texts in grouped(batch.column("text"), TOGETHER):
            rows = batch.slice(done, len(texts))
            done += len(texts)
            yield pa.record_batch([rows.column("text_key"), rows.column("copies"), *_aligners[key].align(texts)], names)


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", text.alias("text")).withColumn("text_key", F.unhex(F.sha2("text", 256)))


def align_texts(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Tokenise and align every distinct text once: one row of ALIGNED for each.

    Rows are dealt by their full text, and ``copies`` counts them.  Texts are cut with a space
    put before them, into tokens of the vocabulary ``byte_level`` (A) and pieces of the
    sentencepiece model ``pieces`` (B).  Where tokens of both end at the same byte, a group ends.
    ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2``.  A token of A is linked with
    every token of B in its group: ``links`` holds the distinct links as A id * pieces + B id, and
    ``times`` how often each occurs.  Texts that are missing, empty or not kept byte by byte have
    no tokens.  An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    texts = _keyed(docs).groupBy("text", "text_key").agg(F.count(F.lit(1)).alias("copies"))
    return texts.mapInArrow(partial(_aligned, byte_level=byte_level, pieces=pieces), ALIGNED)


def link_counts(aligned: DataFrame, pieces: int) -> DataFrame:
    """How many documents hold each link: link, documents, best.

    ``best`` is 1 if no other link of the same A id is in more documents, else 0; ``pieces`` is
    the number of ids of the sentencepiece model.
    """
    held = aligned.select("copies", F.explode("links").alias("link"))
    most = F.max("documents").over(Window.partitionBy(F.expr(f"link div {pieces}")))
    counts = held.groupBy("link").agg(F.sum("copies").alias("documents"))
    return counts.withColumn("best", (F.col("documents") == most).cast("long"))


def measure_documents(docs: DataFrame, aligned: DataFrame, pieces: int) -> DataFrame:
    """Join each document with the measures of its text.

    ``aligned`` comes from ``align_texts`` over the same documents, with or without columns of
    your own or ``groups``.  Returned are doc_id, what ``aligned`` tells of the text apart from
    its links, and two sums over them: ``n_best`` counts the links that are the best of their A
    id, ``count_sum`` adds up the documents of all.  Repeated rows and a missing ``doc_id`` stay.
    """
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    counts = stored(link_counts(aligned, pieces), "link-counts")
    if counts.count() <= SENT_LINKS:
        counts = F.broadcast(counts)
    held = aligned.select("row", F.explode(F.arrays_zip("links", "times")).alias("held"))
    sums = (
        held.select("row", F.col("held.links").alias("link"), F.col("held.times").alias("times")).join(counts, "link")
        .groupBy("row").agg(
            F.sum(F.col("times") * F.col("best")).alias("n_best"),
            F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
        )
    )
    measured = aligned.drop("links", "times", "copies").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
    return _keyed(docs).select("doc_id", "text_key").join(measured.drop("row"), "text_key").drop("text_key")
