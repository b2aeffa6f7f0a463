"""Runs of lines that recur in a corpus, removed from all places but the first."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewatch.llm.storage import stored
from pacewatch.session import ship_package

LINES = "doc_id long, text_id long, place int, line binary, ahead int, back int"
#: One line of one text; texts that share a doc_id stay apart.
PLACE = ["doc_id", "text_id", "place"]


def _lines(batches, min_words: int):
    for batch in batches:
        docs, texts, places, lines, ahead, back = [], [], [], [], [], []
        for doc, text_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_id", "text"))):
            found = [line for line in text.encode("utf-8", "replace").split(b"\n") if line and not line.isspace()]
            ends = np.cumsum([0, *(len(line.split()) for line in found)])
            count = np.arange(len(found))
            # The fewest lines from a line on, and up to it, that hold enough words; 0 if none do.
            up = np.searchsorted(ends, ends[:-1] + min_words)
            down = np.searchsorted(ends, ends[1:] - min_words, "right")
            docs += [doc] * len(found)
            texts += [text_id] * len(found)
            places.append(count)
            lines += map(xxhash.xxh3_128_digest, found)
            ahead.append(np.where(up <= len(found), up - count, 0))
            back.append(np.where(down > 0, count + 2 - down, 0))
        numbers = [pa.array(np.concatenate(x or [[]]).astype(np.int32)) for x in (places, ahead, back)]
        yield pa.record_batch(
            [pa.array(docs, pa.int64()), pa.array(texts, pa.int64()), numbers[0], pa.array(lines, pa.binary()), *numbers[1:]],
            [field.split()[0] for field in LINES.split(", ")],
        )


def _named(blocks: DataFrame, parts: list[str]) -> DataFrame:
    """Replace ``parts`` of blocks by one rank in their order; blocks that occur once go."""
    names = blocks.groupBy(*parts).agg(F.count(F.lit(1)).alias("n")).where("n > 1").orderBy(*parts)
    names = names.select(*parts, F.monotonically_increasing_id().alias("rank"))
    return stored(blocks.join(names, parts).drop(*parts), "line-ranks")


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Later copies of repeated runs of lines: doc_id, text_id, runs (array of place and length).

    The suffixes of all texts, as sequences of lines, are ranked by prefix doubling: the ranks of
    two neighbouring blocks of 1, 2, 4, ... lines give the rank of the block of twice the
    length.  Suffixes of equal rank form an interval of the suffix array with a common prefix of
    that many lines.  A prefix of any length is two overlapping blocks, so from each line on, and
    up to each line, the shortest run of ``min_words`` words finds its interval; where that
    interval has an earlier suffix, the run is a later copy.  Together these runs cover the
    maximal repeated ones, whatever their length, and no run needs more than ``min_words``
    lines.  Lines that occur once end the doubling at once.
    """
    ship_package(docs.sparkSession)
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("text_id"), "text"
    )
    lines = stored(texts.mapInArrow(partial(_lines, min_words=min_words), LINES), "lines")
    first = _named(lines, ["line"])
    ranks, levels, width = first.select(*PLACE, "rank"), [], 1
    while not ranks.isEmpty():
        levels.append(ranks.withColumn("width", F.lit(width)))
        if 2 * width > min_words:
            break
        after = ranks.select("doc_id", "text_id", (F.col("place") - width).alias("place"), F.col("rank").alias("tail"))
        ranks = _named(ranks.withColumnRenamed("rank", "head").join(after, PLACE), ["head", "tail"])
        width *= 2
    if not levels:
        levels = [ranks.withColumn("width", F.lit(width))]
    blocks = levels[0]
    for level in levels[1:]:
        blocks = blocks.unionByName(level)
    runs = first.select("doc_id", "text_id", "place", F.col("ahead").alias("length")).union(
        first.select("doc_id", "text_id", F.col("place") - F.col("back") + 1, "back")
    )
    runs = runs.where("length > 0").distinct().withColumn("width", F.expr("cast(shiftleft(1, cast(floor(log2(length)) AS int)) AS int)"))
    heads = blocks.withColumnRenamed("rank", "head")
    tails = blocks.select("doc_id", "text_id", F.col("place").alias("until"), "width", F.col("rank").alias("tail"))
    runs = stored(
        runs.join(heads, [*PLACE, "width"]).withColumn("until", F.expr("place + length - width"))
        .join(tails, ["doc_id", "text_id", "until", "width"])
        .select("length", "head", "tail", F.struct(*PLACE).alias("at")),
        "line-runs",
    )
    same = ["length", "head", "tail"]
    firsts = runs.groupBy(*same).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return runs.join(firsts, same).where("at > first").groupBy("at.doc_id", "at.text_id").agg(
        F.collect_set(F.struct("at.place", "length")).alias("runs")
    )


def _without(batches):
    for batch in batches:
        texts, removed = [], []
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            text, runs = text.as_py(), runs.as_py()
            count = 0
            if runs:
                gone = {place for run in runs for place in range(run["place"], run["place"] + run["length"])}
                kept, place, drop = [], -1, False
                for line in text.split("\n"):
                    if line.strip(" \t\n\v\f\r"):
                        place += 1
                        drop = place in gone
                    count += drop
                    if not drop:
                        kept.append(line)
                text = "\n".join(kept)
            texts.append(text)
            removed.append(count)
        yield pa.record_batch(
            [batch.column("others"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
            ["others", "text", "removed_lines"],
        )


def remove_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """The columns of ``docs`` with later copies of line runs cut out of ``text``, and removed_lines.

    A run of lines of at least ``min_words`` words that occurs several times stays where it comes
    first by doc_id and place.  Blank lines don't interrupt a run and go with the line before
    them.  Missing texts and rows without doc_id stay as they are; repeated rows count as one
    document and stay alike; an own column removed_lines is replaced.
    """
    runs = repeated_runs(docs, min_words)
    columns = [c for c in docs.columns if c != "removed_lines"]
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_id"), "text",
        F.struct(*(F.col(f"`{c}`") for c in columns if c != "text")).alias("others"),
    )
    joined = rows.join(runs, ["doc_id", "text_id"], "left").select("others", "text", "runs")
    kind = joined.schema["others"].dataType.simpleString()
    return joined.mapInArrow(_without, f"others {kind}, text string, removed_lines long").select(
        *(F.col("text") if c == "text" else F.col(f"others.`{c}`") for c in columns), "removed_lines"
    )
