"""Training sequences of a fixed length, packed from whole documents with little padding."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pacewatch.llm.ranking import ranked, uniform
from pacewatch.llm.storage import stored
from pacewatch.llm.tokens import encoder, packed
from pacewatch.session import ship_package

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def cut(length: int, capacity: int, slack: int) -> list[int]:
    """Lengths of the pieces of a document.

    A piece takes a place of capacity / 1, / 2, / 4 and so on.  The largest place that the rest
    fills is cut off, until the rest leaves at most ``slack`` of its own place empty.
    """
    pieces = [capacity] * (length // capacity)
    rest, place = length % capacity, capacity
    while rest:
        while place // 2 >= rest:
            place //= 2
        take = rest if place - rest <= slack else place // 2
        pieces.append(take)
        rest -= take
    return pieces


def _pieces(batches, path: str, end: bytes, capacity: int, slack: int):
    encode = encoder(path).encode
    names = [field.split()[0] for field in PIECES.split(", ")]
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids, start = encode(text or "") + end, 0
            for length in cut(len(ids) // 4, capacity, slack):
                rows.append((doc_id, start, length, len(ids) // 4, ids[4 * start : 4 * (start + length)]))
                start += length
        kinds = [pa.int64()] * 4 + [pa.binary()]
        columns = zip(*rows) if rows else [[]] * 5
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int, slack: int = 16) -> DataFrame:
    """Encode every whole text, append ``end_id`` and cut it into pieces for packing.

    ``ids`` holds a piece's ids as little-endian unsigned 32-bit integers and ``start`` the
    number of its document's ids before it.  A missing text counts as empty and gives one piece
    with the end id; a missing ``doc_id`` stays missing; repeated rows are cut one by one.
    """
    ship_package(docs.sparkSession)
    work = partial(_pieces, path=vocabulary, end=packed([end_id]), capacity=capacity, slack=slack)
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(work, PIECES)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place pieces into sequences: adds ``sequence_id`` and ``offset`` (both long, from 0).

    Pieces are classed by the smallest place of capacity / 1, / 2, / 4, ... that holds them; a
    sequence takes a fixed count of a class.  Each block of a class knows from counts alone which
    places it fills, so workers fill sequences independently.  Classes follow each other from
    large to small places, so the end of one shares a sequence with the start of the next and
    only the last sequence of all stays unfilled.  ``capacity`` must be a power of two and no
    piece may be longer.  An empty table stays empty.
    """
    halvings = F.floor(F.log2(F.lit(float(capacity)) / F.col("length"))).cast("int")
    classed = stored(
        pieces.withColumn("halvings", halvings)
        .withColumn("draw", F.xxhash64("doc_id", "start")),
        "packing-pieces",
    )
    size = F.expr(f"shiftright({capacity}L, halvings)")
    classes = classed.groupBy("halvings").count().withColumn("room", F.col("count") * size)
    classes = classes.select(
        "halvings", (F.sum("room").over(Window.orderBy("halvings")) - F.col("room")).alias("earlier")
    )
    placed = (
        ranked(classed, "halvings", uniform("draw"), ["draw"]).join(F.broadcast(classes), "halvings")
        .withColumn("at", F.col("earlier") + F.col("place") * size)
        .withColumn("sequence_id", F.expr(f"at div {capacity}"))
    )
    before = Window.partitionBy("sequence_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return placed.withColumn("offset", F.sum("length").over(before) - F.col("length")).select(
        *pieces.columns, "sequence_id", "offset"
    )


def packed_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """Training sequences with their ids: one row per piece, with its place and packed ids.

    A sequence is the joined ``ids`` of its pieces by ``offset``.  Missing texts, repeated rows
    and empty tables are treated as in ``token_pieces``.
    """
    pieces = token_pieces(docs, vocabulary, end_id, capacity)
    pieces = stored(pieces.withColumn("piece", F.monotonically_increasing_id()), "token-pieces")
    placed = pack(pieces.drop("ids"), capacity)
    return placed.join(pieces.select("piece", "ids"), "piece").drop("piece")
