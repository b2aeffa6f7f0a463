"""Training shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacewatch.llm.ranking import ranked, uniform
from pacewatch.llm.storage import stored


def assign_shards(
    rows: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Deal rows to ``shards`` shards so that each one matches the mixture of sources.

    The rows of a source are shuffled by a seeded hash of ``key`` and ranked; all rows are then
    ordered by their fractional rank (rank / size of the source) and cut into equal shards.
    Each source starts at a seeded offset, so that the rows of many small sources spread evenly.
    Counts of shards differ by one at most, for any source by two at most.

    Returns the columns of ``rows`` (an own ``shard`` or ``slot`` is replaced) with ``shard``
    (int, from 0) and ``slot`` (long, gapless from 0 in each shard).  Rows without a source form
    a source of their own; a missing key counts as a value; repeated rows are dealt one by one;
    an empty table stays empty.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    draw = F.xxhash64(F.lit(seed), F.col(key))
    drawn = stored(
        rows.select(
            F.struct(*columns).alias("row"),
            F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("stratum"),
            draw.alias("draw"),
        ),
        "shard-draws",
    )
    in_source = ranked(drawn, "stratum", uniform("draw"), ["draw"])
    offset = uniform("offset")
    interleaved = stored(
        in_source.withColumn("offset", F.xxhash64(F.lit(seed), "stratum")).select(
            "row", "stratum", ((F.col("place") + offset) / F.col("total")).alias("fraction"), "draw",
            F.lit(0).alias("all"),
        ),
        "shard-fractions",
    )
    placed = ranked(interleaved, "all", F.col("fraction"), ["fraction", "stratum", "draw"])
    return (
        placed.withColumn("shard", F.expr(f"place * {shards} div total"))
        .withColumn("slot", F.expr(f"place - (shard * total + {shards - 1}) div {shards}"))
        .select("row.*", F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"))
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one folder per shard; its files hold the rows in the order of their slots."""
    (
        assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").parquet(path)
    )


def document_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text.

    ``size`` is the text's UTF-8 bytes plus 8; a missing text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    slim = docs.select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(slim, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast(T.IntegerType()).alias("grown_shard"),
    )
