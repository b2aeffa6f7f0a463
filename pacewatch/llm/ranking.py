"""Places of rows in an order, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Blocks into which the rows of a group are split.
BLOCKS = 4096


def uniform(draw: str) -> Column:
    """A 64-bit hash column as a number from 0 to 1."""
    return F.col(draw) / F.lit(2.0**64) + 0.5


def ranked(rows: DataFrame, group: str, position: Column, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0, by ``order`` within ``group``) and ``total`` (rows of the group).

    ``position`` is a number from 0 to 1 that rises with ``order`` and is spread about evenly.
    Rows are ranked in blocks of near positions, and each block starts where the counts of the
    earlier ones end.  ``rows`` is read twice; ``group`` must not be null.
    """
    rows = rows.withColumn("block", F.least(F.floor(position * BLOCKS), F.lit(BLOCKS - 1)).cast("int"))
    whole = Window.partitionBy(group)
    starts = (
        rows.groupBy(group, "block").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("total", F.sum("n").over(whole))
        .withColumn("before", F.sum("n").over(whole.orderBy("block")) - F.col("n"))
        .drop("n")
    )
    within = Window.partitionBy(group, "block").orderBy(*order)
    return (
        rows.join(starts, [group, "block"])
        .withColumn("place", F.col("before") + F.row_number().over(within) - 1)
        .drop("block", "before")
    )
