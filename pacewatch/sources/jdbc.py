"""Reading the result of a SQL statement from a remote warehouse or database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    query: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
    extra: dict | None = None,
) -> DataFrame:
    """The rows of ``query`` as a DataFrame.

    The statement is sent as a derived table, so the database plans it; Spark still
    pushes simple filters and column pruning into the outer SELECT.  With
    ``partition_column`` and bounds, the read is split into ``num_partitions`` range
    queries that run on executors in parallel instead of one cursor on one task.
    Credentials are passed in, never stored here.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) AS q")
        .option("fetchsize", fetch_size)
    )
    for key, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions)
        )
    for key, value in (extra or {}).items():
        reader = reader.option(key, value)
    return reader.load()
