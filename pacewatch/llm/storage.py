"""Intermediate results kept in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pacewatch.session import fresh_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it from there.

    What follows starts from files that every executor sees, so a lost executor costs only
    its own tasks, and a result used several times is computed once.
    """
    path = fresh_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
