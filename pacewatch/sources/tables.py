"""Typed readers for the warehouse tables, landed as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacewatch.schemas import TABLES
from pacewatch.session import ensure_utc


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    ensure_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Warehouse:
    """The monitored tables of one warehouse folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
