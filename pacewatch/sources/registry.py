"""The monitor registry as one JSON document ``{"monitors": [...]}``.

The registry holds one entry per monitored table, a small keyed list, so it is written
as a single document that other tools can read; a missing document reads as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewatch.session import if_exists

ENTRY_DDL = (
    "id string, schema string, table string, ts_col string, name string, notes string, created_at string"
)
DOCUMENT_DDL = f"monitors array<struct<{ENTRY_DDL.replace(' string', ': string')}>>"


def write_registry(registry: DataFrame, path: str) -> None:
    """Write the registry as one JSON document; NULL fields are written as null."""
    entry = F.struct(
        F.col("id"),
        F.col("schema_name").alias("schema"),
        F.col("table_name").alias("table"),
        F.col("ts_col"),
        F.col("name"),
        F.col("notes"),
        F.date_format("created_at", "yyyy-MM-dd HH:mm:ss").alias("created_at"),
    )
    doc = registry.agg(
        F.sort_array(F.collect_list(F.struct(F.col("schema_name").alias("_k1"), F.col("table_name").alias("_k2"), entry.alias("e"))))
        .alias("entries")
    ).select(
        F.to_json(
            F.struct(F.transform("entries", lambda s: s["e"]).alias("monitors")),
            {"ignoreNullFields": "false"},
        ).alias("value")
    )
    doc.coalesce(1).write.mode("overwrite").text(path)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """The registry entries of the document at ``path``; none when there is no document."""
    doc = if_exists(lambda: spark.read.schema(DOCUMENT_DDL).option("multiLine", True).json(path))
    return spark.createDataFrame([], ENTRY_DDL) if doc is None else doc.select(F.inline("monitors"))
