"""Warehouse catalog listings, taken from catalog snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacewatch.settings import DEFAULT, Settings


def catalog_schemas(catalog: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct user schemas in code-point order, numbered from 1 (one row per schema)."""
    schemas = catalog.select("schema_name").filter(
        ~F.col("schema_name").isin(*settings.system_schemas)
    ).distinct()
    return schemas.select(
        "schema_name", F.row_number().over(Window.orderBy("schema_name")).cast("int").alias("position")
    )


def catalog_tables(catalog: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Tables of each schema from its highest-priority listing that names any table of it."""
    priority = None
    for i, listing in enumerate(settings.catalog_listings):
        cond = F.col("listing") == listing
        priority = F.when(cond, i) if priority is None else priority.when(cond, i)
    tagged = catalog.withColumn("_pri", priority).filter(F.col("_pri").isNotNull())
    best = tagged.groupBy("schema_name").agg(F.min("_pri").alias("_pri"))
    return (
        tagged.join(best, ["schema_name", "_pri"], "left_semi")
        .select("schema_name", "table_name", "listing")
        .distinct()
    )


def catalog_columns(catalog: DataFrame) -> DataFrame:
    """Listed columns of each table with their types, numbered by name then type."""
    cols = catalog.filter((F.col("listing") == "table_def") & F.col("column_name").isNotNull())
    w = Window.partitionBy("schema_name", "table_name").orderBy("column_name", "data_type")
    return cols.select(
        "schema_name", "table_name", F.row_number().over(w).cast("int").alias("position"),
        "column_name", "data_type",
    )


def timestamp_candidates(catalog: DataFrame) -> DataFrame:
    """Columns that look like time columns by type or by name, ignoring case."""
    t = F.lower(F.col("data_type"))
    c = F.lower(F.col("column_name"))
    looks = (
        t.contains("timestamp") | t.contains("date")
        | c.endswith("_at") | c.endswith("_dt") | c.endswith("_date")
    )
    return (
        catalog.filter((F.col("listing") == "table_def") & F.coalesce(looks, F.lit(False)))
        .select("schema_name", "table_name", "column_name", "data_type")
        .distinct()
    )
