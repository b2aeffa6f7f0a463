"""Catalog browsing and table-monitor jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacewatch.operators import catalog as cat
from pacewatch.operators import monitors as mon
from pacewatch.session import fresh_path, instants
from pacewatch.settings import DEFAULT, Settings
from pacewatch.sources import registry as reg
from pacewatch.sources.tables import Warehouse


def readable_tables(spark: SparkSession, root: str) -> dict:
    """The warehouse tables a monitor can measure, by (schema, table)."""
    wh = Warehouse(spark, root)
    return {
        ("sales", "order_items"): wh.order_items,
        ("ops", "query_log"): wh.query_log,
        ("ops", "load_log"): wh.load_log,
    }


def run_catalog_schemas(spark: SparkSession, root: str) -> DataFrame:
    return cat.catalog_schemas(Warehouse(spark, root).catalog_snapshot)


def run_catalog_tables(spark: SparkSession, root: str) -> DataFrame:
    return cat.catalog_tables(Warehouse(spark, root).catalog_snapshot)


def run_catalog_columns(spark: SparkSession, root: str) -> DataFrame:
    return cat.catalog_columns(Warehouse(spark, root).catalog_snapshot)


def run_timestamp_candidates(spark: SparkSession, root: str) -> DataFrame:
    return cat.timestamp_candidates(Warehouse(spark, root).catalog_snapshot)


def run_monitor_upsert(spark: SparkSession, root: str) -> DataFrame:
    return mon.monitor_upsert(Warehouse(spark, root).monitor_saves)


def monitor_registry_json(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the current registry as one JSON document and return it read back."""
    path = path or fresh_path(spark, "monitor_registry")
    reg.write_registry(run_monitor_upsert(spark, root), path)
    return reg.read_registry(spark, path)


def run_table_metrics(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    metrics = mon.table_metrics(spark, run_monitor_upsert(spark, root), wh.table_stats, readable_tables(spark, root))
    return metrics.select("schema_name", "table_name", "ts_col", "row_count", "est_rows", "max_ts")


def run_monitor_board(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    wh = Warehouse(spark, root)
    registry = run_monitor_upsert(spark, root)
    metrics = mon.table_metrics(spark, registry, wh.table_stats, readable_tables(spark, root))
    return mon.monitor_board(registry, metrics, settings)


def run_monitor_board_history(spark: SparkSession, root: str) -> DataFrame:
    """The monitor board at every whole hour, from the registry and the tables as they were then."""
    arrival = {"order_items": "loaded_at", "query_log": "captured_at", "load_log": "etl_load_date"}
    tables = {key: (df, arrival[key[1]]) for key, df in readable_tables(spark, root).items()}
    return mon.monitor_board_history(spark, Warehouse(spark, root).monitor_saves, tables)


def run_stale_monitor_count(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return mon.stale_monitor_count(run_monitor_board(spark, root), instants(spark, as_of))


def run_table_preview(
    spark: SparkSession, root: str, schema_name: str = "sales", table_name: str = "order_items",
    ts_col: str | None = "created_at", n: int = 20,
) -> DataFrame:
    table = readable_tables(spark, root)[(schema_name, table_name)]
    return mon.table_preview(table, ts_col, n)


def run_monitor_coverage(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    wh = Warehouse(spark, root)
    registry, candidates = run_monitor_upsert(spark, root), run_timestamp_candidates(spark, root)
    return mon.monitor_coverage(wh.catalog_snapshot, registry, candidates, wh.table_stats, settings)
