"""Sales pacing jobs: read the warehouse folder, evaluate at the requested instants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pacewatch.operators import sales
from pacewatch.session import fresh_path, hourly_instants, instant_bounds, instants, on_whole_minutes
from pacewatch.settings import DEFAULT, Settings
from pacewatch.sources.tables import Warehouse


def run_valid_sales(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return sales.valid_sales(Warehouse(spark, root).order_items, settings)


def run_weighted_amounts(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return sales.weighted_amounts(Warehouse(spark, root).order_items, settings)


def _items(spark: SparkSession, root: str, as_of, days: int) -> DataFrame:
    """The fact table, from ``days`` days before the first requested instant to the last."""
    items = Warehouse(spark, root).order_items
    bounds = instant_bounds(as_of)
    return items if bounds is None else sales.lines_for_instants(items, *bounds, days)


def run_today_kpis(spark: SparkSession, root: str, as_of=None, settings: Settings = DEFAULT) -> DataFrame:
    return sales.today_kpis(
        _items(spark, root, as_of, sales.DAY_BACK), instants(spark, as_of), settings, on_whole_minutes(as_of)
    )


def run_today_kpis_by_platform(spark: SparkSession, root: str, as_of=None, settings: Settings = DEFAULT) -> DataFrame:
    return sales.today_kpis_by_platform(
        _items(spark, root, as_of, sales.DAY_BACK), instants(spark, as_of), settings, on_whole_minutes(as_of)
    )


def run_month_to_date(spark: SparkSession, root: str, as_of=None, settings: Settings = DEFAULT) -> DataFrame:
    return sales.month_to_date(
        _items(spark, root, as_of, sales.MONTH_BACK), instants(spark, as_of), settings, on_whole_minutes(as_of)
    )


def run_intraday_share(spark: SparkSession, root: str, as_of=None, settings: Settings = DEFAULT) -> DataFrame:
    return sales.intraday_share(
        _items(spark, root, as_of, sales.pacing_back(settings)), instants(spark, as_of), settings, on_whole_minutes(as_of)
    )


def run_top_seller(spark: SparkSession, root: str, as_of=None, settings: Settings = DEFAULT) -> DataFrame:
    items = _items(spark, root, as_of, sales.DAY_BACK)
    products = Warehouse(spark, root).products
    return sales.top_seller(items, products, instants(spark, as_of), settings, on_whole_minutes(as_of))


def run_day_plan(spark: SparkSession, root: str, as_of=None, settings: Settings = DEFAULT) -> DataFrame:
    return sales.day_plan(Warehouse(spark, root).revenue_plan, instants(spark, as_of), settings)


def run_month_plan(spark: SparkSession, root: str, as_of=None, settings: Settings = DEFAULT) -> DataFrame:
    return sales.month_plan(Warehouse(spark, root).revenue_plan, instants(spark, as_of), settings)


def run_kpi_snapshot(spark: SparkSession, root: str, as_of=None, settings: Settings = DEFAULT) -> DataFrame:
    wh = Warehouse(spark, root)
    items = _items(spark, root, as_of, max(sales.MONTH_BACK, sales.pacing_back(settings)))
    return sales.kpi_snapshot(
        items, wh.products, wh.revenue_plan, instants(spark, as_of), settings, on_whole_minutes(as_of),
        recent=_items(spark, root, as_of, sales.DAY_BACK),
    )


def run_expected_revenue(spark: SparkSession, root: str, as_of=None, settings: Settings = DEFAULT) -> DataFrame:
    return run_kpi_snapshot(spark, root, as_of, settings).select(
        "as_of", "expected_revenue", "expected_month_revenue"
    )


def run_progress_bands(spark: SparkSession, root: str, as_of=None, settings: Settings = DEFAULT) -> DataFrame:
    return run_kpi_snapshot(spark, root, as_of, settings).select(
        "as_of", "progress_pct", "month_progress_pct", "attainment_pct", "day_band", "month_band"
    )


def run_order_gap(spark: SparkSession, root: str, as_of=None, settings: Settings = DEFAULT) -> DataFrame:
    items = _items(spark, root, as_of, sales.DAY_BACK)
    return sales.order_gap(items, instants(spark, as_of), settings, on_whole_minutes(as_of))


HISTORY_START = dt.datetime(2024, 1, 1, 0, 0)
HISTORY_END = dt.datetime(2024, 3, 31, 23, 0)


def kpi_history(
    spark: SparkSession,
    root: str,
    out_path: str | None = None,
    start: dt.datetime = HISTORY_START,
    end: dt.datetime = HISTORY_END,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Backfill the pacing record at every whole hour from ``start`` to ``end``.

    All instants are evaluated by one job and written as a table partitioned by
    business date (under the checkpoint root unless ``out_path`` is given); the
    written table is returned, so readers never recompute the backfill.
    """
    wh = Warehouse(spark, root)
    items = sales.lines_for_instants(
        wh.order_items, start, end, max(sales.MONTH_BACK, sales.pacing_back(settings))
    )
    snap = sales.kpi_snapshot(
        items, wh.products, wh.revenue_plan, hourly_instants(spark, start, end), settings,
        whole_minutes=True,
    )
    path = out_path or fresh_path(spark, "kpi_history")
    snap.repartition("business_date").write.mode("overwrite").partitionBy("business_date").parquet(path)
    written = spark.read.parquet(path)
    return written.select(*sales.SNAPSHOT_COLUMNS)


def run_kpi_report(spark: SparkSession, root: str, as_of=None, settings: Settings = DEFAULT) -> DataFrame:
    from pacewatch.operators.reports import kpi_report

    return kpi_report(run_kpi_snapshot(spark, root, as_of, settings), settings)


def run_sales_day_close(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    wh = Warehouse(spark, root)
    return sales.sales_day_close(wh.order_items, wh.revenue_plan, settings)


def run_forecast_accuracy(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Compare the pacing record at every whole hour of the history with what was forecast."""
    return sales.forecast_accuracy(kpi_history(spark, root, settings=settings), settings)
