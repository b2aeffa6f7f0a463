"""Plan shape: filters reach the scan, columns are pruned, and Python runs only where needed."""

import re

from compare import data_dir
from pacewatch.plans import health, operations, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_window_filter_is_pushed_to_the_scan(spark):
    plan = _plan(operations.run_error_counts(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan
    assert "ReadSchema: struct<error_type:string,ts:timestamp>" in plan


def test_sales_plan_stays_in_the_jvm(spark):
    plan = _plan(sales.run_kpi_snapshot(spark, data_dir("sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    # The scan of the fact table reads only the columns the measures use.
    assert "loaded_at" not in plan.split("order_items.parquet")[1].split("\n")[2]


def test_health_overview_prunes_the_responses(spark):
    plan = _plan(health.run_health_overview(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<response_id:bigint,kind:string,fetched_at:timestamp,status_code:int,body:string>" in plan


def test_snapshot_scan_reads_only_the_needed_time_range(spark):
    plan = _plan(sales.run_kpi_snapshot(spark, data_dir("sf0.001")))
    scans = [line for line in plan.split("\n") if "order_items.parquet" in line]
    assert scans
    for line in scans:
        pushed = line[line.index("PushedFilters"):]
        # Six pacing weeks plus two days before 2024-03-20 18:00, up to the instant; the top
        # seller, which alone needs the sku, reads two days.
        first_day = "2024-03-18" if "sku:" in pushed else "2024-02-05"
        assert f"GreaterThanOrEqual(created_at,{first_day} 00:00:00.0)" in pushed
        assert "LessThanOrEqual(cre" in pushed


def test_health_overview_scans_stop_at_the_instant(spark):
    plan = health.run_health_overview(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    for column in ("captured_at", "etl_load_date", "fetched_at", "created_at"):
        assert re.search(rf"{column}#\d+ <= 2024-03-20 18:00:00", plan)
