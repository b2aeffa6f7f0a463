"""Rows at the edges of days, seconds, number styles and time formats."""

import datetime as dt
import os
import random
import tempfile
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from compare import data_dir
from pacewatch import schemas
from pacewatch.operators import alerts, cooldown, freshness, reports, sales
from pacewatch.plans import health, operations
from pacewatch.plans import sales as sales_plans
from pacewatch.session import if_exists, instants
from pacewatch.settings import DEFAULT
from pacewatch.sources import api
from pacewatch.streaming import jobs
from rows import item, naive, order_items, ts


def accepted(spark, times):
    rows = [(i, "s", "refresh_delay", 1, t, None) for i, t in enumerate(times)]
    return sorted(r.id for r in cooldown.cooldown(spark.createDataFrame(rows, schemas.ERROR_EVENTS), ["scope", "error_type"]).collect())


def test_cooldown_over_midnight(spark):
    assert accepted(spark, [ts("2024-01-01 23:50:00"), ts("2024-01-02 00:05:00")]) == [0]
    later = [ts("2024-01-01 23:50:00"), ts("2024-01-02 00:05:00"), ts("2024-01-03 00:01:00")]
    assert accepted(spark, later) == [0, 2]


def test_cooldown_of_a_hot_key(spark):
    rng = random.Random(8)
    start = ts("2024-01-01 22:00:00")
    times = [start + dt.timedelta(seconds=rng.randrange(0, 4 * 3600)) for _ in range(20_000)]
    want, last = [], None
    for second, i in sorted((t, i) for i, t in enumerate(times)):
        if last is None or second > last + dt.timedelta(minutes=30):
            want.append(i)
            last = second
    assert accepted(spark, times) == sorted(want)


def test_incidents_respect_the_stored_history(spark):
    path = os.path.join(tempfile.mkdtemp(), "incidents")
    tick = lambda t: ("c", ts(t), 10, 1, ts(t), 0, None)
    early = spark.createDataFrame([tick("2024-01-01 23:50:00")], schemas.HEALTH_TICKS)
    both = early.union(spark.createDataFrame([tick("2024-01-02 00:05:00"), tick("2024-01-02 00:21:00")], schemas.HEALTH_TICKS))
    assert health.append_incidents(spark, early, path, DEFAULT).count() == 1
    for _ in range(2):
        kept = health.append_incidents(spark, both, path, DEFAULT).collect()
        assert sorted(r.ts for r in kept) == [naive("2024-01-01 23:50:00"), naive("2024-01-02 00:21:00")]


def test_datasets_with_only_later_loads_stay_listed(spark):
    loads = [(1, "a", ts("2024-01-01 12:00:00"), 1), (2, "late", ts("2024-02-01 00:00:00"), 1)]
    log = spark.createDataFrame(loads, schemas.LOAD_LOG)
    at = ts("2024-01-01 18:00:00")
    refresh = freshness.last_refresh(log, instants(spark, at), at)
    status = {r.dataset: (r.last_refresh, r.status) for r in freshness.freshness_status(refresh).collect()}
    assert status == {"a": (naive("2024-01-01 12:00:00"), "success"), "late": (None, "error")}
    aged = {r.dataset: r.status for r in freshness.freshness_status(refresh, max_age_min=180).collect()}
    assert aged == {"a": "warning", "late": "error"}


@pytest.mark.parametrize("text, instant", [
    ("2024-01-02T03:04:05.123456789Z", "2024-01-02 03:04:05.123456"),
    ("2024-01-02T03:04:05.1234567-03", "2024-01-02 06:04:05.123456"),
    ("2024-01-02T03:04-0300", "2024-01-02 06:04:00"),
    ("2024-01-02T03:04:05+05:30", "2024-01-01 21:34:05"),
    ("2024-01-02T03:04:05.5Z", "2024-01-02 03:04:05.5"),
    ("2024-01-02T03:04:05", None), ("2024-13-02T03:04:05Z", None), ("yesterday", None), (None, None),
])
def test_iso_instants(spark, text, instant):
    found = spark.createDataFrame([(text,)], "t string").select(api.parse_instant(F.col("t")).alias("at")).first().at
    assert found == (instant and dt.datetime.fromisoformat(instant.ljust(26, "0") if "." in instant else instant))


def test_percentages_round_the_double_itself(spark):
    frame = spark.createDataFrame([(12.35,), (1.05,), (1234.25,)], "x double")
    assert [r[0] for r in frame.select(reports.one_decimal_pct(F.col("x"))).collect()] == ["12.3%", "1.1%", "1234.2%"]


def test_error_types_keep_their_spaces_in_csv(spark):
    root = tempfile.mkdtemp()
    rows = [(i, "s", kind, 1, ts("2024-03-20 10:00:00"), None) for i, kind in enumerate(["a ", "a", " a"])]
    spark.createDataFrame(rows, schemas.ERROR_EVENTS).write.parquet(f"{root}/error_events.parquet")
    assert sorted(r.error_type for r in operations.error_counts_csv(spark, root).collect()) == [" a", "a", "a "]


def test_money_and_fine_weights_are_exact(spark):
    settings = replace(DEFAULT, payment_weights=(("boleto", "0.655"),))
    items = order_items(spark, [
        item(1, "2024-01-24 10:00:00", price="10", payment="boleto"), item(2, "2024-01-24 10:00:00", price="99999999999999.9999", solid=1),
    ])
    units = items.select("order_item_id", sales.amount_units("price_to_pay").alias("u")).collect()
    assert {r.order_item_id: r.u for r in units} == {1: 100_000, 2: 999_999_999_999_999_999}
    small = items.filter("order_item_id = 1")
    assert sales.today_kpis(small, instants(spark, ts("2024-01-24 18:00:00")), settings).first().today_revenue == 6.55
    assert sales.weighted_amounts(small, settings).first().weight == 0.655
    assert Decimal(sales.weight_scale(settings)) == 1000


def test_wrong_declaration_of_whole_minutes_fails(spark):
    items = order_items(spark, [item(1, "2024-01-24 10:00:00")])
    with pytest.raises(PySparkException, match="whole_minutes"):
        sales.today_kpis(items, instants(spark, ts("2024-01-24 18:00:30")), whole_minutes=True).collect()


@pytest.mark.parametrize("job, first_day", [
    (sales_plans.run_today_kpis, "2024-03-18"), (sales_plans.run_order_gap, "2024-03-18"),
    (sales_plans.run_top_seller, "2024-03-18"), (sales_plans.run_month_to_date, "2024-02-16"),
    (sales_plans.run_intraday_share, "2024-02-05"),
])
def test_sales_measures_read_only_their_days(spark, job, first_day):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "created_at#" in plan and f">= {first_day} 00:00:00" in plan


def test_stream_judges_whole_seconds_together(spark):
    base = tempfile.mkdtemp()
    event = lambda i, t: (i, "s", "refresh_delay", 1, ts(t), None)
    # The second event moves the watermark into the middle of the second that holds ids 5 and 3.
    parts = [
        [event(5, "2024-01-01 10:00:00.200"), event(9, "2024-01-01 13:00:00.500")],
        [event(3, "2024-01-01 10:00:00.700")], [event(1, "2100-01-01 00:00:00")],
    ]
    for i, part in enumerate(parts):
        spark.createDataFrame(part, schemas.ERROR_EVENTS).write.parquet(f"{base}/landing/part={i}")
        jobs.stream_error_cooldown(spark, f"{base}/landing", f"{base}/checkpoint", f"{base}/table", files_per_batch=None)
    assert sorted(r.id for r in jobs.read_error_cooldown(spark, f"{base}/table").collect()) == [3, 9]


def test_streamed_alerts_reach_the_outbox(spark):
    base = tempfile.mkdtemp()
    ticks = [("c", ts(f"2024-01-01 10:{m:02d}:00"), 10, 1, ts("2024-01-01 09:00:00"), 0, None) for m in (0, 5, 20)]
    for i, part in enumerate([ticks, [("c", ts("2100-01-01 00:00:00"), 10, 1, None, 0, None)]]):  # made-up marker row
        spark.createDataFrame(part, schemas.HEALTH_TICKS).write.parquet(f"{base}/landing/part={i}")
        jobs.stream_alert_dedup(
            spark, f"{base}/landing", f"{base}/checkpoint", f"{base}/table", f"{base}/outbox", files_per_batch=None
        )
    sent = spark.read.parquet(f"{base}/outbox")
    want = alerts.alert_payload(alerts.alert_dedup(spark.createDataFrame(ticks, schemas.HEALTH_TICKS)))
    assert sorted((r.ts, r.blocks) for r in sent.collect()) == sorted((r.ts, r.blocks) for r in want.collect())


def test_streamed_freshness_keeps_an_empty_dataset_name(spark):
    base = tempfile.mkdtemp()
    for i, hour in enumerate((10, 11)):
        part = [(i, "", ts(f"2024-01-01 {hour}:00:00"), 1)]
        spark.createDataFrame(part, schemas.LOAD_LOG).write.parquet(f"{base}/landing/part={i}")
        jobs.stream_freshness(spark, f"{base}/landing", f"{base}/checkpoint", f"{base}/table", files_per_batch=None)
    assert [tuple(r) for r in jobs.read_freshness(spark, f"{base}/table").collect()] == [("", naive("2024-01-01 11:00:00"), 2)]


def test_only_a_missing_path_counts_as_empty(spark):
    path = os.path.join(tempfile.mkdtemp(), "none")
    assert if_exists(lambda: spark.read.schema("a int").parquet(path)) is None
    with pytest.raises(PySparkException):
        if_exists(lambda: spark.range(1).select("missing"))


def test_backfill_replays_without_appending(spark):
    path = tempfile.mkdtemp()
    first = sorted(map(tuple, health.monitoring_backfill(spark, data_dir("sf0.001"), path).collect()))
    counts = [spark.read.parquet(f"{path}/{name}").count() for name in ("outbox", "incidents")]
    assert first == sorted(map(tuple, health.monitoring_backfill(spark, data_dir("sf0.001"), path).collect()))
    assert counts == [spark.read.parquet(f"{path}/{name}").count() for name in ("outbox", "incidents")]


def test_forecast_errors_per_local_hour(spark):
    history = spark.createDataFrame([
        (ts("2024-01-02 15:00:00"), dt.date(2024, 1, 2), 110.0, 100.0, 200.0, 0.5),
        (ts("2024-01-03 15:00:00"), dt.date(2024, 1, 3), 90.0, 100.0, 200.0, 0.5),
        (ts("2024-01-03 16:00:00"), dt.date(2024, 1, 3), 90.0, 0.0, 200.0, 0.0),
    ], "as_of timestamp, business_date date, today_revenue double, expected_revenue double, today_plan double, expected_share double")
    assert [tuple(r) for r in sales.forecast_accuracy(history).collect()] == [(12, 2, 0.0, 5.0, dt.date(2024, 1, 2))]
