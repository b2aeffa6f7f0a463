import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from pacewatch import schemas
from pacewatch.functions.time import reporting_periods
from pacewatch.operators import alerts, cooldown, sales
from pacewatch.session import checkpoint_root, instants
from pacewatch.settings import Settings
from pacewatch.streaming import jobs, revenue
from rows import item, order_items, ts


def _folders():
    base = tempfile.mkdtemp(prefix="stream-")
    return [os.path.join(base, p) for p in ("landing", "checkpoint", "table")]


def _land(df, landing, i):
    df.write.mode("overwrite").parquet(f"{landing}/chunk={i:04d}")


def _error_rows(n=300, seed=5):
    rng = random.Random(seed)
    base = ts("2024-01-01 00:00:00")
    rows = []
    for i in range(n):
        t = base + dt.timedelta(seconds=rng.randrange(0, 3 * 86400))
        rows.append((i, rng.choice(["a", "b"]), rng.choice(["long_query", "refresh_delay"]), 1, t, None))
    rows.sort(key=lambda r: r[4])
    # Arrival order: every row may be up to two hours late.
    return sorted(rows, key=lambda r: r[4] + dt.timedelta(seconds=rng.randrange(0, 7200)))


def test_stream_cooldown_equals_batch_across_restarts(spark):
    landing, checkpoint, table = _folders()
    rows = _error_rows()
    chunks = [rows[i:i + 100] for i in range(0, len(rows), 100)]
    # A made-up marker row far in the future moves the watermark past every real row.
    chunks.append([(9999, "~end~", "marker", 0, ts("2100-01-01 00:00:00"), None)])
    for i, chunk in enumerate(chunks):
        _land(spark.createDataFrame(chunk, schemas.ERROR_EVENTS), landing, i)
        jobs.stream_error_cooldown(spark, landing, checkpoint, table, files_per_batch=None)
    # A restart with nothing new emits nothing twice.
    jobs.stream_error_cooldown(spark, landing, checkpoint, table, files_per_batch=None)
    streamed = sorted(r.id for r in jobs.read_error_cooldown(spark, table).collect())
    batch = cooldown.cooldown(spark.createDataFrame(rows, schemas.ERROR_EVENTS), ["scope", "error_type"])
    assert streamed == sorted(r.id for r in batch.collect())


def test_stream_alerts_equal_batch(spark):
    landing, checkpoint, outbox = _folders()
    rng = random.Random(11)
    base = ts("2024-01-01 00:00:00")
    ticks = []
    for i in range(240):
        t = base + dt.timedelta(minutes=5 * i, seconds=rng.randrange(0, 60))
        ticks.append((rng.choice(["x", "y"]), t, 10, rng.choice([0, 1, 1, 2]),
                      t - dt.timedelta(minutes=rng.choice([1, 2000])), rng.choice([0, 0, 3]), None))
    arrival = sorted(ticks, key=lambda r: r[1] + dt.timedelta(minutes=rng.randrange(0, 120)))
    chunks = [arrival[i:i + 80] for i in range(0, len(arrival), 80)]
    chunks.append([("~end~", ts("2100-01-01 00:00:00"), 10, 1, None, 0, None)])  # made-up marker row
    for i, chunk in enumerate(chunks):
        _land(spark.createDataFrame(chunk, schemas.HEALTH_TICKS), landing, i)
        jobs.stream_alert_dedup(spark, landing, checkpoint, outbox, f"{outbox}-messages", files_per_batch=None)
    streamed = sorted((r.scope, r.ts) for r in jobs.read_alerts(spark, outbox).collect())
    batch = alerts.alert_dedup(spark.createDataFrame(ticks, schemas.HEALTH_TICKS))
    assert streamed == sorted((r.scope, r.ts) for r in batch.collect())


def test_stream_sales_counts_late_lines(spark):
    landing, checkpoint, table = _folders()
    first = [item(1, "2024-01-10 10:00:00", price="10"), item(2, "2024-01-12 10:00:00", price="5")]
    late = [item(3, "2024-01-10 11:00:00", price="20", payment="boleto")]  # lands two days later
    _land(order_items(spark, first), landing, 0)
    jobs.stream_sales_kpis(spark, landing, checkpoint, table, files_per_batch=None)
    _land(order_items(spark, late), landing, 1)
    jobs.stream_sales_kpis(spark, landing, checkpoint, table, files_per_batch=None)
    got = {str(r.day): (r.revenue, r.lines) for r in jobs.read_sales_kpis(spark, table).collect()}
    assert got == {"2024-01-10": (23.0, 2), "2024-01-12": (5.0, 1)}


def test_stream_freshness(spark):
    landing, checkpoint, table = _folders()
    loads = [(1, "d", ts("2024-01-01 10:00:30"), 1), (2, "d", None, 1), (3, "e", None, 1)]
    _land(spark.createDataFrame(loads, schemas.LOAD_LOG), landing, 0)
    jobs.stream_freshness(spark, landing, checkpoint, table, files_per_batch=None)
    got = {r.dataset: (r.last_refresh, r.loads) for r in jobs.read_freshness(spark, table).collect()}
    assert got == {"d": (dt.datetime(2024, 1, 1, 10, 0), 2), "e": (None, 1)}
    assert jobs.read_freshness(spark, table).filter(F.col("dataset") == "e").count() == 1
    _land(spark.createDataFrame([(4, "e", ts("2024-01-03 08:00:10"), 1)], schemas.LOAD_LOG), landing, 1)
    jobs.stream_freshness(spark, landing, checkpoint, table, files_per_batch=None)
    # The stored table holds one row per dataset, however many batches arrive.
    assert sorted((r.dataset, r.last_refresh, r.loads) for r in spark.read.parquet(table).collect()) == [
        ("d", dt.datetime(2024, 1, 1, 10, 0), 2), ("e", dt.datetime(2024, 1, 3, 8, 0), 2),
    ]


def test_freshness_of_many_datasets_is_kept_by_several_tasks(spark):
    landing, checkpoint, table = _folders()
    loads = [(i, f"d{i % 100}", ts("2024-01-01 10:00:00"), 1) for i in range(300)]
    _land(spark.createDataFrame(loads, schemas.LOAD_LOG), landing, 0)
    jobs.stream_freshness(spark, landing, checkpoint, table, files_per_batch=None)
    assert {r.loads for r in jobs.read_freshness(spark, table).collect()} == {3}
    assert jobs.read_freshness(spark, table).count() == 100
    assert spark.read.parquet(table).select(F.input_file_name()).distinct().count() > 1


def test_events_exactly_as_late_as_promised_are_judged(spark):
    landing, checkpoint, table = _folders()
    late, end = ts("2024-01-01 09:00:00"), ts("2100-01-01 00:00:00")
    parts = [[("a", ts("2024-01-01 12:00:00"))], [("b", late)], [("~end~", end)]]  # a made-up marker row ends it
    for i, part in enumerate(parts):
        _land(spark.createDataFrame([(i, s, "long_query", 1, t, None) for s, t in part], schemas.ERROR_EVENTS), landing, i)
        jobs.stream_error_cooldown(spark, landing, checkpoint, table, files_per_batch=None)
    assert sorted(r.scope for r in jobs.read_error_cooldown(spark, table).collect()) == ["a", "b"]

    landing, checkpoint, table = _folders()
    for i, part in enumerate(parts):
        _land(spark.createDataFrame([(s, t, 10, 1, None, 0, None) for s, t in part], schemas.HEALTH_TICKS), landing, i)
        jobs.stream_alert_dedup(spark, landing, checkpoint, table, f"{table}-messages", files_per_batch=None)
    assert sorted(r.scope for r in jobs.read_alerts(spark, table).collect()) == ["a", "b"]


def test_messages_of_a_date_are_stored_together(spark):
    landing, checkpoint, table = _folders()
    start = ts("2024-01-01 00:00:00")
    ticks = [(f"s{k % 9}", start + dt.timedelta(minutes=20 * k), 10, 1, None, 0, None) for k in range(216)]
    for i, part in enumerate([ticks, [("~end~", ts("2100-01-01 00:00:00"), 10, 1, None, 0, None)]]):  # a made-up marker row
        _land(spark.createDataFrame(part, schemas.HEALTH_TICKS), landing, i)
        jobs.stream_alert_dedup(spark, landing, checkpoint, table, f"{table}-messages", files_per_batch=None)
    messages = spark.read.parquet(f"{table}-messages")
    assert messages.count() == len(ticks)
    # Each of the two landings adds at most one file to a date, however many tasks judge its observations.
    files = messages.select("date", F.input_file_name().alias("file")).distinct().groupBy("date").count()
    assert all(r["count"] <= 2 for r in files.collect())


def test_messages_are_written_only_to_the_outbox(spark):
    landing, checkpoint, table = _folders()
    outbox, staged = f"{table}-messages", os.path.join(checkpoint_root(spark), "messages")
    copies = lambda: set(os.listdir(staged)) if os.path.exists(staged) else set()
    before, start = copies(), ts("2024-01-01 00:00:00")
    healthy = [("a", start, 10, 0, start, 0, None)]
    _land(spark.createDataFrame(healthy, schemas.HEALTH_TICKS), landing, 0)
    jobs.stream_alert_dedup(spark, landing, checkpoint, table, outbox, files_per_batch=None)
    # Without any alert, there is an empty outbox.
    assert spark.read.schema("scope string, ts timestamp").parquet(outbox).count() == 0
    for i in (1, 2):
        ticks = [("a", start + dt.timedelta(days=i, hours=k), 10, 1, None, 0, None) for k in range(3)] * 2
        _land(spark.createDataFrame(ticks, schemas.HEALTH_TICKS), landing, i)
        jobs.stream_alert_dedup(spark, landing, checkpoint, table, outbox, files_per_batch=None)
    assert copies() == before
    # A stream that starts anew over the same observations delivers nothing twice.
    jobs.stream_alert_dedup(spark, landing, f"{checkpoint}-anew", f"{table}-anew", outbox, files_per_batch=None)
    alerts_found = sorted((r.scope, r.ts) for r in jobs.read_alerts(spark, table).collect())
    assert len(alerts_found) >= 3
    assert sorted((r.scope, r.ts) for r in spark.read.parquet(outbox).collect()) == alerts_found


def test_alert_state_ends_with_its_bucket(spark):
    landing, checkpoint, table = _folders()
    start = ts("2024-01-01 00:00:00")
    for i in range(3):
        ticks = [("a", start + dt.timedelta(days=10 * i, hours=k), 10, 1, None, 0, None) for k in range(240)]
        _land(spark.createDataFrame(ticks, schemas.HEALTH_TICKS), landing, i)
        jobs.stream_alert_dedup(spark, landing, checkpoint, table, f"{table}-messages", files_per_batch=None)
    # Only buckets within the promised lateness of the latest tick keep state.
    assert spark.read.format("statestore").load(checkpoint).count() <= 4
    assert jobs.read_alerts(spark, table).count() >= 3 * 240 - 4


def test_trailing_hour_equals_the_daily_measures(spark, tmp_path):
    """Lines around midnight and its grace, repeated, without an amount, in any order of arrival."""
    r = random.Random(4)
    start = ts("2024-01-10 00:00:00")
    times = [start + dt.timedelta(seconds=r.choice([0, 7, 30]), minutes=r.choice([r.randrange(0, 300), r.randrange(1400, 1700)]))
             for _ in range(40)]
    lines = [
        item(k, t.strftime("%Y-%m-%d %H:%M:%S"), price=r.choice(["10.5", "3", None]), payment=r.choice(["boleto", "card"]))
        for k, t in enumerate(times)
    ]
    lines += lines[:3]
    folders = [str(tmp_path / name) for name in ("landing", "checkpoint", "table")]
    for i in range(2):
        _land(order_items(spark, lines[i::2]), folders[0], i)
        revenue.stream_last_hour_revenue(spark, *folders, files_per_batch=None)
    found = {row.as_of: (round(row.last_hour_revenue, 6), row.lines) for row in revenue.read_last_hour_revenue(spark, folders[2]).collect()}
    minutes = instants(spark, [start + dt.timedelta(minutes=k) for k in range(0, 1800)])
    expected = sales.today_kpis(order_items(spark, lines), minutes, whole_minutes=True).collect()
    assert {k: v[0] for k, v in found.items() if v[0]} == {
        row.as_of: round(row.last_hour_revenue, 6) for row in expected if row.last_hour_revenue
    }
    counted = {}
    for at in (start + dt.timedelta(minutes=k) for k in range(0, 1800)):
        local = at - dt.timedelta(hours=3)  # the zone's offset on these days
        grace = local.minute + 1 if local.hour == 0 and local.minute < 30 else 0
        hour = at - dt.timedelta(minutes=60 + grace)
        day = (local - dt.timedelta(minutes=grace)).date()
        counted[at.replace(tzinfo=None)] = sum(hour < line[2] <= at and line[2].date() == day for line in lines if line[12] == "web")
    assert {k: v[1] for k, v in found.items()} == {k: n for k, n in counted.items() if n}


@pytest.mark.parametrize("zone", ["America/Sao_Paulo", "UTC", "Asia/Kolkata"])
def test_trailing_hours_equal_sums_over_pairs(spark, zone):
    """Minutes around local midnight, after gaps, without an amount, or without a day."""
    settings = Settings(business_zone=zone)
    r = random.Random(9)
    start = ts("2024-01-10 00:00:00")
    at = sorted({start + dt.timedelta(minutes=r.choice([r.randrange(0, 240), r.randrange(1080, 1680), r.randrange(2700, 2900)])) for _ in range(90)})
    rows = [(t.date(), t, r.choice([None, 0, 1_000_000, -250_000, 7]), r.randrange(1, 4)) for t in at]
    # A line of the last seconds of a day counts for that day from the next midnight on.
    rows += [(start.date(), start + dt.timedelta(days=1), 3_000_000, 2), (None, None, 5, 1)]
    sums = spark.createDataFrame(list({row[:2]: row for row in rows}.values()), "day date, minute timestamp, wg bigint, lines bigint")
    found = revenue.trailing_hours(sums, settings)

    minutes = instants(spark, [start + dt.timedelta(minutes=k) for k in range(-100, 3100)])
    pairs = reporting_periods(minutes, settings).join(
        sums, (F.col("day") == F.col("business_date")) & (F.col("minute") > F.col("hour_start")) & (F.col("minute") <= F.col("as_of"))
    )
    expected = pairs.groupBy("as_of").agg(
        sales.money_or_zero(F.sum("wg"), sales.weighted_scale(settings)).alias("last_hour_revenue"), F.sum("lines").alias("lines")
    )
    assert sorted(found.collect()) == sorted(expected.collect()) != []


def test_trailing_hours_read_the_minutes_once(spark, tmp_path):
    path = str(tmp_path / "minutes")
    rows = [(dt.date(2024, 1, 10), ts("2024-01-10 12:00:00"), 5, 1)]
    spark.createDataFrame(rows, "day date, minute timestamp, wg bigint, lines bigint").write.parquet(path)
    plan = revenue.trailing_hours(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan
