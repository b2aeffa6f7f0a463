import datetime as dt
import tempfile

from pacewatch import schemas
from pacewatch.functions import ranking
from pacewatch.operators import cooldown, freshness, workload
from pacewatch.session import instants
from pyspark.sql import functions as F
from rows import naive, ts


def _events(spark, rows):
    return spark.createDataFrame(rows, schemas.ERROR_EVENTS)


def test_long_running_threshold_is_strict(spark):
    log = spark.createDataFrame([
        (1, ts("2024-01-01 10:00:00"), "c1", "u", ts("2024-01-01 09:00:00"), 600_000_000, "Running", "q"),
        (2, ts("2024-01-01 10:00:00"), "c1", "u", ts("2024-01-01 09:00:00"), 600_000_001, "Running", "q"),
        (3, ts("2024-01-01 10:00:00"), "c1", "u", ts("2024-01-01 09:00:00"), 900_000_000, "running", "q"),
        (4, ts("2024-01-01 10:05:00"), "c1", None, ts("2024-01-01 09:00:00"), 1, "Done", None),
    ], schemas.QUERY_LOG)
    assert [r.pid for r in workload.long_running(log).collect()] == [2]
    counts = {r.captured_at: r.running_over for r in workload.long_running_count(log).collect()}
    assert counts == {naive("2024-01-01 10:00:00"): 1, naive("2024-01-01 10:05:00"): 0}
    digest = {r.captured_at: r.digest for r in workload.long_query_digest(log).collect()}
    assert digest[naive("2024-01-01 10:05:00")] == "—"
    assert digest[naive("2024-01-01 10:00:00")] == "• `pid:2` (u, 10.0m) — q"


def test_cooldown_keeps_0_31_62(spark):
    base = ts("2024-01-01 10:00:00")
    rows = [(i, "s", "long_query", 1, base + dt.timedelta(minutes=m), None)
            for i, m in enumerate([0, 20, 30, 31, 50, 61, 62])]
    rows.append((7, "s", "long_query", 1, base + dt.timedelta(minutes=31), None))  # a copy of minute 31
    out = cooldown.cooldown(_events(spark, rows), ["scope", "error_type"])
    kept = sorted(int((r.ts - naive("2024-01-01 10:00:00")).total_seconds() // 60) for r in out.collect())
    assert kept == [0, 31, 62]
    again = cooldown.cooldown(out, ["scope", "error_type"])
    assert sorted(r.id for r in again.collect()) == sorted(r.id for r in out.collect())


def test_cooldown_equals_a_sequential_loop_across_days(spark):
    import random

    rng = random.Random(3)
    base = ts("2024-01-01 00:00:00")
    rows, t = [], base
    for i in range(600):
        t = t + dt.timedelta(seconds=rng.choice([5, 60, 900, 1799, 1800, 1801, 7200, 40000]))
        rows.append((i, rng.choice(["a", "b"]), "refresh_delay", 1, t, None))
    out = {r.id for r in cooldown.cooldown(_events(spark, rows), ["scope", "error_type"]).collect()}
    want, last = set(), {}
    for r in sorted(rows, key=lambda r: (r[4].replace(microsecond=0), r[0])):
        k, sec = r[1], r[4].replace(microsecond=0)
        if k not in last or sec > last[k] + dt.timedelta(minutes=30):
            want.add(r[0])
            last[k] = sec
    assert out == want


def test_freshness_same_utc_day_rule(spark):
    loads = spark.createDataFrame([
        (1, "late", ts("2024-01-01 23:59:00"), 1),
        (2, "fresh", ts("2024-01-02 00:01:00"), 1),
        (3, "never", None, 1),
        (4, "future", ts("2024-01-03 05:00:00"), 1),
    ], schemas.LOAD_LOG)
    at = instants(spark, [ts("2024-01-02 00:01:00"), ts("2024-01-02 23:59:00")])
    status = freshness.freshness_status(freshness.last_refresh(loads, at))
    got = {(r.as_of.strftime("%H:%M"), r.dataset): r.status for r in status.collect()}
    assert got[("00:01", "late")] == "warning"
    assert got[("23:59", "fresh")] == "success"
    assert got[("00:01", "never")] == "error"
    assert got[("23:59", "future")] == "error"  # a load after the instant is not seen


def test_ranks_are_counted_over_ranges(spark):
    # A third of the users are equally active; the rest spread.
    users = spark.range(20_000).selectExpr("concat('u', id) AS username", "if(id % 3 = 0, 1, id % 50) AS logins")
    order = [F.col("logins").desc(), F.col("username").asc()]
    ranked = ranking.with_rank(users.repartition(16), order)
    expected = sorted(users.collect(), key=lambda r: (-r.logins, r.username))
    assert [r.username for r in sorted(ranked.collect(), key=lambda r: r["rank"])] == [r.username for r in expected]
    assert [r["rank"] for r in ranked.orderBy("rank").collect()] == list(range(1, 20_001))
    assert ranking.with_rank(users.limit(0), order).count() == 0


def test_cooldown_keeps_rows_with_a_missing_key(spark):
    base = ts("2024-01-01 10:00:00")
    rows = [(i, None, "long_query", 1, base + dt.timedelta(minutes=m), None) for i, m in enumerate([0, 10, 45])]
    out = cooldown.cooldown(_events(spark, rows), ["scope", "error_type"])
    assert sorted(r.id for r in out.collect()) == [0, 2]
