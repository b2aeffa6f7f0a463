import datetime as dt

from pyspark.sql import functions as F

from pacewatch import schemas
from pacewatch.operators import reports, tickets, workload
from rows import ts


def test_report_number_styles(spark):
    df = spark.createDataFrame([(1234567.4, 1234567.0, 0.25, 0.125, 2.5)], "a double, b double, c double, d double, e double")
    row = df.select(
        reports.brl(F.col("a")).alias("money"),
        reports.thousands_k(F.col("b")).alias("k"),
        reports.one_decimal_pct(F.col("c")).alias("quarter"),
        reports.one_decimal_pct(100.0 * F.col("d")).alias("pct"),
        reports.brl(F.col("e")).alias("half"),
    ).collect()[0]
    assert row.money == "R$ 1.234.567"
    assert row.k == "1.234,6k"
    assert row.quarter == "0.2%"  # half to even on the exact value, as in Python
    assert row.pct == "12.5%"
    assert row.half == "R$ 2"


def test_digest_lists_five_queries_on_single_lines(spark):
    t = ts("2024-01-01 10:00:00")
    rows = [(p, t, "c", None if p == 1 else "u", t, 600_000_000 + p * 6_000_000, "Running", "  select\n 1\r\n from x  ")
            for p in range(1, 8)]
    digest = workload.long_query_digest(spark.createDataFrame(rows, schemas.QUERY_LOG)).collect()[0].digest
    lines = digest.split("\n")
    assert len(lines) == 5
    assert lines[0] == "• `pid:7` (u, 10.7m) — select  1  from x"
    assert "pid:1" not in digest


def test_recent_tickets_put_unknown_update_times_last(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("B", "DW", "To Do", "s", None, "x", base, base), ("A", "DW", "To Do", "s", None, "y", None, base),
            ("C", "DW", "To Do", "s", None, "z", base, base)]
    df = spark.createDataFrame(
        rows, "key string, project string, status_category string, status string, assignee string, "
              "summary string, updated_at timestamp, fetched_at timestamp")
    out = [(r.rank, r.key) for r in tickets.recent_tickets(df, 2).collect()]
    assert out == [(1, "B"), (2, "C")]
