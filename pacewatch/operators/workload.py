"""Long-running warehouse queries, from polled snapshots of the query log.

A snapshot is one poll of one cluster, ``(cluster, captured_at)``.  All operators
group or rank within snapshots, which are small and many, so they partition well;
counting is a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacewatch.settings import DEFAULT

MICROS_PER_MINUTE = 60_000_000
SNAPSHOT = ["cluster", "captured_at"]


def is_long_running(threshold_min: int) -> Column:
    """Status exactly 'Running' and duration strictly above the threshold."""
    return (F.col("status") == "Running") & (
        F.col("duration") > F.lit(threshold_min) * F.lit(MICROS_PER_MINUTE)
    )


def _kill(pid: Column) -> Column:
    return F.concat(F.lit("CANCEL "), pid.cast("string"), F.lit(";"))


def long_running(query_log: DataFrame, threshold_min: int = DEFAULT.long_query_threshold_min) -> DataFrame:
    """Every long-running row with its minutes and a cancel statement (text only)."""
    return query_log.filter(is_long_running(threshold_min)).select(
        "cluster",
        "captured_at",
        "pid",
        "user_name",
        "starttime",
        "query",
        (F.col("duration") / F.lit(float(MICROS_PER_MINUTE))).alias("duration_minutes"),
        _kill(F.col("pid")).alias("kill_query"),
    )


def long_running_count(query_log: DataFrame, threshold_min: int = DEFAULT.long_query_threshold_min) -> DataFrame:
    """Long-running rows per snapshot; snapshots with none count 0."""
    return query_log.groupBy(*SNAPSHOT).agg(
        F.count_if(is_long_running(threshold_min)).alias("running_over")
    )


def long_running_top(
    query_log: DataFrame, threshold_min: int = DEFAULT.long_query_threshold_min, n: int = 20
) -> DataFrame:
    """The ``n`` longest long-running rows of each snapshot, ranked from 1."""
    w = Window.partitionBy(*SNAPSHOT).orderBy(
        F.col("duration").desc(), F.col("pid").asc(), F.col("starttime").asc()
    )
    return (
        query_log.filter(is_long_running(threshold_min))
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select(
            "cluster",
            "captured_at",
            "rank",
            "pid",
            "user_name",
            "starttime",
            (F.col("duration") / F.lit(float(MICROS_PER_MINUTE))).alias("duration_minutes"),
            _kill(F.col("pid")).alias("kill_query"),
            "query",
        )
    )


def _one_decimal(x: Column) -> Column:
    """Text of ``x`` to one decimal, rounding the exact binary value half to even."""
    return F.translate(F.format_number(x, 1), ",", "")


def long_query_digest(
    query_log: DataFrame, threshold_min: int = DEFAULT.long_query_threshold_min, items: int = 5
) -> DataFrame:
    """One message text per snapshot listing its longest long-running queries, or '—'."""
    top = long_running_top(query_log, threshold_min, items)
    q = F.coalesce(F.col("query"), F.lit(""))
    q = F.regexp_replace(q, "\r\n|\r|\n", " ")
    q = F.regexp_replace(q, r"^\s+|\s+$", "")
    line = F.concat(
        F.lit("• `pid:"),
        F.col("pid").cast("string"),
        F.lit("` ("),
        F.coalesce(F.col("user_name"), F.lit("—")),
        F.lit(", "),
        _one_decimal(F.col("duration_minutes")),
        F.lit("m) — "),
        F.substring(q, 1, 120),
    )
    lines = top.groupBy(*SNAPSHOT).agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct(F.col("rank"), line.alias("line")))),
                lambda s: s["line"],
            ),
            "\n",
        ).alias("digest")
    )
    snapshots = query_log.select(*SNAPSHOT).distinct()
    return snapshots.join(lines, SNAPSHOT, "left").select(
        *SNAPSHOT, F.coalesce(F.col("digest"), F.lit("—")).alias("digest")
    )
