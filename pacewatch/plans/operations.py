"""Warehouse operations jobs: long queries, dataset freshness and monitoring history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewatch.operators import cooldown as cd
from pacewatch.operators import freshness as fr
from pacewatch.operators import history as hi
from pacewatch.operators import workload as wl
from pacewatch.session import fresh_path, instant_bounds, instants
from pacewatch.settings import DEFAULT, DEFAULT_AS_OF, Settings
from pacewatch.sources.tables import Warehouse


# --- long-running queries -------------------------------------------------


def run_long_running(spark: SparkSession, root: str, threshold_min: int = 10) -> DataFrame:
    return wl.long_running(Warehouse(spark, root).query_log, threshold_min)


def run_long_running_count(spark: SparkSession, root: str, threshold_min: int = 10) -> DataFrame:
    return wl.long_running_count(Warehouse(spark, root).query_log, threshold_min)


def run_long_running_top(spark: SparkSession, root: str, threshold_min: int = 10, n: int = 20) -> DataFrame:
    return wl.long_running_top(Warehouse(spark, root).query_log, threshold_min, n)


def run_long_query_digest(spark: SparkSession, root: str, threshold_min: int = 10) -> DataFrame:
    return wl.long_query_digest(Warehouse(spark, root).query_log, threshold_min)


# --- freshness ------------------------------------------------------------


def run_last_refresh(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    bounds = instant_bounds(as_of)
    return fr.last_refresh(Warehouse(spark, root).load_log, instants(spark, as_of), bounds and bounds[1])


def run_freshness_status(spark: SparkSession, root: str, as_of=None, max_age_min: int | None = None) -> DataFrame:
    status = fr.freshness_status(run_last_refresh(spark, root, as_of), max_age_min=max_age_min)
    return status.select(
        "as_of", "dataset", "last_refresh", "status", "is_anomaly", "age_minutes", "message"
    )


def run_freshness_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return fr.freshness_summary(run_freshness_status(spark, root, as_of))


def run_freshness_history(spark: SparkSession, root: str) -> DataFrame:
    """Freshness status of every dataset at every whole UTC hour from the log's first load to
    its last, in one job: the history behind a chart of refresh delays."""
    span = Warehouse(spark, root).load_log.agg(
        F.date_trunc("hour", F.min("etl_load_date")).alias("first"), F.max("etl_load_date").alias("last")
    )
    hours = F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))
    return run_freshness_status(spark, root, span.where("first IS NOT NULL").select(F.explode(hours).alias("as_of")))


def run_freshness_sla(spark: SparkSession, root: str, max_age_min: int = 180) -> DataFrame:
    return fr.freshness_sla(Warehouse(spark, root).load_log, max_age_min)


# --- error and sign-in history --------------------------------------------


def run_error_counts(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return hi.error_counts(Warehouse(spark, root).error_events, as_of, days)


def error_counts_csv(
    spark: SparkSession, root: str, out_path: str | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF, days: int = 7,
) -> DataFrame:
    """Export the per-type counts as CSV with a header, and return the file read back."""
    path = out_path or fresh_path(spark, "error_counts_csv")
    counts = run_error_counts(spark, root, as_of, days)
    exact = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    counts.coalesce(1).write.mode("overwrite").options(**exact).csv(path)
    return spark.read.schema("error_type string, count bigint").options(**exact).csv(path)


def run_daily_trend(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return hi.daily_trend(Warehouse(spark, root).error_events, as_of, days)


def run_daily_totals(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return hi.daily_totals(run_daily_trend(spark, root, as_of, days))


SUMMARY_SPLIT = dt.datetime(2024, 2, 15, 12, 0, tzinfo=dt.timezone.utc)


def daily_summary_upsert(
    spark: SparkSession, root: str, out_path: str | None = None, split: dt.datetime = SUMMARY_SPLIT
) -> DataFrame:
    """Keep the summary of events before ``split``, apply the later events as a batch of deltas,
    and write the result as a new table version."""
    events = Warehouse(spark, root).error_events
    kept = fresh_path(spark, "daily_deltas")
    hi.apply_daily_deltas(hi.daily_summary(events.filter(F.col("ts") < F.lit(split))), kept, "base")
    hi.apply_daily_deltas(hi.daily_summary(events.filter(~(F.col("ts") < F.lit(split)))), kept, "later")
    path = out_path or fresh_path(spark, "daily_summary")
    hi.read_daily_table(spark, kept).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_login_stats(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return hi.login_stats(Warehouse(spark, root).user_logins, as_of, days)


def compact_errors(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Compact the error history into a new table version and return it."""
    path = out_path or fresh_path(spark, "error_events_compacted")
    hi.compact_errors(Warehouse(spark, root).error_events).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_error_cooldown(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    events = Warehouse(spark, root).error_events
    return cd.cooldown(events, ["scope", "error_type"], "ts", ["id"], settings.error_cooldown_min)


def run_ticket_history(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return hi.ticket_history(Warehouse(spark, root).health_ticks, settings)


LOGIN_HISTORY_SCHEMA = (
    "id BIGINT, username STRING, login_time TIMESTAMP, ip_address STRING, user_agent STRING, date DATE"
)


def history_append(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Append every sign-in to a typed login history partitioned by UTC date (the folder
    is created by the first append) and return the history read back.

    Nothing is deduplicated: running the same batch twice stores it twice.
    """
    path = table_path or fresh_path(spark, "login_history")
    logins = Warehouse(spark, root).user_logins
    typed = logins.select(
        F.col("id").cast("bigint"),
        F.col("username").cast("string"),
        F.col("login_time").cast("timestamp"),
        F.col("ip_address").cast("string"),
        F.col("user_agent").cast("string"),
        F.to_date("login_time").alias("date"),
    )
    typed.write.mode("append").partitionBy("date").parquet(path)
    return spark.read.schema(LOGIN_HISTORY_SCHEMA).parquet(path)
