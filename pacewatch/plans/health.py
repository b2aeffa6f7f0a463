"""Health-check jobs: flags, alerts, the outbox, incident history and overviews."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewatch import schemas
from pacewatch.operators import alerts as al
from pacewatch.operators import health as he
from pacewatch.operators import sales
from pacewatch.session import fresh_path, if_exists, instant_bounds, instants, on_whole_minutes
from pacewatch.settings import DEFAULT, Settings
from pacewatch.sources import api
from pacewatch.sources.tables import Warehouse


def run_anomaly_flags(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return al.anomaly_flags(Warehouse(spark, root).health_ticks, settings)


def run_alert_dedup(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return al.alert_dedup(Warehouse(spark, root).health_ticks, settings)


def run_alert_payload(spark: SparkSession, root: str, title: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    return al.alert_payload(run_alert_dedup(spark, root, settings), settings, title)


def alert_outbox(spark: SparkSession, root: str, outbox_path: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Flag, deduplicate and render the health observations, append the messages that are not
    yet in the outbox, and return the outbox."""
    path = outbox_path or fresh_path(spark, "alert_outbox")
    al.append_to_outbox(spark, run_alert_payload(spark, root, settings=settings), path)
    return spark.read.parquet(path).select("scope", "ts", "text", "blocks")


def incident_history(spark: SparkSession, root: str, history_path: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Accept error candidates of the health observations with the cooldown and append
    them to the error history; returns the history.

    Candidates up to a cooldown after the last stored event of their key were decided by an
    earlier run, so a second run over the same observations appends nothing."""
    path = history_path or fresh_path(spark, "incident_history")
    return append_incidents(spark, Warehouse(spark, root).health_ticks, path, settings)


def append_incidents(spark: SparkSession, ticks: DataFrame, path: str, settings: Settings) -> DataFrame:
    """Append the observations' new incidents to the history at ``path`` and return it."""
    schema = "scope string, error_type string, ts timestamp, value bigint"
    stored = if_exists(lambda: spark.read.schema(schema).parquet(path))
    accepted = he.incident_history(ticks, settings, stored)
    accepted.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def run_incident_history(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return he.incident_history(Warehouse(spark, root).health_ticks, settings)


def run_health_tick_replay(
    spark: SparkSession, root: str, threshold_min: int = 10, dataset: str = DEFAULT.freshness_dataset,
    project: str = DEFAULT.ticket_project, user: str = DEFAULT.ticket_user,
) -> DataFrame:
    wh = Warehouse(spark, root)
    issues = api.ticket_json_ingest(wh.api_responses)
    return he.health_tick_replay(wh.query_log, wh.load_log, issues, threshold_min, dataset, project, user)


def run_health_overview(
    spark: SparkSession, root: str, as_of=None, threshold_min: int = 10,
    dataset: str = DEFAULT.freshness_dataset, project: str = DEFAULT.ticket_project,
    user: str = DEFAULT.ticket_user, settings: Settings = DEFAULT,
) -> DataFrame:
    wh = Warehouse(spark, root)
    points = instants(spark, as_of)
    items = wh.order_items
    bounds = instant_bounds(as_of)
    if bounds is not None:
        items = sales.lines_for_instants(items, *bounds, sales.DAY_BACK)
    today = sales.today_kpis(items, points, settings, on_whole_minutes(as_of)).select(
        "as_of", "today_revenue"
    )
    plan = sales.day_plan(wh.revenue_plan, points, settings)
    sales_today = today.join(plan, "as_of")
    # Nothing after the latest instant counts; the literal bounds reach the scans.
    until = lambda table, column: table if bounds is None else table.filter(F.col(column) <= F.lit(bounds[1]))
    issues = api.ticket_json_ingest(until(wh.api_responses, "fetched_at"))
    return he.health_overview(
        points, until(wh.query_log, "captured_at"), until(wh.load_log, "etl_load_date"), issues,
        until(wh.monitor_saves, "created_at"), sales_today,
        threshold_min, dataset, project, user, settings,
    )


def monitoring_backfill(spark: SparkSession, root: str, out_path: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Replay the whole refresh cycle over the raw history and sum it up per day and cluster.

    Under ``out_path``, the observations are written as a table, messages of the alerts go to an
    outbox and accepted incidents to the error history; a second run appends nothing.
    """
    path = out_path or fresh_path(spark, "monitoring_backfill")
    run_health_tick_replay(spark, root).write.mode("overwrite").parquet(f"{path}/observations")
    ticks = spark.read.schema(schemas.HEALTH_TICKS).parquet(f"{path}/observations")
    alerts = al.alert_dedup(ticks, settings)
    al.append_to_outbox(spark, al.alert_payload(alerts, settings), f"{path}/outbox")
    incidents = append_incidents(spark, ticks, f"{path}/incidents", settings)
    ageless = replace(settings, alert_digest=tuple(c for c in settings.alert_digest if c != "refresh_age_min"))
    counted = [
        al.anomaly_flags(ticks, settings).select("scope", "ts", F.lit("observations").alias("what")),
        al.anomaly_flags(ticks, settings).filter("alertable").select("scope", "ts", F.lit("unhealthy")),
        alerts.select("scope", "ts", F.lit("alerts")),
        al.alert_dedup(ticks, ageless).select("scope", "ts", F.lit("alerts_without_age")),
        incidents.select("scope", "ts", F.col("error_type")),
    ]
    events = reduce(DataFrame.union, counted)
    names = {"refresh_delay": "refresh_delays", "long_query": "long_queries"}
    columns = ["observations", "unhealthy", "alerts", "alerts_without_age", "long_query", "refresh_delay", "tickets_opened"]
    return events.groupBy("scope", F.to_date("ts").alias("date")).agg(
        *[F.count_if(F.col("what") == c).alias(names.get(c, c)) for c in columns]
    )
