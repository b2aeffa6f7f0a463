"""Health observations: rebuilt from query, load and ticket history, summarised per
instant, and turned into error-history candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacewatch.functions.asof import latest_before, running_total_at
from pacewatch.functions.time import floor_minutes_between
from pacewatch.operators import cooldown as cd
from pacewatch.operators import workload as wl
from pacewatch.operators.alerts import flag_columns
from pacewatch.settings import DEFAULT, Settings


def ticket_openness(issues: DataFrame, project: str, user: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every observation of a ticket, and whether it shows the ticket in the open queue (1 or 0)."""
    is_open = F.coalesce(
        (F.col("project") == project)
        & F.col("resolution").isNull()
        & F.col("status_category").isin(*settings.ticket_open_categories)
        & (F.col("assignee").isNull() | (F.col("assignee") == user)),
        F.lit(False),
    ).cast("int")
    return issues.filter(F.col("key").isNotNull()).select("key", "fetched_at", "response_id", "position", is_open.alias("o"))


def openness_changes(observed: DataFrame) -> DataFrame:
    """+1 / -1 per fetch time when a ticket enters or leaves the open queue.

    Summed up to an instant, the changes give the number of tickets whose latest
    observation by then is open, without rebuilding every ticket's state per instant.
    """
    w = Window.partitionBy("key").orderBy("fetched_at", "response_id", "position")
    delta = observed.withColumn("d", F.col("o") - F.coalesce(F.lag("o").over(w), F.lit(0)))
    return delta.filter(F.col("d") != 0).groupBy("fetched_at").agg(F.sum("d").cast("bigint").alias("d"))


def open_tickets_at(issues: DataFrame, probes: DataFrame, at: str, project: str, user: str,
                    settings: Settings = DEFAULT, out: str = "open_tickets") -> DataFrame:
    """Open-ticket count as of each probe instant, from responses fetched by then."""
    changes = openness_changes(ticket_openness(issues, project, user, settings))
    return running_total_at(changes, probes, "fetched_at", at, "d", out)


def refresh_at(loads: DataFrame, probes: DataFrame, at: str, out: str = "last_refresh") -> DataFrame:
    """Latest ``etl_load_date`` of ``loads`` at or before each probe instant, to the minute."""
    loads = loads.select(F.lit(1).alias("_k"), "etl_load_date")
    found = latest_before(loads, probes.withColumn("_k", F.lit(1)), ["_k"], "etl_load_date", at, out="_l")
    return found.select(*probes.columns, F.date_trunc("minute", F.col("_l.ts")).alias(out))


def dataset_refresh_at(load_log: DataFrame, probes: DataFrame, at: str, dataset: str, out: str = "last_refresh") -> DataFrame:
    """Latest load of ``dataset`` at or before each probe instant, to the minute."""
    return refresh_at(load_log.filter(F.col("dataset") == dataset), probes, at, out)


def health_tick_replay(
    query_log: DataFrame, load_log: DataFrame, issues: DataFrame, threshold_min: int = 10,
    dataset: str = DEFAULT.freshness_dataset, project: str = DEFAULT.ticket_project,
    user: str = DEFAULT.ticket_user, settings: Settings = DEFAULT,
) -> DataFrame:
    """One health observation per query-log snapshot, as it would have been probed then."""
    snaps = wl.long_running_count(query_log, threshold_min)
    with_refresh = dataset_refresh_at(load_log, snaps, "captured_at", dataset)
    with_tickets = open_tickets_at(issues, with_refresh, "captured_at", project, user, settings)
    return with_tickets.select(
        F.col("cluster").alias("scope"),
        F.col("captured_at").alias("ts"),
        F.lit(threshold_min).cast("int").alias("threshold_min"),
        F.col("running_over").cast("bigint").alias("running_over"),
        "last_refresh",
        F.col("open_tickets").cast("bigint").alias("open_tickets"),
        F.lit(None).cast("double").alias("kpi_pct"),
    )


def running_over_at(query_log: DataFrame, as_of: DataFrame, threshold_min: int) -> DataFrame:
    """Sum over clusters of the long-running count at each cluster's latest snapshot by then."""
    snaps = wl.long_running_count(query_log, threshold_min)
    clusters = snaps.select("cluster").distinct()
    instants = as_of.agg(F.collect_set("as_of").alias("_i")).select("_i").scalar()
    probes = clusters.select("cluster", F.explode(instants).alias("as_of"))
    found = latest_before(snaps, probes, ["cluster"], "captured_at", "as_of", payload=["running_over"], out="_s")
    per_instant = found.groupBy("as_of").agg(F.sum("_s.running_over").alias("running_over"))
    return as_of.join(per_instant, "as_of", "left").select(
        "as_of", F.coalesce(F.col("running_over"), F.lit(0)).cast("bigint").alias("running_over")
    )


def monitors_at(saves: DataFrame, as_of: DataFrame) -> DataFrame:
    """Distinct (schema, table) saved at or before each instant: each key counts from its first save."""
    firsts = saves.groupBy("schema_name", "table_name").agg(F.min("created_at").alias("t")).select(
        "t", F.lit(1).alias("n")
    )
    return running_total_at(firsts, as_of, "t", "as_of", "n", "monitors")


def health_overview(
    as_of: DataFrame, query_log: DataFrame, load_log: DataFrame, issues: DataFrame, saves: DataFrame,
    sales_today: DataFrame, threshold_min: int = 10, dataset: str = DEFAULT.freshness_dataset,
    project: str = DEFAULT.ticket_project, user: str = DEFAULT.ticket_user, settings: Settings = DEFAULT,
) -> DataFrame:
    """One health record per instant; ``sales_today`` holds today_revenue and today_plan per instant."""
    parts = [
        running_over_at(query_log, as_of, threshold_min),
        dataset_refresh_at(load_log, as_of, "as_of", dataset),
        open_tickets_at(issues, as_of, "as_of", project, user, settings),
        monitors_at(saves, as_of),
        sales_today.select("as_of", "today_revenue", "today_plan"),
    ]
    rec = as_of
    for p in parts:
        rec = rec.join(p, "as_of", "left")
    rec = rec.withColumn("threshold_min", F.lit(threshold_min)).withColumn("kpi_pct", F.lit(None).cast("double"))
    flags = flag_columns("as_of", settings)
    return rec.select(
        "as_of",
        "running_over",
        "last_refresh",
        floor_minutes_between(F.col("as_of"), F.col("last_refresh")).alias("age_min"),
        F.col("open_tickets").cast("bigint").alias("open_tickets"),
        "today_revenue",
        "today_plan",
        F.col("monitors").cast("bigint").alias("monitors"),
        flags["query_bad"].alias("query_bad"),
        flags["refresh_bad"].alias("refresh_bad"),
        flags["tickets_bad"].alias("tickets_bad"),
    ).withColumn("any_bad", F.col("query_bad") | F.col("refresh_bad") | F.col("tickets_bad"))


def incident_candidates(ticks: DataFrame) -> DataFrame:
    """Error candidates of each observation: long queries, refresh delay and open tickets."""
    refresh_bad = flag_columns("ts")["refresh_bad"]
    cands = F.array_compact(F.array(
        F.when(F.col("running_over") > 0, F.struct(F.lit("long_query").alias("error_type"),
                                                   F.col("running_over").cast("bigint").alias("value"))),
        F.when(refresh_bad, F.struct(F.lit("refresh_delay").alias("error_type"),
                                     floor_minutes_between(F.col("ts"), F.col("last_refresh")).alias("value"))),
        F.when(F.col("open_tickets") > 0, F.struct(F.lit("tickets_opened").alias("error_type"),
                                                   F.col("open_tickets").cast("bigint").alias("value"))),
    ))
    return ticks.select("scope", "ts", F.explode(cands).alias("c")).select("scope", "c.error_type", "ts", "c.value")


def incident_history(ticks: DataFrame, settings: Settings = DEFAULT, stored: DataFrame | None = None) -> DataFrame:
    """Candidates accepted by the cooldown per (scope, error type), in time then value order.

    With the ``stored`` history, only candidates beyond the cooldown of a key's last stored
    event are considered.
    """
    candidates = incident_candidates(ticks)
    if stored is not None:
        last = stored.groupBy(F.col("scope").alias("_scope"), F.col("error_type").alias("_type")).agg(
            (F.date_trunc("second", F.max("ts")) + F.expr(f"INTERVAL {settings.error_cooldown_min} MINUTES")).alias("_free")
        )
        same_key = F.col("scope").eqNullSafe(F.col("_scope")) & F.col("error_type").eqNullSafe(F.col("_type"))
        decided = same_key & (F.date_trunc("second", "ts") <= F.col("_free"))
        candidates = candidates.join(last, decided, "left_anti")
    return cd.cooldown(
        candidates, ["scope", "error_type"], "ts", ["ts", "value"], settings.error_cooldown_min
    )
