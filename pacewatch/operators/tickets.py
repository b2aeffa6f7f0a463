"""Open tickets of the on-call queue, from the ingested ticket observations.

A ticket appears in many responses over time; its current state is its latest
observation (fetched_at, then response_id, then position), taken with a ``max`` of a
struct, which is a partial aggregate and never gathers one ticket's history in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacewatch.functions.time import local_format
from pacewatch.settings import DEFAULT, Settings

STATE_COLUMNS = ["project", "resolution", "status_category", "status", "assignee", "summary", "updated_at"]


def current_tickets(issues: DataFrame) -> DataFrame:
    """Each key's latest observation."""
    latest = issues.filter(F.col("key").isNotNull()).groupBy("key").agg(
        F.max(
            F.struct("fetched_at", "response_id", "position", *STATE_COLUMNS)
        ).alias("s")
    )
    return latest.select("key", "s.*").drop("response_id", "position")


def open_tickets(
    issues: DataFrame,
    project: str = DEFAULT.ticket_project,
    user: str = DEFAULT.ticket_user,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Current tickets of ``project`` with no resolution, in an open category, and assigned
    to ``user`` or to nobody."""
    cur = current_tickets(issues)
    return cur.filter(
        (F.col("project") == project)
        & F.col("resolution").isNull()
        & F.col("status_category").isin(*settings.ticket_open_categories)
        & (F.col("assignee").isNull() | (F.col("assignee") == user))
    ).select("key", "project", "status_category", "status", "assignee", "summary", "updated_at", "fetched_at")


def open_ticket_count(open_rows: DataFrame) -> DataFrame:
    """Exact number of open tickets; one row, 0 when there are none."""
    return open_rows.agg(F.count(F.lit(1)).alias("open_tickets"))


def ticket_rows(open_rows: DataFrame, base_url: str = DEFAULT.ticket_base_url, settings: Settings = DEFAULT) -> DataFrame:
    """Display rows: defaults for missing fields, a browse link and the local update time."""
    base = base_url.rstrip("/")
    summary = F.col("summary")
    return open_rows.select(
        F.col("key").alias("key_text"),
        F.when(summary.isNull() | (summary == ""), F.lit("N/A"))
        .otherwise(F.regexp_replace(summary, r"^\s+|\s+$", ""))
        .alias("summary_text"),
        F.coalesce(F.col("status"), F.lit("N/A")).alias("status_text"),
        F.coalesce(F.col("assignee"), F.lit("—")).alias("assignee_text"),
        F.concat(F.lit(base + "/browse/"), F.col("key")).alias("url"),
        local_format(F.col("updated_at"), settings.business_zone, "dd/MM HH:mm").alias("updated_local"),
    )


def recent_tickets(open_rows: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recently updated open tickets (a distributed top-k), ranked from 1."""
    order = [F.col("updated_at").desc_nulls_last(), F.col("key").asc()]
    top = open_rows.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "key", "status", "assignee", "summary", "updated_at",
    )
