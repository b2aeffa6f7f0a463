"""Ticket-queue and workflow-run jobs over landed API responses and saved pages.

``ingested`` names the folder in which ``stream_response_ingest`` keeps typed rows.  Jobs given
one read those rows; without it they parse the responses themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacewatch.operators import tickets as tk
from pacewatch.operators import workflows as wf
from pacewatch.settings import DEFAULT, Settings
from pacewatch.sources import api
from pacewatch.sources.tables import Warehouse
from pacewatch.streaming import responses as kept


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).api_responses


# --- tickets --------------------------------------------------------------


def run_ticket_json_ingest(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    if ingested:
        return kept.read_tickets(spark, ingested)
    return api.ticket_json_ingest(_responses(spark, root))


def run_open_tickets(
    spark: SparkSession, root: str, project: str = DEFAULT.ticket_project, user: str = DEFAULT.ticket_user,
    settings: Settings = DEFAULT, ingested: str | None = None,
) -> DataFrame:
    return tk.open_tickets(run_ticket_json_ingest(spark, root, ingested), project, user, settings)


def run_ticket_rows(spark: SparkSession, root: str, base_url: str = DEFAULT.ticket_base_url) -> DataFrame:
    return tk.ticket_rows(run_open_tickets(spark, root), base_url)


def run_open_ticket_count(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    return tk.open_ticket_count(run_open_tickets(spark, root, ingested=ingested))


def run_recent_tickets(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return tk.recent_tickets(run_open_tickets(spark, root), n)


# --- workflows ------------------------------------------------------------


def run_workflow_json_ingest(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    if ingested:
        return kept.read_workflow_rows(spark, ingested)
    return api.workflow_json_ingest(_responses(spark, root))


def run_workflow_html_ingest(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    if ingested:
        return kept.read_page_rows(spark, ingested)
    return api.workflow_html_ingest(_responses(spark, root))


def run_flow_source_fallback(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    return wf.flow_source_fallback(
        run_workflow_json_ingest(spark, root, ingested), run_workflow_html_ingest(spark, root, ingested)
    )


def run_execution_status(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    return wf.execution_status(run_workflow_json_ingest(spark, root, ingested))


def run_latest_execution(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    return wf.latest_execution(run_execution_status(spark, root, ingested))


def run_flow_status_board(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    return wf.flow_status_board(
        run_flow_source_fallback(spark, root, ingested), run_latest_execution(spark, root, ingested)
    )


def run_flow_state_counts(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    return wf.flow_state_counts(run_flow_status_board(spark, root, ingested))


def run_execution_search(
    spark: SparkSession, root: str, namespace: str = "company.data", prefix: bool = True,
    flow_id: str | None = None, n: int = 20,
) -> DataFrame:
    return wf.execution_search(run_execution_status(spark, root), namespace, prefix, flow_id, n)


def run_flow_listing(spark: SparkSession, root: str, n: int = 10, ingested: str | None = None) -> DataFrame:
    return wf.flow_listing(run_flow_source_fallback(spark, root, ingested), n)


def run_flow_reliability(spark: SparkSession, root: str) -> DataFrame:
    return wf.flow_reliability(run_execution_status(spark, root))
