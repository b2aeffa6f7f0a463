"""Every batch job equals its plain-SQL statement (run by DuckDB) on the small tables."""

import pytest

from compare import assert_same, data_dir
from pacewatch.operators import health_sql, integrations_sql, monitoring_sql, operations_sql, sales_sql
from pacewatch.plans import health, integrations, monitoring, operations, sales
from pacewatch.sources import api_sql

CASES = {
    "sales_day_close": (sales.run_sales_day_close, sales_sql.SALES_DAY_CLOSE),
    "freshness_sla": (operations.run_freshness_sla, operations_sql.FRESHNESS_SLA),
    "flow_reliability": (integrations.run_flow_reliability, integrations_sql.FLOW_RELIABILITY),
    "monitor_coverage": (monitoring.run_monitor_coverage, monitoring_sql.MONITOR_COVERAGE),
    "monitoring_backfill": (health.monitoring_backfill, health_sql.MONITORING_BACKFILL),
    "valid_sales": (sales.run_valid_sales, sales_sql.VALID_SALES),
    "weighted_amounts": (sales.run_weighted_amounts, sales_sql.WEIGHTED_AMOUNTS),
    "today_kpis": (sales.run_today_kpis, sales_sql.TODAY_KPIS),
    "today_kpis_by_platform": (sales.run_today_kpis_by_platform, sales_sql.TODAY_KPIS_BY_PLATFORM),
    "month_to_date": (sales.run_month_to_date, sales_sql.MONTH_TO_DATE),
    "intraday_share": (sales.run_intraday_share, sales_sql.INTRADAY_SHARE),
    "top_seller": (sales.run_top_seller, sales_sql.TOP_SELLER),
    "day_plan": (sales.run_day_plan, sales_sql.DAY_PLAN),
    "month_plan": (sales.run_month_plan, sales_sql.MONTH_PLAN),
    "kpi_snapshot": (sales.run_kpi_snapshot, sales_sql.KPI_SNAPSHOT),
    "kpi_report": (sales.run_kpi_report, sales_sql.KPI_REPORT),
    "long_running": (operations.run_long_running, operations_sql.LONG_RUNNING),
    "long_running_count": (operations.run_long_running_count, operations_sql.LONG_RUNNING_COUNT),
    "long_running_top": (operations.run_long_running_top, operations_sql.LONG_RUNNING_TOP),
    "long_query_digest": (operations.run_long_query_digest, operations_sql.LONG_QUERY_DIGEST),
    "last_refresh": (operations.run_last_refresh, operations_sql.LAST_REFRESH),
    "freshness_status": (operations.run_freshness_status, operations_sql.FRESHNESS_STATUS),
    "freshness_summary": (operations.run_freshness_summary, operations_sql.FRESHNESS_SUMMARY),
    "freshness_history": (operations.run_freshness_history, operations_sql.FRESHNESS_HISTORY),
    "error_counts": (operations.run_error_counts, operations_sql.ERROR_COUNTS),
    "error_counts_csv": (operations.error_counts_csv, operations_sql.ERROR_COUNTS),
    "daily_trend": (operations.run_daily_trend, operations_sql.DAILY_TREND),
    "daily_totals": (operations.run_daily_totals, operations_sql.DAILY_TOTALS),
    "daily_summary_upsert": (operations.daily_summary_upsert, operations_sql.DAILY_SUMMARY),
    "login_stats": (operations.run_login_stats, operations_sql.LOGIN_STATS),
    "history_append": (operations.history_append, operations_sql.HISTORY_APPEND),
    "compact_errors": (operations.compact_errors, operations_sql.COMPACT_ERRORS),
    "error_cooldown": (operations.run_error_cooldown, operations_sql.ERROR_COOLDOWN),
    "ticket_history": (operations.run_ticket_history, operations_sql.TICKET_HISTORY),
    "ticket_json_ingest": (integrations.run_ticket_json_ingest, api_sql.TICKET_JSON_INGEST),
    "workflow_json_ingest": (integrations.run_workflow_json_ingest, api_sql.WORKFLOW_JSON_INGEST),
    "workflow_html_ingest": (integrations.run_workflow_html_ingest, api_sql.WORKFLOW_HTML_INGEST),
    "open_tickets": (integrations.run_open_tickets, integrations_sql.OPEN_TICKETS),
    "ticket_rows": (integrations.run_ticket_rows, integrations_sql.TICKET_ROWS),
    "open_ticket_count": (integrations.run_open_ticket_count, integrations_sql.OPEN_TICKET_COUNT),
    "recent_tickets": (integrations.run_recent_tickets, integrations_sql.RECENT_TICKETS),
    "execution_status": (integrations.run_execution_status, integrations_sql.EXECUTION_STATUS),
    "latest_execution": (integrations.run_latest_execution, integrations_sql.LATEST_EXECUTION),
    "flow_source_fallback": (integrations.run_flow_source_fallback, integrations_sql.FLOW_SOURCE_FALLBACK),
    "flow_status_board": (integrations.run_flow_status_board, integrations_sql.FLOW_STATUS_BOARD),
    "flow_state_counts": (integrations.run_flow_state_counts, integrations_sql.FLOW_STATE_COUNTS),
    "execution_search": (integrations.run_execution_search, integrations_sql.EXECUTION_SEARCH),
    "flow_listing": (integrations.run_flow_listing, integrations_sql.FLOW_LISTING),
    "catalog_schemas": (monitoring.run_catalog_schemas, monitoring_sql.CATALOG_SCHEMAS),
    "catalog_tables": (monitoring.run_catalog_tables, monitoring_sql.CATALOG_TABLES),
    "catalog_columns": (monitoring.run_catalog_columns, monitoring_sql.CATALOG_COLUMNS),
    "timestamp_candidates": (monitoring.run_timestamp_candidates, monitoring_sql.TIMESTAMP_CANDIDATES),
    "monitor_upsert": (monitoring.run_monitor_upsert, monitoring_sql.MONITOR_UPSERT),
    "monitor_registry_json": (monitoring.monitor_registry_json, monitoring_sql.MONITOR_REGISTRY_JSON),
    "table_metrics": (monitoring.run_table_metrics, monitoring_sql.TABLE_METRICS),
    "monitor_board_history": (monitoring.run_monitor_board_history, monitoring_sql.MONITOR_BOARD_HISTORY),
    "monitor_board": (monitoring.run_monitor_board, monitoring_sql.MONITOR_BOARD),
    "stale_monitor_count": (monitoring.run_stale_monitor_count, monitoring_sql.STALE_MONITOR_COUNT),
    "anomaly_flags": (health.run_anomaly_flags, health_sql.ANOMALY_FLAGS),
    "alert_dedup": (health.run_alert_dedup, health_sql.ALERT_DEDUP),
    "alert_payload": (health.run_alert_payload, health_sql.ALERT_PAYLOAD),
    "alert_outbox": (health.alert_outbox, health_sql.ALERT_PAYLOAD),
    "incident_history": (health.incident_history, health_sql.INCIDENT_HISTORY),
    "health_tick_replay": (health.run_health_tick_replay, health_sql.HEALTH_TICK_REPLAY),
    "health_overview": (health.run_health_overview, health_sql.HEALTH_OVERVIEW),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, name):
    folder = data_dir("sf0.001")
    job, sql = CASES[name]
    assert_same(job(spark, folder), sql, folder)
