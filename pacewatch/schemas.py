"""Declared schemas of the warehouse-monitoring input tables.

Reading with a declared schema keeps column types stable across loads and lets
Spark prune columns at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

_M = T.DecimalType(18, 4)


def _s(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDER_ITEMS = _s(
    ("order_item_id", T.LongType()),
    ("order_id", T.LongType()),
    ("created_at", T.TimestampType()),
    ("loaded_at", T.TimestampType()),
    ("sku", T.StringType()),
    ("qty_ordered", T.LongType()),
    ("price_to_pay", _M),
    ("item_shipping_amount", _M),
    ("cm1_realized", _M),
    ("cm2_realized", _M),
    ("payment_method", T.StringType()),
    ("voucher_code", T.StringType()),
    ("platform", T.StringType()),
    ("is_solid", T.IntegerType()),
    ("is_wine", T.IntegerType()),
)

PRODUCTS = _s(("sku", T.StringType()), ("name", T.StringType()), ("category", T.StringType()))

REVENUE_PLAN = _s(("date", T.DateType()), ("planned_revenue", _M))

QUERY_LOG = _s(
    ("pid", T.LongType()),
    ("captured_at", T.TimestampType()),
    ("cluster", T.StringType()),
    ("user_name", T.StringType()),
    ("starttime", T.TimestampType()),
    ("duration", T.LongType()),
    ("status", T.StringType()),
    ("query", T.StringType()),
)

LOAD_LOG = _s(
    ("load_id", T.LongType()),
    ("dataset", T.StringType()),
    ("etl_load_date", T.TimestampType()),
    ("rows_loaded", T.LongType()),
)

ERROR_EVENTS = _s(
    ("id", T.LongType()),
    ("scope", T.StringType()),
    ("error_type", T.StringType()),
    ("error_count", T.IntegerType()),
    ("ts", T.TimestampType()),
    ("details", T.StringType()),
)

HEALTH_TICKS = _s(
    ("scope", T.StringType()),
    ("ts", T.TimestampType()),
    ("threshold_min", T.IntegerType()),
    ("running_over", T.LongType()),
    ("last_refresh", T.TimestampType()),
    ("open_tickets", T.LongType()),
    ("kpi_pct", T.DoubleType()),
)

API_RESPONSES = _s(
    ("response_id", T.LongType()),
    ("kind", T.StringType()),
    ("fetched_at", T.TimestampType()),
    ("status_code", T.IntegerType()),
    ("content_type", T.StringType()),
    ("url", T.StringType()),
    ("body", T.StringType()),
)

MONITOR_SAVES = _s(
    ("id", T.StringType()),
    ("schema_name", T.StringType()),
    ("table_name", T.StringType()),
    ("ts_col", T.StringType()),
    ("name", T.StringType()),
    ("notes", T.StringType()),
    ("created_at", T.TimestampType()),
)

CATALOG_SNAPSHOT = _s(
    ("listing", T.StringType()),
    ("schema_name", T.StringType()),
    ("table_name", T.StringType()),
    ("column_name", T.StringType()),
    ("data_type", T.StringType()),
)

TABLE_STATS = _s(
    ("schema_name", T.StringType()),
    ("table_name", T.StringType()),
    ("est_rows", T.LongType()),
)

USER_LOGINS = _s(
    ("id", T.LongType()),
    ("username", T.StringType()),
    ("login_time", T.TimestampType()),
    ("ip_address", T.StringType()),
    ("user_agent", T.StringType()),
)

DAILY_SUMMARY = _s(
    ("date", T.DateType()),
    ("long_queries", T.LongType()),
    ("tickets_opened", T.LongType()),
    ("refresh_delays", T.LongType()),
    ("kpi_anomalies", T.LongType()),
)

TABLES = {
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "revenue_plan": REVENUE_PLAN,
    "query_log": QUERY_LOG,
    "load_log": LOAD_LOG,
    "error_events": ERROR_EVENTS,
    "health_ticks": HEALTH_TICKS,
    "api_responses": API_RESPONSES,
    "monitor_saves": MONITOR_SAVES,
    "catalog_snapshot": CATALOG_SNAPSHOT,
    "table_stats": TABLE_STATS,
    "user_logins": USER_LOGINS,
}
