"""Plain-SQL statements of the streaming results over the whole tables, for DuckDB.

A stream that has received every row must hold exactly these rows.
"""

from pacewatch.sources import api_sql

STREAM_SALES_KPIS = """
WITH l AS (
  SELECT *, price_to_pay + item_shipping_amount AS g,
         CASE WHEN payment_method = 'boleto' THEN 0.65 WHEN payment_method = 'pix' THEN 0.75 ELSE 1 END AS w
  FROM order_items
  WHERE is_solid = 1 AND NOT starts_with(upper(coalesce(voucher_code, '')), 'TV')
    AND platform IS NOT NULL AND platform <> 'marketplace'
)
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(coalesce(sum(w * g), 0) AS DOUBLE) AS revenue,
       coalesce(CAST(sum(w * cm1_realized) AS DOUBLE) / nullif(CAST(sum(w * g) AS DOUBLE), 0), 0) AS cm1,
       coalesce(CAST(sum(w * cm2_realized) AS DOUBLE) / nullif(CAST(sum(w * g) AS DOUBLE), 0), 0) AS cm2,
       max(created_at) AS last_order_at,
       CAST(count(*) AS BIGINT) AS lines
FROM l GROUP BY 1
"""

STREAM_FRESHNESS = """
SELECT dataset, date_trunc('minute', max(etl_load_date)) AS last_refresh, CAST(count(*) AS BIGINT) AS loads
FROM load_log GROUP BY dataset
"""

STREAM_LAST_HOUR_REVENUE = """
WITH l AS (
  SELECT created_at, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, price_to_pay + item_shipping_amount AS g,
         CASE WHEN payment_method = 'boleto' THEN 0.65 WHEN payment_method = 'pix' THEN 0.75 ELSE 1 END AS w
  FROM order_items
  WHERE is_solid = 1 AND NOT starts_with(upper(coalesce(voucher_code, '')), 'TV')
    AND platform IS NOT NULL AND platform <> 'marketplace'
),
minute AS (
  SELECT DISTINCT date_trunc('minute', created_at) + to_minutes(CAST(k AS BIGINT)) AS as_of
  FROM l, range(0, 92) r(k)
),
clock AS (
  SELECT as_of, as_of AT TIME ZONE 'America/Sao_Paulo' AS local,
         as_of - CASE WHEN hour(local) = 0 AND minute(local) < 30 THEN to_minutes(minute(local) + 1) ELSE to_minutes(0) END AS now
  FROM minute
)
SELECT as_of, CAST(coalesce(sum(w * g), 0) AS DOUBLE) AS last_hour_revenue, CAST(count(*) AS BIGINT) AS lines
FROM clock JOIN l ON day = CAST(now AT TIME ZONE 'America/Sao_Paulo' AS DATE)
  AND created_at > date_trunc('minute', now - INTERVAL 1 HOUR) AND created_at <= as_of
GROUP BY as_of
"""

RESPONSE_RECEIPTS = f"""
WITH given AS (
  SELECT response_id, count(*) AS n FROM (
    SELECT response_id FROM ({api_sql.TICKET_JSON_INGEST})
    UNION ALL SELECT response_id FROM ({api_sql.WORKFLOW_JSON_INGEST})
    UNION ALL SELECT response_id FROM ({api_sql.WORKFLOW_HTML_INGEST})
  ) GROUP BY response_id
)
SELECT r.response_id, r.kind, r.fetched_at,
       CASE WHEN coalesce(r.kind NOT IN ('issue_search', 'flows', 'executions', 'execution_detail', 'flow_page'), true)
              THEN 'unknown'
            WHEN r.status_code IS DISTINCT FROM 200 THEN 'refused'
            WHEN g.n > 0 THEN 'loaded'
            WHEN r.kind <> 'flow_page' AND NOT coalesce(json_valid(r.body), false) THEN 'unreadable'
            ELSE 'empty' END AS outcome,
       coalesce(g.n, 0) AS row_count
FROM api_responses r LEFT JOIN given g USING (response_id)
"""
