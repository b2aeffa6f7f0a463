"""Plain-SQL statements of the health measures, for DuckDB, at the default parameters
(title 'Warehouse monitor', threshold 10, dataset 'bi.backlog_orders', project 'DW',
user 'Plantão DW', instant 2024-03-20 18:00 UTC)."""

from pacewatch.operators.sales_sql import DAY_PLAN, TODAY_KPIS
from pacewatch.sources.api_sql import TICKET_JSON_INGEST

_FLAGS = """
  coalesce(running_over >= 1 AND threshold_min >= 10, false) AS query_bad,
  (last_refresh IS NULL
   OR coalesce(CAST(last_refresh AT TIME ZONE 'UTC' AS DATE) <> CAST(ts AT TIME ZONE 'UTC' AS DATE), false))
    AS refresh_bad,
  coalesce(open_tickets > 0, false) AS tickets_bad"""

ANOMALY_FLAGS = f"""
SELECT scope, ts, query_bad, refresh_bad, tickets_bad, kpi_bad,
       query_bad OR refresh_bad OR tickets_bad OR kpi_bad AS any_bad,
       query_bad OR refresh_bad OR tickets_bad AS alertable
FROM (SELECT scope, ts, {_FLAGS}, coalesce(kpi_pct < 0.20, false) AS kpi_bad FROM health_ticks)
"""

# Walks each scope's alertable ticks in order and compares each digest with the previous one.
ALERT_DEDUP = f"""
WITH f AS (SELECT *, {_FLAGS} FROM health_ticks),
c AS (
  SELECT *,
         date_trunc('hour', ts) + to_minutes(CAST(floor(minute(ts) / 15) * 15 AS BIGINT)) AS bucket_start,
         CAST(CASE WHEN query_bad THEN running_over ELSE 0 END AS BIGINT) AS query_count,
         CAST(CASE WHEN refresh_bad THEN floor((epoch_us(ts) - epoch_us(last_refresh)) / 60000000.0) ELSE 0 END
              AS BIGINT) AS refresh_age_min,
         CAST(CASE WHEN tickets_bad THEN open_tickets ELSE 0 END AS BIGINT) AS open_tickets_count
  FROM f WHERE query_bad OR refresh_bad OR tickets_bad
),
l AS (
  SELECT *, row_number() OVER w AS rn,
         lag(query_count) OVER w AS p_q, lag(refresh_age_min) OVER w AS p_r,
         lag(open_tickets_count) OVER w AS p_o, lag(bucket_start) OVER w AS p_b
  FROM c
  WINDOW w AS (PARTITION BY scope ORDER BY ts, running_over NULLS FIRST, last_refresh NULLS FIRST,
               open_tickets NULLS FIRST)
)
SELECT scope, ts, bucket_start, query_count, refresh_age_min, open_tickets_count,
       query_bad, refresh_bad, tickets_bad, threshold_min, last_refresh
FROM l
WHERE rn = 1 OR query_count IS DISTINCT FROM p_q OR refresh_age_min IS DISTINCT FROM p_r
   OR open_tickets_count IS DISTINCT FROM p_o OR bucket_start IS DISTINCT FROM p_b
"""

ALERT_PAYLOAD = f"""
WITH a AS ({ALERT_DEDUP})
SELECT scope, ts, '🚨 Warehouse monitor — errors' AS text,
       '[{{"type":"header","text":{{"type":"plain_text","text":"🚨 Warehouse monitor — Errors"}}}},'
       || '{{"type":"context","elements":[{{"type":"mrkdwn","text":"⏱️ '
       || strftime(timezone('America/Sao_Paulo', ts), '%Y-%m-%d %H:%M')
       || ' • Enviado automaticamente"}}]}},{{"type":"divider"}}'
       || CASE WHEN query_bad THEN ',{{"type":"section","text":{{"type":"mrkdwn","text":"*Queries acima de '
               || CAST(threshold_min AS VARCHAR) || ' min:* ' || CAST(query_count AS VARCHAR) || '"}}}}' ELSE '' END
       || CASE WHEN refresh_bad THEN ',{{"type":"section","text":{{"type":"mrkdwn","text":"*Último refresh (UTC):* '
               || coalesce(strftime(last_refresh, '%d/%m/%Y %H:%M:%S') || ' UTC', '—') || '"}}}}' ELSE '' END
       || CASE WHEN tickets_bad THEN ',{{"type":"section","text":{{"type":"mrkdwn","text":"*Chamados abertos:* '
               || CAST(open_tickets_count AS VARCHAR) || '"}}}}' ELSE '' END
       || ']' AS blocks
FROM a
"""

INCIDENT_HISTORY = f"""
WITH RECURSIVE f AS (SELECT *, {_FLAGS} FROM health_ticks),
c AS (
  SELECT scope, 'long_query' AS error_type, ts, CAST(running_over AS BIGINT) AS value FROM f WHERE running_over > 0
  UNION ALL
  SELECT scope, 'refresh_delay', ts, CAST(floor((epoch_us(ts) - epoch_us(last_refresh)) / 60000000.0) AS BIGINT)
  FROM f WHERE refresh_bad
  UNION ALL
  SELECT scope, 'tickets_opened', ts, CAST(open_tickets AS BIGINT) FROM f WHERE open_tickets > 0
),
ev AS (
  SELECT *, date_trunc('second', ts) AS t,
         row_number() OVER (PARTITION BY scope, error_type ORDER BY ts, value NULLS FIRST) AS rn
  FROM c
),
firsts AS (SELECT scope, error_type, t, min(rn) AS rn FROM ev GROUP BY scope, error_type, t),
nxt AS (
  SELECT e.scope, e.error_type, e.rn,
         (SELECT min(f2.rn) FROM firsts f2 WHERE f2.scope = e.scope AND f2.error_type = e.error_type
            AND f2.t > e.t + INTERVAL 30 MINUTE) AS next_rn
  FROM ev e
),
acc AS (
  SELECT scope, error_type, rn, next_rn FROM nxt WHERE rn = 1
  UNION ALL
  SELECT n.scope, n.error_type, n.rn, n.next_rn
  FROM acc a JOIN nxt n ON n.scope = a.scope AND n.error_type = a.error_type AND n.rn = a.next_rn
)
SELECT ev.scope, ev.error_type, ev.ts, ev.value
FROM ev JOIN acc ON ev.scope = acc.scope AND ev.error_type = acc.error_type AND ev.rn = acc.rn
"""

HEALTH_TICK_REPLAY = f"""
WITH snaps AS (
  SELECT cluster, captured_at,
         CAST(count(*) FILTER (WHERE status = 'Running' AND duration > 600000000) AS BIGINT) AS running_over
  FROM query_log GROUP BY 1, 2
),
issues AS ({TICKET_JSON_INGEST}),
state AS (
  SELECT s.cluster, s.captured_at, i.key,
         coalesce(i.project = 'DW' AND i.resolution IS NULL AND i.status_category IN ('To Do', 'In Progress')
                  AND (i.assignee IS NULL OR i.assignee = 'Plantão DW'), false) AS is_open
  FROM snaps s JOIN issues i ON i.fetched_at <= s.captured_at AND i.key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.cluster, s.captured_at, i.key
                             ORDER BY i.fetched_at DESC, i.response_id DESC, i.position DESC) = 1
),
open_counts AS (
  SELECT cluster, captured_at, count(*) FILTER (WHERE is_open) AS n FROM state GROUP BY 1, 2
)
SELECT s.cluster AS scope, s.captured_at AS ts, CAST(10 AS INTEGER) AS threshold_min, s.running_over,
       (SELECT date_trunc('minute', max(etl_load_date)) FROM load_log
        WHERE dataset = 'bi.backlog_orders' AND etl_load_date <= s.captured_at) AS last_refresh,
       CAST(coalesce(o.n, 0) AS BIGINT) AS open_tickets,
       CAST(NULL AS DOUBLE) AS kpi_pct
FROM snaps s LEFT JOIN open_counts o ON o.cluster = s.cluster AND o.captured_at = s.captured_at
"""

_AS_OF = "TIMESTAMPTZ '2024-03-20 18:00:00+00'"

HEALTH_OVERVIEW = f"""
WITH snaps AS (
  SELECT cluster, captured_at,
         count(*) FILTER (WHERE status = 'Running' AND duration > 600000000) AS running_over
  FROM query_log WHERE captured_at <= {_AS_OF} GROUP BY 1, 2
),
latest AS (SELECT * FROM snaps QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY captured_at DESC) = 1),
issues AS (SELECT * FROM ({TICKET_JSON_INGEST}) WHERE fetched_at <= {_AS_OF} AND key IS NOT NULL),
cur AS (
  SELECT * FROM issues
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
),
t AS ({TODAY_KPIS}), d AS ({DAY_PLAN}),
rec AS (
  SELECT {_AS_OF} AS as_of,
         CAST(coalesce((SELECT sum(running_over) FROM latest), 0) AS BIGINT) AS running_over,
         (SELECT date_trunc('minute', max(etl_load_date)) FROM load_log
          WHERE dataset = 'bi.backlog_orders' AND etl_load_date <= {_AS_OF}) AS last_refresh,
         CAST((SELECT count(*) FROM cur WHERE project = 'DW' AND resolution IS NULL
                 AND status_category IN ('To Do', 'In Progress')
                 AND (assignee IS NULL OR assignee = 'Plantão DW')) AS BIGINT) AS open_tickets,
         (SELECT today_revenue FROM t) AS today_revenue,
         (SELECT today_plan FROM d) AS today_plan,
         CAST((SELECT count(*) FROM (SELECT DISTINCT schema_name, table_name FROM monitor_saves
                                     WHERE created_at <= {_AS_OF})) AS BIGINT) AS monitors
)
SELECT as_of, running_over, last_refresh,
       CAST(floor((epoch_us(as_of) - epoch_us(last_refresh)) / 60000000.0) AS BIGINT) AS age_min,
       open_tickets, today_revenue, today_plan, monitors,
       running_over >= 1 AS query_bad,
       last_refresh IS NULL OR CAST(last_refresh AT TIME ZONE 'UTC' AS DATE) <> DATE '2024-03-20' AS refresh_bad,
       open_tickets > 0 AS tickets_bad,
       running_over >= 1 OR last_refresh IS NULL
         OR CAST(last_refresh AT TIME ZONE 'UTC' AS DATE) <> DATE '2024-03-20' OR open_tickets > 0 AS any_bad
FROM rec
"""

_AGELESS_DEDUP = ALERT_DEDUP.replace("OR refresh_age_min IS DISTINCT FROM p_r", "")

MONITORING_BACKFILL = f"""
WITH health_ticks AS MATERIALIZED ({HEALTH_TICK_REPLAY}),
events AS (
  SELECT scope, ts, 'observations' AS what FROM health_ticks
  UNION ALL SELECT scope, ts, 'unhealthy' FROM (SELECT *, {_FLAGS} FROM health_ticks) WHERE query_bad OR refresh_bad OR tickets_bad
  UNION ALL SELECT scope, ts, 'alerts' FROM ({ALERT_DEDUP})
  UNION ALL SELECT scope, ts, 'ageless' FROM ({_AGELESS_DEDUP})
  UNION ALL SELECT scope, ts, error_type FROM ({INCIDENT_HISTORY})
)
SELECT scope, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, count(*) FILTER (WHERE what = 'observations') AS observations,
       count(*) FILTER (WHERE what = 'unhealthy') AS unhealthy, count(*) FILTER (WHERE what = 'alerts') AS alerts,
       count(*) FILTER (WHERE what = 'ageless') AS alerts_without_age,
       count(*) FILTER (WHERE what = 'long_query') AS long_queries,
       count(*) FILTER (WHERE what = 'refresh_delay') AS refresh_delays,
       count(*) FILTER (WHERE what = 'tickets_opened') AS tickets_opened
FROM events GROUP BY ALL
"""
