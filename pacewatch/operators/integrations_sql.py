"""Plain-SQL statements of the ticket and workflow measures, for DuckDB, at the default
parameters (project 'DW', user 'Plantão DW', 20 rows, namespace prefix 'company.data')."""

from pacewatch.sources.api_sql import TICKET_JSON_INGEST, WORKFLOW_HTML_INGEST, WORKFLOW_JSON_INGEST

OPEN_TICKETS = f"""
WITH i AS ({TICKET_JSON_INGEST}),
cur AS (
  SELECT * FROM i WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
)
SELECT key, project, status_category, status, assignee, summary, updated_at, fetched_at
FROM cur
WHERE project = 'DW' AND resolution IS NULL AND status_category IN ('To Do', 'In Progress')
  AND (assignee IS NULL OR assignee = 'Plantão DW')
"""

TICKET_ROWS = rf"""
WITH o AS ({OPEN_TICKETS})
SELECT key AS key_text,
       CASE WHEN summary IS NULL OR summary = '' THEN 'N/A'
            ELSE regexp_replace(summary, '^\s+|\s+$', '', 'g') END AS summary_text,
       coalesce(status, 'N/A') AS status_text,
       coalesce(assignee, '—') AS assignee_text,
       'https://tickets.example.invalid/browse/' || key AS url,
       strftime(timezone('America/Sao_Paulo', updated_at), '%d/%m %H:%M') AS updated_local
FROM o
"""

OPEN_TICKET_COUNT = f"""
WITH o AS ({OPEN_TICKETS}) SELECT CAST(count(*) AS BIGINT) AS open_tickets FROM o
"""

RECENT_TICKETS = f"""
WITH o AS ({OPEN_TICKETS})
SELECT CAST(row_number() OVER (ORDER BY updated_at DESC NULLS LAST, key) AS INTEGER) AS rank,
       key, status, assignee, summary, updated_at
FROM o ORDER BY updated_at DESC NULLS LAST, key LIMIT 20
"""

EXECUTION_STATUS = f"""
WITH w AS ({WORKFLOW_JSON_INGEST}),
cur AS (
  SELECT * FROM w WHERE entity = 'execution' AND id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
)
SELECT id, namespace, flow_id, coalesce(state, 'UNKNOWN') AS status, start_at, end_at,
       (epoch_us(end_at) - epoch_us(start_at)) / 1000000.0 AS duration_s,
       CASE coalesce(state, 'UNKNOWN')
         WHEN 'SUCCESS' THEN 'Execução bem-sucedida' WHEN 'FAILED' THEN 'Execução falhou'
         WHEN 'RUNNING' THEN 'Execução em andamento' WHEN 'KILLED' THEN 'Execução cancelada'
         ELSE 'Status: ' || coalesce(state, 'UNKNOWN') END AS message
FROM cur
"""

LATEST_EXECUTION = f"""
WITH s AS ({EXECUTION_STATUS})
SELECT namespace, flow_id, id AS last_execution_id, status AS last_state, start_at AS last_start_at,
       duration_s AS last_duration_s, runs
FROM (SELECT *, CAST(count(DISTINCT id) OVER (PARTITION BY namespace, flow_id) AS BIGINT) AS runs FROM s)
QUALIFY row_number() OVER (PARTITION BY namespace, flow_id ORDER BY start_at DESC NULLS LAST, id DESC) = 1
"""

FLOW_SOURCE_FALLBACK = f"""
WITH api AS (SELECT namespace, flow_id FROM ({WORKFLOW_JSON_INGEST}) WHERE entity = 'flow'),
page AS (SELECT namespace, flow_id FROM ({WORKFLOW_HTML_INGEST}))
SELECT DISTINCT namespace, flow_id, 'api' AS source FROM api
WHERE flow_id IS NOT NULL AND (SELECT count(*) FROM api) > 0
UNION ALL
SELECT DISTINCT namespace, flow_id, 'page' AS source FROM page WHERE (SELECT count(*) FROM api) = 0
"""

FLOW_STATUS_BOARD = f"""
WITH f AS ({FLOW_SOURCE_FALLBACK}), l AS ({LATEST_EXECUTION})
SELECT f.namespace, f.flow_id, CASE WHEN l.runs IS NULL THEN 'NO_EXECUTIONS' ELSE l.last_state END AS last_state,
       l.last_execution_id, l.last_start_at, CAST(coalesce(l.runs, 0) AS BIGINT) AS runs
FROM f LEFT JOIN l ON f.namespace IS NOT DISTINCT FROM l.namespace AND f.flow_id IS NOT DISTINCT FROM l.flow_id
"""

FLOW_STATE_COUNTS = f"""
WITH b AS ({FLOW_STATUS_BOARD})
SELECT CAST(count(*) AS BIGINT) AS flows,
       CAST(count(*) FILTER (WHERE last_state = 'SUCCESS') AS BIGINT) AS successful,
       CAST(count(*) FILTER (WHERE last_state = 'FAILED') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE last_state = 'RUNNING') AS BIGINT) AS running
FROM b
"""

EXECUTION_SEARCH = f"""
WITH s AS ({EXECUTION_STATUS})
SELECT CAST(row_number() OVER (ORDER BY start_at DESC NULLS LAST, id DESC) AS INTEGER) AS rank,
       id, namespace, flow_id, status, start_at, duration_s
FROM s WHERE starts_with(namespace, 'company.data')
ORDER BY start_at DESC NULLS LAST, id DESC LIMIT 20
"""

FLOW_LISTING = f"""
WITH f AS ({FLOW_SOURCE_FALLBACK})
SELECT namespace, CAST(count(*) AS BIGINT) AS total_flows,
       list(concat_ws('.', namespace, flow_id) ORDER BY flow_id NULLS FIRST)[1:10] AS flows
FROM f GROUP BY namespace
"""

FLOW_RELIABILITY = f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY namespace, flow_id ORDER BY start_at NULLS FIRST, id) AS n
           FROM ({EXECUTION_STATUS})),
m AS (SELECT *, coalesce(max(CASE WHEN status = 'SUCCESS' THEN n END) OVER (PARTITION BY namespace, flow_id), 0) AS ok FROM s)
SELECT namespace, flow_id, count(*) AS runs, count(*) FILTER (WHERE status = 'SUCCESS') AS successful,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'SUCCESS') / nullif(count(*) FILTER (WHERE status IN ('SUCCESS', 'FAILED')), 0)
         AS success_rate,
       median(duration_s) FILTER (WHERE status = 'SUCCESS') AS median_duration_s,
       count(*) FILTER (WHERE status = 'FAILED' AND n > ok) AS failure_streak,
       min(start_at) FILTER (WHERE status = 'FAILED' AND n > ok) AS failing_since
FROM m GROUP BY namespace, flow_id
"""
