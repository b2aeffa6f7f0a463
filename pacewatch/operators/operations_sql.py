"""Plain-SQL statements of the operations measures, for DuckDB, at the default parameters
(instant 2024-03-20 18:00 UTC, threshold 10 minutes, 20 rows, 7 days).

They restate each rule directly over the raw tables and check the Spark jobs of
``workload``, ``freshness``, ``history`` and ``cooldown``.
"""

_LONG = "status = 'Running' AND duration > 10 * 60000000"

LONG_RUNNING = f"""
SELECT cluster, captured_at, pid, user_name, starttime, query,
       CAST(duration AS DOUBLE) / 60000000 AS duration_minutes,
       'CANCEL ' || CAST(pid AS VARCHAR) || ';' AS kill_query
FROM query_log WHERE {_LONG}
"""

LONG_RUNNING_COUNT = f"""
SELECT cluster, captured_at, CAST(count(*) FILTER (WHERE {_LONG}) AS BIGINT) AS running_over
FROM query_log GROUP BY cluster, captured_at
"""

_TOP = f"""
top AS (
  SELECT cluster, captured_at,
         CAST(row_number() OVER (PARTITION BY cluster, captured_at
                                 ORDER BY duration DESC, pid, starttime) AS INTEGER) AS rank,
         pid, user_name, starttime, CAST(duration AS DOUBLE) / 60000000 AS duration_minutes,
         'CANCEL ' || CAST(pid AS VARCHAR) || ';' AS kill_query, query
  FROM query_log WHERE {_LONG}
)"""

LONG_RUNNING_TOP = f"""
WITH {_TOP}
SELECT * FROM top WHERE rank <= 20
"""

LONG_QUERY_DIGEST = f"""
WITH {_TOP},
lines AS (
  SELECT cluster, captured_at, rank,
         '• `pid:' || CAST(pid AS VARCHAR) || '` (' || coalesce(user_name, '—') || ', '
           || printf('%.1f', duration_minutes) || 'm) — '
           || substring(regexp_replace(regexp_replace(coalesce(query, ''), '\\r\\n|\\r|\\n', ' ', 'g'),
                                       '^\\s+|\\s+$', '', 'g'), 1, 120) AS line
  FROM top WHERE rank <= 5
),
digests AS (
  SELECT cluster, captured_at, string_agg(line, chr(10) ORDER BY rank) AS digest
  FROM lines GROUP BY cluster, captured_at
)
SELECT s.cluster, s.captured_at, coalesce(d.digest, '—') AS digest
FROM (SELECT DISTINCT cluster, captured_at FROM query_log) s
LEFT JOIN digests d ON s.cluster = d.cluster AND s.captured_at = d.captured_at
"""

_AS_OF = "TIMESTAMPTZ '2024-03-20 18:00:00+00'"

LAST_REFRESH = f"""
WITH r AS (
  SELECT dataset,
         date_trunc('minute', max(etl_load_date) FILTER (WHERE etl_load_date <= {_AS_OF})) AS last_refresh
  FROM load_log GROUP BY dataset
)
SELECT {_AS_OF} AS as_of, dataset, last_refresh,
       CAST(floor((epoch_us({_AS_OF}) - epoch_us(last_refresh)) / 60000000.0) AS BIGINT) AS age_min
FROM r
"""

FRESHNESS_STATUS = f"""
WITH r AS ({LAST_REFRESH}),
s AS (
  SELECT as_of, dataset, last_refresh,
         CASE WHEN last_refresh IS NULL THEN 'error'
              WHEN CAST(last_refresh AS DATE) <> CAST(as_of AS DATE) THEN 'warning'
              ELSE 'success' END AS status,
         (epoch_us(as_of) - epoch_us(last_refresh)) / 60000000.0 AS age
  FROM r
)
SELECT as_of, dataset, last_refresh, status, status <> 'success' AS is_anomaly,
       CASE WHEN status <> 'error' THEN CAST(age AS DOUBLE) END AS age_minutes,
       CASE status
         WHEN 'error' THEN 'Não encontrei registro de refresh para o ' || dataset
         WHEN 'warning' THEN 'Refresh atrasado - última atualização foi há '
                             || CAST(CAST(round_even(age, 0) AS BIGINT) AS VARCHAR) || ' minutos'
         ELSE 'Refresh dentro do prazo (última atualização há '
              || CAST(CAST(round_even(age, 0) AS BIGINT) AS VARCHAR) || ' minutos)' END AS message
FROM s
"""

FRESHNESS_SUMMARY = f"""
WITH s AS ({FRESHNESS_STATUS})
SELECT as_of, CAST(count(DISTINCT dataset) AS BIGINT) AS datasets,
       CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS success,
       CAST(count(*) FILTER (WHERE status = 'warning') AS BIGINT) AS warning,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS error
FROM s GROUP BY as_of
"""

ERROR_COUNTS = f"""
SELECT error_type, CAST(count(*) AS BIGINT) AS count
FROM error_events
WHERE ts >= {_AS_OF} - INTERVAL 7 DAY AND ts <= {_AS_OF}
GROUP BY error_type
"""

_SUMMARY = """
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date,
         CAST(count(*) FILTER (WHERE error_type = 'long_query') AS BIGINT) AS long_queries,
         CAST(count(*) FILTER (WHERE error_type = 'tickets_opened') AS BIGINT) AS tickets_opened,
         CAST(count(*) FILTER (WHERE error_type = 'refresh_delay') AS BIGINT) AS refresh_delays,
         CAST(count(*) FILTER (WHERE error_type = 'kpi_anomaly') AS BIGINT) AS kpi_anomalies
  FROM error_events"""

DAILY_SUMMARY = f"{_SUMMARY} GROUP BY 1"

DAILY_TREND = f"""
WITH s AS ({_SUMMARY} WHERE ts <= {_AS_OF} GROUP BY 1)
SELECT * FROM s WHERE date >= DATE '2024-03-13' ORDER BY date
"""

DAILY_TOTALS = f"""
WITH t AS ({DAILY_TREND})
SELECT CAST(coalesce(sum(long_queries), 0) AS BIGINT) AS long_queries,
       CAST(coalesce(sum(tickets_opened), 0) AS BIGINT) AS tickets_opened,
       CAST(coalesce(sum(refresh_delays), 0) AS BIGINT) AS refresh_delays,
       CAST(coalesce(sum(kpi_anomalies), 0) AS BIGINT) AS kpi_anomalies
FROM t
"""

LOGIN_STATS = f"""
WITH u AS (
  SELECT username, CAST(count(*) AS BIGINT) AS logins, max(login_time) AS last_login
  FROM user_logins
  WHERE login_time >= {_AS_OF} - INTERVAL 7 DAY AND login_time <= {_AS_OF}
  GROUP BY username
)
SELECT CAST(row_number() OVER (ORDER BY logins DESC, username) AS INTEGER) AS rank,
       username, logins, last_login
FROM u
"""

COMPACT_ERRORS = """
WITH k AS (
  SELECT *, CASE error_type WHEN 'tickets_opened' THEN date_trunc('day', ts)
                            WHEN 'refresh_delay' THEN date_trunc('hour', ts) END AS bucket
  FROM error_events
)
SELECT id, scope, error_type, error_count, ts, details FROM k
WHERE bucket IS NULL
   OR id = (SELECT min(id) FROM k k2
            WHERE k2.error_type = k.error_type AND k2.scope = k.scope AND k2.bucket = k.bucket)
"""

# Walks each key from its first event to the first event more than 30 minutes after
# the last accepted one.
ERROR_COOLDOWN = """
WITH RECURSIVE ev AS (
  SELECT *, date_trunc('second', ts) AS t,
         row_number() OVER (PARTITION BY scope, error_type ORDER BY date_trunc('second', ts), id) AS rn
  FROM error_events
),
firsts AS (SELECT scope, error_type, t, min(rn) AS rn FROM ev GROUP BY scope, error_type, t),
nxt AS (
  SELECT e.scope, e.error_type, e.rn,
         (SELECT min(f.rn) FROM firsts f
          WHERE f.scope = e.scope AND f.error_type = e.error_type
            AND f.t > e.t + INTERVAL 30 MINUTE) AS next_rn
  FROM ev e
),
acc AS (
  SELECT scope, error_type, rn, next_rn FROM nxt WHERE rn = 1
  UNION ALL
  SELECT n.scope, n.error_type, n.rn, n.next_rn
  FROM acc a JOIN nxt n ON n.scope = a.scope AND n.error_type = a.error_type AND n.rn = a.next_rn
)
SELECT ev.id, ev.scope, ev.error_type, ev.error_count, ev.ts, ev.details
FROM ev JOIN acc ON ev.scope = acc.scope AND ev.error_type = acc.error_type AND ev.rn = acc.rn
"""

TICKET_HISTORY = """
SELECT scope, CAST(timezone('America/Sao_Paulo', ts) AS DATE) AS date,
       CAST(sum(open_tickets) AS BIGINT) AS tickets_delta,
       CAST(max(open_tickets) AS BIGINT) AS max_open_tickets,
       CAST(count(*) AS BIGINT) AS observations,
       min(ts) AS first_ts
FROM health_ticks WHERE open_tickets > 0
GROUP BY 1, 2
"""

HISTORY_APPEND = """
SELECT id, username, login_time, ip_address, user_agent, CAST(login_time AT TIME ZONE 'UTC' AS DATE) AS date
FROM user_logins
"""

# Every whole hour from 2024-01-01 00:00 to 2024-03-31 23:00 UTC, for every dataset.
FRESHNESS_HISTORY = """
WITH h AS (
  SELECT unnest(generate_series(date_trunc('hour', min(etl_load_date)), max(etl_load_date), INTERVAL 1 HOUR)) AS as_of
  FROM load_log
),
d AS (SELECT DISTINCT dataset FROM load_log),
r AS (
  SELECT h.as_of, d.dataset,
         (SELECT date_trunc('minute', max(l.etl_load_date)) FROM load_log l
          WHERE l.dataset = d.dataset AND l.etl_load_date <= h.as_of) AS last_refresh
  FROM h, d
),
s AS (
  SELECT as_of, dataset, last_refresh,
         CASE WHEN last_refresh IS NULL THEN 'error'
              WHEN CAST(last_refresh AT TIME ZONE 'UTC' AS DATE) <> CAST(as_of AT TIME ZONE 'UTC' AS DATE) THEN 'warning'
              ELSE 'success' END AS status,
         (epoch_us(as_of) - epoch_us(last_refresh)) / 60000000.0 AS age
  FROM r
)
SELECT as_of, dataset, last_refresh, status, status <> 'success' AS is_anomaly,
       CASE WHEN status <> 'error' THEN CAST(age AS DOUBLE) END AS age_minutes,
       CASE status
         WHEN 'error' THEN 'Não encontrei registro de refresh para o ' || dataset
         WHEN 'warning' THEN 'Refresh atrasado - última atualização foi há '
                             || CAST(CAST(round_even(age, 0) AS BIGINT) AS VARCHAR) || ' minutos'
         ELSE 'Refresh dentro do prazo (última atualização há '
              || CAST(CAST(round_even(age, 0) AS BIGINT) AS VARCHAR) || ' minutos)' END AS message
FROM s
"""

FRESHNESS_SLA = """
WITH l AS (SELECT DISTINCT dataset, date_trunc('minute', etl_load_date) AT TIME ZONE 'UTC' AS t FROM load_log),
span AS (SELECT min(t) AS a, max(t) AS b FROM l),
months AS (
  SELECT CAST(m AS DATE) AS month, greatest(a, m) AS f, least(b, m + INTERVAL 1 MONTH) AS u
  FROM (SELECT a, b, unnest(generate_series(date_trunc('month', a), b, INTERVAL 1 MONTH)) AS m FROM span)
  WHERE greatest(a, m) < least(b, m + INTERVAL 1 MONTH)
),
open AS (
  SELECT dataset, t + INTERVAL 180 MINUTE AS late,
         coalesce(lead(t) OVER (PARTITION BY dataset ORDER BY t), b) AS until
  FROM l, span WHERE t IS NOT NULL
  UNION ALL
  SELECT dataset, any_value(a), coalesce(min(t), any_value(b)) FROM l, span GROUP BY dataset
),
parts AS (
  SELECT dataset, month, (epoch(least(u, until)) - epoch(greatest(f, late))) / 60 AS n
  FROM open JOIN months ON greatest(f, late) < least(u, until)
)
SELECT d.dataset, m.month, CAST((epoch(any_value(u)) - epoch(any_value(f))) / 60 AS BIGINT) AS observed_min,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS late_min,
       1 - coalesce(sum(n), 0) / ((epoch(any_value(u)) - epoch(any_value(f))) / 60) AS on_time_share,
       count(n) AS late_periods
FROM (SELECT DISTINCT dataset FROM l) d CROSS JOIN months m LEFT JOIN parts p ON p.dataset = d.dataset AND p.month = m.month
GROUP BY d.dataset, m.month
"""
