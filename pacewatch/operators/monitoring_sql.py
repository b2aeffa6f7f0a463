"""Plain-SQL statements of the catalog and monitor measures, for DuckDB.

The readable tables are 'sales'.'order_items', 'ops'.'query_log' and 'ops'.'load_log';
their columns are listed below as stated by their schemas.
"""

CATALOG_SCHEMAS = """
SELECT schema_name, CAST(row_number() OVER (ORDER BY schema_name) AS INTEGER) AS position
FROM (SELECT DISTINCT schema_name FROM catalog_snapshot
      WHERE schema_name NOT IN ('information_schema', 'pg_catalog', 'pg_internal'))
"""

CATALOG_TABLES = """
WITH t AS (
  SELECT *, CASE listing WHEN 'table_def' THEN 0 WHEN 'information_schema' THEN 1
                         WHEN 'pg_tables' THEN 2 END AS pri
  FROM catalog_snapshot
),
b AS (SELECT schema_name, min(pri) AS pri FROM t WHERE pri IS NOT NULL GROUP BY schema_name)
SELECT DISTINCT t.schema_name, t.table_name, t.listing FROM t JOIN b ON t.schema_name = b.schema_name AND t.pri = b.pri
"""

CATALOG_COLUMNS = """
SELECT schema_name, table_name,
       CAST(row_number() OVER (PARTITION BY schema_name, table_name ORDER BY column_name, data_type) AS INTEGER)
         AS position,
       column_name, data_type
FROM catalog_snapshot WHERE listing = 'table_def' AND column_name IS NOT NULL
"""

TIMESTAMP_CANDIDATES = """
SELECT DISTINCT schema_name, table_name, column_name, data_type FROM catalog_snapshot
WHERE listing = 'table_def'
  AND (contains(lower(data_type), 'timestamp') OR contains(lower(data_type), 'date')
       OR ends_with(lower(column_name), '_at') OR ends_with(lower(column_name), '_dt')
       OR ends_with(lower(column_name), '_date'))
"""

MONITOR_UPSERT = """
SELECT id, schema_name, table_name, ts_col, name, notes, created_at FROM monitor_saves
QUALIFY row_number() OVER (PARTITION BY schema_name, table_name ORDER BY created_at DESC, id DESC) = 1
"""

MONITOR_REGISTRY_JSON = f"""
SELECT id, schema_name AS schema, table_name AS "table", ts_col, name, notes,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at
FROM ({MONITOR_UPSERT})
"""

# Every column of the readable tables, and the time columns among them.
_COLUMNS = """
cols(s, t, col, is_time) AS (VALUES
  ('sales', 'order_items', 'order_item_id', false), ('sales', 'order_items', 'order_id', false),
  ('sales', 'order_items', 'created_at', true), ('sales', 'order_items', 'loaded_at', true),
  ('sales', 'order_items', 'sku', false), ('sales', 'order_items', 'qty_ordered', false),
  ('sales', 'order_items', 'price_to_pay', false), ('sales', 'order_items', 'item_shipping_amount', false),
  ('sales', 'order_items', 'cm1_realized', false), ('sales', 'order_items', 'cm2_realized', false),
  ('sales', 'order_items', 'payment_method', false), ('sales', 'order_items', 'voucher_code', false),
  ('sales', 'order_items', 'platform', false), ('sales', 'order_items', 'is_solid', false),
  ('sales', 'order_items', 'is_wine', false),
  ('ops', 'query_log', 'pid', false), ('ops', 'query_log', 'captured_at', true),
  ('ops', 'query_log', 'cluster', false), ('ops', 'query_log', 'user_name', false),
  ('ops', 'query_log', 'starttime', true), ('ops', 'query_log', 'duration', false),
  ('ops', 'query_log', 'status', false), ('ops', 'query_log', 'query', false),
  ('ops', 'load_log', 'load_id', false), ('ops', 'load_log', 'dataset', false),
  ('ops', 'load_log', 'etl_load_date', true), ('ops', 'load_log', 'rows_loaded', false)
),
maxima(s, t, col, m) AS (
  SELECT 'sales', 'order_items', 'created_at', max(created_at) FROM order_items UNION ALL
  SELECT 'sales', 'order_items', 'loaded_at', max(loaded_at) FROM order_items UNION ALL
  SELECT 'ops', 'query_log', 'captured_at', max(captured_at) FROM query_log UNION ALL
  SELECT 'ops', 'query_log', 'starttime', max(starttime) FROM query_log UNION ALL
  SELECT 'ops', 'load_log', 'etl_load_date', max(etl_load_date) FROM load_log
),
counts(s, t, c) AS (
  SELECT 'sales', 'order_items', count(*) FROM order_items UNION ALL
  SELECT 'ops', 'query_log', count(*) FROM query_log UNION ALL
  SELECT 'ops', 'load_log', count(*) FROM load_log
),
stats AS (SELECT schema_name, table_name, sum(est_rows) AS est FROM table_stats GROUP BY 1, 2)"""

_METRICS = f"""
WITH {_COLUMNS},
r AS ({MONITOR_UPSERT}),
m AS (
  SELECT r.schema_name, r.table_name, r.ts_col, r.name, r.notes, CAST(counts.c AS BIGINT) AS row_count,
         CAST(stats.est AS BIGINT) AS est_rows, maxima.m AS max_ts,
         counts.c IS NOT NULL AS table_found, cols.col IS NOT NULL AS column_found
  FROM r
  LEFT JOIN counts ON counts.s = r.schema_name AND counts.t = r.table_name
  LEFT JOIN stats ON stats.schema_name = r.schema_name AND stats.table_name = r.table_name
  LEFT JOIN cols ON cols.s = r.schema_name AND cols.t = r.table_name AND cols.col = r.ts_col
  LEFT JOIN maxima ON maxima.s = r.schema_name AND maxima.t = r.table_name AND maxima.col = r.ts_col
)"""

TABLE_METRICS = f"""
{_METRICS}
SELECT schema_name, table_name, ts_col, row_count, est_rows, max_ts FROM m
"""

MONITOR_BOARD = f"""
{_METRICS}
SELECT schema_name, table_name,
       CASE WHEN name IS NULL OR name = '' THEN schema_name || '.' || table_name ELSE name END AS display_name,
       substring(coalesce(notes, ''), 1, 80) AS notes_80,
       CASE WHEN NOT table_found OR (coalesce(ts_col, '') <> '' AND NOT column_found) THEN 'error'
            WHEN coalesce(ts_col, '') = '' THEN 'no time column'
            WHEN max_ts IS NULL THEN 'no data' ELSE 'ok' END AS state,
       row_count, max_ts,
       strftime(timezone('America/Sao_Paulo', max_ts), '%d/%m %H:%M') AS last_update_local
FROM m
"""

MONITOR_BOARD_HISTORY = """
WITH seen AS (
  SELECT 'sales' AS s, 'order_items' AS t, loaded_at AS seen_at, created_at, loaded_at FROM order_items
  UNION ALL BY NAME SELECT 'ops' AS s, 'query_log' AS t, captured_at AS seen_at, captured_at, starttime FROM query_log
  UNION ALL BY NAME SELECT 'ops' AS s, 'load_log' AS t, etl_load_date AS seen_at, etl_load_date FROM load_log WHERE etl_load_date IS NOT NULL
),
columns AS (
  SELECT s, t, date_trunc('hour', seen_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS h, count(*) AS n,
         max(created_at) AS created_at, max(loaded_at) AS loaded_at, max(captured_at) AS captured_at,
         max(starttime) AS starttime, max(etl_load_date) AS etl_load_date
  FROM seen GROUP BY ALL
),
hours AS (
  SELECT unnest(generate_series(
    (SELECT date_trunc('hour', min(created_at)) FROM monitor_saves),
    (SELECT greatest(max(created_at), (SELECT max(seen_at) FROM seen)) FROM monitor_saves), INTERVAL 1 HOUR)) AS as_of
),
saves AS (
  SELECT *, lead(created_at) OVER (PARTITION BY schema_name, table_name ORDER BY created_at, id) AS until FROM monitor_saves
),
m AS (
  SELECT as_of, schema_name, table_name, name, ts_col,
         (schema_name, table_name) IN (('sales', 'order_items'), ('ops', 'query_log'), ('ops', 'load_log')) AS readable
  FROM hours JOIN saves ON created_at <= as_of AND (until IS NULL OR until > as_of)
),
r AS (
  SELECT as_of, schema_name, table_name, name, ts_col, readable, coalesce(sum(n), 0) AS n,
         max(CASE ts_col WHEN 'created_at' THEN created_at WHEN 'loaded_at' THEN loaded_at WHEN 'captured_at' THEN captured_at
             WHEN 'starttime' THEN starttime WHEN 'etl_load_date' THEN etl_load_date END) AS max_ts
  FROM m LEFT JOIN columns ON s = schema_name AND t = table_name AND h <= as_of
  GROUP BY ALL
)
SELECT as_of, schema_name, table_name, coalesce(nullif(name, ''), schema_name || '.' || table_name) AS display_name,
       CASE WHEN NOT readable THEN 'error' WHEN coalesce(ts_col, '') = '' THEN 'no time column'
            WHEN (table_name, ts_col) NOT IN (('order_items', 'created_at'), ('order_items', 'loaded_at'), ('query_log', 'captured_at'),
                 ('query_log', 'starttime'), ('load_log', 'etl_load_date')) THEN 'error'
            WHEN max_ts IS NULL THEN 'no data' ELSE 'ok' END AS state,
       CASE WHEN readable THEN CAST(n AS BIGINT) END AS row_count, max_ts
FROM r
"""

STALE_MONITOR_COUNT = f"""
WITH b AS ({MONITOR_BOARD}),
f AS (
  SELECT *, state = 'ok' AND CAST(max_ts AT TIME ZONE 'UTC' AS DATE) = DATE '2024-03-20' AS fresh FROM b
)
SELECT TIMESTAMPTZ '2024-03-20 18:00:00+00' AS as_of,
       CAST(count(*) AS BIGINT) AS monitors,
       CAST(count(*) FILTER (WHERE fresh) AS BIGINT) AS ok_fresh,
       CAST(count(*) FILTER (WHERE state IN ('ok', 'no data') AND NOT coalesce(fresh, false)) AS BIGINT) AS stale,
       CAST(count(*) FILTER (WHERE state = 'error') AS BIGINT) AS errors,
       CAST(count(*) FILTER (WHERE state = 'no time column') AS BIGINT) AS no_time_column
FROM f
"""

MONITOR_COVERAGE = f"""
WITH c AS (SELECT DISTINCT schema_name, table_name, true AS listed FROM catalog_snapshot),
m AS (SELECT schema_name, table_name, ts_col, true AS saved FROM ({MONITOR_UPSERT})),
t AS (SELECT schema_name, table_name, list_sort(list_distinct(list(column_name))) AS names FROM ({TIMESTAMP_CANDIDATES})
      WHERE column_name IS NOT NULL GROUP BY ALL),
e AS (SELECT schema_name, table_name, CAST(sum(est_rows) AS BIGINT) AS est_rows FROM table_stats GROUP BY ALL)
SELECT schema_name, table_name,
       CASE WHEN saved IS NULL THEN 'unmonitored' WHEN listed IS NULL THEN 'gone' ELSE 'monitored' END AS status,
       ts_col, coalesce(names, []) AS ts_candidates, est_rows
FROM c FULL JOIN m USING (schema_name, table_name) LEFT JOIN t USING (schema_name, table_name)
     LEFT JOIN e USING (schema_name, table_name)
WHERE schema_name NOT IN ('information_schema', 'pg_catalog', 'pg_internal')
"""
