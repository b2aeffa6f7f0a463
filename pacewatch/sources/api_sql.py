"""Plain-SQL statements of the response ingest, for DuckDB, checking ``api``."""

# An ISO-8601 instant with an offset; anything else is NULL.
_ISO = r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:?\d{2})'"


def _instant(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {_ISO}) THEN try_cast({expr} AS TIMESTAMPTZ) END"


TICKET_JSON_INGEST = f"""
WITH r AS (
  SELECT response_id, fetched_at, body FROM api_responses
  WHERE kind = 'issue_search' AND status_code = 200 AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.issues') = 'ARRAY'
),
e AS (
  SELECT response_id, fetched_at, p AS position, json_extract(body, '$.issues[' || p || ']') AS el
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.issues') AS BIGINT))) AS p FROM r)
),
t AS (
  SELECT response_id, fetched_at, CAST(position AS INTEGER) AS position,
         json_extract_string(el, '$.key') AS key,
         json_extract_string(el, '$.fields.project.key') AS project,
         json_extract_string(el, '$.fields.resolution.name') AS resolution,
         json_extract_string(el, '$.fields.status.statusCategory.name') AS status_category,
         json_extract_string(el, '$.fields.status.name') AS status,
         json_extract_string(el, '$.fields.assignee.displayName') AS assignee,
         json_extract_string(el, '$.fields.summary') AS summary,
         json_extract_string(el, '$.fields.updated') AS updated
  FROM e WHERE json_type(el) = 'OBJECT'
)
SELECT *, {_instant("updated")} AS updated_at FROM t
"""

WORKFLOW_JSON_INGEST = f"""
WITH r AS (
  SELECT response_id, kind, fetched_at, CAST(body AS JSON) AS doc FROM api_responses
  WHERE kind IN ('flows', 'executions', 'execution_detail') AND status_code = 200 AND json_valid(body)
),
a AS (
  SELECT response_id, kind, fetched_at,
         CASE WHEN json_type(doc) = 'ARRAY' THEN doc
              WHEN kind = 'execution_detail' THEN json_array(doc)
              WHEN json_type(doc) = 'OBJECT' THEN coalesce(
                CASE WHEN json_type(doc, '$.results') = 'ARRAY' THEN json_extract(doc, '$.results') END,
                CASE WHEN json_type(doc, '$.flows') = 'ARRAY' THEN json_extract(doc, '$.flows') END,
                CASE WHEN json_type(doc, '$.executions') = 'ARRAY' THEN json_extract(doc, '$.executions') END)
         END AS els
  FROM r
),
e AS (
  SELECT response_id, kind, fetched_at, p AS position, json_extract(els, '$[' || p || ']') AS el
  FROM (SELECT *, unnest(range(CAST(json_array_length(els) AS BIGINT))) AS p FROM a WHERE els IS NOT NULL)
)
SELECT response_id, kind, fetched_at, CAST(position AS INTEGER) AS position,
       CASE WHEN kind = 'flows' THEN 'flow' ELSE 'execution' END AS entity,
       json_extract_string(el, '$.id') AS id,
       json_extract_string(el, '$.namespace') AS namespace,
       CASE WHEN kind = 'flows' THEN json_extract_string(el, '$.id')
            ELSE json_extract_string(el, '$.flowId') END AS flow_id,
       json_extract_string(el, '$.state.current') AS state,
       coalesce({_instant("json_extract_string(el, '$.state.startDate')")},
                {_instant("json_extract_string(el, '$.startDate')")},
                {_instant("json_extract_string(el, '$.createdDate')")}) AS start_at,
       {_instant("json_extract_string(el, '$.state.endDate')")} AS end_at
FROM e WHERE json_type(el) = 'OBJECT'
"""

WORKFLOW_HTML_INGEST = r"""
WITH p AS (
  SELECT response_id, fetched_at,
         regexp_extract_all(regexp_extract(body, '(?is)<tbody[^>]*>(.*?)</tbody>', 1),
                            '(?is)<tr[^>]*>(.*?)</tr>', 1) AS trs
  FROM api_responses WHERE kind = 'flow_page' AND status_code = 200
),
r AS (
  SELECT response_id, fetched_at, i AS row_number, trs[i] AS tr
  FROM (SELECT *, generate_subscripts(trs, 1) AS i FROM p)
),
c AS (
  SELECT response_id, fetched_at, row_number,
         list_transform(regexp_extract_all(tr, '(?is)<td[^>]*>(.*?)</td>', 1),
                        lambda x: regexp_replace(regexp_replace(x, '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g')) AS cells
  FROM r
)
SELECT response_id, CAST(row_number AS INTEGER) AS row_number, cells[1] AS flow_id, cells[3] AS namespace,
       cells[4] AS last_run, cells[5] AS status, fetched_at AS extracted_at
FROM c WHERE len(cells) >= 5
"""
