"""Landed API responses and saved pages turned into typed rows.

Responses are stored as raw text (``api_responses``).  Bodies are parsed on executors
with ``try_parse_json`` into the VARIANT type, so refused, truncated or HTML bodies give
no rows instead of failing the job, and the varying envelopes of the workflow API (a bare
list, ``results``, ``flows``, ``executions`` or one object) are unwrapped by path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An ISO-8601 instant: minutes, seconds, a fraction, and a 'Z' or an offset of hours with or without minutes.
_ISO = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)$"


def parse_instant(text: Column) -> Column:
    """An ISO-8601 instant with its offset, or NULL when the text does not parse.  Digits beyond microseconds are cut."""
    point = F.translate(text, ",", ".")
    full = F.when(F.substring(text, 17, 1) == ":", point).otherwise(
        F.concat(F.substring(text, 1, 16), F.lit(":00"), F.substr(text, F.lit(17)))
    )
    return F.when(F.regexp_like(text, F.lit(_ISO)), full.try_cast("timestamp"))


def _get(v: Column, path: str, type_: str = "string") -> Column:
    return F.try_variant_get(v, path, type_)


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _is_array(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))


WORKFLOW_KINDS = ("flows", "executions", "execution_detail")
JSON_KINDS = ("issue_search", *WORKFLOW_KINDS)
KINDS = (*JSON_KINDS, "flow_page")


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def unwrapped(responses: DataFrame) -> DataFrame:
    """Every response with what its body holds, each body parsed once.

    ``readable``: the body of a JSON response parses.  ``elements``: the tickets, flows or
    executions of a successful JSON response.  ``cells``: the cells of every table row of a
    successful page.  NULL where a response can't have them.
    """
    kind, doc = F.col("kind"), F.col("doc")
    ok = F.col("status_code") == 200
    array = "array<variant>"
    tbody = F.regexp_extract("body", r"(?is)<tbody[^>]*>(.*?)</tbody>", 1)
    cells = F.transform(
        F.regexp_extract_all(tbody, F.lit(r"(?is)<tr[^>]*>(.*?)</tr>"), 1),
        lambda row: F.transform(
            F.regexp_extract_all(row, F.lit(r"(?is)<td[^>]*>(.*?)</td>"), 1),
            lambda cell: _strip(F.regexp_replace(cell, r"<[^>]*>", "")),
        ),
    )
    elements = (
        F.when(kind == "issue_search", F.when(_is_object(doc), _get(doc, "$.issues", array)))
        .when(_is_array(doc), _get(doc, "$", array))
        .when(kind == "execution_detail", F.when(doc.isNotNull(), F.array(doc)))
        .when(_is_object(doc), F.coalesce(*(_get(doc, f"$.{name}", array) for name in ("results", "flows", "executions"))))
    )
    return responses.withColumn("doc", F.when(ok & kind.isin(*JSON_KINDS), F.try_parse_json("body"))).select(
        *responses.columns, doc.isNotNull().alias("readable"), elements.alias("elements"),
        F.when(ok & (kind == "flow_page"), cells).alias("cells"),
    )


def row_count(elements: Column, cells: Column) -> Column:
    """How many typed rows a response of ``unwrapped`` gives."""
    found = F.when(cells.isNotNull(), F.size(F.filter(cells, lambda row: F.size(row) >= 5))).otherwise(
        F.size(F.filter(elements, _is_object))
    )
    return F.greatest(F.coalesce(found, F.lit(0)), F.lit(0)).cast("bigint")


def _answered(read: DataFrame, *kinds: str) -> DataFrame:
    return read.filter(F.col("kind").isin(*kinds) & (F.col("status_code") == 200))


def _objects(read: DataFrame, *columns: str) -> DataFrame:
    # The outer form keeps Spark from testing the array in a filter, for which it would parse the body again.
    return read.select(*columns, F.posexplode_outer("elements").alias("position", "e")).filter(_is_object(F.col("e")))


def ticket_rows(read: DataFrame) -> DataFrame:
    """One typed row per ticket in responses of ``unwrapped``."""
    e = F.col("e")
    return _objects(_answered(read, "issue_search"), "response_id", "fetched_at").select(
        "response_id",
        "fetched_at",
        F.col("position").cast("int").alias("position"),
        _get(e, "$.key").alias("key"),
        _get(e, "$.fields.project.key").alias("project"),
        _get(e, "$.fields.resolution.name").alias("resolution"),
        _get(e, "$.fields.status.statusCategory.name").alias("status_category"),
        _get(e, "$.fields.status.name").alias("status"),
        _get(e, "$.fields.assignee.displayName").alias("assignee"),
        _get(e, "$.fields.summary").alias("summary"),
        _get(e, "$.fields.updated").alias("updated"),
    ).withColumn("updated_at", parse_instant(F.col("updated")))


def workflow_rows(read: DataFrame) -> DataFrame:
    """One typed row per flow or execution in responses of ``unwrapped``."""
    e = F.col("e")
    is_flow = F.col("kind") == "flows"
    return _objects(_answered(read, *WORKFLOW_KINDS), "response_id", "kind", "fetched_at").select(
        "response_id",
        "kind",
        "fetched_at",
        F.col("position").cast("int").alias("position"),
        F.when(is_flow, "flow").otherwise("execution").alias("entity"),
        _get(e, "$.id").alias("id"),
        _get(e, "$.namespace").alias("namespace"),
        F.when(is_flow, _get(e, "$.id")).otherwise(_get(e, "$.flowId")).alias("flow_id"),
        _get(e, "$.state.current").alias("state"),
        F.coalesce(
            parse_instant(_get(e, "$.state.startDate")),
            parse_instant(_get(e, "$.startDate")),
            parse_instant(_get(e, "$.createdDate")),
        ).alias("start_at"),
        parse_instant(_get(e, "$.state.endDate")).alias("end_at"),
    )


def page_rows(read: DataFrame) -> DataFrame:
    """One row per flow listed on the pages of ``unwrapped``: table rows with at least five cells."""
    rows = _answered(read, "flow_page").select(
        "response_id", "fetched_at", F.posexplode_outer("cells").alias("position", "cell")
    )
    cell = F.col("cell")
    return rows.filter(F.size(cell) >= 5).select(
        "response_id",
        (F.col("position") + 1).cast("int").alias("row_number"),
        cell[0].alias("flow_id"),
        cell[2].alias("namespace"),
        cell[3].alias("last_run"),
        cell[4].alias("status"),
        F.col("fetched_at").alias("extracted_at"),
    )


def ticket_json_ingest(responses: DataFrame) -> DataFrame:
    """One typed row per issue object of successful ticket search responses."""
    return ticket_rows(unwrapped(responses))


def workflow_json_ingest(responses: DataFrame) -> DataFrame:
    """One typed row per flow or execution object of successful workflow API responses."""
    return workflow_rows(unwrapped(responses))


def workflow_html_ingest(responses: DataFrame) -> DataFrame:
    """Flow rows from saved workflow list pages: each tbody row with at least five cells."""
    return page_rows(unwrapped(responses))
