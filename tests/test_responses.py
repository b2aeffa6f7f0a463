"""Typed response tables filled while responses land, and the jobs that read them."""

import json
import os
import tempfile

import pytest
from compare import data_dir
from pacewatch import schemas
from pacewatch.plans import integrations
from pacewatch.sources import api
from pacewatch.streaming import responses
from pyspark.sql import functions as F
from rows import naive, ts

PAGE = "<table><tbody><tr><td>f</td><td></td><td>ns</td><td>now</td><td>ok</td></tr><tr><td>short</td></tr></tbody></table>"
# Made-up responses: kind, status, body, and the outcome and number of rows expected.
RESPONSES = [
    ("issue_search", 200, json.dumps({"issues": [{"key": "A-1"}, 7, {"key": "A-2"}]}), "loaded", 2),
    ("issue_search", 200, json.dumps({"issues": []}), "empty", 0),
    ("issue_search", 200, json.dumps([{"key": "A-3"}]), "empty", 0),
    ("issue_search", 403, json.dumps({"issues": [{"key": "A-4"}]}), "refused", 0),
    ("issue_search", None, json.dumps({"issues": [{"key": "A-5"}]}), "refused", 0),
    ("flows", 200, json.dumps({"results": [{"id": "f", "namespace": "ns"}]}), "loaded", 1),
    ("executions", 200, '[{"id": "e1"', "unreadable", 0),
    ("executions", 200, None, "unreadable", 0),
    ("executions", 200, "null", "empty", 0),
    ("execution_detail", 200, json.dumps({"id": "e2"}), "loaded", 1),
    ("flow_page", 200, PAGE, "loaded", 1),
    ("flow_page", 200, "no table", "empty", 0),
    ("flow_page", 200, None, "empty", 0),
    ("Flows", 200, "[]", "unknown", 0),
    (None, 500, None, "unknown", 0),
]


def _frame(spark, numbers):
    rows = [(i, RESPONSES[i][0], ts("2024-01-01 10:00:00"), RESPONSES[i][1], None, None, RESPONSES[i][2]) for i in numbers]
    return spark.createDataFrame(rows, schemas.API_RESPONSES)


def _folders():
    base = tempfile.mkdtemp(prefix="responses-")
    return [os.path.join(base, name) for name in ("landing", "checkpoint", "table")]


def test_ingest_in_parts_equals_one_pass(spark):
    landing, checkpoint, table = _folders()
    numbers = list(range(len(RESPONSES)))
    for part in (numbers[1::2], numbers[::2]):
        _frame(spark, part).write.mode("append").parquet(landing)
        responses.stream_response_ingest(spark, landing, checkpoint, table)
    responses.stream_response_ingest(spark, landing, checkpoint, table)  # a run without news adds nothing

    receipts = {r.response_id: (r.outcome, r.row_count) for r in responses.read_receipts(spark, table).collect()}
    assert receipts == {i: expected[3:] for i, expected in enumerate(RESPONSES)}
    every = _frame(spark, numbers)
    for kept, batch in (
        (responses.read_tickets, api.ticket_json_ingest),
        (responses.read_workflow_rows, api.workflow_json_ingest),
        (responses.read_page_rows, api.workflow_html_ingest),
    ):
        assert kept(spark, table).columns == batch(every).columns
        assert sorted(kept(spark, table).collect(), key=str) == sorted(batch(every).collect(), key=str)
    aside = {r.response_id: r.body for r in responses.read_quarantine(spark, table).collect()}
    assert aside == {i: r[2] for i, r in enumerate(RESPONSES) if r[3] in responses.SET_ASIDE}


def test_a_batch_read_again_after_a_stop_repeats_no_row(spark, monkeypatch):
    landing, checkpoint, table = _folders()
    _frame(spark, range(len(RESPONSES))).write.parquet(landing)
    with monkeypatch.context() as stop:
        stop.setattr(api, "page_rows", lambda read: read.select(F.raise_error(F.lit("stopped"))))
        with pytest.raises(Exception, match="stopped"):
            responses.stream_response_ingest(spark, landing, checkpoint, table)
    assert responses.read_tickets(spark, table).count() == 2
    responses.stream_response_ingest(spark, landing, checkpoint, table)
    assert responses.read_tickets(spark, table).count() == 2
    assert responses.read_receipts(spark, table).count() == len(RESPONSES)


def test_jobs_give_the_same_from_kept_rows(spark):
    root = data_dir("sf0.001")
    _, checkpoint, table = _folders()
    landing = tempfile.mkdtemp(prefix="responses-") + "/landing"
    spark.read.parquet(f"{root}/api_responses.parquet").write.parquet(landing)
    responses.stream_response_ingest(spark, landing, checkpoint, table)
    for job in (
        integrations.run_open_ticket_count, integrations.run_flow_source_fallback, integrations.run_flow_status_board,
        integrations.run_flow_state_counts, integrations.run_flow_listing,
    ):
        fresh, kept = job(spark, root), job(spark, root, ingested=table)
        assert sorted(fresh.collect(), key=str) == sorted(kept.collect(), key=str)
        assert "api_responses" not in kept._jdf.queryExecution().optimizedPlan().toString()


def test_a_body_is_parsed_once(spark):
    root = data_dir("sf0.001")
    parses = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("parseJson(")
    assert parses(integrations.run_execution_status(spark, root)) == 1
    assert parses(integrations.run_open_tickets(spark, root)) == 1


def test_instants(spark):
    texts = {
        "2024-01-02T03:04Z": "2024-01-02 03:04:00",
        "2024-01-02T03:04+03": "2024-01-02 00:04:00",
        "2024-01-02T03:04:05,1234567-0330": "2024-01-02 06:34:05.123456",
        "2024-01-02T03:04:05.5+03:00": "2024-01-02 00:04:05.500000",
        "2024-01-02T03:04:05": None, "2024-02-30T03:04:05Z": None, "2024-01-02T25:04:05Z": None,
        "2024-01-02 03:04:05Z": None, "2024-01-02": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", api.parse_instant(F.col("t")).alias("at"))
    assert {r.t: r["at"] for r in rows.collect()} == {t: v and naive(v) for t, v in texts.items()}
