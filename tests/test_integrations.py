import json

from pacewatch import schemas
from pacewatch.operators import tickets, workflows
from pacewatch.sources import api
from rows import naive, ts


def _responses(spark, rows):
    full = [(i, kind, ts("2024-01-01 10:00:00"), code, "application/json", "https://example.invalid", body)
            for i, (kind, code, body) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.API_RESPONSES)


def _execution(i):
    return {"id": f"e{i}", "namespace": "ns", "flowId": "f", "state": {"current": "SUCCESS"}}


def test_workflow_shapes(spark):
    # Made-up API bodies covering every envelope, plus refused and broken ones.
    rows = [
        ("executions", 200, json.dumps([_execution(1), 5])),
        ("executions", 200, json.dumps({"results": [_execution(2)], "total": 1})),
        ("flows", 200, json.dumps({"flows": [{"id": "f", "namespace": "ns"}]})),
        ("executions", 200, "<html><body>login<br></body></html>"),
        ("executions", 403, json.dumps([_execution(3)])),
        ("executions", 200, json.dumps({"results": [], "executions": [_execution(4)]})),
        ("executions", 200, '[{"id": "e5"'),
        ("execution_detail", 200, json.dumps(_execution(6))),
    ]
    out = api.workflow_json_ingest(_responses(spark, rows))
    got = sorted((r.response_id, r.position, r.entity, r.id) for r in out.collect())
    assert got == [(0, 0, "execution", "e1"), (1, 0, "execution", "e2"), (2, 0, "flow", "f"),
                   (7, 0, "execution", "e6")]


def test_execution_dates_and_labels(spark):
    e = {"id": "e1", "namespace": "ns", "flowId": "f", "createdDate": "2024-01-01T10:00:00.000Z",
         "state": {"current": "KILLED", "startDate": "ontem", "endDate": "2024-01-01T07:01:30.500-0300"}}
    rows = api.workflow_json_ingest(_responses(spark, [("executions", 200, json.dumps([e]))]))
    status = workflows.execution_status(rows).collect()[0]
    assert status.start_at == naive("2024-01-01 10:00:00")
    assert status.duration_s == 90.5
    assert status.message == "Execução cancelada"


def test_html_rows_need_five_cells(spark):
    page = ("<table><thead><tr><th>x</th></tr></thead><tbody>"
            "<tr><td> f1 </td><td>d</td><td>ns</td><td>2024</td><td>OK<br></td><td>b</td></tr>"
            "<tr><td>f2</td><td>d</td><td>ns</td><td>2024</td></tr></tbody></table>")
    out = api.workflow_html_ingest(_responses(spark, [("flow_page", 200, page)])).collect()
    assert [(r.row_number, r.flow_id, r.namespace, r.status) for r in out] == [(1, "f1", "ns", "OK")]


def test_flow_board_and_fallback(spark):
    api_rows = api.workflow_json_ingest(_responses(spark, [("executions", 200, json.dumps([_execution(1)]))]))
    page = ("<tbody><tr><td>f</td><td>d</td><td>ns</td><td>t</td><td>s</td></tr>"
            "<tr><td>g</td><td>d</td><td>ns</td><td>t</td><td>s</td></tr></tbody>")
    pages = api.workflow_html_ingest(_responses(spark, [("flow_page", 200, page)]))
    flows = workflows.flow_source_fallback(api_rows, pages)
    assert sorted((r.flow_id, r.source) for r in flows.collect()) == [("f", "page"), ("g", "page")]
    latest = workflows.latest_execution(workflows.execution_status(api_rows))
    board = {r.flow_id: (r.last_state, r.runs) for r in workflows.flow_status_board(flows, latest).collect()}
    assert board == {"f": ("SUCCESS", 1), "g": ("NO_EXECUTIONS", 0)}


def _issue(key, summary, assignee="Plantão DW", category="To Do", resolution=None, project="DW"):
    return {"key": key, "fields": {
        "summary": summary, "updated": "2024-02-03T14:22:10.000-0300",
        "status": {"name": "Aberto", "statusCategory": {"name": category}},
        "assignee": None if assignee is None else {"displayName": assignee},
        "project": {"key": project}, "resolution": None if resolution is None else {"name": resolution}}}


def test_ticket_state_is_the_latest_observation(spark):
    # Made-up ticket search responses: DW-1 is closed in a later response.
    first = {"issues": [_issue("DW-1", None), _issue("DW-2", ""), _issue("DW-3", " \t x \n", assignee=None),
                        _issue("dw-4", "y", project="dw")]}
    later = {"issues": [_issue("DW-1", "z", resolution="Fixed")]}
    rows = [("issue_search", 200, json.dumps(first)), ("issue_search", 200, json.dumps(later)),
            ("issue_search", 403, "<html>403</html>")]
    issues = api.ticket_json_ingest(_responses(spark, rows))
    open_rows = tickets.open_tickets(issues)
    shown = {r.key_text: (r.summary_text, r.assignee_text, r.updated_local, r.url)
             for r in tickets.ticket_rows(open_rows).collect()}
    assert shown == {
        "DW-2": ("N/A", "Plantão DW", "03/02 14:22", "https://tickets.example.invalid/browse/DW-2"),
        "DW-3": ("x", "—", "03/02 14:22", "https://tickets.example.invalid/browse/DW-3"),
    }
    assert tickets.open_ticket_count(open_rows).collect()[0].open_tickets == 2


def test_flow_listing_counts_all_and_lists_the_first_n(spark):
    flows = spark.createDataFrame(
        [("ns", "c", "api"), ("ns", "a", "api"), ("ns", "b", "api"), (None, "z", "api")],
        "namespace string, flow_id string, source string",
    )
    got = {r.namespace: (r.total_flows, list(r.flows)) for r in workflows.flow_listing(flows, 2).collect()}
    assert got == {"ns": (3, ["ns.a", "ns.b"]), None: (1, ["z"])}
