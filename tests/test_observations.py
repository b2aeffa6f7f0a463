"""Streamed health observations against the batch replay, in any order of arrival."""

import datetime as dt
import json
import os
import random

import pytest
from pacewatch import schemas
from pacewatch.operators import health
from pacewatch.sources import api
from pacewatch.streaming import jobs, observations
from rows import ts

START = ts("2024-01-01 00:00:00")


def _tables(seed):
    """Three made-up days of snapshots, loads and ticket responses."""
    r = random.Random(seed)
    at = lambda: START + dt.timedelta(minutes=r.randrange(0, 3 * 1440))
    queries = []
    for _ in range(120):
        captured = START + dt.timedelta(minutes=30 * r.randrange(0, 144))
        queries += [(k, captured, r.choice("ab"), "u", captured, r.choice([1, 700_000_000]), "Running", "q") for k in range(r.randint(1, 3))]
    loads = [(k, r.choice(["bi.backlog_orders", "other"]), r.choice([at(), at(), None]), 1) for k in range(40)]
    responses = []
    for k in range(60):
        issues = [
            {"key": f"DW-{r.randrange(12)}", "fields": {
                "project": {"key": "DW"}, "resolution": r.choice([None, {"name": "Done"}]),
                "status": {"name": "s", "statusCategory": {"name": "To Do"}},
            }} for _ in range(r.randint(0, 3))
        ]
        responses.append((k, "issue_search", at(), 200, "application/json", "u", json.dumps({"issues": issues})))
    return [queries, loads, responses]


SCHEMAS = [schemas.QUERY_LOG, schemas.LOAD_LOG, schemas.API_RESPONSES]


def _expected(spark, tables):
    queries, loads, responses = (spark.createDataFrame(t, s) for t, s in zip(tables, SCHEMAS))
    return sorted(map(tuple, health.health_tick_replay(queries, loads, api.ticket_json_ingest(responses)).collect()), key=str)


@pytest.mark.parametrize("order", ["shuffled", "by time"])
def test_observations_equal_the_replay(spark, tmp_path, order):
    tables = _tables(3)
    times = [1, 2, 2]
    for rows, time in zip(tables, times):
        random.Random(5).shuffle(rows)
        if order == "by time":
            rows.sort(key=lambda r: r[time] or START)
    folders = [str(tmp_path / name) for name in ("queries", "loads", "responses")]
    checkpoint, table = str(tmp_path / "checkpoint"), str(tmp_path / "table")
    for part in range(3):
        for rows, schema, folder in zip(tables, SCHEMAS, folders):
            third = rows[part * len(rows) // 3 : (part + 1) * len(rows) // 3]
            spark.createDataFrame(third, schema).write.parquet(f"{folder}/chunk={part}")
        observations.stream_health_ticks(spark, *folders, checkpoint, table)
        received = [rows[: (part + 1) * len(rows) // 3] for rows in tables]
        found = sorted(map(tuple, observations.read_observations(spark, table).collect()), key=str)
        assert found == _expected(spark, received)
    handed_on = spark.read.schema(observations.OBSERVATIONS).parquet(f"{table}/ticks")
    assert sorted((r.scope, r.ts) for r in handed_on.collect()) == sorted((r[0], r[1]) for r in found)
    assert jobs.read_alerts(spark, f"{table}/alerts").count() > 0


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    """As after a stop between the last write and the commit of a batch."""
    tables, table = _tables(8), str(tmp_path)
    queries, loads, responses = (spark.createDataFrame(t, s) for t, s in zip(tables, SCHEMAS))
    arrived = observations._arrived(
        queries, loads, api.ticket_json_ingest(responses), 10, "bi.backlog_orders", "DW", "Plantão DW", observations.DEFAULT
    )
    fold = observations._fold(table, 10)
    halves = arrived.filter("at < '2024-01-02'"), arrived.filter("at >= '2024-01-02'")
    for batch_id, part in ((0, halves[1]), (1, halves[0]), (1, halves[0])):
        fold(part, batch_id)
    assert sorted(map(tuple, observations.read_observations(spark, table).collect()), key=str) == _expected(spark, tables)
    assert len(os.listdir(f"{table}/ticks")) == 2
