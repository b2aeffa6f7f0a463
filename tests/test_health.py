import datetime as dt
import json
import os
import tempfile

from pacewatch import schemas
from pacewatch.operators import alerts, health
from rows import ts


def _ticks(spark, rows):
    return spark.createDataFrame(rows, schemas.HEALTH_TICKS)


def _tick(scope, minute, running=1, tickets=0, threshold=10, refresh_same_day=True):
    t = ts("2024-01-01 10:00:00") + dt.timedelta(minutes=minute)
    refresh = t.replace(second=0, microsecond=0) if refresh_same_day else t - dt.timedelta(days=1)
    return (scope, t, threshold, running, refresh, tickets, None)


def test_alerts_within_a_bucket(spark):
    rows = [
        _tick("aa", 0), _tick("aa", 1),  # A, A: one alert
        _tick("ahA", 0), _tick("ahA", 1, running=0), _tick("ahA", 2),  # A, healthy, A: one alert
        _tick("aba", 0), _tick("aba", 1, running=2), _tick("aba", 2),  # A, B, A: three alerts
        _tick("next", 0), _tick("next", 16),  # a new bucket always alerts
    ]
    out = alerts.alert_dedup(_ticks(spark, rows))
    counts = {}
    for r in out.collect():
        counts[r.scope] = counts.get(r.scope, 0) + 1
    assert counts == {"aa": 1, "ahA": 1, "aba": 3, "next": 2}


def test_query_flag_needs_a_threshold_of_ten(spark):
    flags = alerts.anomaly_flags(_ticks(spark, [_tick("s", 0, running=3, threshold=5)])).collect()[0]
    assert not flags.query_bad and not flags.alertable and not flags.any_bad


def test_payload_sections_follow_the_flags(spark):
    rows = [_tick("s", 0, running=3, tickets=2, refresh_same_day=False)]
    msg = alerts.alert_payload(alerts.alert_dedup(_ticks(spark, rows))).collect()[0]
    blocks = json.loads(msg.blocks)
    assert msg.text == "🚨 Warehouse monitor — errors"
    assert [b["type"] for b in blocks] == ["header", "context", "divider", "section", "section", "section"]
    assert blocks[3]["text"]["text"] == "*Queries acima de 10 min:* 3"
    assert blocks[4]["text"]["text"] == "*Último refresh (UTC):* 31/12/2023 10:00:00 UTC"
    assert blocks[1]["elements"][0]["text"].startswith("⏱️ 2024-01-01 07:00")


def test_outbox_replay_appends_nothing(spark):
    rows = [_tick("s", 0), _tick("s", 1, running=5)]
    messages = alerts.alert_payload(alerts.alert_dedup(_ticks(spark, rows)))
    path = os.path.join(tempfile.mkdtemp(), "outbox")
    alerts.append_to_outbox(spark, messages, path)
    alerts.append_to_outbox(spark, messages, path)
    assert spark.read.parquet(path).count() == 2


def test_incident_candidates_and_cooldown(spark):
    rows = [_tick("s", m, running=1, tickets=1) for m in (0, 20, 31)]
    out = health.incident_history(_ticks(spark, rows)).collect()
    got = sorted((r.error_type, r.ts.minute) for r in out)
    assert got == [("long_query", 0), ("long_query", 31), ("tickets_opened", 0), ("tickets_opened", 31)]
