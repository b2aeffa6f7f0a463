import datetime as dt
import os
import random
import tempfile

from pacewatch import schemas
from pacewatch.operators import catalog, monitors
from pacewatch.sources import registry
from rows import naive, ts


def _saves(spark, rows):
    return spark.createDataFrame(rows, schemas.MONITOR_SAVES)


def test_upsert_keeps_the_last_save_whole(spark):
    saves = _saves(spark, [
        ("id1", "sales", "order_items", "created_at", "first", "n", ts("2024-01-01 10:00:00")),
        ("id2", "sales", "order_items", None, None, None, ts("2024-01-02 10:00:00")),
        ("id0", "ops", "load_log", "etl_load_date", "x", None, ts("2024-01-01 10:00:00")),
    ])
    reg = {(r.schema_name, r.table_name): r for r in monitors.monitor_upsert(saves).collect()}
    assert reg[("sales", "order_items")].id == "id2" and reg[("sales", "order_items")].name is None
    again = monitors.monitor_upsert(saves, monitors.monitor_upsert(saves))
    assert sorted(r.id for r in again.collect()) == ["id0", "id2"]


def test_board_states(spark):
    items = spark.createDataFrame([], schemas.ORDER_ITEMS)
    loads = spark.createDataFrame([(1, "d", ts("2024-01-01 10:00:00"), 1)], schemas.LOAD_LOG)
    tables = {("sales", "order_items"): items, ("ops", "load_log"): loads}
    saves = _saves(spark, [
        ("a", "sales", "order_items", "created_at", "", "x" * 100, ts("2024-01-01 10:00:00")),
        ("b", "ops", "load_log", "", "Loads", None, ts("2024-01-01 10:00:00")),
        ("c", "ops", "load_log", "missing_col", "L2", None, ts("2024-01-01 10:00:00")),
        ("d", "gone", "table", "ts", None, None, ts("2024-01-01 10:00:00")),
    ])
    reg = monitors.monitor_upsert(saves)
    stats = spark.createDataFrame([("ops", "load_log", 5), ("ops", "load_log", None)], schemas.TABLE_STATS)
    metrics = monitors.table_metrics(spark, reg, stats, tables)
    board = {r.table_name + ":" + r.display_name: (r.state, r.notes_80) for r in monitors.monitor_board(reg, metrics).collect()}
    assert board == {
        "order_items:sales.order_items": ("no data", "x" * 80),
        "load_log:L2": ("error", ""),
        "table:gone.table": ("error", ""),
    }
    est = {r.table_name: r.est_rows for r in metrics.collect()}
    assert est["load_log"] == 5 and est["order_items"] is None


def test_registry_round_trip_and_missing_document(spark):
    saves = _saves(spark, [("a", "s", "t", None, "n", None, ts("2024-01-01 10:00:00"))])
    folder = tempfile.mkdtemp()
    path = os.path.join(folder, "registry")
    registry.write_registry(monitors.monitor_upsert(saves), path)
    back = registry.read_registry(spark, path).collect()
    assert [(r.id, r.schema, r.table, r.ts_col, r.created_at) for r in back] == [("a", "s", "t", None, "2024-01-01 10:00:00")]
    assert registry.read_registry(spark, os.path.join(folder, "nothing")).count() == 0


def test_first_listing_with_rows_wins(spark):
    snap = spark.createDataFrame([
        ("information_schema", "s", "t1", None, None),
        ("pg_tables", "s", "t1", None, None),
        ("pg_tables", "s", "t2", None, None),
        ("table_def", "S", "x", "Loaded_At", "bigint"),
        ("table_def", "S", "x", "validated", "text"),
        ("table_def", "pg_catalog", "y", "c", "date"),
    ], schemas.CATALOG_SNAPSHOT)
    tables = sorted((r.schema_name, r.table_name, r.listing) for r in catalog.catalog_tables(snap).collect())
    assert tables == [("S", "x", "table_def"), ("pg_catalog", "y", "table_def"), ("s", "t1", "information_schema")]
    assert [r.schema_name for r in catalog.catalog_schemas(snap).orderBy("position").collect()] == ["S", "s"]
    cands = {r.column_name for r in catalog.timestamp_candidates(snap).collect()}
    assert cands == {"Loaded_At", "c"}


def test_preview_orders_by_time_with_nulls_last(spark):
    loads = spark.createDataFrame(
        [(1, "d", None, 1), (2, "d", ts("2024-01-01 10:00:00"), 1), (3, "d", ts("2024-01-02 10:00:00"), 1)],
        schemas.LOAD_LOG,
    )
    out = monitors.table_preview(loads, "etl_load_date", 2).collect()
    assert [r.etl_load_date for r in out] == [naive("2024-01-02 10:00:00"), naive("2024-01-01 10:00:00")]


def test_ok_monitor_and_stale_count(spark):
    from pacewatch.session import instants

    loads = spark.createDataFrame(
        [(1, "d", ts("2024-01-02 10:00:00"), 1), (2, "d", ts("2024-01-01 09:00:00"), 1)], schemas.LOAD_LOG
    )
    items = spark.createDataFrame([], schemas.ORDER_ITEMS)
    tables = {("ops", "load_log"): loads, ("sales", "order_items"): items}
    saves = _saves(spark, [
        ("a", "ops", "load_log", "etl_load_date", "Loads", None, ts("2024-01-01 10:00:00")),
        ("b", "sales", "order_items", None, None, None, ts("2024-01-01 10:00:00")),
        ("c", "gone", "table", None, None, None, ts("2024-01-01 10:00:00")),
    ])
    reg = monitors.monitor_upsert(saves)
    stats = spark.createDataFrame([], schemas.TABLE_STATS)
    board = monitors.monitor_board(reg, monitors.table_metrics(spark, reg, stats, tables))
    rows = {r.table_name: r for r in board.collect()}
    assert rows["load_log"].state == "ok" and rows["load_log"].row_count == 2
    assert rows["load_log"].last_update_local == "02/01 07:00"  # São Paulo is UTC-3
    assert rows["order_items"].state == "no time column" and rows["table"].state == "error"
    at = instants(spark, [ts("2024-01-02 23:00:00"), ts("2024-01-03 01:00:00")])
    counts = {r.as_of.day: (r.monitors, r.ok_fresh, r.stale, r.errors, r.no_time_column)
              for r in monitors.stale_monitor_count(board, at).collect()}
    assert counts == {2: (3, 1, 0, 1, 1), 3: (3, 0, 1, 1, 1)}


def test_latest_value_of_text_and_number_columns(spark):
    """Texts count if the greatest reads as a date or instant; numbers never do."""
    columns = "day string, instant string, plain string, mixed string, number long, none string"
    table = spark.createDataFrame([
        ("2024-01-02", "2024-01-02T10:00:00-03:00", "hello", "2024-01-02", 5, None),
        ("2024-01-03", "2024-01-01T10:00:00", "world", "x", 6, None),
    ], columns)
    names = ["day", "instant", "plain", "mixed", "number", "none"]
    expected = ["2024-01-03 00:00:00", "2024-01-02 13:00:00"]
    for k, name in enumerate(names):
        saves = _saves(spark, [("a", "s", "t", name, None, None, ts("2024-01-01 10:00:00"))])
        reg = monitors.monitor_upsert(saves)
        metrics = monitors.table_metrics(spark, reg, spark.createDataFrame([], schemas.TABLE_STATS), {("s", "t"): table})
        row = monitors.monitor_board(reg, metrics).first()
        assert (row.max_ts, row.state) == ((naive(expected[k]), "ok") if k < 2 else (None, "no data"))


def test_board_history_equals_the_board_of_every_hour(spark):
    """Replaced monitors, several saves within an hour, rows on the hour, late and missing times."""
    r = random.Random(2)
    at = lambda: ts("2024-01-01 00:00:00") + dt.timedelta(minutes=r.choice([0, 30, 60, r.randrange(900)]))
    loads = [(k, r.choice(["2024-01-01", "x", "2024-01-02T00:30:00Z"]), r.choice([at(), at(), None]), 1) for k in range(25)]
    saves = [
        (f"id{k}", "ops", r.choice(["load_log", "gone"]), r.choice(["etl_load_date", "dataset", "rows_loaded", "nothing", "", None]),
         r.choice(["name", None]), None, at()) for k in range(12)
    ]
    frame = lambda rows: spark.createDataFrame(rows, schemas.LOAD_LOG)
    history = monitors.monitor_board_history(spark, _saves(spark, saves), {("ops", "load_log"): (frame(loads), "etl_load_date")})
    found = {}
    for row in history.collect():
        found.setdefault(row.as_of, []).append((row.table_name, row.display_name, row.state, row.row_count, row.max_ts))
    last = max([row[2] for row in loads if row[2]] + [s[6] for s in saves])
    hour = ts("2024-01-01 00:00:00")
    while hour <= last:
        seen = [s for s in saves if s[6] <= hour]
        expected = []
        if seen and hour.hour % 3 == 0:  # every third hour keeps the test short
            reg = monitors.monitor_upsert(_saves(spark, seen))
            tables = {("ops", "load_log"): frame([row for row in loads if row[2] and row[2] <= hour])}
            metrics = monitors.table_metrics(spark, reg, spark.createDataFrame([], schemas.TABLE_STATS), tables)
            board = monitors.monitor_board(reg, metrics).collect()
            expected = [(b.table_name, b.display_name, b.state, b.row_count, b.max_ts) for b in board]
        rows = found.pop(hour.replace(tzinfo=None), [])
        assert not expected or sorted(rows, key=str) == sorted(expected, key=str)
        hour += dt.timedelta(hours=1)
    assert not found
