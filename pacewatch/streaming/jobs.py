"""Structured Streaming versions of the monitoring jobs.

Every job reads Parquet files as they land in a folder, keeps its state in a checkpoint
folder, and writes its result to a table folder:

* aggregates (daily sales, daily counters, dataset freshness) run in update mode and
  overwrite only the changed partitions with *totals* in ``foreachBatch``, so a replayed
  micro-batch after a restart cannot double count;
* the cooldown and the alert suppression depend on event order, so rows are buffered in
  per-key state and judged in event-time order once the watermark has passed them (alerts:
  once it has passed their bucket).  Their output is appended, keyed by the rows themselves,
  and a replayed batch is skipped by batch id.

Call ``run_available`` to process everything that has landed and stop; run it again
later (or after a crash) with the same checkpoint and it resumes where it stopped.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pacewatch import schemas
from pacewatch.operators import alerts as al
from pacewatch.operators import history as hi
from pacewatch.operators import sales
from pacewatch.session import if_exists, ship_package
from pacewatch.settings import DEFAULT, Settings


def landed(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``source``."""
    ship_package(spark)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_available(writer) -> None:
    """Start ``writer`` with an available-now trigger and wait until it has drained."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def overwrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def store_facts(df: DataFrame, path: str, batch_id: int, partitions: list[str]) -> None:
    """Keep the rows of a micro-batch in a folder of its own, which a replay of the batch overwrites."""
    df.hint("rebalance", *partitions).write.mode("overwrite").partitionBy(*partitions).parquet(f"{path}/batch={batch_id}")


def read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    found = if_exists(lambda: spark.read.schema(ddl).parquet(path))
    return spark.createDataFrame([], ddl) if found is None else found


# ---------------------------------------------------------------------------
# Daily sales measures
# ---------------------------------------------------------------------------

SALES_DDL = "revenue double, cm1 double, cm2 double, last_order_at timestamp, lines bigint, day date"


def stream_sales_kpis(
    spark: SparkSession, source: str, checkpoint: str, table: str, late_days: int = 5,
    settings: Settings = DEFAULT, files_per_batch: int | None = 1,
):
    """Keep each day's weighted revenue, margins, last order and line count current.

    Lines may land up to ``late_days`` after they were created; the watermark lets the
    state of older days go.  Each micro-batch overwrites the changed days with totals.
    """
    items = landed(spark, source, schemas.ORDER_ITEMS, files_per_batch)
    valid = sales.valid_sales(items, settings)
    w = sales.weight_units(settings)
    g = sales.amount_units("price_to_pay") + sales.amount_units("item_shipping_amount")
    per_line = valid.select(
        "created_at",
        (w * g).alias("wg"),
        (w * sales.amount_units("cm1_realized")).alias("wcm1"),
        (w * sales.amount_units("cm2_realized")).alias("wcm2"),
    )
    daily = (
        per_line.withWatermark("created_at", f"{late_days} days")
        .groupBy(F.window("created_at", "1 day").alias("w"))
        .agg(
            F.sum("wg").alias("wg"), F.sum("wcm1").alias("wcm1"), F.sum("wcm2").alias("wcm2"),
            F.max("created_at").alias("last_order_at"), F.count(F.lit(1)).alias("lines"),
        )
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            sales.money_or_zero(F.col("wg"), sales.weighted_scale(settings)).alias("revenue"),
            sales.ratio_or_zero(F.col("wcm1"), F.col("wg")).alias("cm1"),
            sales.ratio_or_zero(F.col("wcm2"), F.col("wg")).alias("cm2"),
            "last_order_at",
            F.col("lines").cast("bigint").alias("lines"),
            F.to_date(F.col("w.start")).alias("day"),
        )
        overwrite_partitions(out, table, "day")

    run_available(
        daily.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    )


def read_sales_kpis(spark: SparkSession, table: str) -> DataFrame:
    return read_or_empty(spark, table, SALES_DDL).select("day", "revenue", "cm1", "cm2", "last_order_at", "lines")


# ---------------------------------------------------------------------------
# Daily counters and dataset freshness
# ---------------------------------------------------------------------------

SUMMARY_DDL = "long_queries bigint, tickets_opened bigint, refresh_delays bigint, kpi_anomalies bigint, date date"


def stream_daily_summary(spark: SparkSession, source: str, checkpoint: str, table: str, files_per_batch: int | None = 1):
    """Maintain the four daily counters; changed dates are overwritten with totals."""
    events = landed(spark, source, schemas.ERROR_EVENTS, files_per_batch)
    counts = hi.daily_summary(events)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.select(*hi.COUNTER_NAMES, "date"), table, "date")

    run_available(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert))


def read_daily_summary(spark: SparkSession, table: str) -> DataFrame:
    return read_or_empty(spark, table, SUMMARY_DDL).select("date", *hi.COUNTER_NAMES)


#: Files of the freshness table, which holds one short row per dataset.
FRESHNESS_FILES = 4
FRESHNESS_DDL = "last_refresh timestamp, loads bigint, dataset string"


def stream_freshness(spark: SparkSession, source: str, checkpoint: str, table: str, files_per_batch: int | None = 1):
    """Keep each dataset's latest load (to the minute) and load count current.

    No instant bound is applied here; freshness status is judged when the table is read,
    so a dataset that stops loading still turns stale.  Every micro-batch replaces the table,
    one row per dataset, with the totals of all.
    """
    loads = landed(spark, source, schemas.LOAD_LOG, files_per_batch)
    latest = loads.groupBy("dataset").agg(
        F.max("etl_load_date").alias("last_load"), F.count(F.lit(1)).alias("loads")
    )

    totals = latest.select(
        F.date_trunc("minute", "last_load").alias("last_refresh"), F.col("loads").cast("bigint").alias("loads"), "dataset"
    )

    def replace(batch: DataFrame, batch_id: int) -> None:
        # The shuffle keeps the counts of all datasets in many tasks; only the rows to store meet.
        batch.repartition(FRESHNESS_FILES, "dataset").write.mode("overwrite").parquet(table)

    run_available(totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(replace))


def read_freshness(spark: SparkSession, table: str) -> DataFrame:
    return read_or_empty(spark, table, FRESHNESS_DDL).select("dataset", "last_refresh", "loads")


# ---------------------------------------------------------------------------
# Order-dependent jobs: buffered per-key state released behind the watermark
# ---------------------------------------------------------------------------

# Column types inside the state functions: times travel as microseconds (bigint).
_PANDAS_TYPES = {"bigint": "Int64", "int": "Int32", "boolean": "boolean", "string": "object"}


def _columns(ddl: str) -> list[tuple[str, str]]:
    return [tuple(part.strip().split(" ", 1)) for part in ddl.split(",")]


def _typed(rows: pd.DataFrame, ddl: str) -> pd.DataFrame:
    out = pd.DataFrame(index=rows.index)
    for name, typ in _columns(ddl):
        out[name] = rows[name].astype(_PANDAS_TYPES[typ])
    return out


def _records(rows: pd.DataFrame) -> list:
    return [[None if pd.isna(v) else (v.item() if hasattr(v, "item") else v) for v in rec]
            for rec in rows.itertuples(index=False)]


SECOND_US = 1_000_000


def _watermark(late: str) -> str:
    """The delay of a watermark that still lets rows through which are exactly ``late``."""
    return f"{late} 1 second"


def _buffered(step, order_cols, in_ddl: str, out_ddl: str, first_of=None):
    """Wrap ``step(rows, carried) -> (accepted_mask, carried)`` into a state function.

    The state holds the carried value and the rows not yet released, as JSON.  Rows of whole
    seconds (``_tu``, microseconds) before the watermark are released in ``order_cols`` order,
    so rows of one second are judged together; the rest wait, with an event-time timeout at
    the end of the earliest second.  With ``first_of``, only the first row of each value of
    that column can count and the others are dropped, which bounds the state of a hot key.
    """
    in_cols = [n for n, _ in _columns(in_ddl)]
    out_cols = [n for n, _ in _columns(out_ddl)]

    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        carried, frames = None, []
        if state.exists:
            carried_json, buffer_json = state.get
            carried = json.loads(carried_json)
            if buffer_json:
                frames.append(pd.DataFrame(json.loads(buffer_json), columns=in_cols))
        if not state.hasTimedOut:
            frames += [b[in_cols] for b in batches if not b.empty]
        if not frames:
            return
        rows = _typed(frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True), in_ddl)
        if first_of:
            rows = rows.sort_values(order_cols, na_position="first", kind="mergesort").drop_duplicates(first_of)
        watermark_us = state.getCurrentWatermarkMs() // 1000 * SECOND_US
        early = (rows["_tu"] < watermark_us).fillna(False).to_numpy(dtype=bool)
        ready, pending = rows[early], rows[~early]
        if not ready.empty:
            ready = ready.sort_values(order_cols, na_position="first", kind="mergesort")
            keep, carried = step(ready, carried)
            out = ready[keep]
            if not out.empty:
                yield _typed(out, out_ddl)[out_cols]
        buffer_json = json.dumps(_records(pending)) if not pending.empty else ""
        state.update((json.dumps(carried), buffer_json))
        if not pending.empty:
            state.setTimeoutTimestamp((int(pending["_tu"].min()) // SECOND_US + 1) * 1000)

    return fn


def _cooldown_step(cooldown_us: int):
    def step(rows: pd.DataFrame, last):
        t = rows["_tsec"].to_numpy(dtype="int64")
        keep = np.zeros(len(t), dtype=bool)
        for i, v in enumerate(t):
            if last is None or v > last + cooldown_us:
                keep[i] = True
                last = int(v)
        return keep, last

    return step


def _append_once(table: str):
    """foreachBatch sink that writes each micro-batch to its own folder, so a batch
    replayed after a restart overwrites itself instead of appending twice."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    return sink


COOLDOWN_COLUMNS = ["id", "scope", "error_type", "error_count", "ts", "details"]
COOLDOWN_DDL = "id bigint, scope string, error_type string, error_count int, ts timestamp, details string"
_COOLDOWN_IN = (
    "id bigint, scope string, error_type string, error_count int, details string, _tu bigint, _tsec bigint"
)
_COOLDOWN_OUT = "id bigint, scope string, error_type string, error_count int, details string, _tu bigint"


def stream_error_cooldown(
    spark: SparkSession, source: str, checkpoint: str, table: str, late: str = "3 hours",
    settings: Settings = DEFAULT, files_per_batch: int | None = 1,
):
    """The cooldown on a stream of error events that may arrive up to ``late`` out of order."""
    events = landed(spark, source, schemas.ERROR_EVENTS, files_per_batch)
    keyed = events.withColumn("_tu", F.unix_micros("ts")).withColumn(
        "_tsec", F.unix_micros(F.date_trunc("second", "ts"))
    )
    fn = _buffered(
        _cooldown_step(settings.error_cooldown_min * 60_000_000), ["_tsec", "id"], _COOLDOWN_IN, _COOLDOWN_OUT,
        first_of="_tsec",
    )
    accepted = (
        keyed.withWatermark("ts", _watermark(late))
        .groupBy("scope", "error_type")
        .applyInPandasWithState(fn, _COOLDOWN_OUT, "carried string, buffer string", "append",
                                GroupStateTimeout.EventTimeTimeout)
        .withColumn("ts", F.timestamp_micros("_tu"))
        .select(*COOLDOWN_COLUMNS)
    )
    run_available(
        accepted.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
        .foreachBatch(_append_once(table))
    )


def read_error_cooldown(spark: SparkSession, table: str) -> DataFrame:
    return read_or_empty(spark, table, COOLDOWN_DDL).select(*COOLDOWN_COLUMNS)


ALERT_DDL = (
    "scope string, ts timestamp, bucket_start timestamp, query_count bigint, refresh_age_min bigint, "
    "open_tickets_count bigint, query_bad boolean, refresh_bad boolean, tickets_bad boolean, "
    "threshold_min int, last_refresh timestamp"
)


def stream_alert_dedup(
    spark: SparkSession, source: str, checkpoint: str, table: str, outbox: str, late: str = "3 hours",
    settings: Settings = DEFAULT, files_per_batch: int | None = 1,
):
    """Alert suppression on a stream of health observations, feeding the outbox.

    Observations may arrive up to ``late`` after their time; the alertable ones of a scope and
    15-minute bucket are kept until the watermark has passed the bucket's end, then judged in
    time order, and their state goes.  Alerts go to ``table``, and their messages to ``outbox``,
    from which they are delivered.
    """
    ticks = landed(spark, source, schemas.HEALTH_TICKS, files_per_batch)
    # Buckets start anew with every hour, so those that don't divide it end with it.
    width = settings.alert_bucket_min if 60 % settings.alert_bucket_min == 0 else 60
    order = ["ts", *al.TIE_ORDER]
    rest = [c for c in al.ALERT_COLUMNS if c not in ("scope", "bucket_start", *order)]
    ended = (
        al.alert_candidates(ticks, settings).withWatermark("ts", _watermark(late))
        .groupBy("scope", "bucket_start", F.window("ts", f"{width} minutes"))
        .agg(F.sort_array(F.collect_list(F.struct(*order, *rest))).alias("ticks"))
    )

    def alerting(tick, i):
        before = F.get("ticks", i - 1)
        return (i == 0) | ~reduce(and_, [tick[c].eqNullSafe(before[c]) for c in settings.alert_digest], F.lit(True))

    alerts = ended.select("scope", "bucket_start", F.inline(F.filter("ticks", alerting))).select(*al.ALERT_COLUMNS)
    store = _append_once(table)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        store(batch, batch_id)
        # A stream's own session doesn't adapt plans to their data; the caller's does.
        written = spark.read.schema(ALERT_DDL).parquet(f"{table}/batch={batch_id}")
        # The alerts are stored already, so their messages need no copy to find the dates.
        dates = written.select(F.to_date("ts").alias("date")).agg(F.min("date"), F.max("date")).first()
        # The first batch creates the outbox; later ones without alerts leave it as it is.
        if batch_id == 0 or dates[0] is not None:
            al.append_to_outbox(spark, al.alert_payload(written, settings), outbox, dates)

    run_available(
        alerts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(deliver)
    )


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    return read_or_empty(spark, table, ALERT_DDL).select(*al.ALERT_COLUMNS)
