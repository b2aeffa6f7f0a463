"""Saved table monitors: the registry, per-table metrics and the monitor board.

Monitored tables are given as a mapping from (schema, table) to a DataFrame.  Each
table is measured by one aggregate pass (row count and the latest value of every column that
monitors name), so the board never loops over monitors on the driver; a monitor naming a table
or column that is not readable becomes an ``error`` row instead of failing the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacewatch.functions.time import local_format
from pacewatch.session import fresh_path
from pacewatch.settings import DEFAULT, Settings
from pacewatch.sources.api import parse_instant

KEY = ["schema_name", "table_name"]
REGISTRY_COLUMNS = ["id", "schema_name", "table_name", "ts_col", "name", "notes", "created_at"]


def monitor_upsert(saves: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Apply saves in (created_at, id) order: one entry per (schema, table), the last save
    replacing the entry whole.  ``current`` is an existing registry to apply them to."""
    rows = saves.select(*REGISTRY_COLUMNS)
    if current is not None:
        rows = current.select(*REGISTRY_COLUMNS).unionByName(rows)
    latest = rows.groupBy(*KEY).agg(
        F.max(F.struct("created_at", "id", "ts_col", "name", "notes")).alias("s")
    )
    return latest.select(
        F.col("s.id").alias("id"), *KEY, "s.ts_col", "s.name", "s.notes", "s.created_at"
    )


_TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def read_time(text: Column) -> Column:
    """A text as an instant if it is an ISO-8601 date or instant (UTC without an offset), else NULL."""
    return F.coalesce(*[parse_instant(F.concat(text, F.lit(end))) for end in ("", "Z", "T00:00Z")])


def named_columns(registry: DataFrame) -> set:
    """The time columns that monitors name; a registry is small."""
    return {r.ts_col for r in registry.select("ts_col").distinct().collect() if r.ts_col}


def _greatest(df: DataFrame, named: set) -> list[Column]:
    """For each named column of ``df``, aggregates of its name and its greatest time or text.

    Other columns, such as numbers, have neither.
    """
    found = []
    for field in (f for f in df.schema.fields if f.name in named):
        column = F.max(F.col(f"`{field.name}`"))
        time = column.cast("timestamp") if isinstance(field.dataType, _TIME_TYPES) else F.lit(None).cast("timestamp")
        text = column if isinstance(field.dataType, T.StringType) else F.lit(None).cast("string")
        found.append(F.struct(F.lit(field.name).alias("column"), time.alias("time"), text.alias("text")))
    return found


def table_measures(tables: dict, named: set) -> DataFrame:
    """Row count of each table, and the latest value of its named columns.

    One row per table with an empty ``column``, and one more per named column that it has.
    """
    whole = F.struct(F.lit("").alias("column"), F.lit(None).cast("timestamp").alias("time"), F.lit(None).cast("string").alias("text"))
    measured = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.array(whole, *_greatest(df, named)).alias("held"))
        .select(F.lit(schema).alias("schema_name"), F.lit(table).alias("table_name"), "row_count", F.explode("held").alias("h"))
        for (schema, table), df in tables.items()
    ]
    return reduce(DataFrame.unionByName, measured).select(
        *KEY, "row_count", "h.column", F.coalesce("h.time", read_time(F.col("h.text"))).alias("max_ts")
    )


def table_metrics(spark: SparkSession, registry: DataFrame, table_stats: DataFrame, tables: dict) -> DataFrame:
    """Row count, catalog estimate and latest time value of every monitored table."""
    measures = table_measures(tables, named_columns(registry))
    counts = measures.filter("column = ''").select(*KEY, "row_count")
    columns = measures.filter("column != ''").select(*KEY, F.col("column").alias("ts_col"), "max_ts", F.lit(True).alias("_found"))
    stats = table_stats.groupBy(*KEY).agg(F.sum("est_rows").alias("est_rows"))
    out = (
        registry.select(*KEY, "ts_col")
        .join(counts, KEY, "left").join(stats, KEY, "left").join(columns, [*KEY, "ts_col"], "left")
    )
    return out.select(
        *KEY, "ts_col", "row_count", F.col("est_rows").cast("bigint").alias("est_rows"), "max_ts",
        F.col("_found").isNotNull().alias("_column_found"), F.col("row_count").isNotNull().alias("_table_found"),
    )


def _state() -> Column:
    """State of a monitor whose table and column were looked for."""
    ts_empty = F.col("ts_col").isNull() | (F.col("ts_col") == "")
    return (
        F.when(~F.col("_table_found") | (~ts_empty & ~F.col("_column_found")), "error")
        .when(ts_empty, "no time column")
        .when(F.col("max_ts").isNull(), "no data")
        .otherwise("ok")
    )


def _display_name() -> Column:
    empty = F.col("name").isNull() | (F.col("name") == "")
    return F.when(empty, F.concat_ws(".", "schema_name", "table_name")).otherwise(F.col("name"))


def monitor_board(registry: DataFrame, metrics: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every monitor with a display name, short notes, its state and last update."""
    m = registry.select(*KEY, "name", "notes").join(metrics, KEY, "left")
    return m.select(
        *KEY,
        _display_name().alias("display_name"),
        F.substring(F.coalesce(F.col("notes"), F.lit("")), 1, 80).alias("notes_80"),
        _state().alias("state"),
        "row_count",
        "max_ts",
        local_format(F.col("max_ts"), settings.business_zone, "dd/MM HH:mm").alias("last_update_local"),
    )


def _next_hour(at: Column) -> Column:
    """The first whole hour at or after an instant."""
    return F.timestamp_seconds(F.ceil(F.unix_micros(at) / 3_600_000_000) * 3600)


def monitor_board_history(spark: SparkSession, saves: DataFrame, tables: dict) -> DataFrame:
    """The monitor board as it was at every whole hour since the first save.

    ``tables`` maps (schema, table) to a DataFrame and the column that tells when its rows were
    there.  Each table is read once and summed up by hour; counts and latest values then run on
    over the hours.  A save holds from its hour until the next save of its table, so the result
    is put together by equal hours.
    """
    named = named_columns(saves)
    hourly = [
        df.filter(F.col(seen).isNotNull()).groupBy(_next_hour(F.col(seen)).alias("as_of")).agg(
            F.count(F.lit(1)).alias("n"), F.max(seen).alias("last"),
            F.array(*_greatest(df, named)).cast("array<struct<column:string,time:timestamp,text:string>>").alias("held"),
        ).select(F.lit(schema).alias("schema_name"), F.lit(table).alias("table_name"), "as_of", "n", "last", "held")
        for (schema, table), (df, seen) in tables.items()
    ]
    path = fresh_path(spark, "hourly-measures")
    reduce(DataFrame.unionByName, hourly).write.parquet(path)
    hourly = spark.read.parquet(path)

    first, last = saves.agg(F.min("created_at"), F.max("created_at")).first()
    latest = max((t for t in (last, hourly.agg(F.max("last")).first()[0]) if t), default=None)
    until = F.date_trunc("hour", F.lit(latest))
    hours = F.explode(F.sequence(_next_hour(F.lit(first)), until, F.expr("INTERVAL 1 HOUR")))

    # Each table, and each named column of it, with what had arrived by every hour.
    known = [(s, t, c) for (s, t), (df, _) in tables.items() for c in ["", *named.intersection(df.columns)]]
    known = spark.createDataFrame(known, "schema_name string, table_name string, column string")
    added = hourly.select(*KEY, "as_of", "n", F.explode(
        F.concat(F.array(F.struct(F.lit("").alias("column"), F.lit(None).cast("timestamp").alias("time"), F.lit(None).cast("string").alias("text"))), "held")
    ).alias("h")).select(*KEY, "as_of", "n", "h.*")
    so_far = Window.partitionBy(*KEY, "column").orderBy("as_of")
    timeline = (
        known.select("*", hours.alias("as_of")).withColumn("n", F.lit(0).cast("bigint"))
        .unionByName(added, allowMissingColumns=True).groupBy(*KEY, "column", "as_of")
        .agg(F.sum("n").alias("n"), F.max("time").alias("time"), F.max("text").alias("text"))
        .select(*KEY, "column", "as_of", F.sum("n").over(so_far).alias("row_count"),
                F.max("time").over(so_far).alias("time"), F.max("text").over(so_far).alias("text"))
        .withColumn("max_ts", F.coalesce("time", read_time(F.col("text"))))
    )

    order = Window.partitionBy(*KEY).orderBy("created_at", "id")
    entries = saves.select(*KEY, "name", "ts_col", _next_hour(F.col("created_at")).alias("_from"),
                           _next_hour(F.lead("created_at").over(order)).alias("_next"))
    end = F.coalesce(F.col("_next") - F.expr("INTERVAL 1 HOUR"), until)
    entries = entries.filter(F.col("_from") <= end).withColumn("as_of", F.explode(F.sequence("_from", end, F.expr("INTERVAL 1 HOUR"))))
    counts = timeline.filter("column = ''").select(*KEY, "as_of", "row_count")
    columns = timeline.filter("column != ''").select(*KEY, "as_of", F.col("column").alias("ts_col"), "max_ts", F.lit(True).alias("_found"))
    board = entries.join(counts, [*KEY, "as_of"], "left").join(columns, [*KEY, "as_of", "ts_col"], "left")
    board = board.withColumn("_table_found", F.col("row_count").isNotNull()).withColumn("_column_found", F.col("_found").isNotNull())
    return board.select("as_of", *KEY, _display_name().alias("display_name"), _state().alias("state"), "row_count", "max_ts")


def stale_monitor_count(board: DataFrame, as_of: DataFrame) -> DataFrame:
    """Per instant: monitors fresh by the same-UTC-day rule, stale, in error or without a time column."""
    instants = as_of.agg(F.collect_set("as_of").alias("_instants")).select("_instants").scalar()
    b = board.select("*", F.explode(instants).alias("as_of"))
    fresh = (F.col("state") == "ok") & (F.to_date("max_ts") == F.to_date("as_of"))
    agg = b.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("monitors"),
        F.count_if(fresh).alias("ok_fresh"),
        F.count_if(F.col("state").isin("ok", "no data") & ~fresh).alias("stale"),
        F.count_if(F.col("state") == "error").alias("errors"),
        F.count_if(F.col("state") == "no time column").alias("no_time_column"),
    )
    zero = F.lit(0).cast("bigint")
    return as_of.join(agg, "as_of", "left").select(
        "as_of", *[F.coalesce(F.col(c), zero).alias(c) for c in ["monitors", "ok_fresh", "stale", "errors", "no_time_column"]]
    )


def table_preview(df: DataFrame, ts_col: str | None, n: int = 20) -> DataFrame:
    """The ``n`` rows with the latest ``ts_col`` (NULL last), or any ``n`` rows without one."""
    if ts_col and ts_col in df.columns:
        return df.orderBy(F.col(ts_col).desc_nulls_last()).limit(n)
    return df.limit(n)


def monitor_coverage(
    catalog: DataFrame, registry: DataFrame, candidates: DataFrame, table_stats: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Catalogued tables that nobody monitors, and monitors whose table is gone.

    ``candidates`` lists columns that look like time columns; system schemas are left out.
    """
    user = ~F.col("schema_name").isin(*settings.system_schemas)
    listed = catalog.filter(user).select(*KEY).distinct().withColumn("listed", F.lit(True))
    saved = registry.filter(user).select(*KEY, "ts_col").withColumn("saved", F.lit(True))
    names = candidates.filter(F.col("column_name").isNotNull()).groupBy(*KEY).agg(
        F.sort_array(F.collect_set("column_name")).alias("ts_candidates")
    )
    sizes = table_stats.groupBy(*KEY).agg(F.sum("est_rows").cast("bigint").alias("est_rows"))
    both = listed.join(saved, KEY, "full_outer").join(names, KEY, "left").join(sizes, KEY, "left")
    status = F.when(F.col("saved").isNull(), "unmonitored").when(F.col("listed").isNull(), "gone").otherwise("monitored")
    return both.select(
        *KEY, status.alias("status"), "ts_col",
        F.coalesce("ts_candidates", F.array().cast("array<string>")).alias("ts_candidates"), "est_rows",
    )
