"""Health observations kept current while query snapshots, loads and ticket responses arrive.

Rows may arrive in any order and any time late.  A micro-batch adds its rows, reduced to a few
typed columns, to a table of facts, works out from when to when they change what was observed,
and replaces the days of observations within that span.

Under the table's folder lie ``facts`` and ``changes`` (one folder per micro-batch, which a
replayed batch overwrites), ``observations`` (one partition per day), ``ticks`` (each
observation as first built, the source of the alert stream), ``alerts`` and ``outbox``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewatch import schemas
from pacewatch.functions.asof import running_total_at
from pacewatch.operators import health as he
from pacewatch.operators import workload as wl
from pacewatch.session import ensure_utc
from pacewatch.settings import DEFAULT, Settings
from pacewatch.sources import api
from pacewatch.streaming import jobs

# A query snapshot (name: cluster, value: long-running rows), a load, or an observed ticket
# (name: its key, value: 1 if open).
FACTS = (
    "name string, at timestamp, value bigint, response_id bigint, position int, kind string, day date, batch bigint"
)
CHANGES = "fetched_at timestamp, d bigint, batch bigint"
OBSERVATIONS = (
    "scope string, ts timestamp, threshold_min int, running_over bigint, last_refresh timestamp, "
    "open_tickets bigint, kpi_pct double"
)
COLUMNS = [part.split()[0] for part in OBSERVATIONS.split(", ")]


def _arrived(queries: DataFrame, loads: DataFrame, issues: DataFrame, threshold_min: int, dataset: str,
             project: str, user: str, settings: Settings) -> DataFrame:
    """The rows of the three sources as facts."""
    no_response = [F.lit(None).cast("bigint").alias("response_id"), F.lit(None).cast("int").alias("position")]
    over = F.coalesce(wl.is_long_running(threshold_min), F.lit(False)).cast("bigint")
    facts = [
        queries.select(F.col("cluster").alias("name"), F.col("captured_at").alias("at"), over.alias("value"),
                       *no_response, F.lit("snapshot").alias("kind")),
        loads.filter((F.col("dataset") == dataset) & F.col("etl_load_date").isNotNull())
        .select(F.lit(None).cast("string"), "etl_load_date", F.lit(1).cast("bigint"), *no_response, F.lit("load")),
        he.ticket_openness(issues, project, user, settings)
        .select("key", "fetched_at", F.col("o").cast("bigint"), "response_id", "position", F.lit("ticket")),
    ]
    return facts[0].union(facts[1]).union(facts[2])


def _openness(facts: DataFrame) -> DataFrame:
    return facts.select(F.col("name").alias("key"), F.col("at").alias("fetched_at"), "response_id", "position", F.col("value").alias("o"))


def _corrections(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """What the new ticket observations change in the sums of ``openness_changes``.

    Only the tickets observed anew are compared, with and without their new observations.
    """
    known = earlier.join(new.select("name").distinct(), "name", "left_semi")
    before = he.openness_changes(_openness(known)).withColumn("d", -F.col("d"))
    after = he.openness_changes(_openness(known.unionByName(new)))
    return after.union(before).groupBy("fetched_at").agg(F.sum("d").alias("d")).filter("d != 0")


def _changed_spans(loads: DataFrame, changes: DataFrame, batch_id: int) -> list[tuple]:
    """First and last instant (None: no end) between which a batch's loads and tickets change observations."""
    is_new = F.col("batch") == batch_id
    first, last = loads.agg(F.min(F.when(is_new, F.col("at"))), F.max(F.when(is_new, F.col("at")))).first()
    spans = []
    if first is not None:  # a load counts until the next one
        spans.append((first, loads.filter(F.col("at") > F.lit(last)).agg(F.min("at")).first()[0]))
    first, last, left = changes.filter(is_new).agg(F.min("fetched_at"), F.max("fetched_at"), F.sum("d")).first()
    if first is not None:
        spans.append((first, None if left else last))
    return spans


def _fold(table: str, threshold_min: int):
    """The foreachBatch step: store the batch's facts and rebuild the observations that they change."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keys = ["name", "at", "response_id", "position", "kind"]
        jobs.store_facts(
            batch.groupBy(*keys).agg(F.sum("value").alias("value")).withColumn("day", F.to_date("at")),
            f"{table}/facts", batch_id, ["kind", "day"],
        )
        facts = jobs.read_or_empty(spark, f"{table}/facts", FACTS).filter(F.col("batch") <= batch_id)
        new, earlier = facts.filter(F.col("batch") == batch_id), facts.filter(F.col("batch") < batch_id)
        of = lambda rows, kind: rows.filter(F.col("kind") == kind)

        _corrections(of(new, "ticket"), of(earlier, "ticket")).write.mode("overwrite").parquet(f"{table}/changes/batch={batch_id}")
        changes = jobs.read_or_empty(spark, f"{table}/changes", CHANGES).filter(F.col("batch") <= batch_id)
        loads = of(facts, "load")
        touched = F.col("day").isin([r.day for r in of(new, "snapshot").select("day").distinct().collect()])
        for first, last in _changed_spans(loads, changes, batch_id):
            within = F.col("day") >= F.lit(first.date())
            touched |= within if last is None else within & (F.col("day") <= F.lit(last.date()))

        snapshots = of(facts, "snapshot").filter(touched).groupBy("name", "at").agg(
            F.sum("value").alias("running_over"), F.min("batch").alias("_first")
        )
        seen = he.refresh_at(loads.select(F.col("at").alias("etl_load_date")), snapshots, "at")
        seen = running_total_at(changes.select("fetched_at", "d"), seen, "fetched_at", "at", "d", "open_tickets")
        built = seen.select(
            F.col("name").alias("scope"), F.col("at").alias("ts"), F.lit(threshold_min).cast("int").alias("threshold_min"),
            "running_over", "last_refresh", "open_tickets", F.lit(None).cast("double").alias("kpi_pct"),
            "_first", F.to_date("at").alias("day"),
        )
        jobs.overwrite_partitions(built.hint("rebalance", "day"), f"{table}/observations", "day")
        stored = spark.read.schema(f"{OBSERVATIONS}, _first bigint, day date").parquet(f"{table}/observations")
        # A replayed batch finds its ticks written and hands nothing on twice.
        stored.filter(touched & (F.col("_first") == batch_id)).select(*COLUMNS).write.mode("ignore").parquet(
            f"{table}/ticks/batch={batch_id}"
        )

    return fold


def stream_health_ticks(
    spark: SparkSession, queries: str, loads: str, responses: str, checkpoint: str, table: str, threshold_min: int = 10,
    dataset: str = DEFAULT.freshness_dataset, project: str = DEFAULT.ticket_project, user: str = DEFAULT.ticket_user,
    settings: Settings = DEFAULT, files_per_batch: int | None = None,
) -> None:
    """Keep one observation per query snapshot current, and raise alerts for new ones.

    ``queries``, ``loads`` and ``responses`` are folders in which rows of the query log, the load
    log and API responses land.  After every run the observations equal those that
    ``health_tick_replay`` gives for all rows received.  Each is handed on to the alert
    suppression once, as first built; later corrections raise no alert.
    """
    ensure_utc(spark)
    streams = [
        jobs.landed(spark, folder, schema, files_per_batch)
        for folder, schema in ((queries, schemas.QUERY_LOG), (loads, schemas.LOAD_LOG), (responses, schemas.API_RESPONSES))
    ]
    issues = api.ticket_json_ingest(streams[2])
    arrived = _arrived(streams[0], streams[1], issues, threshold_min, dataset, project, user, settings)
    jobs.run_available(
        arrived.writeStream.option("checkpointLocation", f"{checkpoint}/observations").foreachBatch(_fold(table, threshold_min))
    )
    jobs.stream_alert_dedup(
        spark, f"{table}/ticks", f"{checkpoint}/alerts", f"{table}/alerts", f"{table}/outbox", settings=settings,
        files_per_batch=files_per_batch,
    )


def read_observations(spark: SparkSession, table: str) -> DataFrame:
    """The current observations, one per scope and instant."""
    return jobs.read_or_empty(spark, f"{table}/observations", f"{OBSERVATIONS}, day date").select(*COLUMNS)
