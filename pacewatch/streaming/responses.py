"""Typed tables of API responses, kept current while responses land.

Each response is read and parsed once.  Under the table's folder lie ``tickets``, ``workflow_rows``
and ``page_rows`` (the typed rows), ``quarantine`` (responses set aside, whole) and ``receipts``
(one row per response received).  Each holds one folder per micro-batch, which a replay of the
batch after a stop overwrites, so no row is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewatch import schemas
from pacewatch.session import ensure_utc
from pacewatch.sources import api
from pacewatch.streaming import jobs

TICKETS = (
    "response_id bigint, fetched_at timestamp, position int, key string, project string, resolution string, "
    "status_category string, status string, assignee string, summary string, updated string, updated_at timestamp"
)
WORKFLOW_ROWS = (
    "response_id bigint, kind string, fetched_at timestamp, position int, entity string, id string, namespace string, "
    "flow_id string, state string, start_at timestamp, end_at timestamp"
)
PAGE_ROWS = (
    "response_id bigint, row_number int, flow_id string, namespace string, last_run string, status string, "
    "extracted_at timestamp"
)
RECEIPTS = "response_id bigint, kind string, fetched_at timestamp, outcome string, row_count bigint"
SET_ASIDE = ("unknown", "refused", "unreadable")


def received(read: DataFrame) -> DataFrame:
    """Responses of ``unwrapped`` with the number of rows they give and what became of them.

    ``unknown``: of no kind that is read; ``refused``: not answered with status 200;
    ``unreadable``: the body should be JSON and isn't; ``empty``: without any row; else ``loaded``.
    A missing kind is unknown and a missing status refused.
    """
    known = F.coalesce(F.col("kind").isin(*api.KINDS), F.lit(False))
    answered = F.coalesce(F.col("status_code") == 200, F.lit(False))
    outcome = (
        F.when(~known, "unknown").when(~answered, "refused").when(F.col("row_count") > 0, "loaded")
        .when((F.col("kind") != "flow_page") & ~F.col("readable"), "unreadable").otherwise("empty")
    )
    return read.withColumn("row_count", api.row_count(F.col("elements"), F.col("cells"))).withColumn("outcome", outcome)


def stream_response_ingest(
    spark: SparkSession, source: str, checkpoint: str, table: str, files_per_batch: int | None = None
) -> None:
    """Read the responses that landed in ``source`` since the last run into the typed tables."""
    ensure_utc(spark)

    def fold(batch: DataFrame, batch_id: int) -> None:
        read = received(api.unwrapped(batch)).persist()
        try:
            outputs = {
                "tickets": api.ticket_rows(read),
                "workflow_rows": api.workflow_rows(read),
                "page_rows": api.page_rows(read),
                "quarantine": read.filter(F.col("outcome").isin(*SET_ASIDE)).select(*batch.columns, "outcome"),
                "receipts": read.select("response_id", "kind", "fetched_at", "outcome", "row_count"),
            }
            for name, rows in outputs.items():
                rows.write.mode("overwrite").parquet(f"{table}/{name}/batch={batch_id}")
        finally:
            read.unpersist()

    landed = jobs.landed(spark, source, schemas.API_RESPONSES, files_per_batch)
    jobs.run_available(landed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fold))


def _read(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return jobs.read_or_empty(spark, path, f"{ddl}, batch bigint").drop("batch")


def read_tickets(spark: SparkSession, table: str) -> DataFrame:
    return _read(spark, f"{table}/tickets", TICKETS)


def read_workflow_rows(spark: SparkSession, table: str) -> DataFrame:
    return _read(spark, f"{table}/workflow_rows", WORKFLOW_ROWS)


def read_page_rows(spark: SparkSession, table: str) -> DataFrame:
    return _read(spark, f"{table}/page_rows", PAGE_ROWS)


def read_receipts(spark: SparkSession, table: str) -> DataFrame:
    return _read(spark, f"{table}/receipts", RECEIPTS)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.API_RESPONSES)
    return _read(spark, f"{table}/quarantine", f"{columns}, outcome string")
