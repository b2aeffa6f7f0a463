"""Workflow runs: latest state of every execution and flow, from ingested API rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Label shown for each final or running state; any other state is labelled 'Status: <state>'.
STATE_LABELS = (
    ("SUCCESS", "Execução bem-sucedida"),
    ("FAILED", "Execução falhou"),
    ("RUNNING", "Execução em andamento"),
    ("KILLED", "Execução cancelada"),
)


def execution_status(rows: DataFrame) -> DataFrame:
    """Latest observation of every execution id, with status, duration and label."""
    ex = rows.filter((F.col("entity") == "execution") & F.col("id").isNotNull())
    latest = ex.groupBy("id").agg(
        F.max(
            F.struct("fetched_at", "response_id", "position", "namespace", "flow_id", "state", "start_at", "end_at")
        ).alias("s")
    ).select("id", "s.namespace", "s.flow_id", "s.state", "s.start_at", "s.end_at")
    status = F.coalesce(F.col("state"), F.lit("UNKNOWN"))
    label = None
    for state, text in STATE_LABELS:
        label = F.when(status == state, text) if label is None else label.when(status == state, text)
    label = label.otherwise(F.concat(F.lit("Status: "), status))
    return latest.select(
        "id",
        "namespace",
        "flow_id",
        status.alias("status"),
        "start_at",
        "end_at",
        ((F.unix_micros("end_at") - F.unix_micros("start_at")) / F.lit(1_000_000.0)).alias("duration_s"),
        label.alias("message"),
    )


def latest_execution(status: DataFrame) -> DataFrame:
    """Most recent execution (by start, NULL oldest, then id) and run count per flow."""
    per_flow = status.groupBy("namespace", "flow_id").agg(
        F.max(
            F.struct(
                F.col("start_at").isNotNull().alias("has_start"),
                F.col("start_at"),
                F.col("id"),
                F.col("status"),
                F.col("duration_s"),
            )
        ).alias("s"),
        F.countDistinct("id").alias("runs"),
    )
    return per_flow.select(
        "namespace",
        "flow_id",
        F.col("s.id").alias("last_execution_id"),
        F.col("s.status").alias("last_state"),
        F.col("s.start_at").alias("last_start_at"),
        F.col("s.duration_s").alias("last_duration_s"),
        "runs",
    )


def flow_source_fallback(api_rows: DataFrame, page_rows: DataFrame) -> DataFrame:
    """Flows from the API, or from saved pages only when the API yields no flow at all.

    The pages are only parsed if the API rows hold no flow; no count is collected to the driver.
    """
    api = api_rows.filter(F.col("entity") == "flow").select("namespace", "flow_id", F.lit("api").alias("source"))
    pages = page_rows.filter(~api.exists()).select("namespace", "flow_id", F.lit("page").alias("source"))
    return api.filter(F.col("flow_id").isNotNull()).unionByName(pages).distinct()


def flow_status_board(flows: DataFrame, latest: DataFrame) -> DataFrame:
    """Every listed flow with its latest execution, or NO_EXECUTIONS."""
    cond = [flows["namespace"].eqNullSafe(latest["namespace"]), flows["flow_id"].eqNullSafe(latest["flow_id"])]
    return flows.join(latest, cond, "left").select(
        flows["namespace"],
        flows["flow_id"],
        F.when(latest["runs"].isNull(), F.lit("NO_EXECUTIONS")).otherwise(latest["last_state"]).alias("last_state"),
        latest["last_execution_id"],
        latest["last_start_at"],
        F.coalesce(latest["runs"], F.lit(0)).cast("bigint").alias("runs"),
    )


def flow_state_counts(board: DataFrame) -> DataFrame:
    """Flows by the state of their latest execution; other states count only in the total."""
    return board.agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(F.col("last_state") == "SUCCESS").alias("successful"),
        F.count_if(F.col("last_state") == "FAILED").alias("failed"),
        F.count_if(F.col("last_state") == "RUNNING").alias("running"),
    )


def execution_search(
    status: DataFrame, namespace: str = "company.data", prefix: bool = True, flow_id: str | None = None, n: int = 20
) -> DataFrame:
    """Latest executions of a namespace (exact or prefix), optionally of one flow."""
    cond = F.col("namespace").startswith(namespace) if prefix else (F.col("namespace") == namespace)
    if flow_id is not None:
        cond = cond & (F.col("flow_id") == flow_id)
    order = [F.col("start_at").desc_nulls_last(), F.col("id").desc()]
    top = status.filter(cond).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "id", "namespace", "flow_id", "status", "start_at", "duration_s",
    )


def flow_listing(flows: DataFrame, n: int = 10) -> DataFrame:
    """Per namespace: the total and the first ``n`` qualified names in flow_id order."""
    qualified = F.concat_ws(".", F.col("namespace"), F.col("flow_id"))
    w = Window.partitionBy("namespace").orderBy(F.col("flow_id").asc_nulls_first())
    ranked = flows.withColumn("_rn", F.row_number().over(w))
    return ranked.groupBy("namespace").agg(
        F.count(F.lit(1)).alias("total_flows"),
        F.transform(
            F.sort_array(F.collect_list(F.when(F.col("_rn") <= n, F.struct("_rn", qualified.alias("q"))))),
            lambda s: s["q"],
        ).alias("flows"),
    )


def flow_reliability(status: DataFrame) -> DataFrame:
    """Success rate, typical duration and current run of failures of every flow.

    A failure belongs to the current run if it is later (by start, NULL oldest, then id) than
    the flow's last success.
    """
    flow = ["namespace", "flow_id"]
    ok, failed = F.col("status") == "SUCCESS", F.col("status") == "FAILED"
    runs = status.withColumn("place", F.struct(F.col("start_at").isNotNull().alias("dated"), "start_at", "id"))
    totals = runs.groupBy(*flow).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(ok).alias("successful"), F.count_if(failed).alias("failed"),
        F.median(F.when(ok, F.col("duration_s"))).alias("median_duration_s"),
        F.max(F.when(ok, F.col("place"))).alias("last_success"),
    )
    same = lambda a, b: [a[c].eqNullSafe(b[c]) for c in flow]
    failures = runs.filter(failed).select(*flow, "place")
    later = failures.join(totals, same(failures, totals)).filter(
        F.col("last_success").isNull() | (F.col("place") > F.col("last_success"))
    )
    streaks = later.groupBy(*[failures[c] for c in flow]).agg(
        F.count(F.lit(1)).alias("failure_streak"), F.min("place.start_at").alias("failing_since")
    )
    return totals.join(streaks, same(totals, streaks), "left").select(
        *[totals[c] for c in flow], "runs", "successful", "failed",
        F.try_divide(F.col("successful").cast("double"), F.col("successful") + F.col("failed")).alias("success_rate"),
        "median_duration_s", F.coalesce("failure_streak", F.lit(0)).cast("bigint").alias("failure_streak"),
        "failing_since",
    )
