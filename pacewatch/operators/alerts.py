"""Health flags, alert suppression, alert messages and the delivery outbox.

An alert is raised for an unhealthy observation only when its digest (long-query
count, refresh age, open tickets and the 15-minute bucket) differs from the previous
unhealthy observation of the same scope.  Because the bucket is part of the digest, the
first unhealthy observation of a bucket always alerts, so the comparison runs over a
window partitioned by (scope, bucket): a hot scope is split into 15-minute slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacewatch.functions.time import floor_minutes_between, local_format, minutes
from pacewatch.session import fresh_path, if_exists
from pacewatch.settings import DEFAULT, Settings

TIE_ORDER = ["running_over", "last_refresh", "open_tickets"]


def flag_columns(at: str = "ts", settings: Settings = DEFAULT) -> dict:
    """The four health flags as columns; a comparison with NULL is false."""
    query_bad = F.coalesce(
        (F.col("running_over") >= 1) & (F.col("threshold_min") >= settings.long_query_flag_floor_min),
        F.lit(False),
    )
    refresh_bad = F.col("last_refresh").isNull() | F.coalesce(
        F.to_date("last_refresh") != F.to_date(F.col(at)), F.lit(False)
    )
    tickets_bad = F.coalesce(F.col("open_tickets") > 0, F.lit(False))
    kpi_bad = F.coalesce(F.col("kpi_pct") < settings.kpi_min_ratio, F.lit(False))
    return {"query_bad": query_bad, "refresh_bad": refresh_bad, "tickets_bad": tickets_bad, "kpi_bad": kpi_bad}


def anomaly_flags(ticks: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every observation with its flags, their OR and the alertable OR (without the KPI flag)."""
    flags = flag_columns("ts", settings)
    out = ticks.select("scope", "ts", *[c.alias(n) for n, c in flags.items()])
    return out.withColumn(
        "any_bad", F.col("query_bad") | F.col("refresh_bad") | F.col("tickets_bad") | F.col("kpi_bad")
    ).withColumn("alertable", F.col("query_bad") | F.col("refresh_bad") | F.col("tickets_bad"))


def bucket_start(ts: Column, width_min: int) -> Column:
    """``ts`` floored to a multiple of ``width_min`` minutes within its hour."""
    return F.date_trunc("hour", ts) + minutes(F.floor(F.minute(ts) / width_min) * width_min)


def alert_candidates(ticks: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Alertable observations with their digest."""
    flags = flag_columns("ts", settings)
    f = ticks.select("*", *[flags[n].alias(n) for n in ("query_bad", "refresh_bad", "tickets_bad")])
    f = f.filter(F.col("query_bad") | F.col("refresh_bad") | F.col("tickets_bad"))
    return (
        f.withColumn("bucket_start", bucket_start(F.col("ts"), settings.alert_bucket_min))
        .withColumn("query_count", F.when(F.col("query_bad"), F.col("running_over")).otherwise(F.lit(0)).cast("bigint"))
        .withColumn(
            "refresh_age_min",
            F.when(F.col("refresh_bad"), floor_minutes_between(F.col("ts"), F.col("last_refresh"))).otherwise(F.lit(0)).cast("bigint"),
        )
        .withColumn(
            "open_tickets_count", F.when(F.col("tickets_bad"), F.col("open_tickets")).otherwise(F.lit(0)).cast("bigint")
        )
    )


ALERT_COLUMNS = [
    "scope", "ts", "bucket_start", "query_count", "refresh_age_min", "open_tickets_count",
    "query_bad", "refresh_bad", "tickets_bad", "threshold_min", "last_refresh",
]


def digest_changed(digest, prefix: str = "_prev_") -> Column:
    """True unless every digest field equals the previous one's (NULL equals NULL)."""
    same = F.lit(True)
    for c in digest:
        same = same & F.col(c).eqNullSafe(F.col(prefix + c))
    return ~same


def alert_dedup(ticks: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The alerting observations: each unhealthy one whose digest differs from the previous."""
    cand = alert_candidates(ticks, settings)
    w = Window.partitionBy("scope", "bucket_start").orderBy("ts", *TIE_ORDER)
    prev = cand.select(
        "*", F.row_number().over(w).alias("_n"), *[F.lag(c).over(w).alias("_prev_" + c) for c in settings.alert_digest]
    )
    return prev.filter((F.col("_n") == 1) | digest_changed(settings.alert_digest)).select(*ALERT_COLUMNS)


def alert_payload(alerts: DataFrame, settings: Settings = DEFAULT, title: str | None = None) -> DataFrame:
    """Message text and JSON blocks of each alert: header, local time, divider and one
    section per raised flag (queries, refresh, tickets)."""
    title = title or settings.alert_title
    text = f"🚨 {title} — errors"

    def section(body: Column) -> Column:
        return F.to_json(F.struct(
            F.lit("section").alias("type"),
            F.struct(F.lit("mrkdwn").alias("type"), body.alias("text")).alias("text"),
        ))

    header = F.to_json(F.struct(
        F.lit("header").alias("type"),
        F.struct(F.lit("plain_text").alias("type"), F.lit(f"🚨 {title} — Errors").alias("text")).alias("text"),
    ))
    context = F.to_json(F.struct(
        F.lit("context").alias("type"),
        F.array(F.struct(
            F.lit("mrkdwn").alias("type"),
            F.concat(
                F.lit("⏱️ "), local_format(F.col("ts"), settings.business_zone, "yyyy-MM-dd HH:mm"),
                F.lit(" • Enviado automaticamente"),
            ).alias("text"),
        )).alias("elements"),
    ))
    divider = F.lit('{"type":"divider"}')
    refresh_text = F.coalesce(
        F.concat(F.date_format("last_refresh", "dd/MM/yyyy HH:mm:ss"), F.lit(" UTC")), F.lit("—")
    )
    sections = [
        F.when(F.col("query_bad"), section(F.concat(
            F.lit("*Queries acima de "), F.col("threshold_min").cast("string"), F.lit(" min:* "),
            F.col("query_count").cast("string"),
        ))),
        F.when(F.col("refresh_bad"), section(F.concat(F.lit("*Último refresh (UTC):* "), refresh_text))),
        F.when(F.col("tickets_bad"), section(F.concat(
            F.lit("*Chamados abertos:* "), F.col("open_tickets_count").cast("string")
        ))),
    ]
    blocks = F.concat(F.lit("["), F.concat_ws(",", header, context, divider, *sections), F.lit("]"))
    return alerts.select("scope", "ts", F.lit(text).alias("text"), blocks.alias("blocks"))


def append_to_outbox(spark, messages: DataFrame, path: str, dates=None) -> None:
    """Append messages whose (scope, ts) is not yet in the outbox at ``path``.

    The outbox is partitioned by UTC date, and only the partitions between the first and the
    last date of the new messages are read.  Callers that know these two pass them as ``dates``;
    otherwise the messages are staged to find them.  Delivery reads the outbox separately, so a
    replay of the same observations appends nothing.
    """
    keyed = messages.withColumn("date", F.to_date("ts"))
    stored = "scope string, ts timestamp, text string, blocks string, date date"
    existing = if_exists(lambda: spark.read.schema(stored).parquet(path))
    if existing is not None:
        if dates is None:
            staged = fresh_path(spark, "messages")
            keyed.write.parquet(staged)
            keyed = spark.read.schema(stored).parquet(staged)
            dates = keyed.agg(F.min("date"), F.max("date")).first()
        first, last = dates
        existing = existing.where(F.col("date").between(F.lit(first), F.lit(last))).select("scope", "ts", "date")
        keyed = keyed.join(existing, ["scope", "ts", "date"], "left_anti")
    # Messages of a date meet first, or every task would write a file for every date.
    keyed.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(path)
