"""Dataset freshness: the latest load of each dataset as of given instants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacewatch.functions.asof import latest_before
from pacewatch.functions.time import floor_minutes_between, minutes_between


def _datasets_at(load_log: DataFrame, as_of: DataFrame) -> DataFrame:
    """Every (as_of, dataset) pair the report needs: the instants, a small parameter list,
    are packed into one array by a scalar subquery and exploded for each dataset."""
    instants = as_of.agg(F.collect_set("as_of").alias("_instants")).select("_instants").scalar()
    return load_log.select("dataset").distinct().select("dataset", F.explode(instants).alias("as_of"))


def last_refresh(load_log: DataFrame, as_of: DataFrame, until=None) -> DataFrame:
    """Latest load at or before each instant, to the minute, and its floored age in minutes.

    Every dataset of the log has a row per instant, also if its loads are all later.  ``until``,
    the latest instant where it is known, keeps later loads out of the scan.
    """
    probes = _datasets_at(load_log, as_of)
    loads = load_log.select("dataset", "etl_load_date")
    if until is not None:
        loads = loads.filter(F.col("etl_load_date") <= F.lit(until))
    found = latest_before(loads, probes, ["dataset"], "etl_load_date", "as_of")
    return found.select(
        "as_of",
        "dataset",
        F.date_trunc("minute", F.col("latest.ts")).alias("last_refresh"),
    ).withColumn("age_min", floor_minutes_between(F.col("as_of"), F.col("last_refresh")))


def freshness_status(refresh: DataFrame, at: str = "as_of", max_age_min: int | None = None) -> DataFrame:
    """No refresh is an error; a refresh on another UTC date is a warning.

    With ``max_age_min`` the warning depends on the age alone: it is given above that many minutes.
    """
    age = minutes_between(F.col(at), F.col("last_refresh"))
    late = F.to_date("last_refresh") != F.to_date(F.col(at)) if max_age_min is None else age > max_age_min
    status = (
        F.when(F.col("last_refresh").isNull(), "error")
        .when(late, "warning")
        .otherwise("success")
    )
    rounded = F.bround(F.col("age_minutes"), 0).cast("bigint").cast("string")
    return (
        refresh.withColumn("status", status)
        .withColumn("is_anomaly", F.col("status") != "success")
        .withColumn("age_minutes", F.when(F.col("status") != "error", age))
        .withColumn(
            "message",
            F.when(
                F.col("status") == "error",
                F.concat(F.lit("Não encontrei registro de refresh para o "), F.col("dataset")),
            )
            .when(
                F.col("status") == "warning",
                F.concat(F.lit("Refresh atrasado - última atualização foi há "), rounded, F.lit(" minutos")),
            )
            .otherwise(
                F.concat(F.lit("Refresh dentro do prazo (última atualização há "), rounded, F.lit(" minutos)"))
            ),
        )
    )


def freshness_summary(status: DataFrame) -> DataFrame:
    """Datasets per status at each instant."""
    return status.groupBy("as_of").agg(
        F.countDistinct("dataset").alias("datasets"),
        F.count_if(F.col("status") == "success").alias("success"),
        F.count_if(F.col("status") == "warning").alias("warning"),
        F.count_if(F.col("status") == "error").alias("error"),
    )


def _months(first: Column, last: Column) -> Column:
    """First days of the UTC months that minutes ``first`` to ``last`` (exclusive) touch."""
    month = lambda minute: F.trunc(F.to_date(F.timestamp_seconds(minute * 60)), "month")
    return F.explode(F.sequence(month(first), month(last - 1), F.expr("INTERVAL 1 MONTH")))


def _minutes_in(month: str, first: str, last: str) -> Column:
    """Minutes of a month that lie between ``first`` and ``last``."""
    start = lambda day: F.floor(F.unix_seconds(F.to_timestamp(day)) / 60)
    return F.least(last, start(F.add_months(month, 1))) - F.greatest(first, start(F.col(month)))


def freshness_sla(load_log: DataFrame, max_age_min: int = 180) -> DataFrame:
    """Time that each dataset was older than ``max_age_min`` minutes, per UTC month.

    The log's own span of load times is observed.  A dataset is late before its first load and
    from ``max_age_min`` minutes after a load until the next one; late stretches are cut at
    month ends.
    """
    loads = load_log.select("dataset", F.floor(F.unix_seconds("etl_load_date") / 60).alias("at")).distinct()
    span = loads.agg(F.struct(F.min("at").alias("first"), F.max("at").alias("last")).alias("span")).select("span").scalar()
    datasets = loads.select("dataset").distinct().withColumn("span", span).select("dataset", "span.*").filter("first < last")
    observed = datasets.select("dataset", "first", "last", _months(F.col("first"), F.col("last")).alias("month")).select(
        "dataset", "month", _minutes_in("month", "first", "last").alias("observed_min")
    )
    # The start of the span and every load open a stretch that ends with the next load.
    opened = datasets.select("dataset", F.lit(None).cast("bigint").alias("at"), "first", "last").unionByName(
        loads.filter("at IS NOT NULL").join(datasets, "dataset")
    )
    following = F.lead("at").over(Window.partitionBy("dataset").orderBy(F.col("at").asc_nulls_first()))
    late = opened.select(
        "dataset", F.coalesce(F.col("at") + max_age_min, "first").alias("late"), F.coalesce(following, "last").alias("until")
    ).filter("late < until")
    late = late.select("dataset", "late", "until", _months(F.col("late"), F.col("until")).alias("month")).groupBy(
        "dataset", "month"
    ).agg(F.sum(_minutes_in("month", "late", "until")).alias("late_min"), F.count(F.lit(1)).alias("late_periods"))
    late_min = F.coalesce("late_min", F.lit(0)).cast("bigint")
    return observed.join(late, ["dataset", "month"], "left").select(
        "dataset", "month", "observed_min", late_min.alias("late_min"),
        (1 - late_min / F.col("observed_min")).alias("on_time_share"),
        F.coalesce("late_periods", F.lit(0)).cast("bigint").alias("late_periods"),
    )
