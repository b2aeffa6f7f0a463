"""Revenue of the trailing hour, kept current for every minute while order lines arrive.

A micro-batch stores the sums of its lines per minute, then rebuilds the days of results that
they bear on.  Lines may arrive in any order and any time late.  Under the table's folder lie
``minutes`` (one folder per micro-batch, which a replayed batch overwrites) and ``hours`` (the
results, one partition per UTC day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacewatch import schemas
from pacewatch.functions.time import ceil_minute, minutes, reporting_periods
from pacewatch.operators import sales
from pacewatch.session import ensure_utc
from pacewatch.settings import DEFAULT, Settings
from pacewatch.streaming import jobs

# day: the UTC day that a line counts for; minute: the first whole minute that sees it.
MINUTES = "minute timestamp, wg bigint, lines bigint, day date, batch bigint"
HOURS = "as_of timestamp, last_hour_revenue double, lines bigint, date date"


def minute_sums(items: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Weighted revenue and number of valid lines per day and first whole minute that sees them."""
    amount = sales.amount_units("price_to_pay") + sales.amount_units("item_shipping_amount")
    lines = sales.valid_sales(items, settings).select(
        F.to_date("created_at").alias("day"), ceil_minute(F.col("created_at")).alias("minute"),
        (sales.weight_units(settings) * amount).alias("wg"),
    )
    return lines.groupBy("day", "minute").agg(F.sum("wg").alias("wg"), F.count(F.lit(1)).alias("lines"))


def trailing_hours(sums: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The trailing hour's revenue at every whole minute at which a line counts.

    ``sums`` has one row per day and minute.  The hour is that of ``today_kpis``: shortly after
    local midnight it still ends on the day before, so a minute bears on at most an hour and the
    length of that grace.  An hour's sums are the day's running totals at its end less those at
    its start, so the work grows with the minutes and not with the pairs of minutes and hours.
    """
    in_order = Window.partitionBy("day").orderBy("minute")
    reach = F.col("minute") + minutes(60 + settings.midnight_grace_min)
    totals = sums.select(
        "day", "minute",
        F.coalesce(F.sum("wg").over(in_order), F.lit(0)).alias("wg"), F.sum("lines").over(in_order).alias("lines"),
        # The totals hold until the next minute with lines.
        F.least(reach, F.lead("minute").over(in_order) - minutes(1)).alias("until"),
    )
    instants = totals.select("day", "wg", "lines", F.explode(F.sequence("minute", "until", minutes(1))).alias("as_of"))
    clock = reporting_periods(instants, settings).select("day", "wg", "lines", "as_of", "business_date", "hour_start")
    # Each instant stands at its own time, where its totals are known, and at its hour's start, where it looks back.
    placed = clock.select("*", F.explode(F.array("as_of", "hour_start")).alias("at"))
    known, up_to = F.col("at") == F.col("as_of"), Window.partitionBy("day").orderBy("at")
    earlier = {
        f"{c}_before": F.coalesce(F.last(F.when(known, F.col(c)), ignorenulls=True).over(up_to), F.lit(0)) for c in ("wg", "lines")
    }
    hours = placed.withColumns(earlier).filter(~known & (F.col("day") == F.col("business_date")))
    return hours.filter(F.col("lines") > F.col("lines_before")).select(
        "as_of",
        sales.money_or_zero(F.col("wg") - F.col("wg_before"), sales.weighted_scale(settings)).alias("last_hour_revenue"),
        (F.col("lines") - F.col("lines_before")).alias("lines"),
    )


def stream_last_hour_revenue(
    spark: SparkSession, source: str, checkpoint: str, table: str, settings: Settings = DEFAULT, files_per_batch: int | None = 1,
) -> None:
    """Keep one row per whole minute at which a line of the trailing hour counts."""
    ensure_utc(spark)

    def fold(batch: DataFrame, batch_id: int) -> None:
        jobs.store_facts(minute_sums(batch, settings), f"{table}/minutes", batch_id, ["day"])
        sums = jobs.read_or_empty(batch.sparkSession, f"{table}/minutes", MINUTES).filter(F.col("batch") <= batch_id)
        new = sums.filter(F.col("batch") == batch_id).select("day").distinct()
        # Minutes bear on their own day and the start of the next.
        days = [r.day for r in new.select(F.explode(F.array("day", F.date_add("day", 1))).alias("day")).distinct().collect()]
        read = F.col("day").isin(days) | F.date_add("day", 1).isin(days)
        merged = sums.filter(read).groupBy("day", "minute").agg(F.sum("wg").alias("wg"), F.sum("lines").alias("lines"))
        hours = trailing_hours(merged, settings).withColumn("date", F.to_date("as_of")).filter(F.col("date").isin(days))
        jobs.overwrite_partitions(hours.hint("rebalance", "date"), f"{table}/hours", "date")

    lines = jobs.landed(spark, source, schemas.ORDER_ITEMS, files_per_batch)
    jobs.run_available(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fold))


def read_last_hour_revenue(spark: SparkSession, table: str) -> DataFrame:
    return jobs.read_or_empty(spark, f"{table}/hours", HOURS).select("as_of", "last_hour_revenue", "lines")
