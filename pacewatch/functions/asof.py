"""Latest-row-at-or-before and running-total lookups without range joins.

``latest_before`` answers, for every probe row (a key and an instant), the greatest
``(ts, payload...)`` struct among the event rows of the same key with ``ts`` at or
before the probe's instant; ``running_total_at`` answers the sum of a value over events
at or before each probe's instant.

Both work in two parts, so that a hot key is split by day instead of landing in one task:
earlier days come from a dense calendar of running daily maxima or sums (one row per key
and calendar day, whatever the volume of events), looked up by an equi-join on the day
before the probe; the probe's own day comes from one window over the (key, day)
partition holding that day's events and probes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(
    events: DataFrame,
    probes: DataFrame,
    keys,
    ts: str,
    at: str,
    payload=(),
    out: str = "latest",
) -> DataFrame:
    """Add ``out`` = max struct(ts, *payload) of events with the same keys and ts <= at.

    ``probes`` must hold ``keys`` and ``at``; every probe row is kept (``out`` is NULL when
    the key has no event by then).

    Earlier days come from a dense per-key calendar of running daily maxima (one row per
    key and calendar day between its first and last event, whatever the volume), looked
    up by an equi-join on the day before the probe; the probe's own day comes from a
    running maximum over a window partitioned by (key, day).
    """
    keys = list(keys)
    struct = F.struct(F.col(ts).alias("ts"), *[F.col(c) for c in payload])
    ev = events.filter(F.col(ts).isNotNull()).select(
        *keys, F.to_date(F.col(ts)).alias("_day"), F.col(ts).alias("_t"), struct.alias("_v")
    )
    daily = ev.groupBy(*keys, "_day").agg(F.max("_v").alias("_v"))
    spans = daily.groupBy(*keys).agg(F.min("_day").alias("_lo"), F.max("_day").alias("_hi"))
    calendar = (
        spans.select(*keys, "_hi", F.explode(F.sequence("_lo", "_hi")).alias("_day"))
        .join(daily, [*keys, "_day"], "left")
        .withColumn(
            "_carry",
            F.max("_v").over(Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)),
        )
        .select(*keys, F.col("_day").alias("_cd"), "_carry")
    )

    pr_cols = [c for c in probes.columns if c not in keys]
    ptypes = dict(probes.dtypes)
    vtype = dict(ev.dtypes)["_v"]
    u = ev.select(*keys, "_day", "_t", F.lit(0).alias("_p"), "_v",
                  *[F.lit(None).cast(ptypes[c]).alias(c) for c in pr_cols])
    p = probes.select(*keys, F.to_date(F.col(at)).alias("_day"), F.col(at).alias("_t"), F.lit(1).alias("_p"),
                      F.lit(None).cast(vtype).alias("_v"), *pr_cols)
    w = Window.partitionBy(*keys, "_day").orderBy("_t", "_p").rowsBetween(Window.unboundedPreceding, 0)
    same = (
        u.unionByName(p)
        .select(*keys, "_day", "_p", *pr_cols, F.max("_v").over(w).alias("_same"))
        .filter("_p = 1")
    )
    # The day before the probe, or the key's last day with events when that is earlier.
    with_span = same.join(spans.select(*keys, "_hi"), keys, "left").withColumn(
        "_cd", F.least(F.date_sub("_day", 1), F.col("_hi"))
    )
    found = with_span.join(calendar, [*keys, "_cd"], "left")
    return found.select(*keys, *pr_cols, F.greatest("_carry", "_same").alias(out)).select(*probes.columns, out)


def running_total_at(events: DataFrame, probes: DataFrame, ts: str, at: str, value: str, out: str = "total") -> DataFrame:
    """Add ``out`` = sum of ``value`` over events with ``ts`` <= the probe's ``at``.

    Earlier days come from a dense calendar of cumulative daily sums (one row per calendar
    day between the first and last event, whatever the volume), looked up by an
    equi-join on the day before the probe; the probe's own day comes from a running sum
    over a window partitioned by day.
    """
    ev = events.filter(F.col(ts).isNotNull()).select(
        F.to_date(F.col(ts)).alias("_day"), F.col(ts).alias("_t"), F.col(value).alias("_v")
    )
    daily = ev.groupBy("_day").agg(F.sum("_v").alias("_v"))
    bounds = daily.agg(F.min("_day").alias("_lo"), F.max("_day").alias("_hi"))
    calendar = (
        bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("_day"), "_lo", "_hi")
        .join(daily, "_day", "left")
        .withColumn(
            "_cum",
            F.sum(F.coalesce("_v", F.lit(0))).over(
                Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    last_day = bounds.select("_hi").scalar()
    cal = calendar.select(F.col("_day").alias("_cd"), "_cum")

    # Same day: events and probes in one window per day; a probe sorts after events at
    # its own instant.  Every probe row survives, with or without events.
    pr_cols = probes.columns
    ptypes = dict(probes.dtypes)
    u = ev.select("_day", "_t", F.lit(0).alias("_p"), "_v", *[F.lit(None).cast(ptypes[c]).alias(c) for c in pr_cols])
    p = probes.select(
        F.to_date(F.col(at)).alias("_day"), F.col(at).alias("_t"), F.lit(1).alias("_p"),
        F.lit(None).cast(dict(ev.dtypes)["_v"]).alias("_v"), *pr_cols,
    )
    w = Window.partitionBy("_day").orderBy("_t", "_p").rowsBetween(Window.unboundedPreceding, 0)
    same = (
        u.unionByName(p)
        .select("_day", "_p", *pr_cols, F.sum("_v").over(w).alias("_same"))
        .filter("_p = 1")
        .withColumn("_cd", F.least(F.date_sub("_day", 1), last_day))
    )
    # Earlier days: the calendar's cumulative sum at the day before (or the last day).
    total = F.coalesce(F.col("_cum"), F.lit(0)) + F.coalesce(F.col("_same"), F.lit(0))
    return same.join(cal, "_cd", "left").select(*pr_cols, total.alias(out))
