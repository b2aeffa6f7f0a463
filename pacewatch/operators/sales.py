"""Sales pacing: revenue and margin of the business day against plan.

Every measure is evaluated for a frame of instants (``as_of``), so one job answers a
single dashboard refresh or a backfill of thousands of hours.

How it scales: ``order_items`` is scanned once and aggregated into a *minute cube*
keyed by (UTC day, minute).  It holds at most 2,880 rows per day however many lines
arrive, and the aggregation is partial on the map side, so a hot sku or a hot minute
never lands in one task.  The instants (a small frame) are joined to the cube on their
business date and filtered to the minutes before their cut-off, so each instant costs
at most a day of minute rows instead of a pass over the raw lines.  The top seller
needs product names, so it reads a second aggregate per (day, minute, sku), summed
before the product join.  Lines inside an instant's own minute, needed only when an
instant is not a whole minute, come from a filtered pass joined to those instants.
"""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal
from collections import deque
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacewatch.functions.time import (
    date_range,
    floor_minute,
    hhmm,
    minutes,
    minutes_between,
    reporting_periods,
)
from pacewatch.settings import DEFAULT, Settings

MONEY = "decimal(19,4)"


# ---------------------------------------------------------------------------
# Line-level rules
# ---------------------------------------------------------------------------


def is_valid_sale(settings: Settings = DEFAULT) -> Column:
    """Solid line, no internal voucher (NULL passes) and a known, non-excluded platform."""
    voucher = F.upper(F.coalesce(F.col("voucher_code"), F.lit("")))
    return (
        (F.col("is_solid") == 1)
        & ~voucher.startswith(settings.internal_voucher_prefix)
        & F.col("platform").isNotNull()
        & (F.col("platform") != settings.excluded_platform)
    )


def gross() -> Column:
    """Price plus shipping; NULL when either is NULL."""
    return (F.col("price_to_pay") + F.col("item_shipping_amount")).cast(MONEY)


def payment_weight(settings: Settings = DEFAULT) -> Column:
    """Exact-match payment weights as decimals; any other method, NULL included, weighs 1."""
    expr = None
    for method, w in settings.payment_weights:
        cond = F.col("payment_method") == method
        expr = F.when(cond, F.lit(Decimal(w))) if expr is None else expr.when(cond, F.lit(Decimal(w)))
    return F.lit(Decimal(1)) if expr is None else expr.otherwise(F.lit(Decimal(1)))


#: Days before an instant that a measure of its business date can reach: the midnight grace and
#: the zone offset may put that date one day back.
DAY_BACK = 2
#: The same for a measure that starts with the month.
MONTH_BACK = 33


def pacing_back(settings: Settings = DEFAULT) -> int:
    """Days before an instant that its oldest pacing day can reach."""
    return 7 * settings.pacing_weeks + DAY_BACK


def lines_for_instants(items: DataFrame, first: dt.datetime, last: dt.datetime, days: int) -> DataFrame:
    """Only the lines that instants between ``first`` and ``last`` can use, ``days`` days back.

    The bounds are literals, so the scan skips row groups and date partitions outside.
    """
    lo = _utc(first) - dt.timedelta(days=days)
    lo = lo.replace(hour=0, minute=0, second=0, microsecond=0)
    return items.filter(
        (F.col("created_at") >= F.lit(lo)) & (F.col("created_at") <= F.lit(_utc(last)))
    )


def _utc(value: dt.datetime) -> dt.datetime:
    return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value.astimezone(dt.timezone.utc)


def valid_sales(items: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Order lines that count as sales, unchanged; repeated rows stay repeated."""
    return items.filter(is_valid_sale(settings))


def weighted_amounts(items: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Gross amount and payment-weighted gross and margins of every line."""
    w = payment_weight(settings)
    return items.select(
        "order_item_id",
        gross().alias("gross"),
        w.cast("double").alias("weight"),
        (w * gross()).cast("double").alias("weighted_gross"),
        (w * F.col("cm1_realized")).cast("double").alias("weighted_cm1"),
        (w * F.col("cm2_realized")).cast("double").alias("weighted_cm2"),
    )


# ---------------------------------------------------------------------------
# Minute cube
# ---------------------------------------------------------------------------

_SUMS = ["wg", "wcm1", "wcm2", "g", "cm1", "cm2", "s_g", "s_gn", "v_n"]

# Money is summed as exact integers: amounts in 1/10,000 units, and weights in units of their
# last decimal.  Long additions stay in generated code, where wide decimals would fall back to
# arbitrary-precision arithmetic per row.
AMOUNT_SCALE = 10_000


def weight_scale(settings: Settings = DEFAULT) -> int:
    """Units in a weight of 1: a power of ten that makes every payment weight a whole number."""
    return 10 ** max([2, *(-Decimal(w).as_tuple().exponent for _, w in settings.payment_weights)])


def weighted_scale(settings: Settings = DEFAULT) -> int:
    """Units of weighted sums in one unit of currency."""
    return AMOUNT_SCALE * weight_scale(settings)


def amount_units(col: str) -> Column:
    """A DECIMAL(18,4) amount as an exact count of 1/10,000 units."""
    # A double holds amounts below 9e11 exactly enough; only larger ones need slow decimals.
    quick = F.rint(F.col(col).cast("double") * AMOUNT_SCALE).cast("long")
    exact = (F.col(col) * F.lit(Decimal(AMOUNT_SCALE))).cast("long")
    return F.when(F.abs(F.col(col)) < Decimal(800_000_000_000), quick).otherwise(exact)


def weight_units(settings: Settings = DEFAULT) -> Column:
    """The payment weight as a whole number of units."""
    scale = weight_scale(settings)
    expr = None
    for method, w in settings.payment_weights:
        cond = F.col("payment_method") == method
        val = F.lit(int(Decimal(w) * scale))
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return (F.lit(scale) if expr is None else expr.otherwise(F.lit(scale))).cast("long")


def _line_measures(items: DataFrame, settings: Settings, by=()) -> DataFrame:
    valid = is_valid_sale(settings)
    solid = F.col("is_solid") == 1
    wine = solid & (F.col("is_wine") == 1)
    w = weight_units(settings)
    g = amount_units("price_to_pay") + amount_units("item_shipping_amount")
    cm1 = amount_units("cm1_realized")
    cm2 = amount_units("cm2_realized")
    fm = floor_minute(F.col("created_at"))
    return items.select(
        F.to_date("created_at").alias("day"),
        fm.alias("fm"),
        (F.col("created_at") == fm).alias("on_minute"),
        "created_at",
        "sku",
        *by,
        F.when(valid, w * g).alias("wg"),
        F.when(valid, w * cm1).alias("wcm1"),
        F.when(valid, w * cm2).alias("wcm2"),
        F.when(valid, g).alias("g"),
        F.when(valid, cm1).alias("cm1"),
        F.when(valid, cm2).alias("cm2"),
        F.when(valid, F.col("created_at")).alias("last_ts"),
        F.when(valid, F.lit(1)).alias("v_n"),
        F.when(solid, g).alias("s_g"),
        F.when(solid & g.isNotNull(), F.lit(1)).alias("s_gn"),
        F.when(wine, F.col("qty_ordered")).alias("sw_qty"),
        F.when(wine, F.lit(1)).alias("sw_n"),
    )


def _agg_measures(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in _SUMS], F.max("last_ts").alias("last_ts")
    )


def minute_cube(items: DataFrame, settings: Settings = DEFAULT, by=()) -> DataFrame:
    """Per (day, minute, exact-minute flag[, by]) sums of the sales measures.

    At most 2,880 rows per day (and ``by`` value) however many lines arrive.  ``cb`` is
    the ceiling minute of the lines: a line belongs to the running total of every
    cut-off minute at or after ``cb``.
    """
    keys = ["day", "fm", "on_minute", *by]
    cube = _agg_measures(_line_measures(items, settings, by), keys)
    return cube.withColumn(
        "cb", F.when(F.col("on_minute"), F.col("fm")).otherwise(F.col("fm") + minutes(1))
    )


def seller_cube(items: DataFrame, products: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Wine units per (day, ceiling minute, product name) of solid wine lines.

    Lines are first summed per sku and minute (a partial aggregate, so a best-selling sku
    is a few thousand rows) and only then joined to the product dimension.
    """
    lines = _line_measures(items, settings).filter(F.col("sw_n") == 1)
    per_sku = lines.groupBy("day", "fm", "on_minute", "sku").agg(
        F.sum("sw_qty").alias("qty"), F.count(F.lit(1)).alias("n")
    )
    named = per_sku.join(products.select("sku", "name"), "sku")
    cb = F.when(F.col("on_minute"), F.col("fm")).otherwise(F.col("fm") + minutes(1))
    return named.groupBy("day", cb.alias("cb"), "name").agg(F.sum("qty").alias("qty"), F.sum("n").alias("n"))


def _partial_lines(items: DataFrame, periods: DataFrame, settings: Settings, by=()) -> DataFrame:
    """Lines inside the minute of an instant that is not a whole minute, tagged by instant.

    When every instant is a whole minute, adaptive execution drops the branch.
    """
    probes = periods.filter("partial").select("as_of", "cut_minute", "business_date", "hour_start")
    lines = _line_measures(items, settings, by)
    return lines.join(
        probes,
        (lines["fm"] == probes["cut_minute"])
        & (lines["created_at"] > probes["cut_minute"])
        & (lines["created_at"] <= probes["as_of"])
        & (lines["day"] == probes["business_date"]),
    ).drop("cut_minute")


# ---------------------------------------------------------------------------
# Running totals read by probe rows
# ---------------------------------------------------------------------------


def ratio_or_zero(num, den) -> Column:
    """num / den as a double; 0 when the denominator is 0 or NULL."""
    return F.coalesce(
        F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0))), F.lit(0.0)
    )


def money_or_zero(c, scale: int = 1) -> Column:
    """A sum as a double in currency units; 0 when there is nothing to sum."""
    return F.coalesce(c.cast("double") / F.lit(float(scale)), F.lit(0.0))


_TODAY_SUMS = ["wg", "wcm1", "wcm2", "g", "cm1", "cm2", "v_n"]


_KEEP_CACHED = 4
_cached_cubes: deque = deque()


class SalesInputs:
    """The minute cube of one job, built once and shared by every measure of the job, and
    the partial-minute lines (only when some instant is not a whole minute).

    The cube is persisted: each measure reads a different subset of its columns, so
    without it column pruning would give every branch its own aggregate and the fact
    table would be scanned once per branch.  It holds at most 2,880 rows per day.  Each
    job tags its cube with its own run id, so a later job over newly landed data never
    reuses an earlier job's cache, and only the last few jobs' cubes stay cached.
    """

    def __init__(self, items: DataFrame, periods: DataFrame, settings: Settings, whole_minutes: bool, by=(), recent=None):
        self.items = items if recent is None else recent
        if whole_minutes:
            wrong = F.raise_error(F.lit("whole_minutes is set, but an instant lies inside a minute"))
            periods = periods.filter(F.when(F.col("partial"), wrong.cast("boolean")).otherwise(F.lit(True)))
        self.periods = periods
        self.settings = settings
        self.by = tuple(by)
        run = uuid.uuid4().hex
        cube = minute_cube(items, settings, by).withColumn("_run", F.lit(run))
        self.cube = cube.persist(StorageLevel.MEMORY_AND_DISK)
        _cached_cubes.append(self.cube)
        while len(_cached_cubes) > _KEEP_CACHED:
            _cached_cubes.popleft().unpersist()
        self.partial = None if whole_minutes else _partial_lines(self.items, periods, settings, by)


def _today_raw(src: SalesInputs) -> DataFrame:
    """Per instant (and ``by`` value): valid-line sums of the business date up to the
    instant (``c_*``) and up to the hour mark (``h_wg``), plus the last order time.

    The instants are joined to the minute cube on the business
    date and the cube rows after the cut-off are filtered out, so the work is bounded by
    instants x 2,880 minute slots whatever the volume of lines.
    """
    by, partial = src.by, src.partial
    probes = src.periods.select("as_of", F.col("business_date").alias("day"), "cut_minute", "hour_start")
    upto = src.cube.join(probes, "day").filter(F.col("cb") <= F.col("cut_minute"))
    full = upto.groupBy("as_of", *by).agg(
        *[F.sum(c).alias(f"c_{c}") for c in _TODAY_SUMS],
        F.sum(F.when(F.col("cb") <= F.col("hour_start"), F.col("wg"))).alias("h_wg"),
        F.max("last_ts").alias("last_order_at"),
    )
    if partial is None:
        return full
    part = partial.groupBy("as_of", *by).agg(
        *[F.sum(c).alias(f"p_{c}") for c in _TODAY_SUMS], F.max("last_ts").alias("p_last_ts")
    )
    out = full.join(part, ["as_of", *by], "full_outer")
    return out.select(
        "as_of",
        *by,
        *[_add(F.col(f"c_{c}"), F.col(f"p_{c}")).alias(f"c_{c}") for c in _TODAY_SUMS],
        # Lines of the partial minute are later than the hour mark.
        "h_wg",
        F.greatest("last_order_at", "p_last_ts").alias("last_order_at"),
    )


def _add(a: Column, b: Column) -> Column:
    """a + b where a missing side counts as nothing (NULL only when both are)."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def _today_columns(raw: DataFrame, settings: Settings, by=()) -> DataFrame:
    scale = weighted_scale(settings)
    return raw.select(
        "as_of",
        *by,
        money_or_zero(F.col("c_wg"), scale).alias("today_revenue"),
        ratio_or_zero(F.col("c_wcm1"), F.col("c_wg")).alias("cm1"),
        ratio_or_zero(F.col("c_wcm2"), F.col("c_wg")).alias("cm2"),
        money_or_zero(F.col("c_wg") - F.coalesce(F.col("h_wg"), F.lit(0)), scale).alias("last_hour_revenue"),
        "last_order_at",
    )


def today_kpis(
    items: DataFrame, as_of: DataFrame, settings: Settings = DEFAULT, whole_minutes: bool = False
) -> DataFrame:
    """Weighted revenue, margin ratios, last-hour revenue and last order of the business day.

    One row per instant, with zeros and a NULL last order on a day without sales.
    ``whole_minutes`` declares that no instant lies inside a minute, which saves a pass.
    """
    src = SalesInputs(items, reporting_periods(as_of, settings), settings, whole_minutes)
    return _today_columns(as_of.join(_today_raw(src), "as_of", "left"), settings)


def today_kpis_by_platform(
    items: DataFrame, as_of: DataFrame, settings: Settings = DEFAULT, whole_minutes: bool = False
) -> DataFrame:
    """The daily sales measures split by platform, as stored; platforms with no line are absent."""
    src = SalesInputs(items, reporting_periods(as_of, settings), settings, whole_minutes, by=("platform",))
    return _today_columns(_today_raw(src).filter("c_v_n > 0"), settings, by=("platform",))


# ---------------------------------------------------------------------------
# Month to date, pacing, top seller and plan
# ---------------------------------------------------------------------------


def _month_to_date(src: SalesInputs, today_raw: DataFrame) -> DataFrame:
    periods = src.periods
    daily = src.cube.groupBy("day").agg(*[F.sum(c).alias(c) for c in ["g", "cm1", "cm2"]])
    days = periods.select(
        "as_of",
        F.explode(date_range(F.col("mtd_start"), F.date_sub("business_date", 1))).alias("day"),
    )
    past = days.join(daily, "day").groupBy("as_of").agg(
        *[F.sum(c).alias(f"m_{c}") for c in ["g", "cm1", "cm2"]]
    )
    today = periods.select("as_of", (F.col("business_date") >= F.col("mtd_start")).alias("in_range")).join(
        today_raw.select("as_of", "c_g", "c_cm1", "c_cm2"), "as_of", "left"
    )
    zero = F.lit(0).cast("long")

    def tot(c):
        return F.coalesce(F.col(f"m_{c}"), zero) + F.when(F.col("in_range"), F.coalesce(F.col(f"c_{c}"), zero)).otherwise(zero)

    out = today.join(past, "as_of", "left")
    return out.select(
        "as_of",
        money_or_zero(tot("g"), AMOUNT_SCALE).alias("month_revenue"),
        ratio_or_zero(tot("cm1"), tot("g")).alias("month_cm1"),
        ratio_or_zero(tot("cm2"), tot("g")).alias("month_cm2"),
    )


def month_to_date(
    items: DataFrame, as_of: DataFrame, settings: Settings = DEFAULT, whole_minutes: bool = False
) -> DataFrame:
    """Unweighted revenue and margin ratios from the month start (or cut-over) to the instant."""
    src = SalesInputs(items, reporting_periods(as_of, settings), settings, whole_minutes)
    return _month_to_date(src, _today_raw(src))


def _share_grid(cube: DataFrame) -> DataFrame:
    """Per day and minute of day (``hhmm``), the day's running solid sums up to that minute
    and its totals: a dense grid of days x 1,440 minutes, bounded by the calendar."""
    by_minute = cube.groupBy("day", hhmm(F.col("fm")).alias("hhmm")).agg(
        F.sum("s_g").alias("s_g"), F.sum("s_gn").alias("s_gn")
    )
    minute_of_day = F.explode(F.sequence(F.lit(0), F.lit(24 * 60 - 1))).alias("m")
    grid = (
        by_minute.select("day").distinct()
        .select("day", minute_of_day)
        .select("day", ((F.col("m") / 60).cast("int") * 100 + F.col("m") % 60).alias("hhmm"))
    )
    upto = Window.partitionBy("day").orderBy("hhmm").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("day")
    return grid.join(by_minute, ["day", "hhmm"], "left").select(
        "day",
        "hhmm",
        F.sum("s_g").over(upto).alias("num"),
        F.sum(F.coalesce("s_gn", F.lit(0))).over(upto).alias("num_n"),
        F.sum("s_g").over(whole).alias("t_g"),
        F.sum(F.coalesce("s_gn", F.lit(0))).over(whole).alias("t_gn"),
    )


def _intraday_share(src: SalesInputs, last_order: DataFrame) -> DataFrame:
    periods, settings = src.periods, src.settings
    weeks = F.array(*[F.lit(7 * k) for k in range(1, settings.pacing_weeks + 1)])
    probes = (
        periods.select("as_of", "business_date")
        .join(last_order, "as_of")
        .filter(F.col("last_order_at").isNotNull())
        .select(
            "as_of",
            F.explode(F.transform(weeks, lambda d: F.date_sub(F.col("business_date"), d))).alias("day"),
            hhmm(F.col("last_order_at")).alias("hhmm"),
        )
        .filter(F.col("day") >= F.lit(settings.cutover_date))
    )
    # One grid row per probe: an equi-join on (day, cut-off minute).
    per_day = probes.join(_share_grid(src.cube), ["day", "hhmm"])
    ratios = per_day.select(
        "as_of",
        F.when(
            (F.col("num_n") > 0) & (F.col("t_gn") > 0) & (F.col("t_g") != 0),
            F.col("num").cast("double") / F.col("t_g").cast("double"),
        ).alias("ratio"),
    )
    share = ratios.groupBy("as_of").agg(
        F.avg("ratio").alias("expected_share"), F.count("ratio").cast("int").alias("days_used")
    )
    return periods.select("as_of").join(share, "as_of", "left").select(
        "as_of",
        F.coalesce(F.col("expected_share"), F.lit(0.0)).alias("expected_share"),
        F.coalesce(F.col("days_used"), F.lit(0)).alias("days_used"),
    )


def intraday_share(
    items: DataFrame, as_of: DataFrame, settings: Settings = DEFAULT, whole_minutes: bool = False
) -> DataFrame:
    """Mean share of a day's solid revenue booked by the last order's time of day, over the
    previous same weekdays; days with nothing by then, or no revenue, are skipped."""
    src = SalesInputs(items, reporting_periods(as_of, settings), settings, whole_minutes)
    return _intraday_share(src, _today_raw(src).select("as_of", "last_order_at"))


def _top_seller(src: SalesInputs, products: DataFrame, last_order: DataFrame) -> DataFrame:
    periods = src.periods
    seller = seller_cube(src.items, products, src.settings)
    win = (
        periods.join(last_order, "as_of")
        .filter(F.col("last_order_at").isNotNull())
        .select(
            "as_of",
            F.col("business_date").alias("day"),
            (floor_minute(F.col("last_order_at") - minutes(60)) + minutes(1)).alias("lo"),
            F.least(
                F.col("cut_minute"), F.to_timestamp(F.date_add("business_date", 1))
            ).alias("hi"),
            "cut_minute",
            "partial",
        )
    )
    minutes_needed = win.select(
        "as_of",
        "day",
        F.explode(
            F.when(
                F.col("lo") <= F.col("hi"),
                F.sequence("lo", "hi", F.expr("INTERVAL 1 MINUTE")),
            ).otherwise(F.array().cast("array<timestamp>"))
        ).alias("cb"),
    )
    full = minutes_needed.join(seller, ["day", "cb"]).select("as_of", "name", "qty", "n")
    if src.partial is not None:
        part_lines = src.partial.filter("sw_n = 1")
        part = part_lines.join(products.select("sku", "name"), "sku").select(
            "as_of", "name", F.col("sw_qty").alias("qty"), F.col("sw_n").alias("n")
        )
        full = full.unionByName(part)
    per_name = full.groupBy("as_of", "name").agg(F.sum("qty").alias("bottles"))
    best = per_name.groupBy("as_of").agg(
        F.min(
            F.struct(
                F.coalesce(-F.col("bottles"), F.lit(2**62)).alias("k"),
                F.col("name").isNull().alias("name_null"),
                F.col("name").alias("name"),
                F.col("bottles").alias("bottles"),
            )
        ).alias("best")
    )
    return periods.select("as_of").join(best, "as_of", "left").select(
        "as_of",
        F.when(F.col("best").isNull(), F.lit("---")).otherwise(F.col("best.name")).alias("top_seller"),
        F.coalesce(F.col("best.bottles"), F.lit(0)).cast("bigint").alias("bottles"),
    )


def top_seller(
    items: DataFrame, products: DataFrame, as_of: DataFrame, settings: Settings = DEFAULT,
    whole_minutes: bool = False,
) -> DataFrame:
    """Product name with the most wine units since an hour before the day's last order."""
    src = SalesInputs(items, reporting_periods(as_of, settings), settings, whole_minutes)
    return _top_seller(src, products, _today_raw(src).select("as_of", "last_order_at"))


def plan_by_date(plan: DataFrame) -> DataFrame:
    """Plan summed per date (split dates add up; NULL amounts are skipped)."""
    return plan.groupBy("date").agg(F.sum("planned_revenue").alias("planned"))


def _plans(plan, periods) -> DataFrame:
    daily = plan_by_date(plan)
    days = periods.select(
        "as_of",
        "business_date",
        F.explode(date_range(F.col("month_start"), F.col("month_end"))).alias("date"),
    )
    month = days.join(daily, "date").groupBy("as_of").agg(
        F.sum("planned").alias("month_plan"),
        F.sum(F.when(F.col("date") < F.col("business_date"), F.col("planned"))).alias("plan_until_yesterday"),
        F.sum(F.when(F.col("date") == F.col("business_date"), F.col("planned"))).alias("today_plan"),
    )
    return periods.select("as_of").join(month, "as_of", "left").select(
        "as_of",
        money_or_zero(F.col("today_plan")).alias("today_plan"),
        money_or_zero(F.col("month_plan")).alias("month_plan"),
        money_or_zero(F.col("plan_until_yesterday")).alias("plan_until_yesterday"),
    )


def day_plan(plan: DataFrame, as_of: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Planned revenue of the business date; 0 when the date has no plan."""
    return _plans(plan, reporting_periods(as_of, settings)).select("as_of", "today_plan")


def month_plan(plan: DataFrame, as_of: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Plan of the whole month and of its days before the business date."""
    return _plans(plan, reporting_periods(as_of, settings)).select(
        "as_of", "month_plan", "plan_until_yesterday"
    )


# ---------------------------------------------------------------------------
# Derived pacing columns
# ---------------------------------------------------------------------------


def _band(pct: Column, bands, otherwise: str) -> Column:
    expr = None
    for lower, label in bands:
        cond = pct >= lower
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def _pct(num: Column, plan: Column) -> Column:
    return F.when(plan > 0, 100.0 * num / plan).otherwise(F.lit(0.0))


def with_expected_revenue(df: DataFrame) -> DataFrame:
    """Expected revenue by now from plan and intraday share, for the day and the month."""
    return df.withColumn("expected_revenue", F.col("today_plan") * F.col("expected_share")).withColumn(
        "expected_month_revenue", F.col("plan_until_yesterday") + F.col("expected_revenue")
    )


def with_progress_bands(df: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Progress and attainment percentages with their bands."""
    return (
        df.withColumn("progress_pct", _pct(F.col("expected_revenue"), F.col("today_plan")))
        .withColumn("month_progress_pct", _pct(F.col("expected_month_revenue"), F.col("month_plan")))
        .withColumn("attainment_pct", _pct(F.col("today_revenue"), F.col("today_plan")))
        .withColumn("day_band", _band(F.col("progress_pct"), settings.day_bands, settings.day_band_else))
        .withColumn(
            "month_band", _band(F.col("month_progress_pct"), settings.month_bands, settings.month_band_else)
        )
    )


def with_order_gap(df: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Minutes from the business clock back to the last order, and whether ordering is stale."""
    gap = minutes_between(F.col("now_utc"), F.col("last_order_at"))
    return df.withColumn("minutes_since_order", gap).withColumn(
        "order_state",
        F.when(F.col("last_order_at").isNull(), "unknown")
        .when(F.col("minutes_since_order") > settings.order_gap_stale_min, "stale")
        .otherwise("fresh"),
    )


def order_gap(
    items: DataFrame, as_of: DataFrame, settings: Settings = DEFAULT, whole_minutes: bool = False
) -> DataFrame:
    """Minutes since the business date's last valid order, and whether ordering looks stale."""
    last = today_kpis(items, as_of, settings, whole_minutes).select("as_of", "last_order_at")
    clock = reporting_periods(as_of, settings).select("as_of", "now_utc")
    return with_order_gap(clock.join(last, "as_of"), settings).select("as_of", "minutes_since_order", "order_state")


SNAPSHOT_COLUMNS = [
    "as_of", "business_date", "today_revenue", "cm1", "cm2", "last_hour_revenue", "last_order_at",
    "month_revenue", "month_cm1", "month_cm2", "top_seller", "bottles", "expected_share",
    "today_plan", "month_plan", "plan_until_yesterday", "expected_revenue", "expected_month_revenue",
    "progress_pct", "month_progress_pct", "attainment_pct", "day_band", "month_band",
    "minutes_since_order", "order_state",
]


def kpi_snapshot(
    items: DataFrame,
    products: DataFrame,
    plan: DataFrame,
    as_of: DataFrame,
    settings: Settings = DEFAULT,
    whole_minutes: bool = False,
    recent: DataFrame | None = None,
) -> DataFrame:
    """The sales pacing record of each instant, as one lazy plan with no intermediate collect.

    ``recent`` may hold just the lines of the instants' business dates; the top seller and the
    lines inside an instant's own minute are then read from there.
    The day's last order time feeds the top seller and the pacing share inside the plan;
    every part is keyed by ``as_of`` and joined once at the end.
    """
    periods = reporting_periods(as_of, settings)
    src = SalesInputs(items, periods, settings, whole_minutes, recent=recent)
    raw = _today_raw(src)
    today = _today_columns(periods.select("as_of").join(raw, "as_of", "left"), settings)
    last = today.select("as_of", "last_order_at")
    parts = [
        periods.select("as_of", "business_date", "now_utc"),
        today,
        _month_to_date(src, raw),
        _top_seller(src, products, last),
        _intraday_share(src, last).drop("days_used"),
        _plans(plan, periods),
    ]
    snap = reduce(lambda a, b: a.join(b, "as_of", "left"), parts)
    snap = with_order_gap(with_progress_bands(with_expected_revenue(snap), settings), settings)
    return snap.select(*SNAPSHOT_COLUMNS)


def sales_day_close(items: DataFrame, plan: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Closing report of each local business day, with its month so far.

    Every day from the first to the last one with a valid line has a row.
    """
    w, scale = weight_units(settings), weighted_scale(settings)
    g = amount_units("price_to_pay") + amount_units("item_shipping_amount")
    local_day = F.to_date(F.from_utc_timestamp("created_at", settings.business_zone))
    daily = valid_sales(items, settings).select(
        local_day.alias("day"), g.alias("g"), (w * g).alias("wg"), (w * amount_units("cm1_realized")).alias("wcm1"),
        (w * amount_units("cm2_realized")).alias("wcm2"),
    ).groupBy("day").agg(*[F.sum(c).alias(c) for c in ("g", "wg", "wcm1", "wcm2")])
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first IS NOT NULL")
    # Months are summed from their first day on, also if sales start later.
    days = span.select("first", F.explode(date_range(F.trunc("first", "month"), F.col("last"))).alias("day"))
    planned = plan_by_date(plan).withColumnRenamed("date", "day")
    so_far = Window.partitionBy(F.trunc("day", "month")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    full = days.join(daily, "day", "left").join(planned, "day", "left").select(
        "*", F.sum("g").over(so_far).alias("month_g"), F.sum("planned").over(so_far).alias("month_p")
    )
    return full.filter("day >= first").select(
        "day", money_or_zero(F.col("wg"), scale).alias("revenue"),
        ratio_or_zero(F.col("wcm1"), F.col("wg")).alias("cm1"), ratio_or_zero(F.col("wcm2"), F.col("wg")).alias("cm2"),
        money_or_zero(F.col("planned")).alias("planned_revenue"),
        money_or_zero(F.col("month_g"), AMOUNT_SCALE).alias("month_revenue"),
        money_or_zero(F.col("month_p")).alias("month_planned"),
    ).select(
        "day", "revenue", "cm1", "cm2", "planned_revenue", _pct(F.col("revenue"), F.col("planned_revenue")).alias("attainment_pct"),
        "month_revenue", "month_planned", _pct(F.col("month_revenue"), F.col("month_planned")).alias("month_attainment_pct"),
    )


def forecast_accuracy(history: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Error of the pacing forecast at each local hour, in percentage points of the day's plan."""
    error = 100.0 * (F.col("today_revenue") - F.col("expected_revenue")) / F.col("today_plan")
    rows = history.filter("today_plan > 0 AND expected_share > 0").select(
        F.hour(F.from_utc_timestamp("as_of", settings.business_zone)).alias("local_hour"), "business_date", error.alias("error")
    )
    return rows.groupBy("local_hour").agg(
        F.count(F.lit(1)).alias("instants"), F.avg("error").alias("bias_pct"), F.avg(F.abs("error")).alias("mean_abs_error_pct"),
        F.min(F.struct((-F.abs("error")).alias("size"), "business_date"))["business_date"].alias("worst_date"),
    )
