"""Column expressions for instants, business days and reporting periods.

All expressions assume a UTC session zone (see ``pacewatch.session.ensure_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewatch.settings import DEFAULT, Settings


def minutes(n) -> Column:
    """An interval of ``n`` minutes; ``n`` may be a number or a column."""
    return F.make_dt_interval(F.lit(0), F.lit(0), n if isinstance(n, Column) else F.lit(n))


def floor_minute(ts) -> Column:
    return F.date_trunc("minute", ts)


def ceil_minute(ts) -> Column:
    """Smallest whole minute at or after ``ts``."""
    fm = F.date_trunc("minute", ts)
    return F.when(fm == ts, fm).otherwise(fm + minutes(1))


def minutes_between(later, earlier) -> Column:
    """Fractional minutes from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)


def floor_minutes_between(later, earlier) -> Column:
    """Whole minutes from ``earlier`` to ``later``, floored (negative ages round down)."""
    return F.floor(
        (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000)
    ).cast("bigint")


def hhmm(ts) -> Column:
    """Hour * 100 + minute of ``ts`` in UTC."""
    return F.hour(ts) * 100 + F.minute(ts)


def local_format(ts, zone: str, pattern: str) -> Column:
    """Render a UTC instant as wall-clock text in ``zone``."""
    return F.date_format(F.from_utc_timestamp(ts, zone), pattern)


def reporting_periods(as_of: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Add the business clock of each evaluation instant.

    * ``now_utc``: ``as_of``, moved back minute + 1 minutes when the local time lies in the
      midnight grace window (00:00-00:29), so late-night checks still report the day
      that just ended;
    * ``business_date``: local date of that clock;
    * ``hour_start``: one hour before it, truncated to the minute (UTC);
    * ``cut_minute``: ``as_of`` truncated to the minute; ``partial``: whether ``as_of`` lies
      inside a minute;
    * ``month_start``, ``month_end`` and ``mtd_start`` (the cut-over date inside its own month).
    """
    zone = settings.business_zone
    local = F.from_utc_timestamp(F.col("as_of"), zone)
    grace = F.when(
        (F.hour(local) == 0) & (F.minute(local) < settings.midnight_grace_min),
        F.minute(local) + 1,
    ).otherwise(0)
    now_utc = F.col("as_of") - minutes(grace)
    business_date = F.to_date(F.from_utc_timestamp(now_utc, zone))
    month_start = F.trunc(business_date, "month")
    cut = F.lit(settings.cutover_date)
    return as_of.select(
        "*",
        now_utc.alias("now_utc"),
        business_date.alias("business_date"),
        floor_minute(now_utc - minutes(60)).alias("hour_start"),
        floor_minute(F.col("as_of")).alias("cut_minute"),
        (floor_minute(F.col("as_of")) != F.col("as_of")).alias("partial"),
        month_start.alias("month_start"),
        F.last_day(business_date).alias("month_end"),
        F.when(month_start == F.trunc(cut, "month"), cut).otherwise(month_start).alias("mtd_start"),
    )


def date_range(start, stop) -> Column:
    """Dates from ``start`` to ``stop`` inclusive; empty when ``stop`` is before ``start``."""
    return F.when(start <= stop, F.sequence(start, stop)).otherwise(
        F.array().cast("array<date>")
    )
