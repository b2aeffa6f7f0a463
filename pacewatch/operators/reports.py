"""Presentation strings of the sales pacing record (Brazilian number style)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewatch.functions.time import local_format
from pacewatch.settings import DEFAULT, Settings


def _grouped(x: Column, decimals: int) -> Column:
    """``x`` rounded half to even on its exact value, with ',' thousands and '.' decimals."""
    return F.format_number(x, decimals)


def brl(x: Column) -> Column:
    """'R$ 1.234.567': whole units with '.' between thousands."""
    return F.concat(F.lit("R$ "), F.translate(_grouped(x, 0), ",", "."))


def thousands_k(x: Column) -> Column:
    """'1.234,6k': thousands to one decimal, '.' between thousands and ',' as decimal mark."""
    return F.concat(F.translate(_grouped(x / 1000.0, 1), ",.", ".,"), F.lit("k"))


def one_decimal_pct(x: Column) -> Column:
    """'12.3%': one decimal, no grouping."""
    return F.concat(F.translate(_grouped(x, 1), ",", ""), F.lit("%"))


def kpi_report(snapshot: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Display strings for each pacing record."""
    return snapshot.select(
        "as_of",
        brl(F.col("today_revenue")).alias("revenue_text"),
        brl(F.col("last_hour_revenue")).alias("last_hour_text"),
        brl(F.col("today_plan")).alias("plan_text"),
        thousands_k(F.col("month_revenue")).alias("month_revenue_k"),
        one_decimal_pct(100.0 * F.col("cm2")).alias("cm2_text"),
        one_decimal_pct(F.col("progress_pct")).alias("progress_text"),
        F.coalesce(
            local_format(F.col("last_order_at"), settings.business_zone, "yyyy-MM-dd HH:mm:ss"), F.lit("—")
        ).alias("last_order_local"),
    )
