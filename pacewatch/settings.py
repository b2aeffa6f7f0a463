"""Business rules and thresholds, gathered in one frozen object.

Every job takes a ``Settings``; the defaults are the shop's production values.
Change a rule by building a new object with ``dataclasses.replace``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    # Zone in which the business day and local times are read.
    business_zone: str = "America/Sao_Paulo"
    # Local times from 00:00 to 00:29 still belong to the previous business day.
    midnight_grace_min: int = 30
    # Payment methods whose revenue is discounted, matched exactly: boleto 0.65, pix 0.75.
    payment_weights: tuple = (("boleto", "0.65"), ("pix", "0.75"))
    # Vouchers starting with this prefix (after upper-casing) are internal and not sales.
    internal_voucher_prefix: str = "TV"
    # Orders from this platform are excluded from sales measures.
    excluded_platform: str = "marketplace"
    # Date the current sales model went live; month-to-date and pacing never look before it.
    cutover_date: dt.date = dt.date(2023, 6, 20)
    # Same-weekday days looked back on for intraday pacing (7, 14, ..., 42 days ago).
    pacing_weeks: int = 6
    # An order gap above this many minutes marks ordering as stale.
    order_gap_stale_min: float = 30.0
    # Day and month progress bands, in percent of plan.
    day_bands: tuple = ((100.0, "met"), (80.0, "good"), (50.0, "moderate"))
    day_band_else: str = "low"
    month_bands: tuple = ((100.0, "met"), (80.0, "good"))
    month_band_else: str = "at_risk"
    # Long-running query threshold, in minutes; a threshold below the floor never flags.
    long_query_threshold_min: int = 10
    long_query_flag_floor_min: int = 10
    # KPI progress ratio under which the KPI flag is raised.
    kpi_min_ratio: float = 0.20
    # Cooldown between two accepted error events of one key.
    error_cooldown_min: int = 30
    # Width of the alert suppression bucket.
    alert_bucket_min: int = 15
    # What must change within a bucket for another alert; without refresh_age_min, a refresh
    # that merely ages raises no new one.
    alert_digest: tuple = ("query_count", "refresh_age_min", "open_tickets_count")
    # Ticket search defaults.
    ticket_project: str = "DW"
    ticket_user: str = "Plantão DW"
    ticket_open_categories: tuple = ("To Do", "In Progress")
    ticket_base_url: str = "https://tickets.example.invalid"
    # Dataset whose load time drives the freshness flag.
    freshness_dataset: str = "bi.backlog_orders"
    # Schemas hidden from catalog listings.
    system_schemas: tuple = ("information_schema", "pg_catalog", "pg_internal")
    # Catalog listings in priority order.
    catalog_listings: tuple = ("table_def", "information_schema", "pg_tables")
    alert_title: str = "Warehouse monitor"
    extra: dict = field(default_factory=dict)


DEFAULT = Settings()

# Instant at which reports are evaluated when the caller gives none.
DEFAULT_AS_OF = dt.datetime(2024, 3, 20, 18, 0, 0)
