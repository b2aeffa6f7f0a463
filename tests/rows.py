"""Builders for small typed input frames used by the tests (all rows are made up)."""

import datetime as dt
from decimal import Decimal

from pacewatch import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """'2024-01-24 18:00:00' as a UTC instant."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def naive(text: str) -> dt.datetime:
    """'2024-01-24 18:00:00' as Spark returns it under a UTC session: without a zone."""
    return dt.datetime.fromisoformat(text)


def item(order_item_id, created_at, price="100", shipping="0", cm1="10", cm2="5", payment="card",
         voucher=None, platform="web", solid=1, wine=1, sku="1", qty=1):
    def money(v):
        return None if v is None else Decimal(v)

    created = ts(created_at)
    return (
        order_item_id, order_item_id, created, created, sku, qty, money(price), money(shipping),
        money(cm1), money(cm2), payment, voucher, platform, solid, wine,
    )


def order_items(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDER_ITEMS)


def products(spark, rows):
    return spark.createDataFrame([(sku, name, None) for sku, name in rows], schemas.PRODUCTS)


def plan(spark, rows):
    return spark.createDataFrame(
        [(dt.date.fromisoformat(d), None if v is None else Decimal(v)) for d, v in rows], schemas.REVENUE_PLAN
    )
