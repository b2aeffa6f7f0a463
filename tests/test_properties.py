"""Results do not depend on how the input is partitioned or ordered."""

import datetime as dt
import random

from pyspark.sql import functions as F

from pacewatch import schemas
from pacewatch.operators import alerts, cooldown, sales
from pacewatch.session import instants
from rows import item, order_items, plan, products, ts


def _shuffled(df, n):
    return df.repartition(n).orderBy(F.rand(seed=n))


def _rows(df):
    """Rows with doubles rounded: sums of doubles may differ in the last bits with order."""
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v

    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def test_snapshot_ignores_partitioning(spark):
    rng = random.Random(1)
    rows = [item(i, (dt.datetime(2024, 1, 24) - dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 50))).isoformat(sep=" "),
                 price=str(rng.randrange(1, 500)), payment=rng.choice(["pix", "boleto", "card"]),
                 sku=rng.choice("abc"), qty=rng.randrange(1, 5)) for i in range(400)]
    items = order_items(spark, rows)
    prods = products(spark, [("a", "Tinto"), ("b", "Branco"), ("c", "Tinto")])
    p = plan(spark, [("2024-01-24", "1000")])
    at = instants(spark, [ts("2024-01-24 02:30:00"), ts("2024-01-23 18:00:00")])
    base = sales.kpi_snapshot(items, prods, p, at, whole_minutes=True)
    other = sales.kpi_snapshot(_shuffled(items, 5), prods, p, at, whole_minutes=True)
    assert _rows(base) == _rows(other)


def test_cooldown_and_alerts_ignore_partitioning(spark):
    rng = random.Random(2)
    base_t = ts("2024-01-01 00:00:00")
    events = spark.createDataFrame(
        [(i, rng.choice("xy"), "long_query", 1, base_t + dt.timedelta(seconds=rng.randrange(0, 86400 * 3)), None)
         for i in range(500)],
        schemas.ERROR_EVENTS,
    )
    keys = ["scope", "error_type"]
    assert _rows(cooldown.cooldown(events, keys)) == _rows(cooldown.cooldown(_shuffled(events, 7), keys))
    ticks = spark.createDataFrame(
        [(rng.choice("xy"), base_t + dt.timedelta(minutes=rng.randrange(0, 3000)), 10, rng.choice([0, 1, 2]),
          None, rng.choice([0, 3]), None) for _ in range(500)],
        schemas.HEALTH_TICKS,
    )
    assert _rows(alerts.alert_dedup(ticks)) == _rows(alerts.alert_dedup(_shuffled(ticks, 3)))
