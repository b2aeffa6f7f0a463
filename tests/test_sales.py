import datetime as dt
import random

import pytest

from pacewatch.operators import sales
from pacewatch.session import instants
from rows import item, naive, order_items, plan, products, ts

AS_OF = "2024-01-24 18:00:00"  # 15:00 in São Paulo, a Wednesday


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_valid_sales_voucher_and_platform_rules(spark):
    items = order_items(spark, [
        item(1, AS_OF, voucher="TV10"),
        item(2, AS_OF, voucher="tv5"),
        item(3, AS_OF, voucher="ATV"),
        item(4, AS_OF, voucher=None),
        item(5, AS_OF, voucher=" TVSPACE"),
        item(6, AS_OF, platform=None),
        item(7, AS_OF, platform="marketplace"),
        item(8, AS_OF, platform="WEB"),
        item(9, AS_OF, solid=None),
        item(10, AS_OF, solid=0),
    ])
    kept = sorted(r.order_item_id for r in sales.valid_sales(items).collect())
    assert kept == [3, 4, 5, 8]


def test_payment_weights_give_340(spark):
    items = order_items(spark, [
        item(1, "2024-01-24 10:00:00", payment="boleto"),
        item(2, "2024-01-24 10:00:00", payment="pix"),
        item(3, "2024-01-24 10:00:00", payment="card"),
        item(4, "2024-01-24 10:00:00", payment=None),
        item(5, "2024-01-25 10:00:00", payment="PIX"),  # a later day: not counted
    ])
    row = one(sales.today_kpis(items, instants(spark, ts(AS_OF)), whole_minutes=True))
    assert row.today_revenue == pytest.approx(340.0)
    weights = {r.order_item_id: r.weight for r in sales.weighted_amounts(items).collect()}
    assert weights == {1: 0.65, 2: 0.75, 3: 1.0, 4: 1.0, 5: 1.0}


def test_midnight_grace_moves_the_business_date(spark):
    from pacewatch.functions.time import reporting_periods

    # 00:29 and 00:30 local on 1 February are 03:29 and 03:30 UTC.
    df = reporting_periods(instants(spark, [ts("2024-02-01 03:29:00"), ts("2024-02-01 03:30:00")]))
    dates = {r.as_of.strftime("%H:%M"): r.business_date for r in df.collect()}
    assert dates == {"03:29": dt.date(2024, 1, 31), "03:30": dt.date(2024, 2, 1)}


def test_hour_mark_and_null_shipping(spark):
    items = order_items(spark, [
        item(1, "2024-01-24 17:00:00", price="100"),  # exactly at the hour mark
        item(2, "2024-01-24 17:30:00", price="50"),
        item(3, "2024-01-24 12:00:00", price="70", shipping=None, cm1="7", cm2="3"),
    ])
    row = one(sales.today_kpis(items, instants(spark, ts(AS_OF)), whole_minutes=True))
    assert row.today_revenue == pytest.approx(150.0)
    assert row.last_hour_revenue == pytest.approx(50.0)
    # The NULL-shipping line adds no revenue but its margin counts.
    assert row.cm1 == pytest.approx((10 + 10 + 7) / 150.0)
    assert row.last_order_at == naive("2024-01-24 17:30:00")


def test_instant_inside_a_minute_counts_lines_up_to_it(spark):
    items = order_items(spark, [
        item(1, "2024-01-24 17:59:10", price="10"),
        item(2, "2024-01-24 17:59:40", price="20"),
        item(3, "2024-01-24 17:59:20", price="40"),
    ])
    row = one(sales.today_kpis(items, instants(spark, ts("2024-01-24 17:59:30"))))
    assert row.today_revenue == pytest.approx(50.0)
    assert row.last_order_at == naive("2024-01-24 17:59:20")


def test_empty_day_still_gives_a_record_with_plan(spark):
    items = order_items(spark, [item(1, "2024-01-20 10:00:00")])
    p = plan(spark, [("2024-01-24", "1000"), ("2024-01-24", "500"), ("2024-01-23", "200"), ("2024-01-25", None)])
    snap = one(sales.kpi_snapshot(items, products(spark, [("1", "x")]), p, instants(spark, ts(AS_OF)), whole_minutes=True))
    assert snap.today_revenue == 0.0 and snap.last_order_at is None
    assert snap.top_seller == "---" and snap.bottles == 0
    assert snap.today_plan == pytest.approx(1500.0)
    assert snap.plan_until_yesterday == pytest.approx(200.0)
    assert snap.month_plan == pytest.approx(1700.0)
    assert snap.order_state == "unknown" and snap.minutes_since_order is None


def test_month_to_date_starts_at_cutover(spark):
    items = order_items(spark, [
        item(1, "2023-06-19 12:00:00", price="1000"),
        item(2, "2023-06-20 12:00:00", price="10"),
        item(3, "2023-06-25 12:00:00", price="5"),
    ])
    row = one(sales.month_to_date(items, instants(spark, ts("2023-06-25 18:00:00")), whole_minutes=True))
    assert row.month_revenue == pytest.approx(15.0)


def test_intraday_share_skips_days_with_nothing_by_the_cutoff(spark):
    rows = [item(1, "2024-01-24 15:00:05", price="1")]  # L: cut-off minute 15:00
    # Same weekdays before: shares 0.2 and 0.6, and a day with nothing by 15:00.
    rows += [item(2, "2024-01-17 15:00:59", price="20"), item(3, "2024-01-17 20:00:00", price="80")]
    rows += [item(4, "2024-01-10 09:00:00", price="60"), item(5, "2024-01-10 21:00:00", price="40")]
    rows += [item(6, "2024-01-03 16:00:00", price="50")]
    row = one(sales.intraday_share(order_items(spark, rows), instants(spark, ts(AS_OF)), whole_minutes=True))
    assert row.expected_share == pytest.approx(0.4)
    assert row.days_used == 2


def test_plan_until_yesterday_is_zero_on_the_first(spark):
    p = plan(spark, [("2024-02-01", "10"), ("2024-02-02", "20")])
    row = one(sales.month_plan(p, instants(spark, ts("2024-02-01 18:00:00"))))
    assert row.plan_until_yesterday == 0.0 and row.month_plan == pytest.approx(30.0)


def test_top_seller_groups_by_name(spark):
    items = order_items(spark, [
        item(1, "2024-01-24 17:30:00", sku="a", qty=3),
        item(2, "2024-01-24 17:31:00", sku="b", qty=3),
        item(3, "2024-01-24 17:32:00", sku="c", qty=5),
        item(4, "2024-01-24 17:33:00", sku="zz", qty=50),  # no product
        item(5, "2024-01-24 15:00:00", sku="c", qty=50),  # before the window
    ])
    prods = products(spark, [("a", "Tinto"), ("b", "Tinto"), ("c", "Branco")])
    row = one(sales.top_seller(items, prods, instants(spark, ts(AS_OF)), whole_minutes=True))
    assert (row.top_seller, row.bottles) == ("Tinto", 6)


# ---------------------------------------------------------------------------
# Many instants against a plain per-instant loop over the rows
# ---------------------------------------------------------------------------


def _brute_force(rows, names, plan_rows, as_of):
    import zoneinfo

    zone = zoneinfo.ZoneInfo("America/Sao_Paulo")
    local = as_of.astimezone(zone)
    now = as_of
    if local.hour == 0 and local.minute < 30:
        now = as_of - dt.timedelta(minutes=local.minute + 1)
    d = now.astimezone(zone).date()
    h = (now - dt.timedelta(hours=1)).replace(second=0, microsecond=0)
    seen = [r for r in rows if r[2] <= as_of]

    def valid(r):
        v = (r[11] or "").upper()
        return r[13] == 1 and not v.startswith("TV") and r[12] is not None and r[12] != "marketplace"

    def g(r):
        return None if r[6] is None or r[7] is None else r[6] + r[7]

    def w(r):
        return {"boleto": 0.65, "pix": 0.75}.get(r[10], 1.0)

    today = [r for r in seen if valid(r) and r[2].date() == d]
    rev = sum(float(w(r)) * float(g(r)) for r in today if g(r) is not None)
    last = max((r[2] for r in today), default=None)
    hour = sum(float(w(r)) * float(g(r)) for r in today if g(r) is not None and r[2] > h)
    share = 0.0
    if last is not None:
        cut = last.hour * 100 + last.minute
        ratios = []
        for k in range(1, 7):
            day = d - dt.timedelta(days=7 * k)
            lines = [r for r in seen if r[13] == 1 and r[2].date() == day and g(r) is not None]
            num = [g(r) for r in lines if r[2].hour * 100 + r[2].minute <= cut]
            total = sum(g(r) for r in lines)
            if num and lines and total != 0:
                ratios.append(float(sum(num)) / float(total))
        share = sum(ratios) / len(ratios) if ratios else 0.0
    top, bottles = "---", 0
    if last is not None:
        lo = (last - dt.timedelta(hours=1)).replace(second=0, microsecond=0)
        per = {}
        for r in seen:
            if r[13] == 1 and r[14] == 1 and r[2].date() == d and r[2] > lo and r[4] in names:
                per.setdefault(names[r[4]], []).append(r[5])
        if per:
            sums = {n: (sum(q for q in qs if q is not None) if any(q is not None for q in qs) else None)
                    for n, qs in per.items()}
            top, best = sorted(sums.items(), key=lambda kv: (kv[1] is None, -(kv[1] or 0), kv[0]))[0]
            bottles = best or 0
    day_plan = sum(float(v) for dd, v in plan_rows if dd == d and v is not None)
    return {"business_date": d, "today_revenue": rev, "last_hour_revenue": hour, "last_order_at": last,
            "expected_share": share, "top_seller": top, "bottles": bottles, "today_plan": day_plan}


def test_snapshot_over_many_instants_matches_a_row_loop(spark):
    from decimal import Decimal

    from rows import UTC

    rng = random.Random(7)
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = []
    for i in range(1500):
        created = start + dt.timedelta(seconds=rng.randrange(0, 40 * 86400))
        price = None if rng.random() < 0.03 else Decimal(rng.randrange(-500, 50000)) / 100
        rows.append((
            i, i, created, created, rng.choice("abcde"), rng.choice([1, 2, None]),
            price, Decimal(rng.randrange(0, 2000)) / 100, Decimal(rng.randrange(0, 900)) / 100,
            Decimal(rng.randrange(0, 500)) / 100,
            rng.choice(["boleto", "pix", "card", None, "PIX"]), rng.choice([None, None, "TV1", "x"]),
            rng.choice(["web", "app", "marketplace", None]), rng.choice([1, 1, 1, 0]), rng.choice([1, 0]),
        ))
    rows += [rows[0], rows[1]]  # repeated lines count twice
    names = {"a": "Tinto", "b": "Tinto", "c": "Branco", "d": "Rosé"}
    plan_rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=k), Decimal(1000 + k)) for k in range(60)]
    moments = [
        dt.datetime(2024, 2, 5, 18, 0, tzinfo=UTC),
        dt.datetime(2024, 2, 6, 3, 15, tzinfo=UTC),  # 00:15 local: grace window
        dt.datetime(2024, 2, 7, 2, 0, tzinfo=UTC),  # 23:00 local, next UTC day
        dt.datetime(2024, 2, 8, 12, 34, 56, 789000, tzinfo=UTC),  # inside a minute
        dt.datetime(2024, 1, 2, 0, 0, tzinfo=UTC),
    ]
    snap = sales.kpi_snapshot(
        order_items(spark, rows), products(spark, list(names.items())),
        plan(spark, [(d.isoformat(), str(v)) for d, v in plan_rows]), instants(spark, moments),
    )
    got = {r.as_of.replace(tzinfo=UTC): r for r in snap.collect()}
    assert len(got) == len(moments)
    for m in moments:
        want = _brute_force(rows, names, plan_rows, m)
        row = got[m]
        for k, v in want.items():
            if isinstance(v, float):
                assert getattr(row, k) == pytest.approx(v, rel=1e-9, abs=1e-9), (m, k)
            elif isinstance(v, dt.datetime):
                assert getattr(row, k) == v.replace(tzinfo=None), (m, k)
            else:
                assert getattr(row, k) == v, (m, k)


def test_a_later_run_sees_newly_landed_lines(spark, tmp_path):
    from pacewatch import schemas

    folder = str(tmp_path / "items")
    order_items(spark, [item(1, "2024-01-24 10:00:00", price="10")]).write.mode("append").parquet(folder)

    def revenue():
        items = spark.read.schema(schemas.ORDER_ITEMS).parquet(folder)
        return one(sales.today_kpis(items, instants(spark, ts(AS_OF)), whole_minutes=True)).today_revenue

    assert revenue() == pytest.approx(10.0)
    order_items(spark, [item(2, "2024-01-24 11:00:00", price="5")]).write.mode("append").parquet(folder)
    assert revenue() == pytest.approx(15.0)


def test_top_seller_null_names_form_one_group(spark):
    items = order_items(spark, [
        item(1, "2024-01-24 17:30:00", sku="n1", qty=3),
        item(2, "2024-01-24 17:31:00", sku="n2", qty=3),
        item(3, "2024-01-24 17:32:00", sku="x", qty=5),
        item(4, "2024-01-24 17:33:00", sku="y", qty=6),
    ])
    prods = products(spark, [("n1", None), ("n2", None), ("x", "Branco"), ("y", "Rosé")])
    row = one(sales.top_seller(items, prods, instants(spark, ts(AS_OF)), whole_minutes=True))
    # The NULL group ties with 'Rosé' at 6 bottles; ties go to a name before NULL.
    assert (row.top_seller, row.bottles) == ("Rosé", 6)
