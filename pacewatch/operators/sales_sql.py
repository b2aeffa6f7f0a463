"""Plain-SQL statements of the sales measures at the default instant, for DuckDB.

They restate the rules row by row over the raw tables (no cube, no probes) and serve
as independent checks of the Spark jobs in ``sales``.  The default instant is
2024-03-20 18:00 UTC, 15:00 in São Paulo: business date 2024-03-20, hour mark 17:00
UTC, month 2024-03-01 to 2024-03-31.
"""

# Line-level columns shared by the statements: gross, payment weight and validity.
_LINES = """
lines AS (
  SELECT *,
         price_to_pay + item_shipping_amount AS g,
         CASE WHEN payment_method = 'boleto' THEN 0.65
              WHEN payment_method = 'pix' THEN 0.75 ELSE 1 END AS w,
         CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
         (is_solid = 1
          AND NOT starts_with(upper(coalesce(voucher_code, '')), 'TV')
          AND platform IS NOT NULL AND platform <> 'marketplace') AS valid
  FROM order_items
  WHERE created_at <= TIMESTAMPTZ '2024-03-20 18:00:00+00'
)"""

VALID_SALES = """
SELECT * FROM order_items
WHERE is_solid = 1
  AND NOT starts_with(upper(coalesce(voucher_code, '')), 'TV')
  AND platform IS NOT NULL AND platform <> 'marketplace'
"""

WEIGHTED_AMOUNTS = """
SELECT order_item_id,
       CAST(price_to_pay + item_shipping_amount AS DECIMAL(19,4)) AS gross,
       CAST(w AS DOUBLE) AS weight,
       CAST(w * (price_to_pay + item_shipping_amount) AS DOUBLE) AS weighted_gross,
       CAST(w * cm1_realized AS DOUBLE) AS weighted_cm1,
       CAST(w * cm2_realized AS DOUBLE) AS weighted_cm2
FROM (SELECT *, CASE WHEN payment_method = 'boleto' THEN 0.65
                     WHEN payment_method = 'pix' THEN 0.75 ELSE 1 END AS w
      FROM order_items)
"""

TODAY_KPIS = f"""
WITH {_LINES}
SELECT TIMESTAMPTZ '2024-03-20 18:00:00+00' AS as_of,
       CAST(coalesce(sum(w * g), 0) AS DOUBLE) AS today_revenue,
       coalesce(CAST(sum(w * cm1_realized) AS DOUBLE) / nullif(CAST(sum(w * g) AS DOUBLE), 0), 0) AS cm1,
       coalesce(CAST(sum(w * cm2_realized) AS DOUBLE) / nullif(CAST(sum(w * g) AS DOUBLE), 0), 0) AS cm2,
       CAST(coalesce(sum(CASE WHEN created_at > TIMESTAMPTZ '2024-03-20 17:00:00+00' THEN w * g END), 0) AS DOUBLE)
         AS last_hour_revenue,
       max(created_at) AS last_order_at
FROM lines WHERE valid AND day = DATE '2024-03-20'
"""

TODAY_KPIS_BY_PLATFORM = f"""
WITH {_LINES}
SELECT TIMESTAMPTZ '2024-03-20 18:00:00+00' AS as_of, platform,
       CAST(coalesce(sum(w * g), 0) AS DOUBLE) AS today_revenue,
       coalesce(CAST(sum(w * cm1_realized) AS DOUBLE) / nullif(CAST(sum(w * g) AS DOUBLE), 0), 0) AS cm1,
       coalesce(CAST(sum(w * cm2_realized) AS DOUBLE) / nullif(CAST(sum(w * g) AS DOUBLE), 0), 0) AS cm2,
       CAST(coalesce(sum(CASE WHEN created_at > TIMESTAMPTZ '2024-03-20 17:00:00+00' THEN w * g END), 0) AS DOUBLE)
         AS last_hour_revenue,
       max(created_at) AS last_order_at
FROM lines WHERE valid AND day = DATE '2024-03-20'
GROUP BY platform
"""

MONTH_TO_DATE = f"""
WITH {_LINES}
SELECT TIMESTAMPTZ '2024-03-20 18:00:00+00' AS as_of,
       CAST(coalesce(sum(g), 0) AS DOUBLE) AS month_revenue,
       coalesce(CAST(sum(cm1_realized) AS DOUBLE) / nullif(CAST(sum(g) AS DOUBLE), 0), 0) AS month_cm1,
       coalesce(CAST(sum(cm2_realized) AS DOUBLE) / nullif(CAST(sum(g) AS DOUBLE), 0), 0) AS month_cm2
FROM lines WHERE valid AND day BETWEEN DATE '2024-03-01' AND DATE '2024-03-20'
"""

# The last order of the day decides the cut-off minute of the pacing share.
_LAST_ORDER = f"""
{_LINES},
last AS (SELECT max(created_at) AS l FROM lines WHERE valid AND day = DATE '2024-03-20'),
cut AS (SELECT hour(l AT TIME ZONE 'UTC') * 100 + minute(l AT TIME ZONE 'UTC') AS hhmm, l FROM last)"""

INTRADAY_SHARE = f"""
WITH {_LAST_ORDER},
per_day AS (
  SELECT day,
         sum(CASE WHEN hour(created_at AT TIME ZONE 'UTC') * 100 + minute(created_at AT TIME ZONE 'UTC')
                       <= (SELECT hhmm FROM cut) THEN g END) AS num,
         sum(g) AS total
  FROM lines
  WHERE is_solid = 1
    AND day IN (DATE '2024-03-13', DATE '2024-03-06', DATE '2024-02-28',
                DATE '2024-02-21', DATE '2024-02-14', DATE '2024-02-07')
    AND day >= DATE '2023-06-20'
  GROUP BY day
),
ratios AS (
  SELECT CASE WHEN num IS NOT NULL AND total IS NOT NULL AND total <> 0
              THEN CAST(num AS DOUBLE) / CAST(total AS DOUBLE) END AS ratio
  FROM per_day WHERE (SELECT l FROM last) IS NOT NULL
)
SELECT TIMESTAMPTZ '2024-03-20 18:00:00+00' AS as_of,
       coalesce(avg(ratio), 0) AS expected_share,
       CAST(count(ratio) AS INTEGER) AS days_used
FROM ratios
"""

TOP_SELLER = f"""
WITH {_LAST_ORDER},
per_name AS (
  SELECT p.name, sum(x.qty_ordered) AS bottles
  FROM lines x JOIN products p ON x.sku = p.sku
  WHERE x.is_solid = 1 AND x.is_wine = 1 AND x.day = DATE '2024-03-20'
    AND x.created_at > date_trunc('minute', (SELECT l FROM last) - INTERVAL 1 HOUR)
  GROUP BY p.name
),
best AS (
  SELECT name, bottles FROM per_name
  ORDER BY bottles DESC NULLS LAST, name ASC NULLS LAST LIMIT 1
)
SELECT TIMESTAMPTZ '2024-03-20 18:00:00+00' AS as_of,
       coalesce((SELECT name FROM best), CASE WHEN (SELECT count(*) FROM best) = 0 THEN '---' END) AS top_seller,
       CAST(coalesce((SELECT bottles FROM best), 0) AS BIGINT) AS bottles
"""

_PLANS = """
plan AS (SELECT date, sum(planned_revenue) AS p FROM revenue_plan GROUP BY date),
plans AS (
  SELECT CAST(coalesce((SELECT sum(p) FROM plan WHERE date = DATE '2024-03-20'), 0) AS DOUBLE) AS today_plan,
         CAST(coalesce((SELECT sum(p) FROM plan WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'), 0)
              AS DOUBLE) AS month_plan,
         CAST(coalesce((SELECT sum(p) FROM plan WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-19'), 0)
              AS DOUBLE) AS plan_until_yesterday
)"""

DAY_PLAN = f"""
WITH {_PLANS}
SELECT TIMESTAMPTZ '2024-03-20 18:00:00+00' AS as_of, today_plan FROM plans
"""

MONTH_PLAN = f"""
WITH {_PLANS}
SELECT TIMESTAMPTZ '2024-03-20 18:00:00+00' AS as_of, month_plan, plan_until_yesterday FROM plans
"""

# The full pacing record, composed from the statements above.
KPI_SNAPSHOT = f"""
WITH t AS ({TODAY_KPIS}), m AS ({MONTH_TO_DATE}), s AS ({TOP_SELLER}),
     i AS ({INTRADAY_SHARE}), d AS ({DAY_PLAN}), mp AS ({MONTH_PLAN}),
e AS (
  SELECT t.*, m.month_revenue, m.month_cm1, m.month_cm2, s.top_seller, s.bottles, i.expected_share,
         d.today_plan, mp.month_plan, mp.plan_until_yesterday,
         d.today_plan * i.expected_share AS expected_revenue,
         mp.plan_until_yesterday + d.today_plan * i.expected_share AS expected_month_revenue
  FROM t, m, s, i, d, mp
),
p AS (
  SELECT *,
         CASE WHEN today_plan > 0 THEN 100 * expected_revenue / today_plan ELSE 0 END AS progress_pct,
         CASE WHEN month_plan > 0 THEN 100 * expected_month_revenue / month_plan ELSE 0 END AS month_progress_pct,
         CASE WHEN today_plan > 0 THEN 100 * today_revenue / today_plan ELSE 0 END AS attainment_pct,
         (epoch_us(TIMESTAMPTZ '2024-03-20 18:00:00+00') - epoch_us(last_order_at)) / 60000000.0
           AS minutes_since_order
  FROM e
)
SELECT as_of, DATE '2024-03-20' AS business_date, today_revenue, cm1, cm2, last_hour_revenue, last_order_at,
       month_revenue, month_cm1, month_cm2, top_seller, bottles, expected_share, today_plan, month_plan,
       plan_until_yesterday, expected_revenue, expected_month_revenue, progress_pct, month_progress_pct,
       attainment_pct,
       CASE WHEN progress_pct >= 100 THEN 'met' WHEN progress_pct >= 80 THEN 'good'
            WHEN progress_pct >= 50 THEN 'moderate' ELSE 'low' END AS day_band,
       CASE WHEN month_progress_pct >= 100 THEN 'met' WHEN month_progress_pct >= 80 THEN 'good'
            ELSE 'at_risk' END AS month_band,
       minutes_since_order,
       CASE WHEN last_order_at IS NULL THEN 'unknown' WHEN minutes_since_order > 30 THEN 'stale'
            ELSE 'fresh' END AS order_state
FROM p
"""

EXPECTED_REVENUE = f"""
WITH k AS ({KPI_SNAPSHOT})
SELECT as_of, expected_revenue, expected_month_revenue FROM k
"""

PROGRESS_BANDS = f"""
WITH k AS ({KPI_SNAPSHOT})
SELECT as_of, progress_pct, month_progress_pct, attainment_pct, day_band, month_band FROM k
"""

ORDER_GAP = f"""
WITH k AS ({KPI_SNAPSHOT})
SELECT as_of, minutes_since_order, order_state FROM k
"""

KPI_REPORT = f"""
WITH k AS ({KPI_SNAPSHOT})
SELECT as_of,
       'R$ ' || replace(printf('%,.0f', today_revenue), ',', '.') AS revenue_text,
       'R$ ' || replace(printf('%,.0f', last_hour_revenue), ',', '.') AS last_hour_text,
       'R$ ' || replace(printf('%,.0f', today_plan), ',', '.') AS plan_text,
       replace(replace(replace(printf('%,.1f', month_revenue / 1000), ',', 'X'), '.', ','), 'X', '.') || 'k'
         AS month_revenue_k,
       printf('%.1f', 100 * cm2) || '%' AS cm2_text,
       printf('%.1f', progress_pct) || '%' AS progress_text,
       coalesce(strftime(timezone('America/Sao_Paulo', last_order_at), '%Y-%m-%d %H:%M:%S'), '—')
         AS last_order_local
FROM k
"""

SALES_DAY_CLOSE = f"""
WITH v AS (
  SELECT CAST(created_at AT TIME ZONE 'America/Sao_Paulo' AS DATE) AS day, price_to_pay + item_shipping_amount AS g,
         CASE WHEN payment_method = 'boleto' THEN 0.65 WHEN payment_method = 'pix' THEN 0.75 ELSE 1 END AS w,
         cm1_realized, cm2_realized
  FROM ({VALID_SALES})
),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM v),
r AS (
  SELECT d.day,
         (SELECT CAST(coalesce(sum(w * g), 0) AS DOUBLE) FROM v WHERE v.day = d.day) AS revenue,
         (SELECT CAST(sum(w * cm1_realized) AS DOUBLE) FROM v WHERE v.day = d.day) AS c1,
         (SELECT CAST(sum(w * cm2_realized) AS DOUBLE) FROM v WHERE v.day = d.day) AS c2,
         (SELECT CAST(coalesce(sum(planned_revenue), 0) AS DOUBLE) FROM revenue_plan p WHERE p.date = d.day) AS planned,
         (SELECT CAST(coalesce(sum(g), 0) AS DOUBLE) FROM v
          WHERE v.day BETWEEN date_trunc('month', d.day) AND d.day) AS month_revenue,
         (SELECT CAST(coalesce(sum(planned_revenue), 0) AS DOUBLE) FROM revenue_plan p
          WHERE p.date BETWEEN date_trunc('month', d.day) AND d.day) AS month_planned
  FROM d
)
SELECT day, revenue, coalesce(c1 / nullif(revenue, 0), 0) AS cm1, coalesce(c2 / nullif(revenue, 0), 0) AS cm2,
       planned AS planned_revenue, CASE WHEN planned > 0 THEN 100 * revenue / planned ELSE 0 END AS attainment_pct,
       month_revenue, month_planned,
       CASE WHEN month_planned > 0 THEN 100 * month_revenue / month_planned ELSE 0 END AS month_attainment_pct
FROM r
"""
