"""DuckDB SQL stating what several reports return, used to check the Spark jobs.

Each constant is a complete query over views named after the raw tables. The
shared CTEs spell out the business rules once: sold orders, the local order
date, the customer key, USD conversion and the per-line revenue allocation.
"""

SOLD_ORDERS_CTE = """
so AS (
  SELECT *,
    CAST(timezone('America/Los_Angeles', completed_at AT TIME ZONE 'UTC') AS DATE) AS order_date,
    NULLIF(lower(trim(email)), '') AS customer,
    state <> 'canceled' AS confirmed
  FROM shop_orders
  WHERE completed_at IS NOT NULL AND state IN ('complete', 'canceled', 'awaiting_return', 'returned')
)"""

SOLD_LINES_CTE = SOLD_ORDERS_CTE + """,
sl AS (
  SELECT l.*, o.order_date, o.customer, o.confirmed, o.state, o.currency AS oc, o.item_total, o.total,
    o.adjustment_total, o.completed_at, o.ship_country,
    count(*) OVER (PARTITION BY l.order_id) AS n,
    sum(l.price) OVER (PARTITION BY l.order_id) AS ps,
    CASE WHEN upper(o.currency) = 'AUD' THEN 0.74 ELSE 1.0 END AS fx
  FROM order_lines l JOIN so o USING (order_id)
)"""

LINE_REVENUE_ALLOCATION = "WITH" + SOLD_LINES_CTE + """
SELECT line_id, order_id, order_date,
  CAST((price + (item_total - ps) / n) * fx AS DOUBLE) AS gross_usd,
  CAST((price + (total - ps) / n) * fx AS DOUBLE) AS sales_usd,
  CAST(adjustment_total AS DOUBLE) / NULLIF(CAST(item_total AS DOUBLE), 0) AS adj_pct,
  CAST((price + (item_total - ps) / n) * fx AS DOUBLE)
    * (CAST(adjustment_total AS DOUBLE) / NULLIF(CAST(item_total AS DOUBLE), 0)) AS adjustments_usd
FROM sl"""

LINE_ADJUSTMENT_ALLOCATION = "WITH" + SOLD_LINES_CTE + """,
adj AS (
  SELECT order_id,
    sum(CASE WHEN originator_type = 'Tax' THEN amount END) AS tax,
    sum(CASE WHEN originator_type = 'Shipping' THEN amount END) AS shipping,
    sum(CASE WHEN originator_type = 'Promotion' THEN amount END) AS promotion,
    sum(CASE WHEN originator_type IS NULL THEN amount END) AS other
  FROM adjustments WHERE eligible AND amount <> 0 GROUP BY order_id
)
SELECT line_id,
  CAST(price + (item_total - ps) / n AS DOUBLE) * CAST(tax AS DOUBLE) / NULLIF(CAST(item_total AS DOUBLE), 0) * fx AS tax_usd,
  CAST(price + (item_total - ps) / n AS DOUBLE) * CAST(shipping AS DOUBLE) / NULLIF(CAST(item_total AS DOUBLE), 0) * fx AS shipping_usd,
  CAST(price + (item_total - ps) / n AS DOUBLE) * CAST(promotion AS DOUBLE) / NULLIF(CAST(item_total AS DOUBLE), 0) * fx AS promotion_usd,
  CAST(price + (item_total - ps) / n AS DOUBLE) * CAST(other AS DOUBLE) / NULLIF(CAST(item_total AS DOUBLE), 0) * fx AS other_usd
FROM sl LEFT JOIN adj USING (order_id)"""

ORDER_COUPON_LABELS = """
SELECT order_id,
  array_to_string(list_sort(list_distinct(list(regexp_replace(replace(label, 'Promotion ', ''), '[()]', '', 'g')))), ' ') AS coupons
FROM adjustments
WHERE originator_type = 'Promotion' AND eligible AND label IS NOT NULL
GROUP BY order_id"""

LINE_SHIP_DATES = "WITH" + SOLD_ORDERS_CTE + """,
sh AS (SELECT order_id, CAST(max(shipped_at) AS DATE) AS ship_date FROM shipments
       WHERE state = 'shipped' AND shipped_at IS NOT NULL GROUP BY order_id)
SELECT l.line_id, l.order_id, sh.ship_date,
  coalesce(sh.ship_date, CAST(o.order_date + INTERVAL 10 DAY AS DATE)) AS estimated_ship_date,
  sh.ship_date IS NOT NULL AS is_shipped
FROM order_lines l JOIN so o USING (order_id) LEFT JOIN sh USING (order_id)"""

LINE_COSTS = "WITH" + SOLD_LINES_CTE + """
SELECT line_id,
  coalesce(CAST(p.unit_cost AS DOUBLE), 70.0) AS manufacturing_usd,
  0.029 * CAST((price + (total - ps) / n) * fx AS DOUBLE) + 0.30 AS processing_usd,
  2.5 AS packaging_usd,
  coalesce(CAST(p.unit_cost AS DOUBLE), 70.0) + 0.029 * CAST((price + (total - ps) / n) * fx AS DOUBLE) + 0.30 AS cogs_usd
FROM sl LEFT JOIN products p USING (product_id)"""

CUSTOMER_ACQUISITIONS = "WITH" + SOLD_ORDERS_CTE + """,
req AS (SELECT DISTINCT l.order_id FROM order_lines l JOIN returns r USING (line_id)
        WHERE r.acceptance_status IS NOT NULL)
SELECT customer, min(order_date) AS first_order_date,
  min(CASE WHEN req.order_id IS NULL THEN order_date END) AS first_clean_order_date
FROM so LEFT JOIN req USING (order_id)
WHERE customer IS NOT NULL
GROUP BY customer"""

NEW_VS_REPEAT_MONTHLY = "WITH" + SOLD_LINES_CTE + """,
acq AS (SELECT customer, min(order_date) AS first_date FROM so WHERE customer IS NOT NULL GROUP BY customer),
req AS (SELECT DISTINCT line_id FROM returns WHERE acceptance_status IS NOT NULL),
x AS (
  SELECT strftime(order_date, '%Y-%m') AS month, sl.customer, order_date <= acq.first_date AS is_new
  FROM sl JOIN acq USING (customer)
  WHERE confirmed AND line_id NOT IN (SELECT line_id FROM req)
)
SELECT month,
  count(DISTINCT CASE WHEN is_new THEN customer END) AS new_customers,
  count(DISTINCT CASE WHEN NOT is_new THEN customer END) AS repeat_customers,
  count(DISTINCT CASE WHEN NOT is_new THEN customer END)::DOUBLE
    / NULLIF(count(DISTINCT CASE WHEN is_new THEN customer END)
             + count(DISTINCT CASE WHEN NOT is_new THEN customer END), 0) AS repeat_rate
FROM x GROUP BY month"""

NPS_MONTHLY = "WITH" + SOLD_ORDERS_CTE + """,
acq AS (SELECT customer, min(order_date) AS first_date FROM so WHERE customer IS NOT NULL GROUP BY customer),
s AS (SELECT NULLIF(lower(trim(email)), '') AS customer, score FROM survey_responses WHERE score IS NOT NULL)
SELECT strftime(first_date, '%Y-%m') AS month, count(*) AS responses,
  count(*) FILTER (WHERE score >= 9) AS promoters, count(*) FILTER (WHERE score <= 6) AS detractors,
  100.0 * (count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score <= 6)) / count(*) AS nps
FROM s JOIN acq USING (customer) GROUP BY 1"""

DEMAND_KPIS_DAILY = "WITH" + SOLD_LINES_CTE + """,
d AS (
  SELECT order_date, sum(CAST((price + (item_total - ps) / n) * fx AS DOUBLE)) AS gross_usd,
    count(DISTINCT order_id) AS orders, sum(quantity) AS units,
    sum(CASE WHEN regexp_matches(coalesce(customization_value_ids, ''), '[1-9]') THEN quantity ELSE 0 END) AS customized_units
  FROM sl WHERE confirmed GROUP BY order_date
),
a AS (
  SELECT o.order_date,
    sum(CASE WHEN originator_type = 'Promotion' THEN CAST(amount AS DOUBLE) * CASE WHEN upper(o.currency) = 'AUD' THEN 0.74 ELSE 1 END END) AS discounts_usd,
    sum(CASE WHEN originator_type = 'Tax' THEN CAST(amount AS DOUBLE) * CASE WHEN upper(o.currency) = 'AUD' THEN 0.74 ELSE 1 END END) AS taxes_usd
  FROM adjustments j JOIN so o USING (order_id) WHERE o.confirmed AND j.eligible AND order_id IN (SELECT order_id FROM sl) GROUP BY 1
)
SELECT d.*, coalesce(a.discounts_usd, 0) AS discounts_usd, coalesce(a.taxes_usd, 0) AS taxes_usd
FROM d LEFT JOIN a USING (order_date)"""

CURRENCY_SUMMARY = "WITH" + SOLD_LINES_CTE + """,
sh AS (SELECT order_id, CAST(max(shipped_at) AS DATE) AS ship_date FROM shipments
       WHERE state = 'shipped' AND shipped_at IS NOT NULL GROUP BY order_id)
SELECT strftime(ship_date, '%Y-%m') AS ship_month, oc AS currency,
  sum(CAST(price + (item_total - ps) / n AS DOUBLE)) AS gross_local,
  sum(CAST(price + (item_total - ps) / n AS DOUBLE)) * CASE WHEN oc = 'AUD' THEN 0.74 ELSE 1 END AS gross_usd,
  sum(CAST(price + (item_total - ps) / n AS DOUBLE)) / CASE WHEN oc = 'AUD' THEN 1 ELSE 0.74 END AS gross_aud,
  sum(quantity) AS units
FROM sl JOIN sh USING (order_id) WHERE confirmed GROUP BY 1, 2"""

ORDER_REVENUE_CASH_BASIS = """
WITH p AS (SELECT order_id, sum(amount) AS received FROM payments WHERE state = 'completed' GROUP BY order_id)
SELECT CAST(completed_at AS DATE) AS day, currency, count(*) AS orders, sum(total) AS order_total,
  coalesce(sum(received), 0) AS payments_received
FROM shop_orders LEFT JOIN p USING (order_id)
WHERE completed_at IS NOT NULL AND payment_state = 'paid'
GROUP BY 1, 2"""

PROMOTION_COSTS_YEARLY = """
SELECT year(o.completed_at) AS year, a.label, sum(a.amount) AS promotion_total,
  count(DISTINCT a.order_id) AS orders, count(DISTINCT CASE WHEN o.total = 0 THEN a.order_id END) AS gifted_orders
FROM adjustments a JOIN shop_orders o USING (order_id)
WHERE o.completed_at IS NOT NULL AND o.payment_state = 'paid' AND a.originator_type = 'Promotion' AND a.eligible
GROUP BY 1, 2"""

HEADLINE_KPIS = "WITH" + SOLD_LINES_CTE + """,
o AS (
  SELECT order_id, sum(quantity) AS units, sum(CAST(price * quantity * fx AS DOUBLE)) AS gross,
    bool_or(regexp_matches(coalesce(customization_value_ids, ''), '[1-9]')) AS cust
  FROM sl WHERE confirmed AND price > 0 GROUP BY order_id
)
SELECT coalesce(sum(units), 0) AS units, coalesce(sum(gross), 0) AS gross_usd, count(*) AS orders,
  sum(gross) / NULLIF(sum(units), 0) AS asp, avg(gross) AS aov,
  sum(CASE WHEN cust THEN units ELSE 0 END)::DOUBLE / NULLIF(sum(units), 0) AS customized_unit_share
FROM o"""

MONTHLY_CUSTOMIZATION_SHARE = "WITH" + SOLD_LINES_CTE + """
SELECT strftime(order_date, '%Y-%m') AS month, sum(quantity) AS units,
  sum(CASE WHEN regexp_matches(coalesce(customization_value_ids, ''), '[1-9]') THEN quantity ELSE 0 END) AS customized_units,
  sum(CASE WHEN regexp_matches(coalesce(customization_value_ids, ''), '[1-9]') THEN quantity ELSE 0 END)::DOUBLE
    / NULLIF(sum(quantity), 0) AS share
FROM sl WHERE confirmed GROUP BY 1"""

PRODUCT_FIRST_LAST_SALE = "WITH" + SOLD_LINES_CTE + """
SELECT product_id, min(order_date) AS first_sale, max(order_date) AS last_sale, count(*) AS lines,
  CAST(date_diff('day', CAST(any_value(p.created_at) AS DATE), min(order_date)) AS INTEGER) AS days_to_first_sale
FROM sl LEFT JOIN products p USING (product_id) WHERE confirmed GROUP BY product_id"""

CATALOG_LIVE_ON_DATE = """
SELECT product_id, style_number, collection, factory_name, unit_cost FROM products
WHERE NOT hidden AND available_on IS NOT NULL AND available_on < TIMESTAMP '2018-07-01'
  AND (deleted_at IS NULL OR deleted_at >= TIMESTAMP '2018-07-01')"""

DUPLICATE_KEYS_AUDIT = """
SELECT touch_id, count(*) AS occurrences FROM touches GROUP BY touch_id HAVING count(*) > 1"""

ORDER_TOTAL_AUDIT = """
WITH l AS (SELECT order_id, sum(price * quantity) AS line_sum,
             bool_or(regexp_matches(coalesce(customization_value_ids, ''), '[1-9]')) AS customized
           FROM order_lines GROUP BY order_id)
SELECT order_id, item_total, line_sum, item_total - line_sum AS diff, customized
FROM shop_orders JOIN l USING (order_id)
WHERE completed_at IS NOT NULL AND item_total - line_sum <> 0"""

ORDER_STATUS_COUNTS = """
WITH r AS (SELECT DISTINCT order_number AS number FROM returns)
SELECT CASE WHEN state <> 'canceled' THEN
         CASE WHEN shipment_state IS NULL OR shipment_state = 'partial' THEN 'Paid' ELSE shipment_state END
       WHEN r.number IS NOT NULL THEN 'Returned' ELSE 'Canceled' END AS status,
  count(*) AS orders
FROM shop_orders o LEFT JOIN r USING (number)
WHERE payment_state = 'paid' GROUP BY 1"""

KEY_COVERAGE = """
WITH r AS (SELECT DISTINCT order_number AS k FROM returns), o AS (SELECT DISTINCT number AS k FROM shop_orders)
SELECT 'returns' AS side, (SELECT count(*) FROM r) AS distinct_keys,
  (SELECT count(*) FROM r WHERE k IN (SELECT k FROM o)) AS matched,
  (SELECT count(*) FROM r WHERE k NOT IN (SELECT k FROM o)) AS unmatched
UNION ALL
SELECT 'orders', (SELECT count(*) FROM o), (SELECT count(*) FROM o WHERE k IN (SELECT k FROM r)),
  (SELECT count(*) FROM o WHERE k NOT IN (SELECT k FROM r))"""

RETURN_RATE_BY_PRODUCT = "WITH" + SOLD_LINES_CTE + """,
req AS (SELECT DISTINCT line_id FROM returns WHERE acceptance_status IS NOT NULL)
SELECT product_id, count(*) AS lines, count(req.line_id) AS requested_lines,
  count(req.line_id)::DOUBLE / count(*) AS rate
FROM sl LEFT JOIN req USING (line_id) WHERE confirmed GROUP BY product_id HAVING count(*) >= 20"""

UNIFY_PROCESSOR_REFUNDS = """
SELECT response_code, sum(abs(amount)) AS total_abs, min(abs(amount)) AS min_abs, max(event_date) AS last_date,
  coalesce(array_to_string(list_sort(list_distinct(list(upper(currency)) FILTER (WHERE currency IS NOT NULL))), ','), '') AS currencies,
  array_to_string(list_sort(list_distinct(list(source))), ',') AS sources, count(*) AS rows
FROM processor_refunds WHERE lower(kind) = 'refund' GROUP BY response_code"""

DUPLICATE_CHARGES = """
WITH c AS (SELECT substr(response_code, 1, 24) AS code_prefix, count(*) AS charges, sum(amount) AS total,
             sum(amount) - max(amount) AS excess
           FROM processor_refunds WHERE lower(kind) = 'charge' GROUP BY 1 HAVING count(*) > 1),
k AS (SELECT DISTINCT substr(response_code, 1, 24) AS code_prefix FROM payments WHERE response_code IS NOT NULL)
SELECT c.*, k.code_prefix IS NOT NULL AS in_store FROM c LEFT JOIN k USING (code_prefix)"""

CONVERSION_FUNNEL_MONTHLY = """
WITH c AS (
  SELECT order_id, strftime(created_at, '%Y-%m') AS month,
    CASE WHEN state = 'cart' THEN 1 WHEN state IN ('address', 'payment', 'confirm', 'canceled', 'resumed') THEN 2
         WHEN state IN ('complete', 'awaiting_return', 'returned') THEN 3 END AS depth
  FROM shop_orders WHERE total > 0 AND order_id IN (SELECT order_id FROM order_lines)
),
m AS (SELECT month, count(DISTINCT order_id) AS carts FROM c GROUP BY month),
s AS (SELECT * FROM (VALUES ('Cart', 1), ('Checkout', 2), ('Purchase', 3)) t(step, d))
SELECT m.month, s.step, count(DISTINCT CASE WHEN c.depth >= s.d THEN c.order_id END) AS reached,
  count(DISTINCT CASE WHEN c.depth >= s.d THEN c.order_id END)::DOUBLE / m.carts AS rate
FROM m JOIN s ON TRUE JOIN c USING (month) GROUP BY m.month, s.step, m.carts"""

AD_ACTION_TOTALS = """
WITH a AS (
  SELECT date_start, ad_id, reach, CAST(regexp_replace(impressions, '[",]', '', 'g') AS BIGINT) AS impr, spend, clicks,
    coalesce((SELECT sum(CAST(x.value AS BIGINT)) FROM unnest(CAST(json(actions) AS STRUCT(action_type VARCHAR, value VARCHAR)[])) t(x)
              WHERE x.action_type = 'purchase'), 0) AS purchases,
    coalesce((SELECT sum(CAST(x.value AS BIGINT)) FROM unnest(CAST(json(actions) AS STRUCT(action_type VARCHAR, value VARCHAR)[])) t(x)
              WHERE x.action_type = 'add_to_cart'), 0) AS cart_adds
  FROM ad_insights
)
SELECT date_start, ad_id, sum(reach) AS reach, sum(impr) AS impressions, sum(spend) AS spend, sum(clicks) AS clicks,
  sum(purchases) AS purchases, sum(cart_adds) AS cart_adds
FROM a GROUP BY 1, 2 HAVING sum(purchases) > 0 OR sum(cart_adds) > 0"""

WEEKLY_SALES_YOY = "WITH" + SOLD_LINES_CTE + """,
w AS (SELECT year(order_date) AS year, CAST((dayofyear(order_date) - 1) // 7 + 1 AS INTEGER) AS week,
        sum(quantity) AS units, sum(CAST(price * quantity * fx AS DOUBLE)) AS sales_usd
      FROM sl WHERE confirmed GROUP BY 1, 2)
SELECT w.year, w.week, w.units, w.sales_usd, p.sales_usd AS prev_sales_usd,
  w.sales_usd / NULLIF(p.sales_usd, 0) - 1 AS growth,
  sum(w.units) OVER (PARTITION BY w.year ORDER BY w.week) AS ytd_units
FROM w LEFT JOIN w p ON p.year = w.year - 1 AND p.week = w.week"""

SEASONALITY_INDEX = "WITH" + SOLD_LINES_CTE + """,
m AS (SELECT year(order_date) AS y, month(order_date) AS month, sum(quantity) AS units FROM sl WHERE confirmed GROUP BY 1, 2)
SELECT CAST(month AS INTEGER) AS month, avg(units) AS mean_units, avg(units) / (SELECT avg(units) FROM m) AS index
FROM m GROUP BY month"""

MATERIAL_DEMAND_WEEKLY = "WITH" + SOLD_LINES_CTE + """,
b AS (SELECT product_id, upper(trim(m.fabric)) AS fabric, m.usage_m
      FROM products, unnest(materials) t(m) WHERE m.fabric IS NOT NULL),
u AS (SELECT sl.line_id, b.fabric, year(order_date) AS year,
        CAST((dayofyear(order_date) - 1) // 7 + 1 AS INTEGER) AS week,
        sum(quantity * usage_m) AS metres, any_value(quantity) AS quantity
      FROM sl JOIN b USING (product_id) WHERE confirmed GROUP BY 1, 2, 3, 4)
SELECT fabric, year, week, sum(metres) AS metres, sum(quantity) AS units FROM u GROUP BY 1, 2, 3"""

SHIPMENT_AUDIT = """
SELECT shipment_id, order_id,
  CASE WHEN shipped_at IS NULL THEN 'no_ship_date'
       WHEN tracking IS NULL OR tracking = '' THEN 'no_tracking'
       WHEN regexp_matches(tracking, '[A-Za-z]') AND NOT regexp_matches(tracking, '^1Z[0-9A-Za-z]+$')
            AND NOT regexp_matches(tracking, '^TRK[0-9]+$') THEN 'bad_tracking' END AS issue
FROM shipments WHERE state = 'shipped' AND issue IS NOT NULL"""

RETURN_REASON_LABELS = """
WITH r AS (SELECT return_id, replace(trim(reason_category), '_', ' ') AS t FROM returns),
c AS (SELECT return_id, CASE WHEN t IS NULL OR t = '' OR lower(t) IN ('n/a', 'na', 'none', 'no reason', 'other')
                             THEN 'No reason' ELSE upper(t[1]) || lower(t[2:]) END AS reason FROM r)
SELECT return_id, CASE reason WHEN 'Poor quality or faulty' THEN 'Poor quality'
                              WHEN 'Looks different to image shown on the website' THEN 'Looks different'
                              ELSE reason END AS reason
FROM c"""

FACTORY_PERFORMANCE = "WITH" + SOLD_LINES_CTE + """,
sh AS (SELECT order_id, CAST(max(shipped_at) AS DATE) AS ship_date FROM shipments
       WHERE state = 'shipped' AND shipped_at IS NOT NULL GROUP BY order_id),
x AS (SELECT strftime(order_date, '%Y-%m') AS order_month, coalesce(p.factory_name, 'Unknown') AS factory,
        quantity, sh.ship_date, date_diff('day', order_date, sh.ship_date) AS days
      FROM sl LEFT JOIN sh USING (order_id) LEFT JOIN products p USING (product_id) WHERE confirmed)
SELECT order_month, coalesce(factory, 'All') AS factory, sum(quantity) AS units,
  sum(CASE WHEN ship_date IS NOT NULL THEN quantity ELSE 0 END) AS shipped_units, avg(days) AS mean_days_to_ship
FROM x GROUP BY GROUPING SETS ((order_month, factory), (order_month))"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "line_revenue_allocation": LINE_REVENUE_ALLOCATION,
    "line_adjustment_allocation": LINE_ADJUSTMENT_ALLOCATION,
    "order_coupon_labels": ORDER_COUPON_LABELS,
    "line_ship_dates": LINE_SHIP_DATES,
    "line_costs": LINE_COSTS,
    "customer_acquisitions": CUSTOMER_ACQUISITIONS,
    "new_vs_repeat_monthly": NEW_VS_REPEAT_MONTHLY,
    "nps_monthly": NPS_MONTHLY,
    "demand_kpis_daily": DEMAND_KPIS_DAILY,
    "currency_summary": CURRENCY_SUMMARY,
    "order_revenue_cash_basis": ORDER_REVENUE_CASH_BASIS,
    "promotion_costs_yearly": PROMOTION_COSTS_YEARLY,
    "headline_kpis": HEADLINE_KPIS,
    "monthly_customization_share": MONTHLY_CUSTOMIZATION_SHARE,
    "product_first_last_sale": PRODUCT_FIRST_LAST_SALE,
    "catalog_live_on_date": CATALOG_LIVE_ON_DATE,
    "duplicate_keys_audit": DUPLICATE_KEYS_AUDIT,
    "order_total_audit": ORDER_TOTAL_AUDIT,
    "order_status_counts": ORDER_STATUS_COUNTS,
    "key_coverage": KEY_COVERAGE,
    "return_rate_by_product": RETURN_RATE_BY_PRODUCT,
    "unify_processor_refunds": UNIFY_PROCESSOR_REFUNDS,
    "duplicate_charges": DUPLICATE_CHARGES,
    "conversion_funnel_monthly": CONVERSION_FUNNEL_MONTHLY,
    "ad_action_totals": AD_ACTION_TOTALS,
    "weekly_sales_yoy": WEEKLY_SALES_YOY,
    "seasonality_index": SEASONALITY_INDEX,
    "material_demand_weekly": MATERIAL_DEMAND_WEEKLY,
    "shipment_audit": SHIPMENT_AUDIT,
    "return_reason_labels": RETURN_REASON_LABELS,
    "factory_performance": FACTORY_PERFORMANCE,
}

ORDER_REVENUE_RECOGNISED = "WITH" + SOLD_ORDERS_CTE + """,
sh AS (SELECT order_id, CAST(max(shipped_at) AS DATE) AS ship_date FROM shipments
       WHERE state = 'shipped' AND shipped_at IS NOT NULL GROUP BY order_id),
p AS (SELECT order_id, sum(amount) AS received FROM payments WHERE state = 'completed' GROUP BY order_id)
SELECT strftime(coalesce(sh.ship_date, CAST(CAST(so.completed_at AS DATE) + INTERVAL 10 DAY AS DATE)), '%Y-%m') AS month,
  count(*) AS orders,
  sum(CAST(total AS DOUBLE) * CASE WHEN upper(currency) = 'AUD' THEN 0.74 ELSE 1 END) AS revenue_usd,
  coalesce(sum(CAST(received AS DOUBLE) * CASE WHEN upper(currency) = 'AUD' THEN 0.74 ELSE 1 END), 0) AS payments_usd
FROM so LEFT JOIN sh USING (order_id) LEFT JOIN p USING (order_id)
WHERE confirmed GROUP BY 1"""

TRAFFIC_KPIS = """
WITH t AS (SELECT DISTINCT ON (touch_id) * FROM touches)
SELECT strftime(created_at, '%Y-%m') AS month,
  CASE WHEN regexp_matches(lower(coalesce(utm_medium, '')), 'cpc|paid|display|ppc') THEN 'Paid'
       ELSE 'Organic & Direct' END AS channel,
  count(*) FILTER (WHERE touch_type = 'visit') AS sessions,
  count(*) FILTER (WHERE touch_type = 'order') AS transactions,
  (count(*) FILTER (WHERE touch_type = 'order'))::DOUBLE / NULLIF(count(*) FILTER (WHERE touch_type = 'visit'), 0) AS conversion
FROM t GROUP BY 1, 2"""

ORDER_COMPLETENESS = """
SELECT strftime(completed_at, '%Y-%m') AS month, count(*) AS rows,
  count(*) FILTER (WHERE NULLIF(lower(trim(email)), '') IS NOT NULL) AS with_email,
  count(*) FILTER (WHERE NULLIF(trim(ship_city), '') IS NOT NULL) AS with_city,
  count(*) FILTER (WHERE ship_country IS NOT NULL) AS with_country
FROM shop_orders WHERE completed_at IS NOT NULL GROUP BY 1"""

PAYMENT_RECONCILIATION = """
WITH ch AS (SELECT substr(response_code, 1, 24) AS code_prefix, count(*) AS charges, sum(amount) AS charged
            FROM processor_refunds WHERE lower(kind) = 'charge' GROUP BY 1),
st AS (SELECT substr(response_code, 1, 24) AS code_prefix, count(*) AS payments, sum(amount) AS paid
       FROM payments WHERE state = 'completed' AND response_code IS NOT NULL GROUP BY 1)
SELECT code_prefix, coalesce(charges, 0) AS charges, charged, coalesce(payments, 0) AS payments, paid,
  coalesce(charged, 0) - coalesce(paid, 0) AS difference,
  CASE WHEN charges IS NULL THEN 'missing_charge' WHEN payments IS NULL THEN 'absent_in_store'
       WHEN charges > 1 THEN 'duplicate_charge' ELSE 'matched' END AS status
FROM ch FULL JOIN st USING (code_prefix)"""

ORDER_REFUND_SUMMARY = "WITH" + SOLD_LINES_CTE + """,
r AS (SELECT line_id, bool_or(acceptance_status IS NOT NULL) AS requested, bool_or(refund_amount IS NOT NULL) AS processed,
        min(requested_at) AS requested_at, max(refunded_at) AS refunded_at,
        sum(refund_amount / 100.0 * CASE WHEN upper(order_paid_currency) = 'AUD' THEN 0.74 ELSE 1 END) AS refund_usd
      FROM returns GROUP BY line_id)
SELECT order_id, coalesce(bool_or(requested), false) AS requested, coalesce(bool_or(processed), false) AS processed,
  min(requested_at) AS first_requested_at, max(refunded_at) AS last_refunded_at,
  sum(CAST(price * quantity * fx AS DOUBLE)) AS order_value_usd, coalesce(sum(refund_usd), 0) AS recorded_refund_usd
FROM sl LEFT JOIN r USING (line_id) GROUP BY order_id"""

REFERENCE_SQL.update({
    "order_revenue_recognised": ORDER_REVENUE_RECOGNISED,
    "traffic_kpis": TRAFFIC_KPIS,
    "order_completeness": ORDER_COMPLETENESS,
    "payment_reconciliation": PAYMENT_RECONCILIATION,
    "order_refund_summary": ORDER_REFUND_SUMMARY,
})

SHIP_CTE = """
sh AS (SELECT order_id, CAST(max(shipped_at) AS DATE) AS ship_date FROM shipments
       WHERE state = 'shipped' AND shipped_at IS NOT NULL GROUP BY order_id)"""

REQ_CTE = """
req AS (SELECT DISTINCT line_id FROM returns WHERE acceptance_status IS NOT NULL)"""

REFUND_CTE = """
rf AS (SELECT line_id, sum(refund_amount / 100.0 * CASE WHEN upper(order_paid_currency) = 'AUD' THEN 0.74 ELSE 1 END) AS refunds
       FROM returns WHERE refund_amount IS NOT NULL GROUP BY line_id)"""

LINE_STATUS = "WITH" + SOLD_LINES_CTE + "," + SHIP_CTE + """,
r AS (SELECT line_id, bool_or(acceptance_status IS NOT NULL) AS requested, bool_or(refund_amount IS NOT NULL) AS returned,
        arg_max(refund_amount / 100.0 * CASE WHEN upper(order_paid_currency) = 'AUD' THEN 0.74 ELSE 1 END,
                (refunded_at, return_id)) FILTER (WHERE refund_amount IS NOT NULL) AS refund_usd
      FROM returns GROUP BY line_id)
SELECT line_id,
  CASE WHEN state = 'canceled' THEN 'Canceled' WHEN coalesce(returned, false) THEN 'Returned'
       WHEN coalesce(requested, false) THEN 'Refund Requested' WHEN ship_date IS NOT NULL THEN 'Shipped'
       ELSE 'Paid' END AS status,
  coalesce(requested, false) AS requested, coalesce(returned, false) AS returned, refund_usd
FROM sl LEFT JOIN r USING (line_id) LEFT JOIN sh USING (order_id)"""

SHIPPED_ACTUALS_MONTHLY = "WITH" + SOLD_LINES_CTE + "," + SHIP_CTE + "," + REFUND_CTE + """,
x AS (SELECT strftime(ship_date, '%Y-%m') AS ship_month, quantity,
        CAST((price + (item_total - ps) / n) * fx AS DOUBLE) AS gross,
        coalesce(CAST(p.unit_cost AS DOUBLE), 70.0) + 0.029 * CAST((price + (total - ps) / n) * fx AS DOUBLE) + 0.30 + 2.5 AS cogs,
        refunds
      FROM sl JOIN sh USING (order_id) LEFT JOIN products p USING (product_id) LEFT JOIN rf USING (line_id)
      WHERE confirmed)
SELECT ship_month, sum(gross) AS gross_usd, sum(quantity) AS units, sum(cogs) AS cogs_usd,
  coalesce(sum(refunds), 0) AS refunds_usd,
  coalesce(sum(refunds), 0) / NULLIF(sum(gross), 0) AS return_rate,
  (sum(gross) - sum(cogs) - coalesce(sum(refunds), 0)) / NULLIF(sum(gross) - coalesce(sum(refunds), 0), 0) AS margin
FROM x GROUP BY 1"""

CUSTOMER_CONTRIBUTION = "WITH" + SOLD_LINES_CTE + "," + SHIP_CTE + "," + REQ_CTE + """,
x AS (SELECT strftime(order_date, '%Y-%m') AS order_month,
        CAST((price + (total - ps) / n) * fx AS DOUBLE) AS net, req.line_id IS NOT NULL AS requested,
        coalesce(CAST(p.unit_cost AS DOUBLE), 70.0) + 0.029 * CAST((price + (total - ps) / n) * fx AS DOUBLE) + 0.30 AS cogs
      FROM sl JOIN sh USING (order_id) LEFT JOIN products p USING (product_id) LEFT JOIN req USING (line_id)
      WHERE confirmed)
SELECT order_month, sum(net) AS net_usd, 0.9 * coalesce(sum(net) FILTER (WHERE requested), 0) AS est_returns_usd,
  sum(cogs) AS cogs_usd,
  (sum(net) - 0.9 * coalesce(sum(net) FILTER (WHERE requested), 0) - sum(cogs))
    / NULLIF(sum(net) - 0.9 * coalesce(sum(net) FILTER (WHERE requested), 0), 0) AS margin
FROM x GROUP BY 1"""

CONTRIBUTION_MARGIN_MONTHLY = "WITH" + SOLD_LINES_CTE + "," + REFUND_CTE + """,
x AS (SELECT strftime(order_date, '%Y-%m') AS month, sum(CAST((price + (total - ps) / n) * fx AS DOUBLE)) AS net_usd,
        coalesce(sum(refunds), 0) AS refunds_usd,
        sum(coalesce(CAST(p.unit_cost AS DOUBLE), 70.0) + 0.029 * CAST((price + (total - ps) / n) * fx AS DOUBLE) + 0.30) AS cogs_usd
      FROM sl LEFT JOIN products p USING (product_id) LEFT JOIN rf USING (line_id) WHERE confirmed GROUP BY 1),
o AS (SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT order_id) AS orders FROM so WHERE confirmed GROUP BY 1),
s AS (SELECT strftime(date_start, '%Y-%m') AS month, sum(CAST(spend AS DOUBLE)) * 0.74 AS spend_usd FROM ad_insights GROUP BY 1),
j AS (SELECT coalesce(x.month, s.month) AS month, coalesce(net_usd, 0) AS net_usd, coalesce(refunds_usd, 0) AS refunds_usd,
        coalesce(cogs_usd, 0) AS cogs_usd, coalesce(spend_usd, 0) AS spend_usd, coalesce(orders, 0) AS orders
      FROM x FULL JOIN s USING (month) LEFT JOIN o ON o.month = coalesce(x.month, s.month))
SELECT *, (net_usd - refunds_usd - cogs_usd - spend_usd) / NULLIF(net_usd - refunds_usd, 0) AS margin,
  spend_usd / NULLIF(orders, 0) AS cac FROM j"""

DEMAND_RETURNS_MONTHLY = "WITH" + SOLD_LINES_CTE + "," + REQ_CTE + """,
m AS (SELECT DISTINCT strftime(order_date, '%Y-%m') AS order_month FROM sl WHERE confirmed),
st AS (SELECT strftime(sl.order_date, '%Y-%m') AS order_month,
         sum(abs(r.refund_amount / 100.0 * CASE WHEN upper(r.order_paid_currency) = 'AUD' THEN 0.74 ELSE 1 END)) AS v
       FROM returns r JOIN sl USING (line_id) WHERE r.refund_amount IS NOT NULL GROUP BY 1),
es AS (SELECT strftime(order_date, '%Y-%m') AS order_month, 0.9 * sum(CAST(price * fx AS DOUBLE)) AS v
       FROM sl WHERE confirmed AND line_id IN (SELECT line_id FROM req) GROUP BY 1)
SELECT m.order_month, CASE WHEN m.order_month >= '2018-11' THEN 'estimated' ELSE 'settled' END AS basis,
  coalesce(CASE WHEN m.order_month >= '2018-11' THEN es.v ELSE st.v END, 0) AS returns_usd
FROM m LEFT JOIN st USING (order_month) LEFT JOIN es USING (order_month)"""

MONTHLY_RETURN_RATES = "WITH" + SOLD_LINES_CTE + "," + SHIP_CTE + "," + REQ_CTE + "," + REFUND_CTE + """,
x AS (SELECT strftime(ship_date, '%Y-%m') AS ship_month, CAST(price * quantity * fx AS DOUBLE) AS v,
        req.line_id IS NOT NULL AS requested, refunds, ship_date
      FROM sl JOIN sh USING (order_id) LEFT JOIN req USING (line_id) LEFT JOIN rf USING (line_id) WHERE confirmed)
SELECT ship_month, sum(v) AS gross_usd, coalesce(sum(v) FILTER (WHERE requested), 0) AS requested_usd,
  coalesce(sum(refunds), 0) AS refunded_usd,
  coalesce(sum(v) FILTER (WHERE requested), 0) / NULLIF(sum(v), 0) AS requested_rate,
  coalesce(sum(refunds), 0) / NULLIF(sum(v), 0) AS refunded_rate,
  sum(coalesce(refunds, CASE WHEN requested AND ship_date >= DATE '2018-10-03' THEN 0.65 * v END, 0)) AS estimated_usd
FROM x GROUP BY 1"""

RETURN_REASON_MIX = """
WITH r AS (SELECT DISTINCT line_id, replace(trim(reason_category), '_', ' ') AS t FROM returns WHERE acceptance_status IS NOT NULL),
c AS (SELECT line_id, CASE WHEN t IS NULL OR t = '' OR lower(t) IN ('n/a', 'na', 'none', 'no reason', 'other')
                           THEN 'No reason' ELSE upper(t[1]) || lower(t[2:]) END AS reason FROM r),
d AS (SELECT DISTINCT line_id, reason FROM c),
g AS (SELECT reason, count(*) AS lines,
        sum(CAST(l.price AS DOUBLE) * CASE WHEN upper(l.currency) = 'AUD' THEN 0.74 ELSE 1 END) AS value_usd
      FROM d LEFT JOIN order_lines l USING (line_id) GROUP BY reason),
k AS (SELECT CASE WHEN row_number() OVER (ORDER BY lines DESC, reason) <= 9 THEN reason ELSE 'Other reasons' END AS reason,
        lines, value_usd FROM g)
SELECT reason, sum(lines) AS lines, sum(value_usd) AS value_usd, sum(lines)::DOUBLE / (SELECT sum(lines) FROM g) AS share
FROM k GROUP BY reason"""

FIT_RETURN_RATES = "WITH" + SOLD_LINES_CTE + """,
f AS (SELECT line_id, bool_or(reason_category = 'too_long') AS tl, bool_or(reason_category = 'too_short') AS ts
      FROM returns GROUP BY line_id),
len AS (SELECT product_id, (list_filter(list_transform(taxons, lambda x: lower(x)),
                 lambda x: x IN ('mini', 'knee', 'petti', 'midi', 'ankle', 'maxi', 'long')))[1] AS length FROM products),
x AS (SELECT CASE WHEN lower(trim(height)) IN ('petite', 'standard', 'tall') THEN lower(trim(height)) END AS height,
        len.length, quantity, coalesce(tl, false) AS tl, coalesce(ts, false) AS ts
      FROM sl LEFT JOIN len USING (product_id) LEFT JOIN f USING (line_id) WHERE confirmed)
SELECT height, length, sum(quantity) AS units, sum(CASE WHEN tl THEN quantity ELSE 0 END) AS too_long_units,
  sum(CASE WHEN ts THEN quantity ELSE 0 END) AS too_short_units,
  sum(CASE WHEN tl THEN quantity ELSE 0 END)::DOUBLE / NULLIF(sum(quantity), 0) AS too_long_share,
  sum(CASE WHEN ts THEN quantity ELSE 0 END)::DOUBLE / NULLIF(sum(quantity), 0) AS too_short_share
FROM x GROUP BY 1, 2"""

REFUND_DISCREPANCIES = """
WITH s AS (SELECT refund_ref AS code, sum(refund_amount) / 100.0 AS store FROM returns WHERE refund_ref IS NOT NULL GROUP BY 1),
p AS (SELECT response_code AS code, sum(abs(amount)) AS proc FROM processor_refunds WHERE lower(kind) = 'refund' GROUP BY 1),
j AS (SELECT round_even(store, 0) AS s, round_even(proc, 0) AS p FROM s JOIN p USING (code)),
c AS (SELECT CASE WHEN s = p THEN 'equal' WHEN s = 2 * p THEN 'double' ELSE 'other' END AS class FROM j)
SELECT class, count(*) AS pairs, count(*)::DOUBLE / (SELECT count(*) FROM c) AS share FROM c GROUP BY class"""

TOP_CUSTOMIZATIONS = "WITH" + SOLD_ORDERS_CTE + """,
i AS (SELECT DISTINCT l.line_id, CAST(unnest(regexp_extract_all(l.customization_value_ids, '(?m)^\\s*-\\s*(\\d+)\\s*$', 1)) AS BIGINT) AS customization_id
      FROM order_lines l JOIN so USING (order_id) WHERE so.confirmed),
g AS (SELECT customization_id, count(DISTINCT line_id) AS lines FROM i GROUP BY 1),
r AS (SELECT *, CAST(rank() OVER (ORDER BY lines DESC) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= 10"""

SALES_BY_COUNTRY_TOP5 = "WITH" + SOLD_LINES_CTE + """,
g AS (SELECT coalesce(ship_country, 'Unknown') AS country, sum(CAST(price * quantity * fx AS DOUBLE)) AS sales_usd
      FROM sl WHERE confirmed GROUP BY 1),
k AS (SELECT CASE WHEN row_number() OVER (ORDER BY sales_usd DESC, country) <= 5 THEN country ELSE 'Other' END AS country, sales_usd FROM g)
SELECT country, sum(sales_usd) AS sales_usd, sum(sales_usd) / (SELECT sum(sales_usd) FROM g) AS share FROM k GROUP BY 1"""

PRODUCT_PAGE_TRAFFIC = """
WITH v AS (SELECT DISTINCT ON (touch_id) * FROM touches
           WHERE touch_type = 'visit' AND CAST(created_at AS DATE) >= DATE '2018-09-03' AND CAST(created_at AS DATE) < DATE '2018-12-02')
SELECT CAST(regexp_extract(landing_path, '-(\\d+)$', 1) AS BIGINT) AS product_id, count(*) AS sessions
FROM v WHERE regexp_matches(landing_path, '-\\d+$') GROUP BY 1"""

FIRST_TOUCH_ATTRIBUTION = """
WITH v AS (SELECT DISTINCT ON (touch_id) * FROM touches
           WHERE touch_type = 'visit' AND user_id IS NOT NULL AND regexp_matches(utm_source, '[A-Za-z]')),
f AS (SELECT user_id, arg_min(utm_source, (created_at, -1)) AS ign, min(created_at) AS visit_at FROM v GROUP BY 1),
fs AS (SELECT f.user_id, f.visit_at, max(v.utm_source) AS utm_source FROM f JOIN v ON v.user_id = f.user_id AND v.created_at = f.visit_at GROUP BY 1, 2),
o AS (SELECT * FROM shop_orders WHERE completed_at IS NOT NULL AND payment_state = 'paid' AND user_id IS NOT NULL)
SELECT strftime(fs.visit_at, '%Y-%m') AS touch_month, fs.utm_source, count(*) AS orders, sum(o.total) AS revenue,
  avg(date_diff('day', CAST(fs.visit_at AS DATE), CAST(o.completed_at AS DATE))) AS mean_days
FROM o JOIN fs USING (user_id) WHERE CAST(o.completed_at AS DATE) > CAST(fs.visit_at AS DATE) GROUP BY 1, 2"""

SALES_CYCLE_BUCKETS = """
WITH o AS (SELECT * FROM shop_orders WHERE completed_at IS NOT NULL AND state IN ('complete', 'awaiting_return', 'returned')),
bo AS (SELECT order_id, min(created_at) AS t FROM touches WHERE touch_type = 'order' GROUP BY 1),
bu AS (SELECT user_id, min(created_at) AS t FROM touches WHERE touch_type = 'visit' AND user_id IS NOT NULL GROUP BY 1),
x AS (SELECT epoch(o.completed_at - least(coalesce(bo.t, bu.t), coalesce(bu.t, bo.t))) / 86400.0 AS days
      FROM o LEFT JOIN bo USING (order_id) LEFT JOIN bu USING (user_id) WHERE bo.t IS NOT NULL OR bu.t IS NOT NULL),
b AS (SELECT CASE WHEN days < 1 THEN '<1' WHEN days <= 7 THEN '1-7' WHEN days <= 14 THEN '8-14' WHEN days <= 30 THEN '15-30'
                  WHEN days <= 60 THEN '31-60' ELSE '>60' END AS bucket FROM x)
SELECT bucket, count(*) AS orders, count(*)::DOUBLE / (SELECT count(*) FROM b) AS share FROM b GROUP BY 1"""

RECOVER_REFUND_AMOUNTS = "WITH" + SHIP_CTE + """,
r AS (SELECT r.line_id, CAST(replace(regexp_extract(comments, '\\$\\s?(\\d[\\d,]*(?:\\.\\d+)?)', 1), ',', '') AS DECIMAL(20, 4)) AS amount
      FROM returns r WHERE refund_amount IS NULL AND regexp_matches(comments, '\\$\\s?\\d'))
SELECT coalesce(strftime(sh.ship_date, '%Y-%m'), 'unknown') AS ship_month, count(*) AS rows,
  sum(CAST(round(amount * 100, 0) AS BIGINT)) AS cents
FROM r LEFT JOIN order_lines l USING (line_id) LEFT JOIN sh USING (order_id) GROUP BY 1"""

MAKE_TIME_BY_PRODUCT = "WITH" + SOLD_LINES_CTE + "," + SHIP_CTE + """
SELECT product_id, strftime(order_date, '%Y-%m') AS month, count(*) AS lines,
  quantile_cont(date_diff('day', order_date, ship_date), 0.5) AS median_days
FROM sl JOIN sh USING (order_id) WHERE confirmed GROUP BY 1, 2"""

PURCHASE_INTERVALS = "WITH" + SOLD_ORDERS_CTE + """,
o AS (SELECT customer, order_date, row_number() OVER (PARTITION BY customer ORDER BY completed_at, order_id) AS n,
        date_diff('day', lag(order_date) OVER (PARTITION BY customer ORDER BY completed_at, order_id), order_date) AS gap
      FROM so WHERE customer IS NOT NULL)
SELECT CASE WHEN n = 2 THEN 'first_to_second' ELSE 'later' END AS kind, count(DISTINCT customer) AS customers,
  count(*) AS gaps, avg(gap) AS mean_days
FROM o WHERE n >= 2 GROUP BY 1"""

ENGAGEMENT_LEVELS = "WITH" + SOLD_LINES_CTE + """,
k AS (SELECT customer, product_id, arg_max(order_id, (completed_at, order_id)) AS oid,
        arg_max(order_date, (completed_at, order_id)) AS od
      FROM sl WHERE confirmed AND customer IS NOT NULL GROUP BY 1, 2),
g AS (SELECT customer, count(DISTINCT oid) AS n_orders, count(DISTINCT oid) FILTER (WHERE od >= DATE '2018-01-01') AS n_recent
      FROM k GROUP BY 1)
SELECT *, CASE WHEN n_recent >= 2 THEN 'recent repeat' WHEN n_orders >= 2 THEN 'repeat' ELSE 'new' END AS level FROM g"""

RETURN_TIMING_DECILES = "WITH" + SHIP_CTE + """,
d AS (SELECT date_diff('day', sh.ship_date, CAST(r.refunded_at AS DATE)) AS days
      FROM returns r JOIN order_lines l USING (line_id) JOIN sh USING (order_id)
      WHERE r.refunded_at IS NOT NULL AND r.refund_amount IS NOT NULL),
q AS (SELECT quantile_cont(days, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS qs FROM d)
SELECT CAST(round(0.1 * i, 1) AS DOUBLE) AS p, qs[i] AS days_at FROM q, range(1, 11) t(i)"""

REFERENCE_SQL.update({
    "line_status": LINE_STATUS,
    "shipped_actuals_monthly": SHIPPED_ACTUALS_MONTHLY,
    "customer_contribution": CUSTOMER_CONTRIBUTION,
    "contribution_margin_monthly": CONTRIBUTION_MARGIN_MONTHLY,
    "demand_returns_monthly": DEMAND_RETURNS_MONTHLY,
    "monthly_return_rates": MONTHLY_RETURN_RATES,
    "return_reason_mix": RETURN_REASON_MIX,
    "fit_return_rates": FIT_RETURN_RATES,
    "refund_discrepancies": REFUND_DISCREPANCIES,
    "top_customizations": TOP_CUSTOMIZATIONS,
    "sales_by_country_top5": SALES_BY_COUNTRY_TOP5,
    "product_page_traffic": PRODUCT_PAGE_TRAFFIC,
    "first_touch_attribution": FIRST_TOUCH_ATTRIBUTION,
    "sales_cycle_buckets": SALES_CYCLE_BUCKETS,
    "recover_refund_amounts": RECOVER_REFUND_AMOUNTS,
    "make_time_by_product": MAKE_TIME_BY_PRODUCT,
    "purchase_intervals": PURCHASE_INTERVALS,
    "engagement_levels": ENGAGEMENT_LEVELS,
    "return_timing_deciles": RETURN_TIMING_DECILES,
})

DAILY_KPIS = "WITH" + SOLD_LINES_CTE + """,
first_o AS (SELECT customer, arg_min(order_id, (completed_at, order_id)) AS first_id, min(order_date) AS first_date
            FROM so WHERE customer IS NOT NULL GROUP BY 1),
bounds AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM so WHERE confirmed),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS order_date FROM bounds),
cn AS (SELECT order_date, count(DISTINCT order_id) AS orders FROM so WHERE confirmed GROUP BY 1),
dem AS (SELECT order_date, sum(price * quantity * CAST(fx AS DECIMAL(4, 2))) AS gross_usd, sum(quantity) AS units FROM sl WHERE confirmed GROUP BY 1),
nw AS (SELECT first_date AS order_date, count(*) AS new_customers FROM first_o GROUP BY 1),
rp AS (SELECT so.order_date, count(DISTINCT so.customer) AS repeat_customers FROM so JOIN first_o USING (customer)
       WHERE so.confirmed AND so.order_id <> first_o.first_id GROUP BY 1),
rf AS (SELECT sl.order_date, sum(CAST(r.refund_amount AS DECIMAL(20, 0)) / 100
          * CASE WHEN upper(r.order_paid_currency) = 'AUD' THEN 0.74 ELSE 1 END) AS refunds_usd
       FROM returns r JOIN sl USING (line_id) WHERE r.refund_amount IS NOT NULL GROUP BY 1),
np AS (SELECT f.first_date AS order_date,
         100.0 * (count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score <= 6)) / count(*) AS nps
       FROM survey_responses s JOIN first_o f ON NULLIF(lower(trim(s.email)), '') = f.customer
       WHERE s.score IS NOT NULL GROUP BY 1)
SELECT order_date, coalesce(gross_usd, 0) AS gross_usd, coalesce(orders, 0) AS orders, coalesce(units, 0) AS units,
  coalesce(new_customers, 0) AS new_customers, coalesce(repeat_customers, 0) AS repeat_customers,
  coalesce(refunds_usd, 0) AS refunds_usd, coalesce(nps, 0) AS nps
FROM days LEFT JOIN dem USING (order_date) LEFT JOIN cn USING (order_date) LEFT JOIN nw USING (order_date) LEFT JOIN rp USING (order_date)
  LEFT JOIN rf USING (order_date) LEFT JOIN np USING (order_date)"""

SALES_CONCENTRATION_QUINTILES = "WITH" + SOLD_LINES_CTE + "," + REQ_CTE + """,
sold AS (SELECT year(order_date) AS year, product_id,
           sum(CASE WHEN line_id IN (SELECT line_id FROM req) THEN 0 ELSE 1 END) AS net_units
         FROM sl WHERE confirmed GROUP BY 1, 2),
zero AS (SELECT y.year, p.product_id, 0 AS net_units FROM (SELECT DISTINCT year FROM sold) y,
           (SELECT product_id FROM products WHERE deleted_at IS NULL AND NOT hidden) p
         WHERE NOT EXISTS (SELECT 1 FROM sold s WHERE s.year = y.year AND s.product_id = p.product_id)),
a AS (SELECT * FROM sold UNION ALL SELECT * FROM zero),
q AS (SELECT *, ntile(5) OVER (PARTITION BY year ORDER BY net_units DESC, product_id) AS quintile FROM a),
g AS (SELECT CAST(year AS INTEGER) AS year, CAST(quintile AS INTEGER) AS quintile, count(*) AS products,
        sum(net_units) AS net_units FROM q GROUP BY 1, 2)
SELECT *, net_units::DOUBLE / NULLIF(sum(net_units) OVER (PARTITION BY year), 0) AS share FROM g"""

QUARTERLY_STYLE_RANKS = "WITH" + SOLD_LINES_CTE + "," + REQ_CTE + """,
q AS (SELECT CAST(date_trunc('quarter', order_date) AS DATE) AS quarter, product_id,
        sum(CASE WHEN line_id IN (SELECT line_id FROM req) THEN 0 ELSE 1 END) AS net_units
      FROM sl WHERE confirmed AND order_date < DATE '2018-12-02' GROUP BY 1, 2)
SELECT q.quarter, q.product_id, q.net_units,
  CAST(dense_rank() OVER (PARTITION BY q.quarter ORDER BY q.net_units DESC) AS INTEGER) AS rank,
  CAST(ntile(10) OVER (PARTITION BY q.quarter ORDER BY q.net_units DESC, q.product_id) AS INTEGER) AS decile,
  p.net_units AS prev_net_units
FROM q LEFT JOIN q p ON p.product_id = q.product_id AND p.quarter = CAST(q.quarter - INTERVAL 3 MONTH AS DATE)"""

LTV_BY_CITY = "WITH" + SOLD_LINES_CTE + """,
f AS (SELECT customer, arg_min(order_id, (completed_at, order_id)) AS first_id, min(order_date) AS first_date,
        arg_min_null(ship_city, (completed_at, order_id)) AS raw_city
      FROM so WHERE customer IS NOT NULL GROUP BY 1),
fc AS (SELECT *, (SELECT string_agg(upper(w[1]) || lower(w[2:]), ' ') FROM unnest(string_split(trim(raw_city), ' ')) t(w)) AS city
       FROM f WHERE raw_city IS NOT NULL),
pc AS (SELECT sl.customer, sum(CAST(price * quantity * fx AS DOUBLE)) AS ltv,
         sum(CASE WHEN sl.order_id <> fc.first_id THEN CAST(price * quantity * fx AS DOUBLE) END) AS rep
       FROM sl JOIN fc USING (customer) WHERE confirmed GROUP BY 1),
cu AS (SELECT fc.customer, fc.city, fc.first_date, pc.ltv, pc.rep FROM fc LEFT JOIN pc USING (customer)),
top AS (SELECT city FROM (SELECT city, sum(rep) AS r FROM cu GROUP BY city) WHERE r IS NOT NULL ORDER BY r DESC, city LIMIT 5)
SELECT city, CAST(date_trunc('quarter', first_date) AS DATE) AS quarter, count(*) AS customers, avg(coalesce(ltv, 0)) AS mean_ltv
FROM cu WHERE city IN (SELECT city FROM top) GROUP BY 1, 2"""

PRODUCT_CULL = "WITH" + SOLD_LINES_CTE + "," + REQ_CTE + """,
live AS (SELECT * FROM products WHERE NOT hidden AND available_on IS NOT NULL
           AND (deleted_at IS NULL OR deleted_at > TIMESTAMP '2019-01-01')),
fs AS (SELECT product_id, min(completed_at) AS first_sale FROM sl GROUP BY 1),
el AS (SELECT live.* FROM live LEFT JOIN fs USING (product_id)
       WHERE least(available_on, coalesce(first_sale, available_on)) < TIMESTAMP '2018-09-03'),
wl AS (SELECT product_id, sum(CASE WHEN line_id IN (SELECT line_id FROM req) THEN 0 ELSE 1 END) AS net_units
       FROM sl WHERE confirmed AND CAST(completed_at AS DATE) >= DATE '2018-09-03'
         AND CAST(completed_at AS DATE) < DATE '2018-12-02' GROUP BY 1),
tr AS (SELECT CAST(regexp_extract(landing_path, '-(\\d+)$', 1) AS BIGINT) AS product_id, count(*) AS sessions
       FROM (SELECT DISTINCT ON (touch_id) * FROM touches WHERE touch_type = 'visit'
               AND CAST(created_at AS DATE) >= DATE '2018-09-03' AND CAST(created_at AS DATE) < DATE '2018-12-02')
       WHERE regexp_matches(landing_path, '-\\d+$') GROUP BY 1),
x AS (SELECT el.product_id, el.style_number, coalesce(wl.net_units, 0) AS net_units, coalesce(tr.sessions, 0) AS sessions
      FROM el LEFT JOIN wl USING (product_id) LEFT JOIN tr USING (product_id))
SELECT *, CASE WHEN sessions > 500 THEN 'Merchandising' WHEN sessions >= 1 THEN 'Marketing' END AS owner
FROM x WHERE net_units <= 3"""

RETURNS_RECONCILIATION = "WITH" + SHIP_CTE + """,
rf AS (SELECT response_code, CAST(sum(abs(amount * CASE WHEN upper(trim(currency)) = 'AUD' THEN 0.74 ELSE 1 END)) AS DECIMAL(38, 6)) AS amount_usd,
         max(event_date) AS refund_date, count(*) AS rows
       FROM processor_refunds WHERE lower(kind) = 'refund' GROUP BY 1),
refs AS (SELECT DISTINCT refund_ref AS code, 'item_return' AS source, o.order_id, 1 AS prio
         FROM returns r LEFT JOIN shop_orders o ON o.number = r.order_number WHERE refund_ref IS NOT NULL
         UNION
         SELECT DISTINCT response_code, CASE WHEN source_type = 'card' THEN 'card' ELSE 'wallet' END, order_id,
           CASE WHEN source_type = 'card' THEN 2 ELSE 3 END FROM payments WHERE response_code IS NOT NULL),
ex AS (SELECT rf.response_code, arg_min_null(refs.order_id, (refs.prio, coalesce(refs.order_id, 4611686018427387904))) AS order_id,
         arg_min_null(refs.source, (refs.prio, coalesce(refs.order_id, 4611686018427387904))) AS source
       FROM rf JOIN refs ON refs.code = rf.response_code GROUP BY 1),
px AS (SELECT rf.response_code, arg_min_null(refs.order_id, (refs.prio, coalesce(refs.order_id, 4611686018427387904))) AS order_id,
         arg_min_null(refs.source, (refs.prio, coalesce(refs.order_id, 4611686018427387904))) AS source
       FROM rf JOIN refs ON substr(refs.code, 1, 24) = substr(rf.response_code, 1, 24)
       WHERE rf.response_code NOT IN (SELECT response_code FROM ex) GROUP BY 1),
m AS (SELECT *, 'exact' AS match_status FROM ex UNION ALL SELECT *, 'prefix' FROM px)
SELECT rf.response_code, rf.amount_usd, rf.refund_date, rf.rows, m.order_id, m.source,
  coalesce(m.match_status, 'unmatched') AS match_status,
  CASE WHEN m.match_status IS NULL THEN CAST(rf.refund_date - INTERVAL 35 DAY AS DATE)
       ELSE coalesce(sh.ship_date, CAST(rf.refund_date - INTERVAL 45 DAY AS DATE)) END AS ship_date
FROM rf LEFT JOIN m USING (response_code) LEFT JOIN sh ON sh.order_id = m.order_id"""

COHORT_ASSIGNMENT = """
WITH t AS (SELECT *, lower(concat_ws(' ', coalesce(utm_source, ''), coalesce(utm_medium, ''), coalesce(utm_campaign, ''))) AS x FROM touches),
l AS (SELECT *, CASE WHEN x LIKE '%formal%' OR x LIKE '%prom%' THEN 'Prom'
                     WHEN x LIKE '%bridal party%' OR x LIKE '%bridal\\_party%' ESCAPE '\\' OR x LIKE '%bridesmaid%' THEN 'Bridesmaid'
                     WHEN x LIKE '%contemporary%' OR x LIKE '%cocktail%' OR x LIKE '%wedding guest%' OR x LIKE '%wedding\\_guest%' ESCAPE '\\' THEN 'Contemporary'
                     WHEN x LIKE '%wedding%' OR x LIKE '%bridal%' THEN 'Bridal' END AS cohort FROM t),
o AS (SELECT order_id, user_id FROM shop_orders WHERE completed_at IS NOT NULL),
c AS (SELECT o.order_id, l.cohort, l.created_at, l.touch_id FROM o JOIN l ON l.touch_type = 'order' AND l.order_id = o.order_id
        WHERE l.cohort IS NOT NULL
      UNION ALL
      SELECT o.order_id, l.cohort, l.created_at, l.touch_id FROM o JOIN l ON l.touch_type = 'visit' AND l.user_id = o.user_id
        WHERE l.cohort IS NOT NULL)
SELECT o.order_id, coalesce((SELECT arg_min(c.cohort, (c.created_at, c.touch_id)) FROM c WHERE c.order_id = o.order_id), 'Not Assigned') AS cohort
FROM o"""

STYLE_RANKING_DASHBOARD = "WITH" + SOLD_LINES_CTE + "," + REQ_CTE + """
SELECT product_id, any_value(p.style_number) AS style_number, sum(quantity) AS units, count(*) AS lines,
  sum(price * quantity * CAST(fx AS DECIMAL(4, 2))) AS gross_usd,
  CAST(sum(price * quantity * CAST(fx AS DECIMAL(4, 2))) AS DOUBLE) / count(*) AS mean_line_usd,
  CAST(coalesce(sum(price * quantity * CAST(fx AS DECIMAL(4, 2))) FILTER (WHERE line_id IN (SELECT line_id FROM req)), 0) AS DOUBLE)
    / NULLIF(CAST(sum(price * quantity * CAST(fx AS DECIMAL(4, 2))) AS DOUBLE), 0) AS request_rate,
  sum(CASE WHEN regexp_matches(coalesce(customization_value_ids, ''), '[1-9]') THEN quantity ELSE 0 END)::DOUBLE
    / NULLIF(sum(quantity), 0) AS customized_rate
FROM sl LEFT JOIN products p USING (product_id) WHERE confirmed AND price > 0 GROUP BY product_id"""

AD_PURCHASES = """(SELECT coalesce(sum(CAST(x.value AS BIGINT)), 0) FROM unnest(CAST(json(actions) AS STRUCT(action_type VARCHAR, value VARCHAR)[])) t(x)
   WHERE x.action_type = 'purchase')"""

AD_KPIS_BY_ATTRIBUTE = """
WITH a AS (SELECT string_split(ad_name, '_') AS parts, spend, reach, clicks, coalesce(""" + AD_PURCHASES + """, 0) AS purchases FROM ad_insights),
g AS (SELECT parts[9] AS value, sum(spend) AS spend, sum(reach) AS reach, sum(clicks) AS clicks, sum(purchases) AS purchases
      FROM a GROUP BY 1)
SELECT *, clicks::DOUBLE / NULLIF(reach, 0) AS ctr, spend::DOUBLE / NULLIF(clicks, 0) AS cpc,
  spend::DOUBLE / NULLIF(purchases, 0) AS cpp FROM g WHERE spend > 0"""

AD_YOY_MONTHLY = """
WITH a AS (SELECT date_start, spend, clicks, coalesce(""" + AD_PURCHASES + """, 0) AS purchases FROM ad_insights
           WHERE date_start < DATE '2018-12-08'),
g AS (SELECT CAST(year(date_start) AS INTEGER) AS year, CAST(month(date_start) AS INTEGER) AS month, sum(spend) AS spend,
        sum(clicks) AS clicks, sum(purchases) AS purchases FROM a GROUP BY 1, 2)
SELECT *, spend::DOUBLE / NULLIF(clicks, 0) AS cpc, spend::DOUBLE / NULLIF(purchases, 0) AS cpp,
  purchases::DOUBLE / NULLIF(clicks, 0) AS purchases_per_click FROM g"""

CAMPAIGN_PRODUCTS = """
WITH a AS (SELECT ad_id, string_split(ad_name, '_') AS parts FROM ad_insights),
p AS (SELECT ad_id, CASE WHEN len(parts) >= 15 THEN array_to_string(parts[15:], '_') END AS prod FROM a),
e AS (SELECT ad_id, unnest((string_split(prod, '-'))[1:7]) AS piece FROM p WHERE prod IS NOT NULL)
SELECT DISTINCT ad_id, CAST(piece AS BIGINT) AS product_id FROM e WHERE regexp_full_match(piece, '\\d+')"""

LINE_PERSONALIZATION_FLAGS = """
SELECT line_id, coalesce(regexp_matches(customization_value_ids, '[1-9]'), false) AS customized, making_option,
  lower(trim(color)) AS color_clean FROM order_lines"""

PRODUCT_LENGTH_TAGS = """
WITH t AS (SELECT product_id, list_transform(taxons, lambda x: lower(x)) AS tags FROM products)
SELECT product_id,
  (list_filter(tags, lambda x: x IN ('mini', 'knee', 'petti', 'midi', 'ankle', 'maxi', 'long')))[1] AS length,
  CASE WHEN len(list_filter(tags, lambda x: x IN ('mini', 'knee', 'petti'))) > 0
            AND len(list_filter(tags, lambda x: x IN ('midi', 'ankle', 'maxi', 'long'))) = 0 THEN 'Short'
       WHEN len(list_filter(tags, lambda x: x IN ('midi', 'ankle', 'maxi', 'long'))) > 0
            AND len(list_filter(tags, lambda x: x IN ('mini', 'knee', 'petti'))) = 0 THEN 'Long'
       ELSE 'Not Specified' END AS length_class,
  list_contains(tags, 'bridal') AS is_bridal, list_contains(tags, 'evening') AS is_evening,
  list_contains(tags, 'cocktail') AS is_cocktail, list_contains(tags, 'skirt') AS is_skirt,
  list_contains(tags, 'jumpsuit') AS is_jumpsuit
FROM t"""

LINE_CUSTOMIZATION_IDS = """
SELECT DISTINCT line_id, CAST(unnest(regexp_extract_all(customization_value_ids, '(?m)^\\s*-\\s*(\\d+)\\s*$', 1)) AS BIGINT) AS customization_id
FROM order_lines WHERE customization_value_ids IS NOT NULL"""

ORDER_PAYMENT_SUMMARY = """
WITH o AS (SELECT order_id FROM shop_orders WHERE completed_at IS NOT NULL),
p AS (SELECT order_id, count(*) AS payments, sum(amount) AS paid_amount FROM payments WHERE state = 'completed' GROUP BY 1),
l AS (SELECT line_id, order_id, count(*) OVER (PARTITION BY order_id) AS n FROM order_lines JOIN o USING (order_id))
SELECT line_id, order_id, coalesce(payments, 0) AS payments, paid_amount, coalesce(payments, 0)::DOUBLE / n AS line_payment_share
FROM l LEFT JOIN p USING (order_id)"""

PAYMENT_STATE_AUDIT = """
WITH p AS (SELECT order_id, sum(amount) FILTER (WHERE state = 'completed') AS completed_sum,
             count(*) FILTER (WHERE state = 'completed') AS n_completed,
             array_to_string(list_sort(list_distinct(list(state))), ',') AS states FROM payments GROUP BY 1),
x AS (SELECT o.order_id, o.payment_state, p.states, p.completed_sum,
        CASE WHEN coalesce(o.payment_state = 'paid', false) AND coalesce(p.n_completed, 0) = 0 THEN 'paid_without_payment'
             WHEN NOT coalesce(o.payment_state = 'paid', false) AND p.completed_sum >= o.total THEN 'unpaid_with_payment' END AS issue
      FROM shop_orders o LEFT JOIN p USING (order_id) WHERE o.completed_at IS NOT NULL)
SELECT * FROM x WHERE issue IS NOT NULL"""

REFERENCE_SQL.update({
    "daily_kpis": DAILY_KPIS,
    "sales_concentration_quintiles": SALES_CONCENTRATION_QUINTILES,
    "quarterly_style_ranks": QUARTERLY_STYLE_RANKS,
    "ltv_by_city": LTV_BY_CITY,
    "product_cull": PRODUCT_CULL,
    "returns_reconciliation": RETURNS_RECONCILIATION,
    "cohort_assignment": COHORT_ASSIGNMENT,
    "style_ranking_dashboard": STYLE_RANKING_DASHBOARD,
    "ad_kpis_by_attribute": AD_KPIS_BY_ATTRIBUTE,
    "ad_yoy_monthly": AD_YOY_MONTHLY,
    "campaign_products": CAMPAIGN_PRODUCTS,
    "line_personalization_flags": LINE_PERSONALIZATION_FLAGS,
    "product_length_tags": PRODUCT_LENGTH_TAGS,
    "line_customization_ids": LINE_CUSTOMIZATION_IDS,
    "order_payment_summary": ORDER_PAYMENT_SUMMARY,
    "payment_state_audit": PAYMENT_STATE_AUDIT,
})

CUSTOMIZED_SQL = "regexp_matches(coalesce(customization_value_ids, ''), '[1-9]')"

COLOUR_SALES_TOP10 = "WITH" + SOLD_LINES_CTE + """,
c AS (SELECT coalesce(nullif(lower(trim(color)), ''), 'unknown') AS colour, count(*) AS lines,
        sum(quantity) AS units, sum(CAST(price * quantity * fx AS DOUBLE)) AS sales_usd
      FROM sl WHERE confirmed GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY lines DESC, colour) AS rk FROM c),
f AS (SELECT CASE WHEN rk <= 10 THEN colour ELSE 'Other' END AS colour, sum(lines) AS lines,
        sum(units) AS units, sum(sales_usd) AS sales_usd FROM r GROUP BY 1)
SELECT colour, lines, units, sales_usd, lines::DOUBLE / sum(lines) OVER () AS share FROM f"""

COLLECTION_SALES_BY_YEAR = "WITH" + SOLD_LINES_CTE + """,
x AS (SELECT p.collection, year(sl.order_date) AS year, CAST(sl.price * sl.quantity * sl.fx AS DOUBLE) AS v
      FROM sl JOIN products p USING (product_id) WHERE sl.confirmed AND p.collection IS NOT NULL),
t AS (SELECT collection FROM x GROUP BY 1 ORDER BY sum(v) DESC, collection LIMIT 10)
SELECT collection, TRY_CAST(substr(collection, 1, 4) AS INTEGER) AS launch_year, year, sum(v) AS sales_usd
FROM x WHERE collection IN (SELECT collection FROM t) GROUP BY collection, launch_year, year"""

CUSTOMIZATION_TREND_WEEKLY = "WITH" + SOLD_LINES_CTE + """
SELECT year(order_date) AS year, CAST(floor((dayofyear(order_date) - 1) / 7) + 1 AS INTEGER) AS week,
  max(order_date) AS week_end, sum(quantity) AS units,
  sum(CASE WHEN """ + CUSTOMIZED_SQL + """ THEN quantity ELSE 0 END) AS customized_units,
  sum(CASE WHEN """ + CUSTOMIZED_SQL + """ THEN quantity ELSE 0 END)::DOUBLE / NULLIF(sum(quantity), 0) AS share
FROM sl WHERE confirmed GROUP BY 1, 2"""

DORMANT_PRODUCTS = "WITH" + SOLD_ORDERS_CTE + """,
last AS (SELECT l.product_id, max(o.order_date) AS last_sale FROM order_lines l JOIN so o USING (order_id) GROUP BY 1)
SELECT p.product_id, p.style_number, last.last_sale, date_diff('day', last.last_sale, DATE '2019-01-01') AS idle_days
FROM products p LEFT JOIN last USING (product_id)
WHERE NOT p.hidden AND p.available_on IS NOT NULL AND p.available_on < TIMESTAMP '2019-01-02'
  AND (p.deleted_at IS NULL OR p.deleted_at >= TIMESTAMP '2019-01-02')
  AND (last.last_sale IS NULL OR last.last_sale < DATE '2018-10-03')"""

CUSTOMIZATION_MARGIN_YEARLY = "WITH" + SOLD_LINES_CTE + """,
x AS (SELECT year(order_date) AS year,
        CASE WHEN """ + CUSTOMIZED_SQL + """ THEN 'Customized' ELSE 'Plain' END AS kind, quantity,
        CAST((price + (item_total - ps) / n) * fx AS DOUBLE) AS gross_usd,
        coalesce(CAST(p.unit_cost AS DOUBLE), 70.0) + 0.029 * CAST((price + (total - ps) / n) * fx AS DOUBLE) + 0.30 AS cost
      FROM sl LEFT JOIN products p USING (product_id) WHERE confirmed)
SELECT year, kind, count(*) AS lines, sum(quantity) AS units, sum(gross_usd) AS gross_usd, sum(cost) AS cost_usd,
  (sum(gross_usd) - sum(cost)) / NULLIF(sum(gross_usd), 0) AS margin
FROM x GROUP BY 1, 2"""

COLLECTION_SHARE_BY_COHORT = "WITH" + SOLD_LINES_CTE + """,
coh AS (""" + COHORT_ASSIGNMENT + """),
g AS (SELECT coalesce(coh.cohort, 'Not Assigned') AS cohort, coalesce(p.collection, 'No collection') AS collection,
        sum(sl.quantity) AS units
      FROM sl LEFT JOIN coh USING (order_id) LEFT JOIN products p USING (product_id)
      WHERE sl.confirmed GROUP BY 1, 2)
SELECT cohort, collection, units, units::DOUBLE / NULLIF(sum(units) OVER (PARTITION BY cohort), 0) AS share FROM g"""

REFERENCE_SQL.update({
    "colour_sales_top10": COLOUR_SALES_TOP10,
    "collection_sales_by_year": COLLECTION_SALES_BY_YEAR,
    "customization_trend_weekly": CUSTOMIZATION_TREND_WEEKLY,
    "dormant_products": DORMANT_PRODUCTS,
    "customization_margin_yearly": CUSTOMIZATION_MARGIN_YEARLY,
    "collection_share_by_cohort": COLLECTION_SHARE_BY_COHORT,
})

SHIP_TIME_HISTOGRAM = "WITH" + SOLD_ORDERS_CTE + """,
sh AS (SELECT order_id, CAST(max(shipped_at) AS DATE) AS ship_date FROM shipments
       WHERE state = 'shipped' AND shipped_at IS NOT NULL GROUP BY order_id),
d AS (SELECT CAST(floor(date_diff('day', so.order_date, sh.ship_date) / 7) * 7 AS BIGINT) AS days_from
      FROM so JOIN sh USING (order_id) WHERE so.confirmed),
g AS (SELECT days_from, count(*) AS orders FROM d GROUP BY 1)
SELECT days_from, orders, orders::DOUBLE / sum(orders) OVER () AS share,
  sum(orders) OVER (ORDER BY days_from ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE
    / sum(orders) OVER () AS cumulative_share
FROM g"""

RETURN_REQUEST_RATES_YEARLY = "WITH" + SOLD_LINES_CTE + "," + REQ_CTE + """,
x AS (SELECT year(order_date) AS year, quantity, CAST(price * quantity * fx AS DOUBLE) AS v,
        line_id IN (SELECT line_id FROM req) AS r FROM sl WHERE confirmed)
SELECT year, count(*) AS lines, count(*) FILTER (WHERE r) AS requested_lines, sum(quantity) AS units,
  sum(CASE WHEN r THEN quantity ELSE 0 END) AS requested_units, sum(v) AS value_usd,
  coalesce(sum(v) FILTER (WHERE r), 0) AS requested_usd,
  (count(*) FILTER (WHERE r))::DOUBLE / count(*) AS line_rate,
  sum(CASE WHEN r THEN quantity ELSE 0 END)::DOUBLE / NULLIF(sum(quantity), 0) AS unit_rate,
  coalesce(sum(v) FILTER (WHERE r), 0) / NULLIF(sum(v), 0) AS value_rate
FROM x GROUP BY 1"""

REFERENCE_SQL.update({
    "ship_time_histogram": SHIP_TIME_HISTOGRAM,
    "return_request_rates_yearly": RETURN_REQUEST_RATES_YEARLY,
})

NPS_BY_COHORT = "WITH" + SOLD_ORDERS_CTE + """,
fo AS (SELECT customer, min(order_date) AS first_date, arg_min(order_id, (completed_at, order_id)) AS first_id
       FROM so WHERE customer IS NOT NULL GROUP BY customer),
coh AS (""" + COHORT_ASSIGNMENT + """),
s AS (SELECT NULLIF(lower(trim(email)), '') AS customer, arg_max(score, (answered_at, response_id)) AS score
      FROM survey_responses WHERE score IS NOT NULL AND NULLIF(lower(trim(email)), '') IS NOT NULL GROUP BY 1),
g AS (SELECT year(fo.first_date) AS year, coalesce(coh.cohort, 'Not Assigned') AS cohort, count(*) AS respondents,
        count(*) FILTER (WHERE score >= 9) AS promoters, count(*) FILTER (WHERE score <= 6) AS detractors
      FROM s JOIN fo USING (customer) LEFT JOIN coh ON coh.order_id = fo.first_id GROUP BY 1, 2)
SELECT *, CASE WHEN respondents > 50 THEN 100.0 * (promoters - detractors) / respondents END AS nps FROM g"""

REFERENCE_SQL.update({"nps_by_cohort": NPS_BY_COHORT})


def _role_sql(role: str) -> str:
    mats = f"list_filter(materials, lambda x: x.role = '{role}')"
    return (f"NULLIF(array_to_string(list_filter(list_transform({mats}, lambda x: x.fabric), lambda f: f IS NOT NULL), ', '), '') AS {role}_fabric, "
            f"coalesce(list_sum(list_transform({mats}, lambda x: coalesce(x.usage_m, 0.0))), 0.0) AS {role}_m")


CATALOG_LAUNCHES = """
WITH l AS (SELECT * FROM products WHERE CAST(available_on AS DATE) BETWEEN DATE '2018-01-01' AND DATE '2018-06-30'),
t AS (""" + PRODUCT_LENGTH_TAGS.replace("FROM products", "FROM l") + """)
SELECT l.product_id, style_number, name, collection, factory_name, unit_cost,
  CAST(available_on AS DATE) AS available_on, t.length, t.length_class,
  """ + ", ".join(_role_sql(r) for r in ("main", "lining", "contrast", "trim")) + """
FROM l JOIN t USING (product_id)"""

REFERENCE_SQL.update({"catalog_launches": CATALOG_LAUNCHES})

# The allowed size labels: US sizes 0 to 22 in steps of 2, each with its AU size (US + 4).
SIZE_LABELS_SQL = ", ".join(f"'US{n}/AU{n + 4}'" for n in range(0, 23, 2))

UNITS_BY_SIZE_HEIGHT = "WITH" + SOLD_LINES_CTE + """,
x AS (SELECT CASE WHEN lower(trim(height)) IN ('petite', 'standard', 'tall') THEN lower(trim(height)) ELSE 'Unknown' END AS height,
        CASE WHEN trim(size) IN (""" + SIZE_LABELS_SQL + """) THEN trim(size) ELSE 'Unknown' END AS size,
        CASE WHEN trim(size) IN (""" + SIZE_LABELS_SQL + """) THEN CAST(regexp_extract(trim(size), '^US(\\d+)/', 1) AS INTEGER) END AS us_size,
        quantity
      FROM sl WHERE confirmed),
g AS (SELECT height, size, us_size, count(*) AS lines, sum(quantity) AS units FROM x GROUP BY 1, 2, 3)
SELECT *, units::DOUBLE / sum(units) OVER () AS share FROM g"""

UNITS_BY_LENGTH_YEAR = "WITH" + SOLD_LINES_CTE + """,
t AS (""" + PRODUCT_LENGTH_TAGS + """),
g AS (SELECT year(order_date) AS year, coalesce(t.length, 'Not Specified') AS length, sum(quantity) AS units
      FROM sl LEFT JOIN t USING (product_id) WHERE confirmed GROUP BY 1, 2)
SELECT *, units::DOUBLE / sum(units) OVER (PARTITION BY year) AS share FROM g"""

REFERENCE_SQL.update({
    "units_by_size_height": UNITS_BY_SIZE_HEIGHT,
    "units_by_length_year": UNITS_BY_LENGTH_YEAR,
})

CUSTOMIZATION_OPTION_COUNTS = "WITH" + SOLD_ORDERS_CTE + """,
x AS (SELECT len(list_distinct(regexp_extract_all(customization_value_ids, '(?m)^\\s*-\\s*(\\d+)\\s*$', 1)::BIGINT[])) AS options
      FROM order_lines WHERE order_id IN (SELECT order_id FROM so WHERE confirmed) AND customization_value_ids IS NOT NULL),
g AS (SELECT options, count(*) AS lines FROM x WHERE options > 0 GROUP BY 1)
SELECT options, lines, lines::DOUBLE / sum(lines) OVER () AS share,
  sum(lines) OVER (ORDER BY options ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE / sum(lines) OVER () AS cumulative_share
FROM g"""

REFERENCE_SQL.update({"customization_option_counts": CUSTOMIZATION_OPTION_COUNTS})

FUNNEL_BY_CAMPAIGN = """
WITH c AS (SELECT order_id, user_id, CASE WHEN state = 'cart' THEN 1 WHEN state IN ('address', 'payment', 'confirm', 'canceled', 'resumed')
             THEN 2 WHEN state IN ('complete', 'awaiting_return', 'returned') THEN 3 END AS depth
           FROM shop_orders WHERE total > 0 AND order_id IN (SELECT order_id FROM order_lines)),
m AS (SELECT c.order_id, depth, utm_source, utm_medium, utm_campaign FROM c JOIN touches t
        ON (touch_type = 'order' AND t.order_id = c.order_id) WHERE depth IS NOT NULL
      UNION SELECT c.order_id, depth, utm_source, utm_medium, utm_campaign FROM c JOIN touches t
        ON (touch_type = 'visit' AND t.user_id = c.user_id) WHERE depth IS NOT NULL),
v AS (SELECT order_id, depth, 'source' AS dimension, lower(trim(utm_source)) AS value FROM m
      UNION SELECT order_id, depth, 'medium', lower(trim(utm_medium)) FROM m
      UNION SELECT order_id, depth, 'campaign', lower(trim(utm_campaign)) FROM m),
g AS (SELECT dimension, value, count(*) AS carts, list(depth) AS depths FROM v WHERE value <> '' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY carts DESC, value) AS rank FROM g)
SELECT dimension, value, step, len(list_filter(depths, lambda d: d >= depth)) AS reached,
  len(list_filter(depths, lambda d: d >= depth)) / carts AS rate, rank
FROM r, (VALUES (1, 'Cart'), (2, 'Checkout'), (3, 'Purchase')) s(depth, step)"""

STYLE_PROFITABILITY = "WITH" + SOLD_LINES_CTE + "," + SHIP_CTE + "," + REQ_CTE + """,
x AS (SELECT upper(trim(p.style_number)) AS style, quantity, CAST((price + (total - ps) / n) * fx AS DOUBLE) AS sales,
        coalesce(CAST(p.unit_cost AS DOUBLE), 70) AS made, line_id IN (SELECT line_id FROM req) AS requested,
        sh.ship_date - order_date AS days
      FROM sl JOIN products p USING (product_id) LEFT JOIN sh USING (order_id) WHERE confirmed),
g AS (SELECT style, sum(quantity) AS units, sum(sales) AS sales_usd, avg(days) AS days_to_ship,
        sum(CASE WHEN requested THEN 0.1 ELSE 1 END * sales) AS kept, sum(made + 0.029 * sales + 2.80) AS cost
      FROM x WHERE sales > 0 AND style IS NOT NULL GROUP BY 1)
SELECT style, units, sales_usd, (kept - cost) / kept AS margin_share, (kept - cost) / NULLIF(units, 0) AS unit_margin_usd,
  days_to_ship FROM g"""

SALES_FACT_EXCLUSIONS = """
WITH p AS (SELECT order_id, sum(amount) AS paid FROM payments WHERE state = 'completed' GROUP BY 1),
x AS (SELECT order_id, false AS listed, coalesce(trim(email), '') = '' AS no_email,
        coalesce(item_total = 0 OR adjustment_total::DOUBLE / NULLIF(item_total, 0)::DOUBLE NOT BETWEEN -0.9 AND 1, false) AS odd_adjustment,
        coalesce(paid, 0) = 0 AS unpaid, total::DOUBLE * CASE WHEN upper(currency) = 'AUD' THEN 0.74 ELSE 1 END AS total_usd
      FROM shop_orders LEFT JOIN p USING (order_id)
      WHERE completed_at IS NOT NULL AND state IN ('complete', 'canceled', 'awaiting_return', 'returned')
        AND order_id IN (SELECT order_id FROM order_lines))
SELECT * FROM x WHERE no_email OR odd_adjustment OR unpaid"""

RECEIPT_CTE = """
rc AS (SELECT *, trim(split_part(replace(replace(replace(upper(reference), 'RA#', 'R'), 'RR', 'R'), 'A#', ''), '/', 1)) AS number
       FROM warehouse_receipts)"""

RETURN_TRANSIT_DAYS = "WITH" + RECEIPT_CTE + """,
s AS (SELECT order_id, CAST(max(shipped_at) AS DATE) AS shipped FROM shipments WHERE state = 'shipped' AND shipped_at IS NOT NULL GROUP BY 1),
x AS (SELECT DISTINCT number, created_on, arrived_on, created_on - shipped AS days
      FROM rc JOIN shop_orders USING (number) JOIN s USING (order_id) WHERE created_on < arrived_on AND arrived_on < added_on),
g AS (SELECT days, count(*) AS returns, avg(arrived_on - created_on) AS mean_transit_days FROM x WHERE days BETWEEN 0 AND 90 GROUP BY 1)
SELECT days, returns, returns / sum(returns) OVER () AS share,
  sum(returns) OVER (ORDER BY days) / sum(returns) OVER () AS cumulative_share, mean_transit_days, days <= 30 AS within_policy FROM g"""

WAREHOUSE_RETURNS_RECONCILIATION = "WITH" + RECEIPT_CTE + """,
g AS (SELECT order_number, count(acceptance_status) > 0 AS requested, count(refund_amount) > 0 AS refunded, count(*) AS return_rows,
        coalesce(bool_or(contains(comments, '$') OR comments ILIKE '%refund%' OR comments ILIKE '%exchange%'), false) AS has_keywords
      FROM returns WHERE order_number IN (SELECT number FROM shop_orders) GROUP BY 1),
j AS (SELECT *, (SELECT count(*) FROM rc WHERE rc.number = order_number) AS receipts FROM g WHERE requested)
SELECT order_number, CASE WHEN refunded THEN 'missing receipt' ELSE 'missing refund' END AS finding, return_rows, receipts, has_keywords
FROM j WHERE refunded <> (receipts > 0)"""

APP_MEMBER_SALES_MIX = """
WITH u AS (SELECT user_id, min(CAST(created_at AS DATE)) AS joined FROM app_users GROUP BY 1),
x AS (SELECT CASE WHEN CAST(o.completed_at AS DATE) >= joined THEN 'Member' ELSE 'Other' END AS buyer,
        coalesce(p.collection, 'No collection') AS collection, l.quantity,
        CAST(l.price * l.quantity AS DOUBLE) * CASE WHEN upper(o.currency) = 'AUD' THEN 0.74 ELSE 1 END AS usd
      FROM order_lines l JOIN shop_orders o USING (order_id) LEFT JOIN u USING (user_id) LEFT JOIN products p USING (product_id)
      WHERE o.completed_at IS NOT NULL AND o.state IN ('complete', 'awaiting_return', 'returned')),
g AS (SELECT buyer, collection, sum(quantity) AS units, sum(usd) AS sales_usd FROM x GROUP BY 1, 2)
SELECT *, sales_usd / NULLIF(sum(sales_usd) OVER (PARTITION BY buyer), 0) AS share FROM g"""

CHAT_TRANSCRIPTS = """
SELECT board_id, row_number() OVER (PARTITION BY board_id ORDER BY created_at, message_id) AS position, message_id, author, body, created_at
FROM chat_messages WHERE message_type = 'simple' AND board_id IN (
  SELECT board_id FROM chat_messages WHERE message_type = 'simple' AND user_id IS NOT NULL
    AND (body ILIKE '%fabric%' OR body ILIKE '%swatch%'))"""

SIGNUP_TO_PURCHASE = "WITH" + SOLD_ORDERS_CTE + """,
u AS (SELECT lower(trim(email)) AS customer, min(CAST(created_at AT TIME ZONE 'UTC' AT TIME ZONE 'America/Los_Angeles' AS DATE)) AS joined
      FROM app_users WHERE trim(email) <> '' GROUP BY 1),
f AS (SELECT customer, min(order_date) - joined AS days FROM so JOIN u USING (customer) GROUP BY customer, joined),
g AS (SELECT CASE WHEN days = 0 THEN 'Same Day' WHEN days <= 7 THEN '1 - 7 Days' WHEN days <= 14 THEN '8 - 14 Days'
               WHEN days <= 30 THEN '15 - 30 Days' ELSE '30+ Days' END AS days_range, count(*) AS customers FROM f WHERE days >= 0 GROUP BY 1)
SELECT *, customers / sum(customers) OVER () AS share FROM g"""

REFERENCE_SQL.update({
    "funnel_by_campaign": FUNNEL_BY_CAMPAIGN,
    "style_profitability": STYLE_PROFITABILITY,
    "sales_fact_exclusions": SALES_FACT_EXCLUSIONS,
    "return_transit_days": RETURN_TRANSIT_DAYS,
    "warehouse_returns_reconciliation": WAREHOUSE_RETURNS_RECONCILIATION,
    "app_member_sales_mix": APP_MEMBER_SALES_MIX,
    "chat_transcripts": CHAT_TRANSCRIPTS,
    "signup_to_purchase": SIGNUP_TO_PURCHASE,
})

PURCHASED = "completed_at IS NOT NULL AND state IN ('complete', 'awaiting_return', 'returned')"

EVENT_LEAD_TIMES = f"""
WITH f AS (SELECT lower(trim(email)) AS customer, min(completed_at)::DATE AS first_order FROM shop_orders
           WHERE {PURCHASED} AND trim(email) <> '' GROUP BY 1),
b AS (SELECT *, list_transform(items, lambda i: i.created_at) AS saved FROM boards),
x AS (
  SELECT 'purchase_to_event' AS measure, event_date - first_order AS days
  FROM boards JOIN app_users u ON owner_id = u.user_id JOIN f ON lower(trim(u.email)) = customer
  UNION ALL SELECT 'board_to_first_item', list_min(saved)::DATE - created_at::DATE FROM b
  UNION ALL SELECT 'board_to_last_item', list_max(saved)::DATE - created_at::DATE FROM b),
g AS (SELECT measure, count(days) AS boards, avg(days) AS mean_days,
        quantile_cont(days, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]) AS q FROM x WHERE days IS NOT NULL GROUP BY 1)
SELECT measure, unnest(range(0, 101, 10)) AS percent, unnest(q) AS days, boards, mean_days FROM g"""

CHAT_ENGAGEMENT = f"""
WITH m AS (SELECT * FROM chat_messages WHERE message_type = 'simple' AND user_id IS NOT NULL),
b AS (SELECT board_id, count(DISTINCT user_id) AS people, count(*) AS n FROM m GROUP BY 1),
u AS (SELECT user_id, CASE WHEN user_id IN (SELECT user_id FROM m) THEN 'chatted' ELSE 'silent' END AS label FROM app_users),
x AS (
  SELECT 'boards' AS section, CASE WHEN people > 2 THEN '3+' ELSE people::VARCHAR END AS label, n FROM b
  UNION ALL SELECT 'members', label, NULL FROM u
  UNION ALL SELECT 'buyers', label, NULL FROM u WHERE user_id IN (SELECT user_id FROM shop_orders WHERE {PURCHASED}))
SELECT section, label, count(*) AS number, count(*) / sum(count(*)) OVER (PARTITION BY section) AS share, avg(n) AS mean_messages
FROM x GROUP BY section, label"""

APP_SIGNUPS_TIMELINE = f"""
WITH p AS (SELECT unnest(generate_series(min(created_at)::DATE::TIMESTAMP, max(created_at)::DATE::TIMESTAMP, INTERVAL 1 DAY)) AS period FROM app_users),
u AS (SELECT created_at::DATE AS day, signup_step, EXISTS (
        SELECT 1 FROM shop_orders o WHERE o.user_id = a.user_id AND {PURCHASED} AND o.completed_at >= a.created_at) AS bought FROM app_users a),
g AS (SELECT period, count(day) AS signups, count(*) FILTER (WHERE signup_step = 'completed') AS completed, count(*) FILTER (WHERE bought) AS buyers
      FROM p LEFT JOIN u ON day = period GROUP BY 1)
SELECT *, sum(signups) OVER (ORDER BY period) AS total_signups, buyers / NULLIF(signups, 0) AS buyer_share FROM g"""

BOARD_ACTIVITY_DAILY = """
WITH b AS (SELECT *, created_at::DATE AS date FROM boards),
a AS (SELECT user_id, NULLIF(lower(trim(email)), '') AS person FROM app_users),
i AS (SELECT date, unnest(invitations) AS i FROM b),
g AS (SELECT DISTINCT date, lower(trim(i.email)) AS person, lower(i.role) AS role FROM i WHERE i.state = 'accepted' AND trim(i.email) <> ''),
o AS (SELECT DISTINCT date, person FROM b JOIN a ON owner_id = user_id WHERE person IS NOT NULL),
c AS (SELECT date, count(DISTINCT person) AS guests, count(DISTINCT person) FILTER (WHERE role IN ('bridesmaid', 'maid of honor')) AS attendants,
        count(DISTINCT person) FILTER (WHERE person IN (SELECT person FROM a WHERE person IS NOT NULL)) AS registered,
        count(DISTINCT person) FILTER (WHERE (date, person) NOT IN (SELECT (date, person) FROM o)) AS others FROM g GROUP BY 1),
d AS (SELECT date, count(*) AS boards, count(DISTINCT owner_id) AS owners, sum(len(items)) AS items FROM b GROUP BY 1)
SELECT date, boards, owners, coalesce(guests, 0) AS guests, coalesce(attendants, 0) AS attendants, coalesce(registered, 0) AS registered,
  owners + coalesce(others, 0) AS people, items FROM d LEFT JOIN c USING (date)"""

DAILY_SALES_SPLIT = "WITH" + SOLD_LINES_CTE + "," + SHIP_CTE + """,
r AS (SELECT line_id, count(refund_amount) > 0 AS refunded, count(acceptance_status) > 0 AS requested FROM returns GROUP BY 1),
x AS (SELECT order_date, quantity, (price + (total - ps) / n) * fx AS usd, coalesce(upper(trim(style_number)), 'Unknown') AS style,
        CASE WHEN state = 'canceled' THEN 'Canceled' WHEN refunded THEN 'Returned' WHEN requested THEN 'Refund Requested'
          WHEN ship_date IS NOT NULL THEN 'Shipped' ELSE 'Paid' END AS status
      FROM sl LEFT JOIN r USING (line_id) LEFT JOIN sh USING (order_id) LEFT JOIN products USING (product_id))
SELECT order_date, 'status' AS dimension, status AS value, sum(quantity) AS units, sum(usd) AS sales_usd FROM x GROUP BY ALL
UNION ALL SELECT order_date, 'style', style, sum(quantity), sum(usd) FROM x GROUP BY ALL"""

CUSTOM_COLOUR_RATE_MONTHLY = """
WITH x AS (SELECT strftime(o.completed_at, '%Y-%m') AS month, o.currency, price * quantity AS v,
             coalesce(lower(trim(color)) IN ('sage', 'dusty blue', 'lilac', 'mocha'), false) AS custom
           FROM order_lines JOIN shop_orders o USING (order_id)
           WHERE o.completed_at IS NOT NULL AND state = 'complete' AND payment_state = 'paid' AND shipment_state = 'shipped')
SELECT month, currency, sum(v) AS value, coalesce(sum(v) FILTER (WHERE custom), 0) AS custom_value, custom_value / NULLIF(sum(v), 0)::DOUBLE AS rate
FROM x GROUP BY month, currency"""

CUSTOMIZATION_REVENUE_MONTHLY = f"""
WITH x AS (SELECT strftime(timezone('America/Los_Angeles', o.completed_at AT TIME ZONE 'UTC'), '%Y-%m') AS month, price * quantity AS sales,
             CASE WHEN upper(o.currency) = 'AUD' THEN 0.74 ELSE 1 END AS fx,
             list_transform(list_distinct(regexp_extract_all(coalesce(customization_value_ids, ''), '[0-9]+')), lambda i: 5 * (i::BIGINT % 4)) AS p
           FROM order_lines JOIN (SELECT * FROM shop_orders WHERE {PURCHASED}) o USING (order_id)),
y AS (SELECT *, CASE WHEN len(p) = 0 THEN 'None' WHEN list_max(p) > 0 THEN 'Paid' ELSE 'Free' END AS kind FROM x)
SELECT month, kind, count(*) AS lines, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share,
  sum(coalesce(list_sum(p), 0) * fx) AS extras_usd, sum(sales * fx) AS sales_usd FROM y GROUP BY month, kind"""

SIZE_SURVEY_COMPARISON = "WITH" + SOLD_LINES_CTE + """,
x AS (SELECT customer, regexp_extract(trim(size), '^US([0-9]+)/', 1)::INT AS us_size FROM sl
      WHERE trim(size) IN (SELECT 'US' || n || '/AU' || n + 4 FROM range(0, 23, 2) t(n))),
y AS (SELECT 'Customers' AS sample, us_size FROM x
      UNION ALL SELECT 'Survey', us_size FROM x WHERE customer IN (SELECT lower(trim(email)) FROM survey_responses WHERE email IS NOT NULL)),
s AS (SELECT sample, count(*) AS n, avg(us_size) AS mean_size, median(us_size) AS median_size FROM y GROUP BY 1)
SELECT sample, us_size, count(*) AS entries, count(*) / any_value(n) AS share, any_value(mean_size) AS mean_size, any_value(median_size) AS median_size
FROM y JOIN s USING (sample) GROUP BY sample, us_size"""

SUBSCRIBER_RETENTION = "WITH" + SOLD_ORDERS_CTE + """,
f AS (SELECT customer, min(order_date) AS first FROM so WHERE customer IS NOT NULL GROUP BY 1),
l AS (SELECT lower(trim(email)) AS customer, min(answered_at)::DATE AS gone FROM survey_responses WHERE score <= 6 GROUP BY 1)
SELECT month(first) AS month, count(*) AS customers, count(gone) AS lost, (count(*) - count(gone)) / count(*) AS retained_share,
  median(gone - first) AS median_days FROM f LEFT JOIN l USING (customer) GROUP BY 1"""

MAKE_TIME_VS_SCORE = f"""
WITH s AS (SELECT order_id, max(shipped_at) AS sent FROM shipments WHERE state = 'shipped' AND shipped_at IS NOT NULL GROUP BY 1),
o AS (SELECT lower(trim(email)) AS customer, order_id, sent, sent::DATE - completed_at::DATE AS days FROM shop_orders JOIN s USING (order_id)
      WHERE {PURCHASED} AND trim(email) <> ''),
r AS (SELECT year(answered_at) AS year, response_id, score, arg_max(days, (sent, order_id)) AS days
      FROM survey_responses JOIN o ON lower(trim(email)) = customer AND sent <= answered_at WHERE score IS NOT NULL GROUP BY ALL),
k AS (SELECT *, rank() OVER (PARTITION BY year ORDER BY days) + (count(*) OVER (PARTITION BY year, days) - 1) / 2 AS a,
        rank() OVER (PARTITION BY year ORDER BY score) + (count(*) OVER (PARTITION BY year, score) - 1) / 2 AS b FROM r)
SELECT year, count(*) AS responses, avg(days) AS mean_days, corr(a, b) AS correlation FROM k GROUP BY 1"""

COHORT_PLAN_SCORECARD = f"""
WITH t AS (SELECT *, lower(concat(coalesce(utm_source, ''), ' ', coalesce(utm_medium, ''), ' ', coalesce(utm_campaign, ''))) AS w FROM touches),
l AS (SELECT *, CASE WHEN regexp_matches(w, 'formal|prom') THEN 'Prom' WHEN regexp_matches(w, 'bridal party|bridal_party|bridesmaid') THEN 'Bridesmaid'
               WHEN regexp_matches(w, 'contemporary|cocktail|wedding guest|wedding_guest') THEN 'Contemporary'
               WHEN regexp_matches(w, 'wedding|bridal') THEN 'Bridal' END AS label FROM t),
p AS (SELECT *, year(timezone('America/Los_Angeles', completed_at AT TIME ZONE 'UTC')) AS y FROM shop_orders WHERE {PURCHASED}),
m AS (SELECT p.order_id, label, l.created_at, touch_id FROM p JOIN l ON l.order_id = p.order_id AND touch_type = 'order' WHERE label IS NOT NULL
      UNION ALL SELECT p.order_id, label, l.created_at, touch_id FROM p JOIN l ON l.user_id = p.user_id AND touch_type = 'visit' WHERE label IS NOT NULL),
c AS (SELECT order_id, arg_min(label, (created_at, touch_id)) AS cohort FROM m GROUP BY 1),
g AS (SELECT coalesce(cohort, 'Not Assigned') AS cohort, y, lower(trim(email)) AS customer, item_total * CASE WHEN upper(currency) = 'AUD' THEN 0.74 ELSE 1 END AS usd
      FROM p LEFT JOIN c USING (order_id)),
s AS (SELECT cohort, count(*) FILTER (WHERE y = 2018) AS orders, count(DISTINCT NULLIF(customer, '')) FILTER (WHERE y = 2018) AS customers,
        sum(usd) FILTER (WHERE y = 2018) AS gross_usd, coalesce(sum(usd) FILTER (WHERE y = 2017), 0) AS before FROM g GROUP BY 1),
x AS (SELECT *, before / sum(before) OVER () * (SELECT sum(gross_usd) FROM budgets WHERE month LIKE '2018-%')::DOUBLE AS plan_usd FROM s)
SELECT cohort, orders, customers, gross_usd, plan_usd, gross_usd / NULLIF(plan_usd, 0) AS plan_share FROM x WHERE orders > 0"""

ACCEPTED_SALES_FACT = "WITH" + SOLD_LINES_CTE + "," + SHIP_CTE + "," + REQ_CTE + """,
p AS (SELECT order_id, sum(amount) AS paid FROM payments WHERE state = 'completed' GROUP BY 1)
SELECT line_id, order_id, product_id, order_date, ship_date, (price + (item_total - ps) / n) * fx AS gross_usd, (price + (total - ps) / n) * fx AS sales_usd,
  20 / n + CASE WHEN line_id IN (SELECT line_id FROM req) THEN 5 ELSE 0 END AS shipping_usd
FROM sl LEFT JOIN sh USING (order_id) LEFT JOIN p USING (order_id)
WHERE customer IS NOT NULL AND item_total <> 0 AND adjustment_total::DOUBLE / item_total::DOUBLE BETWEEN -0.9 AND 1 AND paid <> 0"""

AD_SPEND_TRAFFIC = r"""
WITH a AS (SELECT *, replace(replace(impressions, '"', ''), ',', '')::BIGINT AS seen FROM ad_insights),
d AS (SELECT ad_id, date_start AS date, sum(reach) AS reach, sum(seen) AS impressions, coalesce(sum(clicks), 0) AS clicks, sum(spend) AS spend
      FROM a WHERE reach > 0 AND seen > 0 GROUP BY ALL),
n AS (SELECT DISTINCT ad_id, unnest(string_split(string_split(ad_name, '_')[15], '-')[1:7]) AS piece FROM ad_insights),
p AS (SELECT DISTINCT ad_id, piece::BIGINT AS product_id FROM n WHERE regexp_full_match(piece, '[0-9]+')),
t AS (SELECT DISTINCT touch_id, touch_type, created_at::DATE AS date, TRY_CAST(regexp_extract(landing_path, '-([0-9]+)$', 1) AS BIGINT) AS product_id FROM touches),
v AS (SELECT ad_id, date, count(*) FILTER (WHERE touch_type = 'visit') AS visits, count(*) FILTER (WHERE touch_type = 'order') AS orders
      FROM p JOIN t USING (product_id) GROUP BY ALL)
SELECT *, spend::DOUBLE / NULLIF(visits, 0) AS spend_per_visit FROM d JOIN v USING (ad_id, date)"""

REFERENCE_SQL.update({
    "event_lead_times": EVENT_LEAD_TIMES,
    "chat_engagement": CHAT_ENGAGEMENT,
    "app_signups_timeline": APP_SIGNUPS_TIMELINE,
    "board_activity_daily": BOARD_ACTIVITY_DAILY,
    "daily_sales_split": DAILY_SALES_SPLIT,
    "custom_colour_rate_monthly": CUSTOM_COLOUR_RATE_MONTHLY,
    "customization_revenue_monthly": CUSTOMIZATION_REVENUE_MONTHLY,
    "size_survey_comparison": SIZE_SURVEY_COMPARISON,
    "subscriber_retention": SUBSCRIBER_RETENTION,
    "make_time_vs_score": MAKE_TIME_VS_SCORE,
    "cohort_plan_scorecard": COHORT_PLAN_SCORECARD,
    "accepted_sales_fact": ACCEPTED_SALES_FACT,
    "ad_spend_traffic": AD_SPEND_TRAFFIC,
})

STYLE_TIER_STATS = "WITH r AS (" + QUARTERLY_STYLE_RANKS + """)
SELECT quarter, decile, count(*) AS styles, sum(net_units) AS net_units, max(net_units) AS best, min(net_units) AS worst,
  avg(net_units) AS mean, stddev_samp(net_units) AS sd, quantile_cont(net_units, 0.25) AS q1,
  quantile_cont(net_units, 0.5) AS median, quantile_cont(net_units, 0.75) AS q3,
  CAST(sum(net_units) AS DOUBLE) / NULLIF(sum(sum(net_units)) OVER (PARTITION BY quarter), 0) AS share
FROM r GROUP BY quarter, decile"""

MAKE_TIME_CURVE = "WITH" + SOLD_LINES_CTE + "," + SHIP_CTE + """,
g AS (SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
        CAST(median(date_diff('day', order_date, sh.ship_date)) AS DOUBLE) AS median_days, sum(quantity) AS units
      FROM sl JOIN sh USING (order_id) WHERE confirmed GROUP BY 1, 2),
b AS (SELECT g.*, (SELECT sum(p.units) FROM g p WHERE p.product_id = g.product_id
                   AND p.month = CAST(g.month - INTERVAL 1 MONTH AS DATE)) AS prev_units,
        coalesce((SELECT sum(p.units) FROM g p WHERE p.product_id = g.product_id AND p.month < g.month), 0) AS made_before
      FROM g)
SELECT *, CASE WHEN coalesce(prev_units, 0) < 25 THEN '<25' WHEN prev_units <= 50 THEN '25-50' ELSE '>50' END AS prev_units_band,
  CASE WHEN made_before = 0 THEN '0' WHEN made_before <= 10 THEN '1-10' WHEN made_before <= 25 THEN '11-25'
       WHEN made_before <= 50 THEN '26-50' ELSE '>50' END AS made_before_band
FROM b"""

COHORT_ORDER_MIX = "WITH c AS (" + COHORT_ASSIGNMENT + """)
SELECT strftime(o.completed_at, '%Y-%m') AS month, cohort, count(*) AS orders,
  count(*) / CAST(sum(count(*)) OVER (PARTITION BY strftime(o.completed_at, '%Y-%m')) AS DOUBLE) AS share
FROM shop_orders o JOIN c USING (order_id)
WHERE o.completed_at IS NOT NULL AND o.state IN ('complete', 'awaiting_return', 'returned')
  AND cohort <> 'Not Assigned' GROUP BY 1, 2"""

SEGMENT_CONVERSION = """
WITH t AS (SELECT DISTINCT ON (touch_id) touch_type, strftime(created_at, '%Y-%m') AS month,
             lower(concat_ws(' ', coalesce(utm_source, ''), coalesce(utm_medium, ''), coalesce(utm_campaign, ''))) AS x
           FROM touches),
s AS (SELECT *, 'Bridal' AS segment FROM t WHERE regexp_matches(x, 'bridal|wedding|bride')
        AND NOT regexp_matches(x, 'guest|bridesmaid|bridal.party')
      UNION ALL SELECT *, 'Bridesmaid' FROM t WHERE regexp_matches(x, 'bridesmaid|bridal.party')
      UNION ALL SELECT *, 'Prom' FROM t WHERE x LIKE '%prom%' OR x LIKE '%formal%'
      UNION ALL SELECT *, 'Paid social' FROM t WHERE regexp_matches(x, 'paid_social|facebook|instagram|tiktok|fb')
      UNION ALL SELECT *, 'Search' FROM t WHERE regexp_matches(x, 'cpc|google|bing'))
SELECT month, segment, count(*) AS touches, count(*) FILTER (WHERE touch_type = 'order') AS order_touches,
  count(*) FILTER (WHERE touch_type = 'order') / CAST(count(*) AS DOUBLE) AS order_rate
FROM s GROUP BY 1, 2"""

MONTHLY_REPEAT_RATE = "WITH e AS (" + ENGAGEMENT_LEVELS + ")," + SOLD_LINES_CTE + "," + SHIP_CTE + """,
f AS (SELECT customer, arg_min(order_id, (completed_at, order_id)) AS first_id FROM so WHERE customer IS NOT NULL GROUP BY 1),
x AS (SELECT strftime(sh.ship_date, '%Y-%m') AS ship_month, sl.customer, sl.order_id, e.level, sl.order_id <> f.first_id AS later,
        CAST(price * quantity * fx AS DOUBLE) AS usd
      FROM sl JOIN sh USING (order_id) JOIN f ON f.customer = sl.customer LEFT JOIN e ON e.customer = sl.customer WHERE confirmed)
SELECT ship_month, coalesce(sum(usd) FILTER (WHERE level = 'new'), 0) AS new_usd,
  coalesce(sum(usd) FILTER (WHERE level = 'repeat'), 0) AS repeat_usd,
  coalesce(sum(usd) FILTER (WHERE level = 'recent repeat'), 0) AS recent_repeat_usd,
  count(DISTINCT customer) AS customers, count(DISTINCT customer) FILTER (WHERE level <> 'new') AS ever_repeat,
  count(DISTINCT order_id) FILTER (WHERE later) AS later_orders, count(DISTINCT customer) FILTER (WHERE later) AS later_customers,
  count(DISTINCT customer) FILTER (WHERE level <> 'new') / CAST(count(DISTINCT customer) AS DOUBLE) AS ever_repeat_share
FROM x GROUP BY 1"""

RETURN_DETAILS = "WITH" + SHIP_CTE + ", l AS (" + RETURN_REASON_LABELS + """)
SELECT r.return_id, r.line_id, n.order_id, o.number, n.product_id, n.size,
  regexp_matches(coalesce(n.customization_value_ids, ''), '[1-9]') AS customized,
  lower(trim(r.requested_action)) AS requested_action, r.acceptance_status, l.reason,
  CAST(n.price AS DOUBLE) * CASE WHEN upper(n.currency) = 'AUD' THEN 0.74 ELSE 1 END AS price_usd,
  r.refund_amount / 100.0 * CASE WHEN upper(r.order_paid_currency) = 'AUD' THEN 0.74 ELSE 1 END AS refund_usd,
  CAST(o.completed_at AS DATE) AS ordered_on, sh.ship_date AS shipped_on,
  CAST(r.requested_at AS DATE) AS requested_on, CAST(r.refunded_at AS DATE) AS refunded_on
FROM returns r JOIN l USING (return_id) LEFT JOIN order_lines n ON n.line_id = r.line_id
LEFT JOIN shop_orders o ON o.order_id = n.order_id LEFT JOIN sh ON sh.order_id = n.order_id
WHERE r.acceptance_status IS NOT NULL"""

REFERENCE_SQL.update({
    "style_tier_stats": STYLE_TIER_STATS,
    "make_time_curve": MAKE_TIME_CURVE,
    "cohort_order_mix": COHORT_ORDER_MIX,
    "segment_conversion": SEGMENT_CONVERSION,
    "monthly_repeat_rate": MONTHLY_REPEAT_RATE,
    "return_details": RETURN_DETAILS,
})
