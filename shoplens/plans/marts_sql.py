"""The same results stated in SQL (DuckDB dialect), used to test the Spark plans of the marts.

Each constant computes one mart from the raw tables registered as views
under their own names. Money is cast through its shortest decimal text,
as the staging operators do, and every mean divides an exact decimal sum
once as a double so that both engines round identically.
"""

STAGED = """
WITH so AS (
  SELECT order_id, customer_id, CAST(order_date AS TIMESTAMP) AS order_date, status,
         CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10,2)) AS total_amount
  FROM shop_orders),
si AS (
  SELECT item_id, order_id, product_id, CAST(quantity AS INTEGER) AS quantity,
         CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) AS unit_price,
         CAST(CAST(total_price AS VARCHAR) AS DECIMAL(10,2)) AS total_price
  FROM order_lines),
sp AS (
  SELECT product_id, product_name, category,
         CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price
  FROM products),
se AS (
  SELECT event_id, customer_id, event_type, page, CAST("timestamp" AS TIMESTAMP) AS "timestamp",
         product_id, CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price
  FROM web_events),
jl AS (
  SELECT o.order_id, o.customer_id, o.order_date, i.product_id, i.quantity, i.unit_price,
         CAST(CAST(i.quantity AS DECIMAL(10,0)) * i.unit_price AS DECIMAL(21,2)) AS line_total
  FROM so o JOIN si i ON o.order_id = i.order_id),
el AS (
  SELECT i.order_id, i.product_id, p.category, p.price AS product_price, i.quantity,
         i.unit_price, i.total_price, o.customer_id, o.order_date
  FROM si i LEFT JOIN sp p ON i.product_id = p.product_id
            LEFT JOIN so o ON i.order_id = o.order_id),
cc AS (
  SELECT customer_id, MIN(order_date) AS first_order_date,
         CAST(date_trunc('month', MIN(order_date)) AS TIMESTAMP) AS cohort_month
  FROM so GROUP BY customer_id),
rm AS (
  SELECT customer_id, MAX(order_date) AS last_order_date,
         COUNT(DISTINCT order_id) AS frequency,
         CAST(SUM(total_price) AS DECIMAL(20,2)) AS monetary
  FROM el GROUP BY customer_id),
rs AS (
  SELECT customer_id,
    CAST(ntile(5) OVER (ORDER BY last_order_date DESC NULLS FIRST, customer_id ASC NULLS LAST) AS INTEGER) AS recency,
    CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS LAST, customer_id ASC NULLS LAST) AS INTEGER) AS frequency,
    CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS LAST, customer_id ASC NULLS LAST) AS INTEGER) AS monetary
  FROM rm),
rs_high AS (
  SELECT customer_id,
    CAST(ntile(5) OVER (ORDER BY last_order_date ASC NULLS FIRST, customer_id ASC NULLS LAST) AS INTEGER) AS recency,
    CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS LAST, customer_id ASC NULLS LAST) AS INTEGER) AS frequency,
    CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS LAST, customer_id ASC NULLS LAST) AS INTEGER) AS monetary
  FROM rm),
pr AS (
  SELECT product_id, CAST(SUM(total_price) AS DECIMAL(20,2)) AS revenue FROM el GROUP BY product_id),
cum AS (
  SELECT product_id, revenue,
    CAST(SUM(revenue) OVER (ORDER BY revenue DESC NULLS FIRST
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(30,2)) AS cumulative_revenue,
    CAST(SUM(revenue) OVER () AS DECIMAL(30,2)) AS total_revenue
  FROM pr),
mr AS (
  SELECT CAST(date_trunc('month', order_date) AS TIMESTAMP) AS month,
         CAST(SUM(total_price) AS DECIMAL(20,2)) AS revenue
  FROM el GROUP BY 1),
rec AS (
  SELECT customer_id,
    CAST(trunc((epoch_us(TIMESTAMP '2026-01-01') - epoch_us(MAX(order_date))) / 86400000000.0) AS BIGINT)
      AS recency_days
  FROM so GROUP BY customer_id),
lf AS (
  SELECT customer_id, COUNT(DISTINCT order_id) AS total_orders,
         CAST(SUM(total_price) AS DOUBLE) / NULLIF(COUNT(total_price), 0) AS avg_order_value,
         CAST(SUM(total_price) AS DECIMAL(20,2)) AS lifetime_value,
         MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
  FROM el GROUP BY customer_id),
lfm AS (
  SELECT lf.*,
    CAST(trunc((epoch_us(last_order_date) - epoch_us(first_order_date)) / 86400000000.0) AS BIGINT)
      AS customer_lifetime_days,
    rec.recency_days,
    12 * (year(last_order_date) - year(first_order_date)) + month(last_order_date) - month(first_order_date)
      - CASE WHEN strftime(last_order_date, '%d%H%M%S%f') < strftime(first_order_date, '%d%H%M%S%f')
             THEN 1 ELSE 0 END AS m
  FROM lf LEFT JOIN rec ON lf.customer_id = rec.customer_id)
"""

SEGMENT_CASE = """
  CASE WHEN recency = 5 AND frequency >= 4 AND monetary >= 4 THEN 'Champions'
       WHEN recency >= 4 AND frequency >= 3 AND monetary >= 3 THEN 'Loyal'
       WHEN recency = 5 AND frequency <= 2 AND monetary <= 2 THEN 'New Loyal'
       WHEN recency = 4 AND frequency <= 2 AND monetary <= 2 THEN 'Promising'
       WHEN recency = 3 AND frequency >= 3 AND monetary >= 3 THEN 'Need Attention'
       WHEN recency <= 2 AND frequency <= 2 AND monetary <= 2 THEN 'At Risk'
       ELSE 'Other' END
"""

STAGE_ORDERS_SQL = STAGED + "SELECT * FROM so"
STAGE_ORDER_ITEMS_SQL = STAGED + "SELECT * FROM si"
STAGE_PRODUCTS_SQL = STAGED + "SELECT * FROM sp"
STAGE_EVENTS_SQL = STAGED + "SELECT * FROM se"
STAGE_CUSTOMERS_SQL = """
SELECT customer_id, email, CAST(signup_date AS TIMESTAMP) AS signup_date, country, city,
       CAST(age AS INTEGER) AS age
FROM shop_customers"""
ORDER_LINES_JOINED_SQL = STAGED + "SELECT * FROM jl"
ENRICHED_LINES_SQL = STAGED + "SELECT * FROM el"

SALES_FACT_SQL = STAGED + """
SELECT order_id, customer_id, order_date, CAST(SUM(line_total) AS DECIMAL(31,2)) AS total_revenue,
       COUNT(DISTINCT product_id) AS unique_products
FROM jl GROUP BY order_id, customer_id, order_date"""

CUSTOMER_DIMENSION_SQL = STAGED + """
SELECT customer_id, MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
       COUNT(DISTINCT order_id) AS total_orders, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS lifetime_value
FROM so GROUP BY customer_id"""

DAILY_SALES_KPI_SQL = STAGED + """
SELECT CAST(date_trunc('day', order_date) AS TIMESTAMP) AS sales_day,
       COUNT(DISTINCT order_id) AS orders_count,
       CAST(SUM(line_total) AS DECIMAL(31,2)) AS revenue,
       CAST(SUM(line_total) AS DOUBLE) / NULLIF(CAST(COUNT(line_total) AS DOUBLE), 0) AS avg_order_value
FROM jl GROUP BY 1 ORDER BY 1 NULLS LAST"""

DAILY_SALES_KPI_PER_ORDER_SQL = STAGED + """
SELECT CAST(date_trunc('day', order_date) AS TIMESTAMP) AS sales_day,
       COUNT(DISTINCT order_id) AS orders_count,
       CAST(SUM(line_total) AS DECIMAL(31,2)) AS revenue,
       CAST(SUM(line_total) AS DOUBLE) / NULLIF(CAST(COUNT(DISTINCT order_id) AS DOUBLE), 0) AS avg_order_value
FROM jl GROUP BY 1 ORDER BY 1 NULLS LAST"""

CATEGORY_MONTHLY_REVENUE_SQL = STAGED + """
SELECT category, CAST(date_trunc('month', order_date) AS TIMESTAMP) AS month,
       CAST(SUM(total_price) AS DECIMAL(20,2)) AS revenue, CAST(SUM(quantity) AS BIGINT) AS units,
       COUNT(*) AS lines
FROM el GROUP BY 1, 2"""

CUSTOMER_COHORTS_SQL = STAGED + "SELECT * FROM cc"

COHORT_SIZES_SQL = STAGED + """
SELECT cohort_month, COUNT(DISTINCT customer_id) AS cohort_size FROM cc GROUP BY cohort_month"""

COHORT_RETENTION_SQL = STAGED + """
, cs AS (SELECT cohort_month, COUNT(DISTINCT customer_id) AS cohort_size FROM cc GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_trunc('month', o.order_date) AS TIMESTAMP) AS order_month,
       COUNT(DISTINCT o.customer_id) AS active, s.cohort_size,
       CAST(COUNT(DISTINCT o.customer_id) AS DOUBLE) / CAST(s.cohort_size AS DOUBLE) * 100 AS retention_rate
FROM so o JOIN cc c ON o.customer_id = c.customer_id
          JOIN cs s ON c.cohort_month = s.cohort_month
GROUP BY c.cohort_month, 2, s.cohort_size
ORDER BY 1, 2 NULLS LAST"""

FUNNEL_STEPS_SQL = STAGED + """
SELECT customer_id,
       MAX(CASE WHEN event_type = 'view' THEN "timestamp" END) AS view_time,
       MAX(CASE WHEN event_type = 'add_to_cart' THEN "timestamp" END) AS cart_time,
       MAX(CASE WHEN event_type = 'purchase' THEN "timestamp" END) AS purchase_time
FROM se GROUP BY customer_id"""

CONVERSION_FUNNEL_SQL = STAGED + """
, fs AS (
  SELECT customer_id,
         MAX(CASE WHEN event_type = 'view' THEN "timestamp" END) AS view_time,
         MAX(CASE WHEN event_type = 'add_to_cart' THEN "timestamp" END) AS cart_time,
         MAX(CASE WHEN event_type = 'purchase' THEN "timestamp" END) AS purchase_time
  FROM se GROUP BY customer_id),
c AS (
  SELECT COUNT(*) AS total_customers, COUNT(view_time) AS views, COUNT(cart_time) AS carts,
         COUNT(purchase_time) AS purchases
  FROM fs WHERE customer_id IS NOT NULL)
SELECT total_customers, views, carts, purchases,
       CAST(carts AS DOUBLE) / NULLIF(CAST(total_customers AS DOUBLE), 0) * 100 AS view_to_cart_rate,
       CAST(purchases AS DOUBLE) / NULLIF(CAST(carts AS DOUBLE), 0) * 100 AS cart_to_purchase_rate
FROM c"""

RFM_METRICS_SQL = STAGED + "SELECT * FROM rm"
RFM_SCORES_SQL = STAGED + "SELECT * FROM rs"
RFM_SEGMENTS_SQL = STAGED + f"""
SELECT customer_id, recency, frequency, monetary, recency + frequency + monetary AS total_rfm,
       {SEGMENT_CASE} AS segment
FROM rs"""
RFM_SEGMENTS_RECENT_HIGH_SQL = STAGED + f"""
SELECT customer_id, recency, frequency, monetary, recency + frequency + monetary AS total_rfm,
       {SEGMENT_CASE} AS segment
FROM rs_high"""

SEGMENT_SUMMARY_SQL = STAGED + f"""
, seg AS (SELECT customer_id, {SEGMENT_CASE} AS segment FROM rs)
SELECT seg.segment, COUNT(*) AS customers, CAST(SUM(rm.frequency) AS BIGINT) AS orders,
       CAST(SUM(rm.monetary) AS DECIMAL(30,2)) AS monetary,
       CAST(SUM(rm.monetary) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS avg_monetary
FROM seg JOIN rm ON seg.customer_id IS NOT DISTINCT FROM rm.customer_id
GROUP BY seg.segment"""

PRODUCT_REVENUE_SQL = STAGED + "SELECT * FROM pr"

CUMULATIVE_SHARE_SQL = STAGED + """
SELECT product_id, revenue, cumulative_revenue, total_revenue,
       CAST(cumulative_revenue AS DOUBLE) / NULLIF(CAST(total_revenue AS DOUBLE), 0) * 100 AS cumulative_percent
FROM cum"""

ABC_ANALYSIS_SQL = STAGED + """
, pct AS (
  SELECT product_id, revenue,
         CAST(cumulative_revenue AS DOUBLE) / NULLIF(CAST(total_revenue AS DOUBLE), 0) * 100 AS cumulative_percent
  FROM cum)
SELECT product_id, revenue, cumulative_percent,
       CASE WHEN cumulative_percent <= 80 THEN 'A' WHEN cumulative_percent <= 95 THEN 'B' ELSE 'C' END AS abc_class
FROM pct"""

ABC_CLASS_SUMMARY_SQL = STAGED + """
, cls AS (
  SELECT product_id, revenue,
    CASE WHEN CAST(cumulative_revenue AS DOUBLE) / NULLIF(CAST(total_revenue AS DOUBLE), 0) * 100 <= 80 THEN 'A'
         WHEN CAST(cumulative_revenue AS DOUBLE) / NULLIF(CAST(total_revenue AS DOUBLE), 0) * 100 <= 95 THEN 'B'
         ELSE 'C' END AS abc_class
  FROM cum),
tot AS (SELECT SUM(revenue) AS total FROM pr)
SELECT abc_class, COUNT(*) AS products, CAST(SUM(revenue) AS DECIMAL(30,2)) AS revenue,
       CAST(SUM(revenue) AS DOUBLE) / NULLIF(CAST(MAX(tot.total) AS DOUBLE), 0) * 100 AS revenue_percent
FROM cls, tot GROUP BY abc_class"""

MONTHLY_REVENUE_SQL = STAGED + "SELECT * FROM mr"

SALES_DYNAMICS_SQL = STAGED + """
, lagged AS (
  SELECT month, revenue,
         LAG(revenue, 1) OVER (ORDER BY month ASC NULLS LAST) AS prev_month_revenue,
         LAG(revenue, 12) OVER (ORDER BY month ASC NULLS LAST) AS prev_year_revenue
  FROM mr)
SELECT month, revenue, prev_month_revenue, prev_year_revenue,
  (CAST(revenue AS DOUBLE) - CAST(prev_month_revenue AS DOUBLE))
    / NULLIF(CAST(prev_month_revenue AS DOUBLE), 0) * 100 AS mom_growth,
  (CAST(revenue AS DOUBLE) - CAST(prev_year_revenue AS DOUBLE))
    / NULLIF(CAST(prev_year_revenue AS DOUBLE), 0) * 100 AS yoy_growth
FROM lagged ORDER BY month ASC NULLS LAST"""

SALES_DYNAMICS_CALENDAR_SQL = STAGED + """
, joined AS (
  SELECT m.month, m.revenue, p.revenue AS prev_month_revenue, y.revenue AS prev_year_revenue
  FROM mr m
  LEFT JOIN mr p ON p.month = m.month - INTERVAL 1 MONTH
  LEFT JOIN mr y ON y.month = m.month - INTERVAL 12 MONTH)
SELECT month, revenue, prev_month_revenue, prev_year_revenue,
  (CAST(revenue AS DOUBLE) - CAST(prev_month_revenue AS DOUBLE))
    / NULLIF(CAST(prev_month_revenue AS DOUBLE), 0) * 100 AS mom_growth,
  (CAST(revenue AS DOUBLE) - CAST(prev_year_revenue AS DOUBLE))
    / NULLIF(CAST(prev_year_revenue AS DOUBLE), 0) * 100 AS yoy_growth
FROM joined ORDER BY month ASC NULLS LAST"""

CUSTOMER_RECENCY_SQL = STAGED + "SELECT * FROM rec"

LTV_FEATURES_SQL = STAGED + """
SELECT customer_id, total_orders, avg_order_value, lifetime_value, first_order_date, last_order_date,
       customer_lifetime_days, recency_days, CAST(m % 12 + 1 AS INTEGER) AS active_months
FROM lfm"""

LTV_FEATURES_UNWRAPPED_SQL = STAGED + """
SELECT customer_id, total_orders, avg_order_value, lifetime_value, first_order_date, last_order_date,
       customer_lifetime_days, recency_days, CAST(m + 1 AS INTEGER) AS active_months
FROM lfm"""

CUSTOMER_360_SQL = STAGED + f"""
, ids AS (SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL),
dim AS (SELECT customer_id, COUNT(DISTINCT order_id) AS total_orders,
               CAST(SUM(total_amount) AS DECIMAL(20,2)) AS lifetime_value FROM so GROUP BY customer_id),
seg AS (SELECT customer_id, {SEGMENT_CASE} AS segment FROM rs),
fs AS (SELECT customer_id,
              MAX(CASE WHEN event_type = 'view' THEN "timestamp" END) AS view_time,
              MAX(CASE WHEN event_type = 'purchase' THEN "timestamp" END) AS purchase_time
       FROM se GROUP BY customer_id)
SELECT ids.customer_id, dim.total_orders, dim.lifetime_value, lf.lifetime_value AS line_value,
       rec.recency_days, seg.segment, fs.view_time AS last_view_time, fs.purchase_time AS last_purchase_time
FROM ids
LEFT JOIN dim ON ids.customer_id = dim.customer_id
LEFT JOIN lf ON ids.customer_id = lf.customer_id
LEFT JOIN rec ON ids.customer_id = rec.customer_id
LEFT JOIN seg ON ids.customer_id = seg.customer_id
LEFT JOIN fs ON ids.customer_id = fs.customer_id"""

ORDER_TOTAL_RECONCILIATION_SQL = STAGED + """
, hdr AS (
  SELECT order_id, CAST(CAST(arg_max_null(total_amount, loaded_at) AS VARCHAR) AS DECIMAL(10,2)) AS header_total
  FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
dl AS (SELECT DISTINCT ON (item_id) * FROM si WHERE order_id IS NOT NULL),
ls AS (
  SELECT order_id, COUNT(*) AS line_count,
         CAST(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS DECIMAL(31,2)) AS lines_total
  FROM dl GROUP BY order_id)
SELECT h.order_id, h.header_total, COALESCE(ls.line_count, 0) AS line_count, ls.lines_total,
       CAST(h.header_total - ls.lines_total AS DECIMAL(32,2)) AS difference,
       abs(h.header_total - ls.lines_total) <= 0.01 AS matched
FROM hdr h LEFT JOIN ls ON h.order_id = ls.order_id"""

ORPHAN_ORDER_LINES_SQL = """
WITH l AS (SELECT DISTINCT item_id, order_id, product_id FROM order_lines),
f AS (
  SELECT item_id, order_id, product_id,
         order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
           AS missing_order,
         product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
           AS missing_product
  FROM l)
SELECT * FROM f WHERE missing_order OR missing_product"""

REVENUE_BY_COUNTRY_MONTHLY_SQL = STAGED + """, homes AS (
  SELECT customer_id, MIN(NULLIF(TRIM(LOWER(country), ' '), '')) AS country FROM shop_customers GROUP BY customer_id)
SELECT country, CAST(date_trunc('month', order_date) AS TIMESTAMP) AS month, CAST(SUM(total_price) AS DECIMAL(20,2)) AS revenue
FROM el LEFT JOIN homes USING (customer_id) GROUP BY ALL"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
c AS (SELECT product_id, COUNT(*) AS orders FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, ca.orders AS orders_a, cb.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM b) / (CAST(ca.orders AS DOUBLE) * cb.orders) AS lift
FROM p JOIN c ca ON product_a = ca.product_id JOIN c cb ON product_b = cb.product_id"""

WEB_SESSIONS_SQL = """
WITH e AS (SELECT * FROM web_events QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
gaps AS (SELECT *, "timestamp" - LAG("timestamp") OVER (PARTITION BY customer_id ORDER BY "timestamp") > INTERVAL 30 MINUTE AS gap
         FROM e WHERE customer_id IS NOT NULL),
numbered AS (SELECT *, COUNT(*) FILTER (gap) OVER (
    PARTITION BY customer_id ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS session FROM gaps)
SELECT customer_id, MIN("timestamp") AS session_start, MAX("timestamp") AS session_end, COUNT(*) AS events,
       COUNT(*) FILTER (event_type = 'view') AS views, COUNT(*) FILTER (event_type = 'add_to_cart') AS carts,
       COUNT(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY customer_id, session"""


def _whole_features(name: str, as_of: str) -> str:
    """The lifetime-value features known at ``as_of`` as whole numbers, one row per value."""
    return f"""
{name} AS (
  SELECT customer_id, COUNT(DISTINCT order_id) AS total_orders, CAST(SUM(total_price) * 100 AS BIGINT) AS lifetime_value,
         COUNT(total_price) AS n, MIN(order_date) AS a, MAX(order_date) AS b
  FROM el WHERE order_date < '{as_of}' AND customer_id IS NOT NULL GROUP BY customer_id),
{name}_values AS (UNPIVOT (
  SELECT CAST(total_orders AS BIGINT) AS total_orders, lifetime_value,
         CAST(sign(lifetime_value) * ((2 * abs(lifetime_value) + n) // (2 * NULLIF(n, 0))) AS BIGINT) AS avg_order_value,
         CAST(trunc((epoch_us(b) - epoch_us(a)) / 86400000000.0) AS BIGINT) AS customer_lifetime_days,
         CAST(trunc((epoch_us(TIMESTAMP '{as_of}') - epoch_us(latest)) / 86400000000.0) AS BIGINT) AS recency_days,
         CAST((12 * (year(b) - year(a)) + month(b) - month(a)
           - CASE WHEN strftime(b, '%d%H%M%S%f') < strftime(a, '%d%H%M%S%f') THEN 1 ELSE 0 END) % 12 + 1 AS BIGINT) AS active_months
  FROM {name} LEFT JOIN (SELECT customer_id, MAX(order_date) AS latest FROM so WHERE order_date < '{as_of}' GROUP BY customer_id)
    USING (customer_id)) ON COLUMNS(*) INTO NAME feature VALUE v)"""


FEATURE_DRIFT_SQL = STAGED.rstrip() + "," + _whole_features("old", "2025-07-01") + "," + _whole_features("new", "2026-01-01") + """,
sides AS (SELECT feature, v, 1 AS o, 0 AS n FROM old_values UNION ALL SELECT feature, v, 0, 1 FROM new_values),
upto AS (
  SELECT feature, SUM(o) OVER (PARTITION BY feature ORDER BY v) AS o, SUM(n) OVER (PARTITION BY feature ORDER BY v) AS n,
         SUM(o) OVER (PARTITION BY feature) AS os, SUM(n) OVER (PARTITION BY feature) AS ns
  FROM sides)
SELECT f.feature, CAST(COALESCE(MAX(os), 0) AS BIGINT) AS values_before, CAST(COALESCE(MAX(ns), 0) AS BIGINT) AS values_after,
       MAX(abs(o / NULLIF(os, 0) - n / NULLIF(ns, 0))) AS distance
FROM (SELECT unnest(['total_orders', 'avg_order_value', 'lifetime_value', 'customer_lifetime_days', 'recency_days',
                     'active_months']) AS feature) f LEFT JOIN upto ON f.feature = upto.feature
GROUP BY f.feature"""
