"""The same results stated in SQL (DuckDB dialect): the first two customer dumps' history."""

_DUMPS = """
WITH t AS (SELECT DISTINCT extract_ts FROM customer_extracts),
t1 AS (SELECT MIN(extract_ts) AS ts FROM t),
t2 AS (SELECT MIN(extract_ts) AS ts FROM t WHERE extract_ts > (SELECT ts FROM t1)),
d1 AS (SELECT * FROM customer_extracts WHERE extract_ts = (SELECT ts FROM t1)),
d2 AS (SELECT * FROM customer_extracts WHERE extract_ts = (SELECT ts FROM t2)),
a1 AS (SELECT customer_id, email, country, city, age, updated_at FROM d1
       WHERE updated_at IS NOT NULL
         AND customer_id IN (SELECT customer_id FROM d1 GROUP BY customer_id HAVING COUNT(*) = 1)),
a2 AS (SELECT customer_id, email, country, city, age, updated_at FROM d2
       WHERE updated_at IS NOT NULL
         AND customer_id IN (SELECT customer_id FROM d2 GROUP BY customer_id HAVING COUNT(*) = 1)),
rej2 AS (SELECT DISTINCT customer_id FROM d2 WHERE customer_id NOT IN (SELECT customer_id FROM a2)),
h AS (SELECT *, md5(customer_id || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
             updated_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to FROM a1),
upd AS (SELECT a2.* FROM h JOIN a2 ON h.customer_id = a2.customer_id WHERE a2.updated_at > h.valid_from),
ins AS (SELECT * FROM a2 WHERE customer_id NOT IN (SELECT customer_id FROM h))
"""

SNAPSHOT_INITIAL_SQL = _DUMPS + "SELECT * FROM h"

_MERGED = """
SELECT h.customer_id, h.email, h.country, h.city, h.age, h.updated_at, h.scd_id, h.valid_from,
       CASE WHEN u.customer_id IS NOT NULL THEN u.updated_at {deleted} END AS valid_to
FROM h LEFT JOIN upd u ON h.customer_id = u.customer_id
UNION ALL
SELECT *, md5(customer_id || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')), updated_at,
       CAST(NULL AS TIMESTAMP) FROM upd
UNION ALL
SELECT *, md5(customer_id || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')), updated_at,
       CAST(NULL AS TIMESTAMP) FROM ins"""

SNAPSHOT_MERGE_SQL = _DUMPS + _MERGED.format(deleted="")

SNAPSHOT_DELETES_SQL = _DUMPS + _MERGED.format(
    deleted="""WHEN h.customer_id NOT IN (SELECT customer_id FROM a2)
                 AND h.customer_id NOT IN (SELECT customer_id FROM rej2)
               THEN greatest((SELECT ts FROM t2), h.valid_from)"""
)

DIM_CUSTOMER_HISTORY_SQL = """
WITH o AS (
  SELECT order_id, customer_id, CAST(order_date AS TIMESTAMP) AS order_date,
         CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10,2)) AS amount, CAST(loaded_at - INTERVAL 1 MICROSECOND AS DATE) AS d
  FROM shop_orders WHERE customer_id IS NOT NULL AND loaded_at IS NOT NULL),
first_seen AS (SELECT customer_id, order_id, MIN(d) AS d FROM o WHERE order_id IS NOT NULL
               GROUP BY customer_id, order_id),
new_orders AS (SELECT customer_id, d, COUNT(*) AS n FROM first_seen GROUP BY customer_id, d),
daily AS (SELECT customer_id, d, MIN(order_date) AS lo, MAX(order_date) AS hi, SUM(amount) AS amount
          FROM o GROUP BY customer_id, d),
running AS (
  SELECT daily.customer_id, daily.d,
         MIN(lo) OVER w AS first_order_date, MAX(hi) OVER w AS last_order_date,
         CAST(COALESCE(SUM(n) OVER w, 0) AS BIGINT) AS total_orders,
         CAST(SUM(amount) OVER w AS DECIMAL(20,2)) AS lifetime_value
  FROM daily LEFT JOIN new_orders ON daily.customer_id = new_orders.customer_id AND daily.d = new_orders.d
  WINDOW w AS (PARTITION BY daily.customer_id ORDER BY daily.d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
opened AS (
  SELECT * FROM (
    SELECT *, lag(last_order_date) OVER (PARTITION BY customer_id ORDER BY d) AS prev
    FROM running WHERE last_order_date IS NOT NULL)
  WHERE prev IS NULL OR last_order_date > prev)
SELECT customer_id, first_order_date, last_order_date, total_orders, lifetime_value,
       last_order_date AS valid_from,
       lead(last_order_date) OVER (PARTITION BY customer_id ORDER BY last_order_date) AS valid_to
FROM opened"""
