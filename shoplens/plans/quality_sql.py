"""The same results stated in SQL (DuckDB dialect): the order checks."""

CHECK_UNIQUE_SQL = """
WITH v AS (SELECT order_id, COUNT(*) AS n FROM shop_orders GROUP BY order_id),
c AS (
  SELECT SUM(n) AS element_count,
         COALESCE(SUM(CASE WHEN order_id IS NULL THEN n END), 0) AS missing_count,
         COALESCE(SUM(CASE WHEN order_id IS NOT NULL AND n > 1 THEN n END), 0) AS unexpected_count
  FROM v)
SELECT 'unique' AS check_name, 'order_id' AS column_name, CAST(element_count AS BIGINT) AS element_count,
       CAST(missing_count AS BIGINT) AS missing_count, CAST(unexpected_count AS BIGINT) AS unexpected_count,
       CAST(unexpected_count AS DOUBLE) / NULLIF(CAST(element_count - missing_count AS DOUBLE), 0) * 100
         AS unexpected_percent,
       CASE WHEN element_count - missing_count = 0 THEN TRUE
            ELSE 1.0 - CAST(unexpected_count AS DOUBLE) / CAST(element_count - missing_count AS DOUBLE) >= 1.0
       END AS success
FROM c"""

CHECK_NOT_NULL_SQL = """
WITH c AS (SELECT COUNT(*) AS element_count, COUNT(*) FILTER (WHERE customer_id IS NULL) AS missing_count
           FROM shop_orders)
SELECT 'not_null' AS check_name, 'customer_id' AS column_name, element_count, missing_count,
       missing_count AS unexpected_count,
       CAST(missing_count AS DOUBLE) / NULLIF(CAST(element_count AS DOUBLE), 0) * 100 AS unexpected_percent,
       CASE WHEN element_count = 0 THEN TRUE
            ELSE 1.0 - CAST(missing_count AS DOUBLE) / CAST(element_count AS DOUBLE) >= 0.99 END AS success
FROM c"""

CHECK_ACCEPTED_VALUES_SQL = """
WITH c AS (
  SELECT COUNT(*) AS element_count, COUNT(*) FILTER (WHERE status IS NULL) AS missing_count,
         COUNT(*) FILTER (WHERE status IS NOT NULL
                          AND status NOT IN ('pending', 'shipped', 'delivered', 'cancelled')) AS unexpected_count
  FROM shop_orders)
SELECT 'accepted_values' AS check_name, 'status' AS column_name, element_count, missing_count, unexpected_count,
       CAST(unexpected_count AS DOUBLE) / NULLIF(CAST(element_count - missing_count AS DOUBLE), 0) * 100
         AS unexpected_percent,
       CASE WHEN element_count - missing_count = 0 THEN TRUE
            ELSE 1.0 - CAST(unexpected_count AS DOUBLE) / CAST(element_count - missing_count AS DOUBLE) >= 0.95
       END AS success
FROM c"""

FAILING_ROWS_SQL = """
SELECT * FROM shop_orders
WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL
                   GROUP BY order_id HAVING COUNT(*) > 1)"""
