"""The report of the erasure job stated in SQL (DuckDB dialect), used to test it."""

ERASED = """
WITH erased AS (
  SELECT customer_id FROM customer_extracts WHERE customer_id IS NOT NULL GROUP BY customer_id
  HAVING MAX(extract_ts) < (SELECT MAX(extract_ts) FROM customer_extracts))
"""

CUSTOMER_ERASURE_SQL = ERASED + "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, COUNT(*) AS rows, {"0" if stays else "COUNT(e.customer_id)"} AS removed,
       {"COUNT(e.customer_id)" if stays else "0"} AS changed
FROM {name} t LEFT JOIN erased e ON t.customer_id = e.customer_id"""
    for name, stays in [("shop_customers", False), ("customer_extracts", False), ("shop_orders", True), ("web_events", True)]
)
