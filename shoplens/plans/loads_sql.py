"""The same results stated in SQL (DuckDB dialect), used to test the load jobs."""

ORDERS_UPSERT_SQL = """
SELECT order_id, arg_max_null(customer_id, loaded_at) AS customer_id, arg_max_null(order_date, loaded_at) AS order_date,
       arg_max_null(status, loaded_at) AS status, arg_max_null(total_amount, loaded_at) AS total_amount,
       MAX(loaded_at) AS loaded_at
FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id"""

RAW_LOAD_REPLACE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows FROM {name}"
    for name in ["products", "shop_customers", "customer_extracts", "shop_orders", "order_lines", "web_events",
                 "task_runs"]
)
