"""The same result as the clickstream ingestion, stated in SQL (DuckDB dialect) for tests."""

EVENTS_STREAM_INGEST_SQL = """
SELECT event_id, customer_id, event_type, page, "timestamp", product_id,
       CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price, received_at
FROM web_events
WHERE event_id IS NOT NULL AND customer_id IS NOT NULL
  AND event_type IN ('view', 'add_to_cart', 'remove_from_cart', 'purchase')
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1"""
