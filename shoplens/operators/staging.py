"""Staging: fix each raw table's columns and types, keep every row as loaded.

Nothing is filtered, trimmed, re-cased or de-duplicated here; later
operators decide what a repeated or dirty row means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import cents, rounded_int


def _money_if_present(df: DataFrame, name: str):
    if name in df.columns:
        return cents(name, name).alias(name)
    return F.lit(None).cast("decimal(10,2)").alias(name)


def stage_orders(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """order_id, customer_id, order_date (timestamp_ntz), status, total_amount in cents.

    ``keep`` names raw columns to carry along unchanged, such as loaded_at for
    jobs that replay loads in order.
    """
    return raw.select(
        "order_id",
        "customer_id",
        F.col("order_date").cast("timestamp_ntz").alias("order_date"),
        "status",
        _money_if_present(raw, "total_amount"),
        *keep,
    )


def stage_order_items(raw: DataFrame) -> DataFrame:
    """Integer quantity and unit and stored total prices in cents."""
    qtype = raw.schema["quantity"].dataType
    return raw.select(
        "item_id",
        "order_id",
        "product_id",
        rounded_int("quantity", qtype).alias("quantity"),
        cents("unit_price", "unit_price").alias("unit_price"),
        _money_if_present(raw, "total_price"),
    )


def stage_customers(raw: DataFrame) -> DataFrame:
    """The customer master with fixed columns; values kept exactly."""
    return raw.select(
        "customer_id",
        "email",
        F.col("signup_date").cast("timestamp_ntz").alias("signup_date"),
        "country",
        "city",
        F.col("age").cast("int").alias("age"),
    )


def stage_products(raw: DataFrame) -> DataFrame:
    """The catalogue with the price in cents; zero and negative prices stay."""
    return raw.select("product_id", "product_name", "category", cents("price", "price").alias("price"))


def stage_events(raw: DataFrame) -> DataFrame:
    """Clickstream events with the event time and the nullable price typed."""
    return raw.select(
        "event_id",
        "customer_id",
        "event_type",
        "page",
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        "product_id",
        cents("price", "price").alias("price"),
    )
