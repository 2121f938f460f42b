"""Clickstream conversion funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import percent

FUNNEL_STEPS = (("view", "view_time"), ("add_to_cart", "cart_time"), ("purchase", "purchase_time"))


def funnel_steps(events: DataFrame, steps=FUNNEL_STEPS) -> DataFrame:
    """Per customer the latest time of each step; event types compare exactly.

    One hash aggregation with conditional maxima; partial aggregation runs
    before the shuffle, so a customer with a third of all events still sends
    one row per map task.
    """
    return events.groupBy("customer_id").agg(
        *[F.max(F.when(F.col("event_type") == step, F.col("timestamp"))).alias(name) for step, name in steps]
    )


def conversion_funnel(steps: DataFrame) -> DataFrame:
    """One row: customers, customers per step, and the two conversion rates.

    view_to_cart_rate divides by all customers with events; step order is
    ignored, so cart_to_purchase_rate may pass 100.
    """
    counted = steps.where(F.col("customer_id").isNotNull()).agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count("view_time").alias("views"),
        F.count("cart_time").alias("carts"),
        F.count("purchase_time").alias("purchases"),
    )
    return counted.select(
        "total_customers",
        "views",
        "carts",
        "purchases",
        percent(F.col("carts"), F.col("total_customers")).alias("view_to_cart_rate"),
        percent(F.col("purchases"), F.col("carts")).alias("cart_to_purchase_rate"),
    )
