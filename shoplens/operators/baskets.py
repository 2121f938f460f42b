"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_PRODUCTS = 500


def baskets(lines: DataFrame) -> DataFrame:
    """Each order's distinct products; lines without an order or a product are left out."""
    return lines.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()


def products_bought_together(lines: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """Every pair of products that share an order, with the orders they share and their lift.

    Lift is how much more often than by chance the two are bought together; above 1 means more often.
    The pairs of one order grow with the square of its products, so a large order is cut into parts of
    about ``part_products``. All its products meet each part, in tasks of their own. Pairs are counted
    in every task before they are shuffled.
    """
    bought = baskets(lines)
    size = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    parts = F.ceil(size / part_products)
    # an order with one product has no pairs
    several = bought.withColumn("parts", parts).withColumn("n", size).where("n > 1")
    first = several.select("order_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                           F.col("product_id").alias("product_a"))
    second = several.select("order_id", F.pmod(F.xxhash64("product_id"), "parts").alias("part"),
                            F.col("product_id").alias("product_b"))
    pairs = first.join(second, ["order_id", "part"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    orders = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = bought.select("order_id").distinct().agg(F.count(F.lit(1)).alias("n"))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        pairs.join(orders.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(orders.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .crossJoin(F.broadcast(total))  # one row
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together").cast("double") * F.col("n") / chance).alias("lift"))
    )
