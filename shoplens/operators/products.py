"""Product revenue, cumulative revenue share and ABC classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import percent
from shoplens.operators.ranking import with_running_sum


def product_revenue(enriched: DataFrame) -> DataFrame:
    """Sum of stored line totals per product; unsold products have no row."""
    return enriched.groupBy("product_id").agg(F.sum("total_price").alias("revenue"))


def cumulative_share(revenue: DataFrame) -> DataFrame:
    """Running revenue share by revenue descending, tied products sharing one value.

    The RANGE frame is computed over distinct revenue values: each value's tie
    total is summed first, a distributed running sum runs over those values
    (one row per value, so ROWS equals RANGE), and products look their value
    up by an equi-join on revenue. The grand total is a one-row aggregate.
    """
    ties = (
        revenue.where(F.col("revenue").isNotNull())
        .groupBy("revenue")
        .agg(F.sum("revenue").alias("_tie_total"))
    )
    running = with_running_sum(ties, [F.desc("revenue")], "_tie_total", "cumulative_revenue").select(
        "revenue", F.col("cumulative_revenue").cast("decimal(30,2)").alias("cumulative_revenue")
    )
    total = revenue.agg(F.sum("revenue").cast("decimal(30,2)").alias("total_revenue"))
    # the grand total is one row
    joined = revenue.join(running, "revenue", "left").crossJoin(F.broadcast(total))
    return joined.select(
        "product_id",
        "revenue",
        "cumulative_revenue",
        "total_revenue",
        percent(F.col("cumulative_revenue"), F.col("total_revenue")).alias("cumulative_percent"),
    )


def abc_analysis(shares: DataFrame, a: float = 80.0, b: float = 95.0) -> DataFrame:
    """A up to ``a`` percent cumulative share, B up to ``b``, else C (NULL gives C)."""
    pct = F.col("cumulative_percent")
    return shares.select(
        "product_id",
        "revenue",
        "cumulative_percent",
        F.when(pct <= a, "A").when(pct <= b, "B").otherwise("C").alias("abc_class"),
    )


def abc_class_summary(classes: DataFrame) -> DataFrame:
    """Products and revenue per ABC class with the class's share of all revenue."""
    per_class = classes.groupBy("abc_class").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("revenue").cast("decimal(30,2)").alias("revenue"),
    )
    total = classes.agg(F.sum("revenue").alias("_total"))
    # the grand total is one row
    return per_class.crossJoin(F.broadcast(total)).select(
        "abc_class",
        "products",
        "revenue",
        percent(F.col("revenue"), F.col("_total")).alias("revenue_percent"),
    )
