"""Monthly acquisition cohorts and their retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import month_start, percent


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Each customer's first dated order and its month (NULL customer is one group)."""
    return orders.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date")).select(
        "customer_id", "first_order_date", month_start("first_order_date").alias("cohort_month")
    )


def cohort_sizes(cohorts: DataFrame) -> DataFrame:
    """Distinct non-NULL customers per cohort month."""
    return cohorts.groupBy("cohort_month").agg(F.count_distinct("customer_id").alias("cohort_size"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Distinct buyers per (cohort month, order month) and their share of the cohort.

    Orders are reduced to distinct (customer, order month) pairs, with the
    first order time in each; a customer's cohort is the earliest of those,
    taken over a window partitioned by customer (one row per active month).
    Every member of a cohort buys in the cohort's own month, so the cohort
    size is that month's active count, read with a window per cohort instead
    of aggregating the orders a second time. Rows with a NULL customer or a
    NULL cohort drop out; months without buyers have no row.
    """
    activity = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start("order_date").alias("order_month"))
        .agg(F.min("order_date").alias("_first_in_month"))
    )
    per_customer = Window.partitionBy("customer_id")
    with_cohort = activity.withColumn(
        "cohort_month", month_start(F.min("_first_in_month").over(per_customer))
    ).where(F.col("cohort_month").isNotNull())
    active = with_cohort.groupBy("cohort_month", "order_month").agg(F.count(F.lit(1)).alias("active"))
    per_cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("order_month") == F.col("cohort_month"), F.col("active"))).over(per_cohort)
    return (
        active.withColumn("cohort_size", size)
        .select(
            "cohort_month",
            "order_month",
            "active",
            "cohort_size",
            percent(F.col("active"), F.col("cohort_size")).alias("retention_rate"),
        )
        .orderBy(F.asc_nulls_last("cohort_month"), F.asc_nulls_last("order_month"))
    )
