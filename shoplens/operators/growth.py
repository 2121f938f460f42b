"""Monthly revenue and its month-over-month and year-over-year growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import month_start


def _growth(current: str, previous: str):
    return (
        F.try_divide(
            F.col(current).cast("double") - F.col(previous).cast("double"),
            F.col(previous).cast("double"),
        )
        * F.lit(100.0)
    )


def monthly_revenue(enriched: DataFrame) -> DataFrame:
    """Stored line totals per calendar month; undated or orphan lines form the NULL month."""
    return enriched.groupBy(month_start("order_date").alias("month")).agg(
        F.sum("total_price").alias("revenue")
    )


def revenue_by_country_monthly(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Stored line totals per customer country and calendar month.

    Countries are compared in lower case and without surrounding spaces. A customer with several counts
    for the first in alphabetical order; lines without a customer, or with one of no known country, form
    the NULL country. Revenue is summed per customer before customers are joined.
    """
    country = F.nullif(F.trim(F.lower("country")), F.lit(""))
    homes = customers.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.min(country).alias("country"))
    spent = enriched.groupBy("customer_id", month_start("order_date").alias("month")).agg(F.sum("total_price").alias("revenue"))
    return spent.join(homes, "customer_id", "left").groupBy("country", "month").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"))


def sales_dynamics(monthly: DataFrame) -> DataFrame:
    """Revenue 1 and 12 rows back in month order (NULL month last) and growth.

    The input has one row per calendar month, so the unpartitioned window
    holds at most a few hundred rows whatever the data volume.
    """
    order = Window.orderBy(F.asc_nulls_last("month"))
    with_prev = monthly.select(
        "month",
        "revenue",
        F.lag("revenue", 1).over(order).alias("prev_month_revenue"),
        F.lag("revenue", 12).over(order).alias("prev_year_revenue"),
    )
    return with_prev.select(
        "month",
        "revenue",
        "prev_month_revenue",
        "prev_year_revenue",
        _growth("revenue", "prev_month_revenue").alias("mom_growth"),
        _growth("revenue", "prev_year_revenue").alias("yoy_growth"),
    ).orderBy(F.asc_nulls_last("month"))


def sales_dynamics_calendar(monthly: DataFrame) -> DataFrame:
    """Growth against the true previous calendar month and the same month a year earlier.

    Months are numbered (12 x year + month) and a RANGE frame of exactly one
    or twelve months back picks the earlier month's revenue when that month
    has a row, so the monthly revenue is computed once. The window holds one
    row per calendar month.
    """
    index = F.year("month") * 12 + F.month("month")
    order = Window.orderBy(F.col("_m").asc_nulls_last())

    def back(months: int):
        value = F.max("revenue").over(order.rangeBetween(-months, -months))
        return F.when(F.col("_m").isNotNull(), value)

    joined = monthly.withColumn("_m", index).select(
        "month",
        "revenue",
        back(1).alias("prev_month_revenue"),
        back(12).alias("prev_year_revenue"),
    )
    return joined.select(
        "month",
        "revenue",
        "prev_month_revenue",
        "prev_year_revenue",
        _growth("revenue", "prev_month_revenue").alias("mom_growth"),
        _growth("revenue", "prev_year_revenue").alias("yoy_growth"),
    ).orderBy(F.asc_nulls_last("month"))
