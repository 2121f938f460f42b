"""Order lines, order facts, the customer dimension and daily KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import day_start, month_start


def order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join of lines to their orders with line_total = quantity x unit_price.

    Lines without an order and orders without lines drop out; a repeated key
    on either side multiplies rows. The join shuffles both sides on order_id.
    """
    o = orders.select("order_id", "customer_id", "order_date")
    i = items.select("order_id", "product_id", "quantity", "unit_price")
    return o.join(i, "order_id", "inner").select(
        "order_id",
        "customer_id",
        "order_date",
        "product_id",
        "quantity",
        "unit_price",
        (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).alias("line_total"),
    )


def enriched_lines(items: DataFrame, products: DataFrame | None, orders: DataFrame) -> DataFrame:
    """Every line with its product's category and price and its order's customer and date.

    Two left joins keep every line. Spark broadcasts the catalogue when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    lines = items.select("order_id", "product_id", "quantity", "unit_price", "total_price")
    if products is not None:
        p = products.select("product_id", "category", F.col("price").alias("product_price"))
        lines = lines.join(p, "product_id", "left")
    else:
        lines = lines.withColumn("category", F.lit(None).cast("string")).withColumn(
            "product_price", F.lit(None).cast("decimal(10,2)")
        )
    o = orders.select("order_id", "customer_id", "order_date")
    return lines.join(o, "order_id", "left").select(
        "order_id",
        "product_id",
        "category",
        "product_price",
        "quantity",
        "unit_price",
        "total_price",
        "customer_id",
        "order_date",
    )


def sales_fact(lines: DataFrame) -> DataFrame:
    """One row per (order_id, customer_id, order_date) with revenue and distinct products."""
    return lines.groupBy("order_id", "customer_id", "order_date").agg(
        F.sum("line_total").alias("total_revenue"),
        F.count_distinct("product_id").alias("unique_products"),
    )


def customer_dimension(orders: DataFrame) -> DataFrame:
    """Per customer: first and last order, distinct orders and header-amount spend."""
    return orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("total_amount").alias("lifetime_value"),
    )


def daily_sales(lines: DataFrame, per_order: bool = False) -> DataFrame:
    """Per day: distinct orders, revenue and the average line (or order) value.

    The default average is per line, revenue over the number of non-NULL line
    totals; ``per_order=True`` divides revenue by the day's distinct orders.
    """
    agg = lines.groupBy(day_start("order_date").alias("sales_day")).agg(
        F.count_distinct("order_id").alias("orders_count"),
        F.sum("line_total").alias("revenue"),
        F.count("line_total").alias("_priced_lines"),
    )
    divisor = F.col("orders_count") if per_order else F.col("_priced_lines")
    return agg.select(
        "sales_day",
        "orders_count",
        "revenue",
        F.try_divide(F.col("revenue").cast("double"), divisor.cast("double")).alias("avg_order_value"),
    ).orderBy(F.asc_nulls_last("sales_day"))


def category_monthly_revenue(enriched: DataFrame) -> DataFrame:
    """Revenue, units and line count per (category as stored, calendar month)."""
    return enriched.groupBy("category", month_start("order_date").alias("month")).agg(
        F.sum("total_price").alias("revenue"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def order_total_reconciliation(orders: DataFrame, items: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Each order's latest header total against the sum of its distinct lines.

    ``orders`` is staged, ``raw_orders`` carries loaded_at so the latest row of
    each order id wins. Lines are de-duplicated by item_id before summing; all
    work is keyed aggregation and one join on order_id.
    """
    latest = (
        raw_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max_by(F.struct("total_amount"), "loaded_at").alias("_h"))
    )
    from shoplens.functions import cents

    headers = latest.select("order_id", cents(F.col("_h.total_amount"), "total_amount").alias("header_total"))
    distinct_lines = items.where(F.col("order_id").isNotNull()).dropDuplicates(["item_id"])
    line_sums = distinct_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).alias("lines_total"),
    )
    joined = headers.join(line_sums, "order_id", "left")
    diff = (F.col("header_total") - F.col("lines_total")).alias("difference")
    return joined.select(
        "order_id",
        "header_total",
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        "lines_total",
        diff,
    ).withColumn("matched", F.abs("difference") <= F.lit(0.01).cast("decimal(3,2)"))


def orphan_order_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines whose order or product id is NULL or unknown.

    Known ids are reduced to distinct keys before the left joins, so a repeated
    key never multiplies lines.
    """
    order_keys = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct() \
        .withColumn("_has_order", F.lit(True))
    product_keys = products.select("product_id").where(F.col("product_id").isNotNull()).distinct() \
        .withColumn("_has_product", F.lit(True))
    lines = items.select("item_id", "order_id", "product_id").dropDuplicates(["item_id"])
    flagged = (
        lines.join(order_keys, "order_id", "left")
        .join(product_keys, "product_id", "left")
        .select(
            "item_id",
            "order_id",
            "product_id",
            F.col("_has_order").isNull().alias("missing_order"),
            F.col("_has_product").isNull().alias("missing_product"),
        )
    )
    return flagged.where(F.col("missing_order") | F.col("missing_product"))
