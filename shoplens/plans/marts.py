"""Marts built from the raw tables found in one directory.

Each function takes the session and the directory that holds the raw
tables (one ``<name>.parquet`` per table) and returns a lazy DataFrame.
Clock values are fixed parameters so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import baskets, cohorts, drift, features, funnel, growth, products, sales, segments, sessions, staging
from shoplens.sources import read_raw

AS_OF = "2026-01-01"
TRAINED_AS_OF = "2025-07-01"  # when the lifetime-value model was trained
DRIFT_FEATURES = ["total_orders", "avg_order_value", "lifetime_value", "customer_lifetime_days", "recency_days", "active_months"]


def staged_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged order headers."""
    return staging.stage_orders(read_raw(spark, base_dir, "shop_orders"))


def staged_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged order lines."""
    return staging.stage_order_items(read_raw(spark, base_dir, "order_lines"))


def staged_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged catalogue."""
    return staging.stage_products(read_raw(spark, base_dir, "products"))


def staged_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged clickstream events."""
    return staging.stage_events(read_raw(spark, base_dir, "web_events"))


def staged_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged customer master."""
    return staging.stage_customers(read_raw(spark, base_dir, "shop_customers"))


def joined_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines joined to existing orders, with line totals."""
    return sales.order_lines(staged_orders(spark, base_dir), staged_items(spark, base_dir))


def enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order line with its product's category and price and its order's customer and date."""
    return sales.enriched_lines(
        staged_items(spark, base_dir), staged_products(spark, base_dir), staged_orders(spark, base_dir)
    )


def sales_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order with line revenue and distinct products."""
    return sales.sales_fact(joined_lines(spark, base_dir))


def customer_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per customer from order headers: first and last order, orders, header value."""
    return sales.customer_dimension(staged_orders(spark, base_dir))


def daily_sales_kpi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily distinct orders, revenue and mean line value."""
    return sales.daily_sales(joined_lines(spark, base_dir))


def daily_sales_kpi_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily distinct orders, revenue and revenue per order."""
    return sales.daily_sales(joined_lines(spark, base_dir), per_order=True)


def category_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, units and lines per category as stored and calendar month."""
    return sales.category_monthly_revenue(enriched(spark, base_dir))


def order_total_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's latest header total against the sum of its distinct lines."""
    raw = read_raw(spark, base_dir, "shop_orders")
    return sales.order_total_reconciliation(staging.stage_orders(raw), staged_items(spark, base_dir), raw)


def orphan_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct lines whose order or product is missing."""
    return sales.orphan_order_lines(
        read_raw(spark, base_dir, "order_lines"),
        read_raw(spark, base_dir, "shop_orders"),
        read_raw(spark, base_dir, "products"),
    )


def customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's first order time and its month."""
    return cohorts.customer_cohorts(staged_orders(spark, base_dir))


def cohort_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per cohort month."""
    return cohorts.cohort_sizes(cohorts.customer_cohorts(staged_orders(spark, base_dir)))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each monthly cohort buying in each later calendar month."""
    return cohorts.cohort_retention(staged_orders(spark, base_dir))


def funnel_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, the latest view, cart and purchase times."""
    return funnel.funnel_steps(staged_events(spark, base_dir))


def conversion_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row funnel with view-to-cart and cart-to-purchase rates."""
    return funnel.conversion_funnel(funnel.funnel_steps(staged_events(spark, base_dir)))


def rfm_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: latest order, distinct orders and spend from enriched lines."""
    return segments.rfm_metrics(enriched(spark, base_dir))


def rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores over all customers."""
    return segments.rfm_scores(rfm_metrics(spark, base_dir))


def rfm_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The marketing segment of every customer from its RFM scores."""
    return segments.rfm_segments(rfm_scores(spark, base_dir))


def rfm_segments_recent_high(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM segments with the most recent buyers scored 5 on recency."""
    return segments.rfm_segments(segments.rfm_scores(rfm_metrics(spark, base_dir), recent_is_high=True))


def segment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, orders and spend per RFM segment."""
    return segments.segment_summary(rfm_metrics(spark, base_dir))


def product_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per product from stored line totals."""
    return products.product_revenue(enriched(spark, base_dir))


def cumulative_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running revenue share of products by revenue, ties sharing one value."""
    return products.cumulative_share(product_revenue(spark, base_dir))


def abc_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """ABC class of every sold product from its cumulative revenue share."""
    return products.abc_analysis(cumulative_share(spark, base_dir))


def abc_class_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products and revenue share per ABC class."""
    return products.abc_class_summary(abc_analysis(spark, base_dir))


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per calendar month from stored line totals."""
    return growth.monthly_revenue(enriched(spark, base_dir))


def sales_dynamics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue with month-over-month and year-over-year growth by row position."""
    return growth.sales_dynamics(monthly_revenue(spark, base_dir))


def sales_dynamics_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue growth against the true previous calendar months."""
    return growth.sales_dynamics_calendar(monthly_revenue(spark, base_dir))


def revenue_by_country_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per customer country and calendar month."""
    return growth.revenue_by_country_monthly(enriched(spark, base_dir), read_raw(spark, base_dir, "shop_customers"))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products that share orders, and how much more often than by chance."""
    return baskets.products_bought_together(read_raw(spark, base_dir, "order_lines"))


def web_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits per customer, with their length and their views, cart additions and purchases."""
    return sessions.web_sessions(read_raw(spark, base_dir, "web_events"))


def customer_recency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole days from each customer's latest order to the reporting date."""
    return features.customer_recency(staged_orders(spark, base_dir), AS_OF)


def ltv_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lifetime-value feature table, active months wrapped within a year."""
    return features.ltv_features(enriched(spark, base_dir), staged_orders(spark, base_dir), AS_OF)


def ltv_features_unwrapped(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lifetime-value feature table with active months counted in full."""
    return features.ltv_features(
        enriched(spark, base_dir), staged_orders(spark, base_dir), AS_OF, wrap_months=False
    )


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each lifetime-value feature has moved since the model was trained. Mean line values count in cents."""
    lines, orders = enriched(spark, base_dir), staged_orders(spark, base_dir)

    def known(as_of: str) -> DataFrame:
        placed = F.col("order_date") < F.lit(as_of).cast("timestamp_ntz")
        found = features.ltv_features(lines.where(placed), orders.where(placed), as_of, with_lines=True)
        return found.where(F.col("customer_id").isNotNull()).withColumns({
            "avg_order_value": features.average_cents("lifetime_value", "priced_lines"), "lifetime_value": F.col("lifetime_value") * 100})

    return drift.distribution_distance(known(TRAINED_AS_OF), known(AS_OF), DRIFT_FEATURES)


def customer_360(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per known customer with order, value, recency, segment and clickstream facts."""
    orders = staged_orders(spark, base_dir)
    lines = enriched(spark, base_dir)
    return features.customer_360(
        staged_customers(spark, base_dir),
        sales.customer_dimension(orders),
        features.ltv_features(lines, orders, AS_OF),
        features.customer_recency(orders, AS_OF),
        segments.rfm_segments(segments.rfm_scores(segments.rfm_metrics(lines))),
        funnel.funnel_steps(staged_events(spark, base_dir)),
    )


def stage_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged order headers."""
    return staged_orders(spark, base_dir)


def stage_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged order lines."""
    return staged_items(spark, base_dir)


def stage_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged catalogue."""
    return staged_products(spark, base_dir)


def stage_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged clickstream events."""
    return staged_events(spark, base_dir)


def stage_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged customer master."""
    return staged_customers(spark, base_dir)


def order_lines_joined(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines joined to existing orders, with line totals."""
    return joined_lines(spark, base_dir)


def enriched_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order line with product and order attributes, unmatched ones kept."""
    return enriched(spark, base_dir)


MODEL_CUTOFF = "2025-07-01"


def ltv_model_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime-value predictions for every customer from a model trained on orders before mid-2025."""
    from shoplens.operators import ltv_model

    frame = ltv_model.training_frame(enriched(spark, base_dir), staged_orders(spark, base_dir), MODEL_CUTOFF)
    return ltv_model.train_and_score(frame)
