"""RFM metrics, quintile scores and marketing segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import ranked_with_total, tile_of_rank, with_global_rank

# Segment rules, first match wins: (name, recency rule, frequency rule, monetary rule)
SEGMENT_RULES = (
    ("Champions", ("=", 5), (">=", 4), (">=", 4)),
    ("Loyal", (">=", 4), (">=", 3), (">=", 3)),
    ("New Loyal", ("=", 5), ("<=", 2), ("<=", 2)),
    ("Promising", ("=", 4), ("<=", 2), ("<=", 2)),
    ("Need Attention", ("=", 3), (">=", 3), (">=", 3)),
    ("At Risk", ("<=", 2), ("<=", 2), ("<=", 2)),
)
OTHER_SEGMENT = "Other"


def rfm_metrics(enriched: DataFrame) -> DataFrame:
    """Per customer: latest order, distinct orders and stored line totals."""
    return enriched.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("total_price").alias("monetary"),
    )


def _scored(metrics: DataFrame, tiles: int, recent_is_high: bool) -> DataFrame:
    tie = F.asc_nulls_last("customer_id")
    recency_order = [
        F.asc_nulls_first("last_order_date") if recent_is_high else F.desc_nulls_first("last_order_date"),
        tie,
    ]
    ranked, n = ranked_with_total(metrics, recency_order, "_r_rank")
    ranked = with_global_rank(ranked, [F.asc_nulls_last("frequency"), tie], "_f_rank")
    ranked = with_global_rank(ranked, [F.asc_nulls_last("monetary"), tie], "_m_rank")
    return ranked.select(
        "customer_id",
        "last_order_date",
        "frequency",
        "monetary",
        tile_of_rank(F.col("_r_rank"), n, tiles).alias("recency"),
        tile_of_rank(F.col("_f_rank"), n, tiles).alias("frequency_score"),
        tile_of_rank(F.col("_m_rank"), n, tiles).alias("monetary_score"),
    )


def rfm_scores(metrics: DataFrame, tiles: int = 5, recent_is_high: bool = False) -> DataFrame:
    """Quintile scores over all customers, ties broken by customer_id.

    By default recency sorts the latest order first, so the most recent buyers
    score 1; ``recent_is_high=True`` gives them 5. Ranks come from distributed
    sorts (see :mod:`shoplens.operators.ranking`), not a one-task window.
    """
    return _scored(metrics, tiles, recent_is_high).select(
        "customer_id",
        "recency",
        F.col("frequency_score").alias("frequency"),
        F.col("monetary_score").alias("monetary"),
    )


def _rule(col: str, rule) -> F.Column:
    op, value = rule
    c = F.col(col)
    return {"=": c == value, ">=": c >= value, "<=": c <= value}[op]


def segment_label(recency: str = "recency", frequency: str = "frequency", monetary: str = "monetary"):
    """The segment name of a score triple by the first matching rule."""
    expr = None
    for name, r, f, m in SEGMENT_RULES:
        cond = _rule(recency, r) & _rule(frequency, f) & _rule(monetary, m)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(OTHER_SEGMENT)


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Adds total_rfm and the segment label to RFM scores."""
    return scores.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        (F.col("recency") + F.col("frequency") + F.col("monetary")).alias("total_rfm"),
        segment_label().alias("segment"),
    )


def segment_summary(metrics: DataFrame, tiles: int = 5) -> DataFrame:
    """Customers, orders and spend per segment.

    Scores are computed on the metrics rows themselves, so each customer's
    segment and metrics stay on one row and no join (which would lose the NULL
    customer) is needed.
    """
    scored = _scored(metrics, tiles, recent_is_high=False)
    labelled = scored.withColumn("segment", segment_label("recency", "frequency_score", "monetary_score"))
    return labelled.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("frequency").alias("orders"),
        F.sum("monetary").alias("monetary"),
    ).withColumn(
        "avg_monetary", F.try_divide(F.col("monetary").cast("double"), F.col("customers").cast("double"))
    )
