"""How far the values of features have moved between two times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import with_running_sums


def distribution_distance(before: DataFrame, after: DataFrame, features: list[str]) -> DataFrame:
    """Per feature, how many values there are before and after, and the distance of their distributions.

    The distance is the greatest difference, over all numbers x, between the shares of values up to x
    (Kolmogorov-Smirnov): 0 for equal distributions, 1 for those that do not overlap. NULLs do not count.
    It is NULL if either side has no value. The features must be whole numbers.

    Equal values are counted before they are sorted, and the running counts come from one sort that is
    spread over the cluster, so no feature has to fit into one task.
    """
    def values(rows: DataFrame, side: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("bigint").alias("value")) for f in features])
        return rows.select(F.explode(pairs).alias("v")).select("v.*", F.lit(1 - side).alias("old"), F.lit(side).alias("new"))

    counts = (
        values(before, 0).union(values(after, 1)).where(F.col("value").isNotNull())
        .groupBy("feature", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    )
    upto = with_running_sums(counts, [F.col("feature"), F.col("value")], {"old_upto": "old", "new_upto": "new"})
    # one row per feature; the running sums go on from one feature to the next
    earlier = Window.orderBy("feature").rowsBetween(Window.unboundedPreceding, -1)
    totals = upto.groupBy("feature").agg(F.sum("old").alias("values_before"), F.sum("new").alias("values_after")).select(
        "*", *[F.coalesce(F.sum(f"values_{side}").over(earlier), F.lit(0)).alias(f"skip_{side}") for side in ("before", "after")])
    gap = F.abs(F.try_divide(F.col("old_upto") - F.col("skip_before"), F.col("values_before"))
                - F.try_divide(F.col("new_upto") - F.col("skip_after"), F.col("values_after")))
    found = upto.join(F.broadcast(totals), "feature").groupBy("feature", "values_before", "values_after").agg(F.max(gap).alias("distance"))
    names = before.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(found, "feature", "left").select(
        "feature", F.coalesce("values_before", F.lit(0)).alias("values_before"),
        F.coalesce("values_after", F.lit(0)).alias("values_after"), "distance")
