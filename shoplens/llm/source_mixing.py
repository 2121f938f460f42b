"""Repeating and thinning sources so that a corpus meets target weights.

Every source gets a mean repetition rate, the size it should have over the size it has. Each
document then appears as often as a Poisson variable of that mean says. The variable is drawn by
inverting its distribution at a number hashed from the document, so a rerun or a retried task draws
the same corpus, and no counts have to be coordinated between tasks.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

MAX_BROADCAST_BYTES = 8 << 20


@lru_cache(maxsize=64)
def poisson_steps(mean: float) -> tuple[int, np.ndarray]:
    """A number k and P(X <= k), P(X <= k + 1), ... of a Poisson variable.

    Values further than 12 standard deviations from the mean are beyond double precision and left out.
    """
    reach = 12 * math.sqrt(mean) + 40
    first = max(0, int(mean - reach))
    values = range(first, int(mean + reach) + 1)
    return first, np.minimum(np.cumsum([math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in values]), 1.0)


@F.pandas_udf(LongType())
def _copies(means: pd.Series, draws: pd.Series) -> pd.Series:
    """How often documents occur whose sources have these mean rates, for draws from 0 to 1."""
    copies = pd.Series(0, index=means.index)
    for mean, mine in draws.groupby(means):
        if mean > 0:
            first, steps = poisson_steps(mean)
            copies[mine.index] = first + np.searchsorted(steps, np.minimum(mine, steps[-1] - 1e-15), side="right")
    return copies


def smoothed_weights(docs: DataFrame, source: str = "source", size: str = "n_chars", power: float = 0.5) -> DataFrame:
    """Weights (``source``, ``weight``) in proportion to each source's size to ``power``.

    1 keeps the present shares and 0 makes all sources equal.
    """
    return docs.groupBy(F.col(source).alias("source")).agg(
        F.pow(F.coalesce(F.sum(F.greatest(F.col(size), F.lit(1))), F.count(F.lit(1))).cast("double"), F.lit(power)).alias("weight")
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    size: str = "n_chars", growth: float = 1.0, seed: int = 0, most: float | None = None,
) -> DataFrame:
    """Documents repeated so that each source's expected share of the total size is its weight.

    ``weights`` has one row per ``source`` with a ``weight`` of 0 or more. The expected total size
    is ``growth`` times the present one. The copies come in random order. All columns are kept.

    A tiny source with a large weight repeats as often as that weight takes: one of 1,000 characters
    that should fill a millionth of 10^12 has each document a thousand times. ``most`` limits the mean
    repetition of every source; such sources then stay below their weight.

    A source without a weight, or with weight 0, vanishes; null is a source like any other. A null
    size counts as 1. Repeated rows draw the same number of copies. An empty table stays empty.
    """
    has = docs.groupBy(F.col(source).alias("_source")).agg(
        F.sum(F.greatest(F.coalesce(F.col(size), F.lit(1)), F.lit(1))).cast("double").alias("_size")
    )
    wanted = has.join(weights.select(F.col("source").alias("_name"), F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("_weight")),
                      F.col("_source").eqNullSafe(F.col("_name"))).checkpoint()
    total = wanted.agg(F.sum("_size"), F.sum("_weight"), F.sum(F.coalesce(F.octet_length(F.col("_source").cast("string")), F.lit(0)) + 64)).first()
    scale = growth * (total[0] or 0.0) / (total[1] or 1.0)
    mean = F.col("_weight") * F.lit(scale) / F.col("_size")
    rates = wanted.select("_source", (mean if most is None else F.least(mean, F.lit(float(most)))).alias("_mean"))
    if (total[2] or 0) <= MAX_BROADCAST_BYTES:  # with more sources, Spark joins by shuffling
        rates = F.broadcast(rates)
    row = F.struct("*").alias("row")
    identity = [F.col(f"row.{key}"), F.col(f"row.{text}")]
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) / F.lit(float(2**53))
    return (
        docs.select(row)
        .join(rates, F.col(f"row.{source}").eqNullSafe(F.col("_source")))
        .withColumn("_copies", _copies("_mean", draw))
        .where(F.col("_copies") > 0)
        .select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("_copy"))
        .withColumn("_place", F.xxhash64(F.lit(seed + 1), "_copy", *identity))
        .repartition("_place")
        .sortWithinPartitions("_place")
        .select("row.*")
    )
