"""Distributed ranks, tiles and running sums equal the plain windows under any partitioning."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import ranked_with_total, tile_of_rank, with_running_sums


@pytest.fixture(scope="module")
def data(spark):
    rng = random.Random(11)
    # made-up rows for the test: few distinct values, so ties are common, and some NULLs
    rows = [(f"k{i:05d}", rng.choice([None, 1, 2, 3, 5, 8]), rng.randint(0, 9)) for i in range(2000)]
    return spark.createDataFrame(rows, "key string, v int, w int")


@pytest.mark.parametrize("partitions", [1, 7, 23])
def test_rank_and_tiles_equal_plain_window(data, partitions):
    df = data.repartition(partitions)
    order = [F.desc_nulls_first("v"), F.asc("key")]
    ranked, n = ranked_with_total(df, order, "r")
    got = {r["key"]: (r["r"], r["t"]) for r in ranked.select("key", "r", tile_of_rank(F.col("r"), n, 5).alias("t"))
           .collect()}
    w = Window.orderBy(*order)
    expected = {r["key"]: (r["r"], r["t"]) for r in
                data.select("key", F.row_number().over(w).alias("r"), F.ntile(5).over(w).alias("t")).collect()}
    assert n == 2000 and got == expected


@pytest.mark.parametrize("partitions", [1, 9])
def test_running_sums_equal_plain_window(data, partitions):
    df = data.repartition(partitions).withColumn("one", F.lit(1))
    order = [F.asc_nulls_first("v"), F.asc("key")]
    got = {r["key"]: (r["pos"], r["total_w"]) for r in
           with_running_sums(df, order, {"pos": "one", "total_w": "w"}).collect()}
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    expected = {r["key"]: (r["pos"], r["total_w"]) for r in
                df.select("key", F.sum("one").over(w).alias("pos"), F.sum("w").over(w).alias("total_w")).collect()}
    assert got == expected
