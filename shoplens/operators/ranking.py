"""Global ranks, tiles and running sums without a single-partition window.

A window with ORDER BY but no PARTITION BY moves every row into one task.
Instead, rows are sorted with Spark's distributed range-partitioned sort,
tagged with ``monotonically_increasing_id`` (partition index in the upper
bits, position within the partition in the lower 33 bits) and checkpointed
to the shared checkpoint folder, so the tags are fixed once and later reads
agree. Per-partition row counts or sums form a table with one row per sort
partition; its prefix sums are the offsets that turn a local position or
running sum into a global one. That table's size is bounded by the number of
partitions, never by the data, which is what makes broadcasting it safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _sorted_and_tagged(df: DataFrame, order: list[Column]) -> DataFrame:
    # persisted first, so writing the checkpoint reads the sorted rows instead of sorting again
    tagged = df.orderBy(*order).withColumn("_tag", F.monotonically_increasing_id()).persist()
    try:
        return tagged.checkpoint(eager=True)
    finally:
        tagged.unpersist()


def _partition_of(tag: Column) -> Column:
    return F.shiftright(tag, _LOCAL_BITS)


def _offsets(per_partition: DataFrame, value: str, out: str) -> DataFrame:
    # one row per sort partition: a single-partition window is bounded here
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return per_partition.select("_part", F.coalesce(F.sum(value).over(before), F.lit(0)).alias(out))


def with_global_rank(df: DataFrame, order: list[Column], rank_col: str) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) for the result
    to be deterministic.
    """
    return ranked_with_total(df, order, rank_col)[0]


def ranked_with_total(df: DataFrame, order: list[Column], rank_col: str) -> tuple[DataFrame, int]:
    """:func:`with_global_rank` and the number of rows, read from the per-partition counts."""
    tagged = _sorted_and_tagged(df, order)
    counts = tagged.groupBy(_partition_of(F.col("_tag")).alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = _offsets(counts, "_n", "_offset").cache()
    total = counts.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    # one row per sort partition
    joined = tagged.join(F.broadcast(offsets), _partition_of(tagged["_tag"]) == offsets["_part"], "inner")
    rank = F.col("_offset") + F.col("_tag").bitwiseAND(F.lit(_LOCAL_MASK)) + F.lit(1)
    return joined.withColumn(rank_col, rank).drop("_tag", "_part", "_offset"), int(total)


def tile_of_rank(rank: Column, n: int, tiles: int) -> Column:
    """Tile (1..tiles) of a 1-based rank among n rows, as SQL ``ntile`` assigns it.

    With q = n div tiles and r = n mod tiles the first r tiles hold q + 1 rows
    and the rest q rows; with fewer rows than tiles, tiles run 1 to n.
    """
    q, r = divmod(n, tiles)
    big = r * (q + 1)
    head = F.floor((rank - 1) / F.lit(q + 1)) + 1
    if q == 0:
        return head.cast("int")
    tail = F.lit(r) + F.floor((rank - F.lit(big) - 1) / F.lit(q)) + 1
    return F.when(rank <= F.lit(big), head).otherwise(tail).cast("int")


def with_running_sum(df: DataFrame, order: list[Column], value: str, out: str) -> DataFrame:
    """Add the running sum of ``value`` over rows in the total order ``order``.

    Equivalent to ``sum(value) OVER (ORDER BY ... ROWS UNBOUNDED PRECEDING)``:
    a local running sum per sort partition plus that partition's offset.
    """
    return with_running_sums(df, order, {out: value})


def with_running_sums(df: DataFrame, order: list[Column], sums: dict[str, str]) -> DataFrame:
    """Add several running sums ``{output: value column}`` over one distributed sort."""
    tagged = _sorted_and_tagged(df, order)
    part = _partition_of(F.col("_tag"))
    names = list(sums.items())
    per_part = tagged.groupBy(part.alias("_part")).agg(
        *[F.sum(value).alias(f"_s{i}") for i, (_, value) in enumerate(names)]
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per sort partition: a single-partition window is bounded here
    offsets = per_part.select(
        "_part", *[F.coalesce(F.sum(f"_s{i}").over(before), F.lit(0)).alias(f"_o{i}") for i in range(len(names))]
    )
    local = Window.partitionBy("_part").orderBy("_tag").rowsBetween(Window.unboundedPreceding, 0)
    running = tagged.withColumn("_part", part)
    for i, (_, value) in enumerate(names):
        running = running.withColumn(f"_l{i}", F.sum(value).over(local))
    joined = running.join(F.broadcast(offsets), "_part", "inner")  # one row per sort partition
    for i, (out, value) in enumerate(names):
        joined = joined.withColumn(out, (F.col(f"_o{i}") + F.col(f"_l{i}")).cast(_widened(df.schema[value].dataType)))
    drop = ["_tag", "_part"] + [f"_o{i}" for i in range(len(names))] + [f"_l{i}" for i in range(len(names))]
    return joined.drop(*drop)


def _widened(dtype):
    from pyspark.sql.types import DecimalType

    if isinstance(dtype, DecimalType):
        return DecimalType(min(38, dtype.precision + 10), dtype.scale)
    return dtype
