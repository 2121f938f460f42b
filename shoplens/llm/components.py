"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import checkpoint_once


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie neighbours to the smallest node around each node ``a``, itself included."""
    tied = edges.withColumn("m", F.least("a", F.min("b").over(Window.partitionBy("a"))))
    if larger_only:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (``a``, ``b``) with the smallest node of its component, as ``node``, ``component``.

    Alternates two steps until nothing changes: larger neighbours, then smaller ones, are tied to
    the smallest node around. Every edge list replaces the last in the checkpoint folder, and no
    node's neighbours are held in memory together. Loops and repeated edges do no harm; a node with
    none but loops is its own component.
    """
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = checkpoint_once(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outward = _to_smallest(both, larger_only=True).distinct()
        links = checkpoint_once(_to_smallest(outward, larger_only=False).where("a <> b").distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return nodes.join(links, nodes["node"] == links["a"], "left").select(
        "node", F.coalesce(links["b"], nodes["node"]).alias("component")
    )
