"""Hard negatives for contrastive training: other labels' vectors that score nearly as high as a positive.

Every vector is turned at random and coded by signs alone: one bit per dimension and, for the vector as
a whole, its alignment with that code. What is left over is turned again and coded the same way, a few
times. Anchors are turned alike and cut into as many planes of bits. A score is then estimated by
counting equal bits, and by Cauchy and Schwarz the parts left over bound the error. Vectors whose
interval cannot reach an anchor's best ones are passed over; the others are scored exactly.

Vectors are dealt at random into blocks, and every anchor is compared with every block. A block keeps an
anchor's best few, of which Spark then picks the best.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.vectors import matrix, usable_vectors

SCALE = 256
CODES = 6
BLOCK_ROWS, BLOCK_ANCHORS = 8_192, 8_192
ANY_SCORE = 2**62


@cache
def _turn(size: int) -> np.ndarray:
    """A random rotation, the same for every task."""
    return np.linalg.qr(np.random.default_rng(0).normal(size=(size, size)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    some = np.packbits(bits, axis=1)
    return np.pad(some, ((0, 0), (0, -some.shape[1] % 8))).view(np.uint64)


def coded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The codes of each row (rows, codes, words), their alignments (rows, codes), and the length left over."""
    turn, rest, words, aligned = _turn(vectors.shape[1]), vectors, [], []
    for _ in range(CODES):
        rest = rest @ turn
        along = np.abs(rest).mean(axis=1)
        words.append(_packed(rest >= 0))
        aligned.append(along)
        rest = rest - np.where(rest >= 0, along[:, None], -along[:, None])
    return np.stack(words, axis=1), np.stack(aligned, axis=1), np.linalg.norm(rest, axis=1)


def cut(vector: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The planes of bits of a vector after each turn (turns, planes, words), what a bit is worth, and the length left over."""
    turn, turned = _turn(len(vector)), [vector]
    for _ in range(CODES):
        turned.append(turned[-1] @ turn)
    turned = np.array(turned[1:])
    step = np.maximum(np.abs(turned).max(axis=1, keepdims=True), 1e-9) / 2**CODES
    level = np.clip(np.floor(turned / (2 * step)) + 2 ** (CODES - 1), 0, 2**CODES - 1).astype(np.int64)
    planes = np.stack([_packed(level >> p & 1) for p in range(CODES)], axis=1)
    left = np.linalg.norm(turned - (2 * level + 1 - 2**CODES) * step, axis=1)
    return planes, step * 2.0 ** np.arange(CODES), left


def _with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            words, aligned, rest = coded(matrix(batch["vector"]).astype(float))
            added = [pa.array(list(words.reshape(len(words), -1).view(np.int64))), pa.array(list(aligned)), pa.array(rest)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "codes", "aligned", "rest"])


def _best(scores: np.ndarray, keys: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by smaller key."""
    if len(scores) > count:
        some = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((keys[some], -scores[some]))][:count]


def _intervals(anchor: np.ndarray, words: np.ndarray, aligned: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated scores of coded vectors (words, rows, codes) and how far off they can be."""
    planes, worth, left = cut(anchor)
    near, error = np.zeros(len(rest)), rest * np.linalg.norm(anchor)
    for c in range(CODES):
        differing = sum(np.bitwise_count(w[:, c, None] ^ p).astype(np.float32) for w, p in zip(words, planes[c].T))
        near += aligned[:, c] * (len(anchor) * worth[c].sum() - 2 * (differing @ worth[c].astype(np.float32)))
        error += aligned[:, c] * (left[c] * len(anchor) ** 0.5 + 1e-5 * len(anchor) * worth[c].sum())  # and rounding
    return near, error


def _search(same_label: bool, count: int):
    """For each anchor and range of scores, the best ``count`` rows of a block within that range."""

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = {"anchor": [], "number": [], "found": [], "score": []}
        if not rows.num_rows or not anchors.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in out})
        x, wanted = matrix(rows["vector"]), matrix(anchors["vector"])
        lengths = [np.linalg.norm(v.astype(float), axis=1).max() for v in (x, wanted)]
        if lengths[0] * lengths[1] < 2**53:  # faster, and as exact for whole numbers of this size
            x, wanted = x.astype(float), wanted.astype(float)
        labels, keys, aligned, rest = rows["label"].to_numpy(), rows["key"].to_numpy(), matrix(rows["aligned"]), rows["rest"].to_numpy()
        words = np.moveaxis(matrix(rows["codes"]).view(np.uint64).reshape(len(x), CODES, -1), 2, 0)
        for anchor, vector in zip(anchors.select(["id", "key", "label", "ranges"]).to_pylist(), wanted):
            mine = np.flatnonzero((labels == anchor["label"]) & (keys != anchor["key"]) if same_label else labels != anchor["label"])
            if not len(mine):
                continue
            near, error = _intervals(vector.astype(float), words[:, mine], aligned[mine], rest[mine])
            for r in anchor["ranges"]:

                def scored(some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                    """Those of ``some`` within the range, and their exact scores."""
                    scores = (x[mine[some]] @ vector).astype(np.int64)
                    fitting = (scores >= r["lowest"]) & (scores <= r["highest"])
                    return mine[some[fitting]], scores[fitting]

                within = np.flatnonzero((near + error >= r["lowest"]) & (near - error <= r["highest"]))
                if len(within) > 8 * count:
                    # the scores of some likely rows show what the others must reach
                    target = min(r["highest"], near[within].max())
                    likely = within[np.argpartition(np.abs(near[within] - target), 8 * count)[:8 * count]]
                    reached = np.sort(scored(likely)[1])[::-1]
                    if len(reached) >= count:
                        within = within[near[within] + error[within] >= reached[count - 1]]
                some, scores = scored(within)
                best = _best(scores, keys[some], count)
                out["anchor"] += [anchor["id"]] * len(best)
                out["number"] += [r["number"]] * len(best)
                out["found"] += keys[some[best]].tolist()
                out["score"] += scores[best].tolist()
        return pa.table({c: pa.array(v, pa.int64()) for c, v in out.items()})

    return search


def _best_scored(rows: DataFrame, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
    """For each ``anchor`` and range ``number``, the best ``count`` rows: ``found``, ``score`` and ``place``."""
    blocks, parts = (max(1, -(-t.count() // size)) for t, size in ((rows, BLOCK_ROWS), (anchors, BLOCK_ANCHORS)))

    def dealt(table: DataFrame, name: str, n: int, other: str, m: int) -> DataFrame:
        """Each row in one of n groups, beside every group of the other table."""
        return table.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))))

    met = dealt(rows, "block", blocks, "part", parts).groupBy("block", "part").cogroup(
        dealt(anchors, "part", parts, "block", blocks).groupBy("block", "part"))
    found = met.applyInArrow(_search(same_label, count), "anchor long, number long, found long, score long")
    order = Window.partitionBy("anchor", "number").orderBy(F.desc("score"), "found")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def mine_hard_negatives(
    vectors: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
) -> DataFrame:
    """The best ``negatives`` of each ``anchor`` row and each of its ``positives`` best rows of the same label.

    A row's score is its inner product with the anchor, of entries times ``SCALE`` and rounded down.
    Negatives have another label and ``low`` to ``high`` hundredths of the positive's score. Higher
    scores come first, ties by smaller key. The result names the keys as ``anchor_id``, ``positive_id``
    and ``negative_id``, with both scores and the negative's ``rank`` from 1.

    Keys and labels are whole numbers. Rows without key or label take no part, nor do vectors that are
    null, empty, of an unusual length or hold a null or non-finite entry. Rows that share the anchor's
    key are not its positives; other repeated rows count one by one. A positive that scores below zero
    has no negatives. Scores must fit in 64 bits. An empty table gives an empty result.
    """
    named = vectors.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"),
                           F.col(vector).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    good = usable_vectors(named.where("key IS NOT NULL AND label IS NOT NULL"), "vector")
    whole = good.withColumn("vector", F.transform("vector", lambda c: F.floor(c.cast("double") * SCALE)))
    rows = whole.mapInArrow(
        _with_codes, "key long, label long, vector array<long>, anchor boolean, codes array<long>, aligned array<double>, rest double"
    ).withColumn("id", F.monotonically_increasing_id()).checkpoint()

    # under new names of its own, since it meets the table that it comes from
    anchors = rows.where("anchor").select(*(F.col(c).alias(c) for c in ("id", "key", "label", "vector")))
    everything = F.array(F.struct(F.lit(0).alias("number"), F.lit(-ANY_SCORE).alias("lowest"), F.lit(ANY_SCORE).alias("highest")))
    best = _best_scored(rows, anchors.withColumn("ranges", everything), True, positives).select(
        "anchor", F.col("place").alias("number"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    # whole numbers n with low * positive <= 100 * n <= high * positive
    within = F.struct("number", F.expr(f"({low} * positive_score + 99) div 100").alias("lowest"),
                      F.expr(f"{high} * positive_score div 100").alias("highest"))
    ranges = best.where("positive_score >= 0").groupBy("anchor").agg(F.collect_list(within).alias("ranges"))
    asking = anchors.join(ranges, anchors["id"] == ranges["anchor"]).drop("anchor")
    found = _best_scored(rows, asking, False, negatives)
    return found.join(best, ["anchor", "number"]).join(anchors.select("id", F.col("key").alias("anchor_id")), F.col("anchor") == F.col("id")).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
