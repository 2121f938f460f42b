"""Documents whose sets of word n-grams are similar, by an exact size-aware join.

Two sets with a Jaccard similarity of at least ``PERCENT`` hundredths differ in few elements, which
bounds what they must have in common. Small and large sets use that differently:

* Light sets enumerate their subsets of the sizes that a common part can have. Similar sets name
  the same subset.
* Heavy sets are split by hash into more parts than the difference can touch, so similar sets have
  equal parts. Their hashes form inverted lists, which are scanned for sets that share one.

A light set of n elements has a number of subsets that grows fast with n, a heavy one a number of
parts that grows slowly; the boundary lies where subsets start to cost more.

Copies have equal sets and count as one set throughout. In each list, all sets are first compared
with a hub drawn from it. A set is in many lists and so meets many hubs, which joins large groups of
near copies without listing their pairs. Lists that then still hold several components are mostly
short, and their sets are compared pair by pair. Similar sets share several lists, so only sets in as many
long ones can still have missed each other. Of those the shingles are counted, and the sets that share a
rare one are compared. Sketches rule out most pairs before any shingles are sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count
from math import comb, exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.words import computed_once, shingle_hashes, words_of
from shoplens.session import checkpoint_once

WORDS = 4
PERCENT = 85
SUBSET_COST = 4  # subsets per part from which parts are cheaper
SHORT_LIST = 8  # sets in a list up to which all its pairs are compared

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def with_shingles(rows: DataFrame, text: str, n: int = WORDS) -> DataFrame:
    """Replace the column ``text`` by ``shingles``, hashes of its distinct n-word shingles, and ``set``, their hash.

    A-Z count as lower case. A text of fewer words is one shingle; one without words has none, and
    its ``set`` is null.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (
        rows.withColumn("_words", words_of(F.translate(text, upper, upper.lower()))).drop(text)
        .withColumn("shingles", F.array_distinct(shingle_hashes("_words", n))).drop("_words")
        .withColumn("set", F.when((F.size("shingles") > 0) & computed_once(), F.xxhash64(F.sort_array("shingles"))))
    )


def largest_partner(n: int, percent: int) -> int:
    """Elements of the largest set that can be similar to a set of ``n``."""
    return n * 100 // percent


def _parts(n: int, percent: int) -> tuple[int, int]:
    """Parts for sets of up to ``n`` elements and larger partners, and how many of them stay untouched."""
    touched = (n + largest_partner(n, percent)) * (100 - percent) // (100 + percent)
    empty = (touched + 1) * exp(-0.85 * n / (touched + 1))
    spare = 2 + int(empty + 2 * sqrt(empty))
    return touched + 1 + spare, 1 + spare


def _subsets(n: int, percent: int) -> int:
    return sum(comb(n, k) for k in range(n * (100 - percent) // 100 + 1))


def first_heavy(percent: int = PERCENT) -> int:
    """The smallest set size for which subsets cost more than parts."""
    return next(n for n in count(1) if _subsets(n, percent) > SUBSET_COST * _parts(n, percent)[0])


def _classes(largest: int, percent: int) -> np.ndarray:
    """First sizes of size classes; similar sets are in the same class or in neighbouring ones."""
    starts = [first_heavy(percent)]
    while starts[-1] <= largest:
        starts.append(largest_partner(starts[-1], percent) + 1)
    return np.array([*starts, largest_partner(starts[-1], percent) + 1])


def _light_keys(hashes: np.ndarray, percent: int) -> list[int]:
    elements = hashes.tolist()
    total, left_out = sum(elements), range(len(elements) * (100 - percent) // 100 + 1)
    return [((total - sum(out)) * int(_MIX[0]) + len(elements) - k) % 2**64
            for k in left_out for out in combinations(elements, k)]


def _split(hashes: np.ndarray, owner: np.ndarray, level: np.ndarray, starts: np.ndarray, percent: int):
    """Each set's parts, how many of them stay untouched, the place of its first part, and the place of each element's part."""
    shape = np.array([_parts(int(s) - 1, percent) for s in starts[1:]])
    parts, untouched = shape[level, 0], shape[level, 1]
    first = np.concatenate([[0], np.cumsum(parts)])
    part = (hashes * _MIX[1] >> np.uint64(32)) % parts[owner].astype(np.uint64)
    return parts, untouched, first, first[owner] + part.astype(np.int64)


def _heavy_keys(hashes: np.ndarray, owner: np.ndarray, level: np.ndarray, starts: np.ndarray, percent: int):
    """Keys of the parts of many sets at once, as (index of the set, key). ``level`` is each set's scheme."""
    parts, untouched, first, place = _split(hashes, owner, level, starts, percent)
    sums, filled = np.zeros(first[-1], dtype=np.uint64), np.zeros(first[-1], dtype=bool)
    np.add.at(sums, place, hashes)
    filled[place] = True
    sets = np.repeat(np.arange(len(parts)), parts)
    index = (np.arange(first[-1]) - first[sets]).astype(np.uint64)
    keys = (sums ^ (sums >> np.uint64(29))) * _MIX[0] + (index * np.uint64(1009) + level[sets].astype(np.uint64)) * _MIX[2]
    # similar sets agree in ``untouched`` parts. If all those are empty, both have as many empty ones in
    # common, and so share one among the first few of them
    empty = np.flatnonzero(~filled)
    rank = np.arange(len(empty)) - np.searchsorted(empty, first[sets[empty]])
    holes = np.bincount(sets[empty], minlength=len(parts))
    filled[empty[rank <= (holes - untouched)[sets[empty]]]] = True
    return sets[filled], keys[filled]


def _keys(percent: int):
    heavy = first_heavy(percent)
    lightest_pair = largest_partner(heavy - 1, percent)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies that one task reads are listed once
        for whole in batches:
            new = [i is not None and i not in seen and not seen.add(i) for i in whole.column(0).to_pylist()]
            whole = whole.filter(pa.array(new, pa.bool_()))
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                column = batch.column(1)
                sizes = np.diff(column.offsets.to_numpy())
                ids = batch.column(0).to_numpy()
                hashes = column.flatten().to_numpy().view(np.uint64)
                ends = np.cumsum(sizes)
                found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64))]
                for i in np.flatnonzero((sizes > 0) & (sizes <= lightest_pair)):
                    some = np.array(_light_keys(hashes[ends[i] - sizes[i]:ends[i]], percent), dtype=np.uint64)
                    found.append((np.full(len(some), i), some))
                if (large := sizes >= heavy).any():
                    starts = _classes(int(sizes.max()), percent)
                    level = np.searchsorted(starts, sizes, side="right") - 1
                    owner = np.repeat(np.arange(len(sizes)), sizes)
                    for chosen, own in ((large, level), (large & (level > 0), level - 1)):
                        new = np.cumsum(chosen) - 1
                        mine = chosen[owner]
                        if mine.any():
                            i, k = _heavy_keys(hashes[mine], new[owner[mine]], own[chosen], starts, percent)
                            found.append((np.flatnonzero(chosen)[i], k))
                index, key = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(ids[index]), pa.array(key.view(np.int64))], ["set", "key"])

    return keys


def least_shared(sizes: np.ndarray, hashes: np.ndarray, percent: int) -> np.ndarray:
    """For each set, a number of keys that it has in common with every similar set.

    ``hashes`` holds the elements of all sets, one set after the other. Untouched parts give both sets the same
    key unless they are empty, so a set with few empty parts shares several keys.
    """
    least = np.ones(len(sizes), dtype=np.int64)
    heavy = sizes > largest_partner(first_heavy(percent) - 1, percent)  # similar to no light set
    if heavy.any():
        starts = _classes(int(sizes.max()), percent)
        level = np.searchsorted(starts, sizes[heavy], side="right") - 1
        owner = np.repeat(np.arange(len(level)), sizes[heavy])
        mine = hashes[np.repeat(heavy, sizes)]
        for own in (level, np.maximum(level - 1, 0)):  # the schemes shared with larger and with smaller sets
            parts, untouched, first, place = _split(mine, owner, own, starts, percent)
            filled = np.zeros(first[-1], dtype=np.int64)
            filled[place] = 1
            shared = untouched - parts + np.add.reduceat(filled, first[:-1])
            least[heavy] = shared if own is level else np.minimum(least[heavy], shared)
    return np.maximum(least, 1)


def _in_enough_lists(percent: int):
    """Keep the sets whose number of ``lists`` is at least what they share with similar sets."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = batch.column("shingles")
            least = least_shared(np.diff(shingles.offsets.to_numpy()), shingles.flatten().to_numpy().view(np.uint64), percent)
            yield batch.filter(pa.array(batch.column("lists").to_numpy() >= least))

    return chosen


# 1024 bits, of which each shingle flips one. Two sets differ in at least as many shingles as bits
SKETCH = """transform(sequence(0, 15), word -> aggregate(
    filter(shingles, h -> (shiftright(h, 6) & 15) = word), 0L, (bits, h) -> bits ^ shiftleft(1L, cast(h & 63 AS int))))"""
DIFFERING_BITS = "aggregate(zip_with(sketch, _sketch, (x, y) -> bit_count(x ^ y)), 0, (total, bits) -> total + bits)"


def _may_be_similar(percent: int) -> Column:
    """Whether sizes (``n``, ``_n``) and sketches (``sketch``, ``_sketch``) leave it open that two sets are similar."""
    return (100 * F.least("n", "_n") >= percent * F.greatest("n", "_n")) & F.expr(
        f"{DIFFERING_BITS} <= (n + _n) * {100 - percent} div {100 + percent}")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of set ids whose sets are similar."""
    size = F.size("shingles")
    pairs = (
        pairs.join(sets.select(F.col("set").alias("a"), size.alias("_n"), F.col("sketch").alias("_sketch")), "a")
        .join(sets.select(F.col("set").alias("b"), size.alias("n"), "sketch"), "b")
        .where(_may_be_similar(percent)).select("a", "b")
    )
    size_a, size_b = F.size("_x"), F.size("_y")
    common = F.size(F.array_intersect("_x", "_y"))
    return (
        pairs.join(sets.select(F.col("set").alias("a"), F.col("shingles").alias("_x")), "a")
        .join(sets.select(F.col("set").alias("b"), F.col("shingles").alias("_y")), "b")
        .where((100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))
               & (100 * common >= percent * (size_a + size_b - common)))
        .select("a", "b")
    )


def _with_hubs(lists: DataFrame) -> DataFrame:
    """Pairs of each set and its list's hub, a set drawn by hash."""
    hub = F.min(F.struct(F.xxhash64("key", "set"), "set")).over(W.partitionBy("key"))["set"]
    return lists.select("set", hub.alias("hub")).where("set <> hub").select(
        F.least("set", "hub").alias("a"), F.greatest("set", "hub").alias("b")).distinct()


def _still_apart(lists: DataFrame, components: DataFrame) -> DataFrame:
    """The lists that hold sets of several components, with each set's ``component`` and the list's ``length``."""
    same_key = W.partitionBy("key")
    return (
        lists.join(components, lists["set"] == components["node"], "left")
        .select("key", "set", F.coalesce("component", "set").alias("component"))
        .withColumn("least", F.min("component").over(same_key)).withColumn("most", F.max("component").over(same_key))
        .withColumn("length", F.count(F.lit(1)).over(same_key))
        .where("least <> most").drop("least", "most")
    )


def _in_short_lists(apart: DataFrame) -> DataFrame:
    """Pairs of sets in different components that share a list of at most ``SHORT_LIST`` sets."""
    members = apart.where(F.col("length") <= SHORT_LIST).groupBy("key").agg(
        F.collect_list(F.struct("set", "component")).alias("members"))
    return (
        members.select("members", F.explode("members").alias("_a")).select("_a", F.explode("members").alias("_b"))
        .where("_a.set < _b.set AND _a.component <> _b.component")
        .select(F.col("_a.set").alias("a"), F.col("_b.set").alias("b")).distinct()
    )


def _sharing_rare(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different components that share one of their rarest shingles.

    Of a set's n shingles, a similar one lacks at most ``100 - percent`` hundredths, so it has one of
    any larger number of them; of the smaller set's it lacks only about half as many. In an order that is the
    same for all sets, their first common shingle therefore comes early in both. With the rarest first, sets
    that only quote the same passage or follow one template are kept apart: the smaller one's are its own.
    Sketches keep apart most of those that are nearly similar.
    """
    shingles = sets.select("set", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    sketches = sets.select("set", "sketch")
    shared = shingles.withColumn("seen", F.count(F.lit(1)).over(W.partitionBy("shingle"))).where("seen > 1")
    # those that no other set has are the rarest; their number is enough, so they are not sent on
    same_set = W.partitionBy("set")
    ranked = shared.withColumn("rank", F.col("n") - F.count(F.lit(1)).over(same_set)
                               + F.row_number().over(same_set.orderBy("seen", "shingle")))
    rare = checkpoint_once(ranked.where(F.expr(f"rank <= n * {100 - percent} div 100 + 1")).join(sketches, "set"))
    # 2 * percent / (100 + percent) of the smaller set's shingles, rounded up, are common to both
    one = rare.where(F.expr(f"rank <= n - (2 * {percent} * n + {99 + percent}) div {100 + percent} + 1")).select("shingle", F.col("set").alias("a"), F.col("component").alias("_c"), F.col("n").alias("_n"),
                      F.col("sketch").alias("_sketch"))
    return (
        one.join(rare, "shingle")
        .where(F.expr("_n < n OR _n = n AND a < set") & (F.col("_c") != F.col("component"))
               & _may_be_similar(percent))
        .select("a", F.col("set").alias("b")).distinct()
    )


def similar_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """Per document: ``key``, ``n_shingles`` and ``component_id``.

    Documents link if 100 times the size of their sets' intersection is at least ``percent`` times
    that of the union; ``component_id`` is the smallest key that links lead to. Sets are told apart
    by a 64-bit hash. A null, empty or blank text has no shingles and links with nothing. Repeated
    rows are reported once each. A missing key never names a component unless all its keys are
    missing. An empty table gives an empty result. Other columns are not read.
    """
    # rows without a key are told apart by their text
    keyless = F.when(F.col(key).isNull(), F.xxhash64(text)).alias("keyless")
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("_text"), keyless)
    shingled = with_shingles(texts, "_text", n)
    members = checkpoint_once(shingled.select("key", "keyless", "set", F.size("shingles").cast("long").alias("n_shingles")))
    same_key = W.partitionBy("key")
    lists = checkpoint_once(
        shingled.select("set", "shingles")
        .mapInArrow(_keys(percent), "set long, key long")
        .select("set", "key", F.min("set").over(same_key).alias("first"), F.max("set").over(same_key).alias("last"))
        .where("first <> last").select("key", "set").distinct()
    )
    # the shingles of the sets in question, made again from one document each
    listed = lists.select("set").distinct()
    chosen = members.join(listed, "set").groupBy("set").agg(
        F.min(F.struct(F.col("key").isNull().alias("last"), "key", "keyless")).alias("row")
    ).select(F.col("set").alias("_set"), F.col("row.key").alias("_key"), F.col("row.keyless").alias("_keyless"))
    same_row = F.col("key").eqNullSafe(F.col("_key")) & F.col("keyless").eqNullSafe(F.col("_keyless"))
    sets = checkpoint_once(
        with_shingles(texts.join(chosen, same_row), "_text", n)
        .where("set = _set").dropDuplicates(["set"]).select("set", "shingles", F.expr(SKETCH).alias("sketch"))
    )
    links = checkpoint_once(_similar(_with_hubs(lists), sets, percent))
    apart = checkpoint_once(_still_apart(lists, connected_components(links)))
    in_long = apart.where(F.col("length") > SHORT_LIST).groupBy("set", "component").agg(F.count(F.lit(1)).alias("lists"))
    # similar sets that share a short list are compared there, so the others share long ones only
    candidates = in_long.join(sets, "set").select("set", "component", "lists", "shingles", "sketch")
    rest = checkpoint_once(candidates.mapInArrow(_in_enough_lists(percent), candidates.schema).drop("lists"))
    pairs = _in_short_lists(apart).union(_sharing_rare(rest, percent)).distinct()
    groups = connected_components(links.union(checkpoint_once(_similar(pairs, sets, percent))))
    named = members.join(groups, members["set"] == groups["node"], "left").withColumn(
        "group", F.coalesce("component", "set")
    ).select("key", "n_shingles", "group")
    smallest = named.where("group IS NOT NULL").groupBy("group").agg(F.min("key").alias("component_id"))
    return named.join(smallest, "group", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id")
    )


def keep_one_of_each_group(
    docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """The documents without near copies, and of each group of them the one with the smallest key.

    ``n`` and ``percent`` say what a near copy is, as in ``similar_documents``. Rows without a key, and
    those without words, are all kept, as are all rows that repeat a kept key.
    """
    groups = similar_documents(docs, key, text, n, percent)
    extra = groups.where((F.col(key) != F.col("component_id"))).select(F.col(key).alias("_extra")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(extra, F.col(f"row.{key}") == F.col("_extra"), "left_anti").select("row.*")
