"""Short fingerprints of texts that tell how alike two texts are.

One-permutation MinHash: every five-word shingle is hashed once, the hash's upper bits choose one
of ``BINS`` bins, and each bin keeps its smallest hash. An empty bin borrows from a filled one that
it finds by hashing its own number again and again; all texts probe in the same order, so alike
texts borrow alike (optimal densification). Of every bin only the ``BITS`` lowest bits are kept.
Equal bits by chance are corrected for when two fingerprints are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import computed_once, shingle_hashes, words_of
from shoplens.operators.ranking import ranked_with_total

WORDS = 5
BINS = 256
BITS = 8
PROBES = 12

_SHIFT = 64 - (BINS - 1).bit_length()


def _bin(value: Column) -> Column:
    return F.shiftright(value, _SHIFT)


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the fingerprint of the column ``text`` with one byte for each of ``BINS`` bins.

    A text of one to four words is one shingle. A null text, or one without words, has no bytes.
    """
    # the largest hash of every bin marks it as empty, and puts all bins in order once sorted
    marks = [((b + 1) << _SHIFT) - 1 for b in range(-BINS // 2, BINS // 2)]
    firsts = F.filter("_sorted", lambda h, i: (i == 0) | (_bin(h) != _bin(F.get("_sorted", i - 1))))
    mark = F.lit((1 << _SHIFT) - 1)

    def filled(value: Column, i: Column) -> Column:
        probes = [F.get("_bins", F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(PROBES)]
        # then the filled bin that comes first in an order hashed from the empty one's number
        nearest = F.array_min(F.transform("_bins", lambda v, b: F.when(
            v.isNotNull(), F.shiftleft(F.xxhash64(b, i), BITS).bitwiseOR(v.bitwiseAND(F.lit(2**BITS - 1))))))
        low = F.coalesce(value, *probes, nearest).bitwiseAND(F.lit(2**BITS - 1))
        return F.substring(F.hex(low + 2**BITS), 2, 2)

    return (
        rows.withColumn("_words", words_of(F.col(text)))
        .withColumn("_sorted", F.sort_array(F.concat(shingle_hashes("_words", WORDS), F.array(*map(F.lit, marks)))))
        .withColumn("_bins", F.transform(firsts, lambda h: F.when(h.bitwiseAND(mark) != mark, h)))
        .withColumn(name, F.when((F.size("_words") > 0) & computed_once(), F.unhex(F.array_join(F.transform("_bins", filled), "")))
                    .otherwise(F.lit(b"")))
        .drop("_words", "_sorted", "_bins")
    )


def likeness(a: str, b: str) -> Column:
    """Estimated share of shingles that two texts have in common (0 to 1), from their fingerprints.

    Two texts without words are alike; one with and one without are not.
    """
    equal = F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1)))
    same = F.size(equal) / F.lit(float(BINS))
    chance = 2.0**-BITS
    return (
        F.when((F.length(a) == 0) | (F.length(b) == 0), (F.length(a) == F.length(b)).cast("double"))
        .otherwise(F.greatest(F.lit(0.0), (same - chance) / (1 - chance)))
    )


def compare_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edit of it, and compare both and the next document's.

    The documents form a ring by descending key. The edit replaces the last half of a text (its
    length in code points halved, rounded down) by as much of the start of the next document's.

    A null text counts as empty. Rows that share a key, or have none, have the same next document;
    where that key repeats, the text with the smallest hash stands for it. A lone key is its own
    next. An empty table gives an empty result. Other columns are not read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("_key"), body.alias("text"))
    named = F.when(F.col("_key") != "", F.col("_key")).cast(docs.schema[key].dataType)
    ring = rows.groupBy("_key").agg(
        named.alias("key"), F.min(F.xxhash64("text")).alias("pick"), F.max(F.length("text")).alias("longest")
    )
    ranked, total = ranked_with_total(ring, [F.col("key").desc_nulls_last(), F.col("_key")], "place")
    after = ranked.select(F.col("_key").alias("_next"), "pick", (F.pmod(F.col("place") - 2, F.lit(max(total, 1))) + 1).alias("place"))
    links = ranked.select(F.col("_key").alias("_for"), "longest", "place").join(after, "place").drop("place")

    # each side of the ring sends only what the other needs: the part of a text that an edit keeps, and
    # the start of the next text, which gets its fingerprint only once it has met its neighbour
    met = rows.join(links, F.col("_key") == F.col("_next")).where(F.xxhash64("text") == F.col("pick"))
    heads = (
        with_fingerprint(met, "text", "next")
        .select("_for", F.substring("text", F.lit(1), F.floor(F.col("longest") / 2).cast("int")).alias("head"), "next")
        .dropDuplicates(["_for"])
    )
    half = F.floor(F.col("size") / 2).cast("int")
    starts = with_fingerprint(rows, "text", "own").withColumn("size", F.length("text")).select(
        "_key", "size", "own", F.substring("text", F.lit(1), F.col("size") - half).alias("start"))
    both = starts.join(heads, F.col("_key") == F.col("_for")).withColumn(
        "edited", F.concat("start", F.substring("head", F.lit(1), half)))
    return with_fingerprint(both, "edited", "other").select(
        named.alias(key),
        F.col("size").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.hex("own").alias("fingerprint"),
        F.hex("other").alias("edited_fingerprint"),
        likeness("own", "other").alias("near_edited"),
        likeness("own", "next").alias("near_next"),
    )
