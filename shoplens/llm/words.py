"""Words and word n-grams of texts, as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"


def words_of(text: Column) -> Column:
    """Maximal runs of anything but ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), "")


def shingle_hashes(words: str, n: int) -> Column:
    """Hashes of all runs of n words, in order. Fewer words are one run; none have none.

    ``words`` is the name of a column: given an expression, Spark would compute it for every word.
    """
    size = F.size(words)
    return F.transform(
        F.slice(words, 1, F.greatest(size - (n - 1), F.least(size, F.lit(1)))),
        lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, n)]),
    )


def computed_once() -> Column:
    """True, but only known at run time.

    A column that uses it is not copied into the filters that read it. Spark would otherwise expand
    the steps behind such a column inside each other, and split a text again for each of its words.
    """
    return F.spark_partition_id() >= 0
