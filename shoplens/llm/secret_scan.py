"""Credentials in text, told apart by who else has them.

Each text is scanned for assignments to secret-like names, cloud access keys and long hexadecimal
strings, and for other words shaped like keys. What a match means depends on the corpus: a value
that many owners share is an example copied from documentation, while one that a single owner has
looks live. So the hashes of all values are counted by distinct repository and owner, and every
match carries those counts. Only matches travel between executors, never texts.
"""

from __future__ import annotations

import re

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("assign", "access", "hex", "key")
BASE_KINDS = KINDS[:3]

# letters of the names match in either case; the value is group 2
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# words of 20 or more key characters with a digit, a small and a capital letter
KEY = re.compile(r"(?<![\w+/=-])(?=[\w+/=-]*[0-9])(?=[\w+/=-]*[a-z])(?=[\w+/=-]*[A-Z])[A-Za-z0-9_+/=-]{20,}(?![\w+/=-])")

# a value that this many owners or repositories share counts as a copied example
COMMON_OWNERS = 3
COMMON_REPOSITORIES = 1000
MASK = "[secret]"
SALTS = 16

SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                     T.StructField("kind", T.IntegerType()), T.StructField("value", T.LongType())])


def spans_in(text: str) -> list[tuple[int, int, int, int]]:
    """Matches in one text as (start, end, index in ``KINDS``, hash of the value), in order."""
    found = []
    for m in ASSIGN.finditer(text):
        if len(m[2]) >= 6:
            found.append((*m.span(), 0, m[2]))
    found += [(*m.span(), 1, m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), 2, m[0]) for m in HEX.finditer(text)]
    taken, at, reach = sorted(found), 0, 0  # both lists are in order, so one walk finds the free words
    for word in (m for part in re.finditer(r"[\w+/=-]{20,}", text) for m in KEY.finditer(text, *part.span())):
        start, end = word.span()
        while at < len(taken) and taken[at][0] < end:
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= start:
            found.append((start, end, 3, word[0]))
    return [(s, e, k, xxhash.xxh64_intdigest(v) - 2**63) for s, e, k, v in sorted(found, key=lambda x: (x[0], x[2]))]


@F.pandas_udf(T.ArrayType(SPAN))
def _spans(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: spans_in(t or ""))


@F.pandas_udf(T.StringType())
def _masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def mask(text, marked):
        done, at = [], 0
        for start, end in sorted((s["start"], s["end"]) for s in marked):
            if end > at:
                done += [text[at:max(start, at)], MASK if start >= at else ""]
                at = end
        return "".join(done) + text[at:]

    return pd.Series([t if t is None or m is None else mask(t, m) for t, m in zip(texts, spans)])


def find_secrets(
    docs: DataFrame, key: str = "doc_id", text: str = "text", repository: str = "doc_id", owner: str = "source"
) -> DataFrame:
    """Per document: its key, a hash of its text, and its matches with how many share their values.

    ``secrets`` lists the matches by position: ``start`` and ``end`` (code points, end exclusive),
    ``kind``, ``repositories`` and ``owners`` (how many distinct ones hold the value; a missing
    name counts as one) and ``live``, true if fewer than ``COMMON_OWNERS`` owners and
    ``COMMON_REPOSITORIES`` repositories hold it.

    A null or empty text has no matches. Repeated rows are reported once each. An empty table
    gives an empty result. Other columns are not read.
    """
    found = (
        docs.select(
            F.col(key).alias("key"),
            F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_hash"),
            F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
            F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
            _spans(F.col(text)).alias("spans"),
        )
        .checkpoint()
        .withColumn("row", F.monotonically_increasing_id())
    )
    matches = found.select("row", "repository", "owner", F.explode("spans").alias("span"))
    # counted in two steps, so a value found everywhere is summed where it is read
    holders = matches.select(F.col("span.value").alias("value"), "repository", "owner").distinct()
    by_owner = holders.groupBy("value", "owner").agg(F.count("repository").alias("n"))
    shared = by_owner.groupBy("value").agg(F.sum("n").alias("repositories"), F.count("owner").alias("owners"))
    # a value may be in a third of the documents, so its matches are dealt out over several tasks
    salted = shared.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    judged = (
        matches.withColumn("value", F.col("span.value")).withColumn("salt", F.pmod(F.col("row"), F.lit(SALTS)).cast("int"))
        .join(salted, ["value", "salt"])
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct(
            F.col("span.start"), F.col("span.kind").alias("order"), F.col("span.end"), "repositories", "owners",
        ))).alias("spans"))
    )
    names = F.array(*map(F.lit, KINDS))
    return (
        found.drop("spans")
        .join(judged, "row", "left")
        .select("key", "text_hash", F.transform(
            F.coalesce("spans", F.array()),
            lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["order"]).alias("kind"),
                               s["repositories"].alias("repositories"), s["owners"].alias("owners"),
                               ((s["owners"] < COMMON_OWNERS) & (s["repositories"] < COMMON_REPOSITORIES)).alias("live")),
        ).alias("secrets"))
    )


def mask_live_secrets(
    docs: DataFrame, key: str = "doc_id", text: str = "text", repository: str = "doc_id", owner: str = "source",
    length: str | None = None,
) -> DataFrame:
    """All documents and columns, with live-looking secrets in the text replaced by ``MASK``.

    Values that many owners share stay. If ``length`` names a column, it is set to the new length.
    """
    live = (
        find_secrets(docs, key, text, repository, owner)
        .withColumn("secrets", F.filter("secrets", lambda s: s["live"]))
        .where(F.size("secrets") > 0)
        .dropDuplicates(["key", "text_hash"])
    )
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(
        live, F.col(f"row.{key}").eqNullSafe(F.col("key")) & (F.xxhash64(F.coalesce(F.col(f"row.{text}"), F.lit(""))) == F.col("text_hash")),
        "left",
    ).withColumn("_masked", F.when(F.col("secrets").isNull(), F.col(f"row.{text}")).otherwise(_masked(f"row.{text}", "secrets")))
    new = {text: F.col("_masked")}
    if length:
        new[length] = F.when(F.col("secrets").isNull(), F.col(f"row.{length}")).otherwise(F.length("_masked"))
    return joined.select(*[new.get(c, F.col("row")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])
