"""Rule-based document filter: repetition rules and divergence from a language's usual text.

A document is described by two histograms, the classes its characters fall into and how often it
uses common words. Each is compared with the median histogram of its language by Jensen-Shannon
distance; text unlike its language (menus, tables, shouting, symbol noise, word lists) lies far
from it. Short texts give unreliable histograms, so a minimum length guards both comparisons.

Languages without a list of common words get one from their own documents, if there are enough.
Otherwise everything is one projection per pass: the first pass takes the median histograms per language (one
row per language reaches the driver), the second compares each document with them. No text moves
between executors, only word counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import SPACE, computed_once, words_of

SYMBOLS = "#*$%&|<>"

# frequent function words of each language; they are the bins of the common-word histogram
COMMON_WORDS = {
    "en": "the of and to in a is that for it with was on by be",
    "fr": "le de la les et des en un du une est que pour dans qui",
    "de": "der die und in den von zu das mit sich des auf für ist nicht",
    "es": "de la que el en y a los se del las un por con una",
}

CHARACTER_CLASSES = 6  # capitals, digits, sentence marks, white space, other signs, remaining letters

MIN_WORDS = 50
MIN_DOCUMENTS = 100  # from which a language has usual text of its own
MAX_REPEAT_PERCENT = 50
# rejected: characters far from the language's usual ones, or characters and words both unusual
MAX_CLASS_DISTANCE = 0.28
MAX_BOTH_DISTANCES = (0.18, 0.20)


def _chars_in(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", "")).cast("long")


def _with_repeated_windows(rows: DataFrame) -> DataFrame:
    """Add ``_starts``, the sorted positions of three-word windows that occur at least twice in ``_words``.

    Sorting the hashes shows which repeat. With few such hashes, a look-up per window finds the
    positions; with many, sorting (hash, position) pairs does so in n log n steps.
    """
    words = F.col("_words")
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )
    looked_up = F.filter(
        F.transform("_windows", lambda h, i: F.when(F.array_contains("_twice", h), i)), lambda i: i.isNotNull()
    )
    paired = F.transform(
        F.filter(
            "_pairs", lambda w, i: (w["h"] == F.get("_pairs", i + 1)["h"]) | (w["h"] == F.get("_pairs", i - 1)["h"])
        ),
        lambda w: w["i"],
    )
    pairs = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return (
        rows.withColumn("_windows", windows)
        .withColumn("_ordered", F.sort_array("_windows"))
        .withColumn("_twice", F.array_distinct(F.filter("_ordered", lambda h, i: h == F.get("_ordered", i + 1))))
        .withColumn("_pairs", F.when(F.size("_twice") > 24, pairs))
        .withColumn("_starts", F.when(F.col("_pairs").isNull(), looked_up).otherwise(F.sort_array(paired)))
        .drop("_windows", "_ordered", "_twice", "_pairs")
    )


def _covered(starts: Column) -> Column:
    """Words covered by windows of three that begin at the sorted positions ``starts``."""
    gaps = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3))))
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)


def _one_of(words: list[str]) -> Callable[[Column], Column]:
    return lambda word: word.isin(words)


def common_words(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[str]]:
    """The words of ``COMMON_WORDS``, and the most frequent ones of each other language with ``MIN_DOCUMENTS``."""
    found = {language: words.split() for language, words in COMMON_WORDS.items()}
    other = docs.where(~F.col(lang).isin(*COMMON_WORDS)).select(F.col(lang).alias("_lang"), F.col(text).alias("_text"))
    large = [r["_lang"] for r in other.groupBy("_lang").count().where(F.col("count") >= MIN_DOCUMENTS).collect()]
    if large:
        words = other.where(F.col("_lang").isin(*large)).select("_lang", F.explode(words_of(F.col("_text"))).alias("word"))
        counts = words.groupBy("_lang", "word").count().checkpoint()
        totals = counts.groupBy("_lang").agg(F.sum("count").alias("total"))
        frequent = counts.join(F.broadcast(totals), "_lang").where("500 * count >= total").collect()  # 500 a language at most
        for language in large:
            mine = sorted((-r["count"], r["word"]) for r in frequent if r["_lang"] == language)
            if mine:
                found[language] = [word for _, word in mine[:15]]
    return found


def _histograms(rows: DataFrame, common: dict[str, list[str]]) -> DataFrame:
    """Add ``classes``, the shares of each character class, and ``common``, those of common words.

    The column ``common`` holds the share of each word that the argument lists for the document's language,
    then that of all other words; it is null for a language without a list.
    """
    text = F.col("_text")
    n = F.greatest(F.length(text), F.lit(1))
    counts = [
        _chars_in(text, r"\p{Lu}"),
        _chars_in(text, "0-9"),
        _chars_in(text, r".,;:'\"()?\-"),
        (F.length(text) - F.length(F.array_join("_words", ""))).cast("long"),
        F.length(F.regexp_replace(text, rf"[\p{{L}}\p{{M}}0-9.,;:'\"()?\-{SPACE}]+", "")).cast("long"),
    ]
    hits = F.lit(None).cast("array<int>")
    seen = F.array().cast("array<string>")
    for language, words in common.items():
        mine = F.col("_lang") == language
        seen = F.when(mine, F.filter("_words", _one_of(words))).otherwise(seen)
        hits = F.when(mine, F.array(*[F.size(F.filter("_seen", _one_of([w]))) for w in words])
                      ).otherwise(hits)
    return (
        rows.withColumn("_counts", F.array(*counts))
        .withColumn("_seen", seen)
        .withColumn("_hits", hits)
        .withColumn("_letters", n - F.aggregate("_counts", F.lit(0).cast("long"), lambda a, c: a + c))
        .withColumn("classes", F.transform(F.concat("_counts", F.array("_letters")), lambda c: c / n))
        .withColumn("_rest", F.array(F.size("_words") - F.size("_seen")))
        .withColumn("common", F.transform(F.concat("_hits", "_rest"), lambda c: c / F.greatest(F.size("_words"), F.lit(1))))
        .drop("_counts", "_seen", "_hits", "_rest", "_letters")
    )


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1, base 2) of two share arrays of equal length."""

    def part(a: Column, m: Column) -> Column:
        return F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: (part(a, (a + b) / 2) + part(b, (a + b) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, t: total + t), F.lit(0.0)))


def language_references(
    docs: DataFrame, common: dict[str, list[str]], text: str = "text", lang: str = "lang"
) -> dict[str, dict[str, list[float]]]:
    """Usual histograms of the documents of at least ``MIN_WORDS`` words, by language.

    Each bin holds the median over the documents, which junk among them barely moves. The key
    ``""`` stands for any other or missing language, so the result has at most one entry per
    language in ``common`` and one more, whatever the data.
    """
    known = F.when(F.col(lang).isin(*common), F.col(lang)).otherwise("")
    rows = _histograms(
        docs.select(known.alias("_lang"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
        .withColumn("_words", words_of(F.col("_text")))
        .where(F.size("_words") >= MIN_WORDS),
        common,
    )
    bins = {"classes": CHARACTER_CLASSES, "common": 1 + max(map(len, common.values()))}
    medians = [F.percentile_approx(F.get(name, F.lit(i)), 0.5, 1000).alias(f"{name}{i}")
               for name, n in bins.items() for i in range(n)]
    found = {}
    for r in rows.groupBy("_lang").agg(*medians).collect():
        shares = {name: [r[f"{name}{i}"] for i in range(n) if r[f"{name}{i}"] is not None] for name, n in bins.items()}
        found[r["_lang"]] = {name: [v / sum(values) for v in values] for name, values in shares.items()}
    return found


def judge_documents(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Each document as ``row`` (all its columns) with its figures and verdict in ``quality``.

    ``quality`` holds ``n_words``; ``word_chars``, characters in words; ``n_symbols``;
    ``n_dup_lines``, lines that repeat an earlier one; ``n_repeat_words``, words inside three-word
    windows found twice or more; ``base_failed``, too short or too repetitive;
    ``class_distance`` and ``word_distance`` from the language's usual histograms; and ``kept``.

    A null or empty text has no words and is not kept. Documents of a null or rare
    language are compared with each other, by character classes only. Repeated rows are judged alike, each on its own. An empty
    table gives an empty result. Input columns stay inside ``row``, so their names cannot clash.
    """
    common = common_words(docs, text, lang)
    references = language_references(docs, common, text, lang)
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("_text"),
                       F.col(lang).alias("_lang")).withColumn("_words", words_of(F.col("_text")))
    rows = _with_repeated_windows(_histograms(rows, common))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    rows = (
        rows.withColumn("_lines", lines)
        .withColumn("_n", F.size("_words").cast("long"))
        .withColumn("_repeat", _covered(F.col("_starts")))
    )

    def distance(name: str) -> Column:
        by_lang = {k: js_distance(F.col(name), F.array(*map(F.lit, v[name])))
                   for k, v in references.items() if v[name]}
        other = by_lang.pop("", F.lit(0.0))
        for language, value in by_lang.items():
            other = F.when(F.col("_lang") == language, value).otherwise(other)
        return other

    failed = (F.col("_n") < MIN_WORDS) | (100 * F.col("_repeat") > MAX_REPEAT_PERCENT * F.col("_n"))
    rows = rows.withColumn("_class", distance("classes")).withColumn("_word", distance("common"))
    unlike = (F.col("_class") > MAX_CLASS_DISTANCE) | (
        (F.col("_class") > MAX_BOTH_DISTANCES[0]) & (F.col("_word") > MAX_BOTH_DISTANCES[1])
    )
    return rows.select(
        "row",
        F.struct(
            F.col("_n").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            _chars_in(F.col("_text"), SYMBOLS).alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.col("_repeat").alias("n_repeat_words"),
            failed.alias("base_failed"),
            F.col("_class").alias("class_distance"),
            F.col("_word").alias("word_distance"),
            (~failed & ~unlike & computed_once()).alias("kept"),
        ).alias("quality"),
    )


def keep_good_documents(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return judge_documents(docs, text, lang).where("quality.kept").select("row.*")
