"""A quality score for text: how well a language model of trusted text predicts it.

The models are interpolated modified Kneser-Ney models of word trigrams, one per language. Their
counts stay in a table that is spread over the cluster by n-gram, and so may grow with the corpus.

A text's log probability is a sum over its n-grams. Each starts as an unknown word; every known
n-gram adds what seeing it changes (``gain``) and every known context what backing off from it costs.
So one join of the texts' n-grams with one table of such terms scores them all.

Trusted texts would look too easy to a model that has counted them. They are therefore split in two
halves with a model each, and every text is scored by the model of the half that it does not belong to.

Documents that are much harder, or much easier, to predict than the trusted ones of their language
are not kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import shingle_hashes, words_of

LANGUAGES = ("en", "fr", "de", "es")
QUANTILES = (0.001, 0.995)
MARGIN = 1.05  # how far beyond a quantile a document may lie, as a factor
GRAM = ["w1", "w2", "w3"]
START, END = " ", "\n"  # no word has white space


def _with_words(rows: DataFrame, text: str, model: str) -> DataFrame:
    """Replace ``text`` by ``words``: hashes of the model and each word, after two starts and before an end."""
    marked = F.concat(F.array(F.lit(START), F.lit(START)), words_of(F.lower(text)), F.array(F.lit(END)))
    return rows.withColumn("_marked", marked).drop(text).withColumn(
        "words", F.transform("_marked", lambda w: F.xxhash64(model, w))).drop("_marked")


def _smoothed(grams: DataFrame, words: list[str], shorter: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The n-grams with ``p`` and ``gain``, and their contexts with ``cost``.

    ``grams`` has ``model``, ``words`` and ``n``, and ``shorter`` the ``p`` of the n-grams without their
    first word. Counts are discounted by how many n-grams of the model are as rare; the mass taken
    from a context goes to the shorter n-grams, or to all words and an unknown one alike.
    """
    rare = grams.groupBy("model").agg(
        *[F.greatest(F.count_if(F.col("n") == k), F.lit(1)).alias(f"n{k}") for k in range(1, 5)])
    y = F.expr("n1 / (n1 + 2 * n2)")
    discounts = [F.least(F.greatest(k - (k + 1) * y * F.col(f"n{k + 1}") / F.col(f"n{k}"), F.lit(0.05)), F.lit(float(k)))
                 for k in (1, 2, 3)]
    rare = rare.select("model", *[d.alias(f"d{k}") for k, d in enumerate(discounts, 1)])
    counted = grams.join(F.broadcast(rare), "model").select(
        "model", *words, "n", F.expr("CASE n WHEN 1 THEN d1 WHEN 2 THEN d2 ELSE d3 END").alias("less"))
    context = ["model", *words[:-1]]
    contexts = counted.groupBy(*context).agg(
        F.sum("n").alias("total"), F.sum("less").alias("taken"), F.count(F.lit(1)).alias("size"))
    if shorter is None:
        seen = counted.join(F.broadcast(contexts), context).withColumn("lower", 1 / (F.col("size") + 1))
    else:
        seen = counted.join(contexts, context).join(shorter.select(*words[1:], F.col("p").alias("lower")), words[1:])
    return seen.select(
        "model", *words,
        F.expr("(n - less + taken * lower) / total").alias("p"),
        F.expr("log1p((n - less) / (taken * lower))").alias("gain"),
    ), contexts.select(*context, F.expr("ln(taken / total)").alias("cost"), "size")


def train(trusted: DataFrame, text: str, model: str) -> tuple[DataFrame, dict[int, float]]:
    """Terms of log probabilities by n-gram (``gram``, ``term``), and the log probability of unknown words by model."""
    words = _with_words(trusted.select(F.col(text).alias("_text"), F.col(model).alias("model")), "_text", "model")
    runs = F.transform(
        F.slice("words", 1, F.size("words") - 2),
        lambda w, i: F.struct(w.alias("w1"), F.get("words", i + 1).alias("w2"), F.get("words", i + 2).alias("w3")))
    threes = words.select("model", F.explode(runs).alias("run")).groupBy("model", "run.w1", "run.w2", "run.w3").agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    # a shorter n-gram counts once for each word that it follows
    twos = threes.groupBy("model", "w2", "w3").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    ones = twos.groupBy("model", "w3").agg(F.count(F.lit(1)).alias("n"))
    terms, shorter, unknown = [], None, {}
    for grams, names in ((ones, GRAM[2:]), (twos, GRAM[1:]), (threes, GRAM)):
        seen, contexts = _smoothed(grams, names, shorter)
        terms.append(seen.select(F.xxhash64(*names).alias("gram"), F.col("gain").alias("term")))
        if shorter is None:
            unknown = {r["model"]: r["cost"] - float(np.log(r["size"] + 1)) for r in contexts.collect()}  # one row per model
        else:
            terms.append(contexts.select(F.xxhash64(*names[:-1]).alias("gram"), F.col("cost").alias("term")))
        shorter = seen
    return reduce(DataFrame.union, terms), unknown


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct n-grams with their number ``n``."""
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            found = [np.unique(grams.values.to_numpy(), return_counts=True) for grams in part.column(1)]
            ids = np.repeat(part.column(0).to_numpy(), [len(grams) for grams, _ in found])
            grams, n = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(grams), pa.array(n.astype(np.int32))], ["id", "gram", "n"])


def _perplexities(texts: DataFrame, terms: DataFrame, unknown: dict[int, float]) -> DataFrame:
    """``perplexity`` by ``id`` for rows of ``id``, ``model``, ``size`` and ``_text``. Rows with the same id have the same text."""
    words = _with_words(texts.select("id", "model", "_text"), "_text", "model").withColumn("_ones", F.slice("words", 2, F.size("words")))
    grams = words.select("id", F.concat(shingle_hashes("_ones", 1), shingle_hashes("words", 2), shingle_hashes("words", 3)).alias("grams"))
    sums = (
        grams.mapInArrow(_distinct, "id long, gram long, n int").join(terms, "gram")
        .groupBy("id").agg(F.sum(F.col("n") * F.col("term")).alias("sum"))
    )
    start: Column = F.lit(0.0)
    for model, value in unknown.items():
        start = F.when(F.col("model") == model, F.lit(value)).otherwise(start)
    # copies add up in both sums
    sizes = texts.groupBy("id", "model").agg(F.sum("size").alias("size"))
    return sizes.join(sums, "id", "left").select(
        "id", F.exp(-(start + F.coalesce("sum", F.lit(0.0)) / F.col("size"))).alias("perplexity"))


def classify_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Per document: ``key``, ``perplexity`` and ``kept``.

    ``labels`` has the ``key`` of trusted documents, which train the models. A document is kept if
    its perplexity lies between the ``QUANTILES`` of its language's trusted documents, give or
    take ``MARGIN``. A missing or unlisted language is judged by all languages together, and so is a
    language without trusted documents. A text without words has a null perplexity and is not kept. Repeated rows are
    judged alike. Without trusted documents, all texts with words are kept.
    """
    trusted = labels.select(F.col(key).alias("_key")).distinct()
    known = F.when(F.col(lang).isin(*LANGUAGES), F.col(lang)).otherwise("")
    texts = docs.select(F.col(key).alias("key"), known.alias("lang"), F.col(text).alias("_text")).where(
        F.col("_text").rlike(r"[^\x20\x09-\x0D]"))
    good = texts.join(trusted, F.col("key") == F.col("_key"), "left_semi")
    half = F.pmod(F.xxhash64("_text"), F.lit(2)).cast("int")  # copies are in the same half

    sides = {(r["lang"], r["half"]) for r in good.select("lang", half.alias("half")).distinct().collect()}  # ten at most
    own = [name for name in LANGUAGES if {(name, 0), (name, 1)} <= sides]
    number = F.lit(0)  # of the model of all languages
    for i, name in enumerate(own, 1):
        number = F.when(F.col("lang") == name, 2 * i).otherwise(number)
    shared = texts.where(number == 0).limit(1).count() > 0
    training = good.select("_text", F.explode(F.array_distinct(F.array(number, F.lit(0)) if shared else F.array(number))).alias("_n"), half.alias("_half"))
    terms, unknown = train(training.select("_text", (F.col("_n") + F.col("_half")).alias("model")), "_text", "model")

    # with trusted texts in one half only, its model has to score them too
    other = 1 - half if len({h for _, h in sides}) == 2 else F.lit(min((h for _, h in sides), default=0))
    numbered = texts.withColumn("model", number + other).withColumn("id", F.xxhash64("model", "_text"))
    sized = numbered.withColumn("size", F.size(words_of(F.col("_text"))) + 1)
    scores = _perplexities(sized, terms, unknown)
    scored = numbered.select("key", "lang", "id").join(scores, "id").select("key", "lang", "perplexity").checkpoint()

    bounds = [F.percentile_approx("perplexity", q, 100_000).alias(name) for name, q in zip(("low", "high"), QUANTILES)]
    judged = scored.join(trusted, F.col("key") == F.col("_key"), "left_semi")
    by_lang = {r["lang"]: r for r in judged.groupBy("lang").agg(*bounds).collect()}  # one row per language
    everyone = judged.agg(*bounds).first()
    kept = F.lit(False)
    for name in ("", *LANGUAGES):
        limit = by_lang.get(name, everyone)
        low, high = (limit["low"] or 0.0) / MARGIN, (limit["high"] or float("inf")) * MARGIN
        kept = F.when(F.col("lang") == name, F.col("perplexity").between(low, high)).otherwise(kept)
    wordless = docs.where(~F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))).select(
        F.col(key), F.lit(None).cast("double").alias("perplexity"), F.lit(False).alias("kept"))
    return scored.select(F.col("key").alias(key), "perplexity", kept.alias("kept")).union(wordless)
