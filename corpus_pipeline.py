"""From raw documents to packed training sequences.

Each stage is written as Parquet before the next one reads it, so a lost executor repeats at most
part of one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import ngram_join, packing, quality_rules, secret_scan, source_mixing
from shoplens.llm.token_ids import tokenizer_path
from shoplens.session import shared_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Only the documents that the quality rules keep."""
    return quality_rules.keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies, which share four fifths of their 5-word shingles."""
    return ngram_join.keep_one_of_each_group(docs, n=5, percent=80)


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without the credentials that look live."""
    return secret_scan.mask_live_secrets(docs, length="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated and thinned so that large sources weigh less."""
    return source_mixing.mix_sources(docs, source_mixing.smoothed_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``base_dir`` and return the last one's rows."""
    out = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
