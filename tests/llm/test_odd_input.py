"""Every corpus operator gives a full result for odd rows, and an empty one for an empty table."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.llm import (fingerprints, license_scan, ngram_join, packing, perplexity, quality_rules, secret_scan,
                          source_mixing, token_files, toxicity)
from shoplens.llm.token_ids import tokenizer_path

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

PER_ROW = {
    "fingerprints": lambda d, _: fingerprints.compare_edits(d),
    "quality": lambda d, _: quality_rules.judge_documents(d),
    "secrets": lambda d, _: secret_scan.find_secrets(d),
    "masking": lambda d, _: secret_scan.mask_live_secrets(d, length="n_chars"),
    "similar": lambda d, _: ngram_join.similar_documents(d),
    "toxicity": toxicity.score_toxicity,
    "perplexity": perplexity.classify_quality,
    "licences": lambda d, _: license_scan.scan_licences(d.withColumn("path", F.concat_ws("/", "source", "key"))),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_row_per_document(odd_documents, labels, name):
    assert PER_ROW[name](odd_documents, labels).count() == odd_documents.count()


@pytest.mark.parametrize("name", PER_ROW)
def test_empty_table(odd_documents, labels, name):
    assert PER_ROW[name](odd_documents.limit(0), labels).count() == 0


@needs_vocabulary
def test_packing_and_files(spark, odd_documents):
    packed = packing.pack_documents(odd_documents, tokenizer_path())
    assert packed.where("piece = 0").count() == odd_documents.count()
    assert token_files.round_trip(odd_documents, tokenizer_path()).count() == odd_documents.count()
    assert packing.pack_documents(odd_documents.limit(0), tokenizer_path()).count() == 0
    assert token_files.round_trip(odd_documents.limit(0), tokenizer_path()).count() == 0


def test_filters_keep_columns(odd_documents):
    for step in (quality_rules.keep_good_documents, ngram_join.keep_one_of_each_group):
        assert step(odd_documents).schema == odd_documents.schema
    kept = [r[0] for r in ngram_join.keep_one_of_each_group(odd_documents).select("doc_id").collect()]
    assert 1 in kept and 2 not in kept and 3 not in kept and kept.count(None) == 2


def test_mixing(odd_documents):
    weights = odd_documents.select("source").distinct().withColumn("weight", F.lit(1.0))
    mixed = source_mixing.mix_sources(odd_documents, weights, growth=50.0)
    assert mixed.schema == odd_documents.schema
    assert {r[0] for r in mixed.select("source").distinct().collect()} == {"a", "b", "c", None}
    assert source_mixing.mix_sources(odd_documents.limit(0), weights).count() == 0
