"""The corpus jobs over the ``documents``, ``labels`` and ``embeddings`` tables of one directory.

Each function takes the session and the directory and reports on every document or vector. Vocabulary files
are read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import fingerprints, license_scan, ngram_join, packing, perplexity, quality_rules, secret_scan
from shoplens.llm import sentence_pieces, source_mixing, token_files, toxicity, whitening
from shoplens.llm.token_ids import tokenizer_path


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all texts and of edited ones, and how alike they are."""
    return fingerprints.compare_edits(_documents(spark, base_dir))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens."""
    return packing.pack_documents(_documents(spark, base_dir), tokenizer_path())


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of all documents, and which of them the rules keep."""
    return quality_rules.judge_documents(_documents(spark, base_dir)).select("row.doc_id", "quality.*")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds credentials, with counts by kind."""
    found = secret_scan.find_secrets(_documents(spark, base_dir))
    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("key").alias("doc_id"), *map(count, secret_scan.BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def similar_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return ngram_join.similar_documents(_documents(spark, base_dir))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents repeated and thinned so that large sources weigh less, in random order."""
    docs = _documents(spark, base_dir)
    return source_mixing.mix_sources(docs, source_mixing.smoothed_weights(docs))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic every document is, by a model of the labelled ones."""
    return toxicity.score_toxicity(_documents(spark, base_dir), spark.read.parquet(f"{base_dir}/labels.parquet"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence of every document, its own or that of its source.

    Documents have no file names, so a licence text among those of a source is taken for its licence file.
    """
    path = F.concat("source", F.lit("/"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return license_scan.scan_licences(_documents(spark, base_dir).withColumn("path", path), files_by_text=True)


def perplexity_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well models of the documents labelled as good predict every document, and which are kept."""
    trusted = spark.read.parquet(f"{base_dir}/labels.parquet").where("quality = 1")
    return perplexity.classify_quality(_documents(spark, base_dir), trusted)


def compressed_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's token ids lie in the compressed corpus, as read back from its files."""
    return token_files.round_trip(_documents(spark, base_dir), tokenizer_path())


def sentence_piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checksums of every document's SentencePiece ids and of the text that they decode to."""
    model = tokenizer_path("piece_bpe_32k.model")
    encoded = sentence_pieces.with_piece_ids(_documents(spark, base_dir).select("doc_id", "text"), model)
    return sentence_pieces.with_text(encoded.drop("text"), model).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leading whitened coordinates of every embedding."""
    return whitening.whiten(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
