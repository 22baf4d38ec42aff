"""The corpus operators applied to the landed corpus tables, one function per query.

Each takes ``(spark, landing_dir)`` and returns one row per document, vector or page of the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm import decontamination, embedding_dedup, jaccard_join, license_scan, line_dedup, mixture
from panelforge.llm import passage_dedup, quality, sharding, source_audit, token_counts, toxicity
from panelforge.llm.text import held_out
from panelforge.sources.tables import TableStore

#: Tokens that a training example holds.
CONTEXT_TOKENS = 512


def table(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{landing_dir.rstrip('/')}/{name}.parquet")


def _decided(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    docs = table(spark, landing_dir, "documents")
    model = toxicity.learn(docs, table(spark, landing_dir, "labels"))
    return _decided(toxicity.score(docs, model), toxicity.THRESHOLD)


def quality_scores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labels."""
    docs = table(spark, landing_dir, "documents")
    machine = quality.learn(docs, table(spark, landing_dir, "labels"))
    return _decided(quality.score(docs, machine), quality.THRESHOLD)


def benchmark_leaks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Benchmark passages in every document: how many words they cover and which items they are from."""
    found = decontamination.find_leaks(table(spark, landing_dir, "documents"), table(spark, landing_dir, "benchmark"))
    n_hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end_word - s.first_word)")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def source_mixture(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    mixed = mixture.mix_sources(table(spark, landing_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, equal texts together."""
    rows = sharding.shard_documents(table(spark, landing_dir, "documents"), n_shards=16)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_vectors(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.9 or more."""
    return embedding_dedup.find_near_vectors(table(spark, landing_dir, "embeddings"))


def pages_without_boilerplate(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every web page without the lines that its site repeats."""
    return line_dedup.drop_site_boilerplate(table(spark, landing_dir, "pages"))


def license_notices(spark: SparkSession, landing_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = license_scan.find_notices(table(spark, landing_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        F.concat_ws(",", F.array_sort(F.array_distinct("places.label"))).alias("base_labels"), F.concat_ws(",", "labels").alias("labels"), "score",
    )


def similar_documents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Components of all documents that share three quarters of their five-word shingles."""
    return jaccard_join.join_similar(table(spark, landing_dir, "documents"))


def repeated_passages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that an earlier one has."""
    left = passage_dedup.drop_repeated_passages(table(spark, landing_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How far every source is from the others of its language, and the terms that set it apart."""
    return source_audit.audit_sources(table(spark, landing_dir, "documents"))


def document_tokens(spark: SparkSession, landing_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a training example.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names, unless another file is given.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(table(spark, landing_dir, "documents"), tokenizer_file, TableStore.for_landing(spark, landing_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
