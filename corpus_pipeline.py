"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

``run`` applies the stages of ``STAGES`` one after the other to the landed ``documents``.
Each stage takes what its predecessor kept and reads it back from storage, so a lost executor never costs an earlier stage.

Null and empty texts are clean, similar to nothing and without benchmark passages; they take no words from the mix's budget.
Of repeated texts the one with the smallest id stays. All columns of the documents are kept, whatever their names.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm import decontamination, jaccard_join, mixture, sharding, toxicity
from panelforge.llm.queries import table
from panelforge.session import ensure_checkpoint_dir

N_SHARDS = 16


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under the threshold."""
    model = toxicity.learn(docs, table(spark, sf_dir, "labels"))
    rejected = toxicity.score(docs, model).where(F.col("score") >= toxicity.THRESHOLD)
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of similar ones."""
    repeats = jaccard_join.join_similar(docs).where("component_id <> doc_id")
    return docs.join(repeats.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    leaks = decontamination.find_leaks(docs, table(spark, sf_dir, "benchmark")).where(F.size("spans") > 0)
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, one row for each time."""
    copies = mixture.mix_sources(docs).where("copies > 0").select(F.col("doc_id").alias("taken_id"), "copies")
    times = copies.select("taken_id", F.explode(F.sequence(F.lit(1), "copies")))
    return docs.join(times, docs.doc_id == times.taken_id).select(*(docs[c] for c in docs.columns))


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All rows with their shard and their place in it; shards have nearly equal sizes."""
    return sharding.shard_documents(docs, n_shards=N_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixture", mix_to_targets),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sharded training set made from all of ``documents``; stages are stored in the shared checkpoint folder."""
    folder, docs = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid4().hex}", table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
