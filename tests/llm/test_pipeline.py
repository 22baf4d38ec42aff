"""The whole pipeline on a small corpus made up for the test, with nulls, copies, toxic texts and benchmark passages."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

KIND = "doc_id long, text string, lang string, source string, n_chars long, copies string, size string, _copy int, label int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng, out = random.Random(4), str(tmp_path_factory.mktemp("corpus"))
    words = ["".join(rng.choices("abdeiklmnorstu", k=rng.randint(3, 9))) for _ in range(3000)]
    texts = {k: " ".join(rng.choices(words, k=rng.randint(40, 90))) for k in range(400)}
    toxic = [k for k in texts if k % 8 == 3]
    for k in toxic:
        texts[k] += " zonko blargh " + " ".join(rng.choices(words, k=5)) + " zonko"
    items = {f"item{k}": " ".join(rng.choices(words, k=14)) for k in range(5)}
    texts[400] = texts[10] + " " + items["item2"]
    texts |= {401: None, 402: "", 403: texts[20], 404: texts[20] + " end", 405: " \n"}
    rows = [(k, t, None, ("a", "b", None)[k % 3], len(t or ""), "x", "y", 1, 2) for k, t in texts.items()]
    spark.createDataFrame(rows, KIND).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(k, int(k in toxic), 1) for k in range(400)], "doc_id long, toxic int, quality int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([*items.items(), ("none", None)], "item_id string, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def test_every_stage_takes_effect(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    before = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.dtypes == docs.dtypes
        docs = after.checkpoint()
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    toxic = {k for k in range(400) if k % 8 == 3}
    assert before - kept["toxicity"] == toxic
    assert kept["toxicity"] - kept["near_duplicates"] == {400, 403, 404}
    assert kept["near_duplicates"] == kept["decontamination"]
    assert {401, 402, 405} <= kept["mixture"] < kept["decontamination"]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert all(r.text == texts[r.doc_id] for r in docs.collect())
    shards = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert shards.count() == docs.count()


def test_documents_with_benchmark_passages_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert [r.doc_id for r in docs.select("doc_id").subtract(left.select("doc_id")).collect()] == [400]


def test_run_shards_what_is_left(spark, folder):
    shards = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "text", "shard"} <= set(shards.columns)
    assert 0 < shards.select("doc_id").distinct().count() < 400


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).isEmpty()
