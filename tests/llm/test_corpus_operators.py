"""Corpus operators against brute force on small rows made up for the tests.

The documents hold nulls, empty and one-word texts, exact and near copies,
repeated passages, non-ASCII letters and a long text. Columns clash with names that operators use themselves.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from panelforge.llm import decontamination, embedding_dedup, jaccard_join, license_scan, line_dedup, mixture
from panelforge.llm import passage_dedup, quality, sharding, slices, toxicity

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
KIND = "doc_id long, text string, source string, size string, shard string, n string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["Über", "ciudad", "tree", "river", "Stone", "42", "lamp", "éa", "cloud,", "fox."]) + rng.choice(["", "a", "ber", "x9"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(3)
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "one", 4: "one", 5: "ab\x00cd " * 20, 6: "ab\x00cd " * 20}
    passage = sentence(rng, 30)
    for k in range(10, 50):
        out[k] = sentence(rng, rng.randint(3, 80))
    for k in range(50, 60):
        out[k] = f"{sentence(rng, 10)}\n{passage}\n{sentence(rng, 10)}"
    base = sentence(rng, 200).split(" ")
    for k in range(60, 80):
        words = list(base)
        for _ in range(rng.randint(0, 12)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(999)}"
        out[k] = " ".join(words)
    out |= {80: out[60], 81: out[10], 82: sentence(rng, 20000), 83: "All rights RESERVED. Licensed under CC BY-NC 4.0.", 84: "released under the MIT License"}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, ("a", "b", None)[k % 3], "x", "y", "z") for k, t in texts.items()]
    return spark.createDataFrame(rows, KIND).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], KIND)


def smallest(nodes, links) -> dict:
    label = {k: k for k in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_similar_documents(docs, no_docs, texts):
    sets = {}
    for k, t in texts.items():
        words = SPACED.findall((t or "").translate(LOWER))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    label = smallest(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.join_similar(docs).collect()}
    assert got == {k: (len(s), label[k]) for k, s in sets.items()}
    assert jaccard_join.join_similar(no_docs).isEmpty()


def test_repeated_passages(docs, no_docs, texts):
    seen, expected = {}, {}
    for k in sorted(texts):
        data = (texts[k] or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 49):
            if seen.setdefault(data[i : i + 50], k) != k:
                gone[i : i + 50] = [True] * 50
        expected[k] = bytes(x for x, g in zip(data, gone) if not g)
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in passage_dedup.drop_repeated_passages(docs).collect()}
    assert got == {k: (len((texts[k] or "").encode()) - len(e), e) for k, e in expected.items()}
    assert passage_dedup.drop_repeated_passages(no_docs).isEmpty()


def test_copies_of_a_text_are_compared_once(spark, monkeypatch):
    rng = random.Random(7)
    text, compared, apply = f"{sentence(rng, 200)} {'again and ' * 30}", [], GroupedData.applyInArrow
    monkeypatch.setattr(GroupedData, "applyInArrow", lambda self, *a: compared.append(self._df) or apply(self, *a))
    docs = spark.createDataFrame([(k, text) for k in range(200)] + [(999, f"new start{text}new end")], "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept).decode() for r in passage_dedup.drop_repeated_passages(docs).collect()}
    assert got == {0: text, **dict.fromkeys(range(1, 200), ""), 999: "new startnew end"}
    sent = next(df for df in compared if "data" in df.columns)
    assert 0 < sent.agg(F.sum(F.length("data"))).first()[0] < 2 * 80 * len(text)


def test_rows_between_slices_grow_with_the_corpus(spark, docs, monkeypatch):
    sizes = []
    for copies in (1, 4):
        more = spark.range(400 * copies).selectExpr("id doc_id", "repeat(concat(id, ' word '), 40) text")
        dealt, n = slices.deal(more, 4000)
        values_of = lambda part: np.arange(1 << 12, dtype=np.uint64) << np.uint64(52)
        sizes.append((dealt.select("slice").distinct().count(), n, slices.shared_values(dealt, n, values_of).count()))
    (few, n, rows), (many, same, more_rows) = sizes
    assert many > 2 * few and n == same == 8 and (rows, more_rows) == (few * n, many * n)
    # Many slices and few ranges give what one slice gives.
    whole = [sorted(map(repr, f(docs).collect())) for f in (passage_dedup.drop_repeated_passages, jaccard_join.join_similar)]
    for module in (passage_dedup, jaccard_join):
        monkeypatch.setattr(module, "deal", lambda found: slices.deal(found, 2000))
    assert [sorted(map(repr, f(docs).collect())) for f in (passage_dedup.drop_repeated_passages, jaccard_join.join_similar)] == whole


def test_slices_exchange_few_bytes(spark):
    """Sorted numbers and small counts take less than half their size, compressed as Spark does between tasks."""
    docs = spark.createDataFrame([(k, " ".join(f"w{i}" for i in range(k // 2 * 3000, k // 2 * 3000 + 3000))) for k in range(40)], "doc_id long, text string")
    dealt, n = slices.deal(docs)
    values_of = lambda part: np.concatenate([np.zeros(0, np.uint64), *jaccard_join.shingle_sets(part)])
    answers = [bytes(x) for r in slices.shared_values(dealt, n, values_of).collect() for x in (r.places, r.counts)]
    assert sum(map(len, answers)) >= 8 * 20 * 2996
    assert sum(len(pa.compress(x, "lz4_raw", asbytes=True)) for x in answers) < 0.3 * sum(map(len, answers))
    numbers = np.sort(np.random.default_rng(3).integers(0, 1 << 32, 8000))
    assert len(pa.compress(slices.packed(numbers), "lz4_raw", asbytes=True)) < 3.4 * len(numbers)
    assert (slices.unpacked(slices.packed(numbers)) == numbers).all()


@pytest.mark.parametrize("block_windows", [1 << 20, 20])
def test_benchmark_leaks(spark, docs, texts, block_windows):
    items = {1: " ".join(texts[60].split(" ")[5:40]), 2: "one", 3: None, 4: "", 5: texts[11], 6: "nowhere to be found in any of these texts at all"}
    windows = {}
    for item, t in items.items():
        words = ALNUM.findall((t or "").translate(LOWER))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    found = decontamination.find_leaks(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"), block_windows)
    got = {r.doc_id: (r.n_words, sorted(i for s in r.spans for i in range(s.first_word, s.end_word)), r["items"]) for r in found.collect()}
    for k, t in texts.items():
        words, hit, own = ALNUM.findall((t or "").translate(LOWER)), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    own |= names
        assert got[k] == (len(words), sorted(hit), sorted(own)), k


def test_blocks_of_benchmark_windows_are_bounded(spark, docs, monkeypatch):
    """The windows of one long item are searched for in several passes too."""
    sizes, broadcast = [], SparkContext.broadcast
    monkeypatch.setattr(SparkContext, "broadcast", lambda self, x: sizes.append(sum(len(p["windows"]) for p in (x if isinstance(x, list) else [x]))) or broadcast(self, x))
    items = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(909)))], "item_id long, text string")
    assert decontamination.find_leaks(docs, items, 300).where("size(spans) > 0").isEmpty()
    assert sum(sizes) == 900 and max(sizes) < 400


def test_license_notices(docs, no_docs):
    got = {r.doc_id: r for r in license_scan.find_notices(docs).collect()}
    assert [(p.word, p.label) for p in got[83].places] == [(0, "reserved"), (5, "cc-by")] and got[83].score == 1
    assert got[84]["labels"] == ["mit"] and not got[84].places
    assert all(not r["labels"] and r.score == 0 for k, r in got.items() if k not in (83, 84))
    assert license_scan.find_notices(no_docs).isEmpty()


def test_notices_hold_the_name_of_their_license(spark):
    rows = {1: "released under the Apache license", 2: "subject to the terms of the GNU General Public License", 3: "licensed under the Apache license, version 2.0",
            4: "subject to the terms of the Mozilla license", 5: "licensed under the Foo license version 2.0", 6: "released under MIT license"}
    got = {r.doc_id: r["labels"] for r in license_scan.find_notices(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()}
    assert got == {1: [], 2: ["gpl"], 3: ["apache"], 4: ["mpl"], 5: [], 6: ["mit"]}


def test_long_license_texts(spark):
    text = " ".join(f"term{k}" for k in range(300))
    rows = [(1, f"{'before ' * 250}{text} after"), (2, text.replace("term7", "other")), (3, text[:900]), (4, text.replace("term299", "other"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r["labels"], [p.word for p in r.places]) for r in license_scan.find_notices(docs, {text: "whole"}, {text: "most"}).collect()}
    assert got == {1: (["most", "whole"], [250]), 2: (["most"], []), 3: ([], []), 4: (["most"], [])}


def test_source_mixture(docs, no_docs, texts):
    rows = mixture.mix_sources(docs).collect()
    assert {r.doc_id: r["size"] for r in rows} == {k: len(SPACED.findall(t or "")) for k, t in texts.items()}
    total, sources = sum(r["size"] for r in rows), {}
    for r in rows:
        sources.setdefault(("a", "b", None)[r.doc_id % 3], []).append(r)
    assert sum(s[0].target for s in sources.values()) == pytest.approx(1.5 * total)
    for own in sources.values():
        size = sum(r["size"] for r in own)
        assert own[0].source_size == size and own[0].target <= 2 * size + 1e-6
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= max(r["size"] for r in own) / 2 + 1e-6
        assert all(0 <= r.copies <= 2 for r in own)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixture.mix_sources(docs.repartition(2)).collect()))
    assert mixture.mix_sources(no_docs).isEmpty()


def test_document_shards(docs, no_docs, texts):
    rows = sharding.shard_documents(docs, n_shards=4).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {k: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t in texts.items()}
    shards, by_text = {}, {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r.slot)
        by_text.setdefault(r.text or "", set()).add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert all(len(s) == 1 for s in by_text.values())
    assert sharding.shard_documents(no_docs, n_shards=4).isEmpty()
    packed = sharding.shard_documents(docs.where("doc_id <> 82"), capacity=5000).groupBy("shard").agg(F.sum("size").alias("b")).collect()
    assert max(r.b for r in packed) <= 5000


def test_best_fit_takes_the_tightest_shard():
    rng = random.Random(1)
    for _ in range(50):
        sizes, n = sorted((rng.randint(1, 60) for _ in range(30)), reverse=True), rng.randint(1, 9)
        space, free = sharding.FreeSpace(n, 200), [200] * n
        for size in sizes:
            fits = [f for f in free if f >= size]
            shard = space.take(size)
            assert (shard is None) == (not fits)
            if fits:
                assert free[shard] == min(fits)
                free[shard] -= size


def test_near_vectors(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(12, 16))
    rows = [(i, (base[i % 12] + rng.normal(size=16) * rng.choice([0, 0.2, 0.33])).tolist()) for i in range(90)]
    odd = [(100, None), (101, []), (102, [0.0] * 16), (103, [float("nan")] * 16), (104, [None] + [1.0] * 15), (105, [float("inf")] * 16), (106, [1.0, 2.0]), (107, [2.0, 4.0])]
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = [(a, b) for a, b in itertools.combinations(range(90), 2) if near[a, b]] + [(106, 107)]
    label = smallest([k for k, _ in rows + odd], links)
    count = {k: sum(k in pair for pair in links) for k in label}
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    for block_rows in (4096, 20):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.find_near_vectors(vectors, block_rows=block_rows).collect()}
        assert got == {k: (count[k], label[k], label[k] == k) for k in label}
    assert embedding_dedup.find_near_vectors(vectors.limit(0)).isEmpty()


def test_site_boilerplate(spark):
    page = "<head><title>no</title></head><p>Menu <b>here</b></p><script>x<p>y</script><div>text {0}</div>\nend {0}"
    rows = [(k, "http://User@Site.org:80/a", page.format(k)) for k in range(5)] + [(9, "http://other.org/", page.format(9)), (10, None, None), (11, "x", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in line_dedup.drop_site_boilerplate(pages).collect()}
    assert got[3] == ("site.org", 3, 1, "text 3\nend 3")
    assert got[9] == ("other.org", 3, 0, "Menu here\ntext 9\nend 9")
    assert got[10] == got[11] == (None, 0, 0, "")


def test_boilerplate_of_a_site_with_two_pages(spark):
    rows = [(k, "http://two.org/", f"<p>menu<p>text {k}") for k in range(2)] + [(2, "http://one.org/", "<p>menu<p>text 2")]
    got = line_dedup.drop_site_boilerplate(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {0: "text 0", 1: "text 1", 2: "menu\ntext 2"}


def test_only_boilerplate_lines_are_gathered(spark, monkeypatch):
    """Lines on a few of a large site's pages are sorted out before its list is built."""
    rows = [(k, "http://site.org/", f"<p>menu<p>topic {k // 4}<p>text {k}") for k in range(80)]
    collect_list = F.collect_list
    monkeypatch.setattr(F, "collect_list", lambda x: F.when(F.count(x) <= 1, collect_list(x)).otherwise(F.raise_error(F.lit("a long list"))))
    got = line_dedup.drop_site_boilerplate(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {k: f"topic {k // 4}\ntext {k}" for k in range(80)}


def test_forward_backward_by_enumeration():
    rng = np.random.default_rng(0)
    for _ in range(20):
        sizes = rng.integers(1, 6, 4)
        weights, transition = rng.normal(0, 2, sizes.sum()), rng.normal(0, 1, (2, 2))
        starts = np.cumsum(sizes) - sizes
        first = np.isin(np.arange(sizes.sum()), starts)
        got, _ = toxicity.marginals(weights, transition, first)
        for a, n in zip(starts, sizes):
            odds = {y: np.exp(weights[a : a + n] @ y + sum(transition[p] for p in zip(y, y[1:]))) for y in itertools.product((0, 1), repeat=int(n))}
            assert np.allclose(got[a : a + n], sum(np.array(y) * w for y, w in odds.items()) / sum(odds.values()))


@pytest.mark.parametrize("learner, label", [(toxicity, "toxic"), (quality, "quality")])
def test_classifiers_on_held_out_documents(spark, no_docs, learner, label):
    """Words of an invented list make a text toxic; repeated words make it poor."""
    rng = random.Random(5)
    rows, truth = [(9000, None), (9001, "")], {}
    for k in range(800):
        words, mark = sentence(rng, rng.randint(20, 60)).split(" "), int(rng.random() < 0.3)
        if label == "toxic" and mark:
            words[rng.randrange(len(words))] = rng.choice(["blargh", "zonko", "quibbly"])
        if label == "quality" and not mark:
            words = [w for w in words[:12] for _ in range(4)]
        rows.append((k, " ".join(words)))
        truth[k] = mark
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(list(truth.items()), f"doc_id long, {label} int")
    model = learner.learn(docs, labels)
    got = {r.doc_id: r.score for r in learner.score(docs, model).collect()}
    held = [k for k in truth if zlib.crc32(str(k).encode()) % 4 == 2]
    assert sum((got[k] >= learner.THRESHOLD) == truth[k] for k in held) >= 0.95 * len(held)
    assert all(0 <= s <= 1 for s in got.values()) and len(got) == len(rows)
    assert learner.score(no_docs, learner.learn(no_docs, labels)).isEmpty()


def test_toxic_words_are_found_in_a_few_documents_with_many_words(spark):
    """300 labelled documents of an invented language: most words occur once, and a tenth of the texts have words of a toxic list or stem."""
    rng = random.Random(8)
    syllables = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "i", "o", "u", "ar", "en", "ol")]
    rows, truth = [], {}
    for k in range(1200):
        words = ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(rng.randint(30, 400))]
        truth[k] = int(rng.random() < 0.15)
        for _ in range(truth[k] * rng.randint(2, 4)):
            words[rng.randrange(len(words))] = rng.choice(["blargh", "zonko", "Quibbly", "xyrrh" + rng.choice(syllables)])
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, v) for k, v in truth.items() if k < 300], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score(docs, toxicity.learn(docs, labels)).collect()}
    toxic, clean = ([found[k] for k, v in truth.items() if k >= 300 and v == mark] for mark in (1, 0))
    assert sum(r.score >= toxicity.THRESHOLD for r in toxic) >= 0.9 * len(toxic)
    assert sum(r.score >= toxicity.THRESHOLD for r in clean) <= 0.05 * len(clean)
    text = dict(rows)
    spans = [text[r.doc_id][s.start : s.end].lower() for r in toxic for s in r.spans]
    assert spans and all(any(bad in s for bad in ("blargh", "zonko", "quibbly", "xyrrh")) for s in spans)


def test_digest_matches_kept_bytes(docs):
    row = passage_dedup.drop_repeated_passages(docs).withColumn("digest", F.sha2("kept", 256)).first()
    assert row.digest == hashlib.sha256(bytes(row.kept)).hexdigest()
