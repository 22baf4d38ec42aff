"""Repeated runs, source divergence and token counts against brute force, on small rows made up for the tests."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from panelforge.llm import periodic_runs, queries, source_audit, token_counts
from panelforge.llm.text import slices_of, text_bytes
from panelforge.sources.tables import TableStore

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Columns beyond those read have names that the operators use themselves.
KIND = "doc_id long, text string, lang string, source string, term long, n string, block string, digest string, n_tokens string, runs string"
REST = (7, "x", "y", "z", "w", "v")


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if length >= max(6, 4 * period) and not any(all(words[k] == words[k + r] for k in range(at, at + length - r)) for r in range(1, period)):
                found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def looping() -> dict[int, str | None]:
    rng = random.Random(11)
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "a a a a a", 5: "a a a a a a", 6: "A a " * 9, 7: "x\x00y é " * 500}
    word = "ab"
    for _ in range(10):
        word = word.translate(str.maketrans({"a": "ab", "b": "ba"}))
    out[8] = " ".join(word)  # a sequence in which nothing repeats more than twice
    out[9] = " ".join(f"w{k % 333}" for k in range(20000))
    for k in range(10, 300):
        words: list[str] = []
        while len(words) < rng.randint(0, 80):
            piece = [rng.choice("abcAé"[: rng.choice([1, 2, 3, 5])]) for _ in range(rng.randint(1, 14))]
            words += piece * rng.choice([1, 1, 3, 4, 5]) + piece[: rng.randint(0, len(piece))]
        out[k] = rng.choice(["", " "]) + rng.choice([" ", "  ", "\r\n"]).join(words) + rng.choice(["", "\n"])
    return out


def test_runs_equal_brute_force(spark, looping):
    docs = spark.createDataFrame([(k, t, None, None, *REST[:2], *REST[2:]) for k, t in looping.items()], KIND).repartition(3)
    got = {r.doc_id: r for r in periodic_runs.find_runs(docs).collect()}
    assert got.keys() == looping.keys()
    for k, text in looping.items():
        words = SPACED.findall(text or "")
        runs = [(0, 20000, 333)] if k == 9 else brute_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in got[k].runs] == runs
        assert got[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert got[k].n_words == len(words)


def test_runs_of_no_and_repeated_rows(spark):
    empty = spark.createDataFrame([], KIND)
    assert periodic_runs.find_runs(empty).collect() == []
    row = (1, "a b " * 5, None, None, *REST)
    assert [r.n_words for r in periodic_runs.find_runs(spark.createDataFrame([row, row], KIND)).collect()] == [10, 10]


def brute_audit(rows: list[tuple], least_docs: int, top: int) -> list[tuple]:
    uses, spread = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in rows:
        words = LETTERS.findall((text or "").translate(LOWER))
        uses[lang or "", source or ""].update(words)
        spread[lang or ""].update(set(words))
    out = []
    for lang in spread:
        kept = [w for w, n in spread[lang].items() if n >= least_docs]
        sources = [s for own, s in uses if own == lang]

        def shares(counts):
            total = sum(counts[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (counts[w] + 1) // total for w in kept}

        of = {s: shares(uses[lang, s]) for s in sources}
        whole = shares(sum((uses[lang, s] for s in sources), collections.Counter()))
        price = lambda p, q: (p - q) ** 2 // q
        for s in sources:
            pairs = [(-sum(price(of[s][w], of[o][w]) for w in kept), o) for o in sources if o != s]
            terms = [(-price(of[s][w], whole[w]), w) for w in kept if uses[lang, s][w] and of[s][w] > whole[w]]
            for part, ranked, most in (("pair", sorted(pairs), None), ("term", sorted(terms), top)):
                out += [(lang, s, part, item, -value, k + 1) for k, (value, item) in enumerate(ranked[:most])]
    return sorted(out)


@pytest.mark.parametrize("block_terms", [1 << 14, 7])
def test_divergence_equals_brute_force(spark, monkeypatch, block_terms):
    """Small blocks cut the vocabulary, so that some groups lack whole blocks of it."""
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", block_terms)
    rng, words = random.Random(5), ["Über", "tree", "River", "la-la", "éa", "x9", "ZOO", "ñ", "lamp", "stone", "b", "cd"]
    rows = [(" ".join(rng.choice(words[k % 4 :]) for _ in range(rng.randint(0, 30))), ("en", "de", None)[k % 3], f"s{k % 7}") for k in range(120)]
    rows += [(None, "en", "silent"), ("", "en", None), ("only here", "fr", "a"), (None, "fr", "b"), ("tree " * 5000, "en", "s1"), rows[0], rows[0]]
    docs = spark.createDataFrame([(k, *row, *REST) for k, row in enumerate(rows)], KIND).repartition(3)
    got = sorted(map(tuple, source_audit.audit_sources(docs, top_terms=5).collect()))
    assert got == brute_audit(rows, 3, 5)
    assert ("fr", "a", "pair", "b", 0, 1) in got


def test_divergence_takes_few_passes(spark):
    """Every pass costs a task for each partition, however few rows there are."""
    docs = spark.createDataFrame([(k, "one two three " * (k % 5), "en", f"s{k % 4}", *REST) for k in range(40)], KIND)
    settings = {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    tracker, group = spark.sparkContext.statusTracker(), "passes of one audit"
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        spark.sparkContext.setJobGroup(group, group)
        assert source_audit.audit_sources(docs).count() == 4 * 3
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    assert 5 <= sum(s is not None and s.numCompletedTasks >= 13 for s in stages) <= 16


def test_divergence_of_no_rows(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], KIND)).collect() == []


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_are_cached_by_content(spark, tmp_path, monkeypatch, tokenizer_file):
    store = TableStore(spark, str(tmp_path / "cache"))
    texts = [None, "", " ", "Ein Satz.", "Ein Satz.", "ein satz.", "<|endoftext|> inside", "é🙂\x00", "long text " * 30000]
    docs = spark.createDataFrame([(k, t, None, None, *REST) for k, t in enumerate(texts)] + [(3, "another", None, None, *REST), (None, "no id", None, None, *REST)], KIND)
    plain = tokenizers.Tokenizer.from_file(tokenizer_file)
    expected = sorted((r.doc_id or 0, len((r.text or "").encode()), len(plain.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())

    def counted(rows):
        return sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(rows, tokenizer_file, store).collect())

    assert counted(docs) == expected
    cached = spark.read.parquet(store.path(token_counts.CACHE))
    assert cached.count() == cached.select("digest").distinct().count() == len({t or "" for t in texts}) + 2

    encoded = []
    original = token_counts.encode
    monkeypatch.setattr(token_counts, "encode", lambda rows, d: encoded.extend(r.text for r in rows.collect()) or original(rows, d))
    more = docs.unionByName(spark.createDataFrame([(99, "Ein Satz.", None, None, *REST), (100, "new", None, None, *REST), (101, "new", None, None, *REST)], KIND))
    assert counted(more) == sorted(expected + [(99, 9, len(plain.encode(texts[3], add_special_tokens=False).ids)), (100, 3, 1), (101, 3, 1)])
    assert encoded == ["new"]


class Recording:
    """A tokenizer that keeps what it was given."""

    def __init__(self, tokenizer: tokenizers.Tokenizer) -> None:
        self.tokenizer, self.given = tokenizer, []

    def encode_batch_fast(self, texts: list[str], **options: bool) -> list[tokenizers.Encoding]:
        self.given += texts
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_equal_words_are_encoded_once(tokenizer_file):
    rng = random.Random(13)
    words = ["a", "the", "it's", "'s", "é", "дом", "字", "🙂", "42", "<", "<|endoftext|>", "<|endof", "...", "\x00", "\x1c", "\x7f", "\u0301", "«x»", "\ufeff"]
    gaps = ["", " ", " ", "  ", "   ", "\n", "\n\n", " \n", "\r\n", "\t", "\x0b", "\x0c ", "\x85", "\xa0", " \xa0", "\xa0 ", "\u2003 ", "\u2028", "\u3000", "\u1680 ", "\u180e"]
    # Made up for the test, with incomplete special strings and rare white space.
    texts = ["", "ends in spaces  ", "x", " ", " ", "y", *("".join(rng.choice(gaps) + rng.choice(words) for _ in range(rng.randint(0, 12))) + rng.choice(gaps) for _ in range(20000))]
    for name in (tokenizer_file, os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json")):
        with open(name, encoding="utf-8") as file:
            definition = file.read()
        plain = tokenizers.Tokenizer.from_str(definition)
        (part,) = slices_of(np.arange(len(texts)), *text_bytes(pa.array(texts)), 1 << 30)
        counts = token_counts.count_slice(plain, part, token_counts.word_starts(definition))
        assert counts.tolist() == [len(plain.encode(t, add_special_tokens=False).ids) for t in texts]

    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    recording = Recording(tokenizers.Tokenizer.from_str(definition))
    (part,) = slices_of(np.arange(2), *text_bytes(pa.array(["one two three " * 1000, "three two one " * 1000])))
    assert token_counts.count_slice(recording, part, token_counts.word_starts(definition)).tolist() == [3001, 3001]
    assert sorted(recording.given) == [" one", " one ", " three", " three ", " two", "one", "three"]


def test_another_tokenizer_has_counts_of_its_own(spark, tmp_path, tokenizer_file):
    store, docs = TableStore(spark, str(tmp_path / "cache")), spark.createDataFrame([(1, "  Some  Words  ")], "doc_id long, text string")
    other = os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json")
    counts = [token_counts.count_tokens(docs, file, store).first().n_tokens for file in (tokenizer_file, other, tokenizer_file)]
    assert counts[0] == counts[2] != counts[1]


def test_token_counts_of_no_rows(spark, tmp_path, tokenizer_file):
    empty = spark.createDataFrame([], KIND)
    assert token_counts.count_tokens(empty, tokenizer_file, TableStore(spark, str(tmp_path / "cache"))).collect() == []


def test_queries_cover_every_document(spark, data_dir):
    folder = f"{data_dir}/odd"
    n = queries.table(spark, folder, "documents").count()
    tokens = queries.document_tokens(spark, folder)
    assert tokens.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert tokens.count() == n
    assert {r.over_limit == (r.n_tokens > 512) for r in tokens.collect()} == {True}
    assert queries.source_divergence(spark, folder).columns == ["lang", "source", "part", "item", "value", "rank"]
