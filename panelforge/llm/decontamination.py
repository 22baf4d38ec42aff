"""Benchmark passages in a corpus, found with an FM-index of each shard.

A shard is a slice of the corpus as its executor reads it. Its words become
numbers, a suffix array gives the Burrows-Wheeler transform, and a wavelet tree
answers how often a symbol occurs before a place. All test phrases are searched
backwards at once; occurrences are located from sampled suffix positions and
merged into spans. Words next to which no pair of a phrase stands can't be part
of an occurrence, so the index leaves them out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.text import Words, find_words, gram_hashes, runs, stored, text_bytes, text_slices

WINDOW = 10
#: Benchmark windows that are searched for in one pass over the corpus, about.
BLOCK_WINDOWS = 1 << 20
SAMPLED = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of each suffix in sorted order, by doubling the compared length until all ranks differ."""
    order = np.argsort(text, kind="stable")
    rank = np.empty(len(text), np.int64)
    reach = 1
    value = text[order]
    while True:
        rank[order] = np.cumsum(np.concatenate(([0], value[1:] != value[:-1])))
        if len(text) < 2 or rank[order[-1]] == len(text) - 1:
            return order
        later = np.zeros(len(text), np.int64)
        later[:-reach] = rank[reach:] + 1
        pair = rank * (len(text) + 1) + later
        order = np.argsort(pair, kind="stable")
        value, reach = pair[order], reach * 2


class WaveletTree:
    """Bit by bit, the highest first: each level has the symbols stably parted by the bits above."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels, self.bits = [], bits
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1
            before = np.concatenate(([0], np.cumsum(ones)))
            self.levels.append((before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        start, end = np.zeros(len(places), np.int64), places
        for bit, (ones, zeros) in zip(range(self.bits - 1, -1, -1), self.levels):
            up = ((symbols >> bit) & 1).astype(bool)
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """Counts and locates phrases in ``text``, symbols from 1; the index adds the end symbol 0."""

    def __init__(self, text: np.ndarray, alphabet: int):
        text = np.append(text, 0)
        places = suffix_array(text)
        self.last = text[places - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=alphabet + 1))))
        self.tree = WaveletTree(self.last, max(1, int(alphabet).bit_length()))
        self.sampled = places % SAMPLED == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = places[self.sampled]

    def step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.before[symbols] + self.tree.rank(symbols, rows)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and row after the last of the suffixes that start with each phrase (one a row, padded on the right)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for k in range(phrases.shape[1] - 1, -1, -1):
            on = np.flatnonzero((k < lengths) & (low < high))
            symbols = phrases[on, k]
            low[on], high[on] = self.step(symbols, low[on]), self.step(symbols, high[on])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Place in the text of each row's suffix: walk back to the next sampled one."""
        rows, places, steps = rows.copy(), np.zeros(len(rows), np.int64), 0
        on = np.arange(len(rows))
        while len(on):
            there = self.sampled[rows[on]]
            places[on[there]] = self.samples[self.sample_rank[rows[on[there]]]] + steps
            on = on[~there]
            rows[on] = self.step(self.last[rows[on]], rows[on])
            steps += 1
        return places


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``window, item``: every distinct window of each item, as the hashes of its words, eight bytes each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "item"):
            words = find_words(part)
            n = np.diff(words.offsets)
            count = np.where(n > 0, np.maximum(1, n - WINDOW + 1), 0)
            owner = np.repeat(np.arange(len(n)), count)
            starts = np.arange(len(owner)) - (np.cumsum(count) - count)[owner] + words.offsets[owner]
            for at in range(0, len(owner), 1 << 16):
                own, first = owner[at : at + (1 << 16)], starts[at : at + (1 << 16)]
                lengths = np.minimum(n[own], WINDOW)
                places = first[:, None] + np.arange(WINDOW)
                data = words.hashes[places[np.arange(WINDOW) < lengths[:, None]]]
                ends = np.concatenate(([0], np.cumsum(8 * lengths))).astype(np.int32)
                windows = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(ends), pa.py_buffer(data)])
                yield pa.RecordBatch.from_pydict({"window": windows, "item": pa.array(part.ids[own], pa.string())})

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    return items.mapInArrow(cut, "window binary, item string").distinct()


def phrases_of(rows: pa.Table) -> dict[str, np.ndarray]:
    """Distinct windows as word numbers, the items that have each, and the vocabulary, from rows of ``benchmark_windows``."""
    data, offsets = text_bytes(rows.column("window"))
    hashes, offsets = data.view(np.uint64), offsets // 8
    lengths = np.diff(offsets)
    vocabulary = np.unique(hashes)
    windows = np.zeros((len(lengths), WINDOW), np.int32)
    windows[np.arange(WINDOW) < lengths[:, None]] = np.searchsorted(vocabulary, hashes) + 2  # 0 ends the index, 1 parts its stretches
    _, first, which = np.unique(windows.view(f"V{4 * WINDOW}")[:, 0], return_index=True, return_inverse=True)
    pairs = [np.zeros(0, np.uint64)]
    for at in range(0, len(lengths), 1 << 16):
        ends = offsets[at : at + (1 << 16) + 1]
        inside = np.ones(ends[-1] - ends[0], bool)
        inside[ends[1:] - ends[0] - 1] = False
        pairs.append(np.unique(gram_hashes(hashes[ends[0] : ends[-1]], 2)[inside[:-1]]))
    items = rows.column("item").combine_chunks().dictionary_encode()
    items = items.combine_chunks() if isinstance(items, pa.ChunkedArray) else items
    return {
        "vocabulary": vocabulary, "windows": windows[first], "lengths": lengths[first],
        "names": np.array([str(x) for x in items.dictionary.to_pylist()] + ["None"], object),
        "items": items.indices.fill_null(len(items.dictionary)).to_numpy()[np.argsort(which, kind="stable")],
        "item_offsets": np.concatenate(([0], np.cumsum(np.bincount(which, minlength=len(first))))),
        "pairs": np.unique(np.concatenate(pairs)),
    }


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``; a small table sorts out most of the others."""
    table = np.zeros(1 << 20, bool)
    table[(known >> np.uint64(44)).astype(np.int64)] = True
    found = table[(values >> np.uint64(44)).astype(np.int64)]
    on = np.flatnonzero(found)
    if len(on):
        found[on] = known[np.minimum(np.searchsorted(known, values[on]), len(known) - 1)] == values[on]
    return found


def occurrences(words: Words, phrases: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """First word and phrase number of every occurrence in a slice's words, through its FM-index."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(words.hashes) or not len(phrases["windows"]):
        return none
    parted = np.zeros(len(words.hashes), bool)  # words that start a document
    parted[words.offsets[:-1][words.offsets[:-1] < len(parted)]] = True
    joined = np.zeros(len(words.hashes) + 1, bool)  # a pair of some phrase with the word before
    joined[1:-1] = among(gram_hashes(words.hashes, 2), phrases["pairs"]) & ~parted[1:]
    wanted = joined[1:] | joined[:-1]
    if (phrases["lengths"] == 1).any():
        wanted |= among(words.hashes, phrases["vocabulary"])
    places = np.flatnonzero(wanted)
    if not len(places):
        return none
    cut = ~joined[places]  # a stretch begins: a separator goes before it
    at = np.arange(len(places)) + np.cumsum(cut)
    text = np.ones(at[-1] + 1, np.int64)
    text[at] = np.searchsorted(phrases["vocabulary"], words.hashes[places]) + 2
    origin = np.zeros(len(text), np.int64)
    origin[at] = places
    index = FMIndex(text, len(phrases["vocabulary"]) + 2)
    low, high = index.search(phrases["windows"], phrases["lengths"])
    count = high - low
    rows = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
    return origin[index.locate(rows)], np.repeat(np.arange(len(count)), count)


def find_leaks(docs: DataFrame, benchmark: DataFrame, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Words of each document that belong to an occurrence of a benchmark window.

    Returns ``doc_id, n_words, spans, items``: ``spans`` are merged runs of hit
    words with their numbers and byte offsets (``first_word``, ``end_word``,
    ``start``, ``end``), ``items`` the sorted ids (as text) of the items with a window there. A window has ten
    words; an item with fewer is one window. Null and empty texts have no words
    and no spans. A benchmark with more than ``block_windows`` windows is
    searched for in several passes, so that only a part of it is in memory at a time; what each pass finds is stored.
    """

    def search(phrases: dict[str, np.ndarray]) -> tuple[DataFrame, Broadcast]:
        shared = docs.sparkSession.sparkContext.broadcast(phrases)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches):
                words, spans, items = find_words(part), [[] for _ in part.ids], [set() for _ in part.ids]
                hit = np.zeros(len(words.hashes) + 1, np.int64)
                phrases = shared.value
                starts, which = occurrences(words, phrases)
                np.add.at(hit, starts, 1)
                np.add.at(hit, starts + phrases["lengths"][which], -1)
                owner = np.searchsorted(words.offsets, starts, "right") - 1
                for doc, phrase in np.unique(np.stack([owner, which], axis=1), axis=0).tolist():
                    items[doc].update(phrases["names"][phrases["items"][phrases["item_offsets"][phrase] : phrases["item_offsets"][phrase + 1]]])
                covered = np.cumsum(hit)[:-1] > 0
                for doc in (k for k, found in enumerate(items) if found):
                    a, b = words.offsets[doc], words.offsets[doc + 1]
                    for s, e in zip(*runs(covered[a:b])):
                        start, end = words.starts[a + s] - part.offsets[doc], words.ends[a + e - 1] - part.offsets[doc]
                        spans[doc].append({"first_word": int(s), "end_word": int(e), "start": int(start), "end": int(end)})
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": pa.array(part.ids, pa.int64()), "n_words": np.diff(words.offsets),
                     "spans": pa.array(spans, pa.list_(pa.struct([(k, pa.int64()) for k in ("first_word", "end_word", "start", "end")]))),
                     "items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))}
                )

        span = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
        return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, n_words long, spans {span}, items array<string>"), shared

    windows = stored(benchmark_windows(benchmark))
    n = max(1, -(-windows.count() // block_windows))
    found = None
    for k in range(n):
        one, shared = search(phrases_of(windows.where(F.pmod(F.xxhash64("window", "item"), F.lit(n)) == k).toArrow()))
        if n == 1:
            return one
        one = stored(one if found is None else one.where(F.size("spans") > 0))
        shared.destroy()
        found = one if found is None else found.unionByName(one)
    return _merged(found)


def _merged(found: DataFrame) -> DataFrame:
    """Join what several passes found in the same documents; spans that overlap or touch become one."""
    last = "acc[size(acc) - 1]"
    grown = f"named_struct('first_word', {last}.first_word, 'end_word', greatest({last}.end_word, x.end_word), 'start', {last}.start, 'end', greatest({last}.end, x.end))"
    spans = f"""aggregate(array_sort(flatten(collect_list(spans))), cast(array() as array<struct<first_word: long, end_word: long, start: long, end: long>>),
        (acc, x) -> if(size(acc) > 0 and {last}.end_word >= x.first_word, concat(slice(acc, 1, size(acc) - 1), array({grown})), concat(acc, array(x))))"""
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.expr(spans).alias("spans"), F.expr("array_sort(array_distinct(flatten(collect_list(items))))").alias("items")
    )
