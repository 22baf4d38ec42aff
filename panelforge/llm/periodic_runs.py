"""Runs of words that repeat with a fixed period, as in looping generated text.

A word that equals the one ``lag`` words before it extends the diagonal of that lag; a diagonal
that ends long enough is a run. Following every earlier occurrence of a frequent word would take
quadratic time, so diagonals are kept sparse: they grow by blocks of words, and a block only counts its
latest earlier occurrence. That loses nothing, because a run holds at least four periods: a block of
two periods has no smaller period than the run, so inside the run its latest earlier occurrence is exactly one period back.
Block lengths double (with one step halfway), and a block lives on only while it occurs twice in its document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelforge.llm.text import AS_WRITTEN, NON_SPACE, Slice, Words, find_words, mix, text_slices

#: A run has at least so many words and so many periods; the search relies on both being no smaller.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Words of the first blocks whose lags count: two periods of two words.
FIRST_BLOCK = 4


def latest_earlier(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each code its number among the repeated ones (-1 if it occurs once), and where it last occurred before (-1 if nowhere)."""
    order = np.argsort(codes, kind="stable")
    same = codes[order[1:]] == codes[order[:-1]]
    before = np.full(len(codes), -1)
    before[order[1:][same]] = order[:-1][same]
    first = np.ones(len(codes), bool)
    first[1:] = ~same
    single = first.copy()
    single[:-1] &= first[1:]
    names = np.empty(len(codes), np.int64)
    names[order] = np.where(single, -1, np.cumsum(first) - 1)
    return names, before


def diagonals(at: np.ndarray, lags: np.ndarray, block: int) -> np.ndarray:
    """Runs (start, length, period) from blocks starting at ``at`` that occurred ``lags`` words before."""
    if not len(at):
        return np.zeros((0, 3), np.int64)
    ends = np.flatnonzero((np.diff(at, append=-1) != 1) | (np.diff(lags, append=-1) != 0))
    starts = np.concatenate(([0], ends[:-1] + 1))
    period = lags[starts]
    found = np.stack([at[starts] - period, at[ends] + block - at[starts] + period, period], axis=1)
    return found[found[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)]


def runs_of(words: Words) -> np.ndarray:
    """All runs in a slice as rows (first word, length, period), by first word and period; none crosses documents."""
    n = np.diff(words.offsets)
    # Words of different documents never count as equal.
    owner = np.repeat(np.arange(1, len(n) + 1, dtype=np.uint64), n)
    names, _ = latest_earlier(mix(words.hashes ^ mix(owner)))
    found, size, block, last_lag = [np.zeros((0, 3), np.int64)], 1, 2, 0
    while (names >= 0).any():
        # Each block of ``block`` words is the overlap of two known blocks of ``size`` words.
        shift = block - size
        at = np.flatnonzero((names[: len(names) - shift] >= 0) & (names[shift:] >= 0))
        blocks, before = latest_earlier(names[at] * (len(names) + 1) + names[at + shift])
        lags = np.where(before >= 0, at - at[before], 0)
        if block >= FIRST_BLOCK:
            near = (lags > last_lag) & (lags <= block // 2)
            found.append(diagonals(at[near], lags[near], block))
            last_lag = block // 2
        if block == 2 * size:
            names = np.full(len(names), -1)
            names[at] = blocks
            size = block
            block = size + size // 2 if size >= FIRST_BLOCK else 2 * size
        else:
            block = 2 * size
    out = np.concatenate(found)
    return out[np.lexsort((out[:, 2], out[:, 0]))]


def collapse(part: Slice, words: Words, runs: np.ndarray) -> pa.Array:
    """Texts without the words of any run after its first period, the others joined by single spaces."""
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    count = np.searchsorted(kept, words.offsets)
    followed = np.ones(len(kept), np.int64)
    followed[count[1:][np.diff(count) > 0] - 1] = 0
    # A kept word takes the byte after it along, which becomes the space, unless it is its document's last one.
    starts, ends = words.starts[kept], words.ends[kept] + followed
    edges = np.zeros(len(part.data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    data = part.data.copy()
    data[words.ends[kept][followed > 0]] = 0x20
    data = data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
    sizes = np.concatenate(([0], np.cumsum(ends - starts)))
    return pa.LargeStringArray.from_buffers(len(part.ids), pa.py_buffer(sizes[count].tobytes()), pa.py_buffer(data.tobytes())).cast(pa.string())


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs`` (``doc_id, text`` and any other columns).

    Words are separated by ASCII white space and compared as written. A run is a stretch of words with a smallest period
    of ``period`` words, at least six words and four periods long, that no neighbouring word extends; ``runs`` has their
    ``start`` (word number from 0), ``length`` and ``period``, by start and period. Runs can overlap. ``collapsed`` is the
    text without the words of any run after its first period, joined by single spaces.

    Null, empty and blank texts have no words and no runs, and ``collapsed`` is empty. Repeated ids give one row each.
    A text is worked on as a whole, in memory that grows with its length. No rows are shuffled.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = find_words(part, NON_SPACE, AS_WRITTEN)
            found = runs_of(words)
            cuts = np.searchsorted(found[:, 0], words.offsets)
            owner = np.repeat(np.arange(len(part.ids)), np.diff(cuts))
            fields = [pa.array(x) for x in (found[:, 0] - words.offsets[owner], found[:, 1], found[:, 2])]
            listed = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": pa.array(part.ids, pa.int64()), "n_words": np.diff(words.offsets), "runs": listed, "collapsed": collapse(part, words, found)}
            )

    kind = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(search, kind)
