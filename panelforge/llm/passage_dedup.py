"""Removal of passages that an earlier document has, by a Burrows-Wheeler transform of many texts.

Every window of 50 bytes has anchors: its places with the smallest hash. Equal
windows have equal anchors, so only text around anchors that several documents
share is compared. Those stretches go to one task for each range of anchor hashes. There the
transform of all stretches is built column by column from the right: each round puts one more symbol in front of
every stretch, reorders the suffixes by it, and updates the length that neighbours have in common.
Neighbours with 50 common bytes are the same window, and all but those of the smallest document go.
Documents are read in slices, and a slice sends equal stretches once, so many copies of a text take no more room in
a task than there are slices.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelforge.llm.slices import counts_of, deal, range_cuts, read_slice, shared_values
from panelforge.llm.text import _BYTE_CODES, Slice, mix, powers, runs, slices_of

WINDOW = 50
ANCHOR = 20
#: Places in a window at which an anchor can start; a stretch reaches as far to either side.
REACH = WINDOW - ANCHOR


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def anchors(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """First byte and hash of every anchor of the documents; those with fewer than 50 bytes have none."""
    places, hashes, base = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    for piece in slices_of(part.ids, part.data, part.offsets):
        if len(piece.data) >= WINDOW:
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[piece.data] * powers(len(piece.data)))))
            grams = (total[ANCHOR:] - total[:-ANCHOR]) * powers(len(piece.data), pow(0x9E3779B97F4A7C13, -1, 2**64))[: len(total) - ANCHOR]
            grams = mix(grams) | np.uint64(1)
            least = sliding(grams, REACH + 1, np.minimum)
            valid = np.ones(len(least) + WINDOW, bool)  # windows inside one document
            for end in piece.offsets[1:]:
                valid[max(0, end - WINDOW + 1) : end] = False
            least[~valid[: len(least)]] = 0
            chosen = sliding(np.concatenate([np.zeros(REACH, np.uint64), least, np.zeros(REACH, np.uint64)]), REACH + 1, np.maximum) == grams
            places.append(np.flatnonzero(chosen) + base)
            hashes.append(mix(grams[chosen]))  # the smallest hashes are spread over all ranges again
        base += len(piece.data)
    return np.concatenate(places), np.concatenate(hashes)


def first_equal(stretches: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each stretch the row of an equal one, of the smallest document that has it."""
    total = np.zeros(len(docs), np.uint64)
    for column in stretches.view(np.uint64).T:
        total = mix(total + column)
    order = np.lexsort((docs, total))
    new = np.ones(len(docs), bool)
    new[1:] = (stretches[order[1:]] != stretches[order[:-1]]).any(axis=1)
    first = np.empty(len(docs), np.int64)
    first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return first


def repeated_windows(stretches: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each stretch (a row of bytes and 0 outside its document) the windows that a smaller document has, as bits by their start."""
    order, common = np.arange(len(docs)), np.zeros(len(docs), np.int64)  # common[i]: with the suffix before, in order
    found = np.zeros(len(docs), np.uint32)
    outside = np.cumsum(np.pad(stretches == 0, ((0, 0), (1, 0))), axis=1, dtype=np.int16)
    for column in range(stretches.shape[1] - 1, -1, -1):
        symbols = stretches[order, column]
        by_symbol = np.argsort(symbols, kind="stable")
        starts = np.flatnonzero(np.diff(symbols[by_symbol], prepend=-1))
        updated = np.zeros_like(common)
        for a, b in zip(starts, [*starts[1:], len(order)]):
            places = by_symbol[a:b]
            if b - a > 1:
                # Two suffixes share the new symbol and what all those between them shared.
                updated[a + 1 : b] = 1 + np.minimum.reduceat(common[: places[-1] + 1], places[:-1] + 1)
        order, common = order[by_symbol], updated
        if column <= REACH:
            first = np.flatnonzero(common < WINDOW)
            owner = docs[order]
            least = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.append(first, len(order))))
            inside = outside[order, column + WINDOW] == outside[order, column]
            found[order[(owner > least) & inside]] |= np.uint32(1 << column)
    return found


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, spans, kept`` for every document.

    Removed is every byte covered by a 50-byte string that also starts in a document with a smaller ``doc_id``,
    judged on the texts as given. ``spans`` are the removed runs (``start``, ``end``) in UTF-8 bytes and ``kept`` the other
    bytes. Null texts count as empty; shorter texts lose nothing.
    """
    dealt, n = deal(docs)
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def values_of(part: Slice) -> np.ndarray:
        places, hashes = anchors(part)
        cuts = np.searchsorted(places, part.offsets)
        return np.concatenate([np.zeros(0, np.uint64), *(np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:]))])

    def stretches(group: pa.Table, answers: pa.Table) -> pa.Table:
        part = read_slice(group)
        places, hashes = anchors(part)
        distinct, counts = counts_of(hashes, answers, n)
        shared = counts[np.searchsorted(distinct, hashes)] > 1 if len(hashes) else np.zeros(0, bool)
        order = np.argsort(hashes[shared], kind="stable")
        places, hashes = places[shared][order], hashes[shared][order]
        owner = np.searchsorted(part.offsets, places, "right") - 1
        letters = np.where(part.data == 0, 0xFF, part.data)  # 0 stands for what lies outside, and no UTF-8 text has 0xFF
        padded = np.concatenate([np.zeros(REACH, np.uint8), letters, np.zeros(REACH + ANCHOR, np.uint8)])
        rows = np.zeros((len(places), 2 * REACH + ANCHOR), np.uint8)
        for a in range(0, len(places), 20000):
            own = owner[a : a + 20000, None]
            near = places[a : a + 20000, None] + np.arange(2 * REACH + ANCHOR) - REACH
            rows[a : a + 20000] = np.where((near >= part.offsets[own]) & (near < part.offsets[own + 1]), padded[near + REACH], 0)
        docs = part.ids[owner]
        first = first_equal(rows, docs)
        sent = first == np.arange(len(first))
        # Of equal stretches only the first is compared. Those of other documents have all their windows from it, those of its own share its result.
        copies, origin = places[~sent], np.where(docs == docs[first], places[first], -1)[~sent]
        cuts = range_cuts(hashes[sent], n)
        full = np.flatnonzero(np.diff(cuts))
        columns = {"docs": docs[sent], "places": places[sent], "hashes": hashes[sent], "data": rows[sent]}
        columns = {name: [x[a:b].tobytes() for a, b in zip(cuts[full], cuts[full + 1])] for name, x in columns.items()}
        number, ranges = group.column("slice")[0].as_py(), full.tolist()
        if len(copies):  # a group of its own for each slice, which goes back as it is
            ranges.append(n + number)
            for name, x in (("docs", origin.tobytes()), ("places", copies.tobytes()), ("hashes", b""), ("data", b"")):
                columns[name].append(x)
        return pa.table({"range": pa.array(ranges, pa.int64()), "slice": pa.array([number] * len(ranges), pa.int64()), **{k: pa.array(v, pa.binary()) for k, v in columns.items()}})

    def compare(group: pa.Table) -> pa.Table:
        if group.column("range")[0].as_py() >= n:
            return pa.table({"slice": group.column("slice"), "places": group.column("places"), "windows": pa.nulls(len(group), pa.binary()), "origin": group.column("docs")})
        of = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in group.column(name).to_pylist()])
        ids, places, hashes = of("docs", np.int64), of("places", np.int64), of("hashes", np.uint64)
        rows, source = of("data", np.uint8).reshape(len(ids), -1), np.repeat(np.arange(len(group)), [len(x) // 8 for x in group.column("docs").to_pylist()])
        found, order = np.zeros(len(ids), np.uint32), np.argsort(hashes, kind="stable")
        ends = np.flatnonzero(np.diff(hashes[order], append=0))
        at = 0
        while at < len(order):  # whole groups of equal anchors, about so many stretches at a time
            end = int(ends[min(len(ends) - 1, np.searchsorted(ends, at + 20000))]) + 1
            part = order[at:end]
            found[part] = repeated_windows(rows[part], ids[part])
            at = end
        hit = found > 0
        cut = [np.flatnonzero(hit & (source == k)) for k in range(len(group))]
        return pa.table({"slice": group.column("slice"), "places": pa.array([places[c].tobytes() for c in cut], pa.binary()), "windows": pa.array([found[c].tobytes() for c in cut], pa.binary()), "origin": pa.nulls(len(group), pa.binary())})

    def remove(group: pa.Table, hits: pa.Table) -> pa.Table:
        part = read_slice(group)
        change = np.zeros(len(part.data) + 1, np.int32)
        of = lambda name, kind, rows: np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)
        compared, copied = hits.filter(hits.column("origin").is_null()), hits.filter(hits.column("origin").is_valid())
        places, windows = of("places", np.int64, compared), of("windows", np.uint32, compared)
        copies, origin = of("places", np.int64, copied), of("origin", np.int64, copied)
        if len(copies):
            whole = copies[origin < 0]
            owner = np.searchsorted(part.offsets, whole, "right") - 1
            np.add.at(change, np.maximum(whole - REACH, part.offsets[owner]), 1)
            np.add.at(change, np.minimum(whole + REACH + ANCHOR, part.offsets[owner + 1]), -1)
            order = np.argsort(places)
            low, high = (np.searchsorted(places, origin, side, sorter=order) for side in ("left", "right"))
            same = high > low
            places, windows = np.concatenate([places, copies[same]]), np.concatenate([windows, windows[order[low[same]]]])
        places = places - REACH
        for k in range(REACH + 1):
            starts = places[(windows >> np.uint32(k)) & np.uint32(1) > 0] + k
            np.add.at(change, starts, 1)
            np.add.at(change, starts + WINDOW, -1)
        gone, spans, kept = np.cumsum(change)[:-1] > 0, [], []
        for a, b in zip(part.offsets, part.offsets[1:]):
            spans.append([{"start": int(s), "end": int(e)} for s, e in zip(*runs(gone[a:b]))])
            kept.append(part.data[a:b][~gone[a:b]].tobytes())
        size = np.diff(part.offsets)
        return pa.table({"doc_id": part.ids, "n_bytes": size, "n_removed": size - np.array([len(k) for k in kept], np.int64), "spans": pa.array(spans, spans_type), "kept": pa.array(kept, pa.binary())})

    answers = shared_values(dealt, n, values_of)
    sent = dealt.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(stretches, "range long, slice long, docs binary, places binary, hashes binary, data binary")
    hits = sent.groupBy("range").applyInArrow(compare, "slice long, places binary, windows binary, origin binary")
    return dealt.groupBy("slice").cogroup(hits.groupBy("slice")).applyInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    )
