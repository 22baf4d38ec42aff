"""Counting values that documents share, without a row for each value.

Documents are dealt into slices of bounded size. Each slice sends its distinct
64-bit values, packed into one array for each range of values, and gets back
which of them other documents have too. So a value that is in every third document costs a few bytes for each slice.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.text import Slice, text_bytes

SLICE_BYTES = 4 << 20
#: Bytes of text whose values meet in one range at most, on average.
RANGE_BYTES = 32 << 20


def deal(docs: DataFrame, slice_bytes: int = SLICE_BYTES) -> tuple[DataFrame, int]:
    """``slice, doc_id, text`` and the number of ranges for the values of the slices, a power of two.

    A slice sends a row to each range. So there are only as many ranges as shuffle partitions, which makes the rows grow with the
    corpus and not with its square, unless the values of a range would get too many for a task.
    """
    total = int(docs.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0)
    n = 1 << (total // slice_bytes).bit_length()
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(min(n, 1 << (partitions - 1).bit_length()), 1 << (total // RANGE_BYTES).bit_length())
    return docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(n)).alias("slice"), "doc_id", "text"), ranges


def read_slice(group: pa.Table) -> Slice:
    """Documents of a slice in order of id, so that every reading gives the same bytes."""
    group = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return Slice(group.column("doc_id").to_numpy(), *text_bytes(group.column("text")))


def packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers as bytes, all first bytes before all second ones and so on. Spark's compression shrinks them well where neighbours are alike."""
    return numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The numbers of ``packed``."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.uint32)[:, 0]


def shared_values(dealt: DataFrame, n: int, values_of: Callable[[Slice], np.ndarray]) -> DataFrame:
    """``slice, range, places, counts``: which of a slice's distinct values more than one document has.

    ``n`` is the number of ranges, and ``values_of`` gives the sorted distinct values of each document, one document after the other.
    ``places`` are places among the slice's distinct values of one range, ``counts`` the numbers of documents, both ``packed``. Within a
    range the upper 32 of the remaining bits are compared, so about one value in a thousand counts as shared though it isn't.
    """
    bits = n.bit_length() - 1

    def send(group: pa.Table) -> pa.Table:
        values, counts = np.unique(values_of(read_slice(group)), return_counts=True)
        cuts = range_cuts(values, n)
        upper = (values << np.uint64(bits)) >> np.uint64(32)
        full = np.flatnonzero(np.diff(cuts))
        rows = [(packed(upper[cuts[k] : cuts[k + 1]]), packed(counts[cuts[k] : cuts[k + 1]])) for k in full]
        return pa.table({"range": pa.array(full, pa.int64()), "slice": pa.array([group.column("slice")[0].as_py()] * len(full), pa.int64()),
                         "vals": pa.array([v for v, _ in rows], pa.binary()), "counts": pa.array([c for _, c in rows], pa.binary())})

    def answer(group: pa.Table) -> pa.Table:
        parts = [unpacked(v) for v in group.column("vals").to_pylist()]
        sizes, values = np.cumsum([0, *map(len, parts)]), np.concatenate(parts)
        counts = np.concatenate([unpacked(c) for c in group.column("counts").to_pylist()])
        order = np.argsort(values, kind="stable")
        first = np.flatnonzero(np.concatenate(([True], values[order][1:] != values[order][:-1])))
        total = np.empty(len(values), np.uint32)
        total[order] = np.repeat(np.add.reduceat(counts[order], first), np.diff(np.append(first, len(values))))
        places = [np.flatnonzero(total[a:b] > 1) for a, b in zip(sizes, sizes[1:])]
        return pa.table({"slice": group.column("slice"), "range": group.column("range"), "places": pa.array([packed(p) for p in places], pa.binary()),
                         "counts": pa.array([packed(total[a:b][p]) for a, b, p in zip(sizes, sizes[1:], places)], pa.binary())})

    sent = dealt.groupBy("slice").applyInArrow(send, "range long, slice long, vals binary, counts binary")
    return sent.groupBy("range").applyInArrow(answer, "slice long, range long, places binary, counts binary")


def range_cuts(values: np.ndarray, n: int) -> np.ndarray:
    """Where each of ``n`` equal ranges of 64-bit values begins in a sorted array, and its end."""
    shift = np.uint64(64 - (n.bit_length() - 1))
    inner = np.searchsorted(values, np.arange(1, n, dtype=np.uint64) << shift) if n > 1 else np.zeros(0, np.int64)
    return np.concatenate(([0], inner, [len(values)])).astype(np.int64)


def counts_of(values: np.ndarray, answers: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The slice's distinct values and in how many documents each is, from its answers."""
    distinct = np.unique(values)
    cuts, counts = range_cuts(distinct, n), np.ones(len(distinct), np.int64)
    for k, places, found in zip(*(answers.column(c).to_pylist() for c in ("range", "places", "counts"))):
        counts[cuts[k] + unpacked(places)] = unpacked(found)
    return distinct, counts
