"""Byte-level tokenising of Arrow text columns, whole batches at a time.

Texts stay UTF-8 bytes in one buffer with document offsets, so that words,
word hashes and word n-grams are found with a few array operations per batch
instead of a Python loop per word. Every byte of a non-ASCII character is
0x80 or above, so a byte table decides exactly which characters make a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.session import ensure_checkpoint_dir

SLICE_BYTES = 2 << 20

_BYTES = np.arange(256)
#: Letters, digits and all non-ASCII characters; ASCII capitals count as their small letters.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
#: Letters and all non-ASCII characters; ASCII capitals count as their small letters.
LETTERS = ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
#: Everything but ASCII white space.
NON_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
AS_WRITTEN = _BYTES.astype(np.uint8)

_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C13


class Slice(NamedTuple):
    """Some documents: their ids, all their bytes, and where each document starts (one more for the end)."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a slice: first byte, byte after the last, hash, and where each document's words start."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """The first ``n`` powers of a base modulo 2**64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each row's offset; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices_of(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut documents into slices of about ``max_bytes``; a document is never cut."""
    at = 0
    while at < len(ids):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield Slice(ids[at:end], data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def text_slices(batches: Iterable[pa.RecordBatch], key: str = "doc_id", text: str = "text") -> Iterator[Slice]:
    """The documents of Arrow batches in slices of bounded size."""
    for batch in batches:
        ids = batch.column(key).to_numpy(zero_copy_only=False)
        yield from slices_of(ids, *text_bytes(batch.column(text)))


def find_words(part: Slice, word_bytes: np.ndarray = ALPHANUMERIC, fold: np.ndarray = LOWER) -> Words:
    """Words (longest runs of word bytes inside one document), ASCII capitals lowered unless ``fold`` keeps them."""
    data, offsets = fold[part.data], part.offsets
    inside = word_bytes[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[offsets[offsets < len(data)]] = False
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[offsets[offsets > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    hashes = np.zeros(0, np.uint64)
    if len(starts):
        codes = _BYTE_CODES[data]
        codes *= powers(len(data))
        codes[~inside] = 0
        hashes = mix(np.add.reduceat(codes, starts) * powers(len(data), pow(_BASE, -1, 2**64))[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive word hashes, whatever document they are in."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    return mix(total + np.uint64(n))


def hash_words(phrase: str) -> np.ndarray:
    """Word hashes of one text."""
    data = np.frombuffer(phrase.encode(), np.uint8)
    return find_words(Slice(np.zeros(1, np.int64), data, np.array([0, len(data)]))).hashes


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true values."""
    edges = np.diff(np.concatenate(([0], mask.astype(np.int8), [0])))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``offsets``; 0 where there are none."""
    total = np.concatenate((np.zeros(1, values.dtype if values.dtype != bool else np.int64), np.cumsum(values)))
    return total[offsets[1:]] - total[offsets[:-1]]


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there, so a lost executor costs only its own tasks."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the documents that no classifier may learn from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def training_sample(docs: DataFrame, labels: DataFrame, label: str, n_each: int) -> DataFrame:
    """At most ``n_each`` labelled documents of either class, never held-out ones: ``(doc_id, text, label)``.

    Rows are chosen by a hash of their id, so reruns choose the same. Only the
    chosen ids, at most ``2 * n_each``, are broadcast to read the texts.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(~held_out())
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [known.where(F.col("label") == k).orderBy(*order).limit(n_each) for k in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
