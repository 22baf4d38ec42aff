"""Token counts of texts, kept in a cache so that each distinct text is encoded once for each tokenizer.

The cache is a table of ``(tokenizer, digest, n_tokens)``: the digests of the tokenizer's file and library, and of the text.
Counting joins the digests of all texts with it, encodes one copy of every text that it lacks, and appends these counts.
Where a tokenizer never joins words, the texts encoded together have each distinct word encoded once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.text import Slice, slices_of, stored, sums, text_bytes
from panelforge.sources.tables import TableStore, has_files

CACHE = "token_counts"
#: Bytes of text, about, among which equal words are encoded once.
COUNTED_BYTES = 32 << 20
#: Characters and pieces of text that are encoded at a time, about, which bounds the memory that encodings take.
ENCODED_CHARS = 1 << 20
ENCODED_PIECES = 1 << 14
WHITE_SPACE = np.isin(np.arange(256), [0x09, 0x0A, 0x0D, 0x20])


def content(text: str = "text") -> Column:
    """What is counted of a text: all of it as it is; a null is an empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def word_starts(definition: str) -> np.ndarray:
    """For each byte, whether white space and this byte after it always start a new word of the tokenizer with this definition.

    A byte-level tokenizer takes the last white space before a word apart from any before it, so a text cut there has the tokens
    of its pieces. That is not so before an added token, nor before bytes that may begin further white space. All false for
    tokenizers that split texts in other ways.
    """
    parts = json.loads(definition)
    splitting, added = parts.get("pre_tokenizer") or {}, parts.get("added_tokens") or []
    starts = np.zeros(256, bool)
    if parts.get("normalizer") or splitting.get("type") != "ByteLevel" or splitting.get("add_prefix_space", True) or not splitting.get("use_regex", True):
        return starts
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in added):
        return starts
    starts[0x21:] = True
    starts[[0xC2, 0xE1, 0xE2, 0xE3, *(t["content"].encode()[0] for t in added if t["content"])]] = False
    return starts


def cut(part: Slice, starts: np.ndarray) -> np.ndarray:
    """Where the pieces of a slice start, and its end: every document, and white space before a byte of ``starts``."""
    places = np.zeros(len(part.data) + 1, bool)
    places[1:-1] = starts[part.data[1:]]
    places[:-1] = places[1:] & WHITE_SPACE[part.data]
    places[part.offsets[part.offsets > 0] - 1] = False  # what follows is in another document
    places[part.offsets] = True
    return np.flatnonzero(places)


def count_slice(tokenizer: tokenizers.Tokenizer, part: Slice, starts: np.ndarray) -> np.ndarray:
    """Tokens of each document of a slice. Each distinct piece is encoded once."""
    bounds = cut(part, starts)
    pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(part.data)).dictionary_encode()
    counts, waiting, size = [], [], 0
    for piece in pieces.dictionary.to_pylist():
        waiting.append(piece)
        size += len(piece)
        if size >= ENCODED_CHARS or len(waiting) >= ENCODED_PIECES:
            counts += map(len, tokenizer.encode_batch_fast(waiting, add_special_tokens=False))
            waiting, size = [], 0
    counts += map(len, tokenizer.encode_batch_fast(waiting, add_special_tokens=False))
    return sums(np.array(counts, np.int64)[pieces.indices.to_numpy()], np.searchsorted(bounds, part.offsets))


def encode(texts: DataFrame, definition: str) -> DataFrame:
    """``digest, n_tokens`` of every row of ``digest, text``, by the tokenizer with this definition."""
    shared = texts.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores have tasks of their own
        tokenizer, starts = tokenizers.Tokenizer.from_str(shared.value), word_starts(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            parts = slices_of(np.arange(len(batch)), *text_bytes(batch.column("text")), COUNTED_BYTES)
            counts = [np.zeros(0, np.int64), *(count_slice(tokenizer, part, starts) for part in parts)]
            yield pa.RecordBatch.from_pydict({"digest": batch.column("digest"), "n_tokens": pa.array(np.concatenate(counts))})

    return texts.select("digest", "text").mapInArrow(count, "digest binary, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer_file: str, store: TableStore) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs`` (``doc_id, text`` and any other columns).

    ``tokenizer_file`` is a JSON definition for the ``tokenizers`` library, read where the job is started. No tokens are added
    to a text and none are cut off. ``n_bytes`` is the text's size in UTF-8. The cache is a folder of ``store`` that only grows; counts in it are
    never computed again, and runs side by side may both append the same ones.

    Null and empty texts have 0 tokens. Repeated ids, and ids that are null, give one row each. The counts are those of
    texts encoded as a whole.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    version = hashlib.sha256(f"{tokenizers.__version__}\n{definition}".encode()).hexdigest()
    digest = F.unhex(F.sha2(content().cast("binary"), 256)).alias("digest")
    rows = stored(docs.select("doc_id", digest, F.octet_length(content()).cast("long").alias("n_bytes")))

    # One row for each distinct text, with a document that has it.
    texts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    if has_files(docs.sparkSession, store.path(CACHE)):
        cached = docs.sparkSession.read.parquet(store.path(CACHE)).where(F.col("tokenizer") == version)
        texts = texts.join(cached.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")), "digest", "left")
    else:
        texts = texts.withColumn("n_tokens", F.lit(None).cast("long"))
    texts = stored(texts)

    missing = texts.where(F.col("n_tokens").isNull()).select(F.col("digest").alias("wanted"), F.col("doc_id").alias("holder"))
    chosen = docs.select("doc_id", digest, content().alias("text")).join(missing, F.expr("doc_id <=> holder and digest = wanted"), "left_semi")
    encoded = stored(encode(chosen, definition).dropDuplicates(["digest"]))
    if not encoded.isEmpty():
        encoded.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").partitionBy("tokenizer").parquet(store.path(CACHE))

    counts = texts.where(F.col("n_tokens").isNotNull()).select("digest", "n_tokens").unionByName(encoded)
    return rows.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
