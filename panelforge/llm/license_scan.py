"""License notices in a corpus by an exact set-similarity join with templates.

A text block matches a template if it holds at least a given share of the
template's distinct words. Template words are ordered by how rare they are in
the whole corpus. A block that misses none of the rest can miss only so many words, so it
must hold one of the template's first (rarest) words; only blocks around those are looked at, and left as
soon as too few words remain. Nothing that reaches the threshold is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.text import find_words, hash_words, text_slices

#: Phrases whose words must stand one after the other, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices found by the share of their words that a block holds, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2.0": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "this work is dedicated to the public domain": "public-domain",
}
CONTAINMENT = 0.8
#: Words that tell licenses apart: a block must hold those that its template has, whatever else is missing.
NAMES = frozenset({"mit", "apache", "mozilla", "domain"})
#: Blocks begin every so many words and are twice as long, so any passage of up to this length is inside one. Longer templates have blocks of their own length.
BLOCK_WORDS = 24


def count_words(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How often each word of a small sorted vocabulary occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for part in text_slices(batches):
            at = positions(find_words(part).hashes, vocabulary)
            total += np.bincount(at[at >= 0], minlength=len(vocabulary))
        yield pa.RecordBatch.from_pydict({"word": vocabulary.view(np.int64), "n": total})

    rows = docs.select("doc_id", "text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {int(np.int64(r["word"]).view(np.uint64)): r["n"] for r in rows}


def positions(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Place of each hash in the sorted vocabulary, -1 if it isn't there; a small table sorts out most."""
    table = np.zeros(1 << 16, bool)
    table[(vocabulary >> np.uint64(48)).astype(np.int64)] = True
    out = np.full(len(hashes), -1)
    on = np.flatnonzero(table[(hashes >> np.uint64(48)).astype(np.int64)])
    place = np.minimum(np.searchsorted(vocabulary, hashes[on]), len(vocabulary) - 1)
    out[on] = np.where(vocabulary[place] == hashes[on], place, -1)
    return out


def find_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, containment: float = CONTAINMENT, names: frozenset[str] = NAMES) -> DataFrame:
    """``doc_id, n_words, places, labels, score`` for each document.

    ``places`` has one entry (``word``, ``label``) for each place where the words of a phrase
    stand one after the other, by their number in the document from 0. ``labels`` has the distinct labels of
    phrases and notices found, sorted. ``score`` is the largest share of a template's words that a matching block
    holds, 1 for a phrase, 0 if nothing matches. A block without one of the ``names`` that a template has doesn't match it. Null and empty texts match nothing.
    """
    templates = [(t, label, 1.0) for t, label in phrases.items()] + [(t, label, containment) for t, label in notices.items()]
    words_of = [hash_words(t) for t, _, _ in templates]
    vocabulary = np.unique(np.concatenate(words_of))
    often = count_words(docs, vocabulary)
    naming = positions(np.concatenate([np.zeros(0, np.uint64), *map(hash_words, sorted(names))]), vocabulary)
    plans = []
    for (text, label, share), hashes in zip(templates, words_of):
        own = sorted(set(hashes.tolist()), key=lambda h: (often.get(h, 0), h))
        need = max(1, int(np.ceil(share * len(own) - 1e-9)))
        ranked = np.searchsorted(vocabulary, np.array(own, np.uint64))
        plans.append((label, len(hashes), need, ranked, hashes if share == 1 else None))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = find_words(part)
            n = np.diff(words.offsets)
            known = positions(words.hashes, vocabulary)
            owner = np.repeat(np.arange(len(n)), n)
            places, labels, score = [[] for _ in n], [set() for _ in n], np.zeros(len(n))
            spots = np.flatnonzero(known >= 0)
            for label, length, need, ranked, phrase in plans:
                prefix = np.zeros(len(vocabulary), bool)
                prefix[ranked[: len(ranked) - need + 1]] = True
                rare = spots[prefix[known[spots]]]
                if not len(rare):
                    continue
                step = max(BLOCK_WORDS, length)
                block = (rare - words.offsets[owner[rare]]) // step
                near = np.unique(np.concatenate([np.stack([owner[rare], block], 1), np.stack([owner[rare], block - 1], 1)]), axis=0)
                near = near[near[:, 1] >= 0]
                start = words.offsets[near[:, 0]] + near[:, 1] * step
                end = np.minimum(words.offsets[near[:, 0] + 1], start + 2 * step)
                held = np.zeros(len(near), np.int64)
                left = np.arange(len(near))
                for k, word in enumerate(ranked):
                    at = spots[known[spots] == word]
                    there = np.searchsorted(at, end[left]) > np.searchsorted(at, start[left])
                    held[left] += there
                    left = left[(held[left] + len(ranked) - k - 1 >= need) & (there | (word not in naming))]
                full = left[held[left] >= need]
                if phrase is None:
                    for k in full.tolist():
                        labels[near[k, 0]].add(label)
                        score[near[k, 0]] = max(score[near[k, 0]], held[k] / len(ranked))
                    continue
                inside = np.unique(np.concatenate([np.arange(start[k], end[k] - length + 1) for k in full.tolist()] or [np.zeros(0, np.int64)]))
                for k, word in enumerate(phrase):
                    inside = inside[words.hashes[inside + k] == word]
                for at in inside.tolist():
                    doc = owner[at]
                    places[doc].append({"word": int(at - words.offsets[doc]), "label": label})
                    labels[doc].add(label)
                    score[doc] = 1
            yield pa.RecordBatch.from_pydict(
                {"doc_id": pa.array(part.ids, pa.int64()), "n_words": n, "places": pa.array([sorted(p, key=lambda x: x["word"]) for p in places], pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))),
                 "labels": pa.array([sorted(x) for x in labels], pa.list_(pa.string())), "score": score}
            )

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, n_words long, places array<struct<word: long, label: string>>, labels array<string>, score double")
