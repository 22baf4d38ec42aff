"""Quality scores from a factorisation machine over words and structure statistics.

A document's features are its distinct words (hashed) and a few statistics of
its structure, each cut into steps. Besides a weight for each feature the
machine has a short vector for each, and every pair of features adds the
product of their vectors. The sum over all pairs equals half of the squared sum
less the sum of squares, so scoring takes time linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelforge.llm.text import NON_SPACE, Slice, find_words, sums, text_slices, training_sample

#: Labelled documents of either class that the machine is fitted on, at most.
SAMPLE_EACH = 3000
THRESHOLD = 0.7
WORD_PLACES = 1 << 16
STEPS = 16
RANK = 8

_CODES = np.arange(256)
_CAPITAL = (_CODES >= 0x41) & (_CODES <= 0x5A)
_LETTER = _CAPITAL | ((_CODES >= 0x61) & (_CODES <= 0x7A)) | (_CODES >= 0x80)
_DIGIT = (_CODES >= 0x30) & (_CODES <= 0x39)


def statistics(part: Slice) -> np.ndarray:
    """Structure of each document as numbers from 0 to 1, one column each.

    Shares of letters, capitals, digits, line ends and other signs among the bytes;
    distinct words among all; words that repeat the one before; mean word length; length of the text.
    """
    size = np.maximum(1, np.diff(part.offsets))
    counts = [sums(table[part.data], part.offsets) / size for table in (_LETTER, _CAPITAL, _DIGIT)]
    ends = sums(part.data == 0x0A, part.offsets) / size
    signs = sums(~(_LETTER | _DIGIT)[part.data] & NON_SPACE[part.data], part.offsets) / size
    words = find_words(part, NON_SPACE)
    n = np.maximum(1, np.diff(words.offsets))
    again = np.zeros(len(words.hashes), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.offsets, words.offsets[1:])])
    length = sums(words.ends - words.starts, words.offsets) / n
    columns = [*counts, np.sqrt(ends), np.sqrt(signs), distinct / n, np.sqrt(sums(again, words.offsets) / n), length / 20, np.log2(size) / 20]
    return np.clip(np.stack(columns, axis=1), 0, 1)


N_STATISTICS = 9
N_FEATURES = WORD_PLACES + N_STATISTICS * STEPS


def features(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all documents of a slice, and where each document's begin."""
    words, stats = find_words(part), statistics(part)
    steps = WORD_PLACES + np.arange(N_STATISTICS) * STEPS + np.minimum(STEPS - 1, (stats * STEPS).astype(np.int64))
    places = (words.hashes >> np.uint64(48)).astype(np.int64)
    numbers, values, sizes = [], [], []
    for k, (a, b) in enumerate(zip(words.offsets, words.offsets[1:])):
        own = np.unique(places[a:b])
        numbers += [own, steps[k]]
        values += [np.full(len(own), 1 / np.sqrt(max(1, len(own)))), np.full(N_STATISTICS, 1.0)]
        sizes.append(len(own) + N_STATISTICS)
    return np.concatenate(numbers), np.concatenate(values), np.concatenate(([0], np.cumsum(sizes)))


Machine = tuple[np.ndarray, np.ndarray, np.ndarray]  # bias, feature weights, feature vectors


def margins(machine: Machine, numbers: np.ndarray, values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each document, and the sums of its vectors. Every document has features."""
    bias, weights, vectors = machine
    own = vectors[numbers] * values[:, None]
    total = np.add.reduceat(own, offsets[:-1])
    pairs = 0.5 * ((total**2).sum(axis=1) - np.add.reduceat((own**2).sum(axis=1), offsets[:-1]))
    return bias[0] + np.add.reduceat(weights[numbers] * values, offsets[:-1]) + pairs, total


def fit(docs: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, batch: int = 100, rate: float = 0.05) -> Machine:
    """Adaptive gradient steps on the logistic loss; without documents every score is a half."""
    rng = np.random.default_rng(2)
    machine = np.zeros(1), np.zeros(N_FEATURES), rng.normal(0, 0.02, (N_FEATURES, RANK)) * bool(docs)
    slopes = [np.full(x.shape, 1e-6) for x in machine]
    for _ in range(epochs):
        order = rng.permutation(len(docs))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            numbers, values = (np.concatenate([docs[r][k] for r in rows]) for k in (0, 1))
            sizes = np.array([len(docs[r][0]) for r in rows])
            margin, total = margins(machine, numbers, values, np.concatenate(([0], np.cumsum(sizes))))
            error = (1 / (1 + np.exp(-margin)) - labels[rows]) / len(rows)
            each = np.repeat(error, sizes) * values
            near, place = np.unique(numbers, return_inverse=True)
            slope = np.bincount(place, each) + 1e-5 * machine[1][near]
            moves = each[:, None] * (np.repeat(total, sizes, axis=0) - machine[2][numbers] * values[:, None])
            turn = np.stack([np.bincount(place, moves[:, f]) for f in range(RANK)], axis=1) + 1e-5 * machine[2][near]
            for x, s, where, g in zip(machine, slopes, (slice(None), near, near), (error.sum(), slope, turn)):
                s[where] += g**2
                x[where] -= rate * g / np.sqrt(s[where])
    return machine


def learn(docs: DataFrame, labels: DataFrame, n_each: int = SAMPLE_EACH) -> Machine:
    """Fit a machine on a sample of at most ``n_each`` labelled documents of either class."""

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = dict(zip(batch.column("doc_id").to_pylist(), batch.column("label").to_pylist()))
            for part in text_slices([batch]):
                numbers, values, offsets = features(part)
                cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": pa.array(part.ids, pa.int64()), "label": pa.array([of[i] for i in part.ids.tolist()], pa.int32()),
                     "numbers": cut(numbers), "vals": cut(values)}
                )

    rows = training_sample(docs, labels, "quality", n_each).mapInArrow(rows_of, "doc_id long, label int, numbers binary, vals binary").collect()
    rows.sort(key=lambda r: r["doc_id"])
    cases = [(np.frombuffer(r["numbers"], np.int64), np.frombuffer(r["vals"], float)) for r in rows]
    return fit(cases, np.array([r["label"] for r in rows], float))


def score(docs: DataFrame, machine: Machine) -> DataFrame:
    """Score whole texts: ``doc_id, score`` with ``score`` from 0 to 1.

    Null and empty texts have structure statistics (all 0) and no words, and are scored by those.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            margin, _ = margins(shared.value, *features(part))
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(part.ids, pa.int64()), "score": 1 / (1 + np.exp(-np.clip(margin, -50, 50)))})

    return docs.select("doc_id", "text").mapInArrow(rate, "doc_id long, score double")
