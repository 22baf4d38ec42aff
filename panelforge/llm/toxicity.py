"""Toxic spans and document scores from a linear-chain conditional random field.

The field labels every word toxic or not. Its word weights and transition
weights are fitted on labelled documents by gradient ascent on the likelihood,
with forward-backward marginals. Documents carry only one label each, so the
features that toxic documents are blamed for are found first: those that occur in them so much more often than in the
others that chance does not explain it, however many features were tried. A word is known by
itself and by its first letters, so that forms never seen before are recognised by their stem. A document's
score weighs how many toxic words the marginals add up to against its length.
"""

from __future__ import annotations

from collections.abc import Iterator

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.text import LOWER, Slice, Words, find_words, held_out, mix, runs, stored, sums, text_slices, training_sample

#: Labelled documents of either class that the field is fitted on, at most.
SAMPLE_EACH = 1000
THRESHOLD = 0.3
#: Bytes of the word beginnings that are features beside the whole word.
STEMS = (4, 5, 6, 8)
#: Different words of one document that count for one of their beginnings, at most, so that no single document decides.
MOST_WORDS = 4
#: Words of the sample that the fit works on at a time, about, which bounds its memory.
FIT_WORDS = 100_000
#: How much likelier a feature must be in toxic documents than in others.
LEAST_ODDS = 8


class Model(NamedTuple):
    """A fitted field: known features (sorted), their weights, the weight of any word, transitions, and weights of the document score."""

    features: np.ndarray
    weights: np.ndarray
    any_word: float
    transition: np.ndarray
    document: np.ndarray


def features(part: Slice, words: Words) -> np.ndarray:
    """Hashes of each word (one row) and of its beginnings; 0 where the word is too short for one."""
    out = np.zeros((len(words.hashes), 1 + len(STEMS)), np.uint64)
    out[:, 0] = words.hashes
    size, code = words.ends - words.starts, np.zeros(len(out), np.uint64)
    for k in range(max(STEMS)):
        long = np.flatnonzero(size > k)
        code[long] = (code[long] << np.uint64(8)) | LOWER[part.data[words.starts[long] + k]]
        if k + 1 in STEMS:
            out[long, 1 + STEMS.index(k + 1)] = mix(code[long] + np.uint64(k))
    return out


def known_features(found: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words with a known feature, and for each the places of its features in ``known``; ``len(known)`` where it has none."""
    places = np.searchsorted(known, found)
    places[np.append(known, np.uint64(0))[places] != found] = len(known)
    at = np.flatnonzero((places < len(known)).any(axis=1))
    return at, places[at].astype(np.int32)


def count_features(part: Slice, words: Words, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each feature of a slice with the different words that have it in toxic and in other documents, up to ``MOST_WORDS`` for each document."""
    found, owner = features(part, words), np.repeat(np.arange(len(part.ids)), np.diff(words.offsets))
    order = np.lexsort((found[:, 0], owner))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(owner[order]) != 0) | (np.diff(found[order, 0]) != 0)
    found, owner = found[order[new]], np.repeat(owner[order[new]], found.shape[1])
    there = found.reshape(-1) > 0
    values, number = np.unique(found.reshape(-1)[there], return_inverse=True)
    pairs, n = np.unique(owner[there] * len(values) + number, return_counts=True)
    doc, number = np.divmod(pairs, max(1, len(values)))
    n = np.minimum(n, MOST_WORDS)
    return values, *(np.bincount(number, n * (toxic[doc] == k), len(values)).astype(np.int64) for k in (True, False))


def offending_features(counts: DataFrame) -> np.ndarray:
    """Features that toxic documents are blamed for, sorted, from ``feature, toxic, other``.

    The evidence against chance (a binomial tail, by Chernoff's bound) must outweigh the number of features tried, so less than
    one is taken by chance whatever the sample's size, and a feature must also be ``LEAST_ODDS`` times likelier in toxic documents.
    """
    total = counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), F.count("*").alias("n")).first()
    if not total.toxic or not total.other:
        return np.zeros(0, np.uint64)
    share = total.toxic / (total.toxic + total.other)
    part = lambda n, expected: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (F.col("toxic") + F.col("other")) / expected)).otherwise(0)
    often = F.col("toxic") * total.other >= LEAST_ODDS * total.toxic * F.col("other")
    blamed = counts.where(often & (part("toxic", share) + part("other", 1 - share) > float(np.log(total.n))))
    return np.sort(np.array([r.feature for r in blamed.select("feature").collect()], np.int64).view(np.uint64))


def marginals(emission: np.ndarray, transition: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains laid end to end.

    ``emission`` has a toxic-minus-clean weight for each word, ``first`` marks
    the words that start a document. Returns each word's probability of being
    toxic, and for each word the probabilities of (own label, label before) as
    four columns: both clean, only it toxic, only the one before toxic, both toxic. Messages are kept as odds.
    The chain is cut into columns that are worked on side by side, so a long document costs no extra Python steps.
    """
    n = len(emission)
    if not n:
        return np.zeros(0), np.zeros((0, 4))
    odds, (stay, enter), (leave, remain) = np.exp(np.clip(emission, -30, 30)), *np.exp(transition)
    steps = [np.where(first, 1, stay), np.where(first, odds, odds * enter), np.where(first, 1, leave), np.where(first, odds, odds * remain)]
    width = int(np.ceil(np.sqrt(n)))
    columns = -(-n // width)

    def laid(x: np.ndarray, rest: float) -> np.ndarray:
        return np.ascontiguousarray(np.concatenate([x, np.full(columns * width - n, rest)]).reshape(columns, width).T)

    s00, s01, s10, s11 = (laid(x, rest) for x, rest in zip(steps, (1.0, 0.0, 0.0, 1.0)))
    w00, w01, w10, w11 = s00[0], s01[0], s10[0], s11[0]
    for k in range(1, width):
        w00, w01, w10, w11 = w00 * s00[k] + w01 * s10[k], w00 * s01[k] + w01 * s11[k], w10 * s00[k] + w11 * s10[k], w10 * s01[k] + w11 * s11[k]
        total = w00 + w01 + w10 + w11
        w00, w01, w10, w11 = w00 / total, w01 / total, w10 / total, w11 / total
    ahead, behind = np.ones(columns), np.ones(columns)
    for c in range(1, columns):
        ahead[c] = (w01[c - 1] + ahead[c - 1] * w11[c - 1]) / (w00[c - 1] + ahead[c - 1] * w10[c - 1])
        d = columns - c
        behind[d - 1] = (w10[d] + w11[d] * behind[d]) / (w00[d] + w01[d] * behind[d])
    forward, backward = np.empty((width + 1, columns)), np.empty((width, columns))
    forward[0] = ahead
    for k in range(width):
        forward[k + 1] = (s01[k] + forward[k] * s11[k]) / (s00[k] + forward[k] * s10[k])
        j = width - 1 - k
        backward[j] = behind
        behind = (s10[j] + s11[j] * behind) / (s00[j] + s01[j] * behind)
    both = (forward[1:] * backward).T.reshape(-1)[:n]
    pairs = np.stack([x.T.reshape(-1)[:n] for x in (s00, s01 * backward, forward[:-1] * s10, forward[:-1] * s11 * backward)], axis=1)
    return both / (1 + both), pairs / pairs.sum(axis=1, keepdims=True)


def word_weights(n: int, at: np.ndarray, found: np.ndarray, model: Model) -> np.ndarray:
    """Toxic-minus-clean weight of each of ``n`` words, of which those ``at`` have known features."""
    out = np.full(n, model.any_word)
    out[at] += np.append(model.weights, 0)[found].sum(axis=1)
    return out


def document_inputs(toxic: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """What a document's score weighs: one, its number of toxic words, and its number of words, both as logarithms."""
    return np.stack([np.ones(len(offsets) - 1), np.log(sums(toxic, offsets) + 1), np.log(np.diff(offsets) + 10)], axis=1)


def chain_starts(offsets: np.ndarray) -> np.ndarray:
    """Marks the words that start a document."""
    first = np.zeros(offsets[-1], bool)
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    return first


def fit(known: np.ndarray, offsets: np.ndarray, at: np.ndarray, found: np.ndarray, toxic: np.ndarray, classes: tuple[int, int], steps: int = 15) -> Model:
    """Fit the field and the document score on documents laid end to end.

    Words of document k are those from ``offsets[k]`` on; words ``at`` have the features ``found``. They are toxic where the document is.
    ``classes`` are the numbers of clean and toxic documents that the sample stands for.
    """
    n = int(offsets[-1])
    # No word without a known feature is toxic, so any word by itself is less likely so than one in the sample.
    model = Model(known, np.zeros(len(known)), -float(np.log(2 * n + 2)), np.zeros((2, 2)), np.array([-9.0, 0, 0]))
    if not n:
        return model
    cuts = np.unique(np.append(np.searchsorted(offsets, np.arange(0, n, FIT_WORDS)), len(toxic)))
    blocks = [slice(i, j + 1) for i, j in zip(cuts, cuts[1:])]

    def expect(block: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, slice]:
        """Where the documents of a block and their words start, what the field expects of the words, and which of ``at`` are theirs."""
        here = offsets[block] - offsets[block.start]
        own, first = slice(*np.searchsorted(at, offsets[[block.start, block.stop - 1]])), chain_starts(here)
        return here, first, *marginals(word_weights(int(here[-1]), at[own] - offsets[block.start], found[own], model), model.transition, first), own

    seen, labels = np.bincount(found.reshape(-1), minlength=len(known) + 1)[:-1], toxic[np.searchsorted(offsets, at, "right") - 1]
    after = at[labels] + 1
    followed = after[~np.isin(after, offsets)]
    both = int(np.isin(followed, at[labels]).sum())
    after_toxic = np.array([len(followed) - both, both])
    for _ in range(steps):
        slope, turn = np.zeros(len(known) + 1), after_toxic.astype(float)
        for block in blocks:
            _, first, marginal, pairs, own = expect(block)
            misses = labels[own] - marginal[at[own] - offsets[block.start]]
            slope += np.bincount(found[own].reshape(-1), np.repeat(misses, found.shape[1]), len(known) + 1)
            turn -= pairs[~first, 2:].sum(axis=0)
        model.weights[:] += slope[:-1] / (seen + 1)
        model.transition[1] += turn / (after_toxic.sum() + 10)
    expected_words = (expect(block) for block in blocks)
    inputs, document = np.concatenate([document_inputs(marginal, here) for here, _, marginal, _, _ in expected_words]), np.zeros(3)
    weight = np.where(toxic, classes[1] / max(1, toxic.sum()), classes[0] / max(1, (~toxic).sum()))
    weight *= len(toxic) / weight.sum()
    for _ in range(25):
        expected = 1 / (1 + np.exp(-np.clip(inputs @ document, -30, 30)))
        slope = inputs.T @ (weight * (toxic - expected)) - 0.1 * document
        document += np.linalg.solve((inputs.T * (weight * (expected * (1 - expected) + 1e-3))) @ inputs + 0.1 * np.eye(3), slope)
    return model._replace(document=document)


def learn(docs: DataFrame, labels: DataFrame, n_each: int = SAMPLE_EACH) -> Model:
    """Fit the field on a sample of at most ``n_each`` labelled documents of either class.

    Features are counted in Spark; what is fitted here are the sample's words as numbers, and only those with offending features in full.
    """
    sample = stored(training_sample(docs, labels, "toxic", n_each))
    classes = {r.toxic: r.n for r in labels.where(~held_out()).groupBy(F.col("toxic").cast("int").alias("toxic")).agg(F.count("*").alias("n")).collect()}

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Slice, Words, np.ndarray]]:
        for batch in batches:
            of = dict(zip(batch.column("doc_id").to_pylist(), batch.column("label").to_pylist()))
            for part in text_slices([batch]):
                yield part, find_words(part), np.array([of[i] for i in part.ids.tolist()], bool)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, toxic in labelled(batches):
            values, bad, other = count_features(part, words, toxic)
            yield pa.RecordBatch.from_pydict({"feature": values.view(np.int64), "toxic": bad, "other": other})

    counts = sample.mapInArrow(count, "feature long, toxic long, other long").groupBy("feature").agg(*(F.sum(c).alias(c) for c in ("toxic", "other")))
    known = offending_features(stored(counts))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, toxic in labelled(batches):
            at, found = known_features(features(part, words), known)
            cuts = np.searchsorted(at, words.offsets)
            here = [(at[a:b] - start, found[a:b]) for a, b, start in zip(cuts, cuts[1:], words.offsets)]
            columns = {"doc_id": pa.array(part.ids, pa.int64()), "toxic": pa.array(toxic), "n": np.diff(words.offsets)}
            yield pa.RecordBatch.from_pydict({**columns, **{c: pa.array([x[k].tobytes() for x in here], pa.binary()) for k, c in enumerate(("at", "found"))}})

    rows = sorted(sample.mapInArrow(locate, "doc_id long, toxic boolean, n long, at binary, found binary").collect(), key=lambda r: (r.doc_id, r.at))
    offsets = np.concatenate(([0], np.cumsum([r.n for r in rows]))).astype(np.int64)
    at = [np.frombuffer(r.at, np.int64) + start for r, start in zip(rows, offsets)]
    found = np.frombuffer(b"".join(r.found for r in rows), np.int32).reshape(-1, 1 + len(STEMS))
    return fit(known, offsets, np.concatenate([np.zeros(0, np.int64), *at]), found, np.array([r.toxic for r in rows], bool), (classes.get(0, 0), classes.get(1, 0)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score whole texts: ``doc_id, score, spans``.

    ``score`` is the probability that a document is toxic, by the number of words that the field
    expects to be toxic and by its length; texts that are null or have no words score 0. ``spans`` holds the byte offsets (start, end)
    of runs of words that are toxic rather than not, in UTF-8 bytes.
    """

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = find_words(part)
            at, found = known_features(features(part, words), model.features)
            toxic, _ = marginals(word_weights(len(words.starts), at, found, model), model.transition, chain_starts(words.offsets))
            scores = 1 / (1 + np.exp(-np.clip(document_inputs(toxic, words.offsets) @ model.document, -30, 30)))
            scores[np.diff(words.offsets) == 0] = 0
            spans: list[list[dict]] = [[] for _ in part.ids]
            for k in np.flatnonzero(sums(toxic > 0.5, words.offsets)).tolist():
                a, b = words.offsets[k : k + 2]
                places = [(words.starts[a + s], words.ends[a + e - 1]) for s, e in zip(*runs(toxic[a:b] > 0.5))]
                spans[k] = [{"start": int(s - part.offsets[k]), "end": int(e - part.offsets[k])} for s, e in places]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": pa.array(part.ids, pa.int64()), "score": scores,
                 "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))}
            )

    return docs.select("doc_id", "text").mapInArrow(tag, "doc_id long, score double, spans array<struct<start: long, end: long>>")
