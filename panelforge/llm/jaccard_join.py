"""Near-duplicate documents by the Jaccard similarity of their word shingles: a grouped prefix join.

Shingles are ordered by how many documents have them, the rarest first. Two
sets that are similar enough share one of their first shingles (the prefix), so only
documents with a common prefix shingle are compared. Documents with equal sets are one to begin with,
and those of equal size with the same prefix form a group that is joined as one and then expanded.

Only components are wanted, so pairs that are already connected needn't be compared: each prefix shingle
has a pivot, every document is first compared with the pivot it shares most shingles with, and then
all documents with a common prefix shingle that are still in different components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.components import connected_components
from panelforge.llm.slices import counts_of, deal, read_slice, shared_values
from panelforge.llm.text import NON_SPACE, Slice, find_words, gram_hashes, mix, slices_of, stored

SHINGLE = 5
#: Two sets are linked if their intersection is at least this part of their union, in hundredths.
SIMILARITY = 75


def shingle_sets(part: Slice) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each document; the whole text is one shingle if it has fewer words."""
    sets = []
    for piece in slices_of(part.ids, part.data, part.offsets):
        words = find_words(piece, NON_SPACE)
        grams = gram_hashes(words.hashes, SHINGLE)
        for a, b in zip(words.offsets, words.offsets[1:]):
            sets.append(np.unique(grams[a : b - SHINGLE + 1] if b - a >= SHINGLE else gram_hashes(words.hashes[a:b], b - a) if b > a else grams[:0]))
    return sets


def _link(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets are similar enough."""
    one, other = (sets.select(F.col("doc_id").alias(k), F.col("n").alias(f"n_{k}"), F.col("shared").alias(f"shared_{k}")) for k in "ab")
    common = F.size(F.array_intersect("shared_a", "shared_b"))
    return pairs.join(one, "a").join(other, "b").where(common * (100 + similarity) >= similarity * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def join_similar(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    ``n_shingles`` is the number of distinct shingles, ``component_id`` the smallest ``doc_id`` reachable over links. Null texts and texts
    without words have no shingles and link with nothing.
    """
    dealt, n = deal(docs)

    def values_of(part: Slice) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *shingle_sets(part)])

    def describe(group: pa.Table, answers: pa.Table) -> pa.Table:
        part = read_slice(group)
        sets = shingle_sets(part)
        distinct, counts = counts_of(np.concatenate([np.zeros(0, np.uint64), *sets]), answers, n)
        rows = []
        for doc, own in zip(part.ids.tolist(), sets):
            often = counts[np.searchsorted(distinct, own)]
            shared = np.flatnonzero(often > 1)
            shared = own[shared[np.lexsort((own[shared], often[shared]))]]
            alone = len(own) - len(shared)  # these come first, and no other document has them
            prefix = len(own) - -(-len(own) * similarity // 100) + 1 - alone
            prints = [int(np.bitwise_xor.reduce(mix(own + np.uint64(k)), initial=0).astype(np.uint64).view(np.int64)) for k in (1, 2)]
            if prefix <= 0 or not len(own):
                rows.append((doc, len(own), *prints, None, None, None))
                continue
            same = gram_hashes(shared[:prefix], min(prefix, len(shared)))[0].view(np.int64) if not alone else np.int64(doc)
            rows.append((doc, len(own), *prints, int(same), shared.view(np.int64), min(prefix, len(shared))))
        names = ("doc_id", "n", "print1", "print2", "same", "shared", "prefix")
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int32())
        return pa.table({k: pa.array([r[i] for r in rows], kind) for i, (k, kind) in enumerate(zip(names, kinds))})

    answers = shared_values(dealt, n, values_of)
    described = dealt.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        describe, "doc_id long, n long, print1 long, print2 long, same long, shared array<long>, prefix int"
    )
    described = stored(described)
    near = described.where("shared is not null")

    equal = stored(near.groupBy("n", "print1", "print2").agg(F.min("doc_id").alias("b"), F.count("*").alias("copies")))
    copies = near.select("doc_id", "n", "print1", "print2").join(equal.where("copies > 1"), ["n", "print1", "print2"]).select(F.col("doc_id").alias("a"), "b")
    # Positions are counted among shared shingles, since no other can be common.
    sets = near.select("doc_id", "n", "same", F.size("shared").alias("m"), F.expr("slice(shared, 1, prefix)").alias("rare"))
    sets = stored(sets.join(equal.select(F.col("b").alias("doc_id")), "doc_id", "left_semi"))

    groups = sets.groupBy("n", "same").agg(F.min("doc_id").alias("grp"))
    members = stored(sets.select("doc_id", "n", "same").join(groups, ["n", "same"]).select("grp", "doc_id"))
    heads = sets.join(members.where("grp = doc_id").select("doc_id"), "doc_id", "left_semi")
    entries = stored(heads.select(F.col("doc_id").alias("grp"), "n", "m", F.posexplode("rare").alias("at", "token")))

    step = F.floor(F.log("n") / float(np.log(100 / similarity)))
    pivots = entries.withColumn("step", step).groupBy("token", "step").agg(F.min(F.struct("grp", "n", "m", "at")).alias("p"), F.count("*").alias("k"))
    tied = entries.withColumn("step", step).join(pivots.where("k > 1"), ["token", "step"]).where("grp <> p.grp").where(_possible("n", "m", "at", "p.n", "p.m", "p.at", similarity))
    tied = tied.groupBy("grp", F.col("p.grp").alias("a")).agg(F.count("*").alias("k"))
    best = tied.groupBy("grp").agg(F.max_by("a", F.struct("k", -F.col("a"))).alias("a"))
    best = best.join(members, "grp").select("a", F.col("doc_id").alias("b"))
    inside = members.where("grp <> doc_id").select(F.col("grp").alias("a"), F.col("doc_id").alias("b"))
    links = stored(_link(best.unionByName(inside).distinct(), near, similarity))

    roots = connected_components(links).withColumnRenamed("node", "doc_id")
    placed = stored(members.join(roots, "doc_id", "left").select("grp", "doc_id", F.coalesce("component_id", "doc_id").alias("root")))
    known = entries.join(placed.groupBy("grp").agg(F.min("root").alias("low"), F.max("root").alias("high")), "grp")
    largest = known.groupBy("token", "low").agg(F.count("*").alias("k")).groupBy("token").agg(F.max_by("low", F.struct("k", "low")).alias("main"))
    outside = known.join(largest, "token").where("low <> main or high <> main").drop("main")
    names = {c: f"{c}_" for c in ("grp", "n", "m", "at", "low", "high")}
    open_ = outside.join(known.withColumnsRenamed(names), "token").where("not (low = high and low_ = high_ and low = low_)")
    open_ = open_.where(_possible("n", "m", "at", "n_", "m_", "at_", similarity)).select(F.least("grp", "grp_").alias("one"), F.greatest("grp", "grp_").alias("two")).distinct()
    one, two = (placed.select(F.col("grp").alias(g), F.col("doc_id").alias(k), F.col("root").alias(f"root_{k}")) for g, k in (("one", "a"), ("two", "b")))
    rest = _link(open_.join(one, "one").join(two, "two").where("root_a <> root_b").select("a", "b"), near, similarity)

    roots = connected_components(links.unionByName(rest).unionByName(copies)).withColumnRenamed("node", "doc_id")
    return described.select("doc_id", F.col("n").alias("n_shingles")).join(roots, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _possible(n: str, m: str, at: str, n_: str, m_: str, at_: str, similarity: int) -> str:
    """Whether two sets can be similar: by size, and by how many shingles are left from a common one on.

    The first common shingle of similar sets passes: nothing before it is common.
    """
    most = f"least({m} - {at}, {m_} - {at_})"
    return f"100 * least({n}, {n_}) >= {similarity} * greatest({n}, {n_}) and {100 + similarity} * {most} >= {similarity} * ({n} + {n_})"
