"""How differently the sources of a language use its words.

Each language has a vocabulary, and each group (a source within a language) uses every word of it in some share of its
words. The divergence of one group from another prices the difference of those shares, word by word.

Every unordered pair of groups is merged by itself: a galloping search in the two groups' arrays of (term number, share), both sorted
by term, finds the terms they have in common; terms that one group lacks, or both, have the share of a count of 0. Both directions
come from the same merge. Vocabularies are cut into blocks of bounded size. All arrays of a block meet in one task, so each is sent once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.text import LETTERS, LOWER, find_words, slices_of, stored, text_bytes

#: Documents of a language that must have a term before it counts.
LEAST_DOCS = 3
#: Terms listed for each group.
TOP_TERMS = 200
#: Terms of a block, and groups' uses of them, about.
BLOCK_TERMS = 1 << 14
BLOCK_USES = 1 << 19
#: Stands for a group itself among its terms, so that groups without terms are known too.
GROUP = ""
#: Bytes of text that are counted at a time, and rows of counts that a task gathers before it sends them on.
COUNTED_BYTES = 2 << 20
GATHERED_ROWS = 1 << 18


def texts_at(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts between byte places, in the order given."""
    sizes = np.concatenate(([0], np.cumsum(ends - starts)))
    places = np.arange(sizes[-1]) + np.repeat(starts - sizes[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(sizes.tobytes()), pa.py_buffer(data[places].tobytes())).cast(pa.string())


def count_batch(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    """``lang, source, term, n, n_docs`` of each part of a batch, and the groups in it."""
    names = pa.table({"lang": batch.column("lang"), "source": batch.column("source"), "row": np.arange(len(batch))})
    groups = names.group_by(["lang", "source"]).aggregate([("row", "list")]).combine_chunks()
    group_of = np.zeros(len(batch), np.int64)
    for k, rows in enumerate(groups.column("row_list").to_pylist()):
        group_of[rows] = k
    none = np.zeros(len(groups), np.int64)
    yield pa.table({**{c: groups.column(c) for c in ("lang", "source")}, "term": pa.array([GROUP] * len(groups), pa.string()), "n": none, "n_docs": none})
    for part in slices_of(np.arange(len(batch)), *text_bytes(batch.column("text")), COUNTED_BYTES):
        words = find_words(part, LETTERS)
        _, first, term = np.unique(words.hashes, return_index=True, return_inverse=True)
        owner = np.repeat(np.arange(len(part.ids)), np.diff(words.offsets))
        in_docs, n = np.unique(owner * len(first) + term, return_counts=True)
        doc, term = np.divmod(in_docs, max(1, len(first)))
        uses, place = np.unique(group_of[part.ids[doc]] * len(first) + term, return_inverse=True)
        group, term = np.divmod(uses, max(1, len(first)))
        texts = texts_at(LOWER[part.data], words.starts[first[term]], words.ends[first[term]])
        counts = {"term": texts, "n": np.bincount(place, n, len(uses)).astype(np.int64), "n_docs": np.bincount(place, minlength=len(uses))}
        yield pa.table({**{c: groups.column(c).take(pa.array(group)) for c in ("lang", "source")}, **counts})


def summed(parts: list[pa.Table]) -> pa.Table:
    """Counts of several parts, one row for each group and term."""
    sums = pa.concat_tables(parts).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("n_docs", "sum")])
    return sums.select(["lang", "source", "term", "n_sum", "n_docs_sum"]).rename_columns(["lang", "source", "term", "n", "n_docs"])


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, n_docs``: occurrences of each term in each group, and documents with it. Each group also has a row of its own.

    Tasks sum their counts before they send them. All counts of a term go to one partition, where later steps find them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.Table] = []
        for part in (part for batch in batches for part in count_batch(batch)):
            parts.append(part)
            if sum(map(len, parts)) >= GATHERED_ROWS:
                parts = [summed(parts)]
                if len(parts[0]) >= GATHERED_ROWS // 2:
                    yield from parts.pop().to_batches()
        if parts:
            yield from summed(parts).to_batches()

    rows = docs.mapInArrow(count, "lang string, source string, term string, n long, n_docs long").repartition("lang", "term")
    return rows.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def share(n: str, total: str) -> Column:
    """Smoothed share of a term in billionths, from 1: ``total`` counts the kept words and each kept term once more."""
    return F.expr(f"1 + 1000000000BD * ({n} + 1) div {total}")


def price(p: np.ndarray, q: np.ndarray) -> int:
    """What shares ``p`` cost where ``q`` were expected."""
    return int(((p - q) ** 2 // q).sum())


def merge_pair(terms: list[np.ndarray], shares: list[np.ndarray], absent: list[int], n_terms: int) -> tuple[int, int]:
    """Prices of a block's terms for one group of a pair where the other was expected, and the other way round."""
    few, many = (0, 1) if len(terms[0]) <= len(terms[1]) else (1, 0)
    place = np.searchsorted(terms[many], terms[few])
    common = np.flatnonzero(np.append(terms[many], -1)[place] == terms[few])
    alone = np.ones(len(terms[many]), bool)
    alone[place[common]] = False
    other = np.full(len(place), absent[many])
    other[common] = shares[many][place[common]]
    rest = n_terms - len(place) - int(alone.sum())
    used = {few: np.concatenate([shares[few], np.full(int(alone.sum()), absent[few])]), many: np.concatenate([other, shares[many][alone]])}
    neither = [np.array([absent[k]]) for k in (0, 1)]
    return price(used[0], used[1]) + rest * price(*neither), price(used[1], used[0]) + rest * price(*neither[::-1])


def merge_block(block: pa.Table) -> pa.Table:
    """``lang, source, item, value`` of a block of terms for every two groups. ``number`` is null in the row that has a group's ``absent`` share."""
    sources = block.column("source").combine_chunks().dictionary_encode()
    if isinstance(sources, pa.ChunkedArray):
        sources = sources.combine_chunks()
    known = block.column("number").is_valid().to_numpy()
    owner, share = sources.indices.to_numpy(), block.column("share").fill_null(0).to_numpy().astype(np.int64)
    names, absent = sources.dictionary, np.zeros(len(sources.dictionary), np.int64)
    absent[owner[~known]] = share[~known]
    distinct, term = np.unique(block.column("number").drop_null().to_numpy(), return_inverse=True)
    order = np.lexsort((term, owner[known]))
    cuts = np.searchsorted(owner[known][order], np.arange(1, len(names)))
    terms, shares = np.split(term[order], cuts), np.split(share[known][order], cuts)
    one, other = np.triu_indices(len(names), 1)
    values = [merge_pair([terms[a], terms[b]], [shares[a], shares[b]], [absent[a], absent[b]], len(distinct)) for a, b in zip(one, other)]
    ways = np.array(values, np.int64).reshape(-1, 2)
    source, item = (names.take(pa.array(np.concatenate(k))) for k in ((one, other), (other, one)))
    return pa.table({"lang": pa.repeat(block.column("lang")[0], len(source)), "source": source, "item": item, "value": ways.T.ravel()})


def price_pairs(groups: DataFrame, known: DataFrame) -> DataFrame:
    """``lang, source, item, value``: how far each group is from every other one of its language."""
    uses = known.select("lang", "source", "block", "number", F.col("share").cast("int").alias("share"))
    # Every group takes part in every block, also where it has no terms.
    blocks = F.explode(F.expr("sequence(0L, n_blocks - 1)")).alias("block")
    whole = groups.select("lang", "source", blocks, F.lit(None).cast("long").alias("number"), F.col("absent").cast("int").alias("share"))
    merged = uses.unionByName(whole).groupBy("lang", "block").applyInArrow(merge_block, "lang string, source string, item string, value long")
    return merged.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every group of ``docs`` (``lang, source, text`` and any other columns).

    Part ``pair`` ranks all other sources of the language by how far the group is from them, the furthest first. Part ``term`` ranks
    the ``top_terms`` terms that the group uses more than its language does, by the price of the difference. Ties go to the smaller item.
    Terms are runs of letters, ASCII capitals lowered, that ``least_docs`` documents of the language have.

    Null languages, sources and texts count as empty ones. A group without terms is compared too; where a whole language has none,
    all its distances are 0. Repeated rows count each time. All results are whole numbers, so reruns agree.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    word = Window.partitionBy("lang", "term")
    counts = count_terms(docs).withColumn("row", F.monotonically_increasing_id())
    first = F.min("row").over(word)
    counts = counts.withColumns({"in_docs": F.sum("n_docs").over(word), "lang_n": F.sum("n").over(word), "number": first, "first": F.col("row") == first})
    used = stored(counts.where((F.col("in_docs") >= least_docs) | (F.col("term") == GROUP)).drop("row", "n_docs", "in_docs"))

    is_term = F.col("term") != GROUP
    groups = used.groupBy("lang", "source").agg(F.sum("n").alias("n_words"), F.count_if(is_term & F.col("first")).alias("firsts"), F.count_if(is_term).alias("uses"))
    lang = Window.partitionBy("lang")
    groups = groups.withColumns({"n_terms": F.sum("firsts").over(lang), "lang_words": F.sum("n_words").over(lang), "lang_uses": F.sum("uses").over(lang)})
    n_blocks = F.expr(f"greatest(n_terms div {BLOCK_TERMS}, lang_uses div {BLOCK_USES}) + 1")
    groups = groups.select("lang", "source", n_blocks.alias("n_blocks"), F.expr("n_words + n_terms").alias("total"), F.expr("lang_words + n_terms").alias("lang_total"))
    groups = stored(groups.withColumn("absent", F.expr("1 + 1000000000 div nullif(total, 0)")))
    known = used.where(is_term).join(groups, ["lang", "source"])
    known = known.withColumns({"block": F.expr("pmod(xxhash64(term), n_blocks)"), "share": share("n", "total"), "expected": share("lang_n", "lang_total")})

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    cost = F.expr("(share - expected) * (share - expected) div expected")
    terms = known.where("share > expected").select("lang", "source", F.col("term").alias("item"), cost.alias("value"))
    ranked = [
        price_pairs(groups, known).withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair")),
        terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")),
    ]
    return ranked[0].unionByName(ranked[1]).select("lang", "source", "part", "item", "value", "rank")
