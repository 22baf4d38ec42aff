"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Budgets above its size are met with whole
copies of the source first; the rest is a weighted sample by the method of
Efraimidis and Spirakis: a document's key is an exponential random number
divided by its quality weight, and documents are taken in key order until their
sizes add up to the budget. Everything is built-in DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.text import stored

#: Words that the mix takes for each word there is.
SHARE = 1.5
#: No source is repeated more often than this.
MAX_EPOCHS = 2.0
#: Weights of the sources in their order, repeated as often as needed.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
#: Documents of one source that are put in order together, about.
RUN_ROWS = 5000


def quality_weight(text: Column) -> Column:
    """Weight from 0.5 to 1.5: the share of letters, marks and spaces among the characters, twice squared."""
    plain = F.length(F.translate(text, "!#$%&*|<>{}[]=+_~^\\/0123456789", ""))
    return F.coalesce(0.5 + F.pow(plain / F.greatest(F.length(text), F.lit(1)), F.lit(4)), F.lit(0.5))


def source_targets(sources: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Word budget of each source: ``source, source_size, target``.

    Sources, in code point order and null last, weigh ``SOURCE_WEIGHTS`` in turn.
    The total is shared by weight; what a source gets above ``max_epochs`` times its size goes to the others by
    weight, until none is above. With sources in order of size per weight, those filled come first.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weights = F.array(*[F.lit(w) for w in SOURCE_WEIGHTS])
    ranked = sources.withColumn("weight", F.get(weights, (F.row_number().over(order) - 1) % len(SOURCE_WEIGHTS)))
    limit = max_epochs * F.col("source_size")
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    total = share * F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    ranked = ranked.withColumn("level", level).withColumn("open", level * F.col("weight") < limit)
    level = F.max(F.when(F.col("open"), F.col("level"))).over(Window.partitionBy())
    return ranked.withColumn("level", level).select(
        "source", "source_size", F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)).alias("target")
    )


def mix_sources(docs: DataFrame, share: float = SHARE, seed: int = 7) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies``.

    ``size`` is the number of words, 0 for null texts; those and other documents without words are taken like others
    but fill no budget. Each source is taken whole as often as its target allows, then in key order
    up to the rest, ending with the document whose middle the rest falls behind. Keys come from ``doc_id`` and ``seed``, so reruns agree.

    A source is not sorted in one task: documents fall into runs by their keys, sums over runs
    give where each run begins, and only documents of one run are sorted together.
    """
    text = F.col("text")
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = stored(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long").alias("size"),
        (-F.log(uniform) / quality_weight(text)).alias("key"),
    ))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(sources.select("source", "source_size"), share).withColumnRenamed("source", "of")
    sources = stored(sources.select("source", "rows").join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of"))
    run = F.floor(F.exp(-F.col("key")) * F.ceil(F.col("rows") / RUN_ROWS))
    keyed = sized.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).withColumn("run", -run).drop("of")
    runs = keyed.groupBy("source", "run").agg(F.sum("size").alias("run_size"))
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("source").alias("of"), F.col("run").alias("of_run"), F.coalesce(F.sum("run_size").over(earlier), F.lit(0)).alias("earlier"))
    placed = keyed.join(runs, F.col("source").eqNullSafe(F.col("of")) & (F.col("run") == F.col("of_run")))
    within = Window.partitionBy("source", "run").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("earlier") + F.coalesce(F.sum("size").over(within), F.lit(0))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    rest = F.col("target") - epochs * F.col("source_size")
    return placed.select(
        "doc_id", "size", "source_size", "target", (epochs + (start + F.col("size") / 2 < rest).cast("long")).cast("long").alias("copies")
    )
