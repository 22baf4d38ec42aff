"""Packing a corpus into shards of near equal size by best fit, largest first.

Documents with the same text stay together. Groups are packed in order of size,
each into the fullest shard that still has room; a balanced tree of free
capacities finds it. Large groups are packed one by one. All the small ones are
first put together by hash into a bounded number of bundles, which are packed like groups, so the packing itself never
grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.text import stored

#: Bundles for each shard; a group larger than an average bundle is packed by itself.
BUNDLES = 256


class FreeSpace:
    """Balanced search tree over shard numbers: each node holds the subtree's shards ordered by free capacity.

    The tree is kept complete: shards are leaves in order of free capacity, and inner nodes
    hold the largest free capacity below them, so finding the tightest fit takes one walk down.
    """

    def __init__(self, n: int, capacity: int):
        self.width = 1 << max(0, (n - 1).bit_length())
        self.shards = list(range(n))
        self.most = [-1] * self.width + [capacity] * n + [-1] * (self.width - n)
        for node in range(self.width - 1, 0, -1):
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])

    def take(self, size: int) -> int | None:
        """Put ``size`` into the shard with the least room that suffices; None if none has."""
        if self.most[1] < size:
            return None
        node = 1
        while node < self.width:
            node = 2 * node if self.most[2 * node] >= size else 2 * node + 1
        leaf, shard, left = node, self.shards[node - self.width], self.most[node] - size
        while leaf > self.width and self.most[leaf - 1] > left:  # keep leaves in order
            self.most[leaf], self.shards[leaf - self.width] = self.most[leaf - 1], self.shards[leaf - 1 - self.width]
            self._lift(leaf)
            leaf -= 1
        self.most[leaf], self.shards[leaf - self.width] = left, shard
        self._lift(leaf)
        return shard

    def _lift(self, node: int) -> None:
        while node > 1:
            node //= 2
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])


def best_fit(sizes: list[int], n: int, capacity: int) -> list[int] | None:
    """Shard of each group (sizes in falling order) with ``n`` shards of ``capacity``; None if they don't suffice."""
    space, out = FreeSpace(n, capacity), []
    for size in sizes:
        shard = space.take(size)
        if shard is None:
            return None
        out.append(shard)
    return out


def tightest(sizes: list[int], n: int) -> list[int]:
    """Pack into ``n`` shards of the smallest capacity at which best fit succeeds, found by halving."""
    low, high = max([-(-sum(sizes) // n), *sizes[:1]]), 2 * max([-(-sum(sizes) // n), *sizes[:1]])
    packed = best_fit(sizes, n, high) or []
    while low < high:
        middle = (low + high) // 2
        found = best_fit(sizes, n, middle)
        packed, low, high = (packed, middle + 1, high) if found is None else (found, low, middle)
    return packed


def shard_documents(docs: DataFrame, n_shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """Give every row of ``docs`` a shard and a place in it: all columns and ``size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes and one more; a null text counts as an empty one. Pass
    ``n_shards`` for that many near equal shards, or ``capacity`` (bytes) for as few shards of that size as best fit needs. A group
    of equal texts larger than a shard's even share (or than ``capacity``) can't stay whole: its documents are spread like single ones.
    ``slot`` counts the rows of a shard from 0 without gaps. Columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    own = ["size", "text_crc32", "shard", "slot"]
    rows = docs.drop(*own).withColumns({"size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(text.cast("binary"))})
    rows = rows.withColumn("_group", F.xxhash64(text, F.lit(1)))
    groups = stored(rows.groupBy("_group").agg(F.sum("size").alias("bytes")))
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    n = n_shards or max(1, -(-total // capacity))
    share, least = capacity or -(-total // n), max(1, total // (n * BUNDLES))
    whole = groups.where((F.col("bytes") > least) & (F.col("bytes") <= share)).select("_group", F.lit(True).alias("_whole"))
    broken = groups.where(F.col("bytes") > share).select("_group", F.lit(False).alias("_whole"))
    rows = rows.join(F.broadcast(whole.unionByName(broken)), "_group", "left")
    spread = F.when(F.col("_whole") == F.lit(False), F.xxhash64("doc_id")).otherwise(F.col("_group"))
    bundle = F.pmod(spread, F.lit(n * BUNDLES))
    rows = rows.withColumn("_unit", F.when(F.col("_whole"), F.col("_group")).otherwise(bundle)).withColumn("_whole", F.coalesce("_whole", F.lit(False)))
    units = rows.groupBy("_whole", "_unit").agg(F.sum("size").alias("bytes")).orderBy(F.desc("bytes"), "_whole", "_unit").collect()
    sizes = [u["bytes"] for u in units]
    if n_shards:
        packed = tightest(sizes, n)
    else:
        while (packed := best_fit(sizes, n, max(capacity, *sizes[:1]) if sizes else capacity)) is None:
            n += 1
    places = [(u["_whole"], u["_unit"], shard) for u, shard in zip(units, packed)]
    shards = docs.sparkSession.createDataFrame(places, "_whole boolean, _unit long, shard int")
    rows = rows.join(F.broadcast(shards), ["_whole", "_unit"])
    return _slots(rows).drop("_group", "_whole", "_unit", "_part")


def _slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard; parts of a shard are numbered side by side and moved behind each other."""
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(BUNDLES)))
    parts = rows.groupBy("shard", "_part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("shard", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("doc_id")) - 1
    return rows.join(F.broadcast(parts), ["shard", "_part"]).withColumn("slot", F.col("_start") + place).drop("_start")
