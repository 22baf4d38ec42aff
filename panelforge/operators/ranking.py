"""Row numbering inside groups that can be too large for one task.

The universe ranks rows within (sector, market): a couple of dozen groups, each
of which can hold a large share of the panel. A plain window partitioned by the
group would send each group to a single task. Two exact alternatives are used:

* ``rank_within_groups`` numbers every row. It range-partitions and sorts the
  rows by (group, order), takes each row's position inside its sorted
  partition, checkpoints that result (freezing the positions and cutting the
  lineage), and adds the number of rows the group has in earlier partitions.
  The offsets table has one row per (group, partition), so its size is bounded
  by the partition count and it is broadcast.
* ``top_k_within_groups`` keeps only ranks up to a literal ``k``. Spark plans a
  partial ``WindowGroupLimit`` before the shuffle, so each group ships at most
  ``k`` rows per input partition.

Both use the same total order, so ranks up to ``k`` agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.sizing import checked_broadcast
from panelforge.session import ensure_checkpoint_dir


def _group_sort(group_cols: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_first(c) for c in group_cols]


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the rows of each group 1..n in ``order`` (which must be a total order)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _group_sort(group_cols) + list(order)
    positioned = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    keys_renamed = [F.col(c).alias(f"_k{i}") for i, c in enumerate(group_cols)]
    spans = positioned.groupBy(*keys_renamed, "_part").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    span_keys = [f"_k{i}" for i in range(len(group_cols))]
    before = Window.partitionBy(*span_keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).withColumnRenamed(
        "_part", "_span_part"
    )
    cond = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(group_cols, span_keys)]
    cond.append(F.col("_part") == F.col("_span_part"))
    joined = positioned.join(checked_broadcast(spans), on=cond, how="inner")
    rank = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int")
    return joined.select(*df.columns, rank.alias(name))


def top_k_within_groups(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, name: str
) -> DataFrame:
    """Rows whose number within their group is at most ``k``, with that number."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(int(k)))
