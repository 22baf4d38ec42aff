"""Near-duplicate vectors by cosine, found with products of int8 tiles.

Unit vectors are quantised to int8 with one scale each. The length of what
quantising leaves off bounds the error of every product, so most pairs are
settled by the small numbers; only pairs that the bound leaves open are computed
again in double precision. All pairs are compared, tile by tile: vectors are dealt into blocks, and a task gets two blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.components import connected_components
from panelforge.llm.text import runs, stored

THRESHOLD = 0.9
BLOCK_ROWS = 4096
STRIP = 512
#: Above the error of scaling a sum of int8 products in float32: four roundings of 2**-24 each.
ROUNDING = 1e-6


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 values, scale and length of the rest for each unit vector."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    small = np.rint(unit / scale).astype(np.int8)
    return small, scale[:, 0], np.linalg.norm(unit - small * scale, axis=1) + 1e-12


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of vectors with a cosine of ``threshold`` or more."""
    unit_a, unit_b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    (small_a, scale_a, rest_a), (small_b, scale_b, rest_b) = quantise(unit_a), quantise(unit_b)
    exact = np.float32 if a.shape[1] * 127 * 127 < 1 << 24 else np.float64  # holds every sum of int8 products
    wide_b, found = small_b.astype(exact).T, []
    for at in range(0, len(a), STRIP):
        rows = slice(at, at + STRIP)
        near = small_a[rows].astype(exact) @ wide_b  # whole numbers, so whatever the dimensions nothing is rounded yet
        near *= scale_a[rows, None].astype(exact)
        near *= scale_b.astype(exact)
        # |x.y - x'.y'| <= |x - x'| |y'| + |y - y'| |x'| + |x - x'| |y - y'|, and rounding of the scaled sum
        slack = rest_a[rows].max() * (1 + 2 * rest_b.max()) + rest_b.max() * (1 + rest_a[rows].max()) + ROUNDING
        left, right = np.nonzero(near >= threshold - slack)
        bound = rest_a[left + at] * (1 + 2 * rest_b[right]) + rest_b[right] * (1 + rest_a[left + at]) + ROUNDING
        value = near[left, right].astype(np.float64)
        open_ = np.flatnonzero(np.abs(value - threshold) <= bound)
        for cut in range(0, len(open_), 1 << 16):
            part = open_[cut : cut + (1 << 16)]
            value[part] = np.einsum("ij,ij->i", a[left[part] + at], b[right[part]]) / (np.linalg.norm(a[left[part] + at], axis=1) * np.linalg.norm(b[right[part]], axis=1))
        keep = value >= threshold
        found.append((left[keep] + at, right[keep]))
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def spanning(nodes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest node id that each node reaches over the links (positions in ``nodes``)."""
    label = nodes.copy()
    ends = np.concatenate([left, right]), np.concatenate([right, left])
    order = np.argsort(ends[0], kind="stable")
    own, other = ends[0][order], ends[1][order]
    starts = runs(np.ones(0, bool))[0] if not len(own) else np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
    while len(own):
        least = np.minimum(label[own[starts]], np.minimum.reduceat(label[other], starts))
        if (least == label[own[starts]]).all():
            break
        label[own[starts]] = least
    return label


def find_near_vectors(vectors: DataFrame, threshold: float = THRESHOLD, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``).

    ``n_links`` counts the other vectors with a cosine of ``threshold`` or more.
    Vectors that are null, empty, zero, or hold a null or non-finite component link with nothing,
    nor do vectors of different lengths with each other. Repeated ids count as one vector, the largest.
    """
    ids = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).groupBy("vec_id").agg(F.max("v").alias("v"))
    usable = "size(v) > 0 and forall(v, x -> coalesce(not isnan(x) and abs(x) < double('Infinity'), false)) and exists(v, x -> x <> 0)"
    ids = stored(ids.withColumn("v", F.when(F.expr(usable), F.col("v"))))
    rows = ids.where("v is not null").withColumn("size", F.size("v"))
    n_blocks = max(1, -(-rows.count() // block_rows))

    def pack(group: pa.Table) -> pa.Table:
        values = group.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return pa.table({"size": group.column("size")[:1], "block": group.column("block")[:1], "ids": pa.array([group.column("vec_id").to_numpy().tobytes()], pa.binary()),
                         "data": pa.array([values.tobytes()], pa.binary())})

    def compare(group: pa.Table) -> pa.Table:
        blocks = sorted(group.select(["block", "ids", "data", "size"]).to_pylist(), key=lambda r: r["block"])
        names = [np.frombuffer(b["ids"], np.int64) for b in blocks]
        data = [np.frombuffer(b["data"], np.float64).reshape(-1, b["size"]) for b in blocks]
        own = group.column("other")[0].as_py() == group.column("block")[0].as_py()
        if len(blocks) == 1 and not own:  # the other block has no vector of this length
            return pa.table({"vec_id": np.zeros(0, np.int64), "n_links": np.zeros(0, np.int64), "root": np.zeros(0, np.int64)})
        left, right = linked_pairs(data[0], data[-1], threshold)
        if own:
            left, right = left[left != right], right[left != right]
            nodes, counts = names[0], np.bincount(left, minlength=len(names[0]))
        else:
            nodes, right = np.concatenate(names), right + len(names[0])
            counts = np.bincount(left, minlength=len(nodes)) + np.bincount(right, minlength=len(nodes))
        roots, linked = spanning(nodes, left, right), counts > 0
        return pa.table({"vec_id": nodes[linked], "n_links": counts[linked].astype(np.int64), "root": roots[linked]})

    blocks = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int"))
    blocks = stored(blocks.groupBy("size", "block").applyInArrow(pack, "size int, block int, ids binary, data binary"))
    tiles = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    tiles = tiles.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    found = stored(tiles.groupBy("size", "low", "high").applyInArrow(compare, "vec_id long, n_links long, root long"))
    roots = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "vec_id")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    joined = ids.select("vec_id").join(counts, "vec_id", "left").join(roots, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
