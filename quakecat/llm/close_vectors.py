"""Near-duplicate embeddings: all pairs above a cosine, found by walking cover trees of blocks.

The vectors are sorted by their nearest pivot and cut into blocks, so that close vectors tend to share
a block. Blocks whose covering radii rule out a link are never brought together. Every other two
blocks meet in one task, which walks both cover trees. Links are returned as counts per vector
and as membership, never as pairs, so a group of a million copies costs one row per copy and task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakecat.llm.cover_tree import CoverTree, link_blocks, unit_rows
from quakecat.operators.components import connected_components
from quakecat.session import reliable_checkpoint

#: Vectors per block, and the largest number of pivots that order them.
BLOCK_VECTORS, MAX_PIVOTS = 8192, 256
#: Groups that the blocks' outlines are compared in.
GROUPS = 32


def _usable(vectors: DataFrame, id_col: str, vector: str) -> DataFrame:
    """Rows with an id and a finite, non-zero vector without null components."""
    values = F.col(vector).cast("array<float>")
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col(id_col).cast("long").alias("id"), values.alias("v")).where(
        F.col("id").isNotNull() & F.col("v").isNotNull() & ~bad & F.exists("v", lambda x: x != 0)
    )


def _matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _blocks(usable: DataFrame, dims: int, count: int) -> DataFrame:
    """Vectors of `dims` components in blocks of close ones: block, n, ids, vectors, centre, radius."""
    own = usable.where(F.size("v") == dims)
    wanted = min(MAX_PIVOTS, max(1, count // BLOCK_VECTORS))
    # The pivots only decide which vectors lie together; results don't depend on them.
    drawn = own.orderBy(F.xxhash64("id"), "id").limit(wanted).collect()
    pivots = unit_rows(np.array([r["v"] for r in drawn], np.float32).reshape(-1, dims))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                dots = unit_rows(_matrix(batch.column(1), dims)) @ pivots.T
                near = [pa.array(dots.argmax(axis=1), pa.int64()), pa.array(dots.max(axis=1), pa.float64())]
                yield pa.RecordBatch.from_arrays([*batch.columns, *near], ["id", "v", "pivot", "dot"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def block(ids: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
            units = unit_rows(rows)
            centre = units.mean(axis=0)
            radius = float(np.sqrt(((units - centre) ** 2).sum(axis=1).max()))
            values = [[len(ids)], [ids.tobytes()], [rows.tobytes()], [centre.tolist()], [radius]]
            kinds = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.float64()), pa.float64()]
            names = ["n", "ids", "vectors", "centre", "radius"]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names)

        for batch in batches:
            if batch.num_rows:
                held.append((batch.column(0).to_numpy(), _matrix(batch.column(1), dims)))
            while sum(len(ids) for ids, _ in held) >= BLOCK_VECTORS:
                ids, rows = (np.concatenate(x) for x in zip(*held, strict=True))
                yield block(ids[:BLOCK_VECTORS], rows[:BLOCK_VECTORS])
                held = [(ids[BLOCK_VECTORS:], rows[BLOCK_VECTORS:])]
        if sum(len(ids) for ids, _ in held):
            yield block(*(np.concatenate(x) for x in zip(*held, strict=True)))

    near = own.mapInArrow(placed, "id long, v array<float>, pivot long, dot double")
    order = ["pivot", F.desc("dot"), "id"]
    # Sorted by pivot and cut into ranges of equal size, whatever a pivot's share of the vectors is.
    ranges = near.repartitionByRange(max(1, -(-count // BLOCK_VECTORS)), *order).sortWithinPartitions(*order)
    made = ranges.select("id", "v").mapInArrow(cut, "n long, ids binary, vectors binary, centre array<double>, radius double")
    return reliable_checkpoint(made.withColumn("block", F.monotonically_increasing_id()))


def _linked(blocks: DataFrame, dims: int, cosine: float) -> DataFrame:
    """Per vector and pair of blocks with a link of it: id, links, and the smallest id it is joined with."""
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-6
    outline = blocks.select("block", "centre", "radius")
    # Each outline, one row for 8192 vectors, calls on every group of outlines, so they meet by equal keys.
    outline = outline.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1))))
    own_group = F.pmod(F.xxhash64("block"), F.lit(GROUPS)).cast("int").alias("group")
    there = blocks.select(own_group, F.col("block").alias("other"), F.col("centre").alias("c"), F.col("radius").alias("r"))
    apart = F.aggregate(
        F.zip_with("centre", "c", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x, F.sqrt
    )
    may_link = (F.col("other") >= F.col("block")) & (apart <= F.lit(reach) + F.col("radius") + F.col("r"))
    met = outline.join(there, "group").where(may_link)
    left = blocks.select("block", "ids", "vectors")
    right = blocks.select(F.col("block").alias("other"), F.col("ids").alias("ids_b"), F.col("vectors").alias("vectors_b"))
    pairs = met.select("block", "other").join(left, "block").join(right, "other")
    tasks = pairs.repartition(F.col("block"), F.col("other"))

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tree(data: bytes) -> CoverTree:
            return CoverTree(unit_rows(np.frombuffer(data, np.float32).reshape(-1, dims)))

        for batch in batches:
            for row in range(batch.num_rows):
                block, other, ids, rows, ids_b, rows_b = (batch.column(c)[row].as_py() for c in range(6))
                ids = np.frombuffer(ids, np.int64)
                if block != other:
                    ids = np.concatenate([ids, np.frombuffer(ids_b, np.int64)])
                found = link_blocks(tree(rows), None if block == other else tree(rows_b), ids, cosine)
                smallest = np.full(len(ids), np.iinfo(np.int64).max)
                np.minimum.at(smallest, found.root, ids)
                some = found.degree > 0
                columns = [pa.array(x[some], pa.int64()) for x in (ids, found.degree, smallest[found.root])]
                yield pa.RecordBatch.from_arrays(columns, ["id", "links", "joined"])

    columns = ["block", "other", "ids", "vectors", "ids_b", "vectors_b"]
    return tasks.select(*columns).mapInArrow(walked, "id long, links long, joined long")


def close_vectors(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """How many vectors each one is linked with, and its group, at a cosine of at least `cosine`.

    Columns: `id_col`; n_links, the number of other vectors linked directly; component_id, the smallest
    id reachable over links, itself included; kept, whether the id is its component's. Cosines are
    those of the single-precision components in double precision. Vectors that are null, empty, zero,
    or hold null or non-finite components are linked with nothing, and vectors of different lengths not
    with each other. Rows that repeat an id are vectors of their own whose links add up under that id,
    reported on each of its rows. A null id has no links and a null component. Other columns are ignored.
    """
    usable = _usable(vectors, id_col, vector)
    kinds = usable.groupBy(F.size("v").alias("dims")).count().collect()  # one row per length of vector
    found = None
    for kind in sorted(kinds, key=lambda k: k["dims"]):
        some = _linked(_blocks(usable, kind["dims"], kind["count"]), kind["dims"], cosine)
        found = some if found is None else found.unionByName(some)
    ids = vectors.select(F.col(id_col).cast("long").alias("id"))
    if found is None:
        joined = ids.withColumns({"links": F.lit(0).cast("long"), "component": F.col("id")})
    else:
        found = reliable_checkpoint(found)
        counts = found.groupBy("id").agg(F.sum("links").alias("links"))
        labels = connected_components(found, "id", "joined").withColumnRenamed("node", "id")
        joined = ids.join(counts.join(labels, "id"), "id", "left")
    component = F.coalesce("component", "id")
    return joined.select(
        F.col("id").alias(id_col),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
