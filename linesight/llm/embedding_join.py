"""Link embeddings whose cosine reaches a threshold, by an epsilon grid order join.

Unit vectors with a cosine of t lie sqrt(2 - 2t) apart. Vectors are sorted by
the cells of a grid of that width on the leading principal dimensions and cut
into blocks of consecutive vectors. Every task joins two parts of the stored
blocks, which it reads itself, so no block is copied for its partners. Blocks
whose bounding boxes are further apart than the grid width hold no link and
are not compared. In the others, a bound from half of the dimensions comes
first, and only vectors that may reach the threshold are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesight.llm.components import connected_components, local_components
from linesight.llm.storage import stored

MIN_COSINE = 0.95
_GRID_DIMS, _BOX_DIMS = 4, 12
_BLOCK_ROWS = 1024
_PART_BLOCKS = 16  # blocks in a file, so that the files can be dealt evenly


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links and groups of all vectors: (vec_id, n_links, component_id, kept).

    ``vectors`` has an integer ``vec_id`` and ``embedding``, an array of
    numbers of one length; other columns are ignored. ``n_links`` counts the other rows with a
    cosine of ``min_cosine`` or more, ``component_id`` is the smallest vec_id
    that links reach, and ``kept`` marks the row that has it. Vectors that are
    null, empty or zero, or hold null or non-finite numbers, and rows without
    a vec_id link with nothing.
    """
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"  # half as long, and exact
    kind = "float" if single else "double"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{kind}>").alias("v"))
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False))
    prints = [F.when(usable, F.xxhash64(F.lit(k), "v")).alias(f"h{k}") for k in (1, 2)]
    rows = rows.select("vec_id", "v", *prints)
    # equal vectors are one node with a number of copies
    nodes = rows.where("h1 is not null").groupBy("h1", "h2").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("v").alias("v"))
    nodes = stored(nodes, "distinct-vectors")
    width = float(np.sqrt(max(0.0, 2 - 2 * min_cosine)))
    axes = _principal_axes(nodes)
    found = stored(_near_blocks(_blocks(nodes, axes, width), width).mapInArrow(
        _compare(min_cosine, axes, np.float32 if single else np.float64),
        "node long, other long, n_links long"), "vector-links")

    groups = connected_components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = found.where("other is null").groupBy("node").agg(F.sum("n_links").alias("n_others"))
    nodes = nodes.drop("v").join(counts, "node", "left").join(groups, "node", "left").select(
        "h1", "h2", (F.coalesce("n_others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"))
    named = rows.select("vec_id", "h1", "h2").join(nodes, ["h1", "h2"], "left")
    component = F.coalesce("component", "vec_id")
    return named.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def _principal_axes(nodes: DataFrame) -> np.ndarray:
    """Principal axes of all unit vectors, as columns, those with the most spread first."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                unit = _unit(_matrix(batch["v"]))
                unit = np.column_stack((np.ones(len(unit)), unit))
                total = unit.T @ unit if total is None else total + unit.T @ unit
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    sums = nodes.select("v").mapInArrow(moments, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    found = sorted((row["at"], row["value"]) for row in sums.collect())  # one number for each pair of dimensions
    if not found:
        return np.zeros((1, 1))
    size = int(np.sqrt(len(found)))
    total = np.array([value for _, value in found]).reshape(size, size)
    mean = total[0, 1:] / total[0, 0]
    _, axes = np.linalg.eigh(total[1:, 1:] / total[0, 0] - np.outer(mean, mean))
    return axes[:, ::-1]


def _blocks(nodes: DataFrame, axes: np.ndarray, width: float) -> DataFrame:
    """Consecutive vectors in grid order: (block, nodes, copies, vectors, lo, hi)."""
    def cells(v: pa.Array) -> pa.Array:
        grid = np.floor(_unit(_matrix(v)) @ axes[:, :_GRID_DIMS] / max(width, 1e-6)).astype(np.int64)
        return pa.array(list(grid), pa.list_(pa.int64()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK_ROWS):
                part = batch.slice(at, _BLOCK_ROWS)
                vectors = _matrix(part["v"])
                place = _unit(vectors) @ axes[:, :_BOX_DIMS]
                yield pa.RecordBatch.from_pydict({
                    "block": part["node"].slice(0, 1), "nodes": pa.array([part["node"].to_numpy().tobytes()]),
                    "copies": pa.array([part["copies"].to_numpy().tobytes()]), "vectors": pa.array([vectors.tobytes()]),
                    "lo": pa.array([place.min(0).tolist()]), "hi": pa.array([place.max(0).tolist()])})

    placed = nodes.select("node", "copies", "v", F.arrow_udf(cells, "array<long>")("v").alias("cell"))
    n_parts = 1 + nodes.count() // (_PART_BLOCKS * _BLOCK_ROWS)
    ordered = placed.repartitionByRange(n_parts, "cell", "node").sortWithinPartitions("cell", "node")
    return stored(ordered.mapInArrow(
        cut, "block long, nodes binary, copies binary, vectors binary, lo array<double>, hi array<double>"), "vector-blocks")


def _near_blocks(blocks: DataFrame, width: float) -> DataFrame:
    """Pairs of blocks that may hold a link, with their vectors.

    The hint has every task read its two parts of the stored blocks: nothing is shuffled or broadcast.
    """
    x, y = (blocks.toDF(*(f"{name}_{side}" for name in blocks.columns)) for side in "xy")
    gaps = [F.greatest(F.lit(0.0), F.get("lo_x", F.lit(d)) - F.get("hi_y", F.lit(d)),
                       F.get("lo_y", F.lit(d)) - F.get("hi_x", F.lit(d))) for d in range(_BOX_DIMS)]
    apart = sum((F.coalesce(gap, F.lit(0.0)) ** 2 for gap in gaps), F.lit(0.0))
    pairs = x.hint("shuffle_replicate_nl").join(y, (F.col("block_x") <= F.col("block_y")) & (apart <= width**2 + 1e-9))
    return pairs.drop("lo_x", "hi_x", "lo_y", "hi_y")


def _compare(min_cosine: float, axes: np.ndarray, kind: type):
    """Counts the links of each vector in a pair of blocks, and spans their groups with links."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pair = {name: np.frombuffer(batch[name][row].as_buffer(), np.int64)
                        for name in ("nodes_x", "copies_x", "nodes_y", "copies_y")}
                one, other = (_unit(np.frombuffer(batch[f"vectors_{s}"][row].as_buffer(), kind).reshape(len(pair[f"nodes_{s}"]), -1))
                              for s in "xy")
                same = batch["block_x"][row] == batch["block_y"][row]
                x, y = _candidates(one, other, min_cosine, axes, same)
                if not len(x):
                    continue
                near = one[x] @ other[y].T >= min_cosine
                ids, copies = (pair["nodes_x"][x], pair["nodes_y"][y]), (pair["copies_x"][x], pair["copies_y"][y])
                if same:
                    np.fill_diagonal(near, False)
                    both, linked, counts = ids[0], near | near.T, near @ copies[0]
                else:
                    both = np.concatenate(ids)
                    linked = np.zeros((len(both), len(both)), dtype=bool)
                    linked[:len(x), len(x):] = near
                    linked |= linked.T
                    counts = np.concatenate((near @ copies[1], near.T @ copies[0]))
                some = np.flatnonzero(counts)
                labels = local_components(linked[np.ix_(some, some)])
                span = np.flatnonzero(labels != np.arange(len(labels)))
                nodes = np.concatenate((both[some], both[some][span]))
                others = pa.array([None] * len(some) + both[some][labels[span]].tolist(), pa.int64())
                counted = pa.array(counts[some].tolist() + [None] * len(span), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(nodes), others, counted], ["node", "other", "n_links"])

    return compare


def _candidates(one: np.ndarray, other: np.ndarray, min_cosine: float, axes: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of the vectors on both sides that may have a link; equal ones for a block with itself.

    Along the axes left out, a product is at most that of the two lengths there.
    """
    sides = []
    for unit in (one, other):
        lead = unit @ axes[:, :axes.shape[1] // 2]
        rest = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", lead, lead)))
        sides.append(np.column_stack((lead, rest)).astype(np.float32))
    bound = sides[0] @ sides[1].T
    if same:
        np.fill_diagonal(bound, -1)
    least = min_cosine - 1e-4  # more than single precision can lose
    x = np.flatnonzero(bound.max(axis=1) >= least)
    y = np.flatnonzero(bound[x].max(axis=0, initial=-1) >= least)
    if same:
        x = y = np.union1d(x, y)
    return x, y


def _matrix(v: pa.Array) -> np.ndarray:
    return v.flatten().to_numpy(zero_copy_only=False).reshape(len(v), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; first by their largest number, so that no square overflows."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
