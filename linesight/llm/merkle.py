"""A Merkle manifest: one digest that vouches for every row of a dataset.

The rows of each group are the leaves of a binary tree in a fixed order, and the
roots of all groups are the leaves of one more tree. A node is labelled with the
interval of leaf ranks that it covers. An ancestor is then any node whose
interval contains the leaf, and what a parent covers beyond a node is the node's
sibling. The siblings from leaf to root prove that a row belongs to the dataset.

Subtrees of at most 2^10 leaves are built inside tasks. Only their tops take
part in the joins that attach the ancestors above them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from linesight.llm.storage import stored
from linesight.operators.ranking import number_rows
from linesight.operators.sizing import broadcast_if_small

_LEVELS = 10  # of a subtree that one task builds at once
_SMALL_GROUPS = 100_000  # rows of under 100 bytes
_PROOF = "array<struct<before string, after string>>"


def row_digest(*fields: Column | str) -> Column:
    """SHA-256 of all fields in order, as lowercase hex.

    Each field counts with its length in bytes, so moving text from one field to
    the next changes the digest, and so does a null in place of an empty text.
    """
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def prove_rows(rows: DataFrame, group: str, order: str, leaf: str = "leaf", levels: int = _LEVELS) -> DataFrame:
    """Every row with its proof: (row, subroot, root, proof).

    ``row`` holds all given columns, among them the digest ``leaf``. Rows with one
    value of ``group`` (null is a value) form a tree in ascending ``order``, nulls
    first; equal orders go by digest, so repeated rows stay apart and the result does not
    depend on how rows were stored. Two neighbours become one node, an odd one
    at the end becomes a node alone, until one is left, the ``subroot``; a lone
    leaf is its own. The subroots, ordered by group, form the last tree, whose top is
    ``root``. ``proof`` lists the digests before and after the row's node on every
    level, empty where there are none. An empty table gives no rows. Subtrees of
    ``levels`` levels are built at once.
    """
    packed = rows.select(F.struct("*").alias("row"), F.col(leaf).alias("leaf"), F.col(group).alias("group"), F.col(order).alias("order"))
    placed = number_rows(packed, [F.col("group").asc_nulls_first(), F.col("order").asc_nulls_first(), F.col("leaf")], "place")
    groups = stored(placed.groupBy("group").agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("size")), "merkle-groups")
    sizes = broadcast_if_small(groups.withColumnRenamed("group", "of"), _SMALL_GROUPS)
    leaves = placed.join(sizes, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", "size", (F.col("place") - F.col("tree")).alias("rank"), "leaf", "row")
    blocks, nodes = _build(leaves, levels)

    # the trees are numbered by the place of their first row, which follows the order of the groups
    tops = number_rows(_roots(nodes).withColumnRenamed("digest", "leaf"), [F.col("tree")], "place")
    top_leaves = tops.select(F.lit(0).cast("long").alias("tree"), F.lit(groups.count()).cast("long").alias("size"),
                             (F.col("place") - 1).alias("rank"), "leaf", F.struct("tree", "leaf").alias("row"))
    top_blocks, top_nodes = _build(top_leaves, levels)
    root = _roots(top_nodes).select("tree", F.col("digest").alias("root"))
    above = _expand(top_blocks, _ancestors(top_blocks, top_nodes, levels).join(root, "tree"), levels).select(
        F.col("row.tree").alias("tree"), F.col("row.leaf").alias("subroot"), "root", F.col("proof").alias("above"))
    paths = _ancestors(blocks, nodes, levels).join(broadcast_if_small(stored(above, "merkle-above"), _SMALL_GROUPS), "tree")
    paths = paths.withColumn("path", F.concat("path", "above")).drop("above")
    return _expand(blocks, paths, levels).select("row", "subroot", "root", "proof")


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof; another root than the manifest's shows a changed row."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """One digest over all siblings of a proof, from leaf to root."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def _build(leaves: DataFrame, levels: int) -> tuple[DataFrame, DataFrame]:
    """Blocks of leaves, and all nodes from the top of each block upwards.

    ``leaves`` has tree, its size, rank, leaf and row. A block is (tree, size, lo,
    leaves), a node (tree, size, level, lo, hi, digest) that covers the ranks
    from ``lo`` to below ``hi``.
    """
    blocks = stored(_grouped(leaves, "rank", levels, F.struct("rank", "leaf", "row")).withColumnRenamed("found", "leaves"), "merkle-blocks")
    level, nodes = levels, stored(_nodes(blocks, "leaves.rank", "leaves.leaf", 0, levels, tops_only=True), "merkle-nodes")
    highest = nodes
    while True:
        below = highest.where((F.col("level") == level) & (F.col("size") > 1 << level))
        if below.isEmpty():
            return blocks, nodes
        grouped = _grouped(below, "lo", level + levels, F.struct("lo", "digest"))
        highest = stored(_nodes(grouped, "found.lo", "found.digest", level, levels, tops_only=False), "merkle-nodes")
        nodes, level = nodes.unionByName(highest), level + levels


def _grouped(nodes: DataFrame, rank: str, level: int, what: Column) -> DataFrame:
    """The nodes below each place of a level in one row, with the first rank that they cover."""
    first = F.shiftleft(F.shiftright(rank, level), level)
    return nodes.groupBy("tree", "size", first.alias("first")).agg(F.collect_list(what).alias("found")).withColumnRenamed("first", "lo")


def _nodes(grouped: DataFrame, ranks: str, digests: str, level: int, levels: int, tops_only: bool) -> DataFrame:
    """The nodes above each group of neighbours, up to its own top."""
    def build(ranks: pa.Array, digests: pa.Array, sizes: pa.Array) -> pa.Array:
        made = []
        for lo, below, size in zip(ranks, digests, sizes.to_pylist(), strict=True):
            lo = lo.values.to_numpy()
            built = _levels(lo, below.values, size, level, levels)
            wanted = range(len(built) - 1, len(built)) if tops_only else range(1, len(built))
            made.append([
                {"level": level + k, "lo": start, "hi": min(start + (1 << level + k), size), "digest": digest}
                for k in wanted
                for start, digest in zip(range(int(lo.min()), size, 1 << level + k), built[k], strict=False)])
        return pa.array(made, pa.list_(pa.struct({"level": pa.int32(), "lo": pa.int64(), "hi": pa.int64(), "digest": pa.string()})))

    build = F.arrow_udf(build, "array<struct<level int, lo long, hi long, digest string>>")
    return grouped.select("tree", "size", F.inline(build(ranks, digests, "size")))


def _levels(ranks: np.ndarray, digests: pa.Array, size: int, level: int, most: int) -> list[list[str]]:
    """Digests of some neighbours in order, and of the nodes above them, for at most ``most`` levels."""
    levels = [digests.take(pa.array(np.argsort(ranks))).to_pylist()]
    for _ in range(min(most, (size - 1).bit_length() - level)):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def _roots(nodes: DataFrame) -> DataFrame:
    """The node of each tree that covers all its leaves."""
    return nodes.where("lo = 0 and hi = size").select("tree", "digest")


def _ancestors(blocks: DataFrame, nodes: DataFrame, levels: int) -> DataFrame:
    """Siblings of all nodes between the top of each block and the root: (tree, lo, path)."""
    height = F.length(F.bin(F.col("size") - 1))
    above = F.when(height > levels, F.sequence(F.lit(levels), height - 1))
    own = blocks.select("tree", "lo", F.explode_outer(above).alias("level"))
    parent = F.expr("shiftright(lo, level + 1)")  # covers the block, and so does one of its two children
    children = nodes.select(F.col("tree").alias("of"), F.col("level").alias("at"), parent.alias("under"),
                            F.col("lo").alias("from"), F.col("hi").alias("to"), "digest")
    outside = (F.col("lo") < F.col("from")) | (F.col("lo") >= F.col("to"))
    found = own.withColumn("parent", parent).join(
        children, (F.col("tree") == F.col("of")) & (F.col("level") == F.col("at")) & (F.col("parent") == F.col("under")) & outside, "left")
    before = F.when(F.col("from") < F.col("lo"), F.col("digest"))
    after = F.when(F.col("from") > F.col("lo"), F.col("digest"))
    step = F.struct("level", F.coalesce(before, F.lit("")).alias("before"), F.coalesce(after, F.lit("")).alias("after"))
    steps = found.groupBy("tree", "lo").agg(F.array_sort(F.collect_list(F.when(F.col("level").isNotNull(), step))).alias("steps"))
    return steps.select("tree", "lo", F.transform("steps", lambda s: F.struct(s["before"], s["after"])).cast(_PROOF).alias("path"))


def _expand(blocks: DataFrame, paths: DataFrame, levels: int) -> DataFrame:
    """Every row of each block with its whole proof and the columns of ``paths``."""
    joined = blocks.join(paths, ["tree", "lo"]).select("size", "leaves", *[c for c in paths.columns if c not in ("tree", "lo")])
    kept = [c for c in joined.columns if c not in ("size", "leaves", "path")]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                leaves = batch["leaves"][k].values
                ranks, repeated = leaves.field("rank").to_numpy(), pa.array(np.full(len(leaves), k))
                proofs = _proofs(ranks, leaves.field("leaf"), batch["size"][k].as_py(), levels, batch["path"][k].values)
                yield pa.RecordBatch.from_arrays([leaves.field("row"), proofs, *(batch[c].take(repeated) for c in kept)],
                                                 ["row", "proof", *kept])

    row = blocks.schema["leaves"].dataType.elementType["row"]
    schema = StructType([row, StructField("proof", StructType.fromDDL(f"p {_PROOF}")["p"].dataType), *(joined.schema[c] for c in kept)])
    return joined.mapInArrow(expand, schema)


def _proofs(ranks: np.ndarray, leaves: pa.Array, size: int, most: int, path: pa.Array) -> pa.Array:
    """The siblings of each leaf on all levels of a block, followed by those on the common path above."""
    levels = _levels(ranks, leaves, size, 0, most)[:-1]
    known, beside = [""], {"before": [], "after": []}
    for k, digests in enumerate(levels):
        own = (ranks - ranks.min()) >> k
        there = np.where((own ^ 1) < len(digests), len(known) + (own ^ 1), 0)
        beside["before"].append(np.where(own & 1, there, 0))
        beside["after"].append(np.where(own & 1, 0, there))
        known += digests
    shared = np.arange(len(path)) + len(known)
    both = []
    for side, numbers in beside.items():
        digests = pa.concat_arrays([pa.array(known, pa.string()), path.field(side).cast(pa.string())])
        local = np.array(numbers, np.int64).reshape(len(levels), len(ranks)).T
        both.append(digests.take(pa.array(np.hstack((local, np.tile(shared, (len(ranks), 1)))).ravel())))
    steps = pa.StructArray.from_arrays(both, ["before", "after"])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(ranks) + 1) * (len(levels) + len(path)), pa.int32()), steps)
