"""Mine hard negatives: rows of another label that score close to, yet clearly below, a positive.

Scores are integer inner products with an anchor. Every search is a window: the
best few rows whose score lies between two bounds. Windows are filled by threshold
joins. A join starts with a high threshold, and as long as windows lack rows, only
those are searched again with half the threshold, down to their lower bound.

Inside a join, the index of a block of rows leaves out the dimensions of a row
that cannot reach the threshold by themselves, by the norms of that part. The
indexed dimensions give partial scores, and only pairs that could still reach the
threshold by the norms of the rest are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesight.llm.storage import stored

_BLOCK_ROWS = 16_384
_LEAST_BLOCKS = 12  # so that small tables keep several tasks busy
_AT_ONCE = 128  # anchors scored together against a block
_HALVINGS = 3  # of the threshold, before a window is searched down to its lower bound
_NO_BOUND = 1 << 62
_FOUND = "anchor_id long, positive_id long, vec_id long, score long, complete boolean"


def mine_hard_negatives(vectors: DataFrame, anchor: Column, scale: int = 256, n_positives: int = 5,
                        n_negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """The hard negatives of each anchor and positive, best first.

    ``vectors`` has an integer vec_id and label and ``embedding``, an array of numbers; other
    columns are ignored, and ``anchor`` tells which rows are anchors. Components
    count as whole numbers, x as floor(``scale`` * x), so scores are exact. An anchor's positives are
    the ``n_positives`` best other rows of its label. Its negatives for a
    positive are the ``n_negatives`` best rows of other labels with ``low`` to
    ``high`` percent of the positive's score. Ties go to the smaller vec_id.

    Rows without a vec_id, label or vector, or with a null or non-finite
    component, or with an own score of 2^62 or more, take no part. Of rows with one vec_id, one counts, the least
    by label and components. Missing components at the end of shorter
    vectors are zero. Returns (anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score); anchors without positives or negatives have no rows.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    own_score = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + (x.cast("double") * scale) ** 2)
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                           & F.coalesce(finite & (own_score < _NO_BOUND), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = usable.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("v"), anchor.alias("anchor")).alias("row"))
    rows = rows.groupBy("vec_id").agg(F.min("row").alias("row"))
    rows = stored(rows.select("vec_id", "row.label", "row.v", "row.anchor"), "scored-vectors")
    anchors = rows.where("anchor").select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("own_label"), F.col("v").alias("own_v"))

    own_score = F.aggregate("own_v", F.lit(0.0), lambda total, x: total + x * x).cast("long")
    windows = anchors.select("anchor_id", F.col("anchor_id").alias("positive_id"), F.lit(-_NO_BOUND).alias("low"),
                             F.lit(_NO_BOUND).alias("high"), own_score.alias("start"))
    positives = _fill(windows, anchors, rows, n_positives, same_label=True)
    positives = stored(positives.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # whole scores from low % to high % of the positive's; below zero no score can be both
    bounds = positives.where("positive_score >= 0").select(
        "anchor_id", "positive_id", F.expr(f"(cast(positive_score as decimal(20, 0)) * {low} + 99) div 100").alias("low"),
        F.expr(f"cast(positive_score as decimal(20, 0)) * {high} div 100").alias("high"))
    negatives = _fill(bounds.withColumn("start", F.col("high")), anchors, rows, n_negatives, same_label=False)
    return negatives.join(positives, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _fill(windows: DataFrame, anchors: DataFrame, rows: DataFrame, want: int, same_label: bool) -> DataFrame:
    """The best ``want`` rows of every window: (anchor_id, positive_id, vec_id, score, rank).

    ``windows`` has anchor_id, positive_id, the bounds ``low`` and ``high``, and
    ``start``, the best score to expect.
    """
    n_blocks = max(_LEAST_BLOCKS, -(-rows.count() // _BLOCK_ROWS))
    n_tiles = max(1, -(-anchors.count() // _BLOCK_ROWS))
    everyone = rows.select("vec_id", "label", "v", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))).alias("tile"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias("block"))
    window = Window.partitionBy("anchor_id", "positive_id")
    rank = F.row_number().over(window.orderBy(F.desc("score"), "vec_id"))
    filled = None
    for halvings in range(1, _HALVINGS + 2):
        least = F.greatest("low", F.shiftright("start", halvings)) if halvings <= _HALVINGS else F.col("low")
        windows = stored(windows.withColumn("least", least), "windows")
        if windows.isEmpty():
            break
        wanted = windows.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "least", "low", "high")).alias("windows"))
        wanted = wanted.join(anchors, "anchor_id").select(
            "*", F.pmod(F.xxhash64("anchor_id"), F.lit(n_tiles)).cast("int").alias("tile"),
            F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
        found = everyone.groupBy("tile", "block").cogroup(wanted.groupBy("tile", "block")).applyInArrow(
            _search(want, same_label), _FOUND)
        best = found.withColumn("rank", rank).where(F.col("rank") <= want)
        best = stored(best.withColumn("n", F.count(F.lit(1)).over(window)).where((F.col("n") == want) | F.col("complete")), "best")
        filled = best if filled is None else filled.unionByName(best)
        done = best.select("anchor_id", "positive_id").distinct()
        windows = windows.where("least > low").join(done, ["anchor_id", "positive_id"], "left_anti")
    if filled is None:
        filled = rows.sparkSession.createDataFrame([], f"{_FOUND}, rank int, n long")
    return filled.drop("n", "complete")


def _search(want: int, same_label: bool):
    """The best rows of one block for each window of some anchors."""
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [[] for _ in range(5)]
        if rows.num_rows and anchors.num_rows:
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            own_ids, own_labels = anchors["anchor_id"].to_numpy(), anchors["own_label"].to_numpy()
            index = _Index(*_matrices(rows["v"], anchors["own_v"]))
            for at in range(0, anchors.num_rows, _AT_ONCE):
                windows = anchors["windows"].slice(at, _AT_ONCE).to_pylist()
                least = np.array([min(w["least"] for w in own) for own in windows], float)
                anchor, row, score = index.reaching(slice(at, at + _AT_ONCE), least)
                fit = ((labels[row] == own_labels[at + anchor]) == same_label) & (ids[row] != own_ids[at + anchor])
                anchor, row, score = anchor[fit], row[fit], score[fit]
                order = np.lexsort((ids[row], -score, anchor))
                anchor, row, score = anchor[order], ids[row[order]], score[order]
                ends = np.searchsorted(anchor, np.arange(len(windows) + 1))
                for i, own in enumerate(windows):
                    falling = -score[ends[i]:ends[i + 1]]
                    for w in own:
                        first = np.searchsorted(falling, -w["high"])
                        part = slice(ends[i] + first, ends[i] + min(first + want, np.searchsorted(falling, -w["least"], "right")))
                        n = max(0, part.stop - part.start)
                        columns = ([own_ids[at + i]] * n, [w["positive_id"]] * n, row[part], score[part], [w["least"] == w["low"]] * n)
                        for column, values in zip(found, columns, strict=True):
                            column.extend(values)
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_())
        return pa.table([pa.array(values, kind) for values, kind in zip(found, kinds, strict=True)],
                        ["anchor_id", "positive_id", "vec_id", "score", "complete"])

    return search


class _Index:
    """A block of rows, prepared to find those that reach a score with an anchor."""

    def __init__(self, rows: np.ndarray, anchors: np.ndarray) -> None:
        order = np.argsort(np.square(rows, dtype=float).sum(axis=0))  # small dimensions first: these are left out
        self.rows, self.anchors = rows[:, order], anchors[:, order]
        self.row_norms, self.anchor_norms = _leading_norms(self.rows), _leading_norms(self.anchors)

    def reaching(self, some: slice, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and score of all pairs that reach the ``least`` score of the anchor."""
        anchors, norms = self.anchors[some], self.anchor_norms[some]
        omitted = np.zeros(len(self.rows), int)
        if least.min() > 0:
            reach = (norms / least[:, None]).max(axis=0)
            omitted = ((self.row_norms * reach < 1 - 1e-9).sum(axis=1) - 1) // 8 * 8  # in steps, to keep few groups
        found = []
        for n in np.unique(omitted):
            row = np.flatnonzero(omitted == n)
            partial = anchors[:, n:] @ self.rows[row, n:].T
            possible = partial + norms[:, n, None] * self.row_norms[row, n] > least[:, None] - 0.5
            anchor, at = np.nonzero(possible)
            score = partial[anchor, at] + np.einsum("ij,ij->i", anchors[anchor, :n], self.rows[row[at], :n])
            kept = score >= least[anchor]
            found.append((anchor[kept], row[at[kept]], score[kept].astype(np.int64)))
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _leading_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of the first 0, 1, 2... dimensions of each vector."""
    return np.sqrt(np.cumsum(np.pad(np.square(vectors, dtype=float), ((0, 0), (1, 0))), axis=1))


def _matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Lists of whole numbers as matrices of one width; floats where these give exact scores, as they are faster."""
    lists = [column.combine_chunks() for column in columns]
    sizes = [np.diff(part.offsets.to_numpy()) for part in lists]
    width = max(size.max() for size in sizes)
    made = []
    for part, size in zip(lists, sizes, strict=True):
        matrix = np.zeros((len(part), width), np.int64)
        matrix[np.arange(width) < size[:, None]] = part.flatten().to_numpy()
        made.append(matrix)
    largest = np.prod([np.sqrt(np.square(m, dtype=float).sum(axis=1).max()) for m in made])
    return [m.astype(float) for m in made] if largest < 2**53 else made
