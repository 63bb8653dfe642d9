"""Ordering, per-group ranking and top-N.

Every ordering here is total: callers pass a unique tie-breaker last, so a
rank or position never depends on how rows were partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesight.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank_no") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n.

    ``row_number() <= n`` plans as WindowGroupLimit: every map task keeps only
    its own top ``n`` per group before the shuffle, so one dominant group
    sends at most ``n`` rows per task across the network.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def rank_within_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                      rank_col: str = "rank_no") -> DataFrame:
    """Number every row of each group by ``order`` from 1, with no cut."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def number_rows(df: DataFrame, order: Sequence[Column], col: str = "position") -> DataFrame:
    """Number all rows 1..n in a total ``order`` without a single-task window.

    The frame is range-partitioned and sorted by ``order`` and each row gets
    its partition id and index within the partition. The sorted frame is
    checkpointed so that both uses below see the very same rows. Row counts
    per partition (one row per partition) give each partition's offset, and
    position = offset + index + 1. The sort spreads over all tasks; only the
    per-partition counts meet in one place.
    """
    ids = F.monotonically_increasing_id()
    sorted_rows = df.orderBy(*order).withColumn("_rid", ids)
    sorted_rows = sorted_rows.withColumn("_part", F.shiftright("_rid", _LOCAL_BITS))
    sorted_rows = materialize(sorted_rows.withColumn(
        "_idx", F.col("_rid") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    ))
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = sorted_rows.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return numbered.withColumn(col, F.col("_offset") + F.col("_idx") + 1).drop(
        "_rid", "_part", "_idx", "_offset"
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, col: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k.

    ``orderBy().limit(k)`` plans as TakeOrderedAndProject: each task keeps its
    own best ``k`` and only those meet, so the cost does not grow with the
    input. The numbering then runs over at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(col, F.row_number().over(w))
