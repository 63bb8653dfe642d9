"""Pairing the i-th rows of two ordered datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesight.operators.ranking import number_rows


def zip_by_position(left: DataFrame, right: DataFrame, left_order: Sequence[Column],
                    right_order: Sequence[Column]) -> DataFrame:
    """Row i of ``left`` beside row i of ``right``, each side in its own total order.

    Both sides are numbered with a distributed sort and joined on the number,
    so no side passes through a single task. Columns come out as
    ``position``, ``left_<name>`` and ``right_<name>``. Sides of different
    length are an error, raised before any output is produced.
    """
    n_left, n_right = left.count(), right.count()
    if n_left != n_right:
        raise ValueError(f"cannot zip sides of different length: {n_left} and {n_right}")
    numbered_left = number_rows(left, left_order).select(
        "position", *[F.col(c).alias(f"left_{c}") for c in left.columns]
    )
    numbered_right = number_rows(right, right_order).select(
        "position", *[F.col(c).alias(f"right_{c}") for c in right.columns]
    )
    return numbered_left.join(numbered_right, "position")
