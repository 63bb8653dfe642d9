"""Size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int | None) -> DataFrame:
    """Hint a broadcast only when the frame has at most ``max_rows`` rows.

    The count runs on the (small) dimension side only. Beyond the limit the
    frame is returned unhinted and Spark shuffles both sides on the join key,
    with adaptive execution splitting skewed partitions. ``None`` disables
    broadcasting.
    """
    if max_rows is None:
        return df
    return F.broadcast(df) if df.count() <= max_rows else df
