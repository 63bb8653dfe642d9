"""Frequent items with bounded memory, through Spark's own frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(items: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Items whose count may reach ``support * N``, with upper-bound estimates.

    Guarantees, with N the number of rows: every item with a true count of at
    least ``support * N`` is returned; no item below ``(support - error) * N``
    is; each estimate lies in [true, true + error * N]. Memory per task is
    proportional to ``1 / error``, whatever the number of distinct items.
    Returns (item, estimate).
    """
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    # A sketch of m slots, three quarters of them used, is off by at most 3.5 / m
    # of all rows. Half the allowed error keeps every frequent item above its noise.
    tracked = math.ceil(0.75 * 3.5 / (error / 2))
    most = min(tracked, math.ceil(1 / (support - error)))
    top = F.call_function("approx_top_k", F.col(column).cast("string"), F.lit(most), F.lit(tracked))
    found = items.agg(top.alias("top"), F.count(F.lit(1)).alias("seen"))
    found = found.select("seen", F.inline("top").alias("item", "estimate"))
    return found.where(F.col("estimate") >= support * F.col("seen")).select("item", "estimate")
