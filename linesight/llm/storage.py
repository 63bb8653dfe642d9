"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linesight.operators.sizing import broadcast_if_small
from linesight.session import work_path

# Ids are 8 bytes wide, so this many take about 16 MB in a broadcast table.
MAX_BROADCAST_IDS = 1_000_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor can reach: nothing
    upstream runs twice, and a lost executor costs a re-read.
    """
    path = work_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_ids(ids: DataFrame) -> DataFrame:
    """One column of 64-bit ids, broadcast only when its counted size is small."""
    return broadcast_if_small(ids, MAX_BROADCAST_IDS)
