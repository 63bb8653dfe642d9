"""Connected components of a graph of links, with hash joins only."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesight.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node: (node, component).

    ``links`` has two integer columns, ``a`` and ``b``. Each round hangs every
    node's neighbours onto its smallest neighbour, first the larger ones and
    then the smaller ones, until each component is a star around its smallest
    node. The number of links never grows, smallest neighbours are found by
    partial aggregation, and each round is stored, so neither a very large
    component nor a lost executor holds it up.
    """
    edges = _downward(links.select("a", "b"))
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.where("least < a").select("a", F.col("least").alias("b"))
        edges = stored(_downward(hung.unionByName(own)), "components")

        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        rest = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.select("a", F.col("least").alias("b"))
        edges = stored(_downward(rest.unionByName(own)), "components")

        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def local_components(linked: np.ndarray) -> np.ndarray:
    """The smallest reachable index of each row of a symmetric boolean matrix."""
    labels = np.arange(len(linked))
    while True:
        least = np.minimum(labels, np.where(linked, labels[None, :], len(linked)).min(axis=1, initial=len(linked)))
        least = least[least]
        if (least == labels).all():
            return labels
        labels = least
