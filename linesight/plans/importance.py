"""How important web pages are by the clicks that lead to them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.functions.text import split_keep_empty
from linesight.plans.visits import page_path
from linesight.session import materialize
from linesight.sources.tables import read_table

FOLLOW = 0.85  # chance that a visitor clicks on instead of starting anew anywhere
_ERROR = 1e-7  # relative, of every score


def importance(visits: DataFrame) -> DataFrame:
    """(page, clicks, score) for every page; scores add up to 1.

    ``visits`` has page, never NULL, and source, the page a visitor came from, or NULL.
    The score is the share of time that a visitor spends on a page who follows
    a random click with the chance ``FOLLOW`` and otherwise, or where no click
    leads on, starts anew on any page.

    Clicks are counted per pair of pages first. Each round then passes weight on along
    them, and a page's score is the sum over all rounds. When the weight of every page
    shrinks between rounds by a factor from ``low`` to ``high``, so it does in
    all later rounds, which bounds what they would add. Rounds end when these
    bounds meet.
    """
    pairs = materialize(visits.groupBy("source", "page").agg(F.count(F.lit(1)).alias("n")))
    clicks = pairs.where("source is not null")
    pages = pairs.select("page").union(clicks.select("source")).distinct()
    pages = materialize(pages.withColumn("id", F.monotonically_increasing_id()))
    leaving = clicks.groupBy("source").agg(F.sum("n").alias("total"))
    ids = [pages.select(F.col("page").alias(name), F.col("id").alias(f"{name}_id")) for name in ("source", "page")]
    links = materialize(clicks.join(leaving, "source").join(ids[0], "source").join(ids[1], "page").select(
        "source_id", "page_id", (FOLLOW * F.col("n") / F.col("total")).alias("share")))

    state = pages.select("id", F.lit(1.0).alias("sum"), F.lit(1.0).alias("weight"))
    rest = None
    while rest is None:
        passed = links.join(state.select(F.col("id").alias("source_id"), "weight"), "source_id").groupBy(
            F.col("page_id").alias("id")).agg(F.sum(F.col("weight") * F.col("share")).alias("passed"))
        new = F.coalesce("passed", F.lit(0.0))
        state = materialize(state.join(passed, "id", "left").select(
            "id", (F.col("sum") + new).alias("sum"), new.alias("weight"), F.col("weight").alias("old")))
        factor = F.when(F.col("old") > 0, F.col("weight") / F.col("old")).when(F.col("weight") > 0, F.lit(math.inf))
        rest = _rest(*state.agg(F.min(factor), F.max(factor), F.max(F.col("weight") / F.col("sum")), F.sum("weight")).first())
        state = state.drop("old")

    scores = state.select("id", (F.col("sum") + rest * F.col("weight")).alias("score"))
    total = scores.agg(F.sum("score")).first()[0]
    led = clicks.groupBy("page").agg(F.sum("n").alias("clicks"))
    return pages.join(scores, "id").join(led, "page", "left").select(
        "page", F.coalesce("clicks", F.lit(0)).alias("clicks"), (F.col("score") / F.lit(total)).alias("score"))


def _rest(low: float | None, high: float | None, largest: float | None, weight: float | None) -> float | None:
    """What all later rounds add to a page, as a multiple of its weight; None while that is uncertain."""
    if not weight or weight * FOLLOW / (1 - FOLLOW) <= _ERROR:  # no sum is below 1
        return 0.0
    if high >= 1:
        return None
    least, most = low / (1 - low), high / (1 - high)
    return (least + most) / 2 if largest * (most - least) / 2 <= _ERROR else None


def page_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of the access log with the clicks that led to them and their importance."""
    referer = F.get(split_keep_empty("line", "|"), 5)
    source = F.when(referer.startswith("http://"), F.substring_index(F.substring(referer, len("http://") + 1, 1 << 30), "?", 1))
    visits = read_table(spark, folder, "access_log").select(page_path().alias("page"), source.alias("source"))
    return importance(visits.where("page is not null"))
