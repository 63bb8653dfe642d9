"""Ranking, frequent items, geometric mean and zipping, each against a
plain-Python version of the same computation."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linesight.functions.geomean import geomean, geomean_of_counts, register_geomean
from linesight.operators.heavy_hitters import frequent_items
from linesight.operators.ranking import number_rows, rank_within_group, top_k, top_n_per_group
from linesight.operators.zip import zip_by_position


def _numbered_rows(spark, n=500, parts=7, seed=3):
    rnd = random.Random(seed)
    rows = [(i, rnd.randint(0, 20), rnd.choice(["x", "y", "z", None])) for i in range(n)]
    return rows, spark.createDataFrame(rows, "id int, score int, grp string").repartition(parts)


def test_number_rows_gives_positions_of_the_total_order(spark):
    rows, df = _numbered_rows(spark)
    out = number_rows(df, [F.col("score").desc(), F.col("id")])
    got = {r.id: r.position for r in out.collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(ordered)}


def test_number_rows_of_an_empty_frame(spark):
    df = spark.createDataFrame([], "id int")
    assert number_rows(df, [F.col("id")]).count() == 0


def test_top_n_and_rank_per_group(spark):
    rows, df = _numbered_rows(spark)
    order = [F.col("score").desc(), F.col("id")]
    top = top_n_per_group(df, ["grp"], order, 3).collect()
    ranked = rank_within_group(df, ["grp"], order).collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r[2], []).append(r)
    want_rank = {}
    for group_rows in by_group.values():
        for i, r in enumerate(sorted(group_rows, key=lambda r: (-r[1], r[0]))):
            want_rank[r[0]] = i + 1
    assert {r.id: r.rank_no for r in ranked} == want_rank
    assert {r.id: r.rank_no for r in top} == {k: v for k, v in want_rank.items() if v <= 3}


def test_top_k(spark):
    rows, df = _numbered_rows(spark)
    got = [(r.id, r.position) for r in top_k(df, [F.col("score"), F.col("id").desc()], 10).collect()]
    ordered = sorted(rows, key=lambda r: (r[1], -r[0]))[:10]
    assert sorted(got) == sorted((r[0], i + 1) for i, r in enumerate(ordered))


def test_frequent_items_guarantees_with_one_dominant_item(spark):
    rnd = random.Random(7)
    # One item holds a third of the rows; the rest follow a long tail.
    items = ["hot"] * 3000 + [f"w{int(rnd.paretovariate(1.2))}" for _ in range(6000)] + [None] * 50
    rnd.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "word string").repartition(5)
    support, error = 0.02, 0.005
    n = len(items)
    truth = Counter(items)
    got = {r.item: r.estimate for r in frequent_items(df, "word", support, error).collect()}
    for item, count in truth.items():
        if item is not None and count >= support * n:
            assert item in got
    for item, estimate in got.items():
        true = truth.get(item, 0)
        assert true >= (support - error) * n
        assert true <= estimate <= true + error * n


def test_frequent_items_rejects_bad_bounds(spark):
    df = spark.createDataFrame([("a",)], "word string")
    with pytest.raises(ValueError):
        frequent_items(df, "word", 0.01, 0.02)


GEOMEAN_GROUPS = {
    "empty": [None, None],
    "one": [-7.5],
    "zero": [3.0, 0.0, 5.0],
    "odd_negatives": [-2.0, 8.0, -4.0, -1.0],
    "even_negatives": [-2.0, -8.0],
    "huge": [1e300] * 50,
    "tiny": [1e-300] * 50,
    "plain": [1.0, 2.0, 4.0, None],
}


def _expected_geomean(values):
    v = [x for x in values if x is not None]
    if not v:
        return None
    if len(v) == 1:
        return v[0]
    if 0.0 in v:
        return 0.0
    if sum(1 for x in v if x < 0) % 2 == 1:
        return float("nan")
    return math.exp(sum(math.log(abs(x)) for x in v) / len(v))


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(b):
        return math.isnan(a)
    return math.isclose(a, b, rel_tol=1e-9)


@pytest.fixture(scope="module")
def geomean_input(spark):
    rows = [(g, x) for g, values in GEOMEAN_GROUPS.items() for x in values]
    return spark.createDataFrame(rows, "grp string, x double").repartition(4)


def test_native_geomean(spark, geomean_input):
    got = {r.grp: r.g for r in geomean_input.groupBy("grp").agg(geomean("x").alias("g")).collect()}
    for group, values in GEOMEAN_GROUPS.items():
        assert _close(got[group], _expected_geomean(values)), group


def test_sql_geomean_and_weighted_form(spark, geomean_input):
    register_geomean(spark, "gm_test")
    geomean_input.createOrReplaceTempView("gm_input")
    plain = {r.grp: r.g for r in spark.sql("SELECT grp, gm_test(x) AS g FROM gm_input GROUP BY grp").collect()}
    weighted = spark.sql(
        "SELECT grp, gm_test_weighted(x, c) AS g FROM "
        "(SELECT grp, x, count(*) AS c FROM gm_input GROUP BY grp, x) GROUP BY grp"
    ).collect()
    for group, values in GEOMEAN_GROUPS.items():
        assert _close(plain[group], _expected_geomean(values)), group
    for r in weighted:
        assert _close(r.g, _expected_geomean(GEOMEAN_GROUPS[r.grp])), r.grp


def test_geomean_of_counts_matches_repeated_values():
    values = np.array([2.0, 8.0, np.nan])
    weights = np.array([3, 1, 5])
    assert math.isclose(geomean_of_counts(values, weights), (2.0 ** 3 * 8.0) ** 0.25)


def test_zip_by_position_pairs_the_nth_rows(spark):
    left = spark.createDataFrame([(i, f"l{i}") for i in range(40)], "k int, v string").repartition(3)
    right = spark.createDataFrame([(i, f"r{i}") for i in range(40)], "k int, v string").repartition(4)
    out = zip_by_position(left, right, [F.col("k")], [F.col("k").desc()])
    got = sorted((r.position, r.left_v, r.right_v) for r in out.collect())
    assert got == [(i + 1, f"l{i}", f"r{39 - i}") for i in range(40)]


def test_zip_by_position_refuses_sides_of_different_length(spark):
    left = spark.createDataFrame([(1,), (2,)], "k int")
    right = spark.createDataFrame([(1,)], "k int")
    with pytest.raises(ValueError):
        zip_by_position(left, right, [F.col("k")], [F.col("k")])


def test_number_rows_with_a_third_of_rows_on_one_value(spark):
    # A third of the rows share one score; the unique id breaks the ties.
    rows = [(i, 50 if i % 3 == 0 else i % 97) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, score int").repartition(6)
    out = number_rows(df, [F.col("score").desc(), F.col("id")])
    got = {r.id: r.position for r in out.collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(ordered)}
    # Without adaptive coalescing (which merges small partitions), the range
    # partitioning splits the tied value over several tasks.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sorted_parts = df.orderBy(F.col("score").desc(), F.col("id")).select(F.spark_partition_id().alias("p"))
        sizes = [r["count"] for r in sorted_parts.groupBy("p").count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(sizes) < len(rows) / 2
