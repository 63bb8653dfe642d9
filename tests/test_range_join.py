"""Range lookups against a brute-force scan of every rule.

The rules are built to cover the awkward cases: nested and overlapping
ranges, exact duplicates under different rule numbers, ranges crossing many
bucket borders, single-address ranges, ranges running past the IPv4 space
and facts with NULL keys or keys no rule holds. A small bucket shift makes
the bucketing itself do real work.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from linesight.functions.ip_lookup import register_ip_lookup
from linesight.operators import range_join
from linesight.operators.range_join import (
    IPV4_MAX,
    UNKNOWN,
    aligned_blocks,
    lookup_table,
    range_join_strict,
    range_lookup,
    resolve_rule_intervals,
    rule_overlaps,
)

RULE_SCHEMA = "rule_no bigint, start_num bigint, end_num bigint, province string, city string"
RULES = [
    (1, 0, 999, "A", "a1"),
    (2, 100, 199, "B", "b1"),          # nested in 1
    (3, 150, 400, "C", "c1"),          # overlaps 1 and 2
    (4, 150, 400, "D", "d1"),          # duplicate range of 3, higher number
    (5, 300, 300, "E", "e1"),          # a single address
    (6, 2000, 5000, "F", "f1"),        # crosses many buckets at shift 4
    (7, 4999, 7000, "G", "g1"),        # touches the end of 6
    (8, 7001, 7001, "H", ""),          # empty city, adjacent to 7
    (9, IPV4_MAX - 10, IPV4_MAX + 50, "I", "i1"),  # runs past the address space
    (10, 100, 199, "B2", "b2"),        # duplicate of 2
]
KEYS = [None, 0, 1, 99, 100, 150, 199, 200, 299, 300, 301, 400, 401, 999, 1000, 1500, 2000,
        4999, 5000, 5001, 7000, 7001, 7002, IPV4_MAX - 11, IPV4_MAX - 10, IPV4_MAX]


def _winner(key):
    if key is None:
        return None
    held = [r for r in RULES if r[1] <= key <= r[2]]
    if not held:
        return None
    return sorted(held, key=lambda r: (-r[1], r[0]))[0]


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, RULE_SCHEMA)


@pytest.fixture(scope="module")
def facts(spark):
    rows = [(i, k) for i, k in enumerate(KEYS)]
    # The same keys again under new ids: repeated keys must each be looked up.
    rows += [(100 + i, k) for i, k in enumerate(KEYS)]
    return spark.createDataFrame(rows, "fact_id int, ip_num bigint").repartition(3)


@pytest.mark.parametrize("shift", [4, 16])
@pytest.mark.parametrize("broadcast_rows,store", [(1_000_000, False), (1_000_000, True), (None, False)])
def test_lookup_labels_the_winning_rule(spark, rules, facts, shift, broadcast_rows, store):
    out = range_lookup(facts, rules, shift=shift, broadcast_rows=broadcast_rows, store_intervals=store)
    got = {(r.fact_id, r.rule_no, r.province, r.city) for r in out.collect()}
    want = set()
    for fact_id, key in facts.collect():
        w = _winner(key)
        want.add((fact_id, None, UNKNOWN, UNKNOWN) if w is None else (fact_id, w[0], w[3], w[4]))
    assert out.count() == facts.count()
    assert got == want


def test_lookup_drop_keeps_only_held_keys(spark, rules, facts):
    out = range_lookup(facts, rules, on_miss="drop", shift=4)
    want = {fid for fid, key in facts.collect() if _winner(key) is not None}
    assert {r.fact_id for r in out.collect()} == want
    assert out.count() == len(want)


def test_lookup_error_fails_on_a_miss(spark, rules):
    facts = spark.createDataFrame([(1, 1500)], "fact_id int, ip_num bigint")
    with pytest.raises(Exception, match="no IP rule holds 1500"):
        range_lookup(facts, rules, on_miss="error", shift=4).collect()


def test_intervals_are_disjoint_and_inside_one_bucket(spark, rules):
    shift = 4
    rows = resolve_rule_intervals(rules, shift).orderBy("lo").collect()
    for row in rows:
        assert row.lo <= row.hi
        assert row.lo >> shift == row.hi >> shift == row.bucket
    for before, after in zip(rows, rows[1:]):
        assert before.hi < after.lo


def test_strict_join_excludes_endpoints_and_keeps_every_rule(spark, rules, facts):
    out = range_join_strict(facts, rules, shift=4)
    got = sorted((r.fact_id, r.rule_no) for r in out.collect())
    want = sorted(
        (fid, r[0]) for fid, key in facts.collect() if key is not None
        for r in RULES if r[1] < key < r[2]
    )
    assert got == want


def test_overlaps_list_each_overlapping_pair_once(spark, rules):
    want = sorted(
        (a[0], b[0], max(a[1], b[1]), min(a[2], b[2]))
        for i, a in enumerate(RULES) for b in RULES[i + 1:]
        if max(a[1], b[1]) <= min(a[2], b[2])
    )
    want = sorted((min(p[0], p[1]), max(p[0], p[1]), p[2], p[3]) for p in want)
    got = sorted(tuple(r) for r in rule_overlaps(rules).collect())
    assert got == want


def test_nested_rules_do_not_multiply_the_intervals(spark):
    rows = [(k, k, 2000 - k, f"p{k}", "") for k in range(400)]
    rules = spark.createDataFrame(rows, "rule_no long, start_num long, end_num long, province string, city string")
    best = F.min(F.struct((-F.col("start_num")).alias("neg_start"), "rule_no", "province", "city"))
    pairs = range_join._holding_rules(rules, 16, IPV4_MAX, best)
    assert pairs.groupBy("lo").count().agg(F.max("count")).first()[0] <= 33
    winners = {(r.lo, r.hi): r.rule_no for r in range_join.resolve_rule_intervals(rules).collect()}
    assert all(rule == max(k for k, start, end, *_ in rows if start <= lo and hi <= end) for (lo, hi), rule in winners.items())
    assert len(winners) == 799


def test_overlaps_above_the_address_space_are_listed(spark):
    rows = [(1, 2**32 + 5, 2**32 + 9, "a", "b"), (2, 2**32 + 9, 2**40, "a", "b"), (3, 2**40 + 1, 2**41, "a", "b"), (4, 1, 2, "a", "b")]
    rules = spark.createDataFrame(rows, "rule_no long, start_num long, end_num long, province string, city string")
    assert [tuple(r) for r in rule_overlaps(rules).collect()] == [(1, 2, 2**32 + 9, 2**32 + 9)]


def test_lookup_plan_does_not_shuffle_the_facts_when_rules_are_small(spark, rules, facts):
    out = range_lookup(facts.where(F.col("ip_num").isNotNull()), rules, shift=4)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_aligned_blocks_tile_each_range_exactly(spark):
    ranges = [(1, 0, IPV4_MAX), (2, 5, 5), (3, 3, 17), (4, 6, 1025), (5, IPV4_MAX - 3, IPV4_MAX + 9)]
    df = spark.createDataFrame(ranges, "id int, s bigint, e bigint")
    blocks = {}
    for r in aligned_blocks(df, "s", "e").collect():
        blocks.setdefault(r.id, []).append((r._prefix << r._level, ((r._prefix + 1) << r._level) - 1))
    for rid, s, e in ranges:
        pieces = sorted(blocks[rid])
        assert pieces[0][0] == s and pieces[-1][1] == min(e, IPV4_MAX)
        assert all(a[1] + 1 == b[0] for a, b in zip(pieces, pieces[1:]))
        assert len(pieces) <= 2 * 33


def test_dense_bucket_is_cut_and_still_exact(spark):
    # Made-up dense rules: 300 one-address rules and a wide rule in one bucket.
    dense = [(i, 70_000 + 3 * i, 70_000 + 3 * i, f"P{i % 7}", f"c{i}") for i in range(300)]
    dense.append((1000, 65_536, 131_071, "W", "w"))
    rules = spark.createDataFrame(dense, RULE_SCHEMA)
    keys = [65_535, 65_536, 69_999, 70_000, 70_001, 70_003, 70_897, 70_898, 131_071, 131_072]
    facts = spark.createDataFrame(list(enumerate(keys)), "fact_id int, ip_num bigint")
    got = {r.fact_id: r.rule_no for r in range_lookup(facts, rules, bucket_target=4).collect()}

    def winner(key):
        held = [r for r in dense if r[1] <= key <= r[2]]
        return sorted(held, key=lambda r: (-r[1], r[0]))[0][0] if held else None

    assert got == {i: winner(k) for i, k in enumerate(keys)}
    table, buckets, subs = lookup_table(resolve_rule_intervals(rules), target=4)
    assert buckets.count() == 1 and subs.count() > 0
    per_key = table.groupBy("_shift", "_key").count().agg(F.max("count")).first()[0]
    assert per_key <= 4


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_random_rules_match_brute_force_at_every_level(spark, seed):
    rnd = random.Random(seed)
    rules = []
    for rule_no in range(60):
        start = rnd.randint(0, 900)
        width = rnd.choice([0, 0, 1, 2, 5, 30, 200])
        rules.append((rule_no, start, start + width, f"P{rule_no % 5}", f"c{rule_no}"))
    rules += [(100 + i, r[1], r[2], "dup", "dup") for i, r in enumerate(rules[:5])]
    rule_df = spark.createDataFrame(rules, RULE_SCHEMA)
    keys = [rnd.randint(0, 1100) for _ in range(300)] + [None]
    facts = spark.createDataFrame(list(enumerate(keys)), "fact_id int, ip_num bigint")

    def winner(key):
        held = [r for r in rules if key is not None and r[1] <= key <= r[2]]
        return sorted(held, key=lambda r: (-r[1], r[0]))[0][0] if held else None

    got = {r.fact_id: r.rule_no for r in range_lookup(facts, rule_df, shift=6, bucket_target=2).collect()}
    assert got == {i: winner(k) for i, k in enumerate(keys)}

    strict = sorted((r.fact_id, r.rule_no) for r in
                    range_join_strict(facts, rule_df, shift=6, bucket_target=2).collect())
    assert strict == sorted((i, r[0]) for i, k in enumerate(keys) if k is not None
                            for r in rules if r[1] < k < r[2])

    overlaps = sorted(tuple(r) for r in rule_overlaps(rule_df).collect())
    want = sorted(
        (min(a[0], b[0]), max(a[0], b[0]), max(a[1], b[1]), min(a[2], b[2]))
        for i, a in enumerate(rules) for b in rules[i + 1:]
        if max(a[1], b[1]) <= min(a[2], b[2])
    )
    assert overlaps == want


def test_sql_address_function_agrees_with_the_lookup(spark, rules, facts):
    register_ip_lookup(spark, rules, "ip2province_test")
    facts.createOrReplaceTempView("ip_facts")
    via_sql = {r.fact_id: r.p for r in spark.sql("SELECT fact_id, ip2province_test(ip_num) AS p FROM ip_facts").collect()}
    via_join = {r.fact_id: r.province for r in range_lookup(facts, rules).collect()}
    assert via_sql == via_join


def test_sql_address_function_over_dense_rules_and_none(spark):
    rnd = random.Random(5)
    rows = [(k, s, s + rnd.choice([0, 0, 1, 40, 90_000]), f"it's {k % 9}", "") for k in range(500) for s in [rnd.randrange(60_000, 140_000)]]
    rules = spark.createDataFrame(rows, RULE_SCHEMA)
    keys = [rnd.randrange(59_000, 240_000) for _ in range(2000)] + [None, -1]
    facts = spark.createDataFrame(list(enumerate(keys)), "fact_id int, ip_num bigint")
    facts.createOrReplaceTempView("dense_facts")
    register_ip_lookup(spark, rules, "ip2province_dense", target=4)
    counts = "SELECT ip2province_dense(ip_num) AS p, count(*) AS n FROM dense_facts GROUP BY ip2province_dense(ip_num)"
    expected = range_lookup(facts, rules).groupBy("province").count()
    assert sorted(map(tuple, spark.sql(counts).collect())) == sorted(map(tuple, expected.collect()))
    register_ip_lookup(spark, rules.limit(0), "ip2province_dense", unknown="it's nowhere")
    assert [tuple(r) for r in spark.sql(counts).collect()] == [("it's nowhere", 2002)]


def test_nested_rules_of_a_province_are_counted_before_the_join(spark):
    rows = [(k, k, 2000 - k, f"p{k % 2}", "") for k in range(400)]
    rules = spark.createDataFrame(rows, RULE_SCHEMA)
    held = range_join._holding_rules(rules, 16, IPV4_MAX, F.count(F.lit(1)), by=("province",))
    assert held.groupBy("lo").count().agg(F.max("count")).first()[0] <= 2 * 33  # not one row per rule
    facts = spark.createDataFrame([(1000,), (1000,), (3,), (0,)], "ip_num bigint")
    found = range_join.count_strict_matches(facts, rules).groupBy("province").agg(F.sum("n_rules")).collect()
    assert sorted(map(tuple, found)) == [("p0", 402), ("p1", 401)]
