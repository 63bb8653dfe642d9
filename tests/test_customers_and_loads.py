"""Visits, warehouse loads, text drops, address ranges and customer reports on made-up rows."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from linesight.operators.range_join import place_ranges, range_lookup
from linesight.plans.checkout import partners
from linesight.plans.customers import overview, retention
from linesight.plans.visits import sessions
from linesight.plans.warehouse import ORDERS, QUARANTINE, ingest_drops, load_orders, stored_table

NOON = datetime(2026, 3, 2, 12, 0, 0)
RULES = "rule_no bigint, start_num bigint, end_num bigint, province string, city string"


def scratch():
    return tempfile.mkdtemp(prefix="jobs-")


# ---------------------------------------------------------------- visits

def test_visits_equal_a_plain_walk_over_each_address(spark):
    rng = random.Random(1)
    hits = []
    for entry in range(4000):  # address 1 sends most hits, and its visits cross midnight
        ip = rng.choice([1, 1, 1, 1, 2, 3, 4])
        at = NOON + timedelta(seconds=60 * rng.randrange(0, 6 * 24 * 60, 1 if ip > 1 else 31))
        hits.append((ip, at, entry, rng.choice(["a/x", "b/y", None])))
    expected, last = [], {}
    for ip, at, _, page in sorted(hits, key=lambda h: h[:3]):
        if ip not in last or at - last[ip][2] > timedelta(minutes=30):
            last[ip] = [ip, at, at, 0, page]
            expected.append(last[ip])
        last[ip][2] = at
        last[ip][3] += 1
    found = sessions(spark.createDataFrame(hits, "ip_num bigint, event_time timestamp, entry_id bigint, page string"))
    assert sorted(map(repr, found.collect())) == sorted(repr(r) for r in spark.createDataFrame(
        [tuple(v) for v in expected], found.schema).collect())


def test_exactly_half_an_hour_does_not_end_a_visit(spark):
    midnight = datetime(2026, 3, 3)
    times = [midnight - timedelta(minutes=15), midnight + timedelta(minutes=15), midnight + timedelta(minutes=45, seconds=1)]
    hits = spark.createDataFrame([(1, t, k, "p") for k, t in enumerate(times)],
                                 "ip_num bigint, event_time timestamp, entry_id bigint, page string")
    assert sorted(r.hits for r in sessions(hits).collect()) == [1, 2]


# ---------------------------------------------------------------- warehouse

LOG = "msg_id bigint, batch_no int, arrived timestamp, line string"


def test_a_repeated_load_changes_nothing_and_new_messages_are_added(spark):
    root = scratch()
    table, aside = os.path.join(root, "orders"), os.path.join(root, "aside")
    rules = spark.createDataFrame([(1, 16777216, 16777471, "North", "A")], RULES)
    tags = spark.createDataFrame([(2, "tea", "hot"), (1, "tea", "green"), (3, "tea", None)], "tag_id bigint, product string, tag string")
    late = datetime(2026, 3, 2, 16, 30)  # already the next day at UTC+8
    rows = [(1, 0, NOON, "u1 1.0.0.9 food tea 3.50"), (1, 0, NOON, "u1 1.0.0.9 food tea 3.50"),
            (2, 0, late, "u2 bad toys ball -1"), (3, 0, NOON, "short"), (3, 0, NOON, "short"), (4, 0, late, "u x c p N/A")]

    def files():
        return sorted(os.path.join(at, f) for path in (table, aside) for at, _, names in os.walk(path) for f in names if f.endswith("parquet"))

    def load(rows):
        load_orders(spark.createDataFrame(rows, LOG), rules, tags, table, aside)
        return (sorted(map(tuple, stored_table(spark, table, ORDERS).collect())),
                sorted(map(tuple, stored_table(spark, aside, QUARANTINE).collect())))

    first = load(rows)
    assert first == (
        [(1, "u1", "North", "A", "food", "tea", Decimal("3.50"), ["green", "hot"], date(2026, 3, 2)),
         (2, "u2", "未知", "未知", "toys", "ball", Decimal("-1.00"), None, date(2026, 3, 3))],
        [(3, "short", date(2026, 3, 2)), (4, "u x c p N/A", date(2026, 3, 3))])
    before = files()
    assert load(rows) == first
    assert load([]) == first
    assert set(before) <= set(files())  # nothing stored is written again
    more = load([*rows, (5, 1, NOON, "u1 1.0.0.9 food tea 1"), (6, 1, NOON, "")])
    assert [[row[0] for row in part] for part in more] == [[1, 2, 5], [3, 4, 6]]


# ---------------------------------------------------------------- text drops

def test_each_drop_is_loaded_once_with_all_line_ends(spark):
    root = scratch()
    folder, table, ledger = (os.path.join(root, name) for name in ("drops", "lines", "ledger"))

    def drop(number, *texts):
        os.makedirs(os.path.join(folder, f"batch_no={number}"))
        for k, text in enumerate(texts):
            with open(os.path.join(folder, f"batch_no={number}", f"{k}.txt"), "wb") as file:
                file.write(text.encode())

    drop(3, "a\r\nb\rc\n\n  \n茶é", "a\n")
    drop(4, "")  # not filled yet
    found = ingest_drops(spark, folder, table, ledger)
    assert sorted(map(tuple, found.collect())) == [(3, 7, 1, 8)]
    assert sorted(r.value for r in spark.read.parquet(table).collect()) == ["", "  ", "a", "a", "b", "c", "茶é"]
    with open(os.path.join(folder, "batch_no=3", "0.txt"), "wb") as file:  # a loaded drop is not read again
        file.write(b"changed\n")
    drop(5, "new")
    for _ in range(2):
        found = ingest_drops(spark, folder, table, ledger)
        assert sorted(map(tuple, found.collect())) == [(3, 7, 1, 8), (5, 1, 0, 3)]
    assert spark.read.parquet(table).count() == 8


# ---------------------------------------------------------------- address ranges

def test_ranges_give_every_address_the_place_of_the_lookup(spark):
    rng = random.Random(4)
    rules = [(k, s, s + rng.choice([0, 3, 50, 70_000]), rng.choice("PQ"), rng.choice(["", "x"]))
             for k in range(60) for s in [rng.randrange(0, 200_000)]]
    rules = [*rules, (100, 300_000, 300_009, "P", "x"), (101, 300_010, 300_020, "P", "x"), (102, 300_022, 300_030, "P", "x"), (100, *rules[0][1:])]
    frame = spark.createDataFrame(rules, RULES)
    ranges = sorted(map(tuple, place_ranges(frame).collect()))
    assert ranges[-2:] == [(300_000, 300_020, "P", "x"), (300_022, 300_030, "P", "x")]
    for (_, end, *place), (start, _, *following) in zip(ranges, ranges[1:], strict=False):
        assert end < start and (end + 1 < start or place != following)
    facts = range_lookup(spark.range(0, 300_040, 7).select(F.col("id").alias("ip_num")), frame, on_miss="drop")
    places = {r.ip_num: (r.province, r.city) for r in facts.collect()}
    by_map = {n: (p, c) for start, end, p, c in ranges for n in range(start + -start % 7, end + 1, 7)}
    assert places == by_map


# ---------------------------------------------------------------- customers

def test_products_bought_together(spark):
    baskets = [["a", "b", "b", None], ["b", "a"], ["a", "c"], ["d"], [], None, ["a", "B"], list("aefgh")]
    found = partners(spark.createDataFrame([(b,) for b in baskets], "products array<string>"), n=3)
    rows = sorted(map(tuple, found.collect()))
    assert [r for r in rows if r[0] == "a"] == [("a", "B", 2, 1), ("a", "b", 1, 2), ("a", "c", 3, 1)]
    assert [r for r in rows if r[0] in "bBcd"] == [("B", "a", 1, 1), ("b", "a", 1, 2), ("c", "a", 1, 1)]


def test_retention_by_local_week(spark):
    sunday_evening = datetime(2026, 3, 8, 15, 59)  # Sunday 23:59 at UTC+8; a minute later it is Monday
    orders = [("a", sunday_evening), ("a", sunday_evening + timedelta(minutes=1)), ("a", sunday_evening + timedelta(days=15)),
              ("b", sunday_evening), ("b", sunday_evening), ("c", sunday_evening + timedelta(minutes=1))]
    found = retention(spark.createDataFrame(orders, "user_id string, arrived timestamp"))
    assert sorted(map(tuple, found.collect())) == [
        (date(2026, 3, 2), 0, 2, 1.0), (date(2026, 3, 2), 1, 1, 0.5), (date(2026, 3, 2), 3, 1, 0.5), (date(2026, 3, 9), 0, 1, 1.0)]


def test_overview_counts_orders_and_breaks_ties_by_text(spark):
    rules = spark.createDataFrame([(1, 16777216, 16777471, "North", "A"), (2, 33554432, 33554687, "East", "B")], RULES)
    later = NOON + timedelta(hours=1)
    rows = [("line", 1, "u", "1.0.0.1", NOON, "tea", Decimal(5)), ("shop", 1, "u", "2.0.0.1", later, "tea", Decimal(1)),
            ("shop", 1, "u", "2.0.0.1", later, "cup", Decimal(6)), ("line", 2, "v", "?", NOON, None, Decimal(-2)),
            ("line", 3, None, "1.0.0.1", NOON, "tea", Decimal(9))]
    purchases = spark.createDataFrame(rows, "channel string, order_id bigint, user_id string, ip string, arrived timestamp, "
                                            "category string, amount decimal(18,2)")
    assert sorted(map(tuple, overview(purchases, rules).collect())) == [
        ("u", 2, Decimal("12.00"), NOON, later, "East", "cup"), ("v", 1, Decimal("-2.00"), NOON, NOON, "未知", None)]
