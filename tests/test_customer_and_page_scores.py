"""Customer segments, sales trend, order attribution and page importance on made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from compare import table_folder

from linesight.plans.attribution import last_hits
from linesight.plans.customers import segments, trend
from linesight.plans.importance import importance, page_importance

NOON = datetime(2026, 3, 2, 12, 0, 0)


@pytest.mark.parametrize("n", [0, 1, 3, 10, 57])
def test_segments_follow_the_number_of_lower_values(spark, n):
    rng = random.Random(n)
    users = [(f"u{k}", NOON + timedelta(microseconds=rng.randrange(40)), rng.choice([1, 1, 1, 2, 9]), Decimal(rng.randrange(-5, 50)))
             for k in range(n)]
    found = segments(spark.createDataFrame(users, "user_id string, last_order timestamp, orders bigint, spent decimal(18,2)"))
    expected = [(u[0], *(1 + 5 * sum(v[i] < u[i] for v in users) // n for i in (1, 2, 3))) for u in users]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_trend_fills_days_without_sales(spark):
    evening = datetime(2026, 3, 2, 15, 59)  # 23:59 at UTC+8
    rows = [("tea", evening, Decimal(10)), ("tea", evening + timedelta(days=7), Decimal(5)), ("tea", evening + timedelta(days=13), Decimal(15)),
            ("cup", evening + timedelta(minutes=1), Decimal(-3)), (None, evening + timedelta(days=14), Decimal(1))]
    found = {(r.category, r.day): tuple(r)[2:] for r in trend(
        spark.createDataFrame(rows, "category string, arrived timestamp, amount decimal(18,2)")).collect()}
    assert len(found) == 2 * 15
    assert found["tea", date(2026, 3, 7)] == (0, None, None)
    assert found["tea", date(2026, 3, 8)] == (0, 10, None)
    assert found["tea", date(2026, 3, 15)] == (15, 20, 1.0)
    assert found["cup", date(2026, 3, 15)] == (0, 0, None)  # the week before is below 0


def test_orders_meet_the_last_hit_before_them(spark):
    rng = random.Random(3)
    hits = [(rng.choice([1, 1, 1, 2, None]), NOON + timedelta(seconds=rng.randrange(0, 40_000, 50)), k, rng.choice(["a", "b", None]))
            for k in range(600)] + [(4, NOON, 601, "old"), (2, None, 602, "never")]
    orders = [(k, rng.choice([1, 2, 3, None]), NOON + timedelta(seconds=rng.randrange(-100, 90_000, 50))) for k in range(300)]
    orders += [(300, 4, NOON + timedelta(days=20)), (301, 1, None), (302, 4, NOON), (303, 4, NOON - timedelta(seconds=1))]
    expected = {}
    for event_id, ip, at in orders:
        before = [h for h in hits if ip is not None and h[0] == ip and at and h[1] and h[1] <= at]
        expected[event_id] = max(before, key=lambda h: h[1:3])[1:] if before else None
    found = last_hits(spark.createDataFrame(orders, "event_id bigint, ip_num bigint, placed_at timestamp"),
                      spark.createDataFrame(hits, "ip_num bigint, event_time timestamp, entry_id bigint, page string")).collect()
    assert len(found) == len(orders)
    assert {r.event_id: r.hit and tuple(r.hit) for r in found} == expected


def exact_importance(visits):
    """Solve the equations of all scores at once."""
    pages = sorted({p for visit in visits for p in visit if p is not None})
    place = {p: k for k, p in enumerate(pages)}
    share = np.zeros((len(pages), len(pages)))
    for (source, page), n in Counter(v for v in visits if v[0] is not None).items():
        share[place[page], place[source]] = n
    total = share.sum(axis=0)
    share = np.where(total > 0, share / np.maximum(total, 1), 1 / len(pages))
    scores = np.linalg.solve(np.eye(len(pages)) - 0.85 * share, np.full(len(pages), 0.15 / len(pages)))
    return dict(zip(pages, scores, strict=True))


def test_page_importance_solves_its_equations(spark):
    rng = random.Random(5)
    names = [f"p{k}" for k in range(40)]
    mixed = [(rng.choice([None, *names[:30]]), rng.choice(names[:5] * 6 + names)) for _ in range(900)]
    swapping = [("x", "y"), ("y", "x"), ("z", "x"), ("z", "z"), (None, "alone")]  # weight goes to and fro
    for visits in (mixed, swapping):
        found = importance(spark.createDataFrame(visits, "source string, page string")).collect()
        assert {r.page: r.score for r in found} == pytest.approx(exact_importance(visits), rel=1e-6)
        assert {r.page: r.clicks for r in found if r.clicks} == Counter(p for s, p in visits if s is not None)
    assert importance(spark.createDataFrame([], "source string, page string")).collect() == []


def test_page_importance_of_the_access_log(spark):
    found = page_importance(spark, table_folder("odd")).collect()
    assert len({r.page for r in found}) == len(found)
    assert sum(r.score for r in found) == pytest.approx(1)
