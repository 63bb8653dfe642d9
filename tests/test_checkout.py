"""JSON order messages become typed item rows, and unreadable ones are set aside."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from linesight.plans.checkout import checkout_items

# Made-up shop messages: good ones, some with odd or repeated fields, and unreadable lines.
LINES = [
    (1, '{"order_no": 7, "placed_at": "2026-03-05T14:03:09+08:00", "user": "U1", "ip": "1.2.3.4", "items": '
        '[{"product": "tea", "category": "food", "price": 3.5, "qty": 2}, {"product": "tea", "price": "12.50"}]}'),
    (1, '{"order_no": 7, "placed_at": "2026-03-05T14:03:09+08:00", "user": "U1", "ip": "1.2.3.4", "items": '
        '[{"product": "tea", "category": "food", "price": 3.5, "qty": 2}, {"product": "tea", "price": "12.50"}]}'),
    (2, '{"items":[{"qty":1,"product":"\\u8336","price":null}],"placed_at":"2026-02-30T10:00:00Z","coupon":{"a":1}}'),
    (3, '{"order_no": 8, "items": []}'),
    (4, '{"order_no": 9, "items": [{"product": "te'),
    (5, ""),
    (6, None),
    (7, "[1, 2]"),
    (8, '{"items": [{"product": "tea"}]} junk'),
    (9, '{"items": [{"product": "tea"}]}{"x": 1}'),
    (10, '{"items": [{"product": "tea"}]}] junk'),
    (11, '{"order_no": 1, "order_no": 2, "items": [{"product": "tea", "price": 1.5, "qty": 1, "qty": 3}]} '),
]


def test_items_are_typed_and_bad_lines_quarantined(spark):
    root = tempfile.mkdtemp(prefix="checkout-")
    spark.createDataFrame(LINES, "event_id bigint, line string").write.parquet(os.path.join(root, "checkout_log.parquet"))
    aside = os.path.join(root, "aside")
    items = checkout_items(spark, root, aside).withColumn("placed_at", F.col("placed_at").cast("string"))
    got = sorted(map(tuple, items.collect()))
    placed = "2026-03-05 06:03:09"
    assert got == [
        (1, 1, 7, placed, "U1", "1.2.3.4", "tea", "food", Decimal("3.50"), 2),
        (1, 2, 7, placed, "U1", "1.2.3.4", "tea", None, Decimal("12.50"), None),
        (2, 1, None, None, None, None, "茶", None, None, 1),
        (11, 1, 2, None, None, None, "tea", None, Decimal("1.50"), 3),
    ]
    assert sorted(r.event_id for r in spark.read.parquet(aside).collect()) == [4, 5, 6, 7, 8, 9, 10]
