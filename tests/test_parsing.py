"""Line parsers and column functions on small made-up lines, odd ones included."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from linesight.functions.ipv4 import ipv4_to_number, number_to_ipv4
from linesight.functions.text import word_tokens
from linesight.functions.times import parse_log_time, parse_zh_time, render_log_style, render_zh_style
from linesight.operators.parsing import (
    order_rejects,
    parse_access_log,
    parse_ip_rules,
    parse_orders,
    parse_people,
    parse_requests,
)

UTC = datetime.timezone.utc


def _lines(spark, lines, key="msg_id"):
    return spark.createDataFrame(list(enumerate(lines)), f"{key} int, line string")


def test_orders_keep_valid_lines_and_quarantine_the_rest(spark):
    # Made-up order lines: good ones, short ones, junk amounts, a NULL line.
    lines = [
        "u1 1.2.3.4 food apple 12.50",
        "u2 5.6.7.8 toys ball -3 extra pieces",
        "u3 9.9.9.9 food pear",
        "u4 1.1.1.1 food kiwi 12.345",
        "u5 1.1.1.1 food kiwi +3",
        "u6  1.1.1.1 food kiwi 4",
        "u7 1.1.1.1 food kiwi 7.",
        None,
        "",
        "u8 not-an-ip books novel 0",
    ]
    df = _lines(spark, lines).withColumn("batch_no", F.lit(1))
    good = {r.msg_id: (r.user_id, r.ip, r.category, r.product, r.amount) for r in parse_orders(df).collect()}
    assert good == {
        0: ("u1", "1.2.3.4", "food", "apple", Decimal("12.50")),
        1: ("u2", "5.6.7.8", "toys", "ball", Decimal("-3.00")),
        9: ("u8", "not-an-ip", "books", "novel", Decimal("0.00")),
    }
    bad = {r.msg_id: r.reason for r in order_rejects(df).collect()}
    assert bad == {2: "short_line", 3: "bad_amount", 4: "bad_amount", 5: "bad_amount", 6: "bad_amount",
                   7: "short_line", 8: "short_line"}


def test_ip_rules_need_eight_pieces_and_ordered_unsigned_bounds(spark):
    lines = [
        "1.0.1.0|1.0.3.255|16777472|16778239|亚洲|中国|福建|福州||电信",
        "x|y|200|100|a|b|c|d",
        "x|y|-5|100|a|b|c|d",
        "x|y|5|100|a|b|c",
        "x|y|7|7|a|b||",
        None,
    ]
    df = _lines(spark, lines, key="rule_no")
    got = sorted(tuple(r) for r in parse_ip_rules(df).collect())
    assert got == [(0, 16777472, 16778239, "福建", "福州"), (4, 7, 7, "", "")]


@pytest.mark.parametrize("text,number", [
    ("1.2.3.4", 16909060), ("0.0.0.0", 0), ("255.255.255.255", 4294967295), ("256.1.1.1", None),
    ("1.2.3", None), ("1.2.3.4.5", None), (" 1.2.3.4", None), ("a.b.c.d", None), ("", None), (None, None),
])
def test_ipv4_numbers(spark, text, number):
    row = spark.createDataFrame([(text,)], "ip string").select(
        ipv4_to_number("ip").alias("n"), number_to_ipv4(ipv4_to_number("ip")).alias("back")
    ).first()
    assert row.n == number
    if number is not None:
        assert row.back == text


def test_access_log_fields(spark):
    lines = ["05/Mar/2026:14:03:09|1.2.3.4|host|/a|agent|ref", "only-time", "t|999.1.1.1|h"]
    got = {r.entry_id: (r.ip, r.ip_num, r.detail) for r in parse_access_log(_lines(spark, lines, "entry_id")).collect()}
    assert got == {0: ("1.2.3.4", 16909060, "host"), 1: (None, None, None), 2: ("999.1.1.1", None, "h")}


def test_people_fields(spark):
    # Made-up person lines.
    lines = ["1,ann,30,9.5", "2,,x,", '"3",bo,22,7', "4", "-5,dee,+19,8.0,extra"]
    got = {r.row_no: (r.id, r.name, r.age, r.fv) for r in parse_people(_lines(spark, lines, "row_no")).collect()}
    assert got == {0: (1, "ann", 30, 9.5), 1: (2, "", None, None), 2: (None, "bo", 22, 7.0),
                   3: (4, None, None, None), 4: (-5, "dee", 19, 8.0)}


def test_request_lines(spark):
    lines = ["2026/03/05 news.example/a/7.html?x=1", "2026/03/05 news.example", "2026/03/05", "2026/03/05 s/?q"]
    got = {r.req_id: (r.day, r.site, r.url) for r in parse_requests(_lines(spark, lines, "req_id")).collect()}
    assert got == {0: ("2026/03/05", "news.example", "news.example/a"), 1: ("2026/03/05", "news.example", None),
                   2: ("2026/03/05", None, None), 3: ("2026/03/05", "s", None)}


@pytest.mark.parametrize("text,tokens", [
    ("a b  c", ["a", "b", "", "c"]), ("  lead", ["", "", "lead"]), ("trail  ", ["trail"]),
    ("   ", []), ("", [""]), ("tab\tkept", ["tab\tkept"]), (None, None),
])
def test_word_tokens(spark, text, tokens):
    row = spark.createDataFrame([(text,)], "v string").select(word_tokens("v").alias("t")).first()
    assert row.t == tokens


def test_times_parse_at_utc_plus_8_whatever_the_session_zone(spark):
    df = spark.createDataFrame(
        [("05/Mar/2026:14:03:09", "2026年3月5日,星期一,14:03:09"), ("31/Feb/2026:00:00:00", "2026年2月30日,星期一,00:00:00"),
         ("junk", "2026-03-05 14:03:09")],
        "log string, zh string",
    )
    instant = datetime.datetime(2026, 3, 5, 6, 3, 9, tzinfo=UTC)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = df.select(
                F.unix_millis(parse_log_time("log")).alias("log"), F.unix_millis(parse_zh_time("zh")).alias("zh")
            ).collect()
            expected = int(instant.timestamp() * 1000)
            assert [(r.log, r.zh) for r in rows] == [(expected, expected), (None, None), (None, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_render_times_with_the_true_weekday(spark):
    epoch = int(datetime.datetime(2026, 3, 5, 6, 3, 9, tzinfo=UTC).timestamp() * 1000)
    row = spark.createDataFrame([(epoch,)], "ms bigint").select(
        render_log_style("ms").alias("log"), render_zh_style("ms").alias("zh")
    ).first()
    assert row.log == "05/Mar/2026:14:03:09"
    assert row.zh == "2026年03月05日,星期四,14:03:09"
