"""Raw text lines to typed rows.

Every parser is a projection of native column expressions, so it runs
inside whole-stage code generation, works on batch and streaming frames
alike, and lets Catalyst prune the columns a report does not use. Bad lines
never raise: a field that cannot be read becomes NULL, and the parsers that
drop lines have a companion that returns the rejected lines with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesight.functions.ipv4 import ipv4_to_number
from linesight.functions.money import parse_amount
from linesight.functions.text import split_keep_empty
from linesight.functions.urls import course_subject_teacher, request_site_url

UNSIGNED = r"^[0-9]+\z"
SIGNED_INT = r"^[+-]?[0-9]+\z"
SIGNED_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _typed(text: Column, shape: str, sql_type: str) -> Column:
    return F.when(text.rlike(shape), text.try_cast(sql_type))


# ---------------------------------------------------------------- orders

ORDER_FIELDS = ["user_id", "ip", "category", "product", "amount_text"]


def _order_pieces(lines: DataFrame, line: str = "line") -> DataFrame:
    parts = split_keep_empty(line, " ")
    fields = [F.get(parts, i).alias(name) for i, name in enumerate(ORDER_FIELDS)]
    # A NULL line has no pieces at all.
    return lines.select("*", F.coalesce(F.size(parts), F.lit(0)).alias("_pieces"), *fields)


def order_checks(lines: DataFrame, line: str = "line") -> DataFrame:
    """All input columns plus the order fields, ``amount`` and ``reject_reason``.

    The reason is NULL for a valid order, 'short_line' for fewer than five
    space-separated pieces and 'bad_amount' when piece [4] is not an amount.
    """
    df = _order_pieces(lines, line)
    amount = parse_amount("amount_text")
    return df.select(
        "*",
        amount.alias("amount"),
        F.when(F.col("_pieces") < 5, "short_line")
        .when(amount.isNull(), "bad_amount")
        .alias("reject_reason"),
    )


def parse_orders(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("msg_id", "batch_no")) -> DataFrame:
    """Valid purchases as (keep..., user_id, ip, category, product, amount).

    Lines are split on single spaces with empty pieces kept; pieces [0]..[4]
    are user_id, ip, category, product and amount, later pieces are ignored.
    A line is valid with at least five pieces and an amount that is an
    optional '-', ASCII digits and at most two decimals; it becomes
    DECIMAL(18,2). Text is kept as written and the address is not checked.
    """
    checked = order_checks(lines, line)
    return checked.where(F.col("reject_reason").isNull()).select(
        *keep, "user_id", "ip", "category", "product", "amount"
    )


def order_rejects(lines: DataFrame, line: str = "line", key: str = "msg_id") -> DataFrame:
    """The quarantine of :func:`parse_orders`: (key, line, reason) of unreadable lines."""
    checked = order_checks(lines, line)
    return checked.where(F.col("reject_reason").isNotNull()).select(
        key, line, F.col("reject_reason").alias("reason")
    )


# ---------------------------------------------------------------- IP rules

def ip_rule_checks(lines: DataFrame, line: str = "line") -> DataFrame:
    """Rule fields plus ``usable``: at least 8 pipe pieces, [2] and [3]
    unsigned base-10 integers with [2] <= [3]."""
    parts = split_keep_empty(line, "|")
    start = _typed(F.get(parts, 2), UNSIGNED, "bigint")
    end = _typed(F.get(parts, 3), UNSIGNED, "bigint")
    df = lines.select(
        "*",
        F.size(parts).alias("_pieces"),
        start.alias("start_num"),
        end.alias("end_num"),
        F.get(parts, 6).alias("province"),
        F.get(parts, 7).alias("city"),
    )
    usable = (
        (F.col("_pieces") >= 8)
        & F.col("start_num").isNotNull()
        & F.col("end_num").isNotNull()
        & (F.col("start_num") <= F.col("end_num"))
    )
    return df.withColumn("usable", F.coalesce(usable, F.lit(False)))


def parse_ip_rules(lines: DataFrame, line: str = "line") -> DataFrame:
    """Usable rules as (rule_no, start_num, end_num, province, city).

    Repeated and overlapping rules are all kept; empty provinces and cities
    stay empty strings; line order carries no meaning.
    """
    return ip_rule_checks(lines, line).where("usable").select(
        "rule_no", "start_num", "end_num", "province", "city"
    )


def ip_rule_rejects(lines: DataFrame, line: str = "line") -> DataFrame:
    """The reject output of :func:`parse_ip_rules`: (rule_no, line)."""
    return ip_rule_checks(lines, line).where(~F.col("usable")).select("rule_no", line)


# ---------------------------------------------------------------- access log

def parse_access_log(lines: DataFrame, line: str = "line", key: str = "entry_id") -> DataFrame:
    """(key, time_text, ip, ip_num, detail) of 'time|ip|host|path|agent|referer' lines.

    ip is piece [1] and detail piece [2], NULL when the line is shorter;
    ip_num is the address as a number, NULL unless it is valid IPv4.
    """
    parts = split_keep_empty(line, "|")
    return lines.select(
        key,
        F.get(parts, 0).alias("time_text"),
        F.get(parts, 1).alias("ip"),
        ipv4_to_number(F.get(parts, 1)).alias("ip_num"),
        F.get(parts, 2).alias("detail"),
    )


# ---------------------------------------------------------------- course pages

def parse_subject_urls(lines: DataFrame, line: str = "line", key: str = "visit_id") -> DataFrame:
    """(key, subject, teacher): first host label and first path segment of each URL."""
    subject, teacher = course_subject_teacher(line)
    return lines.select(key, subject.alias("subject"), teacher.alias("teacher"))


# ---------------------------------------------------------------- requests

def parse_requests(lines: DataFrame, line: str = "line", key: str = "req_id") -> DataFrame:
    """(key, day, site, url) of 'yyyy/MM/dd site/path' lines.

    day is piece [0] as written; the target is piece [1], NULL when absent or
    empty; site is the target up to its first '/', url the site plus the
    first path segment.
    """
    parts = split_keep_empty(line, " ")
    target = F.get(parts, 1)
    target = F.when(F.length(target) > 0, target)
    site, url = request_site_url(target)
    return lines.select(key, F.get(parts, 0).alias("day"), site.alias("site"), url.alias("url"))


# ---------------------------------------------------------------- people

def parse_people(lines: DataFrame, line: str = "line", key: str = "row_no") -> DataFrame:
    """(key, id, name, age, fv) of 'id,name,age,fv' lines; no quoting rule.

    Numbers that are absent, empty or malformed give NULL; the name is kept
    exactly, quotes and empty text included; pieces after [3] are ignored.
    """
    parts = split_keep_empty(line, ",")
    return lines.select(
        key,
        _typed(F.get(parts, 0), SIGNED_INT, "bigint").alias("id"),
        F.get(parts, 1).alias("name"),
        _typed(F.get(parts, 2), SIGNED_INT, "int").alias("age"),
        _typed(F.get(parts, 3), SIGNED_DECIMAL, "double").alias("fv"),
    )


# ---------------------------------------------------------------- stock quotes

STOCK_FIELDS = {0: "code", 1: "name", 2: "time_text", 7: "rise", 8: "fall", 9: "rebound"}


def parse_positional(lines: DataFrame, sep: str, fields: dict[int, str], line: str = "line",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep chosen positions of a delimited line as text columns under new names."""
    parts = split_keep_empty(line, sep)
    return lines.select(*keep, *[F.get(parts, i).alias(name) for i, name in fields.items()])


def parse_stock_quotes(lines: DataFrame, line: str = "line", key: str = "quote_id") -> DataFrame:
    """Code, name, time text and the rise, fall and rebound percent texts of tab lines."""
    return parse_positional(lines, "\t", STOCK_FIELDS, line, keep=(key,))
