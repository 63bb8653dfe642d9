"""Column expressions shared by the jobs: tokens, addresses, money, URLs, times."""

from linesight.functions.geomean import geomean, register_geomean
from linesight.functions.ipv4 import ipv4_to_number, number_to_ipv4
from linesight.functions.money import MONEY, money_sum, parse_amount
from linesight.functions.text import explode_words, split_keep_empty, word_tokens
from linesight.functions.times import (
    local_date,
    parse_log_time,
    parse_zh_time,
    render_log_style,
    render_zh_style,
)

__all__ = [
    "MONEY",
    "explode_words",
    "geomean",
    "ipv4_to_number",
    "local_date",
    "money_sum",
    "number_to_ipv4",
    "parse_amount",
    "parse_log_time",
    "parse_zh_time",
    "register_geomean",
    "render_log_style",
    "render_zh_style",
    "split_keep_empty",
    "word_tokens",
]
