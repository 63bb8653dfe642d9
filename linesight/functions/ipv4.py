"""Dotted IPv4 text to its unsigned 32-bit number, as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated parts of one to three ASCII digits, nothing else.
IPV4_SHAPE = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def ipv4_to_number(ip: Column | str) -> Column:
    """a*16777216 + b*65536 + c*256 + d for a valid address, else NULL.

    Valid means exactly four parts of ASCII digits, each 0..255. Three or
    five parts, letters, full-width digits, empty and NULL give NULL.
    """
    c = F.col(ip) if isinstance(ip, str) else ip
    parts = F.split(c, r"\.", -1)
    octets = [F.get(parts, i).cast("bigint") for i in range(4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(c.rlike(IPV4_SHAPE) & in_range, number)


def number_to_ipv4(num: Column | str) -> Column:
    """Inverse of :func:`ipv4_to_number` for numbers in 0..2^32-1."""
    n = F.col(num) if isinstance(num, str) else num
    return F.concat_ws(
        ".",
        F.shiftright(n, 24),
        F.shiftright(n, 16).bitwiseAND(255),
        F.shiftright(n, 8).bitwiseAND(255),
        n.bitwiseAND(255),
    )
