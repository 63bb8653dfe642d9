"""Money amounts as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Optional minus, ASCII digits, optionally a point and one or two digits.
AMOUNT_SHAPE = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def parse_amount(text: Column | str) -> Column:
    """The amount as DECIMAL(18,2), or NULL for junk such as 'N/A' or '12,000'."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(AMOUNT_SHAPE), c.try_cast(MONEY))


def money_sum(col: Column | str) -> Column:
    """Exact decimal sum kept in DECIMAL(18,2)."""
    return F.sum(col).cast(MONEY)
