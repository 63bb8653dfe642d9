"""Test tables and row comparison against DuckDB SQL over the same tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
table folders (and the small ``odd`` folder of awkward rows).
"""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pytest

TABLES = ["order_log", "access_log", "ip_rules", "product_tags", "teacher_log", "request_log",
          "text_lines", "people", "stock_quotes", "checkout_log"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_folder(name: str) -> str:
    folder = os.path.join(data_dir(), name)
    if not os.path.isdir(folder):
        pytest.skip(f"no test tables in {folder}")
    return folder


def normalize(value):
    """A comparable form of a Spark or DuckDB value (floats rounded, NaN kept)."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=datetime.timezone.utc)
        return value.timestamp()
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def as_bag(rows) -> list:
    return sorted((tuple(normalize(v) for v in row) for row in rows), key=repr)


def duckdb_rows(sql: str, folder: str) -> list:
    con = duckdb.connect()
    try:
        for name in TABLES:
            path = os.path.join(folder, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return con.execute(sql).fetchall()
    finally:
        con.close()


def assert_same_rows(df, sql: str, folder: str) -> None:
    """The frame holds exactly the rows (as a bag) the SQL returns over ``folder``."""
    got = as_bag(df.collect())
    want = as_bag(duckdb_rows(sql, folder))
    if got != want:
        only_got = [r for r in got if r not in want][:5]
        only_want = [r for r in want if r not in got][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; only in result: {only_got}; only expected: {only_want}"
        )
