"""Sources and sinks: exact round trips through files and an embedded database."""

from __future__ import annotations

import os
import tempfile

import pytest
from linesight.sources.files import scan_text, write_tuple_text


def test_tuple_text_lines(spark):
    df = spark.createDataFrame([("b", 2), ("a", 3), ("c", None)], "word string, counts int")
    path = os.path.join(tempfile.mkdtemp(prefix="tuples-"), "out")
    write_tuple_text(df, ["word", "counts"], path, order=["word"])
    assert sorted(r.value for r in scan_text(spark, path).collect()) == ["(a,3)", "(b,2)", "(c)"]
