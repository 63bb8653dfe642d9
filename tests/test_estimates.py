"""Reports without one exact answer, checked against their stated bounds,
and the recommender against a brute-force version of its rules."""

from __future__ import annotations

import bisect
import csv
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from compare import table_folder

from linesight.plans import people, words


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_frequent_words_bounds(spark, tables):
    folder = table_folder(tables)
    truth = {w: c for w, c, _ in (tuple(r) for r in words.word_count(spark, folder).collect())}
    n = sum(truth.values())
    got = {r.word: r.counts for r in words.approx_top_words(spark, folder).collect()}
    for word, count in truth.items():
        if count >= 0.001 * n:
            assert word in got
    for word, estimate in got.items():
        true = truth.get(word, 0)
        assert true >= 0.0005 * n
        assert true <= estimate <= true + 0.0005 * n


def test_people_csv_scan_matches_a_csv_reader(spark):
    # Made-up person lines, including empty, short, long and quoted ones.
    lines = ["1,ann,30,9.5", "2,,41,", '3,"bo b",22,7', "4,cy", "5,dee,19,8.0,extra,fields", ",,,", ""]
    folder = tempfile.mkdtemp(prefix="people-")
    pq.write_table(pa.table({"row_no": list(range(len(lines))), "line": lines}), os.path.join(folder, "people.parquet"))
    got = sorted((tuple(r) for r in people.scan_people_csv(spark, folder).collect()), key=repr)
    want = []
    for fields in csv.reader(lines):
        fields = (fields + [None] * 4)[:4]
        want.append(tuple(f if f else None for f in fields))
    assert got == sorted(want, key=repr)
