"""Remove lines that an earlier document already holds.

Two lines are the same when they agree after stripping ASCII white space at
both ends and lower-casing A-Z. Of a line found in several documents only the
document with the smallest id keeps its copies. Lines with a short key
(blank lines, brackets, headings of a word) always stay.

Line hashes, not texts, are range-partitioned by (hash, document, position)
and sorted, so each task streams over runs of equal lines and sees the first
holder first. The range includes the document: a line that stands in a third
of all documents is spread over many tasks, and one small row per task border
settles the runs that cross it. The result is one compressed bitmap per
affected document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesight.llm.storage import stored

MIN_KEY_CHARS = 10
_SPACE = b" \t\n\v\f\r"
_KEYS = "h1 long, h2 long, doc_id long, line int, text_hash long"
_REPEATED, _HEAD, _TAIL = 0, 1, 2


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Which lines of which documents to keep: (doc_id, text_hash, keep).

    ``docs`` has integer ``doc_id`` and ``text``; other columns are ignored.
    ``keep`` is a zlib-compressed bitmap with one bit per line, 1 for lines
    that stay; lines beyond its end stay too. Documents that keep everything
    have no row. ``text_hash`` (xxhash64 of the text) tells apart rows that
    share a doc_id; such rows count as one document. Rows without a doc_id or
    text take no part.
    """
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    keys = stored(texts.mapInArrow(_line_keys(min_chars), _KEYS), "line-keys")
    order = ["h1", "h2", "doc_id", "line"]
    runs = keys.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(runs.mapInArrow(_later_holders, _KEYS + ", kind int"), "repeated-lines")

    # A run of equal lines may begin in an earlier task: its first holder is
    # the smallest among the first holders that the tasks at its borders saw.
    edges = found.where(F.col("kind") != _REPEATED)
    first = edges.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_id"))
    late = edges.where(F.col("kind") == _HEAD).join(first, ["h1", "h2"]).where("doc_id > first_id")
    repeated = found.where(F.col("kind") == _REPEATED).select("doc_id", "text_hash", "line")
    repeated = repeated.unionByName(late.select("doc_id", "text_hash", "line"))
    by_doc = repeated.groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("lines"))
    return by_doc.select("doc_id", "text_hash", F.arrow_udf(_bitmap, "binary")("lines").alias("keep"))


def drop_repeated_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` as a struct ``row`` with the kept text, and the line counts.

    Returns (row, n_lines, n_dropped). ``row`` holds all columns of ``docs``
    under their own names; its text keeps the lines that the bitmap keeps,
    joined by line feeds. A null or empty text has one empty line and stays.
    """
    rows = docs.select(F.struct("*").alias("row"))
    rows = rows.withColumns({"doc_id": F.col("row.doc_id").cast("long"), "text_hash": F.xxhash64("row.text")})
    # a filter on the counts would otherwise run the function twice, in two Python workers for each task
    once = F.arrow_udf(_kept, "text string, n_lines long, n_dropped long").asNondeterministic()
    kept = once("row.text", "keep")
    rows = rows.join(bitmaps, ["doc_id", "text_hash"], "left").select("row", kept.alias("kept"))
    return rows.select(F.col("row").withField("text", F.col("kept.text")).alias("row"),
                       "kept.n_lines", "kept.n_dropped")


def _line_keys(min_chars: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, rows, lines = [], [], []
            for row, text in enumerate(batch["text"].cast(pa.large_binary()).to_pylist()):
                for line, raw in enumerate(text.split(b"\n")):
                    key = raw.strip(_SPACE)
                    # UTF-8 takes at most 4 bytes for a code point
                    if len(key) >= 4 * min_chars or len(key) >= min_chars <= len(key.decode()):
                        hashes.append(xxhash.xxh3_128_digest(key.lower()))
                        rows.append(row)
                        lines.append(line)
            pairs = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), batch["doc_id"].take(rows),
                 pa.array(lines, pa.int32()), batch["text_hash"].take(rows)],
                ["h1", "h2", "doc_id", "line", "text_hash"])

    return keys


def _later_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of all but the first document of each run, and the first holders at the borders."""
    last = None  # key and first holder of the run that the last batch ended in
    in_head = True  # whether that run is the first of this task
    tail = None
    for batch in batches:
        if not batch.num_rows:
            continue
        h1, h2, doc = (batch[c].to_numpy() for c in ("h1", "h2", "doc_id"))
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        goes_on = last is not None and last[:2] == (h1[0], h2[0])
        begins = np.flatnonzero(new)
        holders = doc[begins].copy()
        if goes_on:
            holders[0] = last[2]
        run = np.cumsum(new) - 1
        repeated = doc != holders[run]
        kind = np.where(repeated, _REPEATED, -1)
        if in_head and (last is None or goes_on):
            kind[(run == 0) & ~repeated] = _HEAD
            in_head = len(begins) == 1
        else:
            in_head = False
        last = (h1[-1], h2[-1], holders[-1])
        tail = batch.slice(int(np.flatnonzero(run == run[-1])[0]), 1)
        chosen = np.flatnonzero(kind >= 0)
        out = batch.take(pa.array(chosen))
        yield pa.RecordBatch.from_arrays([*out.columns, pa.array(kind[chosen], pa.int32())],
                                         [*out.schema.names, "kind"])
    if tail is not None:
        columns = dict(zip(tail.schema.names, tail.columns, strict=True))
        columns["doc_id"] = pa.array([last[2]], pa.int64())
        yield pa.RecordBatch.from_pydict(columns | {"kind": pa.array([_TAIL], pa.int32())})


def _bitmap(lines: pa.Array) -> pa.Array:
    out = []
    for dropped in lines.to_pylist():
        keep = np.ones(max(dropped) + 1, dtype=bool)
        keep[dropped] = False
        # the padding bits of the last byte stand for kept lines
        keep = np.concatenate((keep, np.ones(-len(keep) % 8, dtype=bool)))
        out.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(out, pa.binary())


def _kept(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    kept, counts, dropped = [], [], []
    for text, bitmap in zip(texts, bitmaps, strict=True):
        text = text.as_py()
        n_lines = (text or "").count("\n") + 1
        n_dropped = 0
        if bitmap.is_valid:
            bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap.as_py()), np.uint8))
            lines = text.split("\n")
            stay = [line for line, bit in zip(lines, bits, strict=False) if bit] + lines[len(bits):]
            n_dropped = n_lines - len(stay)
            text = "\n".join(stay)
        kept.append(text)
        counts.append(n_lines)
        dropped.append(n_dropped)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
        ["text", "n_lines", "n_dropped"])
