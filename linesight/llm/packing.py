"""Pack tokenized documents into sequences of a fixed length.

Documents are described by their token counts alone, so the whole packing is
planned from a histogram with one bin per length. Patterns of one to three
lengths that fill a sequence exactly get repeat counts by non-negative least
squares; what rounding leaves over is packed by best fit, again as repeated
patterns. The plan therefore has a bounded size whatever the corpus, and each
piece finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linesight.llm.storage import stored

SEQUENCE_TOKENS = 2048
END_ID = 0
_CACHE_ENTRIES = 600_000
_FIT_STEPS = 300
_PART_BYTES = 4_000_000  # text encoded at once
_LONG_WORD = 40  # characters; longer words are not remembered
# A space before a visible character always starts a new token.
_WORD_SPACE = re.compile(r" (?=\S)")
_JOINED_SPACE = r" ([\x09-\x0D\x1C-\x20\x{85}\p{Z}]|$)"  # any other space (RE2)
# Latin letters, then ASCII marks other than the apostrophe: two parts to a tokenizer (RE2).
_PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]{1,39})(?P<marks>[!-&(-/:-@]{0,39})$"
# Byte-level vocabularies write bytes that do not print as the letters from U+0100 on.
_BYTE_LETTERS = np.arange(256, dtype="<u4")
_BYTE_LETTERS[[*range(33), *range(127, 161), 173]] = np.arange(256, 324)
_BYTE_LETTERS[10] = 10  # stands between words here, never in them


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                   keep_ids: bool = False) -> DataFrame:
    """Where each document's tokens go: one row per piece.

    ``docs`` has ``doc_id`` and ``text`` (null: empty); other columns are
    ignored, and repeated rows are packed once each. ``tokenizer`` is the path
    of a byte-level tokenizer file on every machine. A document is its token ids and an
    end mark. Only documents longer than ``capacity`` are cut, into full pieces
    behind a first piece that takes the rest.

    Returns doc_id, piece (from 0), start (the document's tokens before it),
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit numbers),
    sequence_id and offset (its place in that sequence); with ``keep_ids``
    also ``ids``, those very bytes, so that writing the sequences is a
    sort by (sequence_id, offset).
    """
    schema = "doc_id long, piece int, start long, length int, ids_crc32 long, task int, nth long"
    cut = _pieces(tokenizer, capacity, keep_ids)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = stored(texts.mapInArrow(cut, schema + ", ids binary" * keep_ids), "pieces")

    per_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        histogram[row["length"]] = row["n"]
    plan = Placement(plan_patterns(histogram), capacity)

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.arrow_udf(plan.place, "sequence_id long, offset long")
    placed = pieces.join(before, ["task", "length"]).withColumn("at", place("length", F.col("before") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32",
                         "at.sequence_id", "at.offset", *["ids"] * keep_ids)


def plan_patterns(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with repeat counts that use up ``histogram`` exactly.

    ``histogram[n]`` counts the pieces of ``n`` tokens; its last index is the
    capacity. Every pattern's lengths add up to at most the capacity.
    """
    left = histogram.astype(np.int64).copy()
    capacity = len(left) - 1
    patterns = _full_patterns(left)
    runs = []
    if len(patterns):
        repeats = _fit(patterns, left)
        for k in np.argsort(-repeats, kind="stable"):
            lengths = tuple(int(n) for n in patterns[k] if n)
            runs.append((lengths, _take(left, lengths, int(repeats[k]))))
    while left.any():
        room, lengths = capacity, []
        spare = left.copy()
        while room and len(fits := np.flatnonzero(spare[:room + 1])):
            best = int(fits[-1])
            copies = int(min(spare[best], room // best))
            lengths += [best] * copies
            spare[best] -= copies
            room -= best * copies
        runs.append((tuple(lengths), _take(left, tuple(lengths), int(left.max()))))
    return [run for run in runs if run[1]]


def _take(left: np.ndarray, lengths: tuple[int, ...], most: int) -> int:
    """Use a pattern up to ``most`` times, as far as its lengths are left."""
    kinds, copies = np.unique(lengths, return_counts=True)
    times = int(min(most, (left[kinds] // copies).min()))
    left[kinds] -= times * copies
    return times


def _full_patterns(histogram: np.ndarray) -> np.ndarray:
    """One to three present lengths that add up to the capacity (0: no length)."""
    capacity = len(histogram) - 1
    a = np.arange(1, capacity + 1)
    found = [np.stack((a, capacity - a, 0 * a), 1)]
    for share in (0.5, 0.6, 0.7, 0.8, 0.9):
        b = np.ceil((capacity - a) * share).astype(int)
        found.append(np.stack((a, b, capacity - a - b), 1))
    found = np.unique(-np.sort(-np.concatenate(found), axis=1), axis=0)
    present = histogram > 0
    present[0] = True
    return found[present[found].all(axis=1)]


def _fit(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares by multiplicative updates, rounded down."""
    goal = histogram.astype(float)
    goal[0] = 0
    used = patterns > 0
    wanted = np.where(used, goal[patterns], 0).sum(1)
    x = np.full(len(patterns), goal.sum() / used.sum())
    for _ in range(_FIT_STEPS):
        made = np.bincount(patterns.ravel(), (x[:, None] * used).ravel(), len(goal))
        x *= wanted / np.maximum(np.where(used, made[patterns], 0).sum(1), 1e-12)
    return np.floor(x + 1e-9)


class Placement:
    """Finds the place of the k-th piece of a length in a plan."""

    def __init__(self, runs: list[tuple[tuple[int, ...], int]], capacity: int):
        taken = np.zeros(capacity + 1, np.int64)
        rows, offsets, sequence = [], [], 0
        for lengths, times in runs:
            at = np.concatenate(([0], np.cumsum(lengths)))[:-1]
            for n in np.unique(lengths):
                own = at[np.array(lengths) == n]
                rows.append((n, taken[n], sequence, len(own), len(offsets)))
                offsets += own.tolist()
                taken[n] += times * len(own)
            sequence += times
        table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.keys = (table[:, 0] << 48) + table[:, 1]
        self.first, self.sequence, self.copies, self.offsets_at = table[:, 1:].T
        self.offsets = np.array(offsets, np.int64)

    def place(self, lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        n, rank = lengths.to_numpy().astype(np.int64), ranks.to_numpy()
        run = np.searchsorted(self.keys, (n << 48) + rank, "right") - 1
        sequence, nth = np.divmod(rank - self.first[run], self.copies[run])
        return pa.StructArray.from_arrays(
            [pa.array(self.sequence[run] + sequence), pa.array(self.offsets[self.offsets_at[run] + nth])],
            ["sequence_id", "offset"])


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


def _encoder(path: str):
    """A function from an array of texts to their ids, as little-endian 32-bit bytes.

    Texts are cut where a space opens a new token, and each word is encoded
    once. Most of the time of encoding a new word goes to finding its parts, so
    words of letters and closing marks are cut for a whole array at once, and
    their parts go straight to the merge rules. The parts are forgotten with the
    function, so a worker that goes on to other tasks doesn't keep them.
    """
    tokenizer = _tokenizer(path)
    merge = tokenizer.model.tokenize
    known: dict[str, bytes] = {}  # ids of a word behind a space, or of marks behind letters

    def whole(texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def merged(texts: list[str]) -> list[bytes]:
        written = _BYTE_LETTERS[np.frombuffer("\n".join(texts).encode(), np.uint8)].tobytes().decode("utf-32-le")
        return [array("I", [token.id for token in merge(text)]).tobytes() for text in written.split("\n")]

    def remembered(texts: pa.Array, encode_new: Callable[[list[str]], list[bytes]]) -> pa.Array:
        texts = texts.dictionary_encode()
        names = texts.dictionary.to_numpy(zero_copy_only=False).tolist()  # faster than to_pylist
        ids = [*map(known.get, names)]
        places = [k for k, found in enumerate(ids) if found is None]
        new = [names[k] for k in places]
        for k, text, found in zip(places, new, encode_new(new) if new else [], strict=True):
            ids[k] = found
            if len(text) <= _LONG_WORD:
                known[text] = found
        return pa.array(ids, pa.large_binary()).take(texts.indices)

    def encode(texts: pa.StringArray) -> list[bytes]:
        if len(known) > _CACHE_ENTRIES:
            known.clear()
        if pc.any(pc.match_substring_regex(texts, _JOINED_SPACE)).as_py():
            split = pa.array([_WORD_SPACE.split(text) for text in texts.to_pylist()], pa.list_(pa.string()))
        else:
            split = pc.split_pattern(texts, " ")
        first, words = split.offsets.to_numpy(), split.flatten()
        openings = whole(words.take(pa.array(first[:-1])).to_pylist())
        words = words.dictionary_encode()
        distinct, codes = words.dictionary, words.indices.to_numpy().copy()
        plain = pc.extract_regex(distinct, _PLAIN_WORD)
        others = distinct.filter(plain.is_null())
        letters, marks = plain.drop_null().flatten()
        space, nothing = pa.scalar(" "), pa.scalar("")
        values = pa.concat_arrays([
            pc.binary_join_element_wise(remembered(pc.binary_join_element_wise(space, letters, nothing), merged),
                                        remembered(marks, merged), pa.scalar(b"", pa.large_binary())),
            remembered(pc.binary_join_element_wise(space, others, nothing), whole),
            pa.array(openings, pa.large_binary())])
        place = np.argsort(plain.is_null().to_numpy(zero_copy_only=False), kind="stable")  # plain words first
        at = np.empty(len(place), codes.dtype)
        at[place] = np.arange(len(place))
        codes = at[codes]
        codes[first[:-1]] = np.arange(len(distinct), len(values))
        ids = values.take(pa.array(codes))
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), pa.scalar(b"", pa.large_binary())).to_pylist()

    return encode


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with a bounded size of text, or single longer ones."""
    sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
    part = np.cumsum(sizes) // _PART_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    return (batch.slice(lo, hi - lo) for lo, hi in pairwise(cuts) if hi > lo)


def _pieces(path: str, capacity: int, keep_ids: bool):
    end = END_ID.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(path)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in _parts(batch):
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode(part["text"]), strict=True):
                    ids += end
                    total = len(ids) // 4
                    start, piece = 0, 0
                    while start < total:
                        length = (total - start) % capacity or capacity
                        data = ids[4 * start:4 * (start + length)]
                        rows.append((doc_id, piece, start, length, zlib.crc32(data), task, int(seen[length]), data))
                        seen[length] += 1
                        start += length
                        piece += 1
                columns = list(zip(*rows, strict=True))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth", "ids"]
                wide = len(names) - (not keep_ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns[:wide], kinds, strict=False)], names[:wide])

    return pieces
