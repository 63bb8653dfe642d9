"""Bloom filters and exact filter cascades as column expressions.

A filter's bits travel as one array literal inside the query plan. Its size
depends on the listed keys alone, so testing any number of rows needs no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesight.llm.storage import stored


@dataclass(frozen=True)
class BloomFilter:
    """Bits of a Bloom filter, as comma-separated 64-bit words."""

    words: str
    n_words: int
    n_hashes: int
    seed: int

    def may_hold(self, key: Column) -> Column:
        """False for keys that were never added; true for all that were, and a few others."""
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")
        found = F.lit(True)
        for k in range(self.n_hashes):
            bit = F.pmod(F.xxhash64(key, F.lit(self.seed + k)), F.lit(64 * self.n_words))
            word = F.get(words, F.shiftright(bit, 6).cast("int"))
            found = found & (F.getbit(word, bit.bitwiseAND(F.lit(63)).cast("int")) == 1)
        return found


def bloom_filter(keys: DataFrame, bits_per_key: float = 12, seed: int = 0) -> BloomFilter:
    """A filter over the one column of ``keys``; about ``bits_per_key`` bits for each key."""
    column = keys.columns[0]
    n_words = max(1, math.ceil(keys.count() * bits_per_key / 64))
    n_hashes = max(1, round(bits_per_key * math.log(2)))
    bits = F.array(*[F.pmod(F.xxhash64(column, F.lit(seed + k)), F.lit(64 * n_words)) for k in range(n_hashes)])
    bits = keys.select(F.explode(bits).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("word"))
    filled = {row["at"]: row["word"] for row in words.collect()}  # at most n_words rows
    return BloomFilter(",".join(str(filled.get(k, 0)) for k in range(n_words)), n_words, n_hashes, seed)


@dataclass(frozen=True)
class FilterCascade:
    """Exact membership for a known universe of keys."""

    levels: tuple[BloomFilter, ...]

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        found = F.lit(False)
        for level in reversed(self.levels):
            found = level.may_hold(key) & ~found
        return found


def filter_cascade(listed: DataFrame, universe: DataFrame, bits_per_key: float = 12) -> FilterCascade:
    """Filters that tell exactly which keys of ``universe`` are ``listed``.

    Both have one column ``key``. The first filter encodes the listed keys,
    the second those other keys of the universe that the first lets through by
    mistake, the third the listed keys that the second lets through, and so
    on until no mistake is left. Each level is a small fraction of the one
    before. Null keys are never listed.
    """
    inside = stored(listed.where("key is not null").select("key").distinct(), "listed-keys")
    levels = [bloom_filter(inside, bits_per_key)]
    outside = universe.select("key").where(levels[0].may_hold(F.col("key"))).distinct()
    outside = stored(outside.join(inside, "key", "left_anti"), "passed-keys")
    while not outside.isEmpty():
        levels.append(bloom_filter(outside, bits_per_key, seed=1000 * len(levels)))
        passed = inside.where(levels[-1].may_hold(F.col("key")))
        inside, outside = outside, stored(passed, "passed-keys")
    return FilterCascade(tuple(levels))
