"""Find benchmark items inside documents.

Every window of a document that is as long as some item and shares a word
shingle with the benchmark gets a SimHash fingerprint. Fingerprints are cut
into more blocks than the search radius has bits, so two within the radius
agree in at least one block; joining on (length, block) therefore finds all of
them. Candidates are verified by the exact weighted overlap of their shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesight.llm.bloom import bloom_filter
from linesight.llm.storage import small_ids, stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
_BLOCKS, _BLOCK_BITS = 21, 3
_RADIUS = _BLOCKS - 1  # of 63 bits; shingle sets 0.8 alike differ in about 10
_NO_WORD = r"[^\p{L}\p{N}]+"


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Items found in documents: (doc_id, item_id, similarity, start_word, n_words).

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. Words are runs of letters and digits in lower case. The
    similarity of a window and an item is the sum of the smaller over the sum
    of the larger counts of each five-word shingle; the best window of each
    document and item is returned if it reaches ``min_similarity``. Rows with
    a null id or text, and items of fewer than five words, match nothing.
    """
    items = benchmark.where("item_id is not null").select("item_id", _shingles(_words(F.col("text"))).alias("shingles"))
    items = stored(items.where(F.size("shingles") > 0).select(
        "item_id", "shingles", F.size("shingles").alias("size"), _fingerprint("shingles").alias("print")), "items")
    known = items.select("size", F.posexplode("shingles").alias("at", "shingle")).distinct()
    marks = bloom_filter(known.select("shingle").distinct())

    # windows aligned with the items through a common shingle
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    found = texts.select("doc_id", "text_hash", _shingles(_words(F.col("text"))).alias("shingles"))
    places = F.transform("shingles", lambda s, k: F.when(marks.may_hold(s), F.struct(k.alias("k"), s.alias("shingle"))))
    hits = found.select("doc_id", "text_hash", F.size("shingles").alias("n"), F.explode(F.filter(places, F.isnotnull)).alias("hit"))
    hits = stored(hits.select("doc_id", "text_hash", "n", "hit.k", "hit.shingle"), "benchmark-shingles")
    start = F.greatest(F.lit(0), F.least(F.col("k") - F.col("at"), F.col("n") - F.col("size")))
    windows = hits.join(known, "shingle").select("doc_id", "text_hash", start.alias("start"), "size").distinct()
    windows = windows.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "size")).alias("windows"))

    near = texts.join(small_ids(hits.select("doc_id").distinct()), "doc_id", "left_semi")
    near = near.dropDuplicates(["doc_id", "text_hash"]).join(windows, ["doc_id", "text_hash"])
    near = near.select("doc_id", _shingles(_words(F.col("text"))).alias("all"), F.explode("windows").alias("w"))
    near = near.select("doc_id", "w.start", "w.size", F.slice("all", F.col("w.start") + 1, F.col("w.size")).alias("window"))
    near = stored(near.withColumn("window_print", _fingerprint("window")), "windows")

    pairs = _blocks(near.select("doc_id", "start", "size", "window_print"), "window_print").join(
        _blocks(items.select("item_id", "size", "print"), "print"), ["size", "block", "bits"])
    pairs = pairs.where(F.bit_count(F.col("window_print").bitwiseXOR(F.col("print"))) <= _RADIUS)
    pairs = pairs.select("doc_id", "start", "size", "item_id").distinct()
    pairs = pairs.join(near.dropDuplicates(["doc_id", "start", "size", "window"]), ["doc_id", "start", "size"])
    pairs = pairs.join(items.select("item_id", "shingles"), "item_id")
    scored = pairs.withColumn("similarity", _similarity(F.col("window"), F.col("shingles")))
    best = scored.where(F.col("similarity") >= min_similarity).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("before"), "size")).alias("best"))
    return best.select("doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("start_word"),
                       (F.col("best.size") + SHINGLE_WORDS - 1).alias("n_words"))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _NO_WORD), lambda word: word != "")


def _shingles(words: Column) -> Column:
    """Hashes of all five-word sequences, in order; none for fewer words."""
    def hashes(words: Column) -> Column:
        last = F.size(words) - SHINGLE_WORDS + 1
        places = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda k: F.xxhash64(F.slice(words, k, F.lit(SHINGLE_WORDS))))

    # as the variable of a function, the words are split once and not for every place
    return F.get(F.transform(F.array(words), hashes), F.lit(0))


def _fingerprint(shingles: str) -> Column:
    """63 bits: whether most shingles, counted as often as they occur, have the bit set."""
    def bit(k: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda n, s: n + F.getbit(s, k).cast("int"))
        return F.when(2 * ones > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("long"), k)).otherwise(F.lit(0).cast("long"))

    places = F.array(*[F.lit(k) for k in range(_BLOCKS * _BLOCK_BITS)])
    return F.aggregate(F.transform(places, bit), F.lit(0).cast("long"), lambda all_bits, one: all_bits.bitwiseOR(one))


def _blocks(prints: DataFrame, column: str) -> DataFrame:
    """One row for each block of a fingerprint."""
    cut = [F.struct(F.lit(k).alias("block"), F.shiftright(column, k * _BLOCK_BITS).bitwiseAND(
        F.lit((1 << _BLOCK_BITS) - 1)).alias("bits")) for k in range(_BLOCKS)]
    return prints.select("*", F.inline(F.array(*cut)))


def _similarity(one: Column, other: Column) -> Column:
    def count(shingles: Column, shingle: Column) -> Column:
        return F.size(F.filter(shingles, lambda s: s == shingle))

    def common(shingle: Column) -> Column:
        return F.least(count(one, shingle), count(other, shingle))

    both = F.aggregate(F.array_intersect(one, other), F.lit(0), lambda n, s: n + common(s))
    return both / (F.size(one) + F.size(other) - both)
