"""Find documents whose sets of word shingles overlap by a Jaccard similarity of 0.8 or more.

Each set is XOR-folded into a sketch: its shingles are dealt over a number of
64-bit words, and each word is the XOR of its shingles. A shingle that only
one of two sets holds changes at most one word, so the number of differing
words is a lower bound of the symmetric difference. Similar sets differ in at
most a quarter of their size, so by the pigeonhole principle they agree in
many words. The number of words depends on the size band of the set, and
sets near the upper edge of a band are sketched for the next one as well.

Only some sketch words of each document need to be looked up at first. Words
held by no other document are dropped at once, and a document that shares
fewer words than a partner would have to share is done. The few that are left
go through the same test with all their sketch words.

What remains is verified on whole shingle sets. Each sketch word has a hub, the
most widely shared set that holds it. Each set is first compared with the
greatest hub it meets, which joins a large group of near copies with one
comparison for each. Sets that are still apart are compared one by one where
they share a word that few sets hold, and in blocks within each hub's group
where many do, so no list of all pairs of a group is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linesight.llm.components import connected_components, local_components
from linesight.llm.storage import small_ids, stored
from linesight.llm.word_hashes import mix, shingles

SHINGLE_WORDS = 5
_FIRST_BAND = 64  # below this size every shingle has a sketch word of its own
_BAND_FACTOR = 4
_SHINGLES_PER_WORD = 0.75  # at a band's lower edge; four times that at its upper edge
_BLOCK_SETS = 200
_FEW_HOLDERS = 8  # sets that share a sketch word with so few others are compared one by one
_SKETCH = "doc_id long, n_shingles long, node long, need int, keys array<long>"


def similar_documents(docs: DataFrame) -> DataFrame:
    """Every row's shingle count and group: (doc_id, n_shingles, component_id).

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored.
    Words are runs without ASCII white space, A-Z lower-cased. A text of fewer
    than five words is one shingle; one without words (or null) has none and
    is linked with nothing. Two documents are linked when 100 times the common
    shingles are at least 80 times the united ones. ``component_id`` is the
    smallest doc_id that links reach, the row's own if it has no links. Rows
    without a doc_id keep a null one and take no part.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(texts.mapInArrow(_sketches, _SKETCH), "sketches")
    linked = sketches.where("node is not null and doc_id is not null")
    # equal sets are one node, so copies cost one row per task from here on
    nodes = stored(linked.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("need").alias("need")), "sets")

    suspects = _shared_keys(linked, "sketch-words").select("node").distinct().join(nodes, "node")
    suspects = stored(suspects.select("node", "doc_id"), "suspects")
    found = texts.join(small_ids(suspects.select("doc_id").distinct()), "doc_id", "left_semi")
    found = found.mapInArrow(_whole_sketches, "node long, need int, keys array<long>, shingles binary")
    found = found.join(suspects.select("node"), "node", "left_semi")
    sets = stored(found.dropDuplicates(["node"]), "shingle-sets")
    links = _links(stored(_rarest(_shared_keys(sets, "whole-sketches")), "open-sketch-words"), sets)
    groups = connected_components(links)
    labels = groups.join(nodes, "node").select("node", "component", "doc_id")
    least = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    renamed = labels.join(least, "component").select("node", "component_id")
    named = nodes.join(renamed, "node", "left").select(
        "node", F.coalesce("component_id", "doc_id").alias("component_id"))
    rows = sketches.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("node")).alias("node"))
    return rows.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: set size, set digest, and the sketch words to look up.

    ``need`` is the least number of these words that a similar set shares.
    Copies of a set that this task has seen leave their words out.
    """
    seen = set()
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            sizes, nodes, needs, keys = [], [], [], []
            for found in shingles(part["text"], SHINGLE_WORDS):
                sizes.append(len(found))
                if not len(found):
                    nodes.append(None)
                    needs.append(None)
                    keys.append(None)
                    continue
                node = _digest(found)
                need, words = _sketch_words(found)
                nodes.append(node)
                needs.append(need)
                keys.append(None if node in seen else words.view(np.int64))
                seen.add(node)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(needs, pa.int32()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "node", "need", "keys"])


def _whole_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document with words: set digest, all its sketch words, and the set itself."""
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            sets = [found for found in shingles(batch["text"].slice(at, 512), SHINGLE_WORDS) if len(found)]
            needs, keys = zip(*(_sketch_words(found, whole=True) for found in sets), strict=True) if sets else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array([_digest(found) for found in sets], pa.int64()), pa.array(needs, pa.int32()),
                 pa.array([words.view(np.int64) for words in keys], pa.list_(pa.int64())),
                 pa.array([found.tobytes() for found in sets], pa.binary())],
                ["node", "need", "keys", "shingles"])


def _digest(found: np.ndarray) -> int:
    total = mix(found ^ np.uint64(0xA5A5F00D)).sum(dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(found))]))[0].astype(np.int64))


def _sketch_words(found: np.ndarray, whole: bool = False) -> tuple[int, np.ndarray]:
    """The sketch words of a sorted shingle set, and how many a similar set must share.

    Of h sketch words, a similar set lacks at most n // 4 (n shingles). So both
    share at least one of their first n // 4 + 1 words in any common order,
    and at least 1 + m of the first n // 4 + 1 + m; of all ``whole`` h words,
    at least h - n // 4.
    """
    n = len(found)
    band, edge = 0, _FIRST_BAND
    while n >= edge:
        band, edge = band + 1, edge * _BAND_FACTOR
    needs, keys = [], []
    for k in (band, band + 1)[:1 + (5 * n >= 4 * edge)]:
        if k:
            n_words = int(_FIRST_BAND * _BAND_FACTOR ** (k - 1) / _SHINGLES_PER_WORD)
            word = ((found >> np.uint64(32)) * np.uint64(n_words)) >> np.uint64(32)
            begins = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            words = mix(np.bitwise_xor.reduceat(found, begins) + word[begins] + np.uint64(k << 40))
        else:
            words = mix(found)
        words.sort()
        spare = max(1, len(words) - n // 4)
        if whole:
            keys.append(words)
            needs.append(spare)
            continue
        spare = min(spare, 1 + n // 12)
        keys.append(words[:n // 4 + spare])
        # a partner may be a fifth smaller and look up fewer spare words
        needs.append(min(spare, 1 + (n - n // 5 - 1) // 12))
    return min(needs), np.concatenate(keys)


def _shared_keys(sketches: DataFrame, purpose: str) -> DataFrame:
    """Sketch words with more than one holder, of sets that share enough of them.

    Returns (key, node, n_keys, need): the set's number of shared words and
    the number that a similar set shares at least.
    """
    of_key = Window.partitionBy("key")
    rows = sketches.where("keys is not null").select(F.explode("keys").alias("key"), "node")
    shared = rows.select("key", "node", F.min("node").over(of_key).alias("lo"), F.max("node").over(of_key).alias("hi"))
    shared = stored(shared.where("lo <> hi").select("key", "node").distinct(), purpose)
    needs = sketches.groupBy("node").agg(F.max("need").alias("need"))
    counts = shared.groupBy("node").agg(F.count(F.lit(1)).alias("n_keys"))
    return shared.join(counts.join(needs, "node").where("n_keys >= need"), "node")


def _rarest(shared: DataFrame) -> DataFrame:
    """The rarest sketch words through which each set must meet any similar one: (key, node, n_nodes)."""
    sized = shared.join(shared.groupBy("key").agg(F.count(F.lit(1)).alias("n_nodes")), "key").where("n_nodes > 1")
    # words that lost their other holders still count among the n_keys, as the rarest
    of_node = Window.partitionBy("node")
    lost = F.col("n_keys") - F.count(F.lit(1)).over(of_node)
    rank = F.row_number().over(of_node.orderBy("n_nodes", "key")) + lost
    return sized.withColumn("rank", rank).where("rank <= n_keys - need + 1").select("key", "node", "n_nodes")


def _links(keys: DataFrame, sets: DataFrame) -> DataFrame:
    """Verified links that connect all similar sets which share a key: (a, b)."""
    sets = sets.select("node", "shingles")
    weight = keys.groupBy("node").agg(F.sum("n_nodes").alias("weight"))
    heaviest = keys.join(weight, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("hub"))
    met = keys.join(heaviest, "key").groupBy("node", "hub").agg(F.max("n_nodes").alias("n_nodes"))
    met = stored(met, "met-hubs")
    hubs = met.groupBy("node").agg(F.max("hub").alias("hub"))
    links = _verified(hubs.select("node", F.col("hub.node").alias("other")), sets)
    groups = met.select("node").distinct().join(connected_components(links), "node", "left")
    groups = stored(groups.select("node", F.coalesce("component", "node").alias("component")), "groups")

    common = met.where(F.col("n_nodes") > _FEW_HOLDERS).select("node", F.col("hub.node").alias("hub"))
    links = links.unionByName(_within_hubs(common, groups, sets))

    one = keys.where(F.col("n_nodes") <= _FEW_HOLDERS).select("key", "node").join(groups, "node")
    other = one.select("key", *[F.col(c).alias(f"other_{c}") for c in ("node", "component")])
    apart = one.join(other, "key").where("node < other_node and component <> other_component")
    return links.unionByName(_verified(apart.select("node", F.col("other_node").alias("other")), sets))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The similar ones among pairs of sets."""
    pairs = pairs.where("node <> other").select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return stored(both.where(F.arrow_udf(_similar, "boolean")("set_a", "set_b")).select("a", "b"), "links")


def _within_hubs(met: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links among the sets that met a hub and are not yet joined to it.

    They are dealt into blocks, and so are the sets that are joined; every
    block of the former meets every block. Joined sets need no comparison
    with each other.
    """
    at_hub = groups.select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
    joined = (F.col("component") == F.col("hub_component")).alias("joined")
    members = met.join(groups, "node").join(at_hub, "hub").select("node", "hub", joined)
    sizes = members.groupBy("hub").agg(
        F.ceil(F.count_if("joined") / _BLOCK_SETS).alias("n_joined"),
        F.ceil(F.count_if(~F.col("joined")) / _BLOCK_SETS).alias("n_apart"))
    members = members.join(sizes.where("n_apart > 0"), "hub")
    # blocks 0 .. n_apart - 1 hold the sets apart, the others the joined ones
    block = F.when(F.col("joined"), F.col("n_apart") + F.pmod(F.xxhash64("node"), "n_joined")).otherwise(
        F.pmod(F.xxhash64("node"), "n_apart"))
    members = members.withColumn("block", block)
    every = F.sequence(F.lit(0).cast("long"), F.col("n_apart") + F.col("n_joined") - 1)
    partners = F.when(F.col("joined"), F.sequence(F.lit(0).cast("long"), F.col("n_apart") - 1)).otherwise(every)
    met = members.select("node", "hub", "block", F.explode(partners).alias("partner"))
    met = met.select("node", "hub", F.least("block", "partner").alias("x"), F.greatest("block", "partner").alias("y"))
    found = met.join(sets, "node").groupBy("hub", "x", "y").applyInArrow(_block_links, "a long, b long")
    return stored(found, "block-links")


def _block_links(block: pa.Table) -> pa.Table:
    """Links that span the groups of similar sets in one block."""
    nodes = block["node"].to_numpy()
    found = [np.frombuffer(s, np.uint64) for s in block["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in found])
    rows = np.repeat(np.arange(len(found)), sizes)
    values, column, holders = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    shared = holders > 1
    rows, column = rows[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    common = np.zeros((len(found), len(found)), np.float32)
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    for at in range(0, int(shared.sum()), 4096):
        lo, hi = np.searchsorted(column, (at, at + 4096))
        held = np.zeros((len(found), 4096), np.float32)
        held[rows[lo:hi], column[lo:hi] - at] = 1
        common += held @ held.T
    common = common.astype(np.int64)
    labels = local_components(100 * common >= 80 * (sizes[:, None] + sizes[None, :] - common))
    joined = np.flatnonzero(labels != np.arange(len(labels)))
    return pa.table({"a": pa.array(nodes[joined]), "b": pa.array(nodes[labels[joined]])})


def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(left, right, strict=True):
        a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
        common = 0
        if 100 * min(len(a), len(b)) >= 80 * max(len(a), len(b)):
            both = np.sort(np.concatenate((a, b)))
            common = int((both[1:] == both[:-1]).sum())
        out.append(100 * common >= 80 * (len(a) + len(b) - common))
    return pa.array(out, pa.bool_())
