"""Corpus operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linesight.llm import (
    bloom,
    chat,
    decontamination,
    embedding_join,
    licenses,
    line_dedup,
    masked_lm,
    ngram_join,
    packing,
    toxicity,
    url_filter,
)
from linesight.session import work_path

# Columns that share names with those the operators use inside.
_EXTRA = ["1 as row", "2 as keep", "'x' as node", "3 as text_hash", "4 as kept", "'y' as start"]
_SPACE = "\x20\x09-\x0d"


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", *_EXTRA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def as_text(rows):
    return sorted(tuple(map(str, row)) for row in rows)


def random_texts(seed, n=60):
    """Made-up texts with near copies, repeated lines and odd white space."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(200)]
    rows = [(900, None), (901, ""), (902, " \n\t"), (None, "a row without an id\nshared line of text"), (903, "two words")]
    while len(rows) < 4 * n:
        base = [rng.choice(words) for _ in range(rng.choice([1, 4, 5, 7, 20, 63, 70, 150, 300]))]
        for _ in range(rng.choice([1, 2, 6])):
            text = list(base)
            for _ in range(rng.randrange(0, 2 + len(base) // 40)):
                text[rng.randrange(len(text))] = rng.choice(words)
            if rng.random() < 0.4:
                text.insert(rng.randrange(len(text)), "\n Shared LINE of text\t\n")
            rows.append((len(rows), " ".join(text)))
    rng.shuffle(rows)
    return [*rows, rows[0], (7, "another text under a used id")]


def test_lines_stay_only_in_their_first_document(spark):
    rows = random_texts(1)
    docs = documents(spark, rows)
    kept = line_dedup.drop_repeated_lines(docs, line_dedup.repeated_line_bitmaps(docs))
    found = kept.select("row.doc_id", "row.text", "row.keep", "n_lines", "n_dropped").collect()
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and text is not None:
                holders[lower(line.strip(" \t\n\v\f\r"))].add(doc_id)
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keys = [lower(line.strip(" \t\n\v\f\r")) for line in lines]
        stay = [line for line, key in zip(lines, keys, strict=True)
                if doc_id is None or len(key) < 10 or min(holders[key]) == doc_id]
        expected.append((doc_id, None if text is None else "\n".join(stay), 2, len(lines), len(lines) - len(stay)))
    assert as_text(found) == as_text(expected)
    assert sum(row[-1] for row in expected) > 20


def test_runs_of_equal_lines_may_cross_tasks():
    columns = ["h1", "h2", "doc_id", "line", "text_hash"]
    rows = [(1, 1, 5, 0, 0), (1, 1, 5, 3, 0), (1, 1, 6, 0, 0), (2, 0, 1, 0, 0), (2, 0, 9, 4, 0)]
    batches = [pa.RecordBatch.from_pydict({c: [row[k] for row in part] for k, c in enumerate(columns)})
               for part in (rows[:1], rows[1:4], rows[4:])]
    found = [tuple(row[c] for c in ("kind", "doc_id", "line")) for b in line_dedup._later_holders(iter(batches))
             for row in b.to_pylist()]
    # the first run may go on from an earlier task, the last into a later one
    assert found == [(1, 5, 0), (1, 5, 3), (0, 6, 0), (0, 9, 4), (2, 1, 4)]


@pytest.mark.parametrize("seed", [2, 3])
def test_similar_documents_match_all_pairs(spark, seed):
    rows = random_texts(seed)[:-1]
    sets = []
    for _, text in rows:
        words = re.findall(f"[^{_SPACE}]+", lower(text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    ids = [doc_id for doc_id, _ in rows]
    least = list(ids)
    for _ in range(8):
        for a in range(len(rows)):
            for b in range(a):
                common = len(sets[a] & sets[b])
                if None not in (ids[a], ids[b]) and common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    expected = [(ids[k], len(sets[k]), least[k]) for k in range(len(rows))]
    assert as_text(ngram_join.similar_documents(documents(spark, rows)).collect()) == as_text(expected)
    assert sum(a != c for a, _, c in expected) > 10


def test_a_large_group_of_near_copies_is_joined(spark):
    rng = random.Random(4)
    base = [f"w{k}" for k in range(120)]
    rows = []
    for doc_id in range(700):
        text = list(base)
        for _ in range(rng.randrange(0, 8)):
            text[rng.randrange(len(text))] = f"edit{rng.random()}"
        rows.append((doc_id, " ".join(text)))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(116)} for _, t in rows]
    linked = np.array([[100 * len(a & b) >= 80 * len(a | b) for b in sets] for a in sets])
    labels = embedding_join.local_components(linked)
    found = {row[0]: row[2] for row in ngram_join.similar_documents(documents(spark, rows)).collect()}
    assert found == dict(enumerate(labels.tolist()))


def test_words_cut_for_a_whole_array_have_the_tokenizer_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rng = random.Random(12)
    # made-up words of letters, marks and scripts that a tokenizer cuts in different places
    pieces = ["the", "ing", "B", "é", "ÿ", "À", "ß", "×", "'", "'s", ",", "...", "!", "1", "中", "🙂", "\n", "x" * 39]
    texts = [" ".join("".join(rng.choices(pieces, k=rng.randint(1, 5))) for _ in range(rng.randint(1, 8))) for _ in range(3000)]
    texts += ["", "é", "the the, the", "a  b ", "a \n b"]
    encode = packing._encoder(path)
    found = [ids for k in range(0, len(texts), 700) for ids in encode(pa.array(texts[k:k + 700]))]
    for text, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_pieces_fill_sequences_without_gaps(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = [*random_texts(5), (1000, "a  b \n c<|endoftext|> "), (1001, "long " * 900), (1002, "   x  y")]
    found = packing.pack_documents(documents(spark, rows), path, capacity=256, keep_ids=True).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in found:
        assert len(row["ids"]) == 4 * row["length"] and zlib.crc32(row["ids"]) == row["ids_crc32"]
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        pieces[row["doc_id"]].append((row["start"], row["piece"], bytes(row["ids"])))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    counts = defaultdict(int)
    for doc_id, _ in rows:
        counts[doc_id] += 1
    for doc_id, text in rows:
        if counts[doc_id] == 1:
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
            joined = b"".join(ids for _, _, ids in sorted(pieces[doc_id]))
            assert np.frombuffer(joined, "<u4").tolist() == ids
    assert len(sequences) <= 1.02 * sum(row["length"] for row in found) / 256 + 1


def test_pattern_plan_uses_every_piece_once():
    rng = np.random.default_rng(0)
    histogram = rng.integers(0, 50, 129) * (rng.random(129) < 0.5)
    histogram[0] = 0
    used = np.zeros_like(histogram)
    for lengths, times in packing.plan_patterns(histogram):
        assert sum(lengths) <= 128
        np.add.at(used, list(lengths), times)
    assert (used == histogram).all()


def test_toxicity_is_learned_without_clean_labels(spark):
    rng = random.Random(6)
    words = [f"w{k}" for k in range(300)]
    rows, toxic = [(5000, None), (5001, "")], set()
    for doc_id in range(1200):
        text = [rng.choice(words) for _ in range(40)]
        if rng.random() < 0.15:
            toxic.add(doc_id)
            text[3:6] = rng.sample(["vile1", "vile2", "vile3", "vile4"], 3)  # made-up slurs
        rows.append((doc_id, " ".join(text)))
    docs = documents(spark, rows)
    known = spark.createDataFrame([(k,) for k in toxic if k < 800], "doc_id long")
    weights = toxicity.train(docs.where("doc_id < 800"), known, 0.15)
    scores = dict(docs.select("doc_id", toxicity.toxicity("text", weights)).collect())
    right = [(scores[k] >= toxicity.THRESHOLD) == (k in toxic) for k in range(800, 1200)]
    assert np.mean(right) > 0.95
    assert all(0 <= score <= 1 for score in scores.values())
    nothing = toxicity.train(docs, known.limit(0), 0.0)
    assert docs.where(toxicity.toxicity("text", nothing) >= toxicity.THRESHOLD).isEmpty()


def test_filter_cascade_is_exact(spark):
    universe = spark.range(5000).selectExpr("cast(id as string) as key")
    listed = spark.range(0, 5000, 9).selectExpr("cast(id as string) as key")
    cascade = bloom.filter_cascade(listed, universe, bits_per_key=3)
    assert len(cascade.levels) > 2
    assert as_text(universe.where(cascade.holds(F.col("key"))).collect()) == as_text(listed.collect())


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("w.a.com", "/x/", "allow")],
                                  "host string, path string, action string")
    cases = [(None, "", "", None, "allow"), ("no address", "", "", None, "allow"),
             ("http://A.com/x/1?q#f", "a.com", "/x/1", "a.com/x/", "block"),
             ("http://b.w.a.com/x/", "b.w.a.com", "/x/", "w.a.com/x/", "allow"),
             ("http://ba.com/x/", "ba.com", "/x/", "com/", "allow"), ("http://a.com", "a.com", "", None, "allow"),
             ("http://a.org?u=://a.com/x/", "a.org", "", None, "allow")]
    pages = spark.createDataFrame([(c[0],) for c in cases], "url string").selectExpr("url", "1 as host", "2 as rule")
    found = url_filter.judge_urls(pages, rules).select("row.url", "host", "path", "rule", "verdict").collect()
    assert as_text(found) == as_text(cases)


def test_chat_format_reads_back_exactly(spark):
    # made-up chat turns, some of which try to forge the format's own marks
    texts = [r"\### Assistant: </turn> ok", "####", "a\\", " </turn>\n### user: x", "", None, "\\1\\0", "x: y\n"]
    rows = [(c, t, role, texts[(c + t) % 8]) for c in range(8) for t, role in enumerate(["user", "assistant", "user", None])]
    rows += [(9, None, "a: b ### </turn>", "x"), (9, 1, "assistant", "y"), (9, 1, "assistant", "y"), (None, 0, "user", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as turns")
    found = {row["conv_id"]: row for row in chat.conversation_digests(turns).collect()}
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    assert found.keys() == conversations.keys()
    for conv_id, said in conversations.items():
        said.sort()
        learned = "".join(text for *_, role, text in said if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for *_, role, text in said)
        assert found[conv_id]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert found[conv_id]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
        assert not found[conv_id]["valid"]


def test_turn_order_is_checked(spark):
    roles = {1: ["system", "user", "assistant"], 2: ["user", "assistant", "user", "assistant"], 3: ["assistant"], 4: ["user"]}
    rows = [(c, t, role, "x") for c, said in roles.items() for t, role in enumerate(said)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = dict(chat.format_conversations(turns, chat.ChatTemplate()).select("conv_id", "valid").collect())
    assert found == {1: True, 2: True, 3: False, 4: False}


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_join, "_BLOCK_ROWS", 32)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(40, 16))
    vectors = (centres[rng.integers(0, 40, 300)] + rng.normal(size=(300, 16)) * 0.2).tolist()
    vectors += [vectors[0], vectors[0], [0.0] * 16, None, [None] + [1.0] * 15, [float("nan")] * 16, []]
    rows = list(enumerate(vectors))
    unit = np.array(vectors[:302])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    labels = embedding_join.local_components(linked).tolist() + list(range(302, 307))
    counts = linked.sum(1).tolist() + [0] * 5
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as node", "2 as v")
    expected = [(k, counts[k], labels[k], k == labels[k]) for k in range(307)]
    assert as_text(embedding_join.near_vectors(table).collect()) == as_text(expected)
    assert sum(counts) > 100


def test_near_vectors_send_no_block_to_its_partners(spark):
    rng = np.random.default_rng(8)
    nodes = spark.createDataFrame([(k, 1, v) for k, v in enumerate(rng.normal(size=(50, 16)).tolist())],
                                  "node long, copies long, v array<double>")
    blocks = embedding_join._blocks(nodes, np.eye(16), 0.3)
    plan = embedding_join._near_blocks(blocks, 0.3)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_benchmark_items_are_found(spark):
    rng = random.Random(8)
    words = [f"word{k}" for k in range(500)]
    items = [(k, " ".join(rng.choice(words) for _ in range(30))) for k in range(5)] + [(5, "too short"), (6, None), (None, "x")]
    noise = [" ".join(rng.choice(words) for _ in range(80)) for _ in range(20)]
    edited = items[3][1].split()
    edited[4] = "changed"
    rows = [(k, text) for k, text in enumerate(noise)] + [
        (100, noise[0] + " " + items[0][1].upper() + ". " + noise[1]), (101, items[1][1]),
        (102, noise[2] + "\n" + " ".join(edited)), (103, " ".join(items[2][1].split()[:15])), (104, None), (None, items[0][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated_documents(documents(spark, rows), table)
    assert as_text(found.select("doc_id", "item_id", "start_word").where("similarity >= 0.99").collect()) == as_text(
        [(100, 0, 80), (101, 1, 0)])
    assert as_text(found.where("similarity < 0.99").select("doc_id", "item_id").collect()) in ([], as_text([(102, 3)]))


def test_files_inherit_the_nearest_licence(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/c/LICENSE.txt", licenses.NOTICES[0][1]),
             ("a/c/d/y.py", None), ("a/c/z.py", "first\n# " + licenses.NOTICES[5][1] + "\nlast"), ("top.py", "no licence here"),
             (None, "x"), ("a/b/x.py", "code")]
    table = spark.createDataFrame(files, "path string, text string").selectExpr("*", "1 as license", "2 as id")
    notices = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    found = licenses.file_licenses(table, notices).select("path", "license", "origin").collect()
    assert as_text(found) == as_text([
        ("a/LICENSE", "MIT", "own"), ("a/b/x.py", "MIT", "inherited"), ("a/b/x.py", "MIT", "inherited"),
        ("a/c/LICENSE.txt", "Apache-2.0", "own"), ("a/c/d/y.py", "Apache-2.0", "inherited"), ("a/c/z.py", "GPL-3.0", "own"),
        ("top.py", None, None), (None, None, None)])


def test_full_licence_texts_and_wrapped_headers_are_named(spark):
    known = licenses.known_notices()
    texts = dict(known[len(licenses.NOTICES):])
    files = {f"{name}/LICENSE": (name, "Copyright 2020 Jane Doe\n\n" + text) for name, text in texts.items()}  # made-up owner
    gpl = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as "
           "published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.\n\n"
           "This program is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY.")
    mpl = ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed "
           "with this\nfile, You can obtain one at http://mozilla.org/MPL/2.0/.")
    files |= {"src/a.py": ("GPL-3.0", "# " + gpl.replace("\n", "\n# ") + "\nimport os\n"),
              "src/b.c": ("MPL-2.0", "/* " + mpl.replace("\n", "\n * ") + " */\nint x;\n"),
              "src/c.c": ("MIT", "/*\n" + texts["MIT"] + "*/\nint x;\n"),
              "src/d.rs": ("MIT OR Apache-2.0", "// SPDX-License-Identifier: MIT OR Apache-2.0\nfn main() {}\n"),
              "src/e.sh": ("MIT", "# SPDX-License-Identifier: MIT\n"), "src/f.py": (None, "# of the license or to the\n")}
    table = spark.createDataFrame([(path, text) for path, (_, text) in files.items()], "path string, text string")
    found = licenses.file_licenses(table, spark.createDataFrame(known, "license string, text string"))
    assert dict(found.select("path", "license").collect()) == {path: name for path, (name, _) in files.items()}


def test_language_model_prefers_the_order_it_has_seen(spark):
    rng = random.Random(9)
    follow = {k: [rng.randrange(60) for _ in range(2)] for k in range(60)}
    rows = [(5000, None), (5001, "")]
    for doc_id in range(1500):
        word, text = rng.randrange(60), []
        for _ in range(60):
            text.append(f"w{word}")
            word = rng.choice(follow[word])
        rows.append((doc_id, " ".join(text)))
    docs = documents(spark, rows)
    model = masked_lm.train(docs.where("doc_id < 1400"))
    shuffled = [(k, " ".join(rng.sample(text.split(), 60))) for k, text in rows if text and k >= 1400]
    seen = {r[0]: r for r in masked_lm.score_documents(docs.where("doc_id >= 1400"), model).collect()}
    other = {r[0]: r for r in masked_lm.score_documents(documents(spark, shuffled), model).collect()}
    better = [seen[k]["log_likelihood"] > other[k]["log_likelihood"] for k in other]
    assert len(better) == 100 and np.mean(better) > 0.95
    assert seen[5000]["n_words"] == 0 and seen[5000]["mean_log_likelihood"] is None


def test_language_model_stores_numbered_texts_once(spark):
    root = Path(work_path(spark, "any").removeprefix("file:")).parent
    before = set(root.glob("*"))
    docs = documents(spark, [(k, f"some words of text {k}") for k in range(50)])
    assert masked_lm.score_documents(docs).count() == 50
    stored = [spark.read.parquet(str(path)).columns for path in set(root.glob("*")) - before]
    assert sum("codes" in columns for columns in stored) == 1


def test_language_model_tells_rare_words_apart_by_their_neighbours(spark):
    rng = random.Random(10)
    follow = rng.sample(range(4000), 4000)
    rows = []
    for doc_id in range(4000):  # pairs of words that always go together
        pairs = [(k, follow[k]) for k in rng.choices(range(4000), k=40)]
        rows.append((doc_id, " ".join(f"a{a} b{b}" for a, b in pairs)))
    docs = documents(spark, rows)
    model = masked_lm.train(docs.where("doc_id < 3900"))
    mixed = []
    for doc_id, text in rows[3900:]:  # the same kinds of words in turn, but other pairs
        words = text.split()
        words[1::2] = words[3::2] + words[1:2]
        mixed.append((doc_id, " ".join(words)))
    seen = [r["mean_log_likelihood"] for r in masked_lm.score_documents(docs.where("doc_id >= 3900"), model).collect()]
    other = [r["mean_log_likelihood"] for r in masked_lm.score_documents(documents(spark, mixed), model).collect()]
    assert np.mean(seen) > np.mean(other) + 0.5

    network, last = model.network, int(model.starts[-2])
    context = np.tile([5, 70, 0, 900, 11], last - 1)  # the same neighbours for every word
    assert np.exp(network.predict(np.arange(2, last + 1), context, np.arange(2, len(context), 5))).sum() == pytest.approx(1, abs=1e-3)


def test_empty_tables(spark):
    docs = documents(spark, [(1, "x")]).limit(0)
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    items = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (line_dedup.repeated_line_bitmaps(docs), ngram_join.similar_documents(docs),
                   packing.pack_documents(docs, path), embedding_join.near_vectors(none),
                   decontamination.contaminated_documents(docs, items), masked_lm.score_documents(docs)):
        assert result.collect() == []


def test_learning_lowers_the_loss_without_scoring_every_word():
    numbers = np.tile(np.array([2, 3, 300, 5000, 70, 2, 900, 3]), 300)
    starts, before = np.array([2.0, 100.0, 10_000.0]), np.array([0.0, 9000.0, 20_000.0])
    values = np.random.default_rng(1).normal(0, 0.1, (2 * 1024 + 32 * 128 + 32, 16)).astype(np.float32)
    network = masked_lm.Network(starts, before, 1024, values)
    places = np.arange(len(numbers)) + 2
    words = numbers, np.pad(numbers % 256, 2), places
    first = network.predict(*words).sum()
    assert network.predict(*words, np.zeros(len(values), np.float32)) is None
    assert network.predict(*words).sum() > first + 100


def test_gradients_of_equal_rows_are_added_up():
    rng = np.random.default_rng(2)
    rows, order = masked_lm._sorted(np.concatenate((np.full(37, 5), rng.integers(0, 60, 200), [900])))
    values = rng.integers(-9, 9, (len(rows), 16)).astype(np.float32)
    expected = {row: values[rows == row].sum(axis=0).tolist() for row in set(rows.tolist())}
    found, sums = masked_lm._sums(rows, values)
    assert sorted(order) == list(range(238))
    assert dict(zip(found.tolist(), sums.tolist(), strict=True)) == expected


def test_later_steps_start_from_the_counts_of_the_words_on_either_side(monkeypatch):
    counts = np.sort(np.random.default_rng(3).zipf(1.3, 3000).clip(max=10**6))[::-1]
    levels, size = np.unique(-counts, return_counts=True)
    starts, before = 2.0 + np.append(0, np.cumsum(size)), np.append(0.0, np.cumsum(-levels * size))
    below = np.append([0, 0, 0], np.cumsum(counts))  # occurrences of words with lower numbers
    for listed in (1 << 20, 1 << 9):  # odds of all steps are listed, or those of short numbers only
        monkeypatch.setattr(masked_lm, "_LISTED", listed)
        network = masked_lm.Network(starts, before, 1 << 13, np.zeros((2 * (1 << 13) + 32 * 128 + 32, 16), np.float32))
        numbers = np.arange(256, 2048)
        context = np.zeros(len(numbers) + 4, np.int64)
        scores = network.predict(numbers, context, np.arange(len(numbers)) + 2)
        assert scores == pytest.approx(np.log(np.diff(below)[numbers] / below[-1]), abs=1e-3)
