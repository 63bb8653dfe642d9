"""The corpus pipeline, stage by stage, on made-up documents with copies, toxic texts and benchmark items."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=60, words=400):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('bcdfglmnprst')}{rng.choice('aeiou')}{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="pipeline-")
    item = prose(1, 20)
    texts = {k: f"{prose(100 + k)}\n{prose(200 + k)}" for k in range(60)}
    texts |= {1000 + k: prose(1000 + k, 30) for k in range(300)}
    texts |= {100 + k: texts[k] for k in range(5)}  # exact copies
    changed = texts[10].split(" ")
    changed[3] = changed[70] = "other"
    texts |= {110: " ".join(changed), 120: f"{prose(3)} {item} {prose(4)}", 130: "", 131: None, 132: "two words",
              133: " \n\t\n", 134: "long " * 50_000}
    texts |= {200 + k: f"{prose(300 + k, 20)} nasty vile scum {prose(400 + k, 20)}" for k in range(30)}  # made-up toxic texts
    docs = [(k, text, "en", "web", None if text is None else len(text)) for k, text in texts.items()]
    labels = [(k, 1, int(200 <= k < 230)) for k in texts if k < 50 or k >= 200]
    tables = {"documents": (docs, COLUMNS), "labels": (labels, "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, item), (2, None)], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_each_stage_drops_what_it_should(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    before = {r.doc_id: r.text for r in docs.collect()}
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, folder), "test-stage")
        assert kept.columns == docs.columns
        gone[name] = {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()}
        docs = kept
    assert gone["toxicity"] <= set(range(200, 230)) and len(gone["toxicity"]) >= 27
    assert gone["line dedup"] == {100, 101, 102, 103, 104}  # nothing was left of them
    assert gone["decontamination"] == {120}
    left = {r.doc_id: r for r in docs.collect()}
    assert set(range(60)) <= set(left) and {130, 131, 132, 133, 134} <= set(left)
    assert all(left[k].text == before[k] and left[k].n_chars == len(before[k]) for k in range(60))


def test_line_dedup_needs_one_python_worker_for_each_task(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, folder)
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_near_copies_leave_one_document_of_each_group(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, folder).collect()}
    assert {r.doc_id for r in docs.collect()} - kept == {100, 101, 102, 103, 104, 110}


def test_whole_run_packs_every_kept_document(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in packed}
    assert set(range(60)) <= ids and not ids & {100, 101, 102, 103, 104, 120}
    assert all(r.length > 0 for r in packed)
