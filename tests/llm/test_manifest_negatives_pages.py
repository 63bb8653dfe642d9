"""Row proofs, hard negatives and page texts against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linesight.llm import hard_negatives, main_text, merkle
from linesight.llm.page_examples import labelled_pages

# Columns that share names with those the operators use inside.
_EXTRA = ["1 as row", "2 as size", "'x' as tree", "3 as place", "4 as score", "'y' as v"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# ---------------------------------------------------------------- manifest

def paths_of(digests):
    """The root, and for each leaf the digests before and after it on every level."""
    paths, own = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for path, i in zip(paths, own, strict=True):
            run = i // 2 * 2
            path.append(("".join(digests[run:i]), "".join(digests[i + 1:run + 2])))
        own = [i // 2 for i in own]
        digests = [sha("".join(digests[i:i + 2])) for i in range(0, len(digests), 2)]
    return digests[0], paths


def expected_proofs(rows):
    groups = defaultdict(list)
    for place, group, text in rows:
        fields = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (place, text))
        groups[group].append((place is not None, place or 0, sha(fields)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [paths_of([leaf for *_, leaf in sorted(groups[name])]) for name in names]
    root, tops = paths_of([subroot for subroot, _ in trees])
    return sorted((leaf, subroot, root, tuple(path + top))
                  for name, (subroot, paths), top in zip(names, trees, tops, strict=True)
                  for (*_, leaf), path in zip(sorted(groups[name]), paths, strict=True))


def proven(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").selectExpr("*", *_EXTRA)
    return merkle.prove_rows(docs.withColumn("leaf", merkle.row_digest("doc_id", "text")), group="lang", order="doc_id", **options)


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_proofs_equal_a_tree_built_by_hand(spark, levels):
    rng = random.Random(levels)
    rows = [(k, rng.choice(["en", "en", "en", "de", "ü", None]), rng.choice(["", None, "a b", "long " * 20_000])) for k in range(37)]
    rows += [(100, "lone", "one row in its group"), (None, "en", "no id"), (5, "fr", "twice"), (5, "fr", "twice")]
    got = [(r.row.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in proven(spark, rows, levels=levels).collect()]
    assert sorted(got) == expected_proofs(rows)


def test_only_unchanged_rows_lead_to_the_root(spark):
    found = proven(spark, [(k, "en" if k % 3 else "de", f"text {k}") for k in range(20)])
    changed = F.when(F.col("row.doc_id") == 7, merkle.row_digest(F.col("row.doc_id"), F.lit("other"))).otherwise(F.col("row.leaf"))
    rows = found.select("row.doc_id", "root", merkle.folded_root(changed, "proof").alias("folded")).collect()
    assert [r.doc_id for r in rows if r.folded != r.root] == [7] and len(rows) == 20


def test_fields_cannot_be_moved_into_each_other(spark):
    pairs = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "abc"), ("", "abc")], "a string, b string")
    assert pairs.select(merkle.row_digest("a", "b")).distinct().count() == 4


def test_an_empty_table_has_no_proofs(spark):
    assert proven(spark, []).count() == 0


# ---------------------------------------------------------------- hard negatives

def expected_negatives(rows, scale=256):
    usable = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and None not in vector and np.isfinite(vector).all():
            row = (label, [int(np.floor(scale * x)) for x in vector])
            usable[vec_id] = min(row, usable.get(vec_id, row))
    found = set()
    for anchor, (label, vector) in usable.items():
        if anchor % 10:
            continue
        scores = {k: sum(a * b for a, b in zip(vector, v, strict=False)) for k, (_, v) in usable.items() if k != anchor}
        best = sorted(scores, key=lambda k: (-scores[k], k))
        for positive in [k for k in best if usable[k][0] == label][:5]:
            fit = [k for k in best if usable[k][0] != label and 30 * scores[positive] <= 100 * scores[k] <= 90 * scores[positive]]
            found |= {(anchor, positive, rank, k, scores[positive], scores[k]) for rank, k in enumerate(fit[:10], 1)}
    return found


def mined(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").selectExpr("*", *_EXTRA)
    found = [tuple(row) for row in hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("size", [1.0, 1e6])  # scores of the larger ones pass the whole numbers that floats can hold
def test_negatives_equal_brute_force(spark, size):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (3, 24))
    rows = [(k, k % 3, (size * (centres[k % 3] + rng.normal(0, 1, 24)) / 7).tolist()) for k in range(300)]
    rows += [(1000 + k, k % 2, rows[0][2]) for k in range(40)]  # ties with an anchor and with each other
    rows += [(2000, None, [1.0] * 24), (2010, 1, None), (2020, 1, [float("nan")] * 24), (2030, 1, [None] * 24),
             (None, 1, [1.0] * 24), (2040, 1, [0.0] * 24), (2050, 9, [1.0] * 24), (2060, 2, [size, size]), rows[10], rows[10]]
    mined_rows = [*rows, (2070, 1, [1e300] * 24)]  # too large to score
    expected = expected_negatives(rows)
    assert len(expected) > 500
    assert mined(spark, mined_rows) == expected


def test_no_negatives_without_rows(spark):
    assert mined(spark, []) == set()
    assert mined(spark, [(0, 1, [1.0])]) == set()


# ---------------------------------------------------------------- page texts

@pytest.fixture(scope="module")
def model():
    return main_text.train(labelled_pages())


def texts(spark, model, pages):
    rows = spark.createDataFrame([(k, page) for k, page in enumerate(pages)], "id long, html string").repartition(2)
    return [r.text for r in rows.select("id", main_text.main_text("html", model).alias("text")).orderBy("id").collect()]


def test_probabilities_equal_a_sum_over_all_states():
    """Messages must give what adding up all 2^n states of a small tree gives."""
    page = main_text._Page("<div>one<p>two</p></div><ul><li>three</li></ul>")
    rng = np.random.default_rng(0)
    looks = {look: k for k, look in enumerate(sorted({look for seen in page.looks() for look in seen}))}
    weights, pairs = rng.normal(0, 1, len(looks)), rng.normal(0, 1, (2, 2, 2))
    own = np.array([sum(weights[looks[look]] for look in seen) for seen in page.looks()])
    n = len(own)
    states = (np.arange(2**n)[:, None] >> np.arange(n)) & 1
    score = states @ own
    for child in range(1, n):
        score += pairs[int(page.texts[child] != ""), states[:, page.parents[child]], states[:, child]]
    share = np.exp(score) / np.exp(score).sum()
    found, expected_pairs = main_text._Forest([page], looks).infer(weights, pairs)
    assert np.allclose(found, share @ states)
    assert np.isclose(expected_pairs.sum(), n - 1)


def test_text_of_unseen_pages(model):
    pages = labelled_pages(200, seed=5)
    exact = 0
    for page in pages:
        parsed = main_text._Page(page)
        marked = "\n".join(text for text, mark in zip(parsed.texts, parsed.marks, strict=True) if text and mark)
        exact += main_text._main_texts([page], model) == [marked]
    assert exact >= 0.88 * len(pages)


def test_article_without_what_surrounds_it(spark, model):
    # made-up page with unclosed tags, references and a script that holds mark-up
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
      <nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>
      <div class="cookie-notice">We use cookies. <button>Fine</button></div><!-- <p>hidden</p> -->
      <article><h1>A &amp; B</h1><p><b>First   line,<br>same block.<p>Second with a <a href="/c">link</a>.
      <div class="ad">Buy this now.</div><p>Ta.</p></article>
      <section class="comments"><h3>Comments</h3><p>I liked this text a lot, and I read it twice.</p></section>
      <footer>&copy; somebody</footer>"""
    long_page = "<article><h1>Long</h1>" + "<p>One of many short sentences.</p>" * 20_000 + "</article>"
    found = texts(spark, model, [page, None, "", "<", "<div>" * 3000, long_page, page])
    assert found[0] == found[6] == "A & B\nFirst line, same block.\nSecond with a link.\nTa."
    assert found[1:5] == ["", "", "", ""]
    assert found[5].count("\n") == 20_000
