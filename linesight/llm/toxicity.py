"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Only toxic examples need to be labelled. Unlabelled documents are a mixture
with a known share of toxic ones (the class prior), so the risk on clean text
is the risk on unlabelled text less the toxic share of it, held at zero or
more so that a flexible model cannot drive it negative. The model is linear
over the distinct words of a text, trained with numpy on a bounded sample and
applied to every whole text inside Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesight.llm.word_hashes import word_hashes

FEATURE_BITS = 18
MAX_POSITIVE = 4_000
MAX_UNLABELLED = 16_000
THRESHOLD = 0.3
# Words that say nothing are left out: a word's share among toxic examples must
# differ by two standard errors from its share in the mixture, and rest on 1 %
# of the toxic examples if it is the larger one.
_MIN_DIFFERENCE = 2.0
_MIN_TOXIC_SHARE = 0.01


def train(docs: DataFrame, toxic_ids: DataFrame, prior: float, max_positive: int = MAX_POSITIVE,
          max_unlabelled: int = MAX_UNLABELLED, steps: int = 300) -> np.ndarray:
    """Fit the classifier: one weight for each word bucket, the last one the bias.

    ``docs`` (doc_id, text) is the unlabelled mixture, ``toxic_ids`` (doc_id)
    names the confirmed toxic ones among them and ``prior`` is their share in
    the mixture. Which words count is decided over all of ``docs``. The weights are
    then fitted on at most ``max_positive`` toxic and ``max_unlabelled`` other
    rows, chosen by a hash of their id. Rows that share an id count one by one. Without a toxic example the
    model scores every text as clean.
    """
    known = toxic_ids.where("doc_id is not null").select("doc_id").distinct()
    ids = docs.where("doc_id is not null").select("doc_id").distinct()

    def chosen(rows: DataFrame, most: int, toxic: bool) -> DataFrame:
        return rows.orderBy(F.xxhash64("doc_id")).limit(most).withColumn("toxic", F.lit(toxic))

    sample = chosen(ids.join(known, "doc_id", "left_semi"), max_positive, True)
    sample = sample.unionByName(chosen(ids, max_unlabelled, False))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most the two limits
    rows = texts.select("toxic", "text").mapInArrow(_features, "toxic boolean, words binary").collect()
    toxic = np.array([row["toxic"] for row in rows], dtype=bool)
    return fit([np.frombuffer(row["words"], np.int32) for row in rows], toxic, prior, steps, *_document_counts(docs))


def _document_counts(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each word bucket occurs, and the number of documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(1 << FEATURE_BITS, np.int64), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                buckets, _, size = _distinct_words(batch["text"].slice(at, 64))
                total += np.bincount(buckets, minlength=len(total))
                n += size
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(total[used], n))], ["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros((1 << FEATURE_BITS) + 1, np.int64)  # one number for each bucket, the last one for all documents
    found[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return found[:-1], int(found[-1])


def fit(words: list[np.ndarray], toxic: np.ndarray, prior: float, steps: int, in_all: np.ndarray, n_all: int,
        rate: float = 0.05, decay: float = 1.0) -> np.ndarray:
    """Minimise the non-negative positive-unlabelled logistic risk with Adam.

    ``words`` holds the distinct word buckets of each row; ``toxic`` marks the
    confirmed rows, all others are unlabelled. ``in_all`` counts the documents of
    the whole mixture that hold each bucket, ``n_all`` all of them.
    """
    size = 1 << FEATURE_BITS
    weights = np.zeros(size + 1)
    weights[-1] = np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
    n_toxic, n_other = int(toxic.sum()), int((~toxic).sum())
    if not n_toxic or not n_other:
        weights[-1] = -10.0
        return weights
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    flat = np.concatenate(words)
    telling = _telling(np.bincount(flat[toxic[row]], minlength=size), n_toxic,
                       in_all, n_all)
    row, flat = row[telling[flat]], flat[telling[flat]]
    used, flat = np.unique(flat, return_inverse=True)
    w, bias = np.zeros(len(used)), weights[-1]
    mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        score = _sigmoid(np.bincount(row, w[flat], len(words)) + bias)
        as_clean = -np.log(np.maximum(1 - score, 1e-12))
        clean_risk = as_clean[~toxic].mean() - prior * as_clean[toxic].mean()
        slope = np.where(toxic, -prior * (1 - score) / n_toxic, 0.0)  # toxic examples, as toxic
        clean_slope = np.where(toxic, -prior * score / n_toxic, score / n_other)
        slope += clean_slope if clean_risk >= 0 else -clean_slope
        gradient = np.append(np.bincount(flat, slope[row], len(used)) + decay * w / len(words), slope.sum())
        mean += 0.1 * (gradient - mean)
        square += 0.001 * (gradient**2 - square)
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        w -= move[:-1]
        bias -= move[-1]
    weights[used], weights[-1] = w, bias
    return weights


def _telling(in_toxic: np.ndarray, n_toxic: int, in_other: np.ndarray, n_other: int) -> np.ndarray:
    """Whether each word is significantly more or less frequent among toxic examples."""
    error = np.sqrt((in_other + 1) / n_other / n_toxic)
    difference = (in_toxic / n_toxic - in_other / n_other) / error
    common = in_toxic >= max(3, _MIN_TOXIC_SHARE * n_toxic)
    return (difference >= _MIN_DIFFERENCE) & common | (difference <= -_MIN_DIFFERENCE)


def toxicity(text: str | Column, weights: np.ndarray) -> Column:
    """The score of each text, 0 to 1; null and empty texts get that of no words."""
    weights = weights.astype(np.float32)

    def score(texts: pa.Array) -> pa.Array:
        totals = np.full(len(texts), weights[-1], dtype=float)
        for at in range(0, len(texts), 64):
            buckets, row, n = _distinct_words(texts.slice(at, 64))
            totals[at:at + n] += np.bincount(row, weights[buckets], n)
        return pa.array(_sigmoid(totals))

    return F.arrow_udf(score, "double")(text)


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Buckets of the distinct words of each text, the text of each, and the number of texts."""
    words, ends = word_hashes(texts, punctuation=True)
    row = np.repeat(np.arange(len(texts)), np.diff(ends))
    both = np.unique((row << FEATURE_BITS) + (words >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    return both & ((1 << FEATURE_BITS) - 1), both >> FEATURE_BITS, len(texts)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, row, n = _distinct_words(batch["text"])
        cuts = np.searchsorted(row, np.arange(1, n))
        words = [part.astype(np.int32).tobytes() for part in np.split(buckets, cuts)] if n else []
        yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(words, pa.binary())], ["toxic", "words"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))
