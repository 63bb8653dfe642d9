"""Score texts by masked pseudo-likelihood.

A small network sees the two words on either side of each word and predicts
the word itself; the sum of these conditional log-probabilities scores a text.

All words are counted and numbered by falling frequency, in a table that stays
on the cluster. A word is predicted in steps: first the length of its number in
binary digits, then each digit after the leading one. Frequent words so take few
steps. Every step starts from the exact counts of the words on either side of it
and is moved by the context, so the probabilities of all words add up to one.

The network is trained on all documents: every task makes one pass over its own
part from the same start, and each parameter vector is averaged by how much the
tasks learned about it.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesight.llm.storage import stored
from linesight.llm.word_hashes import mix, word_hashes
from linesight.operators.ranking import number_rows

_FIRST = 2  # number of the most frequent word, so that each has a digit to predict
_FREQUENT = 1 << 20  # words whose numbers every task holds (16 MB); those of all others are joined
_MAX_VECTORS = 1 << 17  # for steps, and again for context words; beyond it rare ones share vectors
_LENGTHS = 32  # binary digits that a number may have
_TOP = 7  # steps of each length whose vectors all words of that length share
_LISTED = 1 << 20  # steps whose odds by counts every task lists (4 MB)
_CERTAIN = 50  # log-odds of a step that a word does not have
_WIDTH = 16  # the last place of a vector is its bias
_ONES = np.ones(_WIDTH, np.float32)  # sums rows as a matrix product, which is faster
_AROUND = (-2, -1, 1, 2)
_REACH = 2
_BLOCK = 2048  # texts handled at once
_BATCH = 4096  # words learned from at once
_SCORED = 16_384  # words scored at once
_RATE = 0.1
_TASK_WORDS = 5_000_000  # words that one training task should see at least


@dataclass
class MaskedModel:
    """Numbered words, their counts and the network parameters."""

    words: DataFrame  # (word, number)
    frequent: np.ndarray  # sorted hashes of the most frequent words
    numbers: np.ndarray  # and their numbers
    starts: np.ndarray  # first number of the words of each count
    before: np.ndarray  # occurrences of all words with lower numbers
    n_vectors: int
    values: np.ndarray  # vectors of context words, then of later steps, top steps and lengths

    @property
    def network(self) -> Network:
        return Network(self.starts, self.before, self.n_vectors, self.values)


@dataclass
class Network:
    """What a task needs to predict numbered words."""

    starts: np.ndarray
    before: np.ndarray
    n_vectors: int
    values: np.ndarray

    def __post_init__(self) -> None:
        cuts = self._below(2.0 ** np.arange(int(self.starts[-1]).bit_length() + 1))
        self.lengths = np.log(np.maximum(np.diff(cuts), 1e-9)).astype(np.float32)
        # for each length and its digits after the leading one: the top steps, and their digits as signs
        length, digits = (x.ravel()[:, None] for x in np.mgrid[:_LENGTHS, 1 << _TOP:2 << _TOP])
        left = length - np.arange(_TOP)  # digits still unknown at each step
        child = digits >> np.arange(_TOP - 1, -1, -1)
        self.top_steps = np.where(left > 0, child >> 1, 0)
        self.top_signs = np.where(left > 0, 2 * (child & 1) - 1, 0).astype(np.float32)
        self.top_odds = np.where(left > 0, self.top_signs * self._odds(child >> 1, np.maximum(left, 1)), _CERTAIN).astype(np.float32)
        self.odds = self._step_odds(np.arange(min(_LISTED, 2 << int(self.starts[-1]).bit_length())))  # of all but very rare words

    def _below(self, numbers: np.ndarray) -> np.ndarray:
        """Occurrences of all words with lower numbers."""
        return np.interp(numbers, self.starts, self.before)

    def _odds(self, known: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Log-odds by counts that the next digit is 1, after the digits ``known`` and with ``left`` digits to come."""
        half = 2.0 ** (left - 1)
        low, middle, high = (self._below(part * half) for part in (2 * known, 2 * known + 1, 2 * known + 2))
        return np.log(np.maximum(high - middle, 1e-9) / np.maximum(middle - low, 1e-9)).astype(np.float32)

    def _step_odds(self, step: np.ndarray) -> np.ndarray:
        """The same for steps numbered by 2 ** length + known digits."""
        length = np.frexp(np.maximum(step, 1).astype(float))[1].astype(np.int64) - 1
        known = step - (1 << length)
        left = np.maximum(length + 1 - np.frexp(np.maximum(known, 1).astype(float))[1], 1)
        start = known << left
        following = np.searchsorted(self.starts, start, side="right")
        mixed = np.flatnonzero(self.starts.take(following, mode="clip") < start + (1 << left))  # others part equally frequent words
        odds = np.zeros(len(step), np.float32)
        odds[mixed] = self._odds(known[mixed], left[mixed])
        return odds

    def _late_steps(self, numbers: np.ndarray, size: np.ndarray, late: np.ndarray) -> tuple[np.ndarray, ...]:
        """Vector, digit as a sign, and signed log-odds by counts of each step after the top ones."""
        base = 1 << size
        child = np.concatenate([numbers[first:] >> (size[first:] - (_TOP + 1 + j)) for j, first in enumerate(late)])
        step = np.concatenate([base[first:] for first in late])
        step += child >> 1
        sign = ((child & 1) * 2 - 1).astype(np.float32)
        odds = self.odds.take(step, mode="clip")
        if 2 << size[-1] > len(self.odds):
            rare = np.flatnonzero(step >= len(self.odds))
            odds[rare] = self._step_odds(step[rare])
        odds *= sign
        return self.n_vectors + _shared(step, self.n_vectors), sign, odds

    def predict(self, numbers: np.ndarray, context: np.ndarray, places: np.ndarray,
                squares: np.ndarray | None = None) -> np.ndarray | None:
        """Log-probability of each word; with ``squares``, learn from the words instead.

        ``context`` lists the context words in text order, with gaps between
        texts, and ``places`` says where each word stands in it.

        The words of a batch are ordered by length. All words of one length share
        the few vectors of their top steps, so these are matrix products; the
        vectors of later steps are looked up one by one. The words that have a given
        later step are the last ones of the batch, so each such step is one slice.
        """
        at_lengths = len(self.values) - _LENGTHS
        at_tops = at_lengths - (_LENGTHS << _TOP)
        tops = self.values[at_tops:at_lengths].reshape(_LENGTHS, 1 << _TOP, _WIDTH)
        lengths = self.values[at_lengths:at_lengths + len(self.lengths)]
        n_digits = np.frexp(numbers.astype(np.float64))[1] - 1
        found = np.zeros(len(numbers))
        batch = _SCORED if squares is None else _BATCH
        for i in range(0, len(numbers), batch):
            size, place = n_digits[i:i + batch], places[i:i + batch]
            order = np.argsort(size.astype(np.uint8), kind="stable")
            near = context[place[0] - _REACH:place[-1] + _REACH + 1]
            own, size, place = numbers[i:i + batch][order], size[order].astype(np.int64), place[order] - place[0]
            hidden = np.zeros((len(own), _WIDTH), np.float32)
            for j, step in enumerate(_AROUND):
                hidden += np.take(self.values, near[place + (_REACH + step)] * len(_AROUND) + j, axis=0)
            np.tanh(hidden, out=hidden)
            hidden[:, -1] = 1
            share = lengths @ hidden.T
            share += self.lengths[:, None]
            share -= share.max(axis=0)
            row = np.arange(len(own))
            chosen = share[size, row] if squares is None else None
            np.exp(share, out=share)
            total = share.sum(axis=0)

            ends = np.searchsorted(size, np.arange(_LENGTHS + 1))
            groups = [(n, slice(ends[n], ends[n + 1]), min(1 << n, 1 << _TOP)) for n in range(size[0], size[-1] + 1) if ends[n] < ends[n + 1]]
            scores = np.empty((len(own), 1 << _TOP), np.float32)
            for n, words, width in groups:
                np.matmul(hidden[words], tops[n, :width].T, out=scores[words, :width])
            leading = (own << _TOP >> size) + ((size - 1) << _TOP)
            steps = np.take(self.top_steps, leading, axis=0)
            steps += (row << _TOP)[:, None]
            signs = np.take(self.top_signs, leading, axis=0)
            top_score = scores.ravel().take(steps)
            top_score *= signs
            top_score += np.take(self.top_odds, leading, axis=0)

            late = ends[_TOP + 1:size[-1] + 1]  # the first word that has each later step
            if len(late):
                vector, sign, score = self._late_steps(own, size, late)
                weights = np.take(self.values, vector, axis=0)
                cuts = np.concatenate(([0], np.cumsum(len(own) - late)))
                slices = [(first, slice(*cuts[j:j + 2])) for j, first in enumerate(late)]
                seen = np.empty_like(weights)
                for first, part in slices:
                    np.multiply(hidden[first:], weights[part], out=seen[part])
                score += seen @ _ONES * sign
            if squares is None:
                gain = chosen - np.log(total) - _loss(top_score) @ np.ones(_TOP, np.float32)
                if len(late):
                    loss = _loss(score)
                    for first, part in slices:
                        gain[first:] -= loss[part]
                found[i + order] = gain
                continue
            share /= total
            share[size, row] -= 1
            inner = share.T @ lengths
            scores[:] = 0
            scores.ravel()[steps] = _slope(top_score, signs)
            top_gradient = np.zeros_like(tops[:size[-1] + 1])
            for n, words, width in groups:
                inner[words] += scores[words, :width] @ tops[n, :width]
                np.matmul(scores[words, :width].T, hidden[words], out=top_gradient[n, :width])
            if len(late):
                slope = _slope(score, sign)
                weights *= slope[:, None]
                for first, part in slices:
                    inner[first:] += weights[part]
                vector, order = _sorted(vector)
                seen = np.take(hidden, np.concatenate([row[first:] for first in late])[order], axis=0)
                seen *= slope[order][:, None]
                self._move(squares, *_sums(vector, seen))
            inner *= 1 - hidden**2  # none for the bias
            self._move(squares, slice(at_lengths, at_lengths + len(lengths)), share @ hidden)
            self._move(squares, slice(at_tops, at_tops + (len(top_gradient) << _TOP)), top_gradient.reshape(-1, _WIDTH))
            spread = np.zeros((len(near) + 2 * _REACH, _WIDTH), np.float32)
            spread[place + 2 * _REACH] = inner
            near, order = _sorted(near)
            parts = np.take(spread, order[:, None] + (_REACH - np.array(_AROUND)), axis=0)
            self._move(squares, *_sums(near, parts.reshape(len(near), -1)), len(_AROUND))
        return found if squares is None else None

    def _move(self, squares: np.ndarray, rows: np.ndarray | slice, gradient: np.ndarray, n: int = 1) -> None:
        """One Adagrad step with a common rate for each vector; a row holds ``n`` vectors."""
        values, squares = self.values.reshape(-1, n * _WIDTH), squares.reshape(-1, n)
        parts = gradient.reshape(-1, n, _WIDTH)
        total = squares[rows] + ((gradient**2).reshape(-1, _WIDTH) @ _ONES).reshape(-1, n) / _WIDTH
        squares[rows] = total
        parts *= (_RATE / np.sqrt(1 + total))[:, :, None]
        if isinstance(rows, slice):
            values[rows] -= gradient
        else:
            moved = np.take(values, rows, axis=0)
            moved -= gradient
            _put(values, rows, moved)


def score_documents(docs: DataFrame, model: MaskedModel | None = None) -> DataFrame:
    """The score of every row: (doc_id, n_words, log_likelihood, mean_log_likelihood).

    ``docs`` has doc_id and text; other columns are ignored. Without a
    ``model`` one is trained on these very documents. Words that the model has
    not seen count as one further word seen once. A text without words, or
    null, has the sum 0 and a null mean.
    """
    if model is None:
        model = _count(docs)
        blocks = _numbered(docs, model)
        _learn(blocks, model)
    else:
        blocks = _numbered(docs, model)
    network = model.network

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, ends, *words in _windows(batches, network.n_vectors):
            total = np.concatenate(([0.0], np.cumsum(network.predict(*words))))[ends]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.diff(ends)), pa.array(np.diff(total))], ["doc_id", "n_words", "log_likelihood"])

    scored = blocks.mapInArrow(score, "doc_id long, n_words long, log_likelihood double")
    mean = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    return scored.withColumn("mean_log_likelihood", mean)


def train(docs: DataFrame) -> MaskedModel:
    """Count all words and train the network on all documents."""
    model = _count(docs)
    _learn(_numbered(docs, model), model)
    return model


def _count(docs: DataFrame) -> MaskedModel:
    """Number all words by falling frequency, with a network that predicts by counts alone."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.unique(word_hashes(batch["text"])[0].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])

    words = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = number_rows(words, [F.col("n").desc(), F.col("word")], "number")
    words = stored(words.select("word", "n", (F.col("number") + _FIRST - 1).alias("number")), "words")
    levels = words.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).toArrow()  # one row per count
    n, size = (np.append(levels[name].to_numpy(), 1) for name in ("n", "words"))  # the last word stands for unseen ones
    starts = _FIRST + np.concatenate(([0], np.cumsum(size))).astype(float)
    before = np.concatenate(([0], np.cumsum(n * size))).astype(float)
    frequent = words.where(F.col("number") < _FREQUENT).select("word", "number").orderBy("word").toArrow()
    n_vectors = min(_MAX_VECTORS, max(64, 1 << int(2 * starts[-1]).bit_length()))
    values = np.zeros((2 * n_vectors + (_LENGTHS << _TOP) + _LENGTHS, _WIDTH), np.float32)
    values[:n_vectors, :-1] = np.random.default_rng(0).normal(0, 0.3, (n_vectors, _WIDTH - 1))
    return MaskedModel(words.select("word", "number"), frequent["word"].to_numpy(), frequent["number"].to_numpy(),
                       starts, before, n_vectors, values)


def _numbered(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Blocks of documents with the number of every word.

    Rare words are listed once per block, and only these are joined. The blocks
    without their numbers are given up as soon as those with them are stored.
    """
    frequent, known = model.frequent, model.numbers

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(at, _BLOCK)
                words, ends = word_hashes(part["text"])
                used, which = _distinct(words.view(np.int64))
                place = np.minimum(np.searchsorted(frequent, used), max(len(frequent) - 1, 0))
                common = frequent[place] == used if len(frequent) else np.zeros(len(used), bool)
                codes = -np.cumsum(~common)  # rare words count down from -1
                codes[common] = known[place[common]]
                lists = (part["doc_id"], pa.array(ends), pa.array(codes[which].astype(np.int32)),
                         pa.array(words.view(np.int64)[:0] if common.all() else used[~common]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists)],
                    ["block", "ids", "ends", "codes", "rare"])
                block += 1

    made = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        blocks, "block long, ids array<long>, ends array<long>, codes array<int>, rare array<long>").persist(StorageLevel.DISK_ONLY)
    rare = made.select("block", F.posexplode("rare").alias("at", "word")).join(
        model.words.where(F.col("number") >= _FREQUENT), "word", "left")
    number = F.coalesce("number", F.lit(int(model.starts[-2])))
    rare = rare.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("at", number.alias("number")))).alias("found"))
    numbered = made.drop("rare").join(rare.select("block", F.col("found.number").alias("rare")), "block", "left")
    try:
        return stored(numbered, "numbered-words")
    finally:
        made.unpersist()


def _learn(blocks: DataFrame, model: MaskedModel) -> None:
    """Train the network of ``model`` on all blocks."""
    network = model.network
    n_rows = 1024

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = copy(network)
        own.values = network.values.copy()
        squares = np.zeros(len(own.values), np.float32)
        for _, _, *words in _windows(batches, own.n_vectors):
            own.predict(*words, squares)
        for at in range(0, len(squares), n_rows):
            rows = at + np.flatnonzero(squares[at:at + n_rows])
            if len(rows):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([at]), *(pa.array([x.tobytes()], pa.binary()) for x in (rows, squares[rows], own.values[rows]))],
                    ["part", "rows", "weights", "vectors"])

    def average(table: pa.Table) -> pa.Table:
        at = table["part"][0].as_py()
        total, weight = np.zeros((n_rows, _WIDTH)), np.zeros((n_rows, 1))
        for rows, weights, vectors in zip(table["rows"], table["weights"], table["vectors"], strict=True):
            rows = np.frombuffer(rows.as_py(), np.int64) - at
            weights = np.frombuffer(weights.as_py(), np.float32)[:, None]
            total[rows] += weights * np.frombuffer(vectors.as_py(), np.float32).reshape(-1, _WIDTH)
            weight[rows] += weights
        rows = np.flatnonzero(weight)
        vectors = (total[rows] / weight[rows]).astype(np.float32)
        return pa.table({"rows": pa.array([(rows + at).tobytes()], pa.binary()), "vectors": pa.array([vectors.tobytes()], pa.binary())})

    tasks = 1 + int(model.before[-1]) // _TASK_WORDS
    learned = blocks.coalesce(tasks).mapInArrow(learn, "part long, rows binary, weights binary, vectors binary")
    values = model.values.copy()
    for row in learned.groupBy("part").applyInArrow(average, "rows binary, vectors binary").collect():  # the parameters
        values[np.frombuffer(row["rows"], np.int64)] = np.frombuffer(row["vectors"], np.float32).reshape(-1, _WIDTH)
    model.values = values


def _windows(batches: Iterator[pa.RecordBatch], n_vectors: int) -> Iterator[tuple]:
    """Per block: document ids, offsets of the texts, word numbers, context words with gaps between texts, and each word's place there."""
    for batch in batches:
        for k in range(batch.num_rows):
            ids, ends, codes, rare = (batch[name][k].values for name in ("ids", "ends", "codes", "rare"))
            ends, numbers = ends.to_numpy(), codes.to_numpy().astype(np.int64)
            if rare is not None:
                numbers = np.where(numbers < 0, rare.to_numpy()[np.maximum(-numbers - 1, 0)], numbers)
            places = np.arange(len(numbers)) + np.repeat(np.arange(1, len(ids) + 1) * _REACH, np.diff(ends))
            context = np.zeros(len(numbers) + (len(ids) + 1) * _REACH, np.int64)  # 0 stands for the places around a text
            context[places] = _shared(numbers, n_vectors // len(_AROUND))
            yield ids, ends, numbers, context, places


def _shared(numbers: np.ndarray, size: int) -> np.ndarray:
    """Small numbers as they are, the others dealt over the upper half of ``size``."""
    half = size // 2
    shared = numbers.copy()
    rare = np.flatnonzero(numbers >= size)
    shared[rare] = half + (mix(numbers[rare].astype(np.uint64)) % np.uint64(half)).astype(np.int64)
    return shared


def _loss(score: np.ndarray) -> np.ndarray:
    """Minus the log-probability of each binary digit, given the log-odds in its favour."""
    return np.maximum(-score, 0) + np.log(1 + np.exp(-np.abs(score)))


def _slope(score: np.ndarray, sign: np.ndarray) -> np.ndarray:
    """How the loss grows with the log-odds that the digit is 1."""
    return (0.5 * np.tanh(0.5 * score) - 0.5) * sign


def _distinct(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that occur, and where each place's word stands among them.

    Words are sorted by their leading bits, so one may be listed more than once.
    """
    places = (1 << len(words).bit_length()) - 1
    order = np.sort(words & ~places | np.arange(len(words))) & places
    words = words[order]
    new = np.ones(len(words), bool)
    new[1:] = words[1:] != words[:-1]
    which = np.empty(len(words), np.int64)
    which[order] = np.cumsum(new) - 1
    return words[new], which


def _sorted(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row numbers in order and where each stood; sorting both in one number is faster than argsort."""
    keys = np.sort(rows << 32 | np.arange(len(rows)))
    return keys >> 32, keys & 0xFFFFFFFF


def _put(values: np.ndarray, rows: np.ndarray, new: np.ndarray) -> None:
    """Replace whole rows; copying each as one item is several times faster."""
    item = f"V{values.itemsize * values.shape[1]}"
    np.put(values.view(item)[:, 0], rows, new.view(item)[:, 0])


def _sums(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of sorted rows and the sum of the values of each; ``values`` is overwritten.

    Values of equal rows are added in pairs, then the sums in pairs, and so on.
    """
    new = np.concatenate(([True], rows[1:] != rows[:-1]))
    first, again = np.flatnonzero(new), np.flatnonzero(~new)
    place = again - first[again - np.arange(1, len(again) + 1)]  # among equal rows
    distance = 1
    while len(again):
        odd = (place & distance) > 0
        added, again, place = again[odd], again[~odd], place[~odd]
        to = added - distance
        total = np.take(values, to, axis=0)
        total += np.take(values, added, axis=0)
        _put(values, to, total)
        distance *= 2
    return rows[first], np.take(values, first, axis=0)
