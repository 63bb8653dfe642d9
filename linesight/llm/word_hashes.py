"""Vectorised 64-bit hashes of the words of many texts.

A word is a run of bytes without ASCII white space, A-Z lower-cased; callers
may ask for ASCII punctuation to separate words as well. Its hash is a
polynomial over random byte values, read off one running sum, so a batch of
texts is hashed with a few numpy passes and no loop over words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 16  # bytes hashed at once; bounds the working memory
_BASE = 0x9E3779B97F4A7C15
_SHINGLE_BASE = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_tables(punctuation: bool) -> tuple[np.ndarray, np.ndarray]:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    space = np.zeros(256, dtype=bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    if punctuation:
        space[list(string.punctuation.encode())] = True
    return values, space


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse modulo 2**64."""
    def series(base: int) -> np.ndarray:
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 offsets into them (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, ends - ends[0]


def word_hashes(texts: pa.Array, punctuation: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the n + 1 offsets of each text's words.

    With ``punctuation``, ASCII punctuation separates words like white space.
    """
    values, space = _byte_tables(punctuation)
    raw, ends = text_bytes(texts)
    found, starts = [], []
    at = 0
    while at < len(raw):
        stop = min(at + _BLOCK, len(raw))
        while stop < len(raw):  # end the block behind white space, or take more
            gaps = np.flatnonzero(space[raw[max(at, stop - 4096):stop]])
            if len(gaps):
                stop = max(at, stop - 4096) + int(gaps[-1]) + 1
                break
            stop = min(stop + 4096, len(raw))
        block = raw[at:stop]
        solid = ~space[block]
        first = np.zeros(len(block), dtype=bool)  # where a text begins, a word cannot go on
        inside = ends[np.searchsorted(ends, at):np.searchsorted(ends, stop)] - at
        first[inside] = True
        before = np.concatenate(([False], solid[:-1]))
        begin = np.flatnonzero(solid & (~before | first))
        after = np.concatenate((solid[1:] & ~first[1:], [False]))
        end = np.flatnonzero(solid & ~after)
        power, inverse = _powers(1 << max(17, int(len(block)).bit_length()))
        total = np.cumsum(values[block] * power[:len(block)])
        lead = np.where(begin > 0, total[begin - 1], np.uint64(0))
        found.append(mix((total[end] - lead) * inverse[begin]))
        starts.append(begin + at)
        at = stop
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(starts), ends)


def shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles.

    A text of fewer words has its whole word sequence as the one shingle; a
    text without words has none.
    """
    words, ends = word_hashes(texts)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled = rolled * _SHINGLE_BASE + words[k:k + len(rolled)]
    rolled = mix(rolled)
    for begin, end in zip(ends[:-1], ends[1:], strict=True):
        if end - begin >= width:
            yield np.unique(rolled[begin:end - width + 1])
        elif end > begin:
            whole = np.full(1, end - begin, np.uint64)
            for k in range(begin, end):
                whole = whole * _SHINGLE_BASE + words[k]
            yield mix(whole)
        else:
            yield np.zeros(0, np.uint64)
