"""Hashes of words and of runs of words for whole Arrow batches of texts.

Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. All work is done on arrays that hold the
bytes or words of many texts at once; nothing loops over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash

SPACES = b" \t\n\v\f\r"
BLOCK = 1 << 19  # bytes hashed at a time; bounds the memory of the arrays below
_BASE = 0x9E3779B97F4A7C15
_LEFT, _RIGHT, _MIX = (np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93))


@cache
def _tables() -> tuple[np.ndarray, ...]:
    """Whether a byte is part of a word; a random value for each byte, as it is
    and with A-Z as a-z; powers of an odd number and of its inverse."""
    word = np.ones(256, bool)
    word[list(SPACES)] = False
    value = np.random.default_rng(1).integers(1, 2**64, 256, np.uint64)
    folded = value.copy()
    folded[65:91] = value[97:123]
    powers = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(BLOCK + 1, base, np.uint64)
        steps[0] = 1
        powers.append(np.multiply.accumulate(steps))
    return word, value, folded, *powers


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of ``texts``, in order, and the offsets: the words of
    text i are those from offsets[i] up to offsets[i + 1]. A null has none.

    ``fold_case`` takes A-Z as a-z.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if len(texts) == 0:
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if ends[0] == ends[-1]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    word, value, folded, power, inverse = _tables()
    value = folded if fold_case else value
    inside = word[data]
    cut = np.zeros(len(data) + 1, bool)  # a word ends before such a place, whatever the bytes
    cut[ends] = True
    first = np.flatnonzero(inside & (cut[:-1] | ~np.r_[False, inside[:-1]]))
    last = np.flatnonzero(inside & (cut[1:] | ~np.r_[inside[1:], False])) + 1
    out = np.empty(len(first), np.uint64)
    i = 0
    while i < len(first):
        start = first[i]
        j = int(np.searchsorted(last, start + BLOCK, "right"))
        if j == i:  # one word longer than a block
            raw = data[start : last[i]].tobytes()
            out[i] = xxhash.xxh64_intdigest(raw.lower() if fold_case else raw)
            i += 1
            continue
        sums = np.zeros(last[j - 1] - start + 1, np.uint64)
        np.cumsum(value[data[start : last[j - 1]]] * power[: len(sums) - 1], out=sums[1:])
        at = first[i:j] - start
        out[i:j] = (sums[last[i:j] - start] - sums[at]) * inverse[at]
        i = j
    return mixed(out), np.searchsorted(first, ends)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive values, by its first place.

    Runs double in length step by step, so this takes about 2 log2(length)
    passes.
    """
    whole, done, part, size = None, 0, hashes, 1
    while True:
        if length & size:
            n = max(0, len(hashes) - done - size + 1)
            whole = part if whole is None else _joined(whole[:n], part[done : done + n])
            done += size
        if size * 2 > length:
            return whole
        n = max(0, len(part) - size)
        part = _joined(part[:n], part[size : size + n])
        size *= 2


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mixed(a * _LEFT + (b ^ (b >> np.uint64(29))) * _RIGHT)


def text_slices(texts: pa.Array, most: int = 1 << 21) -> Iterator[tuple[int, pa.Array]]:
    """``texts`` in slices of about ``most`` bytes, at least one text each, with
    the place of their first."""
    texts = texts.cast(pa.large_string())
    if len(texts) == 0:
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + most, "right")) - 1)
        yield i, texts.slice(i, j - i)
        i = j
