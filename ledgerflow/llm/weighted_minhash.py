"""Signatures of weighted sets by hierarchical Poisson processes over discretised weights.

Every shingle of a text carries a Poisson process of points in (weight, time). A point below
the shingle's weight counts, and each component of the signature keeps the earliest point
that was dealt to it. Two texts agree in a component with a probability equal to their
weighted Jaccard similarity, so the estimate is unbiased.

The weight axis is discretised at whole counts and split hierarchically into octaves
[0, 1), [1, 2), [2, 4), [4, 8) …: a text only looks at octaves that start below its count,
and points come in order of time, so a shingle stops at the first point that is later than
the whole signature.
"""

from __future__ import annotations

import numpy as np

WORDS = 5
COMPONENTS = 128

_GOLDEN = 0x9E3779B97F4A7C15
_BASE = np.uint64(0x100000001B3)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
# Bytes of words: ASCII letters and digits, and all of longer characters.
_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hashes of 64-bit integers."""
    x = x + np.uint64((seed + 1) * _GOLDEN & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    """base⁰, base¹ … modulo 2⁶⁴."""
    out = np.full(count, np.uint64(base), np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingles(texts: list[bytes], words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, hash and count, sorted by text and hash.

    Words are compared without regard to ASCII letter case, marks and spacing. A text with
    fewer than ``words`` words has one shingle of all its words, and none without a word.
    """
    lengths = np.array([len(text) + 1 for text in texts], np.int64)
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    in_word = np.concatenate([[False], _WORD[data], [False]])
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[::2], edges[1::2]
    # a word's hash is a difference of running sums, moved to a common place by the inverse power
    power = _powers(int(_BASE), len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * power[:-1])])
    inverse = _powers(pow(int(_BASE), -1, 1 << 64), len(data) + 1)
    word = mixed((sums[ends] - sums[starts]) * inverse[starts])
    text = np.searchsorted(np.cumsum(lengths), starts, "right")

    n = np.bincount(text, minlength=len(texts))
    first = np.cumsum(n) - n
    kept = np.arange(len(word)) - first[text] < np.maximum(n - words + 1, 1)[text]
    at = np.flatnonzero(kept)
    last = (first + n)[text[at]]
    value = np.zeros(len(at), np.uint64)
    for step in range(words):
        place = at + step
        present = place < last
        value[present] = mixed(value[present] * _BASE + word[place[present]], step)
    # by hash, then by text number, which takes numpy little time in its smallest type
    order = np.argsort(value)
    text = text[at]
    order = order[np.argsort(text[order].astype(np.min_scalar_type(len(texts))), kind="stable")]
    text, value = text[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    place = np.flatnonzero(new)
    return text[place], value[place], np.diff(np.append(place, len(value)))


def signatures(text: np.ndarray, value: np.ndarray, count: np.ndarray, texts: int, size: int = COMPONENTS) -> np.ndarray:
    """One row of ``size`` 64-bit components per text. Texts without shingles get zeros."""
    # octave k > 0 holds the weights from 2^(k-1) to 2^k, octave 0 those below 1
    octaves = np.where(count > 1, np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64), 0) + 1
    owner = np.repeat(np.arange(len(text)), octaves)
    octave = np.arange(len(owner)) - np.repeat(np.cumsum(octaves) - octaves, octaves)
    low = np.where(octave > 0, 1 << np.maximum(octave - 1, 0), 0)
    width = np.maximum(low, 1)
    state = mixed(value[owner] + octave.astype(np.uint64) * np.uint64(_GOLDEN), 11)
    limit, owner = count[owner], text[owner]
    time = np.zeros(len(owner))
    earliest = np.full(texts * size, np.inf)
    winner = np.zeros(texts * size, np.uint64)
    latest = np.full(texts, np.inf)
    while len(owner):
        state = mixed(state, 1)
        # the next point: waiting time by the octave's width, then a component and a weight within the octave
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / width
        dealt = mixed(state, 2)
        slot = owner * size + (dealt % np.uint64(size)).astype(np.int64)
        weight = low + (dealt >> np.uint64(32)).astype(np.int64) % width
        at = np.flatnonzero((weight < limit) & (time < earliest[slot]))
        np.minimum.at(earliest, slot[at], time[at])
        # backwards, so that of equally early points the first one is written last and stays
        at = at[time[at] == earliest[slot[at]]][::-1]
        winner[slot[at]] = dealt[at]
        rows = earliest.reshape(texts, size)
        open_ = owner[np.append(True, owner[1:] != owner[:-1])]
        # short texts need many more points than others; once few texts are left, only those are looked at
        if len(open_) > texts // 8:
            latest = rows.max(axis=1)
        else:
            latest[open_] = rows[open_].max(axis=1)
        going = time < latest[owner]
        owner, low, width, limit = owner[going], low[going], width[going], limit[going]
        state, time = state[going], time[going]
    return winner.reshape(texts, size)


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets, each given by sorted hashes and their counts. 0 if both are empty."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][in_a], b[1][in_b]).sum()
    total = a[1].sum() + b[1].sum() - common
    return float(common / total) if total else 0.0
