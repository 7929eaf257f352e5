"""Hashes of words and word shingles, computed on whole Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 500_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def _lowered(codes: np.ndarray) -> np.ndarray:
    codes = codes.copy()
    codes[65:91] = codes[97:123]
    return codes


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


class WordHasher:
    """Hashes the words of texts, a word being what lies between the bytes marked in ``gaps``, with A-Z lowered."""

    def __init__(self, gaps: np.ndarray = WHITE) -> None:
        self.gaps = gaps
        self.codes = np.where(gaps, np.uint64(0), _lowered(_BYTE_CODES))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _reach(self, n: int) -> None:
        if len(self.powers) < n:
            self.powers, self.inverses = (np.cumprod(np.concatenate(([np.uint64(1)], np.full(n, x, np.uint64)))) for x in (_ODD, _INVERSE))

    def hash(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of the UTF-8 bytes ``data``, and where the words of each text begin among them.

        Text ``k`` lies between ``bounds[k]`` and ``bounds[k + 1]``.
        """
        if not len(data):
            return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
        white = self.gaps[data]
        begins = ~white
        begins[1:] &= white[:-1]
        edges = bounds[:-1][bounds[:-1] < bounds[1:]]
        begins[edges] = ~white[edges]
        starts = np.flatnonzero(begins)
        if not len(starts):
            return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
        self._reach(len(data))
        sums = np.add.reduceat(self.codes[data] * self.powers[:len(data)], starts)
        return mixed(sums * self.inverses[starts]), np.searchsorted(starts, bounds)


@lru_cache(maxsize=1)
def word_hasher() -> WordHasher:
    """The hasher of this Python process for words between white space; it keeps its powers."""
    return WordHasher()


def rolling_hash(data: np.ndarray, window: int) -> np.ndarray:
    """A hash of each run of ``window`` neighbouring bytes."""
    values, total = _BYTE_CODES[data], np.zeros(max(0, len(data) - window + 1), np.uint64)
    step = 1
    # Hashes of runs of 1, 2, 4 ... bytes are joined to the wanted length.
    done = 0
    runs = values
    while step <= window:
        if window & step:
            total = total * np.uint64(pow(int(_ODD), step, 1 << 64)) + runs[done:done + len(total)]
            done += step
        runs = runs[:-step] * np.uint64(pow(int(_ODD), step, 1 << 64)) + runs[step:] if len(runs) > step else runs[:0]
        step *= 2
    return mixed(total)


def text_bytes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' UTF-8 bytes with their bounds, in slices of about ``SLICE_BYTES``; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def shingled(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` neighbouring words."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * _ODD + words[k:len(words) - size + 1 + k]
    return mixed(total)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than ``size`` has its whole sequence as one shingle;
    one without words has none.
    """
    hasher = word_hasher()
    for data, bounds in text_bytes(texts):
        words, starts = hasher.hash(data, bounds)
        shingles = shingled(words, size)
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if b - a < size:
                yield shingled(words[a:b], b - a) if b > a else words[:0]
                continue
            found = np.sort(shingles[a:b - size + 1])
            keep = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            yield found[keep]
