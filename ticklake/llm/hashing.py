"""Words and word windows of many texts at once, as numpy arrays."""

from __future__ import annotations

import numpy as np

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True

#: Odd multipliers; arithmetic is modulo 2 ** 64.
_BYTE_BASE, _WORD_BASE, _MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD


def _powers(base: int, n: int) -> np.ndarray:
    values = np.full(n, base, dtype=np.uint64)
    values[:1] = 1
    return np.multiply.accumulate(values)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(_MIX)
    return h ^ (h >> np.uint64(29))


def _runs(values: np.ndarray, first: np.ndarray, last: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hashes of values[first:last] for many ranges, the same wherever a range lies."""
    n = len(values)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _powers(base, n), out=sums[1:])
    back = _powers(pow(base, -1, 1 << 64), n + 1)
    return _mixed((sums[last] - sums[first]) * back[first])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts in order, and the number of words of each text."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
    white = _WHITE[data]
    edges = np.flatnonzero(white[1:] != white[:-1]) + 1
    first, last = edges[::2], edges[1::2]
    ends = np.cumsum([len(t) + 1 for t in texts])
    upto = np.searchsorted(first, ends, side="right")
    return _runs(data.astype(np.uint64) + np.uint64(1), first, last, _BYTE_BASE), np.diff(upto, prepend=0)


def window_codes(words: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit code for every run of ``width`` words."""
    first = np.arange(max(0, len(words) - width + 1))
    return _runs(words, first, first + width, _WORD_BASE)
