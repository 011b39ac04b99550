"""Hashes of all words of many texts at once, in numpy.

A word's hash is a polynomial over its UTF-8 bytes modulo 2^64, taken from
running sums, so the cost does not depend on the number of words. It is the
same on every executor and for every batch.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values in which every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, 1 << 20)
        _powers[:] = [np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, b, np.uint64))])
                      for b in (_BASE, _INVERSE)]
    return _powers[0], _powers[1]


def _separators(letters_only: bool) -> np.ndarray:
    """True for the bytes that end a word: white space, or everything in ASCII but letters and digits."""
    table = np.zeros(256, bool)
    table[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
    if letters_only:
        table[:128] = [not chr(b).isalnum() for b in range(128)]
    return table


_TABLES = {flag: _separators(flag) for flag in (False, True)}


class Words:
    """The words of `texts`: `hashes` of all words in order, and `bounds` so that text i has words bounds[i]:bounds[i+1].

    Texts are lower-cased. With `letters_only`, punctuation separates words too.
    `lines` numbers the line of each word, over all texts.
    """

    def __init__(self, texts: list[str], letters_only: bool = False):
        raw = [t.lower().encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b"\n".join([b"", *raw, b""]), np.uint8)
        gap = _TABLES[letters_only][data]
        edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        self.starts, self.ends = edge[0::2], edge[1::2]
        self.lines = np.cumsum(data == 10)[self.starts]
        power, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * power[:len(data)], dtype=np.uint64)])
        text_starts = np.cumsum([1, *(len(r) + 1 for r in raw)])
        self.bounds = np.searchsorted(self.starts, text_starts)
        self.hashes = self.spans(self.starts, self.ends)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])
