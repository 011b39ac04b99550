"""Token ids of whole texts, built from the ids of their words.

When a tokenizer never joins two words, the ids of a text are those of its words
in a row. Words repeat, so each is encoded once and looked up afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa

LIMIT = 200_000


class _Codes(dict):
    """Numbers words in the order in which they are first seen."""

    def __missing__(self, unit: str) -> int:
        self[unit] = code = len(self)
        return code


class UnitCache:
    """`encode` turns a list of distinct units into (ids, lengths), ids of all units in a row.

    It forgets all units once it holds more than `limit`, which bounds its memory.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = LIMIT):
        self._encode, self._limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self._codes = _Codes()
        self._ids, self._starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def ids(self, texts_units: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and their bounds per text."""
        words = np.cumsum([0, *map(len, texts_units)])
        return self._joined(self._numbers(chain.from_iterable(texts_units), words[-1]), words)

    def ids_of_parts(self, texts_units: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """`ids` for texts that Arrow has split: each distinct unit is looked up once, however often it occurs."""
        found = texts_units.values.dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        return self._joined(self._numbers(distinct, len(distinct))[found.indices.to_numpy()], texts_units.offsets.to_numpy())

    def _numbers(self, units: Iterable[str], n: int) -> np.ndarray:
        """The numbers of `n` units; new ones are encoded."""
        if len(self._codes) > self._limit:
            self._clear()
        known = len(self._codes)
        codes = np.fromiter(map(self._codes.__getitem__, units), np.int64, n)
        if len(self._codes) > known:
            fresh = list(self._codes)[known:] if known < len(self._codes) // 2 else _last(self._codes, len(self._codes) - known)
            ids, lengths = self._encode(fresh)
            self._ids = np.concatenate([self._ids, ids.astype(np.uint32)])
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(lengths)])
        return codes

    def _joined(self, codes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._starts[codes + 1] - self._starts[codes]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self._starts[codes] - ends + lengths, lengths)
        return self._ids[places], np.concatenate([[0], ends])[words]


def _last(codes: dict[str, int], n: int) -> list[str]:
    """The `n` newest keys, oldest first."""
    newest = reversed(codes)
    return [next(newest) for _ in range(n)][::-1]
