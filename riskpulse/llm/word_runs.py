"""Periodic runs in texts: stretches of words that repeat one unit at least four times.

A run is found as a maximal pair: two occurrences of the same words that neither
the word before nor the word after extends. All suffixes of the texts are sorted,
the lengths shared by neighbours form a tree of intervals, and the tree is walked
from its deepest intervals up. Each interval keeps its positions in lists by the
word to their left, so only positions with different left words are paired. A
maximal pair that shares at least three times its distance is a run as it
stands: its distance is a period, and nothing can extend it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from riskpulse.llm.batches import map_texts, texts_of

MIN_WORDS, MIN_REPEATS = 6, 4
RUNS = "runs array<struct<start:bigint,length:bigint,period:bigint>>"


def least_shared(period: int) -> int:
    """The words that the two occurrences of a run of this period share at least."""
    return max((MIN_REPEATS - 1) * period, MIN_WORDS - period)


SHALLOWEST = min(map(least_shared, range(1, MIN_WORDS + 1)))


class _Codes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


def _ranks(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order of all suffixes, and for each k the rank of the 2^k words from each position."""
    n = len(codes)
    levels = [np.unique(codes, return_inverse=True)[1].astype(np.int32)]
    while True:
        step = 1 << len(levels) - 1
        after = np.zeros(n, np.int64)
        after[:-step or n] = levels[-1][step:] + 1
        keys = levels[-1] * np.int64(n + 1) + after
        order = np.argsort(keys)
        keys = keys[order]
        rank = np.empty(n, np.int32)
        rank[order] = np.cumsum(np.concatenate([[False], keys[1:] != keys[:-1]]))
        levels.append(rank)
        if rank[order[-1]] == n - 1:
            return order, levels


def _shared_lengths(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The number of words that each suffix shares with the one after it in `order`; 0 for the last."""
    n = len(order)
    shared = np.zeros(n, np.int64)
    a, b = order[:-1].copy(), order[1:].copy()
    for k in range(len(levels) - 1, -1, -1):
        inside = np.flatnonzero((a < n) & (b < n))
        same = inside[levels[k][a[inside]] == levels[k][b[inside]]]
        for ends in (shared, a, b):
            ends[same] += 1 << k
    return shared


def _pairs(positions: list[int], shared: list[int], left: dict[int, int]) -> Iterator[tuple[int, int, int]]:
    """(first, second, words shared) of the maximal pairs that are runs, for suffixes in sorted order.

    `shared` holds the words shared with the next suffix, 0 where a tree ends. In
    one interval, only the nearest position of each list can be one period away.
    """
    open_intervals: list[tuple[int, tuple[int, dict]]] = []

    def join(one: tuple[int, dict], other: tuple[int, dict], depth: int) -> Iterator[tuple[int, int, int]]:
        (size, lists), (fewer, small) = (one, other) if one[0] >= other[0] else (other, one)
        reach = depth // (MIN_REPEATS - 1)
        for word, places in small.items():
            for x in places:
                if reach < len(lists):
                    near = [y for y in range(x - reach, x + reach + 1) if left.get(y, word) != word and _holds(lists.get(left[y]), y)]
                else:
                    near = [y for w, held in lists.items() if w != word
                            for at in [bisect_left(held, x)] for y in held[max(at - 1, 0):at + 1]]
                for y in near:
                    if depth >= least_shared(abs(x - y)):
                        yield min(x, y), max(x, y), depth
        for word, places in small.items():
            held = lists.setdefault(word, [])
            for x in places:
                insort(held, x)
        merged.append((size + fewer, lists))

    merged: list[tuple[int, dict]] = []
    for x, depth in zip(positions, shared):
        node = (1, {left[x]: [x]})
        while open_intervals and open_intervals[-1][0] >= depth:
            deeper, held = open_intervals.pop()
            yield from join(held, node, deeper)
            node = merged.pop()
        if depth:
            open_intervals.append((depth, node))


def _holds(places: list[int] | None, x: int) -> bool:
    at = bisect_left(places, x) if places else 0
    return bool(places) and at < len(places) and places[at] == x


def _repeating(codes: np.ndarray, left: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Numbers of the texts in which some `SHALLOWEST` words occur again after another left word.

    Told by sums, which can coincide for different words: that only adds texts.
    """
    n = len(codes) - SHALLOWEST + 1
    if n < 2:
        return owner[:0]
    scattered = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    scattered ^= scattered >> np.uint64(29)
    sums = np.zeros(n, np.uint64)
    for i in range(SHALLOWEST):
        sums = sums * np.uint64(0xBF58476D1CE4E5B9) + scattered[i:i + n]
    order = np.argsort(sums)
    sums, before = sums[order], left[order]
    return np.unique(owner[order[1:]][(sums[1:] == sums[:-1]) & (before[1:] != before[:-1])])


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of the runs of each text, given as its words; by start, then period.

    The period is the smallest one of the stretch. Memory grows with the words of
    the given texts times the logarithm of the longest repeat.
    """
    found: list[dict] = [{} for _ in texts]
    numbers = _Codes()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    words = np.concatenate([np.zeros(0, np.int64), *(np.fromiter(map(numbers.__getitem__, t), np.int64, len(t)) for t in texts)])
    owner = np.repeat(np.arange(len(texts)), sizes)
    # Words of different texts get different codes, so nothing repeats across texts.
    codes = words + owner * len(numbers)
    left = np.concatenate([[-1], codes[:-1]])
    chosen = np.isin(owner, _repeating(codes, left, owner))
    codes, left, owner = codes[chosen], left[chosen], owner[chosen]
    if not len(codes):
        return [[] for _ in texts]
    first = np.searchsorted(owner, np.arange(len(texts)))
    left[first[np.unique(owner)]] = -1
    order, levels = _ranks(codes)
    shared = _shared_lengths(order, levels)
    shared[shared < SHALLOWEST] = 0
    # Trees whose suffixes all have the same left word hold no maximal pair.
    starts = np.flatnonzero(np.concatenate([[True], shared[:-1] == 0]))
    differs = np.concatenate([(left[order[1:]] != left[order[:-1]]) & (shared[:-1] > 0), [False]])
    useful = np.repeat(np.logical_or.reduceat(differs, starts), np.diff(np.append(starts, len(order))))
    order, shared = order[useful], shared[useful]
    positions = order.tolist()
    for a, b, depth in _pairs(positions, shared.tolist(), dict(zip(positions, left[order].tolist()))):
        text = owner[a]
        run = (int(a - first[text]), b - a + depth)
        found[text][run] = min(b - a, found[text].get(run, b - a))
    return [sorted((*run, period) for run, period in runs.items()) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, without those that a run repeats after its first unit."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, `runs` (start, length and period in words, by start, then period) and the collapsed `text` of every row.

    Words are separated by ASCII white space. A run has six words and four units or
    more; partial last units count. The collapsed text keeps one unit of each run.
    Null and empty texts have no words, no runs and an empty collapsed text. Repeated
    rows are each returned.
    """
    def work(texts: list[str]) -> dict:
        words = [text.encode("utf-8", "surrogatepass").split() for text in texts]
        runs = find_runs(words)
        return {"n_words": list(map(len, words)), "runs": runs, "collapsed": [collapse(w, r).decode("utf-8", "surrogatepass") for w, r in zip(words, runs)]}

    return map_texts(texts_of(docs), work, f"n_words long, {RUNS}, collapsed string").withColumnRenamed("collapsed", "text")
