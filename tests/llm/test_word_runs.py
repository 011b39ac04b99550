"""Periodic runs against their definition, word by word. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskpulse.llm import word_runs


def by_definition(words: list[bytes]) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(words) // word_runs.MIN_REPEATS + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if length >= max(word_runs.MIN_WORDS, word_runs.MIN_REPEATS * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted((*run, period) for run, period in found.items())


unit = st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=6)
text = st.lists(st.tuples(unit, st.integers(1, 9)), max_size=5).map(lambda parts: [w for own, times in parts for w in own * times])


@settings(max_examples=300, deadline=None)
@given(st.lists(text, min_size=1, max_size=5))
def test_runs_equal_their_definition(texts):
    assert word_runs.find_runs(texts) == [by_definition(t) for t in texts]


@pytest.mark.parametrize("words", [[b"la"] * 20_000, [b"a", b"b"] * 9_999 + [b"a"]])
def test_one_word_or_two_all_the_way(words):
    assert word_runs.find_runs([words]) == [[(0, len(words), len(set(words)))]]


def test_a_line_repeated_between_others_is_no_run():
    rng = random.Random(4)
    line = [b"this", b"line", b"comes", b"again", b"and", b"again"]
    words = [w for i in range(3000) for w in (*line, f"word{rng.random()}".encode())]
    assert word_runs.find_runs([words]) == [[]]


def test_collapsed_rows_of_an_odd_table(spark):
    rows = [(1, "x go go go\tgo\ngo  go y", "n"), (1, "x go go go\tgo\ngo  go y", "n"), (2, None, None), (None, "", "n"), (3, " é é é é é é ", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(((r["doc_id"] or 0, r["n_words"], [tuple(run) for run in r["runs"]], r["text"]) for r in word_runs.collapse_runs(docs).collect()))
    assert found == [(0, 0, [], ""), (1, 8, [(1, 6, 1)], "x go y"), (1, 8, [(1, 6, 1)], "x go y"), (2, 0, [], ""), (3, 5, [], "é é é é é é")]
    assert word_runs.collapse_runs(docs.limit(0)).collect() == []
