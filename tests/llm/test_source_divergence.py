"""Divergences between sources against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskpulse.llm import source_divergence


def plain(rows: list[tuple]) -> Counter:
    spread, uses, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in [tuple(v or "" for v in r) for r in rows]:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        sources[lang].add(source)
        spread[lang].update(set(terms))
        uses[lang, source].update(terms)
    out: Counter = Counter()
    for lang, names in sources.items():
        common = [t for t, n in spread[lang].items() if n >= 10]
        everything = sum((uses[lang, s] for s in names), Counter())

        def share(counts: Counter) -> dict:
            total = sum(counts[t] for t in common) + 2 * len(common)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in common}

        p, q = {s: share(uses[lang, s]) for s in names}, share(everything)
        far = lambda a, b: (a - b) ** 2 // (a + b)
        for s in names:
            pairs = [(o, sum(far(p[s][t], p[o][t]) for t in common)) for o in names if o != s]
            terms = [(t, far(p[s][t], q[t])) for t in common if uses[lang, s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
                out.update((lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1))
    return out


@pytest.mark.parametrize("held", [source_divergence.HELD, 40])
def test_divergences_equal_the_plain_version(spark, monkeypatch, held):
    monkeypatch.setattr(source_divergence, "HELD", held)
    rng = random.Random(8)
    words = ["The", "the", "House", "é", "ÉTÉ", "über", "x1y", "a-b", "日本", "rain", "boat", "ink", "oak", "elm"]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "é", None]), " ".join(rng.choices(words, k=rng.randint(0, 30)))) for _ in range(400)]
    rows += [("few", "a", "one text"), ("few", "b", None), ("alone", "only", "x"), ("en", "silent", "12 34 !")] + [("en", "a", "oak " * 3000)] * 2
    docs = spark.createDataFrame([(*r, "n") for r in rows], "lang string, source string, text string, value string").repartition(6)
    assert Counter(map(tuple, source_divergence.source_divergences(docs).collect())) == plain(rows)
    assert source_divergence.source_divergences(docs.limit(0)).collect() == []


def test_shares_of_huge_counts_are_exact():
    counts, totals = np.array([10**15 - 7, 3, 10**14 + 1]), np.array([4 * 10**15 + 1] * 3)
    assert source_divergence.shares(counts, totals).tolist() == [1 + 10**9 * int(c) // int(t) for c, t in zip(counts, totals)]
