"""Leads for investigators and merged transactions, on small built tables and the sample tables."""

from __future__ import annotations

import os
import random
from collections import defaultdict

from riskpulse.operators.linked import linked_members
from riskpulse.plans import investigation


def test_linked_members_equal_a_search(spark):
    rng = random.Random(2)
    pairs = [(f"a{i:03}", f"g{j}") for i in range(300) for j in rng.sample(range(260), rng.choice([1, 1, 2]))]
    pairs += [(f"chain{i:03}", f"c{j}") for i in range(60) for j in (i, i + 1)] + [("a001", None), (None, "g1")]
    members, groups = defaultdict(set), defaultdict(set)
    for m, g in pairs:
        if m and g:
            members[g].add(m)
            groups[m].add(g)
    expected: dict = {}
    for start in sorted(groups):
        todo = [start] if start not in expected else []
        while todo:
            m = todo.pop()
            if m not in expected:
                expected[m] = start
                todo += [other for g in groups[m] for other in members[g]]
    found = linked_members(spark.createDataFrame(pairs, "m string, g string"), "m", "g")
    assert {r["m"]: r["ring"] for r in found.collect()} == expected


def test_review_queue_ranks_each_day(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    queue = investigation.fraud_review_queue(spark, data_dir).collect()
    reviewed = {r[0] for r in spark.read.parquet(f"{data_dir}/txn_labels.parquet").select("TransactionID").collect()}
    days = defaultdict(list)
    for r in queue:
        days[r["day"]].append(r)
    assert len(days) > 300 and not reviewed & {r["TransactionID"] for r in queue}
    for rows in days.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 20
        assert rows == sorted(rows, key=lambda r: (-r["expected_loss"], r["TransactionID"]))
