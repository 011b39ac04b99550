"""Skew-safe operators against brute-force versions on small built rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskpulse.operators.accounts import burst_counts, count_per_account
from riskpulse.operators.metrics import running_totals_desc
from riskpulse.operators.quantiles import BINS, approx_percentile, exact_percentile
from riskpulse.operators.sequence import max_before, previous_in_order


def _continuous(values, q):
    v = sorted(values)
    pos = q * (len(v) - 1)
    lo = int(np.floor(pos))
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


@pytest.mark.parametrize("bins", [2, 50, BINS])
def test_exact_percentile_matches_sorting(spark, bins):
    rnd = random.Random(7)
    values = [round(rnd.lognormvariate(4, 1.2), 2) for _ in range(5000)] + [5.0] * 3000 + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    clean = [v for v in values if v is not None and v == v]
    for q in (0.0, 0.5, 0.98, 1.0):
        n, got = exact_percentile(df, "x", q, bins)
        assert n == len(clean) and got == pytest.approx(_continuous(clean, q), rel=1e-12)


def test_exact_percentile_of_extreme_values(spark):
    values = [-1.7e308, -5e-324, -0.0, 0.0, 5e-324, 1e-300, 1.0, 1.0 + 2**-52, 1e300, 1.7e308]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for i in range(len(values)):
        assert exact_percentile(df, "x", i / (len(values) - 1)) == (len(values), pytest.approx(values[i], rel=1e-15, abs=0))


def test_approx_percentile_rank_bound(spark):
    values = list(range(100000))
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    n, p = approx_percentile(df, "x", 0.98)
    assert n == 100000 and abs(p - 0.98 * n) <= 0.001 * n + 1


def test_count_per_account_counts_copies_and_gives_zero_to_null(spark):
    df = spark.createDataFrame([("a",), ("a",), ("A",), (None,), ("a ",)], "AccountID string")
    got = sorted((r["AccountID"] or "", r["c"]) for r in count_per_account(df, "AccountID", "c").collect())
    assert got == [("", 0), ("A", 1), ("a", 2), ("a", 2), ("a ", 1)]


def test_burst_counts_match_brute_force(spark):
    rnd = random.Random(3)
    start = datetime(2025, 3, 1)
    rows = []
    for i in range(600):
        acct = rnd.choice(["hot", "hot", "hot", "b", "c", None])
        ts = None if rnd.random() < 0.03 else start + timedelta(seconds=rnd.randrange(0, 4000))
        rows.append((f"t{i}", acct, ts))
    rows += [("dup1", "b", start + timedelta(seconds=600)), ("dup2", "b", start + timedelta(seconds=600)),
             ("edge", "b", start + timedelta(seconds=900))]
    df = spark.createDataFrame(rows, "TransactionID string, AccountID string, TransactionDate timestamp_ntz")
    got = {r["TransactionID"]: r["BurstCount"] for r in burst_counts(df).collect()}
    for tid, acct, ts in rows:
        want = 0 if acct is None or ts is None else sum(
            1 for _, a, t in rows if a == acct and t is not None and ts - timedelta(seconds=300) <= t <= ts)
        assert got[tid] == want, tid


def test_previous_in_order_and_max_before_match_brute_force(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["p", "p", "q"]), i, rnd.choice(["2026-03-01T0", "2026-03-01T1", "2026-03-02T0", None]),
             rnd.choice(["A", "B"])) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, off long, ts string, v string")
    order = F.struct(F.col("ts").isNotNull(), F.coalesce("ts", F.lit("")), F.col("off"))
    chunk = F.struct(F.col("ts").isNotNull(), F.substring("ts", 1, 12))
    got = {r["off"]: r["prev"] for r in previous_in_order(df, ["k"], order, chunk, "v", "prev").collect()}

    def key(r):
        return (r[2] is not None, r[2] or "", r[1])
    for k in ("p", "q"):
        seq = sorted([r for r in rows if r[0] == k], key=key)
        for before, cur in zip([None] + seq[:-1], seq):
            assert got[cur[1]] == (before[3] if before else None)
    present = df.where(F.col("ts").isNotNull())
    got_max = {r["off"]: r["m"] for r in max_before(present, ["k"], F.col("off"), F.floor(F.col("off") / 37),
                                                     "ts", "m").collect()}
    for k in ("p", "q"):
        seq = sorted([r for r in rows if r[0] == k and r[2] is not None], key=lambda r: r[1])
        for i, cur in enumerate(seq):
            earlier = [r[2] for r in seq[:i]]
            assert got_max[cur[1]] == (max(earlier) if earlier else None)


def test_running_totals_bucketed_equals_single_window(spark):
    rnd = random.Random(5)
    rows = [(float(i) + rnd.random() / 2, rnd.randrange(3), rnd.randrange(5)) for i in range(3000)]
    df = spark.createDataFrame(rows, "s double, pos long, neg long")
    one = {r["s"]: (r["cum_pos"], r["cum_neg"]) for r in running_totals_desc(df, "s", ["pos", "neg"]).collect()}
    many = {r["s"]: (r["cum_pos"], r["cum_neg"])
            for r in running_totals_desc(df, "s", ["pos", "neg"], per_bucket=200).collect()}
    assert one == many
    top = max(one)
    assert one[top] == next((p, n) for s, p, n in rows if s == top)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6), st.sampled_from([0.0, 7.5, float("nan")])),
                       min_size=1, max_size=400),
       q=st.sampled_from([0.0, 0.02, 0.5, 0.98, 1.0]))
def test_percentile_of_any_values_equals_sorting(spark, values, q):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    clean = [v for v in values if v is not None and v == v]
    n, got = exact_percentile(df, "x", q, 16)
    assert n == len(clean)
    if clean:
        assert got == pytest.approx(_continuous(clean, q), rel=1e-12, abs=1e-9)
    else:
        assert got is None


def test_salted_joins_split_hot_keys_and_keep_results(spark):
    from riskpulse.operators.joins import join_per_key
    start = datetime(2025, 3, 1)
    # One account holds most rows, many of them exact copies at one time.
    rows = [("hot", start)] * 300 + [("hot", start + timedelta(seconds=i)) for i in range(200)] \
        + [("cold", start + timedelta(seconds=7 * i)) for i in range(50)] + [(None, start)]
    df = spark.createDataFrame([(f"t{i}", a, t) for i, (a, t) in enumerate(rows)],
                               "TransactionID string, AccountID string, TransactionDate timestamp_ntz")
    counted = {r["TransactionID"]: r["c"] for r in count_per_account(df, "AccountID", "c", min_hot_rows=10).collect()}
    assert counted == {f"t{i}": (0 if a is None else sum(1 for b, _ in rows if b == a)) for i, (a, t) in enumerate(rows)}
    bursts = {r["TransactionID"]: r["BurstCount"] for r in burst_counts(df, min_hot_rows=10).collect()}
    for i, (a, t) in enumerate(rows):
        want = 0 if a is None else sum(1 for b, u in rows if b == a and t - timedelta(seconds=300) <= u <= t)
        assert bursts[f"t{i}"] == want
    per_key = df.groupBy("AccountID").count()
    plan = join_per_key(df, per_key, ["AccountID"], "count", min_hot_rows=10, max_hot_keys=2)
    assert "_salt" in plan._jdf.queryExecution().analyzed().toString()
    assert plan.count() == len(rows)


def test_join_small_side_beyond_the_bound_keeps_rows(spark):
    from riskpulse.operators.joins import join_small_side
    readings = spark.createDataFrame([("hot", i) for i in range(300)] + [("cold", 1), ("none", 2), (None, 3)],
                                     "patient_id string, v int")
    limits = spark.createDataFrame([("hot", 120), ("cold", 110)], "patient_id string, max_heart_rate int")
    broadcast = join_small_side(readings, limits, "patient_id").collect()
    salted = join_small_side(readings, limits, "patient_id", max_rows=0, min_hot_rows=10).collect()
    key = sorted((r["patient_id"] or "", r["v"], r["max_heart_rate"]) for r in broadcast)
    assert key == sorted((r["patient_id"] or "", r["v"], r["max_heart_rate"]) for r in salted)
    assert len(key) == 303 and sum(1 for k in key if k[2] == 120) == 300



def test_spread_only_touches_inputs_with_fewer_splits_than_cores(spark):
    from riskpulse.sources.tables import spread
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    wide = spark.range(100).repartition(cores * 2)
    assert spread(narrow).rdd.getNumPartitions() == cores
    assert spread(wide) is wide


def test_write_once_keeps_a_committed_folder(spark, scratch):
    import os
    from riskpulse.sources.tables import write_once
    path = os.path.join(scratch, "once")
    write_once(spark.range(3), path)
    write_once(spark.range(10), path)
    assert spark.read.parquet(path).count() == 3


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                                 st.one_of(st.none(), st.integers(0, 1500))), min_size=1, max_size=60),
       hot=st.sampled_from([3, 10 ** 9]))
def test_burst_counts_property(spark, events, hot):
    start = datetime(2025, 6, 1)
    rows = [(f"t{i}", a, None if s is None else start + timedelta(seconds=s)) for i, (a, s) in enumerate(events)]
    df = spark.createDataFrame(rows, "TransactionID string, AccountID string, TransactionDate timestamp_ntz")
    got = {r["TransactionID"]: r["BurstCount"] for r in burst_counts(df, min_hot_rows=hot).collect()}
    for tid, a, t in rows:
        want = 0 if a is None or t is None else sum(
            1 for _, b, u in rows if b == a and u is not None and t - timedelta(seconds=300) <= u <= t)
        assert got[tid] == want


def test_ordered_ranges_split_one_key(spark):
    from riskpulse.operators.sequence import in_ranges, previous_in_order
    df = spark.createDataFrame([("k", i, i % 3) for i in range(4000)] + [("other", 1, 9)], "k string, at long, v long").repartition(5)
    # So few rows would otherwise be put into one partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranged = in_ranges(df, ["k"], F.struct("at"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    sizes = [r["count"] for r in ranged.where("k = 'k'").groupBy("_range").count().collect()]
    assert len(sizes) > 4 and max(sizes) < 1500
    found = previous_in_order(ranged, ["k"], F.struct("at"), F.col("_range"), "v", "before").collect()
    assert {(r["k"], r["at"]): r["before"] for r in found} == {("k", i): (i - 1) % 3 if i else None for i in range(4000)} | {("other", 1): None}


def test_only_large_keys_are_split_in_ranges(spark):
    from riskpulse.operators.sequence import in_ranges
    # The missing key is as large as "k" and must be split like it.
    rows = [(k, i, (i * 7) % 50 if i % 3 else None) for k in ("k", None) for i in range(900)] + [(f"small{i % 40}", i, i % 5) for i in range(800)]
    df = spark.createDataFrame(rows, "k string, at long, v long").repartition(5)
    ranged = in_ranges(df, ["k"], F.struct("at"))
    assert {r["k"] for r in ranged.where("_range is not null").select("k").distinct().collect()} == {"k", None}
    assert ranged.count() == len(rows)
    expected = {}
    for k in {r[0] for r in rows}:
        newest = None
        for _, at, v in sorted((r for r in rows if r[0] == k), key=lambda r: r[1]):
            expected[k, at] = newest
            newest = v if newest is None else max(newest, v or 0)
    found = max_before(ranged, ["k"], F.struct("at"), F.col("_range"), "v", "before")
    assert {(r["k"], r["at"]): r["before"] for r in found.where("k is not null").collect()} == {x: v for x, v in expected.items() if x[0]}
    even = in_ranges(df.where("k like 'small%'"), ["k"], F.struct("at"))
    assert even.where("_range is not null").count() == 0 and even.count() == 800
