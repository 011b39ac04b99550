"""Rule, feature, decoding and metric edge cases on small hand-built rows."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskpulse.functions import rules
from riskpulse.functions.features import amount_over_balance, days_since_last
from riskpulse.functions.messages import decode_payload, payload_problems
from riskpulse.operators.metrics import classification_report, confusion_matrix, roc_curve
from riskpulse.operators.scoring import amount_cut, with_fraud_score
from riskpulse.schemas import TRANSACTION_SCHEMA, VITALS_FIELDS


def _txns(spark, rows):
    """Rows of (amount, logins, balance) widened to the declared schema."""
    full = []
    for i, (amount, logins, balance) in enumerate(rows):
        full.append((f"TX{i:012d}", "AC1", amount, None, "Debit", "Town", "D1", "10.0.0.1", "M1", "Online",
                     40, "Clerk", 10.0, logins, balance, None))
    return spark.createDataFrame(full, TRANSACTION_SCHEMA)


BASE = [(float(a), 1, 1000.0) for a in range(1, 51)]


@pytest.mark.parametrize("probe,score,label", [
    ((500.0, 3, 100.0), 3, 1),      # every rule fires; three logins is inclusive
    ((500.0, 2, 100.0), 2, 0),      # two rules are not enough
    ((500.0, 3, 500.0), 2, 0),      # amount equal to the balance does not fire
    ((50.0, 3, 10.0), 2, 0),        # amount equal to the percentile does not fire
    ((500.0, None, None), 1, 0),    # a NULL condition scores 0
    ((None, 5, 100.0), 1, 0),       # NULL amount is left out of the percentile
    ((5.0, 1, -20.0), 1, 0),        # a positive amount exceeds a negative balance
    ((float("nan"), 3, 1.0), 1, 0),  # NaN counts as NULL, never as a huge amount
])
def test_fraud_score_probe_rows(spark, probe, score, label):
    df = _txns(spark, BASE + [probe])
    scored = with_fraud_score(df, amount_cut(df))
    row = scored.where(F.col("TransactionID") == f"TX{50:012d}").first()
    assert (row["FraudScore"], row["FraudLabel"]) == (score, label)


def test_percentile_interpolates_and_skips_nulls(spark):
    cut = amount_cut(_txns(spark, BASE + [(None, 5, 100.0)]))
    assert cut.n == 50 and cut.value == pytest.approx(49.02)
    assert amount_cut(_txns(spark, [(None, 1, 1.0)])).value is None


def test_features(spark):
    df = spark.createDataFrame([
        (50.0, 200.0, datetime(2024, 1, 2, 0, 0, 1), datetime(2024, 1, 1, 23, 59, 59)),
        (50.0, -200.0, datetime(2024, 1, 1, 23, 59, 59), datetime(2024, 1, 1, 0, 0, 1)),
        (50.0, 0.0, datetime(2024, 2, 28), datetime(2024, 3, 1)),
        (50.0, None, datetime(2024, 2, 28), None),
    ], "a double, b double, cur timestamp_ntz, prev timestamp_ntz")
    got = df.select(amount_over_balance("a", "b").alias("r"), days_since_last("cur", "prev").alias("d")).collect()
    assert [(r["r"], r["d"]) for r in got] == [(0.25, 1.0), (-0.25, 0.0), (None, -2.0), (None, None)]


@pytest.mark.parametrize("hr,spo2,mx,mn,status", [
    (121, 95, 120, 92, "CRITICAL"), (80, 91, 120, 92, "CRITICAL"), (120, 92, 120, 92, "NORMAL"),
    (150, 85, None, None, "NORMAL"), (80, 85, None, 92, "NORMAL"), (121, 95, 120, None, "CRITICAL"),
    (None, 85, 120, 92, "CRITICAL"), (None, 95, 120, 92, "NORMAL"),
])
def test_alert_status_truth_table(spark, hr, spo2, mx, mn, status):
    df = spark.createDataFrame([(hr, spo2, mx, mn)], "heart_rate int, spo2 int, max_heart_rate int, min_spo2 int")
    assert df.select(rules.alert_status().alias("s")).first()["s"] == status


def test_off_hours_and_weekend(spark):
    df = spark.createDataFrame([
        (datetime(2025, 1, 6, 21, 59, 59),), (datetime(2025, 1, 6, 22, 0, 0),), (datetime(2025, 1, 7, 5, 59, 0),),
        (datetime(2025, 1, 7, 6, 0, 0),), (datetime(2025, 1, 11, 12, 0, 0),), (None,)], "ts timestamp_ntz")
    got = [r[0] for r in df.select(rules.off_hours_or_weekend("ts")).collect()]
    assert got == [0, 1, 1, 0, 1, 0]


# Payloads below are made up for the test.
@pytest.mark.parametrize("payload,expected", [
    (b'{"patient_id":"p1","heart_rate":80,"spo2":97,"timestamp":"t","x":1}', ("p1", 80, 97, "t")),
    (b'{"patient_id":"p1"}', ("p1", None, None, None)),
    (b'{"patient_id":"p1","heart_rate":"80","spo2":97}', ("p1", None, 97, None)),
    (b'{"patient_id":"p1","heart_rate":80.5,"spo2":8e1}', ("p1", None, None, None)),
    (b'{"patient_id":"p1","heart_rate":80.0,"spo2":null}', ("p1", None, None, None)),
    (b'{"patient_id":"p1","heart_rate":3000000000}', ("p1", None, None, None)),
    (b'{"patient_id":5,"timestamp":7}', (None, None, None, None)),
    (b"{'patient_id':'p1'}", (None, None, None, None)),
    (b'{"patient_id":"p1"} trailing', (None, None, None, None)),
    (b'{"patient_id":"p1"}{"patient_id":"p2"}', (None, None, None, None)),
    (b'[{"patient_id":"p1"}]', (None, None, None, None)),
    (b'{"patient_id":"p\xff1"}', (None, None, None, None)),
    (b"not json", (None, None, None, None)),
    (b"", (None, None, None, None)),
    (None, (None, None, None, None)),
    (b' {"patient_id":"P1 ","heart_rate":-1} ', ("P1 ", -1, None, None)),
    (b'{"patient_id":"p1","heart_rate":80,"patient_id":"p2"}', ("p2", 80, None, None)),  # a repeated key: last wins
])
def test_strict_payload_decoding(spark, payload, expected):
    df = spark.createDataFrame([(payload,)], "value binary")
    row = decode_payload(df, "value", VITALS_FIELDS, []).first()
    assert tuple(row) == expected


def test_a_payload_is_parsed_once(spark):
    # Filters on a decoded field must not bring the parse back either.
    df = spark.createDataFrame([(b'{"patient_id":"p1"}',)], "value binary")
    for decoded in (decode_payload(df, "value", VITALS_FIELDS, []).where("patient_id is not null"),
                    payload_problems(df, "value", []).where("reason is not null")):
        plan = decoded._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(ArrayType") == 1


def test_fail_fast_decoding_stops_on_a_bad_payload(spark):
    ok = spark.createDataFrame([(b'{"patient_id":"p1"}',), (None,)], "value binary")
    assert [r[0] for r in decode_payload(ok, "value", VITALS_FIELDS, [], fail_fast=True).collect()] == ["p1", None]
    bad = spark.createDataFrame([(b'{"patient_id":"p1"} extra',)], "value binary")  # made up for the test
    with pytest.raises(Exception, match="not exactly one JSON object"):
        decode_payload(bad, "value", VITALS_FIELDS, [], fail_fast=True).collect()


def test_zero_balance_can_raise_instead_of_null(spark):
    df = spark.createDataFrame([(50.0, 0.0)], "a double, b double")
    assert df.select(amount_over_balance("a", "b")).first()[0] is None
    with pytest.raises(Exception):
        df.select(amount_over_balance("a", "b", on_zero="error")).collect()


def test_payload_problems(spark):
    df = spark.createDataFrame([(None,), (b"nope",), (b'{"heart_rate":1}',), (b'{"patient_id":"a"}',)],
                               "value binary")
    got = [r[0] for r in payload_problems(df, "value", []).collect()]
    assert got == ["null_value", "bad_json", "no_patient_id", None]


def test_metrics_on_a_known_example(spark):
    df = spark.createDataFrame([(0, 0.1, 0), (0, 0.4, 0), (1, 0.35, 0), (1, 0.8, 1)],
                               "actual int, score double, predicted int")
    cm = {(r["actual"], r["predicted"]): r["count"] for r in confusion_matrix(df).collect()}
    assert cm == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 1}
    rep = {r["class"]: r for r in classification_report(df).collect()}
    assert rep["0"]["precision"] == pytest.approx(2 / 3) and rep["0"]["recall"] == 1.0
    assert rep["0"]["f1"] == pytest.approx(0.8) and rep["1"]["f1"] == pytest.approx(2 / 3)
    assert rep["accuracy"]["precision"] == 0.75 and rep["accuracy"]["support"] == 4
    roc = roc_curve(df).collect()
    assert roc[0]["auc"] == pytest.approx(0.75)
    assert [r["threshold"] for r in roc] == sorted([r["threshold"] for r in roc], reverse=True)
    assert (roc[-1]["fpr"], roc[-1]["tpr"]) == (1.0, 1.0)


def test_report_with_an_empty_class_gives_zeros(spark):
    df = spark.createDataFrame([(0, 0), (1, 0)], "actual int, predicted int")
    rep = {r["class"]: r for r in classification_report(df).collect()}
    assert (rep["1"]["precision"], rep["1"]["recall"], rep["1"]["f1"]) == (0.0, 0.0, 0.0)
    assert roc_curve(spark.createDataFrame([(0, 0.5)], "actual int, score double")).first()["auc"] is None
