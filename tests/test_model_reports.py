"""Reports on the models and the approximate jobs, each recomputed from the rows it sums up."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskpulse.config import checkpoint_root
from riskpulse.plans import fraud, models, streams
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def mart(spark, data_dir):
    return fraud.build_fraud_mart(spark, data_dir).toPandas()


def test_anomaly_reports_sum_up_the_flags(spark, data_dir, mart):
    scored = models.anomaly_scores(spark, data_dir).select("TransactionID", "Channel", "Anomaly").collect()
    preview = [tuple(r) for r in models.anomaly_preview(spark, data_dir).collect()]
    assert preview == sorted((r["TransactionID"], r["Anomaly"]) for r in scored)[:5]
    rates = {r["Channel"]: r for r in models.anomaly_rate_by_channel(spark, data_dir).collect()}
    anomalies = Counter(r["Channel"] for r in scored if r["Anomaly"] == -1)
    assert {c: r["transactions"] for c, r in rates.items()} == Counter(r["Channel"] for r in scored)
    assert {c: r["anomalies"] for c, r in rates.items() if r["anomalies"]} == anomalies
    assert all(r["anomaly_rate"] == pytest.approx(r["anomalies"] / r["scored"]) for r in rates.values())
    table = models.anomalies_vs_rule_labels(spark, data_dir).collect()
    assert sum(r["count"] for r in table if r["Anomaly"] == -1) == sum(anomalies.values())
    assert sum(r["count"] for r in table if r["FraudLabel"] == 1) == mart["FraudLabel"].sum()


def test_classifier_reports_sum_up_its_predictions(spark, data_dir):
    rows = models.fraud_classifier_predictions(spark, data_dir).collect()
    held_out = fraud.classifier_training_rows(spark, data_dir).where("is_test").select("TransactionID", "FraudLabel").collect()
    assert_same_rows([r[:2] for r in rows], held_out)
    assert all(r["prediction"] == (r["probability"] > 0.5) for r in rows)
    matrix = {(r["actual"], r["predicted"]): r["count"] for r in models.fraud_classifier_confusion(spark, data_dir).collect() if r["count"]}
    assert matrix == Counter((r["FraudLabel"], r["prediction"]) for r in rows)
    yes, no = ([r["probability"] for r in rows if r["FraudLabel"] == label] for label in (1, 0))
    area = sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no)) if yes and no else None
    curve = models.fraud_classifier_roc(spark, data_dir).collect()
    assert {r["threshold"] for r in curve} == {r["probability"] for r in rows}
    assert all(r["auc"] == (area if area is None else pytest.approx(area)) for r in curve)


def test_approximate_jobs_stay_near_the_exact_cut(spark, data_dir, mart):
    usable = fraud.read_transactions(spark, data_dir).where("TransactionAmount is not null and not isnan(TransactionAmount)")
    amounts = sorted(r[0] for r in usable.select("TransactionAmount").collect())
    n, value = fraud.approx_amount_p98(spark, data_dir, accuracy=100).first()
    at = 0.98 * (len(amounts) - 1)
    assert n == len(amounts) and amounts[int(at - n / 100) - 1] <= value <= amounts[min(int(at + n / 100) + 2, n - 1)]
    approximate = fraud.approx_fraud_mart(spark, data_dir, accuracy=100).toPandas()
    assert len(approximate) == len(mart)
    assert abs(approximate["FraudScore"].sum() - mart["FraudScore"].sum()) <= n / 100 + 2


def test_alerts_as_processed_hold_each_patients_latest_reading(spark, data_dir):
    facts = ["patient_id", "heart_rate", "spo2", "timestamp"]
    got = streams.stream_alerts_as_processed(spark, data_dir)
    assert_same_rows(got.select(*facts).collect(), streams.stream_vitals_alerts(spark, data_dir).select(*facts).collect())
    assert {r[0] for r in got.select("status").distinct().collect()} <= {"NORMAL", "CRITICAL"}


def test_detectors_predict_only_the_compared_transactions(spark, data_root, monkeypatch):
    predicted = []

    def probabilities(model, rows):
        predicted.append(rows.count())
        return rows.withColumns({"FraudProbability": F.lit(0.5), "FraudPrediction": F.lit(0)})

    monkeypatch.setattr(models, "saved_classifier", lambda *_: None)
    monkeypatch.setattr(models, "_fit_on_reviews", lambda *_: (None, None))
    monkeypatch.setattr(models, "with_fraud_probability", probabilities)
    monkeypatch.setattr(models, "with_anomalies", lambda _, txns, inputs: inputs.withColumns({"AnomalyScore": F.lit(0.5), "Anomaly": F.lit(1)}))
    checkpoint_root(spark)
    rows = models.compare_fraud_detectors(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len(rows) == 4 and predicted == [rows[0]["compared"]] * 2
