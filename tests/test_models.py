"""Models: planted outliers, determinism, and a learnable rule."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from riskpulse.models.isolation_forest import average_path, fit_isolation_forest
from riskpulse.plans import models


def test_average_path_constants():
    assert average_path(1) == 0.0 and average_path(2) == 1.0
    assert abs(average_path(256) - 10.2448) < 1e-3


def test_isolation_forest_finds_planted_outliers(spark):
    rng = np.random.default_rng(1)
    inliers = rng.random((980, 3))
    outliers = 100 + rng.random((20, 3)) * 50 * rng.choice([-1, 1], size=(20, 3))
    rows = [(f"r{i}", *map(float, x)) for i, x in enumerate(np.vstack([inliers, outliers]))]
    df = spark.createDataFrame(rows, "TransactionID string, a double, b double, c double")
    model = fit_isolation_forest(df, ["a", "b", "c"], ["TransactionID"], trees=100, sample=256, seed=42)
    scored = model.score(df).collect()
    top = sorted(scored, key=lambda r: -r["AnomalyScore"])[:20]
    assert {r["TransactionID"] for r in top} == {f"r{i}" for i in range(980, 1000)}
    again = model.score(df.repartition(7)).collect()
    assert {r["TransactionID"]: r["AnomalyScore"] for r in scored} == \
        {r["TransactionID"]: r["AnomalyScore"] for r in again}
    refit = fit_isolation_forest(df.repartition(5), ["a", "b", "c"], ["TransactionID"])
    assert sorted(model.nodes.collect()) == sorted(refit.nodes.collect())


def test_isolation_forest_leaves_null_features_unscored(spark):
    df = spark.createDataFrame([("x", 1.0, None), ("y", 2.0, 3.0), ("z", float("nan"), 1.0), ("w", 4.0, 1.0)],
                               "TransactionID string, a double, b double")
    model = fit_isolation_forest(df, ["a", "b"], ["TransactionID"], trees=10, sample=256)
    got = {r["TransactionID"]: r["AnomalyScore"] for r in model.score(df).collect()}
    assert got["x"] is None and got["z"] is None and 0 < got["y"] <= 1


def test_classifier_and_anomaly_jobs_on_sample_tables(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    report = {r["class"]: r for r in models.train_fraud_classifier(spark, data_dir).collect()}
    assert set(report) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert all(0 <= r["precision"] <= 1 and 0 <= r["recall"] <= 1 for r in report.values())
    flags = models.flag_transaction_anomalies(spark, data_dir)
    counts = {r["Anomaly"]: r["count"] for r in flags.groupBy("Anomaly").count().collect()}
    scored = counts.get(-1, 0) + counts.get(1, 0)
    # Strictly above the interpolated percentile leaves ceil(0.02 * (n - 1)) rows: 2% plus under one row.
    assert counts.get(-1, 0) <= 0.02 * scored + 1 and counts.get(-1, 0) >= 0.015 * scored
    assert flags.count() == spark.read.parquet(f"{data_dir}/bank_txns.parquet").count()
    importance = models.fraud_classifier_importance(spark, data_dir).collect()
    assert abs(sum(r["importance"] for r in importance) - 1) < 1e-9
    assert flags.where(F.col("AnomalyScore") > 1).count() == 0


def test_extreme_amounts_are_anomalies_and_published_scores_agree(spark, data_root):
    from riskpulse.operators.quantiles import exact_percentile
    from riskpulse.plans import fraud
    from riskpulse.sources.tables import read_transactions
    data_dir = os.path.join(data_root, "sf0.01")
    txns = read_transactions(spark, data_dir)
    _, p999 = exact_percentile(txns, "TransactionAmount", 0.999)
    scores = models.publish_model_scores(spark, data_dir)
    assert scores.count() == txns.count()
    extreme = scores.join(txns.where(F.col("TransactionAmount") > p999).select("TransactionID").distinct(),
                          "TransactionID").where(F.col("Anomaly").isNotNull())
    assert extreme.where(F.col("Anomaly") == -1).count() >= 0.7 * extreme.count()
    test_ids = fraud.classifier_training_rows(spark, data_dir).where("is_test").select("TransactionID").distinct()
    compared = scores.join(test_ids, "TransactionID").where(F.col("FraudPrediction").isNotNull())
    agree = compared.where(F.col("FraudPrediction") == F.col("FraudLabel")).count()
    assert agree >= 0.99 * compared.count()
    low, high = scores.agg(F.min("FraudProbability"), F.max("FraudProbability")).first()
    assert 0 <= low <= high <= 1
