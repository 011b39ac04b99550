"""Fraud alerts while files land, and the month-by-month backtest, against their reference SQL."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskpulse.plans import backtest, streams
from tests.conftest import assert_same_rows, duck
from tests.test_streaming import _folder


def test_alerts_do_not_depend_on_batches(spark, scratch):
    # Transactions made up for the test: each has too many logins and more than its balance.
    header = "TransactionID,AccountID,TransactionAmount,TransactionDate,LoginAttempts,AccountBalance"
    lines = [("f", 1, header), ("f", 2, "late,a,50,2025-01-08 12:04:00,5,10"), ("f", 3, "alone,b,50,2025-01-08 12:00:00,5,10"),
             ("g", 1, header), ("g", 2, "early,a,50,2025-01-08 12:00:00,5,10"), ("g", 3, "alone,b,50,2025-01-08 12:00:00,5,10")]
    expected = {("late", "a", 3)}
    for order in ([0, 1, 2, 3, 4, 5], [1, 2, 5, 0, 3, 4]):  # the second order lands lines before their header
        folder, root = _folder(scratch, "landing"), _folder(scratch, "alerts")
        staged = pd.DataFrame({"TransactionID": ["old"], "AccountID": ["c"], "TransactionAmount": [100.0]})
        spark.createDataFrame(staged).select("*", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("TransactionDate", "timestamp_ntz"), ("TransactionType", "string"), ("Location", "string"), ("DeviceID", "string"),
            ("IPAddress", "string"), ("MerchantID", "string"), ("Channel", "string"), ("CustomerAge", "bigint"), ("CustomerOccupation", "string"),
            ("TransactionDuration", "double"), ("LoginAttempts", "bigint"), ("AccountBalance", "double"),
            ("PreviousTransactionDate", "timestamp_ntz"))]).write.parquet(f"{folder}/bank_txns.parquet")
        for part in (order[:3], order[3:]):
            rows = spark.createDataFrame([lines[i] for i in part], "file_name string, line_no bigint, line string")
            rows.coalesce(1).write.mode("append").parquet(f"{folder}/txn_files.parquet")
            got = streams.stream_fraud_alerts(spark, folder, root)  # the second call resumes the first
        assert {tuple(r) for r in got.collect()} == expected


def test_backtest_matches_reference_sql(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = backtest.backtest_fraud_model(spark, data_dir)
    rows = got.collect()
    assert_same_rows([[v for c, v in r.asDict().items() if c != "auc"] for r in rows], duck(data_dir).execute(backtest.BACKTEST_SQL).fetchall())
    assert any(r["auc"] is not None for r in rows) and all(r["auc"] is None or 0 <= r["auc"] <= 1 for r in rows)
