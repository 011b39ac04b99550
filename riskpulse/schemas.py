"""Declared schemas of the staged transactions and of the message feeds."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 declared transaction columns, in declared order.
TRANSACTION_COLUMNS = [
    "TransactionID", "AccountID", "TransactionAmount", "TransactionDate",
    "TransactionType", "Location", "DeviceID", "IPAddress", "MerchantID",
    "Channel", "CustomerAge", "CustomerOccupation", "TransactionDuration",
    "LoginAttempts", "AccountBalance", "PreviousTransactionDate",
]

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("TransactionID", T.StringType()),
    T.StructField("AccountID", T.StringType()),
    T.StructField("TransactionAmount", T.DoubleType()),
    T.StructField("TransactionDate", T.TimestampNTZType()),
    T.StructField("TransactionType", T.StringType()),
    T.StructField("Location", T.StringType()),
    T.StructField("DeviceID", T.StringType()),
    T.StructField("IPAddress", T.StringType()),
    T.StructField("MerchantID", T.StringType()),
    T.StructField("Channel", T.StringType()),
    T.StructField("CustomerAge", T.LongType()),
    T.StructField("CustomerOccupation", T.StringType()),
    T.StructField("TransactionDuration", T.DoubleType()),
    T.StructField("LoginAttempts", T.LongType()),
    T.StructField("AccountBalance", T.DoubleType()),
    T.StructField("PreviousTransactionDate", T.TimestampNTZType()),
])

DOUBLE_COLUMNS = ["TransactionAmount", "TransactionDuration", "AccountBalance"]
LONG_COLUMNS = ["CustomerAge", "LoginAttempts"]
TIMESTAMP_COLUMNS = ["TransactionDate", "PreviousTransactionDate"]

FEATURE_COLUMNS = ["TransactionCountPerAccount", "AmountOverBalance", "DaysSinceLastTransaction"]
SCORE_COLUMNS = ["FraudScore", "FraudLabel"]
SCORED_COLUMNS = TRANSACTION_COLUMNS + FEATURE_COLUMNS + SCORE_COLUMNS

# Kafka record layout shared by the vitals and thresholds feeds.
FEED_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Payload fields: name -> JSON kind ("string" or "int").
VITALS_FIELDS = {"patient_id": "string", "heart_rate": "int", "spo2": "int", "timestamp": "string"}
THRESHOLD_FIELDS = {"patient_id": "string", "max_heart_rate": "int", "min_spo2": "int"}

ALERT_COLUMNS = ["patient_id", "heart_rate", "spo2", "status", "timestamp"]

ALERT_SCHEMA = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("heart_rate", T.IntegerType()),
    T.StructField("spo2", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])
