"""Transaction fraud jobs over the staged transactions table (`bank_txns`).

Features, rule scores, marts, dashboard summaries and data-quality checks.
Every job reads the whole table; whole-table quantities (the high-value cut,
per-account counts) are computed over all rows, copies included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskpulse.config import checkpoint_root, run_folder
from riskpulse.functions import rules
from riskpulse.functions.features import amount_over_balance, days_since_last, nan_to_null
from riskpulse.functions.messages import encode_json, encode_utf8, format_event_time
from riskpulse.operators.accounts import account_counts, burst_counts
from riskpulse.operators.scoring import (amount_cut, with_extended_score, with_features,
                                         with_fraud_score)
from riskpulse.schemas import (DOUBLE_COLUMNS, SCORED_COLUMNS, TRANSACTION_COLUMNS,
                               TRANSACTION_SCHEMA)
from riskpulse.sources.tables import create_transactions_table, publish_table, read_transactions, write_table

MART_COLUMNS = ["TransactionID", "AccountID", "FraudScore", "FraudLabel"]

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs return, used by tests.
# `bank_txns` is the staged table; NaN amounts and balances count as NULL.
SCORED_TRANSACTIONS_SQL = """
WITH t AS (
  SELECT *,
    CASE WHEN isnan(TransactionAmount) THEN NULL ELSE TransactionAmount END AS amt,
    CASE WHEN isnan(AccountBalance) THEN NULL ELSE AccountBalance END AS bal
  FROM bank_txns
), cut AS (SELECT quantile_cont(amt, 0.98) AS p98 FROM t),
flags AS (
  SELECT t.*, cut.p98,
    CASE WHEN amt > p98 THEN 1 ELSE 0 END AS HighValue,
    CASE WHEN LoginAttempts >= 3 THEN 1 ELSE 0 END AS ExcessLogins,
    CASE WHEN amt > bal THEN 1 ELSE 0 END AS OverBalance
  FROM t, cut
)
SELECT *, CAST(HighValue + ExcessLogins + OverBalance AS INTEGER) AS FraudScore,
  CAST(CASE WHEN HighValue + ExcessLogins + OverBalance >= 3 THEN 1 ELSE 0 END AS INTEGER) AS FraudLabel
FROM flags
"""

FRAUD_MART_SQL = f"""
SELECT TransactionID, AccountID, FraudScore, FraudLabel FROM ({SCORED_TRANSACTIONS_SQL})
"""

AMOUNT_P98_SQL = """
WITH t AS (SELECT CASE WHEN isnan(TransactionAmount) THEN NULL ELSE TransactionAmount END AS amt FROM bank_txns)
SELECT CAST(count(amt) AS BIGINT) AS n, round(quantile_cont(amt, 0.98), 4) AS p98 FROM t
"""

HIGH_VALUE_SQL = f"""
SELECT TransactionID, AccountID, amt AS TransactionAmount, p98
FROM ({SCORED_TRANSACTIONS_SQL}) WHERE HighValue = 1
"""

FEATURES_MART_SQL = """
WITH counts AS (SELECT AccountID, count(*) AS c FROM bank_txns WHERE AccountID IS NOT NULL GROUP BY AccountID)
SELECT b.*,
  CAST(coalesce(counts.c, 0) AS BIGINT) AS TransactionCountPerAccount,
  CASE WHEN isnan(TransactionAmount) OR isnan(AccountBalance) OR AccountBalance = 0 THEN NULL
       ELSE TransactionAmount / AccountBalance END AS AmountOverBalance,
  CAST(date_diff('day', CAST(PreviousTransactionDate AS DATE), CAST(TransactionDate AS DATE)) AS DOUBLE)
    AS DaysSinceLastTransaction
FROM bank_txns b LEFT JOIN counts ON b.AccountID = counts.AccountID
"""

SCORED_TABLE_SQL = f"""
WITH counts AS (SELECT AccountID, count(*) AS c FROM bank_txns WHERE AccountID IS NOT NULL GROUP BY AccountID)
SELECT TransactionID, s.AccountID, TransactionAmount, TransactionDate, TransactionType, Location, DeviceID,
  IPAddress, MerchantID, Channel, CustomerAge, CustomerOccupation, TransactionDuration, LoginAttempts,
  AccountBalance, PreviousTransactionDate,
  CAST(coalesce(counts.c, 0) AS BIGINT) AS TransactionCountPerAccount,
  CASE WHEN bal = 0 THEN NULL ELSE amt / bal END AS AmountOverBalance,
  CAST(date_diff('day', CAST(PreviousTransactionDate AS DATE), CAST(TransactionDate AS DATE)) AS DOUBLE)
    AS DaysSinceLastTransaction,
  FraudScore, FraudLabel
FROM ({SCORED_TRANSACTIONS_SQL}) s LEFT JOIN counts ON s.AccountID = counts.AccountID
"""

ACCOUNT_COUNTS_SQL = """
SELECT AccountID, CAST(count(*) AS BIGINT) AS TransactionCount,
  CAST(count(DISTINCT TransactionID) AS BIGINT) AS DistinctTransactions
FROM bank_txns WHERE AccountID IS NOT NULL GROUP BY AccountID
"""

ACCOUNT_RISK_PROFILE_SQL = f"""
SELECT AccountID, CAST(count(*) AS BIGINT) AS transactions, sum(amt) AS total_amount,
  CAST(sum(HighValue) AS BIGINT) AS high_value, CAST(sum(ExcessLogins) AS BIGINT) AS excess_logins,
  CAST(sum(OverBalance) AS BIGINT) AS over_balance, CAST(sum(FraudLabel) AS BIGINT) AS flagged,
  CAST(max(FraudScore) AS INTEGER) AS max_score
FROM ({SCORED_TRANSACTIONS_SQL}) WHERE AccountID IS NOT NULL GROUP BY AccountID
"""

TOP_RISKY_MERCHANTS_SQL = f"""
WITH m AS (
  SELECT MerchantID, CAST(sum(FraudLabel) AS BIGINT) AS flagged, CAST(count(*) AS BIGINT) AS transactions
  FROM ({SCORED_TRANSACTIONS_SQL}) WHERE MerchantID IS NOT NULL GROUP BY MerchantID
)
SELECT CAST(row_number() OVER (ORDER BY flagged DESC, transactions DESC, MerchantID) AS INTEGER) AS rank,
  MerchantID, flagged, transactions, flagged / transactions AS flag_rate
FROM m ORDER BY rank LIMIT 20
"""


def _summary_sql(dim_expr: str, dim_name: str) -> str:
    return f"""
SELECT {dim_expr} AS {dim_name}, CAST(count(*) AS BIGINT) AS transactions,
  sum(amt) AS total_amount, avg(amt) AS avg_amount, CAST(sum(FraudLabel) AS BIGINT) AS flagged,
  sum(FraudLabel) / count(*) AS flag_rate, avg(FraudScore) AS avg_score
FROM ({SCORED_TRANSACTIONS_SQL}) GROUP BY {dim_expr}
"""


SUMMARY_BY_CHANNEL_SQL = _summary_sql("Channel", "Channel")
SUMMARY_BY_LOCATION_SQL = _summary_sql("Location", "Location")
SUMMARY_BY_MERCHANT_SQL = _summary_sql("MerchantID", "MerchantID")
SUMMARY_BY_TYPE_SQL = _summary_sql("TransactionType", "TransactionType")
SUMMARY_BY_DAY_SQL = _summary_sql("CAST(TransactionDate AS DATE)", "day")
SUMMARY_BY_HOUR_SQL = _summary_sql("CAST(hour(TransactionDate) AS INTEGER)", "hour")

BURST_SQL = """
WITH t AS (SELECT TransactionID, AccountID, TransactionDate FROM bank_txns)
SELECT a.TransactionID, a.AccountID, a.TransactionDate,
  CAST((SELECT count(*) FROM t b WHERE b.AccountID = a.AccountID
        AND b.TransactionDate BETWEEN a.TransactionDate - INTERVAL 300 SECOND AND a.TransactionDate) AS BIGINT)
    AS BurstCount,
  CAST(CASE WHEN (SELECT count(*) FROM t b WHERE b.AccountID = a.AccountID
        AND b.TransactionDate BETWEEN a.TransactionDate - INTERVAL 300 SECOND AND a.TransactionDate) >= 2
       THEN 1 ELSE 0 END AS INTEGER) AS Burst
FROM t a
"""

OFF_HOURS_SQL = """
SELECT TransactionID, TransactionDate,
  CAST(CASE WHEN hour(TransactionDate) >= 22 OR hour(TransactionDate) < 6
            OR isodow(TransactionDate) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS OffHours
FROM bank_txns
"""

EXTENDED_SCORE_SQL = f"""
WITH s AS ({SCORED_TRANSACTIONS_SQL}),
x AS (
  SELECT a.TransactionID, a.AccountID, CAST(a.HighValue AS INTEGER) AS HighValue,
    CAST(a.ExcessLogins AS INTEGER) AS ExcessLogins, CAST(a.OverBalance AS INTEGER) AS OverBalance,
    CAST(CASE WHEN (SELECT count(*) FROM bank_txns b WHERE b.AccountID = a.AccountID
          AND b.TransactionDate BETWEEN a.TransactionDate - INTERVAL 300 SECOND AND a.TransactionDate) >= 2
         THEN 1 ELSE 0 END AS INTEGER) AS Burst,
    CAST(CASE WHEN hour(a.TransactionDate) >= 22 OR hour(a.TransactionDate) < 6
              OR isodow(a.TransactionDate) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS OffHours
  FROM s a)
SELECT *, CAST(HighValue + ExcessLogins + OverBalance + Burst + OffHours AS INTEGER) AS FraudScore,
  CAST(CASE WHEN HighValue + ExcessLogins + OverBalance + Burst + OffHours >= 3 THEN 1 ELSE 0 END AS INTEGER)
    AS FraudLabel
FROM x
"""

DEDUPLICATED_SQL = """
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM bank_txns GROUP BY ALL
"""

QUALITY_SQL = " UNION ALL ".join(f"""
SELECT '{f.name}' AS column_name, count(*) AS row_count, count(*) - count({f.name}) AS null_count,
  count(*) FILTER (WHERE {nan}) AS nan_count, count(DISTINCT CASE WHEN NOT ({nan}) THEN {f.name} END) AS distinct_count FROM bank_txns
""" for f in TRANSACTION_SCHEMA.fields for nan in [f"isnan({f.name})" if f.name in DOUBLE_COLUMNS else "false"])

REPEATED_IDS_SQL = """
WITH v AS (SELECT TransactionID, count(*) AS c FROM bank_txns
  GROUP BY TransactionID, AccountID, TransactionAmount, TransactionDate, TransactionType, Location, DeviceID,
    IPAddress, MerchantID, Channel, CustomerAge, CustomerOccupation, TransactionDuration, LoginAttempts,
    AccountBalance, PreviousTransactionDate)
SELECT TransactionID, CAST(sum(c) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS version_count
FROM v GROUP BY TransactionID HAVING sum(c) >= 2
"""

SCALED_SQL = """
WITH t AS (SELECT TransactionID,
    CASE WHEN isnan(TransactionAmount) THEN NULL ELSE TransactionAmount END AS a,
    CASE WHEN isnan(TransactionDuration) THEN NULL ELSE TransactionDuration END AS d,
    CAST(LoginAttempts AS DOUBLE) AS l,
    CASE WHEN isnan(AccountBalance) THEN NULL ELSE AccountBalance END AS b,
    CAST(CustomerAge AS DOUBLE) AS g FROM bank_txns),
m AS (SELECT avg(a) ma, stddev_pop(a) sa, avg(d) md, stddev_pop(d) sd, avg(l) ml, stddev_pop(l) sl,
        avg(b) mb, stddev_pop(b) sb, avg(g) mg, stddev_pop(g) sg FROM t)
SELECT TransactionID,
  CASE WHEN a IS NULL THEN NULL WHEN sa = 0 THEN 0.0 ELSE (a - ma) / sa END AS TransactionAmount_scaled,
  CASE WHEN d IS NULL THEN NULL WHEN sd = 0 THEN 0.0 ELSE (d - md) / sd END AS TransactionDuration_scaled,
  CASE WHEN l IS NULL THEN NULL WHEN sl = 0 THEN 0.0 ELSE (l - ml) / sl END AS LoginAttempts_scaled,
  CASE WHEN b IS NULL THEN NULL WHEN sb = 0 THEN 0.0 ELSE (b - mb) / sb END AS AccountBalance_scaled,
  CASE WHEN g IS NULL THEN NULL WHEN sg = 0 THEN 0.0 ELSE (g - mg) / sg END AS CustomerAge_scaled
FROM t, m
"""

def _shared_identifier_sql(column: str) -> str:
    return f"""
SELECT {column}, CAST(count(DISTINCT AccountID) AS BIGINT) AS accounts, CAST(count(*) AS BIGINT) AS transactions,
  CAST(sum(FraudLabel) AS BIGINT) AS flagged, CAST(max(FraudScore) AS INTEGER) AS max_score
FROM ({SCORED_TRANSACTIONS_SQL})
WHERE {column} IS NOT NULL AND trim({column}) <> '' AND lower(trim({column})) <> 'unknown'
GROUP BY {column} HAVING count(DISTINCT AccountID) >= 2
"""


SHARED_DEVICES_SQL = _shared_identifier_sql("DeviceID")
SHARED_IPS_SQL = _shared_identifier_sql("IPAddress")

DORMANT_REACTIVATIONS_SQL = f"""
SELECT TransactionID, AccountID, TransactionDate,
  CAST(date_diff('day', CAST(PreviousTransactionDate AS DATE), CAST(TransactionDate AS DATE)) AS DOUBLE)
    AS DaysSinceLastTransaction,
  TransactionAmount, FraudScore
FROM ({SCORED_TRANSACTIONS_SQL})
WHERE date_diff('day', CAST(PreviousTransactionDate AS DATE), CAST(TransactionDate AS DATE)) >= 60
"""

MERCHANT_BURST_EXPOSURE_SQL = f"""
WITH s AS ({SCORED_TRANSACTIONS_SQL}),
b AS (
  SELECT s.MerchantID, s.FraudLabel,
    CASE WHEN (SELECT count(*) FROM bank_txns x WHERE x.AccountID = s.AccountID
          AND x.TransactionDate BETWEEN s.TransactionDate - INTERVAL 300 SECOND AND s.TransactionDate) >= 2
         THEN 1 ELSE 0 END AS Burst
  FROM s WHERE s.MerchantID IS NOT NULL)
SELECT MerchantID, CAST(count(*) AS BIGINT) AS transactions, CAST(sum(Burst) AS BIGINT) AS burst_transactions,
  CAST(sum(FraudLabel) AS BIGINT) AS flagged, CAST(sum(Burst * FraudLabel) AS BIGINT) AS flagged_in_burst,
  sum(Burst) / count(*) AS burst_share
FROM b GROUP BY MerchantID
"""

TRAINING_ROWS_SQL = f"""
SELECT TransactionID,
  [amt, amt / bal, CAST(LoginAttempts AS DOUBLE)] AS features, FraudLabel,
  CAST(('0x' || substr(md5('42:' || TransactionID), 1, 8))::BIGINT <= 858993459 AS BOOLEAN) AS is_test
FROM ({SCORED_TRANSACTIONS_SQL})
WHERE amt IS NOT NULL AND bal IS NOT NULL AND bal <> 0 AND LoginAttempts IS NOT NULL
"""


# ---------------------------------------------------------------------------
# Scores and marts


def scored_transactions(spark: SparkSession, data_dir: str, keep_flags: bool = False) -> DataFrame:
    """Every staged transaction with FraudScore and FraudLabel (and the three flags if asked)."""
    txns = read_transactions(spark, data_dir)
    return with_fraud_score(txns, amount_cut(txns), keep_flags=keep_flags)


def transactions_amount_p98(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact whole-table 98th percentile of amounts (n and the cut, 4 decimals)."""
    cut = amount_cut(read_transactions(spark, data_dir))
    value = None if cut.value is None else round(cut.value, 4)
    return spark.range(1).select(F.lit(cut.n).cast("bigint").alias("n"),
                                 F.lit(value).cast("double").alias("p98"))


def build_fraud_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fraud mart (id, account, FraudScore, FraudLabel), replacing the previous one."""
    mart = scored_transactions(spark, data_dir).select(*MART_COLUMNS)
    return publish_table(mart, "fraud_mart")


def high_value_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions strictly above the whole-table 98th percentile of amounts.

    The cut is a literal, so the filter reaches the Parquet scan.
    """
    txns = read_transactions(spark, data_dir)
    cut = amount_cut(txns)
    p98 = F.lit(cut.value).cast("double")
    amount = F.col("TransactionAmount")
    # `amount > cut` alone is pushed to the Parquet scan; NaN (which Spark orders
    # above every number) is then dropped, as NaN counts as NULL.
    return txns.where((amount > p98) & ~F.isnan(amount)).select(
        "TransactionID", "AccountID", "TransactionAmount", p98.alias("p98"))


def build_features_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features mart: the 16 staged columns plus the three engineered features."""
    features = with_features(read_transactions(spark, data_dir))
    mart = features.select(*TRANSACTION_COLUMNS, "TransactionCountPerAccount", "AmountOverBalance",
                           "DaysSinceLastTransaction")
    return publish_table(mart, "features_mart")


def score_transactions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed transactions table, load it, and write it widened to 21 columns."""
    folder = run_folder(spark, "transactions")
    name = "transactions_" + folder.rsplit("-", 1)[-1]
    create_transactions_table(spark, name, f"{folder}/raw")
    read_transactions(spark, data_dir).write.mode("append").parquet(f"{folder}/raw")
    spark.catalog.refreshTable(name)
    staged = spark.table(name)
    widened = with_fraud_score(with_features(staged), amount_cut(staged))
    scored = write_table(widened.select(*SCORED_COLUMNS), f"{folder}/scored")
    spark.sql(f"DROP TABLE {name}")     # this run's own entry; the files of an external table stay
    return scored


# ---------------------------------------------------------------------------
# Accounts, merchants and dashboards


def transaction_count_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: rows (copies included) and distinct transaction ids."""
    return account_counts(read_transactions(spark, data_dir))


def account_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: activity, rule hits, flagged rows and the highest score."""
    scored = scored_transactions(spark, data_dir, keep_flags=True)
    return (scored.where(F.col("AccountID").isNotNull()).groupBy("AccountID").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(nan_to_null("TransactionAmount")).alias("total_amount"),
        F.sum("HighValue").cast("bigint").alias("high_value"),
        F.sum("ExcessLogins").cast("bigint").alias("excess_logins"),
        F.sum("OverBalance").cast("bigint").alias("over_balance"),
        F.sum("FraudLabel").cast("bigint").alias("flagged"),
        F.max("FraudScore").cast("int").alias("max_score")))


def top_risky_merchants(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k merchants with the most flagged transactions (ties: more rows, then id)."""
    scored = scored_transactions(spark, data_dir)
    per_merchant = (scored.where(F.col("MerchantID").isNotNull()).groupBy("MerchantID")
                    .agg(F.sum("FraudLabel").cast("bigint").alias("flagged"),
                         F.count(F.lit(1)).alias("transactions")))
    order = [F.col("flagged").desc(), F.col("transactions").desc(), F.col("MerchantID").asc()]
    # orderBy + limit plans as a per-partition top-k; the rank window then sees k rows only.
    top = per_merchant.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "MerchantID", "flagged", "transactions",
                      (F.col("flagged") / F.col("transactions")).alias("flag_rate"))


def fraud_summary(scored: DataFrame, dim: F.Column, name: str) -> DataFrame:
    """Dashboard figures per value of `dim` (NULL its own group)."""
    amount = nan_to_null("TransactionAmount")
    return scored.groupBy(dim.alias(name)).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(amount).alias("total_amount"),
        F.avg(amount).alias("avg_amount"),
        F.sum("FraudLabel").cast("bigint").alias("flagged"),
        (F.sum("FraudLabel") / F.count(F.lit(1))).alias("flag_rate"),
        F.avg("FraudScore").alias("avg_score"))


def fraud_summary_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard figures per channel, as stored."""
    return fraud_summary(scored_transactions(spark, data_dir), F.col("Channel"), "Channel")


def fraud_summary_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard figures per location, as stored."""
    return fraud_summary(scored_transactions(spark, data_dir), F.col("Location"), "Location")


def fraud_summary_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard figures per merchant."""
    return fraud_summary(scored_transactions(spark, data_dir), F.col("MerchantID"), "MerchantID")


def fraud_summary_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard figures per transaction type, as stored."""
    return fraud_summary(scored_transactions(spark, data_dir), F.col("TransactionType"), "TransactionType")


def fraud_summary_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard figures per calendar day of the transaction."""
    return fraud_summary(scored_transactions(spark, data_dir), F.to_date("TransactionDate"), "day")


def fraud_summary_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard figures per hour of day of the transaction."""
    return fraud_summary(scored_transactions(spark, data_dir),
                         F.hour("TransactionDate").cast("int"), "hour")


# ---------------------------------------------------------------------------
# The two documented rules beyond the scoring three


def burst_activity_flags(spark: SparkSession, data_dir: str, seconds: int = 300) -> DataFrame:
    """Rows of the same account in the 5 minutes up to each transaction, and the burst flag."""
    txns = read_transactions(spark, data_dir).select("TransactionID", "AccountID", "TransactionDate")
    counted = burst_counts(txns, seconds=seconds)
    return counted.select("TransactionID", "AccountID", "TransactionDate", "BurstCount",
                          rules.flag(F.col("BurstCount") >= 2).alias("Burst"))


def off_hours_weekend_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for transactions between 22:00 and 06:00 or on a weekend."""
    txns = read_transactions(spark, data_dir)
    return txns.select("TransactionID", "TransactionDate",
                       rules.off_hours_or_weekend("TransactionDate").alias("OffHours"))


def extended_fraud_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with all five documented rules; label from a score of 3."""
    txns = read_transactions(spark, data_dir)
    scored = with_extended_score(txns, amount_cut(txns))
    return scored.select("TransactionID", "AccountID", "HighValue", "ExcessLogins", "OverBalance",
                         "Burst", "OffHours", "FraudScore", "FraudLabel")


# ---------------------------------------------------------------------------
# Approximate cut for very large tables


def approx_amount_p98(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Exact n and a data value within n / accuracy ranks of the 98th percentile, in one pass."""
    cut = amount_cut(read_transactions(spark, data_dir), exact=False, accuracy=accuracy)
    return spark.range(1).select(F.lit(cut.n).cast("bigint").alias("n"),
                                 F.lit(cut.value).cast("double").alias("p98"))


def approx_fraud_mart(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """The fraud mart with a one-pass approximate high-value cut."""
    txns = read_transactions(spark, data_dir)
    cut = amount_cut(txns, exact=False, accuracy=accuracy)
    return with_fraud_score(txns, cut).select(*MART_COLUMNS)


# ---------------------------------------------------------------------------
# Data quality


def deduplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table with exact copies collapsed (NULL = NULL, NaN = NaN) and their count."""
    txns = read_transactions(spark, data_dir)
    deduped = txns.groupBy(*TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return write_table(deduped, run_folder(spark, "transactions_deduplicated"))


def repeated_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on two or more rows: rows and distinct versions per id."""
    txns = read_transactions(spark, data_dir)
    versions = txns.groupBy(*TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    return (versions.groupBy("TransactionID")
            .agg(F.sum("_c").cast("bigint").alias("row_count"),
                 F.count(F.lit(1)).alias("version_count"))
            .where(F.col("row_count") >= 2))


def _column_profile(txns: DataFrame, name: str) -> DataFrame:
    values = txns.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    missing = F.col("value").isNull()
    nan = F.isnan("value") if name in DOUBLE_COLUMNS else F.lit(False)

    def rows(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("bigint")

    return values.agg(F.lit(name).alias("column_name"), rows(F.lit(True)).alias("row_count"), rows(missing).alias("null_count"),
                      rows(~missing & nan).alias("nan_count"), F.count_if(~missing & ~nan).alias("distinct_count"))


def transaction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: rows, NULLs, NaNs and distinct values (neither NULL nor NaN).

    Each column is scanned by itself, which reads no byte twice, and its equal values are
    counted before the shuffle. One aggregate over all columns would copy every row for each.
    """
    txns = read_transactions(spark, data_dir)
    return reduce(DataFrame.unionByName, [_column_profile(txns, name) for name in TRANSACTION_COLUMNS])


# ---------------------------------------------------------------------------
# Model inputs


def _one_hot(categories: Column, value: Column) -> Column:
    return F.transform(categories, lambda c: F.when(c == value, 1.0).otherwise(0.0))


def encode_categoricals(spark: SparkSession, data_dir: str,
                        columns: tuple[str, ...] = ("TransactionType", "Channel", "CustomerOccupation")) -> DataFrame:
    """One-hot arrays for categorical columns: a slot per distinct value, code-point order.

    The sorted categories of each column are a scalar subquery, as long as the arrays
    it shapes; nothing of them passes through the driver's program.
    """
    txns = read_transactions(spark, data_dir)
    categories = {f"{name}_categories": txns.select(F.sort_array(F.collect_set(name)).alias("categories")).scalar()
                  for name in columns}
    return txns.withColumns(categories).select("TransactionID", *[
        _one_hot(F.col(f"{name}_categories"), F.col(name)).alias(f"{name}_onehot") for name in columns])


SCALED_COLUMNS = ["TransactionAmount", "TransactionDuration", "LoginAttempts", "AccountBalance", "CustomerAge"]


def scale_numeric(spark: SparkSession, data_dir: str, columns: list[str] = SCALED_COLUMNS) -> DataFrame:
    """Standardise columns to zero mean and unit population deviation over the whole table."""
    txns = read_transactions(spark, data_dir)
    vals = {c: nan_to_null(F.col(c).cast("double")) for c in columns}
    stats = txns.agg(*[F.avg(v).alias(f"m_{c}") for c, v in vals.items()],
                     *[F.stddev_pop(v).alias(f"s_{c}") for c, v in vals.items()]).first()
    out = [F.col("TransactionID")]
    for c, v in vals.items():
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if s is None:
            scaled = F.lit(None).cast("double")
        elif s == 0:
            scaled = F.when(v.isNotNull(), F.lit(0.0))
        else:
            scaled = (v - F.lit(m)) / F.lit(s)
        out.append(scaled.alias(f"{c}_scaled"))
    return txns.select(*out)


# ---------------------------------------------------------------------------
# Publishing


def transaction_messages(txns: DataFrame) -> DataFrame:
    """Keyed JSON messages: key = AccountID bytes, value = the 16 columns as one JSON object."""
    fields = []
    for f in TRANSACTION_SCHEMA.fields:
        c = F.col(f.name)
        if f.name in DOUBLE_COLUMNS:
            c = nan_to_null(c)
        elif f.name in ("TransactionDate", "PreviousTransactionDate"):
            c = format_event_time(c)
        fields.append(c.alias(f.name))
    return txns.select(encode_utf8("AccountID").alias("key"), encode_json(*fields).alias("value"))


def encode_transaction_messages(spark: SparkSession, data_dir: str, topic: str = "transactions") -> DataFrame:
    """Encode staged transactions as keyed JSON messages and write them to a topic folder."""
    from riskpulse.sources.feeds import publish
    messages = transaction_messages(read_transactions(spark, data_dir))
    return publish(messages, topic, folder=run_folder(spark, f"topic_{topic}"))


CSV_OPTIONS = {
    "sep": ",", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}


def export_scored_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored 21-column table as CSV files (header in each) and return its records.

    A record holds a line break only inside a quoted field. The table is scored once;
    the files and the returned records come from the same checkpointed rows.
    """
    txns = read_transactions(spark, data_dir)
    scored = with_fraud_score(with_features(txns), amount_cut(txns)).select(*SCORED_COLUMNS)
    checkpoint_root(spark)
    clean = scored.withColumns({c: nan_to_null(c) for c in DOUBLE_COLUMNS + ["AmountOverBalance"]}).checkpoint()
    clean.write.options(**CSV_OPTIONS).option("header", "true").csv(run_folder(spark, "scored_csv"))
    header = spark.range(1).select(F.lit(True).alias("is_header"), F.lit(",".join(SCORED_COLUMNS)).alias("line"))
    return header.unionByName(clean.select(F.lit(False).alias("is_header"),
                                           F.to_csv(F.struct(*SCORED_COLUMNS), CSV_OPTIONS).alias("line")))


def shared_identifier_accounts(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Values of `column` used by two or more accounts: accounts, rows, rule-flagged rows and
    highest score. NULL, empty and `unknown` values are not identifiers and are left out.

    One device or network address behind several accounts is a common sign of
    account takeover or mule activity. A partial aggregate per value keeps a
    busy value cheap.
    """
    scored = scored_transactions(spark, data_dir)
    value = F.col(column)
    real = value.isNotNull() & (F.trim(value) != "") & (F.lower(F.trim(value)) != "unknown")
    per_value = scored.where(real).groupBy(column).agg(
        F.count_distinct("AccountID").alias("accounts"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("FraudLabel").cast("bigint").alias("flagged"),
        F.max("FraudScore").cast("int").alias("max_score"))
    return per_value.where(F.col("accounts") >= 2)


def shared_device_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices used by two or more accounts, with their rows, flagged rows and highest score."""
    return shared_identifier_accounts(spark, data_dir, "DeviceID")


def shared_ip_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network addresses used by two or more accounts, with their rows, flagged rows and highest score."""
    return shared_identifier_accounts(spark, data_dir, "IPAddress")


def merchant_burst_exposure(spark: SparkSession, data_dir: str, seconds: int = 300) -> DataFrame:
    """Per merchant: rows, rows inside an account burst, rule-flagged rows (and those in a burst).

    Merchants that attract rapid repeated use of the same account show a high
    burst share; bursts come from the skew-safe per-account bucketed window.
    """
    txns = read_transactions(spark, data_dir)
    scored = with_fraud_score(burst_counts(txns, seconds=seconds), amount_cut(txns))
    burst = rules.flag(F.col("BurstCount") >= 2)
    return scored.where(F.col("MerchantID").isNotNull()).groupBy("MerchantID").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(burst).cast("bigint").alias("burst_transactions"),
        F.sum("FraudLabel").cast("bigint").alias("flagged"),
        F.sum(burst * F.col("FraudLabel")).cast("bigint").alias("flagged_in_burst"),
        (F.sum(burst) / F.count(F.lit(1))).alias("burst_share"))


def dormant_account_reactivations(spark: SparkSession, data_dir: str, days: int = 60) -> DataFrame:
    """Transactions that come `days` or more calendar days after the account's previous one.

    A long silence followed by activity is a temporal anomaly worth reviewing
    next to the rule score. The gap is the engineered DaysSinceLastTransaction.
    """
    scored = scored_transactions(spark, data_dir)
    gap = days_since_last("TransactionDate", "PreviousTransactionDate")
    return scored.where(gap >= days).select(
        "TransactionID", "AccountID", "TransactionDate", gap.alias("DaysSinceLastTransaction"),
        "TransactionAmount", "FraudScore")


def is_test_row(seed: int = 42, test_share_bound: int = 858993459) -> Column:
    """The fixed split: a hash of the transaction's id puts just under a fifth of the ids in the test part."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("TransactionID")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") <= F.lit(test_share_bound)


def classifier_features() -> Column:
    """The classifier's inputs as an array: amount, amount over balance and logins; NULL where one is NULL or NaN."""
    values = [nan_to_null("TransactionAmount"), amount_over_balance("TransactionAmount", "AccountBalance"), F.col("LoginAttempts").cast("double")]
    return F.when(values[0].isNotNull() & values[1].isNotNull() & values[2].isNotNull(), F.array(*values))


def classifier_rows(scored: DataFrame, seed: int = 42, test_share_bound: int = 858993459) -> DataFrame:
    """Feature vectors, label and the fixed hash split for the fraud classifier.

    Rows with a NULL or NaN feature (a zero balance included) are left out. A row
    is a test row when the first 8 hex digits of md5('<seed>:' + TransactionID)
    are at most `test_share_bound` (just under 0.2 * 2^32), so copies of an id
    share a side and the split does not depend on partitioning.
    """
    rows = scored.select("TransactionID", classifier_features().alias("features"), F.col("FraudLabel").cast("int").alias("FraudLabel"),
                         is_test_row(seed, test_share_bound).alias("is_test"))
    return rows.where(F.col("features").isNotNull())


def classifier_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the classifier's features and labels and assign the fixed train/test split."""
    return classifier_rows(scored_transactions(spark, data_dir))
