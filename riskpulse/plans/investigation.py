"""Leads for fraud investigators: rings of accounts, merchants where cards are stolen, and what to review next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskpulse.config import checkpoint_root, run_folder
from riskpulse.operators.joins import join_per_key
from riskpulse.operators.linked import linked_members
from riskpulse.plans.models import REVIEW_LABELS_SQL, _fit_on_reviews, review_labels, with_fraud_probability
from riskpulse.sources.tables import read_table, read_transactions, write_table

PUBLIC_ADDRESS_ACCOUNTS = 10     # an address that more accounts use is a public network

# Reference SQL (DuckDB dialect).
FRAUD_RINGS_SQL = f"""
WITH RECURSIVE uses AS (
  SELECT DISTINCT AccountID AS a, 'device ' || DeviceID AS g FROM bank_txns
  WHERE AccountID IS NOT NULL AND DeviceID NOT IN ('', 'unknown')
  UNION SELECT DISTINCT AccountID, 'address ' || IPAddress FROM bank_txns
  WHERE AccountID IS NOT NULL AND IPAddress NOT IN ('', 'unknown') AND IPAddress IN (
    SELECT IPAddress FROM bank_txns GROUP BY IPAddress HAVING count(DISTINCT AccountID) <= {PUBLIC_ADDRESS_ACCOUNTS})),
links AS (SELECT DISTINCT x.a, y.a AS b FROM uses x JOIN uses y USING (g) WHERE x.a <> y.a),
reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
rings AS (SELECT a AS AccountID, min(b) AS ring FROM reach GROUP BY a),
sums AS (
  SELECT ring, count(DISTINCT AccountID) AS accounts, count(*) AS transactions,
    count(DISTINCT TransactionID) FILTER (WHERE actual = 1) AS frauds
  FROM rings JOIN bank_txns USING (AccountID) LEFT JOIN ({REVIEW_LABELS_SQL}) USING (TransactionID) GROUP BY ring)
SELECT AccountID, ring, accounts, transactions, frauds FROM rings JOIN sums USING (ring)
"""

COMPROMISED_MERCHANTS_SQL = f"""
WITH victims AS (
  SELECT AccountID, min(TransactionDate) AS first_fraud FROM bank_txns JOIN ({REVIEW_LABELS_SQL}) USING (TransactionID)
  WHERE actual = 1 AND AccountID IS NOT NULL GROUP BY AccountID HAVING min(TransactionDate) IS NOT NULL),
visits AS (
  SELECT DISTINCT MerchantID, AccountID, first_fraud IS NOT NULL AS victim FROM bank_txns LEFT JOIN victims USING (AccountID)
  WHERE AccountID IS NOT NULL AND MerchantID IS NOT NULL AND TransactionDate IS NOT NULL
    AND (first_fraud IS NULL OR TransactionDate < first_fraud)),
m AS (SELECT MerchantID, count(*) AS customers, count(*) FILTER (WHERE victim) AS victims FROM visits GROUP BY MerchantID)
SELECT MerchantID, customers, victims, victims / customers AS victim_rate,
  victims / customers / nullif((SELECT sum(victims) / sum(customers) FROM m), 0) AS lift
FROM m
"""


def _identifier(column: str) -> Column:
    """The identifier, or NULL where it names nobody."""
    return F.when(~F.col(column).isin("", "unknown"), F.col(column))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts tied by shared devices or addresses, directly or through others, with their ring's size, rows and frauds.

    Addresses that more than `PUBLIC_ADDRESS_ACCOUNTS` accounts use tie nobody.
    """
    txns = read_transactions(spark, data_dir).where(F.col("AccountID").isNotNull())
    used = txns.select("AccountID", F.explode(F.array(
        F.struct(F.lit("device").alias("kind"), _identifier("DeviceID").alias("id")),
        F.struct(F.lit("address").alias("kind"), _identifier("IPAddress").alias("id")))).alias("used"))
    used = used.where(F.col("used.id").isNotNull()).distinct()
    shared = used.groupBy("used").agg(F.count(F.lit(1)).alias("accounts")).where(
        (F.col("accounts") >= 2) & ((F.col("used.kind") == "device") | (F.col("accounts") <= PUBLIC_ADDRESS_ACCOUNTS)))
    ties = join_per_key(used, shared, ["used"], "accounts", "inner").select("AccountID", "used")
    rings = linked_members(ties, "AccountID", "used")
    labels = review_labels(read_table(spark, data_dir, "txn_labels")).where(F.col("review_label") == 1)
    # Rows are reduced to their account and id before they meet the rings.
    per_id = txns.groupBy("AccountID", "TransactionID").agg(F.count(F.lit(1)).alias("rows")).join(labels, "TransactionID", "left")
    weights = per_id.groupBy("AccountID").agg(F.count(F.lit(1)).alias("ids"))
    known = join_per_key(per_id, rings.join(weights, "AccountID"), ["AccountID"], "ids", "inner")
    sums = known.groupBy("ring").agg(
        F.sum("rows").alias("transactions"), F.count_distinct(F.when(F.col("review_label") == 1, F.col("TransactionID"))).alias("frauds"))
    sizes = rings.groupBy("ring").agg(F.count(F.lit(1)).alias("accounts"))
    return join_per_key(rings, sizes.join(sums, "ring"), ["ring"], "accounts").select("AccountID", "ring", "accounts", "transactions", "frauds")


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant, the accounts that used it before any fraud of theirs, and how many of them were defrauded later.

    `lift` compares that share with the share at all merchants.
    """
    txns = read_transactions(spark, data_dir).where(F.col("AccountID").isNotNull())
    labels = review_labels(read_table(spark, data_dir, "txn_labels")).where(F.col("review_label") == 1)
    first = (txns.select("TransactionID", "AccountID", "TransactionDate").join(labels, "TransactionID")
             .groupBy("AccountID").agg(F.min("TransactionDate").alias("first_fraud")))
    dated = txns.where(F.col("MerchantID").isNotNull() & F.col("TransactionDate").isNotNull())
    # Only the first visit of an account to a merchant matters: was it before the account's first fraud?
    visits = dated.groupBy("AccountID", "MerchantID").agg(F.min("TransactionDate").alias("first_visit"))
    weights = visits.groupBy("AccountID").agg(F.count(F.lit(1)).alias("merchants"))
    known = join_per_key(visits, weights.join(first, "AccountID", "left"), ["AccountID"], "merchants")
    before = known.where(F.col("first_fraud").isNull() | (F.col("first_visit") < F.col("first_fraud")))
    checkpoint_root(spark)
    merchants = before.groupBy("MerchantID").agg(F.count(F.lit(1)).alias("customers"), F.count("first_fraud").alias("victims")).checkpoint()
    customers, victims = merchants.agg(F.sum("customers"), F.sum("victims")).first()
    rate = F.col("victims") / F.col("customers")
    overall = F.lit(victims / customers if victims else None).cast("double")
    return merchants.select("MerchantID", "customers", "victims", rate.alias("victim_rate"), (rate / overall).alias("lift"))


def fraud_review_queue(spark: SparkSession, data_dir: str, per_day: int = 20) -> DataFrame:
    """Write and return, for each day, the unreviewed transactions with the greatest expected loss.

    The expected loss is the amount times the fraud probability of the forest trained on
    reviews. A transaction loaded more than once counts by its row with the greatest loss.
    """
    model, _ = _fit_on_reviews(spark, data_dir)
    reviewed = read_table(spark, data_dir, "txn_labels").select("TransactionID").distinct()
    open_rows = read_transactions(spark, data_dir).where(F.col("TransactionDate").isNotNull()).join(reviewed, "TransactionID", "left_anti")
    scored = with_fraud_probability(model, open_rows).where(F.col("FraudProbability").isNotNull())
    rows = scored.select(F.to_date("TransactionDate").alias("day"), "TransactionID", F.struct(
        (F.col("FraudProbability") * F.col("TransactionAmount")).alias("expected_loss"), "AccountID", "TransactionAmount",
        F.col("FraudProbability").alias("probability")).alias("row"))
    best = rows.groupBy("day", "TransactionID").agg(F.max("row").alias("row")).select("day", "TransactionID", "row.*")
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("expected_loss"), "TransactionID"))
    queue = best.withColumn("rank", rank).where(F.col("rank") <= per_day)
    return write_table(queue.select("day", "rank", "TransactionID", "AccountID", "TransactionAmount", "probability", "expected_loss"),
                       run_folder(spark, "fraud_review_queue"))
