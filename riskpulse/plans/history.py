"""What an account had done before each transaction: features that hold nothing from the future."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskpulse.functions import rules
from riskpulse.functions.features import nan_to_null
from riskpulse.operators.joins import join_per_key
from riskpulse.sources.tables import read_transactions

# Reference SQL (DuckDB dialect).
ACCOUNT_HISTORY_SQL = """
WITH t AS (SELECT row_number() OVER () AS row_id, *, CASE WHEN isnan(TransactionAmount) THEN NULL ELSE TransactionAmount END AS amt FROM bank_txns)
SELECT any_value(t.TransactionID) AS TransactionID, any_value(t.AccountID) AS AccountID, any_value(t.TransactionDate) AS TransactionDate,
  CAST(count(h.row_id) AS BIGINT) AS PriorCount, avg(h.amt) AS PriorMeanAmount, max(h.amt) AS PriorMaxAmount,
  CAST(count(h.row_id) > 0 AND any_value(t.DeviceID) IS NOT NULL AND count(*) FILTER (WHERE h.DeviceID = t.DeviceID) = 0 AS INTEGER) AS NewDevice,
  CAST(count(h.row_id) > 0 AND any_value(t.Location) IS NOT NULL AND count(*) FILTER (WHERE h.Location = t.Location) = 0 AS INTEGER) AS NewLocation
FROM t LEFT JOIN t h ON h.AccountID = t.AccountID AND h.TransactionDate < t.TransactionDate GROUP BY t.row_id
"""


def _totals_before(known: DataFrame) -> DataFrame:
    """Per account and time: rows at that time, and count, sum and maximum of all earlier ones.

    Rows are first reduced to one per account and time. Running totals stay within
    a day, and the days before it are added from one row per account and day, so a busy
    account is spread over as many tasks as it has days.
    """
    totals = {"n": F.sum, "amounts": F.sum, "total": F.sum, "highest": F.max}
    times = known.groupBy("AccountID", "TransactionDate").agg(
        F.count(F.lit(1)).alias("n"), F.count("amount").alias("amounts"), F.sum("amount").alias("total"),
        F.max("amount").alias("highest")).withColumn("day", F.to_date("TransactionDate"))
    days = times.groupBy("AccountID", "day").agg(*[f(c).alias(c) for c, f in totals.items()])

    def earlier(df: DataFrame, keys: list[str], order: str, prefix: str) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns({f"{prefix}_{c}": f(c).over(w) for c, f in totals.items()})

    before = earlier(days, ["AccountID"], "day", "days").drop(*totals)
    joined = earlier(times, ["AccountID", "day"], "TransactionDate", "day").join(before, ["AccountID", "day"])

    def both(c: str) -> Column:
        return F.coalesce(f"day_{c}", F.lit(0)) + F.coalesce(f"days_{c}", F.lit(0))

    return joined.select("AccountID", "TransactionDate", F.col("n").alias("rows"), both("n").alias("PriorCount"),
                         F.try_divide(both("total"), both("amounts")).alias("PriorMeanAmount"),
                         F.greatest("day_highest", "days_highest").alias("PriorMaxAmount"))


def account_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction: count, mean and highest amount of the account's earlier ones, and whether its device or place is new."""
    rows = read_transactions(spark, data_dir).select(
        "TransactionID", "AccountID", "TransactionDate", "DeviceID", "Location", nan_to_null("TransactionAmount").alias("amount"))
    known = rows.where(F.col("AccountID").isNotNull() & F.col("TransactionDate").isNotNull())
    found = join_per_key(rows, _totals_before(known), ["AccountID", "TransactionDate"], "rows").drop("rows")
    for name in ("DeviceID", "Location"):
        first = known.where(F.col(name).isNotNull()).groupBy("AccountID", name).agg(
            F.min("TransactionDate").alias(f"{name}_first"), F.count(F.lit(1)).alias("rows"))
        found = join_per_key(found, first, ["AccountID", name], "rows").drop("rows")
    count = F.coalesce("PriorCount", F.lit(0))

    def new(name: str) -> Column:
        return rules.flag((count > 0) & (F.col(f"{name}_first") >= F.col("TransactionDate")))

    return found.select("TransactionID", "AccountID", "TransactionDate", count.cast("long").alias("PriorCount"), "PriorMeanAmount",
                        "PriorMaxAmount", new("DeviceID").alias("NewDevice"), new("Location").alias("NewLocation"))
