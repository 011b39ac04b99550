"""How well the review-trained forest would have worked month by month, next to the rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpulse.config import checkpoint_root
from riskpulse.models.random_forest import predict, train_random_forest
from riskpulse.operators.metrics import roc_curve
from riskpulse.operators.scoring import amount_cut, with_fraud_score
from riskpulse.plans.fraud import classifier_features
from riskpulse.plans.models import review_labels
from riskpulse.sources.tables import read_table, read_transactions

BACKTEST_SCHEMA = ("month date, train_rows bigint, train_positives bigint, test_rows bigint, test_positives bigint, "
                   "auc double, rule_auc double")

# Reference SQL (DuckDB dialect) for all columns but the learned `auc`.
BACKTEST_SQL = """
WITH t AS (
  SELECT TransactionID, TransactionDate AS d, date_trunc('month', TransactionDate) AS month, LoginAttempts AS logins,
    CASE WHEN NOT isnan(TransactionAmount) THEN TransactionAmount END AS amt, CASE WHEN NOT isnan(AccountBalance) THEN AccountBalance END AS bal
  FROM bank_txns),
usable AS (SELECT * FROM t WHERE d IS NOT NULL AND amt IS NOT NULL AND bal <> 0 AND logins IS NOT NULL),
final AS (SELECT * FROM txn_labels QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY ReviewedAt DESC NULLS LAST, FraudLabel DESC) = 1),
test AS (SELECT usable.*, FraudLabel AS y FROM usable JOIN final USING (TransactionID)),
months AS (SELECT DISTINCT month FROM test),
known AS (
  SELECT month, TransactionID, FraudLabel AS y FROM months JOIN txn_labels ON ReviewedAt < month
  QUALIFY row_number() OVER (PARTITION BY month, TransactionID ORDER BY ReviewedAt DESC, FraudLabel DESC) = 1),
train AS (SELECT k.month, count(*) AS n, sum(y) AS positives FROM known k JOIN usable u ON u.TransactionID = k.TransactionID AND u.d < k.month GROUP BY 1),
cuts AS (SELECT months.month, quantile_cont(amt, 0.98) AS p98 FROM months LEFT JOIN t ON t.d < months.month GROUP BY 1),
scored AS (SELECT test.month, y, CAST(coalesce(amt > p98, false) AS INTEGER) + CAST(logins >= 3 AS INTEGER) + CAST(amt > bal AS INTEGER) AS s
  FROM test JOIN cuts USING (month)),
g AS (SELECT month, s, count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n FROM scored GROUP BY 1, 2),
area AS (SELECT a.month, sum(a.p * b.n * CASE WHEN a.s > b.s THEN 1 WHEN a.s = b.s THEN 0.5 ELSE 0 END) AS won FROM g a JOIN g b USING (month) GROUP BY 1),
total AS (SELECT month, sum(p) AS p, sum(n) AS n FROM g GROUP BY 1)
SELECT CAST(month AS DATE) AS month, CAST(coalesce(train.n, 0) AS BIGINT) AS train_rows, CAST(coalesce(positives, 0) AS BIGINT) AS train_positives,
  CAST(total.p + total.n AS BIGINT) AS test_rows, CAST(total.p AS BIGINT) AS test_positives,
  CASE WHEN total.p > 0 AND total.n > 0 THEN CAST(won AS DOUBLE) / (total.p * total.n) END AS rule_auc
FROM total JOIN area USING (month) LEFT JOIN train USING (month)
"""


def _size(rows: DataFrame) -> tuple[int, int]:
    """Rows, and those labelled 1."""
    return tuple(rows.agg(F.count(F.lit(1)), F.count_if(F.col("actual") == 1)).first())


def _area(rows: DataFrame, score: str) -> float | None:
    scored = rows.select("actual", score).persist()  # the curve reads its rows several times
    area = roc_curve(scored, score=score).agg(F.max("auc")).first()[0]
    scored.unpersist()
    return area


def backtest_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per month with reviewed transactions: the size of its train and test rows and both ROC areas.

    A month's forest learns from transactions before the month, labelled by the reviews made
    before it, and the rules take their high-value cut from those transactions. Both are then
    measured on the month's transactions by their final reviews. An area is NULL where the
    test rows lack a class, that of the forest also where the train rows do. Only the
    months and their figures reach the driver.
    """
    checkpoint_root(spark)
    txns, reviews = read_transactions(spark, data_dir), read_table(spark, data_dir, "txn_labels")
    usable = txns.withColumns({"features": classifier_features(), "month": F.trunc("TransactionDate", "month")})
    reviewed = (usable.where(F.col("features").isNotNull() & F.col("month").isNotNull())
                .join(review_labels(reviews).withColumnRenamed("review_label", "actual"), "TransactionID")
                .select("TransactionID", "TransactionDate", "TransactionAmount", "AccountBalance", "LoginAttempts", "month", "features", "actual")
                .checkpoint())

    def before(column: str, month: str) -> Column:
        return F.col(column).cast("timestamp_ntz") < F.lit(month).cast("timestamp_ntz")

    figures = []
    for month, in reviewed.select(F.col("month").cast("string")).distinct().orderBy("month").collect():
        known = review_labels(reviews.where(before("ReviewedAt", month))).withColumnRenamed("review_label", "actual")
        train = reviewed.where(before("TransactionDate", month)).drop("actual").join(known, "TransactionID").select("features", "actual").persist()
        test = with_fraud_score(reviewed.where(F.col("month") == F.lit(month).cast("date")), amount_cut(txns.where(before("TransactionDate", month))))
        (train_rows, train_positives), (test_rows, test_positives) = _size(train), _size(test)
        area = None
        if 0 < train_positives < train_rows and 0 < test_positives < test_rows:
            area = _area(predict(train_random_forest(train, label="actual"), test), "probability")
        figures.append((month, train_rows, train_positives, test_rows, test_positives, area, _area(test, "FraudScore")))
        train.unpersist()
    return spark.createDataFrame(figures, BACKTEST_SCHEMA.replace("month date", "month string")).withColumn("month", F.col("month").cast("date"))
