"""Model jobs: the random-forest classifier, the isolation forest, and rule evaluation
against confirmed review outcomes (`txn_labels`)."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpulse.config import checkpoint_root, run_folder, source_folder
from riskpulse.functions.features import amount_over_balance, nan_to_null
from riskpulse.models.isolation_forest import IsolationForestModel, fit_isolation_forest
from riskpulse.models.random_forest import feature_importance, predict, train_random_forest
from riskpulse.operators.metrics import classification_report, confusion_matrix, roc_curve
from riskpulse.operators.quantiles import exact_percentile
from riskpulse.operators.scoring import amount_cut, with_fraud_score
from riskpulse.plans.fraud import classifier_rows, is_test_row, scored_transactions
from riskpulse.sources.store import hadoop_path
from riskpulse.sources.tables import publish_table, read_table, read_transactions, spread

ANOMALY_FEATURES = ["TransactionAmount", "TransactionDuration", "LoginAttempts"]
CONTAMINATION = 0.02

# Reference SQL (DuckDB dialect) for the review comparisons.
REVIEW_LABELS_SQL = """
SELECT TransactionID,
  arg_max(FraudLabel, (ReviewedAt IS NOT NULL, coalesce(ReviewedAt, TIMESTAMP '0001-01-01'), FraudLabel)) AS actual
FROM txn_labels GROUP BY TransactionID
"""


def _review_compared_sql() -> str:
    from riskpulse.plans.fraud import SCORED_TRANSACTIONS_SQL
    return f"""
SELECT s.FraudScore, s.FraudLabel AS predicted, r.actual
FROM ({SCORED_TRANSACTIONS_SQL}) s JOIN ({REVIEW_LABELS_SQL}) r ON s.TransactionID = r.TransactionID
"""


REVIEW_DISAGREEMENTS_SQL = f"""
SELECT l.TransactionID, CAST(count(*) AS BIGINT) AS reviews,
  CAST(count(*) FILTER (WHERE FraudLabel = 1) AS BIGINT) AS positive,
  CAST(count(*) FILTER (WHERE FraudLabel = 0) AS BIGINT) AS negative,
  CAST(any_value(r.actual) AS INTEGER) AS final_label,
  count(*) FILTER (WHERE FraudLabel = 1) > 0 AND count(*) FILTER (WHERE FraudLabel = 0) > 0 AS disagree
FROM txn_labels l JOIN ({REVIEW_LABELS_SQL}) r ON l.TransactionID = r.TransactionID
GROUP BY l.TransactionID HAVING count(*) >= 2
"""

REVIEW_LAG_SQL = f"""
WITH t AS (SELECT TransactionID, min(TransactionDate) AS first_seen FROM bank_txns GROUP BY TransactionID),
r AS (SELECT TransactionID, count(*) AS reviews, max(ReviewedAt) AS last_review FROM txn_labels GROUP BY TransactionID)
SELECT r.TransactionID, t.first_seen AS TransactionDate, r.last_review AS ReviewedAt,
  CAST(date_diff('day', CAST(t.first_seen AS DATE), CAST(r.last_review AS DATE)) AS INTEGER) AS lag_days,
  CAST(r.reviews AS BIGINT) AS reviews
FROM r JOIN t ON r.TransactionID = t.TransactionID
"""

RULE_VS_REVIEW_CONFUSION_SQL = f"""
WITH c AS ({_review_compared_sql()}), g AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(actual, predicted))
SELECT g.actual, g.predicted, CAST(count(c.actual) AS BIGINT) AS count
FROM g LEFT JOIN c ON c.actual = g.actual AND c.predicted = g.predicted
GROUP BY g.actual, g.predicted
"""

RULE_VS_REVIEW_REPORT_SQL = f"""
WITH c AS ({_review_compared_sql()}),
k AS (SELECT count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn,
        count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
        count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn,
        count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp FROM c),
m AS (SELECT *, tn + fp AS s0, fn + tp AS s1, tn + fp + fn + tp AS n,
        coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
        coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1 FROM k),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
        coalesce((tn + tp) / nullif(n, 0), 0) AS acc, coalesce(s0 / nullif(n, 0), 0) AS w0,
        coalesce(s1 / nullif(n, 0), 0) AS w1 FROM m)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, CAST(n AS BIGINT) FROM f
"""

RULE_SCORE_ROC_SQL = f"""
WITH c AS ({_review_compared_sql()}),
s AS (SELECT CAST(FraudScore AS DOUBLE) AS threshold, count(*) FILTER (WHERE actual = 1) AS pos,
        count(*) FILTER (WHERE actual = 0) AS neg FROM c GROUP BY 1),
t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM s),
cum AS (SELECT threshold, pos, neg, sum(pos) OVER (ORDER BY threshold DESC) AS cp,
          sum(neg) OVER (ORDER BY threshold DESC) AS cn FROM s)
SELECT threshold, CASE WHEN N > 0 THEN cn / N ELSE 0 END AS fpr, CASE WHEN P > 0 THEN cp / P ELSE 0 END AS tpr,
  CASE WHEN P > 0 AND N > 0 THEN (SELECT sum(neg * (2 * cp - pos)) FROM cum) / (2.0 * P * N) END AS auc
FROM cum, t
"""


# ---------------------------------------------------------------------------
# Review labels


def review_labels(reviews: DataFrame) -> DataFrame:
    """One label per reviewed transaction: the latest review (NULL time earliest; ties: 1 wins)."""
    # NULL times sort first on the leading flag; no literal, so no time-zone conversion.
    order = F.struct(F.col("ReviewedAt").isNotNull(), F.col("ReviewedAt"), F.col("FraudLabel"))
    return reviews.groupBy("TransactionID").agg(F.max_by("FraudLabel", order).cast("int").alias("review_label"))


def review_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions reviewed more than once: review counts by outcome, whether they disagree,
    and the label that counts (the latest review, NULL time earliest, ties to fraud)."""
    reviews = read_table(spark, data_dir, "txn_labels")
    # NULL times sort first on the leading flag; no literal, so no time-zone conversion.
    order = F.struct(F.col("ReviewedAt").isNotNull(), F.col("ReviewedAt"), F.col("FraudLabel"))
    per_id = reviews.groupBy("TransactionID").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("FraudLabel") == 1).alias("positive"),
        F.count_if(F.col("FraudLabel") == 0).alias("negative"),
        F.max_by("FraudLabel", order).cast("int").alias("final_label"))
    return per_id.where(F.col("reviews") >= 2).withColumn(
        "disagree", (F.col("positive") > 0) & (F.col("negative") > 0))


def review_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review turnaround per reviewed transaction: its earliest staged time, its latest
    review time, the calendar days between them, and the number of reviews.

    Transactions never staged are left out; a review without a time gives a NULL lag.
    """
    txns = read_transactions(spark, data_dir).groupBy("TransactionID") \
        .agg(F.min("TransactionDate").alias("TransactionDate"))
    reviews = read_table(spark, data_dir, "txn_labels").groupBy("TransactionID").agg(
        F.max("ReviewedAt").alias("ReviewedAt"), F.count(F.lit(1)).alias("reviews"))
    joined = reviews.join(txns, "TransactionID")
    return joined.select("TransactionID", "TransactionDate", "ReviewedAt",
                         F.datediff(F.to_date("ReviewedAt"), F.to_date("TransactionDate")).alias("lag_days"),
                         "reviews")


def _rule_vs_review(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_transactions(spark, data_dir)
    labels = review_labels(read_table(spark, data_dir, "txn_labels"))
    return scored.join(labels, "TransactionID").select(
        "TransactionID", "FraudScore", F.col("FraudLabel").alias("predicted"), F.col("review_label").alias("actual"))


def rule_vs_review_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the rule label against confirmed review outcomes."""
    return confusion_matrix(_rule_vs_review(spark, data_dir))


def rule_vs_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of the rule label against review outcomes."""
    return classification_report(_rule_vs_review(spark, data_dir))


def rule_score_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve and area of the rule FraudScore as a predictor of confirmed fraud."""
    compared = _rule_vs_review(spark, data_dir)
    return roc_curve(compared.select("actual", F.col("FraudScore").alias("score")))


# ---------------------------------------------------------------------------
# Random forest on the rule label


def _fit_classifier(spark: SparkSession, data_dir: str):
    checkpoint_root(spark)
    rows = classifier_rows(scored_transactions(spark, data_dir))
    rows = rows.checkpoint()
    model = train_random_forest(rows.where(~F.col("is_test")))
    return model, rows


def _save_classifier(model: RandomForestClassificationModel, spark: SparkSession, data_dir: str) -> None:
    """Keep the model, and note its folder last, so that only complete models are found."""
    path = run_folder(spark, "fraud_classifier")
    model.save(path)
    noted = spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("saved_at"))
    noted.write.mode("append").parquet(source_folder(spark, "fraud_classifier", data_dir))


def saved_classifier(spark: SparkSession, data_dir: str) -> RandomForestClassificationModel:
    """The forest last trained on the folder's transactions; trains and keeps one if there is none."""
    notes = source_folder(spark, "fraud_classifier", data_dir)
    fs, folder, _ = hadoop_path(spark, notes)
    if not fs.exists(folder):
        _save_classifier(_fit_classifier(spark, data_dir)[0], spark, data_dir)
    return RandomForestClassificationModel.load(spark.read.parquet(notes).agg(F.max_by("path", "saved_at")).first()[0])


def with_fraud_probability(model: RandomForestClassificationModel, txns: DataFrame) -> DataFrame:
    """Adds FraudProbability and FraudPrediction, NULL where a feature is missing."""
    values = [nan_to_null("TransactionAmount"), amount_over_balance("TransactionAmount", "AccountBalance"),
              F.col("LoginAttempts").cast("double")]
    complete = values[0].isNotNull() & values[1].isNotNull() & values[2].isNotNull()
    # Rows with a missing feature are scored on a placeholder and then blanked.
    features = F.when(complete, F.array(*values)).otherwise(F.array(*[F.lit(0.0)] * 3))
    scored = predict(model, txns.withColumns({"features": features, "_complete": complete}))
    return scored.withColumns({"FraudProbability": F.when(F.col("_complete"), F.col("probability")),
                               "FraudPrediction": F.when(F.col("_complete"), F.col("prediction"))}) \
        .drop("features", "_complete", "probability", "prediction")


def fraud_classifier_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the forest trained on the rule label."""
    model, rows = _fit_classifier(spark, data_dir)
    return predict(model, rows.where(F.col("is_test"))).select(
        "TransactionID", "FraudLabel", "probability", "prediction")


def train_fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest, keep the fitted model, and report held-out metrics."""
    model, rows = _fit_classifier(spark, data_dir)
    _save_classifier(model, spark, data_dir)
    test = predict(model, rows.where(F.col("is_test")))
    return classification_report(test.select(F.col("FraudLabel").alias("actual"),
                                             F.col("prediction").alias("predicted")))


def fraud_classifier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of held-out predictions against the rule label."""
    test = fraud_classifier_predictions(spark, data_dir)
    return confusion_matrix(test.select(F.col("FraudLabel").alias("actual"), F.col("prediction").alias("predicted")))


def fraud_classifier_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve and area of held-out fraud probabilities."""
    test = fraud_classifier_predictions(spark, data_dir)
    return roc_curve(test.select(F.col("FraudLabel").alias("actual"), F.col("probability").alias("score")))


def fraud_classifier_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity-based importance of each input feature."""
    model, _ = _fit_classifier(spark, data_dir)
    return feature_importance(model, spark)


def _fit_on_reviews(spark: SparkSession, data_dir: str):
    checkpoint_root(spark)
    labels = review_labels(read_table(spark, data_dir, "txn_labels"))
    reviewed = read_transactions(spark, data_dir).join(labels, "TransactionID").withColumn("FraudLabel", F.col("review_label"))
    rows = classifier_rows(reviewed).checkpoint()
    return train_random_forest(rows.where(~F.col("is_test"))), rows


def train_classifier_on_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest on confirmed review labels and predict the held-out reviewed rows."""
    model, rows = _fit_on_reviews(spark, data_dir)
    return predict(model, rows.where(F.col("is_test"))).select(
        "TransactionID", "FraudLabel", "probability", "prediction")


# ---------------------------------------------------------------------------
# Isolation forest


def with_anomalies(spark: SparkSession, txns: DataFrame, inputs: DataFrame, trees: int = 100,
                   sample: int = 256, seed: int = 42, contamination: float = CONTAMINATION) -> DataFrame:
    """`inputs` (holding the three features) with AnomalyScore and Anomaly.

    The forest is fitted on `txns`, stored, and read back for scoring. Scores
    are written to a checkpoint so the percentile and the labels read the same
    values; Anomaly is -1 above the exact (1 - contamination) percentile of all
    scores, 1 otherwise, NULL for unscored rows.
    """
    checkpoint_root(spark)
    fitted = fit_isolation_forest(txns, ANOMALY_FEATURES, ["TransactionID"], trees, sample, seed)
    path = run_folder(spark, "isolation_forest")
    fitted.save(path)
    fitted.nodes.unpersist()
    model = IsolationForestModel.load(spark, path, fitted.sample_size, ANOMALY_FEATURES)
    scored = model.score(spread(inputs)).checkpoint()
    _, cut = exact_percentile(scored, "AnomalyScore", 1.0 - contamination)
    label = F.when(F.col("AnomalyScore").isNull(), F.lit(None)) \
        .when(F.col("AnomalyScore") > F.lit(cut), F.lit(-1)).otherwise(F.lit(1)).cast("int")
    return scored.withColumn("Anomaly", label)


def _anomaly_features() -> list:
    return [nan_to_null(c).cast("double").alias(c) for c in ANOMALY_FEATURES]


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with AnomalyScore and Anomaly (-1 for the most isolated 2%, else 1)."""
    txns = read_transactions(spark, data_dir)
    return with_anomalies(spark, txns, txns.select("TransactionID", "Channel", *_anomaly_features()))


def flag_transaction_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest score and anomaly label of every transaction."""
    return anomaly_scores(spark, data_dir).select("TransactionID", "AnomalyScore", "Anomaly")


def anomaly_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The anomaly label of the first `n` transactions by id."""
    return anomaly_scores(spark, data_dir).orderBy("TransactionID").limit(n).select("TransactionID", "Anomaly")


def anomaly_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of anomalies per channel (as stored, NULL its own group)."""
    scored = anomaly_scores(spark, data_dir)
    return scored.groupBy("Channel").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count("Anomaly").alias("scored"),
        F.count_if(F.col("Anomaly") == -1).alias("anomalies"),
    ).withColumn("anomaly_rate", F.try_divide(F.col("anomalies").cast("double"), F.col("scored").cast("double")))


def anomalies_vs_rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (rule FraudLabel, Anomaly) pairs over all transactions.

    Rule scores and anomaly labels are both row-wise over the same scan, so
    they are computed side by side instead of joined on a non-unique id.
    """
    txns = read_transactions(spark, data_dir)
    scored = with_fraud_score(txns, amount_cut(txns))
    labelled = with_anomalies(spark, txns, scored.select("FraudLabel", *_anomaly_features()))
    return labelled.groupBy("FraudLabel", "Anomaly").agg(F.count(F.lit(1)).alias("count"))


def publish_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rule scores, forest probability and anomaly label side by side, one row per transaction."""
    txns = read_transactions(spark, data_dir)
    scored = with_fraud_score(txns, amount_cut(txns))
    with_prob = with_fraud_probability(saved_classifier(spark, data_dir), scored)
    inputs = with_prob.select("TransactionID", "AccountID", "FraudScore", "FraudLabel", "FraudProbability",
                              "FraudPrediction", *_anomaly_features())
    both = with_anomalies(spark, txns, inputs)
    out = both.select("TransactionID", "AccountID", "FraudScore", "FraudLabel", "FraudProbability",
                      "FraudPrediction", "AnomalyScore", "Anomaly")
    return publish_table(out, "model_scores")


def compare_fraud_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and ROC area of the rules, both forests and the isolation forest on the same reviewed test rows."""
    txns = read_transactions(spark, data_dir)
    rows = with_fraud_score(txns, amount_cut(txns)).select("TransactionID", "FraudScore", "FraudLabel", "AccountBalance", *_anomaly_features())
    labels = review_labels(read_table(spark, data_dir, "txn_labels")).withColumnRenamed("review_label", "actual")
    # Anomalies are ranked among all transactions; the other detectors only need the compared ones.
    compared = with_anomalies(spark, txns, rows).where(is_test_row() & F.col("TransactionDuration").isNotNull()).join(labels, "TransactionID")
    for name, model in (("rule", saved_classifier(spark, data_dir)), ("review", _fit_on_reviews(spark, data_dir)[0])):
        compared = with_fraud_probability(model, compared).withColumnsRenamed(
            {"FraudProbability": f"{name}_probability", "FraudPrediction": f"{name}_prediction"})
    compared = compared.where(F.col("rule_probability").isNotNull()).checkpoint()
    total = compared.count()

    def measured(detector: str, predicted: Column, score: str) -> DataFrame:
        pairs = compared.select("actual", predicted.alias("predicted"), F.col(score).cast("double").alias("score"))
        area = roc_curve(pairs).agg(F.max("auc")).first()[0]
        return classification_report(pairs).where(F.col("class") == "1").select(
            F.lit(detector).alias("detector"), F.lit(total).cast("long").alias("compared"), F.col("support").alias("positives"),
            "precision", "recall", "f1", F.lit(area).cast("double").alias("auc"))

    return reduce(DataFrame.unionByName, [
        measured("rules", F.col("FraudLabel"), "FraudScore"),
        measured("rule_forest", F.col("rule_prediction"), "rule_probability"),
        measured("review_forest", F.col("review_prediction"), "review_probability"),
        measured("isolation_forest", (F.col("Anomaly") == -1).cast("int"), "AnomalyScore")])
