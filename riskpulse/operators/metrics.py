"""Evaluation of binary predictions: confusion matrix, report and ROC curve.

All three reduce the rows to a handful of counts with one distributed
aggregate. The ROC curve needs running totals over distinct scores; those are
computed per score bucket with a window and offset by the totals of the higher
buckets, so no single task ever holds more than one bucket of scores.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCORES_PER_BUCKET = 500_000


def _pair_counts(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    a, p = F.col(actual), F.col(predicted)
    return df.agg(
        F.count_if((a == 0) & (p == 0)).alias("tn"), F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"), F.count_if((a == 1) & (p == 1)).alias("tp"))


def confusion_matrix(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Exactly four rows (actual, predicted, count) over {0,1} x {0,1}, zeros included."""
    def cell(a: int, p: int, count: str):
        return F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(count).alias("count"))

    return _pair_counts(df, actual, predicted).select(F.inline(F.array(
        cell(0, 0, "tn"), cell(0, 1, "fp"), cell(1, 0, "fn"), cell(1, 1, "tp"))))


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_report(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted averages.

    An empty denominator gives 0. Rows: '0', '1', 'accuracy', 'macro avg', 'weighted avg'.
    """
    c = _pair_counts(df, actual, predicted)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    s0, s1 = tn + fp, fn + tp                       # support: rows of each actual class
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, s0)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, s1)
    m = c.select(
        p0.alias("p0"), r0.alias("r0"), _ratio(2 * p0 * r0, p0 + r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), _ratio(2 * p1 * r1, p1 + r1).alias("f1"), s1.alias("s1"),
        _ratio(tn + tp, total).alias("acc"), total.alias("n"))
    col = F.col
    w0, w1 = _ratio(col("s0"), col("n")), _ratio(col("s1"), col("n"))

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("bigint").alias("support"))

    return m.select(F.inline(F.array(
        row("0", col("p0"), col("r0"), col("f0"), col("s0")),
        row("1", col("p1"), col("r1"), col("f1"), col("s1")),
        row("accuracy", col("acc"), col("acc"), col("acc"), col("n")),
        row("macro avg", (col("p0") + col("p1")) / 2, (col("r0") + col("r1")) / 2,
            (col("f0") + col("f1")) / 2, col("n")),
        row("weighted avg", col("p0") * w0 + col("p1") * w1, col("r0") * w0 + col("r1") * w1,
            col("f0") * w0 + col("f1") * w1, col("n")),
    )))


def running_totals_desc(df: DataFrame, order: str, values: list[str], n: int | None = None,
                        per_bucket: int = SCORES_PER_BUCKET) -> DataFrame:
    """Adds `cum_<v>`: the sum of `v` over rows whose `order` is >= this row's (distinct orders)."""
    n = df.count() if n is None else n
    buckets = max(1, math.ceil(n / per_bucket))
    if buckets == 1:
        # At most `per_bucket` rows: one ordered window partition is cheap.
        w = Window.orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumns({f"cum_{v}": F.sum(v).over(w) for v in values})
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.approxQuantile(order, probs, 1.0 / (4 * buckets))))
    splits = [-math.inf] + cuts + [math.inf]
    bucketed = Bucketizer(splits=splits, inputCol=order, outputCol="_bucket").transform(df)
    # Totals of each bucket (one row per bucket) give every bucket its starting offset.
    totals = bucketed.groupBy("_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    above = Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *[F.coalesce(F.sum(f"_t_{v}").over(above), F.lit(0)).alias(f"_o_{v}")
                                         for v in values])
    inner = Window.partitionBy("_bucket").orderBy(F.col(order).desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    # `offsets` has one row per bucket, a count fixed above, so it is broadcast.
    return (bucketed.join(F.broadcast(offsets), "_bucket")
            .withColumns({f"cum_{v}": F.sum(v).over(inner) + F.col(f"_o_{v}") for v in values})
            .drop("_bucket", *[f"_o_{v}" for v in values]))


def roc_curve(df: DataFrame, actual: str = "actual", score: str = "score") -> DataFrame:
    """ROC points per distinct score (descending) and the trapezoidal area under them.

    tpr / fpr: share of positive / negative rows scoring at least the threshold
    (0 when the class is empty). auc starts from (0, 0); NULL when a class is empty.
    """
    per_score = (df.where(F.col(score).isNotNull() & F.col(actual).isin(0, 1))
                 .groupBy(F.col(score).cast("double").alias("threshold"))
                 .agg(F.count_if(F.col(actual) == 1).alias("pos"),
                      F.count_if(F.col(actual) == 0).alias("neg")))
    sizes = per_score.agg(F.count(F.lit(1)).alias("d"), F.sum("pos").alias("P"),
                          F.sum("neg").alias("N")).first()
    d, P, N = sizes["d"], sizes["P"] or 0, sizes["N"] or 0
    cum = running_totals_desc(per_score, "threshold", ["pos", "neg"], n=d)
    auc = None
    if P > 0 and N > 0:
        # Each point adds the trapezoid back to the previous (higher-threshold) point.
        area2 = cum.agg(F.sum(F.col("neg") * (2 * F.col("cum_pos") - F.col("pos")))).first()[0]
        auc = float(area2) / (2.0 * P * N)
    return cum.select(
        "threshold",
        (F.col("cum_neg") / F.lit(N) if N else F.lit(0.0)).cast("double").alias("fpr"),
        (F.col("cum_pos") / F.lit(P) if P else F.lit(0.0)).cast("double").alias("tpr"),
        F.lit(auc).cast("double").alias("auc"),
    )
