"""Rule-based fraud scoring of staged transactions.

The high-value rule compares each amount with a whole-table percentile. The cut
is computed once as a scalar (see `quantiles`) and enters the plan as a
literal, so scoring is a single narrow projection over the scan, and a filter
on the cut is pushed down to Parquet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpulse.functions import rules
from riskpulse.functions.features import amount_over_balance, days_since_last
from riskpulse.operators.accounts import burst_counts, count_per_account
from riskpulse.operators.quantiles import approx_percentile, exact_percentile

HIGH_VALUE_QUANTILE = 0.98


@dataclass(frozen=True)
class AmountCut:
    """The high-value cut: n non-NULL amounts and the percentile (None when n is 0)."""
    n: int
    value: float | None


def amount_cut(df: DataFrame, q: float = HIGH_VALUE_QUANTILE, exact: bool = True,
               amount: str = "TransactionAmount", accuracy: int = 10_000) -> AmountCut:
    """Whole-table percentile of amounts: exact (interpolated) or approximate."""
    if exact:
        n, value = exact_percentile(df, amount, q)
    else:
        n, value = approx_percentile(df, amount, q, accuracy)
    return AmountCut(n, value)


def with_rule_flags(df: DataFrame, cut: AmountCut) -> DataFrame:
    """Adds HighValue, ExcessLogins and OverBalance (0/1 each)."""
    return df.withColumns({
        "HighValue": rules.high_value("TransactionAmount", cut.value),
        "ExcessLogins": rules.excess_logins("LoginAttempts"),
        "OverBalance": rules.over_balance("TransactionAmount", "AccountBalance"),
    })


def with_fraud_score(df: DataFrame, cut: AmountCut, keep_flags: bool = False) -> DataFrame:
    """Adds FraudScore (sum of the three rules) and FraudLabel (1 when all three fire)."""
    flagged = with_rule_flags(df, cut)
    scored = flagged.withColumns({
        "FraudScore": rules.fraud_score(F.col("HighValue"), F.col("ExcessLogins"), F.col("OverBalance")),
    }).withColumn("FraudLabel", rules.fraud_label("FraudScore"))
    if keep_flags:
        return scored
    return scored.drop("HighValue", "ExcessLogins", "OverBalance")


def score_transactions(df: DataFrame, exact: bool = True) -> tuple[DataFrame, AmountCut]:
    """Rule scores over the whole table: (scored rows, the cut used)."""
    cut = amount_cut(df, exact=exact)
    return with_fraud_score(df, cut), cut


def with_features(df: DataFrame) -> DataFrame:
    """Adds TransactionCountPerAccount, AmountOverBalance and DaysSinceLastTransaction."""
    counted = count_per_account(df, "AccountID", "TransactionCountPerAccount")
    return counted.withColumns({
        "AmountOverBalance": amount_over_balance("TransactionAmount", "AccountBalance"),
        "DaysSinceLastTransaction": days_since_last("TransactionDate", "PreviousTransactionDate"),
    })


def with_extended_score(df: DataFrame, cut: AmountCut, seconds: int = 300,
                        night_start: int = 22, night_end: int = 6) -> DataFrame:
    """All five documented rules: the three scoring rules plus Burst and OffHours.

    FraudScore is 0 to 5 and FraudLabel is 1 from a score of 3.
    """
    flagged = with_rule_flags(burst_counts(df, seconds=seconds), cut)
    return (flagged
            .withColumn("Burst", rules.flag(F.col("BurstCount") >= 2))
            .withColumn("OffHours", rules.off_hours_or_weekend("TransactionDate", night_start, night_end))
            .withColumn("FraudScore", rules.fraud_score(
                F.col("HighValue"), F.col("ExcessLogins"), F.col("OverBalance"),
                F.col("Burst"), F.col("OffHours")))
            .withColumn("FraudLabel", rules.fraud_label("FraudScore", 3)))
