"""Fraud rules and the vitals alert rule, as Column expressions.

Every flag is 1 when its condition is true and 0 when it is false or NULL, so a
score is never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskpulse.functions.features import nan_to_null

CRITICAL = "CRITICAL"
NORMAL = "NORMAL"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(condition: Column) -> Column:
    """1 when the condition is true, 0 when false or NULL (an IIF with a NULL-safe default)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def high_value(amount: str | Column, cut: float | Column | None) -> Column:
    """1 when the amount is strictly above the cut (the whole-table percentile)."""
    cut_col = cut if isinstance(cut, Column) else F.lit(cut).cast("double")
    return flag(nan_to_null(amount) > cut_col)


def excess_logins(attempts: str | Column = "LoginAttempts", minimum: int = 3) -> Column:
    """1 when login attempts are `minimum` or more."""
    return flag(_col(attempts) >= minimum)


def over_balance(amount: str | Column = "TransactionAmount",
                 balance: str | Column = "AccountBalance") -> Column:
    """1 when the amount is strictly above the balance, whatever the sign of the balance."""
    return flag(nan_to_null(amount) > nan_to_null(balance))


def fraud_score(*flags: Column) -> Column:
    """Unweighted sum of rule flags."""
    total = flags[0]
    for f in flags[1:]:
        total = total + f
    return total.cast("int")


def fraud_label(score: str | Column = "FraudScore", minimum: int = 3) -> Column:
    """1 when the score reaches `minimum`."""
    return flag(_col(score) >= minimum)


def off_hours_or_weekend(ts: str | Column = "TransactionDate", start: int = 22, end: int = 6) -> Column:
    """1 from `start`:00 until `end`:00, or on a Saturday or Sunday, in the stored wall-clock time."""
    t = _col(ts)
    night = (F.hour(t) >= start) | (F.hour(t) < end)
    weekend = F.dayofweek(t).isin(1, 7)
    return flag(night | weekend)


def alert_status(heart_rate: str | Column = "heart_rate", spo2: str | Column = "spo2",
                 max_heart_rate: str | Column = "max_heart_rate",
                 min_spo2: str | Column = "min_spo2") -> Column:
    """CRITICAL when a maximum heart rate is set and either limit is crossed, else NORMAL.

    A NULL maximum disables both checks; a NULL comparison falls to NORMAL.
    """
    mx = _col(max_heart_rate)
    crossed = (_col(heart_rate) > mx) | (_col(spo2) < _col(min_spo2))
    return F.when(mx.isNotNull() & crossed, F.lit(CRITICAL)).otherwise(F.lit(NORMAL))
