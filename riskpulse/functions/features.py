"""Engineered transaction features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A NaN double becomes NULL, so it never compares as larger than every number."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def amount_over_balance(amount: str | Column = "TransactionAmount",
                        balance: str | Column = "AccountBalance",
                        on_zero: str = "null") -> Column:
    """`AmountOverBalance`: amount / balance with the sign kept.

    NULL when either side is NULL or NaN. A zero balance gives NULL
    (`on_zero="null"`) or raises under ANSI mode (`on_zero="error"`).
    """
    a, b = nan_to_null(amount), nan_to_null(balance)
    if on_zero == "error":
        return a / b
    if on_zero != "null":
        raise ValueError("on_zero must be 'null' or 'error'")
    return F.try_divide(a, b)


def days_since_last(current: str | Column = "TransactionDate",
                    previous: str | Column = "PreviousTransactionDate") -> Column:
    """`DaysSinceLastTransaction`: calendar days between the two dates, as a double.

    Counts midnights crossed (date difference), negative when the previous date
    is later. The previous date is taken as given, never recomputed.
    """
    return F.datediff(F.to_date(_col(current)), F.to_date(_col(previous))).cast("double")


def wall_clock_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less timestamp, as wall-clock time.

    No session time zone is involved, so daylight-saving shifts cannot move a row.
    """
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            _col(ts).cast("timestamp_ntz"))
