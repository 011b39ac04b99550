"""Whole-table percentiles, exact and approximate.

`exact_percentile` is the continuous percentile (linear interpolation at the
zero-based rank q * (n - 1)). It selects the value by radix: a first pass counts the
values by magnitude, and each further pass counts those of the one bin that holds the
rank in `BINS` narrower ones. A double has 52 bits of fraction, so a handful of passes
reach a single value, whatever the distribution and the number of rows. Only bin
counts reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpulse.functions.features import nan_to_null

BINS = 1 << 14
ACCURACY = 10_000            # sketch accuracy: rank error at most n / ACCURACY


def _values(df: DataFrame, column: str | Column) -> DataFrame:
    c = F.col(column) if isinstance(column, str) else column
    return df.select(nan_to_null(c).cast("double").alias("v")).where(F.col("v").isNotNull())


def _magnitude(v: Column) -> Column:
    """A whole number that grows with `v`: its sign times its binary order of magnitude, above zero."""
    order = F.when(F.abs(v) == float("inf"), 4096).otherwise(F.floor(F.log2(F.abs(v))) + 2048)
    return F.when(v == 0, 0).otherwise(F.signum(v).cast("bigint") * order)


def _counted(values: DataFrame, key: Column) -> list:
    """Number, lowest and highest of the values of each bin, in order."""
    bins = values.groupBy(key.alias("bin")).agg(F.count("v").alias("count"), F.min("v").alias("low"), F.max("v").alias("high"))
    return sorted(bins.collect(), key=lambda b: b["bin"])


def exact_percentile(df: DataFrame, column: str | Column, q: float, bins: int = BINS) -> tuple[int, float | None]:
    """(n, continuous percentile q) over the non-NULL, non-NaN values of `column`."""
    values = _values(df, column)
    found = _counted(values, _magnitude(F.col("v")))
    n = sum(b["count"] for b in found)
    if not n:
        return 0, None
    position = q * (n - 1)
    rank = math.floor(position)
    part, following = position - rank, None
    while True:
        at = 0
        while rank >= found[at]["count"]:
            rank -= found[at]["count"]
            at += 1
        own = found[at]
        # The next higher value may lie in the next bin, of this pass or of an earlier one.
        following = found[at + 1]["low"] if at + 1 < len(found) else following
        low, high = own["low"], own["high"]
        if low == high:
            break
        found = _counted(values.where(F.col("v").between(low, high)), F.floor((F.col("v") - low) / (high - low) * bins))
    if rank + 1 < own["count"] or not part:
        return n, low
    return n, low + part * (following - low)


def approx_percentile(df: DataFrame, column: str | Column, q: float,
                      accuracy: int = ACCURACY) -> tuple[int, float | None]:
    """(exact n, a value whose rank is within n / accuracy of q * n), in one pass."""
    row = _values(df, column).agg(F.count("v").alias("n"),
                                  F.percentile_approx("v", F.lit(q), accuracy).alias("p")).first()
    return row["n"], row["p"]
