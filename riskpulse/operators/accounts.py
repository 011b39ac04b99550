"""Per-account behaviour: transaction counts and bursts of activity.

Both are skew-safe. One account may own a large share of all rows, so neither
puts an account's rows into one window partition:

* counts are a partial (map-side) aggregate joined back on the key, with the
  rows of a hot account salted over several tasks (`operators.joins`);
* bursts first collapse rows to distinct (account, time) with a count, then
  window over (account, 5-minute bucket), each bucket also seeing a copy of the
  previous bucket. A window partition therefore holds at most the distinct
  times of one account within ten minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from riskpulse.functions.features import wall_clock_micros
from riskpulse.operators.joins import MIN_HOT_ROWS, join_per_key


def count_per_account(df: DataFrame, key: str = "AccountID", name: str = "TransactionCountPerAccount",
                      min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """Adds `name`: rows of the whole table sharing the row's key (0 for a NULL key)."""
    counts = (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias(name)))
    joined = join_per_key(df, counts, [key], weight=name, how="left", min_hot_rows=min_hot_rows)
    return joined.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))


def account_counts(df: DataFrame, key: str = "AccountID", id_col: str = "TransactionID") -> DataFrame:
    """One row per non-NULL key: rows and distinct ids."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("TransactionCount"),
                 F.count_distinct(F.col(id_col)).alias("DistinctTransactions")))


def _recent(per_time: DataFrame, key: str, ts: str, seconds: int) -> tuple[DataFrame, WindowSpec]:
    """Rows of distinct (key, time) with a `_slot`, and the window over the last `seconds` of each.

    Each time is the target in its own bucket (`_slot.own`) and context for the next one.
    """
    span = seconds * 1_000_000
    bucket = F.floor(F.col("_us") / F.lit(span))
    slots = per_time.withColumn("_us", wall_clock_micros(ts)).withColumn("_slot", F.explode(F.array(
        F.struct(bucket.alias("b"), F.lit(True).alias("own")), F.struct((bucket + 1).alias("b"), F.lit(False).alias("own")))))
    return slots, Window.partitionBy(key, F.col("_slot.b")).orderBy("_us").rangeBetween(-span, 0)


def burst_times(df: DataFrame, key: str = "AccountID", ts: str = "TransactionDate", id_col: str = "TransactionID",
                seconds: int = 300) -> DataFrame:
    """(key, time, copies) where rows of two or more ids of the key lie in [time - seconds, time].

    Copies of one transaction make no burst, unlike in `burst_counts`.
    """
    per_time = (df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).groupBy(key, ts)
                .agg(F.min(id_col).alias("_first"), F.max(id_col).alias("_last"), F.count(F.lit(1)).alias("copies")))
    slots, w = _recent(per_time, key, ts, seconds)
    return (slots.withColumns({"_first": F.min("_first").over(w), "_last": F.max("_last").over(w)})
            .where(F.col("_slot.own") & (F.col("_first") != F.col("_last"))).select(key, ts, "copies"))


def burst_counts(df: DataFrame, key: str = "AccountID", ts: str = "TransactionDate",
                 seconds: int = 300, name: str = "BurstCount", min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """Adds `name`: rows of the same key whose time lies in [t - seconds, t], copies included.

    0 when the key or the time is NULL.
    """
    per_time = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).groupBy(key, ts).agg(F.count(F.lit(1)).alias("_n"))
    slots, w = _recent(per_time, key, ts, seconds)
    counted = (slots.withColumn(name, F.sum("_n").over(w))
               .where(F.col("_slot.own"))
               .select(key, ts, "_n", F.col(name).cast("bigint").alias(name)))
    # Exact copies share (account, time): a large group of copies is split by salting.
    joined = join_per_key(df, counted, [key, ts], weight="_n", how="left", min_hot_rows=min_hot_rows)
    return joined.drop("_n").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))
