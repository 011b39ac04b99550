"""Joins that stay balanced when one key holds a large share of the rows.

* `join_per_key` joins a per-key table (one row per key, with the number of
  big-side rows per key) back to every big-side row. The heaviest keys are
  hot: their big-side rows are spread over several salt buckets and their
  per-key row is copied into each bucket, so no task receives a hot key whole.
  The hot keys are a bounded top-k of the per-key table itself.
* `join_small_side` broadcasts the small side only when its row count is
  under a checked bound and otherwise falls back to a salted shuffled join.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_HOT_KEYS = 1000
MIN_HOT_ROWS = 1_000_000     # a key below this many rows is never split
MAX_SALTS = 4096
BROADCAST_ROWS = 2_000_000


def join_per_key(big: DataFrame, per_key: DataFrame, keys: list[str], weight: str, how: str = "left",
                 max_hot_keys: int = MAX_HOT_KEYS, min_hot_rows: int = MIN_HOT_ROWS,
                 weights: DataFrame | None = None) -> DataFrame:
    """`big` joined to `per_key` on `keys`; `weight` is the number of `big` rows per key.

    The `max_hot_keys` heaviest keys above `min_hot_rows` rows are salted into
    buckets of about `min_hot_rows` rows (one top-k query, bounded). Any key
    left unsalted has at most total / `max_hot_keys` rows, since that many
    heavier keys fit in the total.

    Rows of a hot key get a salt from a hash of the row and its position, which
    is stable across task retries for a scanned input; which bucket a row lands
    in does not change the result, since every bucket holds the key's row.

    When `per_key` repeats keys, `weights` names them once each. Rows with a NULL
    key match nothing, and would all meet in one task: they are salted too.
    """
    weights = per_key if weights is None else weights
    # Any salt will do for rows that match nothing.
    lone = F.when(reduce(or_, (F.col(k).isNull() for k in keys)), F.monotonically_increasing_id() % MAX_SALTS)
    hot = (weights.where(F.col(weight) > min_hot_rows).select(*keys, weight)
           .orderBy(F.col(weight).desc()).limit(max_hot_keys).collect())
    if not hot:
        spread = big.withColumn("_salt", F.coalesce(lone, F.lit(0)))
        return spread.join(per_key.withColumn("_salt", F.lit(0).cast("bigint")), [*keys, "_salt"], how).drop("_salt")
    salts = [(*[r[k] for k in keys], min(MAX_SALTS, math.ceil(r[weight] / min_hot_rows))) for r in hot]
    schema = per_key.select(*keys).schema.add("_salts", T.IntegerType())
    hot_df = F.broadcast(big.sparkSession.createDataFrame(salts, schema))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns], F.monotonically_increasing_id())
    salted_big = big.join(hot_df, keys, "left").withColumn(
        "_salt", F.coalesce(lone, F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col("_salts")))))
    copies = per_key.join(hot_df, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
    return salted_big.drop("_salts").join(copies.drop("_salts"), [*keys, "_salt"], how).drop("_salt")


def join_small_side(big: DataFrame, small: DataFrame, on: list[str] | str, how: str = "left",
                    max_rows: int = BROADCAST_ROWS, min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """Join `small` to `big`; a key may have several rows in `small`.

    `small` is broadcast when it has at most `max_rows` rows (counted first).
    Beyond that the join is shuffled, and the keys are weighed by their rows
    in `big` (one aggregation) so that hot keys are salted by `join_per_key`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), keys, how)
    weights = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    per_key = small.join(weights, keys, "left").fillna(0, subset=["_rows"])
    return join_per_key(big, per_key, keys, "_rows", how, min_hot_rows=min_hot_rows, weights=weights).drop("_rows")
