"""Order-dependent operators per key that stay skew-safe.

A plain `Window.partitionBy(key)` sends every row of a key to one task, and a
single patient may send a large share of all messages. These operators window
over (key, chunk) instead, where `chunk` follows the ordering: a block of
offsets, or a range of the sorted rows (`in_ranges`), whose size does not depend
on how the rows of a key are spread over time. The value carried across chunk
boundaries comes from a per-(key, chunk) aggregate, which is windowed per key;
that table has one row per chunk, not per message. A key small enough for one
task has the chunk NULL and nothing to carry.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpulse.config import checkpoint_root


def in_ranges(df: DataFrame, keys: list[str], order: Column, name: str = "_range") -> DataFrame:
    """`df` with the number in `name` of the range of (keys, order) that a row of a large key lies in.

    A key is large if it has more rows than an even share of the shuffle partitions, so
    there are fewer large keys than partitions. Their rows are checkpointed in ranges of
    similar size; `order` should tell all rows of a key apart: rows equal in it share a
    range. The rows of other keys stay where they are, with NULL in `name`.

    `df` is read several times: checkpoint it first unless it is cheap to read.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    share = df.count() / int(spark.conf.get("spark.sql.shuffle.partitions"))
    large = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > share).select(*keys).collect()
    whole = F.lit(None).cast("int")
    if not large:
        return df.withColumn(name, whole)
    split = F.broadcast(spark.createDataFrame(large, df.select(*keys).schema))
    is_large = reduce(and_, (df[k].eqNullSafe(split[k]) for k in keys))
    ranged = df.join(split, is_large, "left_semi").repartitionByRange(*keys, order)
    ranged = ranged.withColumn(name, F.spark_partition_id()).checkpoint()
    return df.join(split, is_large, "left_anti").withColumn(name, whole).unionByName(ranged)


def latest_per_key(df: DataFrame, keys: list[str], order: Column, columns: list[str]) -> DataFrame:
    """One row per key: `columns` of the row with the greatest `order` (a struct).

    `max_by` reduces on the map side before the shuffle, so a hot key costs one
    partial aggregate per input partition, not a large group.
    """
    picked = F.max_by(F.struct(*[F.col(c) for c in columns]), order).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns])


def previous_in_order(df: DataFrame, keys: list[str], order: Column, chunk: Column,
                      value: str, name: str) -> DataFrame:
    """Adds `name`: `value` of the previous row per key in ascending `order` (NULL for the first row).

    `order` is a total-order key (e.g. a struct without NULLs); `chunk` must be
    monotone in it (rows of a lower chunk come first), or NULL for all rows of a key.
    """
    c = df.withColumn("_chunk", chunk).withColumn("_order", order)
    w = Window.partitionBy(*keys, "_chunk").orderBy("_order")
    c = c.withColumn("_rn", F.row_number().over(w)).withColumn("_lag", F.lag(value).over(w))
    # Last value of every (key, chunk), then the last value of the chunk before it.
    last = c.where(F.col("_chunk").isNotNull()).groupBy(*keys, "_chunk").agg(F.max_by(F.col(value), F.col("_order")).alias("_last"))
    per_key = Window.partitionBy(*keys).orderBy("_chunk")
    carry = last.select(*keys, "_chunk", F.lag("_last").over(per_key).alias("_carry"))
    joined = c.join(carry, on=[*keys, "_chunk"], how="left")
    return (joined.withColumn(name, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag")))
            .drop("_chunk", "_order", "_rn", "_lag", "_carry"))


def max_before(df: DataFrame, keys: list[str], order: Column, chunk: Column,
               value: str, name: str) -> DataFrame:
    """Adds `name`: the greatest `value` among earlier rows per key in ascending `order` (NULL if none).

    `chunk` is as in `previous_in_order`.
    """
    c = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("_inner", F.max(value).over(w))
    per_chunk = c.where(F.col("_chunk").isNotNull()).groupBy(*keys, "_chunk").agg(F.max(value).alias("_cmax"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(*keys, "_chunk", F.max("_cmax").over(earlier).alias("_carry"))
    joined = c.join(carry, on=[*keys, "_chunk"], how="left")
    return (joined.withColumn(name, F.greatest(F.col("_inner"), F.col("_carry")))
            .drop("_chunk", "_inner", "_carry"))
