"""Values at the edges: long and unclosed fields, repeated keys, labels of one class, skipped hours."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskpulse.functions.messages import format_event_time, payload_fields
from riskpulse.operators.accounts import count_per_account
from riskpulse.operators.joins import join_small_side


@pytest.mark.parametrize("how", ["left", "inner"])
def test_repeated_small_side_keys_join_alike_on_both_paths(spark, how):
    big = spark.createDataFrame([("hot", i) for i in range(300)] + [("cold", 1), ("none", 2), (None, 3)], "k string, v int")
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("hot", 3), ("cold", 4), ("cold", 4)], "k string, limit int")
    rows = [Counter(map(tuple, join_small_side(big, small, "k", how, **path).select("k", "v", "limit").collect()))
            for path in ({}, {"max_rows": 0, "min_hot_rows": 10})]
    assert rows[0] == rows[1]
    assert sum(rows[0].values()) == 902 + 2 * (how == "left")


def test_null_accounts_stay_out_of_the_shuffle(spark):
    rows = spark.range(0, 2000, 1, 8).select(F.when(F.col("id") % 2 == 0, "a").alias("AccountID"), "id")
    counted = count_per_account(rows).where(F.col("AccountID").isNull())
    assert counted.select(F.spark_partition_id()).distinct().count() > 1
    assert [tuple(r) for r in counted.groupBy("TransactionCountPerAccount").count().collect()] == [(0, 1000)]


def test_skipped_hour_keeps_its_text(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        time = spark.sql("SELECT timestamp_ntz'2025-03-09 02:30:00' AS t").select(format_event_time("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert time == "2025-03-09T02:30:00"


def test_text_that_closes_the_array_is_no_object(spark):
    texts = ['{"p":"1"}],[{"b":1}', '{"p":"1","list":[{"b":1}]}', '{"p":"1"},"w":{"b":1}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(payload_fields(F.col("t"), ["p"]).isNotNull())
    assert [r[0] for r in rows.collect()] == [False, True, False]
