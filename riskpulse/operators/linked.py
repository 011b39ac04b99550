"""Members tied together by the groups they share, directly or through others.

Membership is used as it is: no pairs of members are formed, so a group of any size
costs its own rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpulse.config import checkpoint_root
from riskpulse.operators.joins import join_per_key


def linked_members(belongs: DataFrame, member: str, group: str) -> DataFrame:
    """(`member`, ring) for every member; `ring` is the smallest member that it is tied to, or itself.

    In each round a group takes the smallest ring of its members and hands it to all of
    them; then every member takes the ring of its ring, which doubles the distance that
    a ring reaches. Rounds end when no ring changes. Each is checkpointed.
    """
    checkpoint_root(belongs.sparkSession)
    pairs = belongs.select(F.col(member).alias("m"), F.col(group).alias("g")).where(F.col("m").isNotNull() & F.col("g").isNotNull()).distinct().checkpoint()
    rings = pairs.select("m", F.col("m").alias("ring")).distinct()
    before = None
    while True:
        reached = pairs.join(rings, "m").groupBy("g").agg(F.min("ring").alias("ring"), F.count(F.lit(1)).alias("members"))
        handed = join_per_key(pairs, reached, ["g"], "members").groupBy("m").agg(F.min("ring").alias("ring"))
        # Many members share a ring: the ring of each ring is joined like any other heavy key.
        sizes = handed.groupBy("ring").agg(F.count(F.lit(1)).alias("members"))
        further = sizes.join(handed.select(F.col("m").alias("ring"), F.col("ring").alias("further")), "ring")
        rings = join_per_key(handed, further, ["ring"], "members").select("m", F.least("ring", "further").alias("ring")).checkpoint()
        state = rings.agg(F.sum(F.xxhash64("m", "ring").cast("decimal(38,0)"))).first()
        if state == before:
            return rings.withColumnRenamed("m", member)
        before = state
