"""Exact highest inner products between integer vectors: branch and bound over ball trees.

The vectors are dealt to shards of bounded size, the queries to blocks. Every
pair of a block and a shard is one task: it builds a ball tree over the shard,
whose nodes bound the inner product of a query q with anything inside by
q.centre + |q| * radius, and visits the leaves in the order of their bounds until
none can reach the query's current k-th score. One shard for each block goes
first; the k-th scores found there are passed to all other shards, which can then
skip most leaves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpulse.llm.batches import stored

SHARD_ROWS = 16_384
BLOCK_QUERIES = 16_384
LEAF = 128
_FLOOR = -np.iinfo(np.int64).max


def quantized(embedding: Column, scale: int = 64) -> Column:
    """floor(scale * x) for each component, taken as double."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))


def usable(embedding: Column) -> Column:
    """Neither null nor with a null or non-finite component."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(embedding.isNotNull() & ~bad, F.lit(False))


class BallTree:
    """Leaves of at most `LEAF` vectors; `path` holds the nodes from the root to each leaf."""

    def __init__(self, vectors: np.ndarray):
        self.leaves, self.path, centres, radii = [], [], [], []
        stack = [(np.arange(len(vectors)), [])]
        while stack:
            rows, above = stack.pop()
            own = vectors[rows]
            centre = own.mean(0)
            away = np.linalg.norm(own - centre, axis=1)
            path = [*above, len(radii)]
            centres.append(centre)
            radii.append(away.max())
            if len(rows) <= LEAF:
                self.leaves.append(np.sort(rows))
                self.path.append(path)
                continue
            far = own[away.argmax()]
            farther = own[np.linalg.norm(own - far, axis=1).argmax()]
            order = np.argpartition(own @ (farther - far), len(rows) // 2)
            stack += [(rows[order[:len(rows) // 2]], path), (rows[order[len(rows) // 2:]], path)]
        self.centres, self.radii = np.array(centres), np.array(radii)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Upper bound of each query's products in each leaf: the lowest bound on the way to it."""
        node = queries @ self.centres.T + np.linalg.norm(queries, axis=1)[:, None] * self.radii
        node += 1e-6 * (1 + np.abs(node))
        return np.stack([node[:, path].min(1) for path in self.path], 1)


def search(vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, known: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the k best vectors for each query (row -1: none); ties go to the lower row.

    `own` is the row that is the query itself, or -1; `known` is a k-th score that the
    query already has elsewhere: lower scores are not needed.
    """
    tree = BallTree(vectors)
    bounds = tree.bounds(queries)
    order = np.argsort(-bounds, axis=1, kind="stable")
    size = 1 << int(len(vectors)).bit_length()
    best = np.full((len(queries), k), _FLOOR)
    active = np.arange(len(queries))
    for turn in range(len(tree.leaves)):
        leaf = order[active, turn]
        least = np.where(best[active, -1] == _FLOOR, known[active], np.maximum(known[active], best[active, -1] // size))
        going = bounds[active, leaf] >= least
        active, leaf = active[going], leaf[going]
        if not len(active):
            break
        for one in np.unique(leaf):
            who, rows = active[leaf == one], tree.leaves[one]
            keys = np.rint(queries[who] @ vectors[rows].T).astype(np.int64) * size + (size - 1 - rows)
            keys[own[who][:, None] == rows] = _FLOOR
            best[who] = -np.sort(-np.concatenate([best[who], keys], 1), axis=1, kind="stable")[:, :k]
    found = best != _FLOOR
    return np.where(found, size - 1 - best % size, -1), best // size


def _task(k: int):
    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_row": [], "query_id": [], "vec_id": [], "score": []}).astype("int64")
        if queries.empty or vectors.empty or not len(queries.vector[0]):
            return empty
        vectors = vectors.sort_values(["vec_id", "row"], ignore_index=True)
        place = pd.Series(vectors.index, vectors.row)
        own = place.reindex(queries.row).fillna(-1).to_numpy(np.int64)
        rows, scores = search(np.stack(vectors.vector).astype(float), np.stack(queries.vector).astype(float), own,
                              queries.least.fillna(-np.inf).to_numpy(float), k)
        query, rank = np.nonzero(rows >= 0)
        return pd.DataFrame({"query_row": queries.row.to_numpy()[query], "query_id": queries.vec_id.to_numpy()[query],
                             "vec_id": vectors.vec_id.to_numpy()[rows[query, rank]], "score": scores[query, rank]})
    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: each query's k highest inner products with all other rows.

    `vectors` holds vec_id and vector (array of long); `is_query` picks the queries.
    Equal scores go to the smaller vec_id. Rows count one by one: a repeated query row
    has results of its own, and its copies are candidates. Rows without a vec_id take
    no part. Vectors of different lengths are never compared. Scores are exact while they stay under 2^40.
    """
    rows = stored(vectors.select("vec_id", "vector", F.size("vector").alias("width")).where(F.col("vec_id").isNotNull())
                  .withColumn("row", F.monotonically_increasing_id()), "vectors")
    total, asked = rows.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1))).first()
    shards, blocks = max(1, -(-total // SHARD_ROWS)), max(1, -(-asked // BLOCK_QUERIES))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
    queries = rows.where(is_query).withColumn("block", F.pmod(F.xxhash64("row", F.lit(1)), F.lit(blocks)))
    everywhere = queries.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    repeated = dealt.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    first = F.col("shard") == F.pmod(F.col("block"), F.lit(shards))
    keys, schema = ["width", "block", "shard"], "query_row long, query_id long, vec_id long, score long"

    def searched(some: DataFrame, where: Column) -> DataFrame:
        # Both sides come from the same stored rows: new names keep their columns apart.
        return some.where(where).toDF(*some.columns).groupBy(keys).cogroup(repeated.where(where).groupBy(keys)).applyInPandas(_task(k), schema)

    start = stored(searched(everywhere.withColumn("least", F.lit(None).cast("long")), first), "scores")
    kth = start.groupBy(F.col("query_row").alias("row")).agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("least"))
    found = start.unionByName(searched(everywhere.join(kth, "row", "left"), ~first)) if shards > 1 else start
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
