"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

Fitting:
* Each tree sees `m = min(sample, n)` rows. Rows are chosen by a hash of
  (seed, tree, row content), so the choice does not depend on partitioning
  and a retried task picks the same rows.
* The table is first cut to a hash-chosen pool of about `2 * trees * m` rows,
  so it is never copied once per tree; each tree then takes the `m` pool rows
  with the smallest tree hash.
* `groupBy(tree).applyInPandas` grows one tree per group (at most `m` rows) to
  a height of ceil(log2 m), splitting on a random non-constant feature at a
  uniform point of its range.

The forest is a node table of at most `trees * (2m - 1)` rows, a bound fixed
by the parameters, so it is broadcast for scoring; `mapInPandas` scores Arrow
batches with numpy, walking all trees level by level.

A row's score is 2 ** (-mean path length / c(m)); higher is more isolated.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python tasks receive this module's helpers by value, so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()), T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.IntegerType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()), T.StructField("right", T.IntegerType()),
    T.StructField("size", T.IntegerType()), T.StructField("depth", T.IntegerType()),
])


def average_path(k: float) -> float:
    """c(k): mean path length of an unsuccessful search in a binary tree of k points."""
    if k <= 1:
        return 0.0
    if k == 2:
        return 1.0
    return 2.0 * (math.log(k - 1) + EULER_GAMMA) - 2.0 * (k - 1) / k


def _unit_hash(*cols) -> F.Column:
    """A uniform number in [0, 1) from a 64-bit hash of the columns."""
    h = F.xxhash64(*cols)
    return (F.pmod(h, F.lit(2 ** 62)) / F.lit(float(2 ** 62)))


def _grow_tree(x: np.ndarray, rng: np.random.Generator, height: int) -> list[tuple]:
    """Nodes (node, feature, threshold, left, right, size, depth) of one isolation tree."""
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, None, None)]
    while stack:
        idx, depth, parent, side = stack.pop()
        me = len(nodes)
        nodes.append([me, -1, 0.0, -1, -1, len(idx), depth])
        if parent is not None:
            nodes[parent][3 if side == "L" else 4] = me
        if depth >= height or len(idx) <= 1:
            continue
        part = x[idx]
        lo, hi = part.min(axis=0), part.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            continue
        q = int(candidates[rng.integers(len(candidates))])
        p = float(rng.uniform(lo[q], hi[q]))
        go_left = part[:, q] < p
        nodes[me][1], nodes[me][2] = q, p
        # Push right first so the left child gets the lower node number.
        stack.append((idx[~go_left], depth + 1, me, "R"))
        stack.append((idx[go_left], depth + 1, me, "L"))
    return [tuple(n) for n in nodes]


@dataclass
class IsolationForestModel:
    """A fitted forest: the node table, the per-tree sample size and the feature names."""
    nodes: DataFrame
    sample_size: int
    features: list[str]

    def save(self, path: str) -> None:
        self.nodes.write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str, sample_size: int, features: list[str]) -> "IsolationForestModel":
        return IsolationForestModel(spark.read.parquet(path), sample_size, features)

    def _arrays(self) -> dict[str, np.ndarray]:
        pdf = self.nodes.toPandas().sort_values(["tree", "node"])
        trees = int(pdf["tree"].max()) + 1 if len(pdf) else 0
        width = int(pdf["node"].max()) + 1 if len(pdf) else 1
        out = {}
        for col, fill, dtype in [("feature", -1, np.int32), ("threshold", 0.0, np.float64),
                                 ("left", -1, np.int32), ("right", -1, np.int32),
                                 ("size", 0, np.int32), ("depth", 0, np.int32)]:
            arr = np.full((trees, width), fill, dtype=dtype)
            arr[pdf["tree"].to_numpy(), pdf["node"].to_numpy()] = pdf[col].to_numpy()
            out[col] = arr
        return out

    def score(self, df: DataFrame, score_col: str = "AnomalyScore") -> DataFrame:
        """Adds `score_col`: the anomaly score, NULL when a feature is NULL or NaN."""
        spark = df.sparkSession
        arrays = spark.sparkContext.broadcast(self._arrays())
        c_m = average_path(self.sample_size)
        feats = self.features
        leaf_extra = np.vectorize(average_path, otypes=[np.float64])
        out_schema = T.StructType(df.schema.fields + [T.StructField(score_col, T.DoubleType())])

        def score_batches(batches):
            a = arrays.value
            trees = a["feature"].shape[0]
            extra = leaf_extra(a["size"])
            for pdf in batches:
                x = pdf[feats].to_numpy(dtype=np.float64, na_value=np.nan)
                ok = ~np.isnan(x).any(axis=1)
                xs = x[ok]
                total = np.zeros(len(xs))
                rows = np.arange(len(xs))
                for t in range(trees):
                    node = np.zeros(len(xs), dtype=np.int64)
                    while True:
                        f = a["feature"][t, node]
                        inner = f >= 0
                        if not inner.any():
                            break
                        fi = np.where(inner, f, 0)
                        go_left = xs[rows, fi] < a["threshold"][t, node]
                        nxt = np.where(go_left, a["left"][t, node], a["right"][t, node])
                        node = np.where(inner, nxt, node)
                    total += a["depth"][t, node] + extra[t, node]
                scores = np.full(len(x), np.nan)
                if trees and c_m > 0:
                    scores[ok] = np.power(2.0, -(total / trees) / c_m)
                elif trees:
                    scores[ok] = 1.0
                pdf[score_col] = pd.Series(scores).where(~np.isnan(scores), None)
                yield pdf

        return df.mapInPandas(score_batches, out_schema)


def fit_isolation_forest(df: DataFrame, features: list[str], key_cols: list[str], trees: int = 100,
                         sample: int = 256, seed: int = 42) -> IsolationForestModel:
    """Fit on rows whose features are all non-NULL and not NaN."""
    clean = df.select(*key_cols, *[F.col(c).cast("double").alias(c) for c in features])
    for c in features:
        clean = clean.where(F.col(c).isNotNull() & ~F.isnan(F.col(c)))
    n = clean.count()
    spark = df.sparkSession
    m = min(sample, n)
    if m == 0:
        return IsolationForestModel(spark.createDataFrame([], NODE_SCHEMA), 0, features)
    row_cols = [*key_cols, *features]
    pool_fraction = min(1.0, 2.0 * trees * m / n)
    pool = clean.where(_unit_hash(F.lit(seed), *row_cols) < F.lit(pool_fraction)) if pool_fraction < 1 else clean
    per_tree = (pool.select(*row_cols, F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
                .withColumn("_h", _unit_hash(F.lit(seed), F.col("tree"), *row_cols)))
    height = max(1, math.ceil(math.log2(m))) if m > 1 else 0

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_h", kind="mergesort")
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng(np.random.SeedSequence([seed, tree]))
        nodes = _grow_tree(pdf[features].to_numpy(dtype=np.float64), rng, height)
        out = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right", "size", "depth"])
        out.insert(0, "tree", tree)
        return out.astype({"tree": "int32", "node": "int32", "feature": "int32", "left": "int32",
                           "right": "int32", "size": "int32", "depth": "int32"})

    def forest(candidates: DataFrame) -> DataFrame:
        w = Window.partitionBy("tree").orderBy("_h", *row_cols)
        chosen = candidates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= m)
        return chosen.select("tree", "_h", *features).groupBy("tree").applyInPandas(grow, NODE_SCHEMA)

    # Each tree only needs its m smallest hashes: keep about 4m candidates per tree
    # before ranking. If any tree falls short, rank its full pool instead (exact).
    keep = min(1.0, 4.0 * m / max(1.0, pool_fraction * n))
    nodes = forest(per_tree.where(F.col("_h") < F.lit(keep)) if keep < 1 else per_tree)
    if keep < 1:
        nodes = nodes.cache()
        roots = nodes.where(F.col("node") == 0).select("tree", "size")
        short = [r["tree"] for r in roots.where(F.col("size") < m).collect()]
        if short or roots.count() < trees:
            nodes.unpersist()
            nodes = forest(per_tree)
    return IsolationForestModel(nodes, m, features)
