"""Session settings and shared storage locations.

Jobs write tables, streaming checkpoints and lineage cuts to shared storage the
cluster names; nothing is written to a machine-local temporary folder unless the
caller configures one (as the tests do).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "riskpulse.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings a production session should carry: adaptive execution re-plans joins
# and coalesces partitions at run time and splits skewed join partitions. Joins
# against per-key tables (latest threshold per patient, counts per account) are
# broadcast only when the materialized side measures under the adaptive
# threshold; above it they stay sort-merge joins with skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "riskpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _get_conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def output_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write: `riskpulse.output.dir`, else the warehouse."""
    root = _get_conf(spark, OUTPUT_DIR_CONF) or _get_conf(spark, "spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder named by `spark.checkpoint.dir`.

    When the session names none, a folder under the output root is used and
    registered as the context's checkpoint directory, so `DataFrame.checkpoint`
    and streaming checkpoints land on the same shared storage.
    """
    root = _get_conf(spark, CHECKPOINT_DIR_CONF)
    if not root:
        root = f"{output_root(spark)}/_checkpoints"
        spark.conf.set(CHECKPOINT_DIR_CONF, root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the output root."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def source_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder in which a job keeps, from run to run, what it made of one data folder."""
    return f"{output_root(spark)}/{job}/of-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def checkpoint_folder(spark: SparkSession, job: str) -> str:
    """A fresh checkpoint folder for one run of a streaming job."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
