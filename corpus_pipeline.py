"""Cleans a corpus and packs it for training: toxicity, near-duplicates, secrets, packing.

Every stage takes (spark, docs, data_dir) and returns a DataFrame. Its rows are
written as Parquet and read again as the next stage's documents, so a lost
executor never repeats an earlier stage. All stages but the last return the
columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskpulse.llm import near_duplicates, packing, secret_scan, toxicity
from riskpulse.llm.batches import read_documents, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the toxicity model, trained on the folder's labels, does not reject."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return toxicity.keep_clean(docs, toxicity.train(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.deduplicate(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mask."""
    return secret_scan.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids in pieces, each with its training sequence and offset."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("secrets", mask_secrets), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the folder's documents; returns the packed pieces."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
