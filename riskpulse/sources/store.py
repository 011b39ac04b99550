"""Documents by key: every micro-batch appends what it changed, and readers take the newest of each key.

A batch writes `<root>/batch_id=<id>` once, so a replayed batch changes nothing. Reading
reduces each key with `max_by` before the shuffle. Applications outside read a document
database, which `write_documents` keeps current through a writer of their choice.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote, unquote, urlparse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskpulse.operators.sequence import latest_per_key


def hadoop_path(spark: SparkSession, path: str):
    """(FileSystem, Path, jvm) for `path`, through the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hpath.getFileSystem(conf), hpath, jvm


def committed_batches(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the folders `batch_id=<number>` that finished committing, ascending."""
    fs, hroot, jvm = hadoop_path(spark, folder)
    if not fs.exists(hroot):
        return []
    names = [s.getPath() for s in fs.listStatus(hroot) if s.getPath().getName().startswith("batch_id=")]
    return sorted(int(p.getName().partition("=")[2]) for p in names if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def append_changes(docs: DataFrame, root: str, batch_id: int) -> None:
    """Store the documents a batch changes, once per batch id (a replay keeps the first commit)."""
    from riskpulse.sources.tables import write_once
    write_once(docs, f"{root}/batch_id={batch_id}")


def current_documents(spark: SparkSession, root: str, schema: T.StructType, key: str, order: list[Column] | None = None) -> DataFrame:
    """Per key, the greatest document by `order` (columns of the documents), then of the latest batch."""
    if not committed_batches(spark, root):
        return spark.createDataFrame([], schema)
    changes = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(root)
    return latest_per_key(changes, [key], F.struct(*(order or []), "batch_id"), [f.name for f in schema.fields if f.name != key])


def write_documents(documents: DataFrame, writer_factory: Callable, key: str = "patient_id") -> None:
    """Hand each partition's documents to an external store, keyed by `key`.

    `writer_factory()` runs once per partition on the executor and returns an
    object with `upsert(key, document: dict)` and `close()`. `documents` holds
    one row per key (a store snapshot), so a retried task rewrites the same
    final documents and the upsert stays idempotent.
    """
    def write_partition(rows):
        writer = writer_factory()
        try:
            for row in rows:
                doc = row.asDict()
                writer.upsert(doc[key], doc)
        finally:
            writer.close()

    documents.repartition(key).foreachPartition(write_partition)


class FolderDocuments:
    """A document store in a folder that all executors mount: one JSON file for each document id.

    The files are dealt to `SHARDS` subfolders by a hash of the id, so that tasks can list and read
    them side by side. A file is replaced by renaming a finished one: readers never see half a document.
    """

    SHARDS = 1024

    def __init__(self, folder: str):
        self.folder = unquote(urlparse(folder).path)
        if urlparse(folder).scheme not in ("", "file"):
            raise ValueError(f"{folder} is not a mounted folder")
        self._made = set()

    def _shard(self, number: int) -> str:
        return os.path.join(self.folder, f"{number:04d}")

    def upsert(self, key: str, document: dict) -> None:
        shard = self._shard(zlib.crc32(key.encode()) % self.SHARDS)
        if shard not in self._made:
            os.makedirs(shard, exist_ok=True)
            self._made.add(shard)
        path = os.path.join(shard, f"doc-{quote(key, safe='')}.json")
        with open(f"{path}.{os.getpid()}.tmp", "w", encoding="utf-8") as out:
            out.write(json.dumps(document))
        os.replace(out.name, path)

    def close(self) -> None:
        """Nothing stays open between documents."""

    def _texts(self, number: int) -> Iterator[str]:
        shard = self._shard(number)
        for name in os.listdir(shard) if os.path.isdir(shard) else []:
            if name.endswith(".json"):
                with open(os.path.join(shard, name), encoding="utf-8") as document:
                    yield document.read()

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """All documents; each task lists and reads its own subfolders."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number in batch.column("id").to_pylist():
                    yield pa.RecordBatch.from_pydict({"document": pa.array(self._texts(number), pa.string())})

        tasks = min(self.SHARDS, 4 * spark.sparkContext.defaultParallelism)
        documents = spark.range(0, self.SHARDS, 1, tasks).mapInArrow(run, "document string")
        return documents.select(F.from_json("document", schema).alias("d")).select("d.*")
