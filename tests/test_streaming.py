"""Streaming jobs: step-by-step replay with restarts, stream equals batch, exactly-once sinks."""

from __future__ import annotations

import json
import os
import uuid
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from riskpulse.schemas import FEED_SCHEMA
from riskpulse.sources.store import committed_batches
from tests.conftest import assert_same_rows

T0 = datetime(2026, 3, 1)


def _folder(scratch: str, name: str) -> str:
    path = os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def _message(topic, offset, payload):
    value = json.dumps(payload).encode()
    return (payload.get("patient_id", "").encode(), value, topic, 0, offset, T0 + timedelta(seconds=offset), 0)


def _append(spark, folder, rows):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_documents_reach_an_external_writer(spark, scratch):
    from riskpulse.sources.store import write_documents
    target = _folder(scratch, "documents")

    class FolderWriter:
        """Stands in for a document store client: one JSON file per document key."""

        def upsert(self, key, doc):
            with open(os.path.join(target, f"{key}.json"), "w") as f:
                json.dump(doc, f)

        def close(self):
            pass

    docs = spark.createDataFrame([("p1", 80, 97, "NORMAL", "t1"), ("p2", 130, 90, "CRITICAL", None)],
                                 "patient_id string, heart_rate int, spo2 int, status string, timestamp string")
    write_documents(docs, FolderWriter)
    write_documents(docs, FolderWriter)
    stored = {name: json.load(open(os.path.join(target, name))) for name in sorted(os.listdir(target))}
    assert list(stored) == ["p1.json", "p2.json"]
    assert stored["p2.json"] == {"patient_id": "p2", "heart_rate": 130, "spo2": 90, "status": "CRITICAL",
                                 "timestamp": None}


def test_store_keeps_the_greatest_document_of_each_key(spark, scratch):
    import random
    from pyspark.sql import types as T
    from riskpulse.sources import store
    root = _folder(scratch, "store")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("ts", T.StringType()),
                           T.StructField("v", T.IntegerType())])
    order = [F.col("ts").isNotNull(), F.coalesce(F.col("ts"), F.lit(""))]
    rnd = random.Random(9)
    expected = {}
    assert store.current_documents(spark, root, schema, "k", order).collect() == []
    for batch_id in range(4):
        rows = [(rnd.choice("abcdef"), rnd.choice([None, "t1", "t2", "t3"]), batch_id * 100 + i) for i in range(6)]
        rows = list({r[0]: r for r in rows}.values())
        store.append_changes(spark.createDataFrame(rows, schema), root, batch_id)
        # A repeated batch keeps what it stored first.
        store.append_changes(spark.createDataFrame([("a", "t9", -1)], schema), root, batch_id)
        for k, ts, v in rows:
            old = expected.get(k)
            if old is None or (ts is not None, ts or "") >= (old[0] is not None, old[0] or ""):
                expected[k] = (ts, v)
        got = {r["k"]: (r["ts"], r["v"]) for r in store.current_documents(spark, root, schema, "k", order).collect()}
        assert got == expected, batch_id


def test_document_store_starts_with_stored_documents_and_resumes(spark, scratch, data_root):
    from riskpulse.plans import streams
    data_dir, root = os.path.join(data_root, "sf0.001"), _folder(scratch, "documents")
    first = streams.stream_alerts_to_document_store(spark, data_dir, root).collect()
    assert_same_rows(streams.stream_alerts_to_document_store(spark, data_dir, root).collect(), first)
    assert {r["patient_id"] for r in first} >= {r["patient_id"] for r in spark.read.parquet(f"{data_dir}/alert_docs.parquet").collect()}


def test_folder_documents_are_replaced_by_id_and_read_by_a_bounded_number_of_tasks(spark, scratch):
    from riskpulse.schemas import ALERT_SCHEMA
    from riskpulse.sources.store import FolderDocuments
    documents = FolderDocuments(_folder(scratch, "documents"))
    assert documents.read(spark, ALERT_SCHEMA).collect() == []
    ids = [f"Ward {i}/é" for i in range(3000)]
    for rate in (60, None):
        for key in ids:
            documents.upsert(key, {"patient_id": key, "heart_rate": rate, "spo2": 97, "status": "NORMAL", "timestamp": "t"})
    found = documents.read(spark, ALERT_SCHEMA)
    assert sorted(tuple(r) for r in found.collect()) == sorted((key, None, 97, "NORMAL", "t") for key in ids)
    assert found.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
