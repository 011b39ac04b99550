"""Jobs that build on earlier runs, and jobs whose results SQL cannot state."""

from __future__ import annotations

import csv
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskpulse.plans import fraud, streams
from riskpulse.schemas import SCORED_COLUMNS, TRANSACTION_SCHEMA
from tests.conftest import  rows_of

LINES = "file_name string, line_no bigint, line string"


@pytest.fixture
def folder(scratch) -> str:
    return tempfile.mkdtemp(dir=scratch)


def _transactions(spark, folder: str, **columns) -> str:
    """A data folder whose transactions have the given columns and are otherwise empty."""
    n = len(next(iter(columns.values())))
    rows = [tuple(columns.get(f.name, [None] * n)[i] for f in TRANSACTION_SCHEMA.fields) for i in range(n)]
    spark.createDataFrame(rows, TRANSACTION_SCHEMA).write.parquet(f"{folder}/bank_txns.parquet")
    return folder


def test_stream_jobs_resume_in_their_folder(spark, data_root, folder):
    data_dir = os.path.join(data_root, "sf0.001")
    for job in (streams.land_vitals_stream, streams.stream_critical_notifications, streams.stream_alerts_to_document_store):
        once = rows_of(job(spark, data_dir, folder).collect())
        assert rows_of(job(spark, data_dir, folder).collect()) == once


def test_every_category_has_a_slot(spark, folder):
    names = [f"kind {i}" for i in range(10_050)] + [None]
    data_dir = _transactions(spark, folder, TransactionID=[str(i) for i in range(len(names))], Channel=names)
    slots = fraud.encode_categoricals(spark, data_dir).select(
        "TransactionID", F.size("Channel_onehot").alias("n"), F.array_position("Channel_onehot", 1.0).alias("slot"))
    rows = {int(r["TransactionID"]): (r["n"], r["slot"]) for r in slots.collect()}
    order = {name: i + 1 for i, name in enumerate(sorted(names[:-1]))}
    assert rows == {i: (10_050, order.get(name, 0)) for i, name in enumerate(names)}


def test_exported_records_keep_line_breaks_quoted(spark, folder):
    places = ["Up\nDown", 'Say "hi", all', "plain", None]
    data_dir = _transactions(spark, folder, TransactionID=list("abcd"), Location=places)
    records = [r["line"] for r in fraud.export_scored_csv(spark, data_dir).collect() if not r["is_header"]]
    parsed = [dict(zip(SCORED_COLUMNS, next(csv.reader(io.StringIO(r, newline=""))))) for r in records]
    assert {p["TransactionID"]: p["Location"] or None for p in parsed} == dict(zip("abcd", places))
