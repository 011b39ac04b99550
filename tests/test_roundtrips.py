"""Exact round trips: exported CSV lines and published JSON messages read back to the table."""

from __future__ import annotations

import csv
import json
import math
import os
from datetime import datetime

from riskpulse.functions.features import nan_to_null
from riskpulse.operators.scoring import amount_cut, with_features, with_fraud_score
from riskpulse.plans import fraud, streams
from riskpulse.schemas import DOUBLE_COLUMNS, LONG_COLUMNS, SCORED_COLUMNS, TIMESTAMP_COLUMNS, TRANSACTION_COLUMNS
from riskpulse.sources.tables import read_transactions

INTEGER_COLUMNS = set(LONG_COLUMNS) | {"TransactionCountPerAccount", "FraudScore", "FraudLabel"}
FLOAT_COLUMNS = set(DOUBLE_COLUMNS) | {"AmountOverBalance", "DaysSinceLastTransaction"}


def _from_text(name, text):
    if text == "" or text is None:
        return None
    if name in INTEGER_COLUMNS:
        return int(text)
    if name in FLOAT_COLUMNS:
        return float(text)
    if name in TIMESTAMP_COLUMNS:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    return text


def _multiset(rows):
    return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows),
                  key=repr)


def test_export_csv_reads_back_to_the_scored_table(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    lines = fraud.export_scored_csv(spark, data_dir).collect()
    headers = [r["line"] for r in lines if r["is_header"]]
    assert headers == [",".join(SCORED_COLUMNS)]
    parsed = []
    for r in lines:
        if not r["is_header"]:
            fields = next(csv.reader([r["line"]]))
            parsed.append(tuple(_from_text(c, f) for c, f in zip(SCORED_COLUMNS, fields)))
    txns = read_transactions(spark, data_dir)
    scored = with_fraud_score(with_features(txns), amount_cut(txns)).select(*SCORED_COLUMNS)
    scored = scored.withColumns({c: nan_to_null(c) for c in FLOAT_COLUMNS})
    # CSV cannot tell a NULL text field from an empty one: compare text fields with NULL as "".
    typed = FLOAT_COLUMNS | INTEGER_COLUMNS | set(TIMESTAMP_COLUMNS)

    def text_as_empty(row):
        return tuple("" if v is None and c not in typed else v for c, v in zip(SCORED_COLUMNS, row))

    got = [text_as_empty(row) for row in parsed]
    want = [text_as_empty(row) for row in scored.collect()]
    assert _multiset(got) == _multiset(want)


def test_transaction_messages_parse_back(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    messages = fraud.encode_transaction_messages(spark, data_dir).collect()
    txns = read_transactions(spark, data_dir).collect()
    assert len(messages) == len(txns)

    def as_json_row(r):
        out = []
        for c in TRANSACTION_COLUMNS:
            v = r[c]
            if isinstance(v, float) and math.isnan(v):
                v = None
            elif isinstance(v, datetime):
                v = v.strftime("%Y-%m-%dT%H:%M:%S")
            out.append(v)
        return tuple(out)

    got = []
    for m in messages:
        doc = json.loads(bytes(m["value"]).decode("utf-8"))
        assert set(doc) == set(TRANSACTION_COLUMNS)
        assert (bytes(m["key"]).decode("utf-8") if m["key"] is not None else None) == doc["AccountID"]
        got.append(tuple(doc[c] for c in TRANSACTION_COLUMNS))
    assert _multiset(got) == _multiset(as_json_row(r) for r in txns)


def test_alert_messages_parse_back_to_the_store(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    messages = streams.publish_alert_messages(spark, data_dir).collect()
    store = streams.stream_vitals_alerts(spark, data_dir).collect()
    docs = {bytes(m["key"]).decode(): json.loads(bytes(m["value"]).decode()) for m in messages}
    assert len(docs) == len(messages) == len(store)
    for r in store:
        assert docs[r["patient_id"]] == r.asDict()
