"""Streaming vitals jobs, run over the feeds until caught up.

Each job reads the feed tables as streams (a broker topic in production),
writes durable output under the output root with its own checkpoint, and
returns the final table. A job given a `root` folder keeps its output and checkpoint
there, and running it again resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpulse.config import checkpoint_folder, run_folder
from riskpulse.functions.messages import decode_utf8
from riskpulse.plans import vitals
from riskpulse.plans.ingest import landed_lines
from riskpulse.schemas import ALERT_COLUMNS, ALERT_SCHEMA
from riskpulse.sources import store
from riskpulse.sources.feeds import publish, read_feed_stream
from riskpulse.sources.tables import read_table, read_transactions, table_path
from riskpulse.streaming import fraud_alerts, jobs, silence

# Reference SQL (DuckDB dialect) for the final tables.
MATERIALIZED_THRESHOLDS_SQL = f"""
SELECT d."partition", d."offset", f."timestamp" AS message_time, d.patient_id, d.max_heart_rate, d.min_spo2
FROM ({vitals.DECODED_THRESHOLDS_SQL}) d JOIN threshold_feed f USING ("partition", "offset")
"""

LANDED_VITALS_SQL = f"""
SELECT d."partition", d."offset", f."timestamp" AS message_time, TRY(decode(f.key)) AS key_text,
  d.patient_id, d.heart_rate, d.spo2, d."timestamp"
FROM ({vitals.DECODED_VITALS_SQL}) d JOIN vitals_feed f USING ("partition", "offset")
"""

ALERT_STORE_SQL = vitals.CURRENT_ALERTS_SQL

ALERT_ROWS_ALL_VERSIONS_SQL = f"""
WITH r AS (SELECT * FROM ({vitals.DECODED_VITALS_SQL}) WHERE patient_id IS NOT NULL),
t AS (SELECT * FROM ({vitals.DECODED_THRESHOLDS_SQL}) WHERE patient_id IS NOT NULL)
SELECT r."partition", r."offset", r.patient_id, r.heart_rate, r.spo2, r."timestamp",
  t."partition" AS threshold_partition, t."offset" AS threshold_offset, t.max_heart_rate, t.min_spo2,
  CASE WHEN t.max_heart_rate IS NOT NULL AND (r.heart_rate > t.max_heart_rate OR r.spo2 < t.min_spo2)
       THEN 'CRITICAL' ELSE 'NORMAL' END AS status
FROM r LEFT JOIN t ON r.patient_id = t.patient_id
"""

PATIENT_STATUS_SQL = f"""
SELECT a.* FROM ({vitals.CURRENT_ALERTS_SQL}) a
WHERE a.patient_id IN (SELECT patient_id FROM ({vitals.DECODED_THRESHOLDS_SQL}) WHERE patient_id IS NOT NULL)
"""

CRITICAL_NOTIFICATIONS_SQL = f"""
SELECT patient_id AS key, patient_id, heart_rate, spo2, status, "timestamp"
FROM ({vitals.RATED_READINGS_SQL}) WHERE status = 'CRITICAL'
"""

ALERT_DOCUMENTS_SQL = f"""
SELECT * FROM ({PATIENT_STATUS_SQL})
UNION ALL SELECT patient_id, heart_rate, spo2, status, "timestamp" FROM alert_docs
WHERE patient_id NOT IN (SELECT patient_id FROM ({PATIENT_STATUS_SQL}))
"""

SILENT_PATIENTS_SQL = f"""
WITH r AS (SELECT a.patient_id, a.status, f."timestamp" AS sent_at, a."offset", a."partition"
  FROM ({vitals.RATED_READINGS_SQL}) a JOIN vitals_feed f USING ("partition", "offset")),
m AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY patient_id, sent_at ORDER BY "offset" DESC, "partition" DESC) = 1),
s AS (SELECT patient_id, sent_at AS last_reading, lead(sent_at) OVER (PARTITION BY patient_id ORDER BY sent_at) AS resumed, status FROM m)
SELECT * FROM s WHERE coalesce(resumed, (SELECT max("timestamp") FROM vitals_feed)) > last_reading + INTERVAL 24 HOUR
"""

# Over the staged table and `landed`, the accepted lines of the landed files.
FRAUD_ALERTS_SQL = """
WITH l AS (SELECT *, CASE WHEN NOT isnan(TransactionAmount) THEN TransactionAmount END AS amt FROM landed WHERE TransactionID IS NOT NULL),
h AS (SELECT TransactionID, AccountID, TransactionDate FROM bank_txns UNION SELECT TransactionID, AccountID, TransactionDate FROM l),
busy AS (SELECT DISTINCT a.TransactionID, a.AccountID, a.TransactionDate FROM h a JOIN h b ON a.AccountID = b.AccountID
  AND a.TransactionID <> b.TransactionID AND b.TransactionDate BETWEEN a.TransactionDate - INTERVAL 300 SECOND AND a.TransactionDate),
s AS (SELECT l.TransactionID, l.AccountID,
    CASE WHEN amt > (SELECT quantile_cont(TransactionAmount, 0.98) FROM bank_txns WHERE NOT isnan(TransactionAmount)) THEN 1 ELSE 0 END
    + CASE WHEN LoginAttempts >= 3 THEN 1 ELSE 0 END + CASE WHEN amt > AccountBalance AND NOT isnan(AccountBalance) THEN 1 ELSE 0 END
    + CASE WHEN busy.AccountID IS NOT NULL THEN 1 ELSE 0 END
    + CASE WHEN hour(l.TransactionDate) >= 22 OR hour(l.TransactionDate) < 6 OR isodow(l.TransactionDate) >= 6 THEN 1 ELSE 0 END AS score
  FROM l LEFT JOIN busy USING (TransactionID, AccountID, TransactionDate))
SELECT TransactionID, AccountID, CAST(max(score) AS INTEGER) AS FraudScore FROM s WHERE score >= 3 GROUP BY ALL
"""


def _stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A feed table read as a stream, spread over the cores before decoding.

    A feed table is one file, so each micro-batch would otherwise decode in a
    single task. (A broker source gets the same effect from `minPartitions`.)
    """
    feed = read_feed_stream(spark, table_path(data_dir, name), max_files)
    return feed.repartition(spark.sparkContext.defaultParallelism)


def _feed_streams(spark: SparkSession, data_dir: str, max_files: int | None = None):
    return (_stream(spark, data_dir, "vitals_feed", max_files),
            _stream(spark, data_dir, "threshold_feed", max_files))


def _folders(spark: SparkSession, name: str, root: str | None) -> tuple[str, str]:
    """A job's output and checkpoint folders: under `root`, where a later run resumes, else fresh ones."""
    if root:
        return f"{root}/{name}", f"{root}/checkpoints/{name}"
    return run_folder(spark, name), checkpoint_folder(spark, name)


def store_thresholds(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """Run the thresholds stream into a durable table until caught up; return the table path."""
    table, checkpoint = _folders(spark, "thresholds", root)
    jobs.run_until_caught_up(jobs.materialize_thresholds(_stream(spark, data_dir, "threshold_feed"), table, checkpoint))
    return table


def materialize_thresholds(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append the threshold stream, decoded, to a durable table and return it."""
    return jobs.read_thresholds_table(spark, store_thresholds(spark, data_dir, root))


def land_vitals_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land every vitals message, decoded, in a queryable table."""
    table, checkpoint = _folders(spark, "vitals_landed", root)
    jobs.run_until_caught_up(jobs.land_vitals(_stream(spark, data_dir, "vitals_feed"), table, checkpoint))
    return spark.read.parquet(table)


def _alerts_store(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    thresholds = store_thresholds(spark, data_dir, root)
    out, checkpoint = _folders(spark, "alert_store", root)
    feed = read_feed_stream(spark, table_path(data_dir, "vitals_feed"))
    jobs.run_until_caught_up(jobs.stream_alerts(feed, thresholds, f"{out}/store", f"{out}/quarantine", checkpoint))
    return f"{out}/store"


def stream_vitals_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rate streamed readings against each patient's latest stored threshold; keep one
    alert document per patient (a late reading never replaces a newer one)."""
    return jobs.read_alert_store(spark, _alerts_store(spark, data_dir, root))


def stream_alert_rows_all_versions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One rated row per streamed reading and stored threshold version of its patient."""
    thresholds = store_thresholds(spark, data_dir, root)
    out, checkpoint = _folders(spark, "alert_rows", root)
    feed = read_feed_stream(spark, table_path(data_dir, "vitals_feed"))
    jobs.run_until_caught_up(jobs.stream_alert_rows(feed, thresholds, out, checkpoint))
    return spark.read.parquet(out).drop("batch_id")


def stream_patient_status(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keyed streaming state of latest reading and threshold per patient, re-rated on change."""
    out, checkpoint = _folders(spark, "patient_status", root)
    jobs.run_until_caught_up(jobs.stream_patient_status(*_feed_streams(spark, data_dir), out, checkpoint))
    return jobs.read_status_store(spark, out)


def stream_alerts_to_document_store(spark: SparkSession, data_dir: str, root: str | None = None,
                                    writer_factory: Callable | None = None) -> DataFrame | None:
    """Keep a store of alert documents current: each new status record replaces its patient's document.

    The store starts with the stored alert documents; those of patients without a record stay.
    `writer_factory` connects to the store (see `sources.store.write_documents`). Without
    one, the documents go to a mounted folder, one file each, and are returned.
    """
    out, checkpoint = _folders(spark, "alert_documents", root)
    folder = f"{out}/documents"
    writer = writer_factory or partial(store.FolderDocuments, folder)
    if not store.committed_batches(spark, f"{out}/start"):
        first = store.latest_per_key(read_table(spark, data_dir, "alert_docs"), ["patient_id"], F.struct("timestamp"), ALERT_COLUMNS[1:])
        store.write_documents(first, writer)
        store.append_changes(first, f"{out}/start", 0)
    jobs.run_until_caught_up(jobs.stream_patient_status(*_feed_streams(spark, data_dir), f"{out}/records", checkpoint, writer_factory=writer))
    return None if writer_factory else store.FolderDocuments(folder).read(spark, ALERT_SCHEMA)


def stream_critical_notifications(spark: SparkSession, data_dir: str, root: str | None = None,
                                  topic: str = "critical_alerts") -> DataFrame:
    """Publish a keyed message for every CRITICAL reading as the stream runs; returns the topic's messages, decoded."""
    thresholds = store_thresholds(spark, data_dir, root)
    out, checkpoint = _folders(spark, f"topic_{topic}", root)
    feed = read_feed_stream(spark, table_path(data_dir, "vitals_feed"))
    jobs.run_until_caught_up(jobs.stream_critical_notifications(feed, thresholds, topic, checkpoint, folder=out))
    message = F.from_json(decode_utf8("value"), ALERT_SCHEMA)
    return spark.read.parquet(out).select(decode_utf8("key").alias("key"), message.alias("m")).select("key", "m.*")


def stream_silent_patients(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Raise an alarm once a patient's monitor has sent nothing for 24 hours; returns every silence with its last status."""
    thresholds = store_thresholds(spark, data_dir, root)
    log, checkpoint = _folders(spark, "silence_alarms", root)
    jobs.run_until_caught_up(silence.stream_silence_alarms(_stream(spark, data_dir, "vitals_feed"), thresholds, log, checkpoint))
    return silence.current_silences(spark, log, thresholds)


def stream_fraud_alerts(spark: SparkSession, data_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Score transactions by all five rules while their files land; returns one alert per suspicious transaction."""
    out, checkpoint = _folders(spark, "fraud_alerts", root)
    lines, history = landed_lines(spark, data_dir, max_files), read_transactions(spark, data_dir)
    jobs.run_until_caught_up(fraud_alerts.stream_fraud_alerts(lines, history, out, checkpoint))
    return fraud_alerts.current_alerts(spark, out)


def stream_alerts_as_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate readings against whatever thresholds are stored when each micro-batch runs.

    The thresholds stream and the vitals stream run side by side:
    no thresholds are loaded first and every stored version
    is joined, so early readings may be rated without limits.
    """
    thresholds = run_folder(spark, "thresholds")
    root = run_folder(spark, "alert_store")
    vitals_stream, thresholds_stream = _feed_streams(spark, data_dir)
    tq = jobs.materialize_thresholds(thresholds_stream, thresholds, checkpoint_folder(spark, "thresholds"))
    vq = jobs.stream_alerts(vitals_stream, thresholds, f"{root}/store", f"{root}/quarantine",
                            checkpoint_folder(spark, "alerts"), versions="all")
    jobs.run_until_caught_up(tq)
    jobs.run_until_caught_up(vq)
    return jobs.read_alert_store(spark, f"{root}/store")


def publish_alert_messages(spark: SparkSession, data_dir: str, topic: str = "alerts") -> DataFrame:
    """Publish the current alert documents as keyed JSON messages, one per patient."""
    documents = jobs.read_alert_store(spark, _alerts_store(spark, data_dir))
    return publish(vitals.alert_messages(documents), topic, folder=run_folder(spark, f"topic_{topic}"))
