"""The alert store replayed by message time: which status every patient had, hour by hour.

A reading is rated once, when it arrives, against the threshold that its patient has
by then (an as-of join by message time). Each hour's newest document per patient is
then carried on until a later hour replaces it, so that quiet hours keep their status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskpulse.config import checkpoint_root
from riskpulse.functions.messages import decode_payload
from riskpulse.functions.rules import alert_status
from riskpulse.operators.sequence import in_ranges, max_before
from riskpulse.plans.vitals import DECODED_THRESHOLDS_SQL, DECODED_VITALS_SQL, reading_order
from riskpulse.schemas import THRESHOLD_FIELDS, VITALS_FIELDS
from riskpulse.sources.feeds import read_feed
from riskpulse.sources.tables import read_table, spread, table_path

# Reference SQL (DuckDB dialect): every hour looks at all readings received by its end.
PATIENT_ALERT_TIMELINE_SQL = f"""
WITH r AS (
  SELECT d.*, f."timestamp" AS received FROM ({DECODED_VITALS_SQL}) d JOIN vitals_feed f USING ("partition", "offset")
  WHERE d.patient_id IS NOT NULL),
t AS (
  SELECT d.*, f."timestamp" AS received FROM ({DECODED_THRESHOLDS_SQL}) d JOIN threshold_feed f USING ("partition", "offset")
  WHERE d.patient_id IS NOT NULL),
limits AS (
  SELECT r."partition", r."offset", arg_max({{'hr': t.max_heart_rate, 'spo2': t.min_spo2}}, (t."offset", t."partition")) AS l
  FROM r JOIN t ON r.patient_id = t.patient_id AND t.received <= r.received GROUP BY ALL),
documents AS (
  SELECT r.patient_id, r.received, r."timestamp" AS ts, r."offset" AS o, r."partition" AS p,
    CASE WHEN l.hr IS NOT NULL AND (r.heart_rate > l.hr OR r.spo2 < l.spo2) THEN 'CRITICAL' ELSE 'NORMAL' END AS status
  FROM r LEFT JOIN limits USING ("partition", "offset")
  UNION ALL SELECT patient_id, NULL, "timestamp", -1, -1, status FROM alert_docs WHERE patient_id IS NOT NULL),
hours AS (
  SELECT unnest(generate_series(date_trunc('hour', min("timestamp")), date_trunc('hour', max("timestamp")), INTERVAL 1 HOUR)) AS hour
  FROM vitals_feed)
SELECT patient_id, hour, arg_max(status, (ts IS NOT NULL, coalesce(ts, ''), o, p)) AS status
FROM hours JOIN documents ON received IS NULL OR received < hour + INTERVAL 1 HOUR GROUP BY patient_id, hour
"""


def _decoded(feed: DataFrame, fields: dict[str, str]) -> DataFrame:
    """The fields of every message with a patient id, and when it was received."""
    base = feed.select("partition", "offset", F.col("timestamp").alias("received"), "value")
    return decode_payload(base, "value", fields, ["partition", "offset", "received"]).where(F.col("patient_id").isNotNull())


def rate_as_received(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """`readings` with the status that each had when it was received.

    Its limits are those of the greatest (offset, partition) among the patient's
    thresholds received by then. Both feeds are scanned as one sequence of events per
    patient; that of a patient with many messages is spread in ranges of similar size.
    """
    limits = F.struct("offset", "partition", "max_heart_rate", "min_spo2")
    events = readings.withColumn("is_reading", F.lit(True)).unionByName(
        thresholds.select("partition", "offset", "received", "patient_id", F.lit(False).alias("is_reading"), limits.alias("limits")),
        allowMissingColumns=True)
    # A threshold received at the same moment as a reading already counts.
    order = F.struct("received", "is_reading", "offset", "partition")
    # Messages are decoded once, though the patients are counted before they are scanned.
    checkpoint_root(events.sparkSession)
    ordered = in_ranges(events.checkpoint(), ["patient_id"], order)
    rated = max_before(ordered, ["patient_id"], order, F.col("_range"), "limits", "known").where("is_reading")
    status = alert_status("heart_rate", "spo2", "known.max_heart_rate", "known.min_spo2")
    return rated.select(*readings.columns, status.alias("status"))


def hour_of(time: Column) -> Column:
    """The UTC clock hour, whatever the session's time zone, in hours since 1970."""
    return F.floor(F.unix_micros(time) / F.lit(3_600_000_000))


def hourly_status(rated: DataFrame, stored: DataFrame, first: int | None, last: int | None) -> DataFrame:
    """patient_id, hour and status for each hour from `first` to `last` (see `hour_of`) at whose end the patient has a document.

    The document is the greatest reading by `reading_order` so far; one of `stored` holds
    against readings with a lower timestamp text only.
    """
    columns = ["patient_id", "status", "timestamp", "offset", "partition", "hour"]
    seeds = stored.where(F.col("patient_id").isNotNull()).select(
        "patient_id", "status", "timestamp", F.lit(-1).cast("bigint").alias("offset"), F.lit(-1).alias("partition"), F.lit(first).cast("bigint").alias("hour"))
    documents = rated.withColumn("hour", hour_of(F.col("received"))).select(*columns).unionByName(seeds)
    # Reduced per patient and hour before the windows, which hold one row per hour of a patient.
    newest = documents.groupBy("patient_id", "hour").agg(F.max(F.struct(reading_order().alias("order"), "status")).alias("newest"))
    hours = Window.partitionBy("patient_id").orderBy("hour")
    held = newest.select("patient_id", "hour", F.max("newest").over(hours).getField("status").alias("status"), F.lead("hour").over(hours).alias("next"))
    until = F.coalesce(F.col("next") - 1, F.lit(last).cast("bigint"))
    hourly = held.select("patient_id", F.explode(F.sequence("hour", until)).alias("hour"), "status")
    return hourly.withColumn("hour", F.timestamp_seconds(F.col("hour") * 3600))


def patient_alert_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient and hour, the status the alert store held at the end of the hour, for reviewing alert load against staffing."""
    vitals = spark.read.parquet(table_path(data_dir, "vitals_feed"))
    first, last = vitals.agg(hour_of(F.min("timestamp")), hour_of(F.max("timestamp"))).first()
    rated = rate_as_received(_decoded(read_feed(spark, table_path(data_dir, "vitals_feed")), VITALS_FIELDS),
                             _decoded(read_feed(spark, table_path(data_dir, "threshold_feed")), THRESHOLD_FIELDS))
    return hourly_status(rated, read_table(spark, data_dir, "alert_docs"), first, last)
