"""Patient vitals jobs over the message feeds (`vitals_feed`, `threshold_feed`).

Readings and thresholds arrive as keyed JSON messages. These batch jobs decode
them, pick each patient's latest reading and threshold, rate readings, and
maintain the alert documents. The streaming jobs in `riskpulse.streaming`
produce the same tables incrementally.

Orders used throughout:
* a patient's latest reading is the greatest (timestamp text, offset,
  partition), a NULL timestamp lowest;
* a patient's latest threshold is the greatest (offset, partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskpulse.config import checkpoint_root, run_folder
from riskpulse.functions.messages import decode_payload, encode_json, encode_utf8, payload_problems
from riskpulse.functions.rules import CRITICAL, alert_status
from riskpulse.operators.joins import join_small_side
from riskpulse.operators.sequence import in_ranges, latest_per_key, max_before, previous_in_order
from riskpulse.schemas import ALERT_COLUMNS, THRESHOLD_FIELDS, VITALS_FIELDS
from riskpulse.sources.feeds import read_feed
from riskpulse.sources.tables import read_table, table_path, write_table

READING_COLUMNS = ["partition", "offset", "patient_id", "heart_rate", "spo2", "timestamp"]
THRESHOLD_COLUMNS = ["partition", "offset", "patient_id", "max_heart_rate", "min_spo2"]

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect). Payloads decode strictly: invalid UTF-8 or
# anything but one JSON object gives NULL fields; a field of the wrong JSON
# type gives NULL for that field.


def _decoded_sql(feed: str, fields: dict[str, str]) -> str:
    cols = []
    for name, kind in fields.items():
        path = f"'$.{name}'"
        if kind == "string":
            cols.append(f"CASE WHEN json_type(j, {path}) = 'VARCHAR' THEN json_extract_string(j, {path}) END AS {name}")
        else:
            cols.append(
                f"CASE WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT') "
                f"AND TRY_CAST(json_extract(j, {path}) AS BIGINT) BETWEEN -2147483648 AND 2147483647 "
                f"THEN CAST(json_extract(j, {path}) AS INTEGER) END AS {name}")
    return f"""
WITH raw AS (SELECT "partition", "offset", "timestamp" AS message_time, TRY(decode(value)) AS txt FROM {feed}),
j AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j FROM raw)
SELECT "partition", "offset", {', '.join(cols)} FROM j
"""


DECODED_VITALS_SQL = _decoded_sql("vitals_feed", VITALS_FIELDS)
DECODED_THRESHOLDS_SQL = _decoded_sql("threshold_feed", THRESHOLD_FIELDS)

LATEST_READING_SQL = f"""
SELECT patient_id, r."partition", r."offset", r.heart_rate, r.spo2, r."timestamp"
FROM (SELECT patient_id, arg_max({{'partition': "partition", 'offset': "offset", 'heart_rate': heart_rate,
        'spo2': spo2, 'timestamp': "timestamp"}}, k) AS r
      FROM (SELECT *, ("timestamp" IS NOT NULL, coalesce("timestamp", ''), "offset", "partition") AS k
            FROM ({DECODED_VITALS_SQL}) WHERE patient_id IS NOT NULL)
      GROUP BY patient_id)
"""

LATEST_THRESHOLD_SQL = f"""
SELECT patient_id, r."partition", r."offset", r.max_heart_rate, r.min_spo2
FROM (SELECT patient_id, arg_max({{'partition': "partition", 'offset': "offset",
        'max_heart_rate': max_heart_rate, 'min_spo2': min_spo2}}, k) AS r
      FROM (SELECT *, ("offset", "partition") AS k FROM ({DECODED_THRESHOLDS_SQL}) WHERE patient_id IS NOT NULL)
      GROUP BY patient_id)
"""

RATED_READINGS_SQL = f"""
SELECT r."partition", r."offset", r.patient_id, r.heart_rate, r.spo2,
  CASE WHEN t.max_heart_rate IS NOT NULL AND (r.heart_rate > t.max_heart_rate OR r.spo2 < t.min_spo2)
       THEN 'CRITICAL' ELSE 'NORMAL' END AS status,
  r."timestamp", t.max_heart_rate, t.min_spo2
FROM ({DECODED_VITALS_SQL}) r LEFT JOIN ({LATEST_THRESHOLD_SQL}) t ON r.patient_id = t.patient_id
WHERE r.patient_id IS NOT NULL
"""

QUARANTINE_SQL = """
WITH raw AS (SELECT "partition", "offset", value, TRY(decode(value)) AS txt FROM vitals_feed),
c AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j FROM raw)
SELECT "partition", "offset",
  CASE WHEN value IS NULL THEN 'null_value' WHEN j IS NULL THEN 'bad_json' ELSE 'no_patient_id' END AS reason
FROM c
WHERE value IS NULL OR j IS NULL OR json_type(j, '$.patient_id') IS DISTINCT FROM 'VARCHAR'
"""

DEDUPED_MESSAGES_SQL = """
SELECT "partition", min("offset") AS "offset", CAST(count(*) AS BIGINT) AS copies
FROM vitals_feed GROUP BY "partition", key, value
"""

UNCHECKED_PATIENTS_SQL = f"""
WITH r AS (SELECT patient_id, count(*) AS readings FROM ({DECODED_VITALS_SQL})
           WHERE patient_id IS NOT NULL GROUP BY patient_id),
t AS ({LATEST_THRESHOLD_SQL})
SELECT r.patient_id, CAST(r.readings AS BIGINT) AS readings,
  CASE WHEN t.patient_id IS NULL THEN 'no_threshold' ELSE 'no_max_heart_rate' END AS reason
FROM r LEFT JOIN t ON r.patient_id = t.patient_id
WHERE t.patient_id IS NULL OR t.max_heart_rate IS NULL
"""

CRITICAL_PER_DAY_SQL = f"""
SELECT patient_id,
  CASE WHEN regexp_full_match(substr("timestamp", 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND TRY_STRPTIME(substr("timestamp", 1, 10), '%Y-%m-%d') IS NOT NULL
       THEN substr("timestamp", 1, 10) END AS day,
  CAST(count(*) AS BIGINT) AS readings, CAST(count(*) FILTER (WHERE status = 'CRITICAL') AS BIGINT) AS critical
FROM ({RATED_READINGS_SQL}) GROUP BY ALL
"""

STATUS_CHANGES_SQL = f"""
WITH o AS (SELECT *, lag(status) OVER (PARTITION BY patient_id
             ORDER BY "timestamp" ASC NULLS FIRST, "offset", "partition") AS previous_status
           FROM ({RATED_READINGS_SQL}))
SELECT "partition", "offset", patient_id, "timestamp", previous_status, status
FROM o WHERE previous_status IS NOT NULL AND previous_status <> status
"""

LATE_READINGS_SQL = f"""
WITH o AS (SELECT *, max("timestamp") OVER (PARTITION BY patient_id, "partition" ORDER BY "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
           FROM ({DECODED_VITALS_SQL}) WHERE patient_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT "partition", "offset", patient_id, "timestamp", newest_before FROM o WHERE newest_before > "timestamp"
"""

READING_QUALITY_SQL = f"""
SELECT patient_id, CAST(count(*) AS BIGINT) AS readings,
  CAST(count(*) FILTER (WHERE heart_rate IS NULL) AS BIGINT) AS missing_heart_rate,
  CAST(count(*) FILTER (WHERE spo2 IS NULL) AS BIGINT) AS missing_spo2,
  CAST(count(*) FILTER (WHERE "timestamp" IS NULL) AS BIGINT) AS missing_timestamp,
  CAST(count(*) FILTER (WHERE heart_rate NOT BETWEEN 20 AND 250 OR spo2 NOT BETWEEN 50 AND 100) AS BIGINT)
    AS implausible
FROM ({DECODED_VITALS_SQL}) WHERE patient_id IS NOT NULL GROUP BY patient_id
"""

THRESHOLD_CHANGE_IMPACT_SQL = f"""
WITH t AS (SELECT *, lag(max_heart_rate) OVER w AS prev_max, lag(min_spo2) OVER w AS prev_min,
             row_number() OVER w AS version
           FROM ({DECODED_THRESHOLDS_SQL}) WHERE patient_id IS NOT NULL
           WINDOW w AS (PARTITION BY patient_id ORDER BY "offset", "partition")),
c AS (SELECT * FROM t WHERE version > 1),
r AS (SELECT * FROM ({DECODED_VITALS_SQL}) WHERE patient_id IS NOT NULL),
rated AS (
  SELECT c."partition", c."offset", c.patient_id,
    CASE WHEN c.prev_max IS NOT NULL AND (r.heart_rate > c.prev_max OR r.spo2 < c.prev_min)
         THEN 'CRITICAL' ELSE 'NORMAL' END AS old_status,
    CASE WHEN c.max_heart_rate IS NOT NULL AND (r.heart_rate > c.max_heart_rate OR r.spo2 < c.min_spo2)
         THEN 'CRITICAL' ELSE 'NORMAL' END AS new_status,
    r.patient_id IS NOT NULL AS has_reading
  FROM c LEFT JOIN r ON c.patient_id = r.patient_id)
SELECT "partition", "offset", patient_id, CAST(count(*) FILTER (WHERE has_reading) AS BIGINT) AS readings,
  CAST(count(*) FILTER (WHERE has_reading AND old_status = 'NORMAL' AND new_status = 'CRITICAL') AS BIGINT)
    AS to_critical,
  CAST(count(*) FILTER (WHERE has_reading AND old_status = 'CRITICAL' AND new_status = 'NORMAL') AS BIGINT)
    AS to_normal
FROM rated GROUP BY "partition", "offset", patient_id
"""

CURRENT_ALERTS_SQL = f"""
SELECT r.patient_id, r.heart_rate, r.spo2,
  CASE WHEN t.max_heart_rate IS NOT NULL AND (r.heart_rate > t.max_heart_rate OR r.spo2 < t.min_spo2)
       THEN 'CRITICAL' ELSE 'NORMAL' END AS status, r."timestamp"
FROM ({LATEST_READING_SQL}) r LEFT JOIN ({LATEST_THRESHOLD_SQL}) t ON r.patient_id = t.patient_id
"""

UPSERTED_STORE_SQL = f"""
WITH n AS ({CURRENT_ALERTS_SQL})
SELECT coalesce(n.patient_id, d.patient_id) AS patient_id,
  CASE WHEN n.patient_id IS NULL OR (d."timestamp" IS NOT NULL AND (n."timestamp" IS NULL OR d."timestamp" > n."timestamp"))
       THEN d.heart_rate ELSE n.heart_rate END AS heart_rate,
  CASE WHEN n.patient_id IS NULL OR (d."timestamp" IS NOT NULL AND (n."timestamp" IS NULL OR d."timestamp" > n."timestamp"))
       THEN d.spo2 ELSE n.spo2 END AS spo2,
  CASE WHEN n.patient_id IS NULL OR (d."timestamp" IS NOT NULL AND (n."timestamp" IS NULL OR d."timestamp" > n."timestamp"))
       THEN d.status ELSE n.status END AS status,
  CASE WHEN n.patient_id IS NULL OR (d."timestamp" IS NOT NULL AND (n."timestamp" IS NULL OR d."timestamp" > n."timestamp"))
       THEN d."timestamp" ELSE n."timestamp" END AS "timestamp"
FROM n FULL OUTER JOIN alert_docs d ON n.patient_id = d.patient_id
"""


# ---------------------------------------------------------------------------
# Decoding


def decode_readings(feed: DataFrame) -> DataFrame:
    """Typed readings: partition, offset, patient_id, heart_rate, spo2, timestamp (text)."""
    return decode_payload(feed, "value", VITALS_FIELDS, ["partition", "offset"])


def decode_thresholds(feed: DataFrame) -> DataFrame:
    """Typed limits: partition, offset, patient_id, max_heart_rate, min_spo2."""
    return decode_payload(feed, "value", THRESHOLD_FIELDS, ["partition", "offset"])


def reading_order() -> Column:
    """Greatest is latest: timestamp text (NULL lowest), then offset, then partition."""
    return F.struct(F.col("timestamp").isNotNull(), F.coalesce(F.col("timestamp"), F.lit("")),
                    F.col("offset"), F.col("partition"))


def threshold_order() -> Column:
    """Greatest is latest: offset, then partition."""
    return F.struct(F.col("offset"), F.col("partition"))


def latest_readings(readings: DataFrame) -> DataFrame:
    """One row per patient_id: its latest reading."""
    return latest_per_key(readings.where(F.col("patient_id").isNotNull()), ["patient_id"], reading_order(),
                          ["partition", "offset", "heart_rate", "spo2", "timestamp"])


def latest_thresholds(thresholds: DataFrame) -> DataFrame:
    """One row per patient_id: its newest threshold message, NULL limits included."""
    return latest_per_key(thresholds.where(F.col("patient_id").isNotNull()), ["patient_id"], threshold_order(),
                          ["partition", "offset", "max_heart_rate", "min_spo2"])


def rate_readings(readings: DataFrame, latest: DataFrame) -> DataFrame:
    """Each reading with its patient's latest limits (NULL when none) and its status.

    `latest` has one row per patient; it is broadcast when its counted size is
    under the bound, so a patient with many readings never lands in one task.
    """
    limits = latest.select("patient_id", "max_heart_rate", "min_spo2")
    joined = join_small_side(readings.where(F.col("patient_id").isNotNull()), limits, "patient_id", "left")
    return joined.select("partition", "offset", "patient_id", "heart_rate", "spo2",
                         alert_status().alias("status"), "timestamp", "max_heart_rate", "min_spo2")


def current_alerts(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """The alert document per patient: its latest reading rated against its latest threshold."""
    lr = latest_readings(readings)
    lt = latest_thresholds(thresholds).select("patient_id", "max_heart_rate", "min_spo2")
    return lr.join(lt, "patient_id", "left").select(
        "patient_id", "heart_rate", "spo2", alert_status().alias("status"), "timestamp")


def merge_alert_documents(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by patient_id: an incoming document replaces the stored one unless the
    stored timestamp text is greater (NULL lowest, equal replaces)."""
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in ALERT_COLUMNS])
    n = incoming.select(*[F.col(c).alias(f"n_{c}") for c in ALERT_COLUMNS])
    j = s.join(n, s["s_patient_id"] == n["n_patient_id"], "full_outer")
    s_ts, n_ts = F.col("s_timestamp"), F.col("n_timestamp")
    keep_stored = F.col("n_patient_id").isNull() | (s_ts.isNotNull() & (n_ts.isNull() | (s_ts > n_ts)))
    return j.select(*[F.when(keep_stored, F.col(f"s_{c}")).otherwise(F.col(f"n_{c}")).alias(c)
                      for c in ALERT_COLUMNS])


def _feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_feed(spark, table_path(data_dir, "vitals_feed")),
            read_feed(spark, table_path(data_dir, "threshold_feed")))


# ---------------------------------------------------------------------------
# Jobs


def decode_vitals_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every vitals message into a typed reading; bad messages give NULL fields."""
    return decode_readings(read_feed(spark, table_path(data_dir, "vitals_feed")))


def decode_threshold_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every threshold message into typed limits; bad messages give NULL fields."""
    return decode_thresholds(read_feed(spark, table_path(data_dir, "threshold_feed")))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vitals messages that cannot be rated, with the reason, to a quarantine table."""
    feed = read_feed(spark, table_path(data_dir, "vitals_feed"))
    bad = payload_problems(feed, "value", ["partition", "offset"]).where(F.col("reason").isNotNull())
    return write_table(bad, run_folder(spark, "vitals_quarantine"))


def dedupe_vitals_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per group of identical (partition, key, value) messages: the lowest offset."""
    feed = read_feed(spark, table_path(data_dir, "vitals_feed"))
    return feed.groupBy("partition", "key", "value").agg(
        F.min("offset").alias("offset"), F.count(F.lit(1)).alias("copies")
    ).select("partition", "offset", "copies")


def latest_reading_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's latest reading in the whole feed."""
    lr = latest_readings(decode_vitals_messages(spark, data_dir))
    return lr.select("patient_id", "partition", "offset", "heart_rate", "spo2", "timestamp")


def latest_threshold_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's newest threshold message."""
    return latest_thresholds(decode_threshold_messages(spark, data_dir)) \
        .select("patient_id", "partition", "offset", "max_heart_rate", "min_spo2")


def rate_readings_latest_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading rated against its patient's newest threshold."""
    vitals, thresholds = _feeds(spark, data_dir)
    return rate_readings(decode_readings(vitals), latest_thresholds(decode_thresholds(thresholds)))


def unchecked_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients reported NORMAL only because no usable threshold exists."""
    vitals, thresholds = _feeds(spark, data_dir)
    counts = (decode_readings(vitals).where(F.col("patient_id").isNotNull())
              .groupBy("patient_id").agg(F.count(F.lit(1)).alias("readings")))
    lt = latest_thresholds(decode_thresholds(thresholds)).select(
        "patient_id", F.lit(True).alias("_has"), "max_heart_rate")
    joined = counts.join(lt, "patient_id", "left")
    return joined.where(F.col("_has").isNull() | F.col("max_heart_rate").isNull()).select(
        "patient_id", "readings",
        F.when(F.col("_has").isNull(), F.lit("no_threshold")).otherwise(F.lit("no_max_heart_rate")).alias("reason"))


def vitals_reading_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient: readings, missing fields, and readings outside physiological ranges
    (heart rate 20-250, SpO2 50-100), to find failing sensors before trusting their alerts."""
    readings = decode_vitals_messages(spark, data_dir)
    implausible = ~F.col("heart_rate").between(20, 250) | ~F.col("spo2").between(50, 100)
    return readings.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("heart_rate").isNull()).alias("missing_heart_rate"),
        F.count_if(F.col("spo2").isNull()).alias("missing_spo2"),
        F.count_if(F.col("timestamp").isNull()).alias("missing_timestamp"),
        F.count_if(implausible).alias("implausible"))


def threshold_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per threshold message that replaces an earlier one for its patient: how many of the
    patient's readings it would move from NORMAL to CRITICAL or back, compared with the
    version before it.

    Versions are few per patient, so the per-patient window over thresholds is
    small even for a patient with many readings; the changed versions are
    broadcast (under a counted bound) to the readings and counted per message.
    """
    vitals_feed, threshold_feed = _feeds(spark, data_dir)
    thresholds = decode_thresholds(threshold_feed).where(F.col("patient_id").isNotNull())
    w = Window.partitionBy("patient_id").orderBy("offset", "partition")
    versions = thresholds.select(
        "partition", "offset", "patient_id", "max_heart_rate", "min_spo2",
        F.lag("max_heart_rate").over(w).alias("prev_max"), F.lag("min_spo2").over(w).alias("prev_min"),
        F.row_number().over(w).alias("version")).where(F.col("version") > 1)
    readings = decode_readings(vitals_feed).where(F.col("patient_id").isNotNull()) \
        .select("patient_id", "heart_rate", "spo2")
    # Readings keep their partitioning; the few changed versions per patient join to them.
    pairs = join_small_side(readings, versions, "patient_id", "inner")
    old = alert_status("heart_rate", "spo2", "prev_max", "prev_min")
    new = alert_status("heart_rate", "spo2", "max_heart_rate", "min_spo2")
    counts = pairs.groupBy("partition", "offset", "patient_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if((old == "NORMAL") & (new == CRITICAL)).alias("to_critical"),
        F.count_if((old == CRITICAL) & (new == "NORMAL")).alias("to_normal"))
    keys = ["partition", "offset", "patient_id"]
    return versions.select(*keys).join(counts, keys, "left").select(
        *keys, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                 for c in ("readings", "to_critical", "to_normal")])


def _day_of(ts: Column) -> Column:
    head = F.substring(ts, 1, 10)
    valid = head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(head, "yyyy-MM-dd").isNotNull()
    return F.when(valid, head)


def critical_readings_per_patient_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRITICAL and total readings per patient and day (the timestamp's date text)."""
    rated = rate_readings_latest_threshold(spark, data_dir)
    return rated.groupBy("patient_id", _day_of(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("status") == CRITICAL).alias("critical"))


def alert_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose status differs from the patient's previous reading, in reading order.

    Windows run per patient and range of the ordered readings, so a patient with a
    large share of the feed, even within one hour, is spread over many tasks.
    """
    # Patients are counted before their readings are put in order: decode and rate them only once.
    checkpoint_root(spark)
    rated = in_ranges(rate_readings_latest_threshold(spark, data_dir).checkpoint(), ["patient_id"], reading_order())
    with_prev = previous_in_order(rated, ["patient_id"], reading_order(), F.col("_range"), "status", "previous_status")
    return with_prev.where(F.col("previous_status") != F.col("status")).select(
        "partition", "offset", "patient_id", "timestamp", "previous_status", "status")


def late_readings(spark: SparkSession, data_dir: str, offsets_per_chunk: int = 100_000) -> DataFrame:
    """Readings whose timestamp is below that of an earlier message of the patient in its partition."""
    checkpoint_root(spark)
    readings = decode_vitals_messages(spark, data_dir).where(
        F.col("patient_id").isNotNull() & F.col("timestamp").isNotNull()).checkpoint()
    chunk = F.floor(F.col("offset") / F.lit(offsets_per_chunk))
    with_max = max_before(readings, ["patient_id", "partition"], F.col("offset"), chunk,
                          "timestamp", "newest_before")
    return with_max.where(F.col("newest_before") > F.col("timestamp")).select(
        "partition", "offset", "patient_id", "timestamp", "newest_before")


def upsert_alert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's newest rated reading into the stored alert documents; write the store."""
    vitals, thresholds = _feeds(spark, data_dir)
    incoming = current_alerts(decode_readings(vitals), decode_thresholds(thresholds))
    stored = read_table(spark, data_dir, "alert_docs").select(*ALERT_COLUMNS)
    return write_table(merge_alert_documents(stored, incoming), run_folder(spark, "alert_store"))


def alert_messages(documents: DataFrame) -> DataFrame:
    """Keyed JSON messages of alert documents: key = patient_id bytes."""
    return documents.select(encode_utf8("patient_id").alias("key"),
                            encode_json(*[F.col(c) for c in ALERT_COLUMNS]).alias("value"))
