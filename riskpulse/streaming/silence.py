"""Alarms for patients whose monitor has stopped sending.

Readings of a patient that follow each other without a silence form a spell. Spark's
session windows keep the spells as streaming state and join two of them when a late reading
falls between, so the result depends neither on the order of arrival nor on the batches.
Spells are far fewer than readings: two of a patient lie at least one silence apart.

The clock is the latest message of the whole feed. A silence therefore raises its alarm in
the first batch with a message sent after the limit, whoever sent it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskpulse.functions.messages import decode_payload
from riskpulse.functions.rules import alert_status
from riskpulse.operators.joins import join_small_side
from riskpulse.operators.sequence import latest_per_key
from riskpulse.plans.vitals import latest_thresholds
from riskpulse.schemas import VITALS_FIELDS
from riskpulse.sources.store import append_changes, committed_batches
from riskpulse.streaming.jobs import _start, read_thresholds_table

SILENT_HOURS = 24
# Each task joins the readings of a spell before the shuffle, not only after it.
MERGE_BEFORE_SHUFFLE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
KEY = ["patient_id", "last_reading"]
FACTS = ["resumed", "heart_rate", "spo2"]
LOG_SCHEMA = ("patient_id string, last_reading timestamp, resumed timestamp, heart_rate int, spo2 int, "
              "status string, withdrawn boolean, batch_id bigint")


def spells(vitals_feed: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """Per patient, the stretches of readings no more than `hours` apart: started, ended and the last reading.

    Of several readings at the end, the one with the greatest (offset, partition) counts.
    Messages without a patient id are kept as a patient of their own, as they move the clock.
    """
    sent = vitals_feed.select("partition", "offset", F.col("timestamp").alias("sent_at"), "value")
    readings = decode_payload(sent, "value", VITALS_FIELDS, ["partition", "offset", "sent_at"])
    return readings.groupBy("patient_id", F.session_window("sent_at", f"{hours} hours").alias("spell")).agg(
        F.min("sent_at").alias("started"), F.max("sent_at").alias("ended"),
        F.max_by(F.struct("heart_rate", "spo2"), F.struct("sent_at", "offset", "partition")).alias("reading"))


def silences(found: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """The spans of more than `hours` after a spell: last_reading, resumed (NULL while silent) and the measurements before it."""
    now = found.agg(F.max(F.unix_micros("ended"))).first()[0]
    # A patient's spells are at least `hours` apart, which bounds the rows of a window.
    after = F.lead("started").over(Window.partitionBy("patient_id").orderBy("ended"))
    spans = found.where(F.col("patient_id").isNotNull()).select(
        "patient_id", F.col("ended").alias("last_reading"), after.alias("resumed"), "reading.*")
    until = F.coalesce(F.unix_micros("resumed"), F.lit(now))
    return spans.where(until - F.unix_micros("last_reading") > hours * 3_600_000_000)


def read_alarms(spark: SparkSession, log: str) -> DataFrame:
    """The newest state of every alarm in `log`, withdrawn ones included."""
    if not committed_batches(spark, log):
        return spark.createDataFrame([], LOG_SCHEMA).drop("batch_id")
    return latest_per_key(spark.read.schema(LOG_SCHEMA).parquet(log), KEY, F.struct("batch_id"), [*FACTS, "status", "withdrawn"])


def _rated(spans: DataFrame, thresholds_table: str) -> DataFrame:
    limits = latest_thresholds(read_thresholds_table(spans.sparkSession, thresholds_table, spans))
    joined = join_small_side(spans, limits.select("patient_id", "max_heart_rate", "min_spo2"), "patient_id", "left")
    return joined.withColumn("status", alert_status()).drop("max_heart_rate", "min_spo2")


def stream_silence_alarms(vitals_stream: DataFrame, thresholds_table: str, log: str, checkpoint: str,
                          hours: int = SILENT_HOURS, trigger: dict | None = None) -> StreamingQuery:
    """Append to `log` every alarm that a micro-batch raises, ends (`resumed`) or withdraws.

    A late reading inside a silence withdraws its alarm, and raises another where more than
    `hours` of silence remain. Each batch appends once, so a replayed batch repeats no alarm.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        found = batch.persist()
        known = read_alarms(spark, log)
        before = known.where(~F.col("withdrawn")).select(*KEY, F.struct(*FACTS).alias("before"))
        both = silences(found, hours).select(*KEY, F.struct(*FACTS).alias("now")).join(before, KEY, "full_outer")
        changed = both.where(~F.col("now").eqNullSafe(F.col("before"))).select(
            *KEY, F.coalesce("now", "before").alias("facts"), F.col("now").isNull().alias("withdrawn")).select(*KEY, "facts.*", "withdrawn")
        append_changes(_rated(changed, thresholds_table).select(*KEY, *FACTS, "status", "withdrawn"), log, batch_id)
        found.unpersist()

    # A query keeps the settings that its session has when it starts.
    conf = vitals_stream.sparkSession.conf
    before = conf.get(MERGE_BEFORE_SHUFFLE)
    conf.set(MERGE_BEFORE_SHUFFLE, "true")
    try:
        return _start(spells(vitals_stream, hours), checkpoint, trigger, sink=sink, output_mode="complete")
    finally:
        conf.set(MERGE_BEFORE_SHUFFLE, before)


def current_silences(spark: SparkSession, log: str, thresholds_table: str) -> DataFrame:
    """Every silence so far, its last reading rated against the patient's latest stored threshold."""
    spans = read_alarms(spark, log).where(~F.col("withdrawn")).select(*KEY, *FACTS)
    return _rated(spans, thresholds_table).select(*KEY, "resumed", "status")
