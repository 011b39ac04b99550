"""Fraud alerts by the five documented rules while transaction files land.

Every micro-batch scores its own rows, and scores again the earlier landed rows that a new
one may have completed to a burst. It reads the staged history only within minutes of its own
transaction times, so its cost follows the batch and not the history. Alerts are appended,
and the highest score of a transaction counts: neither the order in which files land nor
their split into batches changes the final alerts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskpulse.functions import rules
from riskpulse.operators.accounts import burst_times
from riskpulse.operators.joins import join_per_key
from riskpulse.operators.scoring import amount_cut, with_rule_flags
from riskpulse.plans.ingest import LEDGER_SCHEMA, record_lines
from riskpulse.sources.landing import parse_lines, staged_rows
from riskpulse.sources.store import append_changes, committed_batches
from riskpulse.sources.tables import distinct_values, spread, write_once
from riskpulse.streaming.jobs import _start

ALERT_SCORE = 3
BURST_SECONDS = 300
ROW = ["TransactionID", "AccountID", "TransactionDate"]
ROW_SCHEMA = "TransactionID string, AccountID string, TransactionDate timestamp_ntz, score int, day date, batch_id bigint"
ALERT_SCHEMA = "TransactionID string, AccountID string, FraudScore int"


def _new_rows(spark: SparkSession, ledger: str, batch_id: int) -> DataFrame:
    """Accepted rows of the batch's lines, and of earlier lines whose file shows its header only now."""
    landed = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("batch_id") <= batch_id)
    new = landed.where(F.col("batch_id") == batch_id)
    files = landed.where(F.col("bucket").isin(distinct_values(new, F.col("bucket"))))
    headers = files.where(F.col("line_no") == 1)
    opened = headers.where(F.col("batch_id") == batch_id).select("file_name").distinct()
    waiting = files.where(F.col("batch_id") < batch_id).join(opened, "file_name", "left_semi").select(*new.columns)
    return staged_rows(parse_lines(spread(new.unionByName(waiting)), headers)).where(F.col("TransactionID").isNotNull())


def _moved(moment: str | None, seconds: int) -> Column:
    return F.lit(moment).cast("timestamp_ntz") + F.make_dt_interval(secs=F.lit(seconds))


def _alerts(rows: DataFrame, history: DataFrame, batch_id: int) -> DataFrame:
    """Alerts of the batch's rows, and of earlier ones of the same accounts up to a burst later."""
    new = rows.where(F.col("batch_id") == batch_id)
    first, last = new.agg(F.min("TransactionDate").cast("string"), F.max("TransactionDate").cast("string")).first()
    accounts = new.where(F.col("AccountID").isNotNull()).select("AccountID").distinct()
    date, end = F.col("TransactionDate"), _moved(last, BURST_SECONDS)
    near = date.between(_moved(first, -BURST_SECONDS), end)
    known = rows.where(near & F.col("day").between(_moved(first, -BURST_SECONDS).cast("date"), end.cast("date")))
    context = history.where(near).select(*ROW).unionByName(known.select(*ROW)).join(accounts, "AccountID", "left_semi")
    earlier = known.where(F.col("batch_id") < batch_id).join(accounts, "AccountID", "left_semi")
    targets = new.unionByName(earlier.select(*new.columns))
    joined = join_per_key(targets, burst_times(context, seconds=BURST_SECONDS), ["AccountID", "TransactionDate"], weight="copies", how="left")
    score = (F.col("score") + rules.flag(F.col("copies").isNotNull())).cast("int")
    return joined.where(score >= ALERT_SCORE).groupBy("TransactionID", "AccountID").agg(F.max(score).alias("FraudScore"))


def stream_fraud_alerts(lines_stream: DataFrame, history: DataFrame, root: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append to `<root>/alerts` every alert that a micro-batch of landed lines raises.

    `history` holds the staged transactions; it sets the high-value cut when the stream starts.
    """
    cut = amount_cut(history)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        record_lines(batch, f"{root}/ledger", batch_id)
        flagged = with_rule_flags(_new_rows(spark, f"{root}/ledger", batch_id), cut)
        score = rules.fraud_score(F.col("HighValue"), F.col("ExcessLogins"), F.col("OverBalance"), rules.off_hours_or_weekend("TransactionDate"))
        write_once(flagged.select(*ROW, score.alias("score"), F.to_date("TransactionDate").alias("day")), f"{root}/rows/batch_id={batch_id}", ["day"])
        rows = spark.read.schema(ROW_SCHEMA).parquet(f"{root}/rows").where(F.col("batch_id") <= batch_id)
        append_changes(_alerts(rows, history, batch_id), f"{root}/alerts", batch_id)

    return _start(lines_stream, checkpoint, trigger, sink=sink)


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per TransactionID and AccountID, with the highest score so far."""
    if not committed_batches(spark, f"{root}/alerts"):
        return spark.createDataFrame([], ALERT_SCHEMA)
    raised = spark.read.schema(ALERT_SCHEMA).parquet(f"{root}/alerts")
    return raised.groupBy("TransactionID", "AccountID").agg(F.max("FraudScore").alias("FraudScore"))
