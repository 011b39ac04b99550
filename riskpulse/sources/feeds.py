"""Message feeds with Kafka's record layout (key, value, topic, partition, offset, timestamp).

A feed is read from a broker (`format("kafka")`) when broker options are given,
otherwise from Parquet files that carry the same columns, as a batch or as a
file stream. Publishing writes keyed messages to a broker topic or to a folder
per topic in the same layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpulse.schemas import FEED_SCHEMA


def _stream_glob(spark: SparkSession, path: str) -> str:
    """A file stream needs a folder or a glob; a single file becomes a one-file glob."""
    from riskpulse.sources.store import hadoop_path
    p = path.rstrip("/")
    fs, hpath, _ = hadoop_path(spark, p)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        head, tail = p.rsplit("/", 1)
        return f"{head}/[{tail[0]}]{tail[1:]}"
    return p


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """A feed stored as Parquet, as a batch DataFrame, spread for decoding."""
    from riskpulse.sources.tables import spread
    return spread(spark.read.schema(FEED_SCHEMA).parquet(path))


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed stored as Parquet files, as a stream; each new file is read once."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_glob(spark, path))


def read_topic(spark: SparkSession, topic: str, kafka_options: dict[str, str],
               starting: str = "latest") -> DataFrame:
    """Subscribe to a broker topic. Security options (`kafka.*`) are passed through as given.

    A new query starts with messages sent from then on; a resumed one where it stopped.
    """
    return (spark.readStream.format("kafka").options(**kafka_options)
            .option("subscribe", topic).option("startingOffsets", starting).load())


def publish(messages: DataFrame, topic: str, folder: str | None = None,
            kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Write keyed messages (`key`, `value` binary) to a topic.

    With broker options the rows go to the broker; otherwise they are written
    to `folder` in the feed layout. Returns the published key and value.
    """
    out = messages.select("key", "value")
    if kafka_options:
        out.write.format("kafka").options(**kafka_options).option("topic", topic).save()
        return out
    if folder is None:
        raise ValueError("publishing without a broker needs a folder")
    out.withColumn("topic", F.lit(topic)).write.mode("overwrite").parquet(folder)
    return messages.sparkSession.read.parquet(folder).select("key", "value")
