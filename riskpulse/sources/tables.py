"""Reading the staged tables and writing curated ones.

Tables are Parquet; a data folder holds one `<name>.parquet` per table. Writes
replace a table by writing a new folder, never by overwriting the folder being
read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpulse.config import run_folder
from riskpulse.schemas import TRANSACTION_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work at least one partition per core.

    A large table already scans as many splits and is returned unchanged; a
    small file written as one row group scans as a single task, so it is
    spread round-robin before parsing or decoding.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def conform_transactions(df: DataFrame) -> DataFrame:
    """The 16 declared columns, in declared order, cast to their declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in TRANSACTION_SCHEMA.fields])


def read_transactions(spark: SparkSession, data_dir: str, name: str = "bank_txns") -> DataFrame:
    """Staged transactions with the declared schema."""
    return conform_transactions(read_table(spark, data_dir, name))


def create_transactions_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Create an empty typed transactions table at `location` and register it as `name`.

    The table is external Parquet with the declared 16-column schema, so later
    steps can scan it by name.
    """
    spark.createDataFrame([], TRANSACTION_SCHEMA).write.mode("overwrite").parquet(location)
    spark.catalog.createTable(name, path=location, source="parquet", schema=TRANSACTION_SCHEMA)
    return spark.table(name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write `df` as Parquet at `path` and return a DataFrame reading it back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_table(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as a new snapshot and point the catalog's view `name` at it.

    Readers of the name see the previous snapshot until the new one is complete,
    and then only the new one. Earlier snapshots stay on storage.
    """
    path = run_folder(df.sparkSession, name)
    snapshot = write_table(df, path)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path.replace('`', '``')}`")
    return snapshot


def bucket_of(column: str, buckets: int) -> Column:
    """The partition, from 0, in which a table with `buckets` partitions by hash keeps a value."""
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int")


def distinct_values(df: DataFrame, value: Column) -> list:
    """The values of a column that has few of them, such as `bucket_of`."""
    return [r[0] for r in df.select(value).distinct().collect()]


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write `df` to `path` unless an earlier attempt already committed it.

    Used for one folder per micro-batch: a replayed batch whose output was
    committed (Spark's `_SUCCESS` marker) is left as it is, and an attempt that
    never committed is replaced.
    """
    from riskpulse.sources.store import hadoop_path
    fs, hpath, jvm = hadoop_path(df.sparkSession, path)
    if fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")):
        return
    df.write.mode("overwrite").partitionBy(*(partition_by or [])).parquet(path)
