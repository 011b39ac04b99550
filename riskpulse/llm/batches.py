"""Shared plumbing: text batches inside tasks, and tables written once to shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskpulse.config import checkpoint_root

SLICE_CHARS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet to a fresh folder under the shared checkpoint root, and read back.

    Cuts the lineage: later stages read the files, which outlive any executor.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text (null becomes empty), so that no other column can clash."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) for runs of rows with about `SLICE_CHARS` bytes of text; a longer text stands alone."""
    texts = batch.column(column)
    start, size = 0, 0
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    for i, n in enumerate(lengths):
        if i > start and size + n > SLICE_CHARS:
            yield start, texts.slice(start, i - start).to_pylist()
            start, size = i, 0
        size += n
    if start < len(lengths):
        yield start, texts.slice(start).to_pylist()


def map_texts(frame: DataFrame, work: Callable[[list[str]], dict], schema: str) -> DataFrame:
    """`frame`'s columns but `text`, and what `work` returns for its texts (one value per text and column).

    `schema` names the columns that `work` returns.
    """
    kept = [f for f in frame.schema.fields if f.name != "text"]
    full = StructType([*kept, *StructType.fromDDL(schema).fields])
    types = {f.name: f.type for f in to_arrow_schema(full)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch):
                columns = {f.name: batch.column(f.name).slice(start, len(texts)) for f in kept}
                made = {name: pa.array(values, types[name]) for name, values in work(texts).items()}
                yield pa.RecordBatch.from_pydict(columns | made)

    return frame.mapInArrow(run, full)
