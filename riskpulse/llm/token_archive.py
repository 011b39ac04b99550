"""A compressed archive of a corpus as token ids, in document order.

An archive is a folder with two Parquet tables. `frequencies` counts each id over the
corpus; all blocks share the coder's table made of it. A row of `blocks` is one
independently coded block of whole documents (`range_coder`): its part and the ids of the
part before it, the documents' ids and lengths, and the coded stream with its checkpoints
and checksums. Tasks read blocks in parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskpulse.llm.batches import map_texts, stored, texts_of
from riskpulse.llm.range_coder import Block, Frequencies, decode, encode
from riskpulse.llm.unit_cache import UnitCache

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
BLOCK_IDS = 1 << 19
CACHED_UNITS = 400_000
# An ASCII mark that starts a part of its own after a letter (an apostrophe may not). The letters left out
# can end in a combining mark once normalised, which the next mark would join.
MARK_AFTER_LETTER = re.compile(r"[!-&(-/:-@\[-`{-~](?<=[^\W\d_\u0130\u0900-\u0fff\ufb1d-\ufb4f].)")


class WordTokenizer:
    """Ids of a tokenizer that drops white space, so that the parts between spaces are independent.

    Most parts are words of letters, which the tokenizer never splits before it merges:
    they go straight to its model. It encodes all others as texts of their own.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers
        self._library = Tokenizer.from_file(path)
        self._library.encode_special_tokens = True
        self.width = "<u2" if self._library.get_vocab_size() <= 1 << 16 else "<u4"
        self._normal = (self._library.normalizer or normalizers.Sequence([])).normalize_str
        self._split = self._library.pre_tokenizer.pre_tokenize_str
        self._as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._merge = self._library.model.tokenize
        self._forms: dict[int, str] = {ord(" "): " "}
        self._others: set[str] = set()
        self._cache = UnitCache(self._encode_units, CACHED_UNITS)

    def _learn(self, char: str) -> None:
        """Note how the model takes a letter, or that `char` is none that the tokenizer always keeps in a word.

        Outside the basic plane, and among the Korean letters that join into syllables, a
        letter's normal form can depend on the one before it.
        """
        pair = self._normal(f"a{char}")
        alone = char.isalpha() and char <= "\uffff" and not "\u1100" <= char <= "\u11ff"
        if alone and self._split(pair) == self._as_bytes(pair):
            self._forms[ord(char)] = self._as_bytes(self._normal(char))[0][0]
        else:
            self._others.add(char)

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        for char in set("".join(units)) - self._others:
            if ord(char) not in self._forms:
                self._learn(char)
        plain = [unit != "" and self._others.isdisjoint(unit) for unit in units]
        words = " ".join(compress(units, plain)).translate(self._forms).split(" ")
        of_words = ([token.id for token in self._merge(word)] for word in words)
        rest = [unit for unit, is_plain in zip(units, plain) if not is_plain]
        of_rest = (e.ids for e in self._library.encode_batch_fast(rest, add_special_tokens=False))
        flat, lengths = [], []  # a list kept per unit would set off the garbage collector, which walks the whole cache
        for is_plain in plain:
            ids = next(of_words if is_plain else of_rest)
            flat += ids
            lengths.append(len(ids))
        return np.array(flat, np.uint32), np.array(lengths, np.int64)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text and the end id, as little-endian integers of `width`."""
        spaced = pa.array([MARK_AFTER_LETTER.sub(r" \g<0>", text.replace("\n", " ")) for text in texts], pa.large_string())
        flat, bounds = self._cache.ids_of_parts(pc.split_pattern(spaced, " "))
        return [np.append(flat[a:b], END_ID).astype(self.width).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]


@cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _counted(tokens: DataFrame, width: str) -> DataFrame:
    """id and count over all rows of `ids`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            more = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), width), minlength=len(counts))
            more[:len(counts)] += counts
            counts = more
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"id": pa.array(ids), "count": pa.array(counts[ids])})

    return tokens.select("ids").mapInArrow(run, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))


def _frequencies(spark: SparkSession, path: str) -> Frequencies:
    """The coder's table; it has a row for each id of the vocabulary that occurs, whatever the corpus."""
    counts = spark.read.parquet(f"{path}/frequencies").orderBy("id").toArrow()
    return Frequencies(counts["id"].to_numpy(), counts["count"].to_numpy())


def write_archive(docs: DataFrame, path: str, tokenizer_path: str | None = None) -> None:
    """Write the documents, in ascending order of doc_id (null first), as an archive in the new folder `path`.

    Null text is empty text; every document ends with the end id. Repeated rows are each
    written. `tokenizer_path` defaults to `TOKENIZER_FILE` in the folder TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    width = _tokenizer(tokenizer_path).width
    tokens = stored(map_texts(texts_of(docs), lambda texts: {"ids": _tokenizer(tokenizer_path).encode(texts)}, "ids binary"), "tokens")
    _counted(tokens, width).coalesce(1).write.parquet(f"{path}/frequencies")
    table = spark.sparkContext.broadcast(_frequencies(spark, path))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"part int, first long, doc_ids array<{id_type}>, lengths array<bigint>, n_ids long, states binary, places array<bigint>, "
              "checksums array<bigint>, words binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        doc_ids, held, size = [], [], 0

        def block() -> pa.RecordBatch:
            coded = encode(np.concatenate(held), table.value)._asdict()
            row = {"part": part, "first": first, "doc_ids": pa.concat_arrays(doc_ids).to_pylist(), "lengths": list(map(len, held)), **coded}
            return pa.RecordBatch.from_pylist([row], arrow_schema)

        arrow_schema = None
        for batch in batches:
            arrow_schema = arrow_schema or pa.schema([
                ("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(batch.schema.field("doc_id").type)), ("lengths", pa.list_(pa.int64())),
                ("n_ids", pa.int64()), ("states", pa.binary()), ("places", pa.list_(pa.int64())), ("checksums", pa.list_(pa.int64())), ("words", pa.binary())])
            for i, ids in enumerate(batch.column("ids")):
                doc_ids.append(batch.column("doc_id").slice(i, 1))
                held.append(np.frombuffer(ids.as_buffer(), width))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    first += size
                    doc_ids, held, size = [], [], 0
        if held:
            yield block()

    tokens.orderBy("doc_id", F.xxhash64("ids")).mapInArrow(run, schema).write.parquet(f"{path}/blocks")


def read_archive(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document of an archive: doc_id, start, n_tokens, ids_crc32 and, if asked, the ids.

    `start` counts the ids of all documents before it, and `n_tokens` includes the end id.
    A block that differs from its checksums stops the job.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = blocks.join(parts.select("part", F.coalesce(before, F.lit(0)).alias("before")), "part")
    table = spark.sparkContext.broadcast(_frequencies(spark, path))
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                coded = Block(*(batch.column(name)[i].as_py() for name in Block._fields))
                ids = decode(coded, table.value)
                lengths = batch.column("lengths")[i].values.to_numpy()
                ends = np.cumsum(lengths)
                columns = {
                    "doc_id": batch.column("doc_ids")[i].values,
                    "start": pa.array(ends - lengths + batch.column("first")[i].as_py()),
                    "n_tokens": pa.array(lengths),
                    "ids_crc32": pa.array([zlib.crc32(ids[b - n:b].tobytes()) for b, n in zip(ends.tolist(), lengths.tolist())], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    rows = placed.withColumn("first", F.col("first") + F.col("before")).drop("part", "before")
    return rows.mapInArrow(run, schema)
