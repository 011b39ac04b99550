"""Packing of documents into training sequences by a histogram of their lengths.

Every document is tokenized, ends with an end id and is cut after each full
sequence. What remains is packed by shortest-pack-first histogram packing: the
lengths are placed longest first, each into the pack with the most room, or into
a new one. Packs are counted by pattern (which lengths they hold), so the work
depends on the sequence length and not on the number of documents. Only the
histogram reaches the driver. Patterns go back to documents by rank: the r-th
piece of a length takes the r-th place that the patterns have for it.
"""

from __future__ import annotations

import base64
import os
import zlib
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskpulse.llm.batches import slices, stored, texts_of

SEQUENCE = 2048
END_ID = 1
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Ids of the byte-level vocabulary, without special tokens."""

    def __init__(self, ranks_path: str):
        import tiktoken
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._one = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._sizes[[*ranks.values()]] = [*map(len, ranks)]

    def _encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the parts in a row, each with a space before it, and how many each has, told by the bytes that the ids stand for."""
        if not len(parts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(parts)], parts), pa.scalar(" ", parts.type))[0].as_py()
        ids = np.array(self._one(f" {joined}"), np.uint32)
        ends = np.cumsum(pc.binary_length(parts).to_numpy() + 1)
        return ids, np.diff(np.searchsorted(np.cumsum(self._sizes[ids]), ends, "right"), prepend=0)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text.

        A space after a word starts the next token, so the texts are cut at single spaces,
        and each distinct part is encoded once. The first part of a text has no space
        before it and is encoded by itself. Where white space meets a space, the run must
        be split as a whole: such a text is encoded in one piece.
        """
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        found, bounds = split.values.dictionary_encode(), split.offsets.to_numpy()
        parts, places = found.dictionary, found.indices.to_numpy().copy()
        sizes = pc.binary_length(parts).to_numpy()
        apart = (sizes > 0) & (sizes == pc.binary_length(pc.utf8_trim_whitespace(parts)).to_numpy())
        whole = np.zeros(len(texts), bool)
        whole[np.searchsorted(bounds, np.flatnonzero(~apart[places]), "right") - 1] = True
        ids, counts = self._encode_parts(parts.filter(pa.array(apart)))
        alone = [self._one(text if all_of_it else text.split(" ", 1)[0]) for text, all_of_it in zip(texts, whole.tolist())]
        lengths = np.zeros(len(parts) + len(texts), np.int64)
        lengths[:len(parts)][apart] = counts
        lengths[len(parts):] = [*map(len, alone)]
        places[bounds[:-1]] = np.arange(len(parts), len(lengths))
        ids = np.concatenate([ids, np.fromiter(chain.from_iterable(alone), np.uint32)])
        starts, own = np.cumsum(lengths) - lengths, lengths[places]
        ends = np.cumsum(own)
        flat = ids[np.arange(own.sum()) + np.repeat(starts[places] - ends + own, own)]
        edges = np.append(0, ends)[bounds].tolist()
        return [np.array(one, np.uint32) if all_of_it else flat[a:b] for one, all_of_it, a, b in zip(alone, whole.tolist(), edges[:-1], edges[1:])]


@cache
def _tokenizer(ranks_path: str) -> ByteTokenizer:
    return ByteTokenizer(ranks_path)


def pack_lengths(histogram: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Patterns (number of packs, ((length, how many), ...)) that hold every piece of the histogram.

    Longest lengths first; each goes into the pack with the most room, and into a new
    pack where it fits none.
    """
    room: dict[int, list[tuple[int, tuple]]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            widest = max(room, default=0)
            if widest < length:
                each = size // length if left >= size // length else left
                packs, pattern = left // each, ((length, each),)
                free, left = size - each * length, left - packs * each
            else:
                count, old = room[widest].pop()
                if not room[widest]:
                    del room[widest]
                packs = min(count, left)
                if count > packs:
                    room.setdefault(widest, []).append((count - packs, old))
                known = dict(old)
                known[length] = known.get(length, 0) + 1
                pattern, free, left = tuple(known.items()), widest - length, left - packs
            room.setdefault(free, []).append((packs, pattern))
    return [pack for packs in room.values() for pack in packs]


def cut_documents(docs: DataFrame, ranks_path: str, size: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Pieces of at most `size` ids: doc_id, start, length, ids_crc32, doc_tokens, task and rank (among the task's pieces of that length)."""
    schema = "doc_id {}, start long, length long, ids_crc32 long, doc_tokens long, task long, rank long".format(
        docs.schema["doc_id"].dataType.simpleString()) + (", ids array<int>" if with_ids else "")
    names = ["start", "length", "ids_crc32", "doc_tokens", "task", "rank"]

    def run(batches):
        tokenizer = _tokenizer(ranks_path)
        task = TaskContext.get().partitionId()
        seen: dict[int, int] = {}
        for batch in batches:
            for first, texts in slices(batch):
                owners, rows, pieces = [], [], []
                for i, ids in enumerate(tokenizer.encode(texts), first):
                    ids = np.append(ids, END_ID).astype("<u4")
                    for start in range(0, len(ids), size):
                        piece = ids[start:start + size]
                        rank = seen.get(len(piece), 0)
                        seen[len(piece)] = rank + 1
                        owners.append(i)
                        rows.append((start, len(piece), zlib.crc32(piece.tobytes()), len(ids), task, rank))
                        if with_ids:
                            pieces.append(piece.astype(np.int32))
                columns = dict(zip(names, map(pa.array, np.array(rows, np.int64).T)))
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").take(pa.array(owners))} | columns
                                                 | ({"ids": pa.array(pieces, pa.list_(pa.int32()))} if with_ids else {}))

    return texts_of(docs).mapInArrow(run, schema)


class Places:
    """Where the r-th piece of each length lies: its sequence and its offset there."""

    def __init__(self, patterns: list[tuple[int, tuple[tuple[int, int], ...]]]):
        taken: dict[int, int] = {}
        rows, sequence = [], 0
        for packs, pattern in patterns:
            offset = 0
            for length, many in pattern:
                low = taken.get(length, 0)
                rows.append((length, low, sequence, many, offset))
                taken[length] = low + packs * many
                offset += length * many
            sequence += packs
        self.length, self.low, self.sequence, self.many, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 5).T
        self.first = np.searchsorted(self.length, np.arange(self.length.max(initial=0) + 2))

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.empty(len(length), np.int64)
        for one in np.unique(length):
            a, b = self.first[one], self.first[one + 1]
            own = length == one
            row[own] = a + np.searchsorted(self.low[a:b], rank[own], "right") - 1
        at = rank - self.low[row]
        return self.sequence[row] + at // self.many[row], self.offset[row] + at % self.many[row] * length


def pack_documents(docs: DataFrame, ranks_path: str | None = None, size: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset, with the ids themselves if asked.

    `start` counts the document's ids before the piece, `offset` those before it in
    its sequence. Null text is empty text, which still gives its end id. Repeated rows
    are packed as often as they occur. `ranks_path` names the vocabulary file, by
    default `RANKS_FILE` in the folder TOKENIZER_DIR.
    """
    pieces = stored(cut_documents(docs, ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), size, with_ids), "pieces")
    by_task = pieces.groupBy("length", "task").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    offsets = by_task.select("length", "task", F.coalesce(before, F.lit(0)).alias("before"))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = docs.sparkSession.sparkContext.broadcast(Places(pack_lengths(histogram, size)))
    ranked = pieces.join(offsets, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before"))
    kept = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if with_ids else [])]

    def run(batches):
        for batch in batches:
            found = places.value.find(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            columns = {name: batch.column(name) for name in kept}
            yield pa.RecordBatch.from_pydict(columns | dict(zip(("sequence_id", "offset"), map(pa.array, found))))

    types = {f.name: f.dataType.simpleString() for f in pieces.schema.fields}
    return ranked.select(*kept, "rank").mapInArrow(run, ", ".join([*(f"{n} {types[n]}" for n in kept), "sequence_id long", "offset long"]))
