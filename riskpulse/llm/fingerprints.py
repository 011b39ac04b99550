"""Document fingerprints that tell which paragraphs differ: invertible Bloom lookup sketches.

A text is cut into paragraphs: at line ends, and within long lines after words
picked by their hash, so that an edit changes only the paragraphs it touches.
Each paragraph's digest is added to three cells of a small table, which hold a
count, the sum of digests and a sum of checks. Subtracting two tables cancels what
the texts share. Cells left with one digest give it away; taking it out of its
other cells uncovers more, until the table is empty and all differing paragraphs
are known. If it does not empty, both texts are sketched again in a larger table.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpulse.llm.batches import slices, stored, texts_of
from riskpulse.llm.hashing import Words, mix

CELLS = 24
GROWTH = 4
CUT = 4


def paragraphs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(owner, digest) of every paragraph; repeated ones of a text are told apart by their occurrence."""
    words = Words(texts)
    if not len(words.starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    last = np.append((words.hashes[:-1] % np.uint64(CUT) == 0) | (words.lines[1:] != words.lines[:-1]), True)
    first = np.concatenate([[True], last[:-1]])
    owner, digest = owner[first], words.spans(words.starts[first], words.ends[last])
    order = np.lexsort((digest, owner))
    owner, digest = owner[order], digest[order]
    new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (digest[1:] != digest[:-1])])
    place = np.arange(len(owner))
    return owner, mix(digest + (place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64))


def _cells(owner: np.ndarray, digest: np.ndarray, cells: int) -> list[np.ndarray]:
    """The flat places of each digest: one in each third of its owner's table."""
    third = cells // 3
    return [owner * cells + k * third + (mix(digest + np.uint64(k + 1)) % np.uint64(third)).astype(np.int64) for k in range(3)]


def sketch(owner: np.ndarray, digest: np.ndarray, n: int, cells: int = CELLS) -> np.ndarray:
    """(n * cells, 3) unsigned: count, sum of digests and sum of checks, all modulo 2^64."""
    table = np.zeros((n * cells, 3), np.uint64)
    _add(table, owner, digest, np.ones(len(owner), np.uint64), cells)
    return table


def _add(table: np.ndarray, owner: np.ndarray, digest: np.ndarray, sign: np.ndarray, cells: int) -> None:
    check = mix(digest ^ np.uint64(0xABCDEF))
    for place in _cells(owner, digest, cells):
        for column, values in enumerate((sign, sign * digest, sign * check)):
            np.add.at(table[:, column], place, values)


def _peel(table: np.ndarray, n: int, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests only in the first and only in the second text, as counts per owner, and whether the table emptied."""
    only = np.zeros((2, n), np.int64)
    places = np.arange(len(table))
    minus = np.uint64(2**64 - 1)
    for _ in range(4 * cells):
        sign = table[places, 0]
        single = (sign == 1) | (sign == minus)
        places, sign = places[single], sign[single]
        digest = sign * table[places, 1]
        good = mix(digest ^ np.uint64(0xABCDEF)) == sign * table[places, 2]
        places, sign, digest = places[good], sign[good], digest[good]
        if not len(places):
            break
        owner = places // cells
        order = np.lexsort((digest, owner))
        owner, digest, sign = owner[order], digest[order], sign[order]
        new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (digest[1:] != digest[:-1])])
        owner, digest, sign = owner[new], digest[new], sign[new]
        only[0] += np.bincount(owner[sign == 1], minlength=n)
        only[1] += np.bincount(owner[sign == minus], minlength=n)
        _add(table, owner, digest, np.uint64(0) - sign, cells)
        places = np.unique(np.concatenate(_cells(owner, digest, cells)))
    return only[0], only[1], ~table.reshape(n, -1).any(1)


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """Twice the shared paragraphs over all paragraphs of both, for n pairs of texts; 1 where neither has any."""
    sizes = np.bincount(a[0], minlength=n) + np.bincount(b[0], minlength=n)
    different = np.zeros(n, np.int64)
    left, cells = np.arange(n), CELLS
    while len(left):
        slot = np.full(n, -1)
        slot[left] = np.arange(len(left))
        tables = []
        for owner, digest in (a, b):
            own = slot[owner] >= 0
            tables.append(sketch(slot[owner[own]], digest[own], len(left), cells))
        first, second, empty = _peel(tables[0] - tables[1], len(left), cells)
        different[left[empty]] = (first + second)[empty]
        left, cells = left[~empty], cells * GROWTH
    return np.where(sizes > 0, (sizes - different) / np.maximum(sizes, 1), 1.0)


def fingerprints(found: tuple[np.ndarray, np.ndarray], n: int) -> list[bytes]:
    """The tables of n texts: for each cell a byte of count, eight of digests and four of checks."""
    table = sketch(*found, n)
    packed = np.concatenate([table[:, :1].astype("<u8").view(np.uint8)[:, :1], table[:, 1:2].copy().view(np.uint8),
                             table[:, 2:].copy().view(np.uint8)[:, :4]], 1)
    return [row.tobytes() for row in packed.reshape(n, -1)]


def edited(text: str, following: str) -> str:
    """`text` with its last half (rounded down) replaced by as much of the start of `following`."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compare(texts: list[str], following: list[str]) -> dict:
    n = len(texts)
    changed = [edited(a, b) for a, b in zip(texts, following)]
    own, other, after = paragraphs(texts), paragraphs(changed), paragraphs(following)
    return {"n_chars": [len(t) for t in texts], "edited_sha256": [sha256(t.encode()).digest() for t in changed],
            "fingerprint": fingerprints(own, n), "edited_fingerprint": fingerprints(other, n),
            "near_edited": likeness(own, other, n), "near_next": likeness(own, after, n)}


_RESULT = "n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: its fingerprint, that of its edited text (both hexadecimal), and their likeness.

    The edited text takes its second half from the next document by ascending doc_id
    (nulls first, repeated ids by a hash of their texts; the last is followed by the
    first). Null text is empty. The rows are range-partitioned and sorted once. Only the
    last row of a partition lacks its next one; it and the first row of each partition
    go to a small table, in which they meet.
    """
    rows = texts_of(docs).withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        part, held, first = TaskContext.get().partitionId(), None, None

        def rows_of(ids: list, **columns) -> pa.RecordBatch:
            empty = [None] * len(ids)
            names = {"doc_id": ids, **{name.split()[0]: empty for name in _RESULT.split(", ")}, "part": empty, "first": empty, "last": empty}
            return pa.RecordBatch.from_pydict({k: pa.array(columns.get(k, v), types[k]) for k, v in names.items()})

        for batch in batches:
            for start, texts in slices(batch):
                ids = batch.column("doc_id").slice(start, len(texts)).to_pylist()
                first = texts[0] if first is None else first
                if held:
                    ids, texts = [held[0], *ids], [held[1], *texts]
                held = ids[-1], texts[-1]
                if len(ids) > 1:
                    yield rows_of(ids[:-1], **_compare(texts[:-1], texts[1:]))
        if held:
            yield rows_of([held[0]], part=[part], first=[first], last=[held[1]])

    schema = f"doc_id {kind}, {_RESULT}, part int, first string, last string"
    types = _arrow_types(schema)
    done = stored(ordered.mapInArrow(run, schema), "fingerprints")
    ends = done.where(F.col("part").isNotNull()).select("doc_id", "part", "first", "last")
    parts = sorted(r["part"] for r in ends.select("part").collect())
    after = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next_part int")
    pairs = ends.join(after, "part").join(ends.select(F.col("part").alias("next_part"), F.col("first").alias("next")), "next_part")

    def finish(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                result = _compare([batch.column("last")[i].as_py()], [batch.column("next")[i].as_py()])
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(i, 1)} | {k: pa.array(v, types[k]) for k, v in result.items()})

    joined = pairs.select("doc_id", "last", "next").mapInArrow(finish, f"doc_id {kind}, {_RESULT}")
    every = done.where(F.col("part").isNull()).select(joined.columns).unionByName(joined)
    # Stored as bytes, which take half the room of hexadecimal text.
    return every.withColumns({name: F.lower(F.hex(name)) for name in ("edited_sha256", "fingerprint", "edited_fingerprint")})


def _arrow_types(schema: str) -> dict[str, pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    return {f.name: f.type for f in to_arrow_schema(StructType.fromDDL(schema))}
