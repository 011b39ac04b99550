"""Near-duplicate documents: order-sensitive minimum sketches, then banded alignment.

A text is the sequence of its five-word shingles. Each of `SKETCHES` random
orders picks the `PICKED` smallest shingles, told apart by their occurrence
number, and hashes them in the order in which they stand in the text. Two texts
share such a sketch when they agree on the shingles and on their order, so a
common sketch points to a small edit distance rather than to a similar
vocabulary. Candidates are then aligned: their similarity is the number of
shingles matched in order, divided by all shingles of both less those matched.

Equal texts are one node from the start. The texts that share a sketch are first
compared with one of them, their leader: the text whose sketches are the most common,
which is the original in a family of edited copies. This links most texts with few
pairs for each. Then every two texts that share a sketch and are not linked yet are
compared, whatever the size of their group. Blocks of texts only spread that work.
Pairs that cannot be similar are left out: one bit per bucket of shingles tells whether
their number is odd, and two texts differ in at least as many shingles as in such bits.
Classes are the connected components of the links found.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpulse.llm.batches import map_texts, stored, texts_of
from riskpulse.llm.graph import components
from riskpulse.llm.hashing import Words, mix

SHINGLE = 5
SKETCHES = 24
PICKED = 4
SIMILARITY = 0.8
BLOCK = 128
PARITY_BITS = 512

_MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of the runs of five words; a shorter text is one shingle."""
    if not len(words):
        return np.zeros(0, np.uint64)
    width = min(SHINGLE, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total = total * np.uint64(0x100000001B3) + mix(words[k:len(words) - width + 1 + k].astype(np.uint64) + np.uint64(1))
    return mix(total)


def sketches(grams: np.ndarray) -> np.ndarray:
    """`SKETCHES` hashes of the smallest occurrence-labelled shingles in text order."""
    order = np.argsort(grams, kind="stable")
    ordered = grams[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    run_start = np.maximum.accumulate(np.where(first, np.arange(len(grams)), 0))
    label = np.empty(len(grams), np.uint64)
    label[order] = (np.arange(len(grams)) - run_start).astype(np.uint64)
    labelled = mix(grams + label * np.uint64(0x9E3779B97F4A7C15))
    picked = min(PICKED, len(grams))
    at_once = max(1, 1_000_000 // len(grams))
    places = [np.sort(np.argpartition(labelled * _MULTIPLIERS[j:j + at_once, None], picked - 1)[:, :picked], 1)
              for j in range(0, SKETCHES, at_once)]
    out = np.arange(1, SKETCHES + 1, dtype=np.uint64)
    for column in np.concatenate(places).T:
        out = out * np.uint64(0x100000001B3) ^ grams[column]
    return mix(out)


def parities(grams: np.ndarray) -> np.ndarray:
    """`PARITY_BITS` bits in 64-bit integers: whether the number of shingles in each bucket is odd."""
    odd = np.bincount((grams % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of shingles matched in order; 0 as soon as it must stay below `least`.

    Only matches within the band that a similarity of `least` allows are taken:
    with at least `need` matches, no matched pair lies further from the diagonal
    than the number of unmatched shingles. One bit per position of `a` holds the
    alignment row.
    """
    total = len(a) + len(b)
    need = int(np.ceil(total * least / (1 + least) - 1e-9))
    if min(len(a), len(b)) < max(need, 1):
        return 0.0
    shorter = min(len(a), len(b))
    differs = np.flatnonzero(a[:shorter] != b[:shorter])
    head = int(differs[0]) if len(differs) else shorter
    a, b = a[head:], b[head:]
    shorter = min(len(a), len(b))
    differs = np.flatnonzero(a[::-1][:shorter] != b[::-1][:shorter])
    tail = int(differs[0]) if len(differs) else shorter
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    matched = head + tail
    if matched + min(np.isin(a, b).sum(), np.isin(b, a).sum()) < need:
        return 0.0
    band = total - 2 * need
    places: dict[int, int] = {}
    for i, g in enumerate(a.tolist()):
        places[g] = places.get(g, 0) | 1 << i
    row = full = (1 << len(a)) - 1
    window = (1 << 2 * band + 1) - 1
    for j, g in enumerate(b.tolist()):
        match = places.get(g)
        if match:
            shift = j - band
            match &= window << shift if shift >= 0 else window >> -shift
            taken = row & match
            row = (row + taken | row - taken) & full
    matched += len(a) - row.bit_count()
    return matched / (total - matched) if matched >= need else 0.0


def _describe(texts: list[str]) -> dict:
    words = Words(texts)
    out: dict[str, list] = {"node": [], "words": [], "sketches": [], "parity": []}
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        own = words.hashes[a:b]
        out["node"].append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
        out["words"].append(own.astype(np.uint16).tobytes())
        grams = shingles(own.astype(np.uint16))
        out["sketches"].append(sketches(grams).view(np.int64) if b - a > SHINGLE else [])
        out["parity"].append(parities(grams))
    return out


def _similar(pairs: DataFrame, words: DataFrame, least: float) -> DataFrame:
    """`pairs` (a, b) with `similar`, from the words of both.

    Alignment costs far more than its input's size suggests, so the pairs are spread
    over all shuffle partitions instead of being coalesced by size.
    """
    sides = pairs.join(words.toDF("a", "words_a"), "a").join(words.toDF("b", "words_b"), "b")
    sides = sides.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a", "b")

    def run(batches):
        import pyarrow as pa
        for batch in batches:
            found = [aligned_similarity(*(shingles(np.frombuffer(w, np.uint16)) for w in both), least) >= least
                     for both in zip(batch.column("words_a").to_pylist(), batch.column("words_b").to_pylist())]
            yield pa.RecordBatch.from_pydict({"a": batch.column("a"), "b": batch.column("b"), "similar": found})

    return sides.mapInArrow(run, "a binary, b binary, similar boolean")


def _block_pairs(members: DataFrame) -> DataFrame:
    """`members` (key, node, root) with the pairs of blocks in which they meet all others of their group with another root.

    The group's largest class needs no comparison within itself. Its members are dealt
    to blocks of their own, which meet only the blocks of the rest.
    """
    classes = members.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"))
    groups = (classes.groupBy("key").agg(F.max(F.struct("n", "root")).alias("top"), F.sum("n").alias("n")).where(F.col("n") > F.col("top.n"))
              .select("key", F.col("top.root").alias("top"), F.ceil(F.col("top.n") / BLOCK).alias("top_blocks"),
                      F.ceil((F.col("n") - F.col("top.n")) / BLOCK).alias("blocks")))
    in_top = F.col("root") == F.col("top")
    own = F.when(in_top, F.col("blocks") + F.pmod(F.xxhash64("node"), "top_blocks")).otherwise(F.pmod(F.xxhash64("node"), "blocks"))
    last = F.when(in_top, F.col("blocks")).otherwise(F.col("blocks") + F.col("top_blocks")) - 1
    return (members.join(groups, "key").select("key", "node", "root", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other"))
            .select("key", "node", "root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).alias("upper")))


def _possible(key: int, root: np.ndarray, upper: np.ndarray, length: np.ndarray, parity: np.ndarray, sketch: np.ndarray,
              within: bool, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs of one block pair that may be similar, have different roots and share no earlier sketch than `key`."""
    first = np.arange(len(root)) if within else np.flatnonzero(~upper)
    second = first if within else np.flatnonzero(upper)
    found = []
    for i in first.tolist():
        others = second[second > i] if within else second
        others = others[root[others] != root[i]]
        others = others[np.minimum(length[others], length[i]) >= least * np.maximum(length[others], length[i])]
        unlike = np.bitwise_count(parity[others] ^ parity[i]).sum(1)
        others = others[unlike <= (length[others] + length[i]) * ((1 - least) / (1 + least)) + 1e-9]
        same = sketch[others] == sketch[i]
        others = others[same.any(1) & (sketch[i][same.argmax(1)] == key)]
        found.append((np.full(len(others), i), others))
    return np.concatenate([np.zeros(0, int), *(i for i, _ in found)]), np.concatenate([np.zeros(0, int), *(others for _, others in found)])


def _unlinked_pairs(members: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """Every pair (a, b) of nodes that share a key, have different roots and may have a similarity of `least`, once.

    `nodes` has node, length, parity and sketches.
    """
    met = _block_pairs(members).join(nodes, "node")
    met = met.repartition(int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key", "low", "high").sortWithinPartitions("key", "low", "high")

    def run(batches):
        import pyarrow as pa

        def pairs(table):
            key, low, high, length = (table.column(c).to_numpy() for c in ("key", "low", "high", "length"))
            upper = table.column("upper").to_numpy()
            root = table.column("root").combine_chunks().dictionary_encode().indices.to_numpy()
            parity, sketch = (table.column(c).combine_chunks().flatten().to_numpy().reshape(len(key), -1) for c in ("parity", "sketches"))
            starts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])]))
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(key)]):
                if b - a > 1:
                    x, y = _possible(key[a], root[a:b], upper[a:b], length[a:b], parity[a:b], sketch[a:b], low[a] == high[a], least)
                    if len(x):
                        node = table.column("node")
                        yield pa.RecordBatch.from_pydict({"a": node.take(pa.array(x + a)).combine_chunks(), "b": node.take(pa.array(y + a)).combine_chunks()})

        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if not len(table):
                continue
            table = table if waiting is None else pa.concat_tables([waiting, table])
            ids = [table.column(c).to_numpy() for c in ("key", "low", "high")]
            whole = len(table) - int(np.logical_and.reduce([i == i[-1] for i in ids]).sum())
            if whole:
                yield from pairs(table.slice(0, whole))
            waiting = table.slice(whole)
        if waiting is not None:
            yield from pairs(waiting)

    return met.mapInArrow(run, "a binary, b binary").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      least: float = SIMILARITY) -> DataFrame:
    """One row per row of `docs`: doc_id, row_key (a hash of id and text) and class_id.

    The class id is the smallest doc_id among texts linked by a similarity of
    `least` or more, directly or through others. Case and white space do not count.
    Null text is empty text; texts without words are equal to each other, and a
    text of up to five words has only equal partners. Rows may repeat.
    """
    rows = texts_of(docs, id_col, text_col).withColumn("row_key", F.xxhash64("doc_id", "text"))
    rows = stored(map_texts(rows, _describe, "node binary, words binary, sketches array<bigint>, parity array<bigint>"), "sketches")
    nodes = rows.where(F.size("sketches") > 0).select("node", "sketches", "parity", (F.length("words") / 2 - SHINGLE + 1).alias("length")).dropDuplicates(["node"])
    members = nodes.select("node", F.explode("sketches").alias("key"))
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    members = stored(members.join(shared, "key"), "groups")
    common = members.groupBy("node").agg(F.sum("n").alias("common"))
    leaders = members.join(common, "node").groupBy("key").agg(F.max(F.struct("common", "node"))["node"].alias("leader"))
    pairs = (members.join(leaders, "key").where(F.col("node") != F.col("leader"))
             .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct())
    words = stored(rows.join(common, "node", "left_semi").groupBy("node").agg(F.first("words").alias("words")), "words")
    checked = stored(_similar(pairs, words, least), "links")
    roots = stored(components(checked.where("similar").select("a", "b")), "roots")
    rooted = members.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    more = stored(_unlinked_pairs(rooted, nodes, least).join(checked.select("a", "b"), ["a", "b"], "left_anti"), "pairs")
    new = _similar(more, words, least).where("similar").select("a", "b")
    roots = stored(components(new.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b")))), "roots")
    classed = rows.select("doc_id", "row_key", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = classed.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return classed.join(lowest, "root").select("doc_id", "row_key", "class_id", "root")


def deduplicate(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The rows of `docs`, one for each class: that with the smallest doc_id. All columns stay as they are."""
    classes = duplicate_classes(docs, least=least)
    kept = classes.groupBy("root").agg(F.min(F.struct("doc_id", "row_key")).alias("kept")).select("kept.row_key")
    key = "_row_key"
    while key in docs.columns:
        key = f"_{key}"
    keyed = docs.withColumn(key, F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))
    return keyed.join(kept.withColumnRenamed("row_key", key), key, "left_semi").dropDuplicates([key]).drop(key)
