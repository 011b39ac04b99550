"""Masked pseudo-likelihood: how well a text's words are predicted from both sides.

A small network sees the two words before and the two after a hidden one and gives
a probability to every word of the vocabulary. The sum of the log-probabilities of
all words of a text, each hidden in turn, scores the text.

Vocabulary and network come from all documents. Words are counted with partial
sums, and the documents are encoded once and stored. Training goes in rounds, each
over its own share of the documents: every task starts from the current weights,
trains in numpy on its documents, and the weights are averaged by the number of
words. The averages are made in levels of Spark groups, so that neither a task nor
the driver holds more than a bounded number of copies.

The network knows the frequent words one by one and all others by a bounded number of
buckets. A rare word's probability is that of its bucket times the word's share of the
bucket's occurrences, from the word counts. These stay in Spark and may grow with the
corpus: tasks know only the shares of the `SHARED` most frequent words, and occurrences
of all others are joined to the counts.

Probabilities are factored: first a group of 64 words, then a word in it, so a word
costs 128 outputs instead of one per word.
"""

from __future__ import annotations

from itertools import chain, repeat
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpulse.llm.batches import map_texts, slices, stored, texts_of

GROUP = 64
WORDS = GROUP * GROUP
RARE = 2 * GROUP            # ids 1 to RARE stand for all other words, by a hash; 0 is the text's edge
SIDES = (-2, -1, 1, 2)
WIDTH = 16
ROUNDS = 4
BATCH = 8192
MERGED_AT_ONCE = 64
COUNTED_BYTES = 1 << 25
SHARED = 100_000


class Vocabulary(dict):
    """Ids of the frequent words; any other word gets one of the `RARE` ids."""

    def __missing__(self, word: str) -> int:
        return 1 + crc32(word.encode("utf-8", "surrogatepass")) % RARE


class Network:
    """Weights by name; `before` holds one table of vectors for each place in the window.

    The last column of `group` and `word` is the bias, which meets a hidden value that is always 1.
    """

    SHAPES = {"before": (len(SIDES), WORDS, WIDTH), "hidden": (WIDTH,), "group": (GROUP, WIDTH + 1), "word": (WORDS, WIDTH + 1)}

    def __init__(self, flat: np.ndarray):
        self.flat = flat
        at = 0
        for name, shape in self.SHAPES.items():
            size = int(np.prod(shape))
            setattr(self, name, flat[at:at + size].reshape(shape))
            at += size

    @classmethod
    def start(cls, counts: np.ndarray, seed: int = 5) -> Network:
        """Small random vectors; the biases give every word its share of the corpus."""
        net = cls(np.zeros(sum(int(np.prod(s)) for s in cls.SHAPES.values()), np.float32))
        random = np.random.default_rng(seed)
        for part in (net.before, net.hidden, net.group[:, :-1], net.group[:, -1], net.word[:, :-1], net.word[:, -1]):
            part[:] = random.normal(0, 0.1, part.shape)
        share = (counts + 0.5) / (counts.sum() + 0.5 * len(counts))
        groups = share.reshape(GROUP, GROUP).sum(1)
        net.hidden[:] = 0
        net.group[:, -1] = np.log(groups)
        net.word[:, -1] = np.log(share / np.repeat(groups, GROUP))
        return net

    def step(self, windows: np.ndarray, target: np.ndarray, rate: float = 0.0) -> np.ndarray:
        """Log-probability of each target word; with a `rate`, the weights follow its gradient."""
        order = np.argsort((target // GROUP).astype(np.uint8), kind="stable")
        windows, target = windows[:, order], target[order]
        group, inner = np.divmod(target, GROUP)
        summed = np.take(self.before[0], windows[0], 0)
        for table, ids in zip(self.before[1:], windows[1:]):
            summed += np.take(table, ids, 0)
        summed += self.hidden
        hidden = np.ones((WIDTH + 1, len(target)), np.float32)
        hidden[:-1] = summed.T
        np.tanh(hidden[:-1], out=hidden[:-1])
        rows = np.arange(len(target))
        out, wrong = _log_softmax(self.group @ hidden, group, rows, rate > 0)
        back = self.group.T @ wrong if rate else None
        if rate:
            self.group -= rate * _damped(wrong @ hidden.T, len(target))
        edges = np.searchsorted(group, np.arange(GROUP + 1)).tolist()
        own = [(slice(a, b), self.word[g * GROUP:(g + 1) * GROUP]) for g, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
        values = np.empty((GROUP, len(target)), np.float32)
        for part, words in own:
            np.matmul(words, hidden[:, part], out=values[:, part])
        within, wrong = _log_softmax(values, inner, rows, rate > 0)
        out += within
        if rate:
            for part, words in own:
                back[:, part] += words.T @ wrong[:, part]
                words -= rate * _damped(wrong[:, part] @ hidden[:, part].T, part.stop - part.start)
            back = np.ascontiguousarray((back[:-1] * (1 - hidden[:-1] * hidden[:-1])).T)
            self.hidden -= rate * _damped(back.sum(0), len(target))
            for table, ids in zip(self.before, windows):
                by_word = np.argsort(ids.astype(np.uint16), kind="stable")
                ids = ids[by_word]
                starts = np.flatnonzero(np.diff(ids, prepend=-1))
                seen = np.diff(starts, append=len(ids))
                table[ids[starts]] -= np.add.reduceat(np.take(back, by_word, 0), starts) * (rate / np.sqrt(seen)).astype(np.float32)[:, None]
        result = np.empty_like(out)
        result[order] = out
        return result


def _damped(total: np.ndarray, n: int) -> np.ndarray:
    return total / np.float32(np.sqrt(n))


def _log_softmax(values: np.ndarray, target: np.ndarray, rows: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of the target, and to `learn` the probabilities less one at the target (the gradient).

    `values` has a row for each choice and a column for each word.
    """
    values -= values.max(0)
    chosen = values[target, rows]
    np.exp(values, out=values)
    total = values.sum(0)
    if learn:
        values /= total
        values[target, rows] -= 1
    return chosen - np.log(total), values


def windows_of(texts_ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of every word (one row for each place of the window), and the words; texts are kept apart by edges."""
    edge = np.zeros(2, np.int64)
    flat = np.concatenate([edge, *(part for ids in texts_ids for part in (ids, edge))])
    inside = np.flatnonzero(flat)
    return np.stack([flat[inside + side] for side in SIDES]), flat[inside]


def _words_of(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in a row, and the number of words of each text."""
    words = [text.lower().split() for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    joined = pa.array([" ".join(chain.from_iterable(words))] if sizes.any() else [], pa.large_string())
    return pc.split_pattern(joined, " ").flatten(), sizes


def count_words(texts: DataFrame) -> DataFrame:
    """(word, count) over all texts, from counts made per task over bounded runs of words."""
    def run(batches):
        held, size = [], 0
        for batch in batches:
            for _, some in slices(batch):
                held.append(_words_of(some)[0])
                size += held[-1].nbytes
                if size > COUNTED_BYTES:
                    yield _counted(held)
                    held, size = [], 0
        if held:
            yield _counted(held)

    return texts.select("text").mapInArrow(run, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _counted(words: list[pa.Array]) -> pa.RecordBatch:
    word, count = pc.value_counts(pa.chunked_array(words)).flatten()
    return pa.RecordBatch.from_pydict({"word": word.cast(pa.string()), "count": count})


def _merged(weights: DataFrame, *keys: str) -> DataFrame:
    """Averages of the rows' weights by their number of words, within groups."""
    def average(table: pa.Table) -> pa.Table:
        words = table.column("words").to_numpy()
        total = np.zeros(len(table.column("weights")[0].as_py()) // 4)
        for n, values in zip(words, table.column("weights")):
            total += n * np.frombuffer(values.as_py(), np.float32)
        mean = (total / max(words.sum(), 1)).astype(np.float32)
        return pa.table({"task": pa.array([table.column("task")[0].as_py() // MERGED_AT_ONCE], pa.int64()),
                         "words": pa.array([words.sum()], pa.int64()), "weights": pa.array([mean.tobytes()], pa.binary())})

    return weights.groupBy(*keys).applyInArrow(average, "task long, words long, weights binary")


def train(encoded: DataFrame, start: Network, rate: float = 0.03) -> Network:
    """The network after `ROUNDS` rounds; `encoded` has ids (binary, 16 bits each) and round."""
    net = start
    context = encoded.sparkSession.sparkContext
    for turn in range(ROUNDS):
        shared = context.broadcast(net.flat)

        def run(batches, shared=shared, rate=rate / (1 + turn)):
            own, words = Network(shared.value.copy()), 0
            for batch in batches:
                ids = [np.frombuffer(i.as_py(), np.uint16).astype(np.int64) for i in batch.column("ids")]
                for some in _portions(ids):
                    windows, target = windows_of(some)
                    for at in range(0, len(target), BATCH):
                        own.step(windows[:, at:at + BATCH], target[at:at + BATCH], rate)
                    words += len(target)
            if words:
                yield pa.RecordBatch.from_pydict({"task": pa.array([TaskContext.get().partitionId()], pa.int64()),
                                                  "words": pa.array([words], pa.int64()), "weights": pa.array([own.flat.tobytes()], pa.binary())})

        trained = encoded.where(F.col("round") == turn).select("ids").mapInArrow(run, "task long, words long, weights binary")
        tasks = encoded.rdd.getNumPartitions()
        while tasks > 1:
            trained = _merged(trained.withColumn("set", F.floor(F.col("task") / MERGED_AT_ONCE)), "set")
            tasks = -(-tasks // MERGED_AT_ONCE)
        best = trained.collect()
        if best:
            net = Network(np.frombuffer(best[0]["weights"], np.float32).copy())
    return net


def _portions(ids: list[np.ndarray], words: int = 500_000):
    """Runs of texts with about so many words."""
    some, size = [], 0
    for own in ids:
        some.append(own)
        size += len(own)
        if size >= words:
            yield some
            some, size = [], 0
    if some:
        yield some


def _tail_shares(encoded: DataFrame, counted: DataFrame, shared: DataFrame, buckets: DataFrame) -> DataFrame:
    """(row, tail): the sum of the log-shares that a text's least frequent words have of their buckets."""
    counts = counted.join(F.broadcast(shared), "word", "left_anti").withColumn("bucket", F.crc32("word") % RARE)
    shares = counts.join(F.broadcast(buckets), "bucket").select(F.xxhash64("word").alias("word"), F.log(F.col("count") / F.col("all")).alias("share"))
    words = encoded.select("row", F.explode("rare").alias("word"))
    return words.join(shares, "word").groupBy("row").agg(F.sum("share").alias("tail"))


class SharedWords:
    """What tasks know of words: the ids of the most frequent ones, and the log-shares of their buckets that the rare ones among them have."""

    def __init__(self, vocabulary: Vocabulary, shares: dict[str, float]):
        words = [*vocabulary, *shares]
        self._words = pa.array(words, pa.large_string())
        self._ids = np.fromiter(map(vocabulary.__getitem__, words), np.uint16, len(words))
        self._shares = np.array([0.0] * len(vocabulary) + [*shares.values()])

    def encode(self, texts: list[str]) -> dict:
        """Of each text the ids, the sum of the known log-shares of its words, and the hashes of its words that are not known."""
        words, sizes = _words_of(texts)
        found = words.dictionary_encode()
        distinct, which = found.dictionary, found.indices.to_numpy()
        places = pc.fill_null(pc.index_in(distinct, self._words), -1).to_numpy()
        known = places >= 0
        others = distinct.cast(pa.large_binary()).filter(pa.array(~known)).to_numpy(zero_copy_only=False).tolist()
        ids, shares, hashes = np.zeros(len(distinct), np.uint16), np.zeros(len(distinct)), np.zeros(len(distinct), np.int64)
        ids[known], shares[known] = self._ids[places[known]], self._shares[places[known]]
        ids[~known] = 1 + np.fromiter(map(crc32, others), np.uint32, len(others)) % RARE
        hashes[~known] = np.fromiter(map(xxhash.xxh64_intdigest, others, repeat(42)), np.uint64, len(others)).view(np.int64)  # as `xxhash64` in Spark
        ends, owner, rest = np.cumsum(sizes), np.repeat(np.arange(len(texts)), sizes), ~known[which]
        flat = ids[which]
        bounds = np.append(0, np.cumsum(np.bincount(owner[rest], minlength=len(texts))))
        return {"ids": [flat[end - size:end].tobytes() for end, size in zip(ends.tolist(), sizes.tolist())],
                "within": np.bincount(owner, shares[which], len(texts)),
                "rare": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes[which[rest]]))}


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, n_words, log_likelihood (the sum over its words) and mean_log_likelihood.

    Null and empty texts have no words: their sum is 0 and their mean null. Repeated
    rows all count in training and score alike.
    """
    texts = texts_of(docs, id_col, text_col)
    counted = stored(count_words(texts), "words")
    known = stored(counted.orderBy(F.desc("count"), "word").limit(SHARED), "shared-words")
    shared = known.orderBy(F.desc("count"), "word").collect()
    frequent, others = shared[:WORDS - 1 - RARE], shared[WORDS - 1 - RARE:]
    vocabulary = Vocabulary({r["word"]: RARE + 1 + i for i, r in enumerate(frequent)})
    counts = np.zeros(WORDS)
    counts[[vocabulary[r["word"]] for r in frequent]] = [r["count"] for r in frequent]
    total = counted.agg(F.sum("count")).first()[0] or 0
    counts[1:RARE + 1] = (total - counts.sum()) / RARE
    modelled = docs.sparkSession.createDataFrame([(r["word"],) for r in frequent], "word string")
    buckets = (counted.join(F.broadcast(modelled), "word", "left_anti").groupBy((F.crc32("word") % RARE).alias("bucket"))
               .agg(F.sum("count").alias("all")))
    sizes = {r["bucket"] + 1: r["all"] for r in buckets.collect()}
    buckets = docs.sparkSession.createDataFrame([(bucket - 1, size) for bucket, size in sizes.items()], "bucket long, all long")
    context = docs.sparkSession.sparkContext
    known_words = context.broadcast(SharedWords(vocabulary, {r["word"]: log(r["count"] / sizes[vocabulary[r["word"]]]) for r in others}))

    share = F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)).cast("int")
    numbered = texts.withColumn("round", share).withColumn("row", F.monotonically_increasing_id())
    encoded = stored(map_texts(numbered, lambda some: known_words.value.encode(some), "ids binary, within double, rare array<bigint>"), "encoded")
    weights = context.broadcast(train(encoded, Network.start(counts)).flat)

    def run(batches):
        net = Network(weights.value.copy())
        for batch in batches:
            at = 0
            for ids in _portions([np.frombuffer(i.as_py(), np.uint16).astype(np.int64) for i in batch.column("ids")]):
                windows, target = windows_of(ids)
                each = np.concatenate([np.zeros(0), *(net.step(windows[:, i:i + BATCH], target[i:i + BATCH])
                                                     for i in range(0, len(target), BATCH))])
                sizes = np.array([len(i) for i in ids])
                sums = np.diff(np.concatenate([[0.0], np.cumsum(each)])[np.concatenate([[0], np.cumsum(sizes)])])
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(at, len(ids)), "row": batch.column("row").slice(at, len(ids)),
                                                  "n_words": pa.array(sizes, pa.int64()),
                                                  "log_likelihood": pa.array(sums + batch.column("within").slice(at, len(ids)).to_numpy())})
                at += len(ids)

    kind = docs.schema[id_col].dataType.simpleString()
    scored = encoded.select("doc_id", "row", "ids", "within").mapInArrow(run, f"doc_id {kind}, row long, n_words long, log_likelihood double")
    scored = (scored.join(_tail_shares(encoded, counted, known.select("word"), buckets), "row", "left")
              .select("doc_id", "n_words", (F.col("log_likelihood") + F.coalesce("tail", F.lit(0.0))).alias("log_likelihood")))
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
