"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of a text's terms. The factorization machine
also learns one short vector per term and adds the dot products of all pairs of
terms present, so two terms that are harmless alone can count together. Terms
are the text's distinct words, and word beginnings with how often they occur
(once, twice, four times and so on), so that inflected and compound forms add up.
They are hashed to a fixed number of buckets: the model has a fixed size whatever
the corpus. Terms as common among clean texts as among toxic ones get no weight, unless
they tell in a pair.

The model is fitted in numpy on a bounded sample of labelled rows
(`MAX_LABELLED`) and broadcast; scoring is one pass over the corpus without a
shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpulse.llm.batches import map_texts, slices, texts_of
from riskpulse.llm.hashing import Words, mix

BUCKETS = 1 << 18
MAX_LABELLED = 10_000
MAX_TERMS = 4096
PAIRED_TERMS = 1024         # the most frequent terms, whose pairs are all looked at
PAIR_SCORE = 7.0            # so many deviations are not due to chance among half a million pairs
STEM_BYTES = 6
REPEATS = (1, 2, 4, 8)
THRESHOLD = 0.7


def terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct term buckets of each text, as one flat array with bounds per text."""
    words = Words(texts, letters_only=True)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    found = [_keys(owner, words.hashes)]
    long = words.ends - words.starts > STEM_BYTES
    stems = words.spans(words.starts[long], words.starts[long] + STEM_BYTES)
    keys, counts = np.unique(_keys(owner[long], stems), return_counts=True)
    for least in REPEATS:
        again = keys[counts >= least]
        found.append(_keys(again // BUCKETS, mix(again % BUCKETS + least * BUCKETS)))
    keys = np.unique(np.concatenate(found))
    return keys % BUCKETS, np.searchsorted(keys, np.arange(len(texts) + 1) * BUCKETS)


def _keys(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return owner * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64)


@dataclass
class FactorizationMachine:
    """`slot` maps a bucket to its row in `linear` and `factors`; row 0 is for terms without weight."""

    slot: np.ndarray
    linear: np.ndarray
    factors: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0

    def margins(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """bias + sum of weights + sum over pairs of terms of the dot product of their vectors."""
        rows, bounds = _without_unknown(rows, bounds)
        v = self.factors[rows]
        first, squares = _segment_sums(v, bounds), _segment_sums(v * v, bounds)
        return self.bias + _segment_sums(self.linear[rows], bounds) + 0.5 * (first * first - squares).sum(1)

    def scores(self, texts: list[str]) -> np.ndarray:
        buckets, bounds = terms(texts)
        z = self.scale * self.margins(self.slot[buckets], bounds) + self.shift
        return 1.0 / (1.0 + np.exp(-np.clip(z, -50.0, 50.0).astype(np.float64)))


def _without_unknown(rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    known = np.concatenate([[0], np.cumsum(rows > 0)])
    return rows[rows > 0], known[bounds]


def _segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, 0, dtype=np.float64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def fit(texts_terms: list[np.ndarray], labels: np.ndarray, factors: int = 4, epochs: int = 10,
        least_score: float = 4.0, rate: float = 0.1, decay: float = 2e-3, seed: int = 1) -> FactorizationMachine:
    """Fit by AdaGrad on the logistic loss; a fifth of the rows sets the scale and the cut.

    The margin is scaled so that `THRESHOLD` falls where a decision has the best
    F1 on the fifth that the weights were not fitted on (on all rows, where that fifth
    has under 500). With fewer than two classes, every text gets the smoothed share of positive labels.
    """
    labels = np.asarray(labels, np.float64)
    slot = np.zeros(BUCKETS, np.int32)
    share = (labels.sum() + 0.5) / (len(labels) + 1.0)
    if len(set(labels.tolist())) < 2:
        bias = float(np.log(share / (1 - share))) if len(labels) else -3.0
        return FactorizationMachine(slot, np.zeros(1), np.zeros((1, factors)), bias)
    held = np.arange(len(labels)) % 5 == 4
    if len(set(labels[held].tolist())) < 2 or len(set(labels[~held].tolist())) < 2:
        held[:] = False
    learned = [t for t, h in zip(texts_terms, held) if not h]
    used = np.union1d(_telling_terms(learned, labels[~held], least_score), _telling_pairs(learned, labels[~held]))
    slot[used] = np.arange(1, len(used) + 1)
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(slot, np.zeros(len(used) + 1), rng.normal(0, 0.01, (len(used) + 1, factors)),
                                 float(np.log(share / (1 - share))))
    model.factors[0] = 0
    rows = [slot[t] for t in texts_terms]
    rows = [r[r > 0] for r in rows]
    seen_w, seen_v = np.full(len(model.linear), 1e-6), np.full(model.factors.shape, 1e-6)
    train = np.flatnonzero(~held)
    for _ in range(epochs):
        rng.shuffle(train)
        for batch in np.array_split(train, max(1, len(train) // 128)):
            flat = np.concatenate([rows[i] for i in batch])
            sizes = np.array([len(rows[i]) for i in batch])
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            z = model.margins(flat, bounds)
            error = (1 / (1 + np.exp(-np.clip(z, -50, 50))) - labels[batch]) / len(batch)
            each = np.repeat(error, sizes)
            v = model.factors[flat]
            others = np.repeat(_segment_sums(v, bounds), sizes, axis=0) - v
            touched, where = np.unique(flat, return_inverse=True)
            grad_w = np.bincount(where, each, len(touched)) + decay * model.linear[touched] / len(batch)
            grad_v = np.stack([np.bincount(where, each * others[:, k], len(touched)) for k in range(factors)], 1)
            grad_v += decay * model.factors[touched] / len(batch)
            seen_w[touched] += grad_w ** 2
            seen_v[touched] += grad_v ** 2
            model.linear[touched] -= rate * grad_w / np.sqrt(seen_w[touched])
            model.factors[touched] -= 0.2 * rate * grad_v / np.sqrt(seen_v[touched])
            model.bias -= rate * 0.1 * float(error.sum())
    check = np.flatnonzero(held) if held.sum() >= 500 else np.arange(len(labels))
    z = model.margins(np.concatenate([rows[i] for i in check]), np.concatenate([[0], np.cumsum([len(rows[i]) for i in check])]))
    cut = _best_cut(z, labels[check])
    spread = max(float(np.std(z)), 1e-6)
    model.scale = 2.0 / spread
    model.shift = float(np.log(THRESHOLD / (1 - THRESHOLD))) - model.scale * cut
    return model


def _telling_terms(texts_terms: list[np.ndarray], labels: np.ndarray, least_score: float) -> np.ndarray:
    """Up to `MAX_TERMS` terms whose share of positive texts lies `least_score` deviations from the overall share."""
    everywhere, positive = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for own, label in zip(texts_terms, labels):
        everywhere[own] += 1
        positive[own] += label
    share = labels.mean()
    score = np.abs(positive - share * everywhere) / np.sqrt(share * (1 - share) * everywhere + 1.0)
    best = np.argsort(-score, kind="stable")[:MAX_TERMS]
    return np.sort(best[score[best] >= min(least_score, score.max())])


def _telling_pairs(texts_terms: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The terms of pairs whose share of positive texts is not what their two terms alone suggest.

    Up to `MAX_TERMS` / 2 pairs, the most telling first.
    """
    seen = np.bincount(np.concatenate([np.zeros(0, np.int64), *texts_terms]), minlength=BUCKETS)
    frequent = np.sort(np.argsort(-seen, kind="stable")[:PAIRED_TERMS])
    frequent = frequent[(seen[frequent] > 0) & (seen[frequent] < len(labels))]
    column = np.full(BUCKETS, -1)
    column[frequent] = np.arange(len(frequent))
    present = np.zeros((len(labels), len(frequent)), np.float32)
    for row, own in zip(present, texts_terms):
        places = column[own]
        row[places[places >= 0]] = 1
    centred = present - present.mean(0)
    # Sums over texts of (label - share) * (first - mean) * (second - mean), in deviations of chance.
    away = (labels - labels.mean()).astype(np.float32)
    joint = (centred * away[:, None]).T @ centred
    chance = np.sqrt((centred ** 2 * (away ** 2)[:, None]).T @ centred ** 2)
    score = np.triu(np.abs(joint) / (chance + 1.0), 1)
    best = np.argsort(-score, axis=None, kind="stable")[:MAX_TERMS // 2]
    best = best[score.flat[best] >= PAIR_SCORE]
    return np.unique(frequent[np.concatenate(np.unravel_index(best, score.shape))])


def _best_cut(z: np.ndarray, labels: np.ndarray) -> float:
    """The margin, midway between two neighbours, above which predicting 1 has the best F1."""
    order = np.argsort(-z, kind="stable")
    z, labels = z[order], labels[order]
    hits = np.cumsum(labels)
    f1 = 2 * hits / (np.arange(1, len(z) + 1) + labels.sum())
    f1[:-1][z[:-1] == z[1:]] = -1
    best = int(np.argmax(f1))
    below = z[best + 1] if best + 1 < len(z) else z[best] - 1.0
    return float((z[best] + below) / 2)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Rows never used to learn: crc32 of the id as text leaves 1 when divided by 3 (a null id is not held out)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> FactorizationMachine:
    """Fit on at most `max_labelled` labelled documents, chosen by a hash of the id, none of them held out.

    `labels` holds doc_id and toxic; null labels are ignored and repeated ones count as toxic if any is.
    A document whose id repeats is learned from once, by its first text in order.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = texts_of(docs).join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic"))

    def buckets(texts: list[str]) -> dict:
        flat, bounds = terms(texts)
        return {"terms": [flat[a:b].astype(np.int32).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]}

    found = map_texts(rows, buckets, "terms binary").toArrow()
    keys = [(crc32(t), i) for i, t in enumerate(found.column("terms").to_pylist())]
    order = [i for _, i in sorted(keys)]
    texts_terms = [np.frombuffer(found.column("terms")[i].as_py(), np.int32) for i in order]
    return fit(texts_terms, found.column("toxic").to_numpy()[order])


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from `THRESHOLD` on) for every row, repeated rows included.

    Null and empty texts have no terms and score as the model's bias does.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = map_texts(texts_of(docs), lambda texts: {"score": shared.value.scores(texts)}, "score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_clean(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """The rows of `docs` that score below `THRESHOLD`, with all their columns, in one pass without a join."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        import pyarrow as pa
        for batch in batches:
            for start, texts in slices(batch):
                clean = shared.value.scores([t or "" for t in texts]) < THRESHOLD
                yield batch.slice(start, len(texts)).filter(pa.array(clean))

    return docs.mapInArrow(run, docs.schema)
