"""How the word use of each source differs from that of its language and of other sources.

Each task folds whole documents into stripes: per language and term, the documents
that hold it and its count in each source. Stripes are handed on whenever a task
holds many of them, sorted by term, and merged. The merged stripes of common terms
give the totals, and then, in a second pass over them alone, the divergences.

A term is a run of letters, where every character beyond ASCII counts as a letter.
All figures are whole numbers: shares are in billionths, smoothed by adding two to
each count, and the divergence of shares p and q is (p - q)^2 / (p + q), rounded down.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskpulse.llm.batches import stored

MIN_DOCUMENTS = 10
TOP_TERMS = 10
HELD = 1_000_000
CELLS = 1 << 20
STRIPE = "lang string, term binary, documents long, sources array<int>, counts array<bigint>"
_STRIPE = pa.schema([("lang", pa.string()), ("term", pa.binary()), ("documents", pa.int64()), ("sources", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])
_LETTERS = bytes(c if c > 127 or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))


def _summed(rows: np.ndarray, sources: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts added up by row and source: where each of the `n` rows starts, sources, counts."""
    order = np.lexsort((sources, rows))
    rows, sources, counts = rows[order], sources[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (sources[1:] != sources[:-1])])) if len(rows) else np.zeros(0, np.int64)
    return np.searchsorted(rows[first], np.arange(n + 1)), sources[first], np.add.reduceat(counts, first) if len(first) else counts


def _stripes(langs: pa.Array, terms: pa.Array, documents: np.ndarray, cells: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
    starts, sources, counts = cells
    lists = (pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, kind)) for values, kind in ((sources, pa.int32()), (counts, pa.int64())))
    return pa.RecordBatch.from_arrays([langs, terms, pa.array(documents, pa.int64()), *lists], schema=_STRIPE)


def fold_documents(docs: DataFrame, numbers: dict[tuple[str, str], int]) -> DataFrame:
    """Stripes of documents (lang, source, text); `numbers` gives each (lang, source) its number within the language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents: dict[str, Counter] = defaultdict(Counter)
        uses: dict[str, dict[int, Counter]] = defaultdict(lambda: defaultdict(Counter))

        def handed_on() -> Iterator[pa.RecordBatch]:
            for lang, spread in documents.items():
                place = dict(zip(spread, range(len(spread))))
                rows, sources, counts = (np.concatenate(parts) for parts in zip(*(
                    (np.fromiter(map(place.__getitem__, used), np.int64, len(used)), np.full(len(used), source), np.fromiter(used.values(), np.int64, len(used)))
                    for source, used in uses[lang].items())))
                yield _stripes(pa.array([lang] * len(spread), pa.string()), pa.array(spread, pa.binary()),
                               np.fromiter(spread.values(), np.int64, len(spread)), _summed(rows, sources, counts, len(spread)))
            documents.clear()
            uses.clear()

        held = 0
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
                terms = text.as_py().translate(_LETTERS).split()
                spread, used = documents[lang], uses[lang][numbers[lang, source]]
                held -= len(spread) + len(used)
                spread.update(set(terms))
                used.update(terms)
                held += len(spread) + len(used)
                if held > HELD:
                    yield from handed_on()
                    held = 0
        yield from handed_on()

    return docs.select("lang", "source", "text").mapInArrow(run, STRIPE)


def merge_stripes(stripes: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """One stripe per language and term, for the terms in at least `min_documents` documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
            done, rest = _merged(table.to_batches()[0])
            yield kept(done)
        if rest is not None:
            yield kept(rest)

    def kept(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pc.greater_equal(batch.column("documents"), min_documents))

    return stripes.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(run, STRIPE)


def _merged(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch | None]:
    """Merged stripes of sorted rows, and apart from them the last one, which later rows may add to."""
    if not len(batch):
        return batch, None
    lang, term = batch.column("lang"), batch.column("term")
    fresh = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(term[1:], term[:-1])).to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.concatenate([[True], fresh]))
    row = np.concatenate([[0], np.cumsum(fresh)])
    sources, counts = batch.column("sources"), batch.column("counts")
    sizes = pc.list_value_length(sources).to_numpy()
    cells = _summed(np.repeat(row, sizes), sources.flatten().to_numpy(), counts.flatten().to_numpy(), len(first))
    merged = _stripes(lang.take(pa.array(first)), term.take(pa.array(first)), np.add.reduceat(batch.column("documents").to_numpy(), first), cells)
    return merged.slice(0, len(merged) - 1), merged.slice(len(merged) - 1)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * counts / totals), digit group by digit group, so that no product overflows."""
    whole, rest = np.zeros_like(counts), counts
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + digits
    return whole + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def source_divergences(docs: DataFrame) -> DataFrame:
    """lang, source, part, item, value and rank, for each source of each language.

    Part `pair`: every other source of the language, and the divergence from it summed
    over all the language's common terms. Part `term`: the `TOP_TERMS` terms that the
    source uses more than its language does, with their divergence. Ranks go by value
    from the highest, then by item. A common term is in `MIN_DOCUMENTS` documents of the
    language. Null lang, source and text count as empty, and a source without terms is
    reported like others. Repeated rows count as documents each.

    The names of all sources are collected: there are far fewer than rows of part `pair`,
    which has one for every two sources of a language.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    groups = docs.select("lang", "source").distinct()
    names: dict[str, list[str]] = defaultdict(list)
    for lang, source in sorted(map(tuple, groups.collect())):
        names[lang].append(source)
    numbers = {(lang, source): i for lang, sources in names.items() for i, source in enumerate(sources)}
    common = stored(merge_stripes(fold_documents(docs, numbers)), "stripes")

    terms = {r["lang"]: r["terms"] for r in common.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")).collect()}
    sums = {lang: np.zeros(len(sources), np.int64) for lang, sources in names.items()}
    cells = common.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("cell"))
    for r in cells.groupBy("lang", "cell.sources").agg(F.sum("cell.counts").alias("uses")).collect():
        sums[r["lang"]][r["sources"]] = r["uses"]
    totals = {lang: np.append(n, n.sum()) + 2 * terms.get(lang, 0) for lang, n in sums.items()}
    known = spark.sparkContext.broadcast((dict(names), totals))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, totals = known.value
        pairs = {}
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                size = len(names[lang])
                pair = pairs.setdefault(lang, np.zeros((size, size), np.int64))
                step = max(CELLS // (size + 1), 1)
                for a in range(0, len(own), step):
                    yield from term_rows(lang, own.slice(a, step), names[lang], totals[lang], pair)
        for lang, pair in pairs.items():
            for source, values in zip(names[lang], pair):
                yield _rows(lang, source, "pair", pa.array(names[lang], pa.string()), values)

    def term_rows(lang: str, stripes: pa.RecordBatch, sources: list[str], totals: np.ndarray, pair: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Candidates for the top terms; adds the divergences between sources to `pair`."""
        counts = np.zeros((len(sources) + 1, len(stripes)), np.int64)
        held = stripes.column("sources")
        row = np.repeat(np.arange(len(stripes)), pc.list_value_length(held).to_numpy())
        counts[held.flatten().to_numpy(), row] = stripes.column("counts").flatten().to_numpy()
        counts[-1] = counts.sum(axis=0)
        p = shares(counts + 2, totals[:, None])
        for i, source in enumerate(sources):
            between = divergence(p[i], p[i + 1:-1]).sum(axis=1)
            pair[i, i + 1:] += between
            pair[i + 1:, i] += between
            chosen = np.flatnonzero((counts[i] > 0) & (p[i] > p[-1]))
            values = divergence(p[i, chosen], p[-1, chosen])
            if len(values) > TOP_TERMS:
                high = values >= np.partition(values, -TOP_TERMS)[-TOP_TERMS]
                chosen, values = chosen[high], values[high]
            yield _rows(lang, source, "term", stripes.column("term").take(pa.array(chosen)).cast(pa.string()), values)

    found = common.mapInArrow(run, "lang string, source string, part string, item string, value long")
    # Languages without common terms have no stripes, but their sources are compared all the same.
    others = groups.join(groups.withColumnRenamed("source", "item"), "lang").where(F.col("source") != F.col("item"))
    zeros = others.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    pairs = found.where((F.col("part") == "pair") & (F.col("source") != F.col("item"))).unionByName(zeros)
    pairs = pairs.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    best = found.where(F.col("part") == "term").withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS)
    return pairs.withColumn("rank", rank).unionByName(best)


def _rows(lang: str, source: str, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
    same = [pa.array([text] * len(items), pa.string()) for text in (lang, source, part)]
    return pa.RecordBatch.from_arrays([*same, items, pa.array(values, pa.int64())], names=["lang", "source", "part", "item", "value"])
