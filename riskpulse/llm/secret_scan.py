"""Secrets in text: fixed patterns, and strings that a battery of randomness tests finds random.

The patterns find assigned passwords and tokens, cloud access keys and long hex
strings. Other keys have no fixed form but are random. Every unbroken string of
at least `LEAST_LENGTH` characters that holds letters and digits is tested
against its own encoding's alphabet (hex, base32 or base64):

* chi-squared: are all symbols equally frequent?
* runs: does the string switch between the lower and the upper half of the
  alphabet as often as chance does?
* serial correlation: do neighbouring symbols depend on each other?

Fisher's method combines the three p-values. A random string has a uniform
p-value; identifiers and words have small ones. How well the tests tell them
apart depends on the length, so the cut is set for each encoding and length band
over the whole corpus: the flat part of the band's histogram of p-values gives
the number of random strings, what exceeds it are false discoveries, and the cut
is the lowest p-value above which their share stays within `FALSE_SHARE`. A string
counts once there, however often it is copied; the cut then applies to every copy.
"""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpulse.llm.batches import map_texts, stored, texts_of

KINDS = ("assign", "access", "hex", "random")
LEAST_LENGTH = 20
FALSE_SHARE = 0.05
BINS = 50
#: Strings that every band is taken to have beside its own: random ones at all p-values, others near 0.
PRIOR = np.array([22.0, 12.0] + [2.0] * (BINS - 2))

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")
_STRING = re.compile("[A-Za-z0-9+/_-]{%d,}" % LEAST_LENGTH)
_ALPHABETS = {"hex": "0123456789abcdef", "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
              "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"}


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns, leftmost and without overlap within each kind."""
    found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def encoding_of(string: str) -> str:
    """The smallest alphabet that holds the string; case does not matter for hex, and - and _ stand for + and /."""
    if set(string.lower()) <= set(_ALPHABETS["hex"]) and (string.islower() or string.isupper()):
        return "hex"
    return "base32" if set(string) <= set(_ALPHABETS["base32"]) else "base64"


def randomness(string: str) -> tuple[str, float]:
    """The inferred encoding, and the combined p-value of the three tests (near 0: not random)."""
    encoding = encoding_of(string)
    alphabet = _ALPHABETS[encoding]
    plain = string.lower() if encoding == "hex" else string.replace("-", "+").replace("_", "/")
    codes = np.array([alphabet.index(c) for c in plain], float)
    n, k = len(codes), len(alphabet)
    counts = np.bincount(codes.astype(int), minlength=k)
    chi = float(((counts - n / k) ** 2).sum() * k / n)
    # Wilson and Hilferty's cube root makes a chi-squared value nearly normal.
    cube = ((chi / (k - 1)) ** (1 / 3) - 1 + 2 / (9 * (k - 1))) / math.sqrt(2 / (9 * (k - 1)))
    upper = codes >= k / 2
    runs = 1 + int((upper[1:] != upper[:-1]).sum())
    switch = (runs - 1 - (n - 1) / 2) / math.sqrt((n - 1) / 4)
    centred = codes - (k - 1) / 2
    serial = float((centred[1:] * centred[:-1]).sum()) / ((k * k - 1) / 12 * math.sqrt(n - 1))
    values = [math.erfc(cube / math.sqrt(2)) / 2, math.erfc(abs(switch) / math.sqrt(2)), math.erfc(abs(serial) / math.sqrt(2))]
    half = -sum(math.log(max(p, 1e-300)) for p in values)
    return encoding, math.exp(-half) * (1 + half + half * half / 2)


def length_band(length: int) -> int:
    """Bands that each span a factor of the square root of two."""
    return int(2 * math.log2(length))


def _scan(texts: list[str]) -> dict:
    base, tested = [], []
    for text in texts:
        base.append([{"start": a, "end": b, "kind": kind} for a, b, kind in pattern_spans(text)])
        strings = []
        for m in _STRING.finditer(text):
            if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]):
                encoding, p = randomness(m[0])
                strings.append({"start": m.start(), "end": m.end(), "band": f"{encoding}:{length_band(len(m[0]))}", "p": p,
                                "digest": int.from_bytes(hashlib.blake2b(m[0].encode(), digest_size=8).digest(), "big", signed=True)})
        tested.append(strings)
    return {"base": base, "tested": tested}


def cuts(histogram: dict[str, np.ndarray], false_share: float = FALSE_SHARE) -> dict[str, float]:
    """For each band, the p-value from which strings count as random.

    `histogram` holds the counts of `BINS` equal bins of p-values. `PRIOR` is added to
    each band: it sets the cut of one with few strings and hardly moves that of others.
    """
    out = {}
    for band, counts in histogram.items():
        counts = counts + PRIOR
        per_bin = counts[BINS // 2:].sum() / (BINS - BINS // 2)
        above = np.cumsum(counts[::-1])[::-1]
        expected = per_bin * np.arange(BINS, 0, -1)
        out[band] = float(np.flatnonzero(above - expected <= false_share * above)[0]) / BINS
    return out


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, row_key (a hash of id and text) and spans.

    `spans` is an array of (start, end, kind) in code points, ordered by start and
    then by kind as in `KINDS`; a random string that a pattern already covers is not
    repeated. Null and empty texts have no spans. The texts are read once; the p-values
    of all candidates are kept in shared storage while the cuts are set.
    """
    rows = texts_of(docs, id_col, text_col).withColumn("row_key", F.xxhash64("doc_id", "text"))
    found = stored(map_texts(rows, _scan, "base array<struct<start:int,end:int,kind:string>>, "
                             "tested array<struct<start:int,end:int,band:string,p:double,digest:bigint>>"), "secrets")
    strings = found.select(F.explode("tested").alias("t")).select("t.band", "t.p", "t.digest").distinct()
    bins = strings.groupBy("band", F.least(F.floor(F.col("p") * BINS), F.lit(BINS - 1)).alias("bin")).count().collect()
    histogram: dict[str, np.ndarray] = {}
    for band, place, count in bins:
        histogram.setdefault(band, np.zeros(BINS))[place] = count
    limits = F.create_map(*[F.lit(x) for pair in (cuts(histogram) or {"": 2.0}).items() for x in pair])
    random = F.transform(F.filter("tested", lambda t: (t["p"] >= F.element_at(limits, t["band"]))
                                  & ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))),
                         lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.lit("random").alias("kind")))
    order = F.array(*[F.lit(k) for k in KINDS])
    keyed = F.transform(F.concat("base", random), lambda s: F.struct(
        s["start"], F.array_position(order, s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind")))
    spans = F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.select("doc_id", "row_key", spans.alias("spans"))


def span_text(spans: F.Column) -> F.Column:
    """`kind:start:end` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """`docs` with every secret in `text` replaced by `mask`, and `n_chars` set to the new length where text changed.

    No row goes and other columns stay as they are; overlapping spans are replaced as one.
    """
    key = "_row_key"
    while key in docs.columns:
        key = f"_{key}"
    spans = (find_secrets(docs).where(F.size("spans") > 0)
             .select(F.col("row_key").alias(key), F.col("spans").alias(f"{key}_spans")).dropDuplicates([key]))
    keyed = docs.withColumn(key, F.xxhash64("doc_id", F.coalesce("text", F.lit("")))).join(spans, key, "left")
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    text = F.col("text")
    clean = F.aggregate(f"{key}_spans", start, lambda done, s: F.struct(
        F.when(s["start"] >= done["at"], F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mask)))
        .otherwise(done["text"]).alias("text"), F.greatest(done["at"], s["end"]).alias("at")),
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    changed = F.col(f"{key}_spans").isNotNull()
    out = keyed.withColumn("text", F.when(changed, clean).otherwise(text))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.select(docs.columns)
