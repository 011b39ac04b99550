"""Licence texts and notices, found by the digest of their canonical form.

Case, punctuation, white space, copyright lines and spellings that mean the same
are taken out before hashing, so one digest stands for all usual copies of a text.
The whole document, each of its blocks between empty lines and each of its lines
are such texts; their digests are hash-joined to the known ones. A longer licence
amid other text, such as code, is found when all of its blocks occur in the document.
"""

from __future__ import annotations

import re
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpulse.llm.batches import texts_of
from riskpulse.llm.license_blocks import BLOCKS
from riskpulse.llm.license_digests import DIGESTS, NOTICES

#: (pattern, replacement), in the order in which they apply to lower-cased text
STEPS = (
    (r"(?m)^[^a-z0-9\n]*(?:copyright\b|\(c\)|©)[^\n]*$", " "),
    (r"(?m)^[^a-z0-9\n]*all rights reserved[^a-z0-9\n]*$", " "),
    (r"https?://", " "),
    (r"[^a-z0-9]+", " "),
    (r"\blicence", "license"),
    (r"\bsub license", "sublicense"),
    (r"\bnon commercial", "noncommercial"),
    (r"\bmerchantibility", "merchantability"),
    (r"\bfavour", "favor"),
    (r"\borganisation", "organization"),
    (r"\bper cent\b", "percent"),
    (r"\bversion ([0-9])", "v$1"),
    (r"\bv ?([0-9]+) 0\b", "v$1"),
)


def canonical(text: Column) -> Column:
    out = F.lower(text)
    for pattern, new in STEPS:
        out = F.regexp_replace(out, pattern, new)
    return F.trim(out)


def digest(text: str) -> str:
    """Digest of one text's canonical form, as `canonical` and sha2 give it."""
    text = text.lower()
    for pattern, new in STEPS:
        text = re.sub(pattern, new.replace("$", "\\"), text, flags=re.ASCII)
    return sha256(text.strip(" ").encode()).hexdigest()


def _unit(kind: str, part: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), part.alias("part"))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, licenses (sorted distinct names, empty if none) and whole (the document is nothing but a known text).

    Null and empty texts have no licence.
    """
    texts = [(name, set(blocks.split())) for name, blocks in BLOCKS]
    known = docs.sparkSession.createDataFrame(
        [*((d, name, None, None) for d, name in ({digest(t): name for t, name in NOTICES.items()} | DIGESTS).items()),
         *((d, name, i, len(blocks)) for i, (name, blocks) in enumerate(texts) for d in blocks)],
        "digest string, license string, known_text int, blocks int")
    # A text whose blocks all stand in a longer licence too is not found besides that one.
    longer = F.array(*[F.array(*[F.lit(j) for j, (_, more) in enumerate(texts) if blocks < more]).cast("array<int>") for _, blocks in texts])
    rows = texts_of(docs, id_col, text_col).withColumn("row_key", F.xxhash64("doc_id", "text"))
    parts = F.array_distinct(F.concat(F.split("text", r"\n[ \t\r]*\n"), F.split("text", "\n")))
    # Only parts that name a licence or grant permission can be a known text; the others need no digest.
    telling = F.filter(parts, lambda p: p.rlike("(?i)licen[cs]e|permi|redistribut|public domain"))
    blocks = F.filter(F.split("text", r"\n[^A-Za-z0-9\n]*\n"), lambda p: F.length(p) > 10)
    units = rows.where(F.col("text").rlike("(?i)licen[cs]e|permi|redistribut|public domain")).select("row_key", F.explode(F.concat(
        F.array(_unit("whole", F.col("text"))), F.transform(telling, lambda p: _unit("part", p)), F.transform(blocks, lambda p: _unit("block", p)))).alias("unit"))
    full = F.sha2(canonical(F.col("unit.part")), 256)
    hashed = units.select("row_key", (F.col("unit.kind") == "whole").alias("whole"), F.when(F.col("unit.kind") == "block", F.substring(full, 1, 16)).otherwise(full).alias("digest"))
    matched = (hashed.join(F.broadcast(known), "digest").groupBy("row_key", "license", "known_text", "blocks")
               .agg(F.size(F.collect_set("digest")).alias("n"), F.max("whole").alias("whole")).where(F.col("blocks").isNull() | (F.col("n") == F.col("blocks"))))
    found = (matched.groupBy("row_key").agg(F.collect_set(F.struct("license", "known_text")).alias("all"), F.collect_set("known_text").alias("texts"), F.max("whole").alias("whole"))
             .select("row_key", "whole", F.array_sort(F.array_distinct(F.transform(F.filter("all", lambda x: x["known_text"].isNull() | ~F.arrays_overlap(
                 F.get(longer, x["known_text"]), F.col("texts"))), lambda x: x["license"]))).alias("licenses")))
    return (rows.select("doc_id", "row_key").join(found, "row_key", "left")
            .select("doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"), F.coalesce("whole", F.lit(False)).alias("whole")))
