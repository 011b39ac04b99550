"""Url filtering by rules, and by a tree of path templates where no rule fits.

Each host has a tree of path prefixes. A segment that few of the host's pages share,
in a place where they show many different ones, is variable and becomes a wildcard.
Pages that a rule judges are the labelled examples. Sibling branches with labels of their
own are merged where their shares of blocked pages do not differ significantly from their
parent's. A template's purity is the blocked share of its labelled pages, smoothed from the
root of the tree down. A template is rejected for labels in its own branch or one merged
with it; pages without labelled relatives are allowed.

All of it is DataFrame expressions. Counts are reduced before any shuffle, and joins back
to the pages spread busy hosts and templates over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpulse.llm.batches import stored
from riskpulse.operators.joins import join_per_key

#: (verdict, host and path prefix)
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
SMOOTHING = 5.0
REJECT_FROM = 0.9
SIMILAR_Z = 2.0
#: In a place with at least so many different segments, only those in at least this share of pages are kept.
MANY_SEGMENTS, KEPT_SHARE = 10, 0.01

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTS = r"(?s)^.*?://([^/?#]*+)([^?#]*+)"


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, in ASCII lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1), _UPPER, _UPPER.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def with_templates(pages: DataFrame) -> DataFrame:
    """`pages` (host, path) with `template`: the segments of the path, variable ones as `*`."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    placed = F.transform(segments, lambda s, i: F.concat(i.cast("string"), F.lit("/"), s))
    pages = pages.withColumn("placed", placed)
    counts = (pages.select("host", F.explode("placed").alias("segment")).groupBy("host", "segment").agg(F.count(F.lit(1)).alias("pages"))
              .withColumn("place", F.substring_index("segment", "/", 1)))
    places = counts.groupBy("host", "place").agg(F.sum("pages").alias("all"), F.count(F.lit(1)).alias("different"))
    # At most 1 / KEPT_SHARE segments of a place are kept, so a host's list is short.
    kept = (F.col("different") < MANY_SEGMENTS) | (F.col("pages") >= KEPT_SHARE * F.col("all"))
    common = join_per_key(counts, places, ["host", "place"], "different", "inner").where(kept)
    fixed = common.groupBy("host").agg(F.collect_list("segment").alias("fixed"))
    hosts = pages.groupBy("host").agg(F.count(F.lit(1)).alias("host_pages")).join(fixed, "host", "left")
    joined = join_per_key(pages, hosts, ["host"], "host_pages")
    template = F.transform("placed", lambda s: F.when(F.array_contains("fixed", s), F.regexp_extract(s, "(?s)^[0-9]+/(.*)$", 1)).otherwise("*"))
    return joined.withColumn("template", template).drop("placed", "fixed", "host_pages")


def judge_templates(pages: DataFrame) -> DataFrame:
    """(host, template, pages, purity) for each template, from pages with host, template and verdict (null: unlabelled).

    The purity is null where neither the template's branch nor one merged with it has labels.
    """
    leaves = stored(pages.groupBy("host", "template").agg(
        F.count(F.lit(1)).alias("pages"), F.count("verdict").alias("labelled"),
        F.count(F.when(F.col("verdict") == "block", 1)).alias("blocked")), "templates")
    prefixes = F.transform(F.sequence(F.lit(0), F.size("template")), lambda k: F.slice("template", 1, k))
    paths = leaves.select("host", "template", F.explode(prefixes).alias("prefix"), "labelled", "blocked")
    nodes = (paths.groupBy("host", "prefix").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
             .withColumn("parent", F.when(F.size("prefix") > 0, F.slice("prefix", 1, F.size("prefix") - 1))))
    above = nodes.select("host", F.col("prefix").alias("parent"), (F.col("blocked") / F.greatest("labelled", F.lit(1))).alias("share"))
    expected = F.col("labelled") * F.col("share")
    alike = F.abs(F.col("blocked") - expected) <= SIMILAR_Z * F.sqrt(expected * (1 - F.col("share"))) + 0.5
    branches = nodes.join(above, ["host", "parent"]).withColumn("alike", alike & (F.col("labelled") > 0))
    merged = branches.where("alike").groupBy("host", "parent").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    counts = (branches.join(merged, ["host", "parent"], "left").select(
        "host", "prefix", F.when(F.col("alike"), F.col("all_labelled")).otherwise(F.col("labelled")).alias("labelled"),
        F.when(F.col("alike"), F.col("all_blocked")).otherwise(F.col("blocked")).alias("blocked"))
        .unionByName(nodes.where(F.size("prefix") == 0).select("host", "prefix", "labelled", "blocked")))
    steps = F.array_sort(F.collect_list(F.struct(F.size("prefix").alias("depth"), "labelled", "blocked")))
    down = F.aggregate("steps", F.lit(0.5), lambda p, node: (node["blocked"] + SMOOTHING * p) / (node["labelled"] + SMOOTHING))
    judged = paths.select("host", "template", "prefix").join(counts, ["host", "prefix"]).groupBy("host", "template").agg(steps.alias("steps"))
    purity = F.when(F.element_at("steps", -1)["labelled"] > 0, down).alias("purity")
    return judged.select("host", "template", purity).join(leaves.select("host", "template", "pages"), ["host", "template"])


def filter_urls(pages: DataFrame, rules=RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict and the template's purity (null where a rule decides).

    Null urls and those without `://` have an empty host and path, and are allowed as no
    rule or label is about them. Repeated rows are judged alike and all counted.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    parsed = with_templates(parsed.select("*", rule.alias("rule"), verdict.alias("verdict")))
    decided = F.coalesce("verdict", F.when(F.col("purity") >= REJECT_FROM, "block").otherwise("allow"))
    return (join_per_key(parsed, judge_templates(parsed), ["host", "template"], "pages")
            .select("page_id", "host", "path", "rule", decided.alias("verdict"), F.when(F.col("rule").isNull(), F.col("purity")).alias("purity")))
