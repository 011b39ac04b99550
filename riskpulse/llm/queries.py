"""Corpus jobs over the tables of a data folder; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpulse.config import run_folder
from riskpulse.llm import (fingerprints, licenses, near_duplicates, packing, piece_tokens, pseudo_likelihood, secret_scan,
                           source_divergence, token_archive, top_k, toxicity, url_filter)
from riskpulse.llm.batches import read_documents


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the fixed patterns, a digest of their spans, and all spans."""
    found = secret_scan.find_secrets(read_documents(spark, data_dir))
    base = F.filter("spans", lambda s: s["kind"] != "random")
    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_text(base), 256).alias("base_sha256"),
                        secret_scan.span_text(F.col("spans")).alias("spans"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, named by the smallest doc_id in it."""
    return near_duplicates.duplicate_classes(read_documents(spark, data_dir)).select("doc_id", "class_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return packing.pack_documents(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled rows that are not held out."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", "predicted")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded into subword pieces and decoded again: number of ids, and digests of ids and text."""
    decoded = piece_tokens.decode_documents(piece_tokens.encode_documents(read_documents(spark, data_dir)))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url judged by the rules, or else by its host's path templates."""
    return url_filter.filter_urls(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document, one of its blocks or one of its lines states."""
    found = licenses.find_licenses(read_documents(spark, data_dir))
    return found.select("doc_id", F.array_join("licenses", ",").alias("licenses"), F.size("licenses").cast("long").alias("n_licenses"), "whole")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others, in 64ths."""
    rows = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet").where(top_k.usable(F.col("embedding")))
    vectors = rows.select("vec_id", top_k.quantized(F.col("embedding")).alias("vector"))
    return top_k.top_inner_products(vectors, F.col("vec_id") % 20 == 0)


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and their likeness to each other and to the next document's."""
    return fingerprints.fingerprint_edits(read_documents(spark, data_dir))


def likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pseudo-log-likelihood of every document under a network trained on all of them."""
    return pseudo_likelihood.score_documents(read_documents(spark, data_dir))


def archived_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum in a compressed archive of all documents' token ids, read back from it."""
    path = run_folder(spark, "token-archive")
    token_archive.write_archive(read_documents(spark, data_dir), path)
    return token_archive.read_archive(spark, path, with_ids=False)


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of every source lies from other sources and from its language, and its most telling terms."""
    return source_divergence.source_divergences(read_documents(spark, data_dir))
