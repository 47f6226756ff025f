"""The corpus jobs over a folder of tables, each a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm import (
    decontamination,
    divergence,
    embeddings,
    language_id,
    language_model,
    packing,
    quality,
    secrets,
    sharding,
    simhash,
    surrogates,
    url_filter,
)
from freightlens.llm.frames import read_table


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    return quality.quality_report(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items they come from."""
    return decontamination.contamination_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, access keys, private keys and signed tokens in every document, with their places."""
    return secrets.secret_report(read_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a language model of those that are not held out."""
    return language_model.perplexity_report(read_table(spark, root, "documents"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of nearly equal bytes that keep equal texts together, with each document's place."""
    placed = sharding.shard_documents(read_table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages may be used, by url rules and by the links between hosts."""
    return url_filter.judge_pages(read_table(spark, root, "pages"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding among those with its label."""
    return embeddings.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def documents_with_surrogates(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Every document with its personal data replaced; without a key, a new one is drawn and forgotten."""
    return surrogates.with_surrogates(read_table(spark, root, "documents"), key or os.urandom(32))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ from each other, and the terms that set them apart."""
    return divergence.divergence_audit(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    return language_id.language_report(read_table(spark, root, "documents"))
