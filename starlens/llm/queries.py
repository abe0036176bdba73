"""Queries that run each operator with production settings on a folder of `<table>.parquet`."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, lpad

from starlens.llm.decontamination import flag_contamination
from starlens.llm.html_extraction import fit_token_weights, extract_main_text
from starlens.llm.pii import replace_entities
from starlens.llm.quality_classifier import (
    RuleEnsemble,
    fit_rule_ensemble,
    score_quality,
)
from starlens.llm.quality_rules import evaluate_quality, fit_language_profiles
from starlens.llm.sentence_pieces import SentencePieceTokenizer
from starlens.llm.sharding import assign_shards, content_key, record_size
from starlens.llm.simhash import near_duplicate_groups
from starlens.llm.substring_dedup import remove_repeats
from starlens.llm.url_filter import classify_urls, build_rule_table

NUM_SHARDS = 40
URL_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)

SURROGATE_KEY_SETTING = "spark.starlens.surrogate.secret"
PUBLIC_SURROGATE_KEY = "starlens"

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key, or a public default that is open to dictionary attacks."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so surrogates come from a public key", SURROGATE_KEY_SETTING
        )
    return key or PUBLIC_SURROGATE_KEY


def is_held_out() -> Column:
    """Return whether `doc_id` is in the deterministic 20% evaluation split. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_quality_model(spark: SparkSession, folder: str) -> RuleEnsemble:
    """Train the rule ensemble on the folder's labels, excluding the held-out split."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return fit_rule_ensemble(_read_document_texts(spark, folder), labels)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII in each document with surrogates, and report the replacements."""
    return replace_entities(
        _read_document_texts(spark, folder), get_surrogate_key(spark)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    scored_df = score_quality(
        _read_document_texts(spark, folder), train_quality_model(spark, folder)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and the least id among its near duplicates."""
    groups_df = near_duplicate_groups(_read_document_texts(spark, folder))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return the benchmark items found in each document."""
    benchmark_df = read_table(spark, folder, "benchmark")
    return flag_contamination(_read_document_texts(spark, folder), benchmark_df).drop(
        "text"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document against language profiles fitted on the same corpus."""
    references = fit_language_profiles(read_table(spark, folder, "documents"))
    return evaluate_quality(_read_document_texts(spark, folder), references).drop(
        "text"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, using token weights fitted on pages with article markup."""
    pages_df = read_table(spark, folder, "pages")
    text = extract_main_text("html", fit_token_weights(pages_df)).alias("text")
    return pages_df.select("page_id", "url", text).withColumn(
        "n_chars", length("text").cast("long")
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Return substring deduplication counts per document and a SHA-256 of the remaining bytes."""
    return remove_repeats(_read_document_texts(spark, folder)).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token ids, checked against a second library and by round-tripping."""
    return (
        SentencePieceTokenizer(spark)
        .encode(_read_document_texts(spark, folder))
        .drop("text")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked according to `URL_RULES`."""
    return classify_urls(
        read_table(spark, folder, "pages"), build_rule_table(spark, URL_RULES)
    ).drop("url")


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of `NUM_SHARDS` shards balanced by byte size, with a checksum."""
    text = col("text")
    records_df = _read_document_texts(spark, folder).select(
        "doc_id",
        record_size(text).alias("size"),
        crc32(coalesce(text, lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        content_key(text).alias("key"),
    )
    sharded_df = assign_shards(records_df, NUM_SHARDS, col("key"), col("size")).drop(
        "key"
    )
    return sharded_df.withColumn("grown_shard", lit(None).cast("int"))


def _read_document_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
