"""Prepare an LLM training corpus: filter, deduplicate, decontaminate, pseudonymise and tokenize.

Each stage takes the session, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. All stages except the last preserve their input
columns, including any extra ones. Every stage processes texts without truncation, treats duplicate
rows identically unless documented otherwise, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from starlens.llm.decontamination import drop_contaminated
from starlens.llm.pii import pseudonymise
from starlens.llm.quality_classifier import drop_low_quality
from starlens.llm.queries import train_quality_model, read_table, get_surrogate_key
from starlens.llm.sentence_pieces import SentencePieceTokenizer
from starlens.llm.simhash import drop_near_duplicates
from starlens.session import build_session
from starlens.sources.storage import spill


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the rule ensemble, including those with null or empty text."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the least id among near duplicates, and one of repeated rows."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute `n_chars` if present. No rows are dropped."""
    pseudonymised_df = pseudonymise(docs, get_surrogate_key(spark))
    if "n_chars" not in docs.columns:
        return pseudonymised_df
    return pseudonymised_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with token ids and their validation results. Null text yields no ids."""
    return SentencePieceTokenizer(spark).encode(docs).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii_surrogates", replace_personal_data),
    ("sentencepiece_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to shared storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spill(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder for the encoded documents, as Parquet"
    )
    options = parser.parse_args()
    run(build_session("corpus_pipeline"), options.tables).write.parquet(options.output)
