"""Test that every operator returns the same rows despite task retries and column name collisions."""

import pytest
from pyspark import TaskContext

from starlens.llm.__main__ import main
from starlens.llm.decontamination import flag_contamination
from starlens.llm.pii import replace_entities
from starlens.llm.quality_classifier import RuleEnsemble, score_quality
from starlens.llm.quality_rules import evaluate_quality, fit_language_profiles
from starlens.llm.sentence_pieces import SentencePieceTokenizer
from starlens.llm.sharding import assign_shards, content_key, record_size
from starlens.llm.simhash import near_duplicate_groups
from starlens.llm.substring_dedup import remove_repeats
from starlens.session import create_local_df, run_concurrently
from tests.llm.corpora import generate_text

# The IP address is synthetic.
ROWS = [
    (1, generate_text(1)),
    (2, generate_text(1)),
    (3, f"{generate_text(3)} 192.0.2.17"),
    (4, None),
    (None, ""),
]

OPERATORS = {
    "surrogates": lambda df: replace_entities(df, "key"),
    "classifier": lambda df: score_quality(df, RuleEnsemble(1.0, {})),
    "near duplicates": near_duplicate_groups,
    "contamination": lambda df: flag_contamination(
        df, df.filter("doc_id = 1").withColumnRenamed("doc_id", "item_id")
    ),
    "divergence": lambda df: evaluate_quality(df, fit_language_profiles(df)),
    "repeats": remove_repeats,
    "pieces": lambda df: SentencePieceTokenizer(df.sparkSession).encode(df),
    "shards": lambda df: assign_shards(
        df, 2, content_key(df.text), record_size(df.text)
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_output_is_unaffected_by_task_retries_and_column_collisions(spark, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    docs_df = create_local_df(spark, ROWS, "doc_id long, text string").coalesce(1)
    baseline_df = OPERATORS[name](docs_df)
    added_columns = [
        column for column in baseline_df.columns if column not in docs_df.columns
    ]
    flaky_df = docs_df.mapInArrow(fail_first_attempt, docs_df.schema)
    conflicting_df = flaky_df.selectExpr(
        "*", *(f"'stale' AS {column}" for column in added_columns)
    )
    expected, actual = run_concurrently(
        spark,
        baseline_df.collect,
        lambda: OPERATORS[name](conflicting_df).select(baseline_df.columns).collect(),
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_cli_runs_job_and_writes_output(spark, small_sample, tmp_path):
    main(["page_texts", small_sample, f"{tmp_path}/texts"])
    assert spark.read.parquet(f"{tmp_path}/texts").filter("n_chars > 0").count() > 0
