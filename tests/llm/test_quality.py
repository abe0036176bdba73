"""Test the quality classifier on held-out labels, and the rules against SQL and synthetic text."""

import math

import numpy as np
import pytest

from starlens.llm.quality_classifier import (
    RuleEnsemble,
    drop_low_quality,
    fit_rule_ensemble,
    score_quality,
    with_text_statistics,
    extract_tree_rules,
)
from starlens.llm.quality_rules import (
    jensen_shannon_distance,
    evaluate_quality,
    fit_language_profiles,
)
from starlens.llm.queries import quality_scores, quality_verdicts, read_table
from starlens.llm.queries_sql import BASE_QUALITY_MEASURES_SQL
from starlens.session import create_local_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    COMMON_WORDS,
    EDGE_CASE_ROWS,
    collect_and_check_columns,
    documents,
    generate_text,
    sql_rows,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def recall(rows, label: int) -> float:
    return np.mean(
        [predicted == label for predicted, true_label in rows if true_label == label]
    )


def test_classifier_has_high_recall_for_both_classes_on_held_out_data(spark, sample):
    scored_df = quality_scores(spark, sample).join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    held_out = scored_df.filter("held_out").select("predicted", "quality").collect()
    assert len(held_out) > 50
    assert recall(held_out, 1) > 0.97 and recall(held_out, 0) > 0.85


def test_lasso_selects_few_rules_and_ignores_invalid_labels(spark):
    rows = [
        (n, generate_text(n).upper() if n % 4 == 0 else generate_text(n))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(120)] * 2 + [
        (None, 1),
        (121, None),
        (122, 7),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    model = fit_rule_ensemble(
        docs_df, create_local_df(spark, labels, "doc_id long, quality int"), 100
    )
    assert 0 < len(model.weights) < 10 and "capitals" in str(model)
    held_out_df = score_quality(docs_df, model).filter("doc_id BETWEEN 120 AND 199")
    assert (
        recall(
            [(row.predicted, int(row.doc_id % 4 > 0)) for row in held_out_df.collect()],
            1,
        )
        > 0.95
    )


def test_single_class_labels_fit_intercept_only_model(spark):
    labels_df = create_local_df(
        spark, [(9004, 1), (9007, 1), (1, 0)], "doc_id long, quality int"
    )
    assert fit_rule_ensemble(
        documents(spark, EDGE_CASE_ROWS), labels_df
    ) == RuleEnsemble(math.log(3), {})


def test_extracts_one_rule_per_tree_node():
    tree = """  If (feature 0 <= 2.5)
   If (feature 0 <= 1.0E-4)
    Predict: 0.0
   Else (feature 0 > 1.0E-4)
    Predict: 1.0
  Else (feature 0 > 2.5)
   If (feature 1 <= 9.0)"""
    assert list(extract_tree_rules(tree)) == [
        (("log_words", -math.inf, 2.5),),
        (("log_words", -math.inf, 1e-4),),
        (("log_words", 1e-4, 2.5),),
        (("log_words", 2.5, math.inf),),
        (("log_words", 2.5, math.inf), ("word_length", -math.inf, 9.0)),
    ]


def test_text_statistics_match_hand_computed_values(spark):
    actual = (
        with_text_statistics(documents(spark, [(1, "Go go go!\n#1 ok.\n#1 ok.")]), "s")
        .first()
        .s
    )
    expected = [
        math.log(8),
        23 / 7,
        7 / 3,
        5 / 7,
        2 / 3,
        0,
        1 / 23,
        2 / 23,
        2 / 7,
        1 / 7,
        2 / 7,
    ]
    assert list(actual) == pytest.approx(expected)


def test_compiled_rules_score_edge_cases_without_python_udfs(spark, capsys):
    model = RuleEnsemble(
        -1.0, {(("log_words", 2.0, math.inf), ("symbols", -math.inf, 0.5)): 3.0}
    )
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scores = {
        row.doc_id: row.score
        for row in collect_and_check_columns(score_quality(docs_df, model))
    }
    expected = [0, 0, 0, 1 / (1 + math.e), 1 / (1 + math.e), 1 / (1 + math.exp(-2))]
    assert [scores[doc_id] for doc_id in range(9001, 9007)] == pytest.approx(expected)
    filtered_df = drop_low_quality(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and len(collect_and_check_columns(filtered_df)) == 9
    )
    filtered_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_base_measures_match_sql_on_edge_cases(spark):
    rows = [
        (1, "a b c d e x a b c d e " + generate_text(1, 40)),
        (2, "a b c d e"),
        (3, "a a a a a a"),
        (4, "one\n\n \n \none\none \none\r\n<b>#|é</b>"),
        (5, "p q r s t p q r s t " + generate_text(5, 40)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows)
    evaluated_df = evaluate_quality(docs_df, [])
    assert_rows_equal(
        evaluated_df.select(BASE_COLUMNS),
        sql_rows(BASE_QUALITY_MEASURES_SQL, documents=docs_df),
    )
    assert all(
        row.kept != row.base_failed for row in collect_and_check_columns(evaluated_df)
    )


def test_divergence_rejects_long_low_quality_texts_and_keeps_short_ones(spark):
    corpus = [(n, generate_text(n), "aa") for n in range(60)]
    corpus += [
        (n, generate_text(n).replace(" the ", " der ").replace(" of ", " von "), None)
        for n in range(60)
    ]
    profiles = fit_language_profiles(
        create_local_df(spark, corpus, "doc_id long, text string, lang string"), 8
    )
    assert {p.language: set(p.words) for p in profiles}["aa"] == set(COMMON_WORDS)

    keywords = [
        word
        for word in generate_text(100, 900).split()
        if word.lower().strip(".") not in COMMON_WORDS
    ]
    expected = {
        generate_text(101, 500): (True, "aa"),
        corpus[-1][1]: (True, ""),
        generate_text(102).upper(): (False, "aa"),
        generate_text(103).replace(" ", " ### "): (False, "aa"),
    }
    keyword_texts = [" ".join(keywords[:15]).upper(), " ".join(keywords)]
    docs_df = documents(spark, enumerate([*expected, *keyword_texts]))
    evaluated_rows = evaluate_quality(docs_df, profiles).collect()
    actual = {row.text: (row.kept, row.reference_lang) for row in evaluated_rows}
    assert [actual.pop(text)[0] for text in keyword_texts] == [True, False]
    assert actual == expected


def test_fits_profiles_for_all_languages_including_the_smallest(spark):
    # Each synthetic language has its own twelve-word vocabulary.
    def generate_language_text(language_id: int) -> str:
        word_ids = np.random.default_rng(language_id).integers(
            12, size=400 - language_id
        )
        return " ".join(f"w{language_id:03}x{word_id:02}" for word_id in word_ids)

    rows = [(n, generate_language_text(n), f"l{n}") for n in range(300)]
    docs_df = create_local_df(
        spark, rows, "doc_id long, text string, lang string"
    ).coalesce(2)
    profiles = fit_language_profiles(docs_df)
    evaluated_df = evaluate_quality(docs_df.drop("lang"), profiles).select(
        "doc_id", "reference_lang", "kept"
    )
    assert sorted(evaluated_df.collect()) == [(n, lang, True) for n, _, lang in rows]
    assert [profile.language for profile in profiles] == [lang for *_, lang in rows]


def test_quality_rules_match_sql_and_labels_on_sample(spark, sample):
    evaluated_df = quality_verdicts(spark, sample)
    expected = sql_rows(
        BASE_QUALITY_MEASURES_SQL, documents=read_table(spark, sample, "documents")
    )
    assert_rows_equal(evaluated_df.select(BASE_COLUMNS), expected)
    labelled_df = evaluated_df.join(read_table(spark, sample, "labels"), "doc_id")
    rows = labelled_df.select("kept", "quality").collect()
    assert recall(rows, 1) > 0.95 and recall(rows, 0) > 0.9


def test_jensen_shannon_distance_for_equal_disjoint_and_overlapping_distributions():
    distances = jensen_shannon_distance(
        np.array([[4, 0], [0, 9], [1, 1]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, 0.557923])
