"""Tests for detecting verbatim and modified benchmark items in documents. All items are synthetic."""

from starlens.llm.decontamination import drop_contaminated, flag_contamination
from starlens.llm.queries import benchmark_contamination, read_table
from starlens.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_columns,
    documents,
    generate_text,
)

WALK_TEMPLATE = "{0} walks {2} {4} while {1} walks {3} {4}. How much further than {1} does {0} walk?"
CAKES_TEMPLATE = "A baker sells {0} cakes in the morning and {1} pies in the evening. How many are sold in all?"
QUESTION = WALK_TEMPLATE.format("Tom", "Mary", 12, 5, "miles")
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, CAKES_TEMPLATE.format(3, 3)),
    (3, generate_text(3, 60)),
    (4, "which planet has most moons"),
    (5, "yes"),
    (6, None),
    (7, "3 14 15 92 65 35 89 79 32 38"),
    (None, generate_text(8, 20)),
]

# Each case is (embedded text, expected `item_ids`, expected `reparameterised` flag).
CASES = [
    (QUESTION, [1], False),
    (QUESTION.upper().replace(" ", "!!\n"), [1], False),
    (QUESTION.lower(), [1], False),
    (WALK_TEMPLATE.format("Priya", "Zoë", "3.5", "seven", "km"), [1], True),
    (
        WALK_TEMPLATE.format("Mary Ann", "Jean-Luc", "two hundred", "forty-one", "km"),
        [1],
        True,
    ),
    (
        WALK_TEMPLATE.format("Mary Ann", "Mary Ann", "two hundred", "forty-one", "km"),
        [],
        False,
    ),
    (WALK_TEMPLATE.format("Tom", "Mary", 12, "20-5", "miles"), [1], True),
    ("Exercise " + WALK_TEMPLATE.format("Priya", "Zoë", 3, 7, "km"), [1], True),
    ("Exercise " + QUESTION, [1], False),
    (
        WALK_TEMPLATE.format("Al", "Bo", 1, 2, "feet")
        + " "
        + WALK_TEMPLATE.format("Bo", "Cy", 3, 4, "km"),
        [1],
        True,
    ),
    (
        "Ann walks 3 km while Bob walks 7 km. How much further than Carl does Dora walk?",
        [],
        False,
    ),
    (WALK_TEMPLATE.format("Ann", "Ann", 3, 7, "km"), [], False),
    (
        "Ann walks 3 km while Bob walks 7 hours. How much further than Bob does Ann walk?",
        [],
        False,
    ),
    (CAKES_TEMPLATE.format(8, "1,200"), [2], True),
    (" ".join(generate_text(3, 60).split()[20:35]), [3], False),
    (" ".join(generate_text(3, 60).split()[21:30]), [], False),
    (generate_text(3, 60).replace(". ", ". inserted ") + " " + QUESTION, [1, 3], False),
    ("Which planet has most moons?", [4], False),
    ("yes", [], False),
    ("3 14 15 92 65 35 89 79 32 38", [7], False),
    ("1 2 3 4 5 6 7 8 9 10 11 12", [], False),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_local_df(spark, items, "item_id long, text string").coalesce(2)


def test_flags_modified_items_without_false_positives(spark, no_broadcasts):
    rows = [
        (n, f"{generate_text(n + 50)} {case[0]} {generate_text(n + 99)}")
        for n, case in enumerate(CASES)
    ]
    docs_df = documents(spark, [*rows, rows[0], *EDGE_CASE_ROWS])
    flagged_rows = collect_and_check_columns(
        flag_contamination(docs_df, benchmark(spark))
    )
    assert len(flagged_rows) == docs_df.count()
    expected = {n: case[1:] for n, case in enumerate(CASES)}
    for row in flagged_rows:
        actual = row.item_ids, row.reparameterised
        assert actual == expected.get(row.doc_id, ([], False)), row.doc_id
        assert row.contaminated == bool(row.item_ids) == (row.coverage > 0)


def test_items_with_many_parameters_match_with_full_coverage(spark):
    race_template = (
        "{} runs {} km in {} minutes. {} runs {} km in {} minutes. Who is faster?"
    )
    money_template = "{} has ${}. {} has ${}. {} has ${}. {} has ${}."

    def format_numbers(start: int) -> str:
        return ", ".join(map(str, range(start, start + 300)))

    items = [
        (1, race_template.format("Tom", 5, 30, "Mary", 8, 50)),
        (2, money_template.format("Tom", 20, "Mary", 35, "Sam", 4, "Eve", 9)),
        (3, f"sort these {format_numbers(0)} by size"),
    ]
    contaminated = {
        race_template.format("Ann", 7, 40, "Bob", 9, 60): 1,
        money_template.format("Ann", 1, "Bob", 2, "Cy", 3, "Di", 5): 2,
        f"sort these {format_numbers(500)} by size": 3,
    }
    near_misses = [
        race_template.format("Ann", 7, 40, "Ann", 9, 60),
        race_template.format("Ann", 7, 40, "Bob", 9, 60).replace("km", "miles", 1),
        race_template.format("Ann", 7, 40, "Bob", 9, 60).replace("runs", "swims"),
        "Ann has $1. Bob has $2. Cy has $3. Di owes $5.",
        f"sort these {format_numbers(500)} by colour",
    ]
    texts = [
        f"{generate_text(n)} {text} {generate_text(n + 99)}"
        for n, text in enumerate([*contaminated, *near_misses])
    ]
    docs_df = documents(spark, enumerate(texts))
    flagged_rows = (
        flag_contamination(docs_df, benchmark(spark, items)).orderBy("doc_id").collect()
    )
    expected = [([n], 1.0, True) for n in contaminated.values()] + [
        ([], 0.0, False)
    ] * len(near_misses)
    assert [
        (row.item_ids, row.coverage, row.reparameterised) for row in flagged_rows
    ] == expected
    clean_df = drop_contaminated(docs_df, benchmark(spark, items))
    assert {row.text for row in clean_df.collect()} == set(texts[len(contaminated) :])


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(spark):
    rows = [
        (1, QUESTION),
        (1, "clean"),
        (None, generate_text(8, 20)),
        (None, "also clean"),
        (2, None),
    ]
    docs_df = documents(spark, rows)
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.columns == docs_df.columns
    assert {row.text for row in collect_and_check_columns(clean_df)} == {
        "clean",
        "also clean",
        None,
    }
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == len(rows)


def test_contamination_matches_substring_search_on_sample(spark, sample):
    def normalise(text: str) -> str:
        return "".join(filter(str.isalpha, text.casefold()))

    items = [
        (n, normalise(text))
        for n, text in read_table(spark, sample, "benchmark").collect()
    ]
    texts = {
        r.doc_id: normalise(r.text)
        for r in read_table(spark, sample, "documents").collect()
    }
    expected = {
        doc_id: [n for n, item in items if item in text]
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    actual_df = benchmark_contamination(spark, sample).select("doc_id", "item_ids")
    assert dict(actual_df.collect()) == expected
