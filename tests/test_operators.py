"""Check the generic DataFrame operators against brute-force reference implementations."""

import datetime
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from starlens.functions.measures import safe_divide, sum_cents
from starlens.operators import keys, ranking, sequences
from starlens.operators.components import connected_components
from starlens.operators.rows import (
    descending,
    first_per_key,
    join_null_safe,
    last_per_key,
    top_n_per_group,
)
from starlens.session import create_local_df
from tests.comparing import assert_rows_equal

RNG = random.Random(7)

VALUES = {
    "decimal(22,2)": [
        Decimal(RNG.randint(-900, 10 ** RNG.randint(1, 12))) / 100 for _ in range(90)
    ],
    "bigint": [-(2**52), -1, 0, 1, 2**52, 2**52 + 1, *range(10**6, 10**6 + 40)],
    "double": [-1e300, -0.0, 0.0, 5e-324, *(10 + n * 1e-12 for n in range(60))],
}


@pytest.mark.parametrize("kind", VALUES)
def test_descending_rank_matches_brute_force(spark, kind):
    value_pool = VALUES[kind] + [None] * 5 + VALUES[kind][-1:] * 40
    rows = [
        (RNG.choice(["a", "a", "b", None]), RNG.choice(value_pool)) for _ in range(400)
    ]
    counts_df = ranking.build_cumulative_counts(
        create_local_df(spark, rows, f"g string, x {kind}"), "x", ["g"]
    )

    def compute_rank(group, value):
        group_values = [x for g, x in rows if g == group]
        return (
            1
            if value is None
            else 1 + sum(x is None or x > value for x in group_values)
        )

    expected = {(g, x): compute_rank(g, x) for g, x in rows}
    actual = counts_df.select("g", "x", ranking.descending_rank()).collect()
    assert {(g, x): rank for g, x, rank in actual} == expected


@pytest.mark.parametrize("fraction", [0, 0.25, 0.5, 0.9, 1])
def test_percentiles_and_threshold_flags_match_numpy(spark, fraction):
    groups = {n: [RNG.randint(-3, 12) * 250 for _ in range(n)] for n in range(1, 14)}
    rows = [(n, x) for n, values in groups.items() for x in [*values, None]]
    counts_df = ranking.build_cumulative_counts(
        create_local_df(spark, rows, "g int, x bigint"), "x", ["g"]
    )
    quantiles = {
        n: round(float(np.quantile(values, fraction)), 6)
        for n, values in groups.items()
    }

    assert_rows_equal(
        counts_df.groupBy("g").agg(ranking.percentile("x", fraction)), quantiles.items()
    )
    assert_rows_equal(
        counts_df.select("g", "x", ranking.is_at_or_above_percentile(fraction)),
        {(n, x, x is not None and x >= quantiles[n]) for n, x in rows},
    )


def test_with_position_numbers_rows_across_blocks_with_nulls_last(spark):
    sorted_rows = [
        ("B", 1),
        ("B", None),
        ("a", -4),
        ("a", 2),
        ("～", 0),
        ("😀", 0),
        (None, 3),
    ]
    df = create_local_df(
        spark, RNG.sample(sorted_rows, len(sorted_rows)), "block string, n int"
    )
    assert_rows_equal(
        ranking.with_position(df, ["block"], ["n"]),
        [(*row, position, 7) for position, row in enumerate(sorted_rows, start=1)],
    )


@pytest.mark.parametrize(
    ("busy_above", "max_busy_keys"), [(3, 100), (3, 1), (10_000, 100)]
)
def test_with_previous_row_is_independent_of_skewed_key_splitting(
    spark, monkeypatch, busy_above, max_busy_keys
):
    monkeypatch.setattr(sequences, "MAX_BUSY_KEYS", max_busy_keys)
    days = [
        datetime.date(1969, 12, 29) + datetime.timedelta(n)
        for n in (0, 1, 1, 1, 5, 900)
    ]
    ids = [-(2**62), 2**62, *RNG.sample(range(5000), 300)]
    rows = [(RNG.choice([1, 1, 1, 2, 3, n % 60]), RNG.choice(days), n) for n in ids]
    df = create_local_df(spark, rows, "k bigint, day date, id bigint")

    expected = []
    for key in {row[0] for row in rows}:
        ordered_ids = [row[2] for row in sorted(rows) if row[0] == key]
        expected += zip(
            ordered_ids, range(1, len(ordered_ids) + 1), [None, *ordered_ids]
        )
    result_df = sequences.with_previous_row(df, "k", "day", "id", busy_above=busy_above)
    assert_rows_equal(result_df.select("id", "row_no", "previous.id"), expected)


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    chain_edges = [(n, n + 1) for n in range(100_000)]
    star_edges = [(-10, n) for n in range(-99, -10)]
    edges = chain_edges + star_edges + [(-5, -6), (-6, -5), (-2, -2)]
    nodes_by_label = defaultdict(list)
    for node, label in connected_components(
        create_local_df(spark, edges, "a long, b long")
    ).collect():
        nodes_by_label[label].append(node)
    actual = sorted(map(sorted, nodes_by_label.values()))
    assert actual == [list(range(-99, -9)), [-6, -5], list(range(100_001))]


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    df = create_local_df(
        spark, [(1, 2, "b"), (1, 1, None), (1, 3, None)], "k int, at int, v string"
    )
    assert_rows_equal(first_per_key(df, ["k"], ["at"]), [(1, 1, None)])
    assert_rows_equal(last_per_key(df, ["k"], ["at"]), [(1, 3, None)])


def test_null_keys_match_in_join_and_sort_first_when_descending(spark):
    df = create_local_df(spark, [(None, 1), (5, 2), (5, 3), (4, 4)], "k int, n int")
    labels_df = create_local_df(spark, [(None, "none")], "k int, label string")
    assert_rows_equal(join_null_safe(df, labels_df, ["k"]), [(None, 1, "none")])
    assert_rows_equal(
        top_n_per_group(df, descending("k", "n"), 2), [(None, 1, 1), (5, 2, 2)]
    )


@pytest.mark.parametrize("broadcast_limit", [1, 100])
def test_key_filters_above_and_below_broadcast_limit(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", broadcast_limit)
    existing_df = spark.range(-3, 10)
    keys_df = create_local_df(spark, zip([-2, 0, 8, 99, None]), "id bigint")
    filtered_ids = {
        row.id
        for row in keys.prefilter_by_keys(existing_df, keys_df, "id", 9).collect()
    }
    assert filtered_ids == ({-2, 0, 8} if broadcast_limit == 100 else {-2, -1, 0, 8})
    assert keys.exclude_keys(existing_df, keys_df, "id", 5).count() == 10


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sum_cents_does_not_overflow_beyond_64_bits(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    amounts_df = spark.range(10**7).selectExpr(
        "9999999999.99 AS gain", "-9999999999.99 AS loss"
    )
    total = Decimal("9999999999.99") * 10**7
    assert_rows_equal(
        amounts_df.agg(sum_cents("gain"), sum_cents("loss")), [(total, -total)]
    )


def test_safe_divide_returns_identical_doubles_for_equal_ratios(spark):
    pairs = [
        (Decimal(3 * n) / 100, Decimal(7 * n) / 100) for n in (1, 10, 57, 10**12 + 1)
    ]
    amounts_df = create_local_df(spark, pairs, "a decimal(22,2), b decimal(22,2)")
    assert {row[0] for row in amounts_df.select(safe_divide("a", "b")).collect()} == {
        3 / 7
    }
