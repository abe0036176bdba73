"""Test that approximate reports stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from starlens.reports import reach
from starlens.reports.reach_sql import EXACT_PRODUCT_REACH_SQL, EXACT_REACH_ROLLUP_SQL
from starlens.reports.sales import QUARTILES, approx_sale_quartiles
from starlens.sources.warehouse import StarSchema, open_star_schema
from tests.comparing import assert_rows_equal, sql_rows


def assert_close_counts(df, exact_rows, num_exact_columns):
    """Assert that the leading columns match exactly and the rest are within tolerance.

    In each estimated column, 95% of values must be within 5% or 2, and all within 15% or 3.
    """
    actual = {row[:num_exact_columns]: row for row in df.collect()}
    assert set(actual) == {row[:num_exact_columns] for row in exact_rows}
    for column in range(num_exact_columns, len(df.columns)):
        pairs = [
            (actual[row[:num_exact_columns]][column], row[column]) for row in exact_rows
        ]
        assert all(
            abs(estimate - exact) <= max(0.15 * exact, 3) for estimate, exact in pairs
        )
        num_close = sum(
            abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
        )
        assert num_close >= 0.95 * len(pairs)


def test_product_reach_is_within_tolerance(spark, snapshot):
    exact_rows = sql_rows(snapshot, EXACT_PRODUCT_REACH_SQL)
    assert_close_counts(reach.approx_product_reach(spark, snapshot), exact_rows, 3)


def test_duplicate_sales_do_not_change_product_reach(spark, sample):
    star = open_star_schema(spark, sample)
    doubled = StarSchema.of(
        fact_sales=star.sales.union(star.sales), dim_product=star.products
    )
    baseline_df, doubled_df = (
        reach.approx_product_reach(spark, s).drop("sale_count") for s in (star, doubled)
    )
    assert_rows_equal(doubled_df, baseline_df.collect())


def test_reach_rolls_up_from_stored_sketches_of_bounded_size(spark, snapshot, tmp_path):
    exact_rows = sql_rows(snapshot, EXACT_REACH_ROLLUP_SQL)
    assert_close_counts(
        reach.approx_reach_rollup(spark, snapshot, str(tmp_path)), exact_rows, 4
    )
    sketches_df = spark.read.parquet(f"{tmp_path}/v1")
    assert (
        sketches_df.filter(f"length(doctors) > {2**reach.HLL_LG_CONFIG_K + 64}").count()
        == 0
    )


def test_quartiles_are_observed_values_within_rank_tolerance(spark, snapshot):
    groups = sql_rows(
        snapshot,
        """SELECT region, date_trunc('quarter', date)::DATE, list(revenue::DOUBLE ORDER BY revenue)
           FROM fact_sales NATURAL JOIN dim_date NATURAL JOIN dim_territory
           WHERE revenue IS NOT NULL GROUP BY 1, 2""",
    )
    actual = {row[:2]: row for row in approx_sale_quartiles(spark, snapshot).collect()}
    assert len(actual) == len(groups)
    for region, quarter, values in groups:
        row, tolerance = actual[region, quarter], 0.001 * len(values) + 1
        assert row.sale_count == len(values)
        for name, fraction in QUARTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= fraction * len(values) <= max_rank + tolerance
            )
