"""Boundary tests for the report business rules, using hand-computed expected results."""

import datetime
from collections import defaultdict
from decimal import Decimal
from statistics import fmean

import pytest

from starlens.forecasting.features import FeatureSpace
from starlens.quality.reconciliation import report_reconciliation
from starlens.reports import (
    actions,
    coverage,
    dashboards,
    doctors,
    insights,
    products,
    reps,
)
from starlens.reports.recommendations import next_best_products
from starlens.reports.returns import return_matching
from starlens.reports.sales import derive_revenue
from starlens.reports.territories import territory_analysis
from starlens.reports.trends import (
    prescriber_retention,
    quarterly_trends,
    revenue_bridge,
)
from starlens.reports.views import register_views
from tests.comparing import assert_rows_equal, sql_rows
from tests.snapshots import records, sales

DAY = datetime.date(2024, 2, 1)
SINGLE_DATE_ROWS = records("date_key date", (1, DAY))


def numbered(key, count):
    return [{key: n} for n in range(1, count + 1)]


def test_rep_ranks_and_performance_categories(spark, make_snapshot):
    snapshot = make_snapshot(
        dim_sales_rep=numbered("rep_key", 6),
        fact_sales=sales(
            "rep_key revenue marketing_spend",
            *[
                (1, 100, 0),
                (2, 200, 20),
                (3, 300, 30),
                (4, 400, 80),
                (5, None, 1),
                (99, 7, 7),
            ],
        ),
    )
    performance_df = reps.rep_performance(spark, snapshot)
    assert_rows_equal(
        performance_df.select(
            "rep_key", "revenue_rank", "roi_rank", "performance_category"
        ),
        [
            (5, 1, 1, "Underperformer"),
            (4, 2, 5, "Top Performer"),
            (3, 3, 3, "Average Performer"),
            (2, 4, 3, "Average Performer"),
            (1, 5, 1, "Underperformer"),
        ],
    )


def test_territory_exactly_at_mean_is_classified_as_expected(spark, make_snapshot):
    snapshot = make_snapshot(
        dim_date=SINGLE_DATE_ROWS,
        dim_territory=records(
            "territory_key market_potential population",
            *[(1, "High", 0), (2, "High", 4), (3, "Low", 3)],
        ),
        fact_sales=sales(
            "territory_key date_key revenue",
            (1, 1, 0.1),
            (2, 1, 0.2),
            (3, 1, 0.3),
            (1, None, 50),
        ),
    )
    analysis_df = territory_analysis(spark, snapshot)
    assert_rows_equal(
        analysis_df.select(
            "territory_key", "market_alignment", "revenue_per_1k_population"
        ),
        [
            (1, "Underutilized", None),
            (2, "Expected", 50.0),
            (3, "Overperforming", 100.0),
        ],
    )


def test_recency_uses_as_of_date_and_defaults_to_current_date(spark, make_snapshot):
    snapshot = make_snapshot(
        dim_date=SINGLE_DATE_ROWS,
        dim_doctor=numbered("doctor_key", 2),
        fact_sales=sales("doctor_key date_key", (1, 1)),
    )
    profiles_df = doctors.doctor_profiles(spark, snapshot, datetime.date(2024, 3, 1))
    assert_rows_equal(
        profiles_df.select("prescription_count", "days_since_last_prescription"),
        [(1, 29), (0, None)],
    )
    is_as_of_today = (
        "last_prescription_date + days_since_last_prescription = current_date()"
    )
    assert doctors.doctor_profiles(spark, snapshot).filter(is_as_of_today).count() == 1


def test_products_with_identical_attributes_are_aggregated_together(
    spark, make_snapshot
):
    snapshot = make_snapshot(
        dim_product=records("product_key product_name", (1, "A"), (2, "A"), (3, "B")),
        fact_sales=sales(
            "product_key doctor_key revenue", (1, 7, 30), (2, 7, 45), (3, 7, 25)
        ),
    )
    performance_df = products.product_performance(spark, snapshot)
    assert_rows_equal(
        performance_df.select(
            "product_name", "unique_prescribers", "category_revenue_share"
        ),
        [("A", 1, 0.75), ("B", 1, 0.25)],
    )


def test_qoq_growth_skips_empty_quarters_and_is_null_after_zero_revenue(
    spark, make_snapshot
):
    snapshot = make_snapshot(
        dim_date=records(
            "date_key date year quarter", *((q, DAY, 2024, q) for q in (1, 2, 3, 4))
        ),
        dim_territory=numbered("territory_key", 1),
        fact_sales=sales(
            "territory_key date_key revenue", (1, 1, 0), (1, 2, 100), (1, 4, 150)
        ),
    )
    growth_df = quarterly_trends(spark, snapshot).select("quarter", "qoq_growth_rate")
    assert_rows_equal(growth_df, [(1, None), (2, None), (4, 50.0)])


def test_quarter_without_sales_has_full_revenue_loss_and_zero_retention(
    spark, make_snapshot
):
    q1_start, q2_start, q3_start = (
        datetime.date(2024, month, 1) for month in (1, 4, 7)
    )
    snapshot = make_snapshot(
        dim_date=records("date_key date", (1, q1_start), (3, q3_start)),
        dim_territory=numbered("territory_key", 1),
        fact_sales=sales(
            "territory_key doctor_key quantity_sold date_key revenue",
            *[(1, 1, 1, 1, 80), (1, 1, 1, 3, 30)],
        ),
    )
    assert_rows_equal(
        revenue_bridge(spark, snapshot).drop("region", "volume_effect", "price_effect"),
        [(q2_start, 80.0, 0.0, 0.0, -80.0), (q3_start, 0.0, 30.0, 30.0, 0.0)],
    )
    retention_df = prescriber_retention(spark, snapshot).select(
        "quarters_on", "retention"
    )
    assert_rows_equal(retention_df, [(0, 1.0), (1, 0.0), (2, 1.0)])


@pytest.mark.parametrize("busy_above", [1, 1000])
def test_return_is_matched_to_latest_preceding_order(spark, make_snapshot, busy_above):
    snapshot = make_snapshot(
        dim_date=records(
            "date_key date", *((n, DAY.replace(day=n)) for n in range(1, 10))
        ),
        fact_sales=sales(
            "doctor_key product_key date_key quantity_sold",
            *[(1, 1, 2, -1), (1, 1, 2, 5), (1, 1, 2, -2), (1, 1, 3, 0), (1, 1, 9, -3)],
            *[
                (1, 1, 4, -4),
                (1, 1, 6, 3),
                (1, 1, None, -1),
                (1, 2, 9, -1),
                (None, 1, 9, -1),
            ],
        ),
    )
    unmatched_returns = [
        (sale_id, 1, None, None, None, None) for sale_id in (1, 8, 9, 10)
    ]
    assert_rows_equal(
        return_matching(spark, snapshot, busy_above).drop("doctor_key", "product_key"),
        [
            (3, 2, 2, 5, 0, True),
            (6, 4, 2, 5, 2, True),
            (5, 3, 7, 3, 3, False),
            *unmatched_returns,
        ],
    )


def test_recommendations_are_based_on_most_similar_purchased_product(
    spark, make_snapshot
):
    baskets = {1: (1, 2), 2: (1, 2, 3), 3: (2, 4), 4: (5,), 99: (1, 4)}
    purchases = [
        (doctor, product, 1) for doctor, basket in baskets.items() for product in basket
    ]
    snapshot = make_snapshot(
        dim_doctor=numbered("doctor_key", 4),
        dim_product=numbered("product_key", 5),
        fact_sales=sales(
            "doctor_key product_key quantity_sold", *purchases, (1, 1, 2), (1, 4, -1)
        ),
    )
    assert_rows_equal(
        next_best_products(spark, snapshot),
        [(1, 1, 3, 1 / 2, 1, 1), (1, 2, 4, 1 / 3, 2, 1), (2, 1, 4, 1 / 3, 2, 1)]
        + [(3, 1, 1, 2 / 3, 2, 2), (3, 2, 3, 1 / 3, 2, 1)],
    )


def test_reconciliation_revenue_matches_view_totals(spark, awkward):
    counted_df = report_reconciliation(spark, awkward).filter("outcome = 'counted'")
    assert_rows_equal(
        counted_df.filter("report_name <> 'modeling_extract'").selectExpr(
            "'vw_' || report_name", "double(total_revenue)"
        ),
        register_views(spark, awkward).drop("row_count").collect(),
    )


def test_pivot_and_one_hot_encoding_support_high_cardinality(spark):
    cells_df = spark.range(1, 1_002).selectExpr(
        "'Cove' AS territory_name",
        "'r' || id AS region",
        "int(id) AS column_no",
        "1D AS revenue",
    )
    assert sum(dashboards.pivot_heatmap(cells_df).first()[1:]) == 1_001
    levels_df = spark.range(10_001).selectExpr("string(id) AS level")
    indicators = FeatureSpace.learn(levels_df, [], ["level"]).indicators()
    assert levels_df.filter("level = '1'").select(indicators).first()[0] == [
        0,
        1,
        *[0] * 9_999,
    ]


def test_derived_revenue_rounds_to_cents_half_away_from_zero(spark, make_snapshot):
    snapshot = make_snapshot(
        dim_product=records("product_key unit_price", (1, Decimal("19.99"))),
        fact_sales=sales(
            "product_key quantity_sold discount_percent",
            (1, 3, 12.5),
            (1, -1, 50),
            (2, 1, 0),
        ),
    )
    revenue_df = derive_revenue(spark, snapshot).select("sale_id", "revenue")
    assert_rows_equal(revenue_df, [(1, Decimal("52.47")), (2, Decimal("-10.00"))])


@pytest.fixture
def two_territories(make_snapshot):
    """Return a snapshot factory with two high-potential territories and products with 49 and 50 prescribers."""

    def build_snapshot(low_revenue, high_revenue):
        territory_sales = [
            (1, low_revenue, 50, None, None),
            (2, high_revenue, 10, None, None),
        ]
        product_sales = [
            (None, 2, 0, product, doctor)
            for product in (49, 50)
            for doctor in range(product)
        ]
        return make_snapshot(
            dim_territory=records(
                "territory_key territory_name region market_potential",
                (1, "Cove", None, "High"),
                (2, "Peak", "North", "High"),
            ),
            dim_product=records(
                "product_key product_name", (49, "Gel 5%s"), (50, "Drops")
            ),
            fact_sales=sales(
                "territory_key revenue marketing_spend product_key doctor_key",
                *territory_sales,
                *product_sales,
            ),
        )

    return build_snapshot


def test_insight_thresholds_are_exclusive(spark, two_territories):
    findings_df = insights.insights_report(spark, two_territories(70, 130))
    assert_rows_equal(
        findings_df.select("insight_no", "category", "subjects"),
        [(1, "Marketing ROI", "North, unknown"), (2, "Product Growth", "Gel 5%s")],
    )


def test_findings_mention_every_subject_and_render_as_text(spark, two_territories):
    findings_df = insights.insights_report(spark, two_territories(69, 131))
    for row in findings_df.collect():
        assert all(
            name in row.finding + row.recommendation
            for name in row.subjects.split(", ")
        )
    report_text = insights.render_report(findings_df)
    assert "1. Territory Optimization" in report_text
    assert "Move 20% of the marketing spend of unknown to North." in report_text


def test_impact_estimates_match_documented_assumptions(spark, two_territories):
    estimates_df = actions.insight_impact_estimates(spark, two_territories(50, 150))
    assert_rows_equal(
        estimates_df.select(
            "subject", "current_revenue", "estimated_gain", "best_case_gain"
        ),
        [
            ("Cove (unknown)", 50.0, 25.0, 50.0),
            ("unknown to North", 50.0, 0.25 * 10 * (15 - 1), 10.0 * (15 - 1)),
            ("Gel 5%s (unknown)", 98.0, 98.0, 98.0),
        ],
    )


def test_impact_estimates_are_bounded_by_best_case_and_annualized(spark, snapshot):
    date_span_sql = "SELECT max(date) - min(date) + 1 FROM fact_sales JOIN dim_date USING (date_key)"
    [(days,)] = sql_rows(snapshot, date_span_sql)
    estimates = actions.insight_impact_estimates(spark, snapshot).dropna().collect()
    assert bool(estimates) == (days is not None)
    for row in estimates:
        assert abs(row.estimated_gain) <= abs(row.best_case_gain)
        assert row.estimated_gain_per_year == pytest.approx(
            row.estimated_gain * 365.25 / days
        )


def test_wide_heatmap_matches_long_format(spark, snapshot):
    cells = dashboards.territory_heatmap(spark, snapshot).orderBy("column_no").collect()
    revenues_by_territory = defaultdict(list)
    for cell in cells:
        revenues_by_territory[cell.territory_name].append(cell.revenue)
    wide_df = dashboards.territory_region_matrix(spark, snapshot)
    assert_rows_equal(
        wide_df, [(name, *revenues) for name, revenues in revenues_by_territory.items()]
    )
    assert len({name.lower() for name in wide_df.columns}) == len(wide_df.columns)
    assert all(
        wide_df.columns[cell.column_no].startswith(cell.region) for cell in cells
    )


def test_rep_dashboard_panels_have_expected_rep_counts(spark, sample):
    tables = dashboards.build_dashboard_tables(spark, sample)
    panels = ("rep_revenue_bars", "rep_coverage_bars", "rep_return_scatter")
    assert [tables[name].count() for name in panels] == [10, 10, 20]
    assert sum(row.rep_count for row in tables["rep_band_pie"].collect()) == 20


def reference_coverage_groups(snapshot):
    edges_sql = """SELECT DISTINCT rep_key, doctor_key FROM fact_sales
                WHERE rep_key IS NOT NULL AND doctor_key IS NOT NULL"""
    groups = []
    for rep, doctor in sql_rows(snapshot, edges_sql):
        endpoints = {("rep", rep), ("doctor", doctor)}
        merged_group = endpoints.union(
            *(group for group in groups if not group.isdisjoint(endpoints))
        )
        groups = [
            merged_group,
            *(group for group in groups if group.isdisjoint(endpoints)),
        ]
    for group in groups:
        rep_keys = [key for node_type, key in group if node_type == "rep"]
        yield from (
            (rep, min(rep_keys), len(rep_keys), len(group) - len(rep_keys))
            for rep in rep_keys
        )


def test_coverage_groups_match_brute_force(spark, snapshot):
    expected = reference_coverage_groups(snapshot)
    assert_rows_equal(coverage.rep_coverage_groups(spark, snapshot), expected)


def test_equal_rep_and_doctor_keys_do_not_merge_coverage_groups(spark, make_snapshot):
    sale_rows = sales("rep_key doctor_key", (1, 2), (2, 1), (3, 1), (3, 5), (4, None))
    groups_df = coverage.rep_coverage_groups(spark, make_snapshot(fact_sales=sale_rows))
    assert_rows_equal(groups_df, [(1, 1, 1, 1), (2, 2, 2, 2), (3, 2, 2, 2)])


def test_adjusted_rep_values_match_row_level_reference_after_ten_iterations(
    spark, snapshot
):
    sales_query = "SELECT rep_key, territory_key, revenue::DOUBLE FROM fact_sales"
    by_rep = defaultdict(list)
    by_territory = defaultdict(list)
    for rep, territory, revenue in sql_rows(
        snapshot, f"FROM ({sales_query}) WHERE COLUMNS(*) NOTNULL"
    ):
        by_rep[rep].append((territory, revenue))
        by_territory[territory].append((rep, revenue))

    rep_values = dict.fromkeys(
        by_rep, by_rep and fmean(x for rows in by_rep.values() for _, x in rows)
    )
    for _ in range(10):
        territory_effects = {
            t: fmean(x - rep_values[rep] for rep, x in rows)
            for t, rows in by_territory.items()
        }
        rep_values = {
            rep: fmean(x - territory_effects[t] for t, x in rows)
            for rep, rows in by_rep.items()
        }
    assert_rows_equal(
        coverage.territory_adjusted_rep_value(spark, snapshot),
        [
            (rep, len(rows), fmean(x for _, x in rows), rep_values[rep])
            for rep, rows in by_rep.items()
        ],
    )
