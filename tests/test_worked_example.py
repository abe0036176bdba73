"""Test each short analytical query against hand-computed results for five synthetic sales.

The last sale has no date, the fourth is a return with null marketing spend, and one rep, one
doctor and one product have no sales.
"""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from starlens.questions import (
    accounts,
    catalogue,
    field_force,
    geography,
    housekeeping,
    pricing,
    seasons,
)
from starlens.reports import dashboards, products, trends
from starlens.schema import DOCTORS, REPS, SALES, TABLES, TERRITORIES
from tests.comparing import assert_rows_equal
from tests.snapshots import records, sales, write_snapshot

MONDAY = date(2024, 1, 1)
SATURDAY = date(2024, 1, 20)
TUESDAY = date(2024, 4, 2)
JANUARY = date(2024, 1, 1)
APRIL = date(2024, 4, 1)

# Columns: sale ID; date, rep, doctor, product and territory keys; quantity, revenue, discount
# and marketing spend.
ROWS = [
    (1, 1, 1, 1, 1, 1, 10, 100, 0, 10),
    (2, 2, 1, 2, 2, 1, 100, 1500, 20, 50),
    (3, 3, 2, 1, 1, 2, 3, 20, 12.5, 30),
    (4, 3, 2, 1, 1, 2, -1, -10, 0, None),
    (5, None, 1, 1, 1, 1, 2, 0, 100, 10),
]

EXPECTED_RESULTS = {
    accounts.top_accounts: [
        (2, None, "Bern", 1, 1500.0, 1),
        (1, "Dee", "Oslo", 4, 110.0, 2),
    ],
    accounts.account_directory: [
        (2, None, "Bern", 1, 1500.0),
        (1, "Dee", "Oslo", 4, 110.0),
    ],
    accounts.account_notes: [
        (1, "Dee (Oslo): 4 orders worth 110.00"),
        (2, "unknown (Bern): 1 orders worth 1,500.00"),
    ],
    accounts.customer_tenure: [
        (1, 4, MONDAY, 92),
        (2, 1, SATURDAY, 0),
        (3, 0, None, None),
    ],
    accounts.untapped_doctors: [(3, "Flo", "Eyes", "Mercy", "Oslo", "Heavy")],
    accounts.hospital_reach: [("General", 2, 2, 2)],
    catalogue.product_volumes: [(1, "Gel", 14), (2, "Drops", 100), (3, "unknown", 0)],
    catalogue.latest_product_sales: [(1, TUESDAY, 5), (2, SATURDAY, 2)],
    catalogue.idle_listings: [(1, 1, 912), (2, 1, 893), (1, 2, 820)],
    catalogue.product_active_quarters: [(1, 2), (2, 1)],
    catalogue.category_marketing_return: [("Care", 16.1)],
    catalogue.patent_exposure: [
        ("Care", "Protected", 110.0, 110 / 1610),
        ("Care", "Off", 1500.0, 1500 / 1610),
    ],
    catalogue.category_best_sellers: [("Care", "Drops, Gel", 1610.0)],
    field_force.team_revenue: [("North", "A", 2, 1610.0)],
    field_force.rep_territories: [(1, 1), (2, 2)],
    field_force.rep_band_thresholds: [(407.5, 1202.5)],
    field_force.distance_to_next_band: [(1, 1600.0, None), (2, 10.0, 397.5)],
    field_force.rep_unit_ranks: [(1, 112, 1), (2, 2, 2)],
    field_force.tier_peer_averages: [
        (1, "Gold", 1600.0, 805.0),
        (2, "Gold", 10.0, 805.0),
    ],
    field_force.tier_headcounts: [("Gold", 2), ("Silver", 1)],
    field_force.reps_with_few_doctors: [(1, 2, 1600.0), (2, 1, 10.0)],
    field_force.rep_productivity: [(1, 800.0, 1600 / 112, 400.0), (2, 10.0, 5.0, None)],
    field_force.newest_hires: [
        (2, "Ben", date(2022, 1, 1), 2, 10, 1),
        (1, "Ann", date(2020, 1, 1), 3, 1600, 2),
    ],
    geography.state_totals: [("AA", 1600.0, 70.0), ("BB", 10.0, 30.0)],
    geography.market_mix: [
        (2024, "North", "Care", "Eyes", 110.0),
        (2024, "North", "Care", "Skin", 1500.0),
    ],
    geography.territory_league_tables: [(1, "North", 1600.0, 1), (2, "North", 10.0, 2)],
    geography.territory_budgets: [(1, "High", 70.0, 50.0), (2, "Low", 30.0, 50.0)],
    geography.regional_extremes: [("North", "Cove", "Peak")],
    housekeeping.table_sizes: [
        (t.name, n, False) for t, n in zip(TABLES, (3, 3, 3, 3, 2, 5))
    ],
    housekeeping.sales_backlog: [(1, 5, 3, 1)],
    pricing.sale_contributions: [
        (*row[:7], row[8], margin)
        for row, margin in zip(ROWS, (90, 1450, -10, None, -10))
    ],
    pricing.loss_making_sales: [ROWS[2]],
    pricing.complete_sales: ROWS[:3],
    pricing.sales_by_kind: [
        ("regular", 2, 120.0),
        ("bulk", 1, 1500.0),
        ("return", 1, -10.0),
        ("free goods", 1, 0.0),
    ],
    pricing.realised_unit_prices: [
        (1, 1, 10, 0),
        (2, 2, 15, 20),
        (3, 1, Decimal("6.67"), 12),
        (4, 1, 10, 0),
        (5, 1, 0, 100),
    ],
    pricing.list_price_gaps: [(1, -6.25, 3.125), (2, -100.0, 100.0)],
    pricing.average_discounts: [
        ("Care", "Protected", 28.125, 3.5),
        ("Care", "Off", 20.0, 100.0),
    ],
    pricing.monthly_ledger: [
        (month, *entry)
        for month, amounts in {
            JANUARY: (1600.0, 0.0, -60.0),
            APRIL: (20.0, -10.0, -30.0),
            None: (0.0, 0.0, -10.0),
        }.items()
        for entry in zip((1, 2, 3), ("billed", "refunded", "marketing"), amounts)
    ],
    seasons.daily_sales: [
        (MONDAY, 1, 100.0, 1, 1, 1, 2024),
        (SATURDAY, 1, 1500.0, 20, 1, 1, 2024),
        (TUESDAY, 2, 10.0, 2, 4, 2, 2024),
    ],
    seasons.weekday_pattern: [
        (0, False, 1, 100.0),
        (5, True, 1, 1500.0),
        (1, False, 2, 10.0),
    ],
    seasons.monthly_seasonality: [(1, "January", 2, 1600.0), (4, "April", 1, 10.0)],
    seasons.quarter_totals: [("2024-Q1", 1600.0), ("2024-Q2", 10.0)],
    seasons.commission_periods: [
        (MONDAY + timedelta(15 * n), float(amount))
        for n, amount in enumerate((100, 1500, 0, 0, 0, 0, 10))
    ],
    seasons.strong_months: [(JANUARY, 1600.0, 805.0)],
    seasons.category_seasonality: [("Care", 1600.0, 10.0, None, None)],
    seasons.delivery_load_by_weekday: [
        (1, 10, 0, 0, 0, 0, 100, 0),
        (2, 0, 2, 0, 0, 0, 0, 0),
    ],
    seasons.product_month_history: [
        (1, JANUARY, 10, None, None),
        (1, APRIL, 2, 10, None),
        (2, JANUARY, 100, None, None),
    ],
    seasons.category_growth: [
        ("Care", JANUARY, 1600.0, None),
        ("Care", APRIL, 10.0, -99.375),
    ],
    trends.revenue_bridge: [("North", APRIL, 1600.0, 20.0, -70.0, -10.0, 0.0, -1500.0)],
    trends.prescriber_retention: [
        (JANUARY, 0, 2, 1600.0, 1.0),
        (JANUARY, 1, 1, 10.0, 0.5),
    ],
    dashboards.territory_region_matrix: [("Cove", 1600.0), ("Peak", 10.0)],
    products.revenue_concentration: [("Care", 2, 1610.0, 695 / 1610, 1500 / 1610)],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("example"),
        dim_date=records(
            "date_key date year quarter",
            *[(1, MONDAY, 2024, 1), (2, SATURDAY, 2024, 1), (3, TUESDAY, 2024, 2)],
        ),
        dim_sales_rep=records(
            " ".join(REPS.columns),
            (1, "Ann", "North", "A", date(2020, 1, 1), 4, "Gold"),
            (2, "Ben", "North", "A", date(2022, 1, 1), 0, "Gold"),
            (3, "Cy", "South", "B", None, 2, "Silver"),
        ),
        dim_doctor=records(
            " ".join(DOCTORS.columns),
            (1, "Dee", "Eyes", "General", "Oslo", "Heavy"),
            (2, None, "Skin", "General", "Bern", "Light"),
            (3, "Flo", "Eyes", "Mercy", "Oslo", "Heavy"),
        ),
        dim_product=records(
            "product_key product_name category unit_price patent_status",
            (1, "Gel", "Care", Decimal(10), "Protected"),
            (2, "Drops", "Care", Decimal(20), "Off"),
            (3, None, "Pain", Decimal(5), None),
        ),
        dim_territory=records(
            " ".join(TERRITORIES.columns),
            (1, "Cove", "North", "AA", 1000, "High"),
            (2, "Peak", "North", "BB", 2000, "Low"),
        ),
        fact_sales=sales(" ".join(SALES.columns), *ROWS),
        feed_sales=records(
            "line_id delivery_no sale_id", (1, 1, 5), (2, 1, 6), (3, 1, None)
        ),
    )


@pytest.mark.parametrize("question", EXPECTED_RESULTS)
def test_query_matches_hand_computed_result(spark, example, question):
    assert_rows_equal(question(spark, example), EXPECTED_RESULTS[question])
