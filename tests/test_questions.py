"""Check that each ad hoc query returns the same rows and column types as its reference SQL."""

import pytest

from starlens.questions import (
    accounts,
    accounts_sql,
    catalogue,
    catalogue_sql,
    field_force,
    field_force_sql,
    geography,
    geography_sql,
    housekeeping,
    housekeeping_sql,
    pricing,
    pricing_sql,
    seasons,
    seasons_sql,
)
from tests.comparing import sql_rows

STATEMENTS = {
    accounts.account_directory: accounts_sql.ACCOUNT_DIRECTORY_SQL,
    accounts.account_notes: accounts_sql.ACCOUNT_NOTES_SQL,
    accounts.customer_tenure: accounts_sql.CUSTOMER_TENURE_SQL,
    accounts.hospital_reach: accounts_sql.HOSPITAL_REACH_SQL,
    accounts.top_accounts: accounts_sql.TOP_ACCOUNTS_SQL,
    accounts.untapped_doctors: accounts_sql.UNTAPPED_DOCTORS_SQL,
    catalogue.category_best_sellers: catalogue_sql.CATEGORY_BEST_SELLERS_SQL,
    catalogue.category_marketing_return: catalogue_sql.CATEGORY_MARKETING_RETURN_SQL,
    catalogue.idle_listings: catalogue_sql.IDLE_LISTINGS_SQL,
    catalogue.latest_product_sales: catalogue_sql.LATEST_PRODUCT_SALES_SQL,
    catalogue.patent_exposure: catalogue_sql.PATENT_EXPOSURE_SQL,
    catalogue.product_active_quarters: catalogue_sql.PRODUCT_ACTIVE_QUARTERS_SQL,
    catalogue.product_volumes: catalogue_sql.PRODUCT_VOLUMES_SQL,
    field_force.distance_to_next_band: field_force_sql.DISTANCE_TO_NEXT_BAND_SQL,
    field_force.newest_hires: field_force_sql.NEWEST_HIRES_SQL,
    field_force.rep_band_thresholds: field_force_sql.REP_BAND_THRESHOLDS_SQL,
    field_force.rep_productivity: field_force_sql.REP_PRODUCTIVITY_SQL,
    field_force.rep_territories: field_force_sql.REP_TERRITORIES_SQL,
    field_force.rep_unit_ranks: field_force_sql.REP_UNIT_RANKS_SQL,
    field_force.reps_with_few_doctors: field_force_sql.REPS_WITH_FEW_DOCTORS_SQL,
    field_force.team_revenue: field_force_sql.TEAM_REVENUE_SQL,
    field_force.tier_headcounts: field_force_sql.TIER_HEADCOUNTS_SQL,
    field_force.tier_peer_averages: field_force_sql.TIER_PEER_AVERAGES_SQL,
    geography.market_mix: geography_sql.MARKET_MIX_SQL,
    geography.regional_extremes: geography_sql.REGIONAL_EXTREMES_SQL,
    geography.state_totals: geography_sql.STATE_TOTALS_SQL,
    geography.territory_budgets: geography_sql.TERRITORY_BUDGETS_SQL,
    geography.territory_league_tables: geography_sql.TERRITORY_LEAGUE_TABLES_SQL,
    housekeeping.sales_backlog: housekeeping_sql.SALES_BACKLOG_SQL,
    housekeeping.table_sizes: housekeeping_sql.TABLE_SIZES_SQL,
    pricing.average_discounts: pricing_sql.AVERAGE_DISCOUNTS_SQL,
    pricing.complete_sales: pricing_sql.COMPLETE_SALES_SQL,
    pricing.list_price_gaps: pricing_sql.LIST_PRICE_GAPS_SQL,
    pricing.loss_making_sales: pricing_sql.LOSS_MAKING_SALES_SQL,
    pricing.monthly_ledger: pricing_sql.MONTHLY_LEDGER_SQL,
    pricing.realised_unit_prices: pricing_sql.REALISED_UNIT_PRICES_SQL,
    pricing.sale_contributions: pricing_sql.SALE_CONTRIBUTIONS_SQL,
    pricing.sales_by_kind: pricing_sql.SALES_BY_KIND_SQL,
    seasons.category_growth: seasons_sql.CATEGORY_GROWTH_SQL,
    seasons.category_seasonality: seasons_sql.CATEGORY_SEASONALITY_SQL,
    seasons.commission_periods: seasons_sql.COMMISSION_PERIODS_SQL,
    seasons.daily_sales: seasons_sql.DAILY_SALES_SQL,
    seasons.delivery_load_by_weekday: seasons_sql.DELIVERY_LOAD_BY_WEEKDAY_SQL,
    seasons.monthly_seasonality: seasons_sql.MONTHLY_SEASONALITY_SQL,
    seasons.product_month_history: seasons_sql.PRODUCT_MONTH_HISTORY_SQL,
    seasons.quarter_totals: seasons_sql.QUARTER_TOTALS_SQL,
    seasons.strong_months: seasons_sql.STRONG_MONTHS_SQL,
    seasons.weekday_pattern: seasons_sql.WEEKDAY_PATTERN_SQL,
}


@pytest.mark.parametrize("job", STATEMENTS)
def test_query_matches_reference_sql(comparisons, snapshot, job):
    comparisons[job, snapshot].result()


@pytest.mark.parametrize(
    "question", [accounts.account_directory, field_force.tier_headcounts]
)
def test_sorted_query_matches_reference_sql_order(spark, awkward, question):
    keys = [row[0] for row in question(spark, awkward).collect()]
    assert keys == [row[0] for row in sql_rows(awkward, STATEMENTS[question])]
