"""Check that each report expressible in SQL returns the same rows and column types as its reference SQL."""

import pytest

from starlens.reports import (
    actions,
    actions_sql,
    dashboards,
    dashboards_sql,
    doctors,
    doctors_sql,
    insights,
    insights_sql,
    products,
    products_sql,
    recommendations,
    recommendations_sql,
    reps,
    reps_sql,
    returns,
    returns_sql,
    sales,
    sales_sql,
    territories,
    territories_sql,
    trends,
    trends_sql,
    views,
    views_sql,
)
from tests.comparing import assert_matches_sql

STATEMENTS = {
    reps.rep_performance: reps_sql.REP_PERFORMANCE_SQL,
    reps.rep_quarterly_bands: reps_sql.REP_QUARTERLY_BANDS_SQL,
    reps.rep_peer_gap: reps_sql.REP_PEER_GAP_SQL,
    reps.rep_sales_totals: reps_sql.REP_SALES_TOTALS_SQL,
    territories.territory_analysis: territories_sql.TERRITORY_ANALYSIS_SQL,
    territories.territory_revenue: territories_sql.TERRITORY_REVENUE_SQL,
    territories.cross_region_matrix: territories_sql.CROSS_REGION_MATRIX_SQL,
    doctors.doctor_insights: doctors_sql.DOCTOR_INSIGHTS_SQL,
    doctors.doctor_value_bands: doctors_sql.DOCTOR_VALUE_BANDS_SQL,
    doctors.lapsed_prescribers: doctors_sql.LAPSED_PRESCRIBERS_SQL,
    doctors.doctor_reorder_gaps: doctors_sql.DOCTOR_REORDER_GAPS_SQL,
    doctors.doctor_call_sheet: doctors_sql.DOCTOR_CALL_SHEET_SQL,
    doctors.specialty_category_mix: doctors_sql.SPECIALTY_CATEGORY_MIX_SQL,
    products.product_performance: products_sql.PRODUCT_PERFORMANCE_SQL,
    products.top_prescribers_per_product: products_sql.TOP_PRESCRIBERS_PER_PRODUCT_SQL,
    products.heavy_prescribers: products_sql.HEAVY_PRESCRIBERS_SQL,
    products.product_launch_uptake: products_sql.PRODUCT_LAUNCH_UPTAKE_SQL,
    products.revenue_concentration: products_sql.REVENUE_CONCENTRATION_SQL,
    recommendations.next_best_products: recommendations_sql.NEXT_BEST_PRODUCTS_SQL,
    returns.return_matching: returns_sql.RETURN_MATCHING_SQL,
    trends.prescriber_retention: trends_sql.PRESCRIBER_RETENTION_SQL,
    trends.revenue_bridge: trends_sql.REVENUE_BRIDGE_SQL,
    trends.quarterly_trends: trends_sql.QUARTERLY_TRENDS_SQL,
    dashboards.rep_effectiveness_dashboard: dashboards_sql.REP_EFFECTIVENESS_DASHBOARD_SQL,
    dashboards.rep_category_distribution: dashboards_sql.REP_CATEGORY_DISTRIBUTION_SQL,
    dashboards.territory_heatmap: dashboards_sql.TERRITORY_HEATMAP_SQL,
    dashboards.regional_trend_series: dashboards_sql.REGIONAL_TREND_SERIES_SQL,
    insights.underperforming_territories: insights_sql.UNDERPERFORMING_TERRITORIES_SQL,
    insights.region_marketing_roi: insights_sql.REGION_MARKETING_ROI_SQL,
    insights.marketing_reallocation: insights_sql.MARKETING_REALLOCATION_SQL,
    insights.low_penetration_products: insights_sql.LOW_PENETRATION_PRODUCTS_SQL,
    actions.rep_reallocation_candidates: actions_sql.REP_REALLOCATION_CANDIDATES_SQL,
    actions.prescriber_expansion_targets: actions_sql.PRESCRIBER_EXPANSION_TARGETS_SQL,
    views.register_views: views_sql.VIEW_TOTALS_SQL,
    sales.derive_revenue: sales_sql.DERIVE_REVENUE_SQL,
    sales.sale_value_quartiles: sales_sql.SALE_VALUE_QUARTILES_SQL,
}


@pytest.mark.parametrize("job", STATEMENTS)
def test_report_matches_reference_sql(comparisons, snapshot, job):
    comparisons[job, snapshot].result()


def test_finding_subjects_match_reference_sql(spark, snapshot):
    findings_df = insights.insights_report(spark, snapshot).drop(
        "finding", "recommendation"
    )
    assert_matches_sql(findings_df, snapshot, insights_sql.FINDING_SUBJECTS_SQL)
