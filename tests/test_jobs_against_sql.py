"""Check that the final output of each streaming job matches its reference SQL query."""

import pytest
from starlens.plans import rehearsals_sql
from starlens.streaming import replays, replays_sql
from tests.comparing import assert_matches_sql

STREAMS = {
    replays.stream_fact_load: rehearsals_sql.VALID_NEW_SALES_SQL,
    replays.stream_dimension_load: replays_sql.LOADED_REPS_SQL,
    replays.stream_delivery_checks: replays_sql.DELIVERY_COUNTS_SQL,
    replays.stream_regional_trends: replays_sql.WEEKLY_REGIONAL_TRENDS_SQL,
    replays.stream_doctor_insights: replays_sql.LIVE_DOCTOR_PROFILES_SQL,
    replays.stream_rep_leaderboard: replays_sql.QUARTERLY_LEADERBOARDS_SQL,
}


@pytest.mark.parametrize("replay", STREAMS)
def test_stream_output_matches_batch_sql(spark, snapshot, replay):
    assert_matches_sql(replay(spark, snapshot), snapshot, STREAMS[replay])
