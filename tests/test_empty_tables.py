"""Tests for queries whose totals, ranges or sketches need special handling on empty input."""

import pytest

from rookery.analysis import queries as analysis
from rookery.dashboard import queries as dashboard
from rookery.marts import queries as marts
from rookery.quality import queries as quality
from rookery.star import queries as star
from rookery.streaming import queries as streaming
from tests.helpers import rows

EXPECTED_RESULTS = {
    dashboard.total_games: [(None,)],
    dashboard.retention_change: [(None, None, None)],
    dashboard.largest_segment: [],
    quality.check_not_null_proportion: [(0, 0, None, True)],
    quality.quarantine_games: [],
    marts.mart_player_segments: [],
    star.build_dim_date: [],
    star.upsert_fact_games: [],
    streaming.stream_daily_games: [],
    analysis.growth_accounting: [],
    analysis.games_cube: [],
    analysis.opponent_pools: [],
    analysis.approx_active_players: [],
    analysis.approx_busiest_players: [],
    analysis.approx_engagement_quartiles: [],
}


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_handles_empty_tables(spark, empty_tables, query):
    assert rows(query(spark, empty_tables)) == EXPECTED_RESULTS[query]
