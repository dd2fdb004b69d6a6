"""Physical plans: no Python in the data path, no cartesian products, scans pruned."""

from __future__ import annotations

import pytest

from playlake import jobs
from playlake.plans.silver import clean_reviews_l
from playlake.sources import read_raw_table
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")

QUERIES = [
    "clean_reviews_l", "clean_game_prices", "market_games_overview_corrected", "game_review_totals",
    "unified_game_reviews", "reviews_by_owners", "hot_game_review_share", "orphan_reviews_report",
    "genre_distinct_players_approx", "duplicate_review_deliveries", "title_resolution_fanout",
    "review_language_mix", "player_library_summary", "description_genre_override_report",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_python_or_cartesian(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_required_columns_pushed_to_scan(spark):
    text = plan(clean_reviews_l(read_raw_table(spark, data_dir("sf0.001"), "reviews_l")))
    assert "PushedFilters: [IsNotNull(app_id)" in text


def test_mart_scan_reads_only_needed_columns(spark):
    df = jobs.game_distinct_players_exact(spark, data_dir("sf0.001"))
    text = plan(df)
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "weighted_vote_score" not in scan and "author_last_played" not in scan


def test_newest_price_is_reduced_before_the_shuffle(spark):
    text = plan(jobs.clean_game_prices(spark, data_dir("sf0.001")))
    lines = text.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(gameid" in line)
    assert any("partial_max" in line for line in lines[exchange:]), text

