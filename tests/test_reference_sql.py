"""Every query whose result SQL can state is compared with its reference SQL.

The reference statements are written row by row, as the results are defined;
the Spark jobs pre-aggregate and reorder work, so agreement checks both the
semantics and the multiplicities. Inputs: the smallest scale and a copy of the
tables with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from playlake import jobs
from playlake.plans import markets_sql, pipeline_sql, reports_sql, silver_sql, trends_sql
from tests.conftest import assert_same_bag, data_dir, duck, duck_rows, small_folders, spark_rows

CASES = {
    "clean_games_list": (jobs.clean_games_list, silver_sql.CLEAN_GAMES_LIST_SQL),
    "clean_players": (jobs.clean_players, silver_sql.CLEAN_PLAYERS_SQL),
    "clean_game_prices": (jobs.clean_game_prices, silver_sql.CLEAN_GAME_PRICES_SQL),
    "clean_purchased_games": (jobs.clean_purchased_games, silver_sql.CLEAN_PURCHASED_GAMES_SQL),
    "clean_reviews_s": (jobs.clean_reviews_s, silver_sql.CLEAN_REVIEWS_S_SQL),
    "clean_reviews_m": (jobs.clean_reviews_m, silver_sql.CLEAN_REVIEWS_M_SQL),
    "clean_games_description": (jobs.clean_games_description, silver_sql.CLEAN_GAMES_DESCRIPTION_SQL),
    "clean_reviews_l": (jobs.clean_reviews_l, silver_sql.CLEAN_REVIEWS_L_SQL),
    "gameid_duplicate_check": (jobs.gameid_duplicate_check, reports_sql.GAMEID_DUPLICATE_CHECK_SQL),
    "raw_key_duplicate_report": (jobs.raw_key_duplicate_report, reports_sql.RAW_KEY_DUPLICATE_REPORT_SQL),
    "game_price_history_stats": (jobs.game_price_history_stats, reports_sql.GAME_PRICE_HISTORY_STATS_SQL),
    "description_genre_override_report": (
        jobs.description_genre_override_report, reports_sql.DESCRIPTION_GENRE_OVERRIDE_REPORT_SQL),
    "title_resolution_fanout": (jobs.title_resolution_fanout, reports_sql.TITLE_RESOLUTION_FANOUT_SQL),
    "shared_title_games": (jobs.shared_title_games, reports_sql.SHARED_TITLE_GAMES_SQL),
    "unmatched_review_titles": (jobs.unmatched_review_titles, reports_sql.UNMATCHED_REVIEW_TITLES_SQL),
    "orphan_reviews_report": (jobs.orphan_reviews_report, reports_sql.ORPHAN_REVIEWS_REPORT_SQL),
    "game_distinct_players_exact": (
        jobs.game_distinct_players_exact, reports_sql.GAME_DISTINCT_PLAYERS_EXACT_SQL),
    "game_owner_counts": (jobs.game_owner_counts, reports_sql.GAME_OWNER_COUNTS_SQL),
    "player_library_summary": (jobs.player_library_summary, reports_sql.PLAYER_LIBRARY_SUMMARY_SQL),
    "reviews_by_owners": (jobs.reviews_by_owners, reports_sql.REVIEWS_BY_OWNERS_SQL),
    "short_review_game_summary": (
        jobs.short_review_game_summary, reports_sql.SHORT_REVIEW_GAME_SUMMARY_SQL),
    "review_language_mix": (jobs.review_language_mix, reports_sql.REVIEW_LANGUAGE_MIX_SQL),
    "review_flag_feedback": (jobs.review_flag_feedback, reports_sql.REVIEW_FLAG_FEEDBACK_SQL),
    "hot_game_review_share": (jobs.hot_game_review_share, reports_sql.HOT_GAME_REVIEW_SHARE_SQL),
    "player_country_conflicts": (jobs.player_country_conflicts, reports_sql.PLAYER_COUNTRY_CONFLICTS_SQL),
    "duplicate_review_deliveries": (
        jobs.duplicate_review_deliveries, reports_sql.DUPLICATE_REVIEW_DELIVERIES_SQL),
    "reviews_l_quarantine": (jobs.reviews_l_quarantine, reports_sql.REVIEWS_L_QUARANTINE_SQL),
    "cleaning_reject_counts": (jobs.cleaning_reject_counts, pipeline_sql.CLEANING_REJECT_COUNTS_SQL),
    "snapshot_bronze": (jobs.snapshot_bronze, pipeline_sql.SNAPSHOT_BRONZE_SQL),
    "build_silver": (jobs.build_silver, pipeline_sql.BUILD_SILVER_SQL),
    "silver_append_rerun": (jobs.silver_append_rerun, pipeline_sql.SILVER_APPEND_RERUN_SQL),
    "reviews_l_sharded_restart": (jobs.reviews_l_sharded_restart, silver_sql.CLEAN_REVIEWS_L_SQL),
    "developer_performance": (jobs.developer_performance, reports_sql.DEVELOPER_PERFORMANCE_SQL),
    "player_library_value": (jobs.player_library_value, reports_sql.PLAYER_LIBRARY_VALUE_SQL),
    "publisher_performance": (jobs.publisher_performance, reports_sql.PUBLISHER_PERFORMANCE_SQL),
    "similar_games": (jobs.similar_games, trends_sql.SIMILAR_GAMES_SQL),
    "player_game_recommendations": (jobs.player_game_recommendations, trends_sql.PLAYER_GAME_RECOMMENDATIONS_SQL),
    "price_period_feedback": (jobs.price_period_feedback, trends_sql.PRICE_PERIOD_FEEDBACK_SQL),
    "game_rating_trend": (jobs.game_rating_trend, trends_sql.GAME_RATING_TREND_SQL),
    "review_word_feedback": (jobs.review_word_feedback, trends_sql.REVIEW_WORD_FEEDBACK_SQL),
    "player_review_retention": (jobs.player_review_retention, markets_sql.PLAYER_REVIEW_RETENTION_SQL),
    "localisation_demand": (jobs.localisation_demand, markets_sql.LOCALISATION_DEMAND_SQL),
    "regional_price_gaps": (jobs.regional_price_gaps, markets_sql.REGIONAL_PRICE_GAPS_SQL),
}

# Whole-chain jobs are slow; they run on the smallest tables only.
CHAIN = {"silver_append_rerun"}


@pytest.mark.parametrize("folder", small_folders())
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    if name in CHAIN and folder != "sf0.001":
        pytest.skip("whole-chain job checked on the smallest tables")
    job, sql = CASES[name]
    path = data_dir(folder)
    got = spark_rows(job(spark, path))
    want = duck_rows(duck(path), sql)
    assert_same_bag(got, want)
