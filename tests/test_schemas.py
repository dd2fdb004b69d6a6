"""Every job returns exactly its declared columns and types, in order."""

from __future__ import annotations

import pytest

from playlake import jobs
from playlake.schemas import GOLD_SCHEMAS, SILVER_SCHEMAS
from tests.conftest import data_dir

REVIEWS_L = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SILVER_SCHEMAS["reviews_l"].fields)

EXPECTED = {
    "gameid_duplicate_check": "check string, value bigint, passed boolean",
    "raw_key_duplicate_report": "table_name string, key_columns string, value bigint, passed boolean",
    "game_price_history_stats": "gameid string, observations bigint, min_usd double, max_usd double, "
                                "first_date date, last_date date, latest_usd double",
    "description_genre_override_report": "gameid string, game_name string, catalogue_genres array<string>, "
                                         "description_genres array<string>, same_set boolean",
    "title_resolution_fanout": "game_name string, reviews_cnt bigint, strict_matches bigint, "
                               "collapsed_matches bigint, distinct_games bigint",
    "snapshot_bronze": "table_name string, row_count bigint",
    "build_silver": "table_name string, row_count bigint",
    "build_gold": "table_name string, row_count bigint",
    "full_refresh_rerun": "layer string, table_name string, first_run_rows bigint, second_run_rows bigint",
    "silver_append_rerun": "table_name string, rows_after_first bigint, rows_after_second bigint",
    "reviews_l_sharded_restart": REVIEWS_L,
    "game_review_totals": "gameid string, reviews_cnt bigint, pos_cnt bigint, sum_hours double",
    "game_distinct_players_exact": "gameid string, distinct_players bigint, reviews_cnt bigint",
    "game_distinct_players_sketch": "gameid string, players_sketch binary, players_estimate bigint",
    "genre_distinct_players_approx": "genre string, players_estimate bigint",
    "mart_invariant_checks": "check string, violations bigint, passed boolean",
    "review_shard_assignment": "row_id string, shard int",
    "cleaning_reject_counts": "table_name string, raw_rows bigint, kept_rows bigint, dropped_rows bigint",
    "reviews_l_quarantine": "row_id string, review_id string, reason string",
    "duplicate_review_deliveries": "review_id string, copies bigint, row_ids array<string>, identical boolean",
    "player_country_conflicts": "playerid string, countries array<string>, chosen_country string",
    "shared_title_games": "title_key string, games_cnt bigint, gameids array<string>",
    "unmatched_review_titles": "title_key string, reviews_cnt bigint",
    "orphan_reviews_report": "source string, reviews_cnt bigint, orphan_reviews_cnt bigint, orphan_games_cnt bigint",
    "game_owner_counts": "gameid string, owners bigint, entries bigint",
    "player_library_summary": "playerid string, library_rows bigint, entries bigint, distinct_games bigint",
    "reviews_by_owners": "gameid string, reviews_cnt bigint, owner_reviews_cnt bigint, "
                         "owner_recommendation_rate double, other_recommendation_rate double",
    "short_review_game_summary": "gameid bigint, reviews_cnt bigint, players_cnt bigint, helpful_total bigint, "
                                 "funny_total bigint, first_posted date, last_posted date",
    "review_language_mix": "language string, reviews_cnt bigint, share double, recommendation_rate double, "
                           "avg_hours_played double",
    "review_flag_feedback": "received_for_free boolean, written_during_early_access boolean, reviews_cnt bigint, "
                            "recommendation_rate double, avg_hours_played double, games_cnt bigint",
    "country_engagement": "country string, players_cnt bigint, reviews_total_cnt bigint, "
                          "total_hours_played double, recommendation_rate double",
    "hot_game_review_share": "gameid string, reviews_cnt bigint, share double, review_rank int",
    "game_review_recency": "gameid string, posting_year int, reviews_l_cnt bigint, reviews_s_cnt bigint, "
                           "reviews_cnt bigint, release_year int",
    "unified_game_reviews": "source string, gameid string, recommended boolean, hours_played double",
    "release_year_overview": "release_year int, games_cnt bigint, reviews_total_cnt bigint, "
                             "recommendation_rate double, avg_price double",
    "developer_performance": "developer string, games_cnt bigint, reviews_cnt bigint, "
                             "recommendation_rate double, avg_hours_played double",
    "publisher_performance": "publisher string, games_cnt bigint, reviews_cnt bigint, "
                             "recommendation_rate double, avg_hours_played double",
    "player_library_value": "playerid string, owned_games bigint, priced_games bigint, library_value_usd double",
    "market_games_overview_corrected": ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in GOLD_SCHEMAS["dm_market_games_overview"].fields),
}
for table in SILVER_SCHEMAS:
    EXPECTED[f"clean_{table}"] = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SILVER_SCHEMAS[table].fields)
for job, mart in [("market_games_overview", "dm_market_games_overview"), ("player_engagement", "dm_player_engagement"),
                  ("genre_performance", "dm_genre_performance"), ("price_vs_feedback", "dm_price_vs_feedback")]:
    EXPECTED[job] = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in GOLD_SCHEMAS[mart].fields)

SLOW = {"full_refresh_rerun", "silver_append_rerun", "build_gold", "build_silver", "mart_invariant_checks"}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_job_schema(spark, name):
    if name in SLOW:
        pytest.skip("whole-chain job; its schema is checked by the reference comparison")
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == EXPECTED[name]
