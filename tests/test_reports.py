"""Reports over small built feeds, with results worked out by hand."""

from __future__ import annotations

import pytest

from playlake.plans import gold, reports
from playlake.plans.silver import clean_games_list, clean_players, clean_reviews_l, clean_reviews_s
from tests.helpers import raw, review_l


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def scans(df) -> int:
    """Times that the executed plan reads its source; a reused shuffle is not read again."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return sum("FileScan" in line for line in plan.splitlines())


@pytest.fixture
def reviews(spark):
    return raw(spark, "reviews_l", [
        review_l("1", "a", row_id="10", review_id="x", created="1577836799"),  # 31 Dec 2019
        review_l("1", "b", row_id="9", review_id="x", created="1577836800"),   # 1 Jan 2020
        review_l("1", "b", row_id="8", review_id="y", language="french", recommended="False"),
        review_l("2", "a", row_id="7", review_id="z"),
        review_l("2", "a", row_id="11", review_id="z"),
        review_l("3", "c", row_id="12", review_id="w"),
    ])


def test_repeated_deliveries(spark, reviews):
    assert rows(reports.duplicate_review_deliveries(reviews)) == [
        ("x", 2, ["9", "10"], False), ("z", 2, ["7", "11"], True)]


def test_null_empty_and_shifted_values_are_not_identical(spark):
    feed = raw(spark, "reviews_l", [
        {"review_id": "a", "row_id": "1", "app_id": None}, {"review_id": "a", "row_id": "2", "app_id": ""},
        {"review_id": "b", "row_id": "3", "app_id": "12", "app_name": "3"},
        {"review_id": "b", "row_id": "4", "app_id": "1", "app_name": "23"},
    ])
    assert [r[3] for r in rows(reports.duplicate_review_deliveries(feed))] == [False, False]


def test_shares(spark, reviews):
    cleaned = clean_reviews_l(reviews)
    assert rows(reports.hot_game_review_share(cleaned)) == [("1", 3, 3 / 6, 1), ("2", 2, 2 / 6, 2), ("3", 1, 1 / 6, 3)]
    assert rows(reports.review_language_mix(cleaned)) == [("english", 5, 5 / 6, 1.0, 1.0), ("french", 1, 1 / 6, 0.0, 1.0)]


def test_reports_read_the_feed_once(spark, reviews, tmp_path):
    reviews.write.parquet(str(tmp_path / "feed"))
    feed = spark.read.parquet(str(tmp_path / "feed"))
    assert scans(reports.duplicate_review_deliveries(feed)) == 1
    assert scans(reports.review_language_mix(clean_reviews_l(feed))) == 1


def test_review_recency(spark, reviews):
    short = raw(spark, "reviews_s", [
        {"playerid": "1", "gameid": g, "review": "ok", "helpful": "0", "funny": "0", "posted": "2020-05-01"}
        for g in ("+01", "1", "77")])
    games = raw(spark, "games_list", [
        {"gameid": "1", "title": "One", "genres": "['Action']", "release_date": d} for d in ("2018-03-01", "2017-03-01")])
    got = rows(reports.game_review_recency(clean_games_list(games), clean_reviews_l(reviews), clean_reviews_s(short)))
    assert got == [
        ("1", 2019, 1, 0, 1, 2017), ("1", 2020, 2, 2, 4, 2017), ("2", 2020, 2, 0, 2, None),
        ("3", 2020, 1, 0, 1, None), ("77", 2020, 0, 1, 1, None)]


def test_bad_text_in_an_unused_column_stops_the_report(spark):
    cleaned = clean_reviews_l(raw(spark, "reviews_l", [review_l("1", "a", received_for_free="maybe")]))
    players = clean_players(raw(spark, "players", [{"playerid": "a", "country": "Peru"}]))
    for report in (reports.game_distinct_players_exact(cleaned), gold.player_engagement(players, cleaned)):
        with pytest.raises(Exception, match="unreadable received_for_free"):
            report.collect()


def test_bad_text_in_a_dropped_row_is_ignored(spark):
    feed = raw(spark, "reviews_l", [review_l("1", "a", helpful="5000", minutes="x")])
    assert clean_reviews_l(feed).collect() == []
