"""Marts on a small worked example whose results were computed by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from playlake.plans import gold, reports
from playlake.schemas import SILVER_SCHEMAS


def silver(spark, table, rows):
    return spark.createDataFrame(rows, SILVER_SCHEMAS[table])


@pytest.fixture()
def example(spark):
    day = dt.date(2020, 1, 1)

    def review(game, player, rec, minutes, helpful, funny):
        return (game, "x", "english", "t", day, rec, helpful, funny, False, False, player, minutes)

    return {
        "games": silver(spark, "games_list", [
            ("1", "Red Fox", ["Action"], day), ("2", "Blue Owl", ["Action"], None)]),
        "descriptions": silver(spark, "games_description", [
            ("red fox", "s", "l", ["Action", "Indie"], day, "Positive")]),
        "prices": silver(spark, "game_prices", [("1", 5.0), ("2", 25.0)]),
        "players": silver(spark, "players", [("p1", "Peru")]),
        "reviews_l": silver(spark, "reviews_l", [
            review("1", "p1", True, 120.0, 3, 1), review("1", "p2", False, 60.0, 0, 0),
            review("2", "p1", True, 240.0, 2, 0)]),
        "reviews_m": silver(spark, "reviews_m", [
            (30.0, 0, 0, True, " RED FOX"), (6.0, 0, 0, False, "Red  Fox")]),
    }


def test_overview(example):
    e = example
    out = gold.market_games_overview(e["games"], e["prices"], e["reviews_l"], e["reviews_m"]).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.gameid, r.price_usd, r.reviews_total_cnt, r.reviews_positive_cnt, r.reviews_negative_cnt,
            r.players_total_cnt) == ("1", 5.0, 3, 2, 1, 3)
    assert r.recommendation_rate == pytest.approx(2 / 3)
    assert r.avg_hours_played == pytest.approx(3.5 / 3)


def test_overview_corrected_matches_whitespace_runs(example):
    e = example
    r = gold.market_games_overview_corrected(e["games"], e["prices"], e["reviews_l"], e["reviews_m"]).first()
    assert r.reviews_total_cnt == 4
    assert r.avg_hours_played == pytest.approx((2 + 1 + 30 + 6) / 4)


def test_engagement(example):
    e = example
    out = gold.player_engagement(e["players"], e["reviews_l"]).collect()
    assert [tuple(r) for r in out] == [("p1", "Peru", 2, 6.0, 3.0, 2, 1.0, 5, 1)]


def test_genres(example):
    e = example
    out = {r.genre: r for r in gold.genre_performance(
        e["games"], e["descriptions"], e["prices"], e["reviews_l"], e["reviews_m"]).collect()}
    assert set(out) == {"Action", "Indie"}
    a, i = out["Action"], out["Indie"]
    assert (a.games_cnt, a.avg_price, a.players_total_cnt) == (2, 15.0, 5)
    assert a.recommendation_rate == pytest.approx(0.6) and a.avg_hours_played == pytest.approx(43 / 5)
    assert (i.games_cnt, i.avg_price, i.players_total_cnt) == (1, 5.0, 4)
    assert i.recommendation_rate == pytest.approx(0.5) and i.avg_hours_played == pytest.approx(39 / 4)


def test_price_bands(example):
    e = example
    overview = gold.market_games_overview(e["games"], e["prices"], e["reviews_l"], e["reviews_m"])
    out = gold.price_vs_feedback(overview).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.price_bucket, r.games_cnt, r.reviews_total_cnt) == ("0-10", 1, 3)
    assert r.avg_rating == pytest.approx(2 / 3) and r.recommendation_rate == pytest.approx(2 / 3)
    assert r.avg_hours_played == pytest.approx(3.5 / 3)


def test_repeated_catalogue_row_counts_k_squared(spark):
    day = dt.date(2020, 1, 1)
    games = silver(spark, "games_list", [("1", "A", ["X"], day), ("1", "A", ["X"], day)])
    prices = silver(spark, "game_prices", [("1", 1.0)])
    reviews_l = silver(spark, "reviews_l", [("1", "A", "en", "t", day, True, 0, 0, False, False, "p", 60.0)])
    reviews_m = silver(spark, "reviews_m", [])
    r = gold.market_games_overview(games, prices, reviews_l, reviews_m).first()
    assert r.reviews_total_cnt == 4 and r.avg_hours_played == pytest.approx(1.0)
    rows = gold.unified_game_reviews(games, reviews_l, reviews_m).count()
    assert rows == 2


def test_price_bands_order_and_negative_prices(spark):
    schema = "gameid string, price_usd double, reviews_total_cnt bigint, recommendation_rate double, avg_hours_played double"
    overview = spark.createDataFrame([
        ("a", 30.0, 1, 1.0, 1.0), ("b", -1.0, 2, 0.0, 3.0), ("c", 10.0, 1, 0.5, 1.0),
        ("d", 0.0, 1, 1.0, 1.0), ("e", None, 5, 1.0, 1.0), ("f", 25.0, 0, 1.0, 1.0)], schema)
    out = [(r.price_bucket, r.games_cnt, r.reviews_total_cnt) for r in gold.price_vs_feedback(overview).collect()]
    assert out == [("0-10", 1, 1), ("10-20", 1, 1), ("30+", 2, 3)]


def test_hot_game_share_and_rank(spark):
    day = dt.date(2020, 1, 1)
    rows = [(g, "A", "en", "t", day, True, 0, 0, False, False, "p", 60.0) for g in ["1"] * 3 + ["2"] * 3 + ["3"]]
    out = {r.gameid: r for r in reports.hot_game_review_share(silver(spark, "reviews_l", rows)).collect()}
    assert (out["1"].review_rank, out["2"].review_rank, out["3"].review_rank) == (1, 1, 2)
    assert sum(r.share for r in out.values()) == pytest.approx(1.0)
