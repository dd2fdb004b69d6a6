"""Cleaning jobs on hand-built raw rows, including inputs that must stop the job."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playlake.plans import silver
from tests.helpers import raw, review_l


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_games_list_rules(spark):
    df = raw(spark, "games_list", [
        {"gameid": "1", "title": "A", "genres": "['A', 'B']", "release_date": "2021-01-02"},
        {"gameid": "2", "title": "B", "genres": "[]", "release_date": "soon"},
        {"gameid": "3", "title": "C", "genres": "[Action]"},
        {"gameid": "4", "title": "D", "genres": '["Beat \'em up"]'},
        {"gameid": "5", "title": "E", "genres": "['A'] x"},
        {"gameid": None, "title": "F", "genres": "['A']"},
        {"gameid": "1", "title": "A", "genres": "['A', 'B']", "release_date": "2021-01-02"},
    ])
    out = sorted(rows(silver.clean_games_list(df)), key=str)
    assert out == sorted([
        ("1", "A", ["A", "B"], dt.date(2021, 1, 2)),
        ("1", "A", ["A", "B"], dt.date(2021, 1, 2)),
        ("2", "B", [], None),
    ], key=str)


def test_players_keep_empty_country(spark):
    df = raw(spark, "players", [
        {"playerid": "1", "country": ""}, {"playerid": "1", "country": " peru"},
        {"playerid": None, "country": "Peru"}, {"playerid": "2", "country": None},
    ])
    assert sorted(rows(silver.clean_players(df))) == [("1", ""), ("1", " peru")]


def test_prices_newest_valid(spark):
    df = raw(spark, "game_prices", [
        {"gameid": "1", "usd": "5.00", "date_acquired": "2021-01-01"},
        {"gameid": "1", "usd": "1,200.50", "date_acquired": "2021-01-02"},
        {"gameid": "1", "usd": None, "date_acquired": "2021-01-03"},
        {"gameid": "2", "usd": "5.00", "date_acquired": "2021-01-01"},
        {"gameid": "2", "usd": "7.00", "date_acquired": "2021-01-01"},
        {"gameid": "3", "usd": "N/A", "date_acquired": "07/28/2021"},
        {"gameid": "3", "usd": "-1.00", "date_acquired": "2020-01-01T00:00:00Z"},
        {"gameid": "4", "usd": "-1.00", "date_acquired": " 2020-01-01"},
    ])
    assert sorted(rows(silver.clean_game_prices(df))) == [("1", 1200.5), ("2", 7.0), ("4", -1.0)]


def test_price_text_that_wins_must_be_a_number(spark):
    df = raw(spark, "game_prices", [{"gameid": "1", "usd": "N/A", "date_acquired": "2021-01-01"}])
    with pytest.raises(PySparkException):
        silver.clean_game_prices(df).collect()


def test_purchased_games(spark):
    df = raw(spark, "purchased_games", [
        {"playerid": "p", "library": "[3,1,3]"}, {"playerid": "q", "library": "[]"},
        {"playerid": None, "library": "[1,x]"}, {"playerid": None, "library": "[3000000000]"},
        {"playerid": "r", "library": None},
    ])
    assert sorted(rows(silver.clean_purchased_games(df))) == [("p", ["3", "1", "3"]), ("q", [])]


@pytest.mark.parametrize("library", ["[1,x]", "[3000000000]", "not a list"])
def test_purchased_games_bad_kept_list_fails(spark, library):
    df = raw(spark, "purchased_games", [{"playerid": "p", "library": library}])
    with pytest.raises(PySparkException):
        silver.clean_purchased_games(df).collect()


def test_reviews_s(spark):
    base = {"reviewid": "1", "playerid": "7", "gameid": "9", "review": "", "funny": "0", "posted": "2020-01-02"}
    df = raw(spark, "reviews_s", [
        dict(base, helpful="5000"),
        dict(base, helpful="many", posted="yesterday"),
        dict(base, helpful="1", posted=None),
    ])
    assert rows(silver.clean_reviews_s(df)) == [(7, 9, "", 5000, 0, dt.date(2020, 1, 2))]


def test_reviews_s_bad_kept_vote_fails(spark):
    df = raw(spark, "reviews_s", [{"reviewid": "1", "playerid": "7", "gameid": "9", "review": "x",
                                   "helpful": "many", "funny": "0", "posted": "2020-01-02"}])
    with pytest.raises(PySparkException):
        silver.clean_reviews_s(df).collect()


def test_reviews_m(spark):
    base = {"hours_played": "1.5", "funny": "0", "recommendation": "Recommended", "game_name": "G"}
    df = raw(spark, "reviews_m", [
        dict(base, helpful="1000"), dict(base, helpful="-1"), dict(base, helpful="1001"),
        dict(base, helpful="1,000"), dict(base, helpful="25000"),
        dict(base, helpful="0", hours_played="1,234.5", recommendation=" RECOMMENDED "),
        dict(base, helpful="0", recommendation="not recommended\t"),
        dict(base, helpful="0", recommendation="Mixed", hours_played="n/a"),
        dict(base, helpful="0", recommendation=None),
    ])
    assert sorted(rows(silver.clean_reviews_m(df))) == sorted([
        (1.5, 1000, 0, True, "G"), (1.5, -1, 0, True, "G"), (1234.5, 0, 0, True, "G"),
        (1.5, 0, 0, False, "G"),
    ])


def test_games_description(spark):
    base = {"name": "N", "short_description": "s", "overall_player_rating": "Positive"}
    df = raw(spark, "games_description", [
        dict(base, long_description="About This Game\n\tBody", genres='["Beat \'em up"]', release_date="3 Feb, 2021"),
        dict(base, long_description="About This Game\r\nBody", genres="['A']", release_date="10 Dec, 2020"),
        dict(base, long_description="x", genres='["Beat \'em up", \'A\']', release_date="3 Feb, 2021"),
        dict(base, long_description="x", genres="['A']", release_date="Coming soon"),
        dict(base, long_description="x", genres="Action, Indie", release_date="3 Feb, 2021"),
    ])
    assert sorted(rows(silver.clean_games_description(df)), key=str) == sorted([
        ("N", "s", "Body", ["Beat 'em up"], dt.date(2021, 2, 3), "Positive"),
        ("N", "s", "About This Game\r\nBody", ["A"], dt.date(2020, 12, 10), "Positive"),
    ], key=str)


def test_reviews_l(spark):
    df = raw(spark, "reviews_l", [
        review_l("1", "p", created="1600000000", helpful="1000"),
        review_l("1", "p", created="x"),
        review_l("1", "p", helpful="5000", minutes="x"),
        review_l("1", "p", helpful="1,000"),
        review_l("1", "p", created="1.6e9"),
        review_l("1", None),
    ])
    out = rows(silver.clean_reviews_l(df))
    assert out == [("1", "Game", "english", "fine", dt.date(2020, 9, 13), True, 1000, 0,
                    False, False, "p", 60.0)]


@pytest.mark.parametrize("column, value", [
    ("recommended", "yes"), ("received_for_free", "maybe"), ("author_playtime_at_review", "x"),
])
def test_reviews_l_bad_kept_text_fails(spark, column, value):
    df = raw(spark, "reviews_l", [review_l("1", "p", **{column: value})])
    with pytest.raises(PySparkException):
        silver.clean_reviews_l(df).collect()


def test_shards_partition_the_cleaned_rows(spark):
    created = [str(1600000000 + i) for i in range(40)] + ["x", None]
    df = raw(spark, "reviews_l", [review_l("1", "p", created=c, row_id=str(i)) for i, c in enumerate(created)])
    whole = silver.clean_reviews_l(df)
    parts = [silver.clean_reviews_l(df.where(silver.reviews_l_shard() == s)) for s in range(4)]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    assert union.exceptAll(whole).count() == 0 and whole.exceptAll(union).count() == 0
    assert df.where(F.col("text_created").isNull()).select(silver.reviews_l_shard()).first()[0] is None
