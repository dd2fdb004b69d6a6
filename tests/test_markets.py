"""Worked examples and brute-force comparisons for medians, retention, languages, title suggestions and verdicts."""

from __future__ import annotations

import random
from datetime import date
from statistics import median

import pytest
from pyspark.sql import functions as F

from playlake.operators import median_per_key
from playlake.plans import markets, titles, verdicts


def test_median_equals_plain_median(spark):
    pick = random.Random(5)
    values = {"odd": [pick.uniform(0.001, 9) for _ in range(301)], "even": [pick.choice([0.5, 1.0, 1.0000001, 80.0]) for _ in range(200)],
              "two": [1.0, 1e6], "one": [3.5], "ties": [2.0] * 7}
    rows = [(k, v) for k, found in values.items() for v in found]
    got = median_per_key(spark.createDataFrame(rows, "k string, v double"), "k", "v", "middle").collect()
    assert {r.k: r.middle for r in got} == {k: median(found) for k, found in values.items()}


def test_retention_follows_players_across_feeds(spark):
    long = spark.createDataFrame(
        [("7", date(2020, 1, 31)), ("7", date(2020, 1, 2)), ("x", date(2020, 1, 5)), ("x", date(2021, 2, 1)), ("y", None)],
        "playerid string, posted_date date")
    short = spark.createDataFrame([(7, date(2020, 3, 1)), (8, date(2020, 3, 1))], "playerid bigint, posted_date date")
    got = markets.player_review_retention(long, short).orderBy("cohort_month", "months_since").collect()
    assert [tuple(r) for r in got] == [
        (date(2020, 1, 1), 0, 2, 2, 1.0), (date(2020, 1, 1), 2, 2, 1, 0.5), (date(2020, 1, 1), 13, 2, 1, 0.5),
        (date(2020, 3, 1), 0, 1, 1, 1.0)]


def test_languages_match_in_any_case_and_by_other_names(spark):
    games = spark.createDataFrame(
        [("1", "[' English ', 'Koreana']"), ("1", "['German']"), ("2", "[]"), ("3", "no list"), (None, "['English']")],
        "gameid string, supported_languages string")
    reviews = spark.createDataFrame(
        [("1", "english", True), ("1", "ENGLISH", False), ("1", "korean", True), ("2", "english", True), ("3", "english", True)],
        "gameid string, language string, recommended boolean")

    def rows(**options):
        return sorted(map(tuple, markets.localisation_demand(games, reviews, **options).collect()))

    assert rows() == [("1", "english", 2, 0.5, True, 0.5), ("1", "korean", 1, 1.0, False, 0.5), ("2", "english", 1, 1.0, False, None)]
    assert rows(names={"koreana": "korean"})[1] == ("1", "korean", 1, 1.0, True, 2 / 3)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_brute_force(spark):
    pick = random.Random(11)
    known = {" ".join("".join(pick.choices("abé😀 ", k=pick.randint(1, 14))).split()) or "a" for _ in range(250)}
    typed = set()
    for key in sorted(known):
        text = list(key)
        for _ in range(pick.randint(1, 3)):
            place = pick.randint(0, len(text))
            text[place:place + pick.randint(0, 1)] = pick.choice(["", "a", "é", "x"])
        typed.add("".join(text))
    typed -= known
    games = spark.createDataFrame([(str(i % 90), k.upper() if i % 2 else k) for i, k in enumerate(sorted(known))] + [(None, "abbbbbb")],
                                  "gameid string, game_name string")
    unmatched = spark.createDataFrame([(k, len(k)) for k in typed], "title_key string, reviews_cnt bigint")
    want = set()
    for key in typed:
        near = {k: _edits(key, k) for k in known}
        least = min(near.values())
        if least <= min(2, len(key) // 5):
            want |= {(key, k, n, len(key), 1) for k, n in near.items() if n == least}
    got = [tuple(r) for r in titles.unmatched_title_suggestions(unmatched, games).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 50


def test_titles_that_share_only_their_last_word_never_meet(spark):
    schema, moves = "title string", F.array(*titles._moves(2, 2))
    first, second, misspelled = (titles._fragments(spark.createDataFrame([(t,)], schema), "title", moves).select("fragment") for t in (
        "Winter Harbour: Gold Edition", "Silent Machine: Blue Edition", "Wintr Harbour: Gold Editions"))
    assert not first.intersect(second).count()
    assert first.intersect(misspelled).count()


def test_words_that_decide_verdicts_are_learnt(spark):
    pick = random.Random(3)
    neutral = [f"w{i}" for i in range(300)]

    # Made-up reviews: "splendid" always recommends, "dreadful" never does, other words say nothing.
    def text(word: str) -> str:
        words = [*pick.choices(neutral, k=6), word]
        return " ".join(pick.sample(words, 7))

    rows = [(text("splendid"), True) for _ in range(400)] + [(text("dreadful"), False) for _ in range(400)]
    rows += [(text(""), pick.random() < 0.9) for _ in range(3000)]
    reviews = spark.createDataFrame(rows, "review string, recommended boolean")
    losses = verdicts.held_back_losses(reviews)
    assert min(losses[p] for p in verdicts.PULLS) < losses[None] - 0.05
    short = [(str(i), i, text(("splendid", "dreadful")[i % 2])) for i in range(60)] + [("e", 1, ""), ("e", 1, ""), ("f", 2, "")]
    got = {r.reviewid: r.recommend_probability for r in verdicts.short_review_verdicts(
        reviews, spark.createDataFrame(short, "reviewid string, gameid bigint, review string")).collect()}
    assert len(got) == 62 and got["e"] == got["f"]
    assert all((got[str(i)] > 0.5) == (i % 2 == 0) for i in range(60))


@pytest.mark.parametrize("recommended, expected", [([], 0.5), ([True, True], 1.0)])
def test_verdicts_without_contrast(spark, recommended, expected):
    reviews = spark.createDataFrame([(f"text {i}", r) for i, r in enumerate(recommended)], "review string, recommended boolean")
    short = spark.createDataFrame([("1", 1, "text")], "reviewid string, gameid bigint, review string")
    assert verdicts.short_review_verdicts(reviews, short).first().recommend_probability == pytest.approx(expected)
