"""Worked examples and brute-force comparisons for affinity, price periods, trends, words and profiles."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from playlake.plans import quality, trends
from playlake.plans.silver import clean_reviews_l
from tests.helpers import raw, review_l

EPOCH = date(1970, 1, 1)


def _libraries(seed: int) -> list[tuple[str, list[str]]]:
    pick = random.Random(seed)
    weights = [1 / (i + 1) for i in range(60)]
    rows = [(f"p{i % 70}", [str(g + 1) for g in pick.choices(range(60), weights, k=pick.choice([0, 1, 3, 8, 50]))]) for i in range(90)]
    return [*rows, ("all", [str(g) for g in range(1, 61)]), ("all too", [str(g) for g in range(1, 61)])]


def _steps_after(df, step: str) -> str:
    """The physical plan above the first mention of ``step``."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text[:text.index(step)]


def _reviews(spark, rows: list[tuple[str, date, str]]):
    return clean_reviews_l(raw(spark, "reviews_l", [
        review_l(game, "p", recommended, created=str((day - EPOCH).days * 86400 + 5)) for game, day, recommended in rows]))


def test_price_periods_join_neighbours_and_count_edge_days(spark):
    prices = [("1", "9.99", "2020-01-10"), ("1", "9.990", "2020-01-12"), ("1", "5.00", "2020-01-20"), ("1", "4.00", "2020-01-20"),
              ("1", "N/A", "2020-01-25"), ("1", "9.99", "2020-02-01"), ("2", "1,299.00", "2020-01-01")]
    feed = raw(spark, "game_prices", [{"gameid": g, "usd": p, "date_acquired": d} for g, p, d in prices])
    days = [(9, "True"), (10, "True"), (19, "False"), (20, "True"), (31, "False"), (32, "True"), (400, "True")]
    reviews = _reviews(spark, [("1", date(2019, 12, 31) + timedelta(n), r) for n, r in days] + [("3", date(2020, 1, 15), "True")])
    got = trends.price_period_feedback(feed, reviews).orderBy("gameid", "valid_from").collect()
    assert [tuple(r) for r in got] == [
        ("1", date(2020, 1, 10), date(2020, 1, 19), 9.99, 2, 1),
        ("1", date(2020, 1, 20), date(2020, 1, 31), 5.0, 2, 1),
        ("1", date(2020, 2, 1), None, 9.99, 2, 2),
        ("2", date(2020, 1, 1), None, 1299.0, 0, 0),
    ]


def test_rating_trend_counts_calendar_days(spark):
    start = date(2021, 3, 1)
    days = [(0, "True"), (0, "True"), (29, "False"), (30, "False"), (60, "True")]
    got = trends.game_rating_trend(_reviews(spark, [("1", start + timedelta(n), r) for n, r in days])).orderBy("posted_date").collect()
    assert [tuple(r)[2:] for r in got] == [
        (2, 2, 2, 1.0, 1.0), (1, 3, 3, 2 / 3, 2 / 3), (1, 2, 4, 0.0, 0.5), (1, 1, 5, 1.0, 0.6)]


def test_words_are_counted_once_per_review(spark):
    texts = [("english", "Great, GREAT game2! don't", "True"), ("english", "great café café", "False"), ("english", "...", "False"),
             ("russian", "Отличная игра", "True"), ("schinese", "很好玩的游戏。好", "True"), ("turkish", "İyi ٣٤ हिन्दी", "False")]
    feed = raw(spark, "reviews_l", [review_l("1", "p", r, language=lang, review=t) for lang, t, r in texts])
    count, positive, languages = Counter(), Counter(), defaultdict(list)
    for lang, text, recommended in texts:
        languages[lang].append(recommended == "True")
        for word in set(re.findall(r"(?:[^\W_]|[̀-ͯऀ-ःऺ-ॏ])+", text.lower())):
            count[lang, word] += 1
            positive[lang, word] += recommended == "True"
    got = trends.review_word_feedback(clean_reviews_l(feed)).collect()
    assert {(r.language, r.word): tuple(r)[2:] for r in got} == {
        k: (n, positive[k] / n, sum(languages[k[0]]) / len(languages[k[0]])) for k, n in count.items()}


def test_column_profile(spark):
    values = [None, "", " a", "a\n", "ab", " b", "é😀x", *map(str, range(3000))]
    feed = raw(spark, "players", [{"playerid": v} for v in values])
    first, second, _ = quality.column_profile(feed, "players").collect()
    assert tuple(first)[:7] == ("players", "playerid", len(values), 1, 1, 2, 4)
    assert abs(first.distinct_estimate - len(values) + 1) <= 0.05 * len(values)
    assert tuple(second) == ("players", "country", len(values), len(values), 0, 0, None, 0)
    assert [r.rows_cnt for r in quality.column_profile(feed.limit(0), "players").collect()] == [0, 0, 0]
