"""Mart laws on the odd tables: results do not depend on input partitioning,
counts add up, and the price bands carry the overview's review total."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playlake.plans import gold
from playlake.plans.silver import CLEANERS
from playlake.sources import read_raw_tables
from tests.conftest import messy_dir


def cleaned(spark, partitions=None):
    raw = read_raw_tables(spark, messy_dir())
    if partitions:
        raw = {t: df.repartition(partitions) for t, df in raw.items()}
    return {t: fn(raw[t]) for t, fn in CLEANERS.items()}


def marts(c):
    return {
        "overview": (gold.market_games_overview(c["games_list"], c["game_prices"], c["reviews_l"], c["reviews_m"]),
                     ["gameid", "game_name", "release_date", "genres"]),
        "genres": (gold.genre_performance(c["games_list"], c["games_description"], c["game_prices"],
                                          c["reviews_l"], c["reviews_m"]), ["genre"]),
        "totals": (gold.game_review_totals(c["games_list"], c["games_description"], c["game_prices"],
                                           c["reviews_l"], c["reviews_m"]), ["gameid"]),
    }


@pytest.mark.parametrize("name", ["overview", "genres", "totals"])
def test_partitioning_does_not_change_results(spark, name):
    a, keys = marts(cleaned(spark))[name]
    b, _ = marts(cleaned(spark, partitions=11))[name]
    exact = [f.name for f in a.schema.fields if f.dataType.simpleString() != "double"]
    assert a.select(exact).exceptAll(b.select(exact)).count() == 0
    assert b.select(exact).exceptAll(a.select(exact)).count() == 0
    doubles = [f.name for f in a.schema.fields if f.dataType.simpleString() == "double"]
    joined = a.alias("a").join(b.alias("b"), [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys])
    for d in doubles:
        off = joined.where(F.abs(F.col(f"a.{d}") - F.col(f"b.{d}")) > 1e-9 * (F.abs(F.col(f"a.{d}")) + 1))
        assert off.count() == 0, d


def test_overview_counts_add_up_and_bands_carry_totals(spark):
    c = cleaned(spark)
    overview = gold.market_games_overview(c["games_list"], c["game_prices"], c["reviews_l"], c["reviews_m"])
    assert overview.where("reviews_positive_cnt + reviews_negative_cnt != reviews_total_cnt").count() == 0
    assert overview.where("players_total_cnt != reviews_total_cnt").count() == 0
    bands = gold.price_vs_feedback(overview)
    priced = overview.where(F.col("price_usd").isNotNull() & (F.col("reviews_total_cnt") > 0))
    assert bands.agg(F.sum("reviews_total_cnt")).first()[0] == priced.agg(F.sum("reviews_total_cnt")).first()[0]


def test_engagement_games_never_exceed_reviews(spark):
    c = cleaned(spark)
    mart = gold.player_engagement(c["players"], c["reviews_l"])
    assert mart.count() > 0
    assert mart.where("games_reviewed_cnt > reviews_total_cnt").count() == 0
