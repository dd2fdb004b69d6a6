"""Distinct-count sketches stay within max(2, 5%) of the exact counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from playlake import jobs
from playlake.plans.gold import genre_game_rows
from playlake.plans.silver import CLEANERS
from playlake.sources import read_raw_tables
from tests.conftest import data_dir

FOLDERS = [f for f in ("sf0.001", "sf0.01", "odd") if os.path.isdir(data_dir(f))]


def within_bound(estimate: str, exact: str):
    return F.abs(F.col(estimate) - F.col(exact)) <= F.greatest(F.lit(2.0), F.col(exact) * 0.05)


@pytest.mark.parametrize("folder", FOLDERS)
def test_game_sketches(spark, folder):
    path = data_dir(folder)
    est = jobs.game_distinct_players_sketch(spark, path)
    exact = jobs.game_distinct_players_exact(spark, path)
    joined = exact.join(est, "gameid", "full")
    assert joined.where(F.col("players_sketch").isNull() | F.col("distinct_players").isNull()).count() == 0
    assert joined.where(~within_bound("players_estimate", "distinct_players")).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_genre_sketch_merge(spark, folder):
    path = data_dir(folder)
    raw = read_raw_tables(spark, path)
    clean = {t: fn(raw[t]) for t, fn in CLEANERS.items()}
    pairs = (genre_game_rows(clean["games_list"], clean["games_description"], clean["game_prices"])
             .select("gameid", F.explode("genres").alias("genre")).where(F.col("genre").isNotNull()).distinct())
    exact = (pairs.join(clean["reviews_l"].select("gameid", "playerid"), "gameid")
             .groupBy("genre").agg(F.count_distinct("playerid").alias("exact")))
    est = jobs.genre_distinct_players_approx(spark, path)
    joined = exact.join(est, "genre", "full")
    assert joined.where(F.col("exact").isNull() | F.col("players_estimate").isNull()).count() == 0
    assert joined.where(~within_bound("players_estimate", "exact")).count() == 0
