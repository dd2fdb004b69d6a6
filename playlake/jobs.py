"""Runnable jobs: each takes a session and the folder of raw feeds.

``raw_dir`` holds the eight raw feeds as ``<table>.parquet``. Jobs that store
tables write them into a fresh lake under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they stored, read back. Every job
returns a DataFrame; nothing is collected to the driver except a handful of
shard numbers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from playlake.functions import PRICE_BANDS
from playlake.operators import order_by_labels
from playlake.plans import affinity, gold, markets, pipeline, quality, reports, silver, titles, trends, verdicts
from playlake.schemas import GOLD_SCHEMAS
from playlake.session import configure, new_work_dir
from playlake.sources import read_raw_table, read_raw_tables
from playlake.sources.lake import Lake


def _raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    return read_raw_table(configure(spark), raw_dir, table)


def _clean(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    return silver.CLEANERS[table](_raw(spark, raw_dir, table))


def new_lake(spark: SparkSession, label: str) -> Lake:
    """An empty lake in a fresh folder, with namespaces unique to this run."""
    configure(spark)
    return Lake(spark, new_work_dir(spark, label), prefix=f"{label}_{uuid.uuid4().hex[:8]}_")


def _stored_mart(lake: Lake, table: str, df: DataFrame) -> DataFrame:
    lake.replace(df, "gold", table, GOLD_SCHEMAS[table])
    return lake.read("gold", table)


# ------------------------------------------------------------------ cleaning

def clean_games_list(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed catalogue with parsed genre lists and release dates.

    Rows without an id, a title or a readable genre list are dropped.
    """
    return _clean(spark, raw_dir, "games_list")


def clean_players(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Players that have both an id and a country, copied unchanged."""
    return _clean(spark, raw_dir, "players")


def clean_game_prices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each game's newest valid US-dollar price from the price history."""
    return _clean(spark, raw_dir, "game_prices")


def clean_purchased_games(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Player libraries parsed into arrays of game-id text."""
    return _clean(spark, raw_dir, "purchased_games")


def clean_reviews_s(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Short reviews with 64-bit ids, 32-bit votes and a posting date."""
    return _clean(spark, raw_dir, "reviews_s")


def clean_reviews_m(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Scraped title-keyed reviews without vote outliers or unknown recommendation labels."""
    return _clean(spark, raw_dir, "reviews_m")


def clean_games_description(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store pages with parsed tags and display dates and the boilerplate heading removed."""
    return _clean(spark, raw_dir, "games_description")


def clean_reviews_l(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The large review export typed: UTC posting date, strict flags, votes capped at 1000, playtime in minutes.

    Loaded into silver in four shards that can each be retried alone; returns the stored rows.
    """
    lake = new_lake(spark, "reviews")
    pipeline.snapshot_reviews_l(lake, _raw(spark, raw_dir, "reviews_l"))
    pipeline.load_reviews_l_sharded(lake)
    return lake.read("silver", "reviews_l")


# ------------------------------------------------------------------ checks on raw feeds

def gameid_duplicate_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Uniqueness check of catalogue game ids: repeated ids, and whether the check passes."""
    return quality.gameid_duplicate_check(_raw(spark, raw_dir, "games_list"))


def raw_key_duplicate_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The uniqueness check over the natural key of every raw feed."""
    return quality.raw_key_duplicate_report(read_raw_tables(configure(spark), raw_dir))


def cleaning_reject_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per raw feed: rows received, kept by cleaning, and dropped."""
    return quality.cleaning_reject_counts(read_raw_tables(configure(spark), raw_dir))


def reviews_l_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw large-feed rows that cleaning drops, with the first rule each breaks.

    The rows are stored as the lake table ``silver.reviews_l_quarantine`` and
    returned from it.
    """
    lake = new_lake(spark, "quarantine")
    rows = quality.reviews_l_quarantine(_raw(spark, raw_dir, "reviews_l"))
    lake.replace(rows, "silver", "reviews_l_quarantine", quality.QUARANTINE_SCHEMA)
    return lake.read("silver", "reviews_l_quarantine")


def review_shard_assignment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load shard (CRC-32 of the creation-time text, modulo 4) of every raw large-feed row."""
    return _raw(spark, raw_dir, "reviews_l").select("row_id", silver.reviews_l_shard().alias("shard"))


def duplicate_review_deliveries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Large-feed reviews delivered under several row numbers, and whether the copies are identical."""
    return reports.duplicate_review_deliveries(_raw(spark, raw_dir, "reviews_l"))


def game_price_history_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per game: valid price observations, their range and dates, and the newest price."""
    return reports.game_price_history_stats(_raw(spark, raw_dir, "game_prices"))


# ------------------------------------------------------------------ layer loads

def snapshot_bronze(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Snapshots the raw feeds into bronze tables (replacing any earlier snapshot); returns their row counts."""
    lake = new_lake(spark, "bronze")
    return pipeline.snapshot_bronze(lake, read_raw_tables(spark, raw_dir))


def build_silver(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Snapshots bronze, then fills the eight silver tables with the cleaning jobs; returns their row counts."""
    lake = new_lake(spark, "silver")
    pipeline.snapshot_bronze(lake, read_raw_tables(spark, raw_dir))
    return pipeline.build_silver(lake)


def build_gold(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Builds bronze and silver, then the four gold marts; returns the marts' row counts."""
    lake = new_lake(spark, "gold")
    pipeline.snapshot_bronze(lake, read_raw_tables(spark, raw_dir))
    pipeline.build_silver(lake)
    return pipeline.build_gold(lake)


def full_refresh_rerun(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Runs the bronze-silver-gold chain twice in replace mode; returns each table's rows after each run."""
    lake = new_lake(spark, "refresh")
    return pipeline.full_refresh_rerun(lake, read_raw_tables(spark, raw_dir))


def silver_append_rerun(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loads silver twice in append mode; returns each table's rows after each load."""
    lake = new_lake(spark, "append")
    pipeline.snapshot_bronze(lake, read_raw_tables(spark, raw_dir))
    return pipeline.silver_append_rerun(lake)


def reviews_l_sharded_restart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loads two shards, stops, restarts, and returns the stored silver reviews."""
    lake = new_lake(spark, "shards")
    pipeline.snapshot_reviews_l(lake, _raw(spark, raw_dir, "reviews_l"))
    pipeline.load_reviews_l_sharded(lake, max_shards=2)
    pipeline.load_reviews_l_sharded(lake)
    return lake.read("silver", "reviews_l")


# ------------------------------------------------------------------ marts

def _overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    return gold.market_games_overview(
        _clean(spark, raw_dir, "games_list"), _clean(spark, raw_dir, "game_prices"),
        _clean(spark, raw_dir, "reviews_l"), _clean(spark, raw_dir, "reviews_m"),
    )


def market_games_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Builds the games overview, stores it as a gold mart and returns the stored rows."""
    return _stored_mart(new_lake(spark, "overview"), "dm_market_games_overview", _overview(spark, raw_dir))


def player_engagement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Builds the player engagement mart, stores it in gold and returns the stored rows."""
    lake = new_lake(spark, "engagement")
    mart = gold.player_engagement(_clean(spark, raw_dir, "players"), _clean(spark, raw_dir, "reviews_l"))
    return _stored_mart(lake, "dm_player_engagement", mart)


def genre_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Builds the genre performance mart, stores it in gold and returns the stored rows."""
    lake = new_lake(spark, "genres")
    mart = gold.genre_performance(
        _clean(spark, raw_dir, "games_list"), _clean(spark, raw_dir, "games_description"),
        _clean(spark, raw_dir, "game_prices"), _clean(spark, raw_dir, "reviews_l"),
        _clean(spark, raw_dir, "reviews_m"),
    )
    return _stored_mart(lake, "dm_genre_performance", mart)


def price_vs_feedback(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores the games overview, bands the stored rows, stores and returns the bands in band order."""
    lake = new_lake(spark, "bands")
    overview = _stored_mart(lake, "dm_market_games_overview", _overview(spark, raw_dir))
    bands = _stored_mart(lake, "dm_price_vs_feedback", gold.price_vs_feedback(overview))
    return order_by_labels(bands, "price_bucket", PRICE_BANDS)


def market_games_overview_corrected(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The games overview with titles matched across whitespace runs and scraped hours kept as hours."""
    return gold.market_games_overview_corrected(
        _clean(spark, raw_dir, "games_list"), _clean(spark, raw_dir, "game_prices"),
        _clean(spark, raw_dir, "reviews_l"), _clean(spark, raw_dir, "reviews_m"),
    )


def unified_game_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Both review feeds resolved to catalogue game ids, one row per review and matched catalogue row."""
    return gold.unified_game_reviews(
        _clean(spark, raw_dir, "games_list"), _clean(spark, raw_dir, "reviews_l"),
        _clean(spark, raw_dir, "reviews_m"),
    )


def game_review_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per game: review count, positives and hours merged from both feeds, as the genre mart counts them."""
    return gold.game_review_totals(
        _clean(spark, raw_dir, "games_list"), _clean(spark, raw_dir, "games_description"),
        _clean(spark, raw_dir, "game_prices"), _clean(spark, raw_dir, "reviews_l"),
        _clean(spark, raw_dir, "reviews_m"),
    )


def mart_invariant_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Builds all layers, then checks the stored marts."""
    lake = new_lake(spark, "invariants")
    pipeline.run_chain(lake, read_raw_tables(spark, raw_dir))
    return quality.mart_invariant_checks(
        lake.read("gold", "dm_market_games_overview"), lake.read("gold", "dm_player_engagement"),
        lake.read("gold", "dm_genre_performance"), lake.read("gold", "dm_price_vs_feedback"),
    )


def country_engagement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The player engagement mart rolled up to countries with a review-weighted rate."""
    engagement = gold.player_engagement(_clean(spark, raw_dir, "players"), _clean(spark, raw_dir, "reviews_l"))
    return reports.country_engagement(engagement)


# ------------------------------------------------------------------ reports

def game_distinct_players_exact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per game: exact distinct reviewing players and review rows."""
    return reports.game_distinct_players_exact(_clean(spark, raw_dir, "reviews_l"))


def game_distinct_players_sketch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per game: a mergeable HyperLogLog sketch of reviewing players and its estimate."""
    return reports.game_player_sketches(_clean(spark, raw_dir, "reviews_l"))


def genre_distinct_players_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per genre: approximate distinct reviewing players from merged per-game sketches."""
    return reports.genre_distinct_players_approx(
        _clean(spark, raw_dir, "games_list"), _clean(spark, raw_dir, "games_description"),
        _clean(spark, raw_dir, "game_prices"), _clean(spark, raw_dir, "reviews_l"),
    )


def description_genre_override_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Catalogue games paired with matching store pages, flagging differing genre sets."""
    return reports.description_genre_override_report(
        _clean(spark, raw_dir, "games_list"), _clean(spark, raw_dir, "games_description")
    )


def title_resolution_fanout(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per scraped-review title: catalogue rows matched under the strict and the whitespace-collapsing keys."""
    return reports.title_resolution_fanout(
        _clean(spark, raw_dir, "reviews_m"), _clean(spark, raw_dir, "games_list")
    )


def shared_title_games(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Catalogue titles shared by several game ids."""
    return reports.shared_title_games(_clean(spark, raw_dir, "games_list"))


def unmatched_review_titles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Scraped reviews whose title matches no catalogue game, per title key."""
    return reports.unmatched_review_titles(
        _clean(spark, raw_dir, "reviews_m"), _clean(spark, raw_dir, "games_list")
    )


def orphan_reviews_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per review feed: cleaned reviews of games missing from the catalogue."""
    return reports.orphan_reviews_report(
        _clean(spark, raw_dir, "games_list"), _clean(spark, raw_dir, "reviews_l"),
        _clean(spark, raw_dir, "reviews_s"),
    )


def player_country_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Players listed with several countries, and the country the engagement mart keeps."""
    return reports.player_country_conflicts(_clean(spark, raw_dir, "players"))


def game_owner_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per game id in libraries: owning players and library entries."""
    return reports.game_owner_counts(_clean(spark, raw_dir, "purchased_games"))


def player_library_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per player: library rows, entries and distinct games owned."""
    return reports.player_library_summary(_clean(spark, raw_dir, "purchased_games"))


def reviews_by_owners(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per reviewed game: reviews by owners of the game and both groups' recommendation rates."""
    return reports.reviews_by_owners(
        _clean(spark, raw_dir, "reviews_l"), _clean(spark, raw_dir, "purchased_games")
    )


def short_review_game_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per game of the short-review feed: reviews, reviewers, votes, first and last dates."""
    return reports.short_review_game_summary(_clean(spark, raw_dir, "reviews_s"))


def review_language_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per review language: volume, share, recommendation rate and mean hours."""
    return reports.review_language_mix(_clean(spark, raw_dir, "reviews_l"))


def review_flag_feedback(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rate, hours and games for free-copy, early-access and ordinary reviews."""
    return reports.review_flag_feedback(_clean(spark, raw_dir, "reviews_l"))


def hot_game_review_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per game: review count, share of all reviews and dense rank by count."""
    return reports.hot_game_review_share(_clean(spark, raw_dir, "reviews_l"))


def game_review_recency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per game and posting year: reviews of the large and short feeds, and the game's release year."""
    return reports.game_review_recency(
        _clean(spark, raw_dir, "games_list"), _clean(spark, raw_dir, "reviews_l"),
        _clean(spark, raw_dir, "reviews_s"),
    )


def release_year_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The games overview rolled up by release year."""
    return reports.release_year_overview(_overview(spark, raw_dir))


def developer_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per developer parsed from the raw catalogue: reviewed games, reviews, rate and mean hours."""
    return reports.developer_performance(_raw(spark, raw_dir, "games_list"), _clean(spark, raw_dir, "reviews_l"))


def publisher_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per publisher parsed from the raw catalogue: reviewed games, reviews, rate and mean hours."""
    return reports.publisher_performance(_raw(spark, raw_dir, "games_list"), _clean(spark, raw_dir, "reviews_l"))


def player_library_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per player: owned games, priced games and the summed newest price of the library."""
    return reports.player_library_value(
        _clean(spark, raw_dir, "purchased_games"), _clean(spark, raw_dir, "game_prices")
    )


# ------------------------------------------------------------------ libraries, prices and wording

def similar_games(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per game the ten games most often found in the same libraries, relative to the owners of either."""
    return affinity.similar_games(_clean(spark, raw_dir, "purchased_games"))


def player_game_recommendations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per player ten games not owned that resemble the owned ones."""
    purchased = _clean(spark, raw_dir, "purchased_games")
    return affinity.player_game_recommendations(purchased, affinity.similar_games(purchased))


def price_period_feedback(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per game and period of unchanged price: the price and the reviews posted while it was in force."""
    return trends.price_period_feedback(_raw(spark, raw_dir, "game_prices"), _clean(spark, raw_dir, "reviews_l"))


def game_rating_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per game and posting day: the recommendation rate of the last 30 days and of all reviews so far."""
    return trends.game_rating_trend(_clean(spark, raw_dir, "reviews_l"))


def review_word_feedback(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per language and word: reviews that use the word and how often they recommend the game."""
    return trends.review_word_feedback(_clean(spark, raw_dir, "reviews_l"))


def raw_column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing, empty and padded values, longest text and distinct values of every raw column."""
    return quality.raw_column_profile(read_raw_tables(configure(spark), raw_dir))


# ------------------------------------------------------------------ markets and missing values

def player_review_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per month of first reviews: the players who review again in each later month."""
    return markets.player_review_retention(_clean(spark, raw_dir, "reviews_l"), _clean(spark, raw_dir, "reviews_s"))


def localisation_demand(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per game and review language: reviews, recommendation rate and whether the game supports it."""
    return markets.localisation_demand(_raw(spark, raw_dir, "games_list"), _clean(spark, raw_dir, "reviews_l"))


def regional_price_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per game and currency: its newest price relative to what the store usually charges for the dollar price."""
    return markets.regional_price_gaps(_raw(spark, raw_dir, "game_prices"))


def unmatched_title_suggestions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For scraped-review titles that match no game: the catalogue titles within a few typing errors."""
    return titles.unmatched_title_suggestions(unmatched_review_titles(spark, raw_dir), _clean(spark, raw_dir, "games_list"))


def short_review_verdicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per short review the likelihood, learnt from the large feed, that its text recommends the game."""
    short = silver.clean_reviews_s(_raw(spark, raw_dir, "reviews_s"), "reviewid")
    return verdicts.short_review_verdicts(_clean(spark, raw_dir, "reviews_l"), short)
