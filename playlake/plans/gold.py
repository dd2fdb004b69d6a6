"""Gold marts built from the silver tables.

The review feeds are the large inputs. Every mart reduces them to one row per
game or per player (partial aggregation first, so a hot game is pre-combined on
the map side) before joining to the small catalogue tables. Multiplicities of
the row-level definitions are kept exactly: a review counts once per matching
catalogue row, so ``k`` identical catalogue rows multiply a game's counts by
``k * k`` in the overview.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import (
    PRICE_BANDS,
    collapsed_title_key,
    literal_pattern_title_key,
    minutes_to_hours,
    price_band,
    safe_ratio,
)
from playlake.operators import all_not_null, explode_values, order_by_labels, union_all

TitleKey = Callable[[Column], Column]


# ---------------------------------------------------------------- games overview

def overview_games(games: DataFrame, title_key: TitleKey = literal_pattern_title_key) -> DataFrame:
    """Catalogue rows the overview uses: id, name, release date and genres present."""
    return games.where(all_not_null("gameid", "game_name", "release_date", "genres")).select(
        "gameid", "game_name", "release_date", "genres", title_key(F.col("game_name")).alias("title_key")
    )


def _scraped(reviews_m: DataFrame, title_key: TitleKey, divisor: float) -> DataFrame:
    return reviews_m.where(all_not_null("game_name", "recommended", "hours_played")).select(
        title_key(F.col("game_name")).alias("title_key"),
        "recommended",
        (F.col("hours_played") / F.lit(divisor)).alias("hours_played"),
    )


def _large(reviews_l: DataFrame) -> DataFrame:
    return reviews_l.where(all_not_null("gameid", "recommended", "hours_played")).select(
        "gameid", "recommended", minutes_to_hours(F.col("hours_played")).alias("hours_played")
    )


def _review_sums(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count_if(F.col("recommended")).alias("pos"),
        F.sum("hours_played").alias("hours"),
    )


def game_review_sums(reviews_l: DataFrame) -> DataFrame:
    """Per game id in the large feed: review count, positives and hours."""
    return _review_sums(_large(reviews_l), "gameid")


def title_review_sums(reviews_m: DataFrame) -> DataFrame:
    """Per title in the scraped feed: review count, positives and hours as they stand there."""
    return _review_sums(reviews_m.where(all_not_null("game_name", "recommended", "hours_played")), "game_name")


def sums_by_title_key(title_sums: DataFrame, title_key: TitleKey, hours_divisor: float) -> DataFrame:
    """``title_review_sums`` added up over the titles that share a key."""
    return title_sums.groupBy(title_key(F.col("game_name")).alias("title_key")).agg(
        F.sum("cnt").alias("cnt"), F.sum("pos").alias("pos"), (F.sum("hours") / F.lit(hours_divisor)).alias("hours"))


def unified_game_reviews(
    games: DataFrame,
    reviews_l: DataFrame,
    reviews_m: DataFrame,
    title_key: TitleKey = literal_pattern_title_key,
    scraped_hours_divisor: float = 60.0,
) -> DataFrame:
    """Both review feeds resolved to catalogue game ids, one row per review and match.

    Large-feed reviews match by id, scraped reviews by title key; a review
    matching ``k`` catalogue rows appears ``k`` times. Hours are in hours.
    """
    g = overview_games(games, title_key)
    large = _large(reviews_l).join(g.select("gameid"), "gameid").select(
        F.lit("reviews_l").alias("source"), "gameid", "recommended", "hours_played"
    )
    scraped = _scraped(reviews_m, title_key, scraped_hours_divisor).join(
        g.select("gameid", "title_key"), "title_key"
    ).select(F.lit("reviews_m").alias("source"), "gameid", "recommended", "hours_played")
    return large.unionByName(scraped)


def overview_review_totals(
    games: DataFrame,
    reviews_l: DataFrame,
    reviews_m: DataFrame,
    title_key: TitleKey = literal_pattern_title_key,
    scraped_hours_divisor: float = 60.0,
) -> DataFrame:
    """Per game id: count, positives and hours of the unified review rows.

    Equal to grouping ``unified_game_reviews`` by game id, but each feed is
    aggregated before it meets the catalogue: large-feed sums per game are
    multiplied by the game's number of catalogue rows, and scraped sums per
    title key are attributed to every catalogue row with that key.
    """
    scraped = _review_sums(_scraped(reviews_m, title_key, scraped_hours_divisor), "title_key")
    return overview_totals_from_sums(games, game_review_sums(reviews_l), scraped, title_key)


def overview_totals_from_sums(
    games: DataFrame, large_sums: DataFrame, scraped_sums: DataFrame, title_key: TitleKey = literal_pattern_title_key
) -> DataFrame:
    """``overview_review_totals`` from the sums of each feed, per ``gameid`` and per ``title_key``."""
    g = overview_games(games, title_key)
    rows_per_game = g.groupBy("gameid").agg(F.count(F.lit(1)).alias("k"))
    large = large_sums.join(rows_per_game, "gameid").select(
        "gameid",
        (F.col("cnt") * F.col("k")).alias("cnt"),
        (F.col("pos") * F.col("k")).alias("pos"),
        (F.col("hours") * F.col("k")).alias("hours"),
    )
    scraped = scraped_sums.join(g.select("gameid", "title_key"), "title_key").select(
        "gameid", "cnt", "pos", "hours"
    )
    return union_all([large, scraped]).groupBy("gameid").agg(
        F.sum("cnt").alias("cnt"), F.sum("pos").alias("pos"), F.sum("hours").alias("hours")
    )


def market_games_overview(
    games: DataFrame,
    prices: DataFrame,
    reviews_l: DataFrame,
    reviews_m: DataFrame,
    title_key: TitleKey = literal_pattern_title_key,
    scraped_hours_divisor: float = 60.0,
) -> DataFrame:
    """Per priced, reviewed, dated game: price, review counts, rate and mean hours.

    Defaults reproduce the established mart: the title key replaces a literal
    backslash-s sequence instead of collapsing whitespace, and scraped hours are
    divided by 60. ``market_games_overview_corrected`` fixes both. Prices hold
    one row per game, as ``clean_game_prices`` produces.
    """
    totals = overview_review_totals(games, reviews_l, reviews_m, title_key, scraped_hours_divisor)
    return overview_from_totals(games, prices, totals, title_key)


def overview_from_totals(
    games: DataFrame, prices: DataFrame, totals: DataFrame, title_key: TitleKey = literal_pattern_title_key
) -> DataFrame:
    """The games overview from the review totals per game id."""
    g = overview_games(games, title_key)
    groups = g.groupBy("gameid", "game_name", "release_date", "genres").agg(
        F.count(F.lit(1)).alias("m")
    )
    priced = prices.where(F.col("usd").isNotNull()).select("gameid", F.col("usd").alias("price_usd"))
    joined = groups.join(priced, "gameid").join(totals, "gameid")
    total = (F.col("m") * F.col("cnt")).cast("bigint")
    positive = (F.col("m") * F.col("pos")).cast("bigint")
    return joined.where(F.col("cnt") > 0).select(
        "gameid",
        "game_name",
        "release_date",
        "price_usd",
        "genres",
        total.alias("reviews_total_cnt"),
        positive.alias("reviews_positive_cnt"),
        (total - positive).alias("reviews_negative_cnt"),
        safe_ratio(F.col("pos"), F.col("cnt")).alias("recommendation_rate"),
        safe_ratio(F.col("hours"), F.col("cnt")).alias("avg_hours_played"),
        total.alias("players_total_cnt"),
    )


def market_games_overview_corrected(
    games: DataFrame, prices: DataFrame, reviews_l: DataFrame, reviews_m: DataFrame
) -> DataFrame:
    """The overview with titles matched across whitespace runs and scraped hours undivided."""
    return market_games_overview(
        games, prices, reviews_l, reviews_m,
        title_key=collapsed_title_key, scraped_hours_divisor=1.0,
    )


# ------------------------------------------------------------- player engagement

def player_countries(players: DataFrame) -> DataFrame:
    """One country per player: the smallest in code-point order, so reruns agree."""
    return players.where(F.col("playerid").isNotNull()).groupBy("playerid").agg(
        F.min("country").alias("country")
    )


def player_game_sums(reviews_l: DataFrame) -> DataFrame:
    """Per (player, game): reviews, positives, hours and votes.

    This is the first of two aggregation levels; counting its rows per player
    gives exact distinct games without a separate distinct-aggregate stage.
    """
    rows = reviews_l.where(
        all_not_null("playerid", "gameid", "hours_played", "recommended", "helpful", "funny")
    )
    return rows.groupBy("playerid", "gameid").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("recommended")).alias("positive"),
        F.sum(minutes_to_hours(F.col("hours_played"))).alias("hours"),
        F.sum(F.col("helpful").cast("bigint")).alias("helpful"),
        F.sum(F.col("funny").cast("bigint")).alias("funny"),
    )


def engagement_from_sums(countries: DataFrame, pair_sums: DataFrame) -> DataFrame:
    """Player engagement rows from per-(player, game) sums and one country per player."""
    per_player = pair_sums.groupBy("playerid").agg(
        F.count(F.lit(1)).alias("games_reviewed_cnt"),
        F.sum("hours").alias("total_hours_played"),
        F.sum("reviews").alias("reviews_total_cnt"),
        F.sum("positive").alias("positive"),
        F.sum("helpful").alias("helpful_votes_total"),
        F.sum("funny").alias("funny_votes_total"),
    )
    return countries.join(per_player, "playerid").select(
        "playerid",
        "country",
        F.col("games_reviewed_cnt").cast("bigint").alias("games_reviewed_cnt"),
        "total_hours_played",
        (F.col("total_hours_played") / F.col("games_reviewed_cnt")).alias("avg_hours_per_game"),
        F.col("reviews_total_cnt").cast("bigint").alias("reviews_total_cnt"),
        safe_ratio(F.col("positive"), F.col("reviews_total_cnt")).alias("recommendation_rate"),
        F.col("helpful_votes_total").cast("bigint").alias("helpful_votes_total"),
        F.col("funny_votes_total").cast("bigint").alias("funny_votes_total"),
    )


def player_engagement(players: DataFrame, reviews_l: DataFrame) -> DataFrame:
    """Per known player with large-feed reviews: country, games, hours, rate and votes."""
    return engagement_from_sums(player_countries(players), player_game_sums(reviews_l))


# ------------------------------------------------------------- genre performance

def genre_game_rows(games: DataFrame, descriptions: DataFrame, prices: DataFrame) -> DataFrame:
    """Priced catalogue rows with genres, preferring a matching store page's genres.

    Each catalogue row pairs with every store page of equal collapsed title (or
    with none); the page's genres win even when empty. Rows: gameid, title_key,
    price, genres.
    """
    g = games.where(all_not_null("gameid", "game_name")).select(
        "gameid", collapsed_title_key(F.col("game_name")).alias("title_key"),
        F.col("genres").alias("catalogue_genres"),
    )
    d = descriptions.select(
        collapsed_title_key(F.col("game_name")).alias("title_key"),
        F.col("genres").alias("page_genres"),
    )
    p = prices.where(F.col("usd").isNotNull()).select("gameid", F.col("usd").alias("price"))
    rows = g.join(d, "title_key", "left").join(p, "gameid")
    return rows.select(
        "gameid", "title_key", "price",
        F.coalesce("page_genres", "catalogue_genres").alias("genres"),
    ).where(F.col("genres").isNotNull())


def game_review_totals_from_rows(
    game_rows: DataFrame, reviews_l: DataFrame, reviews_m: DataFrame
) -> DataFrame:
    """Per game id: review count, positives and hours merged from both feeds.

    Large-feed hours are minutes divided by 60; scraped hours are used as they
    are, and a scraped review counts once per game row of equal title key.
    """
    large = reviews_l.where(all_not_null("gameid", "playerid", "recommended", "hours_played"))
    large = large.select("gameid", "recommended", minutes_to_hours(F.col("hours_played")).alias("hours_played"))
    scraped = _review_sums(_scraped(reviews_m, collapsed_title_key, 1.0), "title_key")
    return game_totals_from_sums(game_rows, _review_sums(large, "gameid"), scraped)


def game_totals_from_sums(game_rows: DataFrame, large_sums: DataFrame, scraped_sums: DataFrame) -> DataFrame:
    """``game_review_totals_from_rows`` from the sums of each feed, per ``gameid`` and per ``title_key``."""
    scraped = scraped_sums.join(
        game_rows.select("title_key", "gameid"), "title_key"
    ).select("gameid", "cnt", "pos", "hours")
    merged = union_all([large_sums, scraped]).groupBy("gameid").agg(
        F.sum("cnt").alias("reviews_cnt"),
        F.sum("pos").alias("pos_cnt"),
        F.sum("hours").alias("sum_hours"),
    )
    return merged.select(
        "gameid",
        F.col("reviews_cnt").cast("bigint").alias("reviews_cnt"),
        F.col("pos_cnt").cast("bigint").alias("pos_cnt"),
        "sum_hours",
    )


def game_review_totals(
    games: DataFrame, descriptions: DataFrame, prices: DataFrame,
    reviews_l: DataFrame, reviews_m: DataFrame,
) -> DataFrame:
    """Per game id: merged review count, positives and hours, as the genre mart counts them."""
    return game_review_totals_from_rows(
        genre_game_rows(games, descriptions, prices), reviews_l, reviews_m
    )


def genre_performance(
    games: DataFrame, descriptions: DataFrame, prices: DataFrame,
    reviews_l: DataFrame, reviews_m: DataFrame,
) -> DataFrame:
    """Per genre: priced reviewed games, mean price, reviews, weighted rate and hours.

    A game counts in full toward each of its genres; unreviewed games count
    nowhere. Distinct games are counted in two aggregation levels (genre and
    game first), which avoids an expand stage and bounds the work of a popular
    genre by its number of games.
    """
    rows = genre_game_rows(games, descriptions, prices)
    return genres_from_totals(rows, game_review_totals_from_rows(rows, reviews_l, reviews_m))


def genres_from_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """The genre mart from priced catalogue rows and the review totals per game id."""
    per_genre_game = (
        explode_values(rows.select("gameid", "price", "genres"), "genres", "genre")
        .join(totals, "gameid")
        .groupBy("genre", "gameid")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("price").alias("price_sum"),
            F.sum("reviews_cnt").alias("cnt"),
            F.sum("pos_cnt").alias("pos"),
            F.sum("sum_hours").alias("hours"),
        )
    )
    per_genre = per_genre_game.groupBy("genre").agg(
        F.count(F.lit(1)).alias("games_cnt"),
        F.sum("n").alias("n"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("cnt").alias("cnt"),
        F.sum("pos").alias("pos"),
        F.sum("hours").alias("hours"),
    )
    return per_genre.select(
        "genre",
        F.col("games_cnt").cast("bigint").alias("games_cnt"),
        (F.col("price_sum") / F.col("n")).alias("avg_price"),
        F.col("cnt").cast("bigint").alias("players_total_cnt"),
        safe_ratio(F.col("pos"), F.col("cnt")).alias("recommendation_rate"),
        safe_ratio(F.col("hours"), F.col("cnt")).alias("avg_hours_played"),
    )


# -------------------------------------------------------------- price vs feedback

def price_vs_feedback(overview: DataFrame) -> DataFrame:
    """Per price band of the overview: games, unweighted mean rate and hours, reviews.

    Returned in band order 0-10, 10-20, 20-30, 30+.
    """
    rows = overview.where(F.col("price_usd").isNotNull() & (F.col("reviews_total_cnt") > 0))
    banded = rows.select(
        price_band(F.col("price_usd")).alias("price_bucket"),
        "gameid", "recommendation_rate", "avg_hours_played", "reviews_total_cnt",
    )
    out = banded.groupBy("price_bucket").agg(
        F.count_distinct("gameid").alias("games_cnt"),
        F.avg("recommendation_rate").alias("avg_rating"),
        F.avg("recommendation_rate").alias("recommendation_rate"),
        F.avg("avg_hours_played").alias("avg_hours_played"),
        F.sum("reviews_total_cnt").cast("bigint").alias("reviews_total_cnt"),
    )
    out = out.select(
        "price_bucket", F.col("games_cnt").cast("bigint").alias("games_cnt"),
        "avg_rating", "recommendation_rate", "avg_hours_played", "reviews_total_cnt",
    )
    return order_by_labels(out, "price_bucket", PRICE_BANDS)


__all__ = [
    "PRICE_BANDS", "game_review_totals", "genre_game_rows", "genre_performance",
    "market_games_overview", "market_games_overview_corrected", "overview_review_totals",
    "player_engagement", "price_vs_feedback", "unified_game_reviews",
]
