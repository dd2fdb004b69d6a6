"""Cleaning jobs: one raw (bronze) feed in, one typed silver table out.

Each job is a pure function of the raw DataFrame: a filter on the raw text
followed by a projection of typed columns. Rows are dropped for missing
required values or text that does not parse; strict columns whose text is bad
in a *kept* row stop the job instead. Only ``clean_game_prices`` reduces rows
(to one per game); all other jobs keep repeated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import (
    display_date,
    epoch_seconds,
    epoch_to_date,
    flag,
    grouped_number,
    hash_shard,
    id_list,
    iso_date,
    kept_and_readable,
    label_to_boolean,
    mixed_quoted_list,
    number,
    quoted_list,
    strict,
    strip_boilerplate,
    vote_within_cap,
    whole_number,
)
from playlake.operators import all_not_null, latest_per_key

VOTE_CAP = 1000
LOAD_SHARDS = 4


def games_list_keep() -> Column:
    """Catalogue rows kept: id, title and a readable genre list."""
    return all_not_null("gameid", "title", quoted_list(F.col("genres")))


def clean_games_list(raw: DataFrame) -> DataFrame:
    """Catalogue with parsed genre lists; an unreadable release date becomes NULL."""
    genres = quoted_list(F.col("genres"))
    return raw.where(games_list_keep()).select(
        "gameid",
        F.col("title").alias("game_name"),
        genres.alias("genres"),
        iso_date(F.col("release_date")).alias("release_date"),
    )


def players_keep() -> Column:
    """Player rows kept: id and country present."""
    return all_not_null("playerid", "country")


def clean_players(raw: DataFrame) -> DataFrame:
    """Players that have an id and a country; values are copied unchanged."""
    return raw.where(players_keep()).select("playerid", "country")


def price_candidate() -> Column:
    """A raw price row that may become a game's current price: id, price and a valid date."""
    return all_not_null("gameid", "usd", iso_date(F.col("date_acquired")))


def price_candidates(raw: DataFrame) -> DataFrame:
    """Candidate price rows with their parsed date.

    Filtering comes before ranking, so a newer row without a price never hides
    an older price.
    """
    return raw.where(price_candidate()).select(
        "gameid", iso_date(F.col("date_acquired")).alias("date_acquired"), "usd"
    )


def newest_price(candidates: DataFrame) -> DataFrame:
    """Newest candidate per game; same-day ties go to the greatest raw price text."""
    return latest_per_key(candidates, "gameid", ["date_acquired", "usd"])


def price_value(usd_text: str = "usd") -> Column:
    """The stored price: raw text without commas as a double; bad text stops the job."""
    return strict(grouped_number(F.col(usd_text)), F.col(usd_text), "usd price")


def clean_game_prices(raw: DataFrame) -> DataFrame:
    """Newest valid US-dollar price per game."""
    newest = newest_price(price_candidates(raw)).where(price_value().isNotNull())
    return newest.select("gameid", price_value().alias("usd"))


def purchased_games_keep() -> Column:
    """Library rows kept: player id and library present."""
    return all_not_null("playerid", "library")


def clean_purchased_games(raw: DataFrame) -> DataFrame:
    """Player libraries as arrays of game-id text; a malformed kept list stops the job."""
    library = id_list(F.col("library"))
    rows = raw.where(kept_and_readable(purchased_games_keep(), (library, F.col("library"), "library")))
    return rows.select("playerid", library.alias("library"))


def reviews_s_keep() -> Column:
    """Short reviews kept: ids, text and votes present, and a valid posting date."""
    return all_not_null("playerid", "gameid", "review", "helpful", "funny", iso_date(F.col("posted")))


def clean_reviews_s(raw: DataFrame, *raw_columns: str) -> DataFrame:
    """Short reviews with 64-bit ids, 32-bit votes and a posting date; no vote cap.

    ``raw_columns`` are kept beside them, unchanged.
    """
    posted = iso_date(F.col("posted"))
    types = {"playerid": "bigint", "gameid": "bigint", "helpful": "int", "funny": "int"}
    whole = {name: whole_number(F.col(name), dtype) for name, dtype in types.items()}
    readable = [(value, F.col(name), name) for name, value in whole.items()]
    return raw.where(kept_and_readable(reviews_s_keep(), *readable)).select(
        whole["playerid"].alias("playerid"),
        whole["gameid"].alias("gameid"),
        "review",
        whole["helpful"].alias("helpful"),
        whole["funny"].alias("funny"),
        posted.alias("posted_date"),
        *raw_columns,
    )


def _recommendation() -> Column:
    return label_to_boolean(F.col("recommendation"), "recommended", "not recommended")


def reviews_m_keep() -> Column:
    """Scraped reviews kept: values present, votes within the cap, a known label."""
    return (
        all_not_null("hours_played", "helpful", "funny", "game_name", _recommendation())
        & vote_within_cap(F.col("helpful"), VOTE_CAP, allow_plus=False)
        & vote_within_cap(F.col("funny"), VOTE_CAP, allow_plus=False)
    )


def clean_reviews_m(raw: DataFrame) -> DataFrame:
    """Title-keyed scraped reviews without vote outliers or unknown labels."""
    values = {
        "hours_played": grouped_number(F.col("hours_played")),
        "helpful": whole_number(F.col("helpful"), "int"),
        "funny": whole_number(F.col("funny"), "int"),
    }
    readable = [(value, F.col(name), name) for name, value in values.items()]
    return raw.where(kept_and_readable(reviews_m_keep(), *readable)).select(
        *[value.alias(name) for name, value in values.items()],
        _recommendation().alias("recommended"),
        "game_name",
    )


def games_description_keep() -> Column:
    """Store pages kept: texts present, readable tags and a valid display date."""
    return all_not_null(
        "name", "short_description", "long_description", "genres", "overall_player_rating",
        mixed_quoted_list(F.col("genres")), display_date(F.col("release_date")),
    )


def clean_games_description(raw: DataFrame) -> DataFrame:
    """Store pages with parsed tags and display dates, boilerplate heading removed."""
    genres = mixed_quoted_list(F.col("genres"))
    released = display_date(F.col("release_date"))
    return raw.where(games_description_keep()).select(
        F.col("name").alias("game_name"),
        "short_description",
        strip_boilerplate(F.col("long_description")).alias("long_description"),
        genres.alias("genres"),
        released.alias("release_date"),
        "overall_player_rating",
    )


REVIEWS_L_REQUIRED = [
    "app_id", "app_name", "language", "review", "votes_helpful", "votes_funny",
    "author_playtime_at_review", "recommended", "received_for_free",
    "written_during_early_access", "author_steamid",
]


def reviews_l_keep() -> Column:
    """Row filter of the large review export."""
    return (
        all_not_null(*REVIEWS_L_REQUIRED, epoch_seconds(F.col("text_created")))
        & vote_within_cap(F.col("votes_helpful"), VOTE_CAP)
        & vote_within_cap(F.col("votes_funny"), VOTE_CAP)
    )


def clean_reviews_l(raw: DataFrame) -> DataFrame:
    """Large review export: UTC posting date, strict flags, capped votes, minutes kept."""
    flags = ("recommended", "received_for_free", "written_during_early_access")
    values = {name: flag(F.col(name)) for name in flags}
    values |= {name: whole_number(F.col(name), "int") for name in ("votes_helpful", "votes_funny")}
    values["author_playtime_at_review"] = number(F.col("author_playtime_at_review"))
    readable = [(value, F.col(name), name) for name, value in values.items()]
    return raw.where(kept_and_readable(reviews_l_keep(), *readable)).select(
        F.col("app_id").alias("gameid"),
        F.col("app_name").alias("game_name"),
        "language",
        "review",
        epoch_to_date(epoch_seconds(F.col("text_created"))).alias("posted_date"),
        values["recommended"].alias("recommended"),
        values["votes_helpful"].alias("helpful"),
        values["votes_funny"].alias("funny"),
        values["received_for_free"].alias("received_for_free"),
        values["written_during_early_access"].alias("written_during_early_access"),
        F.col("author_steamid").alias("playerid"),
        values["author_playtime_at_review"].alias("hours_played"),
    )


def reviews_l_shard(n: int = LOAD_SHARDS) -> Column:
    """Load shard of a raw large-feed row: CRC-32 of ``text_created`` modulo ``n``."""
    return hash_shard(F.col("text_created"), n)


# Row filters of the jobs that keep one output row per kept input row.
ROW_FILTERS = {
    "games_list": games_list_keep,
    "players": players_keep,
    "purchased_games": purchased_games_keep,
    "reviews_s": reviews_s_keep,
    "reviews_m": reviews_m_keep,
    "games_description": games_description_keep,
    "reviews_l": reviews_l_keep,
}

CLEANERS = {
    "games_list": clean_games_list,
    "players": clean_players,
    "game_prices": clean_game_prices,
    "purchased_games": clean_purchased_games,
    "reviews_s": clean_reviews_s,
    "reviews_m": clean_reviews_m,
    "games_description": clean_games_description,
    "reviews_l": clean_reviews_l,
}
