"""Fixed schemas of the raw, silver and gold tables.

Raw feeds bind by position, so column order matters everywhere. Every raw column
is a nullable string; silver and gold columns are typed. Gold columns carry a
comment that is stored with the table (its data dictionary).
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_COLUMNS: dict[str, list[str]] = {
    "games_list": [
        "gameid", "title", "developers", "publishers", "genres",
        "supported_languages", "release_date",
    ],
    "players": ["playerid", "country", "created"],
    "game_prices": ["gameid", "usd", "eur", "gbp", "jpy", "rub", "date_acquired"],
    "purchased_games": ["playerid", "library"],
    "reviews_s": [
        "reviewid", "playerid", "gameid", "review", "helpful", "funny", "awards", "posted",
    ],
    "games_description": [
        "name", "short_description", "long_description", "genres",
        "minimum_system_requirement", "recommend_system_requirement", "release_date",
        "developer", "publisher", "overall_player_rating",
        "number_of_reviews_from_purchased_people", "number_of_english_reviews", "link",
    ],
    "reviews_m": [
        "review", "hours_played", "helpful", "funny", "recommendation", "date",
        "game_name", "username",
    ],
    "reviews_l": [
        "row_id", "app_id", "app_name", "review_id", "language", "review",
        "text_created", "text_updated", "recommended", "votes_helpful", "votes_funny",
        "weighted_vote_score", "comment_count", "steam_purchase", "received_for_free",
        "written_during_early_access", "author_steamid", "author_num_games_owned",
        "author_num_reviews", "author_playtime_forever", "author_playtime_last_two_weeks",
        "author_playtime_at_review", "author_last_played",
    ],
}

RAW_TABLES = list(RAW_COLUMNS)


def raw_schema(table: str) -> T.StructType:
    """All-text schema of a raw feed, in feed column order."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


_STR, _INT, _BIG, _DBL = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_BOOL, _DATE, _STRS = T.BooleanType(), T.DateType(), T.ArrayType(T.StringType(), True)


def _struct(*fields: tuple) -> T.StructType:
    out = []
    for f in fields:
        name, dtype = f[0], f[1]
        meta = {"comment": f[2]} if len(f) > 2 else {}
        out.append(T.StructField(name, dtype, True, meta))
    return T.StructType(out)


SILVER_SCHEMAS: dict[str, T.StructType] = {
    "games_list": _struct(
        ("gameid", _STR), ("game_name", _STR), ("genres", _STRS), ("release_date", _DATE)),
    "players": _struct(("playerid", _STR), ("country", _STR)),
    "game_prices": _struct(("gameid", _STR), ("usd", _DBL)),
    "purchased_games": _struct(("playerid", _STR), ("library", _STRS)),
    "reviews_s": _struct(
        ("playerid", _BIG), ("gameid", _BIG), ("review", _STR), ("helpful", _INT),
        ("funny", _INT), ("posted_date", _DATE)),
    "reviews_m": _struct(
        ("hours_played", _DBL), ("helpful", _INT), ("funny", _INT),
        ("recommended", _BOOL), ("game_name", _STR)),
    "games_description": _struct(
        ("game_name", _STR), ("short_description", _STR), ("long_description", _STR),
        ("genres", _STRS), ("release_date", _DATE), ("overall_player_rating", _STR)),
    "reviews_l": _struct(
        ("gameid", _STR), ("game_name", _STR), ("language", _STR), ("review", _STR),
        ("posted_date", _DATE), ("recommended", _BOOL), ("helpful", _INT), ("funny", _INT),
        ("received_for_free", _BOOL), ("written_during_early_access", _BOOL),
        ("playerid", _STR), ("hours_played", _DBL)),
}

GOLD_SCHEMAS: dict[str, T.StructType] = {
    "dm_market_games_overview": _struct(
        ("gameid", _STR, "Game id"),
        ("game_name", _STR, "Game title as listed in the catalogue"),
        ("release_date", _DATE, "Release date"),
        ("price_usd", _DBL, "Newest US-dollar price"),
        ("genres", _STRS, "Catalogue genres"),
        ("reviews_total_cnt", _BIG, "Reviews from both review feeds, counted per catalogue match"),
        ("reviews_positive_cnt", _BIG, "Reviews that recommend the game"),
        ("reviews_negative_cnt", _BIG, "Reviews that do not recommend the game"),
        ("recommendation_rate", _DBL, "Positive reviews divided by all reviews"),
        ("avg_hours_played", _DBL, "Mean playtime at review, in hours"),
        ("players_total_cnt", _BIG, "Review count again; it counts reviews, not distinct players"),
    ),
    "dm_player_engagement": _struct(
        ("playerid", _STR, "Player id"),
        ("country", _STR, "Country; the smallest listed one when a player has several"),
        ("games_reviewed_cnt", _BIG, "Distinct games the player reviewed"),
        ("total_hours_played", _DBL, "Playtime at review summed over reviews, in hours"),
        ("avg_hours_per_game", _DBL, "Total hours divided by distinct games reviewed"),
        ("reviews_total_cnt", _BIG, "Reviews written"),
        ("recommendation_rate", _DBL, "Share of the player's reviews that recommend"),
        ("helpful_votes_total", _BIG, "Helpful votes received"),
        ("funny_votes_total", _BIG, "Funny votes received"),
    ),
    "dm_genre_performance": _struct(
        ("genre", _STR, "Genre, from the store page when one matches, else the catalogue"),
        ("games_cnt", _BIG, "Distinct priced, reviewed games in the genre"),
        ("avg_price", _DBL, "Mean US-dollar price over the genre's game rows"),
        ("players_total_cnt", _BIG, "Reviews of the genre's games; counts reviews, not players"),
        ("recommendation_rate", _DBL, "Review-weighted share of recommending reviews"),
        ("avg_hours_played", _DBL, "Review-weighted mean playtime"),
    ),
    "dm_price_vs_feedback": _struct(
        ("price_bucket", _STR, "Price band: 0-10, 10-20, 20-30 or 30+ (negative prices included)"),
        ("games_cnt", _BIG, "Distinct games in the band"),
        ("avg_rating", _DBL, "Unweighted mean of per-game recommendation rates"),
        ("recommendation_rate", _DBL, "Unweighted mean of per-game recommendation rates"),
        ("avg_hours_played", _DBL, "Unweighted mean of per-game mean hours"),
        ("reviews_total_cnt", _BIG, "Reviews of the band's games"),
    ),
}

MART_TABLES = list(GOLD_SCHEMAS)

# Partial results of the raw feeds, which deliveries add to and marts are built from.
PARTIAL_SCHEMAS: dict[str, T.StructType] = {
    "newest_prices": _struct(("gameid", _STR), ("date_acquired", _DATE), ("usd", _STR)),
    "game_sums": _struct(("gameid", _STR), ("cnt", _BIG), ("pos", _BIG), ("hours", _DBL)),
    "title_sums": _struct(("game_name", _STR), ("cnt", _BIG), ("pos", _BIG), ("hours", _DBL)),
    "player_game_sums": _struct(
        ("playerid", _STR), ("gameid", _STR), ("reviews", _BIG), ("positive", _BIG), ("hours", _DBL),
        ("helpful", _BIG), ("funny", _BIG)),
    "player_countries": _struct(("playerid", _STR), ("country", _STR)),
}


def ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, with comments where a field carries one."""
    parts = []
    for f in schema.fields:
        part = f"`{f.name}` {f.dataType.simpleString()}"
        comment = f.metadata.get("comment")
        if comment:
            part += " COMMENT '" + comment.replace("'", "\\'") + "'"
        parts.append(part)
    return ", ".join(parts)
