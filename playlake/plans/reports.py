"""Analytical reports over the cleaned tables.

Each report reduces the large review feeds with partially aggregated group-bys
before any join. Distinct counts are computed in two aggregation levels (key and
value first, then key), which keeps a hot key's work spread across tasks.
Shares of a grand total are computed from grouped rows, never from the feed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import (
    collapsed_title_key,
    grouped_number,
    is_whole_number,
    minutes_to_hours,
    quoted_list,
    safe_ratio,
    strict_title_key,
)
from playlake.operators import (
    all_not_null,
    distinct_sketch,
    merge_sketches,
    sketch_estimate,
)
from playlake.plans.gold import genre_game_rows
from playlake.plans.silver import price_candidates, price_value


def _numeric_sorted(values: F.Column) -> F.Column:
    """Sort id text by numeric value (text breaks ties); non-numbers go first."""
    keyed = F.transform(values, lambda v: F.struct(v.try_cast("decimal(38,0)").alias("n"), v.alias("v")))
    return F.transform(F.array_sort(keyed), lambda s: s["v"])


def _catalogue(games: DataFrame) -> DataFrame:
    return games.where(all_not_null("gameid", "game_name"))


# ---------------------------------------------------------------- prices

def game_price_history_stats(raw_prices: DataFrame) -> DataFrame:
    """Per game: valid numeric price observations, their range and dates, and the newest price.

    One group-by computes both the statistics and the newest candidate
    (``max`` over date and raw price text), so the history is shuffled once.
    """
    cand = price_candidates(raw_prices).withColumn("value", grouped_number(F.col("usd")))
    numeric = F.col("value").isNotNull()
    agg = cand.groupBy("gameid").agg(
        F.count_if(numeric).alias("observations"),
        F.min("value").alias("min_usd"),
        F.max("value").alias("max_usd"),
        F.min(F.when(numeric, F.col("date_acquired"))).alias("first_date"),
        F.max(F.when(numeric, F.col("date_acquired"))).alias("last_date"),
        F.max(F.struct("date_acquired", "usd")).alias("newest"),
    )
    return agg.where(F.col("observations") > 0).select(
        "gameid",
        F.col("observations").cast("bigint").alias("observations"),
        "min_usd", "max_usd", "first_date", "last_date",
        price_value("newest.usd").alias("latest_usd"),
    )


# ---------------------------------------------------------------- titles

def description_genre_override_report(games: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Catalogue games paired with matching store pages, flagging differing genre sets."""
    g = _catalogue(games).select(
        "gameid", "game_name", F.col("genres").alias("catalogue_genres"),
        collapsed_title_key(F.col("game_name")).alias("k"),
    )
    d = descriptions.select(
        F.col("genres").alias("description_genres"),
        collapsed_title_key(F.col("game_name")).alias("k"),
    )
    same = (F.size(F.array_except("catalogue_genres", "description_genres")) == 0) & (
        F.size(F.array_except("description_genres", "catalogue_genres")) == 0
    )
    return g.join(d, "k").select(
        "gameid", "game_name", "catalogue_genres", "description_genres",
        F.coalesce(same, F.lit(False)).alias("same_set"),
    )


def title_resolution_fanout(reviews_m: DataFrame, games: DataFrame) -> DataFrame:
    """Per scraped title: catalogue rows it matches under the strict and collapsed keys."""
    titles = reviews_m.groupBy("game_name").agg(F.count(F.lit(1)).alias("reviews_cnt")).select(
        "game_name", "reviews_cnt",
        strict_title_key(F.col("game_name")).alias("sk"),
        collapsed_title_key(F.col("game_name")).alias("ck"),
    )
    cat = _catalogue(games)
    strict = cat.groupBy(strict_title_key(F.col("game_name")).alias("sk")).agg(
        F.count(F.lit(1)).alias("strict_matches")
    )
    collapsed = (
        cat.groupBy(collapsed_title_key(F.col("game_name")).alias("ck"), "gameid")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("ck")
        .agg(F.sum("n").alias("collapsed_matches"), F.count(F.lit(1)).alias("distinct_games"))
    )
    out = titles.join(strict, "sk", "left").join(collapsed, "ck", "left")
    return out.select(
        "game_name",
        F.col("reviews_cnt").cast("bigint").alias("reviews_cnt"),
        F.coalesce("strict_matches", F.lit(0)).cast("bigint").alias("strict_matches"),
        F.coalesce("collapsed_matches", F.lit(0)).cast("bigint").alias("collapsed_matches"),
        F.coalesce("distinct_games", F.lit(0)).cast("bigint").alias("distinct_games"),
    )


def shared_title_games(games: DataFrame) -> DataFrame:
    """Catalogue title keys held by two or more distinct game ids."""
    pairs = _catalogue(games).select(
        collapsed_title_key(F.col("game_name")).alias("title_key"), "gameid"
    ).distinct()
    out = pairs.groupBy("title_key").agg(
        F.count(F.lit(1)).alias("games_cnt"), F.collect_list("gameid").alias("ids")
    )
    return out.where(F.col("games_cnt") >= 2).select(
        "title_key",
        F.col("games_cnt").cast("bigint").alias("games_cnt"),
        _numeric_sorted(F.col("ids")).alias("gameids"),
    )


def unmatched_review_titles(reviews_m: DataFrame, games: DataFrame) -> DataFrame:
    """Scraped reviews whose collapsed title key matches no catalogue game, per key."""
    per_key = reviews_m.groupBy(collapsed_title_key(F.col("game_name")).alias("title_key")).agg(
        F.count(F.lit(1)).alias("reviews_cnt")
    )
    known = _catalogue(games).select(collapsed_title_key(F.col("game_name")).alias("title_key"))
    return per_key.join(known, "title_key", "left_anti").select(
        "title_key", F.col("reviews_cnt").cast("bigint").alias("reviews_cnt")
    )


# ---------------------------------------------------------------- review feeds

def orphan_reviews_report(games: DataFrame, reviews_l: DataFrame, reviews_s: DataFrame) -> DataFrame:
    """Per review feed: cleaned reviews, reviews of unknown games, and those games.

    Reviews are counted per game id first; only those per-game counts meet the
    catalogue in the anti-join.
    """
    ids = games.where(F.col("gameid").isNotNull()).select("gameid").distinct()
    numeric_ids = games.select(
        F.when(is_whole_number(F.col("gameid")), F.col("gameid").try_cast("bigint")).alias("gameid")
    ).where(F.col("gameid").isNotNull()).distinct()

    def report(source: str, reviews: DataFrame, catalogue: DataFrame) -> DataFrame:
        per_game = reviews.groupBy("gameid").agg(F.count(F.lit(1)).alias("n"))
        known = catalogue.withColumn("known", F.lit(True))
        orphan = F.col("known").isNull()
        marked = per_game.join(known, "gameid", "left")
        return marked.agg(
            F.sum("n").alias("reviews_cnt"),
            F.sum(F.when(orphan, F.col("n"))).alias("orphan_reviews_cnt"),
            F.count_if(orphan).alias("orphan_games_cnt"),
        ).select(
            F.lit(source).alias("source"),
            F.coalesce("reviews_cnt", F.lit(0)).cast("bigint").alias("reviews_cnt"),
            F.coalesce("orphan_reviews_cnt", F.lit(0)).cast("bigint").alias("orphan_reviews_cnt"),
            F.col("orphan_games_cnt").cast("bigint").alias("orphan_games_cnt"),
        )

    return report("reviews_l", reviews_l.select("gameid"), ids).unionByName(
        report("reviews_s", reviews_s.select("gameid"), numeric_ids)
    )


def game_distinct_players_exact(reviews_l: DataFrame) -> DataFrame:
    """Per game: exact distinct reviewing players and review rows."""
    rows = reviews_l.where(all_not_null("gameid", "playerid", "recommended", "hours_played"))
    pairs = rows.groupBy("gameid", "playerid").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("gameid").agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_players"),
        F.sum("n").cast("bigint").alias("reviews_cnt"),
    )


def game_player_sketches(reviews_l: DataFrame) -> DataFrame:
    """Per game: a mergeable HyperLogLog sketch of reviewing players and its estimate."""
    rows = reviews_l.where(all_not_null("gameid", "playerid", "recommended", "hours_played"))
    return rows.groupBy("gameid").agg(distinct_sketch("playerid").alias("players_sketch")).select(
        "gameid", "players_sketch", sketch_estimate("players_sketch").alias("players_estimate")
    )


def genre_distinct_players_approx(
    games: DataFrame, descriptions: DataFrame, prices: DataFrame, reviews_l: DataFrame
) -> DataFrame:
    """Per genre: approximate distinct reviewing players, merging per-game sketches."""
    genre_games = (
        genre_game_rows(games, descriptions, prices)
        .select("gameid", F.explode("genres").alias("genre"))
        .where(F.col("genre").isNotNull())
        .distinct()
    )
    sketches = game_player_sketches(reviews_l).select("gameid", "players_sketch")
    merged = genre_games.join(sketches, "gameid").groupBy("genre").agg(
        merge_sketches("players_sketch").alias("s")
    )
    return merged.select("genre", sketch_estimate("s").alias("players_estimate"))


def game_owner_counts(purchased: DataFrame) -> DataFrame:
    """Per game id in libraries: distinct owning players and library entries."""
    entries = purchased.select("playerid", F.explode("library").alias("gameid"))
    per_owner = entries.groupBy("gameid", "playerid").agg(F.count(F.lit(1)).alias("n"))
    return per_owner.groupBy("gameid").agg(
        F.count(F.lit(1)).cast("bigint").alias("owners"),
        F.sum("n").cast("bigint").alias("entries"),
    )


def player_library_summary(purchased: DataFrame) -> DataFrame:
    """Per player: library rows, entries and distinct games owned."""
    rows = purchased.groupBy("playerid").agg(
        F.count(F.lit(1)).alias("library_rows"), F.sum(F.size("library")).alias("entries")
    )
    distinct = (
        purchased.select("playerid", F.explode("library").alias("g"))
        .distinct()
        .groupBy("playerid")
        .agg(F.count(F.lit(1)).alias("distinct_games"))
    )
    return rows.join(distinct, "playerid", "left").select(
        "playerid",
        F.col("library_rows").cast("bigint").alias("library_rows"),
        F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce("distinct_games", F.lit(0)).cast("bigint").alias("distinct_games"),
    )


def reviews_by_owners(reviews_l: DataFrame, purchased: DataFrame) -> DataFrame:
    """Per reviewed game: reviews by players who own it, and both groups' rates.

    Reviews are first summed per (game, player); ownership is the distinct set
    of (player, game) library pairs. The join is on both columns, so a hot
    game is spread over its many players.
    """
    sums = reviews_l.groupBy("gameid", "playerid").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("recommended")).alias("pos")
    )
    owned = purchased.select("playerid", F.explode("library").alias("gameid")).distinct()
    owned = owned.withColumn("owner", F.lit(True))
    marked = sums.join(owned, ["gameid", "playerid"], "left")
    is_owner = F.coalesce(F.col("owner"), F.lit(False))
    out = marked.groupBy("gameid").agg(
        F.sum("n").alias("reviews_cnt"),
        F.sum(F.when(is_owner, F.col("n"))).alias("owner_n"),
        F.sum(F.when(is_owner, F.col("pos"))).alias("owner_pos"),
        F.sum(F.when(~is_owner, F.col("n"))).alias("other_n"),
        F.sum(F.when(~is_owner, F.col("pos"))).alias("other_pos"),
    )
    return out.select(
        "gameid",
        F.col("reviews_cnt").cast("bigint").alias("reviews_cnt"),
        F.coalesce("owner_n", F.lit(0)).cast("bigint").alias("owner_reviews_cnt"),
        safe_ratio(F.col("owner_pos"), F.col("owner_n")).alias("owner_recommendation_rate"),
        safe_ratio(F.col("other_pos"), F.col("other_n")).alias("other_recommendation_rate"),
    )


def short_review_game_summary(reviews_s: DataFrame) -> DataFrame:
    """Per game of the short-review feed: reviews, reviewers, votes, first and last dates."""
    pairs = reviews_s.groupBy("gameid", "playerid").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("helpful").cast("bigint")).alias("helpful"),
        F.sum(F.col("funny").cast("bigint")).alias("funny"),
        F.min("posted_date").alias("first"),
        F.max("posted_date").alias("last"),
    )
    return pairs.groupBy("gameid").agg(
        F.sum("n").cast("bigint").alias("reviews_cnt"),
        F.count("playerid").cast("bigint").alias("players_cnt"),
        F.sum("helpful").cast("bigint").alias("helpful_total"),
        F.sum("funny").cast("bigint").alias("funny_total"),
        F.min("first").alias("first_posted"),
        F.max("last").alias("last_posted"),
    )


def review_language_mix(reviews_l: DataFrame) -> DataFrame:
    """Per review language: volume, share of all reviews, rate and mean hours."""
    grouped = reviews_l.groupBy("language").agg(
        F.count(F.lit(1)).alias("reviews_cnt"),
        F.count_if(F.col("recommended")).alias("pos"),
        F.avg(minutes_to_hours(F.col("hours_played"))).alias("avg_hours_played"),
    )
    # One row per language is left here, so a single task can add them up.
    total = F.sum("reviews_cnt").over(Window.partitionBy())
    return grouped.select(
        "language",
        F.col("reviews_cnt").cast("bigint").alias("reviews_cnt"),
        (F.col("reviews_cnt") / total).alias("share"),
        safe_ratio(F.col("pos"), F.col("reviews_cnt")).alias("recommendation_rate"),
        "avg_hours_played",
    )


def review_flag_feedback(reviews_l: DataFrame) -> DataFrame:
    """Rate, hours and games for free-copy, early-access and ordinary reviews."""
    keys = ["received_for_free", "written_during_early_access"]
    per_game = reviews_l.groupBy(*keys, "gameid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("recommended")).alias("pos"),
        F.sum(minutes_to_hours(F.col("hours_played"))).alias("hours"),
        F.count("hours_played").alias("hours_n"),
    )
    out = per_game.groupBy(*keys).agg(
        F.sum("n").alias("reviews_cnt"),
        F.sum("pos").alias("pos"),
        F.sum("hours").alias("hours"),
        F.sum("hours_n").alias("hours_n"),
        F.count("gameid").alias("games_cnt"),
    )
    return out.select(
        *keys,
        F.col("reviews_cnt").cast("bigint").alias("reviews_cnt"),
        safe_ratio(F.col("pos"), F.col("reviews_cnt")).alias("recommendation_rate"),
        safe_ratio(F.col("hours"), F.col("hours_n")).alias("avg_hours_played"),
        F.col("games_cnt").cast("bigint").alias("games_cnt"),
    )


def hot_game_review_share(reviews_l: DataFrame) -> DataFrame:
    """Per game: review count, share of all reviews, and dense rank by count.

    Rank and total come from the distinct count values only (at most about the
    square root of twice the review total), joined back to the games, so no
    task ever sorts the full list of games.
    """
    grouped = reviews_l.groupBy("gameid").agg(F.count(F.lit(1)).alias("reviews_cnt"))
    levels = grouped.groupBy("reviews_cnt").agg(F.count(F.lit(1)).alias("games")).select(
        "reviews_cnt",
        F.dense_rank().over(Window.orderBy(F.col("reviews_cnt").desc())).alias("review_rank"),
        F.sum(F.col("reviews_cnt") * F.col("games")).over(Window.partitionBy()).alias("total"),
    )
    # k distinct counts need at least 1 + 2 + ... + k = k(k+1)/2 reviews, so the
    # levels table has at most sqrt(2 * reviews) rows (about 450k rows for 10^11
    # reviews): small enough to broadcast, and joining it by broadcast avoids a
    # shuffle skewed on common counts such as 1.
    return grouped.join(F.broadcast(levels), "reviews_cnt").select(
        "gameid",
        F.col("reviews_cnt").cast("bigint").alias("reviews_cnt"),
        (F.col("reviews_cnt") / F.col("total")).alias("share"),
        F.col("review_rank").cast("int").alias("review_rank"),
    )


def game_review_recency(games: DataFrame, reviews_l: DataFrame, reviews_s: DataFrame) -> DataFrame:
    """Per game and posting year: reviews of each feed, beside the year of the game's first release.

    Shows whether a game keeps attracting reviews after release. Both feeds are
    counted before they meet, and the catalogue is reduced to one row per game,
    so repeated catalogue rows never multiply reviews.
    """
    def counted(reviews: DataFrame, feed: str) -> DataFrame:
        years = reviews.groupBy(F.col("gameid").cast("string").alias("gameid"),
                                F.year("posted_date").alias("posting_year")).agg(F.count(F.lit(1)).alias("n"))
        return years.select("gameid", "posting_year", *[
            (F.col("n") if name == feed else F.lit(0).cast("bigint")).alias(name)
            for name in ("reviews_l_cnt", "reviews_s_cnt")])

    years = counted(reviews_l, "reviews_l_cnt").unionByName(counted(reviews_s, "reviews_s_cnt"))
    totals = years.groupBy("gameid", "posting_year").agg(
        F.sum("reviews_l_cnt").alias("reviews_l_cnt"), F.sum("reviews_s_cnt").alias("reviews_s_cnt"))
    released = games.groupBy("gameid").agg(F.year(F.min("release_date")).alias("release_year"))
    return totals.join(released, "gameid", "left").select(
        "gameid", "posting_year", "reviews_l_cnt", "reviews_s_cnt",
        (F.col("reviews_l_cnt") + F.col("reviews_s_cnt")).alias("reviews_cnt"), "release_year",
    )


def country_engagement(engagement: DataFrame) -> DataFrame:
    """Player engagement rolled up to countries, with a review-weighted rate."""
    out = engagement.groupBy("country").agg(
        F.count(F.lit(1)).alias("players_cnt"),
        F.sum("reviews_total_cnt").alias("reviews_total_cnt"),
        F.sum("total_hours_played").alias("total_hours_played"),
        F.sum(F.col("recommendation_rate") * F.col("reviews_total_cnt")).alias("weighted"),
    )
    return out.select(
        "country",
        F.col("players_cnt").cast("bigint").alias("players_cnt"),
        F.col("reviews_total_cnt").cast("bigint").alias("reviews_total_cnt"),
        "total_hours_played",
        safe_ratio(F.col("weighted"), F.col("reviews_total_cnt")).alias("recommendation_rate"),
    )


# ---------------------------------------------------------------- players and raw feeds

def player_country_conflicts(players: DataFrame) -> DataFrame:
    """Players listed with two or more distinct countries, and the country kept."""
    distinct = players.where(all_not_null("playerid", "country")).select("playerid", "country").distinct()
    out = distinct.groupBy("playerid").agg(F.collect_list("country").alias("c"))
    out = out.where(F.size("c") >= 2).select("playerid", F.array_sort("c").alias("countries"))
    return out.select("playerid", "countries", F.col("countries")[0].alias("chosen_country"))


def content_digest(columns: list[str]) -> F.Column:
    """SHA-256 of a row's values in ``columns``, equal only for rows that are equal in all of them.

    Each value is preceded by its length and NULL has a mark of its own, so
    shifted, empty and missing values differ.
    """
    def tagged(name: str) -> F.Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[tagged(c) for c in columns]), 256)


def duplicate_review_deliveries(raw_reviews_l: DataFrame) -> DataFrame:
    """Reviews delivered under two or more row numbers, and whether the copies are identical.

    One scan reduces every row to a narrow digest of its content, and one
    group-by gathers digests and row numbers per review id, so review text never
    crosses a shuffle.
    """
    content = [c for c in raw_reviews_l.columns if c not in ("row_id", "review_id")]
    rows = raw_reviews_l.where(F.col("review_id").isNotNull()).select(
        "review_id", "row_id", content_digest(content).alias("digest"))
    per_review = rows.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.collect_list("row_id").alias("ids"),
        (F.min("digest") == F.max("digest")).alias("identical"),
    )
    return per_review.where(F.col("copies") > 1).select(
        "review_id",
        F.col("copies").cast("bigint").alias("copies"),
        _numeric_sorted(F.col("ids")).alias("row_ids"),
        "identical",
    )


# ---------------------------------------------------------------- catalogue cohorts

def release_year_overview(overview: DataFrame) -> DataFrame:
    """Games overview rolled up by release year: games, reviews, weighted rate, mean price."""
    rows = overview.where(F.col("release_date").isNotNull())
    out = rows.groupBy(F.year("release_date").alias("release_year")).agg(
        F.count_distinct("gameid").alias("games_cnt"),
        F.sum("reviews_total_cnt").alias("reviews_total_cnt"),
        F.sum("reviews_positive_cnt").alias("positive"),
        F.avg("price_usd").alias("avg_price"),
    )
    return out.select(
        F.col("release_year").cast("int").alias("release_year"),
        F.col("games_cnt").cast("bigint").alias("games_cnt"),
        F.col("reviews_total_cnt").cast("bigint").alias("reviews_total_cnt"),
        safe_ratio(F.col("positive"), F.col("reviews_total_cnt")).alias("recommendation_rate"),
        "avg_price",
    ).orderBy("release_year")


def catalogue_credits(raw_games: DataFrame, column: str) -> DataFrame:
    """Distinct (name, gameid) pairs parsed from a list column of the raw catalogue.

    ``column`` is ``developers`` or ``publishers``. Lists are read like genres
    (quote style normalised, flat JSON array); rows without an id or title, or
    with an unreadable list, contribute nothing.
    """
    names = quoted_list(F.col(column))
    rows = raw_games.where(all_not_null("gameid", "title", names)).select(
        "gameid", F.explode(names).alias("name")
    )
    return rows.where(F.col("name").isNotNull()).distinct()


def credit_performance(raw_games: DataFrame, reviews_l: DataFrame, column: str, name: str) -> DataFrame:
    """Per credited developer or publisher: reviewed games, reviews, rate and mean hours.

    Reviews are summed per game first; a game counts in full for each name it
    credits.
    """
    per_game = reviews_l.where(all_not_null("gameid", "recommended", "hours_played")).groupBy("gameid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("recommended")).alias("pos"),
        F.sum(minutes_to_hours(F.col("hours_played"))).alias("hours"),
    )
    joined = catalogue_credits(raw_games, column).join(per_game, "gameid")
    out = joined.groupBy("name").agg(
        F.count(F.lit(1)).alias("games_cnt"),
        F.sum("n").alias("reviews_cnt"),
        F.sum("pos").alias("pos"),
        F.sum("hours").alias("hours"),
    )
    return out.select(
        F.col("name").alias(name),
        F.col("games_cnt").cast("bigint").alias("games_cnt"),
        F.col("reviews_cnt").cast("bigint").alias("reviews_cnt"),
        safe_ratio(F.col("pos"), F.col("reviews_cnt")).alias("recommendation_rate"),
        safe_ratio(F.col("hours"), F.col("reviews_cnt")).alias("avg_hours_played"),
    )


def developer_performance(raw_games: DataFrame, reviews_l: DataFrame) -> DataFrame:
    """Per developer: reviewed games, large-feed reviews, recommendation rate and mean hours."""
    return credit_performance(raw_games, reviews_l, "developers", "developer")


def publisher_performance(raw_games: DataFrame, reviews_l: DataFrame) -> DataFrame:
    """Per publisher: reviewed games, large-feed reviews, recommendation rate and mean hours."""
    return credit_performance(raw_games, reviews_l, "publishers", "publisher")


def player_library_value(purchased: DataFrame, prices: DataFrame) -> DataFrame:
    """Per player: distinct games owned, how many have a price, and their summed newest price.

    Ownership is distinct (player, game) pairs over all of the player's library
    rows; prices hold one newest price per game.
    """
    owned = purchased.select("playerid", F.explode("library").alias("gameid")).distinct()
    priced = owned.join(prices.select("gameid", "usd"), "gameid", "left")
    out = priced.groupBy("playerid").agg(
        F.count(F.lit(1)).alias("owned_games"),
        F.count("usd").alias("priced_games"),
        F.sum("usd").alias("library_value_usd"),
    )
    return out.select(
        "playerid",
        F.col("owned_games").cast("bigint").alias("owned_games"),
        F.col("priced_games").cast("bigint").alias("priced_games"),
        "library_value_usd",
    )
