"""Who stays, in which languages and at which prices: reports on the store's markets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import iso_date, quoted_list, safe_ratio, trim_whitespace
from playlake.operators import all_not_null, latest_per_key, median_per_key, union_all

#: Currencies compared with the US-dollar price.
CURRENCIES = ("eur", "gbp", "jpy", "rub")
_PLAIN_PRICE = r"^-?[0-9]+(?:\.[0-9]+)?\z"


def player_review_retention(reviews_l: DataFrame, reviews_s: DataFrame) -> DataFrame:
    """Per month of players' first reviews: how many of them review again in each later month.

    Each map task reduces a player's reviews to months, so a player with very many
    reviews costs no more than one with a review in every month.
    """
    active = union_all([
        reviews_l.select("playerid", "posted_date"),
        reviews_s.select(F.col("playerid").cast("string").alias("playerid"), "posted_date"),
    ]).where(all_not_null("playerid", "posted_date"))
    months = active.groupBy("playerid").agg(F.collect_set(F.trunc("posted_date", "month")).alias("months"))
    visits = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))

    def month_number(day: str) -> Column:
        return F.year(day) * 12 + F.month(day)

    since = (month_number("month") - month_number("cohort_month")).cast("int").alias("months_since")
    counts = visits.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active_players"))
    # Everyone is active in the month of the first review.
    cohort = F.max(F.when(F.col("months_since") == 0, F.col("active_players"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_players", cohort).select(
        "cohort_month", "months_since", "cohort_players", "active_players",
        safe_ratio(F.col("active_players"), F.col("cohort_players")).alias("retention_rate"))


def localisation_demand(raw_games: DataFrame, reviews_l: DataFrame, names: Mapping[str, str] | None = None) -> DataFrame:
    """Per game and review language: reviews, their rate, and whether the game supports the language.

    ``names`` maps the catalogue's language names to those of the reviews, where they
    differ, in lower case. Games without a readable language list are left out.
    """
    def name(c: str) -> Column:
        return F.lower(trim_whitespace(F.col(c)))

    listed = raw_games.select("gameid", quoted_list(F.col("supported_languages")).alias("languages")).where(
        all_not_null("gameid", "languages"))
    entry = name("entry")
    for ours, theirs in (names or {}).items():
        entry = F.when(name("entry") == ours, F.lit(theirs)).otherwise(entry)
    # Games whose lists are empty stay, as they support nothing.
    games = listed.select("gameid", F.explode_outer("languages").alias("entry")).groupBy("gameid").agg(
        F.collect_set(entry).alias("supported_languages"))
    spoken = reviews_l.groupBy("gameid", name("language").alias("language")).agg(
        F.count(F.lit(1)).alias("reviews_cnt"), F.count_if("recommended").alias("positive_cnt"))
    rows = spoken.join(games, "gameid").withColumn("supported", F.array_contains("supported_languages", F.col("language")))
    game = Window.partitionBy("gameid")
    supported_reviews, supported_positive = (
        F.sum(F.when(F.col("supported"), F.col(c))).over(game) for c in ("reviews_cnt", "positive_cnt"))
    return rows.select(
        "gameid", "language", "reviews_cnt",
        safe_ratio(F.col("positive_cnt"), F.col("reviews_cnt")).alias("recommendation_rate"), "supported",
        safe_ratio(supported_positive, supported_reviews).alias("supported_recommendation_rate"))


def regional_price_gaps(raw_prices: DataFrame, currencies: Sequence[str] = CURRENCIES) -> DataFrame:
    """Per game and currency: its newest price against what the store usually charges for that dollar price.

    A currency's usual rate is the median of price to dollar price over all games.
    Prices of one day are decided by the greatest raw texts.
    """
    def price(text: str) -> Column:
        plain = F.translate(F.col(text), ",", "")
        return F.when(plain.rlike(_PLAIN_PRICE), plain.try_cast("double"))

    day = iso_date(F.col("date_acquired"))
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("currency"), F.col(c).alias("text")) for c in currencies]))
    observed = raw_prices.select("gameid", day.alias("day"), "usd", each.alias("local")).select("gameid", "day", "usd", "local.*")
    candidates = observed.where(all_not_null("gameid", "day", price("usd"), price("text")))
    newest = latest_per_key(candidates, ["gameid", "currency"], ["day", "usd", "text"]).select(
        "gameid", "currency", price("usd").alias("price_usd"), price("text").alias("price"))
    kept = newest.where("price_usd > 0 AND price > 0").withColumn("rate", F.col("price") / F.col("price_usd"))
    usual = median_per_key(kept, "currency", "rate", "usual_rate")
    return kept.join(usual, "currency").select(
        "gameid", "currency", "price_usd", "price", "usual_rate",
        (F.col("price") / (F.col("price_usd") * F.col("usual_rate"))).alias("relative_price"))
