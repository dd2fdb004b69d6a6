"""Reception over time and by wording: price periods, rating trends and review words.

Reviews are first reduced to one row per game and day, so the windows below hold at
most one row for each calendar day of a game, however many reviews it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.parse import grouped_number
from playlake.functions import safe_ratio
from playlake.plans.silver import price_candidates

RECENT_DAYS = 30
_WORD = r"[\p{L}\p{M}\p{Nd}]+"


def used_words(text: Column) -> Column:
    """The words of a text, each once: runs of letters, combining marks and decimal digits, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)))


def reviews_by_day(reviews_l: DataFrame) -> DataFrame:
    """Per game and posting day: reviews and recommending ones."""
    return reviews_l.groupBy("gameid", "posted_date").agg(
        F.count(F.lit(1)).alias("cnt"), F.count_if("recommended").alias("pos"))


def price_periods(raw_prices: DataFrame) -> DataFrame:
    """Per game the days on which its price changed, with the new price.

    Of several prices on one day the greatest raw text counts.
    """
    readable = price_candidates(raw_prices).where(grouped_number(F.col("usd")).isNotNull())
    days = readable.groupBy("gameid", "date_acquired").agg(grouped_number(F.max("usd")).alias("price_usd"))
    before = F.lag("price_usd").over(Window.partitionBy("gameid").orderBy("date_acquired"))
    changed = days.withColumn("before", before).where(~F.col("price_usd").eqNullSafe(F.col("before")))
    return changed.select("gameid", F.col("date_acquired").alias("valid_from"), "price_usd")


def price_period_feedback(raw_prices: DataFrame, reviews_l: DataFrame) -> DataFrame:
    """Per game and period of unchanged price: the price and the reviews posted meanwhile.

    Period starts and review days are put in one order per game, and each day belongs
    to the last start up to it. Reviews before the first price count nowhere.
    """
    starts = price_periods(raw_prices).select(
        "gameid", F.col("valid_from").alias("day"), F.col("valid_from"), "price_usd", F.lit(0).alias("cnt"), F.lit(0).alias("pos"))
    days = reviews_by_day(reviews_l).select(
        "gameid", F.col("posted_date").alias("day"), F.lit(None).cast("date").alias("valid_from"),
        F.lit(None).cast("double").alias("price_usd"), "cnt", "pos")
    up_to = Window.partitionBy("gameid").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = starts.unionByName(days).withColumn("valid_from", F.max("valid_from").over(up_to)).where(F.col("valid_from").isNotNull())
    periods = placed.groupBy("gameid", "valid_from").agg(
        F.max("price_usd").alias("price_usd"), F.sum("cnt").alias("reviews_cnt"), F.sum("pos").alias("positive_cnt"))
    following = F.lead("valid_from").over(Window.partitionBy("gameid").orderBy("valid_from"))
    return periods.select("gameid", "valid_from", F.date_sub(following, 1).alias("valid_to"), "price_usd", "reviews_cnt", "positive_cnt")


def game_rating_trend(reviews_l: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Per game and day with reviews: the recommendation rate of the last days beside that of all so far."""
    by_day = Window.partitionBy("gameid").orderBy(F.unix_date("posted_date"))
    recent, overall = by_day.rangeBetween(1 - recent_days, 0), by_day.rangeBetween(Window.unboundedPreceding, 0)
    sums = {f"{name}_{c}": F.sum(c).over(w) for name, w in (("recent", recent), ("overall", overall)) for c in ("cnt", "pos")}
    return reviews_by_day(reviews_l).withColumns(sums).select(
        "gameid", "posted_date", F.col("cnt").alias("reviews_cnt"),
        F.col("recent_cnt").alias("recent_reviews_cnt"), F.col("overall_cnt").alias("overall_reviews_cnt"),
        safe_ratio(F.col("recent_pos"), F.col("recent_cnt")).alias("recent_recommendation_rate"),
        safe_ratio(F.col("overall_pos"), F.col("overall_cnt")).alias("overall_recommendation_rate"))


def review_word_feedback(reviews_l: DataFrame) -> DataFrame:
    """Per language and word: reviews that use it and how often they recommend, beside the language's rate.

    Words are runs of letters, combining marks and decimal digits in any script, in lower case.
    """
    words = reviews_l.select("language", "recommended", F.explode(used_words(F.col("review"))).alias("word")).groupBy("language", "word").agg(
        F.count(F.lit(1)).alias("reviews_cnt"), F.count_if("recommended").alias("pos"))
    languages = reviews_l.groupBy("language").agg(
        safe_ratio(F.count_if("recommended"), F.count(F.lit(1))).alias("language_recommendation_rate"))
    return words.join(languages, "language").select(
        "language", "word", "reviews_cnt", safe_ratio(F.col("pos"), F.col("reviews_cnt")).alias("recommendation_rate"),
        "language_recommendation_rate")
