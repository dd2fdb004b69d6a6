"""Data-quality checks: duplicate keys, rejected rows, quarantine and mart laws."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.functions import epoch_seconds, vote_within_cap
from playlake.operators import duplicate_key_count, union_all
from playlake.plans.silver import CLEANERS, REVIEWS_L_REQUIRED, ROW_FILTERS, VOTE_CAP, price_candidate

GAMEID_CHECK = "duplicate_count(gameid) = 0"
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("row_id", T.StringType(), True, {"comment": "Row number of the raw export"}),
    T.StructField("review_id", T.StringType(), True, {"comment": "Review id of the raw row"}),
    T.StructField("reason", T.StringType(), True,
                  {"comment": "First broken rule: missing_required, bad_text_created or vote_over_cap"}),
])

# Natural key of every raw feed, in report order.
RAW_KEYS: list[tuple[str, list[str]]] = [
    ("games_list", ["gameid"]),
    ("players", ["playerid"]),
    ("purchased_games", ["playerid"]),
    ("reviews_s", ["reviewid"]),
    ("reviews_l", ["review_id"]),
    ("reviews_l", ["row_id"]),
    ("games_description", ["name"]),
    ("game_prices", ["gameid", "date_acquired"]),
]


def duplicate_count(df: DataFrame, cols: list[str], name: str, expected: int = 0) -> DataFrame:
    """A named uniqueness check: one row with check name, value and pass flag."""
    return duplicate_key_count(df, cols).select(
        F.lit(name).alias("check"),
        F.col("value"),
        (F.col("value") == F.lit(expected)).alias("passed"),
    )


def gameid_duplicate_check(raw_games: DataFrame) -> DataFrame:
    """Game ids that occur in more than one row of the bronze catalogue."""
    return duplicate_count(raw_games, ["gameid"], GAMEID_CHECK)


def raw_key_duplicate_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """The duplicate-key check over the natural key of every raw feed."""
    checks = [
        duplicate_key_count(raw[table], cols).select(
            F.lit(table).alias("table_name"),
            F.lit(",".join(cols)).alias("key_columns"),
            "value",
            (F.col("value") == 0).alias("passed"),
        )
        for table, cols in RAW_KEYS
    ]
    return union_all(checks)


def cleaning_reject_counts(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw feed: rows received, rows its cleaning job keeps, and rows dropped.

    Each feed is read once: received and kept rows are counted in one
    aggregation with the cleaning job's own row filter. Prices keep one row
    per game among the candidate rows, so superseded prices count as dropped.
    """
    rows = []
    for table in CLEANERS:
        if table in ROW_FILTERS:
            kept = F.count_if(ROW_FILTERS[table]())
        else:
            kept = F.count_distinct(F.when(price_candidate(), F.col("gameid")))
        rows.append(raw[table].agg(
            F.count(F.lit(1)).alias("raw_rows"), kept.alias("kept_rows")
        ).select(F.lit(table).alias("table_name"), "raw_rows", "kept_rows"))
    return union_all(rows).select(
        "table_name",
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        F.col("kept_rows").cast("bigint").alias("kept_rows"),
        (F.col("raw_rows") - F.col("kept_rows")).cast("bigint").alias("dropped_rows"),
    )


def reviews_l_reject_reason() -> F.Column:
    """First cleaning rule a raw large-feed row breaks, or NULL for a kept row."""
    missing = None
    for c in REVIEWS_L_REQUIRED:
        cond = F.col(c).isNull()
        missing = cond if missing is None else missing | cond
    votes_ok = vote_within_cap(F.col("votes_helpful"), VOTE_CAP) & vote_within_cap(
        F.col("votes_funny"), VOTE_CAP
    )
    return (
        F.when(missing, F.lit("missing_required"))
        .when(epoch_seconds(F.col("text_created")).isNull(), F.lit("bad_text_created"))
        .when(~votes_ok, F.lit("vote_over_cap"))
    )


def reviews_l_quarantine(raw_reviews_l: DataFrame) -> DataFrame:
    """Raw large-feed rows the cleaning drops, each with the first rule it breaks."""
    reason = reviews_l_reject_reason()
    return raw_reviews_l.where(reason.isNotNull()).select("row_id", "review_id", reason.alias("reason"))


def mart_invariant_checks(
    overview: DataFrame, engagement: DataFrame, genres: DataFrame, price_bands: DataFrame
) -> DataFrame:
    """Laws the stored marts must keep; one row per check with its violation count."""

    def count_where(df: DataFrame, name: str, cond: F.Column) -> DataFrame:
        return df.agg(F.count_if(cond).alias("violations")).select(
            F.lit(name).alias("check"), "violations"
        )

    def outside_unit(c: str) -> F.Column:
        return (F.col(c) < 0) | (F.col(c) > 1)

    priced = overview.where(F.col("price_usd").isNotNull() & (F.col("reviews_total_cnt") > 0))
    overview_total = priced.agg(F.coalesce(F.sum("reviews_total_cnt"), F.lit(0)).alias("t")).scalar()
    band_total = price_bands.agg(F.coalesce(F.sum("reviews_total_cnt"), F.lit(0)).alias("t"))
    totals_match = band_total.select(
        F.lit("price_reviews_match_overview").alias("check"),
        F.when(F.col("t") != overview_total, F.lit(1)).otherwise(F.lit(0)).alias("violations"),
    )
    checks = [
        count_where(
            overview, "overview_counts_add_up",
            F.col("reviews_positive_cnt") + F.col("reviews_negative_cnt") != F.col("reviews_total_cnt"),
        ),
        count_where(overview, "overview_rate_in_unit_interval", outside_unit("recommendation_rate")),
        count_where(
            overview, "overview_players_equal_reviews",
            F.col("players_total_cnt") != F.col("reviews_total_cnt"),
        ),
        count_where(
            engagement, "engagement_games_within_reviews",
            F.col("games_reviewed_cnt") > F.col("reviews_total_cnt"),
        ),
        totals_match,
        count_where(genres, "genre_rate_in_unit_interval", outside_unit("recommendation_rate")),
    ]
    return union_all(checks).select(
        "check",
        F.col("violations").cast("bigint").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


# ------------------------------------------------------------------ column profile

#: Standard error of the distinct estimates; the error itself stays below five times this.
DISTINCT_ERROR = 0.01
_PADDED = r"^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]\z"


def column_profile(rows: DataFrame, name: str) -> DataFrame:
    """One row per text column: rows, NULLs, empty and padded values, longest text and about how many distinct values.

    All columns are measured in one scan. Every map task keeps a sketch of fixed size per column.
    """
    def measures(c: str) -> Column:
        value = F.col(f"`{c}`")
        return F.struct(
            F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("rows_cnt"),
            F.count_if(value.isNull()).alias("null_cnt"), F.count_if(value == "").alias("empty_cnt"),
            F.count_if(value.rlike(_PADDED)).alias("padded_cnt"), F.max(F.length(value)).alias("max_length"),
            F.approx_count_distinct(value, DISTINCT_ERROR).alias("distinct_estimate"))

    return rows.agg(F.array(*map(measures, rows.columns)).alias("columns")).select(F.inline("columns"))


def raw_column_profile(raw: Mapping[str, DataFrame]) -> DataFrame:
    """``column_profile`` of every raw feed."""
    return union_all(column_profile(rows, table) for table, rows in raw.items())
