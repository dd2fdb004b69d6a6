"""Builders for small raw tables used by the unit tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.schemas import RAW_COLUMNS, raw_schema


def raw(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A raw feed with the given values; unnamed columns are NULL."""
    cols = RAW_COLUMNS[table]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], raw_schema(table))


def review_l(gameid, playerid, recommended="True", minutes="60.0", helpful="0", funny="0",
             created="1600000000", **extra) -> dict:
    row = {
        "row_id": extra.pop("row_id", "1"), "app_id": gameid, "app_name": extra.pop("app_name", "Game"),
        "review_id": extra.pop("review_id", "r"), "language": extra.pop("language", "english"),
        "review": extra.pop("review", "fine"), "text_created": created, "recommended": recommended,
        "votes_helpful": helpful, "votes_funny": funny, "received_for_free": "False",
        "written_during_early_access": "False", "author_steamid": playerid,
        "author_playtime_at_review": minutes,
    }
    row.update(extra)
    return row
