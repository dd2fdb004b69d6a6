"""Text that casts and loose patterns would take for a number or a list is refused."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playlake.functions import (
    display_date, epoch_seconds, grouped_number, json_list, number, vote_within_cap, whole_number,
)
from playlake.plans.quality import reviews_l_quarantine
from playlake.plans.silver import clean_reviews_l, clean_reviews_s
from playlake.sources.raw import read_raw_csv
from tests.helpers import raw, review_l


def _read(spark, reader, values):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in rows.select("i", reader(F.col("v"))).orderBy("i").collect()]


def test_whole_numbers(spark):
    values = ["12", "-3", "12\n", " 7 ", "5d", "1.0", "9" * 20, "", None]
    assert _read(spark, lambda c: whole_number(c, "int"), values) == [12, -3] + [None] * 7
    assert _read(spark, epoch_seconds, ["1600000000", "1600000000\n"]) == [1600000000, None]


def test_decimal_numbers(spark):
    values = ["1,299.50", "-1.00", ".5", "7.", "5d", "NaN", "Infinity", "0x1p3", " 1", "1\n", None]
    assert _read(spark, grouped_number, values) == [1299.5, -1.0, 0.5, 7.0] + [None] * 7
    assert _read(spark, number, ["57.0", "1,0"]) == [57.0, None]


def test_votes_are_never_undecided(spark):
    values = ["1000", "1001", "12\n", "9" * 20, "1,000", None]
    assert _read(spark, vote_within_cap, values) == [True, False, False, False, False, False]


def test_lists_and_dates_end_where_the_text_ends(spark):
    assert _read(spark, json_list, ['["a"]', '["a"]\u2028', '["a"]\u0085x']) == [["a"], None, None]
    assert _read(spark, display_date, ["3 Feb, 2021\n"]) == [None]


def test_every_raw_review_is_kept_or_quarantined(spark):
    rows = raw(spark, "reviews_l", [
        review_l("1", "a"), review_l("1", "b", helpful="9" * 20), review_l("1", "c", funny="12\n"),
        review_l("1", "d", created="1600000000\n"), review_l(None, "e")])
    kept, dropped = clean_reviews_l(rows).count(), reviews_l_quarantine(rows).count()
    assert (kept, dropped) == (1, 4)


def test_a_padded_vote_in_a_kept_row_stops_the_job(spark):
    row = {"reviewid": "1", "playerid": "1", "gameid": "1", "review": "x", "helpful": " 7 ", "funny": "0", "posted": "2020-01-01"}
    with pytest.raises(Exception, match="unreadable helpful"):
        clean_reviews_s(raw(spark, "reviews_s", [row])).collect()


def test_csv_keeps_control_characters(spark, tmp_path):
    feed = tmp_path / "players.csv"
    feed.write_text("playerid,country,created\n1,\u0001,\"\"\n", encoding="utf-8")
    assert [tuple(r) for r in read_raw_csv(spark, str(feed), "players").collect()] == [("1", "\u0001", "")]
