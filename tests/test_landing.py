"""Landing headed CSV feeds: values survive exactly; bad feeds fail alone."""

from __future__ import annotations

import pytest

from playlake import jobs
from playlake.sources.landing import LANDING, FeedLoadError, create_landing_tables, load_raw_feeds


def test_values_survive_exactly(spark, tmp_path):
    feed = tmp_path / "players.csv"
    feed.write_text(
        "playerid,country,created\n"
        '1,,""\n'                              # NULL country, empty created
        '2,"a ""quoted"", value",  x  \n'      # doubled quotes, comma, untrimmed spaces
        '3,"line one\nline two",\ttab\n'       # quoted newline, leading tab
        "4,São Tomé and Príncipe,日本\n",
        encoding="utf-8",
    )
    lake = jobs.new_lake(spark, "landing_values")
    create_landing_tables(lake, ["players"])
    counts = {r.table_name: r.rows_loaded for r in load_raw_feeds(lake, {"players": str(feed)}).collect()}
    assert counts == {"players": 4}
    rows = sorted(tuple(r) for r in lake.read(LANDING, "players").collect())
    assert rows == [
        ("1", None, ""),
        ("2", 'a "quoted", value', "  x  "),
        ("3", "line one\nline two", "\ttab"),
        ("4", "São Tomé and Príncipe", "日本"),
    ]


def test_missing_file_fails_only_its_table(spark, tmp_path):
    good = tmp_path / "players.csv"
    good.write_text("playerid,country,created\n1,Peru,x\n", encoding="utf-8")
    lake = jobs.new_lake(spark, "landing_missing")
    create_landing_tables(lake, ["players", "reviews_s"])
    with pytest.raises(FeedLoadError, match="reviews_s"):
        load_raw_feeds(lake, {"players": str(good), "reviews_s": str(tmp_path / "absent.csv")})
    assert lake.count(LANDING, "players") == 1
    assert lake.count(LANDING, "reviews_s") == 0
