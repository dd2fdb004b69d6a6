"""Scalar functions on hand-picked edge cases."""

from __future__ import annotations

import datetime as dt
import zlib

import pytest
from pyspark.sql import functions as F

from playlake import functions as pf
from tests.conftest import data_dir, small_folders


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text, expected", [
    ("2021-3-4", dt.date(2021, 3, 4)), (" 2021-03-04\t", dt.date(2021, 3, 4)),
    ("2021", None), ("soon", None), ("2021-03-04 00:00:00", None), ("2021-02-30", None),
    ("2021-03-04T00:00:00Z", None), ("03/04/2021", None), (" 2021-03-04", None), (None, None),
])
def test_iso_date(spark, text, expected):
    assert one(spark, pf.iso_date, text) == expected


@pytest.mark.parametrize("text, expected", [
    ("3 Feb, 2021", dt.date(2021, 2, 3)), ("10 Dec, 2020", dt.date(2020, 12, 10)),
    ("10 Dec 2020", None), ("Coming soon", None), ("To be announced", None), ("31 Feb, 2021", None),
])
def test_display_date(spark, text, expected):
    assert one(spark, pf.display_date, text) == expected


@pytest.mark.parametrize("text, expected", [
    ("['A', 'B']", ["A", "B"]), ("[]", []), ('["A", "B"]', ["A", "B"]), ("  ['A']  ", ["A"]),
    ("[Action]", None), ('["Beat \'em up"]', None), ("['A'] x", None), ("[['A']]", None),
    ("['A', 'A']", ["A", "A"]), ("Action, Indie", None), (None, None),
])
def test_quoted_list(spark, text, expected):
    assert one(spark, pf.quoted_list, text) == expected


@pytest.mark.parametrize("text, expected", [
    ('["Beat \'em up"]', ["Beat 'em up"]), ('["Beat \'em up", \'A\']', None),
    (" ['A', 'B'] ", ["A", "B"]), ("Action, Indie", None), ('["a]b"]', ["a]b"]),
])
def test_mixed_quoted_list(spark, text, expected):
    assert one(spark, pf.mixed_quoted_list, text) == expected


@pytest.mark.parametrize("text, expected", [
    ("[3,1,3]", ["3", "1", "3"]), ("[1, 2]", ["1", "2"]), ("[]", []),
    ("[1,x]", None), ("[3000000000]", None), ('["1"]', None), ("[1.5]", None), ("[true]", None),
    ("[null]", None), ("[[1]]", None), ('{"a": 1}', None), ("7", None), ("[2147483647]", ["2147483647"]),
    ("[-2147483648]", ["-2147483648"]), ("[2147483648]", None),
])
def test_id_list(spark, text, expected):
    assert one(spark, pf.id_list, text) == expected


@pytest.mark.parametrize("text, expected", [
    ("1600000000", dt.date(2020, 9, 13)), ("0", dt.date(1970, 1, 1)), ("-1", dt.date(1969, 12, 31)),
    ("-86400", dt.date(1969, 12, 31)), ("-86401", dt.date(1969, 12, 30)), ("86399", dt.date(1970, 1, 1)),
    ("-9223372036854775808", None), ("9223372036854775807", None),
])
def test_epoch_to_date(spark, text, expected):
    assert one(spark, lambda c: pf.epoch_to_date(pf.epoch_seconds(c)), text) == expected


@pytest.mark.parametrize("text", ["x", "1.6e9", "-", "", " 1600000000", "99999999999999999999"])
def test_epoch_seconds_rejects(spark, text):
    assert one(spark, pf.epoch_seconds, text) is None


@pytest.mark.parametrize("text, ok", [
    ("1000", True), ("-1", True), ("0", True), ("1001", False), ("1,000", False), ("25000", False),
    ("many", False), ("+5", False),
])
def test_vote_cap_on_scraped_reviews(spark, text, ok):
    assert one(spark, lambda c: pf.vote_within_cap(c, 1000, allow_plus=False), text) is ok


@pytest.mark.parametrize("text, expected", [
    ("True", True), ("false", False), ("T", True), ("f", False), ("1", True), ("0", False),
    ("yes", None), (" true", None),
])
def test_flag(spark, text, expected):
    assert one(spark, pf.flag, text) is expected


def test_strip_boilerplate(spark):
    assert one(spark, pf.strip_boilerplate, "About This Game\n\t\tText") == "Text"
    assert one(spark, pf.strip_boilerplate, "About This Game\r\nText") == "About This Game\r\nText"
    assert one(spark, pf.strip_boilerplate, "About This Game\n\nText") == "\nText"


@pytest.mark.parametrize("price, band", [
    (0.0, "0-10"), (9.99, "0-10"), (10.0, "10-20"), (20.0, "20-30"), (30.0, "30+"), (-1.0, "30+"),
])
def test_price_band(spark, price, band):
    assert one(spark, pf.price_band, price, "double") == band


@pytest.mark.parametrize("text, shard", [
    ("1600000001", 0), ("1600000005", 1), ("1600000000", 2), ("1600000004", 3),
])
def test_shard_examples(spark, text, shard):
    assert one(spark, lambda c: pf.hash_shard(c, 4), text) == shard


def test_shards_equal_zlib(spark):
    texts = ["x", "", "1.6e9", "héllo", "日本語", "1600000123"]
    got = spark.createDataFrame([(t,) for t in texts], "v string").select(
        "v", pf.hash_shard(F.col("v"), 4).alias("s")).collect()
    assert {r["v"]: r["s"] for r in got} == {t: zlib.crc32(t.encode()) % 4 for t in texts}


def test_title_keys(spark):
    title = " Red  \t Fox\\s "
    assert one(spark, pf.strict_title_key, title) == "red  \t fox\\s"
    assert one(spark, pf.collapsed_title_key, title) == "red  fox\\s"
    assert one(spark, pf.literal_pattern_title_key, "Red\\ssFox  Two") == "red fox  two"
    assert one(spark, pf.collapsed_title_key, "Red  Fox") == one(spark, pf.collapsed_title_key, " RED FOX")
    assert one(spark, pf.literal_pattern_title_key, "Red  Fox") != "red fox"


@pytest.mark.parametrize("folder", small_folders())
def test_shard_assignment_matches_zlib_on_every_row(spark, folder):
    from playlake import jobs
    from playlake.sources import read_raw_table

    got = {r.row_id: r.shard for r in jobs.review_shard_assignment(spark, data_dir(folder)).collect()}
    raw = read_raw_table(spark, data_dir(folder), "reviews_l").select("row_id", "text_created").collect()
    want = {r.row_id: None if r.text_created is None else zlib.crc32(r.text_created.encode("utf-8")) % 4
            for r in raw}
    assert got == want and len(got) == len(raw)
