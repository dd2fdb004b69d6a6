"""Layer loads: replace and append semantics, typed appends, restartable shards."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from playlake import jobs
from playlake.plans.silver import clean_reviews_l, reviews_l_shard
from playlake.schemas import SILVER_SCHEMAS
from playlake.sources import read_raw_table
from tests.conftest import messy_dir
from tests.helpers import raw as raw_rows


def test_append_overflow_into_int_column_fails(spark):
    lake = jobs.new_lake(spark, "overflow")
    wide = spark.createDataFrame([(1.0, 3_000_000_000, 0, True, "g")],
                                 "h double, helpful bigint, funny int, r boolean, n string")
    with pytest.raises(PySparkException):
        lake.append(wide, "silver", "reviews_m", SILVER_SCHEMAS["reviews_m"])


def test_results_do_not_depend_on_partitioning(spark):
    from playlake.plans import gold
    from playlake.plans.silver import clean_players

    raw_players = read_raw_table(spark, messy_dir(), "players")
    raw_reviews = read_raw_table(spark, messy_dir(), "reviews_l")
    a = gold.player_engagement(clean_players(raw_players), clean_reviews_l(raw_reviews))
    b = gold.player_engagement(clean_players(raw_players.repartition(7)),
                               clean_reviews_l(raw_reviews.repartition(13)))
    cols = ["playerid", "country", "games_reviewed_cnt", "reviews_total_cnt", "helpful_votes_total"]
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0
    assert b.select(cols).exceptAll(a.select(cols)).count() == 0


def test_gold_tables_store_a_comment_on_every_column(spark):
    from playlake.schemas import GOLD_SCHEMAS

    lake = jobs.new_lake(spark, "comments")
    for table, schema in GOLD_SCHEMAS.items():
        lake.ensure_table("gold", table, schema)
        described = spark.sql(f"DESCRIBE TABLE {lake.name('gold', table)}").collect()
        comments = {r.col_name: r.comment for r in described if r.col_name in schema.fieldNames()}
        assert set(comments) == set(schema.fieldNames())
        assert all(comments.values()), table


def test_comment_columns_changes_stored_comments(spark):
    from playlake.schemas import SILVER_SCHEMAS

    lake = jobs.new_lake(spark, "recomment")
    lake.ensure_table("silver", "players", SILVER_SCHEMAS["players"])
    lake.comment_columns("silver", "players", {"country": "Country as listed, untrimmed"})
    described = {r.col_name: r.comment for r in spark.sql(
        f"DESCRIBE TABLE {lake.name('silver', 'players')}").collect()}
    assert described["country"] == "Country as listed, untrimmed"


def test_replace_with_drop_first_recreates_the_definition(spark):
    from pyspark.sql import types as T

    lake = jobs.new_lake(spark, "dropfirst")
    old = T.StructType([T.StructField("a", T.StringType(), True, {"comment": "old"})])
    new = T.StructType([T.StructField("a", T.StringType(), True, {"comment": "new"})])
    lake.replace(spark.createDataFrame([("x",)], "a string"), "bronze", "t", old)
    lake.replace(spark.createDataFrame([("y",), ("z",)], "a string"), "bronze", "t", new, drop_first=True)
    assert sorted(r.a for r in lake.read("bronze", "t").collect()) == ["y", "z"]
    comment = [r.comment for r in spark.sql(f"DESCRIBE TABLE {lake.name('bronze', 't')}").collect()
               if r.col_name == "a"][0]
    assert comment == "new"


def test_configure_keeps_a_sessions_own_tuning(spark):
    from playlake.session import configure

    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        configure(spark)
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "false"
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def test_failed_replace_keeps_previous_rows(spark):
    from playlake.plans.silver import clean_reviews_s
    from tests.helpers import raw

    lake = jobs.new_lake(spark, "atomic")
    schema = SILVER_SCHEMAS["reviews_s"]
    row = {"reviewid": "1", "playerid": "7", "gameid": "9", "review": "x", "funny": "0", "posted": "2020-01-02"}
    lake.replace(clean_reviews_s(raw(spark, "reviews_s", [dict(row, helpful="3")])), "silver", "reviews_s", schema)
    # A made-up kept row whose vote text is unreadable makes the second write fail mid-job.
    failing = clean_reviews_s(raw(spark, "reviews_s", [dict(row, helpful="many")]))
    with pytest.raises(PySparkException):
        lake.replace(failing, "silver", "reviews_s", schema)
    assert [r.helpful for r in lake.read("silver", "reviews_s").collect()] == [3]
