"""Streaming jobs over a feed folder that fills in two waves, with a restart between.

The review rows are made up for the test: a repeated row, a late row created
years before the others, and a row that cleaning drops.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from playlake import streaming
from playlake.jobs import new_lake
from playlake.plans.silver import clean_reviews_l
from tests.helpers import raw, review_l

WAVE_1 = [
    review_l("1", "p1", row_id="1", review_id="a", created="1600000000", minutes="60.0"),
    review_l("1", "p2", row_id="2", review_id="b", created="1600086400", recommended="False"),
    review_l("2", "p1", row_id="3", review_id="c", created="1600000000", minutes="120.0"),
]
WAVE_2 = [
    review_l("1", "p2", row_id="4", review_id="b", created="1600086400", recommended="False"),  # re-delivered
    review_l("2", "p3", row_id="5", review_id="d", created="1400000000"),                      # late
    review_l("3", "p1", row_id="6", review_id="e", created="x"),                               # dropped
]


def run_waves(spark, start):
    lake = new_lake(spark, "stream_test")
    feed, out, ckpt = f"{lake.root}/feed", f"{lake.root}/out", f"{lake.root}/ckpt"
    for rows in (WAVE_1, WAVE_2):
        raw(spark, "reviews_l", rows).coalesce(1).write.mode("append").parquet(feed)
        start(spark, feed, out, ckpt).awaitTermination()
    return out


def test_ingest_appends_each_cleaned_row_once(spark):
    out = run_waves(spark, lambda s, f, o, c: streaming.ingest_reviews_l(s, f, o, c, max_files_per_trigger=1))
    stored = spark.read.parquet(out)
    expected = clean_reviews_l(raw(spark, "reviews_l", WAVE_1 + WAVE_2))
    assert stored.count() == 5
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_running_counts_survive_the_restart(spark):
    out = run_waves(spark, streaming.start_game_review_counts)
    got = {r.gameid: (r.reviews_cnt, r.positive_cnt, r.hours_total)
           for r in streaming.read_latest(spark, out, ["gameid"]).collect()}
    assert got == {"1": (3, 1, 3.0), "2": (2, 2, 3.0)}


def test_daily_volume_keeps_late_days(spark):
    out = run_waves(spark, streaming.start_daily_review_volume)
    got = {r.day: (r.reviews_cnt, r.positive_cnt) for r in streaming.read_latest(spark, out, ["day"]).collect()}
    assert got == {dt.date(2020, 9, 13): (2, 2), dt.date(2020, 9, 14): (2, 0), dt.date(2014, 5, 13): (1, 1)}


def test_watermark_drops_the_late_day(spark):
    out = run_waves(spark, lambda s, f, o, c: streaming.start_watermarked_daily_volume(s, f, o, c, lateness="1 day"))
    days = {r.day for r in spark.read.parquet(out).collect()}
    assert dt.date(2014, 5, 13) not in days
    assert days <= {dt.date(2020, 9, 13), dt.date(2020, 9, 14)}


def test_player_sketches_merge_across_batches(spark):
    out = run_waves(spark, streaming.start_game_player_sketches)
    est = streaming.sketch_estimates(streaming.read_latest(spark, out, ["gameid"]))
    assert {r.gameid: r.players_estimate for r in est.collect()} == {"1": 2, "2": 2}
    assert est.where(F.col("players_estimate").isNull()).count() == 0
