"""Streaming ingest and running aggregates of the large review feed.

Sinks are exactly-once under restarts:

* the cleaned feed goes to a Parquet file sink, whose commit log records each
  batch's files;
* running aggregates run in update mode, and each batch's changed groups are
  written to a change log partitioned by batch id. A replayed batch overwrites
  its own partition, and readers take each key's row from its newest batch
  (``read_latest``), so the log never doubles a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlake.functions import minutes_to_hours
from playlake.operators import distinct_sketch, latest_per_key, sketch_estimate
from playlake.plans.silver import clean_reviews_l
from playlake.schemas import raw_schema

BATCH_COL = "batch_id"
_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
# Keeps aggregate state off the JVM heap and checkpoints it incrementally, so
# millions of keys do not pressure executor memory.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session already names a provider.

    The provider of an existing checkpoint is recorded with it, so restarts keep
    whatever the first run used.
    """
    if not spark.conf.get(_STATE_PROVIDER, None):
        spark.conf.set(_STATE_PROVIDER, ROCKSDB_PROVIDER)


def raw_reviews_stream(
    spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The raw large-review feed folder as a stream of all-text rows."""
    reader = spark.readStream.schema(raw_schema("reviews_l")).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(feed_dir)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_reviews_l(
    spark: SparkSession, feed_dir: str, silver_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Clean each micro-batch of the raw feed and append it to the silver folder.

    A strict-cast failure in a kept row stops the query; the checkpoint lets it
    resume after the data is fixed.
    """
    cleaned = clean_reviews_l(raw_reviews_stream(spark, feed_dir, max_files_per_trigger))
    writer = cleaned.writeStream.format("parquet").option("path", silver_dir).outputMode("append")
    return _start(writer, checkpoint, available_now)


# ------------------------------------------------------------ change-log sink

def _change_log_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COL)
         .parquet(path))
    return write


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Current value of every key in a change log: its row from the newest batch."""
    log = spark.read.parquet(path)
    cols = [c for c in log.columns if c not in keys and c != BATCH_COL]
    return latest_per_key(log, list(keys), [BATCH_COL]).select(*keys, *cols)


def _start_changes(agg: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    use_rocksdb_state(agg.sparkSession)
    writer = agg.writeStream.outputMode("update").foreachBatch(_change_log_writer(path))
    return _start(writer, checkpoint, available_now)


# ------------------------------------------------------------ running aggregates

def game_review_counts(cleaned: DataFrame) -> DataFrame:
    """Per game: reviews, positives and hours (minutes / 60); no row dropped for lateness."""
    return cleaned.groupBy("gameid").agg(
        F.count(F.lit(1)).alias("reviews_cnt"),
        F.count_if(F.col("recommended")).alias("positive_cnt"),
        F.sum(minutes_to_hours(F.col("hours_played"))).alias("hours_total"),
    )


def start_game_review_counts(
    spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start the running per-game review counts over the feed folder."""
    cleaned = clean_reviews_l(raw_reviews_stream(spark, feed_dir, max_files_per_trigger))
    return _start_changes(game_review_counts(cleaned), out_dir, checkpoint, available_now)


def _utc_day_start(day: F.Column) -> F.Column:
    """Midnight UTC of a date, as a timestamp, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86400))


def daily_review_volume(cleaned: DataFrame) -> DataFrame:
    """Reviews and positives per UTC posting day; late rows count in their own day."""
    return cleaned.groupBy(F.col("posted_date").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews_cnt"),
        F.count_if(F.col("recommended")).alias("positive_cnt"),
    )


def start_daily_review_volume(
    spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start the per-day review counts over the feed folder."""
    cleaned = clean_reviews_l(raw_reviews_stream(spark, feed_dir, max_files_per_trigger))
    return _start_changes(daily_review_volume(cleaned), out_dir, checkpoint, available_now)


def watermarked_daily_volume(cleaned: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Daily counts in one-day event-time windows with a lateness limit.

    A day is emitted once, when the watermark (latest posting time seen minus
    ``lateness``) passes its end; rows for days already finalised are dropped,
    which keeps the state bounded.
    """
    timed = cleaned.select(
        _utc_day_start(F.col("posted_date")).alias("event_time"), "recommended"
    ).withWatermark("event_time", lateness)
    windows = timed.groupBy(F.window("event_time", "1 day")).agg(
        F.count(F.lit(1)).alias("reviews_cnt"),
        F.count_if(F.col("recommended")).alias("positive_cnt"),
    )
    day = F.date_from_unix_date((F.unix_seconds(F.col("window.start")) / F.lit(86400)).cast("int"))
    return windows.select(day.alias("day"), "reviews_cnt", "positive_cnt")


def start_watermarked_daily_volume(
    spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str, lateness: str = "7 days",
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start the daily counts that finalise days behind a lateness limit."""
    use_rocksdb_state(spark)
    cleaned = clean_reviews_l(raw_reviews_stream(spark, feed_dir, max_files_per_trigger))
    writer = (watermarked_daily_volume(cleaned, lateness).writeStream.format("parquet")
              .option("path", out_dir).outputMode("append"))
    return _start(writer, checkpoint, available_now)


def game_player_sketches(cleaned: DataFrame) -> DataFrame:
    """Per game: a mergeable distinct-player sketch kept in the streaming state."""
    rows = cleaned.where(F.col("gameid").isNotNull() & F.col("playerid").isNotNull())
    return rows.groupBy("gameid").agg(distinct_sketch("playerid").alias("players_sketch"))


def start_game_player_sketches(
    spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start the per-game distinct-player sketches over the feed folder."""
    cleaned = clean_reviews_l(raw_reviews_stream(spark, feed_dir, max_files_per_trigger))
    return _start_changes(game_player_sketches(cleaned), out_dir, checkpoint, available_now)


def sketch_estimates(sketches: DataFrame) -> DataFrame:
    """Per game: the distinct-player estimate of its stored sketch."""
    return sketches.select("gameid", sketch_estimate("players_sketch").alias("players_estimate"))
