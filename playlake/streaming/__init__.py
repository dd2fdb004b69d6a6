"""Structured Streaming jobs over the large review feed.

The feed is a folder that receives raw Parquet files over time. Each job cleans
micro-batches with the batch cleaning rules and keeps its progress (and any
aggregate state) in a checkpoint folder, so it can be stopped after any batch
and restarted.
"""

from playlake.streaming.reviews import (
    daily_review_volume,
    game_player_sketches,
    game_review_counts,
    ingest_reviews_l,
    raw_reviews_stream,
    read_latest,
    sketch_estimates,
    start_daily_review_volume,
    start_game_player_sketches,
    start_game_review_counts,
    start_watermarked_daily_volume,
    watermarked_daily_volume,
)

__all__ = [
    "daily_review_volume", "game_player_sketches", "game_review_counts", "ingest_reviews_l",
    "raw_reviews_stream", "read_latest", "sketch_estimates", "start_daily_review_volume",
    "start_game_player_sketches", "start_game_review_counts", "start_watermarked_daily_volume",
    "watermarked_daily_volume",
]
