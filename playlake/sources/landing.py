"""Landing of raw CSV feeds into all-text landing tables.

A feed is parsed in full while the new version of its landing table is
written, and the table switches to that version only when the write succeeds,
so a malformed file (for example a row with too few fields) fails its load and
leaves the landing table's previous contents intact.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators import union_all
from playlake.schemas import RAW_TABLES, raw_schema
from playlake.sources.lake import Lake
from playlake.sources.raw import read_raw_csv

LANDING = "landing"


def create_landing_tables(lake: Lake, tables=RAW_TABLES) -> None:
    """Create the all-text landing tables if absent."""
    for t in tables:
        lake.ensure_table(LANDING, t, raw_schema(t))


class FeedLoadError(RuntimeError):
    """One or more feeds failed to load; the other feeds were loaded."""


def load_feed(lake: Lake, table: str, path: str) -> None:
    """Replace one landing table with the rows of a headed CSV feed.

    The feed is parsed while the new table version is written; a malformed
    row fails that write, and the table keeps its previous version.
    """
    if not lake.exists(LANDING, table):
        raise FeedLoadError(f"landing table {table} does not exist")
    lake.replace(read_raw_csv(lake.spark, path, table), LANDING, table, raw_schema(table))


def load_raw_feeds(lake: Lake, feeds: Mapping[str, str]) -> DataFrame:
    """Load every feed into its landing table; report rows now in each table.

    Every table is attempted. If any feed is missing or malformed, the others
    are still loaded and a ``FeedLoadError`` naming the failures is raised.
    """
    failures = {}
    for table, path in feeds.items():
        try:
            load_feed(lake, table, path)
        except Exception as exc:  # one bad feed must not block the others
            failures[table] = exc
    if failures:
        detail = "; ".join(f"{t}: {str(e).splitlines()[0][:200]}" for t, e in failures.items())
        raise FeedLoadError(f"feeds failed to load: {detail}")
    return union_all(
        lake.read(LANDING, t).agg(F.count(F.lit(1)).cast("bigint").alias("rows_loaded"))
        .select(F.lit(t).alias("table_name"), "rows_loaded")
        for t in feeds
    )
