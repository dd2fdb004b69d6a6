"""Releases of the whole lake: built aside, checked, then shown to readers all at once.

Every release is a lake of its own, with its own folder and namespaces. Readers start
from a table of one row that names the published release. Publishing replaces that
row, which is a single catalog update, so a reader finds the tables of one release
only, and a run stopped at any point leaves the former one in place. Rejected releases
stay where they were built, for inspection.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from playlake.operators import union_all
from playlake.plans.pipeline import SILVER_TABLES, build_gold, build_silver, row_counts, snapshot_bronze
from playlake.plans.quality import mart_invariant_checks
from playlake.schemas import GOLD_SCHEMAS
from playlake.sources.lake import Lake

_PUBLISHED = T.StructType([T.StructField("root", T.StringType()), T.StructField("prefix", T.StringType())])
_POINTER = ("gold", "_published_release")


def build_release(lake: Lake, raw: Mapping[str, DataFrame]) -> None:
    """Fill an unpublished lake with the silver tables and marts of complete raw feeds."""
    snapshot_bronze(lake, raw)
    build_silver(lake, sharded_reviews=False)
    build_gold(lake)


def table_rows(lake: Lake) -> DataFrame:
    """Rows of each silver table and mart, as ``table_name`` and ``row_count``."""
    return union_all([row_counts(lake, "silver", SILVER_TABLES), row_counts(lake, "gold", GOLD_SCHEMAS)])


class ReleasedLake:
    """The lake at ``home`` as readers see it, and the releases built for it."""

    def __init__(self, home: Lake) -> None:
        self.home = home

    def published(self) -> Lake | None:
        """The release to read. Take all tables of one job from one call."""
        if not self.home.exists(*_POINTER):
            return None
        row = self.home.read(*_POINTER).first()
        return row and Lake(self.home.spark, row["root"], row["prefix"])

    def new_release(self) -> Lake:
        """An empty lake beside the published one, which no reader sees."""
        name = uuid.uuid4().hex[:12]
        return Lake(self.home.spark, f"{self.home.root}/releases/{name}", f"{self.home.prefix}release_{name}_")

    def faults(self, release: Lake) -> list[str]:
        """Why the release must not be published: broken mart laws, and silver tables emptied since the last release."""
        marts = [release.read("gold", f"dm_{m}") for m in (
            "market_games_overview", "player_engagement", "genre_performance", "price_vs_feedback")]
        found = [f"{r.check}: {r.violations} violations" for r in mart_invariant_checks(*marts).where("NOT passed").collect()]
        current = self.published()
        if current is not None:
            found += [f"{t} is empty" for t in SILVER_TABLES
                      if release.read("silver", t).isEmpty() and not current.read("silver", t).isEmpty()]
        return found

    def publish(self, release: Lake) -> None:
        """Show the release to readers in place of the former one."""
        row = self.home.spark.createDataFrame([(release.root, release.prefix)], _PUBLISHED)
        self.home.replace(row, *_POINTER, _PUBLISHED)

    def deliver(self, raw: Mapping[str, DataFrame]) -> list[str]:
        """Build, check and, if nothing is wrong, publish complete raw feeds; returns what is wrong."""
        release = self.new_release()
        build_release(release, raw)
        found = self.faults(release)
        if not found:
            self.publish(release)
        return found
