"""Generic operators expressed as plain DataFrame plans."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def all_not_null(*cols: str | Column) -> Column:
    """True when every column is non-NULL. Empty strings and NaN count as values."""
    conds = [(F.col(c) if isinstance(c, str) else c).isNotNull() for c in cols]
    return reduce(lambda a, b: a & b, conds)


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` (compared left to right).

    Written as a ``max`` over a struct rather than a ranking window, so each map
    task keeps only its best row per key before the shuffle (partial
    aggregation). A key holding a large share of all rows therefore never lands
    whole in one task. Rows equal in every ordering column tie; the payload of
    the greatest one wins, which is harmless for identical repeats.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload]))
    return df.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, *[F.col("_best")[c].alias(c) for c in list(order) + payload]
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank", parts: int = 16,
) -> DataFrame:
    """The first ``k`` rows of each key by ``order``, numbered from 1 in ``rank``.

    Every map task keeps at most ``k`` rows of a key, and what is left is first ranked
    in ``parts`` parts of each key. A key with any number of rows therefore brings at
    most ``k * parts`` rows into one task. ``order`` must tell all rows of a key apart
    for a repeatable result.
    """
    part = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    first = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order))
    best = df.withColumn("_part", part).withColumn("_place", first).where(F.col("_place") <= k).drop("_part", "_place")
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return best.withColumn(rank, place).where(F.col(rank) <= k)


def median_per_key(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """The exact median of each key's positive numbers; of an even count, the mean of the middle two.

    Values are counted in narrow bands first, and only the bands that hold the middle
    are looked at one by one. So no task gets all values of a key, however many it has.
    """
    band = F.floor(F.log2(value) * 1024).alias("band")
    values = df.groupBy(key, band, value).agg(F.count(F.lit(1)).alias("n"))
    bands = values.groupBy(key, "band").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(key)
    placed = bands.select(
        key, "band", (F.sum("n").over(whole.orderBy("band")) - F.col("n")).alias("before"), "n", F.sum("n").over(whole).alias("total"))
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = placed.where((F.col("before") < high) & (F.col("before") + F.col("n") >= low)).drop("n")
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(key, "band").orderBy(value))
    ranked = values.join(middle, [key, "band"]).withColumn("upto", upto)
    around = ranked.where((F.col("upto") >= low) & (F.col("upto") - F.col("n") < high))
    return around.groupBy(key).agg(((F.min(value) + F.max(value)) / 2).alias(name))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union by column name; repeated rows are kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def explode_values(df: DataFrame, array_col: str, name: str) -> DataFrame:
    """One row per non-NULL element; empty or NULL arrays give no row, repeats stay."""
    rest = [c for c in df.columns if c != array_col]
    return df.select(*rest, F.explode(array_col).alias(name)).where(F.col(name).isNotNull())


def label_rank(col: Column, labels: Sequence[str]) -> Column:
    """Position of a label in ``labels``; labels not listed rank after all of them."""
    rank = F.lit(len(labels))
    for i in reversed(range(len(labels))):
        rank = F.when(col == labels[i], F.lit(i)).otherwise(rank)
    return rank


def order_by_labels(df: DataFrame, col: str, labels: Sequence[str]) -> DataFrame:
    """Sort by a fixed label order; labels not listed go last, in text order."""
    return df.orderBy(label_rank(F.col(col), labels), F.col(col))


def duplicate_key_count(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row, ``value``: distinct keys (all parts non-NULL) that occur in two or more rows.

    The count per key is a partially aggregated group-by, so a key that repeats
    millions of times costs one row per map task in the shuffle.
    """
    keyed = df.select(*cols).where(all_not_null(*cols))
    repeated = keyed.groupBy(*cols).count().where(F.col("count") > 1)
    return repeated.agg(F.count(F.lit(1)).cast("bigint").alias("value"))
