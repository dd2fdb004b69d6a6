"""Whole-table snapshots of an operational database over JDBC."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators import union_all
from playlake.schemas import RAW_TABLES, raw_schema
from playlake.sources.lake import Lake


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    fetchsize: int = 10000,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    **options: str,
) -> DataFrame:
    """Scan a whole database table.

    Without a partition column the table is read by one task. With a numeric
    ``partition_column`` and its bounds, Spark issues ``num_partitions`` range
    queries whose union covers every row exactly once (rows outside the bounds
    fall into the first and last ranges).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetchsize))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def snapshot_jdbc_tables(
    lake: Lake, url: str, tables: Iterable[str] = RAW_TABLES, **read_options
) -> DataFrame:
    """Replace each bronze table with a whole-table JDBC read of the same name."""
    tables = list(tables)
    for t in tables:
        df = read_jdbc(lake.spark, url, t, **read_options)
        df = df.select(*[F.col(f.name).cast("string") for f in raw_schema(t).fields])
        lake.replace(df, "bronze", t, raw_schema(t))
    return union_all(
        lake.read("bronze", t).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count")
        for t in tables
    )
