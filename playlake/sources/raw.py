"""Readers of the raw feeds.

Raw feeds are all text and bind by position to a fixed schema. They arrive as
Parquet tables (``<folder>/<table>.parquet``) or as headed CSV files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.schemas import RAW_COLUMNS, RAW_TABLES, raw_schema


def table_path(folder: str, table: str) -> str:
    """Location of a raw feed stored as Parquet in ``folder``."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_raw_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A raw feed stored as Parquet, projected to its fixed columns as text."""
    df = spark.read.parquet(table_path(folder, table))
    return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[table]])


def read_raw_tables(
    spark: SparkSession, folder: str, tables: Iterable[str] = RAW_TABLES
) -> dict[str, DataFrame]:
    """Every raw feed of ``folder`` by table name."""
    return {t: read_raw_table(spark, folder, t) for t in tables}


def read_raw_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A headed CSV feed read by column position into the table's all-text schema.

    Comma-delimited, double-quoted with doubled quotes as escape, UTF-8, with
    quoted newlines allowed. An unquoted empty field is NULL and ``""`` is an
    empty string. A row with too few or too many fields fails the read.
    """
    # Spark wants a text that stands for NULL. A new random one for each read can't
    # be a value of the feed, so only an unquoted empty field is NULL.
    null_text = uuid.uuid4().hex
    return (
        spark.read.schema(raw_schema(table))
        .option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .option("nullValue", null_text)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("enforceSchema", "true")
        .csv(path)
    )
