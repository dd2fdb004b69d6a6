"""Reading the corpus tables, storing intermediate ones, and small column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.session import new_work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: when an executor is lost, later steps reread the
    table instead of repeating the work that made it.
    """
    path = f"{new_work_dir(df.sparkSession, label)}/table"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    The optimizer may copy an expression into each place that refers to it, and
    inside a lambda that means once per array element. A lambda variable can't
    be copied.
    """
    return F.transform(F.array(value), body)[0]
