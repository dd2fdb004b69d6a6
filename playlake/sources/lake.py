"""The layered lake: bronze, silver and gold namespaces of typed Parquet tables.

Tables live in the session catalog with explicit locations under one root
folder, so they can be shared by any job that knows the root. Writes go through
the catalog and bind by column position into the table's fixed schema (ANSI
store assignment, so a value that does not fit its column fails the write).

``replace`` writes the new contents into a fresh version folder beside the
current one and then points the table at it, a single catalog update: readers
see the old rows or the new rows, never a partly written table, and a write
that fails leaves the table as it was. ``append`` adds files to the current
version. ``write_slice`` replaces one named slice (a subfolder) of the current
version, so a slice can be rewritten any number of times without doubling rows;
tables read every subfolder of their version (``recursiveFileLookup``).
Replaced versions stay on storage until routine cleanup removes them.

``replace`` can also lay a table out in slices by a computed number, so that a job
which needs one slice (``read_slice``) reads only that slice's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.schemas import ddl

LAYERS = ("bronze", "silver", "gold")
#: Folder name of a slice's number, never a column of the table.
SLICE = "_slice"


class Lake:
    """Catalog names and locations of the lake's tables under ``root``.

    ``prefix`` is prepended to namespace names, so separate lakes can share a
    session without clashing.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def location(self, layer: str, table: str) -> str:
        """Folder holding the table's versions."""
        return f"{self.root}/{layer}/{table}"

    def _new_version(self, layer: str, table: str) -> str:
        return f"{self.location(layer, table)}/v-{uuid.uuid4().hex}"

    def name(self, layer: str, table: str) -> str:
        return f"`{self.namespace(layer)}`.`{table}`"

    def ensure_namespace(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace(layer)}` "
            f"LOCATION '{self.root}/{layer}'"
        )

    def ensure_table(self, layer: str, table: str, schema: T.StructType) -> str:
        """Create the table with its typed schema (and column comments) if absent."""
        self.ensure_namespace(layer)
        name = self.name(layer, table)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') "
            f"LOCATION '{self.location(layer, table)}/v-initial'"
        )
        return name

    def current_location(self, layer: str, table: str) -> str:
        """Folder of the table's current version, from the catalog."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}").collect()
        return next(r.data_type for r in rows if r.col_name == "Location")

    def _write_into(self, df: DataFrame, layer: str, table: str, schema: T.StructType, folder: str,
                    slice_by: Column | None = None) -> None:
        """Write ``df`` by position into ``folder`` through a temporary external table."""
        staging = f"`{self.namespace(layer)}`.`_staging_{table}_{uuid.uuid4().hex}`"
        columns, layout = ddl(schema), ""
        if slice_by is not None:
            df = df.withColumn(SLICE, slice_by.cast("int"))
            columns, layout = f"{columns}, {SLICE} INT", f"PARTITIONED BY ({SLICE})"
        self.spark.sql(f"CREATE TABLE {staging} ({columns}) USING parquet {layout} LOCATION '{folder}'")
        try:
            df.write.insertInto(staging, overwrite=True)
        finally:
            # The staging table is external: dropping it keeps the written files.
            self.spark.sql(f"DROP TABLE IF EXISTS {staging}")

    def write_slice(self, df: DataFrame, layer: str, table: str, schema: T.StructType, slice_name: str) -> str:
        """Replace one named slice of the table's current version; returns the version folder."""
        name = self.ensure_table(layer, table, schema)
        version = self.current_location(layer, table)
        self._write_into(df, layer, table, schema, f"{version.rstrip('/')}/{slice_name}")
        self.spark.catalog.refreshTable(f"{self.namespace(layer)}.{table}")
        return version

    def read_slice(self, layer: str, table: str, schema: T.StructType, slicing: str, number: int) -> DataFrame | None:
        """One slice of a table stored under ``slicing``; None if the table is not laid out that way."""
        version = self.current_location(layer, table).rstrip("/")
        if not version.endswith(f"-by-{slicing}"):
            return None
        # The slice number is a partition column, so the filter picks folders and no other file is read.
        rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField(SLICE, T.IntegerType())])).parquet(version)
        return rows.where(F.col(SLICE) == number).drop(SLICE)

    def comment_columns(self, layer: str, table: str, comments: dict[str, str]) -> None:
        """Store or change column comments of an existing table."""
        name = self.name(layer, table)
        for column, comment in comments.items():
            text = comment.replace("'", "\\'")
            self.spark.sql(f"ALTER TABLE {name} ALTER COLUMN `{column}` COMMENT '{text}'")

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace(layer)}.{table}")

    def drop(self, layer: str, table: str) -> None:
        """Remove the table from the catalog; its files stay where they are."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, table)}")

    def replace(
        self, df: DataFrame, layer: str, table: str, schema: T.StructType, drop_first: bool = False,
        slice_by: Column | None = None, slicing: str = "",
    ) -> None:
        """Overwrite the table's rows with ``df``'s, bound by position.

        ``drop_first`` re-creates the table definition (schema and comments)
        before writing. ``slice_by`` numbers the slices that the rows are stored in
        and ``slicing`` names that numbering for ``read_slice``.
        """
        if drop_first:
            self.drop(layer, table)
        name = self.ensure_table(layer, table, schema)
        version = self._new_version(layer, table) + (f"-by-{slicing}" if slicing else "")
        self._write_into(df, layer, table, schema, version, slice_by)
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        self.spark.catalog.refreshTable(f"{self.namespace(layer)}.{table}")

    def append(self, df: DataFrame, layer: str, table: str, schema: T.StructType) -> None:
        """Append ``df``'s rows by position; nothing is deduplicated."""
        name = self.ensure_table(layer, table, schema)
        df.write.insertInto(name, overwrite=False)

    def write(self, df: DataFrame, layer: str, table: str, schema: T.StructType, mode: str) -> None:
        if mode == "overwrite":
            self.replace(df, layer, table, schema)
        elif mode == "append":
            self.append(df, layer, table, schema)
        else:
            raise ValueError(f"unknown write mode {mode!r}")

    def read(self, layer: str, table: str) -> DataFrame:
        self.spark.catalog.refreshTable(f"{self.namespace(layer)}.{table}")
        return self.spark.table(self.name(layer, table))

    def count(self, layer: str, table: str) -> int:
        return self.read(layer, table).count()
