"""Catalog tables and views kept in a job's shared folder.

A ``TableSpace`` is a schema of the Spark catalog whose tables are external
Parquet tables under one folder.  Replacing a table writes the new rows to a
fresh location and then points the table at it with ``ALTER TABLE … SET
LOCATION``: readers see the old rows or the new ones, never a half-written
table, and the table can be rewritten from its own rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaMismatchError(ValueError):
    """Raised when an append carries columns the table does not have."""


class TableSpace:
    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema or f"strata_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.schema} LOCATION '{self.root}/_catalog'")

    def name(self, table: str) -> str:
        return f"{self.schema}.{table}"

    def _new_location(self, table: str) -> str:
        return f"{self.root}/{table}/{uuid.uuid4().hex[:12]}"

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def location(self, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").collect()
        return next(r["data_type"] for r in rows if r["col_name"] == "Location")

    def create(self, table: str, df: DataFrame, if_exists: str = "error", external: bool = True,
               bucket_by: Sequence[str] | None = None, buckets: int | None = None) -> DataFrame:
        """``CREATE TABLE t AS q``; ``if_exists`` is 'error', 'ignore' or 'replace'.

        External tables (the default) keep their files when dropped; managed
        ones live in the schema's own location and are removed with it.
        With ``bucket_by`` the rows are hash-partitioned into ``buckets``
        files per key range (default: the session's shuffle partitions) and
        sorted by the key, so later joins and aggregations on that key read
        the table already partitioned and skip their shuffle.
        """
        if self.spark.catalog.tableExists(self.name(table)):
            if if_exists == "ignore":
                return self.table(table)
            if if_exists == "replace":
                return self.replace(table, df)
            raise ValueError(f"table {self.name(table)} already exists")
        if bucket_by:
            n = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            df = df.repartition(n, *bucket_by)
        writer = df.write.format("parquet")
        if bucket_by:
            writer = writer.bucketBy(n, *bucket_by).sortBy(*bucket_by)
        if external:
            writer = writer.option("path", self._new_location(table))
        writer.saveAsTable(self.name(table))
        return self.table(table)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace rows and schema: write a new location, then swap it in.

        The swap is one catalog change when the schema is unchanged or only
        gains columns at the end; other schema changes re-create the entry.
        """
        if not self.spark.catalog.tableExists(self.name(table)):
            return self.create(table, df)
        loc = self._new_location(table)
        df.write.parquet(loc)
        new_schema = self.spark.read.parquet(loc).schema
        old_schema = self.table(table).schema
        added = new_schema.fields[len(old_schema.fields):]
        if new_schema != old_schema and new_schema.fields[:len(old_schema.fields)] == old_schema.fields and added:
            # New columns at the end: widen the table first (its current files
            # read NULL there), then point it at the new files.
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS ({cols})")
            old_schema = new_schema
        if new_schema != old_schema:
            # Any other schema change re-creates the catalog entry over the new files.
            self.spark.sql(f"DROP TABLE {self.name(table)}")
            self.spark.sql(f"CREATE TABLE {self.name(table)} USING parquet LOCATION '{loc}'")
        else:
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{loc}'")
        self.spark.catalog.refreshTable(self.name(table))
        return self.table(table)

    def append(self, table: str, df: DataFrame, merge_schema: bool = False) -> DataFrame:
        """Append by column name.

        A new column is rejected, leaving the table unchanged, unless
        ``merge_schema`` is set; then the table gains the column first and
        its older rows read NULL there.  Columns the new rows lack are NULL.
        """
        current: StructType = self.table(table).schema
        have = {f.name for f in current.fields}
        extra = [f for f in df.schema.fields if f.name not in have]
        if extra and not merge_schema:
            raise SchemaMismatchError(f"columns {[f.name for f in extra]} are not in {self.name(table)}")
        if extra:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in extra)
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS ({cols})")
            self.spark.catalog.refreshTable(self.name(table))
            current = self.table(table).schema
        aligned = df.select(*[(F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None))
                              .cast(f.dataType).alias(f.name) for f in current.fields])
        aligned.write.insertInto(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))
        return self.table(table)

    def insert(self, table: str, df: DataFrame, overwrite: bool = False) -> DataFrame:
        """``INSERT [OVERWRITE] t q``: columns matched by position, the table's schema kept.

        Appending twice appends twice; overwrite replaces the rows (the rows
        must not be read from the same table).
        """
        df.write.insertInto(self.name(table), overwrite=overwrite)
        self.spark.catalog.refreshTable(self.name(table))
        return self.table(table)

    def reload(self, table: str, df: DataFrame) -> DataFrame:
        """Replace all rows, matched by name, while the table's column names and types stay.

        A missing or extra column, or a value that doesn't fit its column's type, fails and leaves the table as it
        was: rows are written elsewhere first, and the table is pointed at them when all are there.
        """
        schema = self.table(table).schema
        if set(df.columns) != set(schema.names):
            raise SchemaMismatchError(f"{self.name(table)} has the columns {schema.names}, the new rows {df.columns}")
        location, fits = self._new_location(table), []
        for f in schema.fields:
            value = F.col(f"`{f.name}`")
            cast = value.try_cast(f.dataType)
            fits.append(F.when(value.isNotNull() & cast.isNull(), F.raise_error(F.concat(
                F.lit(f"a value doesn't fit column {f.name}: "), value.cast("string")))).otherwise(cast).cast(f.dataType).alias(f.name))
        df.select(*fits).write.parquet(location)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(self.name(table))
        return self.table(table)

    def is_external(self, table: str) -> bool:
        return self.spark.catalog.getTable(self.name(table)).tableType == "EXTERNAL"

    def attach(self, table: str, location: str) -> DataFrame:
        """Register the Parquet files at ``location`` as an external table, without copying them."""
        self.spark.sql(f"CREATE TABLE {self.name(table)} USING parquet LOCATION '{location}'")
        return self.table(table)

    def move_table(self, table: str, target: "TableSpace") -> DataFrame:
        """Register an external table's files in another schema and drop it here; the files stay where they are."""
        if not self.is_external(table):
            raise ValueError(f"{self.name(table)} is managed: its files would go with it")
        location = self.location(table)
        self.drop(table)
        return target.attach(table, location)

    def add_columns(self, table: str, columns: Mapping[str, str]) -> DataFrame:
        """``ALTER TABLE t ADD COLUMNS``; older rows read NULL in the new columns."""
        cols = ", ".join(f"`{c}` {t}" for c, t in columns.items())
        self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS ({cols})")
        self.spark.catalog.refreshTable(self.name(table))
        return self.table(table)

    def comment_columns(self, table: str, comments: Mapping[str, str]) -> None:
        """Store a description on each named column."""
        for col, text in comments.items():
            escaped = text.replace("'", "\\'")
            self.spark.sql(f"ALTER TABLE {self.name(table)} ALTER COLUMN `{col}` COMMENT '{escaped}'")

    def comment_table(self, table: str, text: str) -> None:
        escaped = text.replace("'", "\\'")
        self.spark.sql(f"COMMENT ON TABLE {self.name(table)} IS '{escaped}'")

    def create_view(self, view: str, select_sql: str) -> DataFrame:
        """A persistent view: evaluated when read, so it follows its base tables."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {select_sql}")
        return self.table(view)

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")


def with_comments(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    """Attach a description to columns as metadata; it is kept in Parquet files."""
    return df.select(*[F.col(f"`{c}`").alias(c, metadata={"comment": comments[c]}) if c in comments
                       else F.col(f"`{c}`") for c in df.columns])


def publish_temp_view(df: DataFrame, name: str, shared: bool = False) -> str:
    """A session view, or with ``shared`` a view every session of the
    application sees (under ``global_temp``); returns the name to query."""
    if shared:
        df.createOrReplaceGlobalTempView(name)
        return f"global_temp.{name}"
    df.createOrReplaceTempView(name)
    return name
