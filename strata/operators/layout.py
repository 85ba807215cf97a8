"""Physical layout of Parquet tables: file statistics, compaction, Z-ordering.

Layout jobs rewrite a table's files to a new location and swap the table
over (``TableSpace.replace``); its rows never change.  Statistics are read
from the file source's hidden ``_metadata`` column, so they are computed by
the executors that read the files, not by listing on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def local_path(path: str | Column) -> Column:
    """A path without the ``file:`` scheme that local file systems report."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_replace(p, r"^file:(//)?(?=/)", "")


def file_stats(table: DataFrame) -> DataFrame:
    """One row per data file of a file-based table: path, size in bytes, rows."""
    return (table.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"))
            .groupBy("p", "s").agg(F.count(F.lit(1)).alias("num_rows"))
            .select(local_path("p").alias("file_path"), F.col("s").alias("size_bytes"), "num_rows"))


def layout_summary(table: DataFrame) -> DataFrame:
    """Total files, bytes and rows of a table, in one row."""
    return file_stats(table).agg(F.count(F.lit(1)).alias("num_files"), F.sum("size_bytes").alias("size_bytes"),
                                 F.sum("num_rows").alias("num_rows"))


def compacted(table: DataFrame, max_files: int) -> DataFrame:
    """The table's rows arranged in at most ``max_files`` partitions, without a shuffle."""
    return table.coalesce(max_files)


def _orderable(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    return c.cast("double")


def file_count(table: DataFrame, file_bytes: int = 128 << 20, least: int = 8) -> int:
    """How many files of about ``file_bytes`` a file-based table fills, ``least`` at the fewest."""
    return max(least, -(-(layout_summary(table).first()["size_bytes"] or 0) // file_bytes))


def _bucket(value: Column, bounds: Sequence[float], first: int = 0) -> Column:
    """How many of the sorted ``bounds`` lie at or below ``value``, by halving."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    return F.when(value < F.lit(bounds[middle]), _bucket(value, bounds[:middle], first)).otherwise(
        _bucket(value, bounds[middle + 1:], first + middle + 1))


def z_value(table: DataFrame, columns: Sequence[str], bits: int = 6) -> Column:
    """A Z-order (Morton) value interleaving the bits of each column's bucket.

    Each column has up to ``2**bits`` buckets, which hold about equally many rows however its values are spread (NULLs
    are in bucket 0); their bits are interleaved so rows close in every column get close values.  The bounds are approximate
    quantiles, found for all columns in one aggregation.
    """
    dtypes = {f.name: f.dataType for f in table.schema.fields}
    values = [_orderable(F.col(c), dtypes[c]) for c in columns]
    shares, n = [i / (1 << bits) for i in range(1, 1 << bits)], len(columns)
    quantiles = table.agg(*[F.percentile_approx(v, shares, 20 << bits).alias(f"q{i}") for i, v in enumerate(values)]).first()
    buckets = [F.when(v.isNull(), 0).otherwise(_bucket(v, sorted(set(quantiles[i] or [])))).cast("long") for i, v in enumerate(values)]
    z = F.lit(0).cast("long")
    for bit in range(bits):
        for j, b in enumerate(buckets):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(b, bit).bitwiseAND(F.lit(1)), bit * n + j))
    return z


def zordered(table: DataFrame, columns: Sequence[str], num_files: int, bits: int = 6) -> DataFrame:
    """Rows range-partitioned into ``num_files`` by Z-value and sorted within each file.

    Each file then covers a compact box of the columns' values, which Parquet
    min/max statistics let readers skip.  Rows with one Z-value are told apart by the columns themselves, so that a
    frequent value can fill several files.
    """
    order = ["__z", *columns]
    return (table.withColumn("__z", z_value(table, columns, bits)).repartitionByRange(num_files, *order)
            .sortWithinPartitions(*order).drop("__z"))


def range_overlap(table: DataFrame, column: str) -> DataFrame:
    """Per file, the minimum and maximum of ``column`` (to judge data skipping)."""
    return (table.groupBy(F.col("_metadata.file_path").alias("file_path"))
            .agg(F.min(column).alias("min_value"), F.max(column).alias("max_value")))
