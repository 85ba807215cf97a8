"""Time lines of keys: what was valid at a given time, and which row comes before or after.

A key can hold a large share of all rows, so its time line is cut into cells.  Windows run
within a cell, and a summary with one row per cell links each cell to its neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _cell(time: str, seconds: int):
    return F.floor(F.unix_micros(F.col(time).cast("timestamp")) / F.lit(seconds * 1_000_000))


def with_neighbour(rows: DataFrame, key: str, order: Sequence[str], name: str, later: bool = False,
                   cell_seconds: int = 86400) -> DataFrame:
    """Add the struct column ``name``: the ``order`` columns of the row before each row of its key, or of the one after it
    if ``later``; NULL where there is none.

    ``order`` starts with a TIMESTAMP and must tell the rows of a key apart.  Rows without a key or time are left out.
    """
    placed = rows.filter(F.col(key).isNotNull() & F.col(order[0]).isNotNull()).withColumn("__cell", _cell(order[0], cell_seconds))
    step, edge = (F.lead, F.min) if later else (F.lag, F.max)
    place = F.struct(*order)
    inside = placed.withColumn("__inside", step(place).over(Window.partitionBy(key, "__cell").orderBy(*order)))
    # One row per key and cell.
    edges = placed.groupBy(key, "__cell").agg(edge(place).alias("__edge"))
    linked = edges.select(key, "__cell", step("__edge").over(Window.partitionBy(key).orderBy("__cell")).alias("__outside"))
    return inside.join(linked, [key, "__cell"]).select(*rows.columns, F.coalesce("__inside", "__outside").alias(name))


def valid_at(rows: DataFrame, key: str, time: str, versions: DataFrame, start: str, end: str,
             carried: Sequence[str], cell_seconds: int = 86400) -> DataFrame:
    """Add to every row the ``carried`` columns of its key's version with ``start <= time < end``.

    Both tables name the key ``key``; the versions of a key must not overlap, and a NULL
    ``end`` means no end.  Rows stay as they are and repeats are kept; the carried columns are NULL where
    no version applies, or the key or the time is NULL.

    Versions and rows are laid along each key's time line, where a row takes the last version before it.
    """
    line = rows.columns
    version = F.struct(F.col(start).alias("start"), F.col(end).alias("end"), *[F.col(c).alias(f"v{i}") for i, c in enumerate(carried)])
    # A version that ends when it starts is never valid.
    known = versions.filter(F.col(end).isNull() | (F.col(end) > F.col(start))).filter(F.col(key).isNotNull()).select(
        F.col(key).alias("__key"), F.col(start).alias("__time"), version.alias("__version"))
    placed = F.col(key).isNotNull() & F.col(time).isNotNull()
    asked = rows.select(F.col(key).alias("__key"), F.col(time).alias("__time"), F.struct(*line).alias("__row"))
    timed = known.unionByName(asked.filter(F.col("__key").isNotNull() & F.col("__time").isNotNull()),
                              allowMissingColumns=True).withColumn("__cell", _cell("__time", cell_seconds))
    in_cell = Window.partitionBy("__key", "__cell").orderBy("__time", F.col("__row").isNotNull())
    latest = F.last("__version", ignorenulls=True)
    looked = timed.withColumn("__found", latest.over(in_cell.rowsBetween(Window.unboundedPreceding, 0))).filter("__row IS NOT NULL")
    # One row per key and cell.
    cells = timed.groupBy("__key", "__cell").agg(F.max("__version").alias("__version"))
    before = Window.partitionBy("__key").orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    begun = cells.select("__key", "__cell", latest.over(before).alias("__begun"))
    found = F.coalesce("__found", "__begun")
    valid = looked.join(begun, ["__key", "__cell"]).select("__row", "__time", found.alias("__found")).withColumn(
        "__found", F.when(F.col("__found")["end"].isNull() | (F.col("__time") < F.col("__found")["end"]), F.col("__found")))
    untimed = rows.filter(~placed).select(F.struct(*line).alias("__row"))
    return valid.select("__row", "__found").unionByName(untimed, allowMissingColumns=True).select(
        "__row.*", *[F.col("__found")[f"v{i}"].alias(c) for i, c in enumerate(carried)])
