"""Keep one row per key: the latest version, or one of several exact copies.

Both are plain grouped aggregations, so Spark combines rows on the map side
before the shuffle: a key that holds a large share of the rows is reduced to
one row per input partition first and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the row whose ``order_by`` values are greatest.

    The winner is chosen as ``max(struct(order..., other columns...))``; rows
    tied on the order columns are then ordered by their remaining values, so
    the choice is deterministic and identical repeats collapse to one row.
    ``order_by`` items may be column names or expressions; expressions are
    compared but not returned.
    """
    keys = list(keys)
    order_cols: list[Column] = []
    for i, o in enumerate(order_by):
        order_cols.append((F.col(o) if isinstance(o, str) else o).alias(f"__o{i}"))
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*order_cols, *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*[F.col(k) for k in keys], *[F.col("__best")[c].alias(c) for c in rest]).select(*df.columns)


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are exact copies."""
    return df.dropDuplicates(list(keys))
