"""Which labelled documents a model may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def is_held_out(id_column: str) -> Column:
    """A quarter of all documents, by their id: models never learn from them, so they can measure accuracy."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows of each label (all, if there are fewer), picked by a hash of ``key``."""
    counts = {row[label]: row["count"] for row in docs.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == value, min(1.0, size / count)).otherwise(share)
    return docs.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)
