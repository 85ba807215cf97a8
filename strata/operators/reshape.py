"""Pivot, unpivot and column profiles.

Profiles compute every statistic of every column in one aggregation and
then turn the single wide row into one row per column, so the data is read
once however many columns are profiled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.scalar import exact_sum


def pivot_sum(df: DataFrame, group: Sequence[str], pivot: str | Column, value: str | Column,
              values: Sequence | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """Sum ``value`` per ``group`` with one column per pivot value (sums as in ``exact_sum``).

    With ``values`` listed the columns are fixed and the data is read once;
    without them Spark first finds the distinct pivot values (one extra job).
    ``names`` renames the listed value columns.  A group with no row for a
    value gets NULL there.
    """
    p = F.col(pivot) if isinstance(pivot, str) else pivot
    v = F.col(value) if isinstance(value, str) else value
    base = df.select(*[F.col(g) for g in group], p.alias("__pivot"), v.alias("__value"))
    grouped = base.groupBy(*group)
    out = (grouped.pivot("__pivot", list(values)) if values is not None else grouped.pivot("__pivot")).agg(
        exact_sum("__value"))
    if values is not None and names is not None:
        out = out.select(*group, *[F.col(f"`{str(v)}`").alias(n) for v, n in zip(values, names)])
    return out


def unpivot(df: DataFrame, ids: Sequence[str], columns: Sequence[str], label: str, value: str) -> DataFrame:
    """Turn ``columns`` into (label, value) rows, one per column and input row; NULLs kept."""
    return df.unpivot(list(ids), list(columns), label, value)


def _rows(wide: DataFrame, structs: list[Column]) -> DataFrame:
    return wide.select(F.inline(F.array(*structs)))


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles per column.

    Quartiles interpolate linearly between order statistics at position
    ``(count − 1) × q``; NULLs are ignored.  One row per column.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
                 F.min(x).alias(f"min{i}"),
                 F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}"),
                 F.max(x).alias(f"max{i}")]
    wide = df.agg(*aggs)
    return _rows(wide, [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                                 F.col(f"mean{i}").alias("mean"), F.col(f"sd{i}").alias("stddev"),
                                 F.col(f"min{i}").alias("min"), F.col(f"q{i}")[0].alias("p25"),
                                 F.col(f"q{i}")[1].alias("p50"), F.col(f"q{i}")[2].alias("p75"),
                                 F.col(f"max{i}").alias("max"))
                        for i, c in enumerate(columns)])


def approx_profile(df: DataFrame, columns: Sequence[str], relative_error: float = 0.001) -> DataFrame:
    """Exact count and extremes with approximate quartiles, in one cheap pass.

    Each quartile is an actual value whose rank lies within
    ``relative_error × count`` of the exact rank (Greenwald-Khanna sketches,
    merged across partitions, so memory does not grow with the data).
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"),
                 F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    wide = df.agg(*aggs)
    return _rows(wide, [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                                 F.col(f"min{i}").alias("min"), F.col(f"q{i}")[0].alias("p25"),
                                 F.col(f"q{i}")[1].alias("p50"), F.col(f"q{i}")[2].alias("p75"),
                                 F.col(f"max{i}").alias("max"))
                        for i, c in enumerate(columns)])


def text_column_profile(df: DataFrame, columns: Sequence[str], numeric: Sequence[str],
                        number_pattern: str = r"^-?[0-9]+\z") -> DataFrame:
    """Missing and inconsistent values of raw text columns, one row per column.

    ``null_count`` counts NULLs, ``blank_count`` empty or white-space text and
    ``bad_number_count`` (only for ``numeric`` columns, NULL otherwise) the
    non-blank values that are not numbers by ``number_pattern``.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c)
        blank = x.rlike(r"^\s*$")
        aggs += [F.count_if(x.isNull()).alias(f"null{i}"), F.count_if(blank).alias(f"blank{i}")]
        if c in numeric:
            aggs.append(F.count_if(~blank & ~x.rlike(number_pattern)).alias(f"bad{i}"))
    wide = df.agg(*aggs)
    return _rows(wide, [F.struct(F.lit(c).alias("column_name"), F.col(f"null{i}").alias("null_count"),
                                 F.col(f"blank{i}").alias("blank_count"),
                                 (F.col(f"bad{i}") if c in numeric else F.lit(None).cast("bigint"))
                                 .alias("bad_number_count"))
                        for i, c in enumerate(columns)])
