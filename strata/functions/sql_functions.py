"""SQL functions registered in the session, callable from ``spark.sql``.

They are SQL-bodied functions (``CREATE TEMPORARY FUNCTION … RETURN``), which
Catalyst inlines into the calling query: they run as ordinary expressions
inside generated code, with no Python worker involved.
"""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_delay_functions(spark: SparkSession, scores: Mapping[str, float]) -> None:
    """``delay_level(minutes INT)`` → band label and ``delay_score(level STRING)``
    → the caller's number for that band (NULL when unmapped)."""
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION delay_level(delay INT) RETURNS STRING
        RETURN CASE WHEN delay <= 0 THEN 'A tiempo' WHEN delay <= 30 THEN 'Leve'
                    WHEN delay <= 120 THEN 'Moderado' WHEN delay > 120 THEN 'Grave' END""")
    pairs = ", ".join(f"{_sql_string(k)}, CAST({float(v)!r} AS DOUBLE)" for k, v in scores.items())
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION delay_score(level STRING) RETURNS DOUBLE
        RETURN try_element_at(map({pairs}), level)""")


def delay_band(delays: pd.Series) -> pd.Series:
    """Band labels of a batch of delays (minutes); missing delays stay missing."""
    bins = [-float("inf"), 0, 30, 120, float("inf")]
    labels = pd.cut(delays.astype("float64"), bins=bins, labels=["A tiempo", "Leve", "Moderado", "Grave"])
    return labels.astype("object").where(labels.notna(), None)


def register_python_delay_level(spark: SparkSession, name: str = "py_delay_level") -> None:
    """The delay band as a Python function callable from SQL.

    It runs on Arrow batches (a vectorized pandas UDF), for callers whose
    rule must stay in Python; the SQL-bodied ``delay_level`` is faster.
    """
    spark.udf.register(name, pandas_udf(delay_band, "string"))
