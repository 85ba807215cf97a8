"""Data-quality rules: expectations, quarantine checks and promotion gates.

One rule model serves every job: a name, a Boolean ``Column`` and what to do
when a row breaks it.  All rules of a table are evaluated in one projection
and all their counts in one aggregation, so checking costs one pass over the
data whatever the number of rules.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.scalar import full_match, iso_date

WARN, DROP, FAIL = "warn", "drop", "fail"


class ExpectationFailed(RuntimeError):
    """Raised when a row breaks a rule whose action is 'fail'."""


@dataclass(frozen=True)
class Expectation:
    """A named predicate and the action taken on rows that break it.

    ``warn`` keeps the row and counts it, ``drop`` removes it and ``fail``
    aborts the whole update.  A predicate that evaluates to NULL is broken.
    """

    name: str
    predicate: Column
    action: str = WARN

    def passed(self) -> Column:
        return F.coalesce(self.predicate, F.lit(False))


def expectation_counts(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """One row per rule: ``rule``, ``passed_records`` and ``failed_records``.

    All counts come from a single aggregation; the result is unpivoted to one
    row per rule, in rule order.
    """
    aggs = []
    for i, r in enumerate(rules):
        aggs += [F.count_if(r.passed()).alias(f"p{i}"), F.count_if(~r.passed()).alias(f"f{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(i).alias("ord"),
                              F.col(f"p{i}").alias("passed_records"),
                              F.col(f"f{i}").alias("failed_records"))
                     for i, r in enumerate(rules)])
    return wide.select(F.inline(rows)).orderBy("ord").drop("ord")


def apply_expectations(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Apply drop and fail rules as row filters; warn rules leave rows alone.

    Fail rules are evaluated inside the filter with ``raise_error``, on the
    input before any drop rule, so the optimizer cannot prune them and a
    drop rule cannot hide a violation.  This works on streams as well as
    batches: a failing micro-batch is not committed.
    """
    fails = [r for r in rules if r.action == FAIL]
    drops = [r for r in rules if r.action == DROP]
    out = df
    for r in fails:
        check = F.when(r.passed(), F.lit(True)).otherwise(
            F.raise_error(F.lit(f"expectation '{r.name}' failed")).cast("boolean"))
        # The always-true partition test makes the check non-deterministic, so the
        # optimizer keeps it apart: filters inferred later (such as a join's
        # not-null key) are not merged into it or run before it, and cannot drop
        # an offending row before it is checked.
        out = out.filter(check & (F.spark_partition_id() >= F.lit(0)))
    for r in drops:
        out = out.filter(r.passed())
    return out


def enforce_before_write(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Count every rule in one pass, raise if a fail rule is broken, else return the counts."""
    counts = expectation_counts(df, rules)
    failed = {row["rule"]: row["failed_records"] for row in counts.collect()}
    for r in rules:
        if r.action == FAIL and failed[r.name] > 0:
            raise ExpectationFailed(f"expectation '{r.name}' failed on {failed[r.name]} rows")
    return counts


# ---------------------------------------------------------------------------
# Quarantine checks with error and warn levels
# ---------------------------------------------------------------------------

ERROR = "error"
LEVELS = (ERROR, WARN)


@dataclass(frozen=True)
class Check:
    """A declared quality check: a predicate that must hold, and its level.

    A predicate that evaluates to NULL passes (the value is missing, not
    wrong); set ``null_passes=False`` to count it as a failure instead.
    """

    name: str
    predicate: Column
    level: str = ERROR
    null_passes: bool = True

    def failed(self) -> Column:
        return ~F.coalesce(self.predicate, F.lit(self.null_passes))


def sql_expression(expression: str, name: str | None = None, level: str = ERROR,
                   negate: bool = False) -> Check:
    """A check from any SQL predicate; ``negate`` flips it."""
    p = F.expr(expression)
    return Check(name or expression, ~p if negate else p, level)


def regex_match(column: str, regex: str, name: str | None = None, level: str = ERROR,
                whole: bool = False) -> Check:
    """``column`` must contain a match of ``regex``, or with ``whole`` match it entirely."""
    pred = full_match(column, regex) if whole else F.col(column).rlike(regex)
    return Check(name or f"{column}_regex", pred, level)


def is_not_null(column: str, name: str | None = None, level: str = ERROR) -> Check:
    return Check(name or f"{column}_not_null", F.col(column).isNotNull(), level, null_passes=False)


def is_not_in_future(column: str, as_of: str, offset_seconds: int = 0,
                     name: str | None = None, level: str = ERROR) -> Check:
    """A ``yyyy-MM-dd`` date (or DATE) must not be after ``as_of`` plus an offset."""
    d = iso_date(F.col(column).cast("string"))
    limit = F.lit(as_of).cast("timestamp") + F.make_dt_interval(secs=F.lit(offset_seconds))
    return Check(name or f"{column}_not_in_future", d.cast("timestamp") <= limit, level)


_BUILDERS = {"sql_expression": sql_expression, "regex_match": regex_match,
             "is_not_null": is_not_null, "is_not_in_future": is_not_in_future}


def checks_from_metadata(specs: Sequence[Mapping]) -> list[Check]:
    """Build checks from declarative records, validating them first.

    Each record is ``{"name": ..., "criticality": "error"|"warn",
    "check": {"function": ..., "arguments": {...}}}``.
    """
    problems = validate_checks(specs)
    if problems:
        raise ValueError("invalid checks: " + "; ".join(problems))
    out = []
    for s in specs:
        fn = _BUILDERS[s["check"]["function"]]
        out.append(fn(**s["check"].get("arguments", {}), name=s.get("name"),
                      level=s.get("criticality", ERROR)))
    return out


def validate_checks(specs: Sequence[Mapping]) -> list[str]:
    """Problems found in declarative check records; empty when all are usable."""
    problems = []
    names = set()
    for i, s in enumerate(specs):
        check = s.get("check") or {}
        fn = check.get("function")
        if fn not in _BUILDERS:
            problems.append(f"check {i}: unknown function {fn!r}")
        if s.get("criticality", ERROR) not in LEVELS:
            problems.append(f"check {i}: criticality must be one of {LEVELS}")
        name = s.get("name")
        if name in names:
            problems.append(f"check {i}: repeated name {name!r}")
        names.add(name)
    return problems


def apply_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Tag every row with ``_errors``, ``_warnings`` (names of failed checks in
    order, NULL when none) and ``_valid`` (no error)."""
    def names(level):
        arr = F.array_compact(F.array(*[F.when(c.failed(), F.lit(c.name)).otherwise(F.lit(None).cast("string"))
                                        for c in checks if c.level == level] or [F.lit(None).cast("string")]))
        return F.when(F.size(arr) > 0, arr)
    return (df.withColumn("_errors", names(ERROR)).withColumn("_warnings", names(WARN))
            .withColumn("_valid", F.col("_errors").isNull()))


def split_checked(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows (no error) and quarantined rows (any error or warning)."""
    valid = tagged.filter(F.col("_valid")).drop("_errors", "_warnings", "_valid")
    quarantine = tagged.filter(F.col("_errors").isNotNull() | F.col("_warnings").isNotNull())
    return valid, quarantine


# ---------------------------------------------------------------------------
# Promotion gate
# ---------------------------------------------------------------------------

class PromotionRefused(ExpectationFailed):
    """Raised when a promotion gate's checks fail; carries the report."""

    def __init__(self, report: DataFrame):
        super().__init__("promotion refused: " + str(report.first().asDict()))
        self.report = report


def gate_counts(df: DataFrame, key: Sequence[str], email: str, phone: str, email_pattern: str) -> DataFrame:
    """One aggregation: rows, repeated keys, invalid e-mails, missing phones, verdict.

    The key's distinct count is exact (``count(DISTINCT struct(key))``); a
    NULL e-mail does not count as invalid.
    """
    k = F.struct(*[F.col(c) for c in key])
    return (df.agg(F.count(F.lit(1)).alias("total_rows"),
                   F.count_distinct(k).alias("__distinct"),
                   F.count_if(~full_match(email, email_pattern)).alias("invalid_emails"),
                   F.count_if(F.col(phone).isNull()).alias("null_phones"))
            .select("total_rows", (F.col("total_rows") - F.col("__distinct")).alias("duplicate_keys"),
                    "invalid_emails", "null_phones")
            .withColumn("promoted", (F.col("duplicate_keys") == 0) & (F.col("invalid_emails") == 0)
                        & (F.col("null_phones") == 0)))
