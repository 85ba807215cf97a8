"""Column expressions used across the jobs.

Everything here builds a ``Column`` from Spark's built-in functions, so it
runs inside whole-stage code generation on the executors; no Python runs per
row.  Text parsers are strict: input that does not have the expected shape
becomes NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# E-mail patterns used by the quality rules (whole value, case-sensitive).
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"
CHANGE_FEED_EMAIL_PATTERN = r"^([a-zA-Z0-9_\-\.]+)@([a-zA-Z0-9_\-\.]+)\.([a-zA-Z]{2,5})$"

# Integer text: an optional minus sign followed by digits.
INTEGER_TEXT = r"^-?[0-9]+\z"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_match(text: str | Column, pattern: str) -> Column:
    """True when ``pattern`` matches the whole value (NULL for NULL text).

    ``rlike`` finds a match anywhere and ``$`` also matches before a final
    line break, so the matched text is compared with the value as well.
    """
    t = _c(text)
    return t.rlike(pattern) & (F.regexp_extract(t, pattern, 0) == t)


def net_amount(quantity: str | Column, price: str | Column, discount: str | Column, unit: str = "percent") -> Column:
    """Line amount ``quantity × price × (1 − discount)``.

    ``unit`` says how the discount is written: 'percent' (0–100, divided by
    100) or 'fraction' (0–1, used as is).
    """
    if unit not in ("percent", "fraction"):
        raise ValueError("unit must be 'percent' or 'fraction'")
    d = _c(discount) / F.lit(100.0) if unit == "percent" else _c(discount)
    return _c(quantity) * _c(price) * (F.lit(1.0) - d)


def exact_sum(value: str | Column) -> Column:
    """Sum of DOUBLE amounts that does not depend on the order rows are added in.

    Each value is fixed to a decimal with ten digits after the point and the
    decimals are added exactly, so every run and every partitioning gives
    the same total; the total is returned as DOUBLE.
    """
    return F.sum(_c(value).cast("decimal(38,10)")).cast("double")


def gross_less_discount(quantity: str | Column, price: str | Column, discount_percent: str | Column) -> Column:
    """Line amount written as ``q·p − q·p·d / 100``, the sales-table formula."""
    gross = _c(quantity) * _c(price)
    return gross - gross * _c(discount_percent) / F.lit(100.0)


def strict_int(text: str | Column) -> Column:
    """Text of an optional '-' and digits as INT; anything else is NULL."""
    t = _c(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def iso_date(text: str | Column) -> Column:
    """``yyyy-MM-dd`` text naming a real calendar date as DATE, else NULL."""
    t = _c(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))


def iso_timestamp(text: str | Column) -> Column:
    """ISO date-time text as a TIMESTAMP instant, else NULL.

    Accepts 'T' or a space between date and time, an optional fraction and an
    optional zone ('Z' or ±hh:mm).  Text without a zone is read as UTC, so
    the result does not depend on the session time zone.
    """
    t = _c(text)
    shape = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
    zoned = F.when(t.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})$"), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(shape), F.regexp_replace(zoned, " ", "T").try_cast("timestamp"))


def distinct_values(values: str | Column) -> Column:
    """An array without NULLs and repeats; the first of equal values keeps its place."""
    return F.array_distinct(F.array_compact(_c(values)))


def utc_timestamp_literal(text: str) -> Column:
    """A TIMESTAMP literal for wall-clock UTC text such as '2020-01-01 00:00:00'."""
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")


def epoch_to_whole_second(epoch: str | Column) -> Column:
    """Epoch seconds (possibly fractional) as a TIMESTAMP, fraction dropped."""
    return F.timestamp_seconds(F.floor(_c(epoch)).cast("bigint"))


def epoch_to_utc_date(epoch: str | Column) -> Column:
    """The UTC calendar date of epoch seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_c(epoch) / F.lit(86400)).cast("int"))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a TIMESTAMP instant."""
    return epoch_to_utc_date(F.unix_seconds(_c(ts)))


def email_domain(email: str | Column) -> Column:
    """Text after the first '@' up to the next '@' or the end; NULL without '@'."""
    e = _c(email)
    return F.when(e.contains("@"), F.get(F.split(e, "@"), 1))


def email_url(email: str | Column) -> Column:
    """'https://www.' followed by the e-mail's domain."""
    return F.concat(F.lit("https://www."), email_domain(email))


def site_type(email: str | Column) -> Column:
    """Site label from the e-mail's ending; first match wins, case-sensitive."""
    e = _c(email)
    return (F.when(e.like("%.com"), F.lit("Commercial business"))
            .when(e.like("%.org"), F.lit("Non-profits organization"))
            .when(e.like("%.edu"), F.lit("Educational institution"))
            .when(e.like("%.fin"), F.lit("Fintech"))
            .otherwise(F.concat(F.lit("Unknow extenstion for domain: "), email_domain(e))))


def letter_grade(gpa: str | Column) -> Column:
    """A from 3.5, B from 2.75, C from 2, otherwise F (NULL included)."""
    g = _c(gpa)
    return (F.when(g >= 3.5, F.lit("A")).when(g >= 2.75, F.lit("B"))
            .when(g >= 2, F.lit("C")).otherwise(F.lit("F")))


# Delay bands in minutes: on time up to 0, light 1-30, moderate 31-120, severe above.
DELAY_LEVELS = ("A tiempo", "Leve", "Moderado", "Grave")


def delay_level(delay: str | Column) -> Column:
    """Band of a delay in whole minutes; NULL delay gives NULL."""
    d = _c(delay)
    return (F.when(d <= 0, F.lit("A tiempo")).when(d <= 30, F.lit("Leve"))
            .when(d <= 120, F.lit("Moderado")).when(d > 120, F.lit("Grave")))


def lookup(label: str | Column, mapping: Mapping[str, float]) -> Column:
    """The caller's number for a label; NULL for a NULL or unmapped label."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(float(v))]
    return F.try_element_at(F.create_map(*pairs), _c(label))


def tenure_class(days: str | Column) -> Column:
    """'Nuevo' under 365 days of tenure, otherwise 'Frecuente'."""
    d = _c(days)
    return F.when(d < 365, F.lit("Nuevo")).when(d >= 365, F.lit("Frecuente"))


def spend_class(amount: str | Column) -> Column:
    """'Bajo' under 1000, 'Medio' 1000-3000 inclusive, 'Alto' above (on 2 decimals)."""
    a = F.round(_c(amount), 2)
    return (F.when(a < 1000, F.lit("Bajo")).when(a <= 3000, F.lit("Medio"))
            .when(a > 3000, F.lit("Alto")))


def is_blank(text: str | Column) -> Column:
    """True for NULL, empty or white-space-only text."""
    t = _c(text)
    return t.isNull() | t.rlike(r"^\s*$")
