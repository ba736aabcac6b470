"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"
GROUP_SEPARATOR = " | "


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: str | Column) -> Column:
    """Value as text: booleans read ``true``/``false``, numbers in Spark's form."""
    return col_of(c).cast("string")


def normalize_group(c: str | Column) -> Column:
    """Group value as text, ``Unknown`` when missing (text is never cleaned)."""
    return F.coalesce(as_text(c), F.lit(UNKNOWN))


def intersectional_key(columns: Sequence[str]) -> Column:
    """Composite group ``a=x | b=y`` with ``Unknown`` for missing parts."""
    if not columns:
        raise ValueError("an intersectional group needs at least one column")
    parts = [F.concat(F.lit(f"{c}="), normalize_group(c)) for c in columns]
    return F.concat_ws(GROUP_SEPARATOR, *parts)


def is_missing_number(c: str | Column) -> Column:
    """NULL or NaN: both count as a missing numeric value."""
    x = col_of(c)
    return x.isNull() | F.isnan(x)


def nan_to_null(c: str | Column) -> Column:
    x = col_of(c).cast("double")
    return F.when(~F.isnan(x), x)


def apply_threshold(score: str | Column, threshold: float | Column) -> Column:
    """1 when ``score >= threshold`` (a score equal to the cut approves), else 0."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return (col_of(score) >= t).cast("int")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when the denominator is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")
