"""Current state of revised records.

Loan applications are delivered as revisions, and a revision can be
delivered more than once. The current state of an application is its row
with the highest revision; copies of that row are identical, so one of them
is kept. The reduction is a single hash-partitioned aggregate on the key:
``max_by`` combines map-side, so hot keys never gather in one task and the
result does not depend on partitioning or arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    key: str,
    order: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` value.

    ``columns`` limits the carried columns (projection before the shuffle);
    the key and order columns are always kept, in the input's column order.
    """
    wanted = set(columns) if columns is not None else set(df.columns)
    wanted |= {key, order}
    carried = [c for c in df.columns if c in wanted and c != key]
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(*carried), F.col(order)).alias("_row")
    )
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in carried]).select(
        *[c for c in df.columns if c in wanted]
    )


def current_applications(
    loans: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Highest revision per ``application_id``; exact copies count once."""
    return latest_by_key(loans, "application_id", "revision", columns)


def distinct_copies(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop re-delivered copies: rows equal in ``key`` are the same record."""
    return df.dropDuplicates(list(key))
