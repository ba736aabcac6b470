"""Running totals over sorted values, however many rows one group holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiscope.sources.versioned import working_copy


def totals_below(counts: DataFrame, by: Sequence[str], value: str, sums: Sequence[str]) -> DataFrame:
    """Add ``<c>_below`` for each of ``sums``: its sum over smaller values of the same group.

    ``counts`` has one row per ``by`` and ``value``. Rows are sorted into ranges and
    written once, so that no task sorts a whole group: a row's total is that of the
    group's earlier ranges and of the earlier rows in its own.
    """
    in_range = [*by, "_range"]
    placed = working_copy(
        counts.repartitionByRange(*by, value).withColumn("_range", F.spark_partition_id()), "sorted-values"
    )
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(*in_range).agg(*[F.sum(c).alias(c) for c in sums]).select(
        *in_range, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}_before") for c in sums]
    )
    smaller = Window.partitionBy(*in_range).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return placed.join(before, in_range).select(
        *counts.columns,
        *[(F.col(f"_{c}_before") + F.coalesce(F.sum(c).over(smaller), F.lit(0))).alias(f"{c}_below") for c in sums],
    )
