"""Decision-threshold sweeps that read the scored rows once.

A sweep does not re-score the rows per threshold. Each row is bucketed by
the number of grid thresholds at or below its score (a binary search on the
sorted grid in the JVM), counted per ``(by, grp, label, bucket)`` in one
map-side-combined aggregate, and the counts are turned into per-threshold
confusion tables with a running sum over the buckets. The cost is one pass
over the rows whatever the grid size, and the only shuffled data is the
small count table, so a 1,001-point grid costs about as much as a
13-point one.

A row approves at threshold ``t`` when ``score >= t``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiscope.operators.metrics import max_gap, summarize

# The default grid: 0.20 to 0.80 in steps of 0.05, built as k / 100 so every
# point is the double nearest to its two-decimal value.
DEFAULT_GRID: tuple[float, ...] = tuple(k / 100 for k in range(20, 81, 5))


def fine_grid(steps: int = 1000) -> list[float]:
    """``k / steps`` for ``k = 0..steps``."""
    return [k / steps for k in range(steps + 1)]


def sweep_confusion(
    rows: DataFrame,
    grid: Sequence[float],
    by: Sequence[str] = (),
    score: str = "score",
    grp: str = "grp",
    label: str = "label",
) -> DataFrame:
    """Confusion counts per ``by``, threshold and group for every grid point.

    Returns ``by..., threshold, grp, tn, fp, fn, tp``; a group with rows has
    a row at every threshold, zero counts included.
    """
    points = sorted({float(t) for t in grid})
    if not points:
        raise ValueError("a threshold grid needs at least one point")
    n_points = len(points)
    splits = [float("-inf"), *points, float("inf")]
    bucketed = Bucketizer(
        splits=splits, inputCol=score, outputCol="_bucket", handleInvalid="skip"
    ).transform(rows.select(*by, grp, label, score))
    counts = bucketed.groupBy(*by, grp, label, F.col("_bucket").cast("int").alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    cells = counts.groupBy(*by, grp, label).agg(F.sum("_n").alias("_cell_n"))
    # Rows approved at grid point k (0-based) are those with bucket > k.
    frame = cells.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))).alias("_k")
    )
    at_k = counts.select(*by, grp, label, (F.col("_bucket") - 1).alias("_k"), "_n")
    cell_key = [*by, grp, label]
    running = Window.partitionBy(*cell_key).orderBy(F.desc("_k")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    approved = (
        frame.join(at_k, [*cell_key, "_k"], "left")
        .select(
            *cell_key,
            "_k",
            "_cell_n",
            F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(running).alias("_pos"),
        )
    )
    y = F.col(label)
    pos, neg = F.col("_pos"), F.col("_cell_n") - F.col("_pos")
    zero = F.lit(0).cast("long")
    conf = approved.groupBy(*by, "_k", grp).agg(
        F.sum(F.when(y == 0, neg).otherwise(zero)).alias("tn"),
        F.sum(F.when(y == 0, pos).otherwise(zero)).alias("fp"),
        F.sum(F.when(y == 1, neg).otherwise(zero)).alias("fn"),
        F.sum(F.when(y == 1, pos).otherwise(zero)).alias("tp"),
    )
    grid_col = F.array(*[F.lit(p) for p in points])
    return conf.select(
        *by,
        F.element_at(grid_col, F.col("_k") + 1).alias("threshold"),
        grp,
        *[F.col(c).cast("long").alias(c) for c in ("tn", "fp", "fn", "tp")],
    )


def sweep(
    rows: DataFrame,
    grid: Sequence[float] = DEFAULT_GRID,
    by: Sequence[str] = (),
    score: str = "score",
) -> DataFrame:
    """Accuracy and gaps per threshold; undefined gaps read as 0.

    Returns ``by..., threshold, accuracy, dp_gap, tpr_gap, fpr_gap, max_gap``.
    """
    conf = sweep_confusion(rows, grid, by, score)
    summary = summarize(conf, [*by, "threshold"])
    zero = F.lit(0.0)
    return summary.select(
        *by,
        "threshold",
        "accuracy",
        *[F.coalesce(F.col(g), zero).alias(g) for g in ("dp_gap", "tpr_gap", "fpr_gap")],
    ).withColumn("max_gap", max_gap(F.col("dp_gap"), F.col("tpr_gap"), F.col("fpr_gap")))


def best_threshold(
    swept: DataFrame, grid: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Per ``by`` key, the grid point with the lowest ``max_gap``, then the
    highest accuracy, then the first in the grid's listed order.

    Note that the winner can be a threshold that approves everyone (all
    gaps 0); callers that must avoid it should drop such points first.
    """
    spark = swept.sparkSession
    position = spark.createDataFrame(
        [(float(t), i) for i, t in enumerate(grid)], "threshold double, _pos int"
    ).groupBy("threshold").agg(F.min("_pos").alias("_pos"))
    ranked = swept.join(F.broadcast(position), "threshold")
    order = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    w = order.orderBy(F.col("max_gap").asc(), F.col("accuracy").desc_nulls_last(), "_pos")
    return (
        ranked.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn", "_pos")
    )
