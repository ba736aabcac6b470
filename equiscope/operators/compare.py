"""Before/after comparisons of group rates and fairness gaps.

All inputs are small aggregated tables (one row per group or per stage), so
these operators add no pass over the decision rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscope.operators.metrics import GAP_OF, METRICS

STAGES = ("before", "after")


def compare_groups(
    rates_before: DataFrame, rates_after: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Per group, the three rates of both stages side by side.

    A full outer join over the union of both stages' groups: a group seen
    in only one stage gets NULL rates for the other.
    """
    b = rates_before.select(*by, "grp", *[F.col(m).alias(f"{m}_before") for m in METRICS])
    a = rates_after.select(*by, "grp", *[F.col(m).alias(f"{m}_after") for m in METRICS])
    return b.join(a, [*by, "grp"], "full_outer").select(
        *by,
        "grp",
        *[f"{m}_before" for m in METRICS],
        *[f"{m}_after" for m in METRICS],
    )


def stage_wide(summary: DataFrame, by: Sequence[str] = (), stage: str = "stage") -> DataFrame:
    """Pivot a per-stage summary (``accuracy`` and three gaps) to one row.

    Output columns: ``b_ppr, b_tpr, b_fpr, a_ppr, a_tpr, a_fpr`` (gaps,
    NULL kept), ``accuracy_before`` and ``accuracy_after``.
    """
    aggs = []
    for s, p in (("before", "b"), ("after", "a")):
        is_s = F.col(stage) == s
        aggs += [F.max(F.when(is_s, F.col(GAP_OF[m]))).alias(f"{p}_{m}") for m in METRICS]
        aggs.append(F.max(F.when(is_s, F.col("accuracy"))).alias(f"accuracy_{s}"))
    return summary.groupBy(*by).agg(*aggs)


def fairness_change(wide: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per metric: gaps before and after (NULL as 0), the absolute
    and relative reduction (0 when there was no gap), and the accuracy change.
    """
    zero = F.lit(0.0)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("_order"),
                F.lit(m).alias("metric"),
                F.coalesce(F.col(f"b_{m}"), zero).alias("gap_before"),
                F.coalesce(F.col(f"a_{m}"), zero).alias("gap_after"),
            )
            for i, m in enumerate(METRICS)
        ]
    )
    exploded = wide.select(
        *by,
        (F.col("accuracy_after") - F.col("accuracy_before")).alias("accuracy_change"),
        F.inline(rows),
    )
    reduction = F.col("gap_before") - F.col("gap_after")
    return exploded.select(
        *by,
        "_order",
        "metric",
        "gap_before",
        "gap_after",
        reduction.alias("absolute_reduction"),
        F.when(F.col("gap_before") == 0, zero)
        .otherwise(reduction / F.col("gap_before"))
        .alias("relative_reduction"),
        "accuracy_change",
    )


def headline_change(change: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The metric with the largest gap before mitigation and a verdict.

    Ties go to the first of ppr, tpr, fpr. Verdict: ``Stable`` with no gap
    before; the whole percentage of a reduction (halves to even); ``Worse``
    if the gap grew; else ``0%``.
    """
    pick = F.max_by(
        F.struct("metric", "gap_before", "gap_after", "relative_reduction"),
        F.struct(F.col("gap_before"), -F.col("_order")),
    ).alias("_h")
    top = change.groupBy(*by).agg(pick).select(*by, "_h.*")
    pct = F.bround(F.col("relative_reduction") * 100, 0).cast("long")
    verdict = (
        F.when(F.col("gap_before") <= 0, F.lit("Stable"))
        .when(F.col("relative_reduction") > 0, F.concat(pct.cast("string"), F.lit("%")))
        .when(F.col("gap_after") > F.col("gap_before"), F.lit("Worse"))
        .otherwise(F.lit("0%"))
    )
    return top.select(*by, "metric", "gap_before", "gap_after", verdict.alias("verdict"))


def extremes_struct(rates: DataFrame, metric: str) -> list[Column]:
    """Aggregates naming the highest and lowest group for ``metric``."""
    m = F.col(metric)
    has = m.isNotNull()
    return [
        F.count_if(has).alias(f"_cnt_{metric}"),
        F.min_by(F.when(has, F.col("grp")), F.when(has, F.struct(-m, F.col("grp")))).alias(
            f"_hi_{metric}"
        ),
        F.min_by(F.when(has, F.col("grp")), F.when(has, F.struct(m, F.col("grp")))).alias(
            f"_lo_{metric}"
        ),
        F.max(m).alias(f"_hv_{metric}"),
        F.min(m).alias(f"_lv_{metric}"),
    ]


def group_extreme_columns(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per ``by`` key, a struct ``ext_<metric>`` for each rate, or NULL.

    The struct is present only when at least two groups have the rate and
    the highest and lowest group differ (ties go to the group first in
    code-point order).
    """
    aggs = [a for m in METRICS for a in extremes_struct(rates, m)]
    agg = rates.groupBy(*by).agg(*aggs)
    cols = []
    for m in METRICS:
        ok = (F.col(f"_cnt_{m}") >= 2) & (F.col(f"_hi_{m}") != F.col(f"_lo_{m}"))
        cols.append(
            F.when(
                ok,
                F.struct(
                    F.col(f"_hi_{m}").alias("highest_grp"),
                    F.col(f"_hv_{m}").alias("highest_value"),
                    F.col(f"_lo_{m}").alias("lowest_grp"),
                    F.col(f"_lv_{m}").alias("lowest_value"),
                ),
            ).alias(f"ext_{m}")
        )
    return agg.select(*by, *cols)


def group_extremes(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per rate with a distinct highest and lowest group."""
    ext = group_extreme_columns(rates, by)
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("_order"), F.lit(m).alias("metric"), F.col(f"ext_{m}").alias("e"))
            for i, m in enumerate(METRICS)
        ]
    )
    return (
        ext.select(*by, F.inline(rows))
        .filter(F.col("e").isNotNull())
        .select(*by, "_order", "metric", "e.*")
    )
