"""Group confusion counts, decision rates, accuracy and fairness gaps.

The confusion count is the only aggregate over scored rows: a partial and
final hash aggregate keyed by ``by + [grp]``, so a group holding a third of
all rows is combined map-side before the shuffle. Rates, accuracy and gaps
are derived from the (small) count table.

``by`` columns lead every result: model version, stage, threshold, month or
audit id, so one aggregation serves a single evaluation, a before/after
comparison or a whole sweep.

Rates: ``ppr = (tp+fp)/n`` (predicted-positive rate, also called
demographic parity), ``tpr = tp/(tp+fn)`` (equal opportunity) and
``fpr = fp/(fp+tn)``; NULL on a zero denominator. A gap is the maximum minus
the minimum of a rate over the groups that have it: one group gives 0, none
gives NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscope.functions.columns import ratio

METRICS = ("ppr", "tpr", "fpr")
GAP_OF = {"ppr": "dp_gap", "tpr": "tpr_gap", "fpr": "fpr_gap"}


def confusion(
    rows: DataFrame,
    by: Sequence[str] = (),
    grp: str = "grp",
    label: str = "label",
    decision: str = "decision",
) -> DataFrame:
    """TN, FP, FN and TP per ``by`` key and group; absent cells count 0."""
    y, d = F.col(label), F.col(decision)
    return rows.groupBy(*by, grp).agg(
        F.count_if((y == 0) & (d == 0)).alias("tn"),
        F.count_if((y == 0) & (d == 1)).alias("fp"),
        F.count_if((y == 1) & (d == 0)).alias("fn"),
        F.count_if((y == 1) & (d == 1)).alias("tp"),
    )


def rate_columns() -> list[Column]:
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return [
        n.alias("group_size"),
        ratio(F.col("tp") + F.col("fp"), n).alias("ppr"),
        ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("tpr"),
        ratio(F.col("fp"), F.col("fp") + F.col("tn")).alias("fpr"),
    ]


def group_rates(conf: DataFrame) -> DataFrame:
    """Add ``group_size``, ``ppr``, ``tpr`` and ``fpr`` to a confusion table."""
    return conf.select("*", *rate_columns())


def summarize(conf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per ``by`` key: rows, accuracy and the three gaps (NULL kept).

    Accuracy is ``(tp+tn)/n`` over all groups, unweighted.
    """
    rates = group_rates(conf)
    agg = rates.groupBy(*by).agg(
        F.sum("group_size").alias("rows"),
        F.sum(F.col("tp") + F.col("tn")).alias("_correct"),
        *[(F.max(m) - F.min(m)).alias(GAP_OF[m]) for m in METRICS],
    )
    return agg.select(
        *by,
        "rows",
        ratio(F.col("_correct"), F.col("rows")).alias("accuracy"),
        *GAP_OF.values(),
    )


def max_gap(dp: Column, tpr: Column, fpr: Column) -> Column:
    """Largest of the three gaps with NULL read as 0."""
    return F.greatest(
        F.coalesce(dp, F.lit(0.0)), F.coalesce(tpr, F.lit(0.0)), F.coalesce(fpr, F.lit(0.0))
    )


def two_group_gap(
    rows: DataFrame,
    code: str,
    by: Sequence[str] = (),
    label: str = "label",
    decision: str = "decision",
    groups: tuple[int, int] = (0, 1),
) -> DataFrame:
    """TPR and FPR of two coded groups and their absolute differences.

    Unlike :func:`group_rates`, a zero denominator or an empty group gives
    0, not NULL, as in a plain two-group comparison report.
    """
    y, d, g = F.col(label), F.col(decision), F.col(code)
    aggs = []
    for k in groups:
        aggs += [
            F.count_if((g == k) & (y == 1) & (d == 1)).alias(f"tp_{k}"),
            F.count_if((g == k) & (y == 1)).alias(f"pos_{k}"),
            F.count_if((g == k) & (y == 0) & (d == 1)).alias(f"fp_{k}"),
            F.count_if((g == k) & (y == 0)).alias(f"neg_{k}"),
        ]
    counts = rows.groupBy(*by).agg(*aggs)
    zero = F.lit(0.0)
    out = []
    for k in groups:
        out += [
            F.coalesce(ratio(F.col(f"tp_{k}"), F.col(f"pos_{k}")), zero).alias(f"tpr_{k}"),
            F.coalesce(ratio(F.col(f"fp_{k}"), F.col(f"neg_{k}")), zero).alias(f"fpr_{k}"),
        ]
    a, b = groups
    return counts.select(*by, *out).select(
        *by,
        f"tpr_{a}",
        f"tpr_{b}",
        f"fpr_{a}",
        f"fpr_{b}",
        F.abs(F.col(f"tpr_{b}") - F.col(f"tpr_{a}")).alias("tpr_diff"),
        F.abs(F.col(f"fpr_{b}") - F.col(f"fpr_{a}")).alias("fpr_diff"),
    )


def imbalance_from_confusion(
    conf: DataFrame, feature_count: int = 0, by: Sequence[str] = ()
) -> DataFrame:
    """Imbalance flags from a confusion table, without another pass over rows.

    Group sizes are ``tn+fp+fn+tp``; class sizes are ``tn+fp`` (label 0)
    and ``fn+tp`` (label 1). Limits and semantics as in
    :func:`equiscope.operators.profile.imbalance`; a class with no rows
    does not count as a class.
    """
    from equiscope.operators.profile import (
        GROUP_RATIO_LIMIT,
        GROUP_SHARE_LIMIT,
        TARGET_RATIO_LIMIT,
        TARGET_SHARE_LIMIT,
    )

    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    agg = conf.groupBy(*by).agg(
        F.sum(n).alias("row_count"),
        F.min(n).alias("g_min"),
        F.max(n).alias("g_max"),
        F.sum(F.col("tn") + F.col("fp")).alias("neg"),
        F.sum(F.col("fn") + F.col("tp")).alias("pos"),
    )
    neg, pos = F.col("neg"), F.col("pos")
    t_min = F.when((neg == 0) | (pos == 0), F.greatest(neg, pos)).otherwise(F.least(neg, pos))
    t_max = F.greatest(neg, pos)
    group_ratio = ratio(F.col("g_min"), F.col("g_max"))
    target_ratio = ratio(t_min, t_max)
    return agg.select(
        *by,
        F.col("row_count").cast("long").alias("row_count"),
        F.lit(int(feature_count)).alias("feature_count"),
        group_ratio.alias("group_ratio"),
        target_ratio.alias("target_ratio"),
        ((group_ratio < GROUP_RATIO_LIMIT) | (ratio(F.col("g_min"), F.col("row_count")) < GROUP_SHARE_LIMIT)).alias(
            "group_imbalanced"
        ),
        ((target_ratio < TARGET_RATIO_LIMIT) | (ratio(t_min, F.col("row_count")) < TARGET_SHARE_LIMIT)).alias(
            "target_imbalanced"
        ),
    )
