"""Decision rows to audit: stored model scores or logged decisions, joined to
the current state of the applications they refer to.

The score log is reduced to one row per (application, model version) and
joined on ``application_id``. The log side is hash-partitioned on
``application_id`` before the copies are dropped, so the de-duplication and
the join share one shuffle; the current-state side comes out of its own
aggregate already partitioned on the same key.

Rows whose score is NULL or NaN, whose outcome is NULL or whose group value
is NULL are dropped; the group value is the protected column's text exactly
as stored (case, spaces and Unicode make different groups).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscope.functions.columns import apply_threshold, as_text, is_missing_number

KEY = "application_id"


def _one_per_version(scores: DataFrame, versions: Sequence[str] | None) -> DataFrame:
    if versions is not None:
        scores = scores.filter(F.col("model_version").isin(list(versions)))
    return scores.repartition(KEY).dropDuplicates([KEY, "model_version"])


def _audited(
    current: DataFrame,
    label_col: str,
    group: Column | str,
    require: Sequence[str],
    extra: Sequence[str],
) -> DataFrame:
    grp = as_text(group) if isinstance(group, str) else group
    cond = F.col(label_col).isNotNull()
    for c in require:
        cond = cond & F.col(c).isNotNull()
    return current.filter(cond).select(
        KEY, F.col(label_col).cast("int").alias("label"), grp.alias("grp"), *extra
    )


def stored_scores(
    current: DataFrame,
    scores: DataFrame,
    versions: Sequence[str] | None = None,
    threshold: float | Column = 0.5,
    label_col: str = "loan_approved",
    group: Column | str = "gender",
    require: Sequence[str] = ("gender",),
    extra: Sequence[str] = (),
) -> DataFrame:
    """Rows S(V): ``application_id, model_version, score, label, grp, *extra, decision``.

    ``decision`` is 1 when the stored score is at or above ``threshold``.
    """
    s = _one_per_version(scores, versions).filter(~is_missing_number("score"))
    rows = s.select(KEY, "model_version", "score").join(
        _audited(current, label_col, group, require, extra), KEY
    )
    return rows.withColumn("decision", apply_threshold("score", threshold))


def stored_decisions(
    current: DataFrame,
    scores: DataFrame,
    versions: Sequence[str] | None = None,
    label_col: str = "loan_approved",
    group: Column | str = "gender",
    require: Sequence[str] = ("gender",),
    extra: Sequence[str] = (),
) -> DataFrame:
    """Rows D: the decisions the service logged, used as they are."""
    s = _one_per_version(scores, versions).filter(F.col("decision").isNotNull())
    return s.select(KEY, "model_version", "score", "decision").join(
        _audited(current, label_col, group, require, extra), KEY
    )


def paired_stages(
    current: DataFrame,
    scores: DataFrame,
    before: str,
    after: str,
    threshold_before: float | Column = 0.5,
    threshold_after: float | Column = 0.5,
    label_col: str = "loan_approved",
    group: Column | str = "gender",
    require: Sequence[str] = ("gender",),
) -> DataFrame:
    """Rows P: applications scored by both versions, one row per stage.

    ``stage`` is ``before`` for the first version and ``after`` for the
    second; each stage applies its own threshold. The pairing window is
    partitioned by application id, which the join has already clustered.
    """
    rows = stored_scores(
        current, scores, [before, after], 0.5, label_col, group, require
    )
    both = rows.withColumn(
        "_versions", F.count(F.lit(1)).over(Window.partitionBy(KEY))
    ).filter(F.col("_versions") == 2)
    is_before = F.col("model_version") == before
    t_b = threshold_before if isinstance(threshold_before, Column) else F.lit(float(threshold_before))
    t_a = threshold_after if isinstance(threshold_after, Column) else F.lit(float(threshold_after))
    return both.select(
        KEY,
        F.when(is_before, "before").otherwise("after").alias("stage"),
        "model_version",
        "score",
        "label",
        "grp",
        apply_threshold("score", F.when(is_before, t_b).otherwise(t_a)).alias("decision"),
    )
