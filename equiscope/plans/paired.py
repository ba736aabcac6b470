"""Before/after assessment of two stored model versions.

The rows are the applications scored by both versions (the later version
back-tests part of the earlier one's applications): stage ``before`` is the
earlier version, stage ``after`` the later one. One aggregate pass over those
rows yields the confusion table per stage and group; the comparison, risk
score and findings are derived from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope.operators import compare as C
from equiscope.operators import metrics as M
from equiscope.operators import risk as R
from equiscope.operators.scored import paired_stages
from equiscope.plans.common import (
    AFTER_VERSION,
    BEFORE_VERSION,
    CURRENT_SQL,
    SCORES_SQL,
    confusion_sql,
    current,
    scored_sql,
    scores,
)

AUDITED = ["application_id", "loan_approved", "gender"]


def paired_confusion(
    spark: SparkSession, base_dir: str, before: str = BEFORE_VERSION, after: str = AFTER_VERSION,
    threshold_before: float = 0.5, threshold_after: float = 0.5,
) -> DataFrame:
    rows = paired_stages(
        current(spark, base_dir, AUDITED), scores(spark, base_dir), before, after,
        threshold_before, threshold_after,
    )
    return M.confusion(rows, ["stage"])


def assessment_of(conf: DataFrame) -> DataFrame:
    """One row: per-stage gaps, accuracies, imbalance of the audited rows,
    and the group extremes of the after stage."""
    wide = C.stage_wide(M.summarize(conf, ["stage"])).withColumn("_one", F.lit(1))
    flags = M.imbalance_from_confusion(conf.filter(F.col("stage") == "before")).withColumn("_one", F.lit(1))
    ext = C.group_extreme_columns(M.group_rates(conf.filter(F.col("stage") == "after"))).withColumn(
        "_one", F.lit(1)
    )
    return (
        wide.join(flags.select("_one", "group_imbalanced", "target_imbalanced"), "_one")
        .join(ext, "_one")
        .drop("_one")
    )


def assessment(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    conf = paired_confusion(spark, base_dir, **kw)
    return R.risk_columns(assessment_of(conf))


def compare_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each group's rates before and after, over both stages' groups."""
    rates = M.group_rates(paired_confusion(spark, base_dir))
    return C.compare_groups(
        rates.filter(F.col("stage") == "before"), rates.filter(F.col("stage") == "after")
    )


def fairness_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per metric: gap before and after, reductions and accuracy change."""
    wide = C.stage_wide(M.summarize(paired_confusion(spark, base_dir), ["stage"]))
    return C.fairness_change(wide).drop("_order")


def headline_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """The metric with the largest gap before, and how it changed."""
    wide = C.stage_wide(M.summarize(paired_confusion(spark, base_dir), ["stage"]))
    return C.headline_change(C.fairness_change(wide))


def group_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest and lowest group of each rate in the after stage."""
    conf = paired_confusion(spark, base_dir).filter(F.col("stage") == "after")
    return C.group_extremes(M.group_rates(conf)).drop("_order")


RISK_COLUMNS = [
    "residual_gap_points", "average_gap_points", "group_imbalance_points",
    "target_imbalance_points", "accuracy_tradeoff_points", "improvement_credit",
    "score", "largest_metric", "largest_gap", "average_gap", "accuracy_drop",
]


def risk_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 0-100 bias risk score with its components."""
    return assessment(spark, base_dir).select(*RISK_COLUMNS)


def risk_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk level, color, mitigation trend and a one-sentence summary."""
    return assessment(spark, base_dir).select("score", "level", "color", "trend", "summary")


FINDING_COLUMNS = ["seq", "code", "severity", "metric", "message"]


def bias_warnings(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.bias_warnings(assessment(spark, base_dir)).select(*FINDING_COLUMNS)


def insights(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.insights(assessment(spark, base_dir)).select(*FINDING_COLUMNS)


def recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.recommendations(assessment(spark, base_dir)).select(*FINDING_COLUMNS)


def executive_summary(spark: SparkSession, base_dir: str, attribute: str = "gender") -> DataFrame:
    """One row: level, attribute, remaining gaps, first warning and advice."""
    assess = assessment(spark, base_dir)
    return R.executive_summary(assess, R.bias_warnings(assess), R.recommendations(assess), attribute)


def audit_at_threshold(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Rates and risk of the later version at ``threshold``, against the
    earlier version at 0.5, without retraining."""
    assess = assessment(spark, base_dir, threshold_after=threshold)
    zero = F.lit(0.0)
    return assess.select(
        F.lit(float(threshold)).alias("threshold"),
        "accuracy_before",
        "accuracy_after",
        F.coalesce(F.col("a_ppr"), zero).alias("dp_gap"),
        F.coalesce(F.col("a_tpr"), zero).alias("tpr_gap"),
        F.coalesce(F.col("a_fpr"), zero).alias("fpr_gap"),
        F.col("score").alias("risk_score"),
        F.col("level").alias("risk_level"),
    )


# Expected-result SQL (DuckDB) for the tests.

_PAIRED = (
    f"WITH {CURRENT_SQL}, {SCORES_SQL}, "
    + scored_sql(f"'{BEFORE_VERSION}', '{AFTER_VERSION}'")
    + f""",
p AS (
  SELECT CASE WHEN model_version = '{BEFORE_VERSION}' THEN 'before' ELSE 'after' END AS stage, *
  FROM s WHERE application_id IN (
    SELECT application_id FROM s GROUP BY application_id HAVING count(*) = 2)
),"""
    + confusion_sql("stage", "p")
)

COMPARE_GROUPS_SQL = _PAIRED + """
SELECT coalesce(b.grp, a.grp) AS grp, b.ppr AS ppr_before, b.tpr AS tpr_before, b.fpr AS fpr_before,
       a.ppr AS ppr_after, a.tpr AS tpr_after, a.fpr AS fpr_after
FROM (SELECT * FROM rates WHERE stage = 'before') b
FULL OUTER JOIN (SELECT * FROM rates WHERE stage = 'after') a ON a.grp = b.grp"""

FAIRNESS_CHANGE_SQL = _PAIRED + """,
w AS (
  SELECT max(CASE WHEN stage = 'before' THEN accuracy END) AS acc_b,
         max(CASE WHEN stage = 'after' THEN accuracy END) AS acc_a,
         max(CASE WHEN stage = 'before' THEN dp_gap END) AS b_ppr,
         max(CASE WHEN stage = 'before' THEN tpr_gap END) AS b_tpr,
         max(CASE WHEN stage = 'before' THEN fpr_gap END) AS b_fpr,
         max(CASE WHEN stage = 'after' THEN dp_gap END) AS a_ppr,
         max(CASE WHEN stage = 'after' THEN tpr_gap END) AS a_tpr,
         max(CASE WHEN stage = 'after' THEN fpr_gap END) AS a_fpr
  FROM summary),
m AS (
  SELECT 'ppr' AS metric, coalesce(b_ppr, 0) AS gap_before, coalesce(a_ppr, 0) AS gap_after, acc_b, acc_a FROM w
  UNION ALL SELECT 'tpr', coalesce(b_tpr, 0), coalesce(a_tpr, 0), acc_b, acc_a FROM w
  UNION ALL SELECT 'fpr', coalesce(b_fpr, 0), coalesce(a_fpr, 0), acc_b, acc_a FROM w)
SELECT metric, gap_before, gap_after, gap_before - gap_after AS absolute_reduction,
       CASE WHEN gap_before = 0 THEN 0 ELSE (gap_before - gap_after) / gap_before END AS relative_reduction,
       acc_a - acc_b AS accuracy_change
FROM m"""

GROUP_EXTREMES_SQL = _PAIRED + """,
r AS (SELECT * FROM rates WHERE stage = 'after'),
l AS (
  SELECT 'ppr' AS metric, grp, ppr AS v FROM r WHERE ppr IS NOT NULL
  UNION ALL SELECT 'tpr', grp, tpr FROM r WHERE tpr IS NOT NULL
  UNION ALL SELECT 'fpr', grp, fpr FROM r WHERE fpr IS NOT NULL),
e AS (
  SELECT metric, count(*) AS n,
         arg_min(grp, (-v, grp)) AS highest_grp, max(v) AS highest_value,
         arg_min(grp, (v, grp)) AS lowest_grp, min(v) AS lowest_value
  FROM l GROUP BY metric)
SELECT metric, highest_grp, highest_value, lowest_grp, lowest_value FROM e
WHERE n >= 2 AND highest_grp <> lowest_grp"""
