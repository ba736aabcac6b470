"""Audits of the decisions the service actually logged.

Logged decisions are used as they are (rule overrides included), per
deciding model version, per month, per branch and per branch region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscope.functions.columns import utc_month
from equiscope.operators import metrics as M
from equiscope.operators.scored import stored_decisions
from equiscope.plans.common import (
    CURRENT_SQL,
    SCORES_SQL,
    confusion_sql,
    current,
    join_dimension,
    scores,
    table,
)

AUDITED = ["application_id", "loan_approved", "gender"]


def logged(spark: SparkSession, base_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    cur = current(spark, base_dir, [*AUDITED, *extra])
    return stored_decisions(cur, scores(spark, base_dir), extra=extra)


def decision_log_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and rates of logged decisions per deciding version and group."""
    conf = M.confusion(logged(spark, base_dir), ["model_version"])
    return M.group_rates(conf).select(
        "model_version", "grp", "group_size", "tn", "fp", "fn", "tp", *M.METRICS
    )


def monthly_fairness_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and gaps of logged decisions per UTC month of the decision."""
    rows = logged(spark, base_dir, ("decided_at",)).filter(F.col("decided_at").isNotNull())
    rows = rows.withColumn("month", utc_month("decided_at"))
    conf = M.confusion(rows, ["month", "model_version"])
    return M.summarize(conf, ["month", "model_version"])


def branch_fairness_ranking(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` branches with the largest gap of their logged decisions.

    Order: ``max_gap`` descending, then rows descending, then branch code.
    The ranking runs on the per-branch summary, never on decision rows.
    """
    rows = logged(spark, base_dir, ("branch_code",)).filter(F.col("branch_code").isNotNull())
    conf = M.confusion(rows, ["branch_code"])
    summary = M.summarize(conf, ["branch_code"])
    zero = F.lit(0.0)
    gaps = summary.select(
        "branch_code",
        "rows",
        *[F.coalesce(F.col(g), zero).alias(g) for g in ("dp_gap", "tpr_gap", "fpr_gap")],
    ).withColumn("max_gap", M.max_gap(F.col("dp_gap"), F.col("tpr_gap"), F.col("fpr_gap")))
    order = [F.desc("max_gap"), F.desc("rows"), F.asc("branch_code")]
    top_rows = gaps.orderBy(*order).limit(top)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "branch_code", "rows", "dp_gap", "tpr_gap", "fpr_gap", "max_gap",
    )


def region_fairness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and gaps of logged decisions per branch region.

    Regions come from the branch table by exact code; a NULL, unknown or
    differently cased code falls in ``Unknown``. The branch table is
    broadcast after its size is checked.
    """
    rows = logged(spark, base_dir, ("branch_code",))
    branches = table(spark, base_dir, "branches").select("branch_code", "region")
    rows = join_dimension(rows, branches, "branch_code").withColumn(
        "region", F.coalesce(F.col("region"), F.lit("Unknown"))
    )
    conf = M.confusion(rows, ["region"])
    return M.summarize(conf, ["region"])


# Expected-result SQL (DuckDB) for the tests.

_LOGGED = f"""WITH {CURRENT_SQL}, {SCORES_SQL},
s AS (
  SELECT c.*, sc.model_version, sc.decision, CAST(c.loan_approved AS INTEGER) AS label, c.gender AS grp
  FROM sc JOIN cur c USING (application_id)
  WHERE sc.decision IS NOT NULL AND c.loan_approved IS NOT NULL AND c.gender IS NOT NULL
),"""

DECISION_LOG_AUDIT_SQL = _LOGGED + confusion_sql("model_version") + """
SELECT model_version, grp, group_size, tn, fp, fn, tp, ppr, tpr, fpr FROM rates"""

MONTHLY_FAIRNESS_TREND_SQL = (
    _LOGGED.replace("c.gender AS grp", "c.gender AS grp, CAST(date_trunc('month', c.decided_at) AS DATE) AS month")
    + confusion_sql("month, model_version", "(SELECT * FROM s WHERE decided_at IS NOT NULL)")
    + " SELECT month, model_version, rows, accuracy, dp_gap, tpr_gap, fpr_gap FROM summary"
)

BRANCH_FAIRNESS_RANKING_SQL = (
    _LOGGED + confusion_sql("branch_code", "(SELECT * FROM s WHERE branch_code IS NOT NULL)")
    + """, g AS (
  SELECT branch_code, rows, coalesce(dp_gap, 0) AS dp_gap, coalesce(tpr_gap, 0) AS tpr_gap,
         coalesce(fpr_gap, 0) AS fpr_gap FROM summary)
SELECT CAST(row_number() OVER (ORDER BY greatest(dp_gap, tpr_gap, fpr_gap) DESC, rows DESC,
         branch_code COLLATE "C") AS INTEGER) AS rank,
       branch_code, rows, dp_gap, tpr_gap, fpr_gap, greatest(dp_gap, tpr_gap, fpr_gap) AS max_gap
FROM g ORDER BY rank LIMIT 10"""
)

REGION_FAIRNESS_SQL = (
    _LOGGED.replace("FROM sc JOIN cur c USING (application_id)",
                    "FROM sc JOIN cur c USING (application_id) LEFT JOIN branches b USING (branch_code)")
    .replace("c.gender AS grp", "c.gender AS grp, coalesce(b.region, 'Unknown') AS region")
    + confusion_sql("region")
    + " SELECT region, rows, accuracy, dp_gap, tpr_gap, fpr_gap FROM summary"
)
