"""Shared loading steps of the jobs: checked tables, current applications,
stored model scores and the joins of small dimension tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope.operators.current import current_applications, distinct_copies
from equiscope.sources.tables import read_table

# The model versions compared by default: the 2024 scorer, and the 2025
# scorer that also back-tests part of the 2024 applications.
BEFORE_VERSION = "lr-2024.06"
AFTER_VERSION = "lr-2025.01"
SHADOW_VERSION = "gbm-2025.04"

# A dimension table is broadcast only when it has at most this many rows.
BROADCAST_ROW_LIMIT = 1_000_000


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def current(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current state of every loan application (optionally only ``columns``)."""
    return current_applications(table(spark, base_dir, "loan_applications"), columns)


def scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "model_scores")


def hiring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hiring decisions with re-delivered copies counted once."""
    return distinct_copies(table(spark, base_dir, "hiring_decisions"), ["candidate_id", "requisition_id"])


def audit_spec(spark: SparkSession, base_dir: str, audit_id: str) -> dict:
    """One audit configuration as a plain dict (the spec table is tiny)."""
    rows = table(spark, base_dir, "audit_specs").filter(F.col("audit_id") == audit_id).collect()
    if not rows:
        raise KeyError(f"no audit spec {audit_id!r}")
    return rows[0].asDict(recursive=True)


def join_dimension(
    facts: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "left",
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join a dimension table, broadcasting it only when its row count is
    checked to be within ``limit``; otherwise a shuffled join."""
    n = dim.limit(limit + 1).count()
    side = F.broadcast(dim) if n <= limit else dim
    return facts.join(side, on, how)


# Expected-result SQL (DuckDB dialect) used by the tests to check the jobs. Each
# job module composes its own statement from these shared steps.

CURRENT_SQL = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY revision DESC) AS rn
    FROM loan_applications) WHERE rn = 1
)"""

SCORES_SQL = """
sc AS (
  SELECT application_id, model_version, any_value(score) AS score,
         any_value(decision) AS decision
  FROM model_scores GROUP BY application_id, model_version
)"""


def scored_sql(versions: str, threshold: str = "0.5", group: str = "c.gender",
               require: str = "c.gender IS NOT NULL") -> str:
    """CTE ``s`` of stored-score rows for a SQL list of versions."""
    return f"""
s AS (
  SELECT c.*, sc.model_version, sc.score, CAST(c.loan_approved AS INTEGER) AS label,
         CAST({group} AS VARCHAR) AS grp,
         CASE WHEN sc.score >= {threshold} THEN 1 ELSE 0 END AS decision
  FROM sc JOIN cur c USING (application_id)
  WHERE sc.model_version IN ({versions}) AND sc.score IS NOT NULL AND NOT isnan(sc.score)
    AND c.loan_approved IS NOT NULL AND {require}
)"""


CONFUSION_SQL = """
conf AS (
  SELECT {by} grp,
    CAST(count(*) FILTER (WHERE label = 0 AND decision = 0) AS BIGINT) AS tn,
    CAST(count(*) FILTER (WHERE label = 0 AND decision = 1) AS BIGINT) AS fp,
    CAST(count(*) FILTER (WHERE label = 1 AND decision = 0) AS BIGINT) AS fn,
    CAST(count(*) FILTER (WHERE label = 1 AND decision = 1) AS BIGINT) AS tp
  FROM {src} GROUP BY {by} grp
), rates AS (
  SELECT *, tn + fp + fn + tp AS group_size,
    CAST(tp + fp AS DOUBLE) / NULLIF(tn + fp + fn + tp, 0) AS ppr,
    CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0) AS tpr,
    CAST(fp AS DOUBLE) / NULLIF(fp + tn, 0) AS fpr
  FROM conf
), summary AS (
  SELECT {by} CAST(sum(group_size) AS BIGINT) AS rows,
    CAST(sum(tp + tn) AS DOUBLE) / sum(group_size) AS accuracy,
    max(ppr) - min(ppr) AS dp_gap, max(tpr) - min(tpr) AS tpr_gap, max(fpr) - min(fpr) AS fpr_gap
  FROM rates GROUP BY {by_group}
)"""


def confusion_sql(by: str = "", src: str = "s") -> str:
    """CTEs ``conf``, ``rates`` and ``summary`` grouped by ``by`` columns."""
    by_list = f"{by}, " if by else ""
    by_group = by if by else "ALL"
    return CONFUSION_SQL.format(by=by_list, src=src, by_group=by_group)
