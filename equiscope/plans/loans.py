"""Preparation and profiling jobs over the current loan applications.

Before an audit a user looks at the table: current state per application,
which rows are complete, what the outcome values are and which one means
approval, how the outcome becomes a 0/1 target, how groups are formed, how
the groups and outcomes are distributed and what the features look like.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscope.functions.columns import intersectional_key, normalize_group as group_of
from equiscope.functions.workspace import job_dir
from equiscope.operators import prepare as P
from equiscope.operators import profile as Q
from equiscope.plans.common import CURRENT_SQL as _CUR
from equiscope.plans.common import audit_spec, current, hiring, table
from equiscope.sources.tables import table_path
from equiscope.sources.versioned import working_copy, write_version

TARGET = "loan_approved"
SENSITIVE = "gender"
NUMERIC_FEATURES = ["age", "income", "credit_score", "employment_years", "loan_amount", "term_months"]
CATEGORICAL_FEATURES = ["education_level", "purpose", "channel", "product"]


def audited_rows(spark: SparkSession, base_dir: str, columns: Sequence[str] = ()) -> DataFrame:
    """Current applications with an outcome and a gender, as ``grp`` and ``label``.

    Of the other columns only ``columns`` are read.
    """
    cur = current(spark, base_dir, [TARGET, SENSITIVE, *columns])
    return cur.filter(F.col(TARGET).isNotNull() & F.col(SENSITIVE).isNotNull()).withColumn(
        "grp", F.col(SENSITIVE)
    ).withColumn("label", F.col(TARGET).cast("int"))


def current_applications(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current state of every application and return it.

    The table is read with its declared schema (a missing column fails),
    reduced to the highest revision per application and written as a new
    committed version under ``out_dir`` (default: the shared job folder).
    """
    out = out_dir or job_dir(spark, "current_applications")
    return spark.read.parquet(write_version(current(spark, base_dir), out))


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current applications with both an outcome and a gender."""
    return P.drop_incomplete(current(spark, base_dir), TARGET, SENSITIVE)


def _status_values(spark: SparkSession, base_dir: str) -> list:
    return P.distinct_outcomes(current(spark, base_dir, ["application_id", "application_status"]), "application_status")


def binarize_target(
    spark: SparkSession, base_dir: str, positive: str = "approved", negative: str | None = None
) -> DataFrame:
    """Application status as ``positive`` against every other value."""
    cur = current(spark, base_dir, ["application_id", "application_status"]).filter(
        F.col("application_status").isNotNull()
    )
    config = P.resolve_target(P.distinct_outcomes(cur, "application_status"), positive, negative)
    return P.binarize_target(cur, "application_status", config).select(
        "application_id", "application_status", "audit_target", "label"
    )


def target_configuration(
    spark: SparkSession, base_dir: str, positive: str | None = "approved",
    negative: str | None = "other_outcomes",
) -> DataFrame:
    """Mode, labels and grouped values of the binary audit target."""
    c = P.resolve_target(_status_values(spark, base_dir), positive, negative)
    return spark.createDataFrame(
        [(c.mode, c.created_binary_target, c.positive_label, c.negative_label,
          c.grouped_negative_values, c.original_values)],
        "mode string, created_binary_target boolean, positive_label string, negative_label string, "
        "grouped_negative_values array<string>, original_values array<string>",
    )


def encode_target(spark: SparkSession, base_dir: str, positive: str | None = None) -> DataFrame:
    """The learned 0/1 encoding of the hiring outcome."""
    c = P.resolve_target(P.distinct_outcomes(hiring(spark, base_dir), "hired"), positive)
    return spark.createDataFrame(
        [(k, v) for k, v in sorted(c.mapping.items(), key=lambda kv: kv[1])], "value string, code int"
    )


def apply_target_mapping(spark: SparkSession, base_dir: str, mapping: dict | None = None) -> DataFrame:
    """Outcomes mapped through a stored text-keyed mapping (a miss fails)."""
    m = mapping or {"0": 0, "1": 1}
    cur = current(spark, base_dir, ["application_id", TARGET]).filter(F.col(TARGET).isNotNull())
    return cur.select("application_id", P.apply_target_mapping(TARGET, m).alias("label"))


def normalize_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group texts of gender and disability, ``Unknown`` when missing."""
    cur = current(spark, base_dir, ["application_id", "gender", "disability"])
    return cur.select(
        "application_id", group_of("gender").alias("grp_gender"), group_of("disability").alias("grp_disability")
    )


def intersectional_group(spark: SparkSession, base_dir: str, audit_id: str = "audit-006") -> DataFrame:
    """Composite group keys from a spec's intersectional columns."""
    spec = audit_spec(spark, base_dir, audit_id)
    cols = P.group_columns(spec["sensitive_column"], spec.get("intersectional_columns"), spec["target_column"])
    cur = current(spark, base_dir, cols)
    P.require_columns(cur, cols, "group column")
    return cur.select("application_id", intersectional_key(cols).alias("grp"))


def outcome_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct application statuses in code-point order (two at least)."""
    return P.outcome_values(current(spark, base_dir, ["application_id", "application_status"]), "application_status")


def guess_positive_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """The status most likely meaning approval, from hint words."""
    rows = current(spark, base_dir, ["application_id", "application_status"])
    return P.guess_positive_label(P.outcome_values(rows, "application_status", least=1))


def group_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.group_distribution(audited_rows(spark, base_dir))


def target_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.target_distribution(audited_rows(spark, base_dir), TARGET)


def imbalance_detection(spark: SparkSession, base_dir: str, audit_id: str = "audit-001") -> DataFrame:
    """Imbalance flags of groups and outcome classes."""
    spec = audit_spec(spark, base_dir, audit_id)
    return Q.imbalance(audited_rows(spark, base_dir), len(spec["feature_columns"]))


def numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = working_copy(audited_rows(spark, base_dir, NUMERIC_FEATURES), "profiled")
    return Q.numeric_profile(rows, NUMERIC_FEATURES)


def approx_numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.numeric_profile(audited_rows(spark, base_dir, NUMERIC_FEATURES), NUMERIC_FEATURES, exact=False).drop("dtype")


def categorical_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.categorical_profile(audited_rows(spark, base_dir, CATEGORICAL_FEATURES), CATEGORICAL_FEATURES)


def quick_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary of the raw upload: every delivered row counts."""
    return Q.quick_profile(table(spark, base_dir, "loan_applications"), TARGET, SENSITIVE, "age_group")


def approx_quick_profile(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Quick profile of a very large upload with estimated distinct counts."""
    raw = table(spark, base_dir, "loan_applications")
    key = intersectional_key([SENSITIVE, "age_group"])
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct(SENSITIVE, rsd).alias("group_count"),
        F.approx_count_distinct(key, rsd).alias("intersectional_group_count"),
        F.approx_count_distinct("applicant_id", rsd).alias("distinct_applicants"),
    )


def preview_rows(spark: SparkSession, base_dir: str, n: int = 12) -> DataFrame:
    return Q.preview_rows(current(spark, base_dir), "application_id", n)


def select_features(
    spark: SparkSession, base_dir: str, audit_ids: tuple[str, ...] = ("audit-001", "audit-007")
) -> DataFrame:
    """Feature list per spec: listed columns minus target and protected ones."""
    rows = []
    schema = spark.read.parquet(table_path(base_dir, "loan_applications")).schema
    for audit_id in audit_ids:
        spec = audit_spec(spark, base_dir, audit_id)
        excluded = [spec["target_column"], spec["sensitive_column"], *(spec.get("intersectional_columns") or [])]
        for pos, (feat, kind) in enumerate(
            P.select_features(schema, spec["feature_columns"], excluded), start=1
        ):
            rows.append((audit_id, feat, kind, pos))
    return spark.createDataFrame(rows, "audit_id string, feature string, kind string, position int")


def hiring_department_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per department and gender: count, share of the department, hiring rate
    and the department's smallest-to-largest gender count ratio."""
    rows = hiring(spark, base_dir).filter(F.col("gender").isNotNull())
    agg = rows.groupBy("department", "gender").agg(
        F.count(F.lit(1)).alias("count"), F.avg(F.col("hired").cast("double")).alias("hired_rate")
    )
    dept = Window.partitionBy("department")
    return agg.select(
        "department",
        "gender",
        "count",
        (F.col("count") / F.sum("count").over(dept)).alias("share"),
        "hired_rate",
        (F.min("count").over(dept) / F.max("count").over(dept)).alias("group_ratio"),
    )



# Expected-result SQL (DuckDB) for the tests.

LOANS_ROWS_SQL = _R = f"WITH {_CUR}, r AS (SELECT * FROM cur WHERE loan_approved IS NOT NULL AND gender IS NOT NULL)"

GROUP_DISTRIBUTION_SQL = _R + """
SELECT gender AS grp, CAST(count(*) AS BIGINT) AS count,
       count(*) / sum(count(*)) OVER () AS share, avg(CAST(loan_approved AS DOUBLE)) AS positive_rate
FROM r GROUP BY gender"""

TARGET_DISTRIBUTION_SQL = _R + """
SELECT CAST(loan_approved AS VARCHAR) AS label, CAST(count(*) AS BIGINT) AS count,
       count(*) / sum(count(*)) OVER () AS share
FROM r GROUP BY loan_approved"""

IMBALANCE_DETECTION_SQL = _R + """,
g AS (SELECT gender, count(*) AS n FROM r GROUP BY gender),
t AS (SELECT loan_approved, count(*) AS n FROM r GROUP BY loan_approved),
s AS (SELECT (SELECT count(*) FROM r) AS rows,
             (SELECT min(n) FROM g) AS gmin, (SELECT max(n) FROM g) AS gmax,
             (SELECT min(n) FROM t) AS tmin, (SELECT max(n) FROM t) AS tmax)
SELECT CAST(rows AS BIGINT) AS row_count, 10 AS feature_count,
       CAST(gmin AS DOUBLE) / gmax AS group_ratio, CAST(tmin AS DOUBLE) / tmax AS target_ratio,
       (CAST(gmin AS DOUBLE) / gmax < 0.6 OR CAST(gmin AS DOUBLE) / rows < 0.2) AS group_imbalanced,
       (CAST(tmin AS DOUBLE) / tmax < 0.5 OR CAST(tmin AS DOUBLE) / rows < 0.3) AS target_imbalanced
FROM s"""

QUICK_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count, 26 AS column_count, 25 AS candidate_features,
       CAST(count(DISTINCT loan_approved) AS BIGINT) AS target_values,
       CAST(count(DISTINCT gender) AS BIGINT) AS group_count,
       CAST(count(DISTINCT 'gender=' || coalesce(gender, 'Unknown') || ' | age_group='
                  || coalesce(age_group, 'Unknown')) AS BIGINT) AS intersectional_group_count
FROM loan_applications"""

CATEGORICAL_PROFILE_SQL = _R + """,
l AS (
  SELECT 'education_level' AS feature, education_level AS value FROM r
  UNION ALL SELECT 'purpose', purpose FROM r
  UNION ALL SELECT 'channel', channel FROM r
  UNION ALL SELECT 'product', product FROM r),
c AS (SELECT feature, value, CAST(count(*) AS BIGINT) AS count FROM l WHERE value IS NOT NULL
      GROUP BY feature, value),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY feature ORDER BY count DESC, value COLLATE "C")
             AS INTEGER) AS rank FROM c)
SELECT feature, rank, value, count FROM k WHERE rank <= 12"""

NUMERIC_PROFILE_SQL = _R + """,
l AS (
  SELECT 'age' AS feature, 'int' AS dtype, CAST(age AS DOUBLE) AS v FROM r
  UNION ALL SELECT 'income', 'double', income FROM r
  UNION ALL SELECT 'credit_score', 'double', credit_score FROM r
  UNION ALL SELECT 'employment_years', 'double', employment_years FROM r
  UNION ALL SELECT 'loan_amount', 'double', loan_amount FROM r
  UNION ALL SELECT 'term_months', 'int', CAST(term_months AS DOUBLE) FROM r)
SELECT feature, dtype, coalesce(median(v), 0) AS "default", coalesce(min(v), 0) AS min,
       coalesce(max(v), 1) AS max
FROM (SELECT feature, dtype, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM l)
GROUP BY feature, dtype"""

HIRING_DEPARTMENT_OUTCOMES_SQL = """
WITH h AS (SELECT DISTINCT ON (candidate_id, requisition_id) * FROM hiring_decisions),
c AS (SELECT department, gender, CAST(count(*) AS BIGINT) AS count, avg(CAST(hired AS DOUBLE)) AS hired_rate
      FROM h WHERE gender IS NOT NULL GROUP BY department, gender)
SELECT department, gender, count, count / sum(count) OVER (PARTITION BY department) AS share, hired_rate,
       CAST(min(count) OVER (PARTITION BY department) AS DOUBLE) / max(count) OVER (PARTITION BY department)
         AS group_ratio
FROM c"""

NORMALIZE_GROUP_SQL = f"""WITH {_CUR}
SELECT application_id, coalesce(gender, 'Unknown') AS grp_gender,
       coalesce(CAST(disability AS VARCHAR), 'Unknown') AS grp_disability FROM cur"""

INTERSECTIONAL_GROUP_SQL = f"""WITH {_CUR}
SELECT application_id, 'age_group=' || coalesce(age_group, 'Unknown') || ' | ethnicity='
       || coalesce(ethnicity, 'Unknown') || ' | disability=' || coalesce(CAST(disability AS VARCHAR), 'Unknown')
       AS grp FROM cur"""

DROP_INCOMPLETE_SQL = _R + " SELECT * FROM r"

CURRENT_APPLICATIONS_SQL = f"WITH {_CUR} SELECT * FROM cur"

PREVIEW_ROWS_SQL = f"WITH {_CUR} SELECT * FROM cur ORDER BY application_id LIMIT 12"

APPLY_TARGET_MAPPING_SQL = f"""WITH {_CUR}
SELECT application_id, CAST(loan_approved AS INTEGER) AS label FROM cur WHERE loan_approved IS NOT NULL"""

BINARIZE_TARGET_SQL = f"""WITH {_CUR}
SELECT application_id, application_status,
       CASE WHEN application_status = 'approved' THEN 'approved' ELSE 'Other' END AS audit_target,
       CASE WHEN application_status = 'approved' THEN 1 ELSE 0 END AS label
FROM cur WHERE application_status IS NOT NULL"""

OUTCOME_VALUES_SQL = f"""WITH {_CUR}
SELECT value, CAST(row_number() OVER (ORDER BY value COLLATE "C") AS INTEGER) AS position
FROM (SELECT DISTINCT application_status AS value FROM cur WHERE application_status IS NOT NULL)"""
