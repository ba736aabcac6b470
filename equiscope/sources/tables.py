"""Declared schemas of the decision tables and a checked Parquet reader.

Readers fail loudly when a declared column is missing or has an
incompatible type instead of silently filling it with NULLs, and return the
columns in declared order so every job sees the same layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAN_APPLICATIONS = T.StructType(
    [
        T.StructField("application_id", T.LongType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("applicant_id", T.LongType()),
        T.StructField("branch_code", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("decided_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("gender", T.StringType()),
        T.StructField("gender_code", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("ethnicity", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("disability", T.BooleanType()),
        T.StructField("education_level", T.StringType()),
        T.StructField("income", T.DoubleType()),
        T.StructField("credit_score", T.DoubleType()),
        T.StructField("employment_years", T.DoubleType()),
        T.StructField("loan_amount", T.DoubleType()),
        T.StructField("term_months", T.IntegerType()),
        T.StructField("purpose", T.StringType()),
        T.StructField("officer_notes", T.StringType()),
        T.StructField("application_status", T.StringType()),
        T.StructField("loan_approved", T.IntegerType()),
    ]
)

MODEL_SCORES = T.StructType(
    [
        T.StructField("application_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("decision", T.IntegerType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

HIRING_DECISIONS = T.StructType(
    [
        T.StructField("candidate_id", T.LongType()),
        T.StructField("requisition_id", T.LongType()),
        T.StructField("department", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("income", T.LongType()),
        T.StructField("education_level", T.StringType()),
        T.StructField("years_experience", T.DoubleType()),
        T.StructField("referral", T.BooleanType()),
        T.StructField("interview_score", T.DoubleType()),
        T.StructField("hired", T.IntegerType()),
        T.StructField("decided_at", T.TimestampType()),
        T.StructField("recruiter_notes", T.StringType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

BRANCHES = T.StructType(
    [
        T.StructField("branch_code", T.StringType()),
        T.StructField("branch_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("digital_only", T.BooleanType()),
    ]
)

AUDIT_SPECS = T.StructType(
    [
        T.StructField("audit_id", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("target_column", T.StringType()),
        T.StructField("positive_label", T.StringType()),
        T.StructField("negative_label", T.StringType()),
        T.StructField("sensitive_column", T.StringType()),
        T.StructField("intersectional_columns", T.ArrayType(T.StringType())),
        T.StructField("feature_columns", T.ArrayType(T.StringType())),
        T.StructField("mitigation", T.StringType()),
        T.StructField("test_size", T.DoubleType()),
        T.StructField("random_state", T.IntegerType()),
        T.StructField("top_features", T.IntegerType()),
        T.StructField("thresholds", T.ArrayType(T.DoubleType())),
        T.StructField("model_version", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# Audit specifications as users hand them in, unchecked.
AUDIT_SUBMISSIONS = T.StructType(
    [T.StructField("submission_id", T.LongType()), T.StructField("submitted_at", T.TimestampType())]
    + [
        AUDIT_SPECS[c]
        for c in ("source_table", "target_column", "sensitive_column", "positive_label", "negative_label",
                  "intersectional_columns", "feature_columns", "mitigation", "test_size", "thresholds", "model_version")
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "loan_applications": LOAN_APPLICATIONS,
    "model_scores": MODEL_SCORES,
    "hiring_decisions": HIRING_DECISIONS,
    "score_requests": SCORE_REQUESTS,
    "branches": BRANCHES,
    "audit_specs": AUDIT_SPECS,
    "audit_submissions": AUDIT_SUBMISSIONS,
}

# Timestamps with and without a zone are both instants once read.
_TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Each holds the values of all before it, but for the digits a double drops from a huge bigint.
_WIDENING = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def _widens(have: T.DataType, want: T.DataType) -> bool:
    kinds = type(have), type(want)
    return all(k in _WIDENING for k in kinds) and _WIDENING.index(kinds[0]) <= _WIDENING.index(kinds[1])


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Check ``df`` against ``schema`` and project it to the declared columns.

    Integral and floating types may widen (an int column may be declared as
    bigint); anything else that differs is an error.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in actual]
    if missing:
        raise SchemaMismatch(f"{name}: missing declared column(s) {missing}")
    cols = []
    for field in schema.fields:
        have = actual[field.name]
        want = field.dataType
        if have == want:
            cols.append(F.col(field.name))
        elif isinstance(have, _TIMESTAMPS) and isinstance(want, _TIMESTAMPS):
            cols.append(F.col(field.name).cast(want).alias(field.name))
        elif _widens(have, want):
            cols.append(F.col(field.name).cast(want).alias(field.name))
        else:
            raise SchemaMismatch(
                f"{name}.{field.name}: stored as {have.simpleString()}, "
                f"declared {want.simpleString()}"
            )
    return df.select(*cols)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` conformed to its declared schema."""
    df = spark.read.parquet(table_path(base_dir, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema, name) if schema is not None else df
