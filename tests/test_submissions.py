"""Checks of submitted audit specifications, on tables made up for the test."""

from __future__ import annotations

from datetime import datetime

from equiscope.plans import submissions
from equiscope.sources.tables import AUDIT_SUBMISSIONS, HIRING_DECISIONS, LOAN_APPLICATIONS, MODEL_SCORES
from equiscope.sources.versioned import read_latest

GOOD = {
    "source_table": "hiring_decisions", "target_column": "hired", "sensitive_column": "gender", "positive_label": "1",
    "feature_columns": ["income", "department"], "mitigation": "reweighting", "test_size": 0.3, "model_version": "v1",
}
LOANS = {
    "source_table": "loan_applications", "target_column": "application_status", "positive_label": "approved",
    "feature_columns": ["income", "purpose"],
}

CASES = [
    ({}, []),
    ({"positive_label": None, "mitigation": None, "test_size": None, "model_version": None}, []),
    ({"intersectional_columns": []}, []),
    ({"source_table": None}, ["source_table"]),
    ({"source_table": "Hiring_decisions", "target_column": "x", "test_size": 1.0}, ["source_table", "test_size"]),
    ({"target_column": None}, ["column"]),
    ({"sensitive_column": "gender ", "model_version": "V1"}, ["column", "model_version"]),
    ({"intersectional_columns": ["age_group", None]}, ["column"]),
    ({"feature_columns": ["income", "salary"]}, ["column"]),
    ({"feature_columns": []}, ["features"]),
    ({"feature_columns": ["hired", "age_group", "gender"], "intersectional_columns": ["age_group"]}, ["features"]),
    ({"mitigation": "reweighing"}, ["mitigation"]),
    ({"test_size": float("nan")}, ["test_size"]),
    ({"positive_label": "yes"}, ["target"]),
    # The only rows with this protected value have the same outcome.
    ({"sensitive_column": "age_group"}, ["target"]),
    (LOANS, []),
    (LOANS | {"positive_label": None}, ["target"]),
    # An earlier revision had this outcome.
    (LOANS | {"positive_label": "pending"}, ["target"]),
]


def write(spark, folder, name, schema, rows):
    full = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    spark.createDataFrame(full, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_every_reason(spark, tmp_path):
    base, out = str(tmp_path / "tables"), str(tmp_path / "out")
    people = [("Female", None, 0), ("Male", "<30", 1), (None, "30-50", 1), ("Male", None, 1)]
    write(spark, base, "hiring_decisions", HIRING_DECISIONS, [
        {"candidate_id": i, "requisition_id": 1, "gender": g, "age_group": a, "hired": h} for i, (g, a, h) in enumerate(people)
    ])
    states = [(1, 1, "pending"), (1, 2, "approved"), (2, 1, "declined"), (3, 1, "withdrawn"), (3, 1, "withdrawn")]
    write(spark, base, "loan_applications", LOAN_APPLICATIONS, [
        {"application_id": i, "revision": r, "application_status": s, "gender": "Male"} for i, r, s in states
    ])
    write(spark, base, "model_scores", MODEL_SCORES, [{"application_id": 1, "model_version": "v1"}] * 2)

    def submit(cases):
        write(spark, base, "audit_submissions", AUDIT_SUBMISSIONS, [
            GOOD | changes | {"submission_id": i, "submitted_at": datetime(2025, 1, 1)} for i, (changes, _) in enumerate(cases)
        ])
        return {r["submission_id"]: r["reasons"] for r in submissions.audit_batch_failures(spark, base, out).collect()}

    assert submit(CASES) == {i: reasons for i, (_, reasons) in enumerate(CASES) if reasons}
    accepted = {r["submission_id"] for r in read_latest(spark, f"{out}/accepted").collect()}
    assert accepted == {i for i, (_, reasons) in enumerate(CASES) if not reasons}
    # A rerun replaces what the first one recorded.
    assert submit(CASES[:4]) == {3: ["source_table"]}
    assert [tuple(r) for r in read_latest(spark, f"{out}/failed").collect()] == [(3, ["source_table"])]
    assert submit([]) == {}
