"""Audits and scoring of CSV files as users deliver them.

No table or column is built in: the file's header names the columns, and an
audit specification gives some of them roles. Their order doesn't matter, nor
do columns without a role.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope.operators.scoring import PREDICTION_COLUMNS, check_features, score_with_bundle
from equiscope.plans.audit import AuditSpec, audit_rows
from equiscope.sources.bundle import load_bundle
from equiscope.sources.csv_io import read_delivered, write_csv
from equiscope.sources.versioned import commit, data_path, new_version


def audit_file(spark: SparkSession, path: str, spec: AuditSpec, out: str, keys: Sequence[str] = ()) -> dict:
    """Audit the decisions in a headed CSV file; outputs are committed under ``out``.

    ``keys`` tell rows apart; without them rows with equal roles are interchangeable.
    Fails if a named column is absent or no row remains. For the result see
    :func:`equiscope.plans.audit.audit_rows`.
    """
    return audit_rows(read_delivered(spark, path), list(keys), spec, out)


def _as_trained(column: str, profile: dict) -> Column:
    """The text of a file's column as the type that the model was trained on; NULL if it is none."""
    if profile["dtype"] == "string":
        return F.col(column)
    return F.col(column).try_cast({"bool": "boolean"}.get(profile["dtype"], "double"))


def score_file(spark: SparkSession, path: str, bundle: str, out: str) -> DataFrame:
    """Score the applicants in a headed CSV file with the model bundle in a folder.

    Fails before scoring if the file lacks a feature of the bundle. Missing values are
    filled as in training. Writes every column of the file, as it was, and the predictions
    as headed CSV under ``out``; returns the same rows.
    """
    model, meta = load_bundle(spark, bundle)
    delivered = read_delivered(spark, path, typed=False)
    check_features(delivered, meta)
    profiles = {p["feature"]: p for p in meta["feature_profile"]}
    features = [_as_trained(c, profiles[c]).alias(c) for c in meta["feature_columns"] if c in profiles]
    scored = score_with_bundle(model, meta, delivered.select(F.struct("*").alias("_delivered"), *features), ["_delivered"])
    found = scored.select("_delivered.*", *PREDICTION_COLUMNS)
    version = new_version()
    write_csv(found, data_path(out, version))
    commit(spark, out, version, {"format": "csv"})
    return found
