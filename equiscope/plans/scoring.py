"""Data exchange and batch scoring jobs: CSV round trip of decision rows,
JSON scoring payloads, and scoring with the bundle of the loan audit.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscope.functions.workspace import job_dir, join_path
from equiscope.operators.scoring import PREDICTION_COLUMNS, score_with_bundle
from equiscope.plans.audits import saved_audit
from equiscope.plans.common import current, table
from equiscope.sources.bundle import load_bundle
from equiscope.sources.csv_io import read_csv, write_csv
from equiscope.sources.json_records import parse_payloads
from equiscope.sources.tables import LOAN_APPLICATIONS
from equiscope.sources.versioned import commit, data_path, new_version, read_latest, write_version
from equiscope.streaming.jobs import quarantined_requests, run_score_requests


def scan_csv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current applications written as headed CSV and read back with the
    declared schema; every value survives the round trip."""
    out = out_dir or job_dir(spark, "csv_export")
    version = new_version()
    path = data_path(out, version)
    write_csv(current(spark, base_dir), path)
    commit(spark, out, version, {"format": "csv"})
    return read_csv(spark, path, LOAN_APPLICATIONS)


def scan_json_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed applicant records of every scoring request; unparsable payloads
    are written to a quarantine table with their reason."""
    records, quarantine = parse_payloads(table(spark, base_dir, "score_requests"))
    write_version(quarantine, join_path(out_dir or job_dir(spark, "json_records"), "quarantine"))
    return records


def score_requests_batch(spark: SparkSession, base_dir: str, bundle: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Score every record of the scoring requests with a saved model bundle.

    ``bundle`` is the bundle's folder; the job fails if its model or metadata
    is missing. By default it is that of the loan audit of the present tables.
    Requests that do not parse or whose record lacks a feature key are
    quarantined whole, with the reason.
    """
    model, meta = load_bundle(spark, bundle or saved_audit(spark, base_dir))
    records, quarantine = parse_payloads(
        table(spark, base_dir, "score_requests"), required=meta["feature_columns"]
    )
    write_version(quarantine, join_path(out_dir or job_dir(spark, "score_requests"), "quarantine"))
    return score_with_bundle(model, meta, records, ["request_id", "record_index"])


def scored_requests_quarantine(spark: SparkSession, base_dir: str, bundle: str | None = None) -> DataFrame:
    """What the batch scorer and the streaming scorer put in quarantine, and why."""
    path = bundle or saved_audit(spark, base_dir)
    out = job_dir(spark, "score_requests", new_version())
    score_requests_batch(spark, base_dir, path, out)
    batch = read_latest(spark, join_path(out, "quarantine"))
    run_score_requests(spark, base_dir, path)
    stream = quarantined_requests(spark, base_dir)
    return batch.select(F.lit("batch").alias("scorer"), "*").unionByName(stream.select(F.lit("stream").alias("scorer"), "*"))


def score_pending_applications(spark: SparkSession, base_dir: str, bundle: str | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """Score undecided current applications and write the predictions as
    headed CSV next to the input columns."""
    model, meta = load_bundle(spark, bundle or saved_audit(spark, base_dir))
    pending = current(spark, base_dir).filter(F.col(meta["target_column"]).isNull())
    scored = score_with_bundle(model, meta, pending)
    out = out_dir or job_dir(spark, "pending_predictions")
    version = new_version()
    write_csv(scored, data_path(out, version))
    commit(spark, out, version, {"format": "csv"})
    return scored.select("application_id", *PREDICTION_COLUMNS)


def reasons_to_decline(model: PipelineModel, metadata: dict, rows: DataFrame, key: str, most: int = 3) -> DataFrame:
    """The features that pull a declined row's probability down the most, at most ``most`` a row.

    Each declined row is scored again without one feature at a time, which the model then
    fills as in training. A feature is a reason if that raises the probability.
    """
    features = metadata["feature_columns"]
    declined = score_with_bundle(model, metadata, rows, [key, *features]).where("predicted_binary = 0")
    without = declined.select(
        key, F.col("positive_probability").alias("_present"), *features,
        F.explode(F.array(*[F.lit(c) for c in features])).alias("_left_out"),
    ).select(key, "_present", "_left_out", *[F.when(F.col("_left_out") != c, F.col(c)).alias(c) for c in features])
    again = score_with_bundle(model, metadata, without, [key, "_present", "_left_out"])
    strongest = Window.partitionBy(key).orderBy(F.desc("positive_probability"), "_left_out")
    reasons = again.where("positive_probability > _present").withColumn("rank", F.row_number().over(strongest))
    return reasons.where(F.col("rank") <= most).select(
        key, "rank", F.col("_left_out").alias("feature"), F.col("_present").alias("positive_probability"),
        F.col("positive_probability").alias("probability_without"),
    )


def decline_reasons(spark: SparkSession, base_dir: str, bundle: str | None = None) -> DataFrame:
    """Why the saved model would decline undecided applications."""
    model, meta = load_bundle(spark, bundle or saved_audit(spark, base_dir))
    columns = ["application_id", meta["target_column"], *meta["feature_columns"]]
    pending = current(spark, base_dir, columns).filter(F.col(meta["target_column"]).isNull())
    return reasons_to_decline(model, meta, pending, "application_id")
