"""Checks a whole batch of submitted audit specifications in a few shared passes.

A submission fails for one or more of these reasons:

* ``source_table``: it names no table that can be audited;
* ``column``: the table lacks its target, protected, an intersectional or a feature column;
* ``features``: no feature is left once target and protected columns are taken out;
* ``mitigation``: the method is unknown (none is allowed);
* ``test_size``: the hold-out share isn't between 0 and 1 (none is allowed);
* ``model_version``: no stored score is of that version (none is allowed);
* ``target``: among rows with outcome and protected value, the outcome has fewer than two
  values, more than two without a positive label, or none that equals the label.

Columns are only checked in a known table, and outcomes only in known columns. Names
and labels must match exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope.functions.columns import as_text
from equiscope.functions.workspace import job_dir, join_path
from equiscope.operators.current import current_applications, distinct_copies
from equiscope.plans.audit import SOURCE_KEYS
from equiscope.plans.common import scores, table
from equiscope.sources.versioned import working_copy, write_version

METHODS = ("reweighting", "resampling")


def _source(spark: SparkSession, base_dir: str, name: str, columns: list[str]) -> DataFrame:
    rows = table(spark, base_dir, name)
    if name == "loan_applications":
        return current_applications(rows, columns)
    return distinct_copies(rows, SOURCE_KEYS[name]).select(*columns)


def outcomes_of(rows: DataFrame, name: str, roles: list[tuple[str, str]]) -> DataFrame:
    """Every outcome text among rows that have it and a protected value.

    ``roles`` are pairs of a target and a protected column. One pass counts the values of
    all target columns together, each with the protected columns that are present beside it.
    """
    targets, sensitive = (sorted({pair[i] for pair in roles}) for i in (0, 1))
    values = F.array(*(F.struct(F.lit(t).alias("target_column"), as_text(t).alias("value")) for t in targets))
    present = [F.col(s).isNotNull().alias(f"has_{i}") for i, s in enumerate(sensitive)]
    found = rows.select(F.explode(values).alias("v"), *present).select("v.*", *(f"has_{i}" for i in range(len(present))))
    seen = found.where("value IS NOT NULL").groupBy("target_column", "value").agg(
        *(F.max(f"has_{i}").alias(f"has_{i}") for i in range(len(present)))
    )
    beside = F.array_compact(F.array(*(F.when(F.col(f"has_{i}"), F.lit(s)) for i, s in enumerate(sensitive))))
    return seen.select(F.lit(name).alias("source_table"), "target_column", "value", F.explode(beside).alias("sensitive_column"))


def _check_columns(spark: SparkSession, base_dir: str, submissions: DataFrame) -> DataFrame:
    """Add ``known`` (source table), ``complete`` (its columns) and ``left`` (features)."""
    columns = {t: F.array(*map(F.lit, table(spark, base_dir, t).columns)) for t in SOURCE_KEYS}
    own = reduce(lambda rest, t: F.when(F.col("source_table") == t, columns[t]).otherwise(rest), columns, F.lit(None))
    protected = F.concat(
        F.array("target_column", "sensitive_column"), F.coalesce("intersectional_columns", F.array().cast("array<string>"))
    )
    return submissions.select(
        "*",
        F.coalesce(F.col("source_table").isin(*columns), F.lit(False)).alias("known"),
        (F.size(F.array_except(F.concat(protected, "feature_columns"), own)) == 0).alias("complete"),
        F.size(F.array_except("feature_columns", protected)).alias("left"),
    )


def check_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """All submissions with ``reasons``, the codes of the checks that they fail in code-point order."""
    submitted = working_copy(_check_columns(spark, base_dir, table(spark, base_dir, "audit_submissions")), "submissions")
    roles = ["source_table", "target_column", "sensitive_column"]
    # Names that stand in a table's schema, so there are few pairs, however many submissions.
    asked = [tuple(r) for r in submitted.where("known AND complete").select(*roles).distinct().collect()]
    parts = []
    for name in SOURCE_KEYS:
        pairs = [(t, s) for n, t, s in asked if n == name]
        if pairs:
            rows = _source(spark, base_dir, name, sorted({c for pair in pairs for c in pair}))
            parts.append(outcomes_of(rows, name, pairs))
    empty = spark.createDataFrame([], "source_table string, target_column string, value string, sensitive_column string")
    outcomes = working_copy(reduce(DataFrame.unionByName, parts, empty), "outcomes")
    sizes = outcomes.groupBy(*roles).agg(F.count("value").alias("outcome_values"))
    labels = outcomes.select(*roles, F.col("value").alias("positive_label"), F.lit(True).alias("label_found"))
    versions = scores(spark, base_dir).select("model_version", F.lit(True).alias("version_found")).distinct()
    judged = submitted.join(sizes, roles, "left").join(labels, [*roles, "positive_label"], "left").join(
        versions, "model_version", "left"
    )
    values = F.coalesce("outcome_values", F.lit(0))
    unclear = F.when(F.col("positive_label").isNull(), values > 2).otherwise(F.col("label_found").isNull())
    fails = {
        "column": F.col("known") & ~F.col("complete"),
        "features": F.col("left") == 0,
        "mitigation": ~F.col("mitigation").isin(*METHODS),
        "model_version": F.col("model_version").isNotNull() & F.col("version_found").isNull(),
        "source_table": ~F.col("known"),
        "target": F.col("known") & F.col("complete") & ((values < 2) | unclear),
        "test_size": ~((F.col("test_size") > 0) & (F.col("test_size") < 1)),
    }
    reasons = F.array_compact(F.array(*(F.when(failed, F.lit(code)) for code, failed in fails.items())))
    return judged.select(*(submitted[c] for c in submitted.columns if c not in ("known", "complete", "left")), reasons.alias("reasons"))


def audit_batch_failures(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The submissions that fail a check, and why.

    Writes them as ``failed``, and the others as ``accepted``, ready to be audited. A rerun
    replaces both.
    """
    out = out_dir or job_dir(spark, "audit_submissions")
    checked = working_copy(check_submissions(spark, base_dir), "checked")
    write_version(checked.where(F.size("reasons") == 0).drop("reasons"), join_path(out, "accepted"))
    failed = write_version(checked.where(F.size("reasons") > 0).select("submission_id", "reasons"), join_path(out, "failed"))
    return spark.read.parquet(failed)
