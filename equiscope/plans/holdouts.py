"""Audits that hold out rows in other ways than one random split.

Five folds show whether the choice of a mitigation hangs on the split, and a
split in time whether accuracy and mitigation last. Both are of the current
loan applications with an outcome and a gender, with the features of the
first configured audit.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope.functions.columns import utc_month
from equiscope.operators import features as FE
from equiscope.operators import metrics as M
from equiscope.operators import mitigate as MI
from equiscope.operators import model as MO
from equiscope.operators import prepare as P
from equiscope.plans.common import audit_spec
from equiscope.plans.loans import SENSITIVE, TARGET, audited_rows
from equiscope.sources.versioned import working_copy

KEY = "application_id"


def feature_rows(spark: SparkSession, base_dir: str, *more: str) -> tuple[DataFrame, list[str], list[str]]:
    """Key, group, label, features and ``more`` columns of the rows, and the names of the features."""
    listed = audit_spec(spark, base_dir, "audit-001")["feature_columns"]
    found = audited_rows(spark, base_dir, [KEY, *listed, *more])
    kinds = P.select_features(found.schema, listed, [TARGET, SENSITIVE])
    rows = working_copy(found.select(KEY, "grp", "label", *more, *(c for c, _ in kinds)), "holdouts")
    return rows, [c for c, k in kinds if k == "numeric"], [c for c, k in kinds if k == "categorical"]


def decided(model: MO.FittedModel, rows: DataFrame, name: str, *by: str) -> DataFrame:
    decision = (F.col("positive_probability") >= 0.5).cast("int").alias("decision")
    return MO.score(model, rows).select(F.lit(name).alias("method"), *by, "grp", "label", decision)


def cross_validated_audit(spark: SparkSession, base_dir: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """No mitigation, reweighting and resampling compared over all rows, each held out once.

    Per method: accuracy and gaps over the decisions of all folds together, and the
    smallest and largest gap of a single fold.
    """
    rows, numeric, categorical = feature_rows(spark, base_dir)
    dealt = working_copy(MI.deal_folds(rows, KEY, "label", folds, seed), "folds")

    def judged(fold: int) -> DataFrame:
        train, held_out = dealt.where(F.col("fold") != fold).drop("fold"), dealt.where(F.col("fold") == fold)
        stats = FE.fit_statistics(train, numeric, categorical)
        drawn = working_copy(MI.resample_counts(train, KEY, seed=seed), "resampled")
        drawn_stats = FE.fit_statistics(MI.each_draw(drawn), numeric, categorical)
        models = {
            "baseline": MO.train_logistic(train, stats),
            "reweighting": MO.train_logistic(MI.reweight(train), stats, weight="weight"),
            "resampling": MO.train_logistic(drawn, drawn_stats, weight="_times"),
        }
        found = [M.confusion(decided(m, held_out, name, "fold"), ["method", "fold"]) for name, m in models.items()]
        return working_copy(found[0].unionByName(found[1]).unionByName(found[2]), "fold-counts")

    # One after another: the plans of several folds at once would need several times the driver's memory.
    parts = [judged(fold) for fold in range(folds)]
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    largest = M.max_gap(*(F.col(c) for c in M.GAP_OF.values())).alias("max_gap")
    whole = counts.groupBy("method", "grp").agg(*(F.sum(c).alias(c) for c in ("tn", "fp", "fn", "tp")))
    single = M.summarize(counts, ["method", "fold"]).select("method", largest).groupBy("method").agg(
        F.min("max_gap").alias("fold_gap_low"), F.max("max_gap").alias("fold_gap_high")
    )
    return M.summarize(whole, ["method"]).select(
        "method", "rows", "accuracy", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in M.GAP_OF.values()), largest
    ).join(single, "method")


def out_of_time_audit(spark: SparkSession, base_dir: str, start: str = "2025-01-01") -> DataFrame:
    """Models of the applications before ``start`` (UTC) judged on all later ones, month by month."""
    rows, numeric, categorical = feature_rows(spark, base_dir, "submitted_at")
    late = F.col("submitted_at") >= F.lit(datetime.fromisoformat(start).replace(tzinfo=timezone.utc))
    train, later = rows.where(~late).drop("submitted_at"), rows.where(late).withColumn("month", utc_month("submitted_at"))
    for side, found in (("before", train), ("from", later)):
        if found.isEmpty():
            raise ValueError(f"no application with an outcome and a gender {side} {start}")
    stats = FE.fit_statistics(train, numeric, categorical)
    baseline = MO.train_logistic(train, stats)
    reweighted = MO.train_logistic(MI.reweight(train), stats, weight="weight")
    judged = decided(baseline, later, "baseline", "month").unionByName(
        decided(reweighted, later, "reweighting", "month")
    )
    counts = M.confusion(judged, ["method", "month"])
    return M.summarize(counts, ["method", "month"]).withColumnRenamed("method", "model")
