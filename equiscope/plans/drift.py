"""How far new applicants differ from those that a model has learnt from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope.functions.columns import as_text, nan_to_null, ratio
from equiscope.operators.running import totals_below
from equiscope.plans.common import table
from equiscope.plans.loans import CATEGORICAL_FEATURES, NUMERIC_FEATURES, audited_rows
from equiscope.sources.json_records import parse_payloads


def feature_drift(known: DataFrame, new: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """One row per feature: missing shares, share of new values outside the known ones, and drift.

    Drift lies between 0 and 1. For numbers it is the largest distance between the two
    cumulative distributions, for categories half the summed differences of their
    shares. Shares of a side without rows, and comparisons with a side without values, are NULL.
    """
    no_number, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")

    def values(rows: DataFrame, side: str) -> DataFrame:
        found = [
            F.struct(F.lit(c).alias("feature"), number.alias("number"), text.alias("text"))
            for c, number, text in [
                *((c, nan_to_null(c), no_text) for c in numeric), *((c, no_number, as_text(c)) for c in categorical)
            ]
        ]
        counted = rows.select(F.inline(F.array(*found))).groupBy("feature", "number", "text").count()
        return counted.select(
            "feature", "number", "text", *[(F.col("count") if s == side else F.lit(0)).alias(s) for s in ("known", "new")]
        )

    both = values(known, "known").unionByName(values(new, "new"))
    counts = both.groupBy("feature", "number", "text").agg(F.sum("known").alias("known"), F.sum("new").alias("new"))
    there = F.col("number").isNotNull() | F.col("text").isNotNull()
    sides = ("known", "new")
    totals = counts.groupBy("feature").agg(
        *[F.sum(s).alias(f"{s}_rows") for s in sides],
        *[F.coalesce(F.sum(F.when(there, F.col(s))), F.lit(0)).alias(f"{s}_values") for s in sides],
    )

    def share(count, side: str):
        return ratio(count, F.col(f"{side}_values"))

    steps = totals_below(counts.where("number IS NOT NULL").drop("text"), ["feature"], "number", sides)
    up_to = {s: F.col(f"{s}_below") + F.col(s) for s in sides}
    outside = (up_to["known"] == 0) | (F.col("known_below") == F.col("known_values"))
    numbers = steps.join(totals, "feature").groupBy("feature").agg(
        F.sum(F.when(outside, F.col("new")).otherwise(0)).alias("unseen"),
        F.max(F.abs(share(up_to["known"], "known") - share(up_to["new"], "new"))).alias("drift"),
    )
    texts = counts.where("text IS NOT NULL").join(totals, "feature").groupBy("feature").agg(
        F.sum(F.when(F.col("known") == 0, F.col("new")).otherwise(0)).alias("unseen"),
        (F.sum(F.abs(share(F.col("known"), "known") - share(F.col("new"), "new"))) / 2).alias("drift"),
    )
    asked = known.sparkSession.createDataFrame([(c,) for c in (*numeric, *categorical)], "feature string")
    compared = F.when((F.col("known_values") > 0) & (F.col("new_values") > 0), share(F.col("unseen"), "new"))
    return asked.join(totals, "feature", "left").join(numbers.unionByName(texts), "feature", "left").select(
        "feature",
        *[ratio(F.col(f"{s}_rows") - F.col(f"{s}_values"), F.col(f"{s}_rows")).alias(f"{s}_missing") for s in sides],
        compared.alias("unseen_share"),
        "drift",
    )


def scoring_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applicants in scoring requests against decided applications, feature by feature."""
    known = audited_rows(spark, base_dir, [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES])
    records, _ = parse_payloads(table(spark, base_dir, "score_requests"))
    return feature_drift(known, records, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
