"""Searches for unfairness that nobody has named beforehand: subgroups of any
combination of protected attributes, and features that stand in for them.

Both jobs count rows once, map-side combined, and do the rest on the counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscope.functions.columns import GROUP_SEPARATOR, as_text, nan_to_null, normalize_group, ratio
from equiscope.operators import metrics as M
from equiscope.operators.current import distinct_copies
from equiscope.plans.common import current, scores

PROTECTED = ("gender", "age_group", "ethnicity", "marital_status", "disability")
NUMERIC = ("age", "income", "credit_score", "employment_years", "loan_amount", "term_months")
CATEGORICAL = ("education_level", "purpose", "channel", "product")


def subgroup_rates(rows: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Rates of every subgroup of every choice of ``attributes``, and their
    ratio to the rates over all rows (``label`` and ``decision`` are 0/1).

    Rows are counted per full combination; the smaller choices add up those counts.
    """
    counts = M.confusion(
        rows.select(F.struct(*[normalize_group(a).alias(a) for a in attributes]).alias("grp"), "label", "decision")
    )
    cells = ("tn", "fp", "fn", "tp")
    # Values are never NULL here, so NULL marks an attribute that a choice leaves out.
    cube = counts.select("grp.*", *cells).cube(*attributes).agg(*[F.sum(c).alias(c) for c in cells])
    parts = [F.concat(F.lit(f"{a}="), F.col(a)) for a in attributes]
    chosen = sum((F.col(a).isNotNull().cast("int") for a in attributes), F.lit(0))
    found = M.group_rates(
        cube.select(F.concat_ws(GROUP_SEPARATOR, *parts).alias("subgroup"), chosen.alias("attributes"), *cells)
    ).withColumn("_one", F.lit(1))
    overall = found.where("attributes = 0").select("_one", *[F.col(m).alias(f"_all_{m}") for m in M.METRICS])
    return found.where("attributes > 0").join(overall, "_one").select(
        "subgroup", "attributes", "group_size", *M.METRICS,
        *[ratio(F.col(m), F.col(f"_all_{m}")).alias(f"{m}_ratio") for m in M.METRICS],
    )


def subgroup_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged decisions of all subgroups of the protected attributes."""
    apps = current(spark, base_dir, ["application_id", "loan_approved", *PROTECTED]).where("loan_approved IS NOT NULL")
    logged = distinct_copies(scores(spark, base_dir), ["application_id", "model_version"]).where("decision IS NOT NULL")
    rows = logged.select("application_id", "decision").join(apps, "application_id")
    return subgroup_rates(rows.withColumn("label", F.col("loan_approved").cast("int")), PROTECTED)


def categorical_strength(pairs: DataFrame) -> DataFrame:
    """Cramér's V per attribute and feature, from rows (attribute, grp, feature, value)."""
    table = ["attribute", "feature"]
    cells = pairs.groupBy(*table, "grp", "value").agg(F.count("*").alias("n"))

    def total(*by: str):
        return F.sum("n").over(Window.partitionBy(*table, *by)).cast("double")

    expected = cells.select("*", total().alias("all"), (total("grp") * total("value") / total()).alias("expected"))
    # Cells without rows add what is expected there: all rows less the expectations of the others.
    chi = F.sum(F.pow(F.col("n") - F.col("expected"), 2) / F.col("expected")) + F.max("all") - F.sum("expected")
    smaller = F.least(F.count_distinct("grp"), F.count_distinct("value"))
    v = F.sqrt(F.greatest(chi, F.lit(0.0)) / (F.max("all") * (smaller - 1)))
    return expected.groupBy(*table).agg(
        F.sum("n").alias("rows"), F.when(smaller > 1, F.least(v, F.lit(1.0))).alias("strength")
    )


def numeric_strength(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Correlation ratio per attribute and feature, from rows (attribute, grp, features...)."""
    stats = rows.groupBy("attribute", "grp").agg(
        *[
            F.struct(
                F.lit(f).alias("feature"), F.count(f).alias("n"), F.avg(f).alias("mean"),
                F.var_pop(f).alias("spread"), F.min(f).alias("low"), F.max(f).alias("high"),
            ).alias(f)
            for f in features
        ]
    )
    table = Window.partitionBy("attribute", "feature")
    groups = stats.select("attribute", F.explode(F.array(*features)).alias("s")).select("attribute", "s.*").where("n > 0")
    mean = F.sum(F.col("n") * F.col("mean")).over(table) / F.sum("n").over(table)
    between = F.sum(F.col("n") * F.pow(F.col("mean") - F.col("centre"), 2))
    within = F.sum(F.col("n") * F.col("spread"))
    defined = (F.count("*") > 1) & (F.min("low") < F.max("high"))
    return groups.withColumn("centre", mean).groupBy("attribute", "feature").agg(
        F.sum("n").alias("rows"), F.when(defined, F.sqrt(between / (between + within))).alias("strength")
    )


def proxy_strength(
    rows: DataFrame, attributes: Sequence[str], numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """How well each feature tells each attribute's value, from 0 to 1.

    Only rows that have both count. NULL where either has fewer than two values.
    """
    named = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), as_text(a).alias("grp")) for a in attributes]))
    long = rows.select(
        named.alias("_a"), *[nan_to_null(f).alias(f) for f in numeric], *[as_text(f).alias(f) for f in categorical]
    ).select("_a.*", *numeric, *categorical).where("grp IS NOT NULL")
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in categorical]))
    pairs = long.select("attribute", "grp", values.alias("_v")).select("attribute", "grp", "_v.*").where("value IS NOT NULL")
    found = numeric_strength(long, numeric).unionByName(categorical_strength(pairs))
    asked = rows.sparkSession.createDataFrame(
        [(a, f) for a in attributes for f in (*numeric, *categorical)], "attribute string, feature string"
    )
    return asked.join(found, ["attribute", "feature"], "left").select(
        "attribute", "feature", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "strength"
    )


def proxy_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly each feature of current applications gives away each protected attribute."""
    rows = current(spark, base_dir, [*PROTECTED, *NUMERIC, *CATEGORICAL])
    return proxy_strength(rows, PROTECTED, NUMERIC, CATEGORICAL)
