"""Gaps between groups among people who are alike in everything else."""

from __future__ import annotations

from collections.abc import Sequence
from math import exp

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope.operators import features as FE
from equiscope.operators import model as MO
from equiscope.plans.common import hiring
from equiscope.sources.versioned import working_copy


def adjusted_odds(rows: DataFrame, group: str, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Per value of ``group``: rows, share with label 1, and how its odds compare.

    The odds ratio comes from a logistic regression on the group and all other features,
    and is that to the most frequent group (the first in code-point order on a tie).
    """
    spark = rows.sparkSession
    stats = FE.fit_statistics(rows, numeric, [group, *categorical])
    model = MO.train_logistic(rows, stats)
    effects = dict(zip(stats.vocab[group], (c for _, raw, c in model.coefficients() if raw == group)))
    usual = effects[stats.modes[group]]
    odds = spark.createDataFrame([(g, exp(e - usual)) for g, e in effects.items()], f"`{group}` string, odds_ratio double")
    rates = rows.groupBy(group).agg(F.count("*").alias("rows"), F.avg("label").alias("rate"))
    return rates.join(odds, group)


def adjusted_hiring_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How a candidate's gender shifts the odds of being hired for the same requisition."""
    numeric = ["income", "years_experience", "interview_score"]
    categorical = ["requisition_id", "education_level", "referral"]
    decided = hiring(spark, base_dir).where("gender IS NOT NULL AND hired IS NOT NULL")
    rows = working_copy(decided.select("gender", F.col("hired").alias("label"), *numeric, *categorical), "candidates")
    return adjusted_odds(rows, "gender", numeric, categorical).select(
        "gender", "rows", F.col("rate").alias("hired_rate"), "odds_ratio"
    )
