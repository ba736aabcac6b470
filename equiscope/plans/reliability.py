"""How far stored scores and logged decisions can be trusted for every group:
ranking and calibration of the scores, thresholds that give each group's
qualified applicants the same chance, and intervals for the gaps of decisions.

Rows are first counted per distinct score or per distinct record of an
applicant; everything else works on those counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope.functions.columns import ratio
from equiscope.operators import metrics as M
from equiscope.operators.running import totals_below
from equiscope.operators.scored import stored_decisions
from equiscope.plans.common import AFTER_VERSION, current, scores
from equiscope.plans.stored import scored

BAND_EDGES = [k / 10 for k in range(1, 10)]
REDRAWS = 10_000
PARTS = 32


def _score_counts(rows: DataFrame, *by: str) -> DataFrame:
    """Rows with label 1 (``pos``) and 0 (``neg``) per distinct score."""
    return rows.groupBy(*by, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )


def score_quality(rows: DataFrame) -> DataFrame:
    """Ranking and calibration of scores per model version and group.

    ``auc`` is exact, with equal scores counting half; it is NULL for a group
    whose outcomes are all alike. ``calibration_error`` compares scores and
    outcomes in ten bands, whose edges belong to the upper band.
    """
    groups = ["model_version", "grp"]
    steps = totals_below(_score_counts(rows, *groups), groups, "score", ["neg"])
    score, pos, neg = F.col("score"), F.col("pos").cast("double"), F.col("neg").cast("double")
    bands = steps.groupBy(*groups, sum((score >= e).cast("int") for e in BAND_EDGES).alias("band")).agg(
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
        F.sum(score * (pos + neg)).alias("scores"),
        F.sum(pos * (1 - score) * (1 - score) + neg * score * score).alias("squares"),
        F.sum(pos * (F.col("neg_below") + neg / 2)).alias("ordered"),
    )
    size = F.sum(F.col("pos") + F.col("neg"))
    return bands.groupBy(*groups).agg(
        size.alias("group_size"),
        (F.sum("scores") / size).alias("mean_score"),
        (F.sum("pos") / size).alias("positive_rate"),
        ratio(F.sum("ordered"), F.sum("pos").cast("double") * F.sum("neg")).alias("auc"),
        (F.sum("squares") / size).alias("brier"),
        (F.sum(F.abs(F.col("scores") - F.col("pos"))) / size).alias("calibration_error"),
    )


def score_quality_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the scores of each model version are equally reliable for every gender."""
    return score_quality(scored(spark, base_dir, None))


def equal_chance_thresholds(rows: DataFrame) -> DataFrame:
    """One threshold per group that approves the same share of its label-1 rows.

    Targets are the whole percentages from 1 to 100. For each, a group takes its highest
    score that approves at least that share. The target with the most correct decisions
    over all groups is kept, the highest on a tie. A group without label 1 is cut at 0.5.
    """
    steps = totals_below(_score_counts(rows, "grp"), ["grp"], "score", ["pos", "neg"])
    groups = steps.groupBy("grp").agg(
        F.sum("pos").alias("all_pos"), F.sum("neg").alias("all_neg"),
        F.coalesce(F.sum(F.when(F.col("score") >= 0.5, F.col("neg"))), F.lit(0)).alias("neg_from_half"),
    )
    # Going down the scores, each one meets the targets that the scores above it miss.
    reached = steps.where("pos > 0").join(groups, "grp").withColumn("tp", F.col("all_pos") - F.col("pos_below"))
    missed_above, met = F.expr("100 * (tp - pos) div all_pos"), F.expr("100 * tp div all_pos")
    cut = reached.where(met > missed_above).select(
        "grp", F.explode(F.sequence(missed_above + 1, met)).alias("percent"), F.col("score").alias("threshold"),
        (F.col("all_neg") - F.col("neg_below")).alias("fp"), "tp", "all_pos", "all_neg",
    )
    no_label = groups.where("all_pos = 0").select(
        "grp", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(100).cast("long"))).alias("percent"),
        F.lit(0.5).alias("threshold"), F.col("neg_from_half").alias("fp"), F.lit(0).cast("long").alias("tp"),
        "all_pos", "all_neg",
    )
    choices = cut.unionByName(no_label).withColumn("tn", F.col("all_neg") - F.col("fp")).withColumn(
        "fn", F.col("all_pos") - F.col("tp")
    )
    right = choices.groupBy("percent").agg(F.sum(F.col("tp") + F.col("tn")).alias("right"))
    best = right.orderBy(F.desc("right"), F.desc("percent")).limit(1).select("percent")
    return M.group_rates(choices.join(best, "percent")).select(
        "grp", (F.col("percent") / 100).alias("target"), "threshold", "group_size", "tn", "fp", "fn", "tp", *M.METRICS
    )


def group_thresholds(spark: SparkSession, base_dir: str, version: str = AFTER_VERSION) -> DataFrame:
    """Thresholds per gender for the stored scores of one model version."""
    return equal_chance_thresholds(scored(spark, base_dir, [version]))


CELLS = [f"g{g}_y{y}_d{d}" for g in (0, 1) for y in (0, 1) for d in (0, 1)]


def _shared_out(draws: np.ndarray, weights: list[int], rng: np.random.Generator) -> Iterator[np.ndarray]:
    """How many of each redraw's draws fall on each weight: a multinomial draw, weight by weight."""
    left, open_draws = sum(weights), draws.copy()
    for weight in weights:
        taken = rng.binomial(open_draws, weight / left)
        yield taken
        left, open_draws = left - weight, open_draws - taken


def _gaps(counts: DataFrame, *by: str) -> DataFrame:
    """Rates of group 1 less those of group 0, one row per metric."""

    def rate(group: int, labels: tuple[int, ...]):
        approved = sum(F.col(f"g{group}_y{y}_d1") for y in labels)
        return ratio(approved, approved + sum(F.col(f"g{group}_y{y}_d0") for y in labels))

    found = [
        F.struct(F.lit(metric).alias("metric"), (rate(1, labels) - rate(0, labels)).alias("gap"))
        for metric, labels in (("ppr", (0, 1)), ("tpr", (1,)), ("fpr", (0,)))
    ]
    return counts.select(*by, F.inline(F.array(*found)))


def gap_intervals(rows: DataFrame, redraws: int = REDRAWS, seed: int = 42) -> DataFrame:
    """Gaps between two groups with 95 percent intervals, from redrawn applicants.

    ``rows`` has model_version, applicant_id, grp (0 or 1), label and decision. An
    applicant is drawn with all rows. Applicants with equal counts are alike, so a redraw
    only settles how often each kind is drawn. Kinds are dealt to parts; a redraw is first
    shared out to the parts, then to the kinds in each, which gives the same chances as
    drawing the applicants one by one. A version's draws depend on its rows and the seed alone.
    """
    version = "model_version"
    applicants = rows.groupBy(version, "applicant_id").agg(
        *[
            F.count_if((F.col("grp") == g) & (F.col("label") == y) & (F.col("decision") == d)).alias(f"g{g}_y{y}_d{d}")
            for g in (0, 1) for y in (0, 1) for d in (0, 1)
        ]
    )
    kinds = applicants.groupBy(version, *CELLS).agg(F.count("*").alias("applicants")).withColumn(
        "part", F.pmod(F.xxhash64(*CELLS), F.lit(PARTS)).cast("int")
    )
    sizes: dict[str, dict[int, int]] = {}
    for r in kinds.groupBy(version, "part").agg(F.sum("applicants").alias("n")).orderBy(version, "part").collect():
        sizes.setdefault(r[version], {})[r["part"]] = r["n"]

    def redraw(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        name, number = key
        of_parts = sizes[name]
        own = [seed, crc32(name.encode())]
        everyone = np.full(redraws, sum(of_parts.values()), np.int64)
        shares = _shared_out(everyone, list(of_parts.values()), np.random.default_rng(own))
        share = next(taken for at, taken in zip(of_parts, shares) if at == number)
        part = part.sort_values(CELLS)
        sums = np.zeros((redraws, len(CELLS)), np.int64)
        drawn = _shared_out(share, part["applicants"].tolist(), np.random.default_rng([*own, int(number) + 1]))
        for cells, taken in zip(part[CELLS].to_numpy(np.int64), drawn):
            sums += taken[:, None] * cells
        return pd.DataFrame(sums, columns=CELLS).assign(model_version=name, redraw=np.arange(redraws))

    schema = ", ".join([f"{version} string", "redraw long", *(f"{c} long" for c in CELLS)])
    drawn = kinds.groupBy(version, "part").applyInPandas(redraw, schema)
    totals = [F.sum(c).alias(c) for c in CELLS]
    low, high = (F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY gap)") for p in (0.025, 0.975))
    ranges = _gaps(drawn.groupBy(version, "redraw").agg(*totals), version).groupBy(version, "metric").agg(
        low.alias("low"), high.alias("high")
    )
    weighted = [F.sum(F.col(c) * F.col("applicants")).alias(c) for c in CELLS]
    found = kinds.groupBy(version).agg(F.sum("applicants").alias("applicants"), *weighted)
    return _gaps(found, version, "applicants").join(ranges, [version, "metric"]).select(
        version, "metric", "applicants", "gap", "low", "high"
    )


def fairness_gap_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the gaps between men and women in logged decisions are more than chance."""
    apps = current(spark, base_dir, ["application_id", "applicant_id", "loan_approved", "gender_code"])
    rows = stored_decisions(
        apps.where("gender_code IN (0, 1)"), scores(spark, base_dir),
        group=F.col("gender_code"), require=("gender_code",), extra=("applicant_id",),
    )
    return gap_intervals(rows)
