"""Bias risk score, risk level and rule-based findings.

These operate on an *assessment* table with one row per audit (or per any
``by`` key) holding the per-stage gaps and accuracies:

``b_ppr, b_tpr, b_fpr`` gaps before mitigation and ``a_ppr, a_tpr, a_fpr``
after (NULL where undefined), ``accuracy_before``, ``accuracy_after``,
``group_imbalanced`` and ``target_imbalanced``. Optional columns feed the
findings: ``merged_values`` (outcome values grouped into the negative
class), ``top_raw_feature`` (strongest raw input of the baseline model) and
``ext_ppr``/``ext_tpr``/``ext_fpr`` (group extremes after mitigation, see
:func:`equiscope.operators.compare.group_extreme_columns`).

Everything is a column expression, so many audits are scored side by side
in one projection; findings are exploded from an array of optional structs
in rule order.

Risk score, out of 100:

* residual gap: ``min(45, max(A) / 0.15 * 45)``
* average gap: ``min(20, mean(A) / 0.10 * 20)``
* group imbalance: 10 when flagged; target imbalance: 8 when flagged
* accuracy trade-off: ``min(12, max(0, acc_before - acc_after) / 0.10 * 12)``
* improvement credit: 5 subtracted when ``max(B) - max(A) > 0.03``

with ``A`` and ``B`` the gaps after and before, NULL read as 0. The
unrounded total is clipped to 0..100 and rounded half to even.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscope.operators.metrics import METRICS

GAP_LIMIT = 0.10
REVIEW_LIMIT = 0.08
ACCURACY_LIMIT = 0.05
CHANGE_EPSILON = 1e-6
TREND_BAND = 0.02

# Risk levels from the highest: (lower bound of the score, level, color).
LEVELS = ((65, "Severe", "red"), (45, "High", "orange"), (25, "Moderate", "yellow"))
LOWEST_LEVEL = ("Low", "green")

METRIC_NAMES = {"ppr": "selection rate", "tpr": "true positive rate", "fpr": "false positive rate"}


def _gap(prefix: str, m: str) -> Column:
    return F.coalesce(F.col(f"{prefix}_{m}"), F.lit(0.0))


def _fmt(c: Column) -> Column:
    """Number with three decimals (rounded half-even first so text and
    value agree whichever engine prints it)."""
    return F.format_string("%.3f", F.bround(c, 3))


def level_of(score: Column) -> tuple[Column, Column]:
    level, color = F.lit(LOWEST_LEVEL[0]), F.lit(LOWEST_LEVEL[1])
    for bound, name, col in reversed(LEVELS):
        level = F.when(score >= bound, F.lit(name)).otherwise(level)
        color = F.when(score >= bound, F.lit(col)).otherwise(color)
    return level, color


def risk_columns(assess: DataFrame) -> DataFrame:
    """Add the risk components, score, level, color, trend and summary."""
    a = [_gap("a", m) for m in METRICS]
    b = [_gap("b", m) for m in METRICS]
    largest = F.greatest(*a)
    largest_before = F.greatest(*b)
    average = (a[0] + a[1] + a[2]) / 3
    drop = F.greatest(F.lit(0.0), F.col("accuracy_before") - F.col("accuracy_after"))
    residual = F.least(F.lit(45.0), largest / 0.15 * 45)
    avg_pts = F.least(F.lit(20.0), average / 0.10 * 20)
    grp_pts = F.when(F.col("group_imbalanced"), 10.0).otherwise(0.0)
    tgt_pts = F.when(F.col("target_imbalanced"), 8.0).otherwise(0.0)
    acc_pts = F.least(F.lit(12.0), drop / 0.10 * 12)
    credit = F.when(largest_before - largest > 0.03, 5.0).otherwise(0.0)
    total = residual + avg_pts + grp_pts + tgt_pts + acc_pts - credit
    score = F.bround(F.least(F.lit(100.0), F.greatest(F.lit(0.0), total)), 0).cast("int")
    largest_metric = (
        F.when(a[0] == largest, F.lit("ppr")).when(a[1] == largest, F.lit("tpr")).otherwise(F.lit("fpr"))
    )
    out = assess.select(
        "*",
        F.bround(residual, 2).alias("residual_gap_points"),
        F.bround(avg_pts, 2).alias("average_gap_points"),
        F.bround(grp_pts, 2).alias("group_imbalance_points"),
        F.bround(tgt_pts, 2).alias("target_imbalance_points"),
        F.bround(acc_pts, 2).alias("accuracy_tradeoff_points"),
        F.bround(credit, 2).alias("improvement_credit"),
        score.alias("score"),
        largest_metric.alias("largest_metric"),
        largest.alias("largest_gap"),
        largest_before.alias("_largest_before"),
        average.alias("average_gap"),
        drop.alias("accuracy_drop"),
    )
    level, color = level_of(F.col("score"))
    trend = (
        F.when(F.col("largest_gap") < F.col("_largest_before") - TREND_BAND, F.lit("improving"))
        .when(F.col("largest_gap") > F.col("_largest_before") + TREND_BAND, F.lit("worsening"))
        .otherwise(F.lit("mixed"))
    )
    out = out.withColumn("level", level).withColumn("color", color).withColumn("trend", trend)
    summary = F.format_string(
        "%s bias risk: the largest remaining gap is the %s at %s and the trend is %s.",
        F.col("level"),
        _metric_name(F.col("largest_metric")),
        _fmt(F.col("largest_gap")),
        F.col("trend"),
    )
    return out.withColumn("summary", summary).drop("_largest_before")


def _metric_name(m: Column) -> Column:
    expr = F.lit(None).cast("string")
    for k, v in METRIC_NAMES.items():
        expr = F.when(m == k, F.lit(v)).otherwise(expr)
    return expr


def _finding(code: str, severity: str | Column, metric: str | None, message: Column) -> Column:
    return F.struct(
        F.lit(code).alias("code"),
        (severity if isinstance(severity, Column) else F.lit(severity)).alias("severity"),
        F.lit(metric).cast("string").alias("metric"),
        message.alias("message"),
    )


def _explode_findings(
    assess: DataFrame, candidates: list[Column], by: Sequence[str], limit: int | None,
    fallback: Column | None, distinct: bool = False,
) -> DataFrame:
    found = F.array_compact(F.array(*candidates))
    if distinct:
        # First occurrence of each code, in rule order.
        found = F.filter(
            found,
            lambda x, i: F.array_position(F.transform(found, lambda y: y["code"]), x["code"]) == i + 1,
        )
    if fallback is not None:
        found = F.when(F.size(found) == 0, F.array(fallback)).otherwise(found)
    if limit is not None:
        found = F.slice(found, 1, limit)
    return assess.select(*by, F.posexplode(found).alias("_pos", "_f")).select(
        *by,
        (F.col("_pos") + 1).cast("int").alias("seq"),
        "_f.code",
        "_f.severity",
        "_f.metric",
        "_f.message",
    )


def bias_warnings(assess: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Warnings in rule order: imbalance, large gaps before mitigation,
    per-metric gap changes, accuracy loss; an all-clear when none fired."""
    c: list[Column] = [
        F.when(
            F.col("group_imbalanced"),
            _finding("GROUP_IMBALANCE", "info", None,
                     F.lit("Protected groups are imbalanced; rates of small groups are noisy.")),
        ),
        F.when(
            F.col("target_imbalanced"),
            _finding("TARGET_IMBALANCE", "info", None,
                     F.lit("Outcome classes are imbalanced; accuracy alone can mislead.")),
        ),
    ]
    for m in METRICS:
        g = F.col(f"b_{m}")
        c.append(
            F.when(
                g > GAP_LIMIT,
                _finding("HIGH_GAP", "info", m,
                         F.format_string("The %s gap before mitigation is %s, above %s.",
                                         F.lit(METRIC_NAMES[m]), _fmt(g), _fmt(F.lit(GAP_LIMIT)))),
            )
        )
    for m in METRICS:
        b, a = F.col(f"b_{m}"), F.col(f"a_{m}")
        msg = F.format_string("The %s gap moved from %s to %s.", F.lit(METRIC_NAMES[m]), _fmt(b), _fmt(a))
        c.append(
            F.when(a < b - CHANGE_EPSILON, _finding("GAP_IMPROVED", "success", m, msg)).when(
                a > b + CHANGE_EPSILON, _finding("GAP_WORSENED", "warning", m, msg)
            )
        )
    acc_b, acc_a = F.col("accuracy_before"), F.col("accuracy_after")
    c.append(
        F.when(
            acc_a < acc_b - ACCURACY_LIMIT,
            _finding("ACCURACY_DROP", "warning", None,
                     F.format_string("Accuracy fell from %s to %s.", _fmt(acc_b), _fmt(acc_a))),
        )
    )
    clear = _finding("ALL_CLEAR", "info", None, F.lit("No fairness warning fired."))
    return _explode_findings(assess, c, by, None, clear)


def _extremes_message(m: str) -> Column:
    e = F.col(f"ext_{m}")
    return F.format_string(
        "The %s is highest for %s (%s) and lowest for %s (%s).",
        F.lit(METRIC_NAMES[m]),
        e["highest_grp"],
        _fmt(e["highest_value"]),
        e["lowest_grp"],
        _fmt(e["lowest_value"]),
    )


def _merged(assess: DataFrame) -> Column:
    if "merged_values" in assess.columns:
        return F.coalesce(F.col("merged_values"), F.array().cast("array<string>"))
    return F.array().cast("array<string>")


def insights(assess: DataFrame, by: Sequence[str] = (), limit: int = 4) -> DataFrame:
    """At most ``limit`` plain-language insights (expects risk columns)."""
    merged = _merged(assess)
    cols = set(assess.columns)
    c: list[Column] = [
        F.when(
            F.size(merged) > 1,
            _finding("MERGED_CLASSES", "info", None,
                     F.format_string("The outcome was made binary by merging %s.",
                                     F.array_join(F.slice(merged, 1, 4), ", "))),
        )
    ]
    if "ext_ppr" in cols:
        c.append(F.when(F.col("ext_ppr").isNotNull(), _finding("EXTREMES", "info", "ppr", _extremes_message("ppr"))))
        for m in ("tpr", "fpr"):
            c.append(
                F.when(
                    (F.col("largest_metric") == m) & F.col(f"ext_{m}").isNotNull(),
                    _finding("EXTREMES", "info", m, _extremes_message(m)),
                )
            )
    c.append(
        F.when(
            F.col("accuracy_drop") > 0,
            _finding("ACCURACY_COST", "info", None,
                     F.format_string("Mitigation cost %s of accuracy.", _fmt(F.col("accuracy_drop")))),
        )
    )
    c.append(
        F.when(
            F.col("target_imbalanced"),
            _finding("TARGET_IMBALANCE", "info", None,
                     F.lit("One outcome class dominates; compare error rates, not accuracy.")),
        )
    )
    return _explode_findings(assess, c, by, limit, None)


def recommendations(assess: DataFrame, by: Sequence[str] = (), limit: int = 5) -> DataFrame:
    """At most ``limit`` distinct actions, or a keep-monitoring note."""
    merged = _merged(assess)
    top = F.col("top_raw_feature") if "top_raw_feature" in assess.columns else F.lit(None).cast("string")
    c = [
        F.when(F.size(merged) > 1, _finding("CHECK_MERGED_CLASSES", "info", None,
               F.lit("Check that the merged outcome values belong in one negative class."))),
        F.when(F.col("group_imbalanced"), _finding("MORE_DATA", "info", None,
               F.lit("Collect more decisions for the smallest groups."))),
        F.when(F.col("target_imbalanced"), _finding("TRACK_ERROR_RATES", "info", None,
               F.lit("Track true and false positive rates per group, not accuracy alone."))),
        F.when(F.col("largest_gap") > REVIEW_LIMIT, _finding("HUMAN_REVIEW", "info", None,
               F.format_string("Route borderline decisions to human review; the largest gap is %s.",
                               _fmt(F.col("largest_gap"))))),
        F.when(F.col("accuracy_before") - F.col("accuracy_after") > ACCURACY_LIMIT,
               _finding("RETUNE", "info", None,
                        F.lit("Retune the mitigation; it costs too much accuracy."))),
        F.when(top.isNotNull(), _finding("REVIEW_PROXY", "info", None,
               F.format_string("Review %s as a possible proxy for the protected attribute.", top))),
    ]
    keep = _finding("KEEP_MONITORING", "info", None, F.lit("Keep monitoring group rates over time."))
    return _explode_findings(assess, c, by, limit, keep, distinct=True)


def executive_summary(
    risk: DataFrame, warnings: DataFrame, recs: DataFrame, attribute: str | Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """One row per audit: level, attribute, remaining gaps, first findings."""
    first_w = warnings.filter(F.col("seq") == 1).select(*by, F.col("code").alias("first_warning"),
                                                       F.col("message").alias("_wmsg"))
    first_r = recs.filter(F.col("seq") == 1).select(*by, F.col("code").alias("first_recommendation"),
                                                   F.col("message").alias("_rmsg"))
    attr = attribute if isinstance(attribute, Column) else F.lit(attribute)
    key = list(by) or ["_one"]
    if not by:
        risk = risk.withColumn("_one", F.lit(1))
        first_w = first_w.withColumn("_one", F.lit(1))
        first_r = first_r.withColumn("_one", F.lit(1))
    base = risk.select(
        *key,
        attr.alias("attribute"),
        "level",
        "score",
        F.coalesce(F.col("a_tpr"), F.lit(0.0)).alias("tpr_gap"),
        F.coalesce(F.col("a_fpr"), F.lit(0.0)).alias("fpr_gap"),
        "summary",
    )
    joined = base.join(first_w, key, "left").join(first_r, key, "left")
    text = F.concat_ws(
        " ",
        F.format_string("Fairness audit of %s: %s risk (score %d).", F.col("attribute"), F.col("level"),
                        F.col("score")),
        F.format_string("After mitigation the true positive rate gap is %s and the false positive rate "
                        "gap is %s.", _fmt(F.col("tpr_gap")), _fmt(F.col("fpr_gap"))),
        F.col("_wmsg"),
        F.col("_rmsg"),
    )
    return joined.select(
        *by, "attribute", "level", "score", "tpr_gap", "fpr_gap", "first_warning",
        "first_recommendation", text.alias("text"),
    )
