"""Risk score, levels and findings on hand-made assessment rows, and the
outcome-encoding rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from equiscope.operators import prepare as P
from equiscope.operators import risk as R

SCHEMA = (
    "b_ppr double, b_tpr double, b_fpr double, a_ppr double, a_tpr double, a_fpr double, "
    "accuracy_before double, accuracy_after double, group_imbalanced boolean, target_imbalanced boolean"
)


def _assess(spark, **kw):
    row = dict(b_ppr=0.0, b_tpr=0.0, b_fpr=0.0, a_ppr=0.0, a_tpr=0.0, a_fpr=0.0,
               accuracy_before=0.8, accuracy_after=0.8, group_imbalanced=False, target_imbalanced=False)
    row.update(kw)
    return spark.createDataFrame([row], SCHEMA)


def test_all_zero_is_low_and_all_clear(spark):
    a = R.risk_columns(_assess(spark))
    r = a.first()
    assert (r["score"], r["level"], r["color"], r["trend"]) == (0, "Low", "green", "mixed")
    w = R.bias_warnings(a).collect()
    assert [x["code"] for x in w] == ["ALL_CLEAR"]
    recs = R.recommendations(a).collect()
    assert [x["code"] for x in recs] == ["KEEP_MONITORING"]


def test_half_points_round_to_even(spark):
    # With gaps A = (x, 0, 0) the total is 300 x + 200 x / 3; pick x for 24.5.
    x = 24.5 / (300 + 200 / 3)
    r = R.risk_columns(_assess(spark, a_ppr=x, b_ppr=x)).first()
    assert r["score"] == 24 and r["level"] == "Low"


def test_components_and_caps(spark):
    r = R.risk_columns(
        _assess(spark, a_ppr=0.5, a_tpr=0.5, a_fpr=0.5, b_ppr=0.9, accuracy_before=0.9, accuracy_after=0.7,
                group_imbalanced=True, target_imbalanced=True)
    ).first()
    assert r["residual_gap_points"] == 45.0 and r["average_gap_points"] == 20.0
    assert r["accuracy_tradeoff_points"] == 12.0 and r["improvement_credit"] == 5.0
    assert r["score"] == 90 and r["level"] == "Severe" and r["trend"] == "improving"


def test_level_boundaries(spark):
    for score, level in [(65, "Severe"), (64, "High"), (45, "High"), (44, "Moderate"), (25, "Moderate"), (24, "Low")]:
        got = spark.createDataFrame([(score,)], "score int").select(R.level_of(F.col("score"))[0].alias("l")).first()["l"]
        assert got == level, score


def test_warning_order_and_null_skips(spark):
    a = R.risk_columns(_assess(spark, b_ppr=0.2, a_ppr=0.1, b_tpr=None, a_tpr=0.3, b_fpr=0.05, a_fpr=0.2,
                               accuracy_before=0.9, accuracy_after=0.8, group_imbalanced=True))
    codes = [(x["code"], x["metric"]) for x in R.bias_warnings(a).orderBy("seq").collect()]
    assert codes == [("GROUP_IMBALANCE", None), ("HIGH_GAP", "ppr"), ("GAP_IMPROVED", "ppr"),
                     ("GAP_WORSENED", "fpr"), ("ACCURACY_DROP", None)]


def test_recommendations_distinct_and_capped(spark):
    a = R.risk_columns(_assess(spark, a_ppr=0.3, accuracy_before=0.9, accuracy_after=0.7,
                               group_imbalanced=True, target_imbalanced=True)).withColumn(
        "merged_values", F.array(F.lit("a"), F.lit("b")))
    a = a.withColumn("top_raw_feature", F.lit("income"))
    codes = [x["code"] for x in R.recommendations(a).orderBy("seq").collect()]
    assert codes == ["CHECK_MERGED_CLASSES", "MORE_DATA", "TRACK_ERROR_RATES", "HUMAN_REVIEW", "RETUNE"]


def test_target_resolution_rules():
    c = P.resolve_target([0, 1])
    assert (c.mode, c.positive_label, c.negative_label) == ("native_binary", "1", "0")
    c = P.resolve_target(["approved", "declined", "withdrawn"], "approved")
    assert (c.mode, c.negative_label, c.grouped_negative_values) == ("binarized", "Other", ["declined", "withdrawn"])
    c = P.resolve_target(["approved", "declined"], "approved")
    assert (c.mode, c.negative_label) == ("custom_binary", "declined")
    assert P.resolve_target(["a", "b"], "a", "a").negative_label == "Not a"
    with pytest.raises(P.RoleError):
        P.resolve_target(["a", "b", "c"])
    with pytest.raises(P.RoleError):
        P.resolve_target(["a"], "a")
    with pytest.raises(P.RoleError):
        P.resolve_target(["a", "b"], "z")


def test_guess_positive_label(spark):
    vals = spark.createDataFrame([("not hired",), ("rejected",), ("zzz",)], "value string")
    assert P.guess_positive_label(vals).first()["positive_label"] == "not hired"
    none = spark.createDataFrame([("b",), ("a",)], "value string")
    assert P.guess_positive_label(none).first()["positive_label"] == "b"


def test_unmapped_label_fails(spark):
    df = spark.createDataFrame([(0,), (1,), (2,)], "y int")
    with pytest.raises(Exception, match="without a mapping"):
        df.select(P.apply_target_mapping("y", {"0": 0, "1": 1})).collect()
