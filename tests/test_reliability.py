"""Reliability of scores and gaps, and drift, against brute-force versions on small made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from equiscope.plans.drift import feature_drift
from equiscope.plans.reliability import equal_chance_thresholds, gap_intervals, score_quality

SCORED = "model_version string, grp string, score double, label int"


@pytest.fixture(scope="module")
def scored_rows() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({
        "model_version": "v1", "grp": rng.choice(["a", "b", "c"], 400, p=[0.7, 0.2, 0.1]),
        "score": rng.integers(0, 41, 400) / 40, "label": rng.integers(0, 2, 400),
    })
    alike = pd.DataFrame({"model_version": "v1", "grp": "none", "score": [0.3, 0.5, 0.9], "label": 0})
    return pd.concat([rows, alike], ignore_index=True)


def ranked_right(own: pd.DataFrame) -> float | None:
    high, low = own.loc[own.label == 1, "score"].to_numpy(), own.loc[own.label == 0, "score"].to_numpy()
    if not len(high) or not len(low):
        return None
    return float(((high[:, None] > low) + 0.5 * (high[:, None] == low)).mean())


def test_score_quality(spark, scored_rows):
    found = {r["grp"]: r for r in score_quality(spark.createDataFrame(scored_rows, SCORED)).collect()}
    squeezed = scored_rows.assign(score=scored_rows.score**7 / 1000)
    again = {r["grp"]: r["auc"] for r in score_quality(spark.createDataFrame(squeezed, SCORED)).collect()}
    assert found.keys() == set(scored_rows.grp)
    for name, own in scored_rows.groupby("grp"):
        r = found[name]
        assert r["auc"] == again[name] == (None if name == "none" else pytest.approx(ranked_right(own)))
        bands = np.searchsorted([k / 10 for k in range(1, 10)], own.score, side="right")
        off = (own.score - own.label).groupby(bands).sum().abs().sum() / len(own)
        assert (r["group_size"], r["mean_score"], r["positive_rate"], r["brier"], r["calibration_error"]) == (
            len(own), *(pytest.approx(x) for x in (own.score.mean(), own.label.mean(), ((own.score - own.label) ** 2).mean(), off))
        )
    assert score_quality(spark.createDataFrame([], SCORED)).collect() == []


def test_equal_chance_thresholds(spark, scored_rows):
    best = None
    for k in range(1, 101):
        cuts = {}
        for name, own in scored_rows.groupby("grp"):
            positives = own.label.sum()
            fits = [s for s in own.score.unique() if 100 * (own.label * (own.score >= s)).sum() >= k * positives]
            cuts[name] = max(fits) if positives else 0.5
        right = int((((scored_rows.score >= scored_rows.grp.map(cuts)).astype(int)) == scored_rows.label).sum())
        if best is None or right >= best[0]:
            best = (right, k, cuts)
    found = equal_chance_thresholds(spark.createDataFrame(scored_rows, SCORED)).collect()
    assert {r["grp"]: r["threshold"] for r in found} == best[2]
    assert {r["target"] for r in found} == {best[1] / 100}
    assert sum(r["tp"] + r["tn"] for r in found) == best[0]
    assert all(r["tpr"] is None if r["grp"] == "none" else r["tpr"] >= r["target"] for r in found)
    assert sum(r["group_size"] for r in found) == len(scored_rows)


def test_gap_intervals(spark):
    rng = np.random.default_rng(3)
    people = rng.choice(60, 150)
    rows = pd.DataFrame({
        "model_version": "v1", "applicant_id": people, "grp": people % 2,
        "label": rng.integers(0, 2, 150), "decision": rng.integers(0, 2, 150),
    })
    only_zeros = pd.DataFrame({"model_version": "v2", "applicant_id": [1, 2], "grp": [0, 1], "label": 0, "decision": [1, 0]})
    schema = "model_version string, applicant_id long, grp int, label int, decision int"
    frame = spark.createDataFrame(pd.concat([rows, only_zeros]), schema)
    found = {(r["model_version"], r["metric"]): r for r in gap_intervals(frame).collect()}
    assert {k: v.asDict() for k, v in found.items()} == {
        (r["model_version"], r["metric"]): r.asDict() for r in gap_intervals(frame.repartition(5)).collect()
    }
    people = rows.applicant_id.unique()
    times = rng.multinomial(len(people), np.full(len(people), 1 / len(people)), 20_000)
    weights = times[:, np.searchsorted(np.sort(people), rows.applicant_id)]
    for metric, part in (("ppr", rows.label >= 0), ("tpr", rows.label == 1), ("fpr", rows.label == 0)):
        r = found["v1", metric]

        def gap(w):
            one, zero = ((part & (rows.grp == g)).to_numpy(float) for g in (1, 0))
            return (w * one) @ rows.decision / (w @ one) - (w * zero) @ rows.decision / (w @ zero)

        drawn = gap(weights)
        assert r["applicants"] == len(people) and r["gap"] == pytest.approx(gap(np.ones((1, len(rows))))[0])
        for below, at in ((drawn < r["low"] - 1e-9, drawn <= r["low"] + 1e-9), (drawn > r["high"] + 1e-9, drawn >= r["high"] - 1e-9)):
            assert below.mean() <= 0.04 and at.mean() >= 0.01
    assert (found["v2", "fpr"]["gap"], found["v2", "tpr"]["gap"], found["v2", "tpr"]["low"]) == (-1.0, None, None)


def test_feature_drift(spark):
    schema = "pay double, job string"
    known = [(1.0, "x"), (2.0, "x"), (2.0, "y"), (5.0, None), (None, "y"), (math.nan, "y")]
    new = [(0.5, "x"), (2.0, "z"), (6.0, "Z"), (6.0, "x"), (3.0, None)]
    sides = [spark.createDataFrame(rows, schema) for rows in (known, new)]
    found = {r["feature"]: r[1:] for r in feature_drift(*sides, ["pay"], ["job"]).collect()}
    # pay: up to 5, all known values but 3 of 5 new ones. job: x 2/5 and 2/4, y 3/5 and 0, z and Z 0 and 1/4.
    assert found["pay"] == (pytest.approx(2 / 6), 0.0, pytest.approx(3 / 5), pytest.approx(0.4))
    assert found["job"] == (pytest.approx(1 / 6), pytest.approx(1 / 5), 0.5, pytest.approx(0.6))
    turned = {r["feature"]: r["drift"] for r in feature_drift(*sides[::-1], ["pay"], ["job"]).collect()}
    assert turned == {name: pytest.approx(r[3]) for name, r in found.items()}
    none = feature_drift(sides[0], sides[1].limit(0), ["pay"], ["job"]).collect()
    assert all(r["known_missing"] > 0 and r[2:] == (None, None, None) for r in none)
