"""Reasons to decline, adjusted odds and the change of scoring models."""

from __future__ import annotations

import math

import numpy as np
import pytest

from equiscope.operators import features as FE
from equiscope.operators import model as MO
from equiscope.plans.adjusted import adjusted_odds
from equiscope.plans.scoring import reasons_to_decline
from tests.newton import fit

PEOPLE = "id long, pay double, years double, job string, label int"


def people(n: int = 200) -> list[tuple]:
    rng = np.random.default_rng(11)
    jobs = rng.choice(["x", "y", "z"], n, p=[0.5, 0.3, 0.2]).tolist()
    pay, years = rng.normal(50, 10, n), rng.integers(0, 9, n).astype(float)
    chance = 1 / (1 + np.exp(-((pay - 50) / 8 + years / 4 - 1 - np.array([{"x": 0, "y": 1, "z": 2}[j] for j in jobs]))))
    return list(zip(range(n), pay.tolist(), years.tolist(), jobs, (rng.random(n) < chance).astype(int).tolist()))


def test_reasons_to_decline(spark):
    rows = [*people(), (900, None, float("nan"), None, 0), (901, 1.0, None, "never seen", 0)]
    frame = spark.createDataFrame(rows, PEOPLE)
    stats = FE.fit_statistics(frame.where("id < 900"), ["pay", "years"], ["job"])
    model = MO.train_logistic(frame.where("id < 900"), stats)
    metadata = {"feature_columns": ["pay", "years", "job"], "target_mapping": {"0": 0, "1": 1},
                "probability_column": model.probability_col}
    weight = {n: w for n, _, w in model.coefficients()}

    def part(name: str, value) -> float:
        if name == "job":
            return weight.get(f"job_{stats.modes['job'] if value is None else value}", 0.0)
        value = stats.medians[name] if value is None or math.isnan(value) else value
        return weight[name] * (value - stats.means[name]) / stats.stds[name]

    expected = {}
    for key, *values, _ in rows:
        parts = dict(zip(metadata["feature_columns"], values))
        own = {n: part(n, v) for n, v in parts.items()}
        whole = model.intercept + sum(own.values())
        better = sorted((own[n] - part(n, None), n) for n in own if part(n, None) > own[n] + 1e-12)
        if whole <= 0:
            for rank, (loss, name) in enumerate(better[:2], 1):
                expected[key, rank] = (name, 1 / (1 + math.exp(-whole)), 1 / (1 + math.exp(loss - whole)))
    found = reasons_to_decline(model.pipeline, metadata, frame.drop("label"), "id", most=2).collect()
    assert {(r["id"], r["rank"]): r["feature"] for r in found} == {k: v[0] for k, v in expected.items()}
    for r in found:
        assert (r["positive_probability"], r["probability_without"]) == pytest.approx(expected[r["id"], r["rank"]][1:])
    assert len(expected) > 50 and (901, 1) in expected


def test_adjusted_odds(spark):
    rows = people()
    found = {r["job"]: r for r in adjusted_odds(spark.createDataFrame(rows, PEOPLE), "job", ["pay", "years"], []).collect()}
    numbers = np.array([r[1:3] for r in rows])
    jobs = np.array([[r[3] == j for j in "xyz"] for r in rows], float)
    y = np.array([r[4] for r in rows], float)
    weights, _ = fit(np.hstack([(numbers - numbers.mean(axis=0)) / numbers.std(axis=0), jobs]), y)
    usual = int(jobs.sum(axis=0).argmax())
    for at, job in enumerate("xyz"):
        own = y[jobs[:, at] == 1]
        assert (found[job]["rows"], found[job]["rate"]) == (len(own), pytest.approx(own.mean()))
        assert found[job]["odds_ratio"] == pytest.approx(math.exp(weights[2 + at] - weights[2 + usual]), rel=1e-3)
