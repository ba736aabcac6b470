"""Audits and scoring of CSV files with made-up applicants."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from equiscope.operators.scoring import FeatureMismatch
from equiscope.plans.audit import AuditSpec, SpecError
from equiscope.plans.delivered import audit_file, score_file
from equiscope.sources.bundle import BundleError, load_bundle
from equiscope.sources.csv_io import read_delivered, write_csv
from equiscope.sources.versioned import latest_path
from tests.plain_model import PlainModel, accuracy_and_gaps

SPEC = AuditSpec(
    audit_id="made-up", source_table=None, target_column="outcome taken", positive_label="yes", sensitive_column="area",
    feature_columns=["pay", "job", "member"], keep_unknown=True,
)


@pytest.fixture(scope="module")
def people() -> pd.DataFrame:
    draw = random.Random(7)
    rows = []
    for i in range(400):
        pay, area = draw.choice([None, draw.randint(10, 99)]), draw.choice(["north", "south", None])
        chance = 0.2 + 0.006 * (pay or 50) - (0.2 if area == "south" else 0)
        rows.append({
            "person": f"{i:04}", "pay": pay, "job": draw.choice(["cook", "clerk, senior", 'so "called"', "", None]),
            "member": draw.choice([True, False]), "area": area,
            "outcome taken": draw.choice([None] + 20 * ["yes" if draw.random() < chance else "no"]),
        })
    return pd.DataFrame(rows)


def delivered(spark, people: pd.DataFrame, columns: list[str], path) -> str:
    kinds = {"pay": "int", "member": "boolean"}
    schema = ", ".join(f"`{c}` {kinds.get(c, 'string')}" for c in people.columns)
    records = people.astype(object).where(people.notna(), None).to_dict("records")
    rows = [tuple(int(v) if k == "pay" and v is not None else v for k, v in r.items()) for r in records]
    write_csv(spark.createDataFrame(rows, schema).select(*(f"`{c}`" for c in columns)), str(path))
    return str(path)


@pytest.fixture(scope="module")
def audited(spark, people, tmp_path_factory) -> tuple[dict, str]:
    folder = tmp_path_factory.mktemp("delivered")
    path = delivered(spark, people, list(people.columns), folder / "people.csv")
    return audit_file(spark, path, SPEC, str(folder / "audit"), ["person"]), str(folder / "audit")


def test_audit_counts_and_report(spark, people, audited):
    found, base = audited
    kept = people[people["outcome taken"].notna()]
    summary = found["summary"].first()
    assert (summary["row_count"], summary["group_count"]) == (len(kept), 3)
    assert summary["test_rows"] == -(-3 * len(kept) // 10) and summary["train_rows"] == len(kept) - summary["test_rows"]
    assert latest_path(spark, base) == found["path"]
    report = spark.read.json(f"{found['path']}/report").first()
    groups = {g["grp"]: g["count"] for g in report["group_distribution"]}
    assert groups == kept["area"].fillna("Unknown").value_counts().to_dict()
    assert {o["label"]: o["count"] for o in report["outcome_distribution"]} == kept["outcome taken"].value_counts().to_dict()


def test_models_and_metrics_match_plain_ones(spark, people, audited):
    """Baseline and reweighted model on the same split, fitted with pandas and Newton's method."""
    found, _ = audited
    split = spark.read.parquet(f"{found['path']}/split").toPandas()
    train, test = (split[split["side"] == side] for side in ("train", "test"))
    member = {True: "true", False: "false"}
    train, test = (x.assign(member=x["member"].map(member)) for x in (train, test))
    summary = found["summary"].first()
    for stage, weigh in (("before", False), ("after", True)):
        model = PlainModel(train, ["pay"], ["job", "member"], weigh)
        accuracy, gaps = accuracy_and_gaps(test.assign(decision=(model.probability(test) >= 0.5).astype(int)))
        assert summary[f"accuracy_{stage}"] == pytest.approx(accuracy)
        assert summary[f"max_gap_{stage}"] == pytest.approx(max(gaps))


def test_other_columns_and_their_order_do_not_matter(spark, people, audited, tmp_path):
    shuffled = people.assign(note="x", zone="y")
    path = delivered(spark, shuffled, ["zone", "outcome taken", "member", "person", "note", "job", "area", "pay"], tmp_path / "b.csv")
    again = audit_file(spark, path, SPEC, str(tmp_path / "audit"), ["person"])
    assert again["summary"].first() == audited[0]["summary"].first()


def test_profile_of_each_feature(spark, people, audited):
    profiles = {p["feature"]: p for p in load_bundle(spark, audited[0]["path"])[1]["feature_profile"]}
    kept = people[people["outcome taken"].notna()]
    pay, jobs = kept["pay"].astype(float), kept["job"].value_counts()
    assert [profiles["pay"][k] for k in ("default", "min", "max")] == [pay.median(), pay.min(), pay.max()]
    assert profiles["job"]["values"] == sorted(jobs.index, key=lambda j: (-jobs[j], j))
    assert profiles["job"]["default"] == profiles["job"]["values"][0] and profiles["member"]["dtype"] == "bool"


def test_scored_file(spark, people, audited, tmp_path):
    found, _ = audited
    odd = people.assign(job=people["job"].where(people.index % 9 > 0, "juggler")).drop(columns="outcome taken")
    path = delivered(spark, odd, ["job", "person", "pay", "member"], tmp_path / "new.csv")
    scored = score_file(spark, path, found["path"], str(tmp_path / "out")).toPandas()
    assert scored.columns.tolist()[:4] == ["job", "person", "pay", "member"] and len(scored) == len(odd)
    split = spark.read.parquet(f"{found['path']}/split").where("side = 'train'").toPandas()
    texts = {True: "true", False: "false"}
    model = PlainModel(split.assign(member=split["member"].map(texts)), ["pay"], ["job", "member"], weigh=True)
    ordered = scored.sort_values("person")
    expected = model.probability(odd.assign(member=odd["member"].map(texts)).sort_values("person"))
    assert np.allclose(ordered["positive_probability"], expected, atol=1e-4)
    assert (ordered["predicted_label"] == np.where(ordered["positive_probability"] > 0.5, "yes", "no")).all()
    written = read_delivered(spark, latest_path(spark, str(tmp_path / "out")), typed=False).toPandas()
    # People keep the zeros before their numbers, and empty text stays apart from missing text.
    assert sorted(written["person"]) == sorted(people["person"]) and written["job"].isna().sum() == odd["job"].isna().sum()


def test_what_must_fail(spark, people, audited, tmp_path):
    path = delivered(spark, people, ["person", "pay", "member"], tmp_path / "short.csv")
    with pytest.raises(FeatureMismatch, match="job"):
        score_file(spark, path, audited[0]["path"], str(tmp_path / "out"))
    assert latest_path(spark, str(tmp_path / "out")) is None
    with pytest.raises(SpecError, match="outcome taken"):
        audit_file(spark, path, SPEC, str(tmp_path / "audit"))
    with pytest.raises(BundleError):
        score_file(spark, path, str(tmp_path / "nothing"), str(tmp_path / "out"))
    undecided = delivered(spark, people.assign(**{"outcome taken": None}), list(people.columns), tmp_path / "undecided.csv")
    with pytest.raises(ValueError, match="no row"):
        audit_file(spark, undecided, SPEC, str(tmp_path / "audit"))
