"""Training, scoring, trained audits and stored-score summaries against pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from equiscope.plans import audits, loans, paired, scoring, training
from equiscope.plans.common import AFTER_VERSION, BEFORE_VERSION
from equiscope.sources.versioned import latest_path
from equiscope.functions.workspace import job_dir
from equiscope.streaming import jobs
from tests.plain_model import CATEGORICAL, NUMERIC, PlainModel, accuracy_and_gaps, current_rows


@pytest.fixture(scope="module")
def rows(small_dir) -> pd.DataFrame:
    return current_rows(small_dir)


@pytest.fixture(scope="module")
def plain(rows) -> PlainModel:
    return PlainModel(rows)


def test_scores_and_labels(spark, small_dir, rows, plain):
    found = training.score_batch(spark, small_dir).toPandas().set_index("application_id")
    assert np.allclose(found["positive_probability"], plain.probability(rows.loc[found.index]), atol=1e-4)
    assert (found["predicted_label"] == (found["positive_probability"] > 0.5).astype(int).astype(str)).all()


def test_strongest_features(spark, small_dir, plain):
    names = plain.numeric + [f"{c}_{v}" for c in plain.categorical for v in plain.values[c]]
    raw = plain.numeric + [c for c in plain.categorical for _ in plain.values[c]]
    weights = pd.DataFrame({"name": names, "raw": raw, "size": np.abs(plain.weights)})
    found = training.top_encoded_features(spark, small_dir).orderBy("rank").toPandas()
    expected = weights.sort_values("size", ascending=False).head(10)
    assert found["rank"].tolist() == list(range(1, 11))
    assert np.allclose(found["importance"], expected["size"], atol=1e-3)
    assert (found["raw_feature"] == found["name"].map(dict(zip(names, raw)))).all()
    found = training.top_raw_features(spark, small_dir).orderBy("rank").toPandas()
    expected = weights.groupby("raw")["size"].sum().sort_values(ascending=False).head(10)
    assert np.allclose(found["importance"], expected, atol=1e-3) and found["raw_feature"][0] == expected.index[0]


def test_model_that_knows_the_attribute(spark, small_dir):
    frame = pd.read_parquet(f"{small_dir}/loan_applications.parquet").sort_values("revision")
    frame = frame.drop_duplicates("application_id", keep="last").dropna(subset=["loan_approved", "gender_code"])
    model = PlainModel(frame.assign(grp="", label=frame["loan_approved"].astype(int)), training.ATTRIBUTE_AWARE, [])
    found = {r["name"]: r["coefficient"] for r in training.train_attribute_aware(spark, small_dir).collect()}
    assert [found[c] for c in training.ATTRIBUTE_AWARE] == pytest.approx(list(model.weights), abs=1e-4)
    assert found["intercept"] == pytest.approx(model.intercept, abs=1e-4)


def test_model_of_resampled_rows(spark, small_dir, rows):
    drawn = training.resample(spark, small_dir).toPandas()
    model = PlainModel(rows.loc[drawn["application_id"]])
    found = training.train_mitigated_resampled(spark, small_dir).toPandas().set_index("name")["coefficient"]
    assert np.allclose(found[NUMERIC], model.weights[: len(NUMERIC)], atol=1e-3)


def test_modes_and_approximate_figures(spark, small_dir, rows):
    found = training.impute_mode(spark, small_dir).toPandas().set_index("application_id").loc[rows.index]
    for c in CATEGORICAL:
        mode = min(rows[c].value_counts().items(), key=lambda p: (-p[1], p[0]))[0]
        assert found[c].tolist() == rows[c].fillna(mode).tolist()
    filled = training.approx_impute_median(spark, small_dir).toPandas().set_index("application_id").loc[rows.index]
    profile = loans.approx_numeric_profile(spark, small_dir).toPandas().set_index("feature")
    for c in NUMERIC:
        values = rows[c].astype(float)
        assert filled[c][values.notna()].tolist() == values.dropna().tolist()
        # The fill lies beside the middle of the sorted values.
        assert all(abs((values.dropna() < m).mean() - 0.5) < 0.5 for m in filled[c][values.isna()].unique())
        assert profile.loc[c, "min"] <= profile.loc[c, "default"] <= profile.loc[c, "max"]
    exact, rough = (f(spark, small_dir).first().asDict() for f in (loans.quick_profile, loans.approx_quick_profile))
    assert set(rough) >= {"row_count", "group_count"} and rough["row_count"] == exact["row_count"]
    assert rough["group_count"] == pytest.approx(exact["group_count"], rel=0.1)
    assert {r["value"]: r["code"] for r in loans.encode_target(spark, small_dir).collect()} == {"0": 0, "1": 1}


@pytest.mark.parametrize("audit_id", ["audit-002", "audit-004", "audit-005", "audit-010"])
def test_trained_audits(spark, small_dir, audit_id):
    """Resampling, several protected columns, a grouped outcome and the hiring table, on the saved split."""
    run = audits.fresh_audit(spark, small_dir, audit_id)
    split = spark.read.parquet(f"{run['path']}/split").toPandas()
    train, test = (split[split["side"] == side] for side in ("train", "test"))
    own = [c for c in split.columns if not c.startswith("key_") and c not in ("grp", "label", "side")]
    numeric = [c for c in own if pd.api.types.is_numeric_dtype(split[c]) and split[c].dtype != bool]
    texts = {c: lambda v: {True: "true", False: "false"}.get(v, v) for c in own if c not in numeric}
    train, test = (x.assign(**{c: x[c].map(f) for c, f in texts.items()}) for x in (train, test))
    resampled = run["metadata"]["mitigation_method"] == "resampling"
    after = spark.read.parquet(f"{run['path']}/resampled").toPandas() if resampled else train
    after = after.assign(**{c: after[c].map(f) for c, f in texts.items()})
    summary = run["summary"].first()
    for stage, rows, weigh in (("before", train, False), ("after", after, not resampled)):
        model = PlainModel(rows, numeric, list(texts), weigh)
        accuracy, gaps = accuracy_and_gaps(test.assign(decision=(model.probability(test) >= 0.5).astype(int)))
        assert summary[f"accuracy_{stage}"] == pytest.approx(accuracy, abs=0.005)
        assert summary[f"max_gap_{stage}"] == pytest.approx(max(g or 0 for g in gaps), abs=0.05)
    assert summary["group_count"] == split["grp"].nunique() and summary["positive_count"] == split["label"].sum()


def test_bundle_and_undecided_applications(spark, small_dir):
    meta = audits.model_bundle_metadata(spark, small_dir).first()
    assert (meta["target_mapping"], meta["mode"], meta["positive_label"]) == ({"0": 0, "1": 1}, "native_binary", "1")
    assert meta["sensitive_columns"] == ["gender"] and meta["mitigation_method"] == "reweighting"
    split = spark.read.parquet(f"{audits.saved_audit(spark, small_dir)}/split").where("side = 'train'").toPandas()
    model = PlainModel(split, weigh=True)
    frame = pd.read_parquet(f"{small_dir}/loan_applications.parquet").sort_values("revision")
    pending = frame.drop_duplicates("application_id", keep="last").set_index("application_id")
    pending = pending[pending["loan_approved"].isna()]
    found = scoring.score_pending_applications(spark, small_dir).toPandas().set_index("application_id")
    assert sorted(found.index) == sorted(pending.index)
    assert np.allclose(found["positive_probability"], model.probability(pending.loc[found.index]), atol=1e-4)
    written = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(
        latest_path(spark, job_dir(spark, "pending_predictions"))
    )
    assert written.count() == len(found) and written.columns[-1] == "positive_probability"


@pytest.fixture(scope="module")
def scored(small_dir, rows) -> pd.DataFrame:
    frame = pd.read_parquet(f"{small_dir}/model_scores.parquet").drop_duplicates(["application_id", "model_version"])
    joined = frame[frame["score"].notna()].join(rows[["grp", "label"]], on="application_id", how="inner")
    return joined.assign(decision=(joined["score"] >= 0.5).astype(int))


def test_stored_versions_compared(spark, small_dir, scored):
    before, after = (scored[scored["model_version"] == v].set_index("application_id") for v in (BEFORE_VERSION, AFTER_VERSION))
    both = before.index.intersection(after.index)
    _, gaps = accuracy_and_gaps(before.loc[both])
    accuracy, left = accuracy_and_gaps(after.loc[both])
    worst = int(np.argmax(gaps))
    headline = paired.headline_change(spark, small_dir).first()
    assert headline["metric"] == ("ppr", "tpr", "fpr")[worst]
    assert (headline["gap_before"], headline["gap_after"]) == pytest.approx((gaps[worst], left[worst]))
    shrunk = (gaps[worst] - left[worst]) / gaps[worst]
    assert headline["verdict"] == (f"{round(shrunk * 100)}%" if shrunk > 0 else "Worse" if shrunk < 0 else "0%")
    judged = after.loc[both].assign(decision=(after.loc[both, "score"] >= 0.6).astype(int))
    accuracy, gaps = accuracy_and_gaps(judged)
    found = paired.audit_at_threshold(spark, small_dir, 0.6).first()
    assert [found[c] for c in ("accuracy_after", "dp_gap", "tpr_gap", "fpr_gap")] == pytest.approx([accuracy, *gaps])
    summary = paired.executive_summary(spark, small_dir).first()
    assert (summary["tpr_gap"], summary["fpr_gap"]) == pytest.approx((left[1], left[2]))
    warnings, advice = (f(spark, small_dir).orderBy("seq").first() for f in (paired.bias_warnings, paired.recommendations))
    assert (summary["first_warning"], summary["first_recommendation"]) == (warnings["code"], advice["code"])
    insights = paired.insights(spark, small_dir).orderBy("seq").collect()
    assert 0 < len(insights) <= 4 and insights[0]["code"] == "EXTREMES" and insights[0]["metric"] == "ppr"
    rates = after.loc[both].groupby("grp")["decision"].mean()
    assert f"{rates.max():.3f}" in insights[0]["message"] and f"{rates.min():.3f}" in insights[0]["message"]


def test_daily_gaps_of_a_stream(spark, small_dir, scored):
    found = {(str(r["day"]), r["model_version"]): r for r in jobs.run_daily_fairness(spark, small_dir).collect()}
    days = pd.to_datetime(scored["scored_at"], utc=True).dt.strftime("%Y-%m-%d")
    expected = dict(iter(scored.groupby([days, "model_version"])))
    assert found.keys() == expected.keys()
    for key, own in expected.items():
        assert list(found[key][2:]) == pytest.approx([len(own), *accuracy_and_gaps(own)[1]])
