"""Feature preparation and model fits against NumPy and DuckDB results."""

from __future__ import annotations

import numpy as np
import pytest

from equiscope.operators import mitigate as MI
from equiscope.plans import training
from tests import newton

MEDIAN_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY revision DESC) rn
                 FROM loan_applications) WHERE rn = 1 AND loan_approved IS NOT NULL AND gender IS NOT NULL)
SELECT median(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END) FROM cur"""


def test_exact_medians_match_duckdb(spark, duck, sf_dir):
    r = training.rows(spark, sf_dir)
    meds = training.FE.exact_medians(r, training.NUMERIC_FEATURES)
    for c in training.NUMERIC_FEATURES:
        want = duck.execute(MEDIAN_SQL.format(c=c)).fetchall()[0][0]
        assert meds[c] == pytest.approx(want, rel=0, abs=1e-9), c


def test_exact_medians_narrow_large_brackets(spark, duck, sf_dir):
    r = training.rows(spark, sf_dir)
    meds = training.FE.exact_medians(r, ["income", "loan_amount"], collect_limit=50, accuracy=200)
    for c in ["income", "loan_amount"]:
        want = duck.execute(MEDIAN_SQL.format(c=c)).fetchall()[0][0]
        assert meds[c] == pytest.approx(want, abs=1e-9), c


def _design(spark, sf_dir):
    r, stats = training.fitted_stats(spark, sf_dir)
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    pm = PipelineModel(stages=training.FE.preprocessing_stages(stats, "features"))
    pdf = pm.transform(r).select("application_id", "grp", "label", vector_to_array("features").alias("x")).toPandas()
    return np.vstack(pdf["x"].to_numpy()), pdf["label"].to_numpy().astype(float), pdf, stats


def _close(got: dict, names, w, b):
    for n, v in zip(names, w):
        assert got[n] == pytest.approx(v, rel=1e-3, abs=1e-4), n
    assert got["intercept"] == pytest.approx(b, rel=1e-3, abs=1e-4)


def test_baseline_coefficients_match_newton(spark, sf_dir):
    x, y, _, stats = _design(spark, sf_dir)
    w, b = newton.fit(x, y)
    got = {r["name"]: r["coefficient"] for r in training.train_baseline(spark, sf_dir).collect()}
    _close(got, stats.names, w, b)


def test_reweighted_coefficients_match_newton(spark, sf_dir):
    x, y, pdf, stats = _design(spark, sf_dir)
    cells = pdf.groupby(["grp", "label"]).size()
    inv = (1.0 / cells).sum()
    s = np.array([(1.0 / cells[(g, lab)]) / inv * len(pdf) for g, lab in zip(pdf["grp"], pdf["label"])])
    w, b = newton.fit(x, y, s)
    got = {r["name"]: r["coefficient"] for r in training.train_mitigated_reweighted(spark, sf_dir).collect()}
    _close(got, stats.names, w, b)


def test_split_sizes_exact_and_stable(spark, sf_dir):
    a = training.stratified_split(spark, sf_dir).toPandas()
    n = len(a)
    assert (a["side"] == "test").sum() == -(-3 * n // 10)
    for lab, g in a.groupby("label"):
        t = (g["side"] == "test").sum()
        assert t in (int(0.3 * len(g)), int(0.3 * len(g)) + 1)
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        b = training.stratified_split(spark, sf_dir).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    merged = a.merge(b, on="application_id")
    assert len(merged) == n and (merged["side_x"] == merged["side_y"]).all()


def test_quotas_use_exact_fractions():
    assert MI.holdout_quotas({0: 5, 1: 5}, 0.3) == {0: 2, 1: 1} or MI.holdout_quotas({0: 5, 1: 5}, 0.3) == {0: 1, 1: 2}
    assert sum(MI.holdout_quotas({0: 7, 1: 3}, 0.3).values()) == 3


def test_reweight_equalizes_cells(spark, sf_dir):
    pdf = training.reweight(spark, sf_dir).toPandas()
    totals = pdf.groupby(["grp", "label"])["weight"].sum()
    assert np.allclose(totals, totals.iloc[0])


def test_resample_cells_equal_and_members(spark, sf_dir):
    drawn = training.resample(spark, sf_dir).toPandas()
    rows = training.rows(spark, sf_dir).select("application_id", "grp", "label").toPandas()
    sizes = drawn.groupby(["grp", "label"]).size()
    assert sizes.nunique() == 1
    m = rows.groupby(["grp", "label"]).size().max()
    assert sizes.iloc[0] == m
    check = drawn.merge(rows, on="application_id", suffixes=("", "_row"))
    assert len(check) == len(drawn)
    assert (check["grp"] == check["grp_row"]).all() and (check["label"] == check["label_row"]).all()


def test_counted_draws_are_those_of_resampling(spark):
    rows = spark.range(900).selectExpr("id", "IF(id % 9 = 0, 'a', 'b') AS grp", "int(id % 2) AS label")
    counted = MI.resample_counts(rows, "id", seed=3)
    assert counted.count() == counted.select("id").distinct().count()
    single, drawn = MI.each_draw(counted).select("id"), MI.resample(rows, "id", seed=3).select("id")
    assert single.count() == drawn.count() == 4 * 400
    assert single.exceptAll(drawn).isEmpty()


def test_training_takes_few_passes_to_the_optimum(spark, monkeypatch):
    """L-BFGS would read the rows dozens of times."""
    rows = spark.range(3000).selectExpr("double(id % 17 - 8) / 5 AS x", "concat('v', id % 3) AS code",
                                        "int(id * id % 17 + id % 3 > 9) AS label", "double(id % 4) AS s")
    stats = training.FE.fit_statistics(rows, ["x"], ["code"])
    passes, sums = [], training.MO._task_sums
    monkeypatch.setattr(training.MO, "_task_sums", lambda *a: passes.append(1) or sums(*a))
    model = training.MO.train_logistic(rows, stats, weight="s")
    found = rows.toPandas()
    x = np.column_stack([(found["x"] - stats.means["x"]) / stats.stds["x"], *(found["code"] == v for v in stats.vocab["code"])])
    w, b = newton.fit(x.astype(float), found["label"].to_numpy(float), found["s"].to_numpy())
    assert 0 < len(passes) <= 10
    assert [c for _, _, c in model.coefficients()] == pytest.approx(w, abs=1e-8)
    assert model.intercept == pytest.approx(b, abs=1e-8)


def test_split_counts_few_buckets_for_the_same_sides(spark, monkeypatch):
    rows = spark.range(5000).selectExpr("id", "int(id % 3 = 0) AS label")
    widths, bucket = [], MI._bucket
    monkeypatch.setattr(MI, "_bucket", lambda h, bits=MI.BUCKET_BITS: widths.append(bits) or bucket(h, bits))
    sides = MI.stratified_split(rows, "id", seed=5)
    assert max(widths) <= 4
    hashed = rows.withColumn("h", MI.seeded_hash(5, "id")).toPandas().sort_values(["h", "id"])
    first = {label: set(part["id"][: round(0.3 * len(part))]) for label, part in hashed.groupby("label")}
    assert {r["id"] for r in sides.where("side = 'test'").collect()} == first[0] | first[1]


def test_resampling_counts_few_buckets_for_the_same_draws(spark, monkeypatch):
    """Also with repeated ids, rows without a group and a cell of one row."""
    rows = spark.range(5000).selectExpr(
        "id - id % 2 * int(id < 100) AS id", "CASE WHEN id = 7 THEN 'one' WHEN id % 50 > 0 THEN 'b' END AS grp", "1 AS label"
    )
    monkeypatch.setattr(MI, "DRAWS_PER_COPY", 300)
    widths, bucket = [], MI._bucket
    monkeypatch.setattr(MI, "_bucket", lambda h, bits=MI.BUCKET_BITS: widths.append(bits) or bucket(h, bits))
    drawn = {(r["grp"], r["draw"]): r["id"] for r in MI.resample(rows, "id", seed=5).collect()}
    assert max(widths) <= 4
    hashed = rows.withColumn("h", MI.seeded_hash(5, "id")).toPandas().sort_values(["h", "id"])
    cells = {g: part["id"].tolist() for g, part in hashed.groupby("grp")}
    assert len(cells["b"]) == 4899 and len(cells["one"]) == 1
    draws = spark.range(4899).selectExpr("id AS draw", "explode(array('b', 'one')) AS grp", "1 AS label")
    hashes = draws.withColumn("h", MI.seeded_hash(5, "grp", "label", "draw")).collect()
    assert drawn == {(r["grp"], r["draw"]): cells[r["grp"]][r["h"] % len(cells[r["grp"]])] for r in hashes}


def test_models_of_the_same_rows_share_their_coding(spark, monkeypatch):
    rows = spark.range(2000).selectExpr("double(id % 17 - 8) / 5 AS x", "concat('v', id % 3) AS code",
                                        "int(id * id % 17 + id % 3 > 9) AS label", "double(id % 4) AS s")
    stats = training.FE.fit_statistics(rows, ["x"], ["code"])
    alone = [training.MO.train_logistic(rows, stats, weight=w) for w in (None, "s")]
    coded, code = [], training.MO.coded_features
    monkeypatch.setattr(training.MO, "coded_features", lambda *a: coded.append(1) or code(*a))
    both = training.MO.train_each(rows, stats, {"b": None, "m": "s"})
    assert len(coded) == 1
    for one, other in zip(both, alone):
        assert [*one.logistic.coefficients, one.intercept] == pytest.approx([*other.logistic.coefficients, other.intercept], abs=1e-9)
    assert abs(both[0].intercept - both[1].intercept) > 1e-3
