"""Edge cases of roles, categories, grids and payloads on small tables made for the tests."""

from __future__ import annotations

import pytest

from equiscope.functions.quantiles import exact_medians
from equiscope.operators import features, model, prepare
from equiscope.plans import loans
from equiscope.plans.audit import AuditSpec
from equiscope.sources.json_records import parse_payloads


def test_many_outcome_values_and_categories(spark):
    rows = spark.range(3000).selectExpr("concat('v', id) AS outcome")
    assert prepare.outcome_values(rows, "outcome").count() == 3000
    assert len(features.category_counts(rows, ["outcome"])["outcome"]) == 3000


def test_guess_with_a_single_value(spark):
    rows = spark.createDataFrame([("late",), ("late",), (None,)], "outcome string")
    with pytest.raises(prepare.RoleError):
        prepare.outcome_values(rows, "outcome")
    guessed = prepare.guess_positive_label(prepare.outcome_values(rows, "outcome", least=1)).first()
    assert "late" in tuple(guessed)


def test_empty_group_columns_fail():
    assert prepare.group_columns("gender", None, "hired") == ["gender"]
    with pytest.raises(prepare.RoleError):
        prepare.group_columns("gender", [], "hired")


def test_empty_grid_stays_empty():
    row = {"audit_id": "a", "source_table": "hiring_decisions", "target_column": "hired",
           "sensitive_column": "gender", "feature_columns": ["income"]}
    assert AuditSpec.from_row(row | {"thresholds": []}).grid == []
    assert AuditSpec.from_row(row | {"thresholds": None}).grid


def test_selected_features_come_from_the_table(spark, small_dir):
    assert loans.select_features(spark, small_dir).count() > 0


# Payloads made up for the test.
@pytest.mark.parametrize(
    ("payload", "records"),
    [
        ('{"age": 1}', 1),
        ('\t\n {"age": 1}\r\n', 1),
        ('[{"age": 1}, {"age": 2}]', 2),
        ('{"age": 1} xyz', 0),
        ('{"age": 1}, {"age": 2}', 0),
        ('[{"age": 1}] ]', 0),
        ('{"age": 1', 0),
        ("", 0),
        ('["{\\"age\\": 1}"]', 0),
        ('[{"age": 1}, null]', 0),
        ("{'age': 1}", 0),
        ('{"age": NaN}', 0),
        ('[{"age": {"x": -Infinity}}]', 0),
        ('{"age": 1, "age": 2}', 1),
    ],
)
def test_payloads_are_parsed_strictly(spark, payload, records):
    good, bad = parse_payloads(spark.createDataFrame([(1, payload)], "request_id long, payload string"))
    assert (good.count(), bad.count()) == (records, int(records == 0))


def test_exact_median_with_coarse_brackets(spark):
    df = spark.range(5000).selectExpr("CAST(id * id AS DOUBLE) AS x", "CAST(id % 7 AS DOUBLE) AS y")
    assert exact_medians(df, ["x", "y"], collect_limit=20, accuracy=4) == {"x": (2499**2 + 2500**2) / 2, "y": 3.0}


def test_very_many_categories_train_sparse(spark):
    """Each of 20,000 values leans to one outcome, so its slot must carry weight."""
    rows = spark.range(40_000).selectExpr("concat('v', id % 20000) AS code", "int(id % 2) AS label", "double(id % 3) AS x")
    stats = features.fit_statistics(rows, ["x"], ["code"])
    fitted = model.train_logistic(rows, stats, max_iter=3)
    vectors = fitted.pipeline.transform(rows.limit(5)).collect()
    assert all(len(r["features_m"]) == 20_001 and r["features_m"].indices.size <= 2 for r in vectors)
    judged = model.score(fitted, rows).selectExpr("avg(int((positive_probability > 0.5) = (label = 1)))").first()
    assert judged[0] == 1.0
    unseen = spark.createDataFrame([("new", 1.0), (None, None)], "code string, x double")
    assert model.score(fitted, unseen).where("positive_probability BETWEEN 0.1 AND 0.9").count() == 2
