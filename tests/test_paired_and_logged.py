"""Before/after comparisons and logged-decision audits against expected-result SQL."""

from __future__ import annotations

import pytest

from equiscope.plans import decision_log, loans, paired, training
from tests.compare import assert_same_rows

CASES = [
    (paired.compare_groups, paired.COMPARE_GROUPS_SQL),
    (paired.fairness_change, paired.FAIRNESS_CHANGE_SQL),
    (paired.group_extremes, paired.GROUP_EXTREMES_SQL),
    (decision_log.decision_log_audit, decision_log.DECISION_LOG_AUDIT_SQL),
    (decision_log.monthly_fairness_trend, decision_log.MONTHLY_FAIRNESS_TREND_SQL),
    (decision_log.branch_fairness_ranking, decision_log.BRANCH_FAIRNESS_RANKING_SQL),
    (decision_log.region_fairness, decision_log.REGION_FAIRNESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, duck, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir).toPandas(), duck.execute(sql).df())


LOAN_CASES = [
    (loans.group_distribution, loans.GROUP_DISTRIBUTION_SQL),
    (loans.target_distribution, loans.TARGET_DISTRIBUTION_SQL),
    (loans.imbalance_detection, loans.IMBALANCE_DETECTION_SQL),
    (loans.quick_profile, loans.QUICK_PROFILE_SQL),
    (loans.categorical_profile, loans.CATEGORICAL_PROFILE_SQL),
    (loans.numeric_profile, loans.NUMERIC_PROFILE_SQL),
    (loans.hiring_department_outcomes, loans.HIRING_DEPARTMENT_OUTCOMES_SQL),
    (loans.normalize_group, loans.NORMALIZE_GROUP_SQL),
    (loans.intersectional_group, loans.INTERSECTIONAL_GROUP_SQL),
]


@pytest.mark.parametrize("job,sql", LOAN_CASES, ids=[c[0].__name__ for c in LOAN_CASES])
def test_profiles_match_expected_sql(spark, duck, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir).toPandas(), duck.execute(sql).df())


PREP_CASES = [
    (loans.drop_incomplete, loans.DROP_INCOMPLETE_SQL),
    (loans.current_applications, loans.CURRENT_APPLICATIONS_SQL),
    (loans.preview_rows, loans.PREVIEW_ROWS_SQL),
    (loans.apply_target_mapping, loans.APPLY_TARGET_MAPPING_SQL),
    (loans.binarize_target, loans.BINARIZE_TARGET_SQL),
    (loans.outcome_values, loans.OUTCOME_VALUES_SQL),
    (training.impute_median, training.IMPUTE_MEDIAN_SQL),
    (training.standardize, training.STANDARDIZE_SQL),
    (training.reweight, training.REWEIGHT_SQL),
    (training.one_hot, training.ONE_HOT_SQL),
]


@pytest.mark.parametrize("job,sql", PREP_CASES, ids=[c[0].__name__ for c in PREP_CASES])
def test_preparation_matches_expected_sql(spark, duck, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir).toPandas(), duck.execute(sql).df(), tol=1e-9)
