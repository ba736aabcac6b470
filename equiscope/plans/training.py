"""Feature preparation, mitigation and model-training jobs on the current
loan applications with an outcome and a gender (rows R).

Features: the numeric columns age, income, credit_score, employment_years,
loan_amount and term_months, and the categorical columns education_level,
purpose, channel and product. Protected columns, the target, ids, times and
free text never enter the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from equiscope.operators import features as FE
from equiscope.operators import mitigate as MI
from equiscope.operators import model as MO
from equiscope.plans.loans import LOANS_ROWS_SQL as LOANS_R_SQL
from equiscope.plans.loans import CATEGORICAL_FEATURES, NUMERIC_FEATURES, audited_rows
from equiscope.sources.versioned import working_copy

KEY = "application_id"


def rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key, group, label and features of rows R, reduced and written once for all passes."""
    features = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    found = audited_rows(spark, base_dir, features).select(KEY, "grp", "label", *features)
    return working_copy(found, "training")


def impute_median(spark: SparkSession, base_dir: str, exact: bool = True) -> DataFrame:
    """Numeric features with missing values filled by their median."""
    r = rows(spark, base_dir)
    stats = FE.FeatureStats(NUMERIC_FEATURES, [])
    meds = FE.exact_medians(r, NUMERIC_FEATURES) if exact else FE.approx_medians(r, NUMERIC_FEATURES)
    stats.medians = {c: (0.0 if v is None else v) for c, v in meds.items()}
    return r.select(KEY, *FE.filled_numeric(stats))


def approx_impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """As :func:`impute_median` with an approximate median for huge tables."""
    return impute_median(spark, base_dir, exact=False)


def fitted_stats(spark: SparkSession, base_dir: str) -> tuple[DataFrame, FE.FeatureStats]:
    r = rows(spark, base_dir)
    return r, FE.fit_statistics(r, NUMERIC_FEATURES, CATEGORICAL_FEATURES)


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Imputed numeric features centered and scaled (population std)."""
    r = rows(spark, base_dir)
    stats = FE.fit_statistics(r, NUMERIC_FEATURES, [])
    return r.select(KEY, *FE.standardized_numeric(stats))


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categorical features with missing values filled by their mode."""
    r = rows(spark, base_dir)
    stats = FE.fit_statistics(r, [], CATEGORICAL_FEATURES)
    return r.select(KEY, *FE.filled_categorical(stats))


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-hot vocabulary: one slot per category, code-point order."""
    r = rows(spark, base_dir)
    stats = FE.fit_statistics(r, [], CATEGORICAL_FEATURES)
    out = [
        (c, v, i, f"{c}_{v}") for c in CATEGORICAL_FEATURES for i, v in enumerate(stats.vocab[c])
    ]
    return spark.createDataFrame(out, "feature string, value string, slot int, name string")


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's model input: standardized numerics, then one-hot blocks."""
    r, stats = fitted_stats(spark, base_dir)
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    pm = PipelineModel(stages=FE.preprocessing_stages(stats, "features"))
    return pm.transform(r).select(KEY, vector_to_array("features").alias("features"))


def _coefs(spark: SparkSession, model: MO.FittedModel) -> DataFrame:
    return MO.coefficient_table(model, spark).select("name", "coefficient")


def baseline_model(spark: SparkSession, base_dir: str) -> tuple[DataFrame, MO.FittedModel]:
    r, stats = fitted_stats(spark, base_dir)
    return r, MO.train_logistic(r, stats, tag="b")


def train_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the baseline L2 logistic regression (C = 1)."""
    return _coefs(spark, baseline_model(spark, base_dir)[1])


def train_mitigated_reweighted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients with per-row weights equalizing (group, label) cells;
    the preprocessing is fitted unweighted."""
    r, stats = fitted_stats(spark, base_dir)
    return _coefs(spark, MO.train_logistic(MI.reweight(r), stats, weight="weight", tag="w"))


def train_mitigated_resampled(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Coefficients fitted on equal-sized resampled cells, preprocessing refitted."""
    drawn = working_copy(MI.resample_counts(rows(spark, base_dir), KEY, seed=seed), "resampled")
    stats = FE.fit_statistics(MI.each_draw(drawn), NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    return _coefs(spark, MO.train_logistic(drawn, stats, weight="_times", tag="r"))


ATTRIBUTE_AWARE = ["age", "income", "credit_score", "employment_years", "gender_code"]


def train_attribute_aware(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric-only model that keeps the gender code as a feature."""
    from equiscope.plans.common import current

    r = current(spark, base_dir, [KEY, "loan_approved", *ATTRIBUTE_AWARE]).filter(
        F.col("loan_approved").isNotNull() & F.col("gender_code").isNotNull()
    ).withColumn("label", F.col("loan_approved").cast("int"))
    r = working_copy(r, "training")
    stats = FE.fit_statistics(r, ATTRIBUTE_AWARE, [])
    return _coefs(spark, MO.train_logistic(r, stats, tag="a"))


def top_encoded_features(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    model = baseline_model(spark, base_dir)[1]
    return MO.top_encoded_features(MO.coefficient_table(model, spark), top)


def top_raw_features(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    model = baseline_model(spark, base_dir)[1]
    return MO.top_raw_features(MO.coefficient_table(model, spark), top)


def score_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score rows R with the baseline model: probability, strict 0.5 class
    and the decoded outcome label."""
    r, model = baseline_model(spark, base_dir)
    scored = MO.score(model, r)
    binary = (F.col("positive_probability") > 0.5).cast("int")
    return scored.select(
        KEY,
        "positive_probability",
        binary.alias("predicted_binary"),
        binary.cast("string").alias("predicted_label"),
    )


def stratified_split(spark: SparkSession, base_dir: str, test_size: float = 0.30, seed: int = 42) -> DataFrame:
    """Train/test sides with exact stratified sizes, by seed and key only."""
    return MI.stratified_split(rows(spark, base_dir), KEY, "label", test_size, seed).select(KEY, "label", "side")


def reweight(spark: SparkSession, base_dir: str) -> DataFrame:
    return MI.reweight(rows(spark, base_dir)).select(KEY, "grp", "label", "weight")


def resample(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    drawn = MI.resample(rows(spark, base_dir), KEY, seed=seed)
    return drawn.select("grp", "label", F.col("draw").cast("int").alias("draw"), KEY)





# Expected-result SQL (DuckDB) for the tests.

def _filled(c: str) -> str:
    x = f"CAST({c} AS DOUBLE)"
    return f"coalesce(CASE WHEN isnan({x}) THEN NULL ELSE {x} END, (SELECT m_{c} FROM med))"


_MED = (
    LOANS_R_SQL
    + ", med AS (SELECT "
    + ", ".join(
        f"coalesce(median(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END), 0) AS m_{c}"
        for c in NUMERIC_FEATURES
    )
    + " FROM r)"
)

IMPUTE_MEDIAN_SQL = _MED + " SELECT application_id, " + ", ".join(
    f"{_filled(c)} AS {c}" for c in NUMERIC_FEATURES
) + " FROM r"

STANDARDIZE_SQL = (
    _MED
    + ", f AS (SELECT application_id, "
    + ", ".join(f"{_filled(c)} AS {c}" for c in NUMERIC_FEATURES)
    + " FROM r), st AS (SELECT "
    + ", ".join(
        f"avg({c}) AS a_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}"
        for c in NUMERIC_FEATURES
    )
    + " FROM f) SELECT application_id, "
    + ", ".join(f"({c} - a_{c}) / s_{c} AS z_{c}" for c in NUMERIC_FEATURES)
    + " FROM f, st"
)

REWEIGHT_SQL = LOANS_R_SQL + """,
c AS (SELECT gender AS grp, CAST(loan_approved AS INTEGER) AS label, count(*) AS n FROM r GROUP BY 1, 2),
k AS (SELECT sum(1.0 / n) AS inv, sum(n) AS total FROM c)
SELECT r.application_id, r.gender AS grp, CAST(r.loan_approved AS INTEGER) AS label,
       (1.0 / c.n) / k.inv * k.total AS weight
FROM r JOIN c ON r.gender = c.grp AND r.loan_approved = c.label, k"""

ONE_HOT_SQL = LOANS_R_SQL + ", l AS (" + " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS feature, {c} AS value FROM r WHERE {c} IS NOT NULL" for c in CATEGORICAL_FEATURES
) + """)
SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value COLLATE "C") - 1 AS INTEGER)
       AS slot, feature || '_' || value AS name FROM l"""
