"""End-to-end fairness audit of one binary decision.

Given decision rows and an audit specification (outcome column, positive
and negative labels, protected column, optional intersectional columns,
features, mitigation, hold-out share, seed, thresholds), the audit:

1. drops rows missing the outcome and, unless they are to count as the group
   ``Unknown``, those missing the protected value;
2. writes key, group, outcome and features as a table, which cuts the lineage
   and fixes the input of every later step, and resolves the 0/1 target;
3. splits them with an exact-size seeded split stratified by label;
4. fits preprocessing and a baseline logistic regression on the training
   rows, and a mitigated model on reweighted or resampled training rows;
5. scores the held-out rows with both models in one pass and writes them;
6. measures group rates, gaps and accuracy per stage from one confusion
   aggregate, sweeps thresholds for the mitigated model, ranks features,
   scores the risk and derives warnings, insights and recommendations;
7. writes a nested JSON report and saves the mitigated model as a bundle.

All outputs of a run lie in one folder, committed when everything in it is
written. A rerun so replaces them for every reader without deleting anything,
and nobody reads parts of two runs.

Quirks kept on purpose: the dataset profile and imbalance flags use all
kept rows, metrics use the held-out rows, feature importance comes from the
baseline model and the sweep from the mitigated one. The best threshold is
chosen on the held-out rows and may be one that approves everyone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equiscope.functions.columns import as_text, intersectional_key, normalize_group
from equiscope.functions.workspace import join_path
from equiscope.operators import compare as C
from equiscope.operators import features as FE
from equiscope.operators import metrics as M
from equiscope.operators import mitigate as MI
from equiscope.operators import model as MO
from equiscope.operators import prepare as P
from equiscope.operators import profile as Q
from equiscope.operators import risk as R
from equiscope.operators.thresholds import DEFAULT_GRID, best_threshold, sweep
from equiscope.plans.common import current, hiring
from equiscope.sources.bundle import save_bundle
from equiscope.sources.versioned import commit, data_path, new_version

# Key columns of each source table.
SOURCE_KEYS = {"loan_applications": ["application_id"], "hiring_decisions": ["candidate_id", "requisition_id"]}

# Columns that the audit adds to the features of a row.
OWN_COLUMNS = {"grp", "outcome", "label", "side", "weight", "draw"}


@dataclass
class AuditSpec:
    """Column roles and settings of an audit.

    ``keep_unknown`` keeps rows without a protected value, as the group ``Unknown``.
    """

    audit_id: str
    source_table: str | None
    target_column: str
    sensitive_column: str
    feature_columns: list[str]
    positive_label: str | None = None
    negative_label: str | None = None
    intersectional_columns: list[str] | None = None
    mitigation: str = "reweighting"
    test_size: float = 0.30
    random_state: int = 42
    top_features: int = 10
    thresholds: list[float] | None = None
    model_version: str | None = None
    keep_unknown: bool = False

    @classmethod
    def from_row(cls, row: dict) -> AuditSpec:
        names = cls.__dataclass_fields__
        return cls(**{k: v for k, v in row.items() if k in names})

    @property
    def grid(self) -> list[float]:
        return list(DEFAULT_GRID if self.thresholds is None else self.thresholds)


class SpecError(ValueError):
    """An audit specification does not fit its source table."""


def source_table(spark: SparkSession, base_dir: str, spec: AuditSpec) -> DataFrame:
    """The spec's columns of current loan applications or de-duplicated hiring rows."""
    if spec.source_table == "loan_applications":
        roles = [spec.target_column, spec.sensitive_column, *(spec.intersectional_columns or []), *spec.feature_columns]
        return current(spark, base_dir, roles)
    if spec.source_table == "hiring_decisions":
        return hiring(spark, base_dir)
    raise SpecError(f"unknown source table {spec.source_table!r}")


@dataclass
class Prepared:
    rows: DataFrame
    keys: list[str]
    config: P.TargetConfig
    group_cols: list[str]
    numeric: list[str]
    categorical: list[str]
    excluded: list[str] = field(default_factory=list)


def validate(df: DataFrame, spec: AuditSpec) -> tuple[list[str], list[tuple[str, str]]]:
    """Check the spec's columns against the table; returns group columns and features."""
    if spec.mitigation not in ("reweighting", "resampling"):
        raise SpecError(f"unknown mitigation {spec.mitigation!r}")
    if not 0 < float(spec.test_size) < 1:
        raise SpecError(f"test_size must be in (0, 1), got {spec.test_size}")
    groups = P.group_columns(spec.sensitive_column, spec.intersectional_columns, spec.target_column)
    try:
        P.require_columns(df, [spec.target_column, spec.sensitive_column, *groups], "role column")
        excluded = [spec.target_column, spec.sensitive_column, *(spec.intersectional_columns or [])]
        feats = P.select_features(df.schema, spec.feature_columns, excluded)
    except P.RoleError as exc:
        raise SpecError(str(exc)) from exc
    clashing = OWN_COLUMNS.intersection(f for f, _ in feats)
    if clashing:
        raise SpecError(f"rename feature(s) {sorted(clashing)}: the audit uses these names itself")
    return groups, feats


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def prepare(source: DataFrame, keys: list[str], spec: AuditSpec, out: str) -> Prepared:
    """Write the rows that the audit keeps, in the columns that it needs, and resolve the target.

    Without ``keys``, rows are told apart by a hash of what is written of them.
    """
    groups, feats = validate(source, spec)
    numeric = [f for f, k in feats if k == "numeric"]
    categorical = [f for f, k in feats if k == "categorical"]
    present = [spec.target_column] if spec.keep_unknown else [spec.target_column, spec.sensitive_column]
    grp = intersectional_key(groups) if spec.intersectional_columns else normalize_group(spec.sensitive_column)
    kept = source.dropna(subset=present).select(
        *[F.col(k).alias(f"key_{i}") for i, k in enumerate(keys)],
        grp.alias("grp"), F.col(spec.target_column).alias("outcome"), *numeric, *categorical,
    )
    if not keys:
        kept = kept.withColumn("key_0", F.xxhash64(*kept.columns))
    rows = written(kept, join_path(out, "prepared"))
    values = P.distinct_outcomes(rows, "outcome")
    if not values:
        raise P.RoleError(f"no row has {' and '.join(map(repr, present))} present")
    config = P.resolve_target(values, spec.positive_label, spec.negative_label)
    rows = rows.withColumn("label", P.target_label("outcome", config))
    return Prepared(rows, [f"key_{i}" for i in range(max(1, len(keys)))], config, groups, numeric, categorical)


def stage_rows(scored: DataFrame, threshold_after: float = 0.5) -> DataFrame:
    """Decisions of both models on the held-out rows; the baseline decides at 0.5."""
    before = scored.select(F.lit("before").alias("stage"), "grp", "label", (F.col("p_before") >= 0.5).cast("int").alias("decision"))
    after = scored.select(F.lit("after").alias("stage"), "grp", "label", (F.col("p_after") >= threshold_after).cast("int").alias("decision"))
    return before.unionByName(after)


def run_audit(spark: SparkSession, base_dir: str, spec: AuditSpec, out_root: str, info: dict | None = None) -> dict:
    """Audit one of the known tables; see :func:`audit_rows`."""
    source = source_table(spark, base_dir, spec)
    return audit_rows(source, SOURCE_KEYS[spec.source_table], spec, join_path(out_root, spec.audit_id), info)


def audit_rows(source: DataFrame, keys: list[str], spec: AuditSpec, base: str, info: dict | None = None) -> dict:
    """Audit the rows of any table, each told apart by ``keys``.

    Commits the run under ``base`` with ``info``. Returns a dict of result
    DataFrames, the ``metadata`` of the saved model and the run's ``path``.
    """
    spark = source.sparkSession
    version = new_version()
    out = data_path(base, version)
    prep = prepare(source, keys, spec, out)
    rows = prep.rows
    overview = rows.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("grp").alias("group_count"),
        F.sum("label").alias("positive_count"),
    ).first()
    split = written(
        MI.stratified_split(rows.drop("outcome"), prep.keys, "label", float(spec.test_size), int(spec.random_state)),
        join_path(out, "split"),
    )
    train = split.filter(F.col("side") == "train").drop("side")
    test = split.filter(F.col("side") == "test").drop("side")

    stats = FE.fit_statistics(train, prep.numeric, prep.categorical)
    if spec.mitigation == "reweighting":
        baseline, mitigated = MO.train_each(MI.reweight(train), stats, {"b": None, "m": "weight"})
        # Both models take the same features, so these are built once.
        second = mitigated.logistic.copy().setFeaturesCol(baseline.logistic.getFeaturesCol())
    else:
        baseline = MO.train_logistic(train, stats, tag="b")
        drawn = written(MI.resample(train, prep.keys, seed=int(spec.random_state)), join_path(out, "resampled"))
        mitigated = MO.train_logistic(
            drawn, FE.fit_statistics(drawn, prep.numeric, prep.categorical), tag="m"
        )
        second = mitigated.pipeline

    both = second.transform(baseline.pipeline.transform(test))
    scored = written(
        both.select(
            *prep.keys, "grp", "label",
            MO.positive_probability(baseline).alias("p_before"),
            MO.positive_probability(mitigated).alias("p_after"),
        ),
        join_path(out, "scored"),
    )

    # Many results build on the counts and the sweep, so the scored rows are read once for each.
    conf = written(M.confusion(stage_rows(scored), ["stage"]), join_path(out, "confusion"))
    summary = M.summarize(conf, ["stage"])
    rates = M.group_rates(conf)
    wide = C.stage_wide(summary)
    flags = written(Q.imbalance(rows, len(prep.numeric) + len(prep.categorical)), join_path(out, "imbalance"))
    ext = C.group_extreme_columns(rates.filter(F.col("stage") == "after"))
    coefs = MO.coefficient_table(baseline, spark)
    top_raw = MO.top_raw_features(coefs, int(spec.top_features or 10))
    top_name = [r["raw_feature"] for r in top_raw.filter(F.col("rank") == 1).collect()]
    merged = prep.config.grouped_negative_values if prep.config.created_binary_target else []
    one = F.lit(1)
    assess = (
        wide.withColumn("_one", one)
        .join(flags.select("group_imbalanced", "target_imbalanced").withColumn("_one", one), "_one")
        .join(ext.withColumn("_one", one), "_one")
        .drop("_one")
        .withColumn("merged_values", F.array(*[F.lit(v) for v in merged]).cast("array<string>"))
        .withColumn("top_raw_feature", F.lit(top_name[0] if top_name else None).cast("string"))
    )
    risk = written(R.risk_columns(assess), join_path(out, "risk"))
    grid = spec.grid
    swept = written(sweep(scored.withColumnRenamed("p_after", "score"), grid), join_path(out, "sweep"))
    best = best_threshold(swept, grid)
    warnings = R.bias_warnings(risk)
    insight = R.insights(risk)
    advice = R.recommendations(risk)
    change = C.fairness_change(wide).drop("_order")

    r = risk.first()
    best_row = best.first()
    result = {
        "audit_id": spec.audit_id,
        "row_count": int(overview["row_count"]),
        "train_rows": None,
        "test_rows": None,
        "group_count": int(overview["group_count"]),
        "accuracy_before": r["accuracy_before"],
        "accuracy_after": r["accuracy_after"],
        "max_gap_before": max(v or 0.0 for v in (r["b_ppr"], r["b_tpr"], r["b_fpr"])),
        "max_gap_after": r["largest_gap"],
        "risk_score": int(r["score"]),
        "risk_level": r["level"],
        "best_threshold": None if best_row is None else float(best_row["threshold"]),
        "positive_count": int(overview["positive_count"] or 0),
        "grouped_values": list(prep.config.grouped_negative_values),
    }
    sides = {s["side"]: s["n"] for s in split.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
    result["train_rows"] = int(sides.get("train", 0))
    result["test_rows"] = int(sides.get("test", 0))

    tables = {
        "summary": spark.createDataFrame([result], RESULT_SCHEMA),
        "group_metrics": rates.select("stage", "grp", "group_size", "tn", "fp", "fn", "tp", *M.METRICS),
        "gaps": summary,
        "change": change,
        "sweep": swept,
        "best_threshold": best,
        "risk": risk,
        "warnings": warnings,
        "insights": insight,
        "recommendations": advice,
        "importance": MO.top_encoded_features(coefs, int(spec.top_features or 10)),
        "raw_importance": top_raw,
        "coefficients": coefs,
        "distribution": Q.group_distribution(rows),
        "outcomes": Q.target_distribution(rows, "outcome"),
        "imbalance": flags,
        "scored": scored,
    }
    report = build_report(spark, spec, prep, tables)
    report.coalesce(1).write.option("ignoreNullFields", "false").json(join_path(out, "report"))
    metadata = {
        "target_column": spec.target_column,
        "sensitive_columns": list(prep.group_cols),
        "audited_group_column": spec.sensitive_column if not spec.intersectional_columns else "grp",
        "feature_columns": [c for c in spec.feature_columns if c not in prep.group_cols],
        "target_mapping": prep.config.mapping,
        "mode": prep.config.mode,
        "positive_label": prep.config.positive_label,
        "negative_label": prep.config.negative_label,
        "mitigation_method": spec.mitigation,
        "probability_column": mitigated.probability_col,
        "feature_profile": Q.feature_profiles(rows, prep.numeric, prep.categorical),
    }
    save_bundle(spark, mitigated.pipeline, metadata, out)
    commit(spark, base, version, info)
    return tables | {"metadata": metadata, "path": out}


RESULT_SCHEMA = T.StructType(
    [
        T.StructField("audit_id", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("group_count", T.LongType()),
        T.StructField("accuracy_before", T.DoubleType()),
        T.StructField("accuracy_after", T.DoubleType()),
        T.StructField("max_gap_before", T.DoubleType()),
        T.StructField("max_gap_after", T.DoubleType()),
        T.StructField("risk_score", T.IntegerType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("best_threshold", T.DoubleType()),
        T.StructField("positive_count", T.LongType()),
        T.StructField("grouped_values", T.ArrayType(T.StringType())),
    ]
)

AUDIT_COLUMNS = [
    "audit_id", "row_count", "train_rows", "test_rows", "group_count", "accuracy_before",
    "accuracy_after", "max_gap_before", "max_gap_after", "risk_score", "risk_level", "best_threshold",
]


def _nest(df: DataFrame, name: str, order: list[str]) -> DataFrame:
    """All rows of a small result table as one sorted array column."""
    return df.agg(
        F.sort_array(F.collect_list(F.struct(*order, *[c for c in df.columns if c not in order]))).alias(name)
    )


def build_report(spark: SparkSession, spec: AuditSpec, prep: Prepared, t: dict) -> DataFrame:
    """One nested row: summary, target configuration, split, metrics before
    and after, change, sweep, risk, findings and importance. Every part is a
    small aggregated table, nested with ``collect_list``.

    The parts are computed one after another. One query over all of them would keep
    their plans, generated code and broadcasts in the driver at the same time."""
    cfg = prep.config
    head = t["summary"].select(
        F.struct(*AUDIT_COLUMNS).alias("summary"),
        F.struct(
            F.lit(spec.target_column).alias("target_column"),
            F.lit(cfg.mode).alias("mode"),
            F.lit(cfg.created_binary_target).alias("created_binary_target"),
            F.lit(cfg.positive_label).alias("positive_label"),
            F.lit(cfg.negative_label).alias("negative_label"),
            F.array(*[F.lit(v) for v in cfg.grouped_negative_values]).cast("array<string>").alias(
                "grouped_negative_values"
            ),
            F.array(*[F.lit(v) for v in cfg.original_values]).cast("array<string>").alias("original_values"),
        ).alias("target_configuration"),
        F.struct(
            F.lit(float(spec.test_size)).alias("test_size"),
            F.lit(int(spec.random_state)).alias("random_state"),
            F.col("train_rows"),
            F.col("test_rows"),
        ).alias("split"),
        F.lit(spec.mitigation).alias("mitigation"),
        F.array(*[F.lit(c) for c in prep.group_cols]).alias("group_columns"),
    )
    parts = [
        _nest(t["group_metrics"], "group_metrics", ["stage", "grp"]),
        _nest(t["gaps"], "gaps", ["stage"]),
        _nest(t["change"], "fairness_change", ["metric"]),
        _nest(t["sweep"], "threshold_sweep", ["threshold"]),
        t["best_threshold"].agg(F.first(F.struct("threshold", "max_gap", "accuracy")).alias("best_threshold")),
        t["risk"].select(
            F.struct(
                "residual_gap_points", "average_gap_points", "group_imbalance_points",
                "target_imbalance_points", "accuracy_tradeoff_points", "improvement_credit", "score",
                "level", "color", "trend", "largest_metric", "largest_gap", "average_gap",
                "accuracy_drop", "summary",
            ).alias("risk")
        ),
        _nest(t["warnings"], "warnings", ["seq"]),
        _nest(t["insights"], "insights", ["seq"]),
        _nest(t["recommendations"], "recommendations", ["seq"]),
        _nest(t["importance"], "feature_importance", ["rank"]),
        _nest(t["raw_importance"], "raw_feature_importance", ["rank"]),
        _nest(t["distribution"], "group_distribution", ["grp"]),
        _nest(t["outcomes"], "outcome_distribution", ["label"]),
        t["imbalance"].select(F.struct(*t["imbalance"].columns).alias("imbalance")),
    ]
    values, fields = [], []
    for part in [head, *parts]:
        values += part.first()
        fields += part.schema.fields
    return spark.createDataFrame([tuple(values)], T.StructType(fields))
