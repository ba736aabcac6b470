"""Configured audits: single audits by spec id, their reports and bundles,
and the whole ``audit_specs`` table run as one resumable batch.

Outputs live under the shared folder (``spark.checkpoint.dir``) in a
sub-folder per source directory, so audits of different tables never mix.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equiscope.functions.workspace import job_dir, join_path
from equiscope.operators import compare as C
from equiscope.operators import metrics as M
from equiscope.operators import risk as R
from equiscope.plans.audit import AUDIT_COLUMNS, AuditSpec, SpecError, run_audit, stage_rows
from equiscope.plans.common import audit_spec, table
from equiscope.plans.stored import scored
from equiscope.sources.bundle import BundleError, load_bundle, read_metadata
from equiscope.sources.tables import table_path
from equiscope.sources.versioned import commit, commits, new_version


def audits_root(spark: SparkSession, base_dir: str) -> str:
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return job_dir(spark, "audits", tag)


def audit_by_id(spark: SparkSession, base_dir: str, audit_id: str, out_root: str | None = None) -> DataFrame:
    return fresh_audit(spark, base_dir, audit_id, out_root)["summary"]


def fresh_audit(spark: SparkSession, base_dir: str, audit_id: str, out_root: str | None = None) -> dict:
    """Run a configured audit now; its commit says which spec and files it is of."""
    spec = AuditSpec.from_row(audit_spec(spark, base_dir, audit_id))
    info = {"inputs": audit_inputs(spark, base_dir, spec)}
    return run_audit(spark, base_dir, spec, out_root or audits_root(spark, base_dir), info)


def audit_inputs(spark: SparkSession, base_dir: str, spec: AuditSpec) -> str:
    """A digest of a spec and the files of its table, other as soon as either changes."""
    content = json.dumps([asdict(spec), files_digest(spark, base_dir, spec.source_table)], sort_keys=True, default=str)
    return hashlib.sha256(content.encode()).hexdigest()


def saved_audit(spark: SparkSession, base_dir: str, audit_id: str = "audit-001") -> str:
    """The folder with the newest run of an audit, model bundle included.

    Runs of another spec or of older files don't count. If there is none, the audit runs now.
    """
    spec = AuditSpec.from_row(audit_spec(spark, base_dir, audit_id))
    inputs = audit_inputs(spark, base_dir, spec)
    runs = commits(spark, join_path(audits_root(spark, base_dir), audit_id))
    fitting = [r["path"] for r in runs if r["info"].get("inputs") == inputs]
    return fitting[-1] if fitting else fresh_audit(spark, base_dir, audit_id)["path"]


def fairness_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of loan approval by gender with reweighting (spec audit-001)."""
    return audit_by_id(spark, base_dir, "audit-001").select(*AUDIT_COLUMNS)


def fairness_audit_resampling(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same audit with resampling as the mitigation (spec audit-002)."""
    return audit_by_id(spark, base_dir, "audit-002").select(*AUDIT_COLUMNS)


def intersectional_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit over gender x age group (spec audit-004)."""
    return audit_by_id(spark, base_dir, "audit-004").select(*AUDIT_COLUMNS)


def multiclass_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of 'approved' against all other statuses (spec audit-005)."""
    return audit_by_id(spark, base_dir, "audit-005").select(*AUDIT_COLUMNS, "positive_count", "grouped_values")


def hiring_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of hiring decisions by gender (spec audit-010)."""
    return audit_by_id(spark, base_dir, "audit-010").select(*AUDIT_COLUMNS)


def audit_report_json(spark: SparkSession, base_dir: str, audit_id: str = "audit-001") -> DataFrame:
    """The nested JSON report of an audit, read back from its file."""
    return spark.read.json(join_path(fresh_audit(spark, base_dir, audit_id)["path"], "report"))


def model_bundle_metadata(spark: SparkSession, base_dir: str, audit_id: str = "audit-001") -> DataFrame:
    """The metadata saved with an audit's model bundle, read back."""
    path = saved_audit(spark, base_dir, audit_id)
    load_bundle(spark, path)
    return read_metadata(spark, path)


def audit_threshold_curve(spark: SparkSession, base_dir: str, audit_id: str = "audit-001") -> DataFrame:
    """The threshold sweep in the report of a saved audit, with its best threshold marked."""
    report = spark.read.json(join_path(saved_audit(spark, base_dir, audit_id), "report"))
    points = report.select(F.explode("threshold_sweep").alias("p"), F.col("best_threshold.threshold").alias("best"))
    return points.select(
        *[F.col(f"p.{c}").cast("double").alias(c)
          for c in ("threshold", "accuracy", "dp_gap", "tpr_gap", "fpr_gap", "max_gap")],
        (F.col("p.threshold") == F.col("best")).alias("is_best"),
    )


def trained_audit_at_threshold(spark: SparkSession, base_dir: str, threshold: float = 0.6,
                               audit_id: str = "audit-001") -> DataFrame:
    """Group rates and risk of a saved audit's mitigated model at another
    threshold, from its held-out scores; nothing is trained again."""
    path = saved_audit(spark, base_dir, audit_id)
    conf = M.confusion(stage_rows(spark.read.parquet(join_path(path, "scored")), threshold), ["stage"])
    flags = spark.read.json(join_path(path, "report")).select("imbalance.*")
    one = F.lit(1).alias("_one")
    assess = C.stage_wide(M.summarize(conf, ["stage"])).select("*", one).join(
        flags.select("group_imbalanced", "target_imbalanced", one), "_one"
    )
    risk = R.risk_columns(assess).select(
        "_one", F.col("accuracy_after").alias("accuracy"), F.col("score").cast("int").alias("risk_score"),
        F.col("level").alias("risk_level"),
    )
    return M.group_rates(conf).where("stage = 'after'").select("*", one).join(risk, "_one").select(
        "grp", F.lit(float(threshold)).alias("threshold"), "group_size", "tn", "fp", "fn", "tp", *M.METRICS,
        "accuracy", "risk_score", "risk_level",
    )


BATCH_SCHEMA = T.StructType(
    [
        T.StructField("audit_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("risk_score", T.IntegerType()),
        T.StructField("risk_level", T.StringType()),
    ]
)


def stored_audit(spark: SparkSession, base_dir: str, spec: AuditSpec) -> dict:
    """Audit of stored scores of one model version: its group rates and a
    risk score with the version as both stages (no mitigation to credit)."""
    if spec.source_table != "loan_applications":
        raise SpecError("stored scores exist only for loan applications")
    rows = scored(
        spark, base_dir, [spec.model_version], 0.5,
        columns=[spec.target_column, spec.sensitive_column],
        label_col=spec.target_column, group=spec.sensitive_column, require=(spec.sensitive_column,),
    )
    conf = M.confusion(rows).cache()
    s = M.summarize(conf).first()
    flags = M.imbalance_from_confusion(conf).first()
    conf.unpersist()
    gaps = {m: s[M.GAP_OF[m]] for m in M.METRICS}
    assess = spark.createDataFrame(
        [{
            **{f"b_{m}": gaps[m] for m in M.METRICS},
            **{f"a_{m}": gaps[m] for m in M.METRICS},
            "accuracy_before": s["accuracy"], "accuracy_after": s["accuracy"],
            "group_imbalanced": bool(flags["group_imbalanced"]),
            "target_imbalanced": bool(flags["target_imbalanced"]),
        }],
        "b_ppr double, b_tpr double, b_fpr double, a_ppr double, a_tpr double, a_fpr double, "
        "accuracy_before double, accuracy_after double, group_imbalanced boolean, target_imbalanced boolean",
    )
    r = R.risk_columns(assess).first()
    return {"audit_id": spec.audit_id, "kind": "stored", "row_count": int(s["rows"] or 0),
            "risk_score": int(r["score"]), "risk_level": r["level"]}


def files_digest(spark: SparkSession, base_dir: str, name: str) -> str:
    """Changes whenever a file of the table is added, removed or rewritten."""
    fields = ["file_path", "file_size", "file_modification_time"]
    files = spark.read.parquet(table_path(base_dir, name)).select(*(f"_metadata.{f}" for f in fields)).distinct()
    return str(files.agg(F.sum(F.xxhash64(*fields).cast("decimal(38,0)"))).first()[0])


def audit_spec_batch(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Run every spec of ``audit_specs``; resumable.

    Each finished audit leaves a commit record under ``<root>/batch/done``,
    named for its spec and the files it read. A restart skips those audits,
    so a stopped batch resumes where it stopped and ends with the same rows as
    an uninterrupted run; an edited spec or new data is audited again. An
    invalid spec fails alone: its reason is recorded under
    ``<root>/batch/failed`` and it appears with kind ``invalid``.
    """
    root = out_root or audits_root(spark, base_dir)
    done_dir = join_path(root, "batch", "done")
    done = {c["version"]: c["info"] for c in commits(spark, done_dir)}
    sources = {t: files_digest(spark, base_dir, t) for t in ("loan_applications", "hiring_decisions", "model_scores")}
    results = []
    for found in table(spark, base_dir, "audit_specs").orderBy("audit_id").collect():
        fields = found.asDict(recursive=True)
        spec = AuditSpec.from_row(fields)
        read = [sources.get(spec.source_table), sources["model_scores"] if spec.model_version else None]
        content = json.dumps([fields, read], sort_keys=True, default=str)
        record = f"{spec.audit_id}-{hashlib.sha256(content.encode()).hexdigest()[:16]}"
        if record in done:
            results.append(done[record])
            continue
        try:
            if spec.model_version:
                row = stored_audit(spark, base_dir, spec)
            else:
                summary = run_audit(spark, base_dir, spec, root)["summary"].first()
                row = {"audit_id": spec.audit_id, "kind": "trained", "row_count": summary["row_count"],
                       "risk_score": summary["risk_score"], "risk_level": summary["risk_level"]}
        except (SpecError, ValueError, BundleError, AnalysisException) as exc:
            commit(spark, join_path(root, "batch", "failed"), new_version(),
                   {"audit_id": spec.audit_id, "reason": str(exc)})
            results.append({"audit_id": spec.audit_id, "kind": "invalid", "row_count": None,
                            "risk_score": None, "risk_level": None})
            continue
        commit(spark, done_dir, record, row)
        results.append(row)
    return spark.createDataFrame(
        [(r["audit_id"], r["kind"], r["row_count"], r["risk_score"], r["risk_level"]) for r in results],
        BATCH_SCHEMA,
    )



