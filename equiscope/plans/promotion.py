"""Retraining of the scoring model, and the record of which model is in use.

Every trained model is saved as a bundle of its own. The newest commit record
names the one in use, so a change of models is a single small write, and a run
that stops half way changes nothing. Score with it by passing its folder on::

    score_requests_batch(spark, folder, bundle=model_in_use(spark, folder))
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope.functions.workspace import job_dir
from equiscope.operators import features as FE
from equiscope.operators import metrics as M
from equiscope.operators import mitigate as MI
from equiscope.operators import model as MO
from equiscope.operators import prepare as P
from equiscope.operators import profile as Q
from equiscope.plans.holdouts import decided, feature_rows
from equiscope.plans.loans import SENSITIVE, TARGET
from equiscope.sources.bundle import BundleError, load_bundle, save_bundle
from equiscope.sources.versioned import commit, data_path, latest_path, new_version

RESULT = "model string, train_rows long, test_rows long, accuracy double, max_gap double, in_use boolean"


def models_of(spark: SparkSession, base_dir: str) -> str:
    """The folder with the scoring models of the tables under ``base_dir``."""
    return job_dir(spark, "scoring-models", hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12])


def model_in_use(spark: SparkSession, base_dir: str) -> str:
    """The bundle that was last put into use; fails if there is none or it isn't complete."""
    path = latest_path(spark, models_of(spark, base_dir))
    if path is None:
        raise BundleError(f"no model of {base_dir} is in use")
    load_bundle(spark, path)
    return path


def promote_retrained_model(spark: SparkSession, base_dir: str, present_until: str = "2025-01-01",
                            candidate_until: str = "2025-07-01") -> DataFrame:
    """Train on more recent applications and use that model only if it is no worse.

    The present model learns from applications before ``present_until``, the candidate
    from those before ``candidate_until`` (both UTC), and both are judged on all later
    ones. The candidate is put into use if it is neither less accurate nor less fair.
    """
    rows, numeric, categorical = feature_rows(spark, base_dir, "submitted_at")
    models = models_of(spark, base_dir)

    def before(day: str):
        return F.col("submitted_at") < F.lit(datetime.fromisoformat(day).replace(tzinfo=timezone.utc))

    sides = {"present": before(present_until), "candidate": before(candidate_until), "test": ~before(candidate_until)}
    sizes = rows.agg(*[F.count_if(side).alias(name) for name, side in sides.items()]).first().asDict()
    if not all(sizes.values()):
        raise ValueError(f"no applications to train or judge on: {sizes}")

    target = P.resolve_target([0, 1])
    judged, versions = {}, {}
    for name in ("present", "candidate"):
        train = rows.where(sides[name]).drop("submitted_at")
        stats = FE.fit_statistics(train, numeric, categorical)
        model = MO.train_logistic(MI.reweight(train), stats, weight="weight")
        versions[name] = new_version()
        save_bundle(spark, model.pipeline, {
            "target_column": TARGET, "sensitive_columns": [SENSITIVE], "audited_group_column": SENSITIVE,
            "feature_columns": [*numeric, *categorical], "target_mapping": target.mapping, "mode": target.mode,
            "positive_label": target.positive_label, "negative_label": target.negative_label,
            "mitigation_method": "reweighting",
            "probability_column": model.probability_col,
            "feature_profile": Q.feature_profiles(train, numeric, categorical),
        }, data_path(models, versions[name]))
        if latest_path(spark, models) is None:
            commit(spark, models, versions[name], {"model": name})
        counts = M.confusion(decided(model, rows.where(sides["test"]), name), ["method"])
        gaps = M.max_gap(*(F.col(c) for c in M.GAP_OF.values()))
        judged[name] = M.summarize(counts, ["method"]).select("accuracy", gaps.alias("max_gap")).first()

    present, candidate = judged["present"], judged["candidate"]
    no_worse = candidate["accuracy"] >= present["accuracy"] and candidate["max_gap"] <= present["max_gap"]
    chosen = "candidate" if no_worse else "present"
    if latest_path(spark, models) != data_path(models, versions[chosen]):
        commit(spark, models, versions[chosen], {"model": chosen})
    used = model_in_use(spark, base_dir)
    return spark.createDataFrame(
        [(name, sizes[name], sizes["test"], found["accuracy"], found["max_gap"],
          used == data_path(models, versions[name])) for name, found in judged.items()],
        RESULT,
    )
