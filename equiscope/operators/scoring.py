"""Scoring new rows with a saved model bundle.

The bundle's pipeline fills missing values the way the model was trained,
encodes unseen categories as all zeros and adds the approval probability;
the predicted class uses a strict ``> 0.5`` (unlike audit decisions, which
approve at ``>=`` the threshold) and is decoded through the bundle's target
mapping. Scoring is a narrow per-row transformation: no shuffle, the same
values under any partitioning, and it runs unchanged on streaming frames.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREDICTION_COLUMNS = ["predicted_binary", "predicted_label", "positive_probability"]


class FeatureMismatch(ValueError):
    """Rows to score lack feature columns the model needs."""


def check_features(df: DataFrame, metadata: dict) -> None:
    missing = [c for c in metadata["feature_columns"] if c not in df.columns]
    if missing:
        raise FeatureMismatch(f"missing feature column(s) {missing}")


def score_with_bundle(model: PipelineModel, metadata: dict, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``predicted_binary``, ``predicted_label`` and ``positive_probability``.

    ``keep`` lists the input columns carried to the output (all by default).
    """
    check_features(df, metadata)
    keep = list(df.columns) if keep is None else keep
    prob = vector_to_array(F.col(metadata["probability_column"])).getItem(1)
    inverse = {int(v): str(k) for k, v in metadata["target_mapping"].items()}
    binary = (F.col("positive_probability") > 0.5).cast("int")
    label = F.when(binary == 1, F.lit(inverse.get(1))).otherwise(F.lit(inverse.get(0)))
    return (
        model.transform(df)
        .withColumn("positive_probability", prob)
        .select(*keep, binary.alias("predicted_binary"), label.alias("predicted_label"), "positive_probability")
    )
