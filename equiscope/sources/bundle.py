"""Model bundles: a fitted pipeline saved next to the metadata needed to
score new rows later (column roles, features, target mapping, method).

A bundle is a folder holding ``model/`` (Spark ML persistence) and
``metadata/`` (one JSON record), part of the outputs of the audit that trained
it. Both work on any Hadoop-compatible file system; loading fails when either
part is missing.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from equiscope.functions.workspace import join_path

METADATA = T.StructType(
    [
        T.StructField("target_column", T.StringType()),
        T.StructField("sensitive_columns", T.ArrayType(T.StringType())),
        T.StructField("audited_group_column", T.StringType()),
        T.StructField("feature_columns", T.ArrayType(T.StringType())),
        T.StructField("target_mapping", T.MapType(T.StringType(), T.IntegerType())),
        T.StructField("mode", T.StringType()),
        T.StructField("positive_label", T.StringType()),
        T.StructField("negative_label", T.StringType()),
        T.StructField("mitigation_method", T.StringType()),
        T.StructField("probability_column", T.StringType()),
        T.StructField("feature_profile", T.StringType()),
    ]
)

METADATA_COLUMNS = [f.name for f in METADATA.fields if f.name not in ("probability_column", "feature_profile")]


class BundleError(FileNotFoundError):
    """A bundle, its model or its metadata is missing."""


def metadata_frame(spark: SparkSession, metadata: dict) -> DataFrame:
    row = {f.name: metadata.get(f.name) for f in METADATA.fields}
    if isinstance(row.get("feature_profile"), (dict, list)):
        row["feature_profile"] = json.dumps(row["feature_profile"], sort_keys=True)
    return spark.createDataFrame([row], METADATA)


def save_bundle(spark: SparkSession, model: PipelineModel, metadata: dict, path: str) -> None:
    """Save model and metadata in the new folder ``path``."""
    model.write().save(join_path(path, "model"))
    metadata_frame(spark, metadata).coalesce(1).write.mode("errorifexists").json(join_path(path, "metadata"))


def load_bundle(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    """The pipeline and the metadata saved in the folder ``path``."""
    try:
        model = PipelineModel.load(join_path(path, "model"))
    except Exception as exc:
        raise BundleError(f"model missing from bundle {path}: {exc}") from exc
    try:
        rows = spark.read.schema(METADATA).json(join_path(path, "metadata")).collect()
    except AnalysisException as exc:
        raise BundleError(f"metadata missing from bundle {path}: {exc}") from exc
    if not rows:
        raise BundleError(f"metadata missing from bundle {path}")
    found = rows[0].asDict(recursive=True)
    return model, found | {"feature_profile": json.loads(found["feature_profile"] or "[]")}


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(METADATA).json(join_path(path, "metadata")).select(*METADATA_COLUMNS)
