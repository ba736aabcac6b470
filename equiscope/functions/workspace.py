"""Where jobs keep their outputs, checkpoints and model bundles.

The shared folder is the one the cluster names in ``spark.checkpoint.dir``
(or the checkpoint directory set on the Spark context). Jobs never fall
back to a machine-local temporary folder: with no shared folder configured
they fail and ask for one.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def shared_root(spark: SparkSession) -> str:
    """The shared folder from the session's settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a folder every executor can reach"
        )
    return root


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's outputs under the shared root."""
    return join_path(shared_root(spark), "equiscope", *parts)
