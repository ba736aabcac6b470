"""Versioned outputs on any Hadoop-compatible file system.

Jobs never overwrite or delete an output in place. Each run writes a new
version folder and then a small commit record; readers take the newest
committed version. A rerun therefore replaces an output for every reader
once its commit lands, a run that stops half way leaves no commit and is
invisible, and completed steps of a batch can be skipped on restart by
looking at their commits.

Layout under an output ``base``::

    base/data/<version>/...        the written data
    base/_commits/<version>/       one JSON record per finished write

Versions are sortable by time of writing.
"""

from __future__ import annotations

import json
import time
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from equiscope.functions.workspace import job_dir, join_path


def new_version() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def data_path(base: str, version: str) -> str:
    return join_path(base, "data", version)


def commit(spark: SparkSession, base: str, version: str, info: dict | None = None) -> None:
    record = {
        "version": version,
        "path": data_path(base, version),
        "committed_at": datetime.now(timezone.utc).isoformat(),
        "info": json.dumps(info or {}, sort_keys=True, default=str),
    }
    spark.createDataFrame([record]).coalesce(1).write.mode("errorifexists").json(
        join_path(base, "_commits", version)
    )


def commits(spark: SparkSession, base: str, version: str = "*") -> list[dict]:
    """The commit records of ``base``, oldest first (empty if none).

    With a pattern for ``version``, other records aren't read.
    """
    try:
        rows = (
            spark.read.option("recursiveFileLookup", "true")
            .schema("version string, path string, committed_at string, info string")
            .json(join_path(base, "_commits", version))
            .collect()
        )
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    out = [r.asDict() for r in rows if r["version"] is not None]
    for r in out:
        r["info"] = json.loads(r.get("info") or "{}")
    return sorted(out, key=lambda r: r["version"])


def latest_path(spark: SparkSession, base: str) -> str | None:
    found = commits(spark, base)
    return found[-1]["path"] if found else None


def write_version(
    df: DataFrame, base: str, fmt: str = "parquet", info: dict | None = None, **options
) -> str:
    """Write ``df`` as a new version of ``base`` and commit it; returns its path."""
    version = new_version()
    path = data_path(base, version)
    df.write.mode("errorifexists").options(**options).format(fmt).save(path)
    commit(df.sparkSession, base, version, info)
    return path


def working_copy(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder, for jobs that pass over it many times."""
    path = join_path(job_dir(df.sparkSession, "working"), f"{name}-{new_version()}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_latest(spark: SparkSession, base: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    path = latest_path(spark, base)
    if path is None:
        raise FileNotFoundError(f"no committed output under {base}")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
