"""Exactly-once micro-batch outputs without a transactional table format.

A ``foreachBatch`` function built here writes each micro-batch's output to
a fresh version folder and then a commit record carrying the batch id. When
a query restarts from its checkpoint and replays a batch whose commit
already landed, the batch is skipped; a batch that died before its commit
is written again into a new folder and the half-written one is never read.
Readers see only committed versions (see :mod:`equiscope.sources.versioned`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from equiscope.functions.workspace import join_path
from equiscope.sources.versioned import commit, commits, data_path, new_version


def batch_writer(
    base: str,
    outputs: Callable[[DataFrame, int], dict[str, DataFrame]],
    fmt: str = "parquet",
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``outputs(batch, id)`` once per id.

    ``outputs`` returns named DataFrames; each is written under
    ``<version>/<name>`` before the single commit of the batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if commits(spark, base, f"{batch_id:012d}-*"):
            return
        version = f"{batch_id:012d}-{new_version()}"
        path = data_path(base, version)
        for name, df in outputs(batch, batch_id).items():
            df.write.mode("errorifexists").format(fmt).save(join_path(path, name))
        commit(spark, base, version, {"batch_id": batch_id})

    return write


def committed_paths(spark: SparkSession, base: str) -> dict[int, str]:
    """The folder of every committed batch by its id, in order (the first commit wins)."""
    seen: dict[int, str] = {}
    for c in commits(spark, base):
        b = c["info"].get("batch_id")
        if b is not None and int(b) not in seen:
            seen[int(b)] = c["path"]
    return dict(sorted(seen.items()))


def read_batches(
    spark: SparkSession, base: str, name: str, schema, fmt: str = "parquet", after: int = -1
) -> DataFrame:
    """Union of output ``name`` over all committed batches with ids above ``after``."""
    paths = [join_path(p, name) for b, p in committed_paths(spark, base).items() if b > after]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(paths)


def latest_batch(spark: SparkSession, base: str, name: str, schema, fmt: str = "parquet") -> DataFrame:
    """Output ``name`` of the newest committed batch (for complete-mode results)."""
    paths = list(committed_paths(spark, base).values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(join_path(paths[-1], name))

