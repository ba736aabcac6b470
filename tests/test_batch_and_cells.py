"""Restarts of the audit batch, columns that jobs read, and draws from very uneven cells."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from equiscope.operators import mitigate
from equiscope.plans import audits, loans
from equiscope.sources.versioned import commits


def test_batch_restarts_and_notices_new_data(spark, small_dir, tmp_path):
    base, out = str(tmp_path / "tables"), str(tmp_path / "out")
    os.mkdir(base)
    for name in ("loan_applications", "hiring_decisions", "model_scores"):
        shutil.copy(f"{small_dir}/{name}.parquet", base)
    specs = spark.read.parquet(f"{small_dir}/audit_specs.parquet")
    stored = specs.where("model_version is not null").orderBy("audit_id").limit(1)
    trained = specs.where("model_version is null").orderBy("audit_id").limit(1)
    # Columns that no table has, made up for the test.
    (
        stored.withColumn("audit_id", F.lit("good"))
        .unionByName(stored.withColumn("audit_id", F.lit("bad-stored")).withColumn("sensitive_column", F.lit("nowhere")))
        .unionByName(trained.withColumn("audit_id", F.lit("bad-trained")).withColumn("target_column", F.lit("nowhere")))
        .write.parquet(f"{base}/audit_specs.parquet")
    )

    def run():
        rows = audits.audit_spec_batch(spark, base, out).collect()
        return rows, len(commits(spark, f"{out}/batch/done"))

    first, done = run()
    assert {r["audit_id"]: r["kind"] for r in first} == {
        "good": "stored", "bad-stored": "invalid", "bad-trained": "invalid"
    }
    assert done == 1
    assert run() == (first, 1)
    os.utime(f"{base}/model_scores.parquet", (1, 1))
    assert run() == (first, 2)


def test_profiles_read_only_their_columns(spark, small_dir):
    for job in (loans.group_distribution, loans.categorical_profile, loans.intersectional_group):
        assert "officer_notes" not in job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()


def test_single_row_cell_beside_a_large_one(spark, monkeypatch):
    monkeypatch.setattr(mitigate, "DRAWS_PER_COPY", 10)
    rows = spark.range(1001).selectExpr("id", "if(id = 0, 'few', 'many') AS grp", "1 AS label")
    drawn = mitigate.resample(rows, "id")
    found = drawn.groupBy("grp").agg(
        F.count("*").alias("n"), F.countDistinct("draw").alias("draws"), F.max("draw").alias("last"),
        F.countDistinct("id").alias("ids"),
    )
    by_group = {r["grp"]: r.asDict() for r in found.collect()}
    assert all((r["n"], r["draws"], r["last"]) == (1000, 1000, 999) for r in by_group.values())
    assert by_group["few"]["ids"] == 1 and by_group["many"]["ids"] > 500


def test_draws_are_never_broadcast(spark):
    """A million draws don't fit a broadcast of 30 MB, however small the cell table is."""
    rows = spark.range(10_100).selectExpr("id", "if(id < 100, id, -1) AS grp", "1 AS label")
    limit = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "30m")
    try:
        drawn = mitigate.resample(rows, "id").groupBy("grp").count().collect()
    finally:
        spark.conf.set(limit, before)
    assert {r["grp"]: r["count"] for r in drawn} == dict.fromkeys(range(-1, 100), 10_000)
