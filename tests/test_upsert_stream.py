"""The table of current applications, kept from revisions that arrive in many files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from equiscope.plans.common import current
from equiscope.sources.tables import LOAN_APPLICATIONS
from equiscope.sources.versioned import commits
from equiscope.streaming import jobs


def test_revisions_in_any_order_with_stops(spark, tmp_path, monkeypatch):
    """Made-up revisions: late ones, re-deliveries, and a job that is stopped between two files."""
    base = str(tmp_path)
    notes = F.concat(F.lit("r"), F.col("revision"))

    def deliver(revision: int, first: int, last: int) -> None:
        rows = spark.range(first, last).select(F.col("id").alias("application_id"), F.lit(revision).alias("revision"))
        rows = rows.withColumn("officer_notes", notes)
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in LOAN_APPLICATIONS if f.name not in rows.columns]
        rows.select("*", *missing).coalesce(1).write.mode("append").parquet(f"{base}/loan_applications.parquet")

    def same_as_batch(found) -> bool:
        expected = current(spark, base)
        return found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()

    for delivery in ((2, 0, 50), (1, 0, 100), (3, 20, 30), (3, 20, 30)):
        deliver(*delivery)
    commit, done = jobs.latest_by_key, []

    def stopping(*args):
        done.append(1)
        if len(done) == 3:
            raise RuntimeError("stopped between files")
        return commit(*args)

    monkeypatch.setattr(jobs, "latest_by_key", stopping)
    with pytest.raises(Exception, match="stopped between files"):
        jobs.run_current_upsert(spark, base, max_files=1)
    monkeypatch.setattr(jobs, "latest_by_key", commit)
    found = jobs.run_current_upsert(spark, base, max_files=1)
    assert found.count() == 100 and same_as_batch(found)
    out = jobs.stream_dir(spark, base, "application_changes") + "/out"
    assert len(commits(spark, f"{out}/merged")) == 1 and len(commits(spark, f"{out}/changes")) == 4
    # Few changes are only added, many are merged.
    deliver(4, 0, 10)
    assert same_as_batch(jobs.run_current_upsert(spark, base)) and len(commits(spark, f"{out}/merged")) == 1
    deliver(1, 100, 160)
    assert same_as_batch(jobs.run_current_upsert(spark, base)) and len(commits(spark, f"{out}/merged")) == 2
    assert same_as_batch(jobs.run_current_upsert(spark, base))
