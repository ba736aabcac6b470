"""Scoring requests in a batch and as a stream of several files, stopped half way, with made-up payloads."""

from __future__ import annotations

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from equiscope.plans import audits, scoring
from equiscope.sources import json_records
from equiscope.sources.bundle import BundleError
from equiscope.sources.json_records import parse_payloads
from equiscope.sources.tables import SchemaMismatch
from equiscope.streaming import jobs

PERSON = {
    "age": 40, "income": "5200.5", "credit_score": None, "employment_years": 3, "education_level": "Apprenticeship",
    "loan_amount": 9000, "term_months": 24, "purpose": "boat", "channel": "web", "product": "p", "extra": [1],
}
SHORT = {k: v for k, v in PERSON.items() if k not in ("purpose", "age")}
PAYLOADS = [
    (json.dumps(PERSON), None, []),
    (f" \t{json.dumps([PERSON, PERSON])}\r\n", None, []),
    ("[]", None, []),
    (json.dumps(PERSON) + "}", "invalid_json", []),
    (str(PERSON), "invalid_json", []),
    (json.dumps(PERSON | {"age": float("nan")}), "invalid_json", []),
    (json.dumps([json.dumps(PERSON)]), "not_records", []),
    ("null", "not_records", []),
    (json.dumps([PERSON, 3]), "not_records", []),
    (json.dumps([PERSON, SHORT, PERSON]), "missing_feature", ["age", "purpose"]),
    (json.dumps(PERSON) + "] 1", "invalid_json", []),
    (json.dumps([PERSON]) + ', "x": 1', "invalid_json", []),
]


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory) -> str:
    """The tables of a loan audit, with requests in several files."""
    base = str(tmp_path_factory.mktemp("requests"))
    for name in ("loan_applications", "audit_specs"):
        shutil.copy(f"{small_dir}/{name}.parquet", base)
    add_requests(spark, base, range(5))
    return base


def add_requests(spark, base: str, numbers) -> None:
    for i in numbers:
        rows = spark.createDataFrame([(i, PAYLOADS[i][0])], "request_id long, payload string")
        rows.selectExpr("request_id", "current_timestamp() AS received_at", "string(null) AS model_version",
                        "'test' AS source", "payload").write.mode("append").parquet(f"{base}/score_requests.parquet")


def test_both_scorers_agree_after_a_stop(spark, folder, monkeypatch):
    bundle = audits.saved_audit(spark, folder)
    score, calls = jobs.score_with_bundle, []

    def stopping(*args):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped half way")
        return score(*args)

    monkeypatch.setattr(jobs, "score_with_bundle", stopping)
    with pytest.raises(Exception, match="stopped half way"):
        jobs.run_score_requests(spark, folder, bundle, max_files=1)
    add_requests(spark, folder, range(5, len(PAYLOADS)))
    found = {"batch": {}, "stream": {}}
    rows = scoring.scored_requests_quarantine(spark, folder, bundle).collect()
    for r in rows:
        found[r["scorer"]][r["request_id"]] = (r["reason"], r["missing_features"])
    expected = {i: (reason, lacking) for i, (_, reason, lacking) in enumerate(PAYLOADS) if reason}
    assert found == {"batch": expected, "stream": expected} and len(rows) == 2 * len(expected)
    streamed = jobs.run_score_requests(spark, folder, bundle).orderBy("request_id", "record_index").collect()
    assert streamed == scoring.score_requests_batch(spark, folder, bundle).orderBy("request_id", "record_index").collect()
    assert [(r["request_id"], r["record_index"]) for r in streamed] == [(0, 0), (1, 0), (1, 1)]


def test_saved_audit_is_of_the_present_files(spark, folder):
    first = audits.saved_audit(spark, folder)
    assert audits.saved_audit(spark, folder) == first
    os.utime(f"{folder}/loan_applications.parquet", (1, 1))
    assert audits.saved_audit(spark, folder) != first


def test_missing_parts_fail(spark, folder, tmp_path):
    for job in (scoring.score_requests_batch, jobs.run_score_requests, scoring.score_pending_applications):
        with pytest.raises(BundleError):
            job(spark, folder, str(tmp_path / "no-bundle"))
    short = spark.read.parquet(f"{folder}/loan_applications.parquet").drop("purpose")
    short.write.parquet(str(tmp_path / "loan_applications.parquet"))
    with pytest.raises(SchemaMismatch, match="purpose"):
        jobs.run_current_upsert(spark, str(tmp_path))


def test_payloads_are_parsed_once(spark):
    """No filter parses the payload again, neither for the records nor for the quarantine."""
    requests = spark.createDataFrame([(i, p) for i, (p, _, _) in enumerate(PAYLOADS)], "request_id long, payload string")
    for found in parse_payloads(requests, required=["age", "purpose"]):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "from_json" in plan
        assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]


def test_stream_keeps_parsed_payloads_for_both_outputs(spark, folder, tmp_path, monkeypatch):
    shutil.copytree(f"{folder}/score_requests.parquet", tmp_path / "score_requests.parquet")
    kept, split = [], jobs.split_parsed
    monkeypatch.setattr(jobs, "split_parsed", lambda parsed: kept.append(parsed) or split(parsed))
    jobs.run_score_requests(spark, str(tmp_path), audits.saved_audit(spark, folder))
    assert len(kept) == 1 and not kept[0].storageLevel.useMemory  # released when both are written
    outputs = split(kept[0].persist())
    assert all("InMemoryRelation" in o._jdf.queryExecution().withCachedData().toString() for o in outputs)
    kept[0].unpersist()


def test_valid_records_are_parsed_as_values_once(spark, monkeypatch):
    """Texts of all values are made for the records alone, and again only to judge a payload without any."""
    again, wrapped = [], json_records._wrapped

    def watched(value):
        again.append(value)
        # Made up for the test: the second reading, if any row needs it, fails.
        return wrapped(value if len(again) == 1 else F.raise_error(F.lit("parsed again")).cast("string"))

    monkeypatch.setattr(json_records, "_wrapped", watched)
    requests = spark.createDataFrame(
        [(i, p) for i, (p, reason, _) in enumerate(PAYLOADS) if reason in (None, "missing_feature")], "request_id long, payload string"
    )
    records, quarantine = parse_payloads(requests, required=list(PERSON)[:10])
    assert records.count() == 3
    assert [r["missing_features"] for r in quarantine.collect()] == [["age", "purpose"]]
    assert len(again) == 2
