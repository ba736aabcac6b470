"""CSV round trip, JSON payload parsing, and streaming results equal to
their batch definitions (also after a restart from the checkpoint)."""

from __future__ import annotations

from pyspark.sql import functions as F

from equiscope.functions.workspace import job_dir
from equiscope.plans import loans, scoring
from equiscope.plans.common import current
from equiscope.sources.csv_io import read_csv, write_csv
from equiscope.sources.json_records import parse_payloads
from equiscope.sources.tables import LOAN_APPLICATIONS
from equiscope.streaming import jobs
from tests.compare import assert_same_rows


def _same(a, b):
    """Equal as multisets, NaN equal to NaN."""
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_is_lossless(spark, sf_dir):
    back = scoring.scan_csv_export(spark, sf_dir)
    _same(back, current(spark, sf_dir))


def test_csv_round_trip_of_odd_text(spark, tmp_path):
    # Made-up rows for the test: quotes, commas, tabs, newlines, empty vs NULL, NaN.
    rows = [
        (1, 'say "hi", ok', float("nan")),
        (2, "", 1.5),
        (3, None, None),
        (4, "line one\nline two\r\n\ttabbed ü 字", -0.0),
        (5, "  padded  ", 2.0),
    ]
    df = spark.createDataFrame(rows, "id bigint, text string, x double")
    path = str(tmp_path / "odd")
    write_csv(df, path)
    _same(read_csv(spark, path, df.schema), df)


def test_json_payloads_parse_and_quarantine(spark):
    # Made-up scoring payloads for the test.
    reqs = spark.createDataFrame(
        [
            (1, ' {"age": 30, "income": "1200.5", "credit_score": null, "extra": 1} '),
            (2, '[{"age": 41}, {"age": 42, "purpose": "boat"}]'),
            (3, '{"age": 30'),
            (4, "42"),
            (5, "[1, 2]"),
            (6, "[]"),
        ],
        "request_id bigint, payload string",
    )
    records, quarantine = parse_payloads(reqs)
    got = {(r["request_id"], r["record_index"]): r for r in records.collect()}
    assert set(got) == {(1, 0), (2, 0), (2, 1)}
    assert got[(1, 0)]["income"] == 1200.5 and got[(1, 0)]["credit_score"] is None
    assert got[(2, 1)]["purpose"] == "boat" and got[(2, 0)]["age"] == 41
    assert {r["request_id"] for r in quarantine.collect()} == {3, 4, 5}
    _, strict = parse_payloads(reqs, required=["age", "credit_score"])
    assert {r["request_id"] for r in strict.collect()} == {2, 3, 4, 5}


def test_stream_upsert_equals_current_state(spark, sf_dir):
    _same(jobs.run_current_upsert(spark, sf_dir), current(spark, sf_dir))


def test_current_applications_written_and_read(spark, sf_dir):
    got = loans.current_applications(spark, sf_dir)
    assert got.columns == [f.name for f in LOAN_APPLICATIONS.fields]
    assert got.count() == got.select("application_id").distinct().count()
    assert job_dir(spark, "x").endswith("/equiscope/x")
    assert got.filter(F.col("revision").isNull()).count() == 0
