"""Structured Streaming jobs: live fairness monitoring of arriving scores,
an upserted current-state table of loan applications, and scoring of
arriving JSON requests with a saved model bundle.

Every job reads its table as a file stream, keeps its progress in a
checkpoint under the shared folder, and writes through
:func:`equiscope.streaming.sink.batch_writer`, so a stop and a restart from
the checkpoint neither loses nor double-counts a row, whatever the
micro-batch boundaries. ``run_*`` functions process everything available
(``availableNow``) and return the committed result.

State notes: de-duplicating re-delivered score rows keeps one key per
(application, model version) in the state store, with no watermark, because
a copy may arrive months late; on a large cluster use the RocksDB state
store provider. The aggregation state itself is small (per version, day and
group).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equiscope.functions.columns import apply_threshold, as_text, is_missing_number, utc_date
from equiscope.functions.workspace import job_dir, join_path
from equiscope.operators import metrics as M
from equiscope.operators.current import latest_by_key
from equiscope.operators.scoring import score_with_bundle
from equiscope.plans.audits import saved_audit
from equiscope.plans.common import current
from equiscope.sources.bundle import load_bundle
from equiscope.sources.json_records import QUARANTINE, parsed_payloads, split_parsed
from equiscope.sources.tables import LOAN_APPLICATIONS, MODEL_SCORES, SCORE_REQUESTS, conform, table_path
from equiscope.sources.versioned import commits, working_copy, write_version
from equiscope.streaming.sink import batch_writer, committed_paths, latest_batch, read_batches

# Changes are merged into the table of current applications when they reach this share of it.
MERGE_SHARE = 0.5

CONFUSION = T.StructType(
    [T.StructField("model_version", T.StringType()), T.StructField("grp", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("tn", "fp", "fn", "tp")]
)
DAILY = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("dp_gap", T.DoubleType()),
        T.StructField("tpr_gap", T.DoubleType()),
        T.StructField("fpr_gap", T.DoubleType()),
    ]
)
PREDICTIONS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("record_index", T.IntegerType()),
        T.StructField("predicted_binary", T.IntegerType()),
        T.StructField("predicted_label", T.StringType()),
        T.StructField("positive_probability", T.DoubleType()),
    ]
)
QUARANTINED = f"request_id long, {QUARANTINE}"


def stream_dir(spark: SparkSession, base_dir: str, name: str) -> str:
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return job_dir(spark, "streams", tag, name)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(p).isDirectory())


def read_stream(spark: SparkSession, base_dir: str, name: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """A table as a file stream: its folder, or, for a table stored as one
    file, the parent folder filtered to that file's name.

    A stream fills declared columns that its files lack with NULL, so the files
    that are there are checked first.
    """
    conform(spark.read.parquet(table_path(base_dir, name)), schema, name)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(base_dir, name)
    if not _is_dir(spark, path):
        reader = reader.option("pathGlobFilter", path.rsplit("/", 1)[-1])
        path = path.rsplit("/", 1)[0]
    return conform(reader.parquet(path), schema, name)


def _run(stream: DataFrame, checkpoint: str, writer, mode: str = "append") -> None:
    q = (
        stream.writeStream.outputMode(mode).foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def scored_stream(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Arriving score rows, re-deliveries dropped, looked up in the current
    applications (a stream-static join on the application id).

    The applications are reduced to their current state once, not in each micro-batch.
    """
    scores = read_stream(spark, base_dir, "model_scores", MODEL_SCORES)
    scores = scores.dropDuplicates(["application_id", "model_version"]).filter(~is_missing_number("score"))
    apps = current(spark, base_dir, ["application_id", "loan_approved", "gender"]).filter(
        F.col("loan_approved").isNotNull() & F.col("gender").isNotNull()
    )
    joined = scores.join(working_copy(apps, "current-outcomes"), "application_id")
    return joined.select(
        "model_version",
        "scored_at",
        as_text("gender").alias("grp"),
        F.col("loan_approved").cast("int").alias("label"),
        apply_threshold("score", threshold).alias("decision"),
    )


def run_group_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running confusion counts per model version and group."""
    base = stream_dir(spark, base_dir, "group_confusion")
    counts = M.confusion(scored_stream(spark, base_dir), ["model_version"])
    writer = batch_writer(join_path(base, "out"), lambda df, _: {"confusion": df})
    _run(counts, join_path(base, "checkpoint"), writer, "complete")
    return latest_batch(spark, join_path(base, "out"), "confusion", CONFUSION)


def _daily_gaps(counts: DataFrame) -> DataFrame:
    return M.summarize(counts, ["day", "model_version"]).select(
        "day", "model_version", "rows", "dp_gap", "tpr_gap", "fpr_gap"
    )


def run_daily_fairness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily gaps per model version; late scores update their own day."""
    base = stream_dir(spark, base_dir, "daily_fairness")
    rows = scored_stream(spark, base_dir).withColumn("day", utc_date("scored_at"))
    counts = M.confusion(rows, ["day", "model_version"])
    writer = batch_writer(join_path(base, "out"), lambda df, _: {"daily": _daily_gaps(df)})
    _run(counts, join_path(base, "checkpoint"), writer, "complete")
    return latest_batch(spark, join_path(base, "out"), "daily", DAILY)


def current_state(spark: SparkSession, out: str) -> DataFrame:
    """The merged table under ``out`` with all changes that came after it."""
    merged = commits(spark, join_path(out, "merged"))
    changes = read_batches(
        spark, join_path(out, "changes"), "rows", LOAN_APPLICATIONS, after=merged[-1]["info"]["through"] if merged else -1
    )
    if not merged:
        return latest_by_key(changes, "application_id", "revision")
    table = spark.read.schema(LOAN_APPLICATIONS).parquet(merged[-1]["path"])
    return latest_by_key(table.unionByName(changes), "application_id", "revision")


def merge_changes(spark: SparkSession, out: str, share: float = MERGE_SHARE) -> None:
    """Write a new merged table once the changes since the last one reach ``share`` of its rows.

    Each row so is rewritten a bounded number of times on average, however long the stream runs.
    """
    last = commits(spark, join_path(out, "merged"))
    through = last[-1]["info"]["through"] if last else -1
    batches = committed_paths(spark, join_path(out, "changes"))
    pending = read_batches(spark, join_path(out, "changes"), "rows", LOAN_APPLICATIONS, after=through).count()
    held = spark.read.parquet(last[-1]["path"]).count() if last else 0
    if pending and pending >= share * held:
        write_version(current_state(spark, out), join_path(out, "merged"), info={"through": max(batches)})


def run_current_upsert(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """Merge arriving application revisions into a current-state table.

    A micro-batch is reduced to its highest revision per application and committed as
    changes, so its work depends on its own rows alone. Readers see changes at once; from time to
    time they are merged into the table (a revision never replaces a higher one, and a
    re-delivery changes nothing).
    """
    base = stream_dir(spark, base_dir, "application_changes")
    out = join_path(base, "out")
    cols = [f.name for f in LOAN_APPLICATIONS.fields]

    def reduced(batch: DataFrame, _batch_id: int) -> dict[str, DataFrame]:
        return {"rows": latest_by_key(batch.select(*cols), "application_id", "revision")}

    stream = read_stream(spark, base_dir, "loan_applications", LOAN_APPLICATIONS, max_files)
    _run(stream, join_path(base, "checkpoint"), batch_writer(join_path(out, "changes"), reduced))
    merge_changes(spark, out)
    return current_state(spark, out)


def run_score_requests(spark: SparkSession, base_dir: str, bundle: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Score arriving JSON requests with a saved model bundle, exactly once.

    ``bundle`` is the bundle's folder; the job fails if its model or metadata
    is missing. By default it is that of the loan audit of the present tables.
    """
    out = join_path(stream_dir(spark, base_dir, "score_requests"), "out")
    model, meta = load_bundle(spark, bundle or saved_audit(spark, base_dir))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Kept while both outputs are written, so that payloads are parsed once.
        parsed = parsed_payloads(batch, required=meta["feature_columns"])

        def outputs(_batch: DataFrame, _batch_id: int) -> dict[str, DataFrame]:
            records, quarantine = split_parsed(parsed.persist())
            scored = score_with_bundle(model, meta, records, ["request_id", "record_index"])
            return {"predictions": scored, "quarantine": quarantine}

        try:
            batch_writer(out, outputs)(batch, batch_id)
        finally:
            parsed.unpersist()

    stream = read_stream(spark, base_dir, "score_requests", SCORE_REQUESTS, max_files)
    _run(stream, join_path(stream_dir(spark, base_dir, "score_requests"), "checkpoint"), write)
    return read_batches(spark, out, "predictions", PREDICTIONS)


def quarantined_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The requests that :func:`run_score_requests` has put in quarantine so far."""
    return read_batches(spark, join_path(stream_dir(spark, base_dir, "score_requests"), "out"), "quarantine", QUARANTINED)
