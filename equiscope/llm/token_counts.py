"""Token counts of documents, kept in a cache by content and tokenizer.

Counting is the dear step, and corpora repeat themselves from one delivery
to the next. The cache is a Parquet folder of (content digest, tokenizer
digest, count). A run looks its texts up there, encodes one copy of each text
that is missing, appends those counts and joins them back to the documents.

A null text counts as an empty one (0 tokens). Repeated rows and copies each
keep their row. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope.llm.bpe import byte_bpe, read_json
from equiscope.llm.shared import documents, new_folder, slices, texts

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"
TOKEN_LIMIT = 512


def cached_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """The counts that the cache holds for one tokenizer version."""
    try:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], CACHE_SCHEMA)
    # Two runs at once may both have stored a text.
    own = rows.where(F.col("tokenizer") == tokenizer)
    return own.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of each document.

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library,
    ``cache`` a folder that all executors reach; it need not exist yet.
    """
    spark = docs.sparkSession
    source = read_json(tokenizer_file)
    version = hashlib.sha256(source.encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(source)
        for batch in slices(batches):
            counts = pa.array([bpe.count(t) for t in texts(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("content"), counts], ["content", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("content"))
    missing = (
        keyed.groupBy("content")
        .agg(F.first("text").alias("text"))
        .join(cached_counts(spark, cache, version), "content", "left_anti")
    )
    (
        missing.select("content", "text")
        .mapInArrow(encode, "content binary, n_tokens long")
        .select("content", F.lit(version).alias("tokenizer"), "n_tokens")
        .write.mode("append")
        .parquet(cache)
    )
    return keyed.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes")).join(
        cached_counts(spark, cache, version), "content"
    ).select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, base_dir: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit.

    Without ``cache`` the run starts a new one.
    """
    counted = count_tokens(
        documents(spark, base_dir),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        cache or new_folder(spark, "token-counts"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
