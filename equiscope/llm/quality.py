"""Quality rules: fixed rules on a text's shape, and how well its wording fits trusted texts.

Texts are broken into words and runs of punctuation. Single tokens and pairs of
neighbours are hashed to buckets, and two multinomials are counted over them: one
over the whole corpus, one over documents that reviewers have marked as good. A
document's score is the mean log-likelihood ratio of its n-grams between the two,
so length doesn't matter, and it is kept when the score reaches a fixed bound.

The corpus counts cover every document. The trusted side uses at most
``TRUSTED_ROWS`` marked documents, chosen by a hash of their ids.

Null and empty texts have no words, score 0 and fail the base rules. Without any
trusted document every score is 0. An empty table gives no rows.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope.llm.shared import (
    SMALL_SLICE,
    SPACES,
    byte_texts,
    documents,
    mixed,
    slices,
    text_slices,
)
from equiscope.sources.tables import table_path

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
TRUSTED_ROWS = 50_000
LEAST_SCORE = -0.2
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
TOKENS = re.compile(rb"[0-9a-z\x80-\xff]+|[^\s0-9a-z\x80-\xff]+")
RULES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, score double, kept boolean"
)


def ngram_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all tokens and neighbouring pairs of some texts, and the text that each is from."""
    tokens = [TOKENS.findall(t.lower()) for t in texts]
    sizes = np.array([len(t) for t in tokens])
    owner = np.repeat(np.arange(len(texts)), sizes)
    single = np.fromiter(map(zlib.crc32, chain.from_iterable(tokens)), np.uint64, len(owner))
    pairs = (mixed(single[:-1]) + single[1:])[owner[:-1] == owner[1:]]
    hashes = mixed(np.concatenate([single, pairs])) >> np.uint64(64 - BUCKET_BITS)
    return hashes.astype(np.int64), np.concatenate([owner, owner[1:][owner[:-1] == owner[1:]]])


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """How many words lie in windows of ``size`` words that occur more than once."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = reached = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + size - max(i, reached)
            reached = i + size
    return covered


def shape(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, duplicate lines and words in repeated windows."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text.translate(None, SPACES).decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def bucket_counts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Per bucket: n-grams in all of ``docs`` and in those whose doc_id is in ``trusted``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in slices(batches, limit=SMALL_SLICE):
            buckets, owner = ngram_buckets(byte_texts(batch))
            marked = np.array(batch.column("marked").to_pylist(), bool)
            raw += np.bincount(buckets, minlength=BUCKETS)
            good += np.bincount(buckets[marked[owner]], minlength=BUCKETS)
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(raw[used]), pa.array(good[used])], ["bucket", "raw", "good"]
        )

    marks = trusted.select("doc_id").distinct().withColumn("marked", F.lit(True))
    flagged = docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id", "left")
    return (
        flagged.select("text", F.coalesce("marked", F.lit(False)).alias("marked"))
        .mapInArrow(count, "bucket long, raw long, good long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("good").alias("good"))
    )


def log_ratios(docs: DataFrame, labels: DataFrame, most: int = TRUSTED_ROWS) -> np.ndarray:
    """Log-likelihood ratio of each bucket, trusted against all; 0 where nothing is known."""
    good = labels.where("quality = 1").select("doc_id").distinct()
    trusted = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    raw, marked = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for row in bucket_counts(docs, trusted).collect():
        raw[row["bucket"]], marked[row["bucket"]] = row["raw"], row["good"]
    background = (raw + 1) / (raw.sum() + BUCKETS)
    # The corpus itself is the prior of the trusted side, with the weight of one n-gram a bucket.
    target = (marked + BUCKETS * background) / (marked.sum() + BUCKETS)
    return np.log(target / background)


def quality_rules(ratios: np.ndarray, least_score: float = LEAST_SCORE):
    """A column function: from a text column to a struct of ``RULES``."""

    def judge(column: pa.Array) -> pa.Array:
        rows = []
        for texts in text_slices(column):
            buckets, owner = ngram_buckets(texts)
            totals = np.bincount(owner, ratios[buckets], len(texts))
            scores = totals / np.maximum(1, np.bincount(owner, minlength=len(texts)))
            for text, score in zip(texts, scores.tolist()):
                n_words, *rest, repeated = shape(text)
                failed = n_words < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * n_words
                rows.append((n_words, *rest, repeated, failed, score, not failed and score >= least_score))
        kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
        names = [field.split()[0] for field in RULES.split(", ")]
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    judge.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(judge, RULES)


def rules_for(docs: DataFrame, labels: DataFrame, text: str | Column = "text") -> Column:
    """The rules as a column over ``docs``, with ratios counted from it and its ``labels``."""
    return quality_rules(log_ratios(docs, labels))(text)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the rules find in every document, and whether it is kept."""
    docs = documents(spark, base_dir)
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    return docs.select("doc_id", rules_for(docs, labels).alias("rules")).select("doc_id", "rules.*")
