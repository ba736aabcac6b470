"""What the corpus operators share: saved steps and bounded Arrow slices."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64_intdigest

from equiscope.functions.workspace import job_dir
from equiscope.sources.tables import table_path

SLICE_BYTES = 4 << 20
SMALL_SLICE = 1 << 20
SPACES = b" \t\n\r\x0b\x0c"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the session's shared folder that no other run uses."""
    return job_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again.

    Later steps then start from files that outlive any executor.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "documents"))


def partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about ``limit`` bytes of ``column``, or single longer rows."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)
        # Workers outlive their tasks and would keep what Arrow has cached.
        pa.default_memory_pool().release_unused()


def byte_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """UTF-8 bytes of a text column, null as empty."""
    return [b or b"" for b in batch.column(column).cast(pa.binary()).to_pylist()]


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """A text column as Python strings, null as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of unsigned 64-bit values (the splitmix64 finalizer)."""
    z = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = SMALL_SLICE) -> Iterator[list[bytes]]:
    """The UTF-8 texts of a column, null as empty, in lists of about ``limit`` bytes."""
    for batch in slices(iter([pa.RecordBatch.from_arrays([column], ["text"])]), limit=limit):
        yield byte_texts(batch)


def split_words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The words between ASCII white space of all texts, and where each text's words begin.

    The second result has one entry more than there are texts.
    """
    words = [t.split() for t in texts]
    return list(chain.from_iterable(words)), np.cumsum([0, *map(len, words)])


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive word hashes."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count]
    return mixed(total)
