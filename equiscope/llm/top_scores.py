"""Exact best matches of query vectors by selection on score histograms.

Every query is scored against every vector. The score of a query's k-th best
match is found by refining histograms: the range of scores is split into equal
bins, the counts of all blocks are added up, and the bin that holds the k-th
value becomes the next range, until it is a single value. Then only scores that
reach it are kept, and ties go to the smaller id.

Components x count as floor(1024 x). Vectors that are null or hold null or
non-finite components take no part. A score that exceeds a bigint fails the job.
Only vectors of the same length are compared. Rows that share the query's
id count as its own. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscope.llm.shared import saved
from equiscope.sources.tables import table_path

SCALE = 1024
BIN_BITS = 12
BLOCK_ROWS = 2048
SALTS = 64
#: Squared length up to which two vectors' score surely fits a bigint.
LONG = 2.0**62
BLOCK = "size int, ids array<long>, parts binary, norm double"
BLOCK_ARROW = pa.schema(
    [("size", pa.int32()), ("ids", pa.list_(pa.int64())), ("parts", pa.binary()), ("norm", pa.float64())]
)


def _whole(parts: np.ndarray) -> np.ndarray:
    """Components as whole numbers, of any size if a bigint can't hold them."""
    with np.errstate(over="ignore"):
        scaled = np.floor(SCALE * parts)
    if np.abs(scaled).max(initial=0) < 2.0**63:
        return scaled.astype(np.int64)
    exact = [SCALE * int(x) if abs(x) >= 2.0**53 else int(y) for x, y in zip(parts.flat, scaled.flat)]
    return np.array(exact, object).reshape(parts.shape)


def _integer_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Very long vectors lie apart, so that others needn't be scored with numbers of any size.
        groups: dict[tuple[int, bool], list[tuple[int, np.ndarray, float]]] = {}
        for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("vector").to_pylist()):
            parts = np.array(vector, np.float64)
            with np.errstate(over="ignore"):
                whole = np.floor(SCALE * parts)
                square = float(whole @ whole)
            groups.setdefault((len(vector), square < LONG), []).append((vec_id, parts, square))
        for (size, _), rows in groups.items():
            rows.sort(key=lambda row: row[0])
            for i in range(0, len(rows), BLOCK_ROWS):
                ids, parts, squares = zip(*rows[i : i + BLOCK_ROWS])
                yield pa.RecordBatch.from_pylist(
                    [{"size": size, "ids": ids, "parts": np.stack(parts).tobytes(), "norm": max(squares) ** 0.5}],
                    BLOCK_ARROW,
                )


def integer_blocks(vectors: DataFrame) -> DataFrame:
    """Vectors of (vec_id, vector) in blocks of integer components."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"))
        .where(F.col("vector").isNotNull() & finite)
        .mapInArrow(_integer_blocks, BLOCK)
    )


def _scores(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of queries and candidates, and their scores; a query's own rows score the minimum."""
    ids, queries = np.array(row["ids"], np.int64), np.array(row["query_ids"], np.int64)
    left = _whole(np.frombuffer(row["query_parts"]).reshape(len(queries), row["size"]))
    right = _whole(np.frombuffer(row["parts"]).reshape(len(ids), row["size"]))
    most = row["size"] * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
    if most < 1 << 53:
        scores = (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    elif most < 1 << 63:
        scores = left @ right.T
    else:
        exact = left.astype(object) @ right.astype(object).T
        exact[queries[:, None] == ids[None, :]] = 0
        if np.abs(exact).max(initial=0) >= 1 << 63:
            raise OverflowError("the score of two vectors exceeds a bigint")
        scores = exact.astype(np.int64)
    scores[queries[:, None] == ids[None, :]] = np.iinfo(np.int64).min
    return queries, ids, scores


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _histogram(shift: int, n_bins: int):
    """Counts per query and bin of its range, from the top until they reach what is needed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            queries, _, scores = _scores(row)
            out = []
            for query, low, need, own in zip(queries.tolist(), row["low"], row["need"], scores):
                # Unsigned, since scores can be further apart than a bigint reaches.
                inside = own[(own >= low) & (own > np.iinfo(np.int64).min)].view(np.uint64) - np.int64(low).view(np.uint64)
                inside = (inside >> np.uint64(shift)).astype(np.int64)
                bins, counts = np.unique(inside[inside < n_bins], return_counts=True)
                kept = np.cumsum(counts[::-1])[::-1] - counts < need
                out.append((np.full(kept.sum(), query), bins[kept], counts[kept]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)], ["query_id", "bin", "count"]
            )

    return count


def _reaching(k: int):
    """Each query's scores in a block that reach its k-th value, of ties those with the smallest ids."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            queries, ids, scores = _scores(row)
            out = []
            for query, low, own in zip(queries.tolist(), row["low"], scores):
                at = np.flatnonzero((own >= low) & (own > np.iinfo(np.int64).min))
                at = at[np.lexsort((ids[at], -own[at]))[:k]]
                out.append((np.full(len(at), query), ids[at], own[at]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)], ["query_id", "vec_id", "score"]
            )

    return keep


def top_matches(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each of ``queries`` (both vec_id, vector).

    Returns query_id, rank from 1, vec_id and score.
    """
    blocks = saved(integer_blocks(vectors), "vector-blocks")
    one_each = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = saved(integer_blocks(one_each), "query-blocks").withColumn("query_block", F.xxhash64("ids"))
    longest = blocks.agg(F.max("norm")).first()[0] or 0.0
    longest_query = asked.agg(F.max("norm")).first()[0] or 0.0
    # Scores lie in [-2**bits, 2**bits).
    bits = int(min(longest * longest_query, LONG) + 1).bit_length()
    state = asked.select("query_block", F.explode("ids").alias("query_id")).select(
        "query_block", "query_id", F.lit(-(1 << bits)).alias("low"), F.lit(k).cast("long").alias("need")
    )

    def paired(state: DataFrame) -> DataFrame:
        """Every block of vectors beside every block of queries, the latter with its ranges."""
        ranges = state.groupBy("query_block").agg(
            F.sort_array(F.collect_list(F.struct("query_id", "low", "need"))).alias("own")
        )
        ready = asked.join(ranges, "query_block").select(
            "size",
            F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"),
            F.col("ids").alias("query_ids"),
            F.col("parts").alias("query_parts"),
            F.col("own.low").alias("low"),
            F.col("own.need").alias("need"),
        )
        salted = blocks.withColumn("salt", F.pmod(F.xxhash64("ids"), F.lit(SALTS)).cast("int"))
        return salted.join(ready, ["size", "salt"]).drop("salt", "norm")

    shift = bits + 1
    while shift > 0:
        width, shift = shift, max(0, shift - BIN_BITS)
        counts = paired(state).mapInArrow(
            _histogram(shift, 1 << (width - shift)), "query_id long, bin long, count long"
        )
        bins = counts.groupBy("query_id", "bin").agg(F.sum("count").alias("count"))
        above = F.sum("count").over(Window.partitionBy("query_id").orderBy(F.desc("bin"))) - F.col("count")
        found = (
            state.join(bins.withColumn("above", above), "query_id", "left")
            .where(F.col("above").isNull() | (F.col("above") < F.col("need")))
            .groupBy("query_block", "query_id", "low", "need")
            .agg(F.min_by(F.struct("bin", "count", "above"), "bin").alias("last"))
        )
        # A query with fewer matches than it needs keeps them all.
        enough = F.col("last.above") + F.col("last.count") >= F.col("need")
        # The way up from the lowest bigint can be more than a bigint.
        start = F.expr(f"cast(low + cast(last.bin AS decimal(5, 0)) * {1 << shift}BD AS bigint)")
        state = saved(
            found.select(
                "query_block",
                "query_id",
                F.when(enough, start).otherwise(F.col("low")).alias("low"),
                F.when(enough, F.col("need") - F.col("last.above")).otherwise(F.col("need")).alias("need"),
            ),
            "score-ranges",
        )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        paired(state)
        .mapInArrow(_reaching(k), "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 best matches among all embeddings of every hundredth one."""
    rows = spark.read.parquet(table_path(base_dir, "embeddings")).select(
        "vec_id", F.col("embedding").alias("vector")
    )
    return top_matches(rows, rows.where(F.col("vec_id") % 100 == 0), 10)
