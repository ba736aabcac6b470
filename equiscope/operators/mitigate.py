"""Seeded exact-size splitting and bias mitigation by reweighting or
resampling.

All three depend only on the seed and each row's key, never on row order
or partitioning: rows are ordered by ``xxhash64(seed, key)`` (ties by key).

Skew: a stratum (label) or cell (group, label) may hold a third of all
rows, so nothing here ranks rows in a window partitioned by the stratum
alone. Rows are bucketed by the top bits of their hash, which keeps the
hash order across buckets; bucket counts give each bucket's offset, and only
rows inside one bucket are ranked together.

*Cells* are the (group, label) pairs present; ``n_c`` is a cell's size,
``K`` the number of cells and ``N`` the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 20
BUCKET_ROWS = 1000
DRAW_CHUNK = 1_000_000
DRAWS_PER_COPY = 10_000
BROADCAST_CELLS = 100_000


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def _bucket(h: Column, bits: int = BUCKET_BITS) -> Column:
    """Top ``bits`` of a signed 64-bit hash: order-preserving buckets."""
    return F.shiftright(h, 64 - bits).cast("int")


def holdout_quotas(label_counts: dict, test_size: float) -> dict:
    """Test rows per label: ``ceil(test_size * N)`` in total, each label the
    floor or ceiling of its share, remainders by largest remainder (ties to
    the smaller label)."""
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must be in (0, 1), got {test_size}")
    frac = Fraction(repr(float(test_size)))
    total = sum(label_counts.values())
    want = math.ceil(frac * total)
    exact = {k: frac * n for k, n in label_counts.items()}
    quota = {k: math.floor(v) for k, v in exact.items()}
    left = want - sum(quota.values())
    order = sorted(exact, key=lambda k: (-(exact[k] - quota[k]), str(k)))
    for k in order[:left]:
        quota[k] += 1
    return quota


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def stratified_split(
    df: DataFrame, key: str | Sequence[str], label: str = "label", test_size: float = 0.30,
    seed: int = 42,
) -> DataFrame:
    """Add ``side`` (``train``/``test``) with exact per-label test counts.

    Three passes: rows per label, then per label and bucket (a small table, as
    buckets hold about ``BUCKET_ROWS`` rows), then one narrow projection that
    assigns whole buckets, plus a bounded ranking of the rows of the one boundary
    bucket per label. The size of the buckets doesn't change the sides.
    """
    keys = _keys(key)
    per_label = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    bits = min(BUCKET_BITS, max(1, (sum(per_label.values()) // BUCKET_ROWS).bit_length()))
    tagged = df.withColumn("_h", seeded_hash(seed, *keys)).withColumn("_b", _bucket(F.col("_h"), bits))
    counts = tagged.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    quotas = holdout_quotas(per_label, test_size)
    qmap = F.create_map(*[x for k, q in quotas.items() for x in (F.lit(k), F.lit(q))])
    w = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_n").over(w)).withColumn("_q", qmap[F.col(label)])
    cuts = {
        r[label]: (r["_b"], r["_q"] - (r["_cum"] - r["_n"]))
        for r in cum.filter((F.col("_cum") - F.col("_n") < F.col("_q")) & (F.col("_cum") >= F.col("_q"))).collect()
    }
    # A label with quota 0 has no cut: every bucket is above it.
    lowest = -(1 << (BUCKET_BITS - 1)) - 1
    cut_b = F.lit(lowest)
    need = F.lit(0)
    for k, (b, n) in cuts.items():
        cut_b = F.when(F.col(label) == F.lit(k), F.lit(b)).otherwise(cut_b)
        need = F.when(F.col(label) == F.lit(k), F.lit(n)).otherwise(need)
    marked = tagged.withColumn("_cut", cut_b).withColumn("_need", need)
    whole = marked.filter(F.col("_b") != F.col("_cut")).withColumn(
        "side", F.when(F.col("_b") < F.col("_cut"), F.lit("test")).otherwise(F.lit("train"))
    )
    edge = marked.filter(F.col("_b") == F.col("_cut"))
    rank = F.row_number().over(Window.partitionBy(label).orderBy("_h", *keys))
    edge = edge.withColumn(
        "side", F.when(rank <= F.col("_need"), F.lit("test")).otherwise(F.lit("train"))
    )
    return whole.unionByName(edge).drop("_h", "_b", "_cut", "_need")


def deal_folds(
    df: DataFrame, key: str | Sequence[str], label: str = "label", folds: int = 5, seed: int = 42,
) -> DataFrame:
    """Add ``fold`` (0 to ``folds`` - 1), whose sizes differ by at most one per label.

    The rows of a label are dealt out in hash order. A row's place is its
    place in its bucket plus the rows of all earlier buckets.
    """
    keys = _keys(key)
    tagged = df.withColumn("_h", seeded_hash(seed, *keys)).withColumn("_b", _bucket(F.col("_h")))
    earlier = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n")).select(
        label, "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", *keys))
    dealt = tagged.join(offsets, [label, "_b"]).withColumn("fold", ((F.col("_before") + within) % folds).cast("int"))
    return dealt.select(*df.columns, "fold")


def cell_sizes(df: DataFrame, grp: str = "grp", label: str = "label") -> DataFrame:
    return df.groupBy(grp, label).agg(F.count(F.lit(1)).alias("n_c"))


def _small(cells: DataFrame) -> DataFrame:
    n = cells.limit(BROADCAST_CELLS + 1).count()
    return F.broadcast(cells) if n <= BROADCAST_CELLS else cells


def reweight(df: DataFrame, grp: str = "grp", label: str = "label") -> DataFrame:
    """Add ``weight = (1/n_c) / sum_k(1/n_k) * N`` so every cell carries the
    same total weight, ``N / sum_k(1/n_k)``.

    The weights sum to ``K * N / sum_k(1/n_k)`` (``N`` times the harmonic
    mean of the cell sizes), not to ``N``. The per-cell table is small and
    is broadcast once its size is checked.
    """
    cells = cell_sizes(df, grp, label)
    everything = Window.partitionBy(F.lit(0))
    weights = cells.select(
        grp,
        label,
        (
            (F.lit(1.0) / F.col("n_c"))
            / F.sum(F.lit(1.0) / F.col("n_c")).over(everything)
            * F.sum("n_c").over(everything)
        ).alias("weight"),
    )
    return df.join(_small(weights), [grp, label])


def _ranked(df: DataFrame, rows: int, keys: list[str], grp: str, label: str, seed: int) -> DataFrame:
    """Add each row's ``_rank`` in its cell's hash order, from 0, and the cell's size ``_size``.

    ``rows`` is the number of rows, which sets the number of buckets. The hash is computed
    again after the shuffle instead of being sent along, since it doesn't compress.
    """
    bits = min(BUCKET_BITS, max(1, (rows // BUCKET_ROWS).bit_length()))
    tagged = df.withColumn("_b", _bucket(seeded_hash(seed, *keys), bits))
    bucket_counts = tagged.groupBy(grp, label, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    cell_w = Window.partitionBy(grp, label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_counts.withColumn("_off", F.coalesce(F.sum("_bn").over(cell_w), F.lit(0))).withColumn(
        "_size", F.sum("_bn").over(Window.partitionBy(grp, label))
    )
    within = Window.partitionBy(grp, label, "_b").orderBy("_h", *keys)
    return (
        tagged.join(offsets.select(grp, label, "_b", "_off", "_size"), [grp, label, "_b"])
        .withColumn("_h", seeded_hash(seed, *keys))
        .withColumn("_rank", F.col("_off") + F.row_number().over(within) - 1)
        .drop("_h", "_b", "_off")
    )


def _draws(cells: DataFrame, k: int, m: int, grp: str, label: str, seed: int) -> DataFrame:
    """``m`` draws from each of the ``k`` cells: ``draw`` and the ``_rank`` of the row that it takes.

    They are made in chunks. The number of tasks is given, since Spark would
    choose it by the size of the cell table.
    """
    chunks = max(1, math.ceil(m / DRAW_CHUNK))
    return (
        cells.select(grp, label, "n_c", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))).alias("_chunk"))
        .repartition(math.ceil(k * m / DRAW_CHUNK), grp, label, "_chunk")
        .select(
            grp,
            label,
            "n_c",
            F.explode(
                F.sequence(
                    F.col("_chunk") * DRAW_CHUNK,
                    F.least(F.lit(m), (F.col("_chunk") + 1) * DRAW_CHUNK) - 1,
                )
            ).alias("draw"),
        )
        .withColumn("_rank", F.pmod(seeded_hash(seed, grp, label, "draw"), F.col("n_c")))
    )


def resample(
    df: DataFrame, key: str | Sequence[str], grp: str = "grp", label: str = "label", seed: int = 42,
) -> DataFrame:
    """Draw ``m = max(n_c)`` rows with replacement from every cell, the
    largest too: ``K * m`` rows, each with its ``draw`` number 0..m-1.

    Draw ``d`` of a cell takes the row of rank ``pmod(xxhash64(seed, grp,
    label, d), n_c)`` in the cell's hash order. Ranks come from the
    two-level bucket ranking; draws are generated in chunks spread over
    tasks and matched to rows by an equi-join on (group, label, slot).
    Both sides are shuffled for it: Spark takes the draws for as small as the
    cell table that they are generated from, and would broadcast them all.
    Rows of small cells are drawn very often, so each gets copies that share
    its draws, about ``DRAWS_PER_COPY`` a copy. A slot numbers the copies of
    a cell's rows in the order of their ranks.
    """
    cells = cell_sizes(df, grp, label)
    k, m, n = cells.agg(F.count(F.lit(1)), F.max("n_c"), F.sum("n_c")).first()
    if m is None:
        return df.withColumn("draw", F.lit(None).cast("long")).limit(0)

    def copies(cell_size: Column) -> Column:
        return F.ceil(F.lit(m) / (cell_size * DRAWS_PER_COPY))

    ranked = (
        _ranked(df, n, _keys(key), grp, label, seed)
        .withColumn("_copies", copies(F.col("_size")))
        .withColumn("_slot", F.explode(F.sequence(F.expr("_rank * _copies"), F.expr("(_rank + 1) * _copies - 1"))))
        .drop("_rank", "_size", "_copies")
    )
    draws = (
        _draws(cells, k, m, grp, label, seed)
        .withColumn("_copies", copies(F.col("n_c")))
        .withColumn("_slot", F.expr("_rank * _copies + draw % _copies"))
        .drop("_rank", "n_c", "_copies")
    )
    return draws.join(ranked.hint("merge"), [grp, label, "_slot"]).drop("_slot")


def resample_counts(
    df: DataFrame, key: str | Sequence[str], grp: str = "grp", label: str = "label", seed: int = 42,
) -> DataFrame:
    """The draws of :func:`resample` as one row per row drawn, with the number of its draws in ``_times``.

    A model fitted with these as weights is that of the drawn rows, but no more
    rows are joined, written and read than there are in ``df``.
    """
    cells = cell_sizes(df, grp, label)
    k, m, n = cells.agg(F.count(F.lit(1)), F.max("n_c"), F.sum("n_c")).first()
    if m is None:
        return df.withColumn("_times", F.lit(None).cast("long")).limit(0)
    times = _draws(cells, k, m, grp, label, seed).groupBy(grp, label, "_rank").agg(F.count(F.lit(1)).alias("_times"))
    ranked = _ranked(df, n, _keys(key), grp, label, seed).drop("_size")
    return times.join(ranked.hint("merge"), [grp, label, "_rank"]).drop("_rank")


def each_draw(counted: DataFrame) -> DataFrame:
    """Every row of :func:`resample_counts` as often as it was drawn, without a shuffle."""
    return counted.withColumn("_times", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_times")))).drop("_times")
