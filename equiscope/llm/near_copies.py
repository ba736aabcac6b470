"""Near copies, their links and groups: an exact Jaccard join on word shingles.

Two documents link when their shingle sets overlap by at least a given percentage
of their union. The join works in three steps. It finds every link inside a block,
but writes only each document's number of links, not the pairs.

1. Documents get band keys from min-hashes of their sets. Documents that share a
   key are joined to blocks. A pair at 85 % shares none of the keys with a
   probability of about 1e-9, and at 80 % of about 5e-6.
2. Inside a block, one document of each distinct set searches an inverted index of
   the other sets for those with the required overlap (DivideSkip): the short
   lists of its shingles are merged, and what occurs there often enough is looked
   up in the long lists by binary search. A large block is dealt to tasks in pairs
   of shards, so each task holds a bounded number of shingles. A link counts once
   for each document that has the set at its other end.
3. The links are joined to groups.

A document with fewer words than a shingle has one shingle, its whole text. Null and
wordless texts have no shingles and link with nothing. Repeated rows keep their row.
An empty table gives no rows.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope.llm.components import connected_components
from equiscope.llm.shared import (
    byte_texts,
    documents,
    mixed,
    partitions,
    saved,
    slices,
    split_words,
    window_hashes,
    word_hashes,
)

BANDS, BAND_ROWS = 64, 8
SHARD_SHINGLES = 250_000
_FACTORS = (mixed(np.arange(BANDS * BAND_ROWS)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, with A-Z in lower case."""
    words, starts = split_words([t.lower() for t in texts])
    hashes = word_hashes(words)
    windows = window_hashes(hashes, size)
    sets = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        own = windows[a : b - size + 1] if b - a >= size else window_hashes(hashes[a:b], b - a)[: b > a]
        sets.append(np.unique(own))
    return sets


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band of min-hashes."""
    low = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 256):
        np.minimum(low, (short[i : i + 256, None] * _FACTORS).min(axis=0), out=low)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in low.reshape(BANDS, BAND_ROWS).T:
        keys = mixed(keys ^ column)
    return keys


def digest(shingles: np.ndarray) -> bytes:
    """128 bits that stand for a set."""
    return np.array([shingles.sum(), mixed(shingles).sum()], np.uint64).tobytes()


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per document: the size and a digest of its shingle set, and its band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(byte_texts(batch), size)
            keys = [band_keys(s).tobytes() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(map(digest, sets), pa.binary()), pa.array(keys, pa.binary())],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, bands binary"
    )


def _hubs(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys and documents, and for each row the smallest document with its key."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    return keys, docs, docs[np.flatnonzero(first)][np.cumsum(first) - 1]


def _links(docs: np.ndarray, hubs: np.ndarray) -> np.ndarray:
    return np.unique(np.stack([docs, hubs], axis=1)[docs != hubs], axis=0).astype("<i8")


def shared_keys(signed: DataFrame) -> DataFrame:
    """Edges (a, b) from documents to the smallest one that shares a band key.

    Each task first joins the documents that it holds and passes on one of them per
    key, so a key that many documents share stays small.
    """
    parts = partitions(signed.sparkSession)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.frombuffer(b"".join(batch.column("bands").to_pylist()), np.uint64)
            keys, docs, hubs = _hubs(own, np.repeat(batch.column("doc_id").to_numpy(), BANDS))
            links = _links(docs, hubs)
            kept = docs == hubs
            keys, docs = keys[kept], docs[kept]
            bounds = np.searchsorted(keys, [(p << 64) // parts for p in range(1, parts)])
            blobs = [
                (p, k.tobytes(), d.tobytes())
                for p, (k, d) in enumerate(zip(np.split(keys, bounds), np.split(docs, bounds)))
                if len(k)
            ]
            blobs.append((int(mixed(docs[:1])[0] % np.uint64(parts)) if len(docs) else 0, None, links.tobytes()))
            part, key, doc = zip(*blobs)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array(key, pa.binary()), pa.array(doc, pa.binary())],
                ["part", "keys", "docs"],
            )

    def join(table: pa.Table) -> pa.Table:
        rows = list(zip(table.column("keys").to_pylist(), table.column("docs").to_pylist()))
        keys = np.frombuffer(b"".join(k for k, _ in rows if k is not None), np.uint64)
        docs = np.frombuffer(b"".join(d for k, d in rows if k is not None), np.int64)
        made = np.frombuffer(b"".join(d for k, d in rows if k is None), "<i8").reshape(-1, 2)
        edges = np.concatenate([made, _links(*_hubs(keys, docs)[1:])])
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    dealt = signed.where("bands is not null").select("doc_id", "bands")
    return (
        dealt.mapInArrow(deal, "part int, keys binary, docs binary")
        .groupBy("part")
        .applyInArrow(join, "a long, b long")
    )


def needed_overlap(a: int, b: int, percent: int) -> int:
    """Fewest common members with which sets of these sizes reach ``percent``."""
    return -(-percent * (a + b) // (100 + percent))


def linked(
    sets: list[np.ndarray], percent: int, others: list[np.ndarray] | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of all pairs that reach ``percent``, as one of ``sets`` and its partners.

    Partners come from ``others``, or else from ``sets`` itself, where each pair is
    found once.
    """
    indexed = sets if others is None else others
    order = np.argsort([len(s) for s in indexed], kind="stable")
    place = np.argsort(order).tolist()
    sizes = np.array([len(indexed[i]) for i in order])
    by_size = sizes.tolist()
    members = np.concatenate([indexed[i] for i in order])
    by_member = np.argsort(members, kind="stable")
    postings, starts = np.unique(members[by_member], return_index=True)
    holders = np.repeat(np.arange(len(order)), sizes)[by_member]
    lists, starts = holders.tolist(), [*starts.tolist(), len(members)]
    for query, own_set in enumerate(sets):
        size = len(own_set)
        smallest = -(-percent * size // 100)
        first = bisect_left(by_size, smallest)
        last = place[query] if others is None else bisect_right(by_size, 100 * size // percent)
        least = needed_overlap(size, smallest, percent)
        found = np.searchsorted(postings, own_set)
        found = found[postings[np.minimum(found, len(postings) - 1)] == own_set]
        own = []
        for p in found.tolist():
            a = bisect_left(lists, first, starts[p], starts[p + 1])
            b = bisect_left(lists, last, a, starts[p + 1])
            if b > a:
                own.append((a, b))
        if len(own) < least:
            continue
        own.sort(key=lambda ab: ab[1] - ab[0])
        # Setting the longest lists aside saves merging them, but each candidate must be looked up there.
        aside = min(least - 1, int(least / (0.01 * np.log2(own[-1][1] - own[-1][0] + 1) + 1)))
        short, long = own[: len(own) - aside], own[len(own) - aside :]
        candidates, counts = np.unique(np.concatenate([holders[a:b] for a, b in short]), return_counts=True)
        needs = needed_overlap(size, sizes[candidates], percent)
        for left, (a, b) in zip(range(len(long), 0, -1), long):
            able = counts + left >= needs
            candidates, counts, needs = candidates[able], counts[able], needs[able]
            if not len(candidates):
                break
            at = np.minimum(np.searchsorted(holders[a:b], candidates), b - a - 1)
            counts = counts + (holders[a:b][at] == candidates)
        partners = order[candidates[counts >= needs]]
        if len(partners):
            yield query, partners


def link_counts(
    sets: list[np.ndarray], copies: np.ndarray, percent: int, split: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Per set: the documents that it links with, and the first set that its links lead to.

    ``copies`` has the number of documents of each set. With ``split``, only links
    between the sets before and from that position count.
    """
    counts, hubs = np.zeros(len(sets), np.int64), np.arange(len(sets))
    pairs = linked(sets, percent) if split is None else linked(sets[:split], percent, sets[split:])
    for one, partners in pairs:
        partners = partners + (split or 0)
        counts[one] += copies[partners].sum()
        counts[partners] += copies[one]
        joined = np.unique(hubs[np.append(partners, one)])
        if len(joined) > 1:
            hubs[np.isin(hubs, joined)] = joined[0]
    return counts, hubs


def verified_links(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the sets of a block, without the pairs.

    ``classes`` has doc_id, digest, copies, block and shards of each set. A set that
    has links gets one row per task that finds some: its doc_id and digest, n_links,
    and as hub the doc_id of a set that these links lead to.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = shingle_sets(byte_texts(batch), size)
            # Rows that share an id can differ in text.
            own = pa.array([digest(s) == d for s, d in zip(found, batch.column("digest").to_pylist())], pa.bool_())
            packed = pa.array([s.tobytes() for s in found], pa.binary())
            names = ["doc_id", "digest", "copies", "block", "shards"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), packed], [*names, "shingles"]
            ).filter(own)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (_, high, low), group in groupby(rows, key=lambda row: row[:3]):
            # A repeated row brings its set again.
            distinct = sorted({row[5]: row[3:] for row in group}.values(), key=lambda row: row[0])
            shards, ids, digests, copies, packed = zip(*distinct)
            split = None if high == low else bisect_left(shards, high)
            if split in (0, len(shards)):
                continue
            counts, hubs = link_counts(
                [np.frombuffer(p, np.uint64) for p in packed], np.array(copies, np.int64), percent, split
            )
            some = np.flatnonzero(counts)
            ids = np.array(ids, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array([digests[i] for i in some], pa.binary()),
                 pa.array(ids[hubs[some]]), pa.array(counts[some])],
                ["doc_id", "digest", "hub", "n_links"],
            )

    shard = F.pmod(F.xxhash64("doc_id"), F.col("shards"))
    others = F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)
    pairs = F.transform(
        others, lambda other: F.struct(F.greatest(shard, other).alias("high"), F.least(shard, other).alias("low"))
    )
    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .join(classes.hint("merge"), "doc_id")
        .select("doc_id", "digest", "copies", "block", "shards", "text")
        .mapInArrow(sets, "doc_id long, digest binary, copies long, block long, shards long, shingles binary")
        .select("block", F.inline(pairs), shard.alias("shard"), "doc_id", "digest", "copies", "shingles")
        .repartition("block", "high", "low")
        .sortWithinPartitions("block", "high", "low")
        .mapInArrow(search, "doc_id long, digest binary, hub long, n_links long")
    )


def near_copy_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and n_links of every document.

    component_id is the smallest doc_id that links lead to, n_links the number of other
    documents that the document itself links with, exact copies among them.
    """
    signed = saved(signatures(docs, size), "signatures")
    blocks = connected_components(shared_keys(signed))
    # One document stands for all with the same set.
    classes = saved(
        signed.join(blocks.withColumnRenamed("node", "doc_id"), "doc_id")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("component").alias("block"),
            F.first("n_shingles").alias("size"),
            F.count_distinct("doc_id").alias("copies"),
        ),
        "classes",
    )
    shards = classes.groupBy("block").agg(
        F.ceil(F.sum("size") / SHARD_SHINGLES).alias("shards"), F.count("*").alias("members")
    )
    searched = classes.join(shards.where("members > 1"), "block").drop("size", "members")
    links = saved(verified_links(docs, searched, size, percent), "links")
    groups = connected_components(links.select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    counts = links.groupBy("digest").agg(F.sum("n_links").alias("others"))
    named = (
        classes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .join(counts, "digest", "left")
        .select(
            "digest",
            F.coalesce("component", "doc_id").alias("group"),
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"),
        )
    )
    return signed.join(named, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("group", "doc_id").alias("component_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
    )


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-copy group and links of every document, on shingles of four words at 85 %."""
    return near_copy_groups(documents(spark, base_dir), size=4, percent=85)
