"""Removal of passages that an earlier document already holds.

A passage counts when a window of a given number of words stands in a document with a
smaller id, too. Repeats are found by fixed-block anchors.

1. Every document is divided into blocks of about half a window, so each window
   holds a whole block. These blocks form the index, and every rolling run of as many
   words, in all documents, is looked up in it.
2. Hits are extended: all windows around a hit are compared as wholes, and those that a
   smaller id also holds are removed. Windows in a row add up to the longest repeat.

Index and runs are dealt out by hash. A task first settles what repeats among its own
documents and passes each run on once, so a passage that many documents share stays
small on its way.

Windows are judged on the texts as given, not on what is left of them. Null texts have no
words. Rows that share a doc_id aren't compared with each other and lose the words that
any of them must lose at the same place. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope.llm.shared import (
    SPACES,
    byte_texts,
    documents,
    mixed,
    partitions,
    slices,
    split_words,
    text_slices,
    window_hashes,
    word_hashes,
)

DEALT = "part int, keys binary, docs binary, places binary"
BY_DOCUMENT = pa.schema([("part", pa.int32()), ("docs", pa.binary()), ("places", pa.binary())])
FOUND = "doc_id long, places array<int>"
ANCHOR_BYTES = 4


def _planes(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each value, byte by byte, which compresses well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _values(planes: bytes, width: int) -> np.ndarray:
    rows = np.zeros((len(planes) // width, 8), np.uint8)
    rows[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, -1).T
    return rows.view("<u8")[:, 0]


def _runs(docs: np.ndarray) -> bytes:
    """Document ids as runs of equal ones."""
    first = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
    return np.stack([docs[first], np.diff(first, append=len(docs))]).astype("<i8").tobytes()


def _unrolled(runs: bytes) -> np.ndarray:
    return np.repeat(*np.frombuffer(runs, "<i8").reshape(2, -1))


def _groups(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by key and document, and where each key's group starts in it."""
    order = np.lexsort((docs, keys))
    keys = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


def _by_document(docs: np.ndarray, places: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Distinct places of each document."""
    pairs = np.unique(np.stack([docs, places], axis=1), axis=0) if len(docs) else np.zeros((0, 2), np.int64)
    first = np.flatnonzero(np.concatenate([[True], np.diff(pairs[:, 0]) != 0])) if len(pairs) else np.zeros(0, int)
    lists = pa.ListArray.from_arrays(
        pa.array(np.append(first, len(pairs)), pa.int32()), pa.array(pairs[:, 1], pa.int32())
    )
    return pa.array(pairs[first, 0], pa.int64()), lists


class Anchors:
    """First pass: runs that also stand in another document as a whole block."""

    def __init__(self, block: int):
        self.block, self.width = block, ANCHOR_BYTES

    def local(self, keys, docs, places):
        """What is found within a task (all runs that repeat there), and what to pass on."""
        order, starts = _groups(keys, places % self.block != 0)
        sizes = np.diff(starts, append=len(keys))
        # Of equal runs one goes on, a whole block if there is one.
        return order[np.repeat(sizes > 1, sizes)], order[starts]

    def across(self, keys, docs, places):
        order, starts = _groups(keys, docs)
        sizes = np.diff(starts, append=len(keys))
        own = docs[order]
        several = own[starts] != own[starts + sizes - 1]
        indexed = np.logical_or.reduceat(places[order] % self.block == 0, starts)
        return order[np.repeat(several & indexed, sizes)]


class Windows:
    """Second pass: windows that a document with a smaller id holds, too."""

    width = 8

    def local(self, keys, docs, places):
        order, starts = _groups(keys, docs)
        later = docs[order] > np.repeat(docs[order][starts], np.diff(starts, append=len(keys)))
        return order[later], order[~later]

    def across(self, keys, docs, places):
        return self.local(keys, docs, places)[0]


def matched(runs: DataFrame, kind: Anchors | Windows, make) -> DataFrame:
    """doc_id and the places of its runs that ``kind`` finds repeated.

    ``make`` turns a slice of ``runs`` into keys, document ids and places.
    """
    parts, width = partitions(runs.sparkSession), kind.width

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, docs, places = make(batch)
            if not len(keys):
                continue
            found, passed = kind.local(keys, docs, places)
            passed = np.sort(passed)
            part = ((keys >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int64)
            passed = passed[np.argsort(part[passed], kind="stable")]
            bounds = np.searchsorted(part[passed], np.arange(parts + 1))
            rows = [
                (p, _planes(keys[at], width), _runs(docs[at]), _planes(places[at], 4))
                for p, at in ((p, passed[a:b]) for p, (a, b) in enumerate(zip(bounds, bounds[1:])))
                if len(at)
            ]
            if len(found):
                found = np.sort(found)
                rows.append((int(part[found[0]]), None, _runs(docs[found]), _planes(places[found], 4)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows))],
                ["part", "keys", "docs", "places"],
            )

    def join(table: pa.Table) -> pa.Table:
        keys, docs, places = [], [], []
        settled_docs, settled_places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for key, doc, place in zip(*(table.column(c).to_pylist() for c in ("keys", "docs", "places"))):
            if key is None:
                settled_docs.append(_unrolled(doc))
                settled_places.append(_values(place, 4))
            else:
                keys.append(_values(key, width))
                docs.append(_unrolled(doc))
                places.append(_values(place, 4))
        if keys:
            docs, places = np.concatenate(docs), np.concatenate(places).astype(np.int64)
            at = kind.across(np.concatenate(keys), docs, places)
            settled_docs.append(docs[at])
            settled_places.append(places[at])
        docs = np.concatenate(settled_docs)
        places = np.concatenate([p.astype(np.int64) for p in settled_places])
        part = (mixed(docs) % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((docs, part))
        bounds = np.searchsorted(part[order], np.arange(parts + 1))
        rows = [
            {"part": p, "docs": _runs(docs[at]), "places": _planes(places[at], 4)}
            for p, at in ((p, order[a:b]) for p, (a, b) in enumerate(zip(bounds, bounds[1:])))
            if len(at)
        ]
        return pa.Table.from_pylist(rows, BY_DOCUMENT)

    def gather(table: pa.Table) -> pa.Table:
        docs = np.concatenate([_unrolled(d) for d in table.column("docs").to_pylist()])
        places = np.concatenate([_values(p, 4) for p in table.column("places").to_pylist()])
        ids, lists = _by_document(docs, places.astype(np.int64))
        return pa.table({"doc_id": ids, "places": lists})

    found = runs.mapInArrow(deal, DEALT).groupBy("part").applyInArrow(join, "part int, docs binary, places binary")
    return found.groupBy("part").applyInArrow(gather, FOUND)


def _windows_of(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and place of every run of ``size`` words, and the first run of each row."""
    words, starts = split_words(byte_texts(batch))
    counts = np.maximum(0, np.diff(starts) - size + 1)
    firsts = np.cumsum(counts) - counts
    row = np.repeat(np.arange(len(batch)), counts)
    place = np.arange(counts.sum()) - firsts[row]
    return window_hashes(word_hashes(words), size)[starts[row] + place], row, place, firsts


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """doc_id and the places where a window starts that a smaller doc_id holds, too."""
    block = (window + 1) // 2

    def every_run(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, row, place, _ = _windows_of(batch, block)
        return keys, batch.column("doc_id").to_numpy()[row], place

    def around_hits(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        batch = batch.filter(batch.column("places").is_valid())
        keys, row, place, firsts = _windows_of(batch, window)
        hits = batch.column("places")
        owner = np.repeat(np.arange(len(batch)), hits.value_lengths().to_numpy())
        # A window is of interest when a hit lies wholly in it.
        spread = np.zeros(len(keys) + 1, np.int64)
        counts = np.diff(np.append(firsts, len(keys)))
        hit = hits.flatten().to_numpy()
        first = np.minimum(np.maximum(0, hit - (window - block)), counts[owner])
        last = np.minimum(hit + 1, counts[owner])
        np.add.at(spread, firsts[owner] + first, 1)
        np.add.at(spread, firsts[owner] + last, -1)
        near = np.cumsum(spread[:-1]) > 0
        return keys[near], batch.column("doc_id").to_numpy()[row[near]], place[near]

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    hits = matched(texts, Anchors(block), every_run)
    # A left join, as the removal makes one later, so that both can read the same shuffled texts.
    return matched(texts.join(hits.hint("merge"), "doc_id", "left"), Windows(), around_hits)


def _cut(window: int):
    """A column function that takes the words of repeated windows out of a text."""

    def cut(text: pa.Array, places: pa.Array) -> pa.Array:
        starts, kept, row = places.to_pylist(), [], 0
        for texts in text_slices(text):
            for own in texts:
                total = len(words := own.split())
                stay = np.ones(total, bool)
                for start in starts[row] or ():
                    stay[start : start + window] = False
                removed = total - int(stay.sum())
                if removed:
                    ends = _word_ends(own)
                    own = b"".join(own[a:b] for a, b, s in zip([0, *ends], ends, stay.tolist()) if s)
                kept.append((own.decode(), total, removed))
                row += 1
        columns = zip(*kept) if kept else ([], [], [])
        kinds = (pa.string(), pa.int64(), pa.int64())
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["text", "n_words", "n_removed"]
        )

    cut.__annotations__ = {"text": pa.Array, "places": pa.Array, "return": pa.Array}
    return F.arrow_udf(cut, "text string, n_words long, n_removed long")


def _word_ends(text: bytes) -> list[int]:
    """Where the white space after each word ends."""
    space = np.isin(np.frombuffer(text, np.uint8), np.frombuffer(SPACES, np.uint8))
    begins = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    return [*begins[1:].tolist(), len(text)]


def without_repeats(docs: DataFrame, window: int) -> tuple[DataFrame, Column]:
    """``docs`` beside a struct column: the text that is left, n_words and n_removed.

    White space after kept words stays; a text without repeats stays as it is.
    """
    found = repeated_windows(docs, window).select(F.col("doc_id").alias("_repeat_id"), F.col("places").alias("_places"))
    joined = docs.join(found.hint("merge"), docs["doc_id"] == found["_repeat_id"], "left")
    return joined, _cut(window)(docs["text"], F.col("_places"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document, how many an earlier one repeats, and a digest of the rest."""
    joined, cut = without_repeats(documents(spark, base_dir).select("doc_id", "text"), 13)
    words = F.btrim(F.regexp_replace("cut.text", "[\\x09-\\x0D ]+", " "), F.lit(" "))
    return joined.select("doc_id", cut.alias("cut")).select(
        "doc_id", "cut.n_words", "cut.n_removed", F.sha2(words, 256).alias("kept_sha256")
    )
