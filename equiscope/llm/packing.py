"""Packing of documents into training sequences along a space-filling curve.

A document's tokens are hashed to vectors whose mean is its place in a space
of few dimensions. A Hilbert curve through that space gives one sort key, under
which documents with similar words become neighbours. Documents are
range-partitioned and sorted by that key and laid end to end, and each
partition is cut into full sequences. What remains at a partition's end is cut
into sequences whose lengths are powers of two, so nothing is padded.

A null or empty text is a document of its end token alone. Equal rows are packed
as often as they occur. An empty table gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope.llm.bpe import read_json, word_bpe
from equiscope.llm.shared import documents, mixed, saved, slices, texts

SEQUENCE_TOKENS = 2048
END_ID = 1
DIMENSIONS = 3
BITS = 12
PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of each row of cell numbers below 2**bits."""
    x = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        low = q - 1
        for i in range(len(x)):
            inside = (x[i] & q) != 0
            swap = np.where(inside, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = top
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> bit) & 1)
    return key


def token_vectors(size: int) -> np.ndarray:
    """A fixed hashed vector with components in [-1, 1) for every token id."""
    hashes = mixed(np.arange(size * DIMENSIONS)) >> np.uint64(11)
    return (hashes.astype(np.float64) / 2.0**52 - 1).astype(np.float32).reshape(size, DIMENSIONS)


def cut_lengths(total: int, longest: int) -> list[int]:
    """Full sequences first, then the powers of two that make up the rest."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(rows: Iterator[tuple[int, np.ndarray]], longest: int, sequence: int) -> Iterator[tuple]:
    """Pieces (doc, start, length, doc tokens, sequence, offset, ids) of documents laid end to end.

    Holds no more than the open sequence and one document.
    """
    held: list[tuple[int, int, np.ndarray, int]] = []
    tokens = 0

    def emit(lengths: list[int]) -> Iterator[tuple]:
        nonlocal sequence, tokens
        for length in lengths:
            offset = 0
            while offset < length:
                doc, start, ids, size = held[0]
                taken = min(len(ids), length - offset)
                yield doc, start, taken, size, sequence, offset, ids[:taken]
                held[0] = (doc, start + taken, ids[taken:], size)
                if taken == len(ids):
                    held.pop(0)
                offset += taken
            tokens -= length
            sequence += 1

    for doc, ids in rows:
        held.append((doc, 0, ids, len(ids)))
        tokens += len(ids)
        yield from emit([longest] * (tokens // longest))
    yield from emit(cut_lengths(tokens, longest))


def encode_on_curve(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, curve key and ids (unsigned 16-bit, or 32-bit for large vocabularies)."""
    source = read_json(tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(source)
        vectors = token_vectors(len(bpe.names))
        for batch in slices(batches):
            ids = [np.append(i, np.uint32(END_ID)) for i in bpe.batch_ids(texts(batch))]
            places = np.array([vectors[i].mean(axis=0) for i in ids])
            cells = np.clip((places + 1) * (1 << (BITS - 1)), 0, (1 << BITS) - 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(hilbert_keys(cells)),
                    pa.array([i.astype(id_type(len(bpe.names))).tobytes() for i in ids], pa.binary()),
                ],
                ["doc_id", "curve_key", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, curve_key long, ids binary"
    )


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def pack_documents(docs: DataFrame, tokenizer_file: str, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: where it lies in its document and its sequence, and its ids.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    kind = id_type(len(word_bpe(read_json(tokenizer_file)).names))

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (doc, np.frombuffer(ids, kind))
            for batch in batches
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist())
        )
        pieces: list[tuple] = []
        for piece in pack(rows, longest, TaskContext.get().partitionId() << 32):
            pieces.append((*piece[:-1], piece[-1].astype("<u4").tobytes()))
            if len(pieces) == 4096:
                yield _batch(pieces)
                pieces = []
        if pieces:
            yield _batch(pieces)

    # Range bounds are sampled before rows are dealt out, so the ids are kept rather than made twice.
    encoded = saved(encode_on_curve(docs, tokenizer_file), "encoded")
    ordered = encoded.repartitionByRange("curve_key", "doc_id").sortWithinPartitions("curve_key", "doc_id")
    return ordered.select("doc_id", "ids").mapInArrow(lay, PIECES)


def _batch(pieces: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
    columns = list(zip(*pieces))
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.binary())],
        [*names, "ids"],
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(documents(spark, base_dir), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
