"""Encoding and decoding with a word-level BPE vocabulary, cut at forced boundaries.

Merges only ever join bytes that stand side by side inside some token. Where
two neighbouring bytes do so in no token of the vocabulary, no merge can cross,
and the text can be cut there for certain. The fragments are encoded each on
its own and their ids joined. Cuts fall between characters, never inside one.

A null text is an empty one: no ids and an empty decoded text. Repeated rows
each keep their row, and an empty table gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope.llm.bpe import CUT, WordBpe, read_json, word_bpe
from equiscope.llm.shared import documents, slices, texts

CODED = "doc_id long, ids binary, decoded string"


def cut_fragments(bpe: WordBpe, marked: str) -> str:
    """``marked`` with a cut wherever no token can span two neighbouring bytes."""
    codes = np.frombuffer(marked.encode(), np.uint8)
    starts_char = (codes[1:] & 0xC0) != 0x80
    cuts = np.flatnonzero(starts_char & ~bpe.joined[codes[:-1], codes[1:]]) + 1
    return np.insert(codes, cuts, ord(CUT)).tobytes().decode()


def encode_text(bpe: WordBpe, text: str) -> np.ndarray:
    marked = bpe.marked(text)
    if marked is None:
        return bpe.library_ids(text)
    return bpe.fast.encode_to_numpy(cut_fragments(bpe, marked), disallowed_special=())


def decode_ids(bpe: WordBpe, ids: np.ndarray) -> str:
    """The text of ids; a vocabulary without a decoder parts its tokens by spaces."""
    return " ".join(map(bpe.names.__getitem__, ids.tolist()))


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit) and the text decoded from them."""
    source = read_json(tokenizer_file)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(source)
        for batch in slices(batches):
            ids = [encode_text(bpe, t) for t in texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                    pa.array([decode_ids(bpe, i) for i in ids], pa.string()),
                ],
                ["doc_id", "ids", "decoded"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(code, CODED)


def document_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode_and_decode(documents(spark, base_dir), tokenizer)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
