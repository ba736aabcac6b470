"""The languages of a text and their shares, by a mixture model over its parts.

Each learned language has a model of letters given the two before them, counted over
all training texts. A text is cut into segments of ``SEGMENT_WORDS`` words, each taken
to be in one language. Expectation-maximisation then estimates the share of every
language in the text from the segments' likelihoods. The language with the smallest
share is left out and the rest is fitted again, down to one; of all these sets, the
one whose likelihood is highest after a penalty for each language stays.

The language with the largest share, the first by name on a tie, is the text's own.
Its score is the mean chance that a segment is in it, all languages being equally
likely beforehand. Null texts, texts without letters, and all texts if nothing was
learned, are ``und`` with score 0 and no shares. Upper case counts as lower case;
everything but letters only parts words. Texts longer than ``PART`` characters are read
in parts, and a word that lies across their border counts as two. Repeated rows count
and are judged like others, and an empty table gives no rows.

The model has ``BUCKETS`` numbers per language, so it grows with the number of
languages and not with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope.llm.shared import SMALL_SLICE, documents, mixed, slices, text_slices

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
SMOOTHING = 0.05
LETTERS = 60
SEGMENT_WORDS = 6
PART = 1 << 20
STEPS = 50
PENALTY = 4.0
UNKNOWN = "und"
FOUND = "lang string, score double, shares array<struct<lang: string, share: double>>"


@cache
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def parts_of(texts: list[str]) -> Iterator[tuple[list[str], np.ndarray]]:
    """Texts in lists of about ``PART`` characters, longer ones cut, and which text each piece is from."""
    pieces, owners, held = [], [], 0
    for i, text in enumerate(texts):
        for start in range(0, len(text), PART):
            pieces.append(text[start : start + PART])
            owners.append(i)
            held += len(pieces[-1])
            if held >= PART:
                yield pieces, np.array(owners)
                pieces, owners, held = [], [], 0
    if pieces:
        yield pieces, np.array(owners)


def letter_steps(pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every letter, and every end of a word, after the two characters before it.

    Returns the bucket of the three, that of the two, the word (numbered over all pieces)
    and the piece of each word.
    """
    lowered = [p.lower() for p in pieces]
    codes = np.frombuffer("  ".join(["", *lowered, ""]).encode("utf-32-le"), "<u4")
    letters = letter_table()[codes]
    codes = np.where(letters, codes, 0).astype(np.uint64)
    at = np.flatnonzero(letters[2:] | letters[1:-1]) + 2
    # The first letter of a word follows two blanks, whatever stands before them.
    before = np.where(letters[at - 1], codes[at - 2], 0)
    pair = mixed((before << np.uint64(21)) + codes[at - 1])
    three = mixed(pair + codes[at]) >> np.uint64(64 - BUCKET_BITS)
    starts = letters[at] & ~letters[at - 1]
    ends = np.cumsum([len(p) + 2 for p in lowered]) + 1
    piece = np.searchsorted(ends, at[starts], "right")
    # Offset, so that no pair shares its bucket with the same pair at a word's end.
    pair = mixed(pair + np.uint64(1 << 32)) >> np.uint64(64 - BUCKET_BITS)
    return three.astype(np.int64), pair.astype(np.int64), np.cumsum(starts) - 1, piece


def letter_counts(docs: DataFrame) -> DataFrame:
    """lang, bucket and count over all of (text, lang) whose lang is not null."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in slices(batches, limit=SMALL_SLICE):
            by_lang: dict[str, list[str]] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for pieces, _ in parts_of(texts):
                    three, pair, *_ = letter_steps(pieces)
                    own += np.bincount(three, minlength=BUCKETS) + np.bincount(pair, minlength=BUCKETS)
        for lang, own in counts.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(own[used])],
                ["lang", "bucket", "count"],
            )

    known = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    made = known.mapInArrow(count, "lang string, bucket long, count long")
    return made.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class LanguageModel:
    """Names in order, and per language and bucket the logs of smoothed counts as a triple and as its start."""

    names: list[str]
    triples: np.ndarray
    starts: np.ndarray

    def segment_scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The text and, per language, the log-likelihood of each segment."""
        owners, scores = [np.zeros(0, np.int64)], [np.zeros((0, len(self.names)))]
        for pieces, owner in parts_of(texts):
            three, pair, word, piece = letter_steps(pieces)
            if not len(piece):
                continue
            first = np.searchsorted(piece, piece)  # the first word of each word's piece
            opens = (np.arange(len(piece)) - first) % SEGMENT_WORDS == 0
            begins = np.searchsorted(word, np.flatnonzero(opens))
            own = [np.add.reduceat(t[three] - s[pair], begins) for t, s in zip(self.triples, self.starts)]
            owners.append(owner[piece[opens]])
            scores.append(np.stack(own, axis=1))
        return np.concatenate(owners), np.concatenate(scores)


def language_model(docs: DataFrame) -> LanguageModel:
    """Learned from the texts and languages of ``docs``."""
    table = letter_counts(docs).toArrow()
    coded = table.column("lang").combine_chunks().dictionary_encode()
    names = sorted(coded.dictionary.to_pylist())
    counts = np.zeros((len(names), BUCKETS))
    place = np.array([names.index(n) for n in coded.dictionary.to_pylist()], np.int64)
    if names:
        counts[place[coded.indices.to_numpy()], table.column("bucket").to_numpy()] = table.column("count").to_numpy()
    return LanguageModel(names, np.log(counts + SMOOTHING), np.log(counts + SMOOTHING * LETTERS))


def fitted_shares(chances: np.ndarray, begins: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the log-likelihood, by expectation-maximisation.

    ``chances`` holds the likelihood of each segment per language, relative to its best one,
    and ``begins`` the first segment of each text.
    """
    owner = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(chances)))
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    total, moving = np.zeros(len(begins)), np.ones(len(begins), bool)
    for _ in range(STEPS):
        rows = np.flatnonzero(moving[owner])
        first = np.flatnonzero(np.diff(owner[rows], prepend=-1))
        joint = chances[rows] * shares[owner[rows]]
        whole = joint.sum(axis=1, keepdims=True)
        total[moving] = np.add.reduceat(np.log(whole[:, 0]), first)
        new = np.add.reduceat(joint / whole, first) / np.diff(first, append=len(rows))[:, None]
        moved = np.abs(new - shares[moving]).max(axis=1) > 1e-3
        shares[moving] = new
        moving[moving] = moved
        if not moving.any():
            break
    return shares, total


def chosen_shares(scores: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Shares per text and language, those outside the selected set being 0."""
    # A floor keeps each segment possible in every language.
    chances = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -200.0))
    best = np.zeros((len(begins), scores.shape[1]))
    reached = np.full(len(begins), -np.inf)
    texts, sizes = np.arange(len(begins)), np.diff(begins, append=len(scores))
    # A language that is best for no segment of a text gets no share worth its penalty.
    allowed = np.maximum.reduceat(chances, begins) == 1.0
    while len(texts):
        own = sizes[texts]
        rows = np.repeat(np.isin(np.arange(len(begins)), texts), sizes)
        shares, total = fitted_shares(chances[rows], np.cumsum(own) - own, allowed)
        gain = total - (PENALTY + 0.5 * np.log(own)) * allowed.sum(axis=1)
        better = gain > reached[texts]
        best[texts[better]], reached[texts[better]] = shares[better], gain[better]
        more = allowed.sum(axis=1) > 1
        allowed, shares, texts = allowed[more], shares[more], texts[more]
        allowed[np.arange(len(texts)), np.where(allowed, shares, np.inf).argmin(axis=1)] = False
    return best


def languages_of(model: LanguageModel, text: str | Column = "text") -> Column:
    """A column of ``FOUND``: a text's language, its score, and all selected languages by falling share."""

    def judge(column: pa.Array) -> pa.Array:
        rows = []
        for raw in text_slices(column):
            texts = [t.decode() for t in raw]
            made = [(UNKNOWN, 0.0, [])] * len(texts)
            owner, scores = model.segment_scores(texts) if model.names else (np.zeros(0, np.int64), None)
            if len(owner):
                known, begins, sizes = np.unique(owner, return_index=True, return_counts=True)
                shares = chosen_shares(scores, begins)
                even = np.exp(scores - scores.max(axis=1, keepdims=True))
                even = np.add.reduceat(even / even.sum(axis=1, keepdims=True), begins) / sizes[:, None]
                order = np.argsort(-shares, axis=1, kind="stable")
                for i, own, ranked, chance in zip(known.tolist(), shares, order, even):
                    parts = [{"lang": model.names[k], "share": float(own[k])} for k in ranked if own[k] > 0]
                    made[i] = (parts[0]["lang"], min(1.0, float(chance[ranked[0]])), parts)
            rows += made
        kinds = [pa.string(), pa.float64(), pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))]
        columns = zip(*rows) if rows else [[]] * 3
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "score", "shares"])

    judge.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(judge, FOUND)(text)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    docs = documents(spark, base_dir).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), languages_of(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
