"""Likelihood of texts under a subword model that sums over all segmentations.

The pieces and their order come from an existing vocabulary file. Their
probabilities start from that order and are fitted to the training documents by
expectation maximisation over the distinct words of the corpus. The probability of
a word is the sum over all ways to write it in pieces, found by a forward recursion
in log space; that of a text is the product over its words and one end mark.
Characters outside the vocabulary are written in byte pieces, so every text has a
probability.

Beside it stands a plain word model with add-one smoothing. Both learn from all
documents that aren't held out. Words are those between ASCII white space, with A-Z
in lower case.

Null and empty texts consist of their end alone. Rows that share a doc_id must be
copies of each other; each gets its row. An empty table gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from equiscope.llm.shared import SLICE_BYTES, byte_texts, documents, saved, slices, split_words

WORD_START = "▁"
# Held-out texts gain 0.15, 0.05 and 0.02 a word from the second, third and fifth round, then nothing.
ROUNDS = 5
COMMON_WORDS = 100_000
HELD_WORDS = 500_000
BATCH_WORDS = 100_000
GROUP_CHARACTERS = 1 << 19
FILTER_BITS = 20
_BASE, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Lattice:
    """Pieces of a vocabulary with natural log probabilities; the first 256 are the bytes."""

    pieces: list[str]
    logs: np.ndarray
    hashes: np.ndarray = field(init=False)

    def __post_init__(self):
        hashes = np.array([self._hash(p) for p in self.pieces[256:]], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], order + 256
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self._slot(hashes)] = True
        self.longest = max(map(len, self.pieces[256:]), default=1)

    @staticmethod
    def _hash(piece: str) -> int:
        total = 0
        for c in piece:
            total = (total * int(_BASE) + ord(c) + 1) % (1 << 64)
        return total

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return hashes * _SPREAD >> np.uint64(64 - FILTER_BITS)

    def _edges(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end, word and ids of every piece in words of equal length, by end.

        A character outside the vocabulary is spelled in byte pieces, one row of ids for
        each. Other pieces have one id, followed by numbers that stand for no piece.
        """
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.uint64)
        size = codes.shape[1]
        before = np.zeros((size + 1, len(words)), np.uint64)
        for j in range(size):
            before[j + 1] = before[j] * _BASE + codes[:, j] + np.uint64(1)
        powers = np.full(self.longest + 1, _BASE)
        powers[0] = 1
        powers = np.cumprod(powers)
        places, lengths, pieces = [], [], []
        unknown = np.arange(size * len(words))
        for length in range(1, min(self.longest, size) + 1):
            own = (before[length:] - before[:-length] * powers[length]).ravel()
            place = np.flatnonzero(self.seen[self._slot(own)])
            at = np.minimum(np.searchsorted(self.hashes, own[place]), len(self.hashes) - 1)
            found = self.hashes[at] == own[place]
            places.append(place[found])
            lengths.append(np.full(len(places[-1]), length))
            pieces.append(self.ids[at[found]])
            if length == 1:
                unknown = np.delete(unknown, places[0])
        known = sum(map(len, places))
        start, word = np.divmod(np.concatenate([*places, unknown]), len(words))
        end = start + np.concatenate([*lengths, np.ones(len(unknown), np.int64)])
        ids = np.full((4, len(start)), len(self.pieces), np.int32)
        ids[0, :known] = np.concatenate(pieces)
        letters = [words[w][j].encode() for w, j in zip(word[known:].tolist(), start[known:].tolist())]
        for i, letter in enumerate(letters, known):
            ids[: len(letter), i] = list(letter)
        order = np.lexsort((start, end))
        return start[order], end[order], word[order], ids[:, order]

    def _sums(self, words: list[str], edges: tuple, both: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log weight of each edge, and of all ways to and (if ``both``) from each place in each word."""
        start, end, word, ids = edges
        weight = np.append(self.logs, 0.0)[ids].sum(axis=0)
        forward = np.full((len(words[0]) + 1, len(words)), -np.inf)
        backward = np.full_like(forward, -np.inf) if both else forward
        forward[0] = 0
        bounds = [0, *(np.flatnonzero(np.diff(start) | np.diff(end)) + 1).tolist(), len(start)]
        steps = list(zip(bounds, bounds[1:], start[bounds[:-1]].tolist(), end[bounds[:-1]].tolist()))
        for i, j, a, b in steps:
            rows = word[i:j]
            forward[b, rows] = np.logaddexp(forward[b, rows], forward[a, rows] + weight[i:j])
        if both:
            backward[-1] = 0
            for i, j, a, b in reversed(steps):
                rows = word[i:j]
                backward[a, rows] = np.logaddexp(backward[a, rows], backward[b, rows] + weight[i:j])
        return weight, forward, backward

    def _by_length(self, words: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
        """Words of equal length, few enough at once to bound the memory that their pieces take."""
        marked = [WORD_START + w for w in words]
        sizes = np.array([len(w) for w in marked])
        order = np.argsort(sizes, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            if len(rows):
                most = max(1, GROUP_CHARACTERS // int(sizes[rows[0]]))
                for part in np.split(rows, range(most, len(rows), most)):
                    yield part, [marked[i] for i in part.tolist()]

    def score(self, words: list[str]) -> np.ndarray:
        """Natural log probability of each word."""
        scores = np.zeros(len(words))
        for rows, group in self._by_length(words):
            scores[rows] = self._sums(group, self._edges(group), both=False)[1][-1]
        return scores

    def expected(self, words: list[str], times: np.ndarray) -> np.ndarray:
        """How often each piece is used in words that occur so many times, over all segmentations."""
        totals = np.zeros(len(self.pieces) + 1)
        for owner, group in self._by_length(words):
            start, end, word, ids = edges = self._edges(group)
            weight, forward, backward = self._sums(group, edges, both=True)
            share = np.exp(forward[start, word] + weight + backward[end, word] - forward[-1, word])
            for row in ids:
                totals += np.bincount(row, share * times[owner[word]], len(totals))
        return totals[:-1]


def read_pieces(model_file: str) -> Lattice:
    """The pieces of a sentencepiece file, with probabilities that fall with their rank."""
    model = SentencePieceProcessor(model_file=model_file)
    usable = [
        i for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    usable.sort(key=lambda i: -model.get_score(i))
    pieces = [f"<0x{b:02X}>" for b in range(256)] + [model.id_to_piece(i) for i in usable]
    weights = np.concatenate([np.full(256, 1 / len(pieces)), 1 / np.arange(1, len(usable) + 1)])
    return Lattice(pieces, np.log(weights / weights.sum()))


def corpus_words(docs: DataFrame) -> DataFrame:
    """Every distinct word of (text, held_out), and how often it occurs outside held-out documents."""

    def merged(tables: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(tables).group_by("word").aggregate([("times", "sum")]).rename_columns(["word", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in slices(batches, limit=SLICE_BYTES // 2):
            words, starts = split_words([t.lower() for t in byte_texts(batch)])
            coded = pa.array(words, pa.binary()).dictionary_encode()
            learnt = np.repeat(~np.array(batch.column("held_out").to_pylist(), bool), np.diff(starts))
            times = np.bincount(coded.indices.to_numpy(), learnt, len(coded.dictionary)).astype(np.int64)
            held.append(pa.table({"word": coded.dictionary, "times": times}))
            if sum(map(len, held)) > HELD_WORDS:
                held = [merged(held)]
                if len(held[0]) > HELD_WORDS // 2:
                    yield from held.pop().to_batches(BATCH_WORDS)
        if held:
            yield from merged(held).to_batches(BATCH_WORDS)

    counted = docs.select("text", "held_out").mapInArrow(count, "word binary, times long")
    return counted.groupBy("word").agg(F.sum("times").alias("times"))


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[str]]]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BATCH_WORDS:
            table = pa.Table.from_batches(held)
            yield table, [w.decode() for w in table.column("word").to_pylist()]
            held = []
    if held:
        table = pa.Table.from_batches(held)
        yield table, [w.decode() for w in table.column("word").to_pylist()]


def fitted(lattice: Lattice, words: DataFrame, rounds: int = ROUNDS) -> Lattice:
    """The lattice with piece probabilities re-estimated on words with their training counts."""
    for _ in range(rounds):
        model = lattice

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(len(model.pieces))
            for table, texts in _word_batches(batches):
                totals += model.expected(texts, table.column("times").to_numpy())
            used = np.flatnonzero(totals)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["piece", "times"])

        counts = np.full(len(model.pieces), 0.1)
        learnt = words.where("times > 0").mapInArrow(expect, "piece long, times double")
        for piece, times in learnt.groupBy("piece").agg(F.sum("times")).collect():
            counts[piece] += times
        lattice = Lattice(model.pieces, np.log(counts / counts.sum()))
    return lattice


def text_likelihood(docs: DataFrame, held_out, model_file: str) -> DataFrame:
    """Log10 probability of every text under both models, and what they rest on.

    ``held_out`` is a boolean column over ``docs`` for those not to learn from.
    """
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    words = saved(corpus_words(docs), "corpus-words")
    ends = docs.where("not held_out").count()
    sums = words.agg(F.sum("times"), F.count_if(F.col("times") > 0)).first()
    tokens, distinct = (sums[0] or 0) + ends, sums[1] + (ends > 0)
    lattice = fitted(read_pieces(model_file), words)
    # The end mark is one more piece, used once a document.
    pieces = max(1.0, float(tokens))
    end_log = float(np.log10((ends + 1) / (pieces + ends + 2)))
    going_on = float(np.log1p(-(10**end_log)))
    lattice.logs = lattice.logs + going_on

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, texts in _word_batches(batches):
            scored = table.append_column("score", pa.array(lattice.score(texts) / np.log(10)))
            yield from scored.to_batches()

    scored = saved(words.mapInArrow(score, "word binary, times long, score double"), "scored-words")
    common = scored.orderBy(F.desc("times"), "word").limit(COMMON_WORDS).toArrow().combine_chunks()
    names = pa.array(common.column("word").to_pylist(), pa.binary())
    times, scores = (common.column(c).to_numpy() for c in ("times", "score"))
    space = tokens + distinct + 1
    # One more entry stands for all words that aren't common, which are joined instead.
    known = np.append(times > 0, False).astype(np.int64)
    bases = np.append(np.log10((times + 1) / space), 0.0)
    scores = np.append(scores, 0.0)

    def located(batch: pa.RecordBatch) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
        """Words of a batch, the common word that each is, and its document."""
        words, starts = split_words([t.lower() for t in byte_texts(batch)])
        coded = pa.array(words, pa.binary()).dictionary_encode()
        places = pc.fill_null(pc.index_in(coded.dictionary, names), len(names)).to_numpy()
        return coded, places, np.repeat(np.arange(len(batch)), np.diff(starts))

    def common_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES // 2):
            coded, places, owner = located(batch)
            place = places[coded.indices.to_numpy()]
            totals = [np.bincount(owner, w, len(batch)) for w in (np.ones(len(owner)), known[place], bases[place], scores[place])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.ones(len(batch), np.int64)),
                 *(pa.array(t.astype(np.int64)) for t in totals[:2]), *map(pa.array, totals[2:])],
                ["doc_id", "copies", "n_tokens", "n_known", "base_score", "score"],
            )

    def other_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES // 2):
            coded, places, owner = located(batch)
            word = coded.indices.to_numpy().astype(np.int64)
            rare = places[word] == len(names)
            cells, often = np.unique(owner[rare] * len(coded.dictionary) + word[rare], return_counts=True)
            text, word = np.divmod(cells, max(1, len(coded.dictionary)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), coded.dictionary.take(pa.array(word)), pa.array(often)],
                ["doc_id", "word", "often"],
            )

    whole = docs.select(F.col("doc_id").cast("long"), "text")
    joined = whole.mapInArrow(other_words, "doc_id long, word binary, often long").join(scored, "word")
    base = F.log10((F.col("times") + 1) / F.lit(space))
    rare_part = joined.select(
        "doc_id",
        F.lit(0).cast("long").alias("copies"),
        F.lit(0).cast("long").alias("n_tokens"),
        F.when(F.col("times") > 0, F.col("often")).otherwise(0).alias("n_known"),
        (F.col("often") * base).alias("base_score"),
        (F.col("often") * F.col("score")).alias("score"),
    )
    columns = "doc_id long, copies long, n_tokens long, n_known long, base_score double, score double"
    sums = whole.mapInArrow(common_part, columns).unionByName(rare_part).groupBy("doc_id").agg(
        *(F.sum(c).alias(c) for c in ("copies", "n_tokens", "n_known", "base_score", "score"))
    )
    each = {c: F.col(c) / F.col("copies") for c in ("n_tokens", "n_known", "base_score", "score")}
    end_base = float(np.log10((ends + 1) / space))
    return sums.select(
        "doc_id",
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
        (each["n_tokens"] + 1).cast("long").alias("n_tokens"),
        (each["n_known"] + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (each["base_score"] + end_base).alias("base_score"),
        (each["score"] + end_log).alias("score"),
    ).drop("copy")


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likelihood of every document; a seventh of them, by a checksum of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = text_likelihood(documents(spark, base_dir), held_out, model)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
