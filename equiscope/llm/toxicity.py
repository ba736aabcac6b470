"""Severity of toxic language, by ordinal regression on sparse text features.

Features are words and word beginnings, lower-cased. Those that labelled toxic
documents hold far more often than clean ones form the vocabulary. Labels only
say whether a document is toxic, so toxic ones are graded 1 to 3 by how many words
with such features they hold. A cumulative-link model then fits one weight per
feature, shared by all grades, and ordered thresholds between them:
P(grade <= g) = logistic(threshold_g - weights * features). The result is the
expected grade.

The model is fitted on at most ``SAMPLE_ROWS`` labelled documents, chosen by a hash
of their ids. Every document is scored over its whole text. Null and empty texts
have no features and get the lowest severity; without toxic labels all get 0. An
empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope.llm.shared import SMALL_SLICE, byte_texts, documents, slices, text_slices
from equiscope.sources.tables import table_path

SAMPLE_ROWS = 20_000
MOST_FEATURES = 4096
LEAST_DOCUMENTS = 3
STEMS = (4, 5, 6)
GRADE_STARTS = (1, 3, 6)  # tell-tale words from which a toxic document has grade 1, 2 and 3
WORDS = re.compile(r"[^\W\d_]+")


def features_of(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


def feature_counts(sample: DataFrame) -> DataFrame:
    """Per feature: the toxic and the clean documents of (text, toxic) that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SMALL_SLICE):
            seen = Counter(), Counter()
            for text, toxic in zip(byte_texts(batch), batch.column("toxic").to_pylist()):
                words = set(WORDS.findall(text.decode().lower()))
                seen[toxic].update(set(chain.from_iterable(map(features_of, words))))
            names = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array([s[n] for n in names], pa.int64()) for s in seen)],
                ["feature", "clean", "toxic"],
            )

    return (
        sample.select("text", "toxic")
        .mapInArrow(count, "feature string, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )


def telling_features(counts: DataFrame, clean: int, toxic: int) -> list[str]:
    """Features whose share of toxic documents is far above that of clean ones, the strongest first."""
    ratio = F.log(((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1)))
    chosen = (
        counts.where(F.col("toxic") >= LEAST_DOCUMENTS)
        .select("feature", (ratio * F.sqrt("toxic")).alias("strength"), ratio.alias("ratio"))
        .where(F.col("ratio") > 2)
        .orderBy(F.desc("strength"), "feature")
        .limit(MOST_FEATURES)
    )
    return [row["feature"] for row in chosen.collect()]


def telling_counts(texts: list[bytes], index: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sparse (text, feature, value) of some texts, and each text's number of tell-tale words.

    All features of a word begin as it does, so most words are ruled out by their first letters.
    """
    openings = {f[: STEMS[0]] for f in index}
    words = [[w for w in WORDS.findall(t.decode().lower()) if w[: STEMS[0]] in openings] for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(w) for w in words])
    coded = pa.array(list(chain.from_iterable(words)), pa.string()).dictionary_encode()
    found = [[index[f] for f in features_of(w) if f in index] for w in coded.dictionary.to_pylist()]
    sizes = np.array([len(f) for f in found], np.int64)
    flat = np.fromiter(chain.from_iterable(found), np.int64, sizes.sum())
    word = coded.indices.to_numpy()
    hits = np.flatnonzero(sizes[word]) if len(word) else word
    starts, lengths = (np.cumsum(sizes) - sizes)[word[hits]], sizes[word[hits]]
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    feature = flat[np.repeat(starts, lengths) + place]
    cells, times = np.unique(np.repeat(owner[hits], lengths) * max(1, len(index)) + feature, return_counts=True)
    text, column = np.divmod(cells, max(1, len(index)))
    return text, column, np.log1p(times), np.bincount(owner[hits], minlength=len(texts))


def fit_ordinal(
    row: np.ndarray, column: np.ndarray, value: np.ndarray, grades: np.ndarray, features: int,
    penalty: float = 1e-3, steps: int = 600, rate: float = 0.1,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of a cumulative-link model on sparse rows.

    Full-batch Adam on the mean negative log-likelihood plus an L2 penalty on the
    weights. The thresholds are the first one and the logarithms of the gaps.
    """
    top = int(grades.max(initial=1))
    parameters = np.concatenate([np.zeros(features), [1.0], np.zeros(top - 1)])
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, gaps = parameters[:features], np.exp(parameters[features + 1 :])
        bounds = np.concatenate([[-np.inf], parameters[features] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        level = np.bincount(row, weights[column] * value, len(grades))
        upper, lower = (_logistic(bounds[grades + i] - level) for i in (1, 0))
        share = np.maximum(upper - lower, 1e-12)
        up, down = upper * (1 - upper) / share, lower * (1 - lower) / share
        slope = np.zeros_like(parameters)
        slope[:features] = np.bincount(column, (up - down)[row] * value, features) / len(grades) + penalty * weights
        by_bound = (np.bincount(grades, -up, top + 1)[:top] + np.bincount(grades, down, top + 1)[1:]) / len(grades)
        slope[features] = by_bound.sum()
        slope[features + 1 :] = gaps * np.cumsum(by_bound[::-1])[::-1][1:]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        parameters -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    gaps = np.exp(parameters[features + 1 :])
    return parameters[:features], parameters[features] + np.concatenate([[0], np.cumsum(gaps)])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> DataFrame:
    """text and toxic (0 or 1) of at most ``most`` labelled documents."""
    marks = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def expected_grades(level: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return (1 - _logistic(bounds[None, :] - level[:, None])).sum(axis=1)


def best_cut(severity: np.ndarray, toxic: np.ndarray) -> float:
    """The severity that parts toxic from clean documents best, in the middle of its gap."""
    order = np.argsort(severity)
    severity, toxic = severity[order], toxic[order]
    missed = np.cumsum(toxic) / max(1, toxic.sum())
    passed = np.cumsum(~toxic) / max(1, (~toxic).sum())
    # A cut can only lie between two different severities.
    gain = np.where(np.diff(severity, append=np.inf) > 0, passed - missed, -1)
    at = int(np.argmax(gain[:-1])) if len(gain) > 1 else 0
    return float(severity[at : at + 2].mean())


@dataclass(frozen=True)
class SeverityModel:
    """Features with their weights, the thresholds between grades, and the severity from which a text is toxic."""

    features: list[str]
    weights: np.ndarray
    bounds: np.ndarray
    toxic_from: float


def severity_model(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """The model fitted on a sample of the labelled documents."""
    sample = labelled_sample(docs, labels)
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    features = telling_features(feature_counts(sample), sizes.get(0, 0), sizes.get(1, 0)) if sizes.get(1) else []
    if not features:
        return SeverityModel([], np.zeros(0), np.full(len(GRADE_STARTS), np.inf), 1.0)
    index = {f: i for i, f in enumerate(features)}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SMALL_SLICE):
            text, column, value, words = telling_counts(byte_texts(batch), index)
            toxic = np.array(batch.column("toxic").to_pylist())
            grades = toxic * np.maximum(1, np.searchsorted(GRADE_STARTS, words, "right"))
            ends = np.searchsorted(text, np.arange(len(words) + 1))
            parts = [slice(a, b) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(grades), pa.array([column[p] for p in parts], pa.list_(pa.int64())),
                 pa.array([value[p] for p in parts], pa.list_(pa.float64()))],
                ["grade", "columns", "values"],
            )

    made = sample.mapInArrow(rows, "grade long, columns array<long>, values array<double>").toArrow()
    columns, values = made.column("columns").to_pylist(), made.column("values").to_pylist()
    row = np.repeat(np.arange(len(columns)), [len(c) for c in columns])
    column = np.array(list(chain.from_iterable(columns)), np.int64)
    value = np.array(list(chain.from_iterable(values)), np.float64)
    grades = made.column("grade").to_numpy()
    weights, bounds = fit_ordinal(row, column, value, grades, len(features))
    severity = expected_grades(np.bincount(row, weights[column] * value, len(grades)), bounds)
    return SeverityModel(features, weights, bounds, best_cut(severity, grades > 0))


def expected_severity(model: SeverityModel):
    """A column function: from a text column to its expected grade."""
    index = {f: i for i, f in enumerate(model.features)}

    def score(column: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for texts in text_slices(column):
            text, feature, value, _ = telling_counts(texts, index)
            level = np.bincount(text, model.weights[feature] * value, len(texts))
            found.append(expected_grades(level, model.bounds))
        return pa.array(np.concatenate(found))

    score.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    docs = documents(spark, base_dir)
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    model = severity_model(docs, labels)
    severity = expected_severity(model)("text")
    return docs.select("doc_id", severity.alias("severity")).withColumn(
        "toxic", F.col("severity") >= model.toxic_from
    )
