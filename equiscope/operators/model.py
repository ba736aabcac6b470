"""Logistic regression training, coefficients and scoring with MLlib.

The fitted model minimizes ``0.5 * |w|^2 + C * sum_i s_i * log(1 + exp(-y_i
(w.x_i + b)))`` (L2, ``C = 1`` by default, the intercept not penalized).

Up to ``NEWTON_SLOTS`` vector slots, Newton's method finds the optimum in a few
passes over the rows: each task sums loss, gradient and curvature of its rows,
and the sums are added up as a tree. Its result is kept as MLlib's model.

With more slots MLlib's distributed L-BFGS runs, which needs many more passes but no
square matrix. It minimizes the weighted *mean* loss plus ``regParam / 2 * |w|^2``,
so the same optimum is reached with ``regParam = 1 / (C * sum_i s_i)``,
``elasticNetParam = 0`` and ``standardization = False`` (the penalty acts on the
coefficients of the already standardized features). Either way nothing is
collected but sums and coefficients.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from equiscope.operators.features import FeatureStats, coded_features, preprocessing_stages

MAX_ITER = 1000
TOLERANCE = 1e-14
NEWTON_SLOTS = 500


@dataclass
class FittedModel:
    stats: FeatureStats
    pipeline: PipelineModel
    probability_col: str

    @property
    def logistic(self) -> LogisticRegressionModel:
        return self.pipeline.stages[-1]

    def coefficients(self) -> list[tuple[str, str, float]]:
        """``(name, raw_feature, coefficient)`` per vector slot."""
        coef = self.logistic.coefficients.toArray().tolist()
        return list(zip(self.stats.names, self.stats.raw_of, coef))

    @property
    def intercept(self) -> float:
        return float(self.logistic.intercept)


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch as one value, column after column, so that later passes don't convert its rows again."""
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]
        yield pa.RecordBatch.from_pydict({"block": [np.concatenate(columns).tobytes()]})


def _task_sums(theta: np.ndarray, numeric: int, sizes: list[int], weights: int = 1, which: int = 0) -> Callable:
    """Sums over a task's rows at ``theta``, whose last entry is the intercept.

    The rows end with their label and ``weights`` weights, of which number ``which`` counts. The sums are the weight, the weight of label 1, the loss, its gradient and its curvature.
    """

    def sums(blocks: Iterable[Row]) -> Iterator[np.ndarray]:
        width = len(theta)
        total = np.zeros(3 + width + width * width)
        for (block,) in blocks:
            columns = np.frombuffer(block).reshape(numeric + len(sizes) + 1 + weights, -1)
            coded, y, s = columns[: -1 - weights], columns[-1 - weights], columns[which - weights]
            x = np.zeros((len(y), width))
            x[:, -1] = 1.0
            for slot, values in enumerate(coded[:numeric]):
                x[:, slot] = values
            first = numeric
            for size, places in zip(sizes, coded[numeric:]):
                known = np.flatnonzero(places < size)
                x[known, first + places[known].astype(int)] = 1.0
                first += size
            z = x @ theta
            p = 0.5 * (1.0 + np.tanh(0.5 * z))
            total[:3] += s.sum(), (s * y).sum(), (s * (np.logaddexp(0.0, z) - y * z)).sum()
            total[3 : 3 + width] += (s * (p - y)) @ x
            total[3 + width :] += (x.T @ (x * (s * p * (1.0 - p))[:, None])).ravel()
        yield total

    return sums


def newton_coefficients(rows: DataFrame, stats: FeatureStats, label: str, weights: Sequence[Column], c: float,
                        tol: float = TOLERANCE, most: int = 50) -> list[np.ndarray | None]:
    """The optimal coefficients under each of ``weights``, the intercept last.

    The rows are coded once for all of them. The last step is the one that promises a relative improvement
    of at most ``tol``. ``None`` if there is no finite optimum, as with a single label, or ``most`` passes
    don't reach it.
    """
    coded, sizes = coded_features(stats, rows, F.col(label).cast("double"), *[w.cast("double") for w in weights])
    blocks = coded.mapInArrow(_packed, "block binary").rdd.persist(StorageLevel.MEMORY_AND_DISK)

    def sums(which: int, theta: np.ndarray) -> np.ndarray:
        width = len(theta)
        return blocks.mapPartitions(_task_sums(theta, len(stats.numeric), sizes, len(weights), which)).treeAggregate(
            np.zeros(3 + width + width * width), np.add, np.add
        )

    try:
        return [_newton(partial(sums, i), len(stats.names) + 1, c, tol, most) for i in range(len(weights))]
    finally:
        blocks.unpersist()


def _newton(sums: Callable, width: int, c: float, tol: float, most: int) -> np.ndarray | None:
    """The optimum found with the ``sums`` over all rows at any coefficients."""
    penalty = np.append(np.ones(width - 1), 0.0)
    theta, step, lowest = np.zeros(width), np.zeros(width), np.inf
    try:
        for _ in range(most):
            found = sums(theta)
            total, positive, loss = found[:3]
            if not total:
                raise ValueError("no training rows")
            if positive in (0.0, total):
                return None
            value = c * loss + 0.5 * (penalty * theta) @ theta
            if not value <= lowest + 1e-12 * abs(lowest):
                step = step / 2  # too far: go back half of the way
                theta = theta + step
                continue
            lowest = value
            curvature = c * found[3 + width :].reshape(width, width) + np.diag(penalty)
            gradient = c * found[3 : 3 + width] + penalty * theta
            step = np.linalg.solve(curvature, gradient)
            theta = theta - step
            if gradient @ step <= tol * value:
                return theta
    except np.linalg.LinAlgError:
        return None
    return None


def _with_coefficients(lr: LogisticRegression, theta: np.ndarray, df: DataFrame) -> LogisticRegressionModel:
    """MLlib's model with the coefficients ``theta``, which serve as both bounds of a fit without iterations."""
    width = len(theta) - 1
    # Three rows in which every feature varies, as a fit needs them.
    rows = [(float(v > 0), Vectors.dense([v] * width)) for v in (-1.0, 0.0, 1.0)]
    weights, intercept = DenseMatrix(1, width, theta[:-1].tolist()), Vectors.dense([theta[-1]])
    fixed = lr.copy().setMaxIter(0)
    fixed.setLowerBoundsOnCoefficients(weights).setUpperBoundsOnCoefficients(weights)
    fixed.setLowerBoundsOnIntercepts(intercept).setUpperBoundsOnIntercepts(intercept)
    return fixed.fit(df.sparkSession.createDataFrame(rows, [lr.getLabelCol(), lr.getFeaturesCol()]).coalesce(1))


def train_logistic(
    df: DataFrame,
    stats: FeatureStats,
    label: str = "label",
    weight: str | None = None,
    c: float = 1.0,
    tag: str = "m",
    max_iter: int = MAX_ITER,
    tol: float = TOLERANCE,
) -> FittedModel:
    """Fit preprocessing (from ``stats``) plus an L2 logistic regression.

    ``tag`` names the output columns (``features_<tag>``,
    ``probability_<tag>`` ...), so several models can score one DataFrame.
    ``max_iter`` is that of L-BFGS.
    """
    return train_each(df, stats, {tag: weight}, label, c, max_iter, tol)[0]


def train_each(
    df: DataFrame,
    stats: FeatureStats,
    weights: dict[str, str | None],
    label: str = "label",
    c: float = 1.0,
    max_iter: int = MAX_ITER,
    tol: float = TOLERANCE,
) -> list[FittedModel]:
    """The models of :func:`train_logistic` for several weights of the same rows.

    ``weights`` gives the weight column, or ``None``, by ``tag``. Newton's method reads and codes the rows once for all.
    """
    thetas = [None] * len(weights)
    if len(stats.names) <= NEWTON_SLOTS:
        columns = [F.col(w) if w else F.lit(1.0) for w in weights.values()]
        thetas = newton_coefficients(df, stats, label, columns, c, tol)
    return [_fitted(df, stats, label, w, c, tag, max_iter, tol, theta) for (tag, w), theta in zip(weights.items(), thetas)]


def _fitted(df: DataFrame, stats: FeatureStats, label: str, weight: str | None, c: float, tag: str, max_iter: int,
            tol: float, theta: np.ndarray | None) -> FittedModel:
    """The model with the coefficients ``theta``, or without them that of L-BFGS."""
    feats = f"features_{tag}"
    lr = LogisticRegression(
        featuresCol=feats,
        labelCol=label,
        predictionCol=f"prediction_{tag}",
        probabilityCol=f"probability_{tag}",
        rawPredictionCol=f"raw_{tag}",
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    stages = preprocessing_stages(stats, feats, prefix=f"__{tag}")
    if theta is not None:
        return FittedModel(stats, PipelineModel([*stages, _with_coefficients(lr, theta, df)]), f"probability_{tag}")
    total = df.agg(F.sum(F.col(weight)) if weight else F.count(F.lit(1))).first()[0]
    if not total:
        raise ValueError("no training rows")
    lr.setRegParam(1.0 / (c * float(total)))
    if weight:
        lr.setWeightCol(weight)
    train = df.withColumn(label, F.col(label).cast("double"))
    return FittedModel(stats, Pipeline(stages=[*stages, lr]).fit(train), f"probability_{tag}")


def positive_probability(model: FittedModel) -> Column:
    return vector_to_array(F.col(model.probability_col)).getItem(1)


def score(model: FittedModel, df: DataFrame, out: str = "positive_probability") -> DataFrame:
    """Add the approval probability ``out``; one narrow pass, no shuffle."""
    scored = model.pipeline.transform(df)
    return scored.withColumn(out, positive_probability(model)).select(*df.columns, out)


def coefficient_table(model: FittedModel, spark) -> DataFrame:
    """``name, raw_feature, coefficient`` rows plus the ``intercept`` row."""
    rows = [(n, r, float(v)) for n, r, v in model.coefficients()]
    rows.append(("intercept", None, model.intercept))
    return spark.createDataFrame(rows, "name string, raw_feature string, coefficient double")


def top_encoded_features(coefs: DataFrame, top: int = 10) -> DataFrame:
    """Encoded features ranked by ``|coefficient|``, ties by name."""
    ranked = coefs.filter(F.col("name") != "intercept").withColumn("importance", F.abs("coefficient"))
    best = ranked.orderBy(F.desc("importance"), F.asc("name")).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("name"))).cast("int").alias("rank"),
        "name", "raw_feature", "coefficient", "importance",
    )


def top_raw_features(coefs: DataFrame, top: int = 10) -> DataFrame:
    """Raw columns ranked by the sum of their features' ``|coefficient|``."""
    per_raw = (
        coefs.filter(F.col("name") != "intercept")
        .groupBy("raw_feature")
        .agg(F.sum(F.abs("coefficient")).alias("importance"))
    )
    best = per_raw.orderBy(F.desc("importance"), F.asc("raw_feature")).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("raw_feature"))).cast("int").alias("rank"),
        "raw_feature", "importance",
    )
