"""Feature preparation fitted on training rows.

* numeric features: missing values (NULL or NaN) are filled with the exact
  median, then standardized with the mean and *population* standard
  deviation of the filled values (1 for a constant column);
* categorical features (text or boolean): missing values are filled with
  the most frequent value (ties to the smallest text), then one-hot encoded
  with one indicator per training category in code-point order; a value not
  seen in training encodes as all zeros.

The fitted fill values and scales become literals in a ``SQLTransformer``, one
expression per feature. ``StringIndexerModel`` stages and a ``OneHotEncoderModel``
then encode the categories, and a ``VectorAssembler`` joins everything, so the
preprocessing is a stock ``PipelineModel`` stage list that saves, loads and
scores anywhere, in batch or streaming. Numerics come first in the vector,
then the one-hot blocks. Vectors are sparse where that is smaller, so a feature
may have very many categories: the driver holds their names, as it holds the
model's coefficients.

Fitting takes one pass for the category counts (a distributed aggregate of
(feature, value) pairs, of which only the bounded vocabulary reaches the
driver), the passes of :func:`equiscope.functions.quantiles.exact_medians`,
and one pass for the means and deviations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope.functions.columns import as_text, nan_to_null
from equiscope.functions.quantiles import approx_medians, exact_medians


@dataclass
class FeatureStats:
    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    vocab: dict[str, list[str]] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        """Names of the vector slots: numeric columns, then ``<column>_<value>``."""
        return [*self.numeric, *[f"{c}_{v}" for c in self.categorical for v in self.vocab[c]]]

    @property
    def raw_of(self) -> list[str]:
        """Raw column of every vector slot."""
        return [*self.numeric, *[c for c in self.categorical for _ in self.vocab[c]]]

    def to_dict(self) -> dict:
        return {
            "numeric": self.numeric, "categorical": self.categorical, "medians": self.medians,
            "means": self.means, "stds": self.stds, "modes": self.modes, "vocab": self.vocab,
        }


def category_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Per column, ``[(value, count), ...]`` of its non-NULL texts."""
    if not columns:
        return {}
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("f"), as_text(c).alias("v")) for c in columns]))
    ).filter(F.col("v").isNotNull())
    counts = long.groupBy("f", "v").agg(F.count(F.lit(1)).alias("n"))
    out: dict[str, list] = {c: [] for c in columns}
    for r in counts.collect():
        out[r["f"]].append((r["v"], r["n"]))
    return out


def fit_statistics(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], exact_median: bool = True,
) -> FeatureStats:
    """Fit fill values, scaling and vocabularies on ``df`` (training rows)."""
    stats = FeatureStats(list(numeric), list(categorical))
    meds = exact_medians(df, stats.numeric) if exact_median else approx_medians(df, stats.numeric)
    stats.medians = {c: (0.0 if v is None else float(v)) for c, v in meds.items()}
    if stats.numeric:
        filled = [F.coalesce(nan_to_null(c), F.lit(stats.medians[c])) for c in stats.numeric]
        row = df.agg(
            *[F.avg(x).alias(f"{c}__m") for c, x in zip(stats.numeric, filled)],
            *[F.stddev_pop(x).alias(f"{c}__s") for c, x in zip(stats.numeric, filled)],
        ).first()
        for c in stats.numeric:
            mean = row[f"{c}__m"]
            sd = row[f"{c}__s"]
            stats.means[c] = 0.0 if mean is None else float(mean)
            stats.stds[c] = 1.0 if (sd is None or sd == 0.0) else float(sd)
    counts = category_counts(df, stats.categorical)
    for c in stats.categorical:
        pairs = counts.get(c, [])
        if pairs:
            stats.modes[c] = min(pairs, key=lambda p: (-p[1], p[0]))[0]
        else:
            stats.modes[c] = None
        stats.vocab[c] = sorted(v for v, _ in pairs)
    return stats


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _s(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _num(x: float) -> str:
    return f"CAST({float(x)!r} AS DOUBLE)"


def transform_sql(stats: FeatureStats, prefix: str = "__f") -> str:
    """SELECT that adds every feature filled and scaled: ``<prefix>0``, ``<prefix>1``, ..."""
    exprs = []
    for c in stats.numeric:
        x = f"CAST({_q(c)} AS DOUBLE)"
        filled = f"coalesce(CASE WHEN isnan({x}) THEN NULL ELSE {x} END, {_num(stats.medians[c])})"
        exprs.append(f"({filled} - {_num(stats.means[c])}) / {_num(stats.stds[c])}")
    for c in stats.categorical:
        mode = "NULL" if stats.modes[c] is None else _s(stats.modes[c])
        # Category names may not be empty, but values may.
        exprs.append(f"concat('=', coalesce(CAST({_q(c)} AS STRING), {mode}))")
    return "SELECT *, " + ", ".join(f"{x} AS {prefix}{i}" for i, x in enumerate(exprs)) + " FROM __THIS__"


def preprocessing_stages(stats: FeatureStats, output: str = "features", prefix: str = "__f") -> list[Transformer]:
    """Stock stages that add the feature vector ``output``.

    Helper columns whose names begin with ``prefix`` stay in the output;
    callers select the columns they keep.
    """
    if not stats.names:
        raise ValueError("no feature slot to build")
    slots = [f"{prefix}{i}" for i in range(len(stats.numeric))]
    places = {c: f"{prefix}{i}" for i, c in enumerate(stats.categorical, len(slots)) if stats.vocab[c]}
    stages = [SQLTransformer(statement=transform_sql(stats, prefix))]
    if places:
        # Unseen and missing values get an index of their own, which the encoder leaves out.
        stages += [
            StringIndexerModel.from_labels([f"={v}" for v in stats.vocab[c]], text, f"{text}_at", handleInvalid="keep")
            for c, text in places.items()
        ]
        # The encoder takes the sizes from the columns' metadata and needs no rows.
        schema = ", ".join(f"{text} string" for text in places.values())
        no_rows = PipelineModel(stages[1:]).transform(SparkSession.active().createDataFrame([], schema))
        numbered, blocks = ([f"{text}_{kind}" for text in places.values()] for kind in ("at", "is"))
        stages.append(OneHotEncoder(inputCols=numbered, outputCols=blocks, dropLast=True).fit(no_rows))
        slots += blocks
    return [*stages, VectorAssembler(inputCols=slots, outputCol=output, handleInvalid="error")]


def coded_features(stats: FeatureStats, df: DataFrame, *more: Column) -> tuple[DataFrame, list[int]]:
    """Compact input of a fit: scaled numerics, a category's place per categorical feature, ``more`` columns.

    Also returns the number of categories of each categorical feature; an unseen value has that as its place.
    """
    texts = [c for c in stats.categorical if stats.vocab[c]]
    encoders = [s for s in preprocessing_stages(stats, "__x", "__x") if isinstance(s, (SQLTransformer, StringIndexerModel))]
    places = [i for i, c in enumerate(stats.categorical, len(stats.numeric)) if stats.vocab[c]]
    coded = PipelineModel(encoders).transform(df).select(
        *[F.col(f"__x{i}") for i in range(len(stats.numeric))],
        *[F.col(f"__x{i}_at").cast("int").alias(f"__x{i}") for i in places],
        *[c.alias(f"__more{i}") for i, c in enumerate(more)],
    )
    return coded, [len(stats.vocab[c]) for c in texts]


def filled_numeric(stats: FeatureStats) -> list:
    return [F.coalesce(nan_to_null(c), F.lit(stats.medians[c])).alias(c) for c in stats.numeric]


def standardized_numeric(stats: FeatureStats, prefix: str = "z_") -> list:
    return [
        ((F.coalesce(nan_to_null(c), F.lit(stats.medians[c])) - F.lit(stats.means[c])) / F.lit(stats.stds[c])).alias(
            f"{prefix}{c}"
        )
        for c in stats.numeric
    ]


def filled_categorical(stats: FeatureStats) -> list:
    return [F.coalesce(as_text(c), F.lit(stats.modes[c]).cast("string")).alias(c) for c in stats.categorical]
