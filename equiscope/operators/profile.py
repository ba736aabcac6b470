"""Dataset profiles: group and outcome distributions, imbalance flags,
feature profiles and quick summaries of an uploaded table.

Each profile is one aggregate over the rows (partial aggregation first, so
a dominant group is combined map-side); shares and ratios are computed on
the small aggregated tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equiscope.functions.columns import as_text, intersectional_key, nan_to_null, ratio
from equiscope.functions.quantiles import approx_medians, exact_medians

GROUP_RATIO_LIMIT = 0.60
GROUP_SHARE_LIMIT = 0.20
TARGET_RATIO_LIMIT = 0.50
TARGET_SHARE_LIMIT = 0.30
TOP_CATEGORIES = 12


def _share(count: str = "count", by: Sequence[str] = ()):
    total = F.sum(count).over(Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0)))
    return ratio(F.col(count), total)


def group_distribution(rows: DataFrame, grp: str = "grp", label: str = "label") -> DataFrame:
    """Per group: row count, share of all rows and observed positive rate."""
    agg = rows.groupBy(grp).agg(
        F.count(F.lit(1)).alias("count"), F.avg(F.col(label).cast("double")).alias("positive_rate")
    )
    return agg.select(grp, "count", _share().alias("share"), "positive_rate")


def target_distribution(rows: DataFrame, target: str) -> DataFrame:
    """Per outcome value (as text): row count and share of all rows."""
    agg = rows.groupBy(as_text(target).alias("label")).agg(F.count(F.lit(1)).alias("count"))
    return agg.select("label", "count", _share().alias("share"))


def imbalance(
    rows: DataFrame,
    feature_count: int,
    by: Sequence[str] = (),
    grp: str = "grp",
    label: str = "label",
) -> DataFrame:
    """Row and feature counts, count ratios and imbalance flags.

    Groups are imbalanced when smallest/largest < 0.60 or the smallest
    share < 0.20; outcome classes when smallest/largest < 0.50 or the
    smallest share < 0.30. With a single group or class the ratio is 1.
    Note that with six or more groups some share is below 0.20, so the
    group flag always fires; the limits are module constants.
    """
    g = rows.groupBy(*by, grp).agg(F.count(F.lit(1)).alias("n"))
    t = rows.groupBy(*by, label).agg(F.count(F.lit(1)).alias("n"))
    gs = g.groupBy(*by).agg(F.sum("n").alias("row_count"), F.min("n").alias("g_min"), F.max("n").alias("g_max"))
    ts = t.groupBy(*by).agg(F.min("n").alias("t_min"), F.max("n").alias("t_max"), F.sum("n").alias("t_rows"))
    key = list(by) or ["_one"]
    if not by:
        gs, ts = gs.withColumn("_one", F.lit(1)), ts.withColumn("_one", F.lit(1))
    j = gs.join(ts, key)
    group_ratio = ratio(F.col("g_min"), F.col("g_max"))
    target_ratio = ratio(F.col("t_min"), F.col("t_max"))
    return j.select(
        *by,
        F.col("row_count").cast("long").alias("row_count"),
        F.lit(int(feature_count)).alias("feature_count"),
        group_ratio.alias("group_ratio"),
        target_ratio.alias("target_ratio"),
        ((group_ratio < GROUP_RATIO_LIMIT) | (ratio(F.col("g_min"), F.col("row_count")) < GROUP_SHARE_LIMIT)).alias(
            "group_imbalanced"
        ),
        ((target_ratio < TARGET_RATIO_LIMIT) | (ratio(F.col("t_min"), F.col("t_rows")) < TARGET_SHARE_LIMIT)).alias(
            "target_imbalanced"
        ),
    )


def _dtype_name(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "int"
    if isinstance(dtype, T.BooleanType):
        return "bool"
    return "double"


def numeric_profile(df: DataFrame, features: Sequence[str], exact: bool = True) -> DataFrame:
    """Per numeric feature: type name, median (the default of an input
    form), minimum and maximum of non-missing values; 0, 0, 1 when empty.

    ``exact=False`` uses an approximate median for very large tables (rank
    within 1/10,000 of the count); minimum and maximum stay exact.
    """
    feats = list(features)
    medians = exact_medians(df, feats) if exact else approx_medians(df, feats)
    mm = df.agg(
        *[F.min(nan_to_null(c)).alias(f"{c}__min") for c in feats],
        *[F.max(nan_to_null(c)).alias(f"{c}__max") for c in feats],
    ).first()
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for c in feats:
        med = medians[c]
        if med is None:
            rows.append((c, _dtype_name(types[c]), 0.0, 0.0, 1.0))
        else:
            rows.append((c, _dtype_name(types[c]), float(med), float(mm[f"{c}__min"]), float(mm[f"{c}__max"])))
    return df.sparkSession.createDataFrame(
        rows, "feature string, dtype string, default double, min double, max double"
    )


def categorical_profile(df: DataFrame, features: Sequence[str], top: int = TOP_CATEGORIES) -> DataFrame:
    """Per categorical feature, its ``top`` most frequent non-NULL values
    (ties by value in code-point order); rank 1 is the default.

    The rank filter lets Spark keep a per-partition top-k before the
    window's shuffle, so a high-cardinality feature never gathers all its
    values in one task.
    """
    long = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("feature"), as_text(c).alias("value")) for c in features])
        )
    ).filter(F.col("value").isNotNull())
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("feature").orderBy(F.desc("count"), F.asc("value"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("feature", F.col("rank").cast("int"), "value", "count")
    )


def feature_profiles(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> list[dict]:
    """What an input form needs to know about each feature: its type and default, the range of
    a numeric one, and the most frequent values of another."""
    found = []
    if numeric:
        found = [r.asDict() | {"values": []} for r in numeric_profile(df, numeric).collect()]
    top: dict[str, list[str]] = {c: [] for c in categorical}
    if categorical:
        for r in categorical_profile(df, categorical).orderBy("feature", "rank").collect():
            top[r["feature"]].append(r["value"])
    types = {f.name: f.dataType for f in df.schema.fields}
    return found + [
        {"feature": c, "dtype": "bool" if isinstance(types[c], T.BooleanType) else "string",
         "default": values[0] if values else "", "min": None, "max": None, "values": values}
        for c, values in top.items()
    ]


def quick_profile(
    df: DataFrame, target: str, sensitive: str, second: str, approximate: bool = False,
    rsd: float = 0.01,
) -> DataFrame:
    """Rows, columns, candidate features, outcome values and group counts.

    The single-attribute group count skips missing values; the
    intersectional count (``sensitive`` with ``second``) counts them as
    ``Unknown``. ``approximate=True`` estimates the distinct counts with
    HyperLogLog++ (relative standard deviation ``rsd``).
    """
    key = intersectional_key([sensitive, second])
    n_cols = len(df.columns)

    def dc(c):
        return F.approx_count_distinct(c, rsd) if approximate else F.count_distinct(c)

    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(n_cols).alias("column_count"),
        F.lit(n_cols - 1).alias("candidate_features"),
        dc(F.col(target)).alias("target_values"),
        dc(F.col(sensitive)).alias("group_count"),
        dc(key).alias("intersectional_group_count"),
    )


def preview_rows(df: DataFrame, key: str, n: int = 12) -> DataFrame:
    """The ``n`` rows with the smallest ``key`` (a take-ordered top-n)."""
    return df.orderBy(key).limit(n)
