"""Exact and approximate medians of several numeric columns at once.

Spark's exact ``median`` keeps every distinct value of a column in one
aggregation buffer, which does not hold for a column with billions of
distinct values. :func:`exact_medians` instead narrows a bracket around the
middle ranks:

1. one aggregate counts, per column, the values below the bracket, inside
   it, and estimates the distinct values inside it;
2. if a bracket still holds more than ``collect_limit`` distinct values, an
   approximate quantile of the values inside it (rank error at most
   ``1 / accuracy`` of the bracket) tightens it, and step 1 repeats;
3. otherwise the distinct values in the bracket are counted exactly in a
   distributed aggregate and only that bounded table reaches the driver,
   where the middle ranks are read off it.

Each round shrinks a bracket by a factor of about ``accuracy / 8``, so a
trillion rows need three or four passes; a table with fewer distinct values
than the limit needs two. A bracket that misses a middle rank or doesn't
shrink is drawn again with a finer quantile, which in the end is exact, so
every median is found. All columns share each pass. NaN counts as missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscope.functions.columns import nan_to_null

ACCURACY = 10_000
COLLECT_LIMIT = 50_000
#: Brackets with so few distinct values are never narrowed further.
LEAST_COLLECTED = 16
MAX_ACCURACY = 2**31 - 1


def _in(c, lo, hi):
    x = F.col(c)
    cond = x.isNotNull()
    if lo is not None:
        cond = cond & (x >= F.lit(lo))
    if hi is not None:
        cond = cond & (x <= F.lit(hi))
    return cond


def exact_medians(
    df: DataFrame,
    columns: Sequence[str],
    collect_limit: int = COLLECT_LIMIT,
    accuracy: int = ACCURACY,
) -> dict[str, float | None]:
    """Exact median (mean of the two middle values for an even count) of
    the non-missing values of each column; ``None`` for an empty column."""
    cols = list(columns)
    if not cols:
        return {}
    vals = df.select(*[nan_to_null(c).alias(c) for c in cols])
    counts = vals.agg(*[F.count(c).alias(c) for c in cols]).first()
    result: dict[str, float | None] = {}
    state = {}
    for c in cols:
        n = int(counts[c])
        if n == 0:
            result[c] = None
        else:
            state[c] = {"lo": None, "hi": None, "k1": (n - 1) // 2, "k2": n // 2, "accuracy": accuracy, "drawn": None}
    while state:
        aggs = []
        for c, s in state.items():
            inside = _in(c, s["lo"], s["hi"])
            below = F.col(c) < F.lit(s["lo"]) if s["lo"] is not None else F.lit(False)
            aggs += [
                F.count_if(below).alias(f"{c}__below"),
                F.count_if(inside).alias(f"{c}__in"),
                F.approx_count_distinct(F.when(inside, F.col(c))).alias(f"{c}__nd"),
            ]
        row = vals.agg(*aggs).first()
        small, narrow = [], []
        for c, s in state.items():
            s["below"], s["in"] = int(row[f"{c}__below"]), int(row[f"{c}__in"])
            if not (s["below"] <= s["k1"] and s["k2"] < s["below"] + s["in"]):
                # The approximate bracket missed a middle rank: widen fully.
                s.update(lo=None, hi=None, accuracy=min(4 * s["accuracy"], MAX_ACCURACY))
                continue
            (small if int(row[f"{c}__nd"]) <= max(collect_limit, LEAST_COLLECTED) else narrow).append(c)
        if small:
            stacked = vals.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"))
                            for c in small
                        ]
                    )
                )
            )
            cond = F.lit(False)
            for c in small:
                s = state[c]
                cond = cond | ((F.col("feature") == c) & _in("value", s["lo"], s["hi"]))
            table = stacked.filter(cond).groupBy("feature", "value").count().collect()
            per: dict[str, list[tuple[float, int]]] = {c: [] for c in small}
            for r in table:
                per[r["feature"]].append((r["value"], r["count"]))
            for c in small:
                s = state.pop(c)
                result[c] = _middle(sorted(per[c]), s["k1"] - s["below"], s["k2"] - s["below"])
        if narrow:
            aggs = []
            for c in narrow:
                s = state[c]
                n_in = max(s["in"], 1)
                slack = 4.0 / s["accuracy"]
                p1 = max(0.0, (s["k1"] - s["below"]) / n_in - slack)
                p2 = min(1.0, (s["k2"] - s["below"] + 1) / n_in + slack)
                aggs.append(
                    F.percentile_approx(
                        F.when(_in(c, s["lo"], s["hi"]), F.col(c)), [p1, p2], s["accuracy"]
                    ).alias(c)
                )
            row = vals.agg(*aggs).first()
            for c in narrow:
                s, (lo, hi) = state[c], map(float, row[c])
                if s["drawn"] == (lo, hi):
                    s["accuracy"] = min(4 * s["accuracy"], MAX_ACCURACY)
                s.update(lo=lo, hi=hi, drawn=(lo, hi))
    return result


def _middle(values: list[tuple[float, int]], r1: int, r2: int) -> float:
    """Mean of the values at 0-based ranks ``r1`` and ``r2`` of a sorted
    (value, count) list."""
    seen, v1, v2 = 0, None, None
    for v, n in values:
        if v1 is None and r1 < seen + n:
            v1 = v
        if r2 < seen + n:
            v2 = v
            break
        seen += n
    if v1 is None or v2 is None:
        raise RuntimeError("median ranks fall outside the collected bracket")
    return (float(v1) + float(v2)) / 2.0


def approx_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = ACCURACY
) -> dict[str, float | None]:
    """Approximate medians in one pass: the rank of each result is within
    ``count / accuracy`` of the middle rank."""
    cols = list(columns)
    if not cols:
        return {}
    row = df.agg(
        *[F.percentile_approx(nan_to_null(c), 0.5, accuracy).alias(c) for c in cols]
    ).first()
    return {c: (None if row[c] is None else float(row[c])) for c in cols}
