"""Column roles, outcome encoding and feature selection.

An audit names one outcome (target) column, one protected (sensitive)
column and optionally several intersectional columns; every other listed
column is a feature. These helpers check the roles against the table,
resolve how the outcome becomes a 0/1 label, and derive the feature list.

Outcome values are read with a distributed ``distinct``; only the distinct
values reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equiscope.functions.columns import as_text


class RoleError(ValueError):
    """A column role cannot be satisfied by the table."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "column") -> None:
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise RoleError(f"{what}(s) not in the table: {missing}")


def drop_incomplete(df: DataFrame, target: str, sensitive: str | Sequence[str]) -> DataFrame:
    """Keep rows whose target and protected value(s) are present.

    Fails when a named column is absent or when no row remains. An empty or
    blank string is a value, not a missing one.
    """
    sens = [sensitive] if isinstance(sensitive, str) else list(sensitive)
    require_columns(df, [target, *sens], "role column")
    cond = F.col(target).isNotNull()
    for c in sens:
        cond = cond & F.col(c).isNotNull()
    kept = df.filter(cond)
    if kept.isEmpty():
        raise RoleError(f"no row has both {target!r} and {sens} present")
    return kept


def distinct_outcomes(df: DataFrame, target: str) -> list[str]:
    """Texts of the distinct non-NULL outcome values, in the order of the values."""
    values = df.select(F.col(target).alias("v")).filter(F.col("v").isNotNull()).distinct()
    return [r["text"] for r in values.orderBy("v").select(as_text("v").alias("text")).collect()]


def outcome_values(df: DataFrame, target: str, least: int = 2) -> DataFrame:
    """Distinct non-NULL outcome texts with their 1-based code-point rank.

    Fails when fewer than ``least`` values exist.
    """
    texts = df.select(as_text(target).alias("value")).filter(F.col("value").isNotNull()).distinct()
    found = [r["value"] for r in texts.limit(least).collect()]
    if len(found) < least:
        raise RoleError(f"{target!r} needs at least {least} outcome value(s), found {found}")
    return texts.select("value", F.row_number().over(Window.orderBy("value")).alias("position"))


def str_of(v) -> str:
    """Text form of a value as Spark casts it (``true``, ``1``, ``0.5``)."""
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


# Words that suggest a positive decision, tried in this order.
POSITIVE_HINTS = ("1", "true", "yes", "approved", "accept", "selected", "hire", "pass", "positive", "good")


def guess_positive_label(values: DataFrame, value: str = "value") -> DataFrame:
    """Guess the positive outcome from hint words.

    For the first hint (in order) contained in any trimmed, lower-cased
    value, the first such value in code-point order wins; with no hint, the
    last value. Being a substring test, ``not approved`` also matches.
    """
    norm = F.lower(F.trim(F.col(value)))
    rank: Column = F.lit(None).cast("int")
    for i, hint in reversed(list(enumerate(POSITIVE_HINTS))):
        rank = F.when(norm.contains(hint), F.lit(i)).otherwise(rank)
    ranked = values.select(F.col(value).alias("v"), rank.alias("r"))
    return ranked.agg(
        F.coalesce(
            F.min_by("v", F.when(F.col("r").isNotNull(), F.struct("r", "v"))),
            F.max("v"),
        ).alias("positive_label")
    )


@dataclass(frozen=True)
class TargetConfig:
    """How an outcome column becomes a binary audit target."""

    mode: str
    positive_label: str
    negative_label: str
    grouped_negative_values: list[str] = field(default_factory=list)
    original_values: list[str] = field(default_factory=list)

    @property
    def created_binary_target(self) -> bool:
        return self.mode == "binarized"

    @property
    def mapping(self) -> dict[str, int]:
        return {self.negative_label: 0, self.positive_label: 1}


def resolve_target(
    values: Sequence, positive: str | None = None, negative: str | None = None
) -> TargetConfig:
    """Resolve the 0/1 encoding from the distinct outcome values, given in ascending order.

    * No positive named (``native_binary``): exactly two values must exist;
      the higher (numeric order for numbers, code-point order for text) is 1.
    * A named positive is always 1 and must be present and not the only
      value; with exactly two values the mode is ``custom_binary``, with
      more ``binarized``. A blank negative name becomes the only other
      value, else ``Other``; a name equal to the positive becomes
      ``Not <positive>``.
    """
    ordered = [str_of(v) for v in values]
    texts = sorted(set(ordered))
    if positive is None or str(positive) == "":
        if len(texts) != 2:
            raise RoleError(
                f"without a positive label the outcome must have exactly two values, found {texts}"
            )
        low, high = ordered[0], ordered[-1]
        return TargetConfig("native_binary", high, low, [low], texts)
    pos = str(positive)
    if pos not in texts:
        raise RoleError(f"positive label {pos!r} is not an outcome value {texts}")
    others = [t for t in texts if t != pos]
    if not others:
        raise RoleError(f"positive label {pos!r} is the only outcome value")
    neg = None if negative is None or str(negative).strip() == "" else str(negative)
    if neg is None:
        neg = others[0] if len(others) == 1 else "Other"
    elif neg == pos:
        neg = f"Not {pos}"
    mode = "custom_binary" if len(texts) == 2 else "binarized"
    return TargetConfig(mode, pos, neg, others, texts)


def target_label(target: str, config: TargetConfig) -> Column:
    """1 when the outcome's text equals the positive label, else 0."""
    return (as_text(target) == F.lit(config.positive_label)).cast("int")


def binarize_target(df: DataFrame, target: str, config: TargetConfig) -> DataFrame:
    """Add ``audit_target`` (positive or negative name) and ``label``."""
    label = target_label(target, config)
    return df.select(
        "*",
        F.when(label == 1, F.lit(config.positive_label))
        .otherwise(F.lit(config.negative_label))
        .alias("audit_target"),
        label.alias("label"),
    )


def apply_target_mapping(c: str | Column, mapping: Mapping[str, int]) -> Column:
    """Look an outcome up in a stored mapping with text keys.

    A value maps when it equals a key as value or as text; any other value
    fails the job with the value named.
    """
    x = F.col(c) if isinstance(c, str) else c
    m = F.create_map(*[a for k, v in mapping.items() for a in (F.lit(str(k)), F.lit(int(v)))])
    hit = F.try_element_at(m, x.cast("string"))
    return F.when(x.isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(
            hit,
            F.raise_error(F.concat(F.lit("outcome value without a mapping: "), x.cast("string"))).cast("int"),
        )
    )


def feature_kind(dtype: T.DataType) -> str | None:
    """``numeric`` or ``categorical``; other types are not features."""
    if isinstance(dtype, T.NumericType):
        return "numeric"
    if isinstance(dtype, (T.StringType, T.BooleanType)):
        return "categorical"
    return None


def select_features(
    schema: T.StructType,
    feature_columns: Sequence[str],
    excluded: Iterable[str],
) -> list[tuple[str, str]]:
    """Listed columns minus excluded ones, numerics first, each kind in
    listed order. Unknown exclusions are ignored; a listed column absent
    from the table fails. Returns ``[(feature, kind), ...]``."""
    types = {f.name: f.dataType for f in schema.fields}
    missing = [c for c in feature_columns if c not in types]
    if missing:
        raise RoleError(f"feature column(s) not in the table: {missing}")
    drop = set(excluded)
    seen: set[str] = set()
    numeric, categorical = [], []
    for c in feature_columns:
        if c in drop or c in seen:
            continue
        seen.add(c)
        kind = feature_kind(types[c])
        if kind == "numeric":
            numeric.append((c, kind))
        elif kind == "categorical":
            categorical.append((c, kind))
    if not numeric and not categorical:
        raise RoleError("no feature column remains after removing protected columns and the target")
    return numeric + categorical


def group_columns(
    sensitive: str, intersectional: Sequence[str] | None, target: str
) -> list[str]:
    """Columns forming the audited group: repeats and the target removed,
    the sensitive column first when the list lacks it."""
    if intersectional is None:
        return [sensitive]
    if not intersectional:
        raise RoleError("empty intersectional column list")
    cols: list[str] = []
    for c in intersectional:
        if c != target and c not in cols:
            cols.append(c)
    if sensitive not in cols:
        cols.insert(0, sensitive)
    return cols
