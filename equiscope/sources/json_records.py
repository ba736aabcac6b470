"""Applicant records from JSON scoring payloads.

A payload (surrounding white space ignored) is one JSON object, which is
one record, or an array of objects, one record per element in order. Any
other payload, and one whose record lacks a required feature key, yields no
record but a quarantine row with one of these reasons, the first that applies:

* ``invalid_json``: it isn't exactly one valid JSON value;
* ``not_records``: it is neither an object nor an array of objects;
* ``missing_feature``: a record lacks a key, listed in ``missing_features``.
  A null value isn't missing.

Parsing is built-in ``from_json`` (JVM side, no Python per row), held to the
JSON standard. Each record becomes a ``map<string,string>`` so that a number
written as a string reads as that number, JSON null reads as NULL, and key
presence can be told apart from a null value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The applicant features a scoring record carries, with their types.
RECORD_FIELDS = T.StructType(
    [
        T.StructField("age", T.LongType()),
        T.StructField("income", T.DoubleType()),
        T.StructField("credit_score", T.DoubleType()),
        T.StructField("employment_years", T.DoubleType()),
        T.StructField("education_level", T.StringType()),
        T.StructField("loan_amount", T.DoubleType()),
        T.StructField("term_months", T.LongType()),
        T.StructField("purpose", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("product", T.StringType()),
    ]
)

MAP = "map<string,string>"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
QUARANTINE = "reason string, missing_features array<string>"


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.LongType):
        whole = text.try_cast("bigint")
        via = text.try_cast("double")
        return F.coalesce(whole, F.when(via == F.floor(via), via.cast("bigint")))
    return text.try_cast(dtype.simpleString())


def _once(**columns: Column) -> Column:
    """``columns`` as generated ones, computed once a row. Others would be parsed anew wherever a later step names them."""
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))


def _wrapped(value: Column) -> tuple[Column, Column]:
    """A JSON value as the only element of an array, and as the only one of an object."""
    return F.concat(F.lit("["), value, F.lit("]")), F.concat(F.lit('{"v":'), value, F.lit("}"))


def parse_payloads(
    requests: DataFrame,
    id_col: str = "request_id",
    payload: str = "payload",
    fields: T.StructType = RECORD_FIELDS,
    required: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Split requests into typed records and a quarantine.

    Returns ``(records, quarantine)``: records hold ``id_col``,
    ``record_index`` and one column per field; quarantine rows hold
    ``id_col``, ``reason`` and ``missing_features`` (in code-point order).
    ``required`` keys must stand in every record of a request.
    """
    return split_parsed(parsed_payloads(requests, id_col, payload, fields, required), id_col, fields)


def split_parsed(
    parsed: DataFrame, id_col: str = "request_id", fields: T.StructType = RECORD_FIELDS
) -> tuple[DataFrame, DataFrame]:
    """The records and the quarantine in the result of :func:`parsed_payloads`."""
    records = parsed.filter(F.col("_reason").isNull() & F.col("record_index").isNotNull())
    quarantine = parsed.filter(F.col("_reason").isNotNull())
    return (
        records.select(id_col, "record_index", *[f.name for f in fields.fields]),
        quarantine.select(id_col, F.col("_reason").alias("reason"), F.col("_lacking").alias("missing_features")),
    )


def parsed_payloads(
    requests: DataFrame,
    id_col: str = "request_id",
    payload: str = "payload",
    fields: T.StructType = RECORD_FIELDS,
    required: Sequence[str] = (),
) -> DataFrame:
    """Records and quarantined requests in one table, for jobs that keep it to write both."""
    p = F.col(payload)  # white space around it doesn't matter to from_json
    # from_json stops after the first value. What is behind it shows inside brackets, unless it begins
    # with a closing one; then it shows inside braces.
    listed, held = _wrapped(p)
    first = F.substring(F.ltrim(p, F.lit(" \t\r\n")), 1, 1)
    closed = F.from_json(held, "_bad string", STRICT | {"columnNameOfCorruptRecord": "_bad"})["_bad"].isNull()
    # An element that is no object, even a text that looks like one, makes no map.
    parsed = requests.select(F.col(id_col), p.alias("_payload"), _once(
        _object=F.when(first == "{", F.from_json(listed, f"array<{MAP}>", STRICT)),
        _arrays=F.when(first == "[", F.from_json(listed, f"array<array<{MAP}>>", STRICT)),
        _closed=closed,
    ))
    maps = F.when(F.size("_object") == 1, F.col("_object")).when(F.size("_arrays") == 1, F.element_at("_arrays", 1))
    parsed = parsed.select(id_col, "_payload", "_closed", maps.alias("_maps")).withColumn(
        "_records", F.coalesce(F.col("_closed") & F.forall("_maps", lambda m: m.isNotNull()), F.lit(False))
    )
    # Only a payload that isn't records is parsed again, to tell whether it is valid.
    listed, held = _wrapped(F.col("_payload"))
    valid = (F.size(F.from_json(listed, "array<string>", STRICT)) == 1) & F.from_json(held, MAP, STRICT).isNotNull()
    keys = F.array(*[F.lit(k) for k in sorted(required)])
    lacking = F.flatten(F.transform("_maps", lambda m: F.array_except(keys, F.map_keys(m))))
    parsed = parsed.select(id_col, "_maps", "_records", _once(
        _valid=F.when(F.col("_records"), F.lit(True)).otherwise(valid),
        _missing=F.when(F.col("_records"), F.sort_array(F.array_distinct(lacking))) if required else F.lit(None),
    ))
    reason = (
        F.when(~F.coalesce("_valid", F.lit(False)), F.lit("invalid_json"))
        .when(~F.col("_records"), F.lit("not_records"))
        .when(F.size("_missing") > 0, F.lit("missing_feature"))
    )
    parsed = parsed.withColumn("_reason", reason)
    none = F.array().cast("array<string>")
    # A quarantined request keeps one row, without a record.
    return parsed.select(
        id_col, "_reason",
        F.when(F.col("_reason") == "missing_feature", F.col("_missing")).otherwise(none).alias("_lacking"),
        F.posexplode_outer(F.when(F.col("_reason").isNull(), F.col("_maps"))).alias("record_index", "_m"),
    ).select(
        id_col, "_reason", "_lacking",
        F.col("record_index").cast("int").alias("record_index"),
        *[_typed(F.col("_m")[f.name], f.dataType).alias(f.name) for f in fields.fields],
    )
