"""Lossless CSV export and import of decision tables.

RFC 4180 quoting (fields quoted when needed, quotes doubled), NULL written as an
unquoted empty field and an empty string as ``""``, NaN as ``NaN``,
timestamps as ISO-8601 with microseconds and offset, no trimming of
spaces, and multi-line reading so text with newlines, tabs, commas and
quotes comes back unchanged. :func:`read_csv` takes a declared schema. For
files whose columns nobody has declared, :func:`read_delivered` infers types or
leaves all values as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# A quoted empty field is read as this token and turned back into an empty
# string, so it stays apart from NULL (an unquoted empty field).
EMPTY_TOKEN = "\u0000\u0001empty\u0001\u0000"
DATE_FORMAT = "yyyy-MM-dd"

WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": EMPTY_TOKEN,
    "nanValue": "NaN",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV under a new folder ``path``."""
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def _with_empty_text(raw: DataFrame) -> DataFrame:
    return raw.select(
        *[
            F.when(raw[_quoted(f.name)] == EMPTY_TOKEN, F.lit("")).otherwise(raw[_quoted(f.name)]).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else raw[_quoted(f.name)]
            for f in raw.schema.fields
        ]
    )


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV with a declared schema; malformed rows fail the job."""
    return _with_empty_text(spark.read.options(**READ_OPTIONS).schema(schema).csv(path))


def read_delivered(spark: SparkSession, path: str, typed: bool = True) -> DataFrame:
    """Read headed CSV of unknown columns, with inferred types or all as text."""
    return _with_empty_text(spark.read.options(**READ_OPTIONS).option("inferSchema", typed).csv(path))
