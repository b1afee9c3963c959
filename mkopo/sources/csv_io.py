"""Headed CSV that round-trips text exactly.

Null is an empty field and the empty string a quoted empty field; leading and
trailing spaces are kept; quotes are doubled and fields holding separators,
quotes or line breaks are quoted. Files are parsed as multi-line CSV so a quoted
line break stays inside its field; a caller who knows that no field holds a line
break can say so, and each large file is then read by several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stands for a quoted empty field while parsing, so it is not confused with null.
_EMPTY_MARK = "\u0000"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_text(spark: SparkSession, paths: str | Sequence[str], with_order=None, line_breaks: bool = True) -> DataFrame:
    """Every column as text, named by the header; unreadable input fails the job.

    Each path is bound by its own header, and paths are united by column name, with
    nulls where one lacks a column. Files of one folder must have the same header; one
    that differs fails the job, rather than being read by position.

    with_order, when given, is called with the raw DataFrame and returns the
    stored-order column to attach before the text columns are decoded. line_breaks says
    whether a field may hold a line break; without any, files are split between tasks.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    parts = [_read_path(spark, path, with_order, line_breaks) for path in paths]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _read_path(spark: SparkSession, path: str, with_order, line_breaks: bool) -> DataFrame:
    raw = (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("multiLine", line_breaks)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    extra = [] if with_order is None else [with_order(raw)]
    cols = [
        F.when(F.col(f"`{c}`") == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f"`{c}`")).alias(c)
        for c in raw.columns
    ]
    return raw.select(*cols, *extra)


def read_csv_typed(spark: SparkSession, paths, schema: T.StructType) -> DataFrame:
    """CSV bound to schema by header name, columns in the schema's order."""
    text = read_csv_text(spark, paths)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"CSV lacks columns: {', '.join(missing)}")
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
