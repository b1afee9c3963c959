"""Readers for the contracts and payments exports.

Columns are bound by name and cast to the declared types, whatever their order
in the file; columns that are not declared pass through unchanged. Each row also
gets its position in the export (file, split, row), because deduplication keeps
the first exported row of a contract.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mkopo.schema import CONTRACTS_SCHEMA, PAYMENTS_SCHEMA

SOURCE_ORDER = "_source_order"

FORMATS = ("parquet", "csv")


def _order_struct(file_path: Column, block: Column, pos: Column) -> Column:
    return F.struct(
        file_path.alias("file"), block.cast("long").alias("block"), pos.cast("long").alias("pos")
    )


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast declared columns by name to their declared types; keep other columns.

    Text that does not fit a numeric type becomes null rather than failing the job.
    """
    declared = {f.name: f.dataType for f in schema.fields}
    cols = []
    for name in df.columns:
        if name in declared and df.schema[name].dataType != declared[name]:
            cols.append(F.col(name).try_cast(declared[name]).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def with_source_order(df: DataFrame) -> DataFrame:
    """Attach a stored-order column to an in-memory or already-loaded DataFrame.

    The order follows partition index then row position, which is the input order
    for DataFrames created from local data or read from a single split.
    """
    return df.withColumn(
        SOURCE_ORDER, _order_struct(F.lit(""), F.lit(0), F.monotonically_increasing_id())
    )


def read_export(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType,
    fmt: str = "parquet",
    keep_order: bool = True,
    line_breaks: bool = True,
) -> DataFrame:
    """Read an export, with its stored-order column when keep_order; a missing or
    unreadable input fails.

    Parquet rows are ordered by file and row index. Headed CSV is read as text,
    bound by header name and cast; its rows are ordered by file, split offset and
    position within the split, as CSV has no row index. When no CSV field holds a line
    break, line_breaks=False lets several tasks read one file.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if fmt == "parquet":
        raw = spark.read.parquet(*paths)
        if not keep_order:
            return conform(raw, schema)
        order = _order_struct(
            F.col("_metadata.file_path"), F.lit(0), F.col("_metadata.row_index")
        )
    elif fmt == "csv":
        from mkopo.sources.csv_io import read_csv_text

        def order_of(_raw: DataFrame) -> Column:
            return _order_struct(
                F.col("_metadata.file_path"),
                F.col("_metadata.file_block_start"),
                F.monotonically_increasing_id(),
            ).alias(SOURCE_ORDER)

        text = read_csv_text(spark, paths, with_order=order_of if keep_order else None, line_breaks=line_breaks)
        return conform(text, schema)
    else:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    return conform(raw.select("*", order.alias(SOURCE_ORDER)), schema)


def read_contracts(spark: SparkSession, path, fmt: str = "parquet", line_breaks: bool = True) -> DataFrame:
    return read_export(spark, path, CONTRACTS_SCHEMA, fmt, line_breaks=line_breaks)


def read_payments(spark: SparkSession, path, fmt: str = "parquet", line_breaks: bool = True) -> DataFrame:
    """Payments need no stored order: every row counts, in any order."""
    return read_export(spark, path, PAYMENTS_SCHEMA, fmt, keep_order=False, line_breaks=line_breaks)


def drop_source_order(df: DataFrame) -> DataFrame:
    return df.drop(SOURCE_ORDER) if SOURCE_ORDER in df.columns else df
