"""Report tables that are replaced whole.

A write lands in a fresh version directory; the table switches to it through a
one-row commit record appended to the table's commit log. A reader resolves the
latest commit, so it sees either the previous table or the new one, never a
partial or mixed write, and a run stopped part-way leaves every earlier table
intact. A commit may carry a tag (for example a digest of the inputs and
settings) that lets a restarted run skip tables it already wrote. Nothing is
ever deleted: earlier versions stay in place, unreferenced.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mkopo.sources.csv_io import read_csv_typed, write_csv

_COMMITS = "_commits"
_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("schema", T.StringType()),
        T.StructField("committed_ns", T.LongType()),
    ]
)


class TableStore:
    """Named tables under one root path, each replaced atomically by commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commits(self, name: str) -> DataFrame | None:
        path = f"{self._table_dir(name)}/{_COMMITS}"
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).json(path)
        except Exception as exc:  # the log does not exist until the first commit
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def latest(self, name: str) -> dict | None:
        """The latest commit record of a table, or None before its first write."""
        log = self._commits(name)
        if log is None:
            return None
        row = log.orderBy(F.col("committed_ns").desc(), F.col("version").desc()).first()
        return row.asDict() if row is not None else None

    def write(self, name: str, df: DataFrame, fmt: str = "parquet", tag: str | None = None) -> int:
        """Write df as the new version of table name and commit it; returns its row count."""
        version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        vdir = f"{self._table_dir(name)}/{version}"
        if fmt == "csv":
            write_csv(df, vdir)
        elif fmt == "parquet":
            df.write.mode("errorifexists").parquet(vdir)
        else:
            raise ValueError(f"unknown format {fmt!r}")
        rows = self._read_version(vdir, fmt, df.schema).count()
        record = (name, version, fmt, tag, rows, df.schema.json(), time.time_ns())
        (
            self.spark.createDataFrame([record], _COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .json(f"{self._table_dir(name)}/{_COMMITS}")
        )
        return rows

    def _read_version(self, vdir: str, fmt: str, schema: T.StructType) -> DataFrame:
        if fmt == "csv":
            return read_csv_typed(self.spark, vdir, schema)
        return self.spark.read.parquet(vdir)

    def read(self, name: str) -> DataFrame:
        """The committed contents of a table."""
        rec = self.latest(name)
        if rec is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        schema = T.StructType.fromJson(json.loads(rec["schema"]))
        return self._read_version(f"{self._table_dir(name)}/{rec['version']}", rec["format"], schema)

    def path(self, name: str) -> str:
        """The folder with the files of a table's latest version."""
        rec = self.latest(name)
        if rec is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return f"{self._table_dir(name)}/{rec['version']}"

    def tag(self, name: str) -> str | None:
        rec = self.latest(name)
        return None if rec is None else rec["tag"]
