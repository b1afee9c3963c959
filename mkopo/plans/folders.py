"""Where jobs keep their output and state: the cluster's shared checkpoint folder."""

from __future__ import annotations

import hashlib
import tempfile

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder (spark.checkpoint.dir).

    When none is set and Spark runs in local mode, a fresh temporary folder is
    set as the checkpoint folder; on a cluster an unset folder is an error, as
    a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    # the setting first: the context's own folder below it is another one in each session
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mkopo-"))
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for one job over given inputs, under the shared folder."""
    digest = hashlib.sha256("\n".join(inputs).encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/mkopo/{job}-{digest}"


def fingerprint(spark: SparkSession, *inputs: str | Sequence[str]) -> str:
    """One value for the files under the input paths: it changes when a file is added, removed or rewritten.

    Only path, size and modification time of the files are read.
    """
    paths = [p for x in inputs for p in ([x] if isinstance(x, str) else x)]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    one = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)")
    count, total = files.agg(F.count(F.lit(1)), F.sum(one)).first()
    return hashlib.sha256(f"{count}:{total}".encode()).hexdigest()[:16]
