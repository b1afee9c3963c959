"""Structured Streaming over payment lines.

Payment files land in a folder (or match a glob) and are read as a file stream
with the payments schema. Progress is checkpointed, and every sink is idempotent
per micro-batch: a batch writes a fresh attempt folder under its own batch
folder, skips the write when an earlier attempt was committed, and readers take
one committed attempt per batch, so a batch repeated after a stop counts once
and nothing is deleted. Sums per key need no state store: each batch records the
sums of its own rows, and the current table adds up the batches. A late row for
an old month updates that month.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mkopo.operators.cleaning import prepare_payments
from mkopo.schema import MONEY, PAYMENTS_SCHEMA
from mkopo.sources.readers import conform
from mkopo.sources.store import TableStore

BATCH = "batch_id"
ATTEMPT = "attempt"
#: Micro-batches of changes that are read one by one before their current values become one table.
COMPACT_AFTER = 50


def _has_committed_attempt(spark: SparkSession, batch_dir: str) -> bool:
    try:
        spark.read.text(f"{batch_dir}/{ATTEMPT}=*/_SUCCESS")
    except AnalysisException:
        return False
    return True


def write_batch_once(batch: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch to a fresh attempt folder unless it is already committed."""
    batch_dir = f"{root.rstrip('/')}/{BATCH}={batch_id}"
    if _has_committed_attempt(batch.sparkSession, batch_dir):
        return
    attempt = f"t{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    batch.write.mode("errorifexists").parquet(f"{batch_dir}/{ATTEMPT}={attempt}")


def committed_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of one committed attempt for every micro-batch written under root."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{BATCH}=*/{ATTEMPT}=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    committed: dict[int, str] = {}
    for attempt in sorted(f.getPath().getParent().toString() for f in found):
        committed.setdefault(int(attempt.rpartition("/")[0].rpartition("=")[2]), attempt)
    return committed


def read_batches(spark: SparkSession, root: str, after: int = -1) -> DataFrame:
    """The micro-batches written under root with a number above `after`, each once."""
    folders = [folder for batch, folder in committed_batches(spark, root).items() if batch > after]
    if not folders:
        return spark.read.parquet(root).drop(ATTEMPT).limit(0)
    return spark.read.option("basePath", root).parquet(*folders).drop(ATTEMPT)


def payment_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Payment rows from Parquet files under source (a folder or a glob)."""
    reader = spark.readStream.schema(PAYMENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(source), PAYMENTS_SCHEMA)


def run_until_caught_up(query_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; resumable from the checkpoint."""
    query = (
        query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class KeyedChanges:
    """Current values per key, from change files written one folder per micro-batch.

    A batch has one row per key. A key has the values of its latest batch; with totals, which says how each value is
    combined, those of all its batches together. Once enough batches have come in, the
    current values are written as one table, and only later batches are read beside it. So
    reading costs the keys and the recent changes, not every change ever made.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], totals: Mapping[str, Column] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.totals = totals
        self.compacted = TableStore(spark, f"{self.path}_compacted")

    def write_batch(self, changes: DataFrame, batch_id: int) -> None:
        write_batch_once(changes, self.path, batch_id)

    def current(self) -> DataFrame:
        """One row per key with its current values."""
        held = self.compacted.latest("latest_values")
        upto = int(held["tag"]) if held else -1
        log = read_batches(self.spark, self.path, after=upto)
        if held:
            log = self.compacted.read("latest_values").withColumn(BATCH, F.lit(upto)).unionByName(log)
        if self.totals and len([b for b in committed_batches(self.spark, self.path) if b > upto]) + bool(held) == 1:
            # each key stands once in a batch, and once in the table of current values
            return log.select(*self.keys, *self.totals)
        if self.totals:
            # cast back, as the type of a sum is wider than that of its parts
            return log.groupBy(*self.keys).agg(*[c.cast(log.schema[name].dataType).alias(name) for name, c in self.totals.items()])
        values = [c for c in log.columns if c not in self.keys and c != BATCH]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
        )
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def compact(self, batches: int = COMPACT_AFTER) -> None:
        """Write the current values as one table if at least so many batches came in since the last time."""
        newest = max(committed_batches(self.spark, self.path), default=-1)
        if newest - int(self.compacted.tag("latest_values") or -1) >= batches:
            self.compacted.write("latest_values", self.current(), tag=str(newest))


def ingest_cleaned_payments(
    spark: SparkSession,
    source: str,
    contracts: DataFrame,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append the cleaned form of every streamed payment row to a table; return the table.

    contracts is the prepared contract table (written once, not recomputed per
    batch). Rows with invalid month text are kept with a null month.
    """
    owners = contracts.select("contract_id", "company")

    def clean(batch: DataFrame, batch_id: int) -> None:
        rows = prepare_payments(batch).select(
            "contract_id",
            "pay_month",
            F.coalesce(F.col("total_paid"), F.lit(0).cast(MONEY)).cast("double").alias("total_paid"),
            "month",
        )
        cleaned = rows.join(owners, "contract_id", "left").select(
            "contract_id",
            "pay_month",
            "total_paid",
            "company",
            "month",
            F.col("month").alias("pay_month_only"),
        )
        write_batch_once(cleaned, table_path, batch_id)

    stream = payment_stream(spark, source, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(clean), checkpoint)
    return read_batches(spark, table_path).drop(BATCH)


def _keep_sums(log: KeyedChanges, sums, stream: DataFrame, checkpoint: str) -> KeyedChanges:
    """Record sums(batch) for every micro-batch of the stream."""
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: log.write_batch(sums(batch), batch_id))
    run_until_caught_up(writer, checkpoint)
    log.compact()
    return log


def keep_monthly_receipts(
    spark: SparkSession,
    source: str,
    changes_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> KeyedChanges:
    """Running receipts per contract id and month, and the latest pay_month per key.

    Every contract id takes part, known or not, so the latest pay_month over all
    rows can serve as the PAR cut-off. Undated receipts have a null month.
    """

    def sums(batch: DataFrame) -> DataFrame:
        return (
            prepare_payments(batch)
            .groupBy("contract_id", "month")
            .agg(
                F.sum(F.coalesce(F.col("total_paid"), F.lit(0).cast(MONEY))).alias("received_raw"),
                F.max("pay_month").alias("last_pay_month"),
            )
        )

    totals = {"received_raw": F.sum("received_raw"), "last_pay_month": F.max("last_pay_month")}
    log = KeyedChanges(spark, changes_path, ["contract_id", "month"], totals)
    return _keep_sums(log, sums, payment_stream(spark, source, max_files_per_trigger), checkpoint)


def keep_lifetime_totals(
    spark: SparkSession,
    source: str,
    changes_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> KeyedChanges:
    """Running total of every receipt per contract id, whatever its month."""

    def sums(batch: DataFrame) -> DataFrame:
        return batch.groupBy("contract_id").agg(
            F.sum(F.coalesce(F.col("total_paid"), F.lit(0).cast(MONEY))).alias("lifetime_paid")
        )

    log = KeyedChanges(spark, changes_path, ["contract_id"], {"lifetime_paid": F.sum("lifetime_paid")})
    return _keep_sums(log, sums, payment_stream(spark, source, max_files_per_trigger), checkpoint)
