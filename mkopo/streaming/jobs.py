"""Streaming report jobs over the exports in a folder.

Each job streams the payments file(s) of data_dir to the end, keeping its state
and checkpoint under the session's shared folder, and returns the report as it
stands after the stream. Run again, a job resumes from its checkpoint and reads
only new files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mkopo.operators.cleaning import with_lifetime_paid
from mkopo.operators.collections import collection_rate
from mkopo.operators.delinquency import par_trend, with_streaks
from mkopo.operators.ledger import build_ledger
from mkopo.plans.folders import fingerprint, job_folder
from mkopo.plans.jobs import portfolio, table_path
from mkopo.sources.store import TableStore
from mkopo.streaming.payments import (
    ingest_cleaned_payments,
    keep_lifetime_totals,
    keep_monthly_receipts,
)


def _source(data_dir: str, *tables: str) -> str:
    """A glob matching the named Parquet tables of data_dir."""
    return f"{data_dir.rstrip('/')}/{{{','.join(tables)}}}.parquet"


OWNER_COLUMNS = ("contract_id", "company")
SCHEDULE_COLUMNS = (*OWNER_COLUMNS, "contract_type", "daily_payment_amount_usd", "start_month", "end_month")


def _prepared_contracts(spark: SparkSession, data_dir: str, folder: str, columns: Sequence[str]):
    """Prepared contracts, written once for each state of the export so micro-batches do not redo deduplication.

    Only the columns that the job reads are deduplicated and written.
    """
    book = portfolio(spark, data_dir)
    store = TableStore(spark, f"{folder}/static")
    tag = fingerprint(spark, table_path(data_dir, "contracts"))
    if store.tag("contracts") != tag:
        store.write("contracts", book.contracts.select(*columns), tag=tag)
    return book, store.read("contracts")


def _receipts(spark: SparkSession, data_dir: str, job: str, *tables: str, columns: Sequence[str] = OWNER_COLUMNS):
    folder = job_folder(spark, job, data_dir)
    book, contracts = _prepared_contracts(spark, data_dir, folder, columns)
    log = keep_monthly_receipts(
        spark, _source(data_dir, *tables), f"{folder}/batch_receipts", f"{folder}/batch_receipts_checkpoint"
    )
    return book, contracts, log.current().filter(F.col("month").isNotNull())


def streaming_payments_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned payments appended batch by batch as payment lines stream in."""
    folder = job_folder(spark, "streaming_payments_ingest", data_dir)
    _, contracts = _prepared_contracts(spark, data_dir, folder, OWNER_COLUMNS)
    return ingest_cleaned_payments(
        spark,
        _source(data_dir, "payments"),
        contracts,
        f"{folder}/payments_cleaned",
        f"{folder}/checkpoint",
    )


def _actuals(contracts: DataFrame, receipts: DataFrame) -> DataFrame:
    owners = contracts.filter(F.col("company").isNotNull()).select("contract_id", "company")
    return receipts.join(owners, "contract_id").select(
        "contract_id",
        "company",
        "month",
        F.col("received_raw").cast("double").alias("total_paid_raw"),
        F.bround("received_raw", 2).cast("double").alias("total_paid"),
    )


def streaming_monthly_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly actuals per contract kept current as payment lines stream in."""
    _, contracts, receipts = _receipts(spark, data_dir, "streaming_monthly_actuals", "payments")
    return _actuals(contracts, receipts)


def streaming_late_payment_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, then the late delivery, streamed and merged into monthly actuals."""
    _, contracts, receipts = _receipts(
        spark, data_dir, "streaming_late_payment_merge", "payments", "late_payments"
    )
    return _actuals(contracts, receipts)


def streaming_lifetime_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime and cumulative paid per contract as payment lines stream in."""
    folder = job_folder(spark, "streaming_lifetime_paid", data_dir)
    _, contracts = _prepared_contracts(spark, data_dir, folder, ("contract_id", "down_payment_usd"))
    log = keep_lifetime_totals(
        spark, _source(data_dir, "payments"), f"{folder}/batch_totals", f"{folder}/batch_totals_checkpoint"
    )
    totals = log.current().withColumnRenamed("lifetime_paid", "total_paid")
    out = with_lifetime_paid(
        contracts.select("contract_id", "down_payment_usd"), totals, totals_ready=True
    )
    return out.select(
        "contract_id",
        F.coalesce("down_payment_usd", F.lit(0)).cast("double").alias("down_payment_usd"),
        F.col("total_paid").cast("double"),
        F.col("cumulative_paid").cast("double"),
    )


def _streamed_ledger(spark, data_dir, job):
    book, contracts, receipts = _receipts(spark, data_dir, job, "payments", columns=SCHEDULE_COLUMNS)
    led = build_ledger(
        contracts, None, book.settings, receipts=receipts.select("contract_id", "month", "received_raw")
    )
    return book, led, receipts


def streaming_collection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection and repayment rates restated over the streamed receipts."""
    book, led, _ = _streamed_ledger(spark, data_dir, "streaming_collection_rate")
    return collection_rate(led, book.settings)


def streaming_par_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio at risk restated over the streamed receipts, cut at the latest month seen."""
    _, led, receipts = _streamed_ledger(spark, data_dir, "streaming_par_trend")
    cutoff = receipts.select(F.max("last_pay_month")).scalar()
    # later months change no earlier streak, so they go before the window
    return par_trend(with_streaks(led.filter(F.col("month") <= cutoff)), cutoff)
