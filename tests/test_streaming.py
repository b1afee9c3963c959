"""Streaming jobs: restart from the checkpoint, then compare with the batch reports."""

import os

import pytest
from pyspark.sql import functions as F

from mkopo.operators.collections import collection_rate
from mkopo.operators.delinquency import par_trend, with_streaks
from mkopo.operators.ledger import build_ledger
from mkopo.plans import jobs
from mkopo.plans.folders import job_folder
from mkopo.sources.store import TableStore
from mkopo.streaming.jobs import streaming_par_trend
from mkopo.streaming.payments import (
    KeyedChanges,
    ingest_cleaned_payments,
    keep_lifetime_totals,
    keep_monthly_receipts,
)


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def landed(spark, data_root):
    """The sf0.001 payments split into four files, in a folder of their own."""
    import tempfile

    folder = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="mkopo-stream-")
    pay = spark.read.parquet(f"{folder}/payments.parquet")
    parts = pay.withColumn("_part", F.abs(F.xxhash64("contract_id", "pay_month", "total_paid")) % 4)
    for i in range(4):
        parts.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{root}/all/part{i}")
    return folder, root


def land(root, name, parts):
    """Copy the given parts into a landing folder as separate files."""
    import glob
    import shutil

    target = f"{root}/{name}"
    os.makedirs(target, exist_ok=True)
    for i in parts:
        for f in glob.glob(f"{root}/all/part{i}/*.parquet"):
            shutil.copy(f, f"{target}/part{i}.parquet")
    return target


def test_receipts_resume_after_stop(spark, landed):
    folder, root = landed
    src = land(root, "receipts_src", [0, 1])
    state = f"{root}/receipts_state"
    keep_monthly_receipts(spark, src, f"{state}/log", f"{state}/ckpt", max_files_per_trigger=1)
    land(root, "receipts_src", [2, 3])
    log = keep_monthly_receipts(spark, src, f"{state}/log", f"{state}/ckpt", max_files_per_trigger=1)
    book = jobs.portfolio(spark, folder)
    receipts = log.current().select("contract_id", "month", "received_raw")
    streamed = build_ledger(book.contracts, None, book.settings, receipts=receipts)
    assert same(collection_rate(streamed, book.settings), book.collection_rate())
    cutoff = log.current().select(F.max("last_pay_month")).scalar()
    assert same(par_trend(with_streaks(streamed), cutoff), book.par_trend())


def test_ingest_exactly_once(spark, landed):
    folder, root = landed
    src = land(root, "ingest_src", [0, 1, 2])
    state = f"{root}/ingest_state"
    book = jobs.portfolio(spark, folder)
    ingest_cleaned_payments(spark, src, book.contracts, f"{state}/table", f"{state}/ckpt", 1)
    land(root, "ingest_src", [3])
    ingest_cleaned_payments(spark, src, book.contracts, f"{state}/table", f"{state}/ckpt", 1)
    table = ingest_cleaned_payments(spark, src, book.contracts, f"{state}/table", f"{state}/ckpt", 1)
    assert same(table, book.payments_cleaned())


def test_lifetime_totals_stream(spark, landed):
    folder, root = landed
    src = land(root, "life_src", [0, 1, 2, 3])
    log = keep_lifetime_totals(spark, src, f"{root}/life/log", f"{root}/life/ckpt", max_files_per_trigger=2)
    book = jobs.portfolio(spark, folder)
    totals = log.current().withColumnRenamed("lifetime_paid", "total_paid")
    expected = book.payments.groupBy("contract_id").agg(F.sum(F.coalesce("total_paid", F.lit(0))).alias("total_paid"))
    assert same(totals, expected)


def test_repeated_batch_is_written_once(spark, scratch_dir):
    log = KeyedChanges(spark, scratch_dir, ["k"])
    batch = spark.createDataFrame([(1, 10), (2, 20)], "k int, v int")
    log.write_batch(batch, 0)
    log.write_batch(spark.createDataFrame([(1, 11)], "k int, v int"), 1)
    log.write_batch(spark.createDataFrame([(1, 11)], "k int, v int"), 1)
    assert sorted(log.current().collect()) == [(1, 11), (2, 20)]
    assert len(os.listdir(f"{scratch_dir}/batch_id=1")) == 1


def test_compacted_changes_are_not_read_again(spark, scratch_dir):
    log = KeyedChanges(spark, f"{scratch_dir}/log", ["k"])
    change = lambda rows, batch: log.write_batch(spark.createDataFrame(rows, "k int, v int"), batch)
    for batch in range(3):
        change([(1, batch), (10 + batch, batch)], batch)
    log.compact(batches=4)
    assert log.compacted.latest("latest_values") is None
    log.compact(batches=3)
    expected = [(1, 2), (10, 0), (11, 1), (12, 2)]
    assert sorted(log.current().collect()) == expected
    assert not [f for f in log.current().inputFiles() if "batch_id=" in f]
    change([(10, 7), (20, 7)], 3)
    assert sorted(log.current().collect()) == [(1, 2), (10, 7), (11, 1), (12, 2), (20, 7)]
    assert len([f for f in log.current().inputFiles() if "batch_id=3" in f]) and not [f for f in log.current().inputFiles() if "batch_id=0" in f]
    log.compact(batches=1)
    assert log.compacted.tag("latest_values") == "3" and log.current().count() == 5


def test_sums_of_batches_add_up_without_a_state_store(spark, landed, scratch_dir):
    log = KeyedChanges(spark, f"{scratch_dir}/log", ["k"], {"v": F.sum("v")})
    for batch in range(3):
        log.write_batch(spark.createDataFrame([(1, 5), (10 + batch, batch)], "k int, v int"), batch)
    log.compact(batches=3)
    log.write_batch(spark.createDataFrame([(1, 5), (12, 1)], "k int, v int"), 3)
    assert sorted(log.current().collect()) == [(1, 20), (10, 0), (11, 1), (12, 3)]
    folder, root = landed
    keep_lifetime_totals(spark, land(root, "stateless_src", [0]), f"{scratch_dir}/totals", f"{scratch_dir}/ckpt")
    assert os.path.exists(f"{scratch_dir}/ckpt/commits") and not os.path.exists(f"{scratch_dir}/ckpt/state")


def test_a_single_batch_is_not_summed_again(spark, scratch_dir):
    log = KeyedChanges(spark, f"{scratch_dir}/log", ["k"], {"v": F.sum("v")})
    log.write_batch(spark.createDataFrame([(1, 5), (2, 6)], "k int, v int"), 0)
    assert "Exchange" not in log.current()._jdf.queryExecution().executedPlan().toString()
    assert sorted(log.current().collect()) == [(1, 5), (2, 6)]
    log.write_batch(spark.createDataFrame([(1, 5)], "k int, v int"), 1)
    assert sorted(log.current().collect()) == [(1, 10), (2, 6)]


def test_streams_prepare_only_the_contract_columns_they_read(spark, data_root, scratch_dir):
    from mkopo.streaming.jobs import OWNER_COLUMNS, _prepared_contracts

    _, contracts = _prepared_contracts(spark, os.path.join(data_root, "sf0.001"), scratch_dir, OWNER_COLUMNS)
    assert contracts.columns == ["contract_id", "company"]


def test_replayed_batch_after_crash_counts_once(spark, scratch_dir):
    from mkopo.streaming.payments import read_batches

    batch = spark.createDataFrame([(1, 5)], "k int, v int")
    # Two committed attempts of one batch, as after a stop between commit and checkpoint.
    for attempt in ("t1-a", "t2-b"):
        batch.write.parquet(f"{scratch_dir}/batch_id=0/attempt={attempt}")
    assert read_batches(spark, scratch_dir).count() == 1


def test_streaming_jobs_match_batch(spark, data_root):
    from mkopo.streaming import jobs as stream_jobs

    folder = os.path.join(data_root, "sf0.001")
    assert same(stream_jobs.streaming_monthly_actuals(spark, folder), jobs.monthly_actuals(spark, folder))
    assert same(stream_jobs.streaming_lifetime_paid(spark, folder), jobs.lifetime_paid(spark, folder))
    merged = stream_jobs.streaming_late_payment_merge(spark, folder)
    both = jobs.portfolio(spark, folder).with_payments(jobs.combined_payments(spark, folder))
    assert same(merged, both.monthly_actuals())


def test_half_published_attempt_is_not_read(spark, scratch_dir):
    from mkopo.streaming.payments import read_batches

    # made up: the first attempt lost its second row and never finished
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch_dir}/batch_id=0/attempt=t1")
    spark.range(2).write.parquet(f"{scratch_dir}/batch_id=0/attempt=t2")
    assert read_batches(spark, scratch_dir).count() == 2


def test_streamed_par_keeps_only_the_contract_columns_it_reads(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    streamed = streaming_par_trend(spark, folder)
    assert same(streamed, jobs.par_trend(spark, folder))
    held = TableStore(spark, f"{job_folder(spark, 'streaming_par_trend', folder)}/static").read("contracts")
    assert held.columns == ["contract_id", "company", "contract_type", "daily_payment_amount_usd", "start_month", "end_month"]
