"""Physical plans: no Python evaluation, no Cartesian products, filters and
projections reach the scan, and building a plan launches no job."""

import os

import pytest

from mkopo.operators.cleaning import contracts_cleaned
from mkopo.operators.delinquency import contract_arrears_status, with_missed_amount, with_streaks
from mkopo.operators.ledger import build_ledger
from mkopo.plans import jobs
from mkopo.plans.actuals_store import ActualsStore
from mkopo.plans.reports import CASHFLOW_TABLES, COHORT_TABLES, COLLECTIONS_TABLES, read_report, run_reports
from mkopo.sources.store import TableStore

REPORTS = [
    "collection_rate",
    "par_trend",
    "write_off_rate",
    "vintage_analysis",
    "product_performance",
    "fpd_rate",
    "cash_flow",
    "cashflow_projection",
    "portfolio_value",
    "payments_cleaned",
    "payment_exclusions",
    "contract_arrears_status",
    "par_roll_rates",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in text, f"{name} plan contains {node}"


def test_payments_scan_is_pruned(spark, folder):
    df = jobs.monthly_actuals(spark, folder)
    text = df._jdf.queryExecution().executedPlan().toString()
    payment_scans = [line for line in text.splitlines() if "payments.parquet" in line]
    assert payment_scans
    for line in payment_scans:
        assert "_metadata" not in line and "file_path" not in line


def test_projection_generates_months_without_a_join(spark, folder):
    df = jobs.cashflow_projection(spark, folder)
    text = plan_text(df)
    assert "Generate" in text and "Join" not in text.split("SortAggregate")[0]


def test_building_plans_launches_no_job(spark, folder):
    tracker = spark.sparkContext.statusTracker()
    book = jobs.portfolio(spark, folder)  # reading resolves the file schemas, which may run a job
    before = len(tracker.getJobIdsForGroup(None))
    for name in ("collection_rate", "par_trend", "cash_flow", "fpd_rate", "portfolio_value"):
        getattr(book, name)()
    assert len(tracker.getJobIdsForGroup(None)) == before


def test_deduplication_reads_only_used_columns(spark, data_root):
    from mkopo.plans import jobs

    plan = jobs.collection_rate(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "company" in plan and "occupation" not in plan and "gender" not in plan


def test_payments_are_not_sorted_to_find_their_company(spark, folder):
    text = plan_text(jobs.payments_cleaned(spark, folder))
    assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text


def test_earlier_receipts_stream_past_the_late_ones(spark, folder):
    book = jobs.portfolio(spark, folder)
    text = plan_text(book.resent_receipts(jobs.read_payments(spark, f"{folder}/late_payments.parquet")))
    join = next(line for line in text.splitlines() if "total_paid" in line and "Join" in line)
    assert "ShuffledHashJoin" in join and "BuildRight" in join


def test_contracts_are_shuffled_before_they_become_schedule_rows(spark, folder, tmp_path):
    book = jobs.portfolio(spark, folder)
    book.contracts.write.parquet(f"{tmp_path}/contracts")
    rows = build_ledger(spark.read.parquet(f"{tmp_path}/contracts"), book.payments, book.settings)
    above, below = plan_text(rows).split("Generate", 1)
    assert "Exchange" not in above and "Exchange" in below


def test_streaks_take_one_window(spark):
    rows = spark.createDataFrame([], "contract_id long, month date, total_paid decimal(18,2), expected_payment decimal(18,2)")
    assert plan_text(with_streaks(rows)).count("Window [") == 1


def test_arrears_status_takes_no_running_sums(spark, folder):
    book = jobs.portfolio(spark, folder)
    status = book.contract_arrears_status()
    windows = [line for line in plan_text(status).splitlines() if "Window [" in line]
    assert len(windows) == 2 and not [line for line in windows if "sum(" in line]
    running = contract_arrears_status(with_missed_amount(book.past_streaks), book.par_cutoff())
    assert status.columns == running.columns and sorted(status.collect()) == sorted(running.collect())


def test_dates_of_payments_are_parsed_once(spark, folder):
    text = plan_text(jobs.ledger(spark, folder))
    assert not [line for line in text.splitlines() if "- Filter " in line and "pay_month" in line]


def test_cleaned_contracts_of_a_run_need_no_join(spark, folder, tmp_path):
    contracts, payments = (f"{folder}/{t}.parquet" for t in ("contracts", "payments"))
    run_reports(spark, contracts, payments, str(tmp_path), ["Contracts_Cleaned"])
    work = read_report(spark, str(tmp_path), "_work_contracts")
    book = jobs.portfolio(spark, folder)
    cleaned = contracts_cleaned(work, book.payments)
    assert "Join" not in plan_text(cleaned)
    assert cleaned.columns == book.contracts_cleaned().columns and not cleaned.exceptAll(book.contracts_cleaned()).count()


def test_cleaned_payments_are_sorted_without_a_number_for_each_row(spark, folder):
    assert "monotonically_increasing_id" not in plan_text(jobs.payments_cleaned(spark, folder))


def test_stored_actuals_are_merged_in_one_shuffle(spark, folder, tmp_path):
    store = ActualsStore(spark, str(tmp_path), jobs.portfolio(spark, folder).contracts)
    rows = spark.range(10).selectExpr("id AS contract_id", "'A' AS company", "DATE'2024-01-01' AS month", "CAST(1 AS DECIMAL(38,6)) AS total_paid_raw")
    assert plan_text(store._merged(rows, rows, 1)).count("Exchange") == 1
    assert store._merged(rows, rows, 1).agg({"total_paid_raw": "sum"}).first()[0] == 20


def test_ledger_finds_receipts_without_sorting_them(spark, folder):
    text = plan_text(jobs.ledger(spark, folder))
    assert "ShuffledHashJoin" in text and "Union" not in text and "lag(" not in text


@pytest.mark.parametrize("name", ["loan_tape", "static_pool_losses"])
def test_ledger_and_balances_share_the_shuffle_of_receipts(spark, folder, name):
    tape = getattr(jobs, name)(spark, folder)
    tape.collect()
    assert [line for line in plan_text(tape).splitlines() if "ReusedExchange" in line and "paid_something" in line]


@pytest.mark.parametrize(
    "tables, written, streaked",
    [
        (COHORT_TABLES, {"_work_ledger"}, False),
        (COLLECTIONS_TABLES, {"_work_ledger", "_work_payments"}, True),
        (CASHFLOW_TABLES, {"_work_ledger", "_work_contracts"}, False),
    ],
)
def test_runs_write_only_the_work_tables_that_reports_read(spark, folder, tmp_path, tables, written, streaked):
    contracts, payments = (f"{folder}/{t}.parquet" for t in ("contracts", "payments"))
    run_reports(spark, contracts, payments, str(tmp_path), tables)
    assert {p for p in os.listdir(tmp_path) if p.startswith("_work")} == written
    assert ("consec_missed" in TableStore(spark, str(tmp_path)).read("_work_ledger").columns) == streaked
