"""Comparisons, forecasts, settlement, names and quarantine on small made-up portfolios."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mkopo import Portfolio
from mkopo.operators.names import standard_names, with_standard_names
from mkopo.plans import jobs
from mkopo.plans.folders import job_folder
from mkopo.plans.reports import ACQUISITION_TABLES, read_report
from mkopo.sources.csv_io import write_csv
from mkopo.sources.readers import read_contracts
from portfolio_fixture import PAYMENT_COLUMNS, PAYMENTS, d, golden_portfolio


def contract(id, registered, company="A", daily="1.00", tenor=400, family="SHS"):
    return (id, registered, company, "FINANCED", family, "S1", None, d(daily), tenor)


def month_ends(start, n):
    first = date.fromisoformat(start)
    for i in range(n):
        m = first.month - 1 + i
        after = date(first.year + (m + 1) // 12, (m + 1) % 12 + 1, 1)
        yield date.fromordinal(after.toordinal() - 1)


def test_backtest_of_contracts_that_pay_what_is_projected(spark):
    contracts = [contract(1, "2023-01-10"), contract(2, "2023-05-01", "B", "0.50"), contract(3, "2023-02-20", "A", tenor=35)]
    payments = [(i, str(m), d(daily) * m.day) for i, start, n, daily in ((1, "2023-02-01", 13, "1"), (2, "2023-06-01", 13, "0.50"), (3, "2023-03-01", 1, "1")) for m in month_ends(start, n)]
    rows = golden_portfolio(spark, contracts, [*payments, (9, "2024-12-31", d("1"))]).projection_backtest().collect()
    assert len(rows) > 12 and all(r.received_share == pytest.approx(1) for r in rows)
    assert {r.start_month: r.contracts for r in rows if r.company == "A"}[date(2023, 3, 1)] == 2


def test_companies_that_collect_the_same_share_meet_their_peers(spark):
    contracts = [contract(i, "2025-01-10", c, daily, 200, f) for i, (c, daily, f) in enumerate([("A", "1", "SHS"), ("A", "2", "TV"), ("B", "4", "SHS"), ("B", "2", "TV"), ("B", "2", "LAMP")])]
    payments = [(i, str(m), d(c[7]) * m.day / 2) for i, c in enumerate(contracts) for m in month_ends("2025-01-01", 6)]
    rows = golden_portfolio(spark, contracts, payments).peer_benchmark().collect()
    assert {r.company for r in rows} == {"A", "B"}
    assert all(r.collection_rate == pytest.approx(50) and r.peer_rate == pytest.approx(50) for r in rows)
    assert {r.company: r.unmatched_payment > 0 for r in rows} == {"A": False, "B": True}


def test_younger_vintages_grow_as_the_older_one_did(spark):
    payments = [(1, "2025-01-31", d("10")), (1, "2025-02-28", d("10")), (1, "2025-03-31", d("20")), (2, "2025-02-28", d("6")), (3, "2025-03-31", d("5"))]
    contracts = [contract(i, f"2025-0{i}-10", tenor=100) for i in (1, 2, 3)]
    rows = {r.vintage.month: r for r in golden_portfolio(spark, contracts, payments).vintage_forecast().collect()}
    assert rows[1].forecast_paid == rows[1].paid_to_date == 40.0
    # to the next month, 10 + 6 grew to 20 + 6, and then 20 to 40
    assert rows[2].forecast_paid == pytest.approx(6 * 2) and rows[3].forecast_paid == pytest.approx(5 * 26 / 16 * 2)
    assert rows[3].forecast_share == pytest.approx(5 * 26 / 16 * 2 / 100)


def test_money_settles_the_oldest_instalment_first(spark):
    payments = [(1, "2024-12-31", d("40")), (1, "2025-03-31", d("50")), (1, "2025-04-30", d("-20")), (9, "2025-05-31", d("1"))]
    rows = golden_portfolio(spark, [contract(1, "2025-01-10", tenor=100)], payments).instalment_settlement().orderBy("month").collect()
    assert [(r.month.month, r.due_to_date, r.settled_month, r.months_late, r.open_amount) for r in rows] == [
        (1, 31.0, date(2024, 12, 1), -1, 0.0),
        (2, 59.0, date(2025, 3, 1), 1, 0.0),
        (3, 90.0, date(2025, 3, 1), 0, 20.0),
        (4, 120.0, None, None, 30.0),
    ]


def test_names_get_one_spelling(spark):
    rows = [("Sun Vale", "FINANCED"), ("Sun Vale", "financed "), ("sun  vale", "Financed"), (" SUN VALE", None), ("b", "other"), ("B", "Other"), ("é", "CASH"), ("e", "cash")]
    contracts = spark.createDataFrame(rows, "company string, contract_type string").withColumn("id", F.monotonically_increasing_id())
    names = standard_names(contracts)
    found = {(r.column_name, r.value): r.standard_name for r in names.collect()}
    assert {found["company", c] for c in ("Sun Vale", "sun  vale", " SUN VALE")} == {"Sun Vale"}
    assert found["company", "b"] == "B" and found["company", "é"] == "é" and found["contract_type", "other"] == "Other"
    assert {found["contract_type", t] for t in ("financed ", "Financed", "cash")} == {"FINANCED", "CASH"}
    renamed = with_standard_names(contracts, names)
    assert renamed.count() == len(rows) and renamed.where("contract_type is null").count() == 1
    assert standard_names(renamed).where("value <> standard_name").isEmpty()


def test_rows_of_a_csv_without_a_readable_id_are_quarantined(spark, scratch_dir):
    header = "contractid string, registration_date string, company string, contract_type string, down_payment_usd string, daily_payment_amount_usd string, contract_tenor_days string"
    rows = [("1", "2025-01-01", "A", "FINANCED", None, "1", "30"), ("1x", "2025-01-01", "A", "FINANCED", None, "1", "30"), (None, "x", "A", "CASH", None, "1", "0"), ("2", "2025-01-01", "A", "FINANCED", None, "1", "-40"), ("3", "x", None, "CASH", None, None, None)]
    write_csv(spark.createDataFrame(rows, header).coalesce(1), f"{scratch_dir}/contracts")
    book = Portfolio(read_contracts(spark, f"{scratch_dir}/contracts", "csv"), spark.createDataFrame(PAYMENTS, PAYMENT_COLUMNS))
    found = sorted((r.reason, r.contract_id or 0, r.daily_payment_amount_usd) for r in book.contract_exclusions().collect())
    assert found == [("bad_id", 0, Decimal(1)), ("bad_id", 0, Decimal(1)), ("bad_term", 2, Decimal(1))]


def test_acquisition_tables_equal_their_reports(spark, data_root):
    folder = f"{data_root}/sf0.001"
    same = lambda a, b: sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    benchmark = jobs.acquisition_report(spark, folder)
    out = job_folder(spark, "acquisition_report", folder)
    for table in ACQUISITION_TABLES[:-1]:
        report = getattr(jobs, table.lower())(spark, folder)
        a, b = read_report(spark, out, table).toPandas(), report.toPandas()
        keys = [c for c in a.columns if a[c].dtype == object]
        a, b = (x.sort_values(list(x.columns[:2])).reset_index(drop=True) for x in (a, b))
        assert a[keys].equals(b[keys]) and (a.select_dtypes("float") - b.select_dtypes("float")).abs().max().max() < 1e-6
    whole = jobs.portfolio(spark, folder).company_benchmark()
    rounded = lambda df: df.select(*(F.round(c, 4) if t == "double" else c for c, t in df.dtypes))
    assert same(rounded(benchmark), rounded(whole)) and benchmark.count() == 6
    tape = jobs.loan_tape(spark, folder).groupBy("company").agg(F.sum("outstanding_balance").alias("owed"))
    assert benchmark.join(tape, "company").where("abs(owed - outstanding_balance) > 0.001").isEmpty()
