"""Balances, losses and provisions on small made-up portfolios, and their laws over the exports."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from mkopo.plans import jobs
from portfolio_fixture import d, golden_portfolio


def contract(id, registered, daily="1.00", tenor=89, company="A"):
    return (id, registered, company, "FINANCED", "SHS", "S1", None, d(daily) if daily else None, tenor)


def by_id(report):
    return {r.contract_id: r for r in report.collect()}


def test_payoff_month_stays_after_a_reversal(spark):
    payments = [(1, "2025-01-31", d("50")), (1, "2025-03-31", d("40")), (1, "2025-05-31", d("-30")), (2, "2025-02-28", None), (3, "bad", d("89"))]
    contracts = [contract(i, "2025-01-10") for i in (1, 2, 3)] + [contract(4, None, None)]
    tape = by_id(golden_portfolio(spark, contracts, payments).loan_tape())
    paid = tape[1]
    assert (paid.payoff_month, paid.last_paid_month, paid.paid_to_date, paid.outstanding_balance) == (date(2025, 3, 1), date(2025, 3, 1), 60.0, 29.0)
    assert (tape[2].payoff_month, tape[2].last_paid_month, tape[2].outstanding_balance) == (None, None, 89.0)
    assert (tape[3].paid_to_date, tape[3].outstanding_balance) == (0.0, 89.0)
    assert (tape[4].total_owed, tape[4].outstanding_balance, tape[4].PAR_bucket) == (None, None, None)


def test_rollforward_separates_money_that_reduces_no_balance(spark):
    # 10 comes before the registration, and 100 is more than what is left
    payments = [(1, "2025-01-31", d("10")), (1, "2025-03-31", d("100")), (1, "2025-05-31", d("-30"))]
    rows = golden_portfolio(spark, [contract(1, "2025-02-10")], payments).receivables_rollforward().orderBy("month").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (date(2025, 1, 1), 0.0, 0.0, 10.0, 0.0, 10.0, 0.0),
        (date(2025, 2, 1), 0.0, 89.0, 0.0, 10.0, -10.0, 79.0),
        (date(2025, 3, 1), 79.0, 0.0, 100.0, 79.0, 21.0, 0.0),
        (date(2025, 5, 1), 0.0, 0.0, -30.0, -9.0, -21.0, 9.0),
    ]


def test_a_contract_that_pays_again_stays_written_off(spark):
    payments = [(1, "2024-08-31", d("100")), (2, "2024-02-29", d("31")), (9, "2024-12-31", d("1"))]
    contracts = [contract(1, "2024-01-10", tenor=300), contract(2, "2024-01-10", tenor=20)]
    (pool,) = golden_portfolio(spark, contracts, payments).static_pool_losses().collect()
    assert (pool.contracts, pool.written_off_contracts, pool.originated_amount) == (2, 1, 320.0)
    # the schedule bills whole months, 335 days from January to November; 100 are paid after the write-off in May
    assert (pool.gross_loss, pool.net_loss, pool.recovered) == (335.0, 200.0, 135.0)


def test_full_payment_leaves_the_valuation_unchanged(spark):
    contracts = [contract(i, "2025-03-10", tenor=400, company=c) for i, c in ((1, "A"), (2, "A"), (3, "B"))]
    days = {"2025-03-31": 31, "2025-04-30": 30, "2025-05-31": 31, "2025-06-30": 30, "2025-07-31": 31}
    payments = [(i, month, d(str(n))) for i in (1, 2, 3) for month, n in days.items()]
    for row in golden_portfolio(spark, contracts, payments).risk_adjusted_valuation().collect():
        assert row.full_value > 100 and row.adjusted_value == pytest.approx(row.full_value, abs=0.12)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_closing_balances_open_the_next_month_and_end_at_the_tape(spark, folder):
    roll = jobs.receivables_rollforward(spark, folder).toPandas().sort_values(["company", "month"])
    tape = jobs.loan_tape(spark, folder).where("registration_date is not null").toPandas()
    owed = tape.groupby("company").outstanding_balance.sum()
    for company, rows in roll.groupby("company"):
        assert rows.opening_balance.tolist() == [0.0, *rows.closing_balance[:-1]]
        assert rows.closing_balance.iloc[-1] == pytest.approx(owed[company])


def test_provisions_lie_within_their_exposure(spark, folder):
    losses = jobs.expected_credit_loss(spark, folder)
    assert losses.where("loss_rate < 0 or loss_rate > 1 or provision > exposure").count() == 0
    counts = jobs.contract_arrears_status(spark, folder).where("company is not null").count()
    assert losses.agg(F.sum("contracts")).first()[0] == counts


def test_summary_joins_the_reports_it_sums_up(spark, folder):
    book = jobs.portfolio(spark, folder)
    keys, summary = ["company", "month"], book.portfolio_kpi_summary()
    reports = book.collection_rate().join(book.par_trend(), keys).join(book.write_off_rate(), keys)
    late = F.rint((F.col("PAR30") + F.col("PAR60") + F.col("PAR90") + F.col("PAR120")) / F.col("Total_PAR") * 10000) / 100
    expected = reports.select(*keys, "collection_rate", "repayment_rate", late.alias("par30_plus_pct"), "write_off_rate")
    assert summary.count() == expected.count() > 100
    assert summary.exceptAll(expected).isEmpty()


def test_outstanding_balance_at_risk_is_that_of_the_contracts(spark):
    contracts = [contract(1, "2025-01-10", tenor=70), contract(2, "2025-01-10", tenor=70)]
    payments = [(1, "2025-01-31", d("31")), (1, "2025-02-28", d("28")), (9, "2025-02-28", d("1"))]
    rows = {r.month.month: r for r in golden_portfolio(spark, contracts, payments).par_outstanding_balance().collect()}
    # 90 days are scheduled from January to March
    assert (rows[1].Current, rows[1].PAR30) == (59.0, 90.0) and (rows[2].Current, rows[2].PAR60) == (31.0, 90.0) and 3 not in rows
