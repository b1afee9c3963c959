"""Edge cases of single contracts, built as small made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from mkopo.schema import MissingColumnsError
from portfolio_fixture import golden_portfolio


def contract(cid, reg, company="A", ctype="FINANCED", sku="S1", family="SHS", daily="1.00", tenor=90,
             down="10"):
    return (cid, reg, company, ctype, family, sku, None if down is None else Decimal(down),
            None if daily is None else Decimal(daily), tenor)


def pay(cid, month, amount):
    return (cid, month, None if amount is None else Decimal(amount))


def months(df, cid):
    return [r["month"] for r in df.filter(f"contract_id = {cid}").orderBy("month").collect()]


def test_schedule_edges(spark):
    book = golden_portfolio(
        spark,
        contracts=[
            contract(1, "2025-03-10", tenor=None),
            contract(2, "2025-03-10", tenor=0),
            contract(3, "2025-03-10", tenor=-40),
            contract(4, "2024-01-15", tenor=60),
            contract(5, "2025-03-10", daily=None),
        ],
        payments=[],
    )
    sched = book.expected_schedule()
    assert months(sched, 1) == []
    assert months(sched, 2) == [dt.date(2025, 3, 1)]
    assert months(sched, 3) == []
    feb = sched.filter("contract_id = 4 AND month = DATE'2024-02-01'").first()
    assert feb["expected_payment"] == 29.0
    assert sched.filter("contract_id = 5").first()["expected_payment"] is None
    streak = book.missed_streak().filter("contract_id = 5").collect()
    assert streak and not any(r["missed_payment"] for r in streak)
    assert book.projection.filter("contract_id = 1").count() == 0


def test_zero_instalment_and_fpd_flags(spark):
    book = golden_portfolio(
        spark,
        contracts=[contract(1, "2025-01-10", daily="0.00", tenor=90), contract(2, "2025-01-03", daily="1.00")],
        payments=[pay(2, "2025-02-28", "27.996")],
    )
    rates = {r["month"]: r["collection_rate"] for r in book.collection_rate().collect()}
    par = book.par_trend().collect()
    assert all(r["Total_PAR"] >= 0 for r in par)
    fpd = {r["contract_id"]: r for r in book.fpd_contracts().collect()}
    assert fpd[1]["FPD_flag"] is False and fpd[1]["FPD_zero_flag"] is True
    # 27.996 rounds to 28.00 in cents, so the month is not missed, yet it is a default.
    assert fpd[2]["FPD_flag"] is True
    streak = {r["month"]: r for r in book.missed_streak().filter("contract_id = 2").collect()}
    assert streak[dt.date(2025, 2, 1)]["missed_payment"] is False
    assert rates


def test_zero_expected_gives_null_rate(spark):
    book = golden_portfolio(
        spark, contracts=[contract(1, "2025-01-10", daily="0.00", tenor=30)], payments=[]
    )
    rows = book.collection_rate().collect()
    assert rows and all(r["collection_rate"] is None for r in rows)
    par = book.par_trend().collect()
    assert par == []


def test_fpd_month_rules(spark):
    book = golden_portfolio(
        spark,
        contracts=[contract(1, "2025-12-06"), contract(2, "2025-12-05"), contract(3, "2024-01-31")],
        payments=[],
    )
    cal = {r["contract_id"]: r["fpd_month"] for r in book.contract_calendar().collect()}
    assert cal == {1: dt.date(2026, 2, 1), 2: dt.date(2026, 1, 1), 3: dt.date(2024, 3, 1)}


def test_null_company_and_sku(spark):
    book = golden_portfolio(
        spark,
        contracts=[contract(1, "2025-08-01", company=None), contract(2, "2025-08-01", sku=None)],
        payments=[pay(1, "2025-08-31", "31.00"), pay(2, "2025-08-31", "31.00")],
    )
    assert {r["company"] for r in book.collection_rate().collect()} == {"A"}
    assert book.product_performance().count() == 0
    assert book.cash_flow().count() == 0
    assert book.projection.filter("contract_id = 1").count() > 0
    ledger = {r["contract_id"]: r for r in book.ledger_report().filter("month = DATE'2025-08-01'").collect()}
    assert ledger[1]["total_paid"] == 0.0 and ledger[2]["total_paid"] == 31.0


def test_type_compared_exactly_and_negative_payment(spark):
    book = golden_portfolio(
        spark,
        contracts=[contract(1, "2025-01-10", ctype="financed"), contract(2, "2025-01-10")],
        payments=[pay(2, "2025-01-31", "31.00"), pay(2, "2025-01-31", "-11.00")],
    )
    assert {r["contract_id"] for r in book.ledger_report().collect()} == {2}
    jan = book.ledger_report().filter("month = DATE'2025-01-01'").first()
    assert jan["total_paid"] == 20.0


def test_projection_edges(spark):
    book = golden_portfolio(
        spark,
        contracts=[
            contract(1, "2025-06-01", tenor=92),
            contract(2, "2025-09-15", tenor=40),
        ],
        payments=[],
    )
    proj = {(r["contract_id"], r["month"]) for r in book.cashflow_projection().collect()}
    # Term of contract 1 ends on 2025-09-01, so September is projected in full.
    assert (1, dt.date(2025, 9, 1)) in proj and (1, dt.date(2025, 10, 1)) not in proj
    assert (2, dt.date(2025, 9, 1)) not in proj and (2, dt.date(2025, 10, 1)) in proj
    disc = book.discounted_cashflow().orderBy("month").collect()
    assert disc[0]["month"] == dt.date(2025, 8, 1)


def test_first_projection_month_empty_shifts_positions(spark):
    book = golden_portfolio(spark, contracts=[contract(1, "2025-09-15", tenor=40)], payments=[])
    disc = book.discounted_cashflow().orderBy("month").collect()
    assert disc[0]["month"] == dt.date(2025, 10, 1)
    assert disc[0]["discount_factor"] == pytest.approx(1 / 1.15 ** (1 / 12))


def test_empty_projection_values_zero(spark):
    book = golden_portfolio(spark, contracts=[contract(1, "2020-01-15", tenor=30)], payments=[])
    assert book.cashflow_projection().count() == 0
    assert book.portfolio_value().first()["Value"] == 0.0


def test_no_payments(spark):
    book = golden_portfolio(spark, contracts=[contract(1, "2025-01-10")], payments=[])
    assert {r["collection_rate"] for r in book.collection_rate().collect()} == {0.0}
    assert book.par_trend().count() == 0


def test_missing_product_columns(spark):
    from mkopo import Portfolio
    from mkopo.sources.readers import with_source_order

    c = spark.createDataFrame(
        [(1, "2025-01-10", "A", "FINANCED", Decimal("1"), Decimal("1"), 60)],
        "contractid long, registration_date string, company string, contract_type string, "
        "down_payment_usd decimal(18,6), daily_payment_amount_usd decimal(18,6), contract_tenor_days int",
    )
    p = spark.createDataFrame([], "contract_id long, pay_month string, total_paid decimal(18,6)")
    book = Portfolio(with_source_order(c), p)
    assert book.product_performance().count() == 0
    assert "product_family" in book.product_performance().columns
    with pytest.raises(MissingColumnsError, match="product_family"):
        book.cash_flow()


def test_missing_required_column_stops_before_work(spark):
    from mkopo import Portfolio

    c = spark.createDataFrame([(1, "A")], "contractid long, company string")
    p = spark.createDataFrame([], "contract_id long, pay_month string, total_paid decimal(18,6)")
    with pytest.raises(MissingColumnsError, match="registration_date"):
        Portfolio(c, p)


def test_text_after_a_date_is_no_date(spark):
    from mkopo.functions import parse_iso_date

    texts = [("2024-01-1T",), ("2024-01-1\x01",), (" 2024-01-15 ",)]
    found = spark.createDataFrame(texts, "text string").select(parse_iso_date("text").cast("string"))
    assert [r[0] for r in found.collect()] == [None, None, "2024-01-15"]
