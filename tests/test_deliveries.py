"""Receipts that are sent again, and exports with more columns than the library declares."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from mkopo import Portfolio
from mkopo.operators.cleaning import prepare_payments
from mkopo.operators.reconciliation import resent_receipts, without_resent
from portfolio_fixture import PAYMENT_COLUMNS, PAYMENTS, d, golden_portfolio

LATE = [
    (1, "2025-02-15", d("14.00")),
    (1, "2025-02-28", d("14.00")),
    (1, "2025-02-28", d("14.00")),
    (1, "bad", d("2.00")),
    (2, "2025-02-28", None),
    (3, "2025-02-28", d("56.01")),
    (99, "2025-07-31", d("9.00")),
    (4, "2025-03-31", d("62.00")),
]


def test_resent_receipts_match_as_multisets(spark):
    book = golden_portfolio(spark)
    late = prepare_payments(spark.createDataFrame(LATE, PAYMENT_COLUMNS))
    found = resent_receipts(book.payments, late, book.contracts)
    assert sorted(map(tuple, found.collect())) == [
        (1, date(2025, 2, 1), Decimal(14), 2, 3, 2, 28.0),
        (4, date(2025, 3, 1), Decimal(62), 1, 1, 1, 62.0),
    ]
    swapped = resent_receipts(late, book.payments, book.contracts)
    assert sorted(swapped.select("contract_id", "late", "delivered", "resent", "resent_amount").collect()) == [(1, 2, 3, 2, 28.0), (4, 1, 1, 1, 62.0)]
    left = sorted(map(tuple, without_resent(late, found).collect()), key=str)
    assert left == sorted([LATE[2], *LATE[3:7]], key=str)


def test_undeclared_columns_are_kept_and_parsed(spark):
    plain = golden_portfolio(spark)
    wide = {"Last_Visit_DATE": F.lit(" 2025-02-03"), "monthly_note": F.lit("soon"), "n_months": F.lit(3), "agent note": F.lit(" É "), "Vintage": F.lit("old")}
    contracts = plain.contracts_raw.withColumns(wide)
    payments = spark.createDataFrame(PAYMENTS, PAYMENT_COLUMNS).withColumns({"Paid.Date": F.lit("2025-13-01"), "channel": F.lit("cash"), "company": F.lit("x")})
    book = Portfolio(contracts, payments)
    kept = book.contracts_cleaned()
    assert kept.select("Last_Visit_DATE", "monthly_note", "n_months", "agent note").distinct().collect() == [(date(2025, 2, 3), None, 3, " É ")]
    assert kept.drop("Last_Visit_DATE", "monthly_note", "n_months", "agent note").exceptAll(plain.contracts_cleaned()).isEmpty()
    paid = book.payments_cleaned()
    assert paid.columns == ["contract_id", "pay_month", "total_paid", "Paid.Date", "channel", "company", "month", "pay_month_only"]
    assert paid.select("`Paid.Date`", "channel").distinct().collect() == [(None, "cash")]
    assert paid.drop("channel").select(plain.payments_cleaned().columns).exceptAll(plain.payments_cleaned()).isEmpty()
