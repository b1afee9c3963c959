"""Report values on the seven-contract portfolio, checked by hand."""

import datetime as dt

import pytest

from portfolio_fixture import golden_portfolio


def m(month, year=2025):
    return dt.date(year, month, 1)


@pytest.fixture(scope="module")
def book(spark):
    return golden_portfolio(spark)


def by_key(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}


def test_row_counts(book):
    counts = {
        "dedupe_contracts": 7,
        "payments_cleaned": 16,
        "expected_schedule": 27,
        "ledger_report": 26,
        "months_on_book": 22,
        "collection_rate": 15,
        "par_trend": 10,
        "vintage_analysis": 17,
        "product_performance": 18,
        "fpd_contracts": 4,
        "cash_flow": 21,
        "cashflow_projection": 8,
    }
    got = {name: getattr(book, name)().count() for name in counts}
    assert got == counts


def test_first_export_line_wins(book):
    rows = by_key(book.dedupe_contracts().collect(), "contract_id")
    assert rows[2]["company"] == "A"
    assert rows[2]["down_payment_usd"] is None


def test_contracts_cleaned(book):
    rows = by_key(book.contracts_cleaned().collect(), "contract_id")
    assert {k: round(r["cumulative_paid"], 2) for k, r in rows.items()} == {
        1: 136.99, 2: 21.00, 3: 196.00, 4: 82.00, 5: 150.00, 6: 10.00, 7: 5.00
    }
    assert {k: r["fpd_month"] for k, r in rows.items()} == {
        1: m(2), 2: m(3), 3: m(3), 4: m(4), 5: m(5), 6: None, 7: m(8)
    }
    assert rows[2]["down_payment_usd"] == 0.0
    assert rows[1]["contract_value_usd"] == 0.0
    assert rows[6]["registration_date"] is None and rows[6]["start_month"] is None


def test_streaks(book):
    rows = book.missed_streak().orderBy("contract_id", "month").collect()
    streaks = {}
    for r in rows:
        streaks.setdefault(r["contract_id"], []).append(r["consec_missed"])
    assert streaks == {
        1: [0, 0, 1, 0],
        2: [1, 2, 3, 4, 5, 0, 1, 2, 3],
        3: [0, 1, 0],
        4: [1, 0],
        7: [1, 2, 3, 4, 5, 6, 7, 8],
    }


def test_months_on_book_before_filter(book):
    from mkopo.operators.ledger import on_book

    from pyspark.sql import functions as F

    wide = on_book(book.ledger, book.settings)
    kept = {(r["contract_id"], r["months_on_book"]) for r in wide.collect()}
    assert (1, 0) in kept and (2, 0) in kept and (7, 6) in kept
    assert all(mob >= 0 for _, mob in kept)
    assert wide.filter(F.col("contract_id") == 2).count() == 8


def test_collection_and_repayment(book):
    rows = by_key(book.collection_rate().collect(), "company", "month")
    expect = {
        ("A", m(1)): (46.50, 32.00, 68.82, 68.82),
        ("A", m(2)): (42.00, 28.00, 66.67, 67.80),
        ("A", m(3)): (46.50, 35.99, 77.40, 71.10),
        ("A", m(6)): (45.00, 15.00, 33.33, 58.62),
        ("A", m(12)): (31.00, 0.00, 0.00, 29.97),
        ("B", m(4)): (60.00, 120.00, 200.00, 80.41),
    }
    for key, (exp, paid, rate, rep) in expect.items():
        r = rows[key]
        assert (r["expected_payment"], r["total_paid"], r["collection_rate"], r["repayment_rate"]) == (
            exp, paid, rate, rep
        )
    assert max(k[1] for k in rows) <= dt.date(2025, 12, 31)


def test_par_trend_company_a(book):
    rows = by_key(book.par_trend().filter("company = 'A'").collect(), "month")
    expect = {
        m(1): (31.00, 15.50, 0, 0, 0, 46.50),
        m(2): (28.00, 0, 14.00, 0, 0, 42.00),
        m(3): (0, 31.00, 0, 15.50, 0, 46.50),
        m(4): (30.00, 0, 0, 0, 15.00, 45.00),
        m(5): (0, 0, 0, 0, 15.50, 15.50),
        m(6): (15.00, 30.00, 0, 0, 0, 45.00),
        m(7): (0, 15.50, 31.00, 0, 0, 46.50),
    }
    assert set(rows) == set(expect)
    for month, values in expect.items():
        r = rows[month]
        assert (r["Current"], r["PAR30"], r["PAR60"], r["PAR90"], r["PAR120"], r["Total_PAR"]) == values


def test_fpd(book):
    rows = sorted(
        (r["company"], r["reg_month"], r["fpd_month"], r["contracts"], r["FPD_count"], r["FPD_zero_count"])
        for r in book.fpd_rate().collect()
    )
    assert rows == [
        ("A", m(1), m(2), 1, 0, 0),
        ("A", m(1), m(3), 1, 1, 0),
        ("A", m(6), m(8), 1, 1, 1),
        ("B", m(2), m(3), 1, 1, 1),
    ]


def test_write_off(book):
    rows = [r for r in book.write_off_rate().collect() if r["write_off_count"] > 0]
    assert [(r["company"], r["month"], r["write_off_count"], r["contracts"]) for r in rows] == [
        ("A", m(5), 1, 1)
    ]


def test_vintage_and_product(book):
    v = by_key(book.vintage_analysis().collect(), "company", "vintage", "months_on_book")
    r = v[("A", m(1), 0)]
    assert (r["expected_payment"], r["total_paid"], r["collection_rate"]) == (60.50, 36.00, 59.50)
    p = by_key(book.product_performance().collect(), "company", "month", "baseunit_productname")
    assert p[("A", m(1), "S1")]["expected_payment"] == 31.00


def test_cash_flow_final_cumulative(book):
    rows = book.cash_flow().orderBy("month").collect()
    last = {}
    for r in rows:
        last[(r["company"], r["product_family"], r["baseunit_productname"])] = r["cumulative_net_cash_flow"]
    assert {k: round(v, 2) for k, v in last.items()} == {
        ("A", "SHS", "S1"): 139.99,
        ("A", "SHS", "S2"): 0.0,
        ("B", "PHONE", "P1"): 182.00,
        ("B", "SHS", "S1"): 0.0,
    }
    assert all(r["disbursed_amount"] == 0 for r in rows)


def test_projection_and_value(book):
    monthly = [round(r["expected_payment"], 2) for r in book.monthly_projection().orderBy("month").collect()]
    assert monthly == [46.50, 45.00, 31.00, 30.00, 31.00, 31.00]
    value = book.portfolio_value().collect()
    assert len(value) == 1 and round(value[0]["Value"], 2) == 206.65


def test_payments_cleaned_order(book):
    rows = book.payments_cleaned().collect()
    keys = [(r["contract_id"], r["pay_month"] is None, r["pay_month"] or dt.date.min) for r in rows]
    assert keys == sorted(keys)
    orphan = [r for r in rows if r["contract_id"] == 99][0]
    assert orphan["company"] is None
    undated = [r for r in rows if r["contract_id"] == 1 and r["pay_month"] is None][0]
    assert undated["month"] is None and undated["total_paid"] == 2.0
