"""A made-up seven-contract portfolio with hand-checked report values.

Contract 2 is exported twice (the second line conflicts), contract 6 has a bad
registration date, contract 5 is a cash sale and contract 99 pays without a
contract. The contract value column is absent, as in the documented export.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import SparkSession

from mkopo import Portfolio
from mkopo.sources.readers import with_source_order

CONTRACT_COLUMNS = (
    "contractid long, registration_date string, company string, contract_type string, "
    "product_family string, baseunit_productname string, down_payment_usd decimal(18,6), "
    "daily_payment_amount_usd decimal(18,6), contract_tenor_days int"
)
PAYMENT_COLUMNS = "contract_id long, pay_month string, total_paid decimal(18,6)"


def d(x):
    return None if x is None else Decimal(x)


CONTRACTS = [
    (1, "2025-01-01", "A", "FINANCED", "SHS", "S1", d("10"), d("1.00"), 90),
    (2, "2025-01-31", "A", "FINANCED", "SHS", "S1", None, d("0.50"), 240),
    (2, "2025-01-31", "B", "FINANCED", "SHS", "S1", d("99"), d("9.00"), 240),
    (3, "2025-02-05", "B", "FINANCED", "PHONE", "P1", d("20"), d("2.00"), 60),
    (4, "2025-02-06", "B", "FINANCED", "PHONE", "P1", d("20"), d("2.00"), 30),
    (5, "2025-03-10", "B", "CASH", "SHS", "S1", d("150"), d("0.00"), 0),
    (6, "bad", "A", "FINANCED", "SHS", "S1", d("10"), d("1.00"), 90),
    (7, "2025-06-20", "A", "FINANCED", "SHS", "S2", d("5"), d("1.00"), 200),
]

PAYMENTS = [
    (1, "2025-01-31", d("31.00")),
    (1, "2025-02-28", d("14.00")),
    (1, "2025-02-28", d("14.00")),
    (1, "2025-03-31", d("30.99")),
    (1, "2025-04-30", d("30.00")),
    (1, "2025-06-30", d("5.00")),
    (1, "bad", d("2.00")),
    (2, "2025-01-31", d("1.00")),
    (2, "2025-02-28", None),
    (2, "2025-03-31", d("5.00")),
    (2, "2025-06-30", d("15.00")),
    (3, "2025-02-28", d("56.00")),
    (3, "2025-03-31", d("0.00")),
    (3, "2025-04-30", d("120.00")),
    (4, "2025-03-31", d("62.00")),
    (99, "2025-07-31", d("9.00")),
]


def golden_portfolio(spark: SparkSession, contracts=CONTRACTS, payments=PAYMENTS, settings=None):
    c = spark.createDataFrame(contracts, CONTRACT_COLUMNS).coalesce(1)
    p = spark.createDataFrame(payments, PAYMENT_COLUMNS)
    return Portfolio(with_source_order(c), p, settings)
