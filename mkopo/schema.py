"""Input schemas of the two exports and the checks run before any report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 6)

CONTRACTS_SCHEMA = T.StructType(
    [
        T.StructField("contractid", T.LongType()),
        T.StructField("registration_month", T.StringType()),
        T.StructField("registration_date", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("household_size", T.IntegerType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("source_of_light", T.StringType()),
        T.StructField("contract_type", T.StringType()),
        T.StructField("product_family", T.StringType()),
        T.StructField("baseunit_productname", T.StringType()),
        T.StructField("has_accessory", T.IntegerType()),
        T.StructField("down_payment_usd", MONEY),
        T.StructField("daily_payment_amount_usd", MONEY),
        T.StructField("contract_tenor_days", T.IntegerType()),
        T.StructField("contract_value_usd", MONEY),
    ]
)

PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("contract_id", T.LongType()),
        T.StructField("pay_month", T.StringType()),
        T.StructField("total_paid", MONEY),
    ]
)

# Columns every report run needs; a missing one stops the run before any work.
REQUIRED_CONTRACT_COLUMNS = (
    "contractid",
    "registration_date",
    "company",
    "contract_type",
    "down_payment_usd",
    "daily_payment_amount_usd",
    "contract_tenor_days",
)
OPTIONAL_CONTRACT_COLUMNS = (
    "registration_month",
    "country",
    "gender",
    "household_size",
    "occupation",
    "source_of_light",
    "product_family",
    "baseunit_productname",
    "has_accessory",
    "contract_value_usd",
)
REQUIRED_PAYMENT_COLUMNS = ("contract_id", "pay_month", "total_paid")
PRODUCT_COLUMNS = ("product_family", "baseunit_productname")


class MissingColumnsError(ValueError):
    """An input lacks columns a report needs."""

    def __init__(self, table: str, columns: list[str]):
        self.table = table
        self.columns = columns
        super().__init__(f"{table} is missing required columns: {', '.join(columns)}")


def column_checks(table: str, present: list[str], required, optional) -> list[tuple]:
    """(table, column, required, present) for every listed column."""
    have = set(present)
    rows = [(table, c, True, c in have) for c in required]
    rows += [(table, c, False, c in have) for c in optional]
    return rows


def require_columns(table: str, df: DataFrame, required) -> None:
    """Raise MissingColumnsError naming the required columns df lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(table, missing)
