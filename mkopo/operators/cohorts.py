"""Vintage curves, product performance and first payment default."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mkopo.functions import as_double, rate
from mkopo.schema import MONEY


def _sum0(c):
    return F.coalesce(F.sum(c), F.lit(0).cast(MONEY))


def collection_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expected, paid and collection rate per key over rows whose keys are all non-null."""
    keys = list(keys)
    for c in keys:
        rows = rows.filter(F.col(c).isNotNull())
    return (
        rows.groupBy(*keys)
        .agg(_sum0("expected_payment").alias("expected_payment"), _sum0("total_paid").alias("total_paid"))
        .select(
            *keys,
            as_double("expected_payment").alias("expected_payment"),
            as_double("total_paid").alias("total_paid"),
            rate("total_paid", "expected_payment").alias("collection_rate"),
        )
    )


def vintage_analysis(book: DataFrame) -> DataFrame:
    """Collection per company, origination month and months on book (not cumulative)."""
    return collection_by(book, ["company", "vintage", "months_on_book"])


def vintage_cumulative_curve(vintages: DataFrame) -> DataFrame:
    """Running expected, paid and collection rate of each vintage by months on book."""
    running = Window.partitionBy("company", "vintage").orderBy("months_on_book").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        vintages.withColumn("cum_expected_payment", F.sum("expected_payment").over(running))
        .withColumn("cum_total_paid", F.sum("total_paid").over(running))
        .select(
            "company",
            "vintage",
            "months_on_book",
            "cum_expected_payment",
            "cum_total_paid",
            rate("cum_total_paid", "cum_expected_payment").alias("cum_collection_rate"),
        )
    )


def product_performance(book: DataFrame) -> DataFrame:
    """Monthly collection per company, SKU and product family over on-book months."""
    return collection_by(book, ["company", "month", "baseunit_productname", "product_family"])


def fpd_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows of each contract's first due month, with default flags.

    fpd_total_paid is the month's exact receipts (unrounded, whatever the company)
    against the rounded instalment, so 30.996 paid against 31.00 is a default.
    Contracts whose schedule ends before their first due month have no such row.
    """
    paid = F.col("received_raw")
    return ledger.filter(F.col("month") == F.col("fpd_month")).select(
        "contract_id",
        "company",
        F.col("vintage").alias("reg_month"),
        "fpd_month",
        "product_family",
        "baseunit_productname",
        "expected_payment",
        paid.alias("fpd_total_paid"),
        F.coalesce(paid < F.col("expected_payment"), F.lit(False)).alias("FPD_flag"),
        (paid == 0).alias("FPD_zero_flag"),
    )


def fpd_contracts(fpd: DataFrame) -> DataFrame:
    return fpd.select(
        "contract_id",
        "company",
        "reg_month",
        "fpd_month",
        as_double("expected_payment").alias("expected_payment"),
        as_double("fpd_total_paid").alias("fpd_total_paid"),
        "FPD_flag",
        "FPD_zero_flag",
    )


def fpd_rate(fpd: DataFrame, keys: Sequence[str] = ("company", "reg_month", "fpd_month")) -> DataFrame:
    """Contracts, defaults and zero payers with their rates per key (non-null keys only)."""
    keys = list(keys)
    rows = fpd
    for c in keys:
        rows = rows.filter(F.col(c).isNotNull())
    return (
        rows.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("contracts"),
            F.count_if("FPD_flag").alias("FPD_count"),
            F.count_if("FPD_zero_flag").alias("FPD_zero_count"),
        )
        .select(
            *keys,
            F.col("contracts").cast("long"),
            F.col("FPD_count").cast("long"),
            rate("FPD_count", "contracts").alias("FPD_rate"),
            F.col("FPD_zero_count").cast("long"),
            rate("FPD_zero_count", "contracts").alias("FPD_zero_rate"),
        )
    )


def fpd_rate_by_product(fpd: DataFrame) -> DataFrame:
    return fpd_rate(fpd, ["company", "product_family", "baseunit_productname", "reg_month"])


def write_off_by_vintage(streaks: DataFrame, cutoff, settings) -> DataFrame:
    from mkopo.operators.delinquency import write_off_rate

    return write_off_rate(streaks, cutoff, settings, by=("company", "vintage")).select(
        "company", "vintage", "month", "contracts", "write_off_count", "write_off_rate"
    )
