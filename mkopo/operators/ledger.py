"""The ledger: each financed contract's scheduled months matched with receipts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mkopo.functions import as_double, round_cents
from mkopo.operators.schedule import schedule_months, with_instalment
from mkopo.schema import MONEY
from mkopo.settings import Settings

# Contract attributes carried on every ledger row, as far as the contracts have them, so reports by vintage, product
# or segment need no further join.
LEDGER_CARRY = (
    "registration_date",
    "contract_tenor_days",
    "vintage",
    "fpd_month",
    "product_family",
    "baseunit_productname",
    "country",
    "source_of_light",
)


def receipts_by_month(payments: DataFrame) -> DataFrame:
    """Exact sum of receipts per contract id and calendar month, and whether any is positive (null without amounts); undated rows have a null month.

    Aggregated before any join, so repeated receipts and heavily used ids collapse
    map-side. A filter on the month would parse the text of every date a second time.
    """
    return payments.groupBy("contract_id", "month").agg(
        F.sum(F.coalesce(F.col("total_paid"), F.lit(0).cast(MONEY))).alias("received_raw"),
        F.max(F.col("total_paid") > 0).alias("paid_something"),
    )


def monthly_receipts(payments: DataFrame) -> DataFrame:
    """Exact sum of receipts per contract id and calendar month, undated rows left out."""
    return receipts_by_month(payments).drop("paid_something").filter(F.col("month").isNotNull())


def by_contract(receipts: DataFrame) -> DataFrame:
    """Monthly receipts with all rows of a contract in one partition."""
    return receipts.repartition("contract_id")


def monthly_actuals(prepared: DataFrame, payments: DataFrame) -> DataFrame:
    """Receipts per contract and month for contracts with a company, any contract type."""
    owners = prepared.filter(F.col("company").isNotNull()).select("contract_id", "company")
    return monthly_receipts(payments).join(owners, "contract_id").select(
        "contract_id",
        "company",
        "month",
        as_double("received_raw").alias("total_paid_raw"),
        as_double(round_cents("received_raw")).alias("total_paid"),
    )


def financed(prepared: DataFrame, settings: Settings) -> DataFrame:
    """Contracts whose type is exactly the financed type (case and spaces matter)."""
    return prepared.filter(F.col("contract_type") == F.lit(settings.financed_type))


def with_paid_raw(ledger: DataFrame) -> DataFrame:
    """Add total_paid_raw: the month's exact receipts, 0 when the contract has no company."""
    paid = F.when(F.col("company").isNotNull(), F.col("received_raw")).otherwise(F.lit(0).cast(MONEY))
    return ledger.withColumn("total_paid_raw", paid)


def build_ledger(
    prepared: DataFrame,
    payments: DataFrame | None,
    settings: Settings,
    receipts: DataFrame | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """One row per scheduled month of each financed contract, with what was paid.

    total_paid_raw is the month's exact receipts and total_paid the same in cents,
    both 0 without receipts or when the contract has no company. received_raw keeps
    the month's receipts regardless of company, for first payment default. Payments
    in months outside the schedule are not in the ledger. Money stays DECIMAL.
    receipts, when given, replaces the receipts summed from payments (for example
    sums kept current by a stream), with one row per contract id and month; `also`
    names further sums in it, which each month's row then has in the same way as
    received_raw.

    Contracts are partitioned by id before they become schedule rows, which then stream past
    the hashed receipts of the same contracts, so they are neither shuffled nor sorted to find
    what was paid. An id has at most one receipt row per month. The streak window that follows
    reuses the same partitioning.
    """
    # no shuffle for contracts that are partitioned by id already, such as deduplicated ones
    contracts = financed(prepared, settings).repartition("contract_id")
    carry = [c for c in LEDGER_CARRY if c in contracts.columns]
    schedule = with_instalment(schedule_months(contracts, carry=carry))
    sums = by_contract(receipts_by_month(payments) if receipts is None else receipts)
    paid = sums.withColumnsRenamed({"contract_id": "_payer", "month": "_paid_in"}).hint("shuffle_hash")
    # written as a difference, as a month among the join's keys would shuffle both sides again
    apart = F.datediff("month", "_paid_in")
    if "paid_something" in paid.columns:
        # receipts without any amount count as none; balances read the same columns, so both share one shuffle
        apart = F.when(F.col("paid_something").isNotNull(), apart)
    zero = F.lit(0).cast(MONEY)
    rows = schedule.join(paid, (F.col("contract_id") == F.col("_payer")) & (apart == 0), "left").select(
        *schedule.columns, *[F.coalesce(c, zero).alias(c) for c in ("received_raw", *also)]
    )
    return with_paid_raw(rows).withColumn("total_paid", round_cents(F.col("total_paid_raw")))


def ledger_report(ledger: DataFrame) -> DataFrame:
    return ledger.select(
        "contract_id",
        "company",
        "month",
        as_double("expected_payment").alias("expected_payment"),
        as_double("total_paid").alias("total_paid"),
        as_double("total_paid_raw").alias("total_paid_raw"),
    )


def on_book(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Ledger rows placed on the contract's book in fixed-length months, within the term.

    months_on_book = floor(days since registration / days_per_book_month), rounding
    toward minus infinity, and tenor_months = floor(tenor / days_per_book_month);
    rows outside 0..tenor_months, or with a null date or tenor, drop out.
    """
    n = F.lit(float(settings.days_per_book_month))
    mob = F.floor(F.datediff(F.col("month"), F.col("registration_date")) / n).cast("int")
    tenor_months = F.floor(F.col("contract_tenor_days") / n).cast("int")
    return (
        ledger.withColumn("months_on_book", mob)
        .withColumn("tenor_months", tenor_months)
        .filter((F.col("months_on_book") >= 0) & (F.col("months_on_book") <= F.col("tenor_months")))
    )


def months_on_book_report(book: DataFrame) -> DataFrame:
    return book.select(
        "contract_id",
        "company",
        "month",
        "vintage",
        "registration_date",
        "months_on_book",
        "tenor_months",
        as_double("expected_payment").alias("expected_payment"),
        as_double("total_paid").alias("total_paid"),
        as_double("total_paid_raw").alias("total_paid_raw"),
        "product_family",
        "baseunit_productname",
    )
