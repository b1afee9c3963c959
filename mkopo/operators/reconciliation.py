"""Why payments fall out of the reports: quarantine rows and a money reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mkopo.functions import as_double, month_start, parse_iso_date
from mkopo.operators.cleaning import rename_key
from mkopo.schema import MONEY
from mkopo.settings import Settings
from mkopo.sources.readers import SOURCE_ORDER

# Contract type of sales paid at once, which have no instalments.
CASH_TYPE = "CASH"

# Reasons in the order they are tested; the first that applies is the row's reason.
REASONS = ("bad_month", "orphan", "no_company", "not_financed", "outside_schedule", "in_ledger")


def _contract_facts(prepared: DataFrame) -> DataFrame:
    return prepared.select(
        "contract_id",
        F.lit(True).alias("_known"),
        "company",
        "contract_type",
        "start_month",
        "end_month",
    )


def exclusion_reason(settings: Settings) -> Column:
    """Reason of a payment row joined with its contract's facts."""
    in_schedule = (
        F.col("start_month").isNotNull()
        & F.col("end_month").isNotNull()
        & (F.col("month") >= F.col("start_month"))
        & (F.col("month") <= F.col("end_month"))
    )
    is_financed = F.coalesce(F.col("contract_type") == F.lit(settings.financed_type), F.lit(False))
    return (
        F.when(F.col("month").isNull(), F.lit("bad_month"))
        .when(F.col("_known").isNull(), F.lit("orphan"))
        .when(F.col("company").isNull(), F.lit("no_company"))
        .when(~is_financed, F.lit("not_financed"))
        .when(~in_schedule, F.lit("outside_schedule"))
        .otherwise(F.lit("in_ledger"))
    )


def payment_exclusions(payments: DataFrame, prepared: DataFrame, settings: Settings) -> DataFrame:
    """Every payment row that never reaches the ledger, with its reason; repeats kept."""
    rows = payments.select("contract_id", "pay_month_text", "total_paid", "month")
    joined = rows.join(_contract_facts(prepared), "contract_id", "left")
    return (
        joined.withColumn("reason", exclusion_reason(settings))
        .filter(F.col("reason") != F.lit("in_ledger"))
        .select(
            "contract_id",
            F.col("pay_month_text").alias("pay_month"),
            as_double("total_paid").alias("total_paid"),
            "reason",
        )
    )


def payment_reconciliation(payments: DataFrame, prepared: DataFrame, settings: Settings) -> DataFrame:
    """Rows and exact amount of payments per reason.

    Payments are summed per contract and month before the contract lookup, so the
    join sees one row per contract-month however many receipts it had.
    """
    per_month = payments.groupBy("contract_id", "month").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.coalesce(F.col("total_paid"), F.lit(0).cast(MONEY))).alias("_amount"),
    )
    joined = per_month.join(_contract_facts(prepared), "contract_id", "left")
    return (
        joined.withColumn("reason", exclusion_reason(settings))
        .groupBy("reason")
        .agg(F.sum("_rows").cast("long").alias("row_count"), as_double(F.sum("_amount")).alias("amount"))
    )


def resent_receipts(payments: DataFrame, late: DataFrame, prepared: DataFrame) -> DataFrame:
    """Receipts of a late delivery that had been delivered before, matched as multisets.

    Receipts are alike when contract, month and amount are equal, and each earlier row accounts for
    one late row. Receipts without a contract, such as those of a suspense account, can't be told apart and are left out.
    The late receipts are hashed and the earlier ones, of which there are many more, stream past them; only matches are counted.
    """
    key = ["contract_id", "month", "total_paid"]
    known = F.col("month").isNotNull() & F.col("total_paid").isNotNull()
    sent_late = late.filter(known).groupBy(*key).agg(F.count(F.lit(1)).alias("late")).join(prepared.select("contract_id"), "contract_id", "left_semi")
    earlier = payments.filter(known).select(*key)
    both = earlier.join(sent_late.hint("shuffle_hash"), key).groupBy(*key, "late").agg(F.count(F.lit(1)).alias("delivered"))
    resent = F.least("delivered", "late")
    return both.select(
        "contract_id",
        "month",
        "total_paid",
        "delivered",
        "late",
        resent.alias("resent"),
        as_double(resent * F.col("total_paid")).alias("resent_amount"),
    )


def without_resent(late: DataFrame, resent: DataFrame) -> DataFrame:
    """The rows of a late delivery as stored, less the re-sent ones; of several alike, the first by their date text go."""
    key = ["contract_id", "month", "total_paid"]
    matched = late.join(resent.select(*key, "resent"), key, "left")
    # only rows with a match are numbered: the rows of a suspense account have none
    alike = F.row_number().over(Window.partitionBy(*key).orderBy("pay_month_text"))
    again = matched.filter(F.col("resent").isNotNull()).withColumn("_row", alike).filter(F.col("_row") > F.col("resent"))
    columns = ["contract_id", F.col("pay_month_text").alias("pay_month"), "total_paid"]
    return matched.filter(F.col("resent").isNull()).select(*columns).unionByName(again.select(*columns))


def contract_exclusions(contracts_raw: DataFrame, settings: Settings) -> DataFrame:
    """Contract rows that no collection report counts, as stored, each with the first reason that applies.

    bad_id: the id is missing or unreadable; repeated_id: not the first row of its id;
    unknown_type: neither financed nor cash; then, for financed rows, no_company, bad_date, bad_term
    (no tenor, or one so negative that no month is due) and no_amount. The first row of an id comes from an
    aggregate and a join that adaptive execution splits, so an id may fill a large part of the export.
    """
    rows = rename_key(contracts_raw)
    first = rows.groupBy("contract_id").agg(F.min(SOURCE_ORDER).alias("_first"))
    registered = parse_iso_date("registration_date")
    ends = month_start(F.date_add(registered, F.col("contract_tenor_days")))
    is_financed = F.col("contract_type") == F.lit(settings.financed_type)
    reason = (
        F.when(F.col("contract_id").isNull(), "bad_id")
        .when(F.col(SOURCE_ORDER) != F.col("_first"), "repeated_id")
        .when(~F.coalesce(F.col("contract_type").isin(settings.financed_type, CASH_TYPE), F.lit(False)), "unknown_type")
        .when(is_financed & F.col("company").isNull(), "no_company")
        .when(is_financed & registered.isNull(), "bad_date")
        .when(is_financed & F.coalesce(ends < month_start(registered), F.lit(True)), "bad_term")
        .when(is_financed & F.col("daily_payment_amount_usd").isNull(), "no_amount")
    )
    return rows.join(first, "contract_id", "left").withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "contract_id", "registration_date", "company", "contract_type", "contract_tenor_days", "daily_payment_amount_usd", "reason"
    )
