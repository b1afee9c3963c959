"""Expansion of contracts into monthly instalment schedules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mkopo.functions import as_double, days_in_month, round_cents


def schedule_months(contracts: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per calendar month from start_month to end_month inclusive.

    Contracts with a null bound or an end before the start give no rows. The
    month list is generated inside the row (no join), so the output keeps the
    input's partitioning by contract.
    """
    valid = contracts.filter(
        F.col("start_month").isNotNull()
        & F.col("end_month").isNotNull()
        & (F.col("end_month") >= F.col("start_month"))
    )
    month = F.explode(
        F.sequence(F.col("start_month"), F.col("end_month"), F.expr("INTERVAL 1 MONTH"))
    )
    base = ["contract_id", "company", "daily_payment_amount_usd"]
    extra = [c for c in carry if c not in base]
    return valid.select(*base, *extra, month.alias("month"))


def with_instalment(months: DataFrame) -> DataFrame:
    """Instalment of each month: daily amount x days in the month, rounded to cents.

    First and last months are billed in full; a null daily amount gives null.
    """
    return months.withColumn(
        "expected_payment",
        round_cents(F.col("daily_payment_amount_usd") * days_in_month("month")),
    )


def expected_schedule(prepared: DataFrame) -> DataFrame:
    """Monthly instalments of every contract, whatever its type."""
    return with_instalment(schedule_months(prepared)).select(
        "contract_id", "company", "month", as_double("expected_payment").alias("expected_payment")
    )


def prorated_schedule(prepared: DataFrame) -> DataFrame:
    """The same contracts and months, billing only the days of the term in each month.

    The term covers days registration_date <= d < registration_date + tenor, so the
    first month counts from the registration day and a tenor of 0 bills nothing.
    """
    months = schedule_months(prepared, carry=("registration_date", "contract_tenor_days"))
    term_end = F.date_add(F.col("registration_date"), F.col("contract_tenor_days"))
    next_month = F.add_months(F.col("month"), 1)
    first_day = F.greatest(F.col("month"), F.col("registration_date"))
    stop_day = F.least(next_month, term_end)
    billed = F.greatest(F.datediff(stop_day, first_day), F.lit(0)).cast("int")
    return months.select(
        "contract_id",
        "company",
        "month",
        billed.alias("billed_days"),
        as_double(round_cents(F.col("daily_payment_amount_usd") * billed)).alias(
            "expected_payment"
        ),
    )
