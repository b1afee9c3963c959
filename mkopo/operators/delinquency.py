"""Missed payments, streaks, portfolio at risk, write-offs and roll rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mkopo.functions import as_double, month_index, rate, shares_rate
from mkopo.schema import MONEY
from mkopo.settings import PAR_BUCKETS, Settings

BUCKET_NAMES = tuple(name for name, _ in PAR_BUCKETS)


def par_bucket(streak: Column) -> Column:
    """Bucket of a count of consecutive missed months (0 Current ... 4+ PAR120)."""
    ordered = sorted(PAR_BUCKETS, key=lambda b: -b[1])
    expr = None
    for name, threshold in ordered:
        cond = streak >= threshold
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(BUCKET_NAMES[0]))


def with_streaks(ledger: DataFrame) -> DataFrame:
    """Add missed_payment, consec_missed and PAR_bucket to ledger rows.

    A month is missed when the cents paid are strictly below the instalment (never
    when the instalment is null). consec_missed counts the missed rows ending at
    this one. The ledger has a row for every month of a contract's schedule, so these are
    the calendar months since the last fully paid one, or since the contract's first.
    """
    missed = F.coalesce(F.col("total_paid") < F.col("expected_payment"), F.lit(False))
    so_far = (
        Window.partitionBy("contract_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        ledger.withColumn("missed_payment", missed)
        .withColumn("_last_paid", F.max(F.when(~F.col("missed_payment"), F.col("month"))).over(so_far))
        .withColumn("_first", F.min("month").over(so_far))
        .withColumn(
            "consec_missed",
            F.when(~F.col("missed_payment"), F.lit(0)).otherwise(
                month_index("month") - F.coalesce(month_index("_last_paid"), month_index("_first") - 1)
            ),
        )
        .withColumn("PAR_bucket", par_bucket(F.col("consec_missed")))
        .drop("_last_paid", "_first")
    )


def missed_streak_report(streaks: DataFrame) -> DataFrame:
    return streaks.select(
        "contract_id",
        "company",
        "month",
        as_double("expected_payment").alias("expected_payment"),
        as_double("total_paid").alias("total_paid"),
        "missed_payment",
        "consec_missed",
    )


def last_payment_month(payments: DataFrame) -> Column:
    """The PAR cut-off: latest parsed pay_month over all payment rows, as a scalar subquery."""
    return payments.select(F.max("pay_month")).scalar()


def _sum0(c) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast(MONEY))


def par_buckets(streaks: DataFrame) -> DataFrame:
    """Instalment amount per company, month and bucket, no cut-off."""
    return (
        streaks.filter(F.col("company").isNotNull())
        .groupBy("company", "month", "PAR_bucket")
        .agg(as_double(_sum0("expected_payment")).alias("par_amount"))
    )


def par_table(
    streaks: DataFrame,
    cutoff: Column,
    by: Sequence[str],
    bucket_order: Sequence[str],
    weight: str = "expected_payment",
) -> DataFrame:
    """One row per group and month up to the cut-off, one column per bucket.

    The buckets are conditional sums in a single aggregate (no pivot job); the
    total includes Current, and each share is 0 unless the total is positive.
    """
    by = list(by)
    rows = streaks
    for c in by:
        rows = rows.filter(F.col(c).isNotNull())
    rows = rows.filter(F.col("month") <= cutoff)
    amounts = [
        _sum0(F.when(F.col("PAR_bucket") == F.lit(b), F.col(weight))).alias(b)
        for b in BUCKET_NAMES
    ]
    table = rows.groupBy(*by, "month").agg(*amounts)
    total = sum((F.col(b) for b in BUCKET_NAMES[1:]), F.col(BUCKET_NAMES[0]))
    table = table.withColumn("Total_PAR", total)
    pct_order = list(BUCKET_NAMES[1:]) + [BUCKET_NAMES[0]]
    return table.select(
        *by,
        "month",
        *[as_double(b).alias(b) for b in bucket_order],
        as_double("Total_PAR").alias("Total_PAR"),
        *[shares_rate(F.col(b), F.col("Total_PAR")).alias(f"{b}_pct") for b in pct_order],
    )


# Bucket columns of the company PAR report, in the report's column order.
PAR_TREND_COLUMN_ORDER = ("Current", "PAR120", "PAR30", "PAR60", "PAR90")


def par_trend(streaks: DataFrame, cutoff: Column) -> DataFrame:
    return par_table(streaks, cutoff, ["company"], PAR_TREND_COLUMN_ORDER)


def par_trend_by_product(streaks: DataFrame, cutoff: Column) -> DataFrame:
    return par_table(streaks, cutoff, ["company", "product_family"], BUCKET_NAMES)


def write_off_rate(
    streaks: DataFrame, cutoff: Column, settings: Settings, by: Sequence[str] = ("company",)
) -> DataFrame:
    """Share of contracts with at least write_off_min_missed consecutive missed months."""
    by = list(by)
    rows = streaks.filter(F.col("month") <= cutoff)
    for c in by:
        rows = rows.filter(F.col(c).isNotNull())
    written_off = F.col("consec_missed") >= settings.write_off_min_missed
    return (
        rows.groupBy(*by, "month")
        .agg(F.count(F.lit(1)).alias("contracts"), F.count_if(written_off).alias("write_off_count"))
        .select(
            *by,
            "month",
            F.col("contracts").cast("long"),
            F.col("write_off_count").cast("long"),
            rate("write_off_count", "contracts").alias("write_off_rate"),
        )
    )


def par_roll_rates(streaks: DataFrame, cutoff: Column) -> DataFrame:
    """Transitions between buckets from one calendar month to the next, per company.

    The previous row of a contract comes from a lag over the same partitioning and
    order as the streak window; it counts only when it is the calendar month before.
    """
    by_month = Window.partitionBy("contract_id").orderBy("month")
    rows = (
        streaks.filter(F.col("month") <= cutoff)
        .withColumn("_prev_month", F.lag("month").over(by_month))
        .withColumn("from_bucket", F.lag("PAR_bucket").over(by_month))
        .filter(
            F.col("company").isNotNull()
            & (F.col("_prev_month") == F.add_months(F.col("month"), -1))
        )
    )
    counts = rows.groupBy("company", "month", "from_bucket", F.col("PAR_bucket").alias("to_bucket")).agg(
        F.count(F.lit(1)).alias("contracts")
    )
    leaving = Window.partitionBy("company", "month", "from_bucket")
    return counts.select(
        "company",
        "month",
        "from_bucket",
        "to_bucket",
        F.col("contracts").cast("long"),
        rate(F.col("contracts"), F.sum("contracts").over(leaving)).alias("roll_rate"),
    )


def with_missed_amount(streaks: DataFrame) -> DataFrame:
    """Add missed_amount, what the streak ending at this month leaves unpaid; streaks that have it stay as they are.

    It is a difference of running shortfall sums: the sum at this row minus the sum
    at the last fully paid row.
    """
    if "missed_amount" in streaks.columns:
        return streaks
    by_month = Window.partitionBy("contract_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast(MONEY)
    shortfall = F.coalesce(F.col("expected_payment"), zero) - F.coalesce(F.col("total_paid"), zero)
    return (
        streaks.withColumn("_short_sum", F.sum(shortfall).over(so_far))
        .withColumn(
            "_short_at_paid",
            F.last(F.when(~F.col("missed_payment"), F.col("_short_sum")), ignorenulls=True).over(
                so_far
            ),
        )
        .withColumn(
            "missed_amount",
            F.when(
                F.col("consec_missed") > 0,
                F.col("_short_sum") - F.coalesce(F.col("_short_at_paid"), zero),
            ).otherwise(zero),
        )
        .drop("_short_sum", "_short_at_paid")
    )


def contract_arrears_status(streaks: DataFrame, cutoff: Column) -> DataFrame:
    """Each contract's streak, bucket and unpaid amount of the streak at its latest month.

    The streak at the latest month is all that follows the last month paid in full, so
    one maximum per contract and plain sums give it, without running sums for every
    month. The sums reuse the window's partitioning by contract. Streaks that have
    missed_amount already only need their latest row.
    """
    if "missed_amount" in streaks.columns:
        state = F.struct("company", "month", "consec_missed", "PAR_bucket", as_double("missed_amount").alias("missed_amount"))
        rows = streaks.filter(F.col("month") <= cutoff)
        return rows.groupBy("contract_id").agg(F.max_by(state, "month").alias("_s")).select("contract_id", "_s.*")
    last_paid = F.max(F.when(~F.col("missed_payment"), F.col("month"))).over(Window.partitionBy("contract_id"))
    zero = F.lit(0).cast(MONEY)
    unpaid = F.coalesce(F.col("expected_payment"), zero) - F.coalesce(F.col("total_paid"), zero)
    in_streak = F.col("_last_paid").isNull() | (F.col("month") > F.col("_last_paid"))
    latest = (
        streaks.filter(F.col("month") <= cutoff)
        .withColumn("_last_paid", last_paid)
        .groupBy("contract_id", "company")
        .agg(
            F.max("month").alias("month"),
            F.max("_last_paid").alias("_last_paid"),
            F.min("month").alias("_first"),
            F.sum(F.when(in_streak, unpaid)).alias("missed_amount"),
        )
        .withColumn(
            "consec_missed",
            month_index("month") - F.coalesce(month_index("_last_paid"), month_index("_first") - 1),
        )
    )
    return latest.select(
        "contract_id",
        "company",
        "month",
        "consec_missed",
        par_bucket(F.col("consec_missed")).alias("PAR_bucket"),
        as_double(F.coalesce(F.col("missed_amount"), zero)).alias("missed_amount"),
    )


def with_outstanding_balance(streaks: DataFrame) -> DataFrame:
    """Add outstanding_balance: instalments of the whole schedule not yet covered.

    It is the contract's total scheduled amount minus the cents paid through this
    month, floored at 0; a month's own payment reduces its balance. Streaks that have
    the column stay as they are.
    """
    if "outstanding_balance" in streaks.columns:
        return streaks
    whole = Window.partitionBy("contract_id")
    by_month = Window.partitionBy("contract_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    zero = F.lit(0).cast(MONEY)
    scheduled = F.sum(F.coalesce(F.col("expected_payment"), zero)).over(whole)
    paid = F.sum(F.col("total_paid")).over(by_month)
    return streaks.withColumn("outstanding_balance", F.greatest(scheduled - paid, zero))


def par_outstanding_balance(streaks: DataFrame, cutoff: Column) -> DataFrame:
    """Portfolio at risk per company and month weighted by outstanding balance."""
    return par_table(
        with_outstanding_balance(streaks),
        cutoff,
        ["company"],
        BUCKET_NAMES,
        weight="outstanding_balance",
    )


def portfolio_kpi_summary(streaks: DataFrame, cutoff: Column, settings: Settings) -> DataFrame:
    """Collection, repayment, PAR30+ share and write-off rate per company and month up to the cut-off.

    The figures equal those of the four reports, and come from one aggregate over the ledger.
    """
    rows = streaks.filter(
        F.col("company").isNotNull() & (F.col("month") <= cutoff) & (F.col("month") <= F.lit(settings.report_end))
    )
    late = F.when(F.col("PAR_bucket") != F.lit(BUCKET_NAMES[0]), F.col("expected_payment"))
    monthly = rows.groupBy("company", "month").agg(
        _sum0("expected_payment").alias("due"),
        _sum0("total_paid").alias("paid"),
        _sum0(late).alias("late"),
        F.count(F.lit(1)).alias("contracts"),
        F.count_if(F.col("consec_missed") >= settings.write_off_min_missed).alias("written_off"),
    )
    running = Window.partitionBy("company").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "company",
        "month",
        rate("paid", "due").alias("collection_rate"),
        rate(F.sum("paid").over(running), F.sum("due").over(running)).alias("repayment_rate"),
        shares_rate(F.col("late"), F.col("due")).alias("par30_plus_pct"),
        rate("written_off", "contracts").alias("write_off_rate"),
    )


def arrears_aging_summary(status: DataFrame) -> DataFrame:
    """Contracts and unpaid streak amounts per company and current bucket.

    Built from each contract's latest status, the collections work list: how many
    contracts sit in each bucket, what their current streaks leave unpaid, and the
    bucket's share of the company's contracts.
    """
    counts = (
        status.filter(F.col("company").isNotNull())
        .groupBy("company", "PAR_bucket")
        .agg(
            F.count(F.lit(1)).alias("contracts"),
            F.sum("missed_amount").alias("missed_amount"),
        )
    )
    company = Window.partitionBy("company")
    return counts.select(
        "company",
        "PAR_bucket",
        F.col("contracts").cast("long"),
        F.col("missed_amount").cast("double"),
        rate(F.col("contracts"), F.sum("contracts").over(company)).alias("contract_share"),
    )
