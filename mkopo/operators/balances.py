"""What each contract still owes, and the loss and receivables reports built on it.

A contract's balance is the money that its term bills (daily amount x tenor, without the
deposit) less all dated receipts, never below 0. Money stays DECIMAL until the report columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mkopo.functions import as_double, month_index, month_start, rate
from mkopo.operators.delinquency import with_outstanding_balance
from mkopo.operators.ledger import by_contract, financed, receipts_by_month
from mkopo.schema import MONEY
from mkopo.settings import Settings

TAPE_COLUMNS = ("company", "country", "product_family", "baseunit_productname", "registration_date", "contract_tenor_days")
#: Calendar months that a balance is watched for a write-off.
LOSS_HORIZON = 12
#: Type of money added up over all months of a contract.
TOTAL = T.DecimalType(38, 6)


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def _floored(amount: Column) -> Column:
    """The amount, 0 when negative, null when null."""
    return F.when(amount < 0, _zero()).otherwise(amount)


def with_receipts(prepared: DataFrame, payments: DataFrame, settings: Settings) -> DataFrame:
    """Financed contracts with total_owed, one row for each month with dated receipts.

    Receipts are summed per contract and month before the join. A contract without any has one
    row with a null month. received is the month's exact sum and paid_so_far that of all months up to this one.
    """
    months = (
        payments.filter(F.col("month").isNotNull())
        .groupBy("contract_id", "month")
        .agg(
            F.sum(F.coalesce("total_paid", _zero())).alias("received"),
            F.coalesce(F.max(F.col("total_paid") > 0), F.lit(False)).alias("paid_something"),
        )
    )
    owed = F.col("daily_payment_amount_usd") * F.col("contract_tenor_days")
    tape = financed(prepared, settings).select("contract_id", *TAPE_COLUMNS, owed.alias("total_owed"))
    so_far = Window.partitionBy("contract_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return tape.join(months, "contract_id", "left").withColumn("paid_so_far", F.sum("received").over(so_far))


def contract_balances(prepared: DataFrame, payments: DataFrame, settings: Settings) -> DataFrame:
    """One row per financed contract: owed, paid to date, outstanding balance, last paid and payoff month.

    payoff_month is the first month at whose end the money so far covers what is owed; a later
    reversal doesn't change it. A contract's months are collected and added up in its own row,
    so its names and terms aren't copied to each month.
    """
    owed = F.col("daily_payment_amount_usd") * F.col("contract_tenor_days")
    tape = financed(prepared, settings).select("contract_id", *TAPE_COLUMNS, owed.alias("total_owed"))
    no_month = F.lit(None).cast("date")
    none = F.struct(F.lit(0).cast(TOTAL).alias("paid"), no_month.alias("last"), no_month.alias("payoff"))

    def add(so_far: Column, entry: Column) -> Column:
        month, paid = entry["month"], (so_far["paid"] + entry["received_raw"]).cast(TOTAL)
        return F.struct(
            paid.alias("paid"),
            F.when(entry["paid_something"], month).otherwise(so_far["last"]).alias("last"),
            F.coalesce(so_far["payoff"], F.when(paid >= F.col("total_owed"), month)).alias("payoff"),
        )

    dated = F.when(F.col("month").isNotNull(), F.struct("month", "received_raw", "paid_something"))
    months = by_contract(receipts_by_month(payments)).select("contract_id", dated.alias("_month"))
    paid = months.groupBy("contract_id").agg(F.sort_array(F.collect_list("_month")).alias("_months"))
    totals = tape.join(paid, "contract_id", "left").withColumn("_t", F.coalesce(F.aggregate("_months", none, add), none))
    return totals.select(
        "contract_id",
        *TAPE_COLUMNS,
        "total_owed",
        F.col("_t.paid").alias("paid_to_date"),
        F.col("_t.last").alias("last_paid_month"),
        F.col("_t.payoff").alias("payoff_month"),
        _floored(F.col("total_owed") - F.col("_t.paid")).alias("outstanding_balance"),
    )


def loan_tape(balances: DataFrame, status: DataFrame) -> DataFrame:
    """Every financed contract with its terms, balance and current delinquency (null before its first due month)."""
    return balances.join(status.select("contract_id", "consec_missed", "PAR_bucket"), "contract_id", "left").select(
        "contract_id",
        "company",
        "country",
        "product_family",
        "baseunit_productname",
        "registration_date",
        "contract_tenor_days",
        as_double("total_owed").alias("total_owed"),
        as_double("paid_to_date").alias("paid_to_date"),
        as_double("outstanding_balance").alias("outstanding_balance"),
        "last_paid_month",
        "payoff_month",
        "consec_missed",
        "PAR_bucket",
    )


def receivables_rollforward(receipts: DataFrame) -> DataFrame:
    """Opening balance, new contracts, money applied and closing balance per company and month.

    A balance changes only when its contract is registered or pays, so each contract gives one
    row per such month with the change of its balance, and a company's closing balance is the
    running sum of the changes. Money that reduces no balance (overpaid, or dated before
    registration) is unapplied.
    """
    registered = month_start("registration_date")
    known = receipts.filter(
        F.col("company").isNotNull() & F.col("registration_date").isNotNull() & F.col("total_owed").isNotNull()
    ).select("contract_id", "company", "total_owed", registered.alias("registered"), "month", "received")
    # the registration is an event of its own, made from one of the contract's rows
    first = F.row_number().over(Window.partitionBy("contract_id").orderBy("month")) == 1
    event = lambda month, received, owed: F.struct(month.alias("month"), received.alias("received"), owed.alias("originated"))
    paid = event(F.col("month"), F.coalesce("received", _zero()), F.lit(None).cast(known.schema["total_owed"].dataType))
    started = event(F.col("registered"), F.lit(None).cast(known.schema["received"].dataType), F.col("total_owed"))
    events = (
        known.withColumn("_first", first)
        .select("contract_id", "company", "total_owed", "registered", F.inline(F.when(F.col("_first"), F.array(paid, started)).otherwise(F.array(paid))))
        .filter(F.col("month").isNotNull())
    )
    by_month = Window.partitionBy("contract_id").orderBy("month")
    # a month's rows share its closing balance, so the second row of a month changes nothing
    paid_so_far = F.coalesce(F.sum("received").over(by_month.rangeBetween(Window.unboundedPreceding, Window.currentRow)), _zero())
    balance = F.when(F.col("month") >= F.col("registered"), _floored(F.col("total_owed") - paid_so_far)).otherwise(_zero())
    changes = events.withColumn("balance", balance)
    changes = changes.withColumn("change", F.col("balance") - F.coalesce(F.lag("balance").over(by_month), _zero()))
    months = changes.groupBy("company", "month").agg(
        F.coalesce(F.sum("originated"), _zero()).alias("originated"),
        F.coalesce(F.sum("received"), _zero()).alias("received"),
        F.sum("change").alias("change"),
    )
    running = Window.partitionBy("company").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    applied = F.col("originated") - F.col("change")
    return months.withColumn("closing", F.sum("change").over(running)).select(
        "company",
        "month",
        as_double(F.col("closing") - F.col("change")).alias("opening_balance"),
        as_double("originated").alias("originated"),
        as_double("received").alias("received"),
        as_double(applied).alias("applied"),
        as_double(F.col("received") - applied).alias("unapplied"),
        as_double("closing").alias("closing_balance"),
    )


def _watched(streaks: DataFrame, cutoff: Column) -> DataFrame:
    """Months of contracts with a company up to the cut-off, with the balance of their whole schedule."""
    owned = streaks.filter(F.col("company").isNotNull())
    return with_outstanding_balance(owned).filter(F.col("month") <= cutoff)


def static_pool_losses(streaks: DataFrame, balances: DataFrame, cutoff: Column, settings: Settings) -> DataFrame:
    """Written off, recovered since and finally lost per company and origination month.

    A contract is written off in its first month with write_off_min_missed missed months in a row and a
    balance, and stays so: what it pays afterwards counts as recovered.
    """
    lost = (F.col("consec_missed") >= settings.write_off_min_missed) & (F.col("outstanding_balance") > 0)
    contracts = (
        _watched(streaks, cutoff)
        .groupBy("contract_id")
        .agg(
            F.first("company").alias("company"),
            F.first("vintage").alias("vintage"),
            F.min_by(F.when(lost, F.col("outstanding_balance")), F.when(lost, F.col("month"))).alias("gross"),
        )
        .join(balances.select("contract_id", "total_owed", F.col("outstanding_balance").alias("net")), "contract_id")
    )
    is_lost = F.col("gross").isNotNull()
    pools = contracts.groupBy("company", "vintage").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum(F.coalesce("total_owed", _zero())).alias("originated"),
        F.count_if(is_lost).alias("written_off_contracts"),
        F.sum(F.coalesce("gross", _zero())).alias("gross"),
        F.sum(F.when(is_lost, F.coalesce("net", _zero())).otherwise(_zero())).alias("net"),
    )
    return pools.select(
        "company",
        "vintage",
        "contracts",
        as_double("originated").alias("originated_amount"),
        "written_off_contracts",
        as_double("gross").alias("gross_loss"),
        as_double(F.col("gross") - F.col("net")).alias("recovered"),
        as_double("net").alias("net_loss"),
        rate("net", "originated").alias("net_loss_rate"),
    )


def expected_credit_loss(streaks: DataFrame, balances: DataFrame, cutoff: Column, settings: Settings) -> DataFrame:
    """Provision per company and current bucket: the balance there times the bucket's loss rate.

    The loss rate is the share of earlier balances whose contract was written off in that month or
    one of the next LOSS_HORIZON; only balances that could be watched for as long count. Current
    balances and loss rates come from one pass over the ledger: a contract's latest month stands
    for its current status.
    """
    by_month = Window.partitionBy("contract_id").orderBy(month_index("month"))
    missed = F.col("consec_missed") >= settings.write_off_min_missed
    rows = (
        _watched(streaks, cutoff)
        .withColumn("_written_off", F.max(missed).over(by_month.rangeBetween(Window.currentRow, LOSS_HORIZON)))
        .withColumn("_latest", F.lead("month").over(by_month).isNull())
        .withColumn("_old", month_index("month") + LOSS_HORIZON <= month_index(cutoff))
        .join(balances.select("contract_id", F.col("outstanding_balance").alias("current")), "contract_id")
    )
    past = F.when(F.col("_old"), F.col("outstanding_balance"))
    buckets = rows.groupBy("company", "PAR_bucket").agg(
        F.count_if("_latest").alias("contracts"),
        as_double(F.coalesce(F.sum(F.when(F.col("_latest"), F.col("current"))), _zero())).alias("exposure"),
        F.try_divide(as_double(F.coalesce(F.sum(F.when(F.col("_written_off"), past)), _zero())), as_double(F.sum(past))).alias("loss_rate"),
    )
    return buckets.filter(F.col("contracts") > 0).withColumn("provision", F.col("exposure") * F.col("loss_rate"))
