"""When each instalment was really paid, with all money settling the oldest instalment first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mkopo.functions import as_double, month_index, round_cents
from mkopo.operators.ledger import monthly_receipts
from mkopo.schema import MONEY


def instalment_settlement(ledger: DataFrame, payments: DataFrame, cutoff: Column) -> DataFrame:
    """One row per instalment due up to the cut-off, with the month that settled it and what is still open.

    An instalment is settled in the first month at whose end the contract's money covers all that
    was due up to it; a later reversal doesn't change that. Instalments and months with money
    are stacked, as in the ledger, and ordered by amount within their contract: the months that
    cover an instalment are those above it, and the earliest of them settled it.
    """
    by_month = Window.partitionBy("contract_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    due = (
        ledger.filter(F.col("company").isNotNull() & (F.col("month") <= cutoff) & (F.col("expected_payment") > 0))
        .select("contract_id", "company", "month", "expected_payment")
        .withColumn("amount", F.sum("expected_payment").over(by_month))
        .withColumn("due", F.lit(1))
    )
    money = (
        monthly_receipts(payments)
        .repartition("contract_id")
        .select("contract_id", "month", round_cents("received_raw").alias("received"))
        .withColumn("amount", F.sum("received").over(by_month))
        .withColumn("due", F.lit(0))
    )
    covered = Window.partitionBy("contract_id").orderBy(F.desc("amount"), "due").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.coalesce(F.sum("received").over(Window.partitionBy("contract_id")), F.lit(0).cast(MONEY))
    rows = (
        due.unionByName(money, allowMissingColumns=True)
        .withColumn("settled_month", F.min(F.when(F.col("due") == 0, F.col("month"))).over(covered))
        .withColumn("open", F.greatest(F.lit(0), F.least("expected_payment", F.col("amount") - total)))
        .filter(F.col("due") == 1)
    )
    return rows.select(
        "contract_id",
        "company",
        "month",
        as_double("expected_payment").alias("expected_payment"),
        as_double("amount").alias("due_to_date"),
        "settled_month",
        (month_index("settled_month") - month_index("month")).cast("int").alias("months_late"),
        as_double("open").alias("open_amount"),
    )
