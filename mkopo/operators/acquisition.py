"""Every company side by side, as an acquisition target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mkopo.functions import rate


def company_benchmark(
    kpis: DataFrame, fpd: DataFrame, tape: DataFrame, pools: DataFrame, losses: DataFrame, values: DataFrame, cutoff: Column
) -> DataFrame:
    """One row per company of the KPI summary: its latest month there, defaults, balance, losses, provision and value.

    Each argument is the report of that name; all are summed per company before they are joined.
    """
    figures = ["month", "collection_rate", "repayment_rate", "par30_plus_pct", "write_off_rate"]
    latest = kpis.groupBy("company").agg(F.max_by(F.struct(*figures), "month").alias("k")).select("company", "k.*")
    due = fpd.filter(F.col("fpd_month") <= cutoff).groupBy("company")
    parts = [
        due.agg(rate(F.count_if("FPD_flag"), F.count(F.lit(1))).alias("FPD_rate")),
        tape.groupBy("company").agg(F.sum("outstanding_balance").alias("outstanding_balance")),
        pools.groupBy("company").agg(rate(F.sum("net_loss"), F.sum("originated_amount")).alias("net_loss_rate")),
        losses.groupBy("company").agg(F.sum("provision").alias("provision")),
        values,
    ]
    for part in parts:
        latest = latest.join(part, "company", "left")
    amounts = ["outstanding_balance", "provision", "full_value", "adjusted_value"]
    return latest.fillna(0.0, amounts).select(
        "company", *figures, "FPD_rate", "outstanding_balance", "net_loss_rate", "provision", "full_value", "adjusted_value"
    )
