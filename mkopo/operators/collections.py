"""Collection and repayment rates, and their approximate companions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mkopo.functions import as_double, rate, round_cents
from mkopo.operators.ledger import build_ledger
from mkopo.schema import MONEY
from mkopo.settings import Settings


def _sum0(c: str):
    """Sum ignoring nulls, 0 when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0).cast(MONEY))


def collection_rate(
    ledger: DataFrame, settings: Settings, by: Sequence[str] = ("company",)
) -> DataFrame:
    """Monthly expected and paid per group, their rate, and the running repayment rate.

    Rows with a null group key or a month after report_end are left out. Running
    sums follow the group's months in order; they run over aggregated rows only
    (groups x months), so the window is small whatever the ledger size.
    """
    by = list(by)
    rows = ledger.filter(F.col("month") <= F.lit(settings.report_end))
    for c in by:
        rows = rows.filter(F.col(c).isNotNull())
    monthly = rows.groupBy(*by, "month").agg(
        _sum0("expected_payment").alias("expected_payment"),
        _sum0("total_paid").alias("total_paid"),
    )
    running = Window.partitionBy(*by).orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        monthly.withColumn("cum_total_paid", F.sum("total_paid").over(running))
        .withColumn("cum_expected_payment", F.sum("expected_payment").over(running))
        .select(
            *by,
            "month",
            as_double("expected_payment").alias("expected_payment"),
            as_double("total_paid").alias("total_paid"),
            rate("total_paid", "expected_payment").alias("collection_rate"),
            as_double("cum_total_paid").alias("cum_total_paid"),
            as_double("cum_expected_payment").alias("cum_expected_payment"),
            rate("cum_total_paid", "cum_expected_payment").alias("repayment_rate"),
        )
    )


def repayment_rate(collection: DataFrame, by: Sequence[str] = ("company",)) -> DataFrame:
    """The narrow repayment report: group, month and running repayment rate."""
    return collection.select(*by, "month", "repayment_rate")


def late_payment_impact(
    prepared: DataFrame, payments: DataFrame, late: DataFrame, settings: Settings
) -> DataFrame:
    """Collected amounts and rates per company and month before and after a delivery.

    Payments change no schedule, so one ledger carries both sums of each month.
    """
    columns = ("contract_id", "month", F.coalesce("total_paid", F.lit(0).cast(MONEY)).alias("received_raw"))
    earlier = payments.select(*columns).withColumn("earlier_raw", F.col("received_raw"))
    delivered = earlier.unionByName(late.select(*columns), allowMissingColumns=True)
    receipts = (
        delivered.filter(F.col("month").isNotNull())
        .groupBy("contract_id", "month")
        .agg(F.sum("received_raw").alias("received_raw"), F.sum("earlier_raw").alias("earlier_raw"))
    )
    rows = build_ledger(prepared, None, settings, receipts=receipts, also=("earlier_raw",)).filter(
        F.col("company").isNotNull() & (F.col("month") <= F.lit(settings.report_end))
    )
    monthly = rows.withColumn("earlier_paid", round_cents(F.col("earlier_raw"))).groupBy("company", "month").agg(
        _sum0("expected_payment").alias("expected"),
        _sum0("earlier_paid").alias("before"),
        _sum0("total_paid").alias("after"),
    )
    return monthly.select(
        "company",
        "month",
        as_double("before").alias("total_paid_before"),
        as_double("after").alias("total_paid_after"),
        (as_double("after") - as_double("before")).alias("paid_change"),
        rate("before", "expected").alias("collection_rate_before"),
        rate("after", "expected").alias("collection_rate_after"),
    )


def approx_paying_contracts(payments: DataFrame, prepared: DataFrame) -> DataFrame:
    """Estimated distinct paying contracts and exact receipt count per company and month.

    Receipts are first counted per contract and month, which collapses repeated
    and heavily used ids before the company lookup; the distinct count is then a
    HyperLogLog++ sketch (1% relative standard deviation) merged map-side.
    """
    paying = (
        payments.filter(F.col("month").isNotNull() & (F.col("total_paid") > 0))
        .groupBy("contract_id", "month")
        .agg(F.count(F.lit(1)).alias("_receipts"))
    )
    owners = prepared.filter(F.col("company").isNotNull()).select("contract_id", "company")
    return (
        paying.join(owners, "contract_id")
        .groupBy("company", "month")
        .agg(
            F.approx_count_distinct("contract_id", 0.01).cast("double").alias("paying_contracts"),
            F.sum("_receipts").cast("long").alias("receipts"),
        )
    )


def approx_collection_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of paid / due over ledger rows with a positive instalment.

    percentile_approx keeps a bounded sketch per group, so a large group costs no
    more memory than a small one; rank error is at most 1 / accuracy of the rows.
    """
    rows = ledger.filter(F.col("company").isNotNull() & (F.col("expected_payment") > 0))
    ratio = as_double("total_paid") / as_double("expected_payment")
    q = F.percentile_approx(ratio, [0.25, 0.5, 0.75], accuracy)
    return (
        rows.groupBy("company", "month")
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("rows"))
        .select(
            "company",
            "month",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
            F.col("rows").cast("long"),
        )
    )
