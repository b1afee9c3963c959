"""Cash flow by product, the 12-month projection and its discounted value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mkopo.functions import as_double, days_in_month, month_index, round_cents
from mkopo.schema import MONEY, PRODUCT_COLUMNS, MissingColumnsError
from mkopo.settings import Settings

FLOW_KEYS = ("company", "product_family", "baseunit_productname", "month")


def _sum0(c):
    return F.coalesce(F.sum(c), F.lit(0).cast(MONEY))


def _non_null(df: DataFrame, cols) -> DataFrame:
    for c in cols:
        df = df.filter(F.col(c).isNotNull())
    return df


def disbursements(prepared: DataFrame) -> DataFrame:
    """Disbursed value per company, family, SKU and registration month, every contract type."""
    rows = _non_null(prepared.withColumn("month", F.col("start_month")), FLOW_KEYS)
    return rows.groupBy(*FLOW_KEYS).agg(
        as_double(_sum0("contract_value_usd")).alias("disbursed_amount")
    )


def inflows(book: DataFrame) -> DataFrame:
    """Scheduled and received amounts per company, family, SKU and month over on-book rows."""
    return _non_null(book, FLOW_KEYS).groupBy(*FLOW_KEYS).agg(
        _sum0("expected_payment").alias("expected_payment"),
        _sum0("total_paid").alias("total_paid"),
    )


def expected_inflows(book: DataFrame) -> DataFrame:
    return inflows(book).select(*FLOW_KEYS, as_double("expected_payment").alias("expected_payment"))


def actual_inflows(book: DataFrame) -> DataFrame:
    return inflows(book).select(*FLOW_KEYS, as_double("total_paid").alias("total_paid"))


def require_product_columns(contract_columns) -> None:
    missing = [c for c in PRODUCT_COLUMNS if c not in contract_columns]
    if missing:
        raise MissingColumnsError("contracts", missing)


def cash_flow(prepared: DataFrame, book: DataFrame) -> DataFrame:
    """Disbursed, expected and received per product and month, net and cumulative net.

    The three sides are stacked and summed in one aggregate (each side is unique on
    its keys, so this equals the outer join with gaps as 0); the running net is a
    window over the aggregated rows.
    """
    zero = F.lit(0).cast(MONEY)
    out = _non_null(prepared.withColumn("month", F.col("start_month")), FLOW_KEYS).select(
        *FLOW_KEYS,
        F.coalesce(F.col("contract_value_usd"), zero).alias("disbursed_amount"),
        zero.alias("expected_payment"),
        zero.alias("total_paid"),
    )
    ins = _non_null(book, FLOW_KEYS).select(
        *FLOW_KEYS,
        zero.alias("disbursed_amount"),
        F.coalesce(F.col("expected_payment"), zero).alias("expected_payment"),
        F.col("total_paid"),
    )
    flows = out.unionByName(ins).groupBy(*FLOW_KEYS).agg(
        F.sum("disbursed_amount").alias("disbursed_amount"),
        F.sum("expected_payment").alias("expected_payment"),
        F.sum("total_paid").alias("total_paid"),
    )
    net = F.col("total_paid") - F.col("disbursed_amount")
    running = Window.partitionBy(*FLOW_KEYS[:3]).orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        flows.withColumn("net_cash_flow", net)
        .withColumn("cumulative_net_cash_flow", F.sum("net_cash_flow").over(running))
        .select(
            *FLOW_KEYS,
            *[
                as_double(c).alias(c)
                for c in (
                    "disbursed_amount",
                    "expected_payment",
                    "total_paid",
                    "net_cash_flow",
                    "cumulative_net_cash_flow",
                )
            ],
        )
    )


def projection_rows(prepared: DataFrame, settings: Settings, carry: Sequence[str] = ()) -> DataFrame:
    """Contract x projection month for every contract active in that month.

    Active means registration_date <= month start <= registration_date + tenor days.
    The months a contract covers are a contiguous index range computed per row and
    generated in place, so there is no join with the calendar at all. The amount
    assumes full collection: daily amount x days in the month, unrounded. Columns of the
    contract named in carry stay on each row.
    """
    start = F.lit(settings.projection_start)
    reg = F.col("registration_date")
    term_end = F.date_add(reg, F.col("contract_tenor_days"))
    first_start = F.when(F.dayofmonth(reg) == 1, reg).otherwise(F.add_months(F.trunc(reg, "MM"), 1))
    lo = F.greatest(month_index(first_start) - month_index(start), F.lit(0))
    hi = F.least(month_index(term_end) - month_index(start), F.lit(settings.projection_months - 1))
    active = prepared.filter(
        reg.isNotNull() & F.col("contract_tenor_days").isNotNull() & (lo <= hi)
    )
    months = active.select(
        "contract_id",
        "company",
        "daily_payment_amount_usd",
        *carry,
        F.explode(F.sequence(lo, hi)).alias("_i"),
    ).withColumn("month", F.add_months(start, F.col("_i")))
    return months.select(
        "month",
        "contract_id",
        "company",
        (F.col("daily_payment_amount_usd") * days_in_month("month")).alias("expected_payment"),
        *carry,
    )


def cashflow_projection(rows: DataFrame) -> DataFrame:
    return rows.select(
        "month", "contract_id", "company", as_double("expected_payment").alias("expected_payment")
    )


def monthly_projection(rows: DataFrame) -> DataFrame:
    """Projected receipts per month over all companies, rounded to cents."""
    return rows.groupBy("month").agg(
        as_double(round_cents(F.sum("expected_payment"))).alias("expected_payment")
    )


def projection_by_company(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(F.col("company").isNotNull())
        .groupBy("company", "month")
        .agg(as_double(round_cents(F.sum("expected_payment"))).alias("expected_payment"))
    )


def monthly_discount_rate(annual_rate: float) -> float:
    return (1.0 + annual_rate) ** (1.0 / 12.0) - 1.0


def discount_factor(position: Column, annual_rate: float) -> Column:
    """(1 + m)^(-position) with m the monthly rate equivalent to annual_rate."""
    return F.pow(F.lit(1.0 + monthly_discount_rate(annual_rate)), -position)


def with_positions(monthly: DataFrame, by=()) -> DataFrame:
    """Number the months that have a projection 1, 2, ... in month order.

    A month without projected receipts takes no position. The window runs over at
    most projection_months rows per group.
    """
    order = Window.partitionBy(*by).orderBy("month") if by else Window.orderBy("month")
    return monthly.withColumn("_position", F.row_number().over(order))


def discounted_cashflow(monthly: DataFrame, settings: Settings) -> DataFrame:
    rows = with_positions(monthly)
    factor = discount_factor(F.col("_position"), settings.annual_discount_rate)
    return rows.select(
        "month",
        "expected_payment",
        factor.alias("discount_factor"),
        (F.col("expected_payment") * factor).alias("discounted_cashflow"),
    )


PORTFOLIO_VALUE_METRIC = "Estimated Portfolio Value (12-month discounted cash flow)"


def portfolio_value(discounted: DataFrame) -> DataFrame:
    """The single valuation row: the discounted projection summed, 0 when empty."""
    return discounted.agg(
        F.coalesce(F.sum("discounted_cashflow"), F.lit(0.0)).alias("Value")
    ).select(F.lit(PORTFOLIO_VALUE_METRIC).alias("Metric"), "Value")


def portfolio_value_by_company(by_company: DataFrame, settings: Settings) -> DataFrame:
    rows = with_positions(by_company, by=["company"])
    factor = discount_factor(F.col("_position"), settings.annual_discount_rate)
    return rows.groupBy("company").agg(
        F.sum(F.col("expected_payment") * factor).alias("portfolio_value")
    )


def discount_rate_sensitivity(monthly: DataFrame, settings: Settings) -> DataFrame:
    """Portfolio value under each of settings.sensitivity_rates, in one aggregate."""
    rows = with_positions(monthly)
    values = [
        F.coalesce(F.sum(F.col("expected_payment") * discount_factor(F.col("_position"), r)), F.lit(0.0))
        for r in settings.sensitivity_rates
    ]
    pairs = F.array(
        *[
            F.struct(F.lit(float(r)).alias("annual_rate"), v.alias("portfolio_value"))
            for r, v in zip(settings.sensitivity_rates, values)
        ]
    )
    return rows.agg(pairs.alias("_pairs")).select(F.inline("_pairs"))


def paid_shares(streaks: DataFrame, cutoff: Column) -> DataFrame:
    """Paid share of the instalments per company and the bucket that the contract was in the month before.

    Null when nothing was due.
    """
    by_month = Window.partitionBy("contract_id").orderBy("month")
    rows = (
        streaks.filter(F.col("month") <= cutoff)
        .withColumn("_bucket", F.lag("PAR_bucket").over(by_month))
        .withColumn("_before", F.lag("month").over(by_month))
        .filter(F.col("company").isNotNull() & (F.col("_before") == F.add_months(F.col("month"), -1)))
    )
    return rows.groupBy("company", F.col("_bucket").alias("PAR_bucket")).agg(
        F.try_divide(as_double(_sum0("total_paid")), as_double(_sum0("expected_payment"))).alias("paid_share")
    )


def risk_adjusted_valuation(
    prepared: DataFrame, status: DataFrame, shares: DataFrame, settings: Settings
) -> DataFrame:
    """Each company's 12-month value in full, and with instalments scaled by what contracts in the same bucket pay.

    status gives the current bucket of each contract (Current without one) and shares the paid share of
    company and bucket (1 without one). The full value rounds each month's total to cents, the adjusted value doesn't.
    """
    buckets = status.select("contract_id", "PAR_bucket")
    contracts = prepared.filter(F.col("company").isNotNull()).join(buckets, "contract_id", "left")
    rows = projection_rows(contracts.fillna("Current", ["PAR_bucket"]), settings, carry=["PAR_bucket"])
    months = rows.groupBy("company", "PAR_bucket", "month").agg(F.sum("expected_payment").alias("expected_payment"))
    scaled = as_double(F.coalesce("expected_payment", F.lit(0))) * F.coalesce("paid_share", F.lit(1.0))
    totals = (
        months.join(shares, ["company", "PAR_bucket"], "left")
        .groupBy("company", "month")
        .agg(as_double(round_cents(F.sum("expected_payment"))).alias("full"), F.sum(scaled).alias("adjusted"))
    )
    factor = discount_factor(F.col("_position"), settings.annual_discount_rate)
    return with_positions(totals, by=["company"]).groupBy("company").agg(
        F.sum(F.col("full") * factor).alias("full_value"), F.sum(F.col("adjusted") * factor).alias("adjusted_value")
    )
