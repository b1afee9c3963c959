"""Comparisons of what a portfolio pays with what rivals, older vintages and earlier projections say.

All work on totals per company and month, cohort or class; contracts are summed before
anything is compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mkopo.functions import as_double, days_in_month, month_index, month_start
from mkopo.operators.cashflow import discount_factor
from mkopo.operators.ledger import monthly_receipts
from mkopo.schema import MONEY
from mkopo.settings import Settings


def _sum0(c) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast(MONEY))


def peer_benchmark(book: DataFrame, cutoff: Column) -> DataFrame:
    """What each company collects, beside what its rivals collect on the same products at the same age.

    Rivals are weighed by the company's own instalments in each class of product family and
    months on book. Classes in which no rival has instalments due are unmatched.
    """
    rows = book.filter(F.col("company").isNotNull() & F.col("product_family").isNotNull() & (F.col("month") <= cutoff))
    classes = rows.groupBy("company", "product_family", "months_on_book").agg(
        _sum0("expected_payment").alias("due"), _sum0("total_paid").alias("paid")
    )
    everyone = Window.partitionBy("product_family", "months_on_book")
    rivals = classes.withColumns({"peer_due": F.sum("due").over(everyone) - F.col("due"), "peer_paid": F.sum("paid").over(everyone) - F.col("paid")})
    matched = F.col("peer_due") != 0
    peer = as_double("due") * F.try_divide(as_double("peer_paid"), as_double("peer_due"))
    totals = rivals.groupBy("company").agg(
        as_double(_sum0(F.when(matched, F.col("due")))).alias("expected_payment"),
        as_double(_sum0(F.when(matched, F.col("paid")))).alias("total_paid"),
        F.coalesce(F.sum(peer), F.lit(0.0)).alias("peer_paid"),
        as_double(_sum0(F.when(~matched, F.col("due")))).alias("unmatched_payment"),
    )
    share = lambda paid: F.try_divide(100 * F.col(paid), F.col("expected_payment"))
    return totals.withColumns({"collection_rate": share("total_paid"), "peer_rate": share("peer_paid")})


def vintage_forecast(balances: DataFrame, receipts: DataFrame, cutoff: Column) -> DataFrame:
    """How much each origination month will have repaid by the age of its company's oldest one.

    From one age to the next, a vintage is taken to grow as the company's older vintages did
    together. Money dated before the registration month counts at age 0.
    """
    pool = ["company", "vintage"]
    known = lambda rows: rows.filter(F.col("company").isNotNull() & (month_start("registration_date") <= cutoff)).withColumn("vintage", month_start("registration_date"))
    last_age = month_index(cutoff) - month_index("vintage")
    pools = known(balances).groupBy(*pool).agg(F.count(F.lit(1)).alias("contracts"), _sum0("total_owed").alias("total_owed")).withColumn("last_age", last_age)
    age = F.greatest(month_index("month") - month_index("vintage"), F.lit(0))
    flows = known(receipts).filter(F.col("month").isNotNull()).groupBy(*pool, age.alias("age")).agg(F.sum("received").alias("received"))

    # one row for each pool and age: at most the square of the months that the exports span
    ages = pools.select(*pool, "last_age", F.explode(F.sequence(F.lit(0), "last_age")).alias("age")).join(flows, [*pool, "age"], "left")
    by_age = Window.partitionBy(*pool).orderBy("age")
    paid = F.sum(F.coalesce("received", F.lit(0).cast(MONEY))).over(by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ages = ages.withColumn("paid", paid).withColumn("before", F.lag("paid").over(by_age))
    before = as_double(F.sum("before"))
    growth = ages.filter("age > 0").groupBy("company", "age").agg(F.when(before > 0, as_double(F.sum("paid")) / before).otherwise(F.lit(1.0)).alias("growth"))
    later = Window.partitionBy("company").orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = growth.select("company", (F.col("age") - 1).alias("last_age"), F.product("growth").over(later).alias("growth"))

    latest = ages.filter("age = last_age").select(*pool, as_double("paid").alias("paid_to_date"))
    forecast = F.col("paid_to_date") * F.coalesce("growth", F.lit(1.0))
    return pools.join(latest, pool).join(growth, ["company", "last_age"], "left").select(
        *pool,
        "contracts",
        as_double("total_owed").alias("total_owed"),
        "paid_to_date",
        forecast.alias("forecast_paid"),
        F.try_divide(forecast, as_double("total_owed")).alias("forecast_share"),
    )


def projection_backtest(prepared: DataFrame, payments: DataFrame, cutoff: Column, settings: Settings) -> DataFrame:
    """Each company's projected value from every earlier start month, beside the money that came in.

    Contracts registered and ending in the same months are in the same projections, so they are
    summed to cohorts first; start months multiply cohorts, not contracts.
    """
    months, cohort = settings.projection_months, ["company", "registered", "last"]
    term_end = F.date_add("registration_date", F.col("contract_tenor_days"))
    contracts = prepared.filter(F.col("company").isNotNull()).select(
        "contract_id", "company", month_index("registration_date").alias("registered"), month_index(term_end).alias("last"), "daily_payment_amount_usd"
    )
    contracts = contracts.filter(F.col("last") > F.col("registered"))
    due = contracts.groupBy(*cohort).agg(F.count(F.lit(1)).alias("contracts"), _sum0("daily_payment_amount_usd").alias("daily"))
    paid = monthly_receipts(payments).join(contracts, "contract_id").groupBy(*cohort, month_index("month").alias("at")).agg(F.sum("received_raw").alias("received"))

    newest = month_index(cutoff) - (months - 1)
    first_day = lambda index: F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))
    factor = discount_factor(F.col("at") - F.col("start") + 1, settings.annual_discount_rate)
    end = F.least("last", newest)
    starts = due.filter(F.col("registered") < end).withColumn("start", F.explode(F.sequence(F.col("registered") + 1, end)))
    projected = starts.withColumn("at", F.explode(F.sequence("start", F.least(F.col("start") + months - 1, "last")))).select(
        "company", "start", F.when(F.col("at") == F.col("start"), F.col("contracts")).alias("contracts"),
        (as_double("daily") * days_in_month(first_day(F.col("at"))) * factor).alias("projected"), F.lit(None).cast("double").alias("received"),
    )
    # a receipt counts in the projections that began up to months - 1 months before it
    low, high = F.greatest(F.col("registered") + 1, F.col("at") - (months - 1)), F.least("at", end)
    received = paid.filter(low <= high).withColumn("start", F.explode(F.sequence(low, high))).select(
        "company", "start", F.lit(None).cast("long").alias("contracts"), F.lit(None).cast("double").alias("projected"), (as_double("received") * factor).alias("received")
    )
    totals = projected.unionByName(received).groupBy("company", "start").agg(
        F.sum("contracts").alias("contracts"), F.sum("projected").alias("projected_value"), F.coalesce(F.sum("received"), F.lit(0.0)).alias("received_value")
    )
    return totals.select(
        "company", first_day(F.col("start")).alias("start_month"), "contracts", "projected_value", "received_value",
        F.try_divide("received_value", "projected_value").alias("received_share"),
    )
