"""Cleaning of the exports: deduplication, date parsing, fills and lifetime totals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mkopo.functions import (
    as_double,
    first_due_month,
    first_full_month,
    month_start,
    parse_iso_date,
)
from mkopo.schema import CONTRACTS_SCHEMA, MONEY
from mkopo.settings import Settings
from mkopo.sources.readers import SOURCE_ORDER, drop_source_order

CONTRACT_DATE_COLUMNS = ("registration_month", "registration_date")
PAYMENT_DATE_COLUMNS = ("pay_month",)
# Columns of prepared and cleaned payments; the others of a payments export are undeclared.
PREPARED_PAYMENT_COLUMNS = ("contract_id", "pay_month_text", "pay_month", "total_paid", "month", "company", "pay_month_only")


def rename_key(contracts: DataFrame) -> DataFrame:
    """contractid becomes contract_id; a no-op when already renamed."""
    if "contractid" in contracts.columns:
        return contracts.withColumnRenamed("contractid", "contract_id")
    return contracts


def first_rows(df: DataFrame, key: str, order_col: str = SOURCE_ORDER) -> DataFrame:
    """One row per non-null key: the row with the smallest order_col.

    Written as a row number limited to 1, which lets Catalyst prune unused columns
    and keep one row per key in each map task before the shuffle: a key repeated on
    a large share of the rows costs no more than any other key.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    ranked = df.filter(F.col(key).isNotNull()).withColumn(
        "_rank", F.row_number().over(Window.partitionBy(key).orderBy(order_col))
    )
    return ranked.filter(F.col("_rank") == 1).select(key, *others)


def dedupe_contracts(contracts_raw: DataFrame) -> DataFrame:
    """One row per contract id, the first exported row, values and types unchanged.

    Exact re-exports and conflicting ones (same id, other company or amount) are
    both dropped in favour of the original line.
    """
    return first_rows(rename_key(contracts_raw), "contract_id")


def coerce_dates(contracts_raw: DataFrame, payments_raw: DataFrame) -> DataFrame:
    """One row per input row and date column: the stored text and its parsed date."""

    def melt(df: DataFrame, source: str, id_col: str, columns) -> DataFrame:
        entries = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw"))
                for c in columns
                if c in df.columns
            ]
        )
        return df.select(
            F.lit(source).alias("source"),
            F.col(id_col).alias("id"),
            F.inline(entries),
        ).select("source", "id", "column_name", "raw", parse_iso_date("raw").alias("parsed"))

    return melt(contracts_raw, "contracts", "contractid", CONTRACT_DATE_COLUMNS).unionByName(
        melt(payments_raw, "payments", "contract_id", PAYMENT_DATE_COLUMNS)
    )


def undeclared_columns(df: DataFrame, declared: Iterable[str]) -> list[Column]:
    """The columns of an export that the library doesn't declare, under their own names.

    Text columns named like a date or month are parsed as dates, all others stay as they
    are. A column with the name of one that the reports derive gives way to it.
    """
    taken = {c.lower() for c in declared} | {SOURCE_ORDER}

    def typed(field: T.StructField) -> Column:
        dated = isinstance(field.dataType, T.StringType) and any(w in field.name.lower() for w in ("date", "month"))
        column = F.col(f"`{field.name}`")
        return (parse_iso_date(column) if dated else column).alias(field.name)

    return [typed(f) for f in df.schema if f.name.lower() not in taken]


def prepare_contracts(deduped: DataFrame, settings: Settings) -> DataFrame:
    """Typed contracts with their calendar, the base of every contract-level report.

    Date text is parsed (invalid text becomes null); every declared column that the
    input lacks is added as null, except contract_value_usd, which becomes 0. The
    deposit keeps its nulls here; the cleaned report fills it. Undeclared columns are kept.
    """
    cols = []
    for field in CONTRACTS_SCHEMA.fields:
        name = "contract_id" if field.name == "contractid" else field.name
        if name in deduped.columns:
            c = F.col(name)
        elif name == "contract_value_usd":
            c = F.lit(0).cast(MONEY)
        else:
            c = F.lit(None).cast(field.dataType)
        if name in CONTRACT_DATE_COLUMNS:
            c = parse_iso_date(c)
        cols.append(c.alias(name))
    declared = {f.name for f in CONTRACTS_SCHEMA.fields} | set(CLEANED_CONTRACT_COLUMNS)
    typed = deduped.select(*cols, *undeclared_columns(deduped, declared))
    return with_calendar(typed, settings)


def with_calendar(contracts: DataFrame, settings: Settings) -> DataFrame:
    """Add first_full_month, start_month, end_month, vintage and fpd_month.

    All are first days of months and null when the registration date is null;
    end_month is the month of registration plus the tenor in days (a negative
    tenor counts backwards) and is also null when the tenor is null.
    """
    reg = F.col("registration_date")
    return contracts.withColumns(
        {
            "first_full_month": first_full_month(reg),
            "start_month": month_start(reg),
            "end_month": month_start(F.date_add(reg, F.col("contract_tenor_days"))),
            "vintage": month_start(reg),
            "fpd_month": first_due_month(reg, settings.fpd_cutoff_day),
        }
    )


def contract_calendar(prepared: DataFrame) -> DataFrame:
    return prepared.select(
        "contract_id",
        "registration_date",
        "first_full_month",
        "start_month",
        "end_month",
        "vintage",
        "fpd_month",
    )


def prepare_payments(payments_raw: DataFrame) -> DataFrame:
    """Payments with the stored month text, its parsed date and the calendar month; undeclared columns are kept."""
    pay_month = parse_iso_date("pay_month")
    return drop_source_order(payments_raw).select(
        "contract_id",
        F.col("pay_month").alias("pay_month_text"),
        pay_month.alias("pay_month"),
        "total_paid",
        month_start(pay_month).alias("month"),
        *undeclared_columns(payments_raw, PREPARED_PAYMENT_COLUMNS),
    )


def lifetime_totals(payments: DataFrame) -> DataFrame:
    """Exact sum of every receipt per contract id, whatever its month."""
    return payments.groupBy("contract_id").agg(
        F.sum(F.coalesce(F.col("total_paid"), F.lit(0).cast(MONEY))).alias("lifetime_paid")
    )


#: Column of contracts that already stand beside the sum of their receipts.
LIFETIME_PAID = "_lifetime_paid"


def with_lifetime_totals(contracts: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the sum of all receipts to contracts, null without any.

    Contracts that were just deduplicated are partitioned by id, so they aren't shuffled for it.
    """
    totals = lifetime_totals(payments).withColumnRenamed("lifetime_paid", LIFETIME_PAID)
    return contracts.join(totals, "contract_id", "left")


def with_lifetime_paid(
    contracts: DataFrame, payments: DataFrame, totals_ready: bool = False
) -> DataFrame:
    """Add total_paid (all receipts, 0 without any) and cumulative_paid (plus deposit).

    With totals_ready, payments already holds one total_paid per contract id. Contracts
    from with_lifetime_totals need no payments.
    """
    if LIFETIME_PAID in contracts.columns:
        joined = contracts
    elif totals_ready:
        joined = contracts.join(payments.withColumnRenamed("total_paid", LIFETIME_PAID), "contract_id", "left")
    else:
        joined = with_lifetime_totals(contracts, payments)
    zero = F.lit(0).cast(MONEY)
    return (
        joined.withColumn("total_paid", F.coalesce(F.col(LIFETIME_PAID), zero))
        .withColumn(
            "cumulative_paid",
            F.col("total_paid") + F.coalesce(F.col("down_payment_usd"), zero),
        )
        .drop(LIFETIME_PAID)
    )


def lifetime_paid(prepared: DataFrame, payments: DataFrame) -> DataFrame:
    """Per contract: deposit, all receipts and their sum, as DOUBLE."""
    out = with_lifetime_paid(prepared.select("contract_id", "down_payment_usd"), payments)
    return out.select(
        "contract_id",
        as_double(F.coalesce("down_payment_usd", F.lit(0))).alias("down_payment_usd"),
        as_double("total_paid").alias("total_paid"),
        as_double("cumulative_paid").alias("cumulative_paid"),
    )


CLEANED_CONTRACT_COLUMNS = (
    "contract_id",
    "registration_month",
    "registration_date",
    "company",
    "country",
    "gender",
    "household_size",
    "occupation",
    "source_of_light",
    "contract_type",
    "product_family",
    "baseunit_productname",
    "has_accessory",
    "down_payment_usd",
    "daily_payment_amount_usd",
    "contract_tenor_days",
    "contract_value_usd",
    "first_full_month",
    "total_paid",
    "cumulative_paid",
    "start_month",
    "end_month",
    "vintage",
    "fpd_month",
)
_MONEY_OUT = {"down_payment_usd", "daily_payment_amount_usd", "contract_value_usd",
              "total_paid", "cumulative_paid"}


def contracts_cleaned(prepared: DataFrame, payments: DataFrame) -> DataFrame:
    """The cleaned contracts report: one row per contract, deposit filled, money as DOUBLE.

    Undeclared columns of the export stand between its own columns and the derived ones.
    """
    filled = prepared.withColumn(
        "down_payment_usd", F.coalesce(F.col("down_payment_usd"), F.lit(0).cast(MONEY))
    )
    out = with_lifetime_paid(filled, payments)
    extra = [F.col(f"`{c}`") for c in out.columns if c not in CLEANED_CONTRACT_COLUMNS]
    report = [as_double(c).alias(c) if c in _MONEY_OUT else F.col(c) for c in CLEANED_CONTRACT_COLUMNS]
    derived = CLEANED_CONTRACT_COLUMNS.index("first_full_month")
    return out.select(*report[:derived], *extra, *report[derived:])


def contract_company(prepared: DataFrame) -> DataFrame:
    return prepared.select("contract_id", "company")


def payments_cleaned(payments: DataFrame, prepared: DataFrame) -> DataFrame:
    """The cleaned payments report, one row per receipt line, ordered by contract and month.

    Every row is kept; the company comes from the contract (null for orphans). The
    sort breaks ties by the task that read a row, so the range partitioner can split a
    key that holds many rows; unlike a number for each row, this takes next to no room
    in a shuffle. The join hashes the contracts, of which each has one row, and
    streams the payments past them, so an id with very many payments takes no memory.
    Undeclared columns of the export follow its own ones.
    """
    extra = [F.col(f"`{c}`") for c in payments.columns if c not in PREPARED_PAYMENT_COLUMNS]
    rows = payments.select(
        "contract_id",
        "pay_month",
        as_double(F.coalesce(F.col("total_paid"), F.lit(0).cast(MONEY))).alias("total_paid"),
        *extra,
        F.spark_partition_id().alias("_read_by"),
    )
    joined = rows.join(contract_company(prepared).hint("shuffle_hash"), "contract_id", "left")
    month = month_start("pay_month")
    return joined.orderBy(
        F.col("contract_id").asc_nulls_last(),
        F.col("pay_month").asc_nulls_last(),
        F.col("_read_by"),
    ).select(
        "contract_id",
        "pay_month",
        "total_paid",
        *extra,
        "company",
        month.alias("month"),
        month.alias("pay_month_only"),
    )


def duplicate_contract_ids(contracts_raw: DataFrame) -> DataFrame:
    """Ids exported more than once: copies, distinct versions and the kept company.

    Identical rows are counted in a first aggregate over the full row (null equal
    to null), which collapses repeated copies map-side before the id aggregate.
    """
    value_cols = [c for c in contracts_raw.columns if c != SOURCE_ORDER]
    per_version = contracts_raw.groupBy(*value_cols).agg(
        F.count(F.lit(1)).alias("_copies"), F.min(SOURCE_ORDER).alias("_first")
    )
    return (
        per_version.groupBy("contractid")
        .agg(
            F.sum("_copies").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min_by("company", "_first").alias("kept_company"),
        )
        .filter(F.col("copies") > 1)
        .select(
            "contractid",
            F.col("copies").cast("long"),
            F.col("versions").cast("long"),
            "kept_company",
        )
    )
