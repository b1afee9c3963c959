"""Whole report runs: read, check, clean once, write report tables, return a manifest.

A run reads both exports with their fixed schemas, checks the required columns
before any work, writes the deduplicated contracts and typed payments once to the
run's work folder, and writes each report table through a TableStore, so every
table is replaced whole and a reader never sees a partial table. Each commit is
tagged with the run id; started again with the same run id, a stopped run skips
the tables it already committed and ends with the same tables as an
uninterrupted run.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mkopo.plans.folders import fingerprint
from mkopo.plans.portfolio import Portfolio
from mkopo.schema import PRODUCT_COLUMNS, MissingColumnsError
from mkopo.settings import Settings
from mkopo.sources.readers import read_contracts, read_payments
from mkopo.sources.store import TableStore

ReportFn = Callable[[Portfolio], DataFrame]

# Report tables of a full run: name, builder and the key columns it is ordered by;
# without any, the report keeps its own order.
REPORTS: dict[str, tuple[ReportFn, tuple[str, ...]]] = {
    "Contracts_Cleaned": (Portfolio.contracts_cleaned, ("contract_id",)),
    "Payments_Cleaned": (Portfolio.payments_cleaned, ()),
    "Collection_Rate_Trend": (Portfolio.collection_rate, ("company", "month")),
    "Repayment_Rate_Trend": (Portfolio.repayment_rate, ("company", "month")),
    "PAR_Trend": (Portfolio.par_trend, ("company", "month")),
    "Vintage_Analysis": (Portfolio.vintage_analysis, ("company", "vintage", "months_on_book")),
    "Product_Collection_Rate": (
        Portfolio.product_performance,
        ("company", "month", "baseunit_productname", "product_family"),
    ),
    "FPD_Rate_Trend": (Portfolio.fpd_rate, ("company", "reg_month", "fpd_month")),
    "Cash_Flow": (
        Portfolio.cash_flow,
        ("company", "product_family", "baseunit_productname", "month"),
    ),
    "Cashflow_Projection": (Portfolio.cashflow_projection, ("month", "contract_id")),
    "Portfolio_Value": (Portfolio.portfolio_value, ("Metric",)),
    "Write_Off_Rate": (Portfolio.write_off_rate, ("company", "month")),
    "Loan_Tape": (Portfolio.loan_tape, ("contract_id",)),
    "Static_Pool_Losses": (Portfolio.static_pool_losses, ("company", "vintage")),
    "Expected_Credit_Loss": (Portfolio.expected_credit_loss, ("company", "PAR_bucket")),
    "Risk_Adjusted_Valuation": (Portfolio.risk_adjusted_valuation, ("company",)),
    "Receivables_Rollforward": (Portfolio.receivables_rollforward, ("company", "month")),
    "Company_Benchmark": (Portfolio.company_benchmark, ("company",)),
}

# Tables that are built from others of the same run, once those are committed: the
# portfolio's reports of these names are then read from the tables.
BUILT_FROM = {
    "Repayment_Rate_Trend": {"collection_rate": "Collection_Rate_Trend"},
    "Company_Benchmark": {
        "loan_tape": "Loan_Tape",
        "static_pool_losses": "Static_Pool_Losses",
        "expected_credit_loss": "Expected_Credit_Loss",
        "risk_adjusted_valuation": "Risk_Adjusted_Valuation",
    },
}

PORTFOLIO_TABLES = (
    "Contracts_Cleaned",
    "Payments_Cleaned",
    "Collection_Rate_Trend",
    "Repayment_Rate_Trend",
    "PAR_Trend",
    "Vintage_Analysis",
    "Product_Collection_Rate",
    "FPD_Rate_Trend",
    "Cash_Flow",
    "Cashflow_Projection",
    "Portfolio_Value",
)
COLLECTIONS_TABLES = ("Collection_Rate_Trend", "Repayment_Rate_Trend", "PAR_Trend", "Write_Off_Rate")
COHORT_TABLES = ("Vintage_Analysis", "Product_Collection_Rate", "FPD_Rate_Trend")
ACQUISITION_TABLES = (
    "Loan_Tape",
    "Static_Pool_Losses",
    "Expected_Credit_Loss",
    "Risk_Adjusted_Valuation",
    "Receivables_Rollforward",
    "Company_Benchmark",
)
#: Tables that read the balances and arrears of single contracts.
BALANCE_TABLES = {"Loan_Tape", "Static_Pool_Losses", "Expected_Credit_Loss", "Risk_Adjusted_Valuation"}
CASHFLOW_TABLES = ("Cash_Flow", "Cashflow_Projection", "Portfolio_Value")
#: Tables that read the streaks of missed months, and payments for their cut-off.
STREAK_TABLES = {"PAR_Trend", "Write_Off_Rate", "Company_Benchmark"} | BALANCE_TABLES
#: Tables that need nothing but the ledger, and payments for a cut-off.
LEDGER_TABLES = {*COLLECTIONS_TABLES, *COHORT_TABLES}
#: Contract columns of the ledger that no report table shows by month.
UNREAD_COLUMNS = ("country", "source_of_light", "daily_payment_amount_usd")

MANIFEST_SCHEMA = T.StructType(
    [T.StructField("report", T.StringType()), T.StructField("row_count", T.LongType())]
)


def run_id_for(
    spark: SparkSession, contracts_path, payments_path, settings: Settings, tables: Sequence[str]
) -> str:
    """Default run id: a digest of the input files, the settings and the tables.

    A run over unchanged files resumes; a new or rewritten file under the same path
    starts a new run.
    """
    payload = json.dumps(
        {
            "contracts": contracts_path,
            "payments": payments_path,
            "files": [fingerprint(spark, contracts_path), fingerprint(spark, payments_path)],
            "settings": asdict(settings),
            "tables": list(tables),
        },
        sort_keys=True,
        default=str,
    )
    return hashlib.sha256(payload.encode()).hexdigest()[:16]


def _prepared_portfolio(
    spark: SparkSession, raw: Portfolio, store: TableStore, run_id: str, tables: Sequence[str]
) -> Portfolio:
    """The run's portfolio over work tables written once per run id.

    Cleaned payments and contracts are written first, the contracts with the sum of
    their receipts if a table shows it, then the ledger; each report then starts from these
    tables instead of recomputing them. What only the ledger would read isn't written, and
    the ledger has streak columns only if a table reads them. For tables about balances
    it also holds what each month leaves unpaid, computed while a contract's rows
    are together, and the balances and arrears of the contracts are written once.
    """
    from mkopo.operators.delinquency import with_missed_amount, with_outstanding_balance, with_streaks
    from mkopo.operators.cleaning import with_lifetime_totals
    from mkopo.operators.ledger import build_ledger, with_paid_raw
    from mkopo.plans.portfolio import _MaterializedPortfolio

    contracts, payments = raw.contracts, raw.payments
    streaked = bool(STREAK_TABLES & set(tables))
    beyond_ledger = set(tables) - LEDGER_TABLES
    if streaked or beyond_ledger - set(CASHFLOW_TABLES):
        if store.tag("_work_payments") != run_id:
            store.write("_work_payments", payments, tag=run_id)
        payments = store.read("_work_payments")
    if beyond_ledger:
        if store.tag("_work_contracts") != run_id:
            cleaned = with_lifetime_totals(contracts, payments) if "Contracts_Cleaned" in tables else contracts
            store.write("_work_contracts", cleaned, tag=run_id)
        contracts = store.read("_work_contracts")
    if store.tag("_work_ledger") != run_id:
        ledger = build_ledger(contracts, payments, raw.settings).drop(*UNREAD_COLUMNS)
        if streaked:
            ledger = with_streaks(ledger)
        if BALANCE_TABLES & set(tables):
            ledger = with_missed_amount(with_outstanding_balance(ledger))
        store.write("_work_ledger", ledger.drop("total_paid_raw"), tag=run_id)
    ledger = with_paid_raw(store.read("_work_ledger"))
    book = _MaterializedPortfolio(raw, contracts, payments, ledger=ledger, streaks=ledger if streaked else None)
    if not BALANCE_TABLES & set(tables):
        return book
    for name, df in {"_work_balances": book.balances, "_work_arrears": book.contract_arrears_status()}.items():
        if store.tag(name) != run_id:
            store.write(name, df, tag=run_id)
    book.__dict__["balances"] = store.read("_work_balances")
    return book.with_reports({"contract_arrears_status": store.read("_work_arrears")})


def run_reports(
    spark: SparkSession,
    contracts_path,
    payments_path,
    output_dir: str,
    tables: Sequence[str] = PORTFOLIO_TABLES,
    settings: Settings | None = None,
    input_format: str = "parquet",
    run_id: str | None = None,
    parallel_writes: int = 4,
) -> DataFrame:
    """Write the named report tables under output_dir; return (report, row_count).

    Fails before any work when a required column is absent, and, for runs that
    include Cash_Flow, when a product column is absent. Without product columns
    Product_Collection_Rate is written empty with its columns.
    """
    settings = settings or Settings()
    unknown = [t for t in tables if t not in REPORTS]
    if unknown:
        raise ValueError(f"unknown report tables: {unknown}")
    raw = Portfolio(
        read_contracts(spark, contracts_path, input_format),
        read_payments(spark, payments_path, input_format),
        settings,
    )
    if "Cash_Flow" in tables and not raw.has_product_columns:
        missing = [c for c in PRODUCT_COLUMNS if c not in raw.contract_columns]
        raise MissingColumnsError("contracts", missing)
    run_id = run_id or run_id_for(spark, contracts_path, payments_path, settings, tables)
    store = TableStore(spark, output_dir)
    book = _prepared_portfolio(spark, raw, store, run_id, tables)

    def write(name: str) -> tuple[str, int]:
        build, keys = REPORTS[name]
        latest = store.latest(name)
        if latest is not None and latest["tag"] == run_id:
            return name, latest["rows"]
        committed = {report: store.read(table) for report, table in BUILT_FROM.get(name, {}).items() if table in tables}
        report = build(book.with_reports(committed) if committed else book)
        return name, store.write(name, report.orderBy(*keys) if keys else report, tag=run_id)

    # Independent tables are written concurrently; each is a chain of small stages.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_writes, len(tables)))) as pool:
        manifest = dict(pool.map(write, [t for t in tables if t not in BUILT_FROM]))
        manifest |= dict(pool.map(write, [t for t in tables if t in BUILT_FROM]))
    return spark.createDataFrame([(t, manifest[t]) for t in tables], MANIFEST_SCHEMA)


def read_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """The committed contents of a report table written by run_reports."""
    return TableStore(spark, output_dir).read(name)


ROUNDTRIP_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("identical", T.BooleanType()),
    ]
)


def _digest(df: DataFrame) -> list[Column]:
    """Row count and two sums of 64-bit row hashes: the same for equal rows in any order, nulls included."""
    cells = [cell for c in df.columns for cell in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(38,0)")).alias(f"hash_{seed}") for seed in (1, 2)]
    return [F.count(F.lit(1)).alias("rows"), *sums]


def roundtrip_reports(
    spark: SparkSession,
    portfolio: Portfolio,
    output_dir: str,
    tables: Sequence[str] = PORTFOLIO_TABLES,
) -> DataFrame:
    """Write each report as Parquet and headed CSV, read both back and compare.

    Each format replaces earlier output of the table at output_dir/<format>
    (through a TableStore commit). CSV is read back with the report's schema, by
    header name. Rows are digested while they are written and again when they are
    read back, so comparing them moves no rows and keeps no copy; a table that came
    back unchanged stands for its report in the next format.
    """
    results = []
    for name in tables:
        build, _ = REPORTS[name]
        report = build(portfolio)
        for fmt in ("parquet", "csv"):
            store = TableStore(spark, f"{output_dir.rstrip('/')}/{fmt}")
            seen = Observation()
            store.write(name, report.observe(seen, *_digest(report)), fmt=fmt)
            back = store.read(name)
            written, read = seen.get, back.agg(*_digest(back)).first().asDict()
            identical = back.columns == report.columns and written == read
            results.append((name, fmt, written["rows"], read["rows"], identical))
            if identical:
                report = back
    return spark.createDataFrame(results, ROUNDTRIP_SCHEMA)


def input_schema_check(contracts: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per listed input column: whether it is required and whether it is present."""
    from mkopo.schema import (
        OPTIONAL_CONTRACT_COLUMNS,
        REQUIRED_CONTRACT_COLUMNS,
        REQUIRED_PAYMENT_COLUMNS,
        column_checks,
    )

    rows = column_checks(
        "contracts", contracts.columns, REQUIRED_CONTRACT_COLUMNS, OPTIONAL_CONTRACT_COLUMNS
    ) + column_checks("payments", payments.columns, REQUIRED_PAYMENT_COLUMNS, ())
    schema = "table_name string, column_name string, required boolean, present boolean"
    return contracts.sparkSession.createDataFrame(rows, schema)
