"""One job per report, each taking a Spark session and the folder of the exports.

The folder holds contracts.parquet, payments.parquet and, for the late delivery
jobs, late_payments.parquet. Each job returns its report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mkopo.plans.portfolio import Portfolio
from mkopo.settings import Settings
from mkopo.sources.readers import read_payments


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def portfolio(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> Portfolio:
    return Portfolio.from_paths(
        spark, table_path(data_dir, "contracts"), table_path(data_dir, "payments"), settings
    )


def combined_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """payments and the late delivery together, every row of both counted."""
    return read_payments(
        spark, [table_path(data_dir, "payments"), table_path(data_dir, "late_payments")]
    )


def _report(method: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return getattr(portfolio(spark, data_dir), method)()

    job.__name__ = method
    job.__doc__ = f"The {method.replace('_', ' ')} report over the exports in data_dir."
    return job


dedupe_contracts = _report("dedupe_contracts")
coerce_dates = _report("coerce_dates")
contract_calendar = _report("contract_calendar")
lifetime_paid = _report("lifetime_paid")
contracts_cleaned = _report("contracts_cleaned")
payments_cleaned = _report("payments_cleaned")
duplicate_contract_ids = _report("duplicate_contract_ids")
expected_schedule = _report("expected_schedule")
prorated_schedule = _report("prorated_schedule")
monthly_actuals = _report("monthly_actuals")
ledger = _report("ledger_report")
months_on_book = _report("months_on_book")
collection_rate = _report("collection_rate")
repayment_rate = _report("repayment_rate")
approx_paying_contracts = _report("approx_paying_contracts")
approx_collection_quantiles = _report("approx_collection_quantiles")
missed_streak = _report("missed_streak")
par_buckets = _report("par_buckets")
par_trend = _report("par_trend")
par_trend_by_product = _report("par_trend_by_product")
write_off_rate = _report("write_off_rate")
write_off_by_vintage = _report("write_off_by_vintage")
par_roll_rates = _report("par_roll_rates")
contract_arrears_status = _report("contract_arrears_status")
par_outstanding_balance = _report("par_outstanding_balance")
arrears_aging_summary = _report("arrears_aging_summary")
portfolio_kpi_summary = _report("portfolio_kpi_summary")
vintage_analysis = _report("vintage_analysis")
vintage_cumulative_curve = _report("vintage_cumulative_curve")
product_performance = _report("product_performance")
fpd_contracts = _report("fpd_contracts")
fpd_rate = _report("fpd_rate")
fpd_rate_by_product = _report("fpd_rate_by_product")
disbursements = _report("disbursements")
expected_inflows = _report("expected_inflows")
actual_inflows = _report("actual_inflows")
cash_flow = _report("cash_flow")
cashflow_projection = _report("cashflow_projection")
monthly_projection = _report("monthly_projection")
discounted_cashflow = _report("discounted_cashflow")
portfolio_value = _report("portfolio_value")
projection_by_company = _report("projection_by_company")
portfolio_value_by_company = _report("portfolio_value_by_company")
discount_rate_sensitivity = _report("discount_rate_sensitivity")
payment_reconciliation = _report("payment_reconciliation")
loan_tape = _report("loan_tape")
receivables_rollforward = _report("receivables_rollforward")
static_pool_losses = _report("static_pool_losses")
expected_credit_loss = _report("expected_credit_loss")
risk_adjusted_valuation = _report("risk_adjusted_valuation")
instalment_settlement = _report("instalment_settlement")
peer_benchmark = _report("peer_benchmark")
vintage_forecast = _report("vintage_forecast")
projection_backtest = _report("projection_backtest")


def collection_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection and repayment rates per company and country of operation."""
    return portfolio(spark, data_dir).collection_rate(by=("company", "country"))


def collection_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection and repayment rates per company and former source of light."""
    return portfolio(spark, data_dir).collection_rate(by=("company", "source_of_light"))


def collection_rate_by_product_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection and repayment rates per company and product family over the full ledger."""
    return portfolio(spark, data_dir).collection_rate(by=("company", "product_family"))


def late_payment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid amounts and collection rates before and after the late delivery."""
    from mkopo.operators.collections import late_payment_impact as impact

    base = portfolio(spark, data_dir)
    late = base.with_payments(read_payments(spark, table_path(data_dir, "late_payments")))
    return impact(base.contracts, base.payments, late.payments, base.settings)


def payment_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payments that never reach the ledger to a quarantine table, each with its reason; return the table."""
    from mkopo.plans.folders import job_folder
    from mkopo.sources.store import TableStore

    store = TableStore(spark, job_folder(spark, "payment_exclusions", data_dir))
    store.write("Payment_Exclusions", portfolio(spark, data_dir).payment_exclusions())
    return store.read("Payment_Exclusions")


def contract_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the contract rows that no collection report counts to a quarantine table, each with its reason; return the table."""
    from mkopo.plans.folders import job_folder
    from mkopo.sources.store import TableStore

    store = TableStore(spark, job_folder(spark, "contract_exclusions", data_dir))
    store.write("Contract_Exclusions", portfolio(spark, data_dir).contract_exclusions())
    return store.read("Contract_Exclusions")


def resent_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the receipts that the late delivery sends again, and write the delivery without them as table Late_Payments_New."""
    from mkopo.operators.cleaning import prepare_payments
    from mkopo.operators.reconciliation import without_resent
    from mkopo.plans.folders import job_folder
    from mkopo.sources.store import TableStore

    store = TableStore(spark, job_folder(spark, "resent_receipts", data_dir))
    late = read_payments(spark, table_path(data_dir, "late_payments"))
    store.write("Resent_Receipts", portfolio(spark, data_dir).resent_receipts(late))
    resent = store.read("Resent_Receipts")
    store.write("Late_Payments_New", without_resent(prepare_payments(late), resent))
    return resent


def default_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every financed contract, and write how well the score fits contracts left out of learning as table Default_Risk_Quality."""
    from mkopo.operators import default_risk
    from mkopo.plans.folders import job_folder
    from mkopo.sources.store import TableStore

    store = TableStore(spark, job_folder(spark, "default_risk_score", data_dir))
    store.write("First_Payment_Outcomes", portfolio(spark, data_dir).first_payment_outcomes())
    contracts = store.read("First_Payment_Outcomes")
    chosen, left_out = default_risk.split(contracts)
    model = default_risk.learn(chosen)
    store.write("Default_Risk_Quality", default_risk.quality(default_risk.score(left_out, model)))
    return default_risk.score(contracts, model)


# ---- whole runs ---------------------------------------------------------------


def _run(spark: SparkSession, data_dir: str, job: str, tables, payments_paths=None) -> DataFrame:
    from mkopo.plans.folders import job_folder
    from mkopo.plans.reports import run_reports

    payments = payments_paths or table_path(data_dir, "payments")
    out = job_folder(spark, job, data_dir)
    return run_reports(spark, table_path(data_dir, "contracts"), payments, out, tables)


def portfolio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eleven portfolio report tables; return (report, row_count)."""
    from mkopo.plans.reports import PORTFOLIO_TABLES

    return _run(spark, data_dir, "portfolio_report", PORTFOLIO_TABLES)


def collections_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write collection, repayment, PAR and write-off tables; return the manifest."""
    from mkopo.plans.reports import COLLECTIONS_TABLES

    return _run(spark, data_dir, "collections_report", COLLECTIONS_TABLES)


def cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write vintage, product and first payment default tables; return the manifest."""
    from mkopo.plans.reports import COHORT_TABLES

    return _run(spark, data_dir, "cohort_report", COHORT_TABLES)


def cashflow_valuation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cash flow, projection and valuation tables; return the manifest."""
    from mkopo.plans.reports import CASHFLOW_TABLES

    return _run(spark, data_dir, "cashflow_valuation_report", CASHFLOW_TABLES)


def acquisition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables of an acquisition assessment; return the company benchmark as committed."""
    from mkopo.plans.folders import job_folder
    from mkopo.plans.reports import ACQUISITION_TABLES, read_report

    _run(spark, data_dir, "acquisition_report", ACQUISITION_TABLES)
    return read_report(spark, job_folder(spark, "acquisition_report", data_dir), "Company_Benchmark")


def standard_names_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write contracts with each name spelled one way and the eleven report tables over them; return the spellings."""
    from mkopo.operators.names import with_standard_names
    from mkopo.plans.folders import job_folder
    from mkopo.plans.reports import PORTFOLIO_TABLES, run_reports
    from mkopo.sources.store import TableStore

    out = job_folder(spark, "standard_names_report", data_dir)
    store = TableStore(spark, out)
    book = portfolio(spark, data_dir)
    store.write("Standard_Names", book.standard_names())
    names = store.read("Standard_Names")
    contracts = with_standard_names(book.deduped, names).withColumnRenamed("contract_id", "contractid")
    store.write("Contracts_Standard_Names", contracts)
    run_reports(spark, store.path("Contracts_Standard_Names"), table_path(data_dir, "payments"), out, PORTFOLIO_TABLES)
    return names


def late_payment_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate all eleven tables over payments plus the late delivery.

    Returns the restated Collection_Rate_Trend as committed.
    """
    from mkopo.plans.folders import job_folder
    from mkopo.plans.reports import PORTFOLIO_TABLES, read_report, run_reports

    payments = [table_path(data_dir, "payments"), table_path(data_dir, "late_payments")]
    out = job_folder(spark, "late_payment_refresh", data_dir)
    run_reports(spark, table_path(data_dir, "contracts"), payments, out, PORTFOLIO_TABLES)
    return read_report(spark, out, "Collection_Rate_Trend")


def report_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every portfolio table as Parquet and headed CSV and compare the read-back."""
    from mkopo.plans.folders import job_folder
    from mkopo.plans.reports import roundtrip_reports

    out = job_folder(spark, "report_roundtrip", data_dir)
    book = portfolio(spark, data_dir).materialize(f"{out}/_work")
    return roundtrip_reports(spark, book, out)


def input_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required and optional input columns and whether each is present."""
    from mkopo.plans.reports import input_schema_check as check

    return check(
        spark.read.parquet(table_path(data_dir, "contracts")),
        spark.read.parquet(table_path(data_dir, "payments")),
    )


def monthly_actuals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored monthly actuals over payments, with the late delivery merged in once."""
    from mkopo.plans.actuals_store import ActualsStore
    from mkopo.plans.folders import fingerprint, job_folder

    book = portfolio(spark, data_dir)
    contracts, payments, late = (table_path(data_dir, t) for t in ("contracts", "payments", "late_payments"))
    # other base files start another store; a new late delivery joins the one there is
    folder = job_folder(spark, "monthly_actuals_upsert", data_dir, fingerprint(spark, contracts, payments))
    store = ActualsStore(spark, folder, book.contracts)
    store.merge(book.payments_raw, "payments")
    store.merge(read_payments(spark, late), f"late_payments {fingerprint(spark, late)}")
    return store.read()
