"""Portfolio: the two exports, the settings, and one method per report.

Intermediates (deduplicated contracts, typed payments, the ledger and its
streaks) are built once per Portfolio as lazy plans and shared by the reports.
`materialize` writes the shared intermediates to a folder and returns a
Portfolio reading them back, which cuts the lineage for runs of many reports and
lets them survive lost executors without recomputing the cleaning.
"""

from __future__ import annotations

from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mkopo.operators import (
    acquisition,
    balances,
    cashflow,
    cleaning,
    cohorts,
    collections,
    default_risk,
    delinquency,
    forecasts,
    ledger,
    names,
    reconciliation,
    schedule,
    settlement,
)
from mkopo.schema import (
    PRODUCT_COLUMNS,
    REQUIRED_CONTRACT_COLUMNS,
    REQUIRED_PAYMENT_COLUMNS,
    require_columns,
)
from mkopo.settings import Settings
from mkopo.sources.readers import SOURCE_ORDER, read_contracts, read_payments, with_source_order


class Portfolio:
    """Reports over one contracts export and one payments export."""

    def __init__(
        self,
        contracts_raw: DataFrame,
        payments_raw: DataFrame,
        settings: Settings | None = None,
        *,
        contract_columns: list[str] | None = None,
    ):
        require_columns("contracts", contracts_raw, REQUIRED_CONTRACT_COLUMNS)
        require_columns("payments", payments_raw, REQUIRED_PAYMENT_COLUMNS)
        if SOURCE_ORDER not in contracts_raw.columns:
            contracts_raw = with_source_order(contracts_raw)
        self.contracts_raw = contracts_raw
        self.payments_raw = payments_raw
        self.settings = settings or Settings()
        self.contract_columns = list(contract_columns or contracts_raw.columns)

    @classmethod
    def from_paths(
        cls,
        spark: SparkSession,
        contracts_path,
        payments_path,
        settings: Settings | None = None,
        fmt: str = "parquet",
    ) -> "Portfolio":
        """Read both exports (parquet, or headed CSV bound by column name)."""
        return cls(
            read_contracts(spark, contracts_path, fmt),
            read_payments(spark, payments_path, fmt),
            settings,
        )

    def with_payments(self, payments_raw: DataFrame) -> "Portfolio":
        """The same contracts and settings over another payments input."""
        return Portfolio(
            self.contracts_raw,
            payments_raw,
            self.settings,
            contract_columns=self.contract_columns,
        )

    def with_reports(self, reports: dict[str, DataFrame]) -> "Portfolio":
        """This portfolio with some of its reports taken from tables that hold them already."""
        other = copy(self)
        for name, table in reports.items():
            setattr(other, name, lambda table=table: table)
        return other

    # ---- shared intermediates -------------------------------------------------

    @cached_property
    def deduped(self) -> DataFrame:
        return cleaning.dedupe_contracts(self.contracts_raw)

    @cached_property
    def contracts(self) -> DataFrame:
        """Deduplicated, typed contracts with their calendar columns."""
        return cleaning.prepare_contracts(self.deduped, self.settings)

    @cached_property
    def payments(self) -> DataFrame:
        """Payment rows with parsed month; amounts keep their nulls."""
        return cleaning.prepare_payments(self.payments_raw)

    @cached_property
    def ledger(self) -> DataFrame:
        return ledger.build_ledger(self.contracts, self.payments, self.settings)

    @cached_property
    def streaks(self) -> DataFrame:
        return delinquency.with_streaks(self.ledger)

    @cached_property
    def past_streaks(self) -> DataFrame:
        """Streaks up to the PAR cut-off. Later months change no earlier streak, so they go before the windows."""
        return delinquency.with_streaks(self.ledger.filter(F.col("month") <= self.par_cutoff()))

    @cached_property
    def book(self) -> DataFrame:
        return ledger.on_book(self.ledger, self.settings)

    @cached_property
    def fpd(self) -> DataFrame:
        return cohorts.fpd_rows(self.ledger)

    @cached_property
    def projection(self) -> DataFrame:
        return cashflow.projection_rows(self.contracts, self.settings)

    @cached_property
    def receipts(self) -> DataFrame:
        """Financed contracts with what they owe, one row per month with receipts."""
        return balances.with_receipts(self.contracts, self.payments, self.settings)

    @cached_property
    def balances(self) -> DataFrame:
        return balances.contract_balances(self.contracts, self.payments, self.settings)

    def par_cutoff(self) -> Column:
        return delinquency.last_payment_month(self.payments)

    @property
    def has_product_columns(self) -> bool:
        return all(c in self.contract_columns for c in PRODUCT_COLUMNS)

    def materialize(self, folder: str) -> "Portfolio":
        """Write deduplicated contracts, typed payments and the ledger with its streaks once; read them back.

        The returned Portfolio starts from the written tables, so every report
        shares one cleaning pass and one ledger.
        """
        from mkopo.sources.store import TableStore

        store = TableStore(self.contracts_raw.sparkSession, folder)
        store.write("contracts", self.contracts)
        store.write("payments", self.payments)
        contracts, payments = store.read("contracts"), store.read("payments")
        store.write("ledger", _MaterializedPortfolio(self, contracts, payments).streaks)
        ledger = store.read("ledger")
        return _MaterializedPortfolio(self, contracts, payments, ledger=ledger, streaks=ledger)

    # ---- cleaning -------------------------------------------------------------

    def dedupe_contracts(self) -> DataFrame:
        return self.deduped

    def coerce_dates(self) -> DataFrame:
        return cleaning.coerce_dates(self.contracts_raw, self.payments_raw)

    def contract_calendar(self) -> DataFrame:
        return cleaning.contract_calendar(self.contracts)

    def lifetime_paid(self) -> DataFrame:
        return cleaning.lifetime_paid(self.contracts, self.payments)

    def contracts_cleaned(self) -> DataFrame:
        return cleaning.contracts_cleaned(self.contracts, self.payments)

    def payments_cleaned(self) -> DataFrame:
        return cleaning.payments_cleaned(self.payments, self.contracts)

    def duplicate_contract_ids(self) -> DataFrame:
        return cleaning.duplicate_contract_ids(self.contracts_raw)

    # ---- schedule and ledger --------------------------------------------------

    def expected_schedule(self) -> DataFrame:
        return schedule.expected_schedule(self.contracts)

    def prorated_schedule(self) -> DataFrame:
        return schedule.prorated_schedule(self.contracts)

    def monthly_actuals(self) -> DataFrame:
        return ledger.monthly_actuals(self.contracts, self.payments)

    def ledger_report(self) -> DataFrame:
        return ledger.ledger_report(self.ledger)

    def months_on_book(self) -> DataFrame:
        return ledger.months_on_book_report(self.book)

    # ---- collections ----------------------------------------------------------

    def collection_rate(self, by=("company",)) -> DataFrame:
        return collections.collection_rate(self.ledger, self.settings, by)

    def repayment_rate(self) -> DataFrame:
        return collections.repayment_rate(self.collection_rate())

    def approx_paying_contracts(self) -> DataFrame:
        return collections.approx_paying_contracts(self.payments, self.contracts)

    def approx_collection_quantiles(self) -> DataFrame:
        return collections.approx_collection_quantiles(self.ledger)

    # ---- delinquency ----------------------------------------------------------

    def missed_streak(self) -> DataFrame:
        return delinquency.missed_streak_report(self.streaks)

    def par_buckets(self) -> DataFrame:
        return delinquency.par_buckets(self.streaks)

    def par_trend(self) -> DataFrame:
        return delinquency.par_trend(self.past_streaks, self.par_cutoff())

    def par_trend_by_product(self) -> DataFrame:
        return delinquency.par_trend_by_product(self.past_streaks, self.par_cutoff())

    def write_off_rate(self) -> DataFrame:
        return delinquency.write_off_rate(self.past_streaks, self.par_cutoff(), self.settings)

    def write_off_by_vintage(self) -> DataFrame:
        return cohorts.write_off_by_vintage(self.past_streaks, self.par_cutoff(), self.settings)

    def par_roll_rates(self) -> DataFrame:
        return delinquency.par_roll_rates(self.past_streaks, self.par_cutoff())

    def contract_arrears_status(self) -> DataFrame:
        return delinquency.contract_arrears_status(self.past_streaks, self.par_cutoff())

    def arrears_aging_summary(self) -> DataFrame:
        return delinquency.arrears_aging_summary(self.contract_arrears_status())

    def par_outstanding_balance(self) -> DataFrame:
        return delinquency.par_outstanding_balance(self.streaks, self.par_cutoff())

    def portfolio_kpi_summary(self) -> DataFrame:
        return delinquency.portfolio_kpi_summary(self.past_streaks, self.par_cutoff(), self.settings)

    # ---- cohorts --------------------------------------------------------------

    def vintage_analysis(self) -> DataFrame:
        return cohorts.vintage_analysis(self.book)

    def vintage_cumulative_curve(self) -> DataFrame:
        return cohorts.vintage_cumulative_curve(self.vintage_analysis())

    def product_performance(self) -> DataFrame:
        """Empty, with its columns, when the input has no product columns."""
        return cohorts.product_performance(self.book)

    def fpd_contracts(self) -> DataFrame:
        return cohorts.fpd_contracts(self.fpd)

    def fpd_rate(self) -> DataFrame:
        return cohorts.fpd_rate(self.fpd)

    def fpd_rate_by_product(self) -> DataFrame:
        return cohorts.fpd_rate_by_product(self.fpd)

    def first_payment_outcomes(self) -> DataFrame:
        return default_risk.known_outcomes(self.contracts, self.fpd, self.par_cutoff(), self.settings)

    # ---- cash flow and valuation ----------------------------------------------

    def disbursements(self) -> DataFrame:
        return cashflow.disbursements(self.contracts)

    def expected_inflows(self) -> DataFrame:
        return cashflow.expected_inflows(self.book)

    def actual_inflows(self) -> DataFrame:
        return cashflow.actual_inflows(self.book)

    def cash_flow(self) -> DataFrame:
        """Raises MissingColumnsError when the input has no product columns."""
        cashflow.require_product_columns(self.contract_columns)
        return cashflow.cash_flow(self.contracts, self.book)

    def cashflow_projection(self) -> DataFrame:
        return cashflow.cashflow_projection(self.projection)

    def monthly_projection(self) -> DataFrame:
        return cashflow.monthly_projection(self.projection)

    def discounted_cashflow(self) -> DataFrame:
        return cashflow.discounted_cashflow(self.monthly_projection(), self.settings)

    def portfolio_value(self) -> DataFrame:
        return cashflow.portfolio_value(self.discounted_cashflow())

    def projection_by_company(self) -> DataFrame:
        return cashflow.projection_by_company(self.projection)

    def portfolio_value_by_company(self) -> DataFrame:
        return cashflow.portfolio_value_by_company(self.projection_by_company(), self.settings)

    def discount_rate_sensitivity(self) -> DataFrame:
        return cashflow.discount_rate_sensitivity(self.monthly_projection(), self.settings)

    def risk_adjusted_valuation(self) -> DataFrame:
        shares = cashflow.paid_shares(self.past_streaks, self.par_cutoff())
        return cashflow.risk_adjusted_valuation(self.contracts, self.contract_arrears_status(), shares, self.settings)

    # ---- balances and losses --------------------------------------------------

    def loan_tape(self) -> DataFrame:
        return balances.loan_tape(self.balances, self.contract_arrears_status())

    def receivables_rollforward(self) -> DataFrame:
        return balances.receivables_rollforward(self.receipts)

    def static_pool_losses(self) -> DataFrame:
        return balances.static_pool_losses(self.streaks, self.balances, self.par_cutoff(), self.settings)

    def expected_credit_loss(self) -> DataFrame:
        return balances.expected_credit_loss(self.streaks, self.balances, self.par_cutoff(), self.settings)

    def company_benchmark(self) -> DataFrame:
        return acquisition.company_benchmark(
            self.portfolio_kpi_summary(),
            self.fpd_contracts(),
            self.loan_tape(),
            self.static_pool_losses(),
            self.expected_credit_loss(),
            self.risk_adjusted_valuation(),
            self.par_cutoff(),
        )

    def instalment_settlement(self) -> DataFrame:
        return settlement.instalment_settlement(self.ledger, self.payments, self.par_cutoff())

    # ---- comparisons and forecasts --------------------------------------------

    def peer_benchmark(self) -> DataFrame:
        return forecasts.peer_benchmark(self.book, self.par_cutoff())

    def vintage_forecast(self) -> DataFrame:
        return forecasts.vintage_forecast(self.balances, self.receipts, self.par_cutoff())

    def projection_backtest(self) -> DataFrame:
        return forecasts.projection_backtest(self.contracts, self.payments, self.par_cutoff(), self.settings)

    # ---- reconciliation -------------------------------------------------------

    def payment_exclusions(self) -> DataFrame:
        return reconciliation.payment_exclusions(self.payments, self.contracts, self.settings)

    def contract_exclusions(self) -> DataFrame:
        return reconciliation.contract_exclusions(self.contracts_raw, self.settings)

    def standard_names(self) -> DataFrame:
        return names.standard_names(self.deduped)

    def resent_receipts(self, late_raw: DataFrame) -> DataFrame:
        return reconciliation.resent_receipts(self.payments, cleaning.prepare_payments(late_raw), self.contracts)

    def payment_reconciliation(self) -> DataFrame:
        return reconciliation.payment_reconciliation(self.payments, self.contracts, self.settings)


class _MaterializedPortfolio(Portfolio):
    """A Portfolio whose prepared inputs (and optionally ledger) come from written tables."""

    def __init__(
        self,
        origin: Portfolio,
        contracts: DataFrame,
        payments: DataFrame,
        ledger: DataFrame | None = None,
        streaks: DataFrame | None = None,
    ):
        super().__init__(
            origin.contracts_raw,
            origin.payments_raw,
            origin.settings,
            contract_columns=origin.contract_columns,
        )
        self.__dict__["contracts"] = contracts
        self.__dict__["payments"] = payments
        if ledger is not None:
            self.__dict__["ledger"] = ledger
        if streaks is not None:
            self.__dict__["streaks"] = self.__dict__["past_streaks"] = streaks
