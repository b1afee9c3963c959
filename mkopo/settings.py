"""Report settings. The defaults are the conventions of the portfolio reports."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


# Delinquency buckets in report column order, with the number of consecutive
# missed months that opens each bucket (the last one is open-ended).
PAR_BUCKETS: tuple[tuple[str, int], ...] = (
    ("Current", 0),
    ("PAR30", 1),
    ("PAR60", 2),
    ("PAR90", 3),
    ("PAR120", 4),
)


@dataclass(frozen=True)
class Settings:
    """Parameters shared by every report.

    financed_type: contract_type value of instalment contracts, compared exactly.
    report_end: last month shown by the collection and repayment reports.
    days_per_book_month: length of a months-on-book period in days.
    fpd_cutoff_day: contracts registered up to this day of the month are first due
        the next month, later ones the month after.
    projection_start, projection_months: the projected calendar.
    annual_discount_rate: rate used to value the projection.
    write_off_min_missed: consecutive missed months that make a contract written off.
    sensitivity_rates: annual rates of the valuation sensitivity report.
    """

    financed_type: str = "FINANCED"
    report_end: dt.date = dt.date(2025, 12, 31)
    days_per_book_month: int = 30
    fpd_cutoff_day: int = 5
    projection_start: dt.date = dt.date(2025, 8, 1)
    projection_months: int = 12
    annual_discount_rate: float = 0.15
    write_off_min_missed: int = 5
    sensitivity_rates: tuple[float, ...] = (0.0, 0.05, 0.10, 0.15, 0.20, 0.25)

    def __post_init__(self) -> None:
        if self.projection_start.day != 1:
            raise ValueError("projection_start must be the first day of a month")
        if self.projection_months < 1:
            raise ValueError("projection_months must be positive")
        if self.days_per_book_month < 1:
            raise ValueError("days_per_book_month must be positive")
