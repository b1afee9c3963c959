"""Column expressions shared by the operators: dates, money and rates."""

from mkopo.functions.dates import (
    add_month_count,
    days_in_month,
    first_due_month,
    first_full_month,
    month_index,
    month_start,
    parse_iso_date,
)
from mkopo.functions.numbers import as_double, round_cents, rate, shares_rate

__all__ = [
    "add_month_count",
    "as_double",
    "days_in_month",
    "first_due_month",
    "first_full_month",
    "month_index",
    "month_start",
    "parse_iso_date",
    "rate",
    "round_cents",
    "shares_rate",
]
