"""Date expressions over the exported text dates and calendar months.

Months are represented as DATE values holding the first day of the month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around exported date text: the characters of the regular
# expression class \s (space, tab, line feed, vertical tab, form feed, return).
_EDGE_SPACE = " \t\n\u000b\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c) -> Column:
    """DATE from exported text, or null for anything but a valid ISO date.

    A valid text is yyyy-MM-dd after removing surrounding white space: a four-digit
    year and a two-digit month and day. Blank, 'n/a', 'NULL', day-first or
    month-first forms and impossible dates such as 2024-02-30 all give null, and
    nothing raises, whatever the session's ANSI mode.

    The shape test (ten characters, digits at both ends, dashes at positions 5 and 8)
    rejects the other forms the cast accepts: shorter and signed ones ('2024-1-5', '2024',
    '+024-01-05'), and those with a time mark or control character, which it ignores.
    Year 0000 precedes the calendar's first year. Nearly all texts have ten characters:
    white space at their ends fails the test, so only others are trimmed.
    """
    raw = _col(c)
    text = F.when(F.length(raw) == 10, raw).otherwise(F.btrim(raw, F.lit(_EDGE_SPACE)))
    last = F.substring(text, 10, 1)
    shaped = (
        (F.length(text) == 10)
        & (text >= F.lit("0"))
        & (text < F.lit(":"))
        & (F.substring(text, 5, 1) == F.lit("-"))
        & (F.substring(text, 8, 1) == F.lit("-"))
        & (last >= F.lit("0"))
        & (last <= F.lit("9"))
    )
    date = text.try_cast("date")
    return F.when(shaped & (date >= F.lit("0001-01-01").cast("date")), date)


def month_start(c) -> Column:
    """First day of the month of a date (a DATE, not a timestamp)."""
    return F.trunc(_col(c), "MM")


def add_month_count(c, n) -> Column:
    """First day of the month n months after the month of c."""
    return F.add_months(month_start(c), n)


def first_full_month(reg) -> Column:
    """First day of the month after registration, even when registered on the 1st."""
    return add_month_count(reg, 1)


def first_due_month(reg, cutoff_day: int) -> Column:
    """First instalment month: next month when registered by cutoff_day, else the one after."""
    reg = _col(reg)
    return F.add_months(
        month_start(reg), F.when(F.dayofmonth(reg) <= cutoff_day, 1).otherwise(2)
    )


def days_in_month(c) -> Column:
    """Number of days in the month of c, 29 for February of a leap year."""
    return F.dayofmonth(F.last_day(_col(c)))


def month_index(c) -> Column:
    """Months since year 0 of the month of c, so differences count calendar months."""
    c = _col(c)
    return F.year(c) * 12 + F.month(c) - 1
