"""Reference SQL for DuckDB stating what several reports return.

Each file beside this module is the final SELECT of one report, written over the
common steps in portfolio_base.sql and over views named contracts, payments and
late_payments. The steps are written independently of the Spark operators (for
example streaks as grouped islands and the projection as a calendar join), so a
shared mistake is unlikely to pass on both sides.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_BASE = "portfolio_base"

# Reports whose result equals another report's: the streaming jobs equal their
# batch reports once the stream is read, and the late delivery jobs equal a
# report over payments and late_payments together.
SAME_AS = {
    "streaming_payments_ingest": "payments_cleaned",
    "streaming_monthly_actuals": "monthly_actuals",
    "streaming_lifetime_paid": "lifetime_paid",
    "streaming_collection_rate": "collection_rate",
    "streaming_par_trend": "par_trend",
    "streaming_late_payment_merge": "monthly_actuals",
    "monthly_actuals_upsert": "monthly_actuals",
    "late_payment_refresh": "collection_rate",
}
OVER_LATE_DELIVERY = {"streaming_late_payment_merge", "monthly_actuals_upsert", "late_payment_refresh"}

_PAYMENT_ROWS = "SELECT contract_id, pay_month, total_paid FROM payments"
_WITH_LATE = _PAYMENT_ROWS + "\n    UNION ALL SELECT contract_id, pay_month, total_paid FROM late_payments"


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for report name."""
    base = (_HERE / f"{_BASE}.sql").read_text()
    if name in OVER_LATE_DELIVERY:
        base = base.replace(_PAYMENT_ROWS, _WITH_LATE)
    body = (_HERE / f"{SAME_AS.get(name, name)}.sql").read_text()
    return f"WITH\n{base}\n{body}"


def reference_names() -> list[str]:
    """Reports with reference SQL of their own file (aliases excluded)."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != _BASE)


def all_reference_names() -> list[str]:
    return sorted(set(reference_names()) | set(SAME_AS))
