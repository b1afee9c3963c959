"""mkopo: credit portfolio analytics for pay-as-you-go instalment lending, on Spark.

From a table of contracts and a table of payment receipts the library cleans the
exports, expands every contract into its monthly schedule, reconciles the schedule
with what was received and derives the portfolio reports: collection and repayment
rates, portfolio at risk, write-offs, vintage and product performance, first payment
default, cash flow, a 12-month projection and its discounted value.

Every report is a lazy DataFrame built from Spark's own expressions, so Catalyst
plans the whole job and nothing passes through the Spark driver or a Python worker.
"""

from mkopo.settings import Settings
from mkopo.plans.portfolio import Portfolio

__all__ = ["Portfolio", "Settings"]
