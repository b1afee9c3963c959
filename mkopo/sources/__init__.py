"""Reading the exports and writing report tables."""

from mkopo.sources.readers import (
    SOURCE_ORDER,
    read_contracts,
    read_export,
    read_payments,
    with_source_order,
)
from mkopo.sources.store import TableStore

__all__ = [
    "SOURCE_ORDER",
    "TableStore",
    "read_contracts",
    "read_export",
    "read_payments",
    "with_source_order",
]
