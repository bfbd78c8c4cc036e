"""Column-level helpers shared by the operators; all are built-in Spark expressions."""

from ledgerline.functions.dates import (date_key, date_literal, month_start, next_midnight,
                                        strict_date, timestamp_literal)
from ledgerline.functions.compare import differs, greatest_first
from ledgerline.functions.ranking import latest_per_key
from ledgerline.functions.keys import assign_surrogate_keys

__all__ = [
    "assign_surrogate_keys", "date_key", "date_literal", "differs", "greatest_first",
    "latest_per_key", "month_start", "next_midnight", "strict_date", "timestamp_literal",
]
