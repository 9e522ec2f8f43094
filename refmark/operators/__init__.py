"""Generic DataFrame operators the jobs are built from."""

from refmark.operators.latest import latest_per_key
from refmark.operators.lookup import fits_broadcast, left_lookup, left_lookups
from refmark.operators.profile import approx_distinct, column_stats, missing_spellings, value_counts

__all__ = [
    "approx_distinct",
    "column_stats",
    "fits_broadcast",
    "latest_per_key",
    "left_lookup",
    "left_lookups",
    "missing_spellings",
    "value_counts",
]
