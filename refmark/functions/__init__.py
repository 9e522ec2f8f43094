"""Column expressions: cleaning casts, text normalisation and time zones."""

from refmark.functions.cleaning import (
    NULL_TOKENS,
    is_missing,
    missing_to_null,
    parse_date,
    parse_flag,
    parse_id,
    parse_instant,
    reward_days,
)
from refmark.functions.text import equals_ignoring_case, strip, title_case
from refmark.functions.time import (
    format_clock,
    iana_zone_names,
    is_usable_zone,
    local_clock,
    month_index,
    usable_zone,
)

__all__ = [
    "NULL_TOKENS",
    "equals_ignoring_case",
    "format_clock",
    "iana_zone_names",
    "is_missing",
    "is_usable_zone",
    "local_clock",
    "missing_to_null",
    "month_index",
    "parse_date",
    "parse_flag",
    "parse_id",
    "parse_instant",
    "reward_days",
    "strip",
    "title_case",
    "usable_zone",
]
