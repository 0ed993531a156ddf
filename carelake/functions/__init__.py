"""Column builders shared by the cleansing rules, marts and reports."""

from carelake.functions.columns import (
    any_failure,
    dq_percent,
    is_missing_key,
    matches_label,
    parse_iso_date,
    strip_spaces,
)

__all__ = [
    "any_failure",
    "dq_percent",
    "is_missing_key",
    "matches_label",
    "parse_iso_date",
    "strip_spaces",
]
