"""Scalar column expressions.

All of them are Spark built-ins composed into ``Column`` objects, so they stay
inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO calendar date: four-digit year, one- or two-digit month and day,
# optionally followed by a space or 'T' and anything at all.
ISO_DATE_PATTERN = r"(?s)^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T].*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def is_missing_key(c: Column | str) -> Column:
    """True when a key is NULL or empty once surrounding spaces are removed."""
    c = _col(c)
    return c.isNull() | (strip_spaces(c) == F.lit(""))


def matches_label(c: Column | str, label: str) -> Column:
    """Case-insensitive label test after trimming spaces.

    Used for the status words ``completed``, ``cancelled`` and ``paid``. The
    match is exact, so 'Canceled' is not 'cancelled'. NULL gives NULL, which
    counts as no match everywhere it is used.
    """
    return F.lower(strip_spaces(c)) == F.lit(label)


def parse_iso_date(c: Column | str, formats: Sequence[str] = ()) -> Column:
    """Text to date; anything that is not a real ISO calendar date gives NULL.

    Surrounding spaces are ignored. Day-first values such as 05/03/2024,
    impossible days such as 2023-02-30 and the text 'Unknown' give NULL;
    2024-1-2 gives 2024-01-02. Never raises, whatever the ANSI setting.

    ``formats`` optionally lists further datetime patterns (for example
    ``"dd/MM/yyyy"``) tried in order for values that are not ISO dates; a
    value matching none of them still gives NULL.
    """
    text = strip_spaces(c)
    parsed = F.regexp_extract(text, ISO_DATE_PATTERN, 1).try_cast("date")
    for fmt in formats:
        parsed = F.coalesce(parsed, F.try_to_date(text, fmt))
    return parsed


def dq_percent(valid_sum: Column, landing_sum: Column) -> Column:
    """100 x valid / landing as an exact decimal(38,14), NULL when landing is 0.

    The decimal literal keeps the division exact (half-up rounding at 14
    places), so run-level quality is a ratio of sums, not a mean of ratios.
    """
    return (F.lit(100).cast("decimal(4,1)") * valid_sum) / F.nullif(landing_sum, F.lit(0))


def any_failure(status: Column | str) -> Column:
    """'FAILED' if any status in the group is not 'SUCCESS', else 'HEALTHY'.

    A NULL status is not a failure, and an empty group is healthy.
    """
    failed = F.bool_or(F.coalesce(_col(status) != F.lit("SUCCESS"), F.lit(False)))
    return F.when(failed, F.lit("FAILED")).otherwise(F.lit("HEALTHY"))
