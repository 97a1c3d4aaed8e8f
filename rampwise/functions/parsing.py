"""Strict parsers for dirty string columns.

Spark's casts are too permissive (``1d`` is a double, ``2024-1`` a date), so values are validated
before casting. These expressions run on every booking and bag row, so the most common format of
each type takes a fast path that uses byte comparisons instead of a regex. The parsers never raise,
regardless of ANSI mode, and do not depend on the session time zone.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    try_to_timestamp,
    unix_micros,
)

from rampwise.functions.columns import column, quoted

_NUMBER = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_CLOCK = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_CALENDAR_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
# Group 1 captures the local timestamp. A UTC offset may follow a time, but not a bare date.
_TIME = rf"^ *+({_CALENDAR_DATE}(?:[T ]{_CLOCK}|(?= *+\z))){_ZONE}? *+\z"

# Values treated as true in a flag column (case-insensitive).
TRUE_VALUES = ("Y", "YES", "T", "TRUE", "1")


def _text(name: str) -> str:
    return f"CAST({quoted(name)} AS STRING)"


def _build_timestamp_ntz_sql(text: str) -> str:
    return (
        f"try_cast(nullif(regexp_extract({text}, r'{_TIME}', 1), '') AS TIMESTAMP_NTZ)"
    )


def number_or_null(name: str) -> Column:
    """Parse a finite decimal string as a double, returning null for invalid input."""
    text = _text(name)
    return expr(f"""CASE
          WHEN octet_length({text}) = 1 THEN nullif(instr('{string.digits}', {text}), 0) - 1.0D
          WHEN {text} RLIKE r'{_NUMBER}' AND abs(try_cast({text} AS DOUBLE)) < double('inf')
            THEN try_cast({text} AS DOUBLE)
        END""")


def number(name: str) -> Column:
    """Parse a finite decimal string as a double, returning 0 for null or invalid input."""
    return coalesce(number_or_null(name), lit(0.0))


def local_time(name: str) -> Column:
    """Parse an ISO 8601 timestamp as station local time, dropping any offset; null if invalid."""
    return expr(_build_timestamp_ntz_sql(_text(name)))


def local_date(name: str) -> Column:
    """Return the date part of `local_time`."""
    text = _text(name)
    # The cast accepts signs, long years, short months and days, padding and a trailing time. In a
    # 10-byte string, each of these shifts the first dash, needs a separator or ends in a non-digit.
    return expr(f"""CASE
          WHEN octet_length({text}) = 10 AND instr({text}, '-') = 5
               AND NOT (contains({text}, ' ') OR contains({text}, 'T') OR startswith({text}, '0'))
               AND contains('{string.digits}', substr({text}, 10))
            THEN try_cast({text} AS DATE)
          ELSE CAST({_build_timestamp_ntz_sql(text)} AS DATE)
        END""")


def normalize_to_iso(name: str, formats: Sequence[str]) -> Column:
    """Convert values matching any of the Spark datetime `formats` to ISO; leave others as is."""
    # Parse as UTC and add to the epoch, since the time may fall in a session time zone DST gap.
    utc_text = concat(column(name), lit(" Z"))
    instant = coalesce(
        *(try_to_timestamp(utc_text, lit(f"{fmt} X")) for fmt in formats)
    )
    elapsed = unix_micros(instant) * expr("INTERVAL 1 MICROSECOND")
    return coalesce(
        (expr("TIMESTAMP_NTZ '1970-01-01'") + elapsed).cast("string"), column(name)
    )


def flag(name: str) -> Column:
    """Return 1.0 for any of `TRUE_VALUES`, ignoring case and surrounding whitespace, else 0.0."""
    text = _text(name)
    true_chars = "".join(
        value + value.lower() for value in TRUE_VALUES if len(value) == 1
    )
    true_pattern = "|".join(TRUE_VALUES)
    return expr(rf"""IF(
          IF(octet_length({text}) = 1, contains('{true_chars}', {text}),
             {text} RLIKE r'(?iU)^\s*+(?:{true_pattern})\s*+\z'),
          1.0D, 0.0D)""")


def flight_number(name: str) -> Column:
    """Normalize flight numbers: ``0012`` and ``12.0`` become ``12``; other text is unchanged."""
    text = _text(name)
    return expr(
        rf"""IF(startswith({text}, '0') OR contains({text}, '.'),
                regexp_replace({text}, r'^(?:0(?=\d))*+(\d++)(?:\.0++)?\z', '$1'), {text})"""
    )
