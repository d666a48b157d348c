"""Timestamp arithmetic that is independent of the session time zone.

Spark converts TIMESTAMP_NTZ values to instants for ``date_trunc``, ``timestampdiff`` and others,
which shifts times that fall in the session time zone's DST gap. These helpers avoid that. They take
and return Spark SQL expressions, so they can be nested in larger ones.
"""

from __future__ import annotations

# Matches the yyyy-MM-dd date format for years 0001 to 9999.
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_utc_ntz(timestamp_ltz: str) -> str:
    """Convert a TIMESTAMP_LTZ to a TIMESTAMP_NTZ in UTC."""
    return from_epoch_micros(f"unix_micros({timestamp_ltz})")


def epoch_micros(timestamp_ntz: str) -> str:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return micros_between(_EPOCH, timestamp_ntz)


def from_epoch_micros(micros: str) -> str:
    return f"timestampadd(MICROSECOND, {micros}, {_EPOCH})"


def to_utc_date(timestamp_ltz: str) -> str:
    """Return the UTC date of a TIMESTAMP_LTZ."""
    return f"CAST({to_utc_ntz(timestamp_ltz)} AS DATE)"


def hour_start(timestamp_ntz: str) -> str:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    return f"timestampadd(HOUR, hour({timestamp_ntz}), CAST(CAST({timestamp_ntz} AS DATE) AS TIMESTAMP_NTZ))"


def micros_between(start: str, end: str) -> str:
    """Return the exact number of microseconds between two TIMESTAMP_NTZ values."""
    return f"(({end} - {start}) DIV INTERVAL '0.000001' SECOND)"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds, including the fractional part, between two TIMESTAMP_NTZ values."""
    return f"({micros_between(start, end)} / 1e6)"


def parse_iso_date(text: str) -> str:
    """Parse a ``yyyy-MM-dd`` string in the years 0001 to 9999 as a date, returning null for anything else."""
    return rf"CASE WHEN {text} RLIKE r'^{ISO_DATE_PATTERN}\z' THEN try_cast({text} AS DATE) END"
