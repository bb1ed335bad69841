"""Event-time parsing shared by the bar and tick feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date, or a date and time with optional seconds, fraction and offset.
_ISO = r"^\s*\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}([.]\d+)?)?\s?(Z|[+-]\d{2}(:?\d{2})?)?)?\s*$"

# Upper bound (exclusive) on the absolute value of an epoch-seconds number;
# larger values are millisecond stamps and are rejected.
MAX_EPOCH_SECONDS = 10 ** 12


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 date-time (or date) text to TIMESTAMP, honouring ``Z`` and offsets.

    Text without an offset is read in the session time zone (UTC).  Epoch digits,
    ``N/A``, ``null``, empty text and slash dates give NULL instead of an error.
    """
    with_seconds = F.regexp_replace(text, r"([T ]\d{2}:\d{2})(?=\s*($|[Z+-]))", "$1:00")
    return F.when(text.rlike(_ISO), F.try_to_timestamp(with_seconds))


def trade_date(text: Column) -> Column:
    """The calendar day of an ISO-8601 timestamp text; NULL when it does not parse."""
    return iso_timestamp(text).cast("date")


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (DECIMAL, microsecond precision) to TIMESTAMP.

    NULL when absent or when its absolute value reaches 10^12 (milliseconds).
    """
    ok = F.abs(seconds) < F.lit(MAX_EPOCH_SECONDS)
    micros = (seconds * F.lit(1_000_000)).cast("bigint")
    return F.when(ok, F.timestamp_micros(micros))


def timestamp_to_epoch_text(ts: Column) -> Column:
    """TIMESTAMP to epoch seconds as text, the fraction kept only when not whole."""
    seconds = (F.unix_micros(ts).cast("decimal(38,0)") / F.lit(1_000_000)).cast("decimal(38,6)")
    text = seconds.cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
