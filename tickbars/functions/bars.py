"""Bar parsing: CSV bar lines and JSON bar records.

Both readers keep bad rows: a field that does not parse is NULL on its own and
the rest of the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.functions.timeparse import iso_timestamp

# CSV reader options: a header line, permissive parsing, text kept exactly.
CSV_OPTIONS = {"mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}

# Splits a CSV line on commas outside double quotes.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

PRICE_COLUMNS = ("open", "high", "low", "close")


def decimal_number(text: Column) -> Column:
    """Text of a decimal number as DOUBLE; NULL for any other text."""
    return F.when(text.rlike(r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"), text.try_cast("double"))


def parse_csv_line(line: Column) -> Column:
    """One CSV bar line to a struct under the fixed six-column schema.

    This is the same parser ``spark.read.csv`` applies to each line of a file:
    fields bind by position, surrounding quotes are removed, missing fields are
    NULL and extra fields are ignored.
    """
    return F.get(F.transform(F.array(F.from_csv(line, schemas.CSV_BAR, CSV_OPTIONS)), lambda r: F.struct(
        r["symbol"].alias("symbol"), r["timestamp"].alias("timestamp"),
        *[decimal_number(r[c]).alias(c) for c in PRICE_COLUMNS])), 0)


def field_count(line: Column) -> Column:
    """Number of CSV fields on a line (commas inside quotes do not split)."""
    return F.size(F.split(line, _FIELD_SPLIT))


def bars_from_lines(lines: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Bronze-shaped rows from a table of raw CSV lines (``source_file, line_no, line``).

    Line 1 of each file is its header and is skipped whatever it says; every
    other line gives one row, repeats included.
    """
    parsed = lines.where(F.col("line_no") > 1).withColumn("_r", parse_csv_line(F.col("line")))
    return parsed.select(*keep, *[F.col(f"_r.{c}").alias(c) for c in ("symbol", "timestamp")],
                         *[F.col(f"_r.{c}").alias(c) for c in PRICE_COLUMNS]) \
        .transform(with_event_timestamp)


def with_event_timestamp(df: DataFrame) -> DataFrame:
    """Parse ``timestamp`` text into ``event_timestamp`` (UTC) and drop the text."""
    return df.withColumn("event_timestamp", iso_timestamp(F.col("timestamp"))).drop("timestamp")


def is_blank(line: Column) -> Column:
    """Empty or white-space-only text, which JSON Lines readers skip."""
    return line.rlike(r"^\s*$")
