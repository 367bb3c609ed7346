"""Splitting one CSV text line into fields, JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The six positional fields of a camera CSV line.
DEVICE_FIELDS = ["licensePlate", "longitude", "latitude", "city", "state", "speed"]

DEVICE_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in DEVICE_FIELDS])

# Keep white space, double quotes quote, a doubled quote escapes a quote.
CSV_LINE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# A quoted part; a doubled quote reads as the end of one part and the start of the next.
_QUOTED = r'"[^"]*"'


def drop_trailing_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def csv_fields(line: Column, schema: T.StructType = DEVICE_SCHEMA) -> Column:
    """Parse a CSV line into a struct; fields past the schema are ignored."""
    ddl = ", ".join(f"`{f.name}` STRING" for f in schema.fields)
    return F.from_csv(line, F.lit(ddl), CSV_LINE_OPTIONS)


def csv_field_count(line: Column) -> Column:
    """Number of fields in a CSV line: separators outside quotes, plus one."""
    unquoted = F.regexp_replace(line, _QUOTED, "")
    return F.size(F.split(unquoted, ",", -1))
