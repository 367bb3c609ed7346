"""Expressions that turn a raw stream payload into reading fields.

A payload is UTF-8 JSON holding one object with the seven reading fields,
all meant as strings.  Parsing is permissive: keys are matched case
sensitively, extra keys are ignored, a bare number is read as the text it was
written as, other values that are no strings are NULL, and anything but one
object leaves every field NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.functions.jsontext import CORRUPT_FIELD, parse_object
from roadwatch.functions.text import utf8_text

# The seven wire fields of a reading, in wire order.
READING_FIELDS = ["iottimestamp", "licensePlate", "longitude", "latitude",
                  "city", "state", "speed"]
TEXT_FIELDS = READING_FIELDS[:-1]

# Speed text: an optionally signed integer part, an optional fraction that is
# truncated away, and surrounding white space.
SPEED_PATTERN = r"^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$"

# Event time text: 'yyyy-MM-dd HH:mm:ss' with an optional 1 to 6 digit fraction.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

SPEED_LIMIT = 75


def payload_text(payload: Column) -> Column:
    """The payload bytes as text."""
    return utf8_text(payload)


def parse_reading(text: Column) -> Column:
    """Parse payload text into a struct of the seven text fields.

    The struct also carries ``_corrupt``, set to the text when it is not exactly
    one JSON object.
    """
    return parse_object(text, READING_FIELDS)


def parsed_is_object(parsed: Column) -> Column:
    """True when a parsed payload was one JSON object."""
    return F.coalesce(parsed.isNotNull() & parsed.getField(CORRUPT_FIELD).isNull(), F.lit(False))


def speed_value(speed_text: Column) -> Column:
    """Integer speed from its text, truncating a fraction; NULL if unusable."""
    digits = F.regexp_extract(speed_text, SPEED_PATTERN, 1)
    return F.when(speed_text.rlike(SPEED_PATTERN), digits.try_cast("int"))


def event_time(iottimestamp: Column) -> Column:
    """The UTC instant of reading time text, or NULL when it is not a time.

    The text carries no zone; it is read as UTC whatever the session zone is.
    """
    return F.when(iottimestamp.rlike(EVENT_TIME_PATTERN),
                  F.concat(iottimestamp, F.lit("Z")).try_cast("timestamp"))


def event_day(iottimestamp: Column) -> Column:
    """The UTC date of a valid reading time text."""
    return F.when(event_time(iottimestamp).isNotNull(),
                  F.substring(iottimestamp, 1, 10).try_cast("date"))


def reading_columns(parsed: Column) -> list[Column]:
    """The seven reading columns from a parsed struct, speed as INT."""
    cols = [parsed.getField(name).alias(name) for name in TEXT_FIELDS]
    cols.append(speed_value(parsed.getField("speed")).alias("speed"))
    return cols
