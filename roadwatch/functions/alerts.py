"""Alert serialisation and notice rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.functions.readings import READING_FIELDS

# The ten alert fields in wire order: the reading, then the owner.
ALERT_FIELDS = READING_FIELDS + ["first_name", "last_name", "myphone"]

# Default notice text; the nine values fill it in this order: first name,
# last name, plate, city, state, speed, longitude, latitude, reading time.
NOTICE_TEMPLATE = ("Speeding notice for %s %s: vehicle %s was recorded in %s, %s "
                   "at speed %s near longitude %s, latitude %s at %s UTC.")

NOTICE_FIELDS = ["first_name", "last_name", "licensePlate", "city", "state",
                 "speed", "longitude", "latitude", "iottimestamp"]


def alert_json(fields: list[str] | None = None) -> Column:
    """Compact JSON of the alert fields in order; NULL fields are omitted."""
    names = fields or ALERT_FIELDS
    return F.to_json(F.struct(*[F.col(n) for n in names]))


def content_key(value: Column) -> Column:
    """Lowercase hex SHA-256 of the text's UTF-8 bytes: equal on replay."""
    return F.sha2(value, 256)


def notice_message(template: str = NOTICE_TEMPLATE) -> Column:
    """Render the notice; a NULL value prints as empty text, never 'null'."""
    args = [F.coalesce(F.col(n).cast("string"), F.lit("")) for n in NOTICE_FIELDS]
    return F.format_string(template, *args)
