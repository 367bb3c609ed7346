"""Expressions over one entry of an alert or change envelope.

They take the entry struct as a Column, so they work both on exploded rows
and inside higher-order functions over the whole ``Records`` array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.functions.alerts import ALERT_FIELDS
from roadwatch.functions.jsontext import bound, parse_object
from roadwatch.functions.readings import TEXT_FIELDS, parsed_is_object
from roadwatch.functions.text import utf8_text

# Strict standard-alphabet base64 with correct padding.
BASE64_PATTERN = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"

# Decimal integer text.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Fields an alert must carry; only the phone may be missing.
REQUIRED_ALERT_FIELDS = [n for n in ALERT_FIELDS if n != "myphone"]


def integer_value(text: Column) -> Column:
    """INT of integer text; NULL for anything else, including overflow."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def alert_data(entry: Column) -> Column:
    return entry.getField("kinesis").getField("data")


def base64_text(data: Column) -> Column:
    """Entry data without line breaks."""
    return F.regexp_replace(data, r"[\r\n]", "")


def alert_text(data: Column) -> Column:
    """The decoded alert JSON text, or NULL when the data is not base64."""
    clean = base64_text(data)
    return F.when(clean.rlike(BASE64_PATTERN), utf8_text(F.unbase64(clean)))


def decode_entry(entry: Column) -> Column:
    """Decode an alert entry once: eventID, raw data, base64 validity and the
    parsed alert (with ``_corrupt`` set when the text is not one object)."""
    data = alert_data(entry)
    clean = base64_text(data)
    return F.struct(entry.getField("eventID").alias("eventID"), data.alias("data"),
                    clean.rlike(BASE64_PATTERN).alias("b64"),
                    bound(alert_text(data), lambda text: parse_object(text, ALERT_FIELDS)).alias("alert"))


def decoded_reason(decoded: Column) -> Column:
    """Why a decoded entry cannot be used, or NULL when it is a full alert."""
    alert = decoded.getField("alert")
    missing = integer_value(alert.getField("speed")).isNull()
    for name in REQUIRED_ALERT_FIELDS:
        missing = missing | alert.getField(name).isNull()
    return (F.when(decoded.getField("data").isNull(), F.lit("missing_data"))
            .when(~decoded.getField("b64"), F.lit("bad_base64"))
            .when(~parsed_is_object(alert), F.lit("malformed_json"))
            .when(missing, F.lit("incomplete")))


def decoded_fields(decoded: Column) -> list[Column]:
    """The ten alert columns of a decoded entry, speed as INT."""
    alert = decoded.getField("alert")
    cols = []
    for name in ALERT_FIELDS:
        value = alert.getField(name)
        cols.append((integer_value(value) if name == "speed" else value).alias(name))
    return cols


def image_text(image: Column, name: str) -> Column:
    """The S value of an attribute of a tagged image, NULL if not S-tagged."""
    return image.getItem(name).getField("S")


def image_integer(image: Column, name: str) -> Column:
    """The integer N value of an attribute, NULL if absent or not an integer."""
    return integer_value(image.getItem(name).getField("N"))


def image_missing(image: Column) -> Column:
    """Sorted, comma-joined names of required attributes that fail."""
    checks = [(name, image_text(image, name).isNull()) for name in TEXT_FIELDS]
    checks.append(("speed", image_integer(image, "speed").isNull()))
    names = [F.when(cond, F.lit(name)) for name, cond in sorted(checks)]
    return F.concat_ws(",", *names)


def image_complete(image: Column) -> Column:
    """True when every required attribute carries a usable value."""
    cond = image_integer(image, "speed").isNotNull()
    for name in TEXT_FIELDS:
        cond = cond & image_text(image, name).isNotNull()
    return cond
