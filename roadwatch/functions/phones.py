"""Phone number normalisation into SMS endpoints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A North American number with an optional country prefix (1, +1 or 001),
# optional separators and parentheses, and an optional extension.
PHONE_PATTERN = (r"^(?:\+?1|001)?[-. ]?\(?([0-9]{3})\)?[-. ]?([0-9]{3})[-. ]?"
                 r"([0-9]{4})(?:x[0-9]+)?$")


def phone_endpoint(phone: Column) -> Column:
    """'+1' and the ten digits of a valid phone, else NULL."""
    digits = F.concat(F.lit("+1"),
                      F.regexp_extract(phone, PHONE_PATTERN, 1),
                      F.regexp_extract(phone, PHONE_PATTERN, 2),
                      F.regexp_extract(phone, PHONE_PATTERN, 3))
    return F.when(phone.rlike(PHONE_PATTERN), digits)


def phone_status(endpoint: Column) -> Column:
    """'ready' when there is an endpoint to send to, else 'invalid_phone'."""
    return F.when(endpoint.isNotNull(), F.lit("ready")).otherwise(F.lit("invalid_phone"))
