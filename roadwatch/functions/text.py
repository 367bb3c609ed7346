"""Byte and text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower and upper case ASCII letters, used to upper-case ASCII only.
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def utf8_text(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing every invalid sequence with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def ascii_upper(text: Column) -> Column:
    """Upper-case ASCII letters only, leaving every other character alone."""
    return F.translate(text, ASCII_LOWER, ASCII_UPPER)


# Characters with the Unicode White_Space property, as a regex class.
WHITE_SPACE_CLASS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def blank_to_null(text: Column) -> Column:
    """Empty text becomes NULL."""
    return F.when(text != "", text)
