"""Reading the fields of one JSON object as the text that they were written as."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field that receives the text of a payload that is not one JSON object.
CORRUPT_FIELD = "_corrupt"

# A JSON string, taken whole, however long and however many escapes it has.
JSON_STRING = r'"[^"\\]*+(?:\\(?s:.)[^"\\]*+)*+"'
# A value whose text a parser would change or keep though it is no text: a number with a
# fraction or exponent, minus zero, true, false, an object or an array.
DELICATE_VALUE = r'"\s*+:\s*+(?:-?[0-9]++[.eE]|-0|[tf{\[])'
JSON_NUMBER = r"(?<![0-9A-Za-z.+-])-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?![0-9A-Za-z.+-])"


def bound(value: Column, body) -> Column:
    """``body`` of a value that is worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _elements(text: Column, fields: list[str], kind: str) -> Column:
    """The elements of ``text`` as the inside of an array, or null where that is no JSON.

    Inside an array in an object, anything before or behind the payload's own object
    breaks the syntax or counts as another element.
    """
    schema = f"r array<struct<{', '.join(f'`{name}`: {kind}' for name in fields)}>>, z int"
    wrapped = F.concat(F.lit('{"r":['), text, F.lit('],"z":1}'))
    return bound(F.from_json(wrapped, schema), lambda p: F.when(p["z"] == 1, p["r"]))


def _quoted_numbers(text: Column) -> Column:
    """The JSON text with quotes around every number outside its strings."""
    parts = F.regexp_extract_all(text, F.lit(f'{JSON_STRING}|[^"]++|"'), F.lit(0))
    return F.array_join(F.transform(parts, lambda part: F.when(part.startswith('"'), part).otherwise(
        F.regexp_replace(part, JSON_NUMBER, '"$0"'))), "")


def parse_object(text: Column, fields: list[str]) -> Column:
    """A struct of the ``fields`` of a JSON object, all as text.

    Strings are given as they are and numbers as they were written; true, false, null,
    objects and arrays give null.  Keys are case-sensitive, the last of equal ones counts,
    and others are ignored.  Where the text is not exactly one object, all fields are null
    and ``_corrupt`` has the text.  Only payloads with a delicate value take the longer way
    of telling the types apart; every payload is parsed once.
    """
    def only_strings(element: Column) -> Column:
        return F.when(element.isNotNull(), F.struct(*[
            F.when(F.schema_of_variant(element[name]) == "STRING", element[name].cast("string")).alias(name)
            for name in fields]))

    found = F.when(text.rlike(DELICATE_VALUE), F.transform(
        _elements(_quoted_numbers(text), fields, "variant"), only_strings)).otherwise(
        _elements(text, fields, "string"))
    nothing = F.lit(None).cast("string")

    def one_object(elements: Column) -> Column:
        first = F.get(elements, F.lit(0))
        return F.when((F.size(elements) == 1) & first.isNotNull(), F.struct(
            *[first[name].alias(name) for name in fields], nothing.alias(CORRUPT_FIELD))).otherwise(
            F.struct(*[nothing.alias(name) for name in fields], text.alias(CORRUPT_FIELD)))

    return F.when(text.isNotNull(), bound(found, one_object))


def key_types(text: Column) -> Column:
    """The keys of a JSON object with the JSON type of each value, sorted by key.

    An array of (key, value_type), or null where the text is not exactly one object.  Only the
    object's own keys count, and the last of equal ones.  Every string gets a mark in front
    before the text is parsed, which tells "81" from 81 afterwards.
    """
    marked = F.regexp_replace(text, f'"({JSON_STRING[1:-1]})"', '"s$1"')
    wrapped = F.concat(F.lit('{"r":['), marked, F.lit('],"z":1}'))
    parsed = F.from_json(wrapped, "r array<map<string,string>>, z int",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})

    def value_type(value: Column) -> Column:
        return (F.when(value.isNull(), "null").when(value.startswith("s"), "string")
                .when(value.startswith("{"), "object").when(value.startswith("["), "array")
                .when(value.isin("true", "false"), "boolean").otherwise("number"))

    def last_of_equal_keys(entries: Column) -> Column:
        placed = F.array_sort(F.transform(entries, lambda e, i: F.struct(
            F.substring(e["key"], 2, 2_147_483_647).alias("key"), (-i).alias("place"),
            value_type(e["value"]).alias("value_type"))))
        return bound(placed, lambda p: F.transform(
            F.filter(p, lambda e, i: (i == 0) | (F.get(p, i - 1)["key"] != e["key"])),
            lambda e: F.struct(e["key"].alias("key"), e["value_type"].alias("value_type"))))

    return bound(parsed, lambda p: F.when(
        (p["z"] == 1) & (F.size(p["r"]) == 1), last_of_equal_keys(F.map_entries(F.get(p["r"], F.lit(0))))))
