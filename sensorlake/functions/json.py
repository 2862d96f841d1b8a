"""Column expressions for JSON message text.

Every record is parsed once into Spark's VARIANT type; fields are then read
from the binary variant without parsing the text again. Parsing stays inside
the JVM, so none of these expressions runs Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal, written with possessive quantifiers so that long
# strings (a destination can be kilobytes long) do not exhaust the regex stack.
STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'

# A decimal number; Spark's casts also take type suffixes, hexadecimal text, NaN and Infinity.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# A number outside strings, after everything since the last one.
BARE_NUMBER = r'\G((?:[^"\d-]++|' + STRING_LITERAL + r")*+)(-?\d[\d.eE+-]*+)"

# JSON's own white space: space, tab, line feed and carriage return.
JSON_SPACE = r"[ \t\n\r]"


def record_text(value: Column) -> Column:
    """The record value decoded as UTF-8 text; null stays null."""
    return value.cast("string")


def single_value_shape(text: Column) -> Column:
    """'object' or 'array' when ``text`` holds exactly one JSON object or array.

    ``try_parse_json`` accepts trailing content (``[..][..]`` parses as its
    first array), so the text is also wrapped as ``[text,0]`` and
    ``[text,0,0]`` and counted with ``json_array_length``: exactly one value
    gives 2 and 3. A second value or trailing junk gives another count or null,
    and a bracket of the text's own that closes the array early gives the same
    count twice. All steps are single streaming passes in the JVM.
    """
    def count(end: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(end)))

    first = F.regexp_extract(text, r"^" + JSON_SPACE + r"*([\[{])", 1)
    single = F.coalesce((count(",0]") == 2) & (count(",0,0]") == 3), F.lit(False))
    return F.when(single & (first == "{"), F.lit("object")).when(
        single & (first == "["), F.lit("array")
    )


def numbers_as_strings(text: Column) -> Column:
    """JSON text with every number in quotes, so that parsing keeps its digits as they were written."""
    return F.regexp_replace(text, BARE_NUMBER, '$1"$2"')


def parse_variant(text: Column) -> Column:
    """Parse JSON text into VARIANT; null for invalid text."""
    return F.try_parse_json(text)


def variant_elements(v: Column) -> Column:
    """The elements of a variant array, or null when it is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_variant_object(v: Column) -> Column:
    return F.startswith(F.schema_of_variant(v), F.lit("OBJECT"))


def field_text(v: Column, path: str) -> Column:
    """Text of a scalar field: strings unquoted, numbers and booleans as text.

    JSON null and a missing field give null.
    """
    return F.try_variant_get(v, path, "string")


def string_field(v: Column, path: str) -> Column:
    """Text of a field that was sent as a JSON string; null for any other value."""
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return F.when(kind == "STRING", field_text(v, path))


def reading(v: Column, path: str) -> Column:
    """A numeric reading: a JSON number, or text that reads as a number.

    Anything else (booleans, objects, text such as ``41.2N``) is null.
    """
    return numeric(field_text(v, path))


def numeric(text: Column) -> Column:
    """The number that the text writes in decimal notation, else null."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def reading_from_variant(v: Column) -> Column:
    """Like :func:`reading`, for a value that is already a variant leaf."""
    kind = F.schema_of_variant(v)
    is_number_or_text = (
        kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "STRING")
        | F.startswith(kind, F.lit("DECIMAL"))
    )
    return F.when(is_number_or_text, numeric(F.try_variant_get(v, "$", "string")))


def numeric_fields(v: Column) -> Column:
    """Map of every field of an object whose value is a number or numeric text.

    A missing or non-object value gives an empty map.
    """
    fields = F.coalesce(
        F.try_variant_get(v, "$", "map<string,variant>"),
        F.create_map().cast("map<string,variant>"),
    )
    numbers = F.transform_values(fields, lambda k, x: reading_from_variant(x))
    return F.map_filter(numbers, lambda k, x: x.isNotNull())
