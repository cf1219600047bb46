"""Strict validation of JSON Lines input.

Spark stops parsing a line after its first value, so ``{...} junk`` and two concatenated records
are both accepted as one valid record. These expressions parse the line as the first element of an
array, followed by a sentinel. The line contains exactly one value if the sentinel is the second
element. Each process generates a random sentinel so that input data cannot spoof it.
"""

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F

END_SENTINEL = f"end_{token_hex(8)}"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG = "s"


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def wrap_with_sentinel(line: Column) -> Column:
    """Return a JSON array string containing the line followed by the sentinel."""
    return F.concat(F.lit("["), line, F.lit(f',{{"{END_SENTINEL}":true}}]'))


def is_one_marked_object(values: Column) -> Column:
    """Return whether parsed ``wrap_with_sentinel`` output is one object plus the sentinel."""
    return (
        (F.size(values) == 2)
        & F.get(values, 0).isNotNull()
        & F.get(values, 1).getField(END_SENTINEL).isNotNull()
    )


def is_json_object(line: Column) -> Column:
    """Return whether the line is exactly one valid JSON object."""
    values = F.from_json(
        wrap_with_sentinel(line), f"array<struct<{END_SENTINEL}: string>>", STRICT_JSON
    )
    return F.coalesce(F.exists(F.array(values), is_one_marked_object), F.lit(False))


def parse_tagged_values(line: Column) -> Column:
    """Parse the line and sentinel into an array of maps from tagged names to tagged values.

    ``"42"`` and ``42`` are indistinguishable when parsed as strings, so every JSON string is first
    prefixed with a letter that no other JSON value starts with. Use ``untag_field_name`` and
    ``json_type`` to decode the map entries.
    """
    tagged_line = F.regexp_replace(line, _JSON_STRING, f'"{_STRING_TAG}$1"')
    return F.from_json(
        wrap_with_sentinel(tagged_line), "array<map<string, string>>", STRICT_JSON
    )


def untag_field_name(tagged_name: Column) -> Column:
    """Strip the string tag to recover the original field name."""
    return F.substr(tagged_name, F.lit(len(_STRING_TAG) + 1))


def json_type(tagged_value: Column) -> Column:
    """Return the value's JSON type. A number with no fraction or exponent is an ``integer``."""
    return (
        F.when(tagged_value.isNull(), "null")
        .when(tagged_value.startswith(_STRING_TAG), "string")
        .when(tagged_value.startswith("["), "array")
        .when(tagged_value.startswith("{"), "object")
        .when(tagged_value.isin("true", "false"), "boolean")
        .when(tagged_value.rlike(r"\A-?[0-9]+\z"), "integer")
        .otherwise("float")
    )
