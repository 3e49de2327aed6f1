"""Parse untrusted JSON payloads from venues. Malformed input yields null instead of an error.

Values stay variants until they are extracted, because their JSON type is significant: ``true``
differs from ``"true"``, and a null field differs from a missing one.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from carrylens.functions.numbers import finite_or_null

VARIANT_MAP_SCHEMA = "map<string,variant>"

# Randomly generated per process, so it cannot collide with payload content.
_END_SENTINEL = uuid4().hex

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def build_object_schema(**field_types: str) -> str:
    """Build a DDL struct schema that selects only the given fields, matched case-sensitively."""
    return (
        "struct<"
        + ",".join(f"`{name}`:{dtype}" for name, dtype in field_types.items())
        + ">"
    )


def parse_json_object(text: Column | str, schema: str = VARIANT_MAP_SCHEMA) -> Column:
    """Parse text into a map or struct with the given schema; null if it is not a JSON object.

    Spark stops parsing after the first complete value and ignores trailing garbage. To detect it,
    the text is wrapped in an array with a sentinel and accepted only if the sentinel is the
    second element.
    """

    def extract_if_valid(wrapped: Column) -> Column:
        has_sentinel = try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL
        return when(has_sentinel, try_variant_get(wrapped, "$[0]", schema))

    parsed = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    # Bind the result to a lambda argument so the text is parsed once despite being used twice.
    return transform(array(parsed), extract_if_valid)[0]


def as_object(value: Column, schema: str) -> Column:
    """Cast a variant to a map or struct with the given schema; null if it is not a JSON object."""
    return try_variant_get(value, "$", schema)


def as_string(value: Column) -> Column:
    """Cast a variant to a string; null if it is not a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def parse_number(text: Column) -> Column:
    """Parse a field's text as a finite double, whether or not it was quoted; null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def is_true(value: Column) -> Column:
    """Check whether a variant is JSON ``true``; null if the field is missing."""
    return to_json(value) == "true"
