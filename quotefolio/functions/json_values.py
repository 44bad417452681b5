"""Strict JSON parsing, and helpers for schemaless JSON values stored as Spark VARIANTs.

Spark's parsers stop after the first value and ignore trailing content. To detect this, the input is
wrapped in an envelope ending in a sentinel, which is only found if the input is exactly one
complete value. The sentinel is random so that the input cannot spoof it.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    create_map,
    from_json,
    get,
    lit,
    schema_of_variant,
    substring,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

# JSON path of the input value within a parsed envelope.
VALUE_PATH = "$[0]"

_SENTINEL = f"seal_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_envelope(text: Column) -> Column:
    """Wrap ``text`` in an envelope and parse it as a VARIANT for ``is_single_json_value``."""
    return try_parse_json(concat(lit("["), text, lit(f',{{"{_SENTINEL}":true}}]')))


def is_single_json_value(envelope: Column) -> Column:
    """Return whether the input in a parsed envelope was exactly one complete JSON value."""
    return try_variant_get(envelope, f"$[1].{_SENTINEL}", "boolean").isNotNull()


def parse_json_strict(text: Column, sql_type: str) -> Column:
    """Parse ``text`` as a struct or array of structs; null on invalid JSON or schema mismatch."""
    is_array = sql_type.startswith("array<")
    sentinel_json = (
        f'[{{"{_SENTINEL}":true}}]' if is_array else f'{{"{_SENTINEL}":true}}'
    )
    type_with_sentinel = sql_type.replace("struct<", f"struct<{_SENTINEL}:boolean,", 1)
    envelope_json = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{sentinel_json}]}}"))

    def extract_value(envelope: Column) -> Column:
        value, trailer = (get(envelope[_SENTINEL], index) for index in (0, 1))
        has_sentinel = (get(trailer, 0) if is_array else trailer)[_SENTINEL]
        return when(envelope["misfit"].isNull() & has_sentinel, value)

    schema = f"{_SENTINEL} array<{type_with_sentinel}>, misfit string"
    return bind_once(
        from_json(envelope_json, schema, _STRICT_JSON_OPTIONS), extract_value
    )


def bind_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Apply ``function``, evaluating an expensive ``value`` once however often it is referenced."""
    return transform(array(value), function)[0]


def try_cast_variant(value: Column, sql_type: str) -> Column:
    """Cast a VARIANT to ``sql_type``; null on failure. Nested values cast to string remain JSON."""
    return try_variant_get(value, "$", sql_type)


def json_kind(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'array' or 'object'; null for a JSON null."""
    json_types = {
        "STR": "string",
        "DEC": "number",
        "BIG": "number",
        "DOU": "number",
        "BOO": "boolean",
        "ARR": "array",
        "OBJ": "object",
    }
    json_type_by_prefix = create_map(
        *[lit(item) for pair in json_types.items() for item in pair]
    )
    return try_element_at(
        json_type_by_prefix, substring(schema_of_variant(value), 1, 3)
    )
