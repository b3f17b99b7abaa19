"""Extract typed values from untrusted JSON. These expressions never raise on malformed input.

``with_parsed_json`` parses each object once into a string map, which distinguishes a missing key from a
null and ``5`` from ``5.0``. The other functions read that map. Only checking whether a value was quoted
requires a second, slower parse, so that check is evaluated last.
"""

from __future__ import annotations

import operator
import secrets
import sys
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    map_contains_key,
    map_entries,
    map_keys,
    octet_length,
    schema_of_variant,
    struct,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

DOCUMENT_COLUMNS = _FIELDS, _SOURCE = "_fields", "_source"

_OBJECT_TYPE = "map<string,string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = secrets.token_hex(8)

_INTEGER_PATTERN = r"\A-?\d+\z"
_DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?\z"
_EXPONENT_PATTERN = r"\A-?\d+(\.\d+)?[eE][+-]?\d+\z"


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once.

    The optimiser inlines a projected expression into every filter that references it, which would reparse a
    message for each predicate. Generator output is not inlined.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return (
        df.withColumn("_values", values)
        .select("*", inline(array("_values")))
        .drop("_values")
    )


def with_parsed_json(df: DataFrame, json_column: str) -> DataFrame:
    """Parse the JSON object in ``json_column`` into ``DOCUMENT_COLUMNS``, replacing them if they already exist."""
    # Fast path: if the first closing brace ends the text there is no trailing content, so most rows skip the sentinel check.
    is_flat = octet_length(substring_index(json_column, "}", 1)) + 1 == octet_length(
        json_column
    )
    fields = when(
        is_flat, from_json(json_column, _OBJECT_TYPE, _STRICT_JSON_OPTIONS)
    ).otherwise(_parse_strict(json_column, _OBJECT_TYPE))
    return with_columns_evaluated_once(
        df.drop(*DOCUMENT_COLUMNS), **{_FIELDS: fields}
    ).withColumn(_SOURCE, col(json_column))


def is_json(json_column: str) -> Column:
    """Check whether the text is exactly one complete JSON value of any type. Never returns null."""
    return _parse_strict(json_column, "variant").isNotNull()


def parse_json_array(json_column: str) -> Column:
    """Return the elements of a JSON array as text for ``with_parsed_json``, or null if the input is not an array."""
    return zip_with(
        _parse_strict(json_column, "array<string>"),
        from_json(json_column, "array<variant>", _STRICT_JSON_OPTIONS),
        lambda element_text, variant: when(~_is_json_string(variant), element_text),
    )


def is_object() -> Column:
    """Check whether the parsed document is a JSON object. Never returns null."""
    return col(_FIELDS).isNotNull()


def has_keys(keys: Iterable[str]) -> Column:
    """Check whether all ``keys`` are present, regardless of their values."""
    return reduce(operator.and_, (map_contains_key(_FIELDS, key) for key in keys))


def string_valued_keys() -> Column:
    """Return the keys whose values are JSON strings."""
    variant_map = from_json(_SOURCE, "map<string,variant>", _STRICT_JSON_OPTIONS)
    return F.filter(
        map_entries(variant_map), lambda entry: _is_json_string(entry["value"])
    )["key"]


def text(key: str) -> Column:
    """Return a string value unquoted, or any other value as JSON text. Null values and missing keys return null."""
    return col(_FIELDS)[key]


def get_non_string_value(key: str) -> Column:
    """Return the JSON text of a non-string value, such as ``true`` or a nested object; otherwise return null."""
    return when(
        ~_is_json_string(
            try_variant_get(try_parse_json(_SOURCE), f"$.{key}", "variant")
        ),
        text(key),
    )


def number(key: str) -> Column:
    """Parse a finite JSON number or a quoted plain decimal as a double; otherwise return null."""
    raw_value = text(key)
    value = raw_value.try_cast("double")
    return when(
        F.abs(value) <= sys.float_info.max,
        when(raw_value.rlike(_DECIMAL_PATTERN), value).when(
            raw_value.rlike(_EXPONENT_PATTERN), get_non_string_value(key).cast("double")
        ),
    )


def integer(key: str) -> Column:
    """Parse a quoted or unquoted 64-bit integer with no fraction or exponent; otherwise return null."""
    return when(text(key).rlike(_INTEGER_PATTERN), text(key).try_cast("bigint"))


def read_or_default(
    key: str, reader: Callable[[str], Column], default: Column
) -> Column:
    """Return ``reader(key)``, or ``default`` if the key is missing. An explicit null counts as present."""
    return when(has_keys([key]), reader(key)).otherwise(default)


def _parse_strict(json_column: str, data_type: str) -> Column:
    """Parse the text as exactly one value of ``data_type``; otherwise return null.

    Spark's parser ignores trailing content after the first value. To detect it, append a random sentinel key
    that the input cannot forge, and accept the result only if the sentinel directly follows a single value.
    """
    wrapped_json = concat(
        lit('{"value":'), col(json_column), lit(f',"{_SENTINEL}":null}}')
    )
    parsed = array(
        from_json(wrapped_json, f"map<string,{data_type}>", _STRICT_JSON_OPTIONS)
    )
    return get(
        F.filter(
            parsed, lambda entries: map_keys(entries) == lit(["value", _SENTINEL])
        ),
        0,
    )["value"]


def _is_json_string(value: Column) -> Column:
    return schema_of_variant(value).eqNullSafe("STRING")
