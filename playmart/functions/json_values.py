"""Strict parsing of JSON values into column types.

Spark's built-in JSON readers silently lose data: they stop after the first of two objects on a
line, truncate ``1.7`` to ``1`` and copy a nested object into a string column. These expressions
return null instead, so that a loader can distinguish an invalid value from a missing one.

Each function takes and returns Spark SQL strings. A table needs around a hundred of these
expressions, and a string takes one JVM call whereas ``Column`` objects take one per operator.
"""

from __future__ import annotations

from collections.abc import Mapping

# Patterns for any JSON number, and for an integer written without an exponent.
_NUMBER_PATTERN = r"r'\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z'"
_PLAIN_INTEGER_PATTERN = r"r'\A-?(?:0|[1-9][0-9]*)(?:\.0+)?\z'"

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', '__error__')"""


def quote_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_wrapped_json(
    raw_json: str, field_types: Mapping[str, str] | None = None
) -> str:
    """Parse JSON wrapped in a two-element array; use ``unwrap_json_object`` to extract it.

    The second element is a sentinel holding the input's hash. It is parsed in second position
    only if the input was exactly one JSON value.

    Args:
        field_types: The SQL type of each field to keep, producing a struct with a trailing
            sentinel field. By default all fields are kept, as a map of variants.
    """
    if field_types is None:
        element_type = "map<string, variant>"
    else:
        field_defs = (
            f"`{name.replace('`', '``')}` {sql_type}"
            for name, sql_type in field_types.items()
        )
        element_type = f"struct<{', '.join(field_defs)}, __end__ variant>"
    wrapped = f"""concat('{{"__pair__":[', {raw_json}, ',{{"__end__":', xxhash64({raw_json}), '}}]}}')"""
    schema = quote_literal(f"__pair__ array<{element_type}>, __error__ string")
    return f"from_json({wrapped}, {schema}, {_STRICT_JSON_OPTIONS})"


def unwrap_json_object(raw_json: str, wrapped: str) -> str:
    """Unwrap a ``parse_wrapped_json`` result; null unless ``raw_json`` is exactly one object."""
    sentinel = f"try_cast(get({wrapped}.__pair__, 1)['__end__'] AS bigint)"
    is_valid = f"{wrapped}.__error__ IS NULL AND {sentinel} = xxhash64({raw_json})"
    return f"IF({is_valid}, {wrapped}.__pair__[0], NULL)"


def json_type_name(variant: str) -> str:
    """Return the JSON type name of a variant."""
    return f"""CASE substring_index(coalesce(schema_of_variant({variant}), 'VOID'), '<', 1)
        WHEN 'STRING' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'VOID' THEN 'null'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        ELSE 'number' END"""


def as_text(text: str, raw_json: str, path: str) -> str:
    """Return ``text``, the value at ``path`` in ``raw_json``, or null for an object or array.

    The check requires a second parse only when the text starts with a brace or bracket.
    """
    maybe_nested = f"(startswith({text}, '{{') OR startswith({text}, '['))"
    value = f"try_variant_get(try_parse_json(IF({maybe_nested}, {raw_json}, NULL)), {quote_literal(path)})"
    return f"IF({maybe_nested} AND NOT schema_of_variant({value}) <=> 'STRING', NULL, {text})"


def as_boolean(json_text: str) -> str:
    """Parse JSON ``true`` or ``false``; null for anything else, including the string "true"."""
    return f"CASE {json_text} WHEN 'true' THEN true WHEN 'false' THEN false END"


def as_number(text: str, sql_type: str) -> str:
    """Cast the JSON number in ``text`` to ``sql_type``; null on invalid input or overflow.

    Floating-point types take the nearest value and decimals round half away from zero. Integer
    types accept ``12.0`` and ``1e3`` but reject fractional values.
    """
    if sql_type in ("float", "double"):
        value = f"try_cast({text} AS {sql_type})"
        return f"IF({text} RLIKE {_NUMBER_PATTERN} AND abs({value}) < double('inf'), {value}, NULL)"
    if sql_type.startswith("decimal"):
        return f"IF({text} RLIKE {_NUMBER_PATTERN}, {_safe_cast_decimal(text, sql_type)}, NULL)"
    if sql_type in ("int", "bigint"):
        plain_cast = f"try_cast(substring_index({text}, '.', 1) AS {sql_type})"
        exponent_cast = f"""IF(
            t RLIKE {_NUMBER_PATTERN} AND t RLIKE '[eE]' AND try_cast(t AS double) % 1 = 0,
            try_cast({_safe_cast_decimal("t", "decimal(38,0)")} AS {sql_type}), NULL)"""
        # Wrap the rare exponent case in a lambda to keep it out of the generated method for the
        # whole record, which would otherwise grow too large for the JVM to compile.
        fallback = f"transform(array({text}), t -> {exponent_cast})[0]"
        return f"IF({text} RLIKE {_PLAIN_INTEGER_PATTERN}, {plain_cast}, {fallback})"
    raise ValueError(f"cannot load JSON into a column of type {sql_type}")


def _safe_cast_decimal(text: str, sql_type: str) -> str:
    """Cast to decimal without expanding an exponent like ``1e-999999999`` digit by digit."""
    return f"try_cast(IF(try_cast({text} AS double) = 0, '0', {text}) AS {sql_type})"
