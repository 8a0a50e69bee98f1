"""Strict, type-aware access to untrusted JSON, built on ``from_json``.

Validating a payload requires distinguishing ``"12"`` from ``12`` and a null from a missing key, while
accepting the unquoted ``NaN`` and ``Infinity`` that producers write. A typed ``from_json`` loses both
distinctions, and the variant type rejects those numbers. Instead, every string value is prefixed with
a marker and the payload is parsed as a map of strings. Each map value is a *token*: marker-prefixed
text for a string, null for a null, and JSON text for anything else.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from wickflow.functions.numbers import any_of

_STRING_MARKER = "'"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Captures everything up to the next string that is not a key, then that string.
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|"{_STRING_BODY}"\s*+:)*+)"{{}}({_STRING_BODY})"'
_QUOTED_DECIMAL = (
    rf"\A{_STRING_MARKER}([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)\z"
)
# from_json adds quotes to unquoted non-finite numbers, but they lack the string marker.
_REQUOTED_NUMBER = r'(?<!\\)"(NaN|-?Infinity)"(?!:)'
# A typed parse is unreliable if a bracket could close the wrapper array or a non-finite number could be quoted.
_AMBIGUOUS_SUBSTRINGS = ("]", "NaN", "Infinity", "INF", "\\")
_FRACTION = r"\A-?\d++\.\d"


def _parse_strict(payload: Column, value_type: str, sentinel: str) -> Column:
    """Parse ``payload``, returning null unless it is exactly one valid value of ``value_type``.

    from_json ignores anything after the first value. Parsing ``[payload, sentinel]`` detects such
    trailing content, and a payload cannot forge the sentinel because the sentinel's string has no marker.
    """
    marked = F.regexp_replace(
        payload, _NEXT_STRING_VALUE.format(""), f'$1"{_STRING_MARKER}$2"'
    )
    pair = F.from_json(
        F.concat(F.lit("["), marked, F.lit(f",{sentinel}]")),
        f"array<{value_type}>",
        _STRICT_JSON_OPTIONS,
    )
    expected = F.from_json(F.lit(f"[{sentinel}]"), f"array<{value_type}>").cast(
        "string"
    )
    return _bind(
        pair,
        lambda items: F.when(
            F.slice(items, 2, 2).cast("string") == expected, F.get(items, 0)
        ),
    )


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)


def _to_member_arrays(mapping: Column) -> Column:
    """Convert a map to parallel key and token arrays, reversed so a duplicate key resolves to its last value."""

    def to_arrays(parsed: Column) -> Column:
        keys = F.reverse(F.map_keys(parsed))
        tokens = F.reverse(F.map_values(parsed))
        return F.when(
            parsed.isNotNull(), F.struct(keys.alias("keys"), tokens.alias("tokens"))
        )

    return _bind(mapping, to_arrays)


def parse_object(payload: Column) -> Column:
    """Parse a JSON object into its members; return null for any other payload."""
    return _to_member_arrays(
        _parse_strict(payload, "map<string,string>", '{"end":"end"}')
    )


def parse_array(payload: Column) -> Column:
    """Parse a JSON array into one token per element; return null for any other payload."""
    return _parse_strict(payload, "array<string>", '["end"]')


def is_valid(payload: Column) -> Column:
    """Check whether the payload is exactly one JSON value of any type."""
    items = parse_array(F.concat(F.lit("["), payload, F.lit("]")))
    return F.array_size(items).eqNullSafe(1)


def as_object(token: Column) -> Column:
    """Return the members of a nested object, or null for any other token."""
    return _to_member_arrays(
        F.when(token.startswith("{"), F.from_json(token, "map<string,string>"))
    )


def get_member(members: Column, key: str | Column) -> Column:
    """Return the token for a case-sensitive key, or null if the key is missing or its value is null."""
    return F.get(
        members["tokens"], (F.array_position(members["keys"], key) - 1).cast("int")
    )


def select_members(members: Column, keys: Mapping[str, str]) -> Column:
    """Select tokens into a struct, with ``keys`` mapping field names to JSON keys. Null input returns null.

    The struct's ``keys`` field lists all of the object's keys, to distinguish a missing key from a null value.
    """

    def select_tokens(parsed: Column) -> Column:
        tokens = (get_member(parsed, key).alias(name) for name, key in keys.items())
        return F.when(
            parsed.isNotNull(), F.struct(parsed["keys"].alias("keys"), *tokens)
        )

    return _bind(members, select_tokens)


def missing_keys(members: Column, keys: Iterable[str]) -> Column:
    """Return the case-sensitive ``keys`` missing from an object or a :func:`select_members` result."""
    return F.array_except(F.lit(list(keys)), members["keys"])


def json_type(token: Column) -> Column:
    """Return the token's JSON type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    return (
        F.when(token.isNull(), "null")
        .when(token.startswith(_STRING_MARKER), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_text(token: Column) -> Column:
    """Return the value of a string token, or null for any other token."""
    return F.when(token.startswith(_STRING_MARKER), F.substr(token, F.lit(2)))


def as_text_or_json(token: Column) -> Column:
    """Return the value of a string token, or the JSON text of any other non-null token."""
    with_unquoted_numbers = F.regexp_replace(token, _REQUOTED_NUMBER, "$1")
    unmarked = F.regexp_replace(
        with_unquoted_numbers, _NEXT_STRING_VALUE.format(_STRING_MARKER), '$1"$2"'
    )
    return F.coalesce(as_text(token), unmarked)


def as_boolean(token: Column) -> Column:
    """Parse an unquoted ``true`` or ``false``; return null for any other token."""
    return F.when(token == "true", True).when(token == "false", False)


def as_integer(token: Column, data_type: str = "long") -> Column:
    """Parse an unquoted number with no fraction or exponent that fits ``data_type``; otherwise return null."""
    return token.try_cast(data_type)


def as_number(token: Column) -> Column:
    """Parse an unquoted number, including ``NaN`` and ``Infinity``; return null for any other token."""
    return _strip_quotes(token).try_cast("double")


def as_loose_number(token: Column) -> Column:
    """Parse a number like :func:`as_number`, but also accept quoted decimals."""
    return _coerce_numeric_text(token).try_cast("double")


def as_loose_count(token: Column) -> Column:
    """Truncate a quoted or unquoted number to a long; return null if it does not fit in 64 bits."""
    number = as_loose_number(token)
    truncated = F.when(F.abs(number) < 2.0**63, number.try_cast("long"))
    return F.coalesce(_coerce_numeric_text(token).try_cast("long"), truncated)


def parse_record(payload: Column, schema: StructType) -> Column:
    """Parse a JSON object into flat typed fields; return null for any other payload.

    A value of the wrong type nulls only its own field. Most payloads are unambiguous and take the
    fast path through a typed ``from_json``; the rest fall back to slower token-based parsing.
    """

    def parse_field(token: Column, field: StructField) -> Column:
        type_name = field.dataType.simpleString()
        if type_name == "string":
            return F.coalesce(
                _original_number_text(token, payload, field.name),
                as_text_or_json(token),
            )
        return {"double": as_number, "boolean": as_boolean}.get(
            type_name, partial(as_integer, data_type=type_name)
        )(token)

    def build_record(tokens: Column) -> Column:
        values = (
            parse_field(tokens[field.name], field).alias(field.name) for field in schema
        )
        return F.when(tokens.isNotNull(), F.struct(*values))

    def reparse_if_ambiguous(parsed: Column) -> Column:
        record = F.get(parsed["records"], 0)
        string_values = (
            record[field.name]
            for field in schema
            if isinstance(field.dataType, StringType)
        )
        ambiguities = [
            *map(payload.contains, _AMBIGUOUS_SUBSTRINGS),
            *(text.rlike(_FRACTION).eqNullSafe(True) for text in string_values),
        ]
        is_unambiguous = (
            parsed["fault"].isNull()
            & (F.array_size(parsed["records"]) == 1)
            & ~any_of(ambiguities)
        )
        fallback = _bind(
            select_members(
                parse_object(payload), {name: name for name in schema.names}
            ),
            build_record,
        )
        return F.when(is_unambiguous, record).otherwise(fallback)

    wrapped = F.concat(F.lit('{"records":['), payload, F.lit("]}"))
    wrapper_schema = (
        StructType().add("records", ArrayType(schema)).add("fault", "string")
    )
    return _bind(
        F.from_json(
            wrapped,
            wrapper_schema,
            {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"},
        ),
        reparse_if_ambiguous,
    )


def _original_number_text(token: Column, payload: Column, key: str) -> Column:
    """Recover a number token's original text for ``key`` from the payload, since from_json reformats decimals."""
    literals = F.regexp_extract_all(
        payload, F.lit(rf'"\Q{key}\E"\s*+:\s*+(-?\d[\d.eE+-]*+)')
    )
    matching = F.filter(
        literals, lambda literal: literal.try_cast("double") == as_number(token)
    )
    return F.when(json_type(token) == "number", F.try_element_at(matching, F.lit(-1)))


def _strip_quotes(token: Column) -> Column:
    return F.replace(token, F.lit('"'))


def _coerce_numeric_text(token: Column) -> Column:
    unquoted = F.regexp_extract(token, _QUOTED_DECIMAL, 1)
    return F.when(token.startswith(_STRING_MARKER), unquoted).otherwise(
        _strip_quotes(token)
    )
