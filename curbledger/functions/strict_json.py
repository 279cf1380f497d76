"""Strict JSON parsing that accepts exactly one well-formed value of the expected type.

``from_json`` stops after the first value, so it accepts ``{"a": 1} junk`` as a record. The input
is therefore parsed as the first element of an array that ends with a random marker: extra or
missing content either invalidates the array or shifts the marker. The array is wrapped in an
envelope object because Spark only reports skipped syntax errors for objects.

``from_json`` also parses unquoted numbers as doubles and reformats them. To preserve their
original text, numbers are tagged and quoted before parsing, then restored afterwards.
"""

import json
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

_CORRUPT_RECORD_COLUMN = "envelope_fault"
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": "100000",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_END_MARKER = uuid.uuid4().hex

_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_STARTING_WITH_BRACE = r'"(?:\{|\\u007[bB])'
_STRING_TAG = "s"

_LOSSY_NUMBER_PATTERN = r'(?:"\s*+:|[\[,])\s*+(?:-0|-?\d++[.eE])'
# Only well-formed numbers in value position are quoted, so malformed JSON never becomes valid.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)
_NUMBER_TAG = uuid.uuid4().hex


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct of strings; return null for any other input.

    Keys are case-sensitive, and the last occurrence of a duplicate key is used. Non-string values
    are returned as compact JSON, with numbers in their original format.
    """
    first_field = schema.names[0]

    def parse(source: Column) -> Column:
        return _parse_strict(
            source,
            schema,
            {first_field: _END_MARKER},
            lambda marker: marker[first_field],
        )

    def unquote_fields(record: Column) -> Column:
        fields = (_unquote_numbers(record[name]).alias(name) for name in schema.names)
        return when(record.isNotNull(), struct(*fields))

    return _parse_preserving_numbers(text, parse, unquote_fields)


def object_keys(text: Column) -> Column:
    """Return the distinct top-level keys of a JSON object, or null for any other input."""
    return array_distinct(map_keys(_parse_members(text)))


def object_members(text: Column) -> Column:
    """Return one member per top-level key of a JSON object, or null for any other input.

    Inspect a member with :func:`member_name` and :func:`member_type`.
    """
    return _let(map_entries(_parse_members(_tag_strings(text))), _deduplicate_members)


def member_name(member: Column) -> Column:
    return substr(member["key"], lit(len(_STRING_TAG) + 1))


def member_type(member: Column) -> Column:
    """Return the JSON type of a member's value."""
    value = member["value"]
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def array_length(text: Column) -> Column:
    """Return the length of a JSON array, or null for any other input."""
    return array_size(_parse_elements(text))


def array_objects(text: Column) -> Column:
    """Parse a JSON array, returning objects as JSON strings and all other elements as null."""
    elements = _parse_preserving_numbers(
        text, _parse_elements, partial(transform, f=_unquote_numbers)
    )

    def keep_if_object(element: Column, type_probe: Column) -> Column:
        return when(type_probe.startswith("{"), element)

    # Once decoded, the string "{}" looks like an object. Only inputs with such strings need a
    # second parse.
    return when(
        text.rlike(_STRING_STARTING_WITH_BRACE),
        zip_with(elements, _parse_elements(_tag_strings(text)), keep_if_object),
    ).otherwise(transform(elements, lambda element: keep_if_object(element, element)))


def _parse_strict(
    text: Column,
    data_type: DataType,
    marker: object,
    extract_marker: Callable[[Column], Column],
) -> Column:
    def unwrap_envelope(envelope: Column) -> Column:
        items = envelope["envelope_items"]
        is_intact = (size(items) == 2) & (extract_marker(get(items, 1)) == _END_MARKER)
        return when(
            envelope[_CORRUPT_RECORD_COLUMN].isNull() & is_intact, get(items, 0)
        )

    wrapped = concat(lit('{"envelope_items":['), text, lit(f",{json.dumps(marker)}]}}"))
    schema = (
        StructType()
        .add("envelope_items", ArrayType(data_type))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    return _let(from_json(wrapped, schema, _PARSER_OPTIONS), unwrap_envelope)


def _parse_members(text: Column) -> Column:
    data_type = MapType(StringType(), StringType())
    return _parse_strict(
        text, data_type, {"end": _END_MARKER}, lambda marker: marker["end"]
    )


def _parse_elements(text: Column) -> Column:
    data_type = ArrayType(StringType())
    return _parse_strict(text, data_type, [_END_MARKER], lambda marker: get(marker, 0))


def _tag_strings(text: Column) -> Column:
    """Prefix every string with a tag so ``"1"`` and ``1`` remain distinct after parsing."""
    return regexp_replace(text, _STRING_LITERAL, f'"{_STRING_TAG}$1')


def _parse_preserving_numbers(
    text: Column, parse: Callable[[Column], Column], unquote: Callable[[Column], Column]
) -> Column:
    """Apply ``parse`` to ``text``, quoting numbers only if parsing could reformat them."""

    def parse_with_quoting(needs_quoting: Column) -> Column:
        quoted = regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_TAG}$2"')
        source = when(needs_quoting, quoted).otherwise(text)
        return _let(
            parse(source),
            lambda value: when(needs_quoting, unquote(value)).otherwise(value),
        )

    return _let(text.rlike(_LOSSY_NUMBER_PATTERN), parse_with_quoting)


def _unquote_numbers(value: Column) -> Column:
    unquoted = regexp_replace(value, f'"?{_NUMBER_TAG}([^"]++)"?', "$1")
    return when(value.contains(_NUMBER_TAG), unquoted).otherwise(value)


def _deduplicate_members(members: Column) -> Column:
    keys, count = members["key"], size(members)
    last_occurrences = F.filter(
        members,
        lambda member, i: array_position(reverse(keys), member["key"]) == count - i,
    )
    return when(size(array_distinct(keys)) == count, members).otherwise(
        last_occurrences
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly."""
    return get(transform(array(value), body), 0)
