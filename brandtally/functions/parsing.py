"""Strict parsers for platform strings. Invalid input returns null instead of raising an error.

Values are passed as strings, and a string is numeric only in plain decimal notation. JSON numbers
keep their original digits. Only those in scientific notation are expanded, so that they remain
numeric while the JSON string "1.5E7" remains non-numeric.
"""

from __future__ import annotations

import json
import math
import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from brandtally.runtime import bind_once

_DECIMAL_PATTERN = r"\A[+-]?(\d++(\.\d*+)?|\.\d++)\z"
_INTEGER_PATTERN = r"\A[+-]?(\d++(\.0*+)?|\.0++)\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"

_JSON_NUMBER_PATTERN = r"\A(-?)(0|[1-9]\d*+)(?:\.(\d++))?(?:[eE]([+-]?\d++))?\z"
# Splits JSON text into candidate numbers and the segments between them. A number in key position
# includes its trailing colon.
_JSON_SEGMENT_PATTERN = (
    r"""(?s)[-\d][-+.\deE]*+(?:\s*+:)?|(?:[^-\d"]++|"(?:[^"\\]++|\\.)*+"?)++"""
)
# Spark's JSON reader parses fractional numbers as doubles. Matches numbers that round-trip exactly.
_LOSSLESS_NUMBER_PATTERN = r"0|-?[1-9]\d*+|-?(?!0\.000)\d{1,7}\.(?:0|\d{0,7}[1-9])"
_LOSSY_NUMBER_PATTERN = (
    rf"[:,\[]\s*+(?=[-\d])(?!(?:{_LOSSLESS_NUMBER_PATTERN})\s*+[,\]}}])"
)
# Beyond this exponent a double underflows to zero or overflows to infinity.
_MAX_DECIMAL_SHIFT = 1_000

_SENTINEL = f"m{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def to_number(text: Column) -> Column:
    """Parse decimal text as a finite double. Unlike a cast, reject "NaN", "1e5", "1d" and " 1"."""
    number = text.try_cast("double")
    is_finite = (octet_length(text) < 309) | (F.abs(number) < math.inf)
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite, number)


def to_count(text: Column) -> Column:
    """Parse an integer as an exact bigint: "31.0" is 31, and a nonzero fraction gives null."""
    return when(
        text.rlike(_INTEGER_PATTERN), text.try_cast("decimal(19,0)").try_cast("bigint")
    )


def to_day(text: Column) -> Column:
    """Parse a valid YYYY-MM-DD string as a date."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def to_decimal_string(number: Column) -> Column:
    """Format a number so that `to_number` can parse it. A cast may use scientific notation."""
    return bind_once(number.cast("string"), _expand_scientific_notation)


def parse_json(
    text: Column,
    schema: str,
    required_fields: Sequence[str] = (),
    exact_numbers: bool = True,
) -> Column:
    """Parse `text` as JSON using the DDL `schema`, whose leaf types are strings.

    Return null unless the text is exactly one matching JSON value with all `required_fields`.
    Callers that read no numbers can disable `exact_numbers` to skip scanning for them.
    """

    def parse(json_text: Column) -> Column:
        return _parse_json_strict(json_text, schema, required_fields)

    if not exact_numbers:
        return parse(text)
    if isinstance(DataType.fromDDL(schema), MapType):
        return parse_json_map_lossless(text, parse)
    return parse(_quote_lossy_numbers(text, _expand_scientific_notation))


def parse_json_map_lossless(
    text: Column, parse: Callable[[Column], Column], verbatim_keys: Sequence[str] = ()
) -> Column:
    """Parse a JSON object into a string map using `parse`, preserving the digits of every number.

    Nested objects and arrays remain JSON with their numbers verbatim. Numbers under
    `verbatim_keys` are also kept verbatim, even in scientific notation.
    """

    def restore_numbers(key: Column, value: Column) -> Column:
        number = replace(value, lit(_SENTINEL))
        return (
            when(~value.contains(_SENTINEL), value)
            .when(
                ~value.startswith(_SENTINEL),
                regexp_replace(value, f'"{_SENTINEL}(.*?)"', "$1"),
            )
            .when(key.isin(list(verbatim_keys)), number)
            .otherwise(bind_once(number, _expand_scientific_notation))
        )

    tagged_json = _quote_lossy_numbers(
        text, lambda number: concat(lit(_SENTINEL), number)
    )
    return transform_values(parse(tagged_json), restore_numbers)


def _quote_lossy_numbers(
    text: Column, format_number: Callable[[Column], Column]
) -> Column:
    """Quote the numbers in JSON text whose digits would change during parsing."""

    def quote_if_lossy(segment: Column) -> Column:
        is_lossy = segment.rlike(_JSON_NUMBER_PATTERN) & ~segment.rlike(
            rf"\A(?:{_LOSSLESS_NUMBER_PATTERN})\z"
        )
        quoted = concat(lit('"'), format_number(segment), lit('"'))
        return when(is_lossy, quoted).otherwise(segment)

    segments = transform(
        regexp_extract_all(text, lit(_JSON_SEGMENT_PATTERN), 0), quote_if_lossy
    )
    return when(text.rlike(_LOSSY_NUMBER_PATTERN), array_join(segments, "")).otherwise(
        text
    )


def _parse_json_strict(
    text: Column, schema: str, required_fields: Sequence[str]
) -> Column:
    """Parse exactly one JSON value, returning null if it is malformed or lacks a required field.

    `from_json` returns partial results and ignores trailing content. To detect this, the text is
    parsed as the first element of an array whose second element must be an unguessable sentinel.
    """
    sentinel_value, path = _build_sentinel_value(DataType.fromDDL(schema))
    prefix = f'{{"{_SENTINEL}":['
    suffix = f",{json.dumps(sentinel_value)}]}}"
    wrapped = concat(lit(prefix), text, lit(suffix))
    parsed = from_json(
        wrapped, f"{_SENTINEL} array<{schema}>, corrupt string", _STRICT_JSON_OPTIONS
    )

    def extract_valid_value(result: Column) -> Column:
        value = get(result[_SENTINEL], 0)
        sentinel = get(result[_SENTINEL], 1)
        for step in path:
            sentinel = get(sentinel, 0) if step == 0 else sentinel[step]
        is_valid = result["corrupt"].isNull() & (sentinel == _SENTINEL)
        for name in required_fields:
            is_valid &= value[name].isNotNull()
        return when(is_valid, value)

    return bind_once(parsed, extract_valid_value)


def _build_sentinel_value(data_type: DataType) -> tuple[object, list]:
    """Return a value of `data_type` with the sentinel in its first leaf, and that leaf's path."""
    if isinstance(data_type, ArrayType):
        inner, path = _build_sentinel_value(data_type.elementType)
        return [inner], [0, *path]
    if isinstance(data_type, MapType):
        data_type = StructType().add("key", data_type.valueType)
    if isinstance(data_type, StructType):
        inner, path = _build_sentinel_value(data_type[0].dataType)
        return {data_type[0].name: inner}, [data_type[0].name, *path]
    return _SENTINEL, []


def _expand_scientific_notation(number: Column) -> Column:
    """Expand scientific notation, e.g. "-1.25E3" to "-1250". Other text is unchanged."""
    groups = (
        regexp_extract(number, _JSON_NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    sign, integer, fraction, exponent = groups
    limit = lit(_MAX_DECIMAL_SHIFT)
    shift = least(greatest(exponent.try_cast("double"), -limit), limit).cast("int")
    digits = concat(
        repeat(lit("0"), -shift), integer, fraction, repeat(lit("0"), shift)
    )
    shifted = overlay(
        digits, lit("."), length(integer) + greatest(shift, lit(0)) + 1, 0
    )
    normalized = concat(sign, regexp_replace(shifted, r"\A0+(?=\d)|\.?0*+\z", ""))
    return when(number.contains("E") | number.contains("e"), normalized).otherwise(
        number
    )
