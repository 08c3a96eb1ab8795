"""Spark SQL expressions for strict, lossless JSON parsing with `from_json`.

On its own, `from_json` ignores content after the first value, tolerates some syntax errors, loses
precision by parsing numbers as doubles, and coerces objects and arrays to strings. These helpers
work around those limitations. They take and return SQL expression strings, which are evaluated
entirely in the JVM.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Mapping

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    TimestampType,
)

from reviewdock.functions.sql_text import literal

# In addition to standard JSON, producers may use single quotes, unquoted keys, comments, and
# unescaped tabs or line breaks in strings.
_JSON_PARSER_OPTIONS = """map(
    'allowSingleQuotes', 'true',
    'allowUnquotedFieldNames', 'true',
    'allowComments', 'true',
    'allowUnquotedControlChars', 'true',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'broken')"""

# The key is random so that a payload cannot pass validation by forging the end of its envelope.
SENTINEL_KEY = f"k{secrets.token_hex(4)}"

# `_NEXT_NUMBER_TOKEN` resumes from the previous match and skips whole tokens, so digits inside a
# string, comment or unquoted key are never matched as a number.
_STRING_TOKEN = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'"""
_COMMENT_TOKEN = r"/\*.*?\*/|//[^\r\n]*+"
_WORD_TOKEN = r"""[^-0-9\s"'/:,\[\]{}][^\s"'/:,\[\]{}]*+"""
_NEXT_NUMBER_TOKEN = (
    rf"(?s)\G((?:{_STRING_TOKEN}|{_COMMENT_TOKEN}|{_WORD_TOKEN}|[\s:,\[\]{{}}])*+)"
    r"([-0-9][-+.\w]*+)"
)
_LEADING_COMMENTS = rf"(?s)\A(?:{_COMMENT_TOKEN}|[ \t\r\n])++(?=[\[{{])"
_QUOTE_BEFORE_BRACKET = r"""(["'])(?=[\[{]|\\u00[57][bB])"""

# Accepted formats for numeric and timestamp scalars.
_NUMBER_PATTERN = literal(
    r"\A\s*[-+]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][-+]?[0-9]++)?\s*\z"
)
_NUMBER_CHARS_PATTERN = literal(r"\A[-+.0-9eE]+\z")
_ISO_INSTANT_PATTERN = literal(
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[-+]\d\d:\d\d)\z"
)
_NON_LEAP_MONTH_DAY = (
    r"(?!02-29|02-3|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
)
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"


def extract_flat_values(text: str, fields: Mapping[str, DataType]) -> str:
    """Extract `fields` from a flat JSON object into a delimited string for `get_flat_value`.

    This is a fast path for typical messages and is much cheaper than `from_json`. The result is
    null unless the object is flat, its strings escape only slashes, and every value uses the
    plain format for its type.
    """
    ws, string = r"[ \t\r\n]*", r'"[^"\\]*"'
    names = [f'"{re.escape(key)}"' for key in fields]
    members = [
        f"{name}: ?{_safe_cast_pattern(dtype)}"
        for name, dtype in zip(names, fields.values())
    ]
    ignored_value = f"{string}|0|-?[1-9][0-9]{{0,17}}|null|true|false"
    members.append(f"(?!{'|'.join(names)}){string}: ?(?:{ignored_value})")
    pattern = rf"\A{ws}\{{(?:{ws}(?:{'|'.join(members)}){ws}(?:,(?!\z)|\}}{ws}\z))++\z"
    replacement = r"\\".join(f"${i + 1}" for i in range(len(fields)))
    # If this splits an escaped backslash, one backslash remains and the pattern rejects the input.
    unescaped = rf"replace({text}, '\\/', '/')"
    # Validate first: `regexp_replace` would repair invalid UTF-8, making it look like a match.
    valid_utf8 = f"try_validate_utf8({unescaped})"
    return f"nullif(regexp_replace({valid_utf8}, {literal(pattern)}, {literal(replacement)}), {unescaped})"


def get_flat_value(packed: str, fields: Mapping[str, DataType], key: str) -> str:
    """Return the typed value of `key` from `extract_flat_values` output, or null if missing."""
    position, token = list(fields).index(key), packed
    if position < len(fields) - 1:
        token = rf"substring_index({token}, '\\', {position + 1})"
    if position > 0:
        token = rf"substring_index({token}, '\\', -1)"
    return f"CAST(nullif({token}, '') AS {fields[key].simpleString()})"


def trim_json(text: str) -> str:
    """Strip surrounding whitespace and any comments before the opening bracket."""
    return (
        rf"regexp_replace(btrim({text}, ' \t\r\n'), {literal(_LEADING_COMMENTS)}, '')"
    )


def is_enclosed(text: str, brackets: str) -> str:
    """Check whether already trimmed `text` starts and ends with the given pair of brackets."""
    return (
        f"(startswith({text}, '{brackets[0]}') AND endswith({text}, '{brackets[1]}'))"
    )


def parse_with_envelope(values: str, value_type: str) -> str:
    """Parse comma-separated JSON `values` inside an envelope that ends with a sentinel object.

    The parser reaches the sentinel only after consuming all preceding text. The sentinel is on the
    same line, so a trailing `//` comments it out. A struct `value_type` must have a string field
    whose name is the value of `SENTINEL_KEY`.
    """
    envelope = (
        f"""concat('{{"{SENTINEL_KEY}":[', {values}, ',{{"{SENTINEL_KEY}":""}}]}}')"""
    )
    schema = literal(f"{SENTINEL_KEY} ARRAY<{value_type}>, broken STRING")
    return f"from_json({envelope}, {schema}, {_JSON_PARSER_OPTIONS})"


def extract_single_object(parsed: str) -> str:
    """Return the envelope's struct or map, or null unless it has exactly one well-formed value."""
    values = f"{parsed}.{SENTINEL_KEY}"
    has_sentinel = f"get({values}, 1)['{SENTINEL_KEY}'] IS NOT NULL"
    return f"IF({parsed}.broken IS NULL AND {has_sentinel}, get({values}, 0), NULL)"


def extract_string_values(parsed: str) -> str:
    """Return the values in a `parsed` envelope of strings, or null if any is malformed."""
    values = f"{parsed}.{SENTINEL_KEY}"
    has_sentinel = f"contains(try_element_at({values}, -1), '{SENTINEL_KEY}')"
    return f"IF({parsed}.broken IS NULL AND {has_sentinel}, slice({values}, 1, size({values}) - 1), NULL)"


def parse_as(text: str, data_type: str) -> str:
    """Parse text known to be well formed, using `from_json` with the shared parser options."""
    return f"from_json({text}, {literal(data_type)}, {_JSON_PARSER_OPTIONS})"


def quote_numbers(text: str) -> str:
    """Quote every number in the JSON text so that parsing preserves it exactly as written."""
    return f"""regexp_replace({text}, {literal(_NEXT_NUMBER_TOKEN)}, '$1"$2"')"""


def mask_bracket_strings(text: str) -> str:
    """Prepend `_` to strings starting with a bracket to tell them apart from objects and arrays."""
    return f"regexp_replace({text}, {literal(_QUOTE_BEFORE_BRACKET)}, '$1_')"


def needs_reparse(value: str, data_type: DataType) -> str:
    """Check whether `value`, parsed as a string, could be a rounded number, object or array."""
    if isinstance(data_type, StringType):
        first_char_codes = ", ".join(str(ord(char)) for char in '"-0123456789[{')
        return f"ascii({value}) IN ({first_char_codes})"
    if isinstance(data_type, IntegralType):
        return f"contains({value}, '.')"
    return "false"


def resolve_scalar(value: str, reparsed_value: str) -> str:
    """Return the scalar as originally written, or null for an object or array.

    `reparsed_value` is the same value parsed after applying `quote_numbers` and
    `mask_bracket_strings`, or null if no reparse was needed.
    """
    return f"""CASE
        WHEN left({reparsed_value}, 1) IN ('{{', '[') THEN NULL
        WHEN {reparsed_value} RLIKE {_NUMBER_CHARS_PATTERN} THEN {reparsed_value}
        ELSE {value} END"""


def cast_lossless(scalar: str, data_type: DataType) -> str:
    """Cast a scalar string to `data_type`, returning null if the cast is invalid or lossy."""
    if isinstance(data_type, StringType):
        return scalar
    if isinstance(data_type, IntegralType):
        return f"try_cast({_parse_whole_number(scalar)} AS {data_type.simpleString()})"
    if isinstance(data_type, DoubleType):
        return (
            f"IF({scalar} RLIKE {_NUMBER_PATTERN}, try_cast({scalar} AS DOUBLE), NULL)"
        )
    if isinstance(data_type, BooleanType):
        return f"CASE {scalar} WHEN 'true' THEN true WHEN 'false' THEN false END"
    if isinstance(data_type, TimestampType):
        return f"IF({scalar} RLIKE {_ISO_INSTANT_PATTERN}, try_cast({scalar} AS TIMESTAMP), NULL)"
    raise ValueError(f"a record field cannot have the type {data_type.simpleString()}")


def _safe_cast_pattern(data_type: DataType) -> str:
    """Return a regex with one capture group for values that can be safely cast to `data_type`."""
    if isinstance(data_type, StringType):
        return r'"([^"\\]+)"'
    if isinstance(data_type, (IntegerType, LongType)):
        return "(0|-?[1-9][0-9]{0,8})"
    if isinstance(data_type, TimestampType):
        return rf'"(\d{{4}}-{_NON_LEAP_MONTH_DAY}T{_TIME_OF_DAY}Z)"'
    return "((?!))"


def _parse_whole_number(scalar: str) -> str:
    """Parse a whole number such as `7`, `7.0` or `0.7e1` as a BIGINT.

    A number is whole if rounding preserves its significant digits. The magnitude is checked first
    because the cost of rounding grows with the exponent.
    """
    rounded = f"try_cast({scalar} AS DECIMAL(38, 0))"
    digits = _significant_digits(scalar)
    return f"""CASE
        WHEN {scalar} RLIKE r'\\A-?[0-9]{{1,18}}\\z' THEN CAST({scalar} AS BIGINT)
        WHEN NOT {scalar} RLIKE {_NUMBER_PATTERN} THEN NULL
        WHEN {digits} = '' THEN 0
        WHEN abs(try_cast({scalar} AS DOUBLE)) NOT BETWEEN 0.5 AND 1e19 THEN NULL
        WHEN {digits} = {_significant_digits(f"string({rounded})")}
            THEN try_cast({rounded} AS BIGINT) END"""


def _significant_digits(number: str) -> str:
    return f"btrim(regexp_replace({number}, '[eE].*|[^0-9]', ''), '0')"
