"""Fallback parser for the rare payloads that Spark's JSON parser cannot validate.

Spark's parser rejects valid JSON that exceeds its depth and length limits, rejects duplicate keys
in nested values, and rounds numbers with an exponent. This parser has none of those limitations.
"""

import json
import re
from datetime import date
from decimal import Decimal

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

# Matches one RFC 8259 token, skipping leading whitespace.
_TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*+ ( [][{}:,] | true | false | null
    | " (?: [^"\\\x00-\x1f]++ | \\["\\/bfnrt] | \\u[0-9a-fA-F]{4} )*+ "
    | -? (?: 0 | [1-9][0-9]*+ ) (?: \.[0-9]++ )? (?: [eE][+-]?[0-9]++ )? )""",
    re.VERBOSE,
)
_NAME, _SCALAR = "name", "scalar"
_VALUE_START_TOKENS = (_SCALAR, "[", "{")


def parse_top_level_members(payload: str) -> dict[str, str] | None:
    """Map each top-level key to the first token of its value.

    Return None unless the payload is exactly one valid JSON object with unique top-level keys.
    """
    members = {}
    bracket_stack = []
    expected = ("{",)
    position = 0
    key = ""
    while match := _TOKEN_PATTERN.match(payload, position):
        token, position = match[1], match.end()
        kind = token if token[0] in "[]{}:," else _SCALAR
        if token[0] == '"' and _NAME in expected:
            kind = _NAME
        if kind not in expected:
            return None
        if (
            len(bracket_stack) == 1
            and kind == _NAME
            and (key := json.loads(token)) in members
        ):
            return None
        if len(bracket_stack) == 1 and kind in _VALUE_START_TOKENS:
            members[key] = token

        if kind in ("{", "["):
            bracket_stack.append("}" if kind == "{" else "]")
            expected = (_NAME, "}") if kind == "{" else (*_VALUE_START_TOKENS, "]")
        elif kind == _NAME:
            expected = (":",)
        elif kind in (":", ","):
            expected = (
                (_NAME,)
                if kind == "," and bracket_stack[-1] == "}"
                else _VALUE_START_TOKENS
            )
        else:
            if kind != _SCALAR:
                bracket_stack.pop()
            expected = (",", bracket_stack[-1]) if bracket_stack else ()
    return None if expected or payload[position:].strip(" \t\r\n") else members


def decode(token: str, data_type: DataType) -> object:
    """Decode a token as ``data_type``. Return None if its JSON type or value is incompatible."""
    is_number = token[0] in "-0123456789"
    text = (
        json.loads(token).encode(errors="replace").decode() if token[0] == '"' else None
    )
    match data_type:
        case StringType():
            return text
        case DateType():
            return _parse_iso_date(text or "")
        case DoubleType():
            return float(token) if is_number else None
        case IntegerType() | LongType():
            bits = 32 if data_type == IntegerType() else 64
            return _parse_integer(token, bits) if is_number else None
    raise ValueError(f"no JSON decoding for {data_type.simpleString()}")


def _parse_iso_date(text: str) -> date | None:
    try:
        parsed_date = date.fromisoformat(text)
    except ValueError:
        return None
    return parsed_date if parsed_date.isoformat() == text else None


def _parse_integer(token: str, bits: int) -> int | None:
    if not token.lower().partition("e")[0].strip("-0."):
        return 0
    # Check the approximate range as a float first, since exponents can exceed Decimal's limits.
    if not 0.5 < abs(float(token)) < 2**bits:
        return None
    value = Decimal(token)
    return (
        int(value)
        if value == int(value) and -(2**bits) <= 2 * int(value) < 2**bits
        else None
    )
