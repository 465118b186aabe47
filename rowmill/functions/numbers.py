"""SQL helpers for preserving the original text of JSON numbers.

VARIANT stores numbers with more than 38 digits or an exponent as doubles, and drops trailing
fractional zeros and the sign of zero. ``protect_numbers`` converts only those numbers to
sentinel-prefixed strings before parsing, and ``restore_numbers`` reverses the conversion.
"""

from __future__ import annotations

from rowmill.functions.sql import literal

# Casts ignore leading control characters, so a protected number can still be cast to a number.
_SENTINEL = "\x01\x02\x01"
# The JSON-escaped sentinel, for use in a regex pattern or replacement.
_ESCAPED_SENTINEL = r"\\u0001\\u0002\\u0001"

_QUOTED = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
_LOSSY_LOOKAHEAD = r"(?=-0(?!\.)|-?(?:[\d.]{39}|[\d.]++[eE]|\d++\.\d*0(?!\d)|0\.0{6}))"
_LOSSY_NUMBER = rf"{_LOSSY_LOOKAHEAD}{_NUMBER}(?=\s*+[,\]}}])"
_OTHER_TOKEN = rf"""{_QUOTED}|[\s:,\[\]{{}}]++|(?!{_LOSSY_NUMBER})[^\s:,\[\]{{}}"']++"""
_UP_TO_LOSSY_NUMBER = rf"\G((?:{_OTHER_TOKEN})*+)({_NUMBER})"


def protect_numbers(json_text: str) -> str:
    """Build SQL that converts numbers VARIANT cannot round-trip to sentinel-prefixed strings."""
    replacement = literal(f'$1"{_ESCAPED_SENTINEL}$2"')
    return f"regexp_replace({json_text}, {literal(_UP_TO_LOSSY_NUMBER)}, {replacement})"


def restore_numbers(text: str) -> str:
    """Build SQL that restores protected numbers in a decoded scalar or JSON text."""
    pattern = literal(rf'\A{_SENTINEL}([-+.\w]++)\z|"{_ESCAPED_SENTINEL}([-+.\w]++)"')
    return f"regexp_replace({text}, {pattern}, {literal('$1$2')})"


def is_protected(text: str) -> str:
    return f"startswith({text}, {literal(_SENTINEL)})"


def is_json_number(text: str) -> str:
    pattern = literal(rf"\A{_NUMBER}\z")
    return f"({text} RLIKE {pattern})"
