"""Apply a Python function to parsed payloads in Arrow batches.

The parser accepts exactly the same payloads as Spark's lenient JSON parser, with no limit on
nesting depth or number length.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from json.scanner import py_make_scanner
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from rowmill.functions.sql import column

Document = dict[str, Any]

# Results can be much larger than their payloads, so yield them in small batches.
_PAYLOADS_PER_BATCH = 1000
# The C scanner recurses on the C stack, so only use it for payloads with fewer brackets than this.
_C_PARSER_MAX_BRACKETS = 900

_STRING_OR_WORD = re.compile(
    r'"((?:[^"\\]|\\.)*+)"?'
    r"|'((?:[^'\\]|\\.)*+)'?"
    r"""|([^ \t\r\n"':,\[\]{}]++)(?=[ \t\r\n]*+:)|[^ \t\r\n"':,\[\]{}]++"""
)
# Unquoted keys may contain these symbols and the Unicode categories allowed in Java identifiers.
_KEY_SYMBOLS = frozenset("@#*+-" + "".join(map(chr, range(0x7F, 0xA0))))
_KEY_CATEGORIES = ("L", "Nd", "Nl", "Mn", "Mc", "Pc", "Sc", "Cf")
_QUOTE_OR_ESCAPE = re.compile(r'"|\\.')
_QUOTE_REPLACEMENTS = {'"': '\\"', "\\'": "'"}
_LONE_SURROGATE = re.compile(
    r"\\\\|\\ud[89ab]..\\ud[c-f]..|(\\ud[89a-f][\da-f]{2})", re.IGNORECASE
)


class Number(str):
    """A JSON number stored as its original text."""


def map_documents(
    func: Callable[[Document], Any],
    result_type: str,
    header_columns: Sequence[str] = (),
    where: str = "true",
) -> Column:
    """Apply ``func`` to each parsed ``payload``. Returns NULL unless it is a single JSON object.

    ``header_columns`` are first merged into the root, overwriting keys with the same name. Rows
    that fail the SQL predicate ``where`` also return NULL, and their payloads never leave the JVM.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = _PayloadParser()

        def process_payload(payload: str | None, *header_values: str) -> Any:
            try:
                document = parser.parse(payload)
                return (
                    None
                    if document is None
                    else func(document | dict(zip(header_columns, header_values)))
                )
            except (MemoryError, ArithmeticError) as error:
                raise RuntimeError(
                    f"cannot expand the payload {payload[:200]}"
                ) from error

        for batch in batches:
            for start in range(0, len(batch), _PAYLOADS_PER_BATCH):
                columns = batch.slice(start, _PAYLOADS_PER_BATCH).flatten()
                yield pa.array(
                    [*map(process_payload, *(col.to_pylist() for col in columns))],
                    arrow_type,
                )

    inputs = {"payload": F.expr(f"IF({where}, payload, NULL)")} | {
        n: column(n) for n in header_columns
    }
    utf8_inputs = [F.make_valid_utf8(col).alias(name) for name, col in inputs.items()]
    return F.arrow_udf(apply, result_type)(F.struct(*utf8_inputs))


class _PayloadParser:
    def __init__(self) -> None:
        hooks = {"parse_int": Number, "parse_float": Number, "parse_constant": int}
        self._fast = json.JSONDecoder(**hooks)
        self._deep = json.JSONDecoder(**hooks)
        self._deep.scan_once = py_make_scanner(self._deep)

    def parse(self, payload: str | None) -> Document | None:
        """Parse a JSON object, or return None. Unpaired surrogates become ``?``, as in Spark."""
        if payload is None or not payload.lstrip().startswith("{"):
            return None
        if "\\u" in payload:
            payload = _LONE_SURROGATE.sub(
                lambda found: "?" if found[1] else found[0], payload
            )
        # Python frames are heap-allocated, so it is safe to raise the recursion limit as needed.
        bracket_count = payload.count("{") + payload.count("[")
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 1000 + 3 * bracket_count))
        decoder = self._fast if bracket_count < _C_PARSER_MAX_BRACKETS else self._deep
        try:
            try:
                return decoder.decode(payload)
            except ValueError:
                return decoder.decode(_STRING_OR_WORD.sub(_to_double_quoted, payload))
        except ValueError:
            return None


def _to_double_quoted(found: re.Match) -> str:
    if (
        found.lastindex is None
        or found[3]
        and not all(map(_is_key_character, found[3]))
    ):
        return found[0]
    body = _QUOTE_OR_ESCAPE.sub(
        lambda m: _QUOTE_REPLACEMENTS.get(m[0], m[0]), found[found.lastindex]
    )
    return f'"{body}"'


def _is_key_character(character: str) -> bool:
    in_category = unicodedata.category(character).startswith(_KEY_CATEGORIES)
    return character in _KEY_SYMBOLS or in_category and character <= "\uffff"
