"""Helpers for generating Spark SQL expression strings from a schema.

A wide log needs thousands of small expressions. SQL strings send them to the JVM in a single call.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

# Unicode reserves this noncharacter for internal use, so it should never appear in log text.
# It prefixes internal names and values that must not collide with real data.
SENTINEL = "\ufdd0"

# Also escape the dollar sign, or Spark would substitute ``${...}`` in keys from the data.
_UNSAFE_IN_LITERAL = re.compile(r"['\\$\x00-\x1f]")


def quoted(name: str) -> str:
    """Quote an identifier so that dots, spaces and reserved words are safe."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quoted(name))


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return (
        "'"
        + _UNSAFE_IN_LITERAL.sub(lambda match: f"\\u{ord(match[0]):04x}", text)
        + "'"
    )


def to_ddl(data_type: DataType) -> str:
    """Convert a data type to a DDL string with quoted field names."""
    if isinstance(data_type, StructType):
        return f"struct<{','.join(f'{quoted(f.name)}:{to_ddl(f.dataType)}' for f in data_type)} >"
    if isinstance(data_type, ArrayType):
        return f"array<{to_ddl(data_type.elementType)}>"
    return data_type.simpleString()


def bind(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return "(" + (" OR ".join(conditions) or "false") + ")"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return "(" + (" AND ".join(conditions) or "true") + ")"


def named_struct(fields: Iterable[tuple[str, str]]) -> str:
    """Build a struct expression from (name, value) pairs."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {sql}" for name, sql in fields)
        + ")"
    )
