"""Parse integers and comma-separated tokens from string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The token delimiter, and the placeholder token for null values.
TOKEN_SEPARATOR = ","
NULL_TOKEN = "null"

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_strict_int(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer. Returns NULL if invalid.

    Stricter than a cast, which would also accept surrounding spaces.
    """
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def wrap_to_int32(total: Column) -> Column:
    """Wrap a 64-bit total to emulate 32-bit overflow: 2147483648 becomes -2147483648."""
    return F.shiftright(F.shiftleft(total.cast("bigint"), 32), 32).cast("int")


def tokens(text: Column) -> Column:
    """Split on commas and drop empty tokens, keeping whitespace and duplicates. Never NULL."""
    return F.array_remove(
        F.split(F.coalesce(text, F.lit(NULL_TOKEN)), TOKEN_SEPARATOR), ""
    )
