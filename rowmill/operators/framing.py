"""Split raw log lines into header fields and a payload."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.functions.sql import literal, quoted
from rowmill.plans.reuse import with_column_evaluated_once


@dataclass(frozen=True)
class LineFormat:
    """Log line format: header fields followed by a JSON payload, delimited by a literal separator.

    Trailing empty fields are ignored. A line is framed if exactly the header fields and the payload
    remain, so a line whose payload contains the separator is unframed.
    """

    # The defaults match the standard log format.
    separator: str = "|#$"
    header: tuple[str, ...] = ("serialNumber", "bizCode")

    def __post_init__(self) -> None:
        if not self.separator:
            raise ValueError("the separator must not be empty")

    @property
    def pattern(self) -> str:
        return re.escape(self.separator)

    def without_trailing_separators(self, line: Column) -> Column:
        return F.regexp_replace(line, rf"(?:{self.pattern})++\z", "")


DEFAULT_LINE_FORMAT = LineFormat()


def split_lines(
    lines_df: DataFrame, line_format: LineFormat = DEFAULT_LINE_FORMAT
) -> DataFrame:
    """Add the header fields and ``payload`` extracted from the ``line`` column.

    All rows are retained, with a NULL payload for unframed lines. Values are not trimmed.
    """
    separator = literal(line_format.separator)
    # Slicing bytes at the first separator is twice as fast as ``split``, which uses a regex.
    field_sql = f"substring_index(_rest, {separator}, 1)"
    offset_sql = f"octet_length({field_sql}) + octet_length({separator})"
    remainder_sql = f"string(substring(binary(_rest), {offset_sql} + 1))"
    df = lines_df.selectExpr("*", "line AS _rest")
    for name in map(quoted, line_format.header):
        df = df.selectExpr(
            "* EXCEPT (_rest)", f"{field_sql} AS {name}", f"{remainder_sql} AS _rest"
        )
    payload_sql = (
        f"CASE WHEN _rest = '' OR startswith(_rest, {separator}) THEN NULL "
        f"WHEN NOT contains(_rest, {separator}) THEN _rest "
        f"WHEN replace({remainder_sql}, {separator}) = '' THEN {field_sql} END"
    )
    return with_column_evaluated_once(df, "payload", payload_sql).drop("_rest")


def framed_lines(
    lines_df: DataFrame, line_format: LineFormat = DEFAULT_LINE_FORMAT
) -> DataFrame:
    """Return the framed lines with their extracted fields. The payload is not validated."""
    return split_lines(lines_df, line_format).filter("payload IS NOT NULL")


def get_rejected_lines(
    lines_df: DataFrame, line_format: LineFormat = DEFAULT_LINE_FORMAT
) -> DataFrame:
    """Return lines with the wrong number of fields, with trailing separators stripped."""
    unframed_df = (
        split_lines(lines_df, line_format)
        .filter("payload IS NULL")
        .select(lines_df.columns)
    )
    return unframed_df.withColumn(
        "line", line_format.without_trailing_separators(F.col("line"))
    )


def reframe_extra_fields(
    lines_df: DataFrame, line_format: LineFormat = DEFAULT_LINE_FORMAT
) -> DataFrame:
    """Return lines with too many fields, treating everything after the header as the payload."""
    header_count = len(line_format.header)
    trimmed = line_format.without_trailing_separators(F.col("line"))
    remainder = F.get(
        F.split(trimmed, line_format.pattern, header_count + 1), header_count
    )
    # The NULL check avoids running the regexes on framed lines, which are nearly all of the input.
    return (
        split_lines(lines_df, line_format)
        .withColumn("payload", F.when(F.col("payload").isNull(), remainder))
        .filter(F.col("payload").contains(line_format.separator))
    )
