"""Parsing payloads. A record is a framed line whose payload is exactly one JSON object.

Single quotes and unquoted keys are accepted, and of a repeated key the last counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowmill.functions.documents import allow_duplicate_keys
from rowmill.functions.sql import column
from rowmill.operators.framing import (
    DEFAULT_LINE_FORMAT,
    LineFormat,
    framed_lines,
    split_lines,
)
from rowmill.plans.layout import Layout
from rowmill.plans.reading import read_payload
from rowmill.plans.reuse import with_column_evaluated_once
from rowmill.plans.types import to_struct_type

UNFRAMED = "unframed"
MALFORMED = "malformed"
RECORD = "record"


def with_parsed_payload(rows: DataFrame, sql: str) -> DataFrame:
    """Add ``doc``, which this SQL parses from the column ``payload``, once per row."""
    allow_duplicate_keys(rows.sparkSession)
    return with_column_evaluated_once(rows, "doc", sql)


def parse_fields(framed: DataFrame, schema: StructType | str) -> DataFrame:
    """Add the flag ``parsed`` and a column for each root key in ``schema``. Others are skipped.

    A value of another type reads as its JSON text where the schema has a string, else as NULL.
    """
    fields = to_struct_type(schema)
    parsed = with_parsed_payload(framed, read_payload(Layout.of(fields)).sql)
    values = [F.col("doc")[name].alias(name) for name in fields.names]
    return parsed.select("*", F.col("doc").isNotNull().alias("parsed"), *values).drop(
        "doc"
    )


def read_records(
    lines: DataFrame,
    schema: StructType | str,
    line_format: LineFormat = DEFAULT_LINE_FORMAT,
) -> DataFrame:
    """The lines that are records, with their header fields, ``payload`` and these root keys.

    The header fields replace root keys of the same name.
    """
    keys = StructType(
        [key for key in to_struct_type(schema) if key.name not in line_format.header]
    )
    return (
        parse_fields(framed_lines(lines, line_format), keys)
        .filter("parsed")
        .drop("parsed")
    )


def classify_lines(
    lines: DataFrame, line_format: LineFormat = DEFAULT_LINE_FORMAT
) -> DataFrame:
    """Every line with its fields and its ``line_class``: unframed, malformed or record."""
    parsed = parse_fields(split_lines(lines, line_format), StructType())
    not_a_record = F.when(F.col("payload").isNull(), UNFRAMED).otherwise(MALFORMED)
    line_class = F.when(F.col("parsed"), RECORD).otherwise(not_a_record)
    return parsed.withColumn("line_class", line_class).drop("parsed")


def only_records(parsed: DataFrame) -> DataFrame:
    """The parsed lines that are records."""
    return parsed.filter("doc IS NOT NULL")


def records_or_fail(parsed: DataFrame) -> DataFrame:
    """Like ``only_records``, but the first malformed payload fails the job that meets it."""
    refusal = "boolean(raise_error('malformed payload: ' || payload))"
    return parsed.filter(
        f"CASE WHEN doc IS NOT NULL THEN true WHEN payload IS NOT NULL THEN {refusal} END"
    )


def record_digest(line_format: LineFormat = DEFAULT_LINE_FORMAT) -> Column:
    """``digest``: the SHA-256 of a line's fields, which is equal exactly for resent copies.

    Copies are found by shuffling these 32 bytes instead of whole payloads.
    """
    fields = F.concat_ws(
        line_format.separator, *map(column, line_format.header), "payload"
    )
    return F.unhex(F.sha2(fields, 256)).alias("digest")


def deduplicate_records(records: DataFrame, *fields: Column | str) -> DataFrame:
    """These fields, once for each set of resent copies."""
    return records.select(record_digest(), *fields).distinct().drop("digest")
