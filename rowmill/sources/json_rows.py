"""Read and write schemaless rows as JSON Lines, each in an envelope that identifies its source.

Example line: ``{"line_id":7,"row_keys":["a"],"row":{"a":1}}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Quotes inside row_keys are escaped, so the first match always marks the end of the metadata.
_ROW_JSON_MARKER = '],"row":{'


def write_json_rows(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with ``df``, which needs ``line_id``, ``row_json`` and ``row_keys``."""
    template = '{"line_id":%d,"row_keys":%s,"row":%s}'
    lines = df.select(
        F.format_string(template, "line_id", F.to_json("row_keys"), "row_json")
    )
    lines.write.mode("overwrite").text(folder)


def read_json_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows in a folder, extracting ``row_json`` as text to preserve numeric precision."""
    marker_pos = f"instr(value, '{_ROW_JSON_MARKER}')"
    row_start = f"{marker_pos} + {len(_ROW_JSON_MARKER) - 1}"
    return (
        spark.read.text(folder)
        .selectExpr(
            f"from_json(left(value, {marker_pos}) || '}}', 'line_id bigint, row_keys array<string>') AS e",
            f"substr(value, {row_start}, length(value) - ({row_start})) AS row_json",
        )
        .select("e.line_id", "row_json", "e.row_keys")
    )
