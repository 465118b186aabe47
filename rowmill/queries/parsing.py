"""Queries that parse raw lines into fields, documents and rows without writing a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowmill.jobs.quarantine import recover_rejects
from rowmill.operators.documents import (
    explode_branches_to_json,
    to_prefixed_json,
    rows_as_json,
)
from rowmill.operators.flatten import (
    TOLERANT,
    expand_records,
    flatten_lines,
    parse_by_plan,
)
from rowmill.operators.framing import framed_lines
from rowmill.operators.paths import flatten_to_cells
from rowmill.operators.records import parse_fields
from rowmill.operators.shapes import explode_by_shape
from rowmill.plans.columns import RowPlan
from rowmill.plans.inference import infer_layout_for_keys
from rowmill.plans.layout import Layout
from rowmill.queries.payloads import ACTION_SCHEMA
from rowmill.session import new_scratch_path
from rowmill.sources.json_rows import read_json_rows, write_json_rows
from rowmill.sources.tables import read_log

OFFER_HINTS = """
    offers array<struct<id: bigint, fee: bigint>>,
    bundles array<struct<name: string, offers: array<struct<id: string, fee: double>>>>
"""

ODD_KEY_SCHEMA = """
    `from` string, `geo.zone` string,
    ext struct<`nick name`: string, `select`: string, `区域`: string, ``: struct<hint: string>>
"""

ODD_KEY_FIELDS = """
    line_id, `from` AS origin, geo_zone, `ext_ext_nick name` AS nick_name,
    ext_ext_select AS selected, `ext_ext_区域` AS area, ext_ext__hint AS hint
"""

FRAMED_LINES_SQL = r"""
    SELECT line_id, fields[1] AS serialNumber, fields[2] AS bizCode, fields[3] AS payload
    FROM (
        SELECT line_id, string_split(regexp_replace(line, '(\|#\$)+$', ''), '|#$') AS fields
        FROM action_log
    )
    WHERE len(fields) = 3
"""


def frame_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split action lines into fields, keeping only lines with exactly three."""
    framed_df = framed_lines(read_log(spark, sf_dir, "action_log"))
    return framed_df.select("line_id", "serialNumber", "bizCode", "payload")


def reject_line_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return action lines with too many fields, flagging those recovered as valid records."""
    lines_df = read_log(spark, sf_dir, "action_log")
    recovery_df = recover_rejects(
        lines_df, new_scratch_path(spark, "recovery"), "userId string"
    )
    return recovery_df.select(
        "line_id", "serialNumber", "bizCode", "payload", "recovered", "userId"
    )


def lenient_payload_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract typed root fields from framed order lines, with NULLs for unparseable payloads."""
    schema = (
        "orderNo string, status string, ts bigint, note string, "
        "client struct<geo: struct<region: string>>"
    )
    return parse_fields(
        framed_lines(read_log(spark, sf_dir, "order_log")), schema
    ).select(
        "line_id",
        "parsed",
        "serialNumber",
        "bizCode",
        "orderNo",
        "status",
        "ts",
        "note",
        "client.geo.region",
    )


def prefix_rename_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each gateway record as JSON, with nested keys prefixed by their parent's name."""
    return to_prefixed_json(read_log(spark, sf_dir, "gateway_log"), keep=["line_id"])


def branch_rows_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode gateway records into one object per branch, write as JSON Lines and read back."""
    branches_df = explode_branches_to_json(
        read_log(spark, sf_dir, "gateway_log"), keep=["line_id"]
    )
    output_dir = new_scratch_path(spark, "json-lines")
    write_json_rows(branches_df, output_dir)
    return read_json_rows(spark, output_dir)


def flat_rows_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialise each flattened action row as a JSON object, including null columns."""
    lines_df = read_log(spark, sf_dir, "action_log")
    return rows_as_json(
        flatten_lines(
            lines_df, "*", TOLERANT.but(schema=ACTION_SCHEMA), keep=["line_id"]
        )
    )


def flat_cells_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the gateway log in long format: one row per value, with its flattened column name."""
    return flatten_to_cells(
        framed_lines(read_log(spark, sf_dir, "gateway_log")), keep=["line_id"]
    )


def mixed_shape_explode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each gateway call's ``result`` according to its shape: array, object or scalar."""
    framed_df = framed_lines(read_log(spark, sf_dir, "gateway_log"))
    return explode_by_shape(
        framed_df, "result", "code bigint, msg string", keep=["line_id"]
    )


def shared_column_widening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten top-level and bundled offers into shared columns, widening types to fit both."""
    framed_df = framed_lines(read_log(spark, sf_dir, "gateway_log"))
    hints = Layout.of(OFFER_HINTS)
    layout = infer_layout_for_keys(framed_df, hints.members).with_hints(
        hints, add_missing=True
    )
    options = TOLERANT.but(normalise=False)
    records_df = parse_by_plan(framed_df, RowPlan(layout), options)
    with_offers_df = records_df.filter(
        "doc.offers IS NOT NULL OR doc.bundles IS NOT NULL"
    )
    exploded_df = expand_records(with_offers_df, options, keep=["line_id"])
    return exploded_df.select("line_id", "bundles_name", "offers_id", "offers_fee")


def odd_key_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten gateway keys with dots, spaces, reserved words, non-Latin text or empty names."""
    lines_df = read_log(spark, sf_dir, "gateway_log")
    options = TOLERANT.but(schema=ODD_KEY_SCHEMA)
    return flatten_lines(lines_df, ODD_KEY_FIELDS, options, keep=["line_id"])


def menu_tree_leaves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per menu tree leaf, at any depth, with values inherited from its ancestors."""
    leaves_df = explode_branches_to_json(
        read_log(spark, sf_dir, "menu_log"), keep=["line_id"]
    )
    schema = "menuId string, nodes_id bigint, nodes_title string, nodes_badge string"
    return parse_fields(
        leaves_df.withColumnRenamed("row_json", "payload"), schema
    ).select("line_id", "menuId", "depth", "nodes_id", "nodes_title", "nodes_badge")
