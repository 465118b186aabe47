"""Data quality checks for load failures, dropped records and excessive row fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowmill.functions.documents import MAY_YIELD_NO_ROWS, MAY_HAVE_BAD_ELEMENT
from rowmill.operators.documents import with_branch_counts
from rowmill.operators.fanout import with_fanout
from rowmill.operators.flatten import ONLY_ARRAYS, TOLERANT, parse_by_plan, plan_rows
from rowmill.operators.framing import framed_lines
from rowmill.operators.records import only_records, parse_fields
from rowmill.plans.inference import profile_payloads
from rowmill.queries.payloads import ALL_LOGS
from rowmill.sources.tables import read_log, read_combined_logs

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def rowless_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find valid orders that yield no rows because their arrays are empty or contain no objects."""
    candidates_df = framed_lines(read_log(spark, sf_dir, "order_log")).filter(
        MAY_YIELD_NO_ROWS
    )
    zero_fanout_df = with_branch_counts(candidates_df).filter("branch_rows = 0")
    return parse_fields(zero_fanout_df, "orderNo string").select(
        "line_id",
        F.col("folder").alias("dt"),
        "serialNumber",
        "orderNo",
        "empty_arrays",
    )


def load_blocking_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find lines in any log that would fail a strict load, with the source file and reason."""
    framed_df = framed_lines(read_combined_logs(spark, sf_dir, ALL_LOGS))
    parsed_df = parse_fields(framed_df, StructType())
    return (
        with_branch_counts(parsed_df.filter(f"NOT parsed OR {MAY_HAVE_BAD_ELEMENT}"))
        .filter("bad_elements IS NULL OR bad_elements > 0")
        .selectExpr(
            "log_name",
            "line_id",
            "folder",
            "file_name",
            "IF(bad_elements > 0, 'bad_element', 'malformed') AS reason",
            "coalesce(bad_elements, 0) AS bad_elements",
        )
    )


def approx_fanout_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of flattened rows per order, by business code, to help size a load."""
    framed_df = framed_lines(read_log(spark, sf_dir, "order_log"))
    plan = plan_rows(profile_payloads(framed_df), TOLERANT)
    quantiles = F.percentile_approx(
        "flat_rows", list(QUANTILES.values()), accuracy=10_000
    )
    return (
        with_fanout(only_records(parse_by_plan(framed_df, plan, TOLERANT, ONLY_ARRAYS)))
        .groupBy("bizCode")
        .agg(
            F.count("*").alias("records"),
            F.sum("flat_rows").alias("total_rows"),
            F.max("flat_rows").alias("max_rows"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
