"""Split a mixed log into one flat table per business code."""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.operators.flatten import TOLERANT, flatten_framed
from rowmill.operators.framing import DEFAULT_LINE_FORMAT, framed_lines
from rowmill.plans.inference import PayloadProfile, profile_payloads_by
from rowmill.plans.reuse import create_report_df
from rowmill.session import new_scratch_path, run_concurrently
from rowmill.sources.dated_table import (
    REWRITE_FOLDER,
    DatedTable,
    count_partition_rows,
    to_table_name,
)


def load_per_code(lines: DataFrame, output_dir: str, log_name: str) -> DataFrame:
    """Load a mixed log into one flat dated table per business code, each with its own schema.

    Codes are trimmed and upper-cased before comparison. Lines without a code also get a table.
    Codes with the same schema share one plan and one job, so high code cardinality adds
    directories but no jobs. Returns the stored column and row counts per code and date.
    """
    spark = lines.sparkSession
    partitioned_df = _partition_by_code(lines)
    all_profiles = profile_payloads_by(partitioned_df, "code")
    profiles = {
        code: profile for code, profile in all_profiles.items() if profile.records
    }
    tables = {
        code: DatedTable(spark, output_dir, to_table_name(f"{log_name}_{code.lower()}"))
        for code in profiles
    }

    def load_group(codes: list[str]) -> list[tuple[str, str, int]]:
        tables_by_hash = {
            hashlib.sha1(code.encode()).hexdigest(): tables[code] for code in codes
        }
        group_df = partitioned_df.filter(F.col("shelf").isin(*tables_by_hash))
        column_count = _load_code_group(
            group_df, profiles[codes[0]], tables_by_hash, output_dir
        )
        return [(code, tables[code].name, column_count) for code in codes]

    results = [
        row
        for rows in run_concurrently(
            spark, load_group, _group_codes_by_schema(profiles)
        )
        for row in rows
    ]
    return (
        create_report_df(
            spark, results, "biz_code string, table_name string, column_count bigint"
        )
        .join(count_partition_rows(spark, list(tables.values())), "table_name")
        .select("biz_code", "table_name", "dt", "column_count", "row_count")
    )


def _group_codes_by_schema(profiles: Mapping[str, PayloadProfile]) -> list[list[str]]:
    """Group codes that can share a plan. A code with too many paths to profile gets its own group."""
    groups = defaultdict(list)
    for code, profile in profiles.items():
        plan_key = (
            (repr(profile.layout), profile.has_deep_records)
            if profile.is_complete
            else code
        )
        groups[plan_key].append(code)
    return list(groups.values())


def _load_code_group(
    df: DataFrame,
    profile: PayloadProfile,
    tables_by_hash: Mapping[str, DatedTable],
    output_dir: str,
) -> int:
    """Load the tables for a group of codes in one job, and return their column count.

    The job stages one partition per code hash and date, and each is then moved into its table.
    """
    if len(tables_by_hash) == 1:
        return _load_single_code(df, profile, *tables_by_hash.values())
    staging_table = DatedTable(
        df.sparkSession, f"{output_dir}/{REWRITE_FOLDER}", uuid.uuid4().hex
    )
    column_count = _load_single_code(
        df.withColumn("dt", F.concat_ws("-", "shelf", "dt")), profile, staging_table
    )
    for partition_value in staging_table.dates():
        code_hash, _, date = partition_value.partition("-")
        tables_by_hash[code_hash].adopt(date, staging_table.folder(partition_value))
    return column_count


def _load_single_code(df: DataFrame, profile: PayloadProfile, table: DatedTable) -> int:
    flattened_df = flatten_framed(df, "*", TOLERANT, keep=["dt"], census=profile)
    table.replace_dates(flattened_df)
    return len(flattened_df.columns) - 1


def _partition_by_code(lines: DataFrame) -> DataFrame:
    """Materialise the framed lines partitioned by code hash, so each load can prune partitions."""
    spark = lines.sparkSession
    code = F.upper(F.trim("bizCode"))
    framed_df = framed_lines(lines).select(
        *DEFAULT_LINE_FORMAT.header,
        "payload",
        F.col("folder").alias("dt"),
        code.alias("code"),
        F.sha1(code).alias("shelf"),
    )
    scratch_dir = new_scratch_path(spark, "by-code")
    # Rebalance to write one file per code and date, or several if the group is large.
    framed_df.hint("rebalance", "shelf", "dt").write.partitionBy("shelf").parquet(
        scratch_dir
    )
    return spark.read.schema(framed_df.schema).parquet(scratch_dir)
