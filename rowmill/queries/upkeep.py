"""Tables maintained by daily incremental loads.

Some jobs finish by replaying the last day, simulating a scheduler retry after a run with an
unknown outcome. These loads must be idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.jobs.evolving import write_with_inferred_types
from rowmill.jobs.incremental import (
    OrderState,
    UsageSummary,
    append_new_records,
    load_by_event_date,
)
from rowmill.operators.records import read_records
from rowmill.plans.reuse import collect_distinct_dates
from rowmill.session import new_scratch_path, run_concurrently
from rowmill.sources.dated_table import DatedTable
from rowmill.sources.tables import CollectedLog, read_log, read_table

ACTION_SCALARS_SCHEMA = "ts bigint, userId string, action string, campaign string, stayMs string, topics string"


def event_date_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load actions partitioned by event date, then count them by event date and source folder."""
    action_log = CollectedLog(spark, sf_dir, "action_log")
    table = DatedTable(spark, new_scratch_path(spark, "by-event-date"), action_log.name)

    def load_folder(folder: str) -> None:
        load_by_event_date(action_log.day(folder), table, folder, ACTION_SCALARS_SCHEMA)

    for batch in (action_log.dates, action_log.dates[-1:]):
        run_concurrently(spark, load_folder, batch)
    return (
        table.scan("fell_back boolean, dt string, folder string")
        .groupBy("dt", "folder")
        .agg(F.count("*").alias("records"), F.count_if("fell_back").alias("fallbacks"))
    )


def evolving_table_readback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each day's calls with its own inferred schema, then read all days with one schema."""
    table = DatedTable(spark, new_scratch_path(spark, "evolving"), "gateway_log")
    schema = (
        "kind variant, legacyFlag variant, retCode variant, head struct<sdk: variant>"
    )
    calls_df = read_records(read_log(spark, sf_dir, table.name), schema).selectExpr(
        "folder AS dt",
        "line_id",
        "kind",
        "legacyFlag",
        "retCode",
        "head.sdk AS head_head_sdk",
    )
    write_with_inferred_types(calls_df, table)
    return table.read(
        "line_id bigint, dt string, kind string, legacyFlag boolean, retCode string, "
        "head_head_sdk bigint"
    )


def resent_safe_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append each day's orders, skipping redelivered lines that are already in the table."""
    order_log = CollectedLog(spark, sf_dir, "order_log")
    table = DatedTable(spark, new_scratch_path(spark, "once"), order_log.name)
    for date in order_log.dates + order_log.dates[-1:]:
        append_new_records(
            order_log.day(date), table, date, "orderNo string, status string"
        )
    return table.scan(
        "line_id bigint, dt string, serialNumber string, bizCode string, orderNo string, "
        "status string"
    )


def order_state_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the order log one day at a time and return each order's current items."""
    state = OrderState(spark, new_scratch_path(spark, "order-state"))
    order_log = CollectedLog(spark, sf_dir, "order_log")
    for date in order_log.dates:
        state.merge_lines(order_log.day(date))
    return state.read()


def summary_incremental_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge usage rows one day at a time and return running totals and token counts per user."""
    summary = UsageSummary(spark, new_scratch_path(spark, "usage-summary"))
    usage_df = read_table(spark, sf_dir, "usage_rows")
    dates = collect_distinct_dates(usage_df, "dt")
    for date in dates + dates[-1:]:
        summary.merge_day(usage_df, date)
    return summary.read()
