"""Resumable backfill over a date range."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowmill.operators.flatten import TOLERANT, FlattenOptions, flatten_framed
from rowmill.operators.framing import framed_lines
from rowmill.operators.projection import FieldList
from rowmill.plans.inference import profile_payloads_by
from rowmill.sources.dated_table import DatedTable
from rowmill.sources.tables import CollectedLog


def backfill(
    log: CollectedLog,
    table: DatedTable,
    start_date: str,
    end_date: str,
    fields: FieldList = "*",
    options: FlattenOptions = TOLERANT,
) -> list[str]:
    """Load a collected log's date folders from ``start_date`` to ``end_date`` inclusive, in order.

    A completion marker is written to ``<table>/_backfill`` after each date. Reruns skip completed
    dates and fully overwrite the other partitions, discarding any partial writes. Attempts are
    numbered from 1, and ``fields`` may reference ``attempt`` and ``line_id`` as well as the flat
    columns. Returns the dates loaded by this call.
    """
    state_dir = f"{table.path}/_backfill"
    dates_in_range = [date for date in log.dates if start_date <= date <= end_date]
    pending_dates = [
        date
        for date in dates_in_range
        if not table.files.exists(f"{state_dir}/done-{date}")
    ]
    if not pending_dates:
        return []
    attempt = 1 + len(list(table.files.glob(f"{state_dir}/attempt-*")))
    table.files.write_json(
        f"{state_dir}/attempt-{attempt}", {"open_dates": pending_dates}
    )

    # Infer a schema per date, so its columns do not depend on where a backfill was interrupted.
    profiles = dict.fromkeys(pending_dates)
    if options.schema is None:
        pending_df = log.lines().filter(F.col("folder").isin(pending_dates))
        framed_df = framed_lines(pending_df, options.line_format)
        profiles = profile_payloads_by(framed_df, "folder", options.is_strict)
    passthrough_cols = ["attempt", "line_id"]
    for date in pending_dates:
        day_df = framed_lines(log.day(date), options.line_format).withColumn(
            "attempt", F.lit(attempt)
        )
        profile = profiles[date]
        flat_df = flatten_framed(
            day_df,
            fields,
            options,
            table=table.name,
            keep=passthrough_cols,
            census=profile,
        )
        table.replace(date, flat_df)
        table.files.write_json(f"{state_dir}/done-{date}", {"attempt": attempt})
    return pending_dates
