"""Compact the small files that repeated appends leave in a date partition."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Observation
from pyspark.sql import functions as F

from rowmill.errors import LoadError
from rowmill.session import run_concurrently
from rowmill.sources.buckets import is_bucketed
from rowmill.sources.dated_table import DatedTable

TARGET_FILE_BYTES = 128 * 2**20


class CompactionResult(NamedTuple):
    dt: str
    files_before: int
    files_after: int


def compact_table(
    table: DatedTable, target_bytes: int = TARGET_FILE_BYTES
) -> list[CompactionResult]:
    """Rewrite each date partition into files of about ``target_bytes``, leaving the data unchanged.

    Each partition is written to a staging directory using the widened schema of its files, and is
    swapped in only if its row count and checksum match the original. The old files remain under
    ``<table>/_rewrites`` until the table's retention policy expires them. The table must have no
    concurrent writers.
    """
    if is_bucketed(table):
        raise LoadError(f"the files of {table.path} are buckets, which must stay apart")
    staging_dirs = {date: table.draft_folder(date) for date in table.dates()}
    return run_concurrently(
        table.spark,
        lambda date: _compact_date(table, date, staging_dirs[date], target_bytes),
        staging_dirs,
    )


def _compact_date(
    table: DatedTable, date: str, staging_dir: str, target_bytes: int
) -> CompactionResult:
    partition_dir = table.folder(date)
    original_files = list(table.files.data_files(partition_dir))
    target_file_count = max(
        1, math.ceil(sum(file.size for file in original_files) / target_bytes)
    )
    if target_file_count >= len(original_files):
        return CompactionResult(date, len(original_files), len(original_files))

    df = table.read(dates=[date]).drop("dt")
    source_metrics = Observation()
    metric_exprs = F.expr("count(*) AS rows"), F.expr(
        "sum(xxhash64(*)::decimal(28, 0)) AS checksum"
    )
    df.observe(source_metrics, *metric_exprs).coalesce(target_file_count).write.orc(
        staging_dir
    )
    compacted_df = table.spark.read.schema(df.schema).orc(staging_dir)
    if compacted_df.agg(*metric_exprs).first().asDict() != source_metrics.get:
        raise RuntimeError(
            f"the compacted copy of {partition_dir} differs; the folder is unchanged"
        )
    if list(table.files.data_files(partition_dir)) != original_files:
        raise RuntimeError(
            f"{partition_dir} was written to during compaction; it is unchanged"
        )
    table.swap_in(date, staging_dir)
    return CompactionResult(
        date, len(original_files), len(list(table.files.data_files(partition_dir)))
    )
