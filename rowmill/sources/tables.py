"""Read collected tables, stored in a single folder as ``<name>.parquet``."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.plans.reuse import collect_distinct_dates
from rowmill.sources.files import HadoopFileSystem
from rowmill.sources.logs import is_daily_file

# Schema of a collected log: one row per raw line, with its source and arrival time.
LOG_SCHEMA = (
    "line_id bigint, folder string, file_name string, arrived_at timestamp, host string, "
    "line string"
)

# Minimum and maximum input split sizes under Spark's default settings.
_SMALLEST_SPLIT = 4 * 2**20
_LARGEST_SPLIT = 128 * 2**20
# Below this compressed size, task startup takes longer than parsing.
_MIN_BYTES_PER_TASK = 256 * 2**10


@dataclass(frozen=True)
class CollectedLog:
    """A log that a collector has ingested into a table with ``LOG_SCHEMA``.

    ``daily_files_only`` excludes lines from files that a daily load would not read.
    """

    spark: SparkSession
    data_dir: str
    name: str
    daily_files_only: bool = False

    @cached_property
    def stored(self) -> DataFrame:
        """The full table without filtering or repartitioning, for queries that do no parsing."""
        return self.spark.read.schema(LOG_SCHEMA).parquet(
            table_path(self.data_dir, self.name)
        )

    @cached_property
    def dates(self) -> list[str]:
        """The distinct folder dates, in ascending order."""
        return collect_distinct_dates(self.stored)

    def lines(self) -> DataFrame:
        """Return the lines for all dates, partitioned for parsing."""
        return self._for_parsing(self.stored, self._bytes)

    def day(self, date: str) -> DataFrame:
        """Return one date's lines, partitioned for parsing. The date filter is pushed down."""
        lines = self.stored.filter(F.col("folder") == date)
        return self._for_parsing(lines, self._bytes // max(len(self.dates), 1))

    @cached_property
    def _bytes(self) -> int:
        path = table_path(self.data_dir, self.name)
        return HadoopFileSystem(self.spark, path).size(path)

    def _for_parsing(self, lines: DataFrame, size_bytes: int) -> DataFrame:
        """Repartition the lines if there are too few input splits to keep the cores busy.

        Parsing costs far more than reading, which justifies the shuffle. Large logs are never
        shuffled here.
        """
        if self.daily_files_only:
            lines = lines.filter(is_daily_file(F.lit(self.name)))
        cores = self.spark.sparkContext.defaultParallelism
        split_bytes = min(max(self._bytes / cores, _SMALLEST_SPLIT), _LARGEST_SPLIT)
        splits = math.ceil(size_bytes / split_bytes)
        tasks = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
        return lines.repartition(tasks, "line_id") if tasks > 1.5 * splits else lines


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all lines of a collected log, partitioned for parsing."""
    return CollectedLog(spark, data_dir, name).lines()


def read_combined_logs(
    spark: SparkSession, data_dir: str, names: Sequence[str], for_parsing: bool = True
) -> DataFrame:
    """Union several collected logs, adding a ``log_name`` column to identify the source."""

    def with_log_name(log: CollectedLog) -> DataFrame:
        return (log.lines() if for_parsing else log.stored).withColumn(
            "log_name", F.lit(log.name)
        )

    return reduce(
        DataFrame.union,
        (with_log_name(CollectedLog(spark, data_dir, name)) for name in names),
    )
