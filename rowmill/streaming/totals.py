"""Maintain running totals from a stream in a snapshot table.

Each micro-batch is aggregated independently and merged into the table. Late data must always be
counted, so a state store could never evict anything; the table is the only state. The batch ID is
committed with the rows, which makes the merge idempotent if Spark replays a batch after a restart.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowmill.functions.dates import truncate_to_hour
from rowmill.operators.aggregates import count_invalid_integers, explode_tokens, int_sum
from rowmill.operators.framing import framed_lines
from rowmill.operators.paths import count_path_kinds
from rowmill.operators.records import read_records
from rowmill.sources.snapshots import SEGMENT_COLUMN, SnapshotTable
from rowmill.streaming.control import start


@dataclass(frozen=True)
class RunningTotals:
    """The definition of an incrementally updated aggregate table.

    Attributes:
        columns: the table's schema. Columns that are not in ``merged_by`` form the grouping key.
        of_batch: a function that aggregates a micro-batch to one row per key.
        merged_by: the aggregate function that merges stored and new values for each non-key column.
    """

    columns: str
    of_batch: Callable[[DataFrame], DataFrame]
    merged_by: Mapping[str, Callable[[str], Column]]

    def start(
        self, df: DataFrame, output_dir: str, every: str | None = None
    ) -> StreamingQuery:
        writer = df.writeStream.foreachBatch(
            lambda batch, batch_id: self.add(batch, batch_id, output_dir)
        )
        return start(writer, output_dir, every)

    def add(self, batch: DataFrame, batch_id: int, output_dir: str) -> None:
        """Upsert the batch's aggregates into the totals, unless it was already committed."""
        table = self._table(batch.sparkSession, output_dir)
        last_batch_id = table.progress
        if last_batch_id is None or batch_id > last_batch_id:
            table.merge(self.of_batch(batch), batch_id)

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the totals as of the last committed batch."""
        return self._table(spark, output_dir).read()

    def _table(self, spark: SparkSession, output_dir: str) -> SnapshotTable:
        return SnapshotTable(spark, f"{output_dir}/totals", self.columns, self._merged)

    def _merged(self, df: DataFrame) -> DataFrame:
        keys = [
            name for name in df.columns if name not in (*self.merged_by, SEGMENT_COLUMN)
        ]
        aggregates = [
            agg_fn(name).alias(name) for name, agg_fn in self.merged_by.items()
        ]
        return df.groupBy(keys).agg(*aggregates)


def _count_tokens(usage: DataFrame) -> DataFrame:
    return (
        explode_tokens(usage, "tokens")
        .groupBy("biz_code", "token")
        .agg(F.count("*").alias("occurrences"), F.max("used_at").alias("last_used_at"))
    )


def _aggregate_hourly(lines: DataFrame) -> DataFrame:
    return (
        read_records(lines, "ts bigint, stayMs string")
        .filter("ts IS NOT NULL")
        .groupBy(truncate_to_hour(F.col("ts")).alias("hour_start"), "bizCode")
        .agg(
            F.count("*").alias("records"),
            int_sum("stayMs", on_bad="skip", overflow="widen").alias("stay_ms"),
            count_invalid_integers(F.col("stayMs")).alias("bad_values"),
        )
    )


def _aggregate_paths(lines: DataFrame) -> DataFrame:
    return (
        count_path_kinds(framed_lines(lines), keep=["arrived_at"])
        .groupBy("path", "value_kind")
        .agg(
            F.count("*").alias("records"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )


# Occurrences of each token per business code, from usage rows.
TOKEN_COUNTS = RunningTotals(
    "biz_code string, token string, occurrences bigint, last_used_at timestamp",
    _count_tokens,
    {"occurrences": F.sum, "last_used_at": F.max},
)

# Record count and dwell time per business code and UTC event hour, from raw action lines.
HOURLY_SUMS = RunningTotals(
    "hour_start timestamp, bizCode string, records bigint, stay_ms bigint, bad_values bigint",
    _aggregate_hourly,
    {"records": F.sum, "stay_ms": F.sum, "bad_values": F.sum},
)

# Record count and first and last arrival times per payload path and value kind.
PATH_REGISTRY = RunningTotals(
    "path string, value_kind string, records bigint, first_arrived_at timestamp, "
    "last_arrived_at timestamp",
    _aggregate_paths,
    {"records": F.sum, "first_arrived_at": F.min, "last_arrived_at": F.max},
)
