"""Route incoming lines to records, rejects or quarantine, and track counts per host."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowmill.operators.records import MALFORMED, RECORD, UNFRAMED, classify_lines
from rowmill.plans.reuse import cached
from rowmill.sources.dated_table import replace_partitions
from rowmill.streaming.control import start
from rowmill.streaming.totals import RunningTotals

_LINE_CLASS_BY_COLUMN = {
    "unframed": UNFRAMED,
    "malformed": MALFORMED,
    "records": RECORD,
}
_OUTPUT_PARTITION_SQL = (
    f"CASE line_class WHEN '{RECORD}' THEN 'records' WHEN '{UNFRAMED}' THEN 'rejects' "
    "ELSE 'quarantine' END AS output"
)


def _count_line_classes(lines: DataFrame) -> DataFrame:
    counts = (
        F.count_if(F.col("line_class") == label).alias(name)
        for name, label in _LINE_CLASS_BY_COLUMN.items()
    )
    return lines.groupBy(F.col("folder").alias("dt"), "host").agg(*counts)


_LINE_CLASS_TOTALS = RunningTotals(
    "dt string, host string, unframed bigint, malformed bigint, records bigint",
    _count_line_classes,
    dict.fromkeys(_LINE_CLASS_BY_COLUMN, F.sum),
)


def start_triage(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Write each line unchanged under ``lines/output=records``, ``=rejects`` or ``=quarantine``.

    Each micro-batch writes its own subpartition, which is overwritten if the batch is replayed.
    """

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).select(
            "folder", "host", "line", "line_class"
        )
        with cached(classified):
            routed = classified.selectExpr(
                "line", _OUTPUT_PARTITION_SQL, f"{batch_id} AS batch"
            )
            replace_partitions(
                routed, f"{output_dir}/lines", ["output", "batch"], (), "text"
            )
            _LINE_CLASS_TOTALS.add(classified, batch_id, output_dir)

    return start(lines.writeStream.foreachBatch(route_batch), output_dir, every)


def read_triage_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read running line counts by class for each date and host, with the fraction of bad lines."""
    return _LINE_CLASS_TOTALS.read(spark, output_dir).selectExpr(
        "dt",
        "host",
        "unframed + malformed + records AS line_count",
        *_LINE_CLASS_BY_COLUMN,
        "(unframed + malformed) / (unframed + malformed + records) AS bad_share",
    )
