"""Read log files as streams and start streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowmill.sources.logs import is_daily_file

# Cap the micro-batch size when catching up on a backlog, to limit reprocessing after a failure.
MAX_BATCH_BYTES = 256 * 2**30


def stream_log_files(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Stream lines from a table's daily files, with ``folder`` and ``arrived_at`` columns."""
    path_parts = F.split("_metadata.file_path", "/")
    lines = (
        spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .text(f"{input_dir.rstrip('/')}/*/{table.upper()}*.log")
        .select(
            F.element_at(path_parts, -2).alias("folder"),
            F.element_at(path_parts, -1).alias("file_name"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.col("value").alias("line"),
        )
    )
    return lines.filter(is_daily_file(F.lit(table)))


def start(
    writer: DataStreamWriter, output_dir: str, every: str | None
) -> StreamingQuery:
    """Start a query that checkpoints under ``output_dir``, keeping checkpoint and data together.

    ``every`` is a trigger interval such as ``"1 minute"``. If None, the query processes all
    available data and stops, which suits scheduled jobs.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_dir}/_progress")
        .trigger(**trigger)
        .start()
    )
