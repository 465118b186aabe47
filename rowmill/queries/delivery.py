"""Log delivery reports: late files, misnamed files and duplicate lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowmill.functions.dates import HOUR_MS, day_end_ms
from rowmill.operators.framing import framed_lines
from rowmill.operators.records import record_digest
from rowmill.queries.payloads import ALL_LOGS
from rowmill.sources.logs import is_daily_file
from rowmill.sources.tables import read_log, read_combined_logs

# The daily load starts this many hours after the end of its UTC day.
LOAD_DELAY_HOURS = 2

FILE_DELIVERIES_SQL = f"""
    WITH lines AS (
        {" UNION ALL ".join(f"SELECT '{name}' AS log_name, * FROM {name}" for name in ALL_LOGS)}
    ), files AS (
        SELECT log_name, folder AS dt, count(*) AS lines,
            file_name GLOB upper(log_name) || folder || '*.log' AS daily,
            epoch_ms(max(arrived_at)) - epoch_ms(strptime(folder, '%Y%m%d')
                + INTERVAL 1 DAY + INTERVAL {LOAD_DELAY_HOURS} HOUR) AS overdue_ms
        FROM lines GROUP BY log_name, folder, file_name
    )
    SELECT log_name, dt,
        CASE WHEN NOT daily THEN 'stray' WHEN overdue_ms < 0 THEN 'on_time' ELSE 'late' END
            AS delivery,
        count(*) AS file_count, sum(lines)::BIGINT AS line_count,
        greatest(max(overdue_ms), 0) // 60000 AS minutes_overdue
    FROM files GROUP BY ALL
"""

RESENT_LINES_SQL = r"""
    WITH framed AS (
        SELECT line_id, folder, host, regexp_replace(line, '(\|#\$)+$', '') AS text
        FROM action_log WHERE len(string_split(text, '|#$')) = 3
    ), copies AS (
        SELECT *, row_number() OVER (PARTITION BY text ORDER BY folder, line_id) AS number,
            min(folder) OVER (PARTITION BY text) AS first_folder
        FROM framed
    )
    SELECT folder AS dt, host, count(*) AS framed_lines,
        count(*) FILTER (number > 1 AND folder = first_folder) AS resent_same_day,
        count(*) FILTER (folder > first_folder) AS resent_later
    FROM copies GROUP BY ALL
"""


def file_delivery_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the files that the daily load ingests or silently misses, per log and date.

    A file is ``late`` if it arrived after the load started, and ``stray`` if its name does not
    match the pattern that the load reads. The text of the lines is not read.
    """
    load_start_ms = day_end_ms(F.col("dt")) + LOAD_DELAY_HOURS * HOUR_MS
    overdue_ms = F.unix_millis("arrived_at") - load_start_ms
    is_daily = is_daily_file(F.col("log_name")).alias("daily")
    delivery_status = (
        F.when(~F.col("daily"), "stray")
        .when(overdue_ms < 0, "on_time")
        .otherwise("late")
    )
    return (
        read_combined_logs(spark, sf_dir, ALL_LOGS, for_parsing=False)
        .groupBy("log_name", F.col("folder").alias("dt"), "file_name", is_daily)
        .agg(F.count("*").alias("lines"), F.max("arrived_at").alias("arrived_at"))
        .groupBy("log_name", "dt", delivery_status.alias("delivery"))
        .agg(
            F.count("*").alias("file_count"),
            F.sum("lines").alias("line_count"),
            F.floor(F.greatest(F.max(overdue_ms), F.lit(0)) / 60_000).alias(
                "minutes_overdue"
            ),
        )
    )


def resent_line_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count framed action lines duplicating one from the same or an earlier date, per date and host.

    This shows how much a load overcounts without deduplication. Lines are pre-aggregated, so each
    window partition holds one row per date and host, no matter how often a line was resent.
    """
    line_counts_df = (
        framed_lines(read_log(spark, sf_dir, "action_log"))
        .groupBy(record_digest(), F.col("folder").alias("dt"), "host")
        .agg(F.count("*").alias("lines"), F.min("line_id").alias("line_id"))
    )
    first_occurrence = F.min(F.struct("dt", "line_id")).over(
        Window.partitionBy("digest")
    )
    return (
        line_counts_df.withColumn("original", first_occurrence)
        .withColumn("copies", F.expr("lines - int(line_id = original.line_id)"))
        .groupBy("dt", "host")
        .agg(
            F.sum("lines").alias("framed_lines"),
            F.expr("sum(IF(dt = original.dt, copies, 0)) AS resent_same_day"),
            F.expr("sum(IF(dt > original.dt, copies, 0)) AS resent_later"),
        )
    )
