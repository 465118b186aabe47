"""Read log text files. Each line becomes a row with the column ``line``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.errors import InputNotFoundError
from rowmill.operators.framing import DEFAULT_LINE_FORMAT, LineFormat, split_lines
from rowmill.sources.files import HadoopFileSystem

_DATE_GLOB = "[0-9]" * 8


def daily_file_glob(input_dir: str, date: str, table: str) -> str:
    """Build the case-sensitive glob for a table and date: ``<input>/<date>/<TABLE><date>*.log``."""
    return f"{input_dir.rstrip('/')}/{date}/{table.upper()}{date}*.log"


def is_daily_file(table: Column) -> Column:
    """Check whether ``folder`` and ``file_name`` match the table's ``daily_file_glob``."""
    file_name = F.col("file_name")
    return file_name.startswith(
        F.concat(F.upper(table), "folder")
    ) & file_name.endswith(".log")


def list_input_dates(
    spark: SparkSession, input_dir: str, table: str | None = None
) -> list[str]:
    """List the input dates in ascending order, optionally only those with files for ``table``."""
    fs = HadoopFileSystem(spark, input_dir)
    dates = [folder.name for folder in fs.glob(f"{input_dir}/{_DATE_GLOB}")]
    return [
        d
        for d in dates
        if not table or any(fs.glob(daily_file_glob(input_dir, d, table)))
    ]


def read_dated_logs(
    spark: SparkSession, input_dir: str, date: str, table: str
) -> DataFrame:
    """Read the log lines for one table and date, without opening other files in the folder."""
    pattern = daily_file_glob(input_dir, date, table)
    if not any(HadoopFileSystem(spark, input_dir).glob(pattern)):
        raise InputNotFoundError(f"no file matches {pattern}")
    # List the folder once and filter by name to avoid a lookup for each matching file.
    folder, file_glob = pattern.rsplit("/", 1)
    return spark.read.schema("line string").text(folder, pathGlobFilter=file_glob)


def read_logs(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read log lines from one or more files, folders or glob patterns."""
    try:
        return spark.read.schema("line string").text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise InputNotFoundError(f"no file matches {path}") from error
        raise


def describe_dated_files(
    spark: SparkSession,
    input_dir: str,
    tables: Sequence[str],
    line_format: LineFormat = DEFAULT_LINE_FORMAT,
) -> DataFrame:
    """Return line and byte counts for each daily input file of the given tables."""
    patterns = {
        daily_file_glob(input_dir, date, table)
        for table in tables
        for date in list_input_dates(spark, input_dir, table)
    }
    lines = read_logs(spark, sorted(patterns)).select("line", "_metadata.file_path")
    file_stats = (
        split_lines(lines, line_format)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("line_count"),
            F.count("payload").alias("framed"),
            F.sum(F.octet_length("line")).alias("line_bytes"),
        )
    )
    path_parts = F.split(
        F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B"))), "/"
    )
    date = F.element_at(path_parts, -2)
    file_name = F.element_at(path_parts, -1)
    return file_stats.select(
        F.lower(F.split_part(file_name, date, F.lit(1))).alias("table_name"),
        date.alias("dt"),
        file_name.alias("file_name"),
        "line_count",
        "framed",
        "line_bytes",
    )
