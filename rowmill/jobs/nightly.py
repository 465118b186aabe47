"""Run many loads in one application, each with its own schema and with failures isolated."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack, suppress
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rowmill.errors import LoadError
from rowmill.jobs.load import attempt
from rowmill.operators.flatten import STRICT, FlattenOptions, flatten_unprojected
from rowmill.operators.framing import framed_lines
from rowmill.operators.projection import FieldList, select_fields, split_field_names
from rowmill.plans.inference import PayloadProfile, profile_payloads_by
from rowmill.plans.reuse import cached, collect_bounded, create_report_df
from rowmill.session import run_concurrently
from rowmill.sources.dated_table import DatedTable, to_table_name
from rowmill.sources.tables import CollectedLog

MAX_TABLES = 10_000
OUTCOME_COLUMNS = (
    "dt string, status string, column_count bigint, row_count bigint, cause string"
)

_RUN_EXCEPTIONS = (LoadError, PySparkException, Py4JJavaError)


class DailyLoader:
    """Run the daily loads for one collected log.

    A single pass infers a separate schema for each folder. If that pass fails, inference falls
    back to one pass per date, so bad data fails only the date that contains it.
    """

    def __init__(self, log: CollectedLog, options: FlattenOptions = STRICT) -> None:
        self.dates = log.dates
        self._log, self._options = log, options
        self._censuses: dict[str, PayloadProfile] = {}
        with suppress(*_RUN_EXCEPTIONS):
            framed_df = framed_lines(log.lines(), options.line_format)
            self._censuses = profile_payloads_by(framed_df, "folder", options.is_strict)

    def run(
        self, date: str, targets: Sequence[tuple[DatedTable, FieldList]]
    ) -> list[tuple]:
        """Overwrite ``date`` in each table, parsing once, and return ``OUTCOME_COLUMNS`` rows."""
        field_lists = (
            [fields] if isinstance(fields, str) else fields for _, fields in targets
        )
        requested_fields = [field for field_list in field_lists for field in field_list]

        @cache
        def get_flattened_df() -> DataFrame:
            framed_df = framed_lines(self._log.day(date), self._options.line_format)
            df = flatten_unprojected(
                framed_df,
                requested_fields,
                self._options,
                census=self._censuses.get(date),
            )
            return stack.enter_context(cached(df)) if len(targets) > 1 else df

        def load_target(table: DatedTable, fields: FieldList) -> tuple:
            write_metrics = Observation()

            def write_partition() -> None:
                df = select_fields(get_flattened_df(), fields, table.name)
                count_exprs = F.lit(len(df.columns)).alias("columns"), F.count(
                    "*"
                ).alias("rows")
                table.replace(date, df.observe(write_metrics, *count_exprs))

            outcome = attempt(f"{table.name} {date}", write_partition, _RUN_EXCEPTIONS)
            counts = write_metrics.get.values() if outcome.loaded else (0, 0)
            return date, outcome.status, *counts, outcome.cause

        with ExitStack() as stack:
            return [load_target(*target) for target in targets]


def load_each_date(
    log: CollectedLog,
    table: DatedTable,
    fields: FieldList = "*",
    options: FlattenOptions = STRICT,
) -> DataFrame:
    """Load each folder of a collected log with its own schema, and return each date's outcome."""
    loader = DailyLoader(log, options)
    outcomes = run_concurrently(
        table.spark, lambda date: loader.run(date, [(table, fields)]), loader.dates
    )
    return create_report_df(
        table.spark, (outcome for (outcome,) in outcomes), OUTCOME_COLUMNS
    )


def run_nightly(
    field_lists: DataFrame, logs: Sequence[CollectedLog], output_dir: str
) -> DataFrame:
    """Run the strict daily load for every field list and every date of the list's log.

    ``field_lists`` has ``list_name``, ``log_name`` and a comma-separated ``field_list`` of plain
    names. Lists whose log is not in ``logs`` are skipped. Each list is loaded into its own table.
    The outcomes are written to ``<output>/_report`` and returned.
    """
    spark = field_lists.sparkSession
    matching_lists = field_lists.filter(
        F.col("log_name").isin([log.name for log in logs])
    )
    entries = collect_bounded(matching_lists, MAX_TABLES, "field lists")
    required_logs = {
        log.name: log for log in logs if any(e.log_name == log.name for e in entries)
    }
    loaders = dict(
        zip(required_logs, run_concurrently(spark, DailyLoader, required_logs.values()))
    )

    def run_job(job: tuple[str, str]) -> list[tuple]:
        log_name, date = job
        job_entries = [entry for entry in entries if entry.log_name == log_name]
        tables = [
            DatedTable(spark, output_dir, to_table_name(entry.list_name))
            for entry in job_entries
        ]
        targets = [
            (table, split_field_names(entry.field_list))
            for table, entry in zip(tables, job_entries)
        ]
        outcomes = loaders[log_name].run(date, targets)
        return [
            (entry.list_name, *outcome) for entry, outcome in zip(job_entries, outcomes)
        ]

    jobs = [
        (log_name, date) for log_name in loaders for date in loaders[log_name].dates
    ]
    outcomes = [
        outcome
        for job_outcomes in run_concurrently(spark, run_job, jobs)
        for outcome in job_outcomes
    ]
    report_schema = f"list_name string, {OUTCOME_COLUMNS}"
    report_dir = f"{output_dir}/_report"
    report = create_report_df(spark, outcomes, report_schema)
    report.write.mode("overwrite").orc(report_dir)
    return spark.read.schema(report_schema).orc(report_dir)
