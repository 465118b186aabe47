"""Load logs, quarantining bad lines instead of failing, and recover rejected lines."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowmill.functions.sql import quoted
from rowmill.operators.fanout import with_fanout
from rowmill.operators.flatten import (
    TOLERANT,
    FlattenOptions,
    expand_records,
    parse_by_plan,
    plan_rows,
)
from rowmill.operators.framing import (
    DEFAULT_LINE_FORMAT,
    LineFormat,
    framed_lines,
    reframe_extra_fields,
    split_lines,
)
from rowmill.operators.projection import FieldList, select_fields
from rowmill.operators.records import only_records, parse_fields
from rowmill.operators.validate import conforms_to_schema
from rowmill.plans.inference import profile_payloads
from rowmill.plans.reuse import cached, materialise
from rowmill.sources.dated_table import (
    QUARANTINE_FOLDER,
    UNFRAMED_FOLDER,
    DatedTable,
    replace_partitions,
)
from rowmill.sources.logs import read_dated_logs, read_logs


class LineReconciliation(NamedTuple):
    """Line counts by outcome for one date. ``rowless`` records are valid but produce no rows."""

    dt: str
    line_count: int
    rejected: int
    quarantined: int
    rowless: int
    loaded: int
    row_count: int


RECONCILIATION_COLUMNS = "dt string, " + ", ".join(
    f"{name} bigint" for name in LineReconciliation._fields[1:]
)

_IS_UNFRAMED = "NOT is_framed"
_IS_MALFORMED = "is_framed AND line IS NOT NULL"


def load_with_quarantine(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    date: str,
    table: str,
    options: FlattenOptions = TOLERANT,
) -> LineReconciliation:
    """Run ``salvage_lines`` on the files for one table and date, selecting all columns."""
    lines = read_dated_logs(spark, input_dir, date, table)
    return salvage_lines(
        lines, DatedTable(spark, output_dir, table), date, "*", options
    )


def salvage_lines(
    lines: DataFrame,
    table: DatedTable,
    date: str,
    fields: FieldList,
    options: FlattenOptions,
) -> LineReconciliation:
    """Load one date, quarantine the lines that cannot be loaded, and return reconciliation counts.

    Unframed lines and lines with a malformed payload are written unchanged to the date's unframed
    and quarantine directories, which table readers skip. A rerun overwrites all three outputs.
    A single parse produces the outputs and the counts, which are validated against the stored data.
    """
    options = options.but(on_bad_element="skip")
    split_df = split_lines(lines, options.line_format)
    plan = plan_rows(
        profile_payloads(split_df) if options.schema is None else None, options
    )
    classified_df = with_fanout(
        parse_by_plan(split_df, plan, options, fields)
    ).selectExpr(
        *map(quoted, options.line_format.header),
        "doc",
        "payload IS NOT NULL AS is_framed",
        "IF(doc IS NULL, line, NULL) AS line",
        f"IF(doc IS NULL, NULL, {'flat_rows' if options.normalise else 'branch_rows'}) AS rows",
    )
    with cached(classified_df):
        flattened_df = expand_records(only_records(classified_df), options)
        table.replace(date, select_fields(flattened_df, fields, table.name))
        reconciliation = _quarantine_lines(classified_df, table, date)
    _validate_stored_counts(table, reconciliation)
    return reconciliation


def _quarantine_lines(
    classified_df: DataFrame, table: DatedTable, date: str
) -> LineReconciliation:
    """Overwrite the date's unframed and malformed lines, observing counts during the first write."""
    conditions = ("true", _IS_UNFRAMED, _IS_MALFORMED, "rows = 0", "rows > 0")
    count_exprs = [*map("count_if({})".format, conditions), "coalesce(sum(rows), 0)"]
    metrics = [
        F.expr(expr).alias(name)
        for expr, name in zip(count_exprs, LineReconciliation._fields[1:])
    ]
    observation = Observation()
    unframed_df = classified_df.observe(observation, *metrics).filter(_IS_UNFRAMED)
    unframed_df.select("line").write.mode("overwrite").text(table.unframed_folder(date))
    reconciliation = LineReconciliation(date, **observation.get)
    # Skip the scan if no lines are malformed, but still overwrite any output from an earlier run.
    malformed_df = (
        classified_df.filter(_IS_MALFORMED)
        if reconciliation.quarantined
        else classified_df.limit(0)
    )
    malformed_df.select("line").write.mode("overwrite").text(
        table.quarantine_folder(date)
    )
    return reconciliation


def _validate_stored_counts(table: DatedTable, expected: LineReconciliation) -> None:
    folders = [table.unframed_folder(expected.dt), table.quarantine_folder(expected.dt)]
    folder_name = F.element_at(F.split("_metadata.file_path", "/"), -3)
    count_exprs = [
        F.count_if(folder_name == name) for name in (UNFRAMED_FOLDER, QUARANTINE_FOLDER)
    ]
    rejected, quarantined = read_logs(table.spark, folders).select(count_exprs).first()
    actual = expected._replace(
        rejected=rejected, quarantined=quarantined, row_count=table.count(expected.dt)
    )
    if actual != expected:
        raise RuntimeError(f"{table.path} should hold {expected} but holds {actual}")


def load_with_schema(
    lines: DataFrame, table: DatedTable, dates: Sequence[str], schema: StructType | str
) -> None:
    """Load collected lines with an explicit schema, and quarantine non-conforming records.

    The schema is not inferred, so every date has the same columns even if producers add fields.
    """
    options = TOLERANT.but(schema=schema)
    framed_df = framed_lines(lines.withColumnRenamed("folder", "dt"))
    records = only_records(parse_by_plan(framed_df, plan_rows(None, options), options))
    flagged_df = records.withColumn("fits", conforms_to_schema(schema))
    # Collect the dates with invalid records during the load, so only those dates are rescanned.
    observation = Observation()
    observed_df = flagged_df.observe(
        observation, F.expr("collect_set(IF(fits, NULL, dt)) AS dates")
    )
    table.replace_dates(
        expand_records(observed_df.filter("fits"), options, ["dt", "line_id"]), dates
    )
    table.quarantine(
        flagged_df.filter(F.col("dt").isin(observation.get["dates"]) & ~F.col("fits")),
        dates,
    )


def load_with_row_limit(
    lines: DataFrame, table: DatedTable, dates: Sequence[str], max_rows: int
) -> DataFrame:
    """Load collected lines, and quarantine entire records whose fan-out exceeds ``max_rows``.

    Fan-out is computed without generating rows, so oversized records are never exploded. Returns
    each record's fan-out and ``over_limit`` flag, which are also written to ``<table>/_fanout``.
    A single parse produces all outputs.
    """
    framed_df = framed_lines(lines.withColumnRenamed("folder", "dt"))
    plan = plan_rows(profile_payloads(framed_df), TOLERANT)
    key_cols = ["dt", "line_id"]
    report_cols = ["line_id", "branch_rows", "flat_rows", "over_limit"]
    flagged_df = (
        with_fanout(only_records(parse_by_plan(framed_df, plan, TOLERANT)))
        .withColumn(
            "over_limit", F.coalesce(F.col("flat_rows") > max_rows, F.lit(True))
        )
        .selectExpr(
            "dt",
            *report_cols,
            *DEFAULT_LINE_FORMAT.header,
            "doc",
            "IF(over_limit, line, NULL) AS line",
        )
    )
    report_dir = f"{table.path}/_fanout"
    with cached(flagged_df):
        table.replace_dates(
            expand_records(flagged_df.filter("NOT over_limit"), TOLERANT, key_cols),
            dates,
        )
        table.quarantine(flagged_df.filter("over_limit"), dates)
        replace_partitions(
            flagged_df.select(*report_cols, "dt"),
            report_dir,
            ["dt"],
            [(d,) for d in dates],
        )
    return (
        table.spark.read.schema(flagged_df.select(report_cols).schema)
        .orc(report_dir)
        .select(report_cols)
    )


def recover_rejects(
    lines: DataFrame,
    output_dir: str,
    schema: StructType | str = StructType(),
    line_format: LineFormat = DEFAULT_LINE_FORMAT,
) -> DataFrame:
    """Recover records that were rejected only because their JSON contains the separator.

    They are written to ``<output>/recovered=true`` with separators in the payload JSON-escaped,
    so any load can ingest them directly. Other lines with too many fields are written unchanged
    to ``recovered=false``. Returns both groups with their fields, the top-level keys in
    ``schema`` and the ``recovered`` flag.
    """
    parsed_df = parse_fields(reframe_extra_fields(lines, line_format), schema)
    parsed_df = materialise(
        parsed_df.withColumnRenamed("parsed", "recovered"), "overlong"
    )
    escaped_separator = "".join(
        f"\\u{ord(character):04x}" for character in line_format.separator
    )
    payload = F.replace(
        "payload", F.lit(line_format.separator), F.lit(escaped_separator)
    )
    repaired_line = F.concat_ws(line_format.separator, *line_format.header, payload)
    output_line = (
        F.when(F.col("recovered"), repaired_line).otherwise(F.col("line")).alias("line")
    )
    output_df = parsed_df.select(output_line, "recovered")
    replace_partitions(
        output_df, output_dir, ["recovered"], [("true",), ("false",)], "text"
    )
    return parsed_df
