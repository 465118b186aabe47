"""The jobs that a scheduler starts. A refused run prints its cause and exits with status 1."""

from __future__ import annotations

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from rowmill.errors import LoadError
from rowmill.jobs.compaction import TARGET_FILE_BYTES, compact_table
from rowmill.jobs.late_files import IncrementalFileLoader
from rowmill.jobs.load import append_path, export_rejects, load_date
from rowmill.jobs.quarantine import load_with_quarantine
from rowmill.operators.flatten import STRICT, TOLERANT, FlattenOptions
from rowmill.operators.framing import framed_lines
from rowmill.plans.inference import infer_schema
from rowmill.session import build_session
from rowmill.sources.dated_table import DatedTable
from rowmill.sources.logs import read_logs
from rowmill.sources.schemas import read_schema, save_schema
from rowmill.streaming.control import stream_log_files
from rowmill.streaming.loads import start_append_stream

_ARGUMENTS = {
    "input_dir": "the folder that holds a subfolder of log files per date",
    "input_path": "a log file, a folder or a pattern",
    "output_dir": "the folder that holds the tables",
    "date": "the date, as yyyyMMdd",
    "table": "the table's name: upper case in file names, lower case in the output",
    "fields": "a SQL select list over the flat columns, or * for all of them",
    "schema_file": "where to save the schema",
}


def load(spark: SparkSession, args: Namespace) -> None:
    """Flatten one date's log files and replace that date of the table."""
    run = (args.input_dir, args.output_dir, args.date, args.table, args.fields)
    load_date(spark, *run, _options(spark, args), cache=args.cache)


def append(spark: SparkSession, args: Namespace) -> None:
    """Flatten the log files at a path and add the rows to one date of the table."""
    run = (args.input_path, args.output_dir, args.date, args.table, args.fields)
    append_path(
        spark, *run, _options(spark, args), files=args.files or None, cache=args.cache
    )


def rejects(spark: SparkSession, args: Namespace) -> None:
    """Keep the lines of one date that have a wrong number of fields, as text."""
    export_rejects(spark, args.input_dir, args.output_dir, args.date, args.table)


def salvage(spark: SparkSession, args: Namespace) -> None:
    """Load all that can be loaded of one date, set the rest aside, and print where lines went."""
    account = load_with_quarantine(
        spark, args.input_dir, args.output_dir, args.date, args.table
    )
    print(json.dumps(account._asdict()))


def intake(spark: SparkSession, args: Namespace) -> None:
    """Load each log file of an earlier date that has not been taken yet."""
    table = DatedTable(spark, args.output_dir, args.table)
    IncrementalFileLoader(
        args.input_dir, table, args.fields, _options(spark, args)
    ).run(datetime.now(UTC))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Append log files to the table as they appear. Needs --schema."""
    lines = stream_log_files(spark, args.input_dir, args.table)
    table = DatedTable(spark, args.output_dir, args.table)
    query = start_append_stream(
        lines, table.path, args.fields, _options(spark, args), every=args.every
    )
    query.awaitTermination()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files in each date of the table."""
    table = DatedTable(spark, args.output_dir, args.table)
    for compacted in compact_table(table, args.target_mb * 2**20):
        print(json.dumps(compacted._asdict()))


def infer(spark: SparkSession, args: Namespace) -> None:
    """Infer the schema of the payloads at a path, print it and save it for later loads."""
    schema = infer_schema(framed_lines(read_logs(spark, args.input_path)))
    save_schema(spark, schema, args.schema_file)
    print(schema.treeString())


def _options(spark: SparkSession, args: Namespace) -> FlattenOptions:
    return (TOLERANT if args.tolerant else STRICT).but(
        prefix=not args.no_prefix,
        normalise=not args.keep_structs,
        schema=args.schema and read_schema(spark, args.schema),
        hints=args.hints and read_schema(spark, args.hints),
    )


def _add_common_options(
    job: ArgumentParser, needs_schema: bool = False
) -> ArgumentParser:
    for flag, meaning in {
        "--tolerant": "leave out malformed payloads and bad elements instead of failing",
        "--no-prefix": "do not put the parent's key in front of nested keys",
        "--keep-structs": "store nested objects as struct columns",
    }.items():
        job.add_argument(flag, action="store_true", help=meaning)
    known = job.add_mutually_exclusive_group(required=needs_schema)
    known.add_argument(
        "--schema", metavar="FILE", help="a saved schema; nothing is inferred"
    )
    if needs_schema:
        job.set_defaults(hints=None)
    else:
        known.add_argument(
            "--hints", metavar="FILE", help="a saved schema for some of the keys"
        )
    return job


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rowmill", description=__doc__)
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(
        run: Callable[[SparkSession, Namespace], None], *arguments: str
    ) -> ArgumentParser:
        job = jobs.add_parser(run.__name__, help=run.__doc__, description=run.__doc__)
        job.set_defaults(run=run)
        for name in arguments:
            job.add_argument(name, help=_ARGUMENTS[name])
        return job

    daily = add(load, "input_dir", "output_dir", "date", "table", "fields")
    appending = add(append, "input_path", "output_dir", "date", "table", "fields")
    for job in (daily, appending):
        _add_common_options(job).add_argument(
            "--cache",
            action="store_true",
            help="read the files once, for inference and writing",
        )
    appending.add_argument(
        "--files",
        type=int,
        default=1,
        help="data files to add; 0 for one per input split",
    )
    add(rejects, "input_dir", "output_dir", "date", "table")
    add(salvage, "input_dir", "output_dir", "date", "table")
    _add_common_options(add(intake, "input_dir", "output_dir", "table", "fields"))
    streaming = add(stream, "input_dir", "output_dir", "table", "fields")
    _add_common_options(streaming, needs_schema=True).add_argument(
        "--every",
        help="an interval such as '1 minute'; without it, stop when all is taken",
    )
    add(compact, "output_dir", "table").add_argument(
        "--target-mb",
        type=int,
        default=TARGET_FILE_BYTES // 2**20,
        help="the size of a file",
    )
    add(infer, "input_path", "schema_file")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session(
        f"rowmill-{args.run.__name__}"
    )
    try:
        args.run(spark, args)
    except LoadError as error:
        print(f"{error.status}: {error}", file=sys.stderr)
        return 1
    return 0
