"""Flatten delimited logs with nested JSON payloads into date-partitioned ORC tables on Spark."""

from rowmill.errors import LoadError
from rowmill.jobs.quarantine import load_with_quarantine
from rowmill.operators.aggregates import int_sum, token_counts
from rowmill.operators.branch import branch_explode
from rowmill.operators.flatten import STRICT, TOLERANT, FlattenOptions, flatten_lines
from rowmill.operators.framing import LineFormat, framed_lines
from rowmill.operators.normalise import cross_explode, flatten_structs, normalise
from rowmill.operators.records import read_records
from rowmill.operators.rename import prefix_rename
from rowmill.plans.inference import infer_schema
from rowmill.session import build_session
from rowmill.sources.dated_table import DatedTable
from rowmill.sources.logs import read_dated_logs, read_logs

__all__ = [
    "STRICT",
    "TOLERANT",
    "DatedTable",
    "FlattenOptions",
    "LineFormat",
    "LoadError",
    "branch_explode",
    "build_session",
    "cross_explode",
    "flatten_lines",
    "flatten_structs",
    "framed_lines",
    "infer_schema",
    "int_sum",
    "load_with_quarantine",
    "normalise",
    "prefix_rename",
    "read_dated_logs",
    "read_logs",
    "read_records",
    "token_counts",
]
