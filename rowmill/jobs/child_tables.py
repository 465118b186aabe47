"""Load a log into a parent table and one child table per array, storing each value once.

The flat load repeats a record's values across all of its rows and drops records whose arrays are
empty. Child tables avoid both double counting and lost records, at the cost of a join on read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowmill.functions.sql import column
from rowmill.operators.children import split_arrays
from rowmill.operators.framing import DEFAULT_LINE_FORMAT
from rowmill.operators.names import check_unique_names
from rowmill.operators.records import read_records
from rowmill.plans.reuse import materialise
from rowmill.plans.types import to_struct_type
from rowmill.session import run_concurrently
from rowmill.sources.dated_table import DatedTable, to_table_name


def load_child_tables(
    lines: DataFrame,
    output_dir: str,
    name: str,
    dates: Sequence[str],
    schema: StructType | str,
) -> list[DatedTable]:
    """Overwrite ``dates`` in the parent table ``name`` and in each array's ``<name>_<path>`` table.

    The join keys are ``line_id`` and the array indexes. Payloads are parsed once, and each table
    reads only its own columns from the materialised result. Returns the tables.
    """
    spark = lines.sparkSession
    join_keys = ["dt", "line_id"]
    fields = map(
        column,
        dict.fromkeys(
            [*join_keys, *DEFAULT_LINE_FORMAT.header, *to_struct_type(schema).names]
        ),
    )
    records = read_records(lines.withColumn("dt", F.col("folder")), schema).select(
        *fields
    )
    outputs = list(split_arrays(materialise(records, "records"), join_keys))
    check_unique_names([path for path, _ in outputs])

    def write_table(output: tuple[str, DataFrame]) -> DatedTable:
        path, df = output
        table_name = to_table_name(f"{name}_{path}".lower()) if path else name
        table = DatedTable(spark, output_dir, table_name)
        table.replace_dates(df, dates)
        return table

    return run_concurrently(spark, write_table, outputs)
