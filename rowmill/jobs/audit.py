"""Reconcile a stored table against its raw log and check that external readers get the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rowmill.functions.sql import column
from rowmill.operators.flatten import TOLERANT, FlattenOptions, flatten_dated
from rowmill.sources.dated_table import DatedTable


def audit_table(
    table: DatedTable, lines: DataFrame, fields: str, options: FlattenOptions = TOLERANT
) -> DataFrame:
    """Return the distinct rows whose ``stored_rows`` and ``expected_rows`` counts differ.

    Expected rows come from flattening all collected ``lines``, so late files appear as missing rows
    and repeated appends as extra rows. The comparison is null-safe. Both sides are counted in one
    aggregation, which combines duplicates map-side. Nothing is written.
    """
    flat_df = flatten_dated(lines, fields, options, table=table.name)
    expected_df = flat_df.select("dt", *map(column, flat_df.columns[:-1]))
    stored_df = table.read(expected_df.schema)
    combined_df = stored_df.select(
        F.struct("*").alias("row"), F.lit(True).alias("is_stored")
    ).union(expected_df.select(F.struct("*"), F.lit(False)))
    counts_df = combined_df.groupBy("row").agg(
        F.expr("count_if(is_stored) AS stored_rows"),
        F.expr("count_if(NOT is_stored) AS expected_rows"),
    )
    mismatched_df = counts_df.filter("stored_rows <> expected_rows")
    return mismatched_df.select("row.*", "stored_rows", "expected_rows")


def validate_directly_readable(table: DatedTable) -> None:
    """Raise if reading the table path directly as ORC does not match ``table.read()``."""

    def compute_fingerprint(df: DataFrame) -> Row:
        df = df.withColumn("dt", F.col("dt").try_cast("bigint"))
        row_hash = F.xxhash64(*map(column, sorted(df.columns))).cast("decimal(28,0)")
        return df.agg(F.count("*"), F.sum(row_hash)).first()

    if table.dates() and compute_fingerprint(
        table.spark.read.orc(table.path)
    ) != compute_fingerprint(table.read()):
        raise RuntimeError(
            f"{table.path} does not read as one table; give its loads equal types"
        )
