"""Helpers to avoid recomputation and to collect small planning results with a row limit."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from rowmill.errors import LimitExceededError
from rowmill.session import new_scratch_path

# More than a century of daily folders.
MAX_DATES = 50_000


def with_column_evaluated_once(
    df: DataFrame, name: str, value: Column | str
) -> DataFrame:
    """Add an expensive column, given as a Column or as SQL, so that it is evaluated once per row.

    Catalyst inlines a regular column's expression into every filter on it. It cannot inline
    generator output, so the value is exploded from a single-element array.
    """
    expression = F.expr(value) if isinstance(value, str) else value
    return df.select("*", F.explode(F.array(expression)).alias(name))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` in memory or on disk until the context exits. Lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def reuse_shuffle(df: DataFrame) -> DataFrame:
    """Return an equivalent DataFrame whose shuffle files are reused across actions.

    Spark reuses them between jobs on the same RDD, but plans a new RDD for each DataFrame action.
    Nothing extra is stored, lost files are recomputed, and a plan without a shuffle is rescanned.
    Filter and select first: later operations are not pushed down to the scan.
    """
    spark, jdf = df.sparkSession, df._jdf
    # ``df.rdd`` would serialize every row through Python.
    internal_rdd = jdf.queryExecution().toRdd()
    shared_jdf = spark._jsparkSession.internalCreateDataFrame(
        internal_rdd, jdf.schema(), False
    )
    return DataFrame(shared_jdf, spark)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer the
    actual size of the result when it chooses a join strategy.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, label)
    df.write.parquet(scratch_path)
    return spark.read.schema(df.schema).parquet(scratch_path)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising rather than truncating if they exceed ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise LimitExceededError(f"more than {limit} {description}")
    return rows


def collect_distinct_dates(df: DataFrame, column: str = "folder") -> list[str]:
    """Return the distinct dates in a column, in ascending order."""
    rows = collect_bounded(df.select(column).distinct(), MAX_DATES, "dates")
    return sorted(row[0] for row in rows)


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame of run results, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
