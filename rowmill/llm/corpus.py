"""Read a corpus, build row keys, and join operator results back to the documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.llm.joins import join_lookup
from rowmill.sources.files import HadoopFileSystem
from rowmill.sources.tables import read_table, table_path

# In bytes: the minimum input split under Spark's defaults, and the minimum input to justify a task.
_SMALLEST_SPLIT, _WORTH_A_TASK = 4 * 2**20, 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning if it is too small for one split per core."""
    path = table_path(data_dir, "documents")
    documents = read_table(spark, data_dir, "documents")
    size_bytes = HadoopFileSystem(spark, path).size(path)
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _WORTH_A_TASK)
    if (
        num_partitions > 1
        and size_bytes < num_cores * _SMALLEST_SPLIT
        and len(documents.inputFiles()) < num_partitions
    ):
        return documents.repartition(num_partitions, "doc_id")
    return documents


def row_key(*extra_cols: str) -> Column:
    """Build the composite join key ``key`` from ``doc_id``, a text hash and ``extra_cols``.

    This stops rows with duplicate or null ids from receiving each other's results. Struct equality
    is null-safe for its fields, so joins on this key drop no rows.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"), *extra_cols).alias(
        "key"
    )


def wrap_documents(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Wrap each row in a ``document`` struct to avoid name collisions, and add its ``row_key``."""
    return documents.select(F.struct("*").alias("document"), row_key(*extra_cols))


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Wrap the documents and left join them to the materialised ``results`` on ``key``."""
    return join_lookup(wrap_documents(documents), results, ["key"], "left")


def unwrap_documents(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Unpack the ``document`` struct and add ``results``, replacing fields of the same name."""
    field_names = df.schema["document"].dataType.names
    document_cols = [
        results.get(name.lower(), F.col("document")[name]).alias(name)
        for name in field_names
    ]
    existing_names = {name.lower() for name in field_names}
    new_cols = [
        value.alias(name)
        for name, value in results.items()
        if name not in existing_names
    ]
    return df.select(*document_cols, *new_cols)


def deterministic_uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a pseudo-random number in [0, 1) that is stable across retries."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / 2.0**53


def bounded_sample(
    df: DataFrame, max_rows: int, key_col: str, total_rows: int | None = None
) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` of ``total_rows``, for model fitting.

    Each task filters its rows first, so little more than the sample is shuffled.
    """
    total_rows = df.count() if total_rows is None else total_rows
    sample_score = deterministic_uniform(key_col, F.lit("sample"))
    return (
        df.filter(sample_score < (1.2 * max_rows + 50) / max(total_rows, 1))
        .orderBy(sample_score)
        .limit(max_rows)
    )
