"""Date-partitioned tables bucketed by a join key, so joins avoid shuffling the stored data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.errors import LoadError
from rowmill.functions.sql import column, to_ddl, literal, quoted
from rowmill.sources.dated_table import DatedTable

# Each task reads one bucket's keys across all dates, so large tables need thousands of buckets.
DEFAULT_BUCKETS = 8


def is_bucketed(table: DatedTable) -> bool:
    return table.files.exists(_bucket_metadata_path(table))


def append_new_keys(
    table: DatedTable,
    date: str,
    df: DataFrame,
    key: str,
    num_buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Append rows to the ``date`` partition, skipping those whose ``key`` exists in any partition.

    Only ``df`` is shuffled. The first append fixes ``num_buckets`` for the table. Spark reads
    bucketing metadata only from its catalog, so the directory is registered as an external table
    for the duration of the call. Dropping that table leaves the files untouched.
    """
    spark, df = table.spark, table.appendable(df)
    metadata = table.files.read_json(_bucket_metadata_path(table))
    if metadata is None:
        if table.dates():
            raise LoadError(f"{table.path} holds files that are no buckets")
        table.files.write_json(
            _bucket_metadata_path(table), metadata := {"buckets": num_buckets}
        )

    temp_name, (table_dir,) = f"rowmill_{uuid.uuid4().hex}", table.files.glob(
        table.path
    )
    columns_ddl = ", ".join(
        f"{quoted(field.name)} {to_ddl(field.dataType)}" for field in df.schema
    )
    spark.sql(
        f"CREATE TABLE {temp_name} ({columns_ddl}, dt string) USING orc PARTITIONED BY (dt) "
        f"CLUSTERED BY ({quoted(key)}) INTO {metadata['buckets']} BUCKETS "
        f"LOCATION {literal(table_dir.path)}"
    )
    try:
        spark.catalog.recoverPartitions(temp_name)
        existing_df = (
            spark.table(temp_name)
            .select(column(key), F.lit(True).alias(temp_name))
            .hint("merge")
        )
        # Catalyst would push an anti join below the repartition and then shuffle both sides.
        joined_df = df.repartition(metadata["buckets"], column(key)).join(
            existing_df, key, "left"
        )
        new_rows_df = joined_df.filter(F.col(temp_name).isNull())
        new_rows_df.select(*map(column, df.columns), F.lit(date)).write.insertInto(
            temp_name
        )
    finally:
        spark.sql(f"DROP TABLE {temp_name}")


def _bucket_metadata_path(table: DatedTable) -> str:
    return f"{table.path}/_buckets.json"
