"""Streaming queries that append to ORC tables.

Spark's file sink records each micro-batch in a commit log in the table's folder. Spark readers
use that log, so they see every row exactly once, even after retries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowmill.operators.flatten import FlattenOptions, flatten_dated
from rowmill.operators.framing import DEFAULT_LINE_FORMAT, framed_lines
from rowmill.operators.records import parse_fields, record_digest
from rowmill.session import temporary_settings
from rowmill.sources.dated_table import ORC_OPTIONS, to_orc_compatible
from rowmill.streaming.control import start

# RocksDB spills large state to disk, and changelog checkpointing saves only each batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_append_stream(
    lines: DataFrame,
    output_dir: str,
    fields: str,
    options: FlattenOptions,
    passthrough_cols: Sequence[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Flatten incoming lines and append ``fields`` to the ``dt`` partition given by ``folder``.

    The schema cannot be inferred from a stream, so ``options`` must declare one. The query is
    stateless and needs no shuffle.
    """
    if options.schema is None:
        raise ValueError("a streaming load needs a declared schema")
    flattened = to_orc_compatible(
        flatten_dated(lines, fields, options, keep=passthrough_cols)
    )
    return start(
        _orc_writer(flattened, output_dir).partitionBy("dt"), output_dir, every
    )


def start_dedup_stream(
    lines: DataFrame,
    output_dir: str,
    schema: StructType | str = StructType(),
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate records and append their fields and the top-level keys in ``schema``.

    Duplicates can arrive at any time, so state never expires. It holds only 32-byte digests and is
    stored on disk. Each task first deduplicates locally, without state, so a line resent millions
    of times does not cause skew. Parsing runs only after deduplication.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    framed = framed_lines(lines).select(
        *DEFAULT_LINE_FORMAT.header, "payload", record_digest()
    )
    deduplicated = framed.mapInArrow(deduplicate_batches, framed.schema).dropDuplicates(
        ["digest"]
    )
    records = (
        parse_fields(deduplicated.drop("digest"), schema)
        .filter("parsed")
        .drop("parsed")
    )
    # A query copies the session config when it starts, so the settings can be restored afterwards.
    with temporary_settings(lines.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return start(_orc_writer(records, output_dir), output_dir, every)


def _orc_writer(df: DataFrame, output_dir: str) -> DataStreamWriter:
    return df.writeStream.format("orc").options(**ORC_OPTIONS, path=output_dir)
