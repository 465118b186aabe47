"""Date-partitioned ORC tables, stored as ``<output>/<table>/dt=<date>``."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from rowmill.errors import InvalidFieldListError, LoadError
from rowmill.functions.sql import quoted
from rowmill.operators.names import ORIGIN_METADATA_KEY, check_unique_names
from rowmill.operators.projection import conform_to_schema, create_empty_df
from rowmill.plans.types import to_struct_type, rename_fields, is_same_type, widen
from rowmill.session import run_concurrently
from rowmill.sources.files import HadoopFileSystem

# Folders next to the date partitions, for exported rejects, unframed and quarantined lines, and
# partition rewrites. Other readers of the table ignore folders that start with an underscore.
REJECT_FOLDER = "errRecode"
UNFRAMED_FOLDER = "_unframed"
QUARANTINE_FOLDER = "_quarantine"
REWRITE_FOLDER = "_rewrites"

# Placeholder name for an empty key, because ORC cannot store an unnamed column.
UNNAMED_FIELD = "_unnamed"

# Disable dictionary encoding: compression already handles the parent values repeated in flattened
# rows. Dictionaries make the files about 20% smaller, but more than double the write time.
ORC_OPTIONS = {"orc.dictionary.key.threshold": "0"}

# Only Spark's V2 reader pushes counts down to the ORC footers. Disabling artifact isolation lets
# the counting sessions share compiled code.
_COUNT_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.orc.aggregatePushdown": "true",
    "spark.sql.artifact.isolation.enabled": "false",
}

_DATE_FIELD = StructField("dt", StringType())
_FOLDER_NAME_PATTERN = re.compile(r"[^\W_][\w.-]*")
# Spark includes the same UUID in the name of every file produced by a single write.
_WRITE_ID_PATTERN = re.compile(r"[\da-f]{8}(?:-[\da-f]{4}){3}-[\da-f]{12}")


class _SchemaGroup(NamedTuple):
    """Files or folders that share a schema."""

    schema: StructType
    paths: list[str]


class DatedTable:
    """A date-partitioned table under ``output_dir``, with a lowercased name and no metastore."""

    def __init__(self, spark: SparkSession, output_dir: str, name: str) -> None:
        self.spark = spark
        self.name = _validate_folder_name(name).lower()
        self.path = f"{output_dir.rstrip('/')}/{self.name}"
        self.files = HadoopFileSystem(spark, self.path)

    def folder(self, date: str) -> str:
        return f"{self.path}/dt={_validate_folder_name(date)}"

    def reject_folder(self, date: str) -> str:
        return f"{self.path}/{REJECT_FOLDER}/{_validate_folder_name(date)}"

    def unframed_folder(self, date: str) -> str:
        return f"{self.path}/{UNFRAMED_FOLDER}/dt={_validate_folder_name(date)}"

    def quarantine_folder(self, date: str) -> str:
        return f"{self.path}/{QUARANTINE_FOLDER}/dt={_validate_folder_name(date)}"

    def dates(self) -> list[str]:
        """Return the partition dates that have data files, in ascending order."""
        written = (
            folder for folder in self._folders() if any(self.files.data_files(folder))
        )
        return [folder.rpartition("/dt=")[2] for folder in written]

    @property
    def is_streamed(self) -> bool:
        """Whether a stream writes the table. Then only the files in its commit log count."""
        return self.files.exists(f"{self.path}/_spark_metadata")

    def replace(self, date: str, rows: DataFrame) -> None:
        """Overwrite one date partition with ``rows``, even if ``rows`` is empty."""
        self.replace_dates(rows.select("*", F.lit(date).alias("dt")), [date])

    def replace_dates(self, rows: DataFrame, dates: Iterable[str] = ()) -> None:
        """Overwrite each ``dt`` in ``rows`` in one job, and truncate any ``dates`` without rows."""
        self._before_change()
        replace_partitions(
            to_orc_compatible(rows), self.path, ["dt"], _to_partition_values(dates)
        )

    def quarantine(self, lines: DataFrame, dates: Iterable[str]) -> None:
        """Overwrite the quarantine partitions for ``dates`` with ``lines``, as plain text."""
        root = f"{self.path}/{QUARANTINE_FOLDER}"
        replace_partitions(
            lines.select("line", "dt"),
            root,
            ["dt"],
            _to_partition_values(dates),
            "text",
        )

    def append(self, date: str, rows: DataFrame, files: int | None = None) -> None:
        """Append ``rows`` with their own schema, in ``files`` files (default: one per task)."""
        rows = self.appendable(rows)
        write_orc(
            rows.repartition(files) if files else rows, self.folder(date), "append"
        )

    def appendable(self, rows: DataFrame) -> DataFrame:
        """Return ORC-compatible ``rows``. Raises if they cannot be appended to this table."""
        self._before_change()
        check_unique_names([_DATE_FIELD.name, *rows.columns])
        return to_orc_compatible(rows)

    def draft_folder(self, date: str) -> str:
        """Return a unique staging path for rewriting a partition before calling ``swap_in``."""
        self._before_change()
        return f"{self.path}/{REWRITE_FOLDER}/{_validate_folder_name(date)}/{uuid.uuid4().hex}/new"

    def swap_in(self, date: str, staging_dir: str) -> None:
        """Replace a partition with ``staging_dir``, backing it up to a sibling folder, ``old``.

        If interrupted between the two renames, the swap is completed on the next table access.
        """
        self.files.move(self.folder(date), _backup_path(staging_dir))
        self._finish_swap(staging_dir)

    def adopt(self, date: str, source_dir: str) -> None:
        """Replace a partition by moving in a folder of ORC files from the same file system."""
        self._before_change()
        if self.files.exists(self.folder(date)):
            staging_dir = self.draft_folder(date)
            self.files.move(source_dir, staging_dir)
            self.swap_in(date, staging_dir)
        else:
            self.files.move(source_dir, self.folder(date))

    def schema_of(self, date: str) -> StructType | None:
        """Return a partition's merged schema with widened types, or None if it has no files."""
        schemas = [group.schema for group in self._batches([date])]
        return reduce(widen, schemas) if schemas else None

    def count(self, date: str) -> int:
        return count_orc_rows(self.spark, self.folder(date))

    def read(
        self, schema: StructType | str | None = None, dates: Sequence[str] | None = None
    ) -> DataFrame:
        """Read all or selected partitions, merging schemas across writes. ``dt`` is a string.

        Columns are merged by name and conflicting types are widened, or conformed to ``schema`` if
        one is given. Writes with the same schema share a scan, and ``dt`` filters prune partitions.
        """
        groups = self._batches(self.dates() if dates is None else dates)
        target = schema or reduce(
            widen, (group.schema for group in groups), StructType([_DATE_FIELD])
        )
        if self.is_streamed:
            return self.scan(target)
        conformed = [
            conform_to_schema(self._scan_batch(group), target) for group in groups
        ]
        return reduce(
            DataFrame.union, conformed or [create_empty_df(self.spark, target)]
        )

    def register(self) -> None:
        """Register the existing partitions as a temporary view named after the table."""
        self.read().createOrReplaceTempView(quoted(self.name))

    def scan(self, schema: StructType | str) -> DataFrame:
        """Read the columns in ``schema`` from all partitions. Stored types must match exactly."""
        read_schema = to_struct_type(schema)
        folders = [self.path] if self.is_streamed else self._folders()
        if not folders:
            return create_empty_df(self.spark, read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.orc(folders).selectExpr(*map(quoted, read_schema.names))

    def row_counts(self) -> DataFrame:
        """Return the ``row_count`` of each non-empty ``dt`` without reading any data columns."""
        return self.scan("dt string").groupBy("dt").agg(F.count("*").alias("row_count"))

    def read_rejects(self) -> DataFrame:
        """Read the exported unframed lines for all dates, as ``dt`` and ``line``."""
        folders = [
            folder.path for folder in self.files.glob(f"{self.path}/{REJECT_FOLDER}/*")
        ]
        date = F.element_at(F.split("_metadata.file_path", "/"), -2)
        return (
            self.spark.read.schema("line string")
            .text(folders)
            .select(date.alias("dt"), "line")
        )

    def _batches(self, dates: Sequence[str]) -> list[_SchemaGroup]:
        """Group the data paths of the given partitions by schema."""
        groups: dict[str, _SchemaGroup] = {}
        for partition_groups in run_concurrently(self.spark, self._batches_of, dates):
            for schema, paths in partition_groups:
                groups.setdefault(schema.json(), _SchemaGroup(schema, [])).paths.extend(
                    paths
                )
        fields = [field for group in groups.values() for field in group.schema]
        non_string_cols = {
            field.name.lower() for field in fields if field.dataType != StringType()
        }
        return [
            self._without_void_columns(group, non_string_cols)
            for group in groups.values()
        ]

    def _batches_of(self, date: str) -> list[_SchemaGroup]:
        """Group a partition's files by write, reading each write's schema from one file footer."""
        writes = defaultdict(list)
        is_streamed = self.is_streamed
        for file in self.files.data_files(self.folder(date)):
            write_id = _WRITE_ID_PATTERN.search(file.name)
            writes[is_streamed or (write_id[0] if write_id else file.name)].append(
                file.path
            )
        groups = [
            _SchemaGroup(self.spark.read.orc(paths[0]).schema, paths)
            for paths in writes.values()
        ]
        if len({group.schema.json() for group in groups}) == 1:
            return [_SchemaGroup(groups[0].schema, [self.folder(date)])]
        return groups

    def _without_void_columns(
        self, group: _SchemaGroup, non_string_cols: set[str]
    ) -> _SchemaGroup:
        """Drop all-null columns stored as strings, so they do not widen types from other writes."""
        null_fields = [
            field
            for field in group.schema
            if field.dataType == StringType() and field.name.lower() in non_string_cols
            if self._scan_batch(group)
            .filter(f"{quoted(field.name)} IS NOT NULL")
            .isEmpty()
        ]
        return group._replace(
            schema=StructType([f for f in group.schema if f not in null_fields])
        )

    def _scan_batch(self, group: _SchemaGroup) -> DataFrame:
        reader = self.spark.read.schema(StructType([*group.schema, _DATE_FIELD]))
        return reader.option("basePath", self.path).orc(group.paths)

    def _folders(self) -> list[str]:
        self._finish_swaps()
        return [folder.path for folder in self.files.glob(f"{self.path}/dt=*")]

    def _before_change(self) -> None:
        if self.is_streamed:
            raise LoadError(
                f"a stream writes {self.path}; its readers would not see other changes"
            )
        self._finish_swaps()

    def _finish_swaps(self) -> None:
        for staging_dir in self.files.glob(f"{self.path}/{REWRITE_FOLDER}/*/*/new"):
            if self.files.exists(_backup_path(staging_dir.path)):
                self._finish_swap(staging_dir.path)

    def _finish_swap(self, staging_dir: str) -> None:
        date = staging_dir.split("/")[-3]
        try:
            self.files.move(staging_dir, self.folder(date))
        except OSError:
            # If the staging folder is gone, a concurrent caller already completed the swap.
            if self.files.exists(staging_dir):
                raise


def count_partition_rows(
    spark: SparkSession, tables: Sequence[DatedTable]
) -> DataFrame:
    """Return ``row_count`` per ``table_name`` and ``dt`` in one scan that reads no data columns."""
    patterns = [f"{table.path}/dt=*" for table in tables]
    matched = [
        pattern
        for table, pattern in zip(tables, patterns)
        if any(table.files.glob(pattern))
    ]
    df = spark.read.schema("unread string").orc(matched, recursiveFileLookup=True)
    path_parts = F.split(F.url_decode("file_path"), "/")
    return (
        df.groupBy(F.col("_metadata.file_path").alias("file_path"))
        .count()
        .groupBy(
            F.element_at(path_parts, -3).alias("table_name"),
            F.substring_index(F.element_at(path_parts, -2), "=", -1).alias("dt"),
        )
        .agg(F.sum("count").alias("row_count"))
    )


def replace_partitions(
    rows: DataFrame,
    root: str,
    partition_cols: Sequence[str],
    expected: Iterable[Sequence[str]] = (),
    file_format: str = "orc",
) -> None:
    """Overwrite the partitions in ``rows``, and truncate ``expected`` partitions with no new rows.

    Spark writes to a staging folder and swaps partitions only when the whole job has succeeded,
    so a failed run preserves the old rows. Dynamic overwrite also skips partitions with no new
    rows, so those are overwritten separately.
    """
    fs = HadoopFileSystem(rows.sparkSession, root)
    folders = [
        "/".join([root, *map("{}={}".format, partition_cols, values)])
        for values in expected
    ]
    old_files = {folder: next(fs.data_files(folder), None) for folder in folders}
    writer = rows.write.options(**ORC_OPTIONS, partitionOverwriteMode="dynamic")
    writer.save(root, file_format, "overwrite", list(partition_cols))
    for folder, old_file in old_files.items():
        if next(fs.data_files(folder), None) == old_file:
            rows.drop(*partition_cols).limit(0).write.save(
                folder, file_format, "overwrite"
            )


def write_orc(rows: DataFrame, folder: str, mode: str = "error") -> None:
    rows.write.options(**ORC_OPTIONS).orc(folder, mode)


def count_orc_rows(spark: SparkSession, folder: str) -> int:
    """Count the rows in a folder of ORC files, reading only the file footers."""
    # Use a separate session so that these settings do not affect loads in other threads.
    count_session = spark.newSession()
    for name, value in _COUNT_PUSHDOWN_SETTINGS.items():
        count_session.conf.set(name, value)
    return count_session.read.orc(folder).count()


def to_orc_compatible(rows: DataFrame) -> DataFrame:
    """Cast ``rows`` to ORC-compatible types. Raises ``DuplicateColumnError`` if names collide.

    Untyped NULLs become strings, and unnamed fields are renamed to ``UNNAMED_FIELD``. Structs
    without fields hold no data and are dropped.
    """
    renamed_schema = rename_fields(
        rows.schema, "", lambda _, name: name or UNNAMED_FIELD
    )
    if not is_same_type(renamed_schema, rows.schema):
        rows = rows.select(F.struct("*").cast(renamed_schema).alias("row")).select(
            "row.*"
        )
    schema = _to_orc_type(rows.schema)
    if schema is None:
        raise InvalidFieldListError("the field list gives no column that can be stored")
    return (
        rows if is_same_type(schema, rows.schema) else conform_to_schema(rows, schema)
    )


def _to_orc_type(data_type: DataType) -> DataType | None:
    if isinstance(data_type, StructType):
        check_unique_names(
            data_type.names,
            [f.metadata.get(ORIGIN_METADATA_KEY, f.name) for f in data_type],
        )
        types = {field.name: _to_orc_type(field.dataType) for field in data_type}
        fields = [
            StructField(name, dtype)
            for name, dtype in types.items()
            if dtype is not None
        ]
        return StructType(fields) if fields else None
    if isinstance(data_type, ArrayType):
        element_type = _to_orc_type(data_type.elementType)
        return None if element_type is None else ArrayType(element_type)
    return StringType() if isinstance(data_type, NullType) else data_type


def to_table_name(text: str) -> str:
    """Convert arbitrary text to a valid table name. Distinct inputs get distinct names."""
    if (
        _FOLDER_NAME_PATTERN.fullmatch(text)
        and text == text.lower()
        and len(text) <= 64
    ):
        return text
    slug = "_".join(re.findall(r"[a-z0-9]+", text.lower()))[:48]
    return f"{slug or 'table'}-{hashlib.sha256(text.encode()).hexdigest()[:16]}"


def _backup_path(staging_dir: str) -> str:
    return staging_dir.removesuffix("new") + "old"


def _to_partition_values(dates: Iterable[str]) -> list[tuple[str]]:
    return [(_validate_folder_name(date),) for date in dates]


def _validate_folder_name(name: str) -> str:
    if not _FOLDER_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} cannot name a folder: use letters, digits, '_', '.' and '-'"
        )
    return name
