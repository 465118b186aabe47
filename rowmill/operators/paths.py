"""Profiling payloads without a schema: cells, name collisions, type conflicts and schema drift.

A path identifies a location in a payload: its keys joined by slashes, with ``[]`` for array
elements.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from rowmill.functions.batches import map_documents
from rowmill.functions.sql import column
from rowmill.functions.trees import cells, kind_counts, named_paths
from rowmill.operators.framing import DEFAULT_LINE_FORMAT
from rowmill.plans.columns import RowPlan
from rowmill.plans.inference import PayloadProfile, profile_payloads_by
from rowmill.plans.layout import Layout, format_path
from rowmill.plans.reuse import create_report_df
from rowmill.plans.types import to_struct_type

_KIND_COUNTS_SCHEMA = (
    "array<struct<path: string, value_kind: string, value_count: bigint>>"
)
_NAMED_PATHS_SCHEMA = "array<struct<path: string, flat_name: string>>"
_CELLS_SCHEMA = (
    "array<struct<path: string, positions: string, flat_name: string, value_kind: string, "
    "cell_value: string>>"
)
_DRIFT_SCHEMA = (
    "dt string, path string, previous_dt string, drift string, kinds_before string, "
    "kinds_after string"
)
_NON_SCALAR_TYPES = {"OBJECT", "ARRAY", "VOID"}
_NON_NUMERIC_TYPES = {*_NON_SCALAR_TYPES, "STRING", "BOOLEAN"}


def count_path_kinds(framed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per record, ``path`` and ``value_kind``, with its ``value_count``.

    Counting these rows gives record counts without having to shuffle record IDs.
    """
    counts_expr = map_documents(kind_counts, _KIND_COUNTS_SCHEMA)
    return framed_df.select(*map(column, keep), F.inline(counts_expr))


def flatten_to_cells(framed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per scalar or null in each record, with its path and flat column name.

    ``positions`` holds the value's index in each enclosing array. ``cell_value`` is a string;
    numbers use plain decimal notation with no loss of precision.
    """
    return framed_df.select(
        *map(column, keep), F.inline(map_documents(cells, _CELLS_SCHEMA))
    )


def find_mixed_type_paths(
    framed_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Find paths with multiple non-null value kinds, with counts and the first line ID per kind.

    Records are grouped by the ``within`` columns, and each group is checked separately.
    """
    kind_counts_df = (
        count_path_kinds(framed_df, keep=[*within, "line_id"])
        .filter("value_kind <> 'null'")
        .groupBy(*within, "path", "value_kind")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.count("*").alias("records"),
            F.min("line_id").alias("first_line_id"),
        )
    )
    return _filter_duplicate_keys(kind_counts_df, *within, "path")


def find_name_collisions(framed_df: DataFrame) -> DataFrame:
    """Find scalar paths that share a flat column name with another path, ignoring case."""
    named_paths_df = (
        framed_df.select(
            "folder", F.inline(map_documents(named_paths, _NAMED_PATHS_SCHEMA))
        )
        .groupBy("path", "flat_name", "folder")
        .count()
        .groupBy("path")
        .agg(
            F.min("flat_name").alias("flat_name"),
            F.lower(F.min("flat_name")).alias("clash_name"),
            F.sum("count").alias("records"),
            F.min("folder").alias("first_dt"),
        )
    )
    return _filter_duplicate_keys(named_paths_df, "clash_name")


def _filter_duplicate_keys(df: DataFrame, *key_columns: str) -> DataFrame:
    """Keep rows whose key is duplicated. Each window holds only a path's kinds or name variants."""
    counted_df = df.withColumn(
        "_size", F.count("*").over(Window.partitionBy(*key_columns))
    )
    return counted_df.filter("_size > 1").drop("_size")


def detect_daily_schema_drift(framed_df: DataFrame) -> DataFrame:
    """Report paths whose value kinds differ from those in the previous folder with records."""
    profiles = sorted(profile_payloads_by(framed_df, "folder", fold=False).items())
    daily_kinds = [
        (date, _get_kinds_by_path(profile))
        for date, profile in profiles
        if profile.records
    ]
    changes = []
    for (previous_date, previous_kinds), (date, current_kinds) in pairwise(daily_kinds):
        for path in previous_kinds | current_kinds:
            before = previous_kinds.get(path, "")
            after = current_kinds.get(path, "")
            if before != after:
                drift = (
                    "retyped" if before and after else "removed" if before else "added"
                )
                changes.append((date, path, previous_date, drift, before, after))
    return create_report_df(framed_df.sparkSession, changes, _DRIFT_SCHEMA)


def _get_kinds_by_path(profile: PayloadProfile) -> dict[str, str]:
    kinds_by_path = defaultdict(set)
    for steps, type_names in profile.places.items():
        for name in type_names - {"VOID"}:
            kinds_by_path[format_path(steps)].add(
                name.lower() if name in _NON_NUMERIC_TYPES else "number"
            )
    return {path: ",".join(sorted(kinds)) for path, kinds in kinds_by_path.items()}


def check_field_lists(
    field_lists_df: DataFrame, framed_df: DataFrame, dates: Sequence[str]
) -> DataFrame:
    """Count the source paths of each column named in each ``field_list``, per date."""
    flat_name = RowPlan(Layout()).flat_name
    source_paths = defaultdict(set)
    for date, profile in profile_payloads_by(framed_df, "folder", fold=False).items():
        header_paths = [
            (name,) for name in DEFAULT_LINE_FORMAT.header if profile.records
        ]
        for steps in header_paths + [
            s for s, types in profile.places.items() if types - _NON_SCALAR_TYPES
        ]:
            source_paths[date, flat_name(steps).lower()].add(format_path(steps))
    counts = [
        (*date_and_name, len(paths)) for date_and_name, paths in source_paths.items()
    ]
    path_counts_df = create_report_df(
        framed_df.sparkSession,
        counts,
        "dt string, lower_name string, path_count bigint",
    )
    entries = F.array_distinct(
        F.transform(F.split("field_list", ","), lambda entry: F.trim(entry))
    )
    requested_df = (
        field_lists_df.select(
            "list_name", F.explode(F.array_remove(entries, "")).alias("field_name")
        )
        .withColumn("dt", F.explode(F.lit(list(dates)).cast("array<string>")))
        .withColumn("lower_name", F.lower("field_name"))
    )
    path_count = F.coalesce("path_count", F.lit(0))
    status = (
        F.when(path_count == 0, "missing")
        .when(path_count == 1, "ok")
        .otherwise("shared")
    )
    return requested_df.join(path_counts_df, ["dt", "lower_name"], "left").select(
        "list_name",
        "field_name",
        "dt",
        path_count.alias("path_count"),
        status.alias("verdict"),
    )


def find_undeclared_paths(framed_df: DataFrame, schema: StructType | str) -> DataFrame:
    """Find scalar paths not covered by ``schema``, with their record counts per folder.

    ``flat_name`` is the column that a path would become once declared. Paths nested under a
    declared string field count as covered, because they are stored as JSON text.
    """
    declared_types = dict(iter_schema_paths(to_struct_type(schema)))
    string_paths = [
        path for path, type_name in declared_types.items() if type_name == "string"
    ]
    prefixes = F.lit(
        [path + step for path in string_paths for step in ("/", "[]")]
    ).cast("array<string>")
    path = F.col("path")
    is_covered = path.isin(list(declared_types)) | F.exists(
        prefixes, lambda prefix: path.startswith(prefix)
    )
    return (
        framed_df.select(
            "folder", F.inline(map_documents(named_paths, _NAMED_PATHS_SCHEMA))
        )
        .filter(~is_covered)
        .groupBy(F.col("folder").alias("dt"), "path", "flat_name")
        .agg(F.count("*").alias("records"))
    )


def iter_schema_paths(
    data_type: DataType, path: str | None = None
) -> Iterator[tuple[str, str]]:
    """Yield each path in a schema with its type name: struct, array, bigint, decimal, ..."""
    if path is not None:
        yield path, (
            "bigint" if isinstance(data_type, LongType) else data_type.typeName()
        )
    if isinstance(data_type, ArrayType):
        yield from iter_schema_paths(data_type.elementType, f"{path}[]")
    elif isinstance(data_type, StructType):
        for field in data_type:
            child_path = field.name if path is None else f"{path}/{field.name}"
            yield from iter_schema_paths(field.dataType, child_path)
