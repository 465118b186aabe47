"""Infer the layout of a log from all of its records.

Spark's ``schema_of_variant_agg`` merges record types within each task, so only type strings are
shuffled. Where records have conflicting types at a path, it just reports VARIANT. Any such paths
get an extra pass that aggregates their values by JSON kind. Records nested too deeply for Spark's
types also get an extra pass, after being rewritten as shallow stand-ins.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from rowmill.errors import LimitExceededError
from rowmill.functions.batches import map_documents
from rowmill.functions.documents import (
    MAY_HAVE_EMPTY_ARRAY,
    MAY_HAVE_NULL_AMONG_OBJECTS,
    VariantPath,
    allow_duplicate_keys,
    is_too_deep,
    branches_contain_only_objects,
    parse_document,
)
from rowmill.functions.sql import to_ddl, quoted
from rowmill.functions.stand_ins import folded
from rowmill.functions.trees import typed_places
from rowmill.plans.layout import Layout, PathSteps
from rowmill.plans.reading import read_payload
from rowmill.plans.reuse import collect_bounded, with_column_evaluated_once
from rowmill.plans.types import rename_fields_by_position

# Config key that limits the number of paths in one profile. A log that exceeds the default uses
# data values as keys; a load then skips the keys that it does not select.
MAX_PATHS_CONF_KEY = "spark.rowmill.maxPaths"
_DEFAULT_MAX_PATHS = 100_000
_BYTES_PER_PATH = 100

# A value of the grouping column, such as a date; None when payloads are not grouped.
GroupKey = str | None

_DATE_COLUMNS = ("folder", "dt")
_TYPE_TOKEN = re.compile(
    r"(?:(?:`((?:[^`]|``)*)`|(\w+)): )?([A-Z]+(?:\(\d+,\d+\))?)(<)?|>"
)

# Merged types that hide their input types. For example, 1 and 1.0 merge to a 20-digit integer.
_UNRESOLVED_TYPES = {"VARIANT", *(f"DECIMAL({digits},0)" for digits in range(19, 39))}


@dataclass
class PayloadProfile:
    """Record counts and observed types for a set of framed lines.

    Attributes:
        records, malformed: counts of framed lines whose payload is, or is not, one JSON object.
        null_suspects: count of payloads that may have a null in a branching array, which merged
            types do not show.
        has_deep_records: whether any payload is nested too deeply for Spark's types.
        type_names: the types observed at each path, as named by ``schema_of_variant``.
        unbroken: the paths observed in records with no such null and no empty array.
        is_complete: False if there were more paths than ``MAX_PATHS_CONF_KEY`` allows.
    """

    records: int = 0
    malformed: int = 0
    null_suspects: int = 0
    has_deep_records: bool = False
    type_names: dict[PathSteps, set[str]] = field(default_factory=dict)
    unbroken: set[PathSteps] = field(default_factory=set)
    is_complete: bool = True

    @property
    def places(self) -> dict[PathSteps, set[str]]:
        """The types at each non-root path. Raises if the profile is incomplete."""
        if not self.is_complete:
            raise LimitExceededError(
                f"the payloads have more distinct paths than {MAX_PATHS_CONF_KEY} allows"
            )
        return {path: names for path, names in self.type_names.items() if path}

    @cached_property
    def layout(self) -> Layout:
        return Layout.observed(self.places)

    @property
    def certain_places(self) -> set[PathSteps]:
        """The paths guaranteed to reach an output row. Others may occur only in dropped branches."""
        return set() if self.layout.has_bad_elements else self.unbroken

    def note(
        self,
        base_path: PathSteps,
        type_string: str | None,
        unbroken: bool,
        max_paths: int,
    ) -> list[PathSteps]:
        """Record the type of the values at ``base_path`` and return the unresolved paths."""
        if type_string is None or not self.is_complete:
            self.is_complete = False
            return []
        unresolved = []
        for path, type_name in _parse_type_string(base_path, type_string):
            if type_name in _UNRESOLVED_TYPES and path != base_path:
                unresolved.append(path)
                continue
            self.type_names.setdefault(path, set()).add(type_name)
            if unbroken:
                self.unbroken.add(path)
        self.is_complete = len(self.type_names) + len(unresolved) <= max_paths
        return unresolved if self.is_complete else []


def profile_payloads(
    framed_df: DataFrame, strict: bool = False, fold: bool = True
) -> PayloadProfile:
    """Profile the ``payload`` column, which is NULL for unframed lines.

    ``null_suspects`` and ``unbroken`` require a text scan, so only ``strict`` populates them.
    With ``fold``, a deeply nested record contributes the paths of its shallow stand-in, which is
    what a load needs. Otherwise it contributes its original paths.
    """
    # Merge dates on the driver, so that a type conflict only causes its own date to be reread.
    date_column = next(
        (name for name in _DATE_COLUMNS if name in framed_df.columns), None
    )
    profile = PayloadProfile()
    _update_profiles(
        _select_payloads(framed_df, date_column, strict),
        defaultdict(lambda: profile),
        strict,
        fold,
    )
    return profile


def profile_payloads_by(
    framed_df: DataFrame, group_column: str, strict: bool = False, fold: bool = True
) -> defaultdict[str, PayloadProfile]:
    """Return a profile for each value of ``group_column``, all computed in the same passes."""
    profiles: defaultdict[str, PayloadProfile] = defaultdict(PayloadProfile)
    _update_profiles(
        _select_payloads(framed_df, group_column, strict), profiles, strict, fold
    )
    return profiles


def infer_layout_for_keys(framed_df: DataFrame, keys: Iterable[str]) -> Layout:
    """Infer the layout under the given root keys, skipping the rest of each payload."""
    profile = PayloadProfile()
    with _case_sensitive_tasks(framed_df.sparkSession):
        _resolve_types(
            _select_payloads(framed_df),
            {(None, (key,)) for key in keys},
            {None: profile},
        )
    return profile.layout


def infer_schema(framed_df: DataFrame) -> StructType:
    """Infer the nested payload schema, with original keys, for use as a load's declared schema."""
    return profile_payloads(framed_df, fold=False).layout.to_schema()


def _select_payloads(
    framed_df: DataFrame, group_column: str | None = None, strict: bool = False
) -> DataFrame:
    allow_duplicate_keys(framed_df.sparkSession)
    return framed_df.filter("payload IS NOT NULL").selectExpr(
        f"string({quoted(group_column) if group_column else 'NULL'}) AS part",
        f"{strict} AND {MAY_HAVE_NULL_AMONG_OBJECTS} AS suspect",
        f"{strict} AND NOT (suspect OR {MAY_HAVE_EMPTY_ARRAY}) AS unbroken",
        "payload",
    )


def _update_profiles(
    payloads_df: DataFrame,
    profiles: Mapping[GroupKey, PayloadProfile],
    strict: bool,
    fold: bool,
) -> None:
    """Update the profile of each ``part`` with the counts and types of its payloads."""
    # The text check also flags a null inside a string or a non-branching array. Ruling out these
    # false positives during parsing saves the load a pass over all lines.
    cleared = branches_contain_only_objects("doc") if strict else "false"
    with _case_sensitive_tasks(payloads_df.sparkSession):
        unresolved = _profile_roots(
            payloads_df, profiles, skipped=is_too_deep(), cleared=cleared
        )
        if any(profile.has_deep_records for profile in profiles.values()):
            deep_df, payloads_df = payloads_df.filter(
                is_too_deep()
            ), payloads_df.filter(f"NOT {is_too_deep()}")
            if fold:
                folded_payload = F.coalesce(map_documents(folded, "string"), F.lit(""))
                folded_df = deep_df.withColumns(
                    {"payload": folded_payload, "unbroken": F.lit(False)}
                )
                unresolved |= _profile_roots(
                    folded_df, profiles, skipped="false", cleared="false"
                )
                payloads_df = payloads_df.union(folded_df)
            else:
                _profile_deep_payloads(deep_df, profiles)
        _resolve_types(payloads_df, unresolved, profiles)


def _profile_roots(
    payloads_df: DataFrame,
    profiles: Mapping[GroupKey, PayloadProfile],
    skipped: str,
    cleared: str,
) -> set[tuple[GroupKey, PathSteps]]:
    """Record each group's counts and merged type, and return the unresolved (group, path) pairs."""
    max_paths = _get_max_paths(payloads_df)
    unresolved = set()
    flagged_df = payloads_df.withColumn("skipped", F.expr(skipped))
    stats_df = (
        with_column_evaluated_once(
            flagged_df, "doc", f"IF(skipped, NULL, {parse_document()})"
        )
        .groupBy("part", "unbroken")
        .agg(
            _merged_type_string("doc", max_paths),
            F.expr("count(doc) AS records"),
            F.expr("count_if(doc IS NULL AND NOT skipped) AS malformed"),
            F.expr(
                f"count_if(IF(suspect AND NOT skipped, NOT {cleared}, false)) AS null_suspects"
            ),
            F.expr("any(skipped) AS skipped"),
        )
    )
    for row in collect_bounded(
        stats_df, 2 * max_paths, f"groups to infer; see {MAX_PATHS_CONF_KEY}"
    ):
        profile = profiles[row.part]
        profile.has_deep_records |= row.skipped
        profile.records += row.records
        profile.malformed += row.malformed
        profile.null_suspects += row.null_suspects
        unresolved_paths = profile.note(
            (), row.description, row.unbroken and row.records > 0, max_paths
        )
        unresolved.update((row.part, path) for path in unresolved_paths)
    return unresolved


def _profile_deep_payloads(
    deep_df: DataFrame, profiles: Mapping[GroupKey, PayloadProfile]
) -> None:
    """Record every path of deeply nested payloads. The root path occurs once per record."""
    max_paths = _get_max_paths(deep_df)
    typed_paths = map_documents(
        typed_places, "array<struct<steps: string, type_name: string>>"
    )
    paths_df = deep_df.select("part", F.inline_outer(typed_paths))
    counts_df = paths_df.groupBy("part", "steps", "type_name").count()
    for group, path_json, type_name, count in collect_bounded(
        counts_df, max_paths, f"paths; see {MAX_PATHS_CONF_KEY}"
    ):
        if path_json is None:
            profiles[group].malformed += count
        else:
            profiles[group].records += count * (path_json == "[]")
            profiles[group].note(
                tuple(json.loads(path_json)), type_name, False, max_paths
            )


def _resolve_types(
    payloads_df: DataFrame,
    unresolved: set[tuple[GroupKey, PathSteps]],
    profiles: Mapping[GroupKey, PayloadProfile],
) -> None:
    """Resolve the types of the given (group, path) pairs, then of any mixed paths under them."""
    max_paths = _get_max_paths(payloads_df)
    while unresolved:
        groups = {group for group, _ in unresolved}
        paths = list({path for _, path in unresolved})
        affected_df = (
            payloads_df
            if None in groups
            else payloads_df.filter(F.col("part").isin(groups))
        )
        types_df, unresolved = _merge_types_by_kind(affected_df, paths), set()
        for row in collect_bounded(
            types_df, len(groups) * max_paths, f"mixed places; see {MAX_PATHS_CONF_KEY}"
        ):
            profile = profiles[row.part]
            base_path = paths[row.place]
            unresolved_paths = profile.note(
                base_path, row.description, row.unbroken, max_paths
            )
            unresolved.update((row.part, path) for path in unresolved_paths)


def _merge_types_by_kind(payloads_df: DataFrame, paths: list[PathSteps]) -> DataFrame:
    """Merge the types at each path separately for objects, arrays and each scalar type.

    Only the root keys of the given paths are parsed.
    """
    root_keys = sorted({path[0] for path in paths})
    root_expr = read_payload(
        Layout(members=dict.fromkeys(root_keys, Layout.of(VariantType())))
    )
    # Spark infers a large number with an all-zero fractional part as an integer.
    adjusted_payload = F.regexp_replace(
        "payload", r"\.(?<=\d{19}\.)0++(?=\s*+[,\]}])", ".5"
    )
    positional_sql = f"CAST({root_expr.sql} AS {to_ddl(rename_fields_by_position(root_expr.data_type))})"
    values_sql = ", ".join(
        _values_at_path_sql(VariantPath(f"doc.c{root_keys.index(p[0])}"), p[1:])
        for p in paths
    )
    value = VariantPath("value")
    kind_sql = (
        f"CASE WHEN {value.is_object} THEN 'OBJECT' WHEN {value.is_array} THEN 'ARRAY' "
        "ELSE schema_of_variant(value) END"
    )
    return (
        with_column_evaluated_once(
            payloads_df.withColumn("payload", adjusted_payload), "doc", positional_sql
        )
        .selectExpr(
            "part", "unbroken", f"posexplode(array({values_sql})) AS (place, found)"
        )
        .selectExpr("part", "unbroken", "place", "explode(found) AS value")
        .groupBy("part", "unbroken", "place", F.expr(kind_sql))
        .agg(_merged_type_string("value", _get_max_paths(payloads_df)))
    )


def _merged_type_string(variant_column: str, max_paths: int) -> Column:
    """Aggregate a group's values into a merged type string, or NULL if too long to collect."""
    merged = F.schema_of_variant_agg(variant_column)
    within_limit = F.octet_length(merged) <= max_paths * _BYTES_PER_PATH
    return F.when(within_limit, merged).alias("description")


def _get_max_paths(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MAX_PATHS_CONF_KEY, str(_DEFAULT_MAX_PATHS)))


def _values_at_path_sql(variant: VariantPath, path: PathSteps) -> str:
    """Build SQL for an array of all values at ``path``, relative to ``variant``."""
    for depth, step in enumerate(path, 1):
        if step is None:
            element_sql = _values_at_path_sql(VariantPath("element"), path[depth:])
            return f"coalesce(flatten(transform({variant.elements}, element -> {element_sql})), array())"
        variant = variant[step]
    return f"IF({variant.is_present}, array({variant.value}), array())"


def _parse_type_string(
    base_path: PathSteps, type_string: str
) -> Iterator[tuple[PathSteps, str]]:
    """Yield (path, type name) pairs from a type string such as ``OBJECT<a: ARRAY<BIGINT>>``."""
    parent_stack: list[PathSteps] = []
    for token in _TYPE_TOKEN.finditer(type_string):
        quoted_key, unquoted_key, type_name, open_bracket = token.groups()
        if type_name is None:
            parent_stack.pop()
            continue
        key = unquoted_key if quoted_key is None else quoted_key.replace("``", "`")
        path = (*parent_stack[-1], key) if parent_stack else base_path
        yield path, type_name
        if open_bracket:
            parent_stack.append(path)


@contextmanager
def _case_sensitive_tasks(spark: SparkSession) -> Iterator[None]:
    """Prevent Spark from merging keys that differ only in case, such as traceId and traceID.

    Tasks read SQL configs from the local properties of the thread that submitted them. Setting the
    config there does not affect the session, or field lists being resolved in other threads.
    """
    conf_key = "spark.sql.caseSensitive"
    sc = spark.sparkContext
    if spark.conf.get(conf_key) == "false":
        # A default that is set explicitly on the session would override the local property.
        spark.conf.unset(conf_key)
    previous_value = sc.getLocalProperty(conf_key)
    sc.setLocalProperty(conf_key, "true")
    try:
        yield
    finally:
        sc.setLocalProperty(conf_key, previous_value)
