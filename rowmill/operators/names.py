"""Helpers for data-derived column names, which may collide ignoring case or be unsafe in SQL."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import count

from pyspark.sql import DataFrame

from rowmill.errors import DuplicateColumnError

# Column metadata key that records the nested field a column came from.
ORIGIN_METADATA_KEY = "origin"


def check_unique_names(
    names: Sequence[str], origins: Sequence[str] | None = None
) -> None:
    """Raise ``DuplicateColumnError``, naming both origins, if two names match ignoring case."""
    origin_by_name: dict[str, str] = {}
    for name, origin in zip(names, origins or names, strict=True):
        if name.lower() in origin_by_name:
            raise DuplicateColumnError(
                f"{origin_by_name[name.lower()]} and {origin} both become the column {name}"
            )
        origin_by_name[name.lower()] = origin


def with_origin_metadata(df: DataFrame, origins: Sequence[str]) -> DataFrame:
    """Set ``ORIGIN_METADATA_KEY`` on columns with duplicate names so errors can identify them."""
    names, metadata_by_column = df.columns, {}
    name_counts = Counter(name.lower() for name in names)
    for position, (name, origin) in enumerate(zip(names, origins, strict=True)):
        if name_counts[name.lower()] > 1:
            metadata_by_column[f"c{position}"] = {ORIGIN_METADATA_KEY: origin}
    if not metadata_by_column:
        return df
    positional_df = with_positional_names(df)
    for name, metadata in metadata_by_column.items():
        positional_df = positional_df.withMetadata(name, metadata)
    return positional_df.toDF(*names)


def deduplicate_names(names: Sequence[str], taken: Iterable[str] = ()) -> Iterator[str]:
    """Yield the names, suffixing duplicate or ``taken`` ones (ignoring case) with _2, _3, ..."""
    reserved = {name.lower() for name in names}
    used = set(taken)
    for name in names:
        if name.lower() in used:
            name = next(
                f"{name}_{n}" for n in count(2) if f"{name.lower()}_{n}" not in reserved
            )
            reserved.add(name.lower())
        used.add(name.lower())
        yield name


def with_positional_names(df: DataFrame) -> DataFrame:
    """Rename the columns to c0, c1, ..., which are safe in SQL and never ambiguous."""
    return df.toDF(*(f"c{position}" for position in range(len(df.columns))))


def select_by_position(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Select columns by position, keeping their original names even if those are ambiguous."""
    names = df.columns
    selected_df = with_positional_names(df).selectExpr(
        *(f"c{position}" for position in positions)
    )
    return selected_df.toDF(*(names[position] for position in positions))
