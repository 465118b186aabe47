"""Prefixing the nested fields of a typed DataFrame with their parent's name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowmill.functions.sql import column
from rowmill.plans.layout import prefixed
from rowmill.plans.types import rename_fields


def prefix_rename(df: DataFrame) -> DataFrame:
    """Rename each struct field to ``<parent>_<field>`` to disambiguate fields with the same name.

    The prefix is the immediate parent's original name, or the array's name for array elements.
    Top-level names are unchanged. This is a cast between structurally identical types, so it has
    no per-row cost.
    """
    return df.select(
        [
            column(field.name)
            .cast(rename_fields(field.dataType, field.name, prefixed))
            .alias(field.name)
            for field in df.schema
        ]
    )
