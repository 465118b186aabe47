"""Flatten a nested DataFrame without row fan-out by splitting each array into a child table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rowmill.functions.sql import column
from rowmill.operators.normalise import flatten_structs


def split_arrays(
    df: DataFrame, keys: Sequence[str], table_name: str = ""
) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``df`` without its arrays as ``table_name``, then a table per array, named by path.

    A child table has one row per element, including NULL elements. It includes ``keys`` and a
    ``<path>_index`` column for each array along its path, which serve as join keys to its parent.
    The inner arrays of an array of arrays use the path ``<path>_element``.
    """
    flat_df = flatten_structs(df)
    array_cols = [
        field.name for field in flat_df.schema if isinstance(field.dataType, ArrayType)
    ]
    yield table_name, flat_df.drop(*array_cols)
    for path in array_cols:
        is_nested_array = isinstance(
            flat_df.schema[path].dataType.elementType, ArrayType
        )
        index = f"{path}_index"
        element = f"{path}_element" if is_nested_array else path
        child_df = flat_df.select(
            *map(column, keys), F.posexplode(column(path)).alias(index, element)
        )
        yield from split_arrays(child_df, [*keys, index], path)
