"""Explode arrays as a union of branches: sibling arrays produce m + n rows instead of m * n.

An object without arrays produces one row. An object with arrays produces the rows of all their
elements, which inherit its other values. An empty array therefore produces no rows, and an object
whose arrays are all empty is dropped. A NULL array is treated as absent.

The plan has one explode per nesting level, regardless of the number of arrays at that level. The
input is scanned once, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NullType, StructType

from rowmill.functions.sql import all_of, any_of
from rowmill.operators.names import with_positional_names
from rowmill.plans.types import convert_value_sql, rename_fields_by_position, widen

ElementPolicy = Literal["fail", "skip"]
BAD_ELEMENT_MESSAGE = "a branching array has an element that is no object"


class _FieldRef(NamedTuple):
    """A field of the root or of an array element, with the SQL expression that accesses it."""

    name: str
    sql: str
    data_type: DataType

    @property
    def is_array(self) -> bool:
        return isinstance(self.data_type, ArrayType)


def branch_explode(
    df: DataFrame, on_bad_element: ElementPolicy = "fail", carry: int = 0
) -> DataFrame:
    """Explode a typed DataFrame's array columns, and the arrays in their elements, by branch.

    Element fields become columns; struct values are left intact, including any arrays in them.
    Fields with the same name share a column with a widened type, and the deepest non-NULL value on
    a branch takes precedence. Apply ``prefix_rename`` first to keep them separate. A NULL or
    non-struct element fails the job, or is dropped with ``"skip"``. The first ``carry`` columns are
    passed through unchanged, regardless of name or type.
    """
    if on_bad_element not in ("fail", "skip"):
        raise ValueError(
            f"on_bad_element must be 'fail' or 'skip', not {on_bad_element!r}"
        )
    # Use positional names until the final rename, because names may differ only in case.
    schema = df.schema
    root_refs = [_FieldRef(f.name, f"c{i}", f.dataType) for i, f in enumerate(schema)][
        carry:
    ]
    result_df = with_positional_names(df).withColumns(
        {
            ref.sql: F.col(ref.sql).cast(
                rename_fields_by_position(ref.data_type, deep=False)
            )
            for ref in root_refs
            if ref.is_array
        }
    )
    levels = list(_iter_levels(root_refs))
    column_types: dict[str, DataType] = {}
    for leaf in (ref for level in levels for ref in level if not ref.is_array):
        column_types[leaf.name] = widen(
            column_types.get(leaf.name, NullType()), leaf.data_type
        )

    passthrough_cols = [f"c{position}" for position in range(carry)]
    aliases = {name: f"v{position}" for position, name in enumerate(column_types)}
    exprs: dict[str, str] = {}
    for level in levels:
        for leaf in (ref for ref in level if not ref.is_array):
            leaf_sql = convert_value_sql(
                leaf.sql, leaf.data_type, column_types[leaf.name]
            )
            inherited = exprs.get(leaf.name)
            exprs[leaf.name] = (
                f"coalesce({leaf_sql}, {inherited})" if inherited else leaf_sql
            )
        columns = [
            *passthrough_cols,
            *(f"{sql} AS {aliases[name]}" for name, sql in exprs.items()),
        ]
        arrays = [ref for ref in level if ref.is_array]
        result_df = _explode_sibling_arrays(result_df, columns, arrays, on_bad_element)
        exprs = {name: aliases[name] for name in exprs}
    return result_df.toDF(*schema.names[:carry], *column_types)


def _iter_levels(level: list[_FieldRef]) -> Iterator[list[_FieldRef]]:
    """Yield the fields at each array nesting level, breadth-first from the root."""
    yield level
    element_types = [ref.data_type.elementType for ref in level if ref.is_array]
    if element_types:
        yield from _iter_levels(
            [
                _FieldRef(
                    field.name, f"side['{array_index}'].c{position}", field.dataType
                )
                for array_index, element_type in enumerate(element_types)
                if isinstance(element_type, StructType)
                for position, field in enumerate(element_type)
            ]
        )


def _explode_sibling_arrays(
    df: DataFrame,
    columns: list[str],
    arrays: list[_FieldRef],
    on_bad_element: ElementPolicy,
) -> DataFrame:
    """Select ``columns`` and explode all arrays at once into the struct column ``side``.

    Each array is left-padded with NULLs by the total length of the preceding arrays before they
    are zipped, so only one field of ``side`` is populated per row.
    """
    if not arrays:
        return df.selectExpr(*columns)
    padded, offset = [], "0"
    for array in arrays:
        padded.append(f"coalesce(array_repeat(NULL, {offset}) || {array.sql}, array())")
        offset += f" + coalesce(array_size({array.sql}), 0)"
    row_filter = "is_end OR " + any_of(
        f"side['{array_index}'] IS NOT NULL"
        for array_index, array in enumerate(arrays)
        if isinstance(array.data_type.elementType, StructType)
    )
    if on_bad_element == "fail":
        error_sql = f"boolean(raise_error('{BAD_ELEMENT_MESSAGE}'))"
        row_filter = f"CASE WHEN {row_filter} THEN true WHEN index IS NOT NULL THEN {error_sql} END"
    return (
        df.selectExpr(
            f"arrays_zip({', '.join(padded)}) AS sides",
            f"{all_of(f'{array.sql} IS NULL' for array in arrays)} AS is_end",
            *columns,
        )
        .selectExpr("* EXCEPT (sides)", "posexplode_outer(sides) AS (index, side)")
        .filter(row_filter)
    )
