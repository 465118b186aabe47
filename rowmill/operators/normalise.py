"""Flattening nested DataFrames: structs become columns, and arrays are cross-exploded into rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from rowmill.functions.sql import to_ddl, literal, named_struct
from rowmill.operators.names import (
    check_unique_names,
    deduplicate_names,
    with_positional_names,
)

FieldPath = tuple[str, ...]

# Each explode deepens the query plan, so above this limit the arrays are exploded together.
MAX_CHAINED_EXPLODES = 16
# Their Cartesian product is generated in batches of this size, however large it is for a row.
_MAX_COMBINATIONS_PER_STEP = 4096
# Spark's time to compile a projection doubles with each level of structs that its columns share.
_MAX_LEVELS_PER_STEP = 12


class _ColumnExpr(NamedTuple):
    """The SQL expression and data type of an output column."""

    sql: str
    data_type: DataType

    @property
    def is_array(self) -> bool:
        return isinstance(self.data_type, ArrayType)


def flatten_structs(df: DataFrame) -> DataFrame:
    """Replace each struct column with its leaf fields, named by path: ``a.b.c`` becomes ``a_b_c``.

    Arrays and maps count as leaves. Raises ``DuplicateColumnError`` if two paths get the same name.
    """
    names = _build_flat_names(leaf_paths(df.schema))
    return _select_exprs(
        *_flatten_structs(with_positional_names(df), _get_column_exprs(df)), names
    )


def cross_explode(df: DataFrame) -> DataFrame:
    """Explode the top-level array columns into their Cartesian product, one row per combination.

    Column names and order are preserved. A NULL or empty array counts as one NULL element.
    """
    return _select_exprs(
        *_explode_arrays(with_positional_names(df), _get_column_exprs(df)), df.columns
    )


def normalise(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Flatten structs and cross-explode arrays until none remain. Maps pass through unchanged.

    Columns are named as in ``flatten_structs``, unless ``names`` are given for the ``leaf_paths``.
    The loop only inspects types and builds a single lazy plan with no shuffle.
    """
    names = names or _build_flat_names(leaf_paths(df.schema, through_arrays=True))
    flat_df, exprs = _flatten_structs(with_positional_names(df), _get_column_exprs(df))
    while any(expr.is_array for expr in exprs):
        flat_df, exprs = _flatten_structs(*_explode_arrays(flat_df, exprs))
    return _select_exprs(flat_df, exprs, names)


def leaf_paths(data_type: DataType, through_arrays: bool = False) -> list[FieldPath]:
    """Return the field path of each leaf in a schema, in column order."""
    if through_arrays and isinstance(data_type, ArrayType):
        return leaf_paths(data_type.elementType, through_arrays)
    if not isinstance(data_type, StructType):
        return [()]
    return [
        (f.name, *rest)
        for f in data_type
        for rest in leaf_paths(f.dataType, through_arrays)
    ]


def _build_flat_names(paths: list[FieldPath]) -> list[str]:
    names = [
        path[0] if len(path) == 1 else "_".join(path).replace(".", "_")
        for path in paths
    ]
    check_unique_names(names, [".".join(path) for path in paths])
    return names


def _get_column_exprs(df: DataFrame) -> list[_ColumnExpr]:
    return [
        _ColumnExpr(f"c{position}", field.dataType)
        for position, field in enumerate(df.schema)
    ]


def _select_exprs(
    df: DataFrame, exprs: list[_ColumnExpr], names: Sequence[str]
) -> DataFrame:
    return df.selectExpr(*(expr.sql for expr in exprs)).toDF(*names)


def _flatten_structs(
    df: DataFrame, exprs: list[_ColumnExpr]
) -> tuple[DataFrame, list[_ColumnExpr]]:
    """Flatten structs at any depth. Return the DataFrame and the expressions to select from it.

    Deeply nested structs take several projections, kept separate by exploding a one-element array.
    """
    exprs = _get_leaf_exprs(exprs, _MAX_LEVELS_PER_STEP)
    while any(isinstance(expr.data_type, StructType) for expr in exprs):
        struct_sql = named_struct((f"c{n}", expr.sql) for n, expr in enumerate(exprs))
        df = df.selectExpr(f"inline(array({struct_sql}))")
        inlined_exprs = (expr._replace(sql=f"c{n}") for n, expr in enumerate(exprs))
        exprs = _get_leaf_exprs(inlined_exprs, _MAX_LEVELS_PER_STEP)
    return df, exprs


def _get_leaf_exprs(exprs: Iterable[_ColumnExpr], max_depth: int) -> list[_ColumnExpr]:
    leaves = []
    for sql, data_type in exprs:
        if not (max_depth and isinstance(data_type, StructType)):
            leaves.append(_ColumnExpr(sql, data_type))
            continue
        names, types = list(deduplicate_names(data_type.names)), [
            f.dataType for f in data_type
        ]
        if names != data_type.names:
            # Spark cannot resolve fields whose names differ only in case.
            sql = f"CAST({sql} AS {to_ddl(StructType(list(map(StructField, names, types))))})"
        field_refs = (f"{sql}[{literal(name)}]" for name in names)
        leaves += _get_leaf_exprs(map(_ColumnExpr, field_refs, types), max_depth - 1)
    return leaves


def _explode_arrays(
    df: DataFrame, exprs: list[_ColumnExpr]
) -> tuple[DataFrame, list[_ColumnExpr]]:
    """Cross-explode the arrays. Return the DataFrame and the expressions to select from it.

    Every explode copies its row, so non-array columns are packed into one struct, which is copied
    as a block of bytes instead of field by field. Catalyst still prunes unused fields.
    """
    array_columns = {}
    other_columns = {}
    output_exprs = []
    for position, expr in enumerate(exprs):
        name = f"c{position}"
        if expr.is_array:
            array_columns[name] = expr.sql
            output_exprs.append(_ColumnExpr(name, expr.data_type.elementType))
        else:
            other_columns[name] = expr.sql
            output_exprs.append(_ColumnExpr(f"others.{name}", expr.data_type))
    # Arrays must come before all structs. Spark tracks an exploded column by position, which
    # becomes stale if pruning splits a preceding struct into several columns.
    struct_sql = f"{named_struct(other_columns.items())} AS others"
    df = df.selectExpr(
        *(f"{sql} AS {name}" for name, sql in array_columns.items()), struct_sql
    )
    if len(array_columns) > MAX_CHAINED_EXPLODES:
        return _explode_cartesian_product(df, list(array_columns)), output_exprs
    for name in array_columns:
        df = df.selectExpr(f"* EXCEPT ({name})", f"explode_outer({name}) AS {name}")
    return df, output_exprs


def _explode_cartesian_product(df: DataFrame, array_columns: list[str]) -> DataFrame:
    """Enumerate each row's combinations, decoding each mixed-radix number into array indices."""
    sizes = ", ".join(f"greatest(array_size({name}), 1)" for name in array_columns)
    # Cumulative product of the sizes: the combination count of the first 0, 1, 2, ... arrays.
    products = f"aggregate(array({sizes}), array(1L), (p, n) -> p || array(element_at(p, -1) * n))"
    total = f"products[{len(array_columns)}]"
    elements = ", ".join(
        f"get({name}, int(number % products[{position + 1}] div products[{position}])) AS {name}"
        for position, name in enumerate(array_columns)
    )
    combination_ids = (
        f"sequence(first, least(first + {_MAX_COMBINATIONS_PER_STEP}, {total}) - 1)"
    )
    return (
        df.selectExpr(f"{products} AS products", "*")
        .selectExpr(
            f"explode(sequence(0L, {total} - 1, {_MAX_COMBINATIONS_PER_STEP}L)) AS first",
            "*",
        )
        .selectExpr(
            f"inline(transform({combination_ids}, number -> struct({elements})))",
            "others",
        )
    )
