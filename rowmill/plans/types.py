"""Rename nested fields, and widen types so that values from several paths fit one column."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from rowmill.functions.numbers import is_json_number
from rowmill.functions.sql import literal, named_struct

BIG_INTEGER = DecimalType(38, 0)
_NESTED_TYPES = (StructType, ArrayType, MapType)


def to_struct_type(schema: StructType | str) -> StructType:
    """Parse a DDL string into a schema, or return a schema object unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def is_same_type(first: DataType, second: DataType) -> bool:
    """Return whether two types are equal, ignoring nullability."""
    return first.simpleString() == second.simpleString()


def rename_fields(
    data_type: DataType, parent_name: str, rename: Callable[[str, str], str]
) -> DataType:
    """Recursively rename each field in a type to ``rename(parent_name, field_name)``.

    The parent of an array's elements is the array. Casting to the result has no per-row cost.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(
            rename_fields(data_type.elementType, parent_name, rename),
            data_type.containsNull,
        )
    if not isinstance(data_type, StructType):
        return data_type
    return StructType(
        [
            StructField(
                rename(parent_name, f.name),
                rename_fields(f.dataType, f.name, rename),
                f.nullable,
            )
            for f in data_type
        ]
    )


def rename_fields_by_position(data_type: DataType, deep: bool = True) -> DataType:
    """Rename fields to c0, c1, ..., so SQL can reference them regardless of their original names.

    Without ``deep``, structs nested directly in a struct keep their own field names.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(
            rename_fields_by_position(data_type.elementType, deep),
            data_type.containsNull,
        )
    if not isinstance(data_type, StructType):
        return data_type
    fields = []
    for position, field in enumerate(data_type):
        keep_names = not deep and isinstance(field.dataType, StructType)
        field_type = (
            field.dataType
            if keep_names
            else rename_fields_by_position(field.dataType, deep)
        )
        fields.append(StructField(f"c{position}", field_type, field.nullable))
    return StructType(fields)


def widen(first: DataType, second: DataType) -> DataType:
    """Return the common supertype of two types, following JSON schema inference rules.

    Integers widen to the larger type, other numbers to double, structs to the union of their
    fields (matched case-insensitively, as in SQL and ORC), and any other conflict to string.
    """
    if is_same_type(first, second) or isinstance(second, NullType):
        return first
    if isinstance(first, NullType):
        return second
    types = (first, second)
    if VariantType() in types:
        return VariantType()
    if all(isinstance(data_type, StructType) for data_type in types):
        fields: dict[str, StructField] = {}
        for field in [*first, *second]:
            existing = fields.get(field.name.lower(), field)
            widened_type = widen(existing.dataType, field.dataType)
            fields[field.name.lower()] = StructField(existing.name, widened_type)
        return StructType(list(fields.values()))
    if all(isinstance(data_type, ArrayType) for data_type in types):
        return ArrayType(widen(first.elementType, second.elementType))
    if all(isinstance(data_type, IntegralType) for data_type in types):
        return LongType()
    if all(_is_integral(data_type) for data_type in types):
        return BIG_INTEGER
    if all(isinstance(data_type, NumericType) for data_type in types):
        return DoubleType()
    return StringType()


def _is_integral(data_type: DataType) -> bool:
    if isinstance(data_type, DecimalType):
        return data_type.scale == 0
    return isinstance(data_type, IntegralType)


def convert_value_sql(value: str, source: DataType, target: DataType) -> str:
    """Build SQL that converts ``value`` to the type ``target``, or to NULL if it does not fit.

    Unlike a cast, this matches struct fields by name and rejects coercions such as 5 to boolean or
    1.5 to integer. Strings, which mixed types widen to, convert back if they hold a JSON literal.
    """
    if is_same_type(source, target):
        return value
    if isinstance(target, StructType):
        source_struct = source if isinstance(source, StructType) else StructType()
        field_exprs = convert_fields_sql(
            {f"{value}[{literal(f.name)}]": f for f in source_struct}, target
        )
        return (
            f"IF({value} IS NULL, NULL, {named_struct(zip(target.names, field_exprs))})"
        )
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        element_sql = convert_value_sql(
            "element", source.elementType, target.elementType
        )
        return f"transform({value}, element -> {element_sql})"
    if isinstance(target, ArrayType):
        return f"IF(true, NULL, array({convert_value_sql('NULL', NullType(), target.elementType)}))"
    if isinstance(source, _NESTED_TYPES):
        return convert_value_sql(f"to_json({value})", StringType(), target)
    cast_sql = f"try_cast({value} AS {target.simpleString()})"
    if isinstance(source, NullType) or not isinstance(
        target, (NumericType, BooleanType)
    ):
        return cast_sql
    if isinstance(source, NumericType) and isinstance(target, NumericType):
        fits_target = (
            "true" if isinstance(target, FractionalType) else f"{cast_sql} = {value}"
        )
        return f"IF({fits_target}, {cast_sql}, NULL)"
    if isinstance(source, StringType) and isinstance(target, NumericType):
        return f"IF({is_json_number(value)}, {cast_sql}, NULL)"
    return f"IF(string({cast_sql}) = string({value}), {cast_sql}, NULL)"


def convert_fields_sql(
    sources: dict[str, StructField], target: StructType
) -> list[str]:
    """Build SQL for each ``target`` field from the source of the same name, or NULL if missing."""
    sources_by_name = {
        field.name.lower(): (sql, field.dataType) for sql, field in sources.items()
    }
    return [
        convert_value_sql(
            *sources_by_name.get(field.name.lower(), ("NULL", NullType())),
            field.dataType,
        )
        for field in target
    ]
