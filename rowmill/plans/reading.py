"""Build the SQL expression that parses a payload into a typed struct for a given layout.

Nearly all payloads are parsed by ``from_json`` alone. However, it fails on a payload with a value
of an unexpected type, and reformats fractional numbers, objects and arrays that it reads as
strings. Those few payloads fall back to being parsed as a VARIANT and converted field by field.
Both give the same result, and everything downstream works on plain structs and arrays.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from rowmill.functions.documents import (
    MAY_HAVE_FRACTION,
    VariantPath,
    parse_document,
    parser_options,
)
from rowmill.functions.numbers import protect_numbers
from rowmill.functions.sql import SENTINEL, any_of, bind, to_ddl, literal, named_struct
from rowmill.plans.layout import Layout
from rowmill.plans.types import rename_fields_by_position

# A mixed-kind path needs more fields than it has keys. The extra fields have sentinel-prefixed
# names: SCALARS for the scalars at a path that also holds objects, and SENTINEL + key for
# non-array values under a key that branches in other records.
SCALARS = SENTINEL + SENTINEL

# The last two fields of a document, which indicate whether ``from_json`` parsed all of it.
SEAL = f"{SENTINEL * 3}sealed"
CORRUPT = f"{SENTINEL * 3}corrupt"

# A positional path into a struct: an index for each field, None for each array level.
Route = tuple[int | None, ...]


class TypedExpr(NamedTuple):
    """A SQL expression and its type. ``texts`` locates strings possibly coerced from other types."""

    sql: str
    data_type: DataType
    texts: tuple[Route, ...] = ()


def read_payload(layout: Layout) -> TypedExpr:
    """Parse the ``payload`` column into a struct, or NULL unless it is exactly one JSON object.

    Keys outside the layout are skipped at any depth. A value of the wrong type is read as NULL or,
    where the layout has a string, as its JSON text with numbers verbatim and keys sorted.
    """
    # The sentinel fields are not looked up in the VARIANT. That would copy every root value
    # recursively, and an unused but deeply nested one would overflow the task's stack.
    check_fields = [
        (SEAL, TypedExpr("boolean(NULL)", BooleanType())),
        (CORRUPT, TypedExpr("string(NULL)", StringType())),
    ]
    variant = VariantPath("loose")
    root = Layout(members=layout.members)
    variant_expr = _build_struct_expr(
        variant,
        root,
        [*_read_branching_fields(variant, root), *check_fields],
        variant.is_object,
    )
    # ``from_json`` ignores trailing text after the object. A key inserted before the last brace is
    # only parsed if that brace is the one that closes the object.
    unclosed_sql = (
        "IF(endswith(payload, '}'), string(left(binary(payload), octet_length(payload) - 1)), "
        r"regexp_substr(payload, r'(?s)\A.*(?=\}[ \t\r\n]++\z)'))"
    )
    end_marker = literal(f',"{SEAL}":true}}')
    options = parser_options(
        any(node.scalar == VariantType() for node in layout.beneath())
    )
    fast_path_sql = (
        f"from_json({unclosed_sql} || {end_marker}, {literal(to_ddl(variant_expr.data_type))}, "
        f"map({options}, 'columnNameOfCorruptRecord', {literal(CORRUPT)}))"
    )
    is_valid = f"quick[{literal(SEAL)}] AND quick[{literal(CORRUPT)}] IS NULL"
    if variant_expr.texts:
        is_valid += f" AND {_may_be_coerced_sql(variant_expr)} IS NOT TRUE"
    fallback_sql = bind(
        "loose", parse_document(protect_numbers("payload")), variant_expr.sql
    )
    return TypedExpr(
        bind("quick", fast_path_sql, f"IF({is_valid}, quick, {fallback_sql})"),
        variant_expr.data_type,
    )


def any_match_sql(
    value: str, routes: Iterable[Route], predicate: Callable[[str], str]
) -> str:
    """Build SQL that checks if ``predicate`` holds at any route in a value with numbered fields."""
    conditions = []
    subroutes_by_step = defaultdict(list)
    for route in routes:
        if route:
            subroutes_by_step[route[0]].append(route[1:])
        else:
            conditions.append(predicate(value))
    for step, subroutes in subroutes_by_step.items():
        if step is None:
            conditions.append(
                f"exists({value}, item -> {any_match_sql('item', subroutes, predicate)})"
            )
        else:
            conditions.append(any_match_sql(f"{value}.c{step}", subroutes, predicate))
    return conditions[0] if len(conditions) == 1 else any_of(conditions)


def _may_be_coerced_sql(expr: TypedExpr) -> str:
    """Build SQL that checks if ``from_json`` may have coerced any value in ``quick`` to a string."""

    def looks_like_json(text: str) -> str:
        return f"""left({text}, 1) IN ('{{', '[', '"')"""

    def looks_coerced(text: str) -> str:
        return f"({looks_like_json(text)} OR {text} = '0' OR {text} < ':' AND contains({text}, '.'))"

    any_coerced, any_json = (
        any_match_sql("read", expr.texts, predicate)
        for predicate in (looks_coerced, looks_like_json)
    )
    positional_sql = (
        f"CAST(quick AS {to_ddl(rename_fields_by_position(expr.data_type))})"
    )
    return bind(
        "read", positional_sql, f"{any_coerced} AND ({MAY_HAVE_FRACTION} OR {any_json})"
    )


def read_object(place: VariantPath, layout: Layout) -> TypedExpr:
    """Read a VARIANT object whose arrays branch: the root or an element of a branching array."""
    return _build_struct_expr(
        place, layout, list(_read_branching_fields(place, layout)), place.is_object
    )


def _read_branching_fields(
    place: VariantPath, layout: Layout
) -> Iterator[tuple[str, TypedExpr]]:
    for key, member in layout.items():
        value, element = place[key], member.element
        if element is None:
            yield key, read_value(value, member)
            continue
        read_element = read_value if element.members is None else read_object
        yield key, _build_array_expr(
            value.elements, read_element(VariantPath("element"), element)
        )
        if not member.only_arrays:
            non_array = read_value(value, member.without_arrays())
            yield SENTINEL + key, non_array._replace(
                sql=f"IF({value.is_array}, NULL, {non_array.sql})"
            )


def read_value(place: VariantPath, layout: Layout) -> TypedExpr:
    """Read a VARIANT value that is kept in a branch row without being exploded.

    If some records have an array and others a single value, that value is wrapped in an array.
    """
    if layout.only_arrays:
        return _build_array_expr(
            place.elements, read_value(VariantPath("element"), layout.element)
        )
    if layout.element is not None:
        array_sql = f"coalesce({place.elements}, IF({place.is_filled}, array({place.value}), NULL))"
        element_layout = layout.element.merged(layout.without_arrays())
        return _build_array_expr(
            array_sql, read_value(VariantPath("element"), element_layout)
        )
    if layout.members is None:
        scalar = layout.scalar or StringType()
        if not layout.declared:
            return TypedExpr(place.cast(to_ddl(scalar)), scalar)
        return TypedExpr(
            place.checked(scalar), scalar, ((),) if scalar == StringType() else ()
        )

    fields = [(key, read_value(place[key], member)) for key, member in layout.items()]
    if layout.scalar is None:
        return _build_struct_expr(place, layout, fields, place.is_object)
    scalar = read_value(place, replace(layout, members=None))
    scalar = scalar._replace(sql=f"IF({place.is_object}, NULL, {scalar.sql})")
    return _build_struct_expr(
        place, layout, [(SCALARS, scalar), *fields], place.is_filled
    )


def _build_array_expr(array_sql: str, element: TypedExpr) -> TypedExpr:
    sql = f"transform({array_sql}, element -> {element.sql})"
    string_routes = tuple((None, *route) for route in element.texts)
    return TypedExpr(sql, ArrayType(element.data_type), string_routes)


def _build_struct_expr(
    place: VariantPath,
    layout: Layout,
    fields: list[tuple[str, TypedExpr]],
    exists_sql: str,
) -> TypedExpr:
    struct_type = StructType(
        [StructField(name, expr.data_type) for name, expr in fields]
    )
    if layout.is_uniform:
        return TypedExpr(place.cast(to_ddl(struct_type)), struct_type)
    struct_sql = named_struct((name, expr.sql) for name, expr in fields)
    string_routes = tuple(
        (i, *route) for i, (_, expr) in enumerate(fields) for route in expr.texts
    )
    return TypedExpr(
        f"IF({exists_sql}, {struct_sql}, NULL)", struct_type, string_routes
    )
