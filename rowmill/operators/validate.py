"""Checking records against a declared schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rowmill.functions.documents import (
    MAY_HAVE_NULL_AMONG_OBJECTS,
    VariantPath,
    parse_document,
)
from rowmill.functions.sql import all_of, bind, literal
from rowmill.plans.layout import Layout
from rowmill.plans.reading import SEAL


def conforms_to_schema(schema: StructType | str) -> Column:
    """Return a column that is true if parsing ``doc`` with ``schema`` lost no declared value.

    Missing keys, nulls and undeclared keys are always valid, and string fields accept any value.
    Every element of a branching array must be an object. Records are only re-parsed if
    ``from_json`` did not accept them as is, or if they may contain a null element.
    """
    fast_path_sql = f"doc[{literal(SEAL)}] AND NOT {MAY_HAVE_NULL_AMONG_OBJECTS}"
    conforms_sql = _object_conforms_sql(
        VariantPath("loose"), Layout.of(schema), branching=True
    )
    return F.expr(
        f"IF({fast_path_sql}, true, {bind('loose', parse_document(), conforms_sql)})"
    )


def _object_conforms_sql(place: VariantPath, layout: Layout, branching: bool) -> str:
    member_checks = (
        _value_conforms_sql(place[key], member, branching)
        for key, member in layout.items()
    )
    return all_of([place.is_object, *member_checks])


def _value_conforms_sql(place: VariantPath, layout: Layout, branching: bool) -> str:
    if layout.element is not None:
        build_check = _object_conforms_sql if branching else _value_conforms_sql
        element_check = build_check(VariantPath("element"), layout.element, branching)
        type_check = (
            f"coalesce(forall({place.elements}, element -> {element_check}), false)"
        )
    elif layout.members is not None:
        type_check = _object_conforms_sql(place, layout, branching=False)
    elif isinstance(layout.scalar, StringType):
        return "true"
    else:
        type_check = f"{place.checked(layout.scalar)} IS NOT NULL"
    return f"({type_check} OR NOT {place.is_filled})"
