"""Compute each record's fan-out (output row count) without exploding it."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from rowmill.functions.sql import any_of, bind, to_ddl
from rowmill.plans.reuse import with_column_evaluated_once
from rowmill.plans.types import rename_fields_by_position


def with_fanout(records_df: DataFrame) -> DataFrame:
    """Add row counts for the struct ``doc``: ``branch_rows`` and, once normalised, ``flat_rows``.

    The cost scales with the size of a record, not its output row count. Non-object elements of
    branching arrays contribute no rows. Counts are exact; ``flat_rows`` is NULL if the count
    overflows a 64-bit integer.
    """
    doc_type = records_df.schema["doc"].dataType
    name_counts = Counter(_iter_leaf_names(doc_type))

    def build_count_sql(
        expr: str, struct: StructType, shared: dict[str, str] | None
    ) -> str:
        """Build row count SQL. ``shared`` holds column fan-outs that deeper fields may override."""
        factors, element_types = [], {}
        for position, field in enumerate(struct):
            field_sql = f"{expr}.c{position}"
            if isinstance(field.dataType, ArrayType):
                element_types[field_sql] = field.dataType.elementType
            elif shared is not None and (
                factor := _fanout_sql(field_sql, field.dataType)
            ):
                if name_counts[field.name] == 1:
                    factors.append(factor)
                else:
                    inherited = shared.get(field.name, "1L")
                    shared = {
                        **shared,
                        field.name: f"IF({field_sql} IS NULL, {inherited}, {factor})",
                    }
        leaf_count = _product_sql([*(shared or {}).values()]) or "1L"
        element = f"{expr}_element"
        sums = [
            f"IF({array} IS NULL, 0L, aggregate({array}, 0L, (total, {element}) -> "
            f"try_add(total, IF({element} IS NULL, 0L, {build_count_sql(element, element_type, shared)}))))"
            for array, element_type in element_types.items()
            if isinstance(element_type, StructType)
        ]
        has_arrays = any_of(f"{array} IS NOT NULL" for array in element_types)
        base_count = f"IF({has_arrays}, {reduce('try_add({}, {})'.format, sums, '0L')}, {leaf_count})"
        # A zero row count must stay zero, even if the factors overflow.
        scaled_count = f"IF(own = 0, 0L, {_product_sql([*factors, 'own'])})"
        return bind("own", base_count, scaled_count) if factors else base_count

    counts_sql = ", ".join(
        f"{build_count_sql('root', doc_type, shared)} AS {name}"
        for name, shared in (("branch_rows", None), ("flat_rows", {}))
    )
    root_sql = f"CAST(doc AS {to_ddl(rename_fields_by_position(doc_type))})"
    counts_df = with_column_evaluated_once(
        records_df, "_fanout", bind("root", root_sql, f"struct({counts_sql})")
    )
    return counts_df.selectExpr("* EXCEPT (_fanout)", "_fanout.*")


def count_bad_elements(records_df: DataFrame) -> int:
    """Count the records whose ``doc`` struct has a non-object element in a branching array."""

    def build_invalid_predicate(expr: str, data_type: DataType) -> str:
        if not isinstance(data_type, StructType):
            return "true"
        return any_of(
            f"exists({expr}.{field.name}, "
            f"item -> item IS NULL OR {build_invalid_predicate('item', field.dataType.elementType)})"
            for field in data_type
            if isinstance(field.dataType, ArrayType)
        )

    positional_type = rename_fields_by_position(records_df.schema["doc"].dataType)
    return records_df.filter(
        build_invalid_predicate(
            f"CAST(doc AS {to_ddl(positional_type)})", positional_type
        )
    ).count()


def _iter_leaf_names(data_type: DataType) -> Iterator[str]:
    for field in data_type if isinstance(data_type, StructType) else ():
        if isinstance(field.dataType, ArrayType):
            yield from _iter_leaf_names(field.dataType.elementType)
        else:
            yield field.name


def _fanout_sql(expr: str, data_type: DataType) -> str | None:
    """Build SQL for a value's cross-product row count, or return None if it is always one."""
    if isinstance(data_type, StructType):
        factors = (
            _fanout_sql(f"{expr}.c{i}", f.dataType) for i, f in enumerate(data_type)
        )
        return _product_sql([*filter(None, factors)])
    if not isinstance(data_type, ArrayType):
        return None
    item_fanout = _fanout_sql("item", data_type.elementType)
    total = (
        item_fanout
        and f"aggregate({expr}, 0L, (total, item) -> try_add(total, {item_fanout}))"
    )
    return f"IF(array_size({expr}) > 0, {total or f'array_size({expr})'}, 1L)"


def _product_sql(factors: list[str]) -> str | None:
    """Build SQL for a product that is NULL on overflow, or return None if there are no factors."""
    return reduce("try_multiply({}, {})".format, factors) if factors else None
