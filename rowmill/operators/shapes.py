"""Exploding a key that is an array in some records and an object or a scalar in others."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rowmill.functions.sql import SENTINEL, column
from rowmill.operators.records import only_records, with_parsed_payload
from rowmill.plans.layout import Layout
from rowmill.plans.reading import SCALARS, read_payload


def explode_by_shape(
    framed_df: DataFrame, key: str, schema: StructType | str, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode the root key ``key`` of each record by its ``shape``: array, object, scalar or none.

    An array produces one row per object element; any other shape produces a single row. Column
    names match those of a load: ``<key>`` for a scalar's original text, ``<key>_<field>`` for the
    ``schema`` fields of an array element, and ``<key>_<key>_<field>`` for those of an object.
    Other keys are not exploded.
    """
    object_layout = Layout.of(schema)
    union_layout = replace(
        Layout.of(StringType()), members=object_layout.members, element=object_layout
    )
    parsed_df = with_parsed_payload(
        framed_df, read_payload(Layout(members={key: union_layout})).sql
    )
    elements = F.col("doc")[key]
    non_array = F.col("doc")[SENTINEL + key]
    element = F.col("_element")
    shape = (
        F.when(elements.isNotNull(), "array")
        .when(non_array[SCALARS].isNotNull(), "scalar")
        .when(non_array.isNotNull(), "object")
        .otherwise("none")
    )
    exploded_df = only_records(parsed_df).withColumn(
        "_element", F.explode_outer(elements)
    )
    return exploded_df.filter(elements.isNull() | element.isNotNull()).select(
        *map(column, keep),
        shape.alias("shape"),
        non_array[SCALARS].alias(key),
        *(element[name].alias(f"{key}_{name}") for name in object_layout.members),
        *(
            non_array[name].alias(f"{key}_{key}_{name}")
            for name in object_layout.members
        ),
    )
