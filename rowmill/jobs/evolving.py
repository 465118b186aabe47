"""Write date partitions with an evolving schema, inferred from each partition's own data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from rowmill.functions.documents import VariantPath
from rowmill.functions.sql import column, quoted
from rowmill.plans.reuse import MAX_DATES, collect_bounded
from rowmill.session import run_concurrently
from rowmill.sources.dated_table import DatedTable

_PRESERVED_TYPES = {"BIGINT": "bigint", "BOOLEAN": "boolean"}


def write_with_inferred_types(df: DataFrame, table: DatedTable) -> None:
    """Write each ``dt`` partition, casting VARIANT columns to the types inferred for that date.

    Integers and booleans keep their type; anything else, including mixed types, is cast to string.
    A column with no values for a date is omitted from that partition.
    """
    variant_cols = [
        field.name for field in df.schema if isinstance(field.dataType, VariantType)
    ]
    typed_cols = [
        quoted(name) for name in df.columns if name not in ("dt", *variant_cols)
    ]

    def write_partition(schema_row: Row) -> None:
        date, *inferred_types = schema_row
        cast_exprs = [
            f"{VariantPath(quoted(name)).cast(_PRESERVED_TYPES.get(type_name, 'string'))} AS {quoted(name)}"
            for name, type_name in zip(variant_cols, inferred_types)
            if type_name != "VOID"
        ]
        table.replace(
            date, df.filter(F.col("dt") == date).selectExpr(*typed_cols, *cast_exprs)
        )

    types_by_date = df.groupBy("dt").agg(
        *(F.schema_of_variant_agg(column(name)) for name in variant_cols)
    )
    run_concurrently(
        table.spark, write_partition, collect_bounded(types_by_date, MAX_DATES, "dates")
    )
