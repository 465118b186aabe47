"""Idempotent incremental loads that process one day at a time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowmill.functions.dates import DATE_FORMAT, is_on_day, parse_date
from rowmill.functions.sql import column
from rowmill.operators.aggregates import row_count, summarise, sum_valid_integers
from rowmill.operators.framing import DEFAULT_LINE_FORMAT
from rowmill.operators.records import read_records, record_digest
from rowmill.plans.types import to_struct_type
from rowmill.sources.buckets import DEFAULT_BUCKETS, append_new_keys
from rowmill.sources.dated_table import DatedTable, replace_partitions
from rowmill.sources.snapshots import SEGMENT_COLUMN, SnapshotTable


def load_by_event_date(
    lines: DataFrame,
    table: DatedTable,
    folder: str,
    schema: StructType | str,
    max_days_late: int = 2,
) -> None:
    """Load one folder, partitioned by the UTC date of ``ts``: ``dt=<date>/folder=<folder>``.

    ``schema`` lists the top-level keys to store, including ``ts`` in epoch milliseconds. If ``ts``
    is missing, after the folder's date or more than ``max_days_late`` days before it, the record
    falls back to the folder's date and is flagged ``fell_back``. Each source folder has its own
    subpartition, so late-arriving rows are added to an earlier date without rewriting it, and a
    reload overwrites only its own rows.
    """
    days = [
        parse_date(folder) - timedelta(days_late)
        for days_late in range(max_days_late + 1)
    ]
    dates = [day.strftime(DATE_FORMAT) for day in days]
    event_date = F.coalesce(
        *(F.when(is_on_day(F.col("ts"), d), dt) for d, dt in zip(days, dates))
    )
    df = read_records(lines, schema).select(
        "line_id",
        *DEFAULT_LINE_FORMAT.header,
        *map(column, to_struct_type(schema).names),
        event_date.isNull().alias("fell_back"),
        F.coalesce(event_date, F.lit(folder)).alias("dt"),
        F.lit(folder).alias("folder"),
    )
    replace_partitions(
        df, table.path, ["dt", "folder"], [(date, folder) for date in dates]
    )


def append_new_records(
    lines: DataFrame,
    table: DatedTable,
    date: str,
    schema: StructType | str,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Append records not yet in any partition, storing the top-level keys in ``schema``.

    Records are deduplicated by header fields and payload text, keeping the smallest ``line_id``
    among new duplicates. The table is bucketed by ``digest`` into ``buckets`` buckets. Only that
    column is read from it, existing data is never shuffled, and no existing file is rewritten.
    """
    fields = map(column, to_struct_type(schema).names)
    records = read_records(lines, schema).select(
        record_digest(),
        F.struct("line_id", *DEFAULT_LINE_FORMAT.header, *fields).alias("record"),
    )
    deduplicated_df = records.groupBy("digest").agg(F.min("record").alias("record"))
    append_new_keys(
        table, date, deduplicated_df.select("record.*", "digest"), "digest", buckets
    )


class OrderState(SnapshotTable):
    """Current order state, one row per item, from logs that emit the full order on each change."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "orderNo string, item_no int, items_sku bigint, status string, ts bigint, "
            "line_id bigint"
        )
        super().__init__(spark, path, schema, self._newest)

    def merge_lines(self, lines: DataFrame) -> None:
        """Upsert orders from log lines.

        The latest record by ``ts``, then ``line_id``, is kept regardless of arrival order.
        An order without items has one row with ``item_no`` 0.
        """
        self.merge(self._latest_items(lines), progress=None)

    @staticmethod
    def _latest_items(lines: DataFrame) -> DataFrame:
        schema = (
            "orderNo string, ts bigint, status string, items array<struct<sku: bigint>>"
        )
        numbered_items_expr = (
            "array_compact(transform(change.items, (item, index) -> "
            "IF(item IS NULL, NULL, struct(index + 1 AS item_no, item.sku AS items_sku))))"
        )
        return (
            read_records(lines, schema)
            .filter("orderNo IS NOT NULL")
            .groupBy("orderNo")
            .agg(F.max(F.struct("ts", "line_id", "status", "items")).alias("change"))
            .selectExpr("orderNo", "change.*", f"inline_outer({numbered_items_expr})")
            .fillna({"item_no": 0})
            .drop("items")
        )

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        # Segments hold one record per order, so a window partition has only a few records' items.
        latest_first = Window.partitionBy("orderNo").orderBy(
            F.desc("ts"), F.desc("line_id"), SEGMENT_COLUMN
        )
        return df.withColumn("rank", F.rank().over(latest_first)).filter("rank = 1")


class UsageSummary(SnapshotTable):
    """Running totals and token counts per user. ``progress`` lists the dates already merged."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "user_id bigint, row_count bigint, active_days bigint, last_dt string, "
            "amount_sum bigint, token_counts map<string,int>"
        )
        super().__init__(spark, path, schema, self._added)

    def merge_day(self, usage: DataFrame, date: str) -> bool:
        """Merge one ``dt`` into the totals. If it is already merged, do nothing and return False."""
        merged_dates = self.progress or []
        if date in merged_dates:
            return False
        daily_summary = summarise(
            usage.filter(F.col("dt") == date),
            ["user_id"],
            {"token_counts": "tokens"},
            {"row_count": row_count(), "amount_sum": sum_valid_integers("amount")},
        ).withColumns({"active_days": F.lit(1), "last_dt": F.lit(date)})
        self.merge(daily_summary, sorted([*merged_dates, date]))
        return True

    @staticmethod
    def _added(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id").agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "active_days", "amount_sum")
            ),
            F.max("last_dt").alias("last_dt"),
            F.expr(
                "aggregate(collect_list(token_counts), CAST(map() AS map<string,int>), "
                "(total, more) -> map_zip_with(total, more, "
                "(token, before, added) -> coalesce(before, 0) + coalesce(added, 0)))"
            ).alias("token_counts"),
        )
