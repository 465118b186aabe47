import pytest
from pyspark.sql import DataFrameWriter

from rowmill.errors import LoadError
from rowmill.jobs.compaction import compact_table
from rowmill.jobs.incremental import (
    OrderState,
    UsageSummary,
    append_new_records,
    load_by_event_date,
)
from rowmill.plans.reuse import create_report_df
from tests.support.compare import (
    assert_rows,
    data_files,
    create_payload_lines_df,
    physical_plan,
)
from tests.support.tree import DAY_1, DAY_2

START_OF_DAY_2 = 1704153600000
parametrize_date_orders = pytest.mark.parametrize(
    "dates", [(DAY_1, DAY_2, DAY_2), (DAY_2, DAY_1, DAY_1)]
)


def test_reload_overwrites_only_rows_from_same_source_folder(spark, tree):
    def load_folder(folder, *timestamps):
        lines_df = create_payload_lines_df(spark, *({"ts": ts} for ts in timestamps))
        load_by_event_date(lines_df, tree.table, folder, "ts bigint")
        return tree.table.scan("fell_back boolean, dt string, folder string")

    load_folder(DAY_1, START_OF_DAY_2)
    stored_df = load_folder(DAY_2, START_OF_DAY_2 - 1, None)
    assert_rows(
        stored_df, (True, DAY_1, DAY_1), (False, DAY_1, DAY_2), (True, DAY_2, DAY_2)
    )
    assert_rows(
        load_folder(DAY_2, START_OF_DAY_2), (True, DAY_1, DAY_1), (False, DAY_2, DAY_2)
    )


def test_append_deduplicates_lines_and_preserves_earlier_partitions(spark, tree):
    append_new_records(
        create_payload_lines_df(spark, {"n": 1}, {"n": 1}),
        tree.table,
        DAY_1,
        "n bigint",
    )
    original_files = data_files(tree.table.folder(DAY_1))
    for _ in range(2):
        append_new_records(
            create_payload_lines_df(spark, {"n": 1}, {"n": 2}),
            tree.table,
            DAY_2,
            "n bigint",
        )
    assert_rows(
        tree.table.read().select("dt", "line_id", "n"), (DAY_1, 1, 1), (DAY_2, 2, 2)
    )
    assert data_files(tree.table.folder(DAY_1)) == original_files


def test_stored_digests_are_not_shuffled(spark, tree, monkeypatch):
    append_new_records(
        create_payload_lines_df(spark, {"n": 1}),
        tree.table,
        DAY_1,
        "n bigint",
        buckets=3,
    )
    plans = []

    def capture_plan(writer, table_name):
        plans.append(physical_plan(writer._df))

    monkeypatch.setattr(DataFrameWriter, "insertInto", capture_plan)
    append_new_records(
        create_payload_lines_df(spark, {"n": 2}), tree.table, DAY_2, "n bigint"
    )
    stored_side = [
        node for node in plans[0].split("Join")[1].splitlines() if ":" not in node[:12]
    ]
    assert "3 out of 3" in stored_side[-1] and "Exchange" not in "".join(
        stored_side
    ), plans[0]
    with pytest.raises(LoadError, match="buckets"):
        compact_table(tree.table)


@parametrize_date_orders
def test_latest_change_replaces_all_order_items(spark, tmp_path, dates):
    changes = {
        DAY_1: [
            {"orderNo": "A", "ts": 1, "items": [{"sku": 1}] * 3},
            {"orderNo": "B", "ts": -1},
        ],
        DAY_2: [
            {"orderNo": "A", "ts": 2, "items": [None, {"sku": 2}]},
            {"orderNo": "B"},
            {},
        ],
    }
    state = OrderState(spark, str(tmp_path))
    for date in dates:
        state.merge_lines(create_payload_lines_df(spark, *changes[date]))
    assert_rows(
        state.read().drop("status", "line_id"), ("A", 2, 2, 2), ("B", 0, None, -1)
    )


@parametrize_date_orders
def test_daily_summary_merge_is_idempotent(spark, tmp_path, dates):
    usage_df = create_report_df(
        spark,
        [(None, DAY_1, "5", "a,a"), (None, DAY_2, "x", "a,b"), (7, DAY_1, "-1", "")],
        "user_id bigint, dt string, amount string, tokens string",
    )
    summary = UsageSummary(spark, str(tmp_path))
    assert [summary.merge_day(usage_df, date) for date in dates] == [True, True, False]
    assert_rows(
        summary.read(),
        (None, 2, 2, DAY_2, 5, {"a": 3, "b": 1}),
        (7, 1, 1, DAY_1, -1, {}),
    )
