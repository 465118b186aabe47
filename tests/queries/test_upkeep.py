from datetime import date, datetime, timedelta

from rowmill.queries import upkeep
from tests.support import model
from tests.support.compare import assert_rows
from tests.support.model import get_nested, integer, text, cast_row


def test_event_date_load(spark, data_dir):
    assignments = []
    for action in model.records(data_dir, "action_log"):
        ts = integer(action.doc.get("ts"))
        day = None if ts is None else date(1970, 1, 1) + timedelta(ts // 86_400_000)
        in_window = (
            day
            and 0 <= (datetime.strptime(action.folder, "%Y%m%d").date() - day).days <= 2
        )
        assignments.append(
            (
                day.strftime("%Y%m%d") if in_window else action.folder,
                action.folder,
                not in_window,
            )
        )
    expected = [
        (*key, len(rows), sum(row[2] for row in rows))
        for key, rows in model.group_by(assignments, lambda row: row[:2]).items()
    ]
    assert_rows(upkeep.event_date_load(spark, data_dir), *expected)


def test_evolving_table_readback(spark, data_dir):
    expected = [
        (
            call.line_id,
            call.folder,
            text(call.doc.get("kind")),
            call.doc.get("legacyFlag"),
            text(call.doc.get("retCode")),
            get_nested(call.doc, "head", "sdk"),
        )
        for call in model.records(data_dir, "gateway_log")
    ]
    assert_rows(upkeep.evolving_table_readback(spark, data_dir), *expected)


def test_resent_safe_append(spark, data_dir):
    orders = sorted(
        model.records(data_dir, "order_log"), key=lambda o: (o.folder, o.line_id)
    )
    schema = "serialNumber string, bizCode string, orderNo string, status string"
    expected = [
        (o.line_id, o.folder, *cast_row(o.root, schema))
        for o in model.deduplicate_rows(orders)
    ]
    assert_rows(upkeep.resent_safe_append(spark, data_dir), *expected)


def test_order_state_upsert(spark, data_dir):
    def recency_key(change):
        ts = integer(change.doc.get("ts"))
        return ts is not None, ts or 0, change.line_id

    orders = model.records(data_dir, "order_log")
    changes = model.group_by(orders, lambda order: text(order.doc.get("orderNo")))
    changes.pop(None, None)
    expected = []
    for order_no, history in changes.items():
        latest = max(history, key=recency_key)
        indexed_items = enumerate(latest.doc.get("items") or [], 1)
        items = [
            (n, integer(item.get("sku")))
            for n, item in indexed_items
            if isinstance(item, dict)
        ]
        state = (*cast_row(latest.doc, "status string, ts bigint"), latest.line_id)
        expected += [(order_no, *item, *state) for item in items or [(0, None)]]
    assert_rows(upkeep.order_state_upsert(spark, data_dir), *expected)


def test_summary_incremental_merge(spark, data_dir):
    expected = [
        (
            user,
            len(rows),
            len({row.dt for row in rows}),
            max(row.dt for row in rows),
            model.sum_and_count_invalid(row.amount for row in rows)[0],
            model.token_counts(row.tokens for row in rows),
        )
        for user, rows in model.group_by(
            model.table(data_dir, "usage_rows"), lambda row: row.user_id
        ).items()
    ]
    assert_rows(upkeep.summary_incremental_merge(spark, data_dir), *expected)
