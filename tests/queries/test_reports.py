from collections import Counter
from statistics import fmean

from rowmill.queries import reports
from tests.support import model
from tests.support.compare import assert_rows, collect_tuples
from tests.support.model import get_nested, group_by, integer, text, cast_row


def texts(rows, key):
    return [text(row.doc.get(key)) for row in rows]


def drop_nulls(values):
    return [value for value in values if value is not None]


def test_daily_biz_summary(spark, data_dir):
    groups = group_by(
        model.records(data_dir, "order_log"), lambda order: (order.folder, order.code)
    )
    expected = [
        (
            *key,
            len(orders),
            *model.sum_and_count_invalid(texts(orders, "amount")),
            model.token_counts(texts(orders, "labels")),
        )
        for key, orders in groups.items()
    ]
    assert_rows(reports.daily_biz_summary(spark, data_dir), *expected)


def test_user_topic_profiles(spark, data_dir):
    actions = model.deduplicate_rows(model.records(data_dir, "action_log"))
    expected = [
        (
            user,
            len(rows),
            model.sum_and_count_invalid(texts(rows, "stayMs"))[0],
            model.token_counts(texts(rows, "action")),
            model.token_counts(texts(rows, "topics")),
            max(drop_nulls(integer(row.doc.get("ts")) for row in rows), default=None),
        )
        for user, rows in group_by(
            actions, lambda row: text(row.doc.get("userId"))
        ).items()
        if user is not None
    ]
    assert_rows(reports.user_topic_profiles(spark, data_dir), *expected)


def test_approx_heavy_tokens(spark, data_dir):
    counts = model.token_counts(texts(model.records(data_dir, "action_log"), "topics"))
    total = sum(counts.values())
    result = collect_tuples(reports.approx_heavy_tokens(spark, data_dir))
    assert {token for token, n in counts.items() if n >= 0.002 * total} <= {
        r[0] for r in result
    }
    for token, estimate, reported_total in result:
        assert reported_total == total
        assert counts[token] >= 0.001 * total
        assert abs(estimate - counts[token]) <= 0.001 * total


def test_campaign_read_click_counts(spark, data_dir):
    actions = model.deduplicate_rows(model.records(data_dir, "action_log"))
    steps = [
        cast_row(row.doc, "campaign string, action string, userId string")
        for row in actions
    ]
    funnel_steps = [
        step
        for step in steps
        if step[0] is not None and step[1] in reports.CAMPAIGN_STEPS
    ]
    expected = []
    for campaign, rows in group_by(funnel_steps, lambda step: step[0]).items():
        users_by_step = [
            [user for _, action, user in rows if action == s]
            for s in reports.CAMPAIGN_STEPS
        ]
        pushed, _, clicked = distinct_users = [
            set(drop_nulls(users)) for users in users_by_step
        ]
        click_rate = len(pushed & clicked) / len(pushed) if pushed else None
        expected.append(
            (campaign, *map(len, users_by_step), *map(len, distinct_users), click_rate)
        )
    assert_rows(reports.campaign_read_click_counts(spark, data_dir), *expected)


def test_sku_quantity_by_region(spark, data_dir):
    lots = [
        (
            text(get_nested(order.doc, "client", "geo", "region")),
            *cast_row(item, "sku bigint, price double"),
            integer(lot.get("qty")),
            text(order.doc.get("orderNo")),
        )
        for order in model.deduplicate_rows(model.records(data_dir, "order_log"))
        if order.doc.get("status") == "paid"
        for item in model.get_object_elements(order.doc.get("items"))
        for lot in model.get_object_elements(item.get("lots"))
    ]
    expected = [
        (
            *key,
            len(rows),
            sum(qty or 0 for *_, qty, _ in rows),
            sum((price or 0.0) * (qty or 0) for *_, price, qty, _ in rows),
            len(set(drop_nulls(order_no for *_, order_no in rows))),
        )
        for key, rows in group_by(lots, lambda lot: lot[:2]).items()
    ]
    assert_rows(reports.sku_quantity_by_region(spark, data_dir), *expected)


def test_offer_exposure_by_category(spark, data_dir):
    codes = model.table(data_dir, "biz_codes")
    categories = {
        row.biz_code: row.category for row in codes if row.category is not None
    }
    impressions = [
        (
            categories.get(action.code, "unknown"),
            *cast_row(slot, "offer string, pos bigint"),
            text(action.doc.get("userId")),
        )
        for action in model.records(data_dir, "action_log")
        for slot in model.get_object_elements(action.doc.get("slots"))
    ]
    expected = []
    for key, rows in group_by(impressions, lambda impression: impression[:2]).items():
        positions = drop_nulls(row[2] for row in rows)
        users = set(drop_nulls(row[3] for row in rows))
        expected.append(
            (*key, len(rows), len(users), fmean(positions) if positions else None)
        )
    assert_rows(reports.offer_exposure_by_category(spark, data_dir), *expected)


def test_request_response_match(spark, data_dir):
    def get_timestamp(call):
        return integer(call.doc.get("ts"))

    calls = [c for c in model.records(data_dir, "gateway_log") if c.serial]
    calls.sort(
        key=lambda call: (
            get_timestamp(call) is None,
            get_timestamp(call) or 0,
            call.line_id,
        )
    )
    expected = []
    for serial, rows in group_by(calls, lambda call: call.serial).items():
        requests, responses = (
            [c for c in rows if c.doc.get("kind") == kind] for kind in ("req", "rsp")
        )
        timestamps = drop_nulls(
            get_timestamp(call) for call in requests[:1] + responses[:1]
        )
        latency = timestamps[1] - timestamps[0] if len(timestamps) == 2 else None
        code = text(responses[0].doc.get("retCode")) if responses else None
        outcome = (
            "unanswered" if not responses else "answered" if requests else "unrequested"
        )
        for first in (requests + responses)[:1]:
            expected.append(
                (
                    serial,
                    first.code,
                    len(requests),
                    len(responses),
                    latency,
                    code,
                    outcome,
                )
            )
    assert_rows(reports.request_response_match(spark, data_dir), *expected)


def test_call_chain_roots(spark, data_dir):
    calls = sorted(
        model.records(data_dir, "gateway_log"), key=lambda call: -call.line_id
    )
    requests = [call for call in calls if call.serial and call.doc.get("kind") == "req"]
    parents = {call.serial: text(call.doc.get("parentSerial")) for call in requests}

    def resolve_root(serial):
        visited = [serial]
        while parents[visited[-1]] in parents:
            if parents[visited[-1]] in visited:
                return "ring", None, None
            visited.append(parents[visited[-1]])
        return (
            "orphaned" if parents[visited[-1]] else "rooted",
            visited[-1],
            len(visited) - 1,
        )

    resolved = {serial: resolve_root(serial) for serial in parents}
    tree_sizes = Counter(root for _, root, _ in resolved.values() if root)
    expected = [
        (serial, *result, tree_sizes.get(result[1]))
        for serial, result in resolved.items()
    ]
    assert_rows(reports.call_chain_roots(spark, data_dir), *expected)
