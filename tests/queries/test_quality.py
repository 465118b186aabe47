from rowmill.queries import quality
from rowmill.queries.payloads import ALL_LOGS
from tests.support import model
from tests.support.compare import assert_rows, collect_dicts


def test_rowless_records(spark, data_dir):
    expected = [
        (
            order.line_id,
            order.folder,
            order.serial,
            model.text(order.doc.get("orderNo")),
            list(model.branching_arrays(order.doc)).count([]),
        )
        for order in model.records(data_dir, "order_log")
        if not model.flat_rows(order.root)
    ]
    assert_rows(quality.rowless_records(spark, data_dir), *expected)


def test_load_blocking_lines(spark, data_dir):
    def classify_failure(row):
        return (
            ("malformed", 0)
            if row.doc is None
            else ("bad_element", model.bad_elements(row.doc))
        )

    expected = [
        (name, row.line_id, row.folder, row.file_name, *classify_failure(row))
        for name in ALL_LOGS
        for row in filter(model.blocks_strict_load, model.log(data_dir, name))
    ]
    assert_rows(quality.load_blocking_lines(spark, data_dir), *expected)


def test_approx_fanout_quantiles(spark, data_dir):
    orders = model.group_by(
        model.records(data_dir, "order_log"), lambda order: order.code
    )
    result = collect_dicts(quality.approx_fanout_quantiles(spark, data_dir))
    assert sorted(row["bizCode"] for row in result) == sorted(orders)
    for row in result:
        sizes = [len(model.flat_rows(order.root)) for order in orders[row["bizCode"]]]
        exact_stats = row["records"], row["total_rows"], row["max_rows"]
        assert exact_stats == (len(sizes), sum(sizes), max(sizes))
        for name, quantile in quality.QUANTILES.items():
            assert row[name] in sizes
            assert (
                sum(size < row[name] for size in sizes) / len(sizes) <= quantile + 0.005
            )
            assert (
                sum(size <= row[name] for size in sizes) / len(sizes)
                >= quantile - 0.005
            )
