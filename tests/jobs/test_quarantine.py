"""Tests for quarantine jobs. All log lines, including the corrupt ones, are synthetic."""

from functools import partial

import pytest

from rowmill import TOLERANT, load_with_quarantine, read_logs
from rowmill.jobs.quarantine import (
    LineReconciliation,
    _validate_stored_counts,
    load_with_schema,
    load_with_row_limit,
    salvage_lines,
)
from tests.support.compare import (
    assert_rows,
    count_jobs,
    line,
    create_payload_lines_df,
    create_raw_lines_df,
)
from tests.support.tree import DAY_1, DAY_2


def read_quarantined(tree, date=DAY_1):
    return read_logs(tree.table.spark, tree.table.quarantine_folder(date))


def test_line_counts_reconcile_and_rerun_overwrites_all_outputs(spark, tree):
    tree.write(
        DAY_1, {"xs": [{"n": 1}, {"n": 2}, 3]}, {"xs": []}, "{cut", raw=["stack trace"]
    )
    reconciliation = load_with_quarantine(spark, tree.input, tree.output, DAY_1, "shop")
    assert reconciliation == LineReconciliation(
        DAY_1, 4, rejected=1, quarantined=1, rowless=1, loaded=1, row_count=2
    )
    assert_rows(read_quarantined(tree), [line("{cut")])
    assert_rows(read_logs(spark, tree.table.unframed_folder(DAY_1)), ["stack trace"])
    assert_rows(spark.read.orc(tree.table.path).select("xs_n"), [1], [2])

    tree.write(DAY_1, {"xs": [{"n": 5}]})
    load_with_quarantine(spark, tree.input, tree.output, DAY_1, "shop")
    assert_rows(tree.table.read(), (DAY_1, "S1", "B1", 5))
    assert_rows(read_quarantined(tree))
    assert_rows(read_logs(spark, tree.table.unframed_folder(DAY_1)))


def test_reconciliation_adds_no_job_and_error_outputs_are_validated_together(
    spark, tree
):
    tree.write(DAY_1, {"n": 1}, "{cut", raw=["stack trace"])
    load = partial(load_with_quarantine, spark, tree.input, tree.output, DAY_1, "shop")
    inference_jobs = 2
    write_jobs = 3
    validation_jobs = 4
    assert count_jobs(spark, load) == inference_jobs + write_jobs + validation_jobs


@pytest.mark.parametrize(
    "texts, counts",
    [
        ([], (0, 0, 0, 0, 0, 0)),
        ([None, "", ""], (3, 3, 0, 0, 0, 0)),
        ([line("{cut")] * 2, (2, 0, 2, 0, 0, 0)),
        ([None, line({"xs": []}), *[line({"xs": [{}, {}]})] * 2], (4, 1, 0, 1, 2, 4)),
    ],
)
@pytest.mark.parametrize("shuffled", [False, True])
def test_counts_include_null_empty_and_duplicate_lines(
    spark, tree, texts, counts, shuffled
):
    lines_df = create_raw_lines_df(spark, *texts)
    lines_df = lines_df.repartition(3, "line_id") if shuffled else lines_df
    assert salvage_lines(lines_df, tree.table, DAY_1, "*", TOLERANT) == (DAY_1, *counts)


@pytest.mark.parametrize("count", ["rejected", "quarantined", "row_count"])
def test_count_mismatch_with_any_stored_output_raises(spark, tree, count):
    tree.write(DAY_1, {"n": 1}, "{cut", raw=["stack trace"])
    reconciliation = load_with_quarantine(spark, tree.input, tree.output, DAY_1, "shop")
    with pytest.raises(RuntimeError, match="should hold"):
        _validate_stored_counts(tree.table, reconciliation._replace(**{count: 2}))


def test_records_violating_declared_schema_are_quarantined(spark, tree):
    invalid_payloads = [
        {"n": "1"},
        {"n": 1.5},
        {"xs": {}},
        {"xs": [None]},
        {"xs": [{"k": True}]},
    ]
    lines_df = create_payload_lines_df(
        spark, {"n": 1, "new": [1, 2]}, *invalid_payloads, "{cut"
    )
    lines_df = lines_df.union(
        create_payload_lines_df(spark, {"xs": [{"k": 2}]}, folder=DAY_2)
    )
    schema = "n bigint, xs array<struct<k: bigint>>"
    load_with_schema(lines_df, tree.table, [DAY_1, DAY_2], schema)
    assert_rows(
        tree.table.read().select("dt", "n", "xs_k"), (DAY_1, 1, None), (DAY_2, None, 2)
    )
    assert_rows(
        read_quarantined(tree), *([line(payload)] for payload in invalid_payloads)
    )
    assert tree.table.schema_of(DAY_1) == tree.table.schema_of(DAY_2)

    load_with_schema(
        create_payload_lines_df(spark, {"n": 1}), tree.table, [DAY_1], schema
    )
    assert_rows(read_quarantined(tree))


def test_record_exceeding_row_limit_is_counted_but_not_exploded(spark, tree):
    oversized_payload = {"w": dict.fromkeys("abcd", list(range(1000)))}
    lines_df = create_payload_lines_df(spark, oversized_payload, {"w": {"a": [1, 2]}})
    report_df = load_with_row_limit(lines_df, tree.table, [DAY_1], max_rows=2)
    assert_rows(report_df, (1, 1, 10**12, True), (2, 1, 2, False))
    assert_rows(tree.table.read().select("w_w_a"), [1], [2])
    assert_rows(read_quarantined(tree), [line(oversized_payload)])


def test_row_counts_are_exact_until_they_overflow(spark, tree):
    in_range_payload, overflow_payload = (
        {"w": {f"k{n}": [0] * 1001 for n in range(num_arrays)}} for num_arrays in (6, 7)
    )
    lines_df = create_payload_lines_df(
        spark, in_range_payload, overflow_payload, {**overflow_payload, "xs": []}
    )
    report_df = load_with_row_limit(lines_df, tree.table, [DAY_1], max_rows=2)
    assert_rows(report_df, (1, 1, 1001**6, True), (2, 1, None, True), (3, 0, 0, False))
