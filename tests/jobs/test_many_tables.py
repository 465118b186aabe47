"""Tests for the stored output of jobs that write multiple tables."""

from rowmill.jobs.child_tables import load_child_tables
from rowmill.jobs.nightly import load_each_date, run_nightly
from rowmill.jobs.per_code import load_per_code
from rowmill.plans.inference import MAX_PATHS_CONF_KEY
from rowmill.plans.reuse import create_report_df
from rowmill.session import temporary_settings
from rowmill.sources.dated_table import DatedTable
from rowmill.sources.tables import CollectedLog
from tests.support.compare import (
    assert_non_null_values,
    assert_rows,
    data_files,
    collect_dicts,
    line,
    create_payload_lines_df,
    create_raw_lines_df,
)
from tests.support.tree import DAY_1, DAY_2


def test_each_code_gets_its_own_schema(spark, tree):
    lines_df = create_raw_lines_df(
        spark,
        line({"n": 1}, code="B1"),
        line({"n": 2}, code=" b1"),
        line({"n": "text", "xs": [{"k": True}]}, code="../other"),
    )
    report = collect_dicts(load_per_code(lines_df, tree.output, "calls"))
    tables = {
        row["biz_code"]: DatedTable(spark, tree.output, row["table_name"])
        for row in report
    }
    assert_non_null_values(
        tables["B1"].read(), {"dt": DAY_1, "n": 1}, {"dt": DAY_1, "n": 2}
    )
    assert_non_null_values(
        tables["../OTHER"].read(), {"dt": DAY_1, "n": "text", "xs_k": True}
    )


def test_codes_with_same_schema_share_one_write_job(spark, tree):
    lines_df = create_raw_lines_df(
        spark, *(line({"shelf": n}, code=f"B{n}") for n in range(12))
    )
    report_df = load_per_code(lines_df, tree.output, "calls")
    assert_rows(report_df, *((f"B{n}", f"calls_b{n}", DAY_1, 3, 1) for n in range(12)))
    tables = [DatedTable(spark, tree.output, f"calls_b{n}") for n in range(12)]
    for n, table in enumerate(tables):
        assert_non_null_values(table.read(), {"dt": DAY_1, "shelf": n})
    # Output files are named part-<task>-<job ID>.
    file_names = [
        path.name for table in tables for path in data_files(table.folder(DAY_1))
    ]
    assert len({name.split("-", 2)[2] for name in file_names}) == 1


def test_shared_write_overwrites_only_incoming_partitions_per_code(spark, tree):
    old_lines, new_lines = (
        [line({"n": n}, code=code) for code in ("A", "B")] for n in (1, 2)
    )
    initial_df = create_raw_lines_df(spark, *old_lines).union(
        create_raw_lines_df(spark, *old_lines, folder=DAY_2)
    )
    load_per_code(initial_df, tree.output, "calls")
    corrected_df = create_raw_lines_df(spark, new_lines[0]).union(
        create_raw_lines_df(spark, new_lines[1], folder=DAY_2)
    )
    load_per_code(corrected_df, tree.output, "calls")
    calls_a_df, calls_b_df = (
        DatedTable(spark, tree.output, name).read() for name in ("calls_a", "calls_b")
    )
    assert_non_null_values(calls_a_df, {"dt": DAY_1, "n": 2}, {"dt": DAY_2, "n": 1})
    assert_non_null_values(calls_b_df, {"dt": DAY_1, "n": 1}, {"dt": DAY_2, "n": 2})


def test_joining_child_tables_reconstructs_records(spark, tree):
    items = [{"sku": 1, "lots": [{"qty": 2}, {"qty": 3}]}, {"sku": 4, "lots": []}]
    lines_df = create_payload_lines_df(
        spark, {"no": "A", "items": items}, {"no": "B", "items": []}
    )
    schema = (
        "no string, items array<struct<sku: bigint, lots: array<struct<qty: bigint>>>>"
    )
    for table in load_child_tables(lines_df, tree.output, "orders", [DAY_1], schema):
        table.register()
    joined_df = spark.sql("""
        SELECT no, items_sku, items_lots_qty
        FROM orders NATURAL LEFT JOIN orders_items NATURAL LEFT JOIN orders_items_lots
    """)
    assert_rows(joined_df, ("A", 1, 2), ("A", 1, 3), ("A", 4, None), ("B", None, None))


def test_date_exceeding_path_limit_does_not_block_other_dates(spark, tree):
    wide_payload_df = create_payload_lines_df(
        spark, {f"id{n}": n for n in range(30)}, folder=DAY_2
    )
    create_payload_lines_df(spark, {"n": 1}).union(wide_payload_df).write.parquet(
        f"{tree.input}/shop.parquet"
    )
    with temporary_settings(spark, {MAX_PATHS_CONF_KEY: "20"}):
        report_df = load_each_date(CollectedLog(spark, tree.input, "shop"), tree.table)
    assert_rows(
        report_df.select("dt", "status"), (DAY_1, "loaded"), (DAY_2, "limit_exceeded")
    )
    assert_non_null_values(tree.table.read(), {"dt": DAY_1, "n": 1})


def test_unreadable_date_is_reported_and_does_not_block_other_dates(spark, tree):
    lines_df = create_payload_lines_df(spark, {"n": 1}).union(
        create_payload_lines_df(spark, {"n": 2}, folder=DAY_2)
    )
    lines_df.write.partitionBy("folder").parquet(f"{tree.input}/shop.parquet")
    for path in data_files(f"{tree.input}/shop.parquet/folder={DAY_2}"):
        # Create a synthetic Parquet file with corrupt pages but an intact footer.
        corrupt_path = path.with_name("damaged.parquet")
        corrupt_path.write_bytes(b"PAR1" + bytes(80) + path.read_bytes()[84:])
    field_lists_df = spark.sql(
        "SELECT 'list' AS list_name, 'shop' AS log_name, 'n' AS field_list"
    )
    run_nightly(field_lists_df, [CollectedLog(spark, tree.input, "shop")], tree.output)
    report_df = spark.read.orc(f"{tree.output}/_report")
    assert_rows(report_df.select("dt", "status"), (DAY_1, "loaded"), (DAY_2, "failed"))


def test_nightly_run_writes_successful_loads_and_report(spark, tree, awkward_dir):
    field_lists_df = create_report_df(
        spark,
        [
            ("good", "action_log", "userId"),
            ("typo", "action_log", "usrId"),
            ("other", "x", "a"),
        ],
        "list_name string, log_name string, field_list string",
    )
    log = CollectedLog(spark, awkward_dir, "action_log", daily_files_only=True)
    run_nightly(field_lists_df, [log], tree.output)

    report = collect_dicts(spark.read.orc(f"{tree.output}/_report"))
    assert {row["status"] for row in report} == {"loaded", "bad_input", "bad_list"}
    assert all((row["cause"] is None) == (row["status"] == "loaded") for row in report)
    loaded_counts = [
        (row["dt"], row["row_count"]) for row in report if row["status"] == "loaded"
    ]
    assert_rows(DatedTable(spark, tree.output, "good").row_counts(), *loaded_counts)
    assert {path.name for path in (tree.root / "out").iterdir()} == {"good", "_report"}
