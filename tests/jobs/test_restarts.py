"""Crash recovery tests that kill jobs at critical steps and then restart them."""

from datetime import UTC, datetime

import pytest

from rowmill.jobs.backfill import backfill
from rowmill.jobs.compaction import compact_table
from rowmill.jobs.late_files import IncrementalFileLoader
from rowmill.sources.files import HadoopFileSystem
from rowmill.sources.tables import CollectedLog
from tests.support import model
from tests.support.compare import assert_rows, data_files
from tests.support.tree import DAY_1, killed_at


def january_timestamp(day, hour):
    return datetime(2024, 1, day, hour, tzinfo=UTC)


@pytest.mark.parametrize("step", ["write_json", "move"])
def test_late_file_is_ingested_exactly_once(tree, step):
    tree.write(DAY_1, {"n": 1}, arrived=january_timestamp(1, 23))
    tree.write(
        DAY_1, {"n": 2}, name="SHOP{date}_late.log", arrived=january_timestamp(2, 2)
    )
    loader = IncrementalFileLoader(tree.input, tree.table, "n")
    loader.run(january_timestamp(2, 2))
    with killed_at(HadoopFileSystem, step):
        loader.run(january_timestamp(3, 2))
    assert_rows(tree.table.read(), (DAY_1, 1))

    for _ in range(2):
        loader.run(january_timestamp(3, 2))
    assert_rows(tree.table.read(), (DAY_1, 1), (DAY_1, 2))
    assert_rows(
        loader.history(),
        (DAY_1, "20240102", "overwrite", 1, 1, 1),
        (DAY_1, "20240103", "append", 1, 1, 1),
    )


@pytest.mark.parametrize("rename", [1, 2])
def test_interrupted_compaction_preserves_all_rows(spark, tree, rename):
    tree.table.append(
        DAY_1, spark.range(6).selectExpr("nullif(id % 3, 0) AS n"), files=3
    )
    with killed_at(HadoopFileSystem, "move", rename):
        compact_table(tree.table)
    expected = [(DAY_1, None), (DAY_1, 1), (DAY_1, 2)] * 2
    assert_rows(tree.table.read(), *expected)

    assert [result.files_after for result in compact_table(tree.table)] == [1]
    assert_rows(tree.table.read(), *expected)


def test_backfill_reprocesses_only_dates_not_marked_complete(spark, tree, sample_dir):
    log = CollectedLog(spark, sample_dir, "action_log")
    first_date, second_date, third_date = log.dates[:3]
    with killed_at(HadoopFileSystem, "write_json", call=3):
        backfill(log, tree.table, first_date, third_date, "line_id, attempt")
    completed_files = data_files(tree.table.folder(first_date))

    assert backfill(log, tree.table, first_date, third_date, "line_id, attempt") == [
        second_date,
        third_date,
    ]
    assert backfill(log, tree.table, first_date, third_date, "line_id, attempt") == []
    assert data_files(tree.table.folder(first_date)) == completed_files
    expected = [
        (action.folder, action.line_id, 1 if action.folder == first_date else 2)
        for action in model.records(sample_dir, "action_log")
        for _ in model.flat_rows(action.root)
        if action.folder <= third_date
    ]
    assert_rows(tree.table.read(), *expected)
