import pytest

from rowmill.sources.files import HadoopFileSystem
from rowmill.sources.snapshots import SnapshotTable
from tests.support.compare import assert_rows, data_files, physical_plan
from tests.support.tree import killed_at


@pytest.fixture
def table(spark, tmp_path):
    return SnapshotTable(
        spark, str(tmp_path), "id long", lambda df: df.dropDuplicates(["id"])
    )


@pytest.mark.parametrize("done", [2, 3], ids=["adding", "folding"])
def test_merge_commits_rows_and_progress_atomically(spark, table, done):
    for step in range(done):
        table.merge(spark.range(step, step + 1), progress=step)
    with killed_at(HadoopFileSystem, "write_json"):
        table.merge(spark.range(10, 12), progress=done)
    assert table.progress == done - 1
    assert_rows(table.read(), *zip(range(done)))

    table.merge(spark.range(done, done + 1), progress=done)
    assert table.progress == done
    assert_rows(table.read(), *zip(range(done + 1)))


def test_truncated_manifest_falls_back_to_previous_version(spark, table, tmp_path):
    table.merge(spark.range(1), progress="first")
    # Simulate a truncated manifest left by a writer that was killed mid-write.
    (tmp_path / "_manifest-0.json").write_text('{"version": 2, "prog')
    assert table.progress == "first"
    assert_rows(table.read(), [0])


def test_small_merges_do_not_read_or_rewrite_base_segment(spark, table, tmp_path):
    table.merge(spark.range(50_000).selectExpr("xxhash64(id) AS id"), progress=None)
    base_files = data_files(tmp_path)
    for path in base_files:
        # Deliberately corrupt the files so that any attempt to read them fails.
        path.write_bytes(b"unreadable")
    for step in range(12):
        table.merge(spark.range(step % 6, step % 6 + 1), progress=None)
    assert {path.read_bytes() for path in base_files} == {b"unreadable"}
    assert len(list(tmp_path.glob("segment-*"))) < 10

    for path, content in base_files.items():
        path.write_bytes(content)
    table.compact()
    assert table.read().count() == 50_006 and "Exchange" not in physical_plan(
        table.read()
    )
