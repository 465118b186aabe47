import os
from pathlib import Path

from rowmill.operators.framing import framed_lines
from rowmill.sources.files import HadoopFileSystem
from rowmill.sources.tables import CollectedLog
from tests.support.compare import physical_plan


def test_day_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    log = CollectedLog(spark, sample_dir, "order_log")
    plan = physical_plan(framed_lines(log.day(log.dates[0])).select("payload"))
    assert f"EqualTo(folder,{log.dates[0]})" in plan
    assert "ReadSchema: struct<folder:string,line:string>" in plan


def test_repartitions_only_when_log_has_fewer_splits_than_cores(spark, monkeypatch):
    dataset_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    assert "Exchange" in physical_plan(
        CollectedLog(spark, dataset_dir, "order_log").lines()
    )

    monkeypatch.setattr(HadoopFileSystem, "size", lambda fs, path: 2**40)
    large_log = CollectedLog(spark, dataset_dir, "order_log")
    assert "Exchange" not in physical_plan(large_log.lines()) + physical_plan(
        large_log.day(large_log.dates[0])
    )
