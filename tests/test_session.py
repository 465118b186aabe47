from unittest.mock import Mock

import pytest

from rowmill.session import new_scratch_path, run_concurrently


def mock_cluster_session(conf):
    sc = Mock(master="yarn", getCheckpointDir=lambda: None)
    return Mock(conf=conf, sparkContext=sc)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    spark = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first != second and first.startswith("hdfs:///shared/rowmill-x-")
    spark.sparkContext.setCheckpointDir.assert_not_called()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session({}), "x")


def test_run_concurrently_preserves_result_order_and_scheduler_pool(spark):
    sc = spark.sparkContext
    pool_key = "spark.scheduler.pool"
    sc.setLocalProperty(pool_key, "nightly")
    try:
        results = run_concurrently(
            spark, lambda n: (n, sc.getLocalProperty(pool_key)), range(20)
        )
    finally:
        sc.setLocalProperty(pool_key, None)
    assert results == [(n, "nightly") for n in range(20)]
