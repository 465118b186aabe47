"""All log lines in this module, including the malformed ones, are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from rowmill.plans.reuse import reuse_shuffle
from tests.support.compare import assert_rows, count_jobs, create_raw_lines_df


@pytest.mark.parametrize("texts", [[], [None, "", "a", "a"]])
@pytest.mark.parametrize("shuffled", [False, True])
def test_repeated_actions_return_all_rows_without_reshuffling(spark, texts, shuffled):
    lines_df = create_raw_lines_df(spark, *texts)
    reused_df = reuse_shuffle(
        lines_df.repartition(3, "line_id") if shuffled else lines_df
    )
    for _ in range(2):
        assert_rows(reused_df.select("line"), *([text] for text in texts))
    assert count_jobs(spark, reused_df.select("line_id").collect) <= 1


def test_preserves_invalid_utf8_bytes(spark):
    lines_df = spark.range(1).selectExpr("string(X'61FF') AS line").repartition(2)
    assert_rows(reuse_shuffle(lines_df).select(F.hex("line")), ["61FF"])
