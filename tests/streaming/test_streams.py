"""Streaming tests. All log lines, including the corrupt ones, are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rowmill import TOLERANT, LoadError, read_logs
from rowmill.jobs.compaction import compact_table
from rowmill.streaming.control import stream_log_files
from rowmill.streaming.loads import start_append_stream, start_dedup_stream
from rowmill.streaming.totals import HOURLY_SUMS, RunningTotals
from rowmill.streaming.triage import start_triage, read_triage_counts
from tests.support.compare import assert_rows, line, create_payload_lines_df
from tests.support.tree import DAY_1, DAY_2


def stream_shop_logs(tree):
    return stream_log_files(tree.table.spark, tree.input, "shop")


def test_append_stream_processes_only_new_files_after_restart(spark, tree):
    def run_stream():
        options = TOLERANT.but(schema="xs array<struct<n: bigint>>")
        start_append_stream(
            stream_shop_logs(tree), tree.table.path, "xs_n", options
        ).awaitTermination()
        return spark.read.schema("xs_n bigint, dt string").orc(tree.table.path)

    tree.write(DAY_2, {"xs": [{"n": 1}, {"n": 2}]}, "{cut")
    tree.write(DAY_2, {"xs": [{"n": 9}]}, name=f"SHOP{DAY_1}.log")
    assert_rows(run_stream(), (1, DAY_2), (2, DAY_2))
    tree.write(DAY_1, {"xs": [{"n": 3}]})
    assert_rows(run_stream(), (1, DAY_2), (2, DAY_2), (3, DAY_1))


def test_streaming_table_ignores_uncommitted_files(spark, tree):
    tree.write(DAY_1, {"n": 1})
    options = TOLERANT.but(schema="n bigint")
    start_append_stream(
        stream_shop_logs(tree), tree.table.path, "n", options
    ).awaitTermination()
    uncommitted_df = spark.sql("SELECT 2L AS n")
    uncommitted_df.write.mode("append").orc(tree.table.folder(DAY_1))
    assert_rows(tree.table.read(), (DAY_1, 1))
    with pytest.raises(LoadError, match="a stream writes"):
        compact_table(tree.table)


def test_streaming_load_requires_schema(tree):
    tree.write(DAY_1, {})
    with pytest.raises(ValueError, match="declared schema"):
        start_append_stream(stream_shop_logs(tree), tree.output, "*", TOLERANT)


def test_deduplicates_across_restarts(spark, tree):
    for date, numbers in ((DAY_1, [1, 1]), (DAY_2, [1, 2])):
        tree.write(date, *({"n": n} for n in numbers))
        query = start_dedup_stream(stream_shop_logs(tree), tree.output, "n bigint")
        query.awaitTermination()
        assert len(query.lastProgress.stateOperators) == 1
    assert_rows(spark.read.orc(tree.output).select("n"), [1], [2])


def test_batch_replay_after_crash_is_idempotent(spark, tree, monkeypatch):
    tree.write(DAY_1, {}, {}, "{cut", raw=["stack trace"])
    lines_df = stream_shop_logs(tree).withColumn("host", F.lit("h"))
    original_add = RunningTotals.add

    def add_and_crash(*args):
        original_add(*args)
        raise OSError("lost before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(RunningTotals, "add", add_and_crash)
        start_triage(lines_df, tree.output).awaitTermination()
    start_triage(lines_df, tree.output).awaitTermination()

    assert_rows(read_triage_counts(spark, tree.output), (DAY_1, "h", 4, 1, 1, 2, 0.5))
    assert_rows(
        read_logs(spark, f"{tree.output}/lines").select("output", "line"),
        *[("records", line({}))] * 2,
        ("quarantine", line("{cut")),
        ("rejects", "stack trace"),
    )


def test_late_event_updates_hourly_sums_despite_future_timestamps(spark, tree):
    future_ts = 4_000_000_000_000
    HOURLY_SUMS.add(
        create_payload_lines_df(spark, {"ts": 0, "stayMs": "5"}, {"ts": future_ts}),
        0,
        tree.output,
    )
    HOURLY_SUMS.add(
        create_payload_lines_df(spark, {"ts": 3_599_999, "stayMs": "6"}), 1, tree.output
    )
    sums_df = HOURLY_SUMS.read(spark, tree.output)
    assert_rows(
        sums_df.select("records", "stay_ms", "bad_values"), (2, 11, 0), (1, 0, 1)
    )
