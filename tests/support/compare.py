"""Helpers for building small test inputs and comparing results as multisets of rows."""

import json
import uuid
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb

from rowmill.plans.reuse import create_report_df

SEPARATOR = "|#$"


def line(payload, serial="S1", code="B1"):
    text = (
        payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False)
    )
    return SEPARATOR.join([serial, code, text])


def create_raw_lines_df(spark, *lines, folder="20240101"):
    rows = [(line_id, folder, text) for line_id, text in enumerate(lines, 1)]
    return create_report_df(spark, rows, "line_id bigint, folder string, line string")


def create_payload_lines_df(spark, *payloads, folder="20240101"):
    return create_raw_lines_df(spark, *map(line, payloads), folder=folder)


def write_log(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in lines))


def data_files(folder):
    """Map the path of each part file under ``folder`` to its bytes."""
    return {path: path.read_bytes() for path in Path(folder).rglob("part-*")}


def collect_dicts(df):
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def collect_tuples(df):
    renamed_df = df.toDF(*(f"c{position}" for position in range(len(df.columns))))
    return [tuple(row.values()) for row in collect_dicts(renamed_df)]


def comparable(value):
    if isinstance(value, dict):
        return frozenset((key, comparable(item)) for key, item in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    if isinstance(value, float):
        return "float", f"{value:.10g}"
    if isinstance(value, bool):
        return "bool", value
    return value.timestamp() if isinstance(value, datetime) else value


def assert_same_rows(actual, expected):
    actual_counts, expected_counts = (
        Counter(map(comparable, rows)) for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert (
        not unexpected and not missing
    ), f"\nunexpected: {unexpected}\nmissing: {missing}"


def assert_rows(df, *expected):
    assert_same_rows(collect_tuples(df), expected)


def assert_non_null_values(df, *expected):
    """Assert that the rows match ``expected``, ignoring header fields and NULL values."""
    rows = [row | {"serialNumber": None, "bizCode": None} for row in collect_dicts(df)]
    assert_same_rows(
        [{k: v for k, v in row.items() if v is not None} for row in rows], expected
    )


def assert_matches_sql(df, sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_same_rows(collect_dicts(df), expected.to_pylist(maps_as_pydicts="strict"))


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_jobs(spark, func):
    """Return the number of Spark jobs triggered by calling ``func``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
