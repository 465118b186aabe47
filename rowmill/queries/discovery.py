"""Schema discovery and profiling queries to run before defining a log's field list or schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.operators import paths, sketches
from rowmill.operators.flatten import TOLERANT
from rowmill.operators.framing import framed_lines
from rowmill.operators.learning import cluster_shapes, held_out_accuracy, predict_labels
from rowmill.operators.profile import profile_records
from rowmill.plans.inference import profile_payloads
from rowmill.plans.reuse import create_report_df
from rowmill.queries.payloads import DECLARED_ORDER_SCHEMA
from rowmill.session import new_scratch_path
from rowmill.sources.files import HadoopFileSystem
from rowmill.sources.schemas import save_schema
from rowmill.sources.tables import (
    CollectedLog,
    read_log,
    read_combined_logs,
    read_table,
)

log = logging.getLogger(__name__)

# Hold every fifth labelled line out of training to evaluate the predictions.
HOLDOUT_INTERVAL = 5


def _read_gateway_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return framed_lines(read_log(spark, sf_dir, "gateway_log"))


def payload_schema_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every gateway payload path with its inferred type.

    Also saves the schema as JSON, so a later load can use it as its declared schema.
    """
    layout = profile_payloads(_read_gateway_lines(spark, sf_dir), fold=False).layout
    schema_path = f"{new_scratch_path(spark, 'schema')}/gateway_log.json"
    save_schema(spark, layout.to_schema(), schema_path)
    log.info("schema saved as %s", schema_path)
    return create_report_df(
        spark, layout.described_paths(), "path string, data_type string"
    )


def field_list_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report, per day, which gateway field list entries are missing or match multiple paths."""
    field_lists_df = read_table(spark, sf_dir, "field_lists").filter(
        "log_name = 'gateway_log'"
    )
    dates = CollectedLog(spark, sf_dir, "gateway_log").dates
    return paths.check_field_lists(
        field_lists_df, _read_gateway_lines(spark, sf_dir), dates
    )


def flat_name_clashes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gateway paths whose flattened column names would collide."""
    return paths.find_name_collisions(_read_gateway_lines(spark, sf_dir))


def schema_drift_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report day-over-day gateway schema drift: added paths, removed paths and type changes."""
    return paths.detect_daily_schema_drift(_read_gateway_lines(spark, sf_dir))


def mixed_type_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find paths in the gateway and order logs whose value type differs between records."""
    lines_df = read_combined_logs(spark, sf_dir, ["gateway_log", "order_log"])
    return paths.find_mixed_type_paths(framed_lines(lines_df), within=["log_name"])


def undeclared_key_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report, per day, the order paths that a load with the declared schema silently drops."""
    orders_df = framed_lines(read_log(spark, sf_dir, "order_log"))
    return paths.find_undeclared_paths(orders_df, DECLARED_ORDER_SCHEMA)


def flat_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each column in the fully flattened order log."""
    framed_df = framed_lines(read_log(spark, sf_dir, "order_log"))
    return profile_records(framed_df, TOLERANT.but(on_clash="fail")).drop("row_count")


def sampled_schema_discovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Discover gateway paths and estimate their record counts from a 10% sample of lines."""
    return sketches.estimate_path_counts(
        read_log(spark, sf_dir, "gateway_log"), fraction=0.1
    )


def approx_distinct_per_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each action field's cardinality to tell identifiers from categorical fields."""
    return sketches.estimate_distinct_per_path(
        framed_lines(read_log(spark, sf_dir, "action_log"))
    )


def payload_shape_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster gateway records by payload shape, saving each cluster's size and typical paths."""
    clustering = cluster_shapes(_read_gateway_lines(spark, sf_dir))
    output_dir = new_scratch_path(spark, "shape-clusters")
    clustering.clusters.write.orc(output_dir)
    log.info("clusters described in %s", output_dir)
    return clustering.records


def missing_biz_code_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict business codes for unlabelled and held-out gateway records.

    Also logs and saves the accuracy on the holdout set.
    """
    label = F.nullif(F.upper(F.trim("bizCode")), F.lit(""))
    is_training = label.isNotNull() & (F.col("line_id") % HOLDOUT_INTERVAL != 0)
    labelled_df = _read_gateway_lines(spark, sf_dir).withColumns(
        {"label": label, "training": is_training}
    )
    predictions_df = predict_labels(labelled_df)
    metrics = held_out_accuracy(predictions_df).first().asDict()
    metrics_path = f"{new_scratch_path(spark, 'code-prediction')}/accuracy.json"
    HadoopFileSystem(spark, metrics_path).write_json(metrics_path, metrics)
    log.info("held-out accuracy %(accuracy)s on %(held_out)s records", metrics)
    return predictions_df
