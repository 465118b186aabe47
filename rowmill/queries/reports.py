"""Business reports computed directly from raw log lines.

Each report parses only the payload fields it needs and pre-aggregates at a finer grain than its
output, so a skewed user, code or campaign is never processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.functions.text import parse_strict_int
from rowmill.operators.aggregates import row_count, summarise, sum_valid_integers
from rowmill.operators.branch import branch_explode
from rowmill.operators.chains import resolve_chain_roots
from rowmill.operators.records import deduplicate_records, read_records
from rowmill.operators.rename import prefix_rename
from rowmill.operators.sketches import find_frequent_tokens
from rowmill.session import new_scratch_path
from rowmill.sources.dated_table import DatedTable
from rowmill.sources.tables import read_log, read_table

# Maps each campaign funnel step to the output column for its user count.
CAMPAIGN_STEPS = {"push": "pushed_users", "read": "read_users", "click": "click_users"}

PRICED_LOTS_SCHEMA = """
    orderNo string, status string, client struct<geo: struct<region: string>>,
    items array<struct<sku: bigint, price: double, lots: array<struct<qty: bigint>>>>
"""

OFFER_EXPOSURE_SQL = """
    WITH per_user AS (
        SELECT bizCode, slots_offer, userId,
            count(*) AS showings, sum(double(slots_pos)) AS pos_sum, count(slots_pos) AS positions
        FROM offer_showings
        GROUP BY ALL
    )
    SELECT coalesce(category, 'unknown') AS category, slots_offer AS offer,
        sum(showings) AS showings, count(DISTINCT userId) AS users,
        try_divide(sum(pos_sum), sum(positions)) AS mean_pos
    FROM per_user LEFT JOIN {codes} ON bizCode = biz_code
    GROUP BY ALL
"""


def _read_log_records(
    spark: SparkSession, sf_dir: str, log_name: str, schema: str
) -> DataFrame:
    return read_records(read_log(spark, sf_dir, log_name), schema)


def daily_biz_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate orders, amounts and labels by day and business code into a partitioned table."""
    orders_df = _read_log_records(
        spark, sf_dir, "order_log", "amount string, labels string"
    )
    measures = {
        "records": row_count(),
        "amount_sum": sum_valid_integers("amount"),
        "bad_amounts": (F.sum, parse_strict_int(F.col("amount")).isNull().cast("int")),
    }
    report_df = summarise(
        orders_df, ["folder", "bizCode"], {"label_counts": "labels"}, measures
    )
    report_df = report_df.withColumnRenamed("folder", "dt")
    table = DatedTable(spark, new_scratch_path(spark, "report"), "daily_biz_summary")
    table.replace_dates(report_df)
    return table.scan(report_df.schema)


def user_topic_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each user's dwell time, action counts and topic counts from deduplicated records."""
    schema = "userId string, stayMs string, action string, topics string, ts bigint"
    actions_df = _read_log_records(spark, sf_dir, "action_log", schema).filter(
        "userId IS NOT NULL"
    )
    return summarise(
        deduplicate_records(actions_df, "userId", "stayMs", "action", "topics", "ts"),
        ["userId"],
        {"action_counts": "action", "topic_counts": "topics"},
        {
            "records": row_count(),
            "stay_ms": sum_valid_integers("stayMs"),
            "last_ts": (F.max, F.col("ts")),
        },
    ).select("userId", "records", "stay_ms", "action_counts", "topic_counts", "last_ts")


def approx_heavy_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find topics with at least 0.2% of all occurrences, without counting the whole vocabulary."""
    actions_df = _read_log_records(spark, sf_dir, "action_log", "topics string")
    return find_frequent_tokens(actions_df, "topics", share=0.002)


def campaign_read_click_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count pushes, reads and clicks per campaign, with distinct users and the click rate."""
    actions_df = _read_log_records(
        spark, sf_dir, "action_log", "campaign string, action string, userId string"
    )
    funnel_df = actions_df.filter(
        F.col("campaign").isNotNull() & F.col("action").isin(*CAMPAIGN_STEPS)
    )
    per_user_df = (
        deduplicate_records(funnel_df, "campaign", "action", "userId")
        .groupBy("campaign", "userId")
        .agg(
            *(
                F.count_if(F.col("action") == step).alias(step)
                for step in CAMPAIGN_STEPS
            )
        )
    )

    def count_users(condition: str) -> Column:
        return F.count(F.when(F.expr(condition), F.col("userId")))

    return per_user_df.groupBy("campaign").agg(
        *(F.sum(step).alias(f"{step}_count") for step in CAMPAIGN_STEPS),
        *(
            count_users(f"{step} > 0").alias(name)
            for step, name in CAMPAIGN_STEPS.items()
        ),
        F.try_divide(
            count_users("push > 0 AND click > 0"), count_users("push > 0")
        ).alias("click_rate"),
    )


def sku_quantity_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the quantity and value of paid orders by region and SKU.

    Only items and their lots are exploded, so other arrays cannot cause lots to be double-counted.
    """
    paid_df = _read_log_records(spark, sf_dir, "order_log", PRICED_LOTS_SCHEMA).filter(
        "status = 'paid'"
    )
    lots_df = (
        deduplicate_records(paid_df, "client.geo.region", "orderNo", "items")
        .select("region", "orderNo", F.inline("items"))
        .withColumn("lot", F.explode("lots"))
        .filter("lot IS NOT NULL")
    )
    return lots_df.groupBy("region", "sku").agg(
        F.count("*").alias("lot_count"),
        F.expr("coalesce(sum(lot.qty), 0) AS quantity"),
        F.expr("coalesce(sum(lot.qty * price), 0) AS total_value"),
        F.count_distinct("orderNo").alias("order_count"),
    )


def offer_exposure_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count impressions per offer and business category using SQL on the flattened action log.

    The flattened rows remain available in the temp view ``offer_showings``. Spark broadcasts the
    business code lookup table only if its measured size is small enough.
    """
    schema = "userId string, slots array<struct<pos: bigint, offer: string>>"
    actions_df = _read_log_records(spark, sf_dir, "action_log", schema).filter(
        "slots IS NOT NULL"
    )
    renamed_df = prefix_rename(
        actions_df.select("serialNumber", "bizCode", "userId", "slots")
    )
    branch_explode(renamed_df, on_bad_element="skip").createOrReplaceTempView(
        "offer_showings"
    )
    return spark.sql(OFFER_EXPOSURE_SQL, codes=read_table(spark, sf_dir, "biz_codes"))


def request_response_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair requests and responses by serial number, with latency, return code and match status."""
    records_df = _read_log_records(
        spark, sf_dir, "gateway_log", "kind string, ts bigint, retCode string"
    )
    calls_df = records_df.filter("serialNumber <> '' AND kind IN ('req', 'rsp')")

    def get_earliest_record(kind: str) -> Column:
        sort_key = F.struct(F.col("ts").isNull(), "ts", "line_id", "bizCode", "retCode")
        return F.min(F.when(F.col("kind") == kind, sort_key)).alias(kind)

    return (
        calls_df.groupBy("serialNumber")
        .agg(
            get_earliest_record("req"),
            get_earliest_record("rsp"),
            F.expr("count_if(kind = 'req') AS requests"),
            F.expr("count_if(kind = 'rsp') AS responses"),
        )
        .selectExpr(
            "serialNumber",
            "coalesce(req.bizCode, rsp.bizCode) AS bizCode",
            "requests",
            "responses",
            "try_subtract(rsp.ts, req.ts) AS latency_ms",
            "rsp.retCode AS ret_code",
            "CASE WHEN responses = 0 THEN 'unanswered' WHEN requests = 0 THEN 'unrequested' "
            "ELSE 'answered' END AS outcome",
        )
    )


def call_chain_roots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each gateway call to the root of its call chain, at any depth."""
    edges_df = (
        _read_log_records(
            spark, sf_dir, "gateway_log", "kind string, parentSerial string"
        )
        .filter("serialNumber <> '' AND kind = 'req'")
        .groupBy(F.col("serialNumber").alias("node"))
        .agg(F.expr("nullif(min_by(parentSerial, line_id), '') AS parent"))
    )
    return resolve_chain_roots(edges_df).toDF(
        "serialNumber", "chain_state", "root_serial", "depth", "tree_calls"
    )
