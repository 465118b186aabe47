"""Sums and token counts over usage rows, whose values are unparsed strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.functions.text import parse_strict_int
from rowmill.operators.aggregates import (
    count_invalid_integers,
    int_sum,
    int_sum_report,
    token_counts,
    top_tokens,
)
from rowmill.sources.tables import read_table

_AMOUNTS_SQL = """
    SELECT *, CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+')
        THEN try_cast(amount AS INTEGER) END AS valid
    FROM usage_rows
"""

_TOKENS_SQL = "unnest(string_split(coalesce(tokens, 'null'), ',')) AS token"

WRAPPED_SUMS_SQL = f"""
    WITH sums AS (
        SELECT biz_code, dt, count(*) AS row_count, count(*) - count(valid) AS bad_values,
            CASE WHEN count(*) = count(valid) THEN sum(valid) END AS exact
        FROM ({_AMOUNTS_SQL}) GROUP BY biz_code, dt
    )
    SELECT biz_code, dt, row_count, bad_values,
        (((exact + 2147483648) & 4294967295) - 2147483648)::INTEGER AS total,
        exact NOT BETWEEN -2147483648 AND 2147483647 AS wrapped
    FROM sums
"""

WIDE_SUMS_SQL = f"""
    SELECT if(grouping(user_id) = 1, 'all', 'user') AS scope, user_id,
        coalesce(sum(valid), 0)::BIGINT AS total, count(valid) AS good_values,
        count(*) - count(valid) AS bad_values
    FROM ({_AMOUNTS_SQL}) GROUP BY ROLLUP (user_id)
"""

USER_TOKEN_MAPS_SQL = f"""
    SELECT user_id, map_from_entries(
        coalesce(list((token, n) ORDER BY token) FILTER (token <> ''), [])) AS token_counts
    FROM (
        SELECT user_id, token, count(*)::INTEGER AS n
        FROM (SELECT user_id, {_TOKENS_SQL} FROM usage_rows) GROUP BY user_id, token
    )
    GROUP BY user_id
"""

GLOBAL_TOKEN_MAP_SQL = f"""
    SELECT map_from_entries(coalesce(list((token, n) ORDER BY token), [])) AS token_counts,
        count(*) AS distinct_tokens, coalesce(sum(n), 0)::BIGINT AS total_tokens
    FROM (
        SELECT token, count(*)::INTEGER AS n
        FROM (SELECT {_TOKENS_SQL} FROM usage_rows) WHERE token <> '' GROUP BY token
    )
"""

TOP_TOKENS_SQL = f"""
    SELECT biz_code,
        row_number() OVER (PARTITION BY biz_code ORDER BY occurrences DESC, token)::INTEGER
            AS token_rank,
        token, occurrences,
        occurrences / sum(occurrences) OVER (PARTITION BY biz_code) AS token_share, users
    FROM (
        SELECT biz_code, token, count(*) AS occurrences, count(DISTINCT user_id) AS users
        FROM (SELECT biz_code, user_id, {_TOKENS_SQL} FROM (SELECT DISTINCT * FROM usage_rows))
        WHERE token <> '' GROUP BY biz_code, token
    )
    QUALIFY token_rank <= 10
"""


def int_sum_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 32-bit amount sums per business code and day, flagging invalid input and overflow."""
    return int_sum_report(
        read_table(spark, sf_dir, "usage_rows"), "amount", ["biz_code", "dt"]
    )


def int_sum_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact amount totals per user and overall, counting invalid integers separately."""
    amount = F.col("amount")
    measures = {
        "total": int_sum(amount, on_bad="skip", overflow="widen"),
        "good_values": F.count(parse_strict_int(amount)),
        "bad_values": count_invalid_integers(amount),
    }
    per_user_df = (
        read_table(spark, sf_dir, "usage_rows")
        .groupBy("user_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    # Unlike a rollup, this emits a grand total row even for an empty table. The shuffle is reused.
    total_df = per_user_df.selectExpr(
        "'all'", "NULL", *(f"coalesce(sum({name}), 0)" for name in measures)
    )
    return per_user_df.select(F.lit("user").alias("scope"), "*").union(total_df)


def token_map_by_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a map of token counts for each user."""
    return token_counts(read_table(spark, sf_dir, "usage_rows"), "tokens", ["user_id"])


def token_map_global(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a single map of token counts for the whole table."""
    usage_df = read_table(spark, sf_dir, "usage_rows")
    return token_counts(usage_df, "tokens", count_type="bigint").selectExpr(
        "CAST(token_counts AS map<string,int>) AS token_counts",
        "bigint(size(token_counts)) AS distinct_tokens",
        "aggregate(map_values(token_counts), 0L, (total, n) -> total + n) AS total_tokens",
    )


def top_tokens_per_biz(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent tokens per business code after deduplicating usage rows."""
    usage_df = read_table(spark, sf_dir, "usage_rows")
    deduplicated_df = usage_df.select(
        "usage_id", "biz_code", "user_id", "tokens"
    ).distinct()
    return top_tokens(deduplicated_df, "tokens", key="biz_code", user="user_id")
