"""Integer sum and token count aggregations.

Both use Spark's built-in aggregates and benefit from partial aggregation. Even a skewed group with
a third of the table shuffles only one row per task and token instead of its raw text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowmill.functions.sql import column
from rowmill.functions.text import parse_strict_int, tokens, wrap_to_int32

# An aggregate function that can merge its own partial results (sum, min, max) and its input column.
Measure = tuple[Callable[[Column], Column], Column]


def int_sum(
    text_col: Column | str,
    on_bad: Literal["fail", "null", "skip"] = "fail",
    overflow: Literal["fail", "wrap", "widen"] = "fail",
) -> Column:
    """Sum a string column of 32-bit integers, for use in ``agg``. Empty input sums to 0.

    ``on_bad`` controls whether an invalid or NULL value fails the job, makes the group's sum NULL,
    or is skipped. ``overflow`` controls whether a 32-bit overflow fails the job, wraps around, or
    is returned as a bigint.
    """
    text_col = column(text_col) if isinstance(text_col, str) else text_col
    parsed = parse_strict_int(text_col)
    error_msg = F.concat(
        F.lit("not a 32-bit integer: "), F.coalesce(text_col, F.lit("NULL"))
    )
    sum_by_policy = {
        "fail": F.coalesce(
            F.sum(F.coalesce(parsed, F.raise_error(error_msg))), F.lit(0)
        ),
        "null": F.when(
            count_invalid_integers(text_col) == 0, F.coalesce(F.sum(parsed), F.lit(0))
        ),
        "skip": F.coalesce(F.sum(parsed), F.lit(0)),
    }
    total = _resolve_option("on_bad", on_bad, sum_by_policy)
    wrapped = wrap_to_int32(total)
    overflow_error = F.raise_error(
        F.concat(F.lit("the sum passes 32 bits: "), total.cast("string"))
    )
    checked = F.when(total != wrapped, overflow_error).otherwise(wrapped)
    return _resolve_option(
        "overflow", overflow, {"fail": checked, "wrap": wrapped, "widen": total}
    )


def count_invalid_integers(text_col: Column) -> Column:
    """Count the values that do not parse as 32-bit integers, for use in ``agg``."""
    return F.count_if(parse_strict_int(text_col).isNull())


def int_sum_report(
    df: DataFrame,
    text_col: str,
    keys: Sequence[str] = (),
    on_bad: Literal["fail", "null"] = "null",
) -> DataFrame:
    """Return each group's row count, invalid value count, 32-bit ``total`` and ``wrapped`` flag."""
    total, exact_total = (
        int_sum(text_col, on_bad, overflow) for overflow in ("wrap", "widen")
    )
    return df.groupBy(*map(column, keys)).agg(
        F.count("*").alias("row_count"),
        count_invalid_integers(column(text_col)).alias("bad_values"),
        total.alias("total"),
        (total != exact_total).alias("wrapped"),
    )


def row_count() -> Measure:
    """Return a ``summarise`` measure that counts rows."""
    return F.sum, F.lit(1)


def sum_valid_integers(text_col: str) -> Measure:
    """Return a ``summarise`` measure for the exact sum of the values that parse as integers."""
    return F.sum, F.coalesce(parse_strict_int(column(text_col)), F.lit(0))


def token_counts(
    df: DataFrame,
    text_col: str,
    keys: Sequence[str] = (),
    count_type: Literal["int", "bigint"] = "int",
) -> DataFrame:
    """Count comma-separated tokens into a ``token_counts`` map per group, empty if it has none."""
    return summarise(df, keys, {"token_counts": text_col}, count_type=count_type)


def summarise(
    df: DataFrame,
    keys: Sequence[str],
    token_maps: Mapping[str, str],
    measures: Mapping[str, Measure] | None = None,
    count_type: Literal["int", "bigint"] = "int",
) -> DataFrame:
    """Compute each group's measures and a token count map per text column in a single scan.

    Tokens are first counted per (group, token), which spreads a skewed group across all tasks.
    Only a group's distinct tokens are collected in one task, to build the map. If the vocabulary is
    too large for a single map, use ``explode_tokens`` and keep the counts as rows.
    """
    measures = measures or {}
    group_cols = [column(key) for key in keys]
    # Array 0 has one placeholder per row, which carries the measures and retains tokenless groups.
    token_arrays = F.array(
        F.array(F.lit("")), *(tokens(column(c)) for c in token_maps.values())
    )
    measure_cols = [value.alias(name) for name, (_, value) in measures.items()]
    per_token_df = (
        df.select(*group_cols, *measure_cols, token_arrays.alias("_lists"))
        .select(
            *group_cols, *measures, F.posexplode("_lists").alias("_list", "_tokens")
        )
        .withColumn("_token", F.explode("_tokens"))
        .groupBy(*group_cols, "_list", "_token")
        .agg(
            F.count("*").cast(count_type).alias("_count"),
            *(
                agg_fn(F.when(F.col("_list") == 0, F.col(name))).alias(name)
                for name, (agg_fn, _) in measures.items()
            ),
        )
    )
    entries = [
        F.collect_list(F.when(F.col("_list") == index, F.struct("_token", "_count")))
        for index in range(1, len(token_maps) + 1)
    ]
    return per_token_df.groupBy(*group_cols).agg(
        *(agg_fn(F.col(name)).alias(name) for name, (agg_fn, _) in measures.items()),
        *(
            F.map_from_entries(F.sort_array(e)).alias(name)
            for name, e in zip(token_maps, entries)
        ),
    )


def explode_tokens(df: DataFrame, text_col: str) -> DataFrame:
    """Explode a comma-separated column into one row per ``token`` occurrence."""
    return df.withColumn("token", F.explode(tokens(column(text_col))))


def top_tokens(
    df: DataFrame, text_col: str, key: str, user: str, limit: int = 10
) -> DataFrame:
    """Return each group's most frequent tokens, their share of the group and distinct user count.

    Ties are broken by token, ascending. Spark keeps only ``limit`` rows per group in each task
    before shuffling for the window, so no task sorts an entire vocabulary.
    """
    counts_df = (
        explode_tokens(df, text_col)
        .groupBy(key, "token")
        .agg(F.count("*").alias("occurrences"), F.count_distinct(user).alias("users"))
    )
    rank_window = Window.partitionBy(key).orderBy(F.desc("occurrences"), "token")
    ranked_df = counts_df.withColumn("token_rank", F.row_number().over(rank_window))
    totals_df = df.groupBy(F.col(key).alias("_group")).agg(
        F.sum(F.size(tokens(column(text_col)))).alias("_total")
    )
    share = (F.col("occurrences") / F.col("_total")).alias("token_share")
    return (
        ranked_df.filter(F.col("token_rank") <= limit)
        .join(totals_df, F.col(key).eqNullSafe(F.col("_group")))
        .select(key, "token_rank", "token", "occurrences", share, "users")
    )


def _resolve_option(
    parameter: str, choice: str, options: Mapping[str, Column]
) -> Column:
    if choice not in options:
        raise ValueError(f"{parameter} must be one of {tuple(options)}, not {choice!r}")
    return options[choice]
