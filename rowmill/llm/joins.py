"""Skew-resistant joins for data with hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum size of a broadcast table, measured with its rows cast to strings.
BROADCAST_BYTES = 8 * 2**20

# Number of salts per key: one for each bit of a long. Both sides of a salted join come directly
# from a shuffle, so adaptive query execution can split its partitions further.
_NUM_SALTS = 64


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window, without shuffling a group to one task.

    Each task aggregates partially before the shuffle. Rows in groups that fail ``having`` are
    dropped. The salt column ``spread_by`` must vary within a group. ``rows`` is read twice.
    """
    salted = _add_salt(rows, spread_by)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = salted.groupBy(*keys).agg(*agg_exprs, _salt_bitmask())
    return _join_by_salt(
        salted, groups if having is None else groups.filter(having), keys, "inner"
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table with unique keys, replicating each row only to the salts its key uses."""
    salted = _add_salt(rows, spread_by)
    lookup_with_salts = (
        salted.groupBy(*keys)
        .agg(_salt_bitmask())
        .join(lookup.hint("merge"), list(keys))
    )
    return _join_by_salt(salted, lookup_with_salts, keys, how)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join a materialised lookup table with unique keys, broadcasting it if it is small.

    The lookup size is measured first. Above ``BROADCAST_BYTES`` both sides are shuffled, salted by
    ``spread_by`` if provided. The join strategy does not affect the result.
    """
    size_bytes = (
        lookup.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[0] or 0
    )
    if size_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(keys), how)
    if spread_by:
        return salted_join(rows, lookup, keys, spread_by, how)
    return rows.join(lookup.hint("merge"), list(keys), how)


def _add_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(_NUM_SALTS)).cast("int")
    )


def _salt_bitmask() -> Column:
    return F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts")


def _join_by_salt(
    salted: DataFrame, groups: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    salts = F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))
    used_salts = F.filter(salts, lambda salt: F.getbit("_salts", salt) == 1)
    replicated = groups.withColumn("_salt", F.explode(used_salts)).drop("_salts")
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")
