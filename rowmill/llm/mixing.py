"""Mix sources to target weights using pivotal dependent rounding. Uses only built-in functions.

A source sampled at 1.3 times its word count needs 1.3 copies of each document. Rounding each
document independently would deviate from the target due to sampling variance. The pivotal method
(Deville and Tillé, 1998) pairs two fractions and randomly transfers mass between them until one is
0 or 1, preserving both their expected values and their sum. Groups of documents are rounded in
parallel, and each group's one unresolved fraction is passed up an aggregation tree, so no single
task has to process an entire source.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowmill.llm.corpus import (
    row_key,
    deterministic_uniform,
    unwrap_documents,
    wrap_documents,
)
from rowmill.llm.joins import join_lookup
from rowmill.plans.reuse import materialise

_WORD = r"[^\x20\x09-\x0D]+"
# The low bits of monotonically_increasing_id hold the row index within the partition.
_ROW_BITS = 33


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    total: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    Sizes are word counts. A budget of ``total`` times the corpus size is allocated to sources in
    proportion to ``weights``, a table of ``source`` and ``weight``. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed to the other sources.
    Each source's output is within half a document of its target. Each tree node aggregates about
    ``fan_in`` fractions. The result depends only on the rows and ``seed``, not on row order or
    partitioning.

    Null is treated as a regular source, and sources without a positive weight get no copies. Null
    or empty text has size 0, and its copy count is its source's sampling rate rounded down. Rows
    with the same id, text and source are rounded together as one larger document. Empty input
    returns an empty DataFrame.
    """
    plan = _plan_copies(documents, weights, total, max_copies, seed, fan_in)
    exploded = plan.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    return exploded.select(
        "key.doc_id", "key.source", "size", "source_size", "target", "copies"
    )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    total: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Replicate each row, unchanged, according to its copy count from ``plan_mix``.

    All first copies come before all second copies, and so on. This stores a document's copies
    apart so they do not end up in the same training sequence.
    """
    plan = _plan_copies(documents, weights, total, max_copies, seed, fan_in).select(
        "key", "copies"
    )
    # The plan has one row per document, so never broadcast it. All passes reuse the same shuffle.
    joined = wrap_documents(documents, "source").join(
        materialise(plan, "copies").hint("merge"), "key"
    )
    passes = [
        unwrap_documents(joined.filter(F.col("copies") > i), {})
        for i in range(max_copies)
    ]
    return reduce(DataFrame.union, passes)


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last.

    Sources can have high cardinality (e.g. web hosts), so they are ranked with a distributed sort.
    Only the per-partition row counts are processed in a single task.
    """
    ordered = (
        documents.select("source").distinct().orderBy(F.col("source").asc_nulls_last())
    )
    indexed = materialise(
        ordered.withColumn("id", F.monotonically_increasing_id()), "sources"
    )
    indexed = indexed.withColumn("part", F.shiftright("id", _ROW_BITS))
    offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    partition_offsets = (
        indexed.groupBy("part").count().select("part", offset.alias("start"))
    )
    rank = F.col("start") + F.col("id") % 2**_ROW_BITS
    weight = F.get(
        F.lit([float(value) for value in cycle]), (rank % len(cycle)).cast("int")
    )
    return indexed.join(partition_offsets, "part").select(
        "source", weight.alias("weight")
    )


def _plan_copies(
    documents: DataFrame,
    weights: DataFrame,
    total: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    """Return one row per distinct ``key``, with its input row count (``rows``) and ``copies``."""
    if fan_in < 2 or max_copies < 1:
        raise ValueError("fan_in must be at least 2, and max_copies at least 1")
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    doc_sizes = documents.select(row_key("source"), size.alias("size"))
    units = materialise(
        doc_sizes.groupBy("key", "size").agg(F.count("*").alias("rows")), "sizes"
    )
    # Wrap the source in a struct to make the join key null-safe.
    units = units.withColumn("origin", F.struct("key.source"))
    units = units.withColumn("words", F.col("size") * F.col("rows"))

    targets = _compute_source_targets(units, weights, total, max_copies)
    units = join_lookup(units, targets, ["origin"], spread_by="key")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    mass = (rate - F.floor(rate)) * F.col("words")
    fractions = units.filter(mass > 0).select(
        "origin",
        F.pmod(F.xxhash64("key", F.lit(seed)), F.ceil(F.col("units") / fan_in)).alias(
            "node"
        ),
        F.struct("key", "words", mass.alias("mass")).alias("open"),
    )
    num_leaves = targets.agg(F.ceil(F.max("units") / fan_in)).first()[0] or 1
    rounded_up = _round_up_tree(fractions, num_leaves, seed, fan_in).withColumn(
        "extra", F.lit(1)
    )
    copies = (F.floor(rate) + F.coalesce("extra", F.lit(0))).cast("int")
    return units.join(rounded_up, "key", "left").withColumn("copies", copies)


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, total: float, max_copies: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Increase the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.max("weight").alias("w")
    )
    sources = materialise(
        units.groupBy("origin")
        .agg(F.sum("words").alias("source_size"), F.count("*").alias("units"))
        .join(source_weights, "origin", "left")
        .withColumn("w", F.greatest(F.col("w").cast("double"), F.lit(0.0))),
        "source-sizes",
    )
    cap = F.col("source_size") * max_copies
    words_per_weight, num_capped = 0.0, None
    while True:
        is_capped = F.col("w") * words_per_weight > cap
        stats = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            (
                total * F.sum("source_size")
                - F.sum(F.when(is_capped, cap).otherwise(0))
            ).alias("words"),
            F.sum(F.when(~is_capped, F.col("w"))).alias("weight"),
        ).first()
        if stats.n_full == num_capped or not stats.weight:
            return sources.withColumn(
                "target", F.least(F.col("w") * words_per_weight, cap)
            ).drop("w")
        words_per_weight = max(words_per_weight, stats.words / stats.weight)
        num_capped = stats.n_full


def _round_up_tree(
    fractions: DataFrame, nodes: int, seed: int, fan_in: int
) -> DataFrame:
    """Apply pivotal rounding at each tree level and return the keys that are rounded up.

    Each source's last unresolved fraction is rounded to the nearest integer.
    """
    rounded_up_dfs, level = [], 0
    while True:
        grouped = fractions.groupBy("origin", "node").agg(
            F.collect_list("open").alias("met")
        )
        grouped = grouped.withColumn("met", F.sort_array("met"))
        rounded = grouped.select(
            "origin",
            "node",
            _round_pairwise(F.col("met"), seed, level).alias("outcome"),
        )
        rounded = materialise(rounded, "pivots").select("origin", "node", "outcome.*")
        rounded_up_dfs.append(rounded.select(F.explode("rounded_up").alias("key")))
        if nodes == 1:
            break
        fractions = rounded.select(
            "origin", F.floor(F.col("node") / fan_in).alias("node"), "open"
        )
        nodes, level = -(-nodes // fan_in), level + 1
    rounded_up_dfs.append(
        rounded.filter(F.col("open.mass") * 2 >= F.col("open.words")).select("open.key")
    )
    return reduce(DataFrame.union, rounded_up_dfs)


def _round_pairwise(fractions: Column, seed: int, level: int) -> Column:
    """Round fractions pairwise, returning the ``rounded_up`` keys and the unresolved ``open`` fraction.

    Each fraction is an expected word count (``mass``) out of its document's total ``words``.
    """

    def pivot(state: Column, incoming: Column) -> Column:
        pending = state["open"]
        total_mass = pending["mass"] + incoming["mass"]
        upper = F.least(pending["words"], total_mass)
        lower = total_mass - F.least(incoming["words"], total_mass)
        # Choose the upper bound with the probability that preserves the pending fraction's expected mass.
        draw = deterministic_uniform(incoming["key"], F.lit(seed), F.lit(level))
        pending_gains_mass = draw * (upper - lower) < pending["mass"] - lower

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            recipient_rounded_up = _rounding_state(
                F.array_append(state["rounded_up"], recipient["key"]),
                donor,
                total_mass - recipient["words"],
            )
            donor_rounded_down = _rounding_state(
                state["rounded_up"], recipient, total_mass
            )
            return F.when(
                total_mass >= recipient["words"], recipient_rounded_up
            ).otherwise(donor_rounded_down)

        return F.when(pending_gains_mass, transfer_mass(pending, incoming)).otherwise(
            transfer_mass(incoming, pending)
        )

    first = fractions[0]
    initial_state = _rounding_state(
        F.slice(F.array(first["key"]), 1, 0), first, first["mass"]
    )
    return F.aggregate(F.slice(fractions, 2, F.size(fractions)), initial_state, pivot)


def _rounding_state(rounded_up: Column, pending: Column, mass: Column) -> Column:
    return F.struct(
        rounded_up.alias("rounded_up"), pending.withField("mass", mass).alias("open")
    )
