"""Weighted mixing of data sources, using built-in Spark SQL functions.

Each source gets a word budget. Its documents are sampled in hash order, epoch by epoch, until the budget is met
exactly. A document's offset in that order is a two-level prefix sum: hashes are uniform, so equal-width hash
ranges are balanced. Per-range totals give each range its offset within the source, and each range is sorted
independently, so no task processes an entire source.

Only hashes and sizes are sorted, with duplicate rows aggregated first. This gives each source a cutoff hash where
its last epoch ends. Each document's allocation follows from comparing its hash with the cutoff, in any partition.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.llm.columns import (
    WHITESPACE_DELIMITED_WORD,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from finmart.llm.prefix_sums import with_prefix_sums
from finmart.llm.shuffles import shuffle_partitions
from finmart.operators.frames import union_by_name
from finmart.operators.skew import DEFAULT_LIMITS, SkewLimits, skew_join
from finmart.storage.scratch import Scratch, temporary

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix.

    ``weights`` maps sources to weights; None is the key for the null source, and omitted sources get 0. A sequence
    is assigned round-robin to the sources in code point order, nulls last. The total budget is ``share`` times
    the corpus word count. Each source is capped at ``max_epochs`` times its own size, and any shortfall is
    redistributed by weight to the other sources, up to their caps. ``seed`` controls the sampling order.
    """

    weights: Weights
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.share, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and no negative weight, share or number of epochs"
            )


def plan_mix(
    docs: DataFrame,
    recipe: Recipe,
    scratch: Scratch,
    limits: SkewLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute how many words to sample from each row (``doc_id``, ``source``, ``text``).

    ``size`` is the row's word count, split on ASCII whitespace, and ``taken`` is the number of words sampled across
    all epochs. Each source has ``source_size`` words and a ``target``; its ``taken`` values sum to the rounded target.

    Null or empty text has size 0, and null is treated as its own source. Rows with a null or duplicate ``doc_id``
    are all counted. The result is independent of partitioning, except that rows with the same id and text may swap
    allocations.
    """
    sized_docs = scratch.store(
        docs.select(F.col("doc_id").alias("row"), *_sampling_columns(recipe))
    )
    with temporary(docs.sparkSession, "sizes") as temp_dir:
        cutoffs = scratch.store(_compute_cutoffs(sized_docs, recipe, temp_dir, limits))
    plan = _apply_cutoffs(sized_docs, cutoffs, scratch, limits)
    return plan.selectExpr(
        "row AS doc_id", "size", "source_size", "target", "taken", "origin.source"
    )


def mix_documents(
    docs: DataFrame,
    recipe: Recipe,
    scratch: Scratch,
    limits: SkewLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Build the mix described by ``plan_mix``, with one row per sampled document and 0-based ``epoch``.

    ``n_words`` is the word count of the output text. The document that exhausts a source's budget is truncated
    to fit, and documents without words are dropped. Texts other than those at the cutoff avoid a shuffle, unless
    the sources exceed the broadcast threshold in ``limits``.
    """
    sized_docs = docs.select(F.struct("*").alias("row"), *_sampling_columns(recipe))
    with temporary(docs.sparkSession, "sizes") as temp_dir:
        cutoffs = scratch.store(
            _compute_cutoffs(
                temp_dir.store(sized_docs.drop("row")), recipe, temp_dir, limits
            )
        )
    # Drop rows with a generator: a filter would be pushed down and count each text's words a second time.
    epoch_sql = (
        "explode(IF(taken > 0, sequence(0, int((taken - 1) DIV size)), NULL)) AS epoch"
    )
    exploded = (
        _apply_cutoffs(sized_docs, cutoffs, scratch, limits)
        .selectExpr("row", "size", "taken", epoch_sql)
        .withColumn("n_words", F.expr("least(size, taken - epoch * size)"))
    )
    suffix = F.element_at(
        F.split(
            "row.text", F.lit(r"(?<=\S)(?=\s)"), (F.col("n_words") + 1).cast("int")
        ),
        -1,
    )
    truncated = F.left("row.text", F.length("row.text") - F.length(suffix))
    text = F.when(F.col("n_words") < F.col("size"), truncated).otherwise(
        F.col("row.text")
    )
    temp_col = unique_column_name(docs, "mixed")
    mixed = exploded.select(
        "row.*", F.struct(text.alias("text"), "epoch", "n_words").alias(temp_col)
    )
    return with_struct_fields(mixed, F.col(temp_col)).drop(temp_col)


def source_targets(sources: DataFrame, recipe: Recipe, scratch: Scratch) -> DataFrame:
    """Add a ``target`` word count to a DataFrame with one row (``source``, ``source_size``) per source.

    There may be as many sources as documents (e.g. one per web domain), so they are never collected to the driver
    or a single task.
    """
    capacity = F.expr(f"IF(weight > 0, source_size * {recipe.max_epochs}, 0)")
    weighted = scratch.store(
        _with_weights(sources, recipe.weights, scratch).withColumn("capacity", capacity)
    )
    target = F.least(
        "capacity", F.col("weight") * _solve_words_per_weight(weighted, recipe.share)
    )
    return weighted.select("source", "source_size", target.alias("target"))


def _sampling_columns(recipe: Recipe) -> list[Column]:
    """Return ``origin`` (the source as a null-safe join key), ``size`` and the pseudorandom sort ``key``."""
    return [
        F.struct("source").alias("origin"),
        F.regexp_count(text_or_empty(), F.lit(WHITESPACE_DELIMITED_WORD))
        .cast("long")
        .alias("size"),
        F.xxhash64(F.lit(recipe.seed), "doc_id", "text").alias("key"),
    ]


def _with_weights(sources: DataFrame, weights: Weights, scratch: Scratch) -> DataFrame:
    if not isinstance(weights, Mapping):
        order = F.asc_nulls_last("source")
        partitioned = scratch.store(
            sources.repartitionByRange(order).withColumn(
                "range", F.spark_partition_id()
            )
        )
        ranked = with_prefix_sums(
            partitioned,
            F.lit(1),
            scratch,
            group=F.lit(0),
            block=F.col("range"),
            order=order,
        )
        return ranked.withColumn(
            "weight",
            F.lit([*map(float, weights)])[(F.col("before") % len(weights)).cast("int")],
        )
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit([*named_weights]), F.lit([*named_weights.values()])
    ).cast("map<string, double>")
    source_weight = F.coalesce(F.try_element_at(weight_map, "source"), F.lit(0.0))
    null_weight = float(weights.get(None, 0))
    return sources.withColumn(
        "weight", F.when(F.col("source").isNull(), null_weight).otherwise(source_weight)
    )


def _solve_words_per_weight(sources: DataFrame, budget_ratio: float) -> float:
    """Solve for the words per unit of weight by water-filling.

    The budget left by capped sources is redistributed to the others until no more reach capacity. Each iteration
    at least halves either the unallocated words or the uncapped weight, so the loop converges quickly.
    """
    level = 0.0
    while True:
        is_capped = F.col("capacity") <= F.col("weight") * level
        remaining = F.sum("source_size") * float(budget_ratio) - F.sum(
            F.when(is_capped, F.col("capacity")).otherwise(0)
        )
        next_level = sources.agg(
            remaining / F.sum(F.when(~is_capped, F.col("weight")))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _compute_cutoffs(
    sized_docs: DataFrame, recipe: Recipe, scratch: Scratch, limits: SkewLimits
) -> DataFrame:
    """Compute each source's cutoff: full ``epochs``, the ``last_key`` and the word budget left for it (``remain``)."""
    key_sizes, n_keys = scratch.store_counted(
        sized_docs.groupBy("origin", "key").agg(F.sum("size").alias("words"))
    )
    sources = key_sizes.groupBy("origin.source").agg(
        F.sum("words").alias("source_size")
    )
    budgets = source_targets(sources, recipe, scratch).selectExpr(
        "struct(source) AS origin",
        "source_size",
        "target",
        "bigint(round(target)) DIV greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS leftover",
    )
    n_ranges = max(
        2, shuffle_partitions(sized_docs.sparkSession), n_keys / limits.rows_per_part
    )
    key_range = F.shiftright("key", 64 - math.ceil(math.log2(n_ranges)))
    offsets = with_prefix_sums(
        key_sizes,
        F.col("words"),
        scratch,
        group=F.col("origin"),
        block=key_range,
        order=F.col("key"),
    )
    cutoff_keys = (
        _join_sources(offsets, budgets, limits)
        .filter("before <= leftover AND leftover < before + words")
        .selectExpr("origin", "key AS last_key", "leftover - before AS remain")
    )
    return budgets.join(cutoff_keys, "origin", "left")


def _apply_cutoffs(
    sized_docs: DataFrame, cutoffs: DataFrame, scratch: Scratch, limits: SkewLimits
) -> DataFrame:
    """Join rows to their source's cutoff and add ``taken``. Duplicates at the cutoff consume the remainder in order."""
    joined = _join_sources(sized_docs, cutoffs, limits)
    at_cutoff = F.expr("key <=> last_key")
    cutoff_docs = scratch.store(
        joined.filter(at_cutoff).withColumn("turn", F.monotonically_increasing_id())
    )
    block = F.expr(f"turn DIV {limits.rows_per_part}")
    offsets = with_prefix_sums(
        cutoff_docs,
        F.col("size"),
        scratch,
        group=F.col("origin"),
        block=block,
        order=F.col("turn"),
    )
    last_epoch = [
        (joined.filter(~at_cutoff), "IF(key < last_key, size, 0)"),
        (offsets, "least(size, greatest(0, remain - before))"),
    ]
    return union_by_name(
        df.selectExpr(*joined.columns, f"epochs * size + {words_sql} AS taken")
        for df, words_sql in last_epoch
    )


def _join_sources(df: DataFrame, sources: DataFrame, limits: SkewLimits) -> DataFrame:
    """Join a lookup table with one row per ``origin``, broadcasting it only if its estimated size is small enough."""
    row_width_sql = (
        f"1 + coalesce(octet_length(origin.source), 0) DIV {limits.narrow_row_bytes}"
    )
    lookup_rows = sources.agg(F.expr(f"coalesce(sum({row_width_sql}), 0)")).first()[0]
    return skew_join(
        df,
        sources,
        ["origin"],
        "inner",
        spread_by="key",
        lookup_rows=lookup_rows,
        limits=limits,
    )
