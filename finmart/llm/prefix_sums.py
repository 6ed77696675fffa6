"""Prefix sums over arbitrarily large groups, using built-in Spark SQL functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.storage.scratch import Scratch


def with_prefix_sums(
    df: DataFrame,
    value: Column,
    scratch: Scratch,
    *,
    group: Column,
    block: Column,
    order: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` within each ``group``, to a materialized DataFrame.

    Each group is ordered by ``block``, then by ``order``. Block totals determine each block's offset, and blocks are
    sorted independently, so no task processes an entire group. Null is treated as its own group.
    """
    keyed = df.withColumn(
        "block", F.struct(group.alias("group"), block.alias("number"))
    )
    block_totals = keyed.groupBy("block").agg(F.sum(value).alias("total"))
    offset = _exclusive_prefix_sum(
        F.col("total"), F.col("block.group"), F.col("block.number")
    )
    block_offsets = scratch.store(block_totals.select("block", offset.alias("offset")))
    prefix_sum = F.col("offset") + _exclusive_prefix_sum(value, F.col("block"), order)
    return keyed.join(block_offsets, "block").select(
        *df.columns, prefix_sum.alias("before")
    )


def _exclusive_prefix_sum(value: Column, group: Column, order: Column) -> Column:
    window = (
        Window.partitionBy(group)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window) - value
