"""Ranks and running totals over window partitions too large for one task.

Spark processes each window partition in a single task, which fails for a global ordering or a
heavily skewed store. This module range-partitions the rows into blocks of roughly equal size.
Windows run within each block, and one summary row per block supplies the offset from earlier ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.runtime import checkpoint

BLOCK = "_block"


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit to each input partition before the shuffle, so skewed keys are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key according to ``order``."""
    return top_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def in_blocks(
    rows: DataFrame, order: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Range-partition on ``by`` and ``order``, and add a non-decreasing block ID.

    Range boundaries are sampled. The checkpoint fixes them so all consumers see the same blocks.
    """
    partitioned = rows.repartitionByRange(*by, *order)
    return checkpoint(partitioned.withColumn(BLOCK, F.spark_partition_id()))


def with_running_totals(
    blocks: DataFrame,
    order: Sequence[Column],
    values: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of each value per ``by`` group, including the current row."""
    prior_blocks = (
        Window.partitionBy(*by)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        blocks.groupBy(*by, BLOCK)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            *by,
            BLOCK,
            *(F.sum(name).over(prior_blocks).alias(f"_{name}") for name in values),
        )
    )
    block_window = Window.partitionBy(*by, BLOCK).orderBy(*order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        blocks.withColumns(
            {name: F.sum(value).over(running_window) for name, value in values.items()}
        )
        .join(block_offsets, [*by, BLOCK], "left")
        .withColumns(
            {name: F.expr(f"{name} + coalesce(_{name}, 0)") for name in values}
        )
        .drop(*(f"_{name}" for name in values))
    )


def with_rank(
    rows: DataFrame, order: Sequence[Column], rank_col: str, by: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number within each ``by`` group. ``order`` must have no ties."""
    ranked = with_running_totals(
        in_blocks(rows, order, by), order, {rank_col: F.lit(1)}, by
    )
    return ranked.drop(BLOCK)
