"""Rank order, distributed row positions and range split points.

A total order is produced with a range exchange (``orderBy`` or
``repartitionByRange``), which samples the keys and spreads contiguous key
ranges over tasks, so no single task sorts everything. Positions are then
numbered without a global window: each range partition is counted, the
counts (one row per partition) give offsets, and a row's position is its
partition offset plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_order_columns(speed: str = "answer_speed", user_id: str = "user_id",
                       name: str = "display_name") -> list[Column]:
    """The order every ranking is returned in: fastest first, then id, then
    name with a null name before any text."""
    return [F.col(speed).asc(), F.col(user_id).asc(), F.col(name).asc_nulls_first()]


def sort_by_mean(ranking: DataFrame) -> DataFrame:
    """Sort a ranking fastest first; ties by user id, then name, nulls first."""
    return ranking.orderBy(*rank_order_columns())


def with_position(df: DataFrame, order: list[Column], num_partitions: int | None = None,
                  name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order`` without funnelling rows into one task.

    The frame is range-partitioned on the order, sorted inside each
    partition, and written to the checkpoint folder so that counting and
    numbering see the same rows and partitions. The per-partition counts are
    a tiny frame (one row per partition), so turning them into offsets with
    an unpartitioned window and broadcasting them is bounded by the
    partition count, not the data. Without ``num_partitions`` adaptive
    execution sizes the range exchange; it merges only adjacent ranges, so
    partition order stays rank order.
    """
    if num_partitions is None:
        ranged = df.repartitionByRange(*order)
    else:
        ranged = df.repartitionByRange(num_partitions, *order)
    ranged = ranged.sortWithinPartitions(*order)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row_id"),
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    # monotonically_increasing_id keeps the partition id in the upper 31 bits
    # and the index inside the partition in the lower 33.
    local_index = F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local_index + 1)
        .drop("_part", "_row_id", "_offset")
    )


def range_split_points(keys: DataFrame, column: str, parts: int = 5,
                       accuracy: int = 10_000) -> DataFrame:
    """``parts - 1`` split points that cut ``column`` into ranges of similar size.

    Uses the distributed quantile sketch of ``percentile_approx``; with the
    default accuracy the rank error is at most n / 10000. Each split value
    is a key from the data, and the values never decrease.
    """
    fractions = [i / parts for i in range(1, parts)]
    quantiles = keys.agg(
        F.percentile_approx(F.col(column), F.lit(fractions), F.lit(accuracy)).alias("q")
    )
    return quantiles.select(F.posexplode("q").alias("i", "split_value")).select(
        (F.col("i") + 1).cast("int").alias("split"), "split_value"
    )


def part_of(key: Column, splits: list[float]) -> Column:
    """The range a key falls in: the number of split points at or below it."""
    part = F.lit(0)
    for s in splits:
        part = part + F.when(key >= F.lit(s), 1).otherwise(0)
    return part.cast("int")
