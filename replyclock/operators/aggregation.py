"""Per-author latency aggregates.

Latencies are integers (whole seconds or milliseconds), so totals are exact:
they are summed as decimals, which cannot overflow even when a handful of
dates read as epoch 0 add decades to a prolific author's total, and the
mean is one IEEE division of the exact total by the count (then by 1000 for
milliseconds). The result is therefore independent of partitioning and
summation order.

Aggregating per author before attaching names lets Spark combine map-side:
a hot author (one user may own a third of all answers) collapses to one
partial row per task before the shuffle, so no task receives the hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Wide enough for any sum of 64-bit latencies over 10^19 rows.
TOTAL_TYPE = "decimal(38,0)"


def mean_from_totals(total: Column | str, count: Column | str, units_per_second: int = 1) -> Column:
    """Mean in seconds from an exact total and a count: ``total / count / units``."""
    total = F.col(total) if isinstance(total, str) else total
    count = F.col(count) if isinstance(count, str) else count
    mean = total.cast("double") / count.cast("double")
    if units_per_second != 1:
        mean = mean / F.lit(float(units_per_second))
    return mean


def latency_totals(pairs: DataFrame, key: str = "owner_user_id", latency: str = "latency") -> DataFrame:
    """``(key, answer_count, total_latency)`` per key; total as an exact decimal."""
    return pairs.groupBy(key).agg(
        F.count(F.lit(1)).alias("answer_count"),
        F.sum(F.col(latency).cast(TOTAL_TYPE)).alias("total_latency"),
    )


def mean_per_key(pairs: DataFrame, units_per_second: int, key: str = "owner_user_id",
                 latency: str = "latency") -> DataFrame:
    """``(key, answer_speed)``: mean latency per key in seconds."""
    totals = latency_totals(pairs, key, latency)
    return totals.select(
        key, mean_from_totals("total_latency", "answer_count", units_per_second).alias("answer_speed")
    )


def avg_by_user_and_name(rows: DataFrame, units_per_second: int = 1, speed: str = "speed") -> DataFrame:
    """Mean ``speed`` per distinct ``(user_id, display_name)``; a null name is its own group."""
    return rows.groupBy("user_id", "display_name").agg(
        mean_from_totals(F.sum(F.col(speed).cast(TOTAL_TYPE)), F.count(F.lit(1)), units_per_second)
        .alias("answer_speed")
    )
