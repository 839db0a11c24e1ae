"""Running totals over a numeric axis, without one task for all rows.

The axis is cut into stretches. Totals per stretch are few and are summed up in
one place; within a stretch, rows are summed up in a task of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_running_totals(rows: DataFrame, at: str, stretch: int, columns: list[str]) -> DataFrame:
    """Replace each of ``columns`` by its total over all rows with a lower or the same ``at``.

    ``at`` is a whole number that no two rows share, and ``stretch`` the length of
    axis that one task sums up: it bounds the rows of a task, and the span of
    values divided by it bounds the table of totals.
    """
    rows = rows.withColumn("_stretch", F.floor(F.col(at) / stretch))
    totals = rows.groupBy("_stretch").agg(*[F.sum(c).alias(c) for c in columns])
    earlier = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_stretch", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    inside = Window.partitionBy("_stretch").orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.join(totals, "_stretch")
    for c in columns:
        found = found.withColumn(c, F.col(f"_{c}") + F.sum(c).over(inside))
    return found.drop("_stretch", *[f"_{c}" for c in columns])
