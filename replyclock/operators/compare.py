"""Comparing rankings user by user.

The comparison is one aggregation over the union of the two rankings
instead of an outer join: tagging each side's rows and grouping by user id
gives the same one-row-per-user result with a single shuffle (combined
map-side) and never multiplies repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(left: DataFrame, right: DataFrame, tolerance: float) -> DataFrame:
    """``(user_id, left_speed, right_speed, status)`` for two rankings.

    Each side is reduced to its speed per user; ``status`` is ``left_only``,
    ``right_only``, ``match`` (speeds differ by at most ``tolerance``
    seconds) or ``differ``.
    """
    tagged = left.select(
        "user_id",
        F.col("answer_speed").alias("left_speed"),
        F.lit(None).cast("double").alias("right_speed"),
    ).unionByName(
        right.select(
            "user_id",
            F.lit(None).cast("double").alias("left_speed"),
            F.col("answer_speed").alias("right_speed"),
        )
    )
    return reconcile_columns(tagged, "left_speed", "right_speed", tolerance)


def reconcile_columns(speeds: DataFrame, left: str, right: str, tolerance: float) -> DataFrame:
    """:func:`reconcile` for one frame that holds both sides' speeds as columns.

    ``speeds`` has ``user_id`` and the columns ``left`` and ``right``, null
    where a side lacks the row; rows of one user are combined first.
    """
    per_user = speeds.groupBy("user_id").agg(
        F.max(left).alias("left_speed"), F.max(right).alias("right_speed")
    )
    lft, rgt = F.col("left_speed"), F.col("right_speed")
    status = (
        F.when(rgt.isNull(), F.lit("left_only"))
        .when(lft.isNull(), F.lit("right_only"))
        .when(F.abs(lft - rgt) <= F.lit(float(tolerance)), F.lit("match"))
        .otherwise(F.lit("differ"))
    )
    return per_user.select("user_id", lft, rgt, status.alias("status"))
