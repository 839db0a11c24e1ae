"""A hot author (two thirds of all answers) is split across tasks, not sent to one."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from replyclock.plans.ranking import answer_time, rank_answerers
from replyclock.rules import MAPREDUCE

# Thresholds scaled down so that test-sized data counts as skewed.
SMALL_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextlib.contextmanager
def settings(spark, values):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _hot_author_posts(spark, n=20000):
    """Made-up posts: n questions, each accepted answer by user 7 two times in three."""
    questions = spark.range(n).select(
        (F.col("id") * 2 + 1).alias("post_id"), F.lit(1).alias("post_type_id"),
        (F.col("id") * 2 + 2).alias("accepted_answer_id"),
        F.lit("2020-01-01T00:00:00.000").alias("creation_date"),
        F.lit(None).cast("long").alias("owner_user_id"),
    )
    answers = spark.range(n).select(
        (F.col("id") * 2 + 2).alias("post_id"), F.lit(2).alias("post_type_id"),
        F.lit(None).cast("long").alias("accepted_answer_id"),
        F.format_string(
            "2020-01-01T%02d:%02d:%02d.%03d", (F.col("id") % 24).cast("int"), (F.col("id") % 59).cast("int"),
            (F.col("id") % 57).cast("int"), (F.col("id") % 997).cast("int"),
        ).alias("creation_date"),
        F.when(F.col("id") % 3 == 0, F.col("id") % 50).otherwise(F.lit(7)).alias("owner_user_id"),
    )
    users = spark.range(60).select(
        F.col("id").alias("user_id"), F.concat(F.lit("u"), F.col("id")).alias("display_name")
    )
    return questions.unionByName(answers), users


def _final_plan(df) -> str:
    df.collect()
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def test_hot_author_is_spread_over_tasks_at_any_size(spark):
    posts, users = _hot_author_posts(spark)
    no_aqe = {**SMALL_DATA_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    with settings(spark, no_aqe):
        spread = answer_time(posts, users)
        plain = answer_time(posts, users, salt_buckets=1)
        assert spread.count() == 19998
        assert spread.exceptAll(plain).count() == 0 and plain.exceptAll(spread).count() == 0
        per_task = (
            spread.where(F.col("user_id") == 7)
            .groupBy(F.spark_partition_id().alias("task")).count().collect()
        )
        assert len(per_task) > 1


def test_hot_author_is_combined_before_the_shuffle(spark):
    posts, users = _hot_author_posts(spark)
    with settings(spark, SMALL_DATA_SETTINGS):
        df = rank_answerers(posts, users, MAPREDUCE)
        plan = _final_plan(df)
        # The per-author totals are combined map-side, so the users join sees
        # one row per author and needs no skew handling.
        assert "partial_sum" in plan and "SortMergeJoin(skew=true)" not in plan
        assert df.where(F.col("user_id") == 7).count() == 1


def test_salted_answer_time_equals_plain_on_dirty_data(spark, data_root):
    posts = spark.read.parquet(f"{data_root}/odd/posts.parquet")
    users = spark.read.parquet(f"{data_root}/odd/users.parquet")
    salted = answer_time(posts, users, salt_buckets=8)
    plain = answer_time(posts, users, salt_buckets=1)
    assert salted.count() == plain.count()
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
