"""Rankings and their intermediate relations over the typed tables.

Each function takes a session and a folder of Parquet tables and returns a
lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replyclock.plans import ranking
from replyclock.rules import HIVE, MAPREDUCE, RDD
from replyclock.sources.tables import read_tables


def fastest_answerers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors ranked by mean seconds to an accepted answer, under the Hive rules.

    Whole seconds, dirty dates dropped, pairs under 5 s dropped, one row per
    distinct (user_id, display_name), fastest first.
    """
    posts, users = read_tables(spark, data_dir, "posts", "users")
    return ranking.rank_answerers(posts, users, HIVE)


def fastest_answerers_millis_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking under the MapReduce rules: milliseconds, dirty dates as epoch 0,
    one row per matching users row."""
    posts, users = read_tables(spark, data_dir, "posts", "users")
    return ranking.rank_answerers(posts, users, MAPREDUCE)


def fastest_answerers_any_post_type_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking under the RDD rules: any post type as question, blank dates
    dropped, malformed ones as epoch 0, user 0 dropped."""
    posts, users = read_tables(spark, data_dir, "posts", "users")
    return ranking.rank_answerers(posts, users, RDD)


def answer_speed_by_preset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (user_id, display_name) with its speed under the Hive, MapReduce and RDD rules."""
    posts, users = read_tables(spark, data_dir, "posts", "users")
    return ranking.speeds_by_rules(
        posts, users, {"hive_speed": HIVE, "mapreduce_speed": MAPREDUCE, "rdd_speed": RDD}
    )


def accepted_answer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every question with its accepted answer, both dates and the latency in ms."""
    (posts,) = read_tables(spark, data_dir, "posts")
    return ranking.accepted_answer_pairs(posts)


def answer_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Hive rows before averaging: kept pairs with each users row of the author."""
    posts, users = read_tables(spark, data_dir, "posts", "users")
    return ranking.answer_time(posts, users, HIVE)


def user_latency_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author under the RDD rules: kept answers, total ms and mean seconds."""
    (posts,) = read_tables(spark, data_dir, "posts")
    return ranking.user_latency_sums(posts, RDD)


def answer_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author under the MapReduce rules: how kept latencies spread behind the mean.

    Count, fastest, median, 90th percentile, slowest and mean in seconds, and
    how many kept pairs read a missing or malformed date as epoch 0.
    """
    (posts,) = read_tables(spark, data_dir, "posts")
    return ranking.latency_profile(posts, MAPREDUCE)
