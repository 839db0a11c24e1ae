"""User-by-user comparisons of rankings made under different rules or inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replyclock.operators.compare import reconcile, reconcile_columns
from replyclock.plans import ranking
from replyclock.plans.dumps import dump_lines, rank_dumps
from replyclock.rules import HIVE, MAPREDUCE, RDD
from replyclock.sources.tables import read_tables


def reconcile_rankings(spark: SparkSession, data_dir: str, tolerance: float = 0.1) -> DataFrame:
    """Hive ranking of the tables against the RDD ranking of the dumps (0.1 s tolerance)."""
    posts, users = read_tables(spark, data_dir, "posts", "users")
    posts_lines, users_lines = dump_lines(spark, data_dir)
    left = ranking.rank_answerers(posts, users, HIVE, ordered=False)
    right = rank_dumps(posts_lines, users_lines, RDD, ordered=False)
    return reconcile(left, right, tolerance)


def reconcile_hive_mapreduce(spark: SparkSession, data_dir: str, tolerance: float = 1.0) -> DataFrame:
    """Hive against MapReduce rules over the same tables; whole-second dates move a mean by < 1 s."""
    posts, users = read_tables(spark, data_dir, "posts", "users")
    # Both rule sets from one pairing join and one aggregation.
    speeds = ranking.speeds_by_rules(posts, users, {"left": HIVE, "right": MAPREDUCE})
    return reconcile_columns(speeds, "left", "right", tolerance)


def reconcile_tables_dumps(spark: SparkSession, data_dir: str, tolerance: float = 0.0) -> DataFrame:
    """Hive ranking of the tables against the Hive ranking of the dumps, exactly."""
    posts, users = read_tables(spark, data_dir, "posts", "users")
    posts_lines, users_lines = dump_lines(spark, data_dir)
    left = ranking.rank_answerers(posts, users, HIVE, ordered=False)
    right = rank_dumps(posts_lines, users_lines, HIVE, ordered=False)
    return reconcile(left, right, tolerance)
