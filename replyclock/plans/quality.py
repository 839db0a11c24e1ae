"""Data-quality reports over the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replyclock.operators import quality
from replyclock.plans import ranking
from replyclock.sources.tables import read_tables


def date_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts rows counted by creation-date status: valid, missing, malformed."""
    (posts,) = read_tables(spark, data_dir, "posts")
    return quality.date_quality(posts)


def post_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with its date as whole epoch seconds and as epoch ms (0 if unusable)."""
    (posts,) = read_tables(spark, data_dir, "posts")
    return quality.post_epochs(posts)


def duplicate_users_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids held by more than one users row, with their names and exact copies."""
    (users,) = read_tables(spark, data_dir, "users")
    return quality.duplicate_users(users)


def duplicate_posts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids held by more than one posts row, with versions and accepted answers."""
    (posts,) = read_tables(spark, data_dir, "posts")
    return quality.duplicate_posts(posts)


def unmatched_accepted_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions whose accepted answer the pairing join drops, with the reason."""
    (posts,) = read_tables(spark, data_dir, "posts")
    return quality.unmatched_accepted_answers(posts)


def unknown_answer_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted-answer authors without a users row, with their pair counts."""
    posts, users = read_tables(spark, data_dir, "posts", "users")
    return quality.unknown_answer_owners(ranking.accepted_answer_pairs(posts), users)
