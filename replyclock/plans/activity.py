"""Current posts, and reports on who answers what and how soon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replyclock.functions.dates import epoch_millis, epoch_seconds
from replyclock.operators.pairing import join_accepted_answers, with_latency
from replyclock.operators.selection import ANSWER, QUESTION, keep_min_latency, select_answers
from replyclock.rules import HIVE
from replyclock.schemas import POSTS
from replyclock.session import new_run_folder
from replyclock.sources.tables import read_tables

TOP_AUTHORS = 10


def merge_posts(posts: DataFrame, last_column: str | None = None) -> DataFrame:
    """One row per post id: the version with the latest valid last_activity_date.

    Ties go to the greatest row, compared column by column in table order with
    null lowest. The columns up to `last_column` are returned; those after it
    cannot change them, so they (the body, most often) stay out of the shuffle.
    """
    columns = [c for c in POSTS.columns if c != "last_activity_date"]
    columns = columns[: columns.index(last_column) + 1] if last_column else [*columns, "last_activity_date"]
    version = F.struct(epoch_millis("last_activity_date").alias("_active"), *columns)
    latest = posts.groupBy("post_id").agg(F.max(version).alias("latest"))
    return latest.select(*[f"latest.{c}" for c in columns])


def question_waits(posts: DataFrame) -> DataFrame:
    """(question_id, month, question_time, first_wait, accepted) for every dated question.

    `first_wait` is the seconds to the first answer that counts, null without one;
    `accepted` tells whether one of these is the accepted answer.
    """
    dated = merge_posts(posts, "creation_date").withColumn("time", epoch_seconds("creation_date"))
    questions = dated.where((F.col("post_type_id") == QUESTION) & F.col("time").isNotNull()).select(
        F.col("post_id").alias("question_id"), "accepted_answer_id", F.col("time").alias("question_time"),
        F.substring("creation_date", 1, 7).alias("month"))
    answers = dated.where(F.col("post_type_id") == ANSWER).select(
        F.col("post_id").alias("answer_id"), "parent_id", F.col("time").alias("answer_time"))
    wait = F.col("answer_time") - F.col("question_time")
    counted = wait >= HIVE.min_latency_seconds
    return questions.join(answers, F.col("question_id") == F.col("parent_id"), "left").groupBy(
        "question_id", "month", "question_time").agg(
        F.min(F.when(counted, wait)).alias("first_wait"),
        F.max(F.coalesce(counted & (F.col("answer_id") == F.col("accepted_answer_id")), F.lit(False))).alias("accepted"))


def response_times(posts: DataFrame) -> DataFrame:
    """Per month of asking: questions, answered and accepted ones, and the median wait in seconds."""
    return question_waits(posts).groupBy("month").agg(
        F.count(F.lit(1)).alias("question_count"),
        F.count("first_wait").alias("answered_count"),
        F.count_if("accepted").alias("accepted_count"),
        F.percentile("first_wait", 0.5).alias("median_wait"))


def accepted_pairs(posts: DataFrame, *question_columns: Column) -> DataFrame:
    """(owner_user_id, latency, ...) of the current posts' accepted answers, under the rules of the Hive ranking."""
    current = merge_posts(posts, "owner_user_id")
    questions = current.where((F.col("post_type_id") == QUESTION) & F.col("accepted_answer_id").isNotNull()).select(
        "accepted_answer_id", epoch_seconds("creation_date").alias("question_time"), *question_columns)
    pairs = keep_min_latency(with_latency(join_accepted_answers(questions, select_answers(current, HIVE))), HIVE)
    return pairs.drop("accepted_answer_id", "answer_id", "question_time", "answer_time")


def top_by_tag(posts: DataFrame, places: int = TOP_AUTHORS) -> DataFrame:
    """Per tag, the authors with the most accepted answers and their mean answer time in seconds."""
    current = merge_posts(posts, "tags")
    tags = F.array_distinct(F.regexp_extract_all("tags", F.lit("<([^<>]+)>"), 1))
    questions = current.where((F.col("post_type_id") == QUESTION) & F.col("accepted_answer_id").isNotNull()).select(
        "accepted_answer_id", epoch_seconds("creation_date").alias("question_time"), tags.alias("tags"))
    pairs = keep_min_latency(with_latency(join_accepted_answers(questions, select_answers(current, HIVE))), HIVE)
    speeds = pairs.select(F.explode("tags").alias("tag"), "owner_user_id", "latency").groupBy("tag", "owner_user_id").agg(
        F.count(F.lit(1)).alias("answer_count"), (F.sum("latency") / F.count(F.lit(1))).alias("answer_speed"))
    order = Window.partitionBy("tag").orderBy(F.desc("answer_count"), "answer_speed", "owner_user_id")
    return speeds.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places).select(
        "tag", "place", "owner_user_id", "answer_count", "answer_speed")


def current_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated exports of posts merged into one current row each, written as a table and read back."""
    (posts,) = read_tables(spark, data_dir, "posts")
    path = f"{new_run_folder(spark, 'current-posts')}/posts.parquet"
    merge_posts(posts).write.parquet(path)
    return spark.read.parquet(path)


def monthly_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many questions of each month were answered, and how long askers waited."""
    (posts,) = read_tables(spark, data_dir, "posts")
    return response_times(posts)


def top_answerers_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten authors with the most accepted answers under each tag."""
    (posts,) = read_tables(spark, data_dir, "posts")
    return top_by_tag(posts)
