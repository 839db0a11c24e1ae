"""Projections and filters that cut posts and users down to what a ranking needs.

Every function returns a narrow, lazily filtered DataFrame, so Catalyst
pushes the simple predicates (post type, null checks) into the Parquet scan
and reads only the columns named here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replyclock.functions.dates import epoch_time, not_blank
from replyclock.rules import RankingRules

QUESTION = 1
ANSWER = 2


def _time(rules: RankingRules) -> F.Column:
    return epoch_time(
        "creation_date", rules.precision, rules.on_missing_date, rules.on_malformed_date
    )


def select_questions(posts: DataFrame, rules: RankingRules) -> DataFrame:
    """Questions with an accepted answer: ``(accepted_answer_id, question_time)``.

    ``question_time`` is null where the rules drop the date. Under the RDD
    rules any post type counts and a blank date drops the row even when
    malformed dates read as 0.
    """
    cond = F.col("accepted_answer_id").isNotNull()
    if rules.require_question_type:
        cond = cond & (F.col("post_type_id") == QUESTION)
    if rules.on_missing_date == "drop":
        cond = cond & not_blank("creation_date")
    # A date the rules drop reads as null and so fails the latency test after
    # the join; filtering on it here would make Catalyst parse every date twice.
    return posts.where(cond).select("accepted_answer_id", _time(rules).alias("question_time"))


def select_answers(posts: DataFrame, rules: RankingRules) -> DataFrame:
    """Owned answers: ``(answer_id, owner_user_id, answer_time)``.

    ``answer_time`` is null where the rules drop the date.
    """
    cond = (F.col("post_type_id") == ANSWER) & F.col("owner_user_id").isNotNull()
    if rules.on_missing_date == "drop":
        cond = cond & not_blank("creation_date")
    return posts.where(cond).select(
        F.col("post_id").alias("answer_id"),
        "owner_user_id",
        _time(rules).alias("answer_time"),
    )


def select_users(users: DataFrame, rules: RankingRules) -> DataFrame:
    """Users rows that can receive a ranking row: ``(user_id, display_name)``."""
    cond = F.col("user_id").isNotNull()
    if rules.drop_user_zero:
        cond = cond & (F.col("user_id") != 0)
    return users.where(cond).select("user_id", "display_name")


def keep_min_latency(pairs: DataFrame, rules: RankingRules, column: str = "latency") -> DataFrame:
    """Keep pairs at least ``rules.min_latency_seconds`` apart (negative gaps go too)."""
    # A null latency fails here rather than in a null test that Spark would move
    # below the join, where it parses both dates once more.
    return pairs.where(F.coalesce(F.col(column) >= F.lit(rules.min_latency).cast("long"), F.lit(False)))


def split_posts_by_type(posts: DataFrame, rules: RankingRules) -> DataFrame:
    """Tag each post in one pass: ``(join_key, role, post_time, owner_user_id)``.

    A question is keyed by its accepted answer id, an answer by its own id;
    other posts are dropped. Under rules that accept any post type as a
    question, one post can be both and then yields two rows. This is the
    single-scan form of :func:`select_questions` and :func:`select_answers`,
    for sources that are expensive to read twice.
    """
    q_cond = F.col("accepted_answer_id").isNotNull()
    if rules.require_question_type:
        q_cond = q_cond & (F.col("post_type_id") == QUESTION)
    a_cond = (F.col("post_type_id") == ANSWER) & F.col("owner_user_id").isNotNull()
    if rules.on_missing_date == "drop":
        q_cond = q_cond & not_blank("creation_date")
        a_cond = a_cond & not_blank("creation_date")
    t = _time(rules)
    tags = F.array(
        F.when(
            q_cond & t.isNotNull(),
            F.struct(
                F.col("accepted_answer_id").alias("join_key"),
                F.lit("question").alias("role"),
                t.alias("post_time"),
                F.lit(None).cast("long").alias("owner_user_id"),
            ),
        ),
        F.when(
            a_cond & t.isNotNull(),
            F.struct(
                F.col("post_id").alias("join_key"),
                F.lit("answer").alias("role"),
                t.alias("post_time"),
                F.col("owner_user_id"),
            ),
        ),
    )
    return posts.select(F.inline(F.filter(tags, lambda x: x.isNotNull())))
