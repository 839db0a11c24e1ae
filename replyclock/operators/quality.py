"""Data-quality reports over posts and users.

Each report explains rows that a ranking silently loses or multiplies:
repeated keys, dates the rules read differently, accepted answers that do
not pair, and authors without a users row. All are aggregations with
map-side combining; none gathers a key's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replyclock.functions.dates import date_status, parse_instant
from replyclock.operators.selection import ANSWER, QUESTION

DATE_STATUSES = ("valid", "missing", "malformed")


def date_quality(posts: DataFrame, column: str = "creation_date") -> DataFrame:
    """``(status, row_count)``: exactly one row per date status, zeros included."""
    # Project the status once; the three counts then test a plain column.
    status = F.col("status")
    counts = posts.select(date_status(column).alias("status")).agg(
        *[F.count(F.when(status == s, 1)).alias(s) for s in DATE_STATUSES]
    )
    pairs = F.array(
        *[F.struct(F.lit(s).alias("status"), F.col(s).alias("row_count")) for s in DATE_STATUSES]
    )
    return counts.select(F.inline(pairs))


def post_epochs(posts: DataFrame) -> DataFrame:
    """Each post with its date as whole epoch seconds (null if invalid) and ms (0 if invalid)."""
    parsed = posts.select("post_id", "creation_date", parse_instant("creation_date").alias("_at"))
    return parsed.select(
        "post_id",
        "creation_date",
        F.unix_seconds("_at").alias("epoch_seconds"),
        F.coalesce(F.unix_millis("_at"), F.lit(0).cast("long")).alias("epoch_millis"),
    )


def _distinct_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Distinct whole rows, reduced to ``columns``, with their copy count; nulls compare equal.

    Rows are compared by a SHA-256 of all their columns, taken at the scan, so
    that long texts do not go through the shuffle.
    """
    whole = F.sha2(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}), 256)
    return df.select(*columns, whole.alias("_row")).groupBy(*columns, "_row").agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_users(users: DataFrame) -> DataFrame:
    """User ids in two or more rows: ``(user_id, row_count, name_count, exact_copies)``.

    ``name_count`` counts distinct display names exactly, a null being one
    value; ``exact_copies`` is rows minus distinct whole rows.
    """
    versions = _distinct_rows(users, "user_id", "display_name")
    per_id = versions.groupBy("user_id").agg(
        F.sum("_copies").alias("row_count"),
        F.count(F.lit(1)).alias("_versions"),
        (
            F.count_distinct("display_name")
            + F.max(F.when(F.col("display_name").isNull(), 1).otherwise(0))
        ).alias("name_count"),
    )
    return per_id.where(F.col("row_count") >= 2).select(
        "user_id",
        F.col("row_count").cast("long"),
        F.col("name_count").cast("long"),
        (F.col("row_count") - F.col("_versions")).cast("long").alias("exact_copies"),
    )


def duplicate_posts(posts: DataFrame) -> DataFrame:
    """Post ids in two or more rows: ``(post_id, row_count, version_count, accepted_count)``."""
    versions = _distinct_rows(posts, "post_id", "accepted_answer_id")
    per_id = versions.groupBy("post_id").agg(
        F.sum("_copies").alias("row_count"),
        F.count(F.lit(1)).alias("version_count"),
        F.count_distinct("accepted_answer_id").alias("accepted_count"),
    )
    return per_id.where(F.col("row_count") >= 2).select(
        "post_id",
        F.col("row_count").cast("long"),
        F.col("version_count").cast("long"),
        F.col("accepted_count").cast("long"),
    )


def unmatched_accepted_answers(posts: DataFrame) -> DataFrame:
    """Questions whose accepted answer cannot be paired, with the reason.

    ``reason`` is ``missing`` when no posts row has the accepted id and
    ``not_an_answer`` when rows exist but none is an answer.
    """
    questions = posts.where(
        (F.col("post_type_id") == QUESTION) & F.col("accepted_answer_id").isNotNull()
    ).select(F.col("post_id").alias("question_id"), "accepted_answer_id")
    # One row per post id saying whether any of its rows is an answer.
    targets = posts.groupBy(F.col("post_id").alias("target_id")).agg(
        F.max(F.coalesce(F.col("post_type_id") == ANSWER, F.lit(False))).alias("is_answer")
    )
    joined = questions.join(targets, questions["accepted_answer_id"] == targets["target_id"], "left")
    return joined.where(F.col("is_answer").isNull() | ~F.col("is_answer")).select(
        "question_id",
        "accepted_answer_id",
        F.when(F.col("target_id").isNull(), F.lit("missing"))
        .otherwise(F.lit("not_an_answer"))
        .alias("reason"),
    )


def unknown_answer_owners(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """``(owner_user_id, pair_count)`` for pair owners that match no users row.

    ``pairs`` needs an ``owner_user_id`` column. Pairs are counted per owner
    before the anti-join, so a hot owner adds one row per task to the shuffle.
    """
    per_owner = (
        pairs.where(F.col("owner_user_id").isNotNull())
        .groupBy("owner_user_id")
        .agg(F.count(F.lit(1)).alias("pair_count"))
    )
    known = users.select("user_id").where(F.col("user_id").isNotNull())
    return per_owner.join(known, per_owner["owner_user_id"] == known["user_id"], "left_anti")
