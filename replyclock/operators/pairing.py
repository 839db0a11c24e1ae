"""Joins of questions to accepted answers and of authors to users.

All joins are inner equi-joins on one id column, so unmatched rows vanish and
repeated keys multiply, exactly as a relational join does. No side is hinted
for broadcast: posts grow with the data, and adaptive execution decides at
run time from measured sizes whether a side is small enough to broadcast,
falling back to a sort-merge join with skew splitting otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_accepted_answers(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Pair each question with its accepted answer.

    ``questions`` has ``accepted_answer_id`` and ``answers`` has ``answer_id``;
    the result has every column of both. Two questions that accept one
    answer give two pairs; a self-answer counts.
    """
    return questions.join(answers, questions["accepted_answer_id"] == answers["answer_id"], "inner")


def with_latency(pairs: DataFrame, answer_time: str = "answer_time",
                 question_time: str = "question_time", name: str = "latency") -> DataFrame:
    """Add ``answer_time - question_time`` (same unit as the inputs)."""
    return pairs.withColumn(name, F.col(answer_time) - F.col(question_time))


def join_users(rows: DataFrame, users: DataFrame, key: str = "owner_user_id") -> DataFrame:
    """Attach ``users`` rows (``user_id``, ``display_name``) to ``rows`` by ``key``.

    Every matching users row gives its own output row.
    """
    return rows.join(users, rows[key] == users["user_id"], "inner")
