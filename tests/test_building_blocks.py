"""Building blocks used by the jobs, checked against each other and the fixture."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from replyclock.functions.ids import long_or_fail
from replyclock.operators.aggregation import avg_by_user_and_name
from replyclock.operators.selection import select_answers, select_questions, split_posts_by_type
from replyclock.plans.ranking import answer_time, rank_answerers
from replyclock.rules import HIVE, MAPREDUCE, RDD
from tests import golden


@pytest.mark.parametrize("rules", [HIVE, MAPREDUCE, RDD], ids=["hive", "mapreduce", "rdd"])
def test_single_pass_split_equals_two_selections(spark, rules):
    posts, _ = golden.frames(spark)
    tagged = split_posts_by_type(posts, rules)
    questions = sorted(
        tuple(r) for r in tagged.where(F.col("role") == "question").select("join_key", "post_time").collect()
    )
    answers = sorted(
        tuple(r)
        for r in tagged.where(F.col("role") == "answer").select("join_key", "owner_user_id", "post_time").collect()
    )
    want_q = sorted(
        tuple(r) for r in select_questions(posts, rules).where(F.col("question_time").isNotNull()).collect()
    )
    want_a = sorted(
        tuple(r) for r in select_answers(posts, rules).where(F.col("answer_time").isNotNull()).collect()
    )
    assert questions == want_q and answers == want_a


def test_average_of_answer_time_is_the_hive_ranking(spark, data_root):
    for folder in ("sf0.01", "odd"):
        posts = spark.read.parquet(f"{data_root}/{folder}/posts.parquet")
        users = spark.read.parquet(f"{data_root}/{folder}/users.parquet")
        averaged = avg_by_user_and_name(answer_time(posts, users, HIVE))
        ranking = rank_answerers(posts, users, HIVE, ordered=False)
        assert averaged.exceptAll(ranking).count() == 0
        assert ranking.exceptAll(averaged).count() == 0


def test_strict_id_parse_fails_on_bad_text(spark):
    ok = spark.createDataFrame([("12",), (None,)], "t string")
    assert [r[0] for r in ok.select(long_or_fail("t", "test id")).collect()] == [12, None]
    bad = spark.createDataFrame([("12",), (" 13",)], "t string")
    with pytest.raises(Exception, match="not a 64-bit integer in test id"):
        bad.select(long_or_fail("t", "test id")).collect()
