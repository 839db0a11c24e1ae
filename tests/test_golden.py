"""The three presets and the reconciliation on the hand-worked fixture."""

from __future__ import annotations

import pytest

from replyclock.operators.compare import reconcile
from replyclock.plans.ranking import rank_answerers
from replyclock.rules import HIVE, MAPREDUCE, RDD
from tests import golden


@pytest.fixture(scope="module")
def tables(spark):
    return golden.frames(spark)


@pytest.mark.parametrize(
    "rules,expected",
    [(HIVE, golden.HIVE), (MAPREDUCE, golden.MAPREDUCE), (RDD, golden.RDD)],
    ids=["hive", "mapreduce", "rdd"],
)
def test_preset(tables, rules, expected):
    posts, users = tables
    assert [tuple(r) for r in rank_answerers(posts, users, rules).collect()] == expected


def test_missing_question_date_reads_zero_only_in_mapreduce(spark):
    posts = [p if p[0] != 22 else (22, 1, 23, None, None) for p in golden.POSTS]
    p = spark.createDataFrame(posts, golden.POSTS_DDL)
    u = spark.createDataFrame(golden.USERS, golden.USERS_DDL)
    has_ed = {name: any(r[0] == 14 for r in rank_answerers(p, u, rules).collect())
              for name, rules in (("hive", HIVE), ("mapreduce", MAPREDUCE), ("rdd", RDD))}
    assert has_ed == {"hive": False, "mapreduce": True, "rdd": False}


def test_reconcile_hive_against_rdd(tables):
    posts, users = tables
    left = rank_answerers(posts, users, HIVE)
    right = rank_answerers(posts, users, RDD)
    got = {r["user_id"]: r["status"] for r in reconcile(left, right, 0.1).collect()}
    assert got == {
        0: "left_only", 12: "left_only", 13: "right_only", 14: "right_only", 10: "differ",
        11: "match", -1: "match", 16: "match", 17: "match", 15: "match",
    }
    swapped = {r["user_id"]: r["status"] for r in reconcile(right, left, 0.1).collect()}
    flip = {"left_only": "right_only", "right_only": "left_only"}
    assert swapped == {k: flip.get(v, v) for k, v in got.items()}


def test_every_mean_is_at_least_the_minimum(tables):
    posts, users = tables
    for rules in (HIVE, MAPREDUCE, RDD):
        assert all(r["answer_speed"] >= 5 for r in rank_answerers(posts, users, rules).collect())


def test_repartitioned_input_gives_same_rows(tables):
    posts, users = tables
    base = [tuple(r) for r in rank_answerers(posts, users, MAPREDUCE).collect()]
    shuffled = [tuple(r) for r in rank_answerers(posts.repartition(7), users.repartition(3), MAPREDUCE).collect()]
    assert shuffled == base


def test_presets_agree_on_clean_whole_second_data(spark):
    clean = [p for p in golden.POSTS if p[3] != "oops" and p[2] != 21 and p[0] != 21]
    clean = [(p[0], p[1], p[2], p[3][:-4] + ".000" if p[3] else p[3], p[4]) for p in clean]
    users = [u for u in golden.USERS if u[0] not in (0, 15)] + [(15, "Twin")]
    p = spark.createDataFrame(clean, golden.POSTS_DDL)
    u = spark.createDataFrame(users, golden.USERS_DDL)
    results = [[tuple(r) for r in rank_answerers(p, u, rules).collect()] for rules in (HIVE, MAPREDUCE, RDD)]
    hive_no_zero = [r for r in results[0] if r[0] != 0]
    assert hive_no_zero == [r for r in results[1] if r[0] != 0] == results[2]
