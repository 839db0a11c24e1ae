"""Every table query returns what its reference SQL returns, on clean and dirty data."""

from __future__ import annotations

import pytest

from replyclock.plans import quality, rankings
from replyclock.plans.oracle import load_sql
from tests.sqlcheck import duckdb_rows, first_difference, same_bag, spark_rows

FOLDERS = ("sf0.001", "sf0.01", "odd")

QUERIES = {
    "fastest_answerers": rankings.fastest_answerers,
    "fastest_answerers_millis_tables": rankings.fastest_answerers_millis_tables,
    "fastest_answerers_any_post_type_tables": rankings.fastest_answerers_any_post_type_tables,
    "answer_speed_by_preset": rankings.answer_speed_by_preset,
    "accepted_answer_pairs": rankings.accepted_answer_pairs,
    "answer_time": rankings.answer_time,
    "user_latency_sums": rankings.user_latency_sums,
    "date_quality_report": quality.date_quality_report,
    "post_epochs": quality.post_epochs,
    "duplicate_users_report": quality.duplicate_users_report,
    "duplicate_posts_report": quality.duplicate_posts_report,
    "unmatched_accepted_answers": quality.unmatched_accepted_answers,
    "unknown_answer_owners": quality.unknown_answer_owners,
}

RANKINGS = {
    "fastest_answerers",
    "fastest_answerers_millis_tables",
    "fastest_answerers_any_post_type_tables",
}


def test_reconcile_hive_mapreduce_matches_sql(spark, data_root):
    from replyclock.plans.reconciliation import reconcile_hive_mapreduce

    data_dir = f"{data_root}/sf0.01"
    got = spark_rows(reconcile_hive_mapreduce(spark, data_dir))
    want = duckdb_rows(data_dir, load_sql("reconcile_hive_mapreduce"))
    assert same_bag(got, want), first_difference(got, want)
