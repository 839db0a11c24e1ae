"""Text records, SequenceFiles, ordered outputs, positions and split points."""

from __future__ import annotations

import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from replyclock.operators.ordering import part_of, range_split_points, rank_order_columns, with_position
from replyclock.plans import mapreduce_chain, rdd_program
from replyclock.sources import records


def _read_lines(folder: str) -> list[str]:
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_pair_records_round_trip(spark, scratch):
    pairs = spark.createDataFrame(
        [(2, "2020-01-01T00:00:00.000", "2020-01-01T00:01:00.000", 10), (6, "", "oops\tx", -1)],
        "answer_id bigint, question_date string, answer_date string, owner_id bigint",
    )
    path = os.path.join(scratch, "pairs")
    records.write_text(records.pair_record_lines(pairs), path)
    assert sorted(_read_lines(path)) == sorted([
        "2\t2020-01-01T00:00:00.000\u00012020-01-01T00:01:00.000\u000110\u0001",
        "6\t\u0001oops x\u0001-1\u0001",
    ])
    back = records.parse_pair_records(spark.read.text(path))
    assert sorted(tuple(r) for r in back.collect()) == [
        (2, "2020-01-01T00:00:00.000", "2020-01-01T00:01:00.000", 10),
        (6, "", "oops x", -1),
    ]
    with pytest.raises(Exception):
        records.write_text(records.pair_record_lines(pairs), path)


def test_short_record_fails(spark):
    lines = spark.createDataFrame([("12\tonly",)], "value string")
    with pytest.raises(Exception, match="short pair record"):
        records.parse_pair_records(lines).collect()


def test_user_mean_records_and_stage(spark, scratch):
    # Made-up names with delimiters that the text form must replace.
    means = spark.createDataFrame(
        [(10, "Ada", 90.25), (16, None, 50.0), (14, "E\td\u0001\nx", 1577836800.0)],
        "user_id bigint, display_name string, answer_speed double",
    )
    path = os.path.join(scratch, "means")
    records.write_text(records.user_mean_record_lines(means), path)
    assert sorted(_read_lines(path)) == sorted(
        ["10\tAda\u000190.25", "16\t\u000150.0", "14\tE d  x\u00011.5778368E9"]
    )
    parsed = records.parse_user_mean_records(spark.read.text(path))
    staged = mapreduce_chain.staged_pairs(parsed)
    seq = os.path.join(scratch, "stage")
    records.write_sequence_file(staged, seq)
    back = sorted(tuple(r) for r in records.read_sequence_file(spark, seq).collect())
    assert back == sorted([
        (90.25, "Ada\u000110\u000190.25"),
        (50.0, "\u000116\u000150.0"),
        (1577836800.0, "E d  x\u000114\u00011.5778368E9"),
    ])


def _keyed(spark, n: int, seed: int = 3):
    rnd = random.Random(seed)
    rows = [
        (float(rnd.choice([5.0, 7.5, 10.0, rnd.uniform(5, 500)])), rnd.randint(-1, 50),
         rnd.choice([None, "a", "b", "Ä", ""]))
        for _ in range(n)
    ]
    return rows, spark.createDataFrame(rows, "answer_speed double, user_id bigint, display_name string")


@pytest.mark.parametrize("n,parts", [(0, 3), (1, 4), (7, 8), (400, 5), (3000, None)])
def test_with_position_matches_brute_force(spark, n, parts):
    rows, df = _keyed(spark, n)
    got = [tuple(r) for r in with_position(df, rank_order_columns(), parts).orderBy("position").collect()]
    positions = [r[3] for r in got]
    assert positions == list(range(1, n + 1))

    def key(r):
        return (r[0], r[1], r[2] is not None, (r[2] or "").encode("utf-8"))

    assert [r[:3] for r in got] == sorted(rows, key=key)


def test_split_points_bound(spark):
    rows, df = _keyed(spark, 2000, seed=5)
    keys = sorted(r[0] for r in rows)
    n = len(keys)
    splits = [r["split_value"] for r in range_split_points(df, "answer_speed", 5).orderBy("split").collect()]
    assert len(splits) == 4 and splits == sorted(splits)
    for i, s in enumerate(splits, start=1):
        assert s in keys
        below = sum(k < s for k in keys)
        at_or_below = sum(k <= s for k in keys)
        assert below <= i * n / 5 + 0.02 * n + 1
        assert at_or_below >= i * n / 5 - 0.02 * n - 1


def test_ranked_parts_files_in_order(spark, scratch):
    rows, df = _keyed(spark, 300, seed=9)
    positioned = with_position(df, rank_order_columns(), 4)
    splits = mapreduce_chain.split_points(df.withColumnRenamed("answer_speed", "mean"))
    lines = positioned.select(
        part_of(F.col("answer_speed"), splits).alias("part"),
        "position",
        F.format_string("%08.3f|%d", "answer_speed", "position").alias("line"),
    )
    out = os.path.join(scratch, "final")
    records.write_ranked_parts(lines, out, 5)
    files = sorted(glob.glob(os.path.join(out, "part-*")))
    assert len(files) == 5
    read = _read_lines(out)
    assert [int(x.split("|")[1]) for x in read] == list(range(1, 301))


def test_five_files_even_when_tiny(spark, scratch):
    lines = spark.createDataFrame([(0, 1, "only")], "part int, position bigint, line string")
    out = os.path.join(scratch, "tiny")
    records.write_ranked_parts(lines, out, 5)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 5
    assert _read_lines(out) == ["only"]


def test_tuple_lines_single_file(spark, scratch):
    ranked = spark.createDataFrame(
        [(10, "Ada", 90.25), (16, None, 50.0), (17, "Юра, (x)\tz", 50.0), (14, "Ed", 1577836800.0)],
        "user_id bigint, display_name string, answer_speed double",
    )
    lines = rdd_program.tuple_lines(ranked)
    out = os.path.join(scratch, "out")
    records.write_single_file(lines, out)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    assert _read_lines(out) == [
        "(50.0,(16,null))",
        "(50.0,(17,Юра, (x) z))",
        "(90.25,(10,Ada))",
        "(1.5778368E9,(14,Ed))",
    ]


def test_chain_sort_and_split_points_on_real_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    staged = mapreduce_chain.ranking_sequencefile_stage(spark, data_dir)
    keys = sorted(r["mean"] for r in staged.collect())
    n = len(keys)
    splits = mapreduce_chain.staged_split_points(spark, data_dir).orderBy("split").collect()
    assert [r["split"] for r in splits] == [1, 2, 3, 4]
    for r in splits:
        i, s = r["split"], r["split_value"]
        assert s in keys
        assert sum(k < s for k in keys) <= i * n / 5 + 0.02 * n + 1
        assert sum(k <= s for k in keys) >= i * n / 5 - 0.02 * n - 1

    ranked = mapreduce_chain.ranked_parts_from_stage(spark, data_dir).orderBy("position").collect()
    assert [r["position"] for r in ranked] == list(range(1, n + 1))
    assert [r["part"] for r in ranked] == sorted(r["part"] for r in ranked)
    assert set(r["part"] for r in ranked) <= {0, 1, 2, 3, 4}
    by_value = {r["value"]: r["mean"] for r in staged.collect()}
    means = [by_value[r["line"]] for r in ranked]
    assert means == sorted(means)
    assert sorted(r["line"] for r in ranked) == sorted(r["value"] for r in staged.collect())
