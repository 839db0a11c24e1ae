"""The folder-reading jobs end to end, on the fixture rendered as dump files."""

from __future__ import annotations

import glob
import os

import pytest

from replyclock.plans import dumps, mapreduce_chain, rdd_program
from replyclock.plans.ranking import rank_answerers
from replyclock.rules import HIVE, MAPREDUCE, RDD
from replyclock.schemas import POSTS, USERS
from tests import golden


def _lines(folder):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_mapreduce_ranking_from_folders(spark, dump_folders, scratch):
    posts_dump, users_dump = dump_folders
    out = os.path.join(scratch, "final")
    rows = [tuple(r) for r in mapreduce_chain.mapreduce_ranking(spark, posts_dump, users_dump, out).collect()]
    assert rows == golden.MAPREDUCE
    assert len(glob.glob(os.path.join(out, "part-*"))) == 5
    expected_lines = [f"{'' if n is None else n}\u0001{u}\u0001{s!r}" for u, n, s in golden.MAPREDUCE]
    expected_lines[-1] = "Ed\u000114\u00011.5778368E9"
    assert _lines(out) == expected_lines
    assert mapreduce_chain.run_mapreduce_ranking(spark, posts_dump, users_dump, out) == 1


def test_rdd_ranking_from_folders(spark, dump_folders, scratch):
    posts_dump, users_dump = dump_folders
    out = os.path.join(scratch, "rdd")
    rows = [tuple(r) for r in rdd_program.rdd_ranking(spark, users_dump, posts_dump, out).collect()]
    assert rows == golden.RDD
    assert _lines(out)[:3] == ["(5.0,(11,Bo))", "(30.0,(-1,Community))", "(40.0,(13,Di))"]
    assert _lines(out)[3] == "(50.0,(16,null))"
    with pytest.raises(Exception):
        rdd_program.rdd_ranking(spark, users_dump, posts_dump, out)


def test_chain_of_four_jobs(spark, dump_folders, scratch):
    posts_dump, users_dump = dump_folders
    posts_lines, users_lines = spark.read.text(posts_dump), spark.read.text(users_dump)
    folders = mapreduce_chain.ChainFolders(os.path.join(scratch, "chain"))
    pairs = mapreduce_chain.run_chain(spark, posts_lines, users_lines, folders, until=1)
    # 17 type-1 questions accept an answer; 999 does not exist and answer 17
    # has no owner, so 15 pairs remain (20 is not a type-1 question).
    assert pairs.count() == 15
    means = mapreduce_chain.run_means_job(spark, folders.pairs, users_lines, folders.means)
    assert sorted(tuple(r) for r in means.collect()) == sorted(golden.MAPREDUCE)
    staged = mapreduce_chain.run_stage_job(spark, folders.means, folders.stage)
    assert staged.count() == len(golden.MAPREDUCE)
    ranked = mapreduce_chain.run_sort_job(spark, folders.stage, folders.final)
    got = [r["line"] for r in ranked.orderBy("position").collect()]
    assert got == _lines(folders.final)
    parts = [r["part"] for r in ranked.orderBy("position").collect()]
    assert parts == sorted(parts)


def test_from_dumps_equals_from_tables(spark, dump_folders, scratch):
    posts_dump, users_dump = dump_folders
    posts_lines, users_lines = spark.read.text(posts_dump), spark.read.text(users_dump)
    posts, users = golden.frames(spark)
    for rules in (HIVE, MAPREDUCE, RDD):
        from_dumps = [tuple(r) for r in dumps.rank_dumps(posts_lines, users_lines, rules).collect()]
        assert from_dumps == [tuple(r) for r in rank_answerers(posts, users, rules).collect()]
    stored = dumps.store_ranking(dumps.rank_dumps(posts_lines, users_lines, HIVE, ordered=False),
                                 path=os.path.join(scratch, "table"))
    assert [tuple(r) for r in stored.collect()] == golden.HIVE
    with pytest.raises(Exception):
        dumps.store_ranking(stored, path=os.path.join(scratch, "table"))


def test_ingest_both_folders(spark, dump_folders, scratch):
    posts_dump, users_dump = dump_folders
    results = dumps.ingest_dump_folders(spark, posts_dump, users_dump, os.path.join(scratch, "tables"))
    assert results["posts"].row_lines == len(golden.POSTS)
    assert results["posts"].broken_lines == 1 and results["posts"].framing_lines == 4
    assert results["users"].row_lines == len(golden.USERS)
    posts = spark.read.parquet(os.path.join(scratch, "tables", "posts.parquet"))
    assert posts.columns == POSTS.columns
    assert spark.read.parquet(os.path.join(scratch, "tables", "users.parquet")).columns == USERS.columns


def _dump(folder, lines):
    os.makedirs(folder)
    with open(os.path.join(folder, "d.xml"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return folder


# Made-up dump lines: one good pair plus the given damage.
GOOD_POSTS = [
    '<row Id="1" PostTypeId="1" AcceptedAnswerId="2" CreationDate="2020-01-01T00:00:00.000" />',
    '<row Id="2" PostTypeId="2" CreationDate="2020-01-01T00:01:00.000" OwnerUserId="10" />',
]
GOOD_USERS = ['<row Id="10" DisplayName="Ada" />']


@pytest.mark.parametrize(
    "extra_posts,extra_users,mapreduce_stops,rdd_stops",
    [
        ([], [], False, False),
        (['<row Id="3" PostTypeId="1" AcceptedAnswerId="x4" CreationDate="2020-01-01T00:00:00.000" />'],
         [], True, True),
        (['<row Id="5.0" PostTypeId="2" CreationDate="2020-01-01T00:00:00.000" OwnerUserId="10" />'],
         [], True, True),
        (['<row Id="6" PostTypeId="2" CreationDate="2020-01-01T00:00:00.000" OwnerUserId="n/a" />'],
         [], False, True),
        ([], ['<row Id=" 11" DisplayName="Bo" />'], True, False),
    ],
)
def test_strict_ids_follow_each_job(spark, scratch, extra_posts, extra_users, mapreduce_stops, rdd_stops):
    from replyclock.sources.xml_dump import BadIdError

    posts = _dump(os.path.join(scratch, "p"), GOOD_POSTS + extra_posts)
    users = _dump(os.path.join(scratch, "u"), GOOD_USERS + extra_users)
    for name, run, stops in (
        ("mr", lambda out, strict: mapreduce_chain.mapreduce_ranking(spark, posts, users, out, strict_ids=strict),
         mapreduce_stops),
        ("rdd", lambda out, strict: rdd_program.rdd_ranking(spark, users, posts, out, strict_ids=strict),
         rdd_stops),
    ):
        assert [tuple(r) for r in run(os.path.join(scratch, name + "-lenient"), False).collect()] == [(10, "Ada", 60.0)]
        if stops:
            with pytest.raises(BadIdError):
                run(os.path.join(scratch, name + "-strict"), True)
        else:
            assert run(os.path.join(scratch, name + "-strict"), True).count() == 1


@pytest.mark.parametrize(("job", "dumps_read"), [("mapreduce", 2), ("rdd", 1)])
def test_strict_checks_parse_each_dump_once(spark, job, dumps_read):
    lines = spark.createDataFrame([("<row/>",)], "value string")
    plan = dumps.strict_id_failures(lines, lines, job)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_xml") == dumps_read
