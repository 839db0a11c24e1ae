"""The command line runs the jobs and reports failure through its exit code."""

from __future__ import annotations

import glob
import os

from replyclock.__main__ import run


def test_mapreduce_ranking_command(spark, dump_folders, scratch):
    posts_dump, users_dump = dump_folders
    out = os.path.join(scratch, "final")
    assert run(["mapreduce-ranking", posts_dump, users_dump, out], spark) == 0
    assert len(glob.glob(os.path.join(out, "part-*"))) == 5
    # The output folder exists now, so a second run must refuse and fail.
    assert run(["mapreduce-ranking", posts_dump, users_dump, out], spark) == 1


def test_rdd_ranking_command(spark, dump_folders, scratch):
    posts_dump, users_dump = dump_folders
    out = os.path.join(scratch, "rdd")
    assert run(["rdd-ranking", users_dump, posts_dump, out], spark) == 0
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1


def test_ingest_and_rank_commands(spark, dump_folders, scratch):
    posts_dump, users_dump = dump_folders
    tables = os.path.join(scratch, "tables")
    assert run(["ingest", posts_dump, users_dump, tables], spark) == 0
    out = os.path.join(scratch, "ranking")
    assert run(["rank", tables, out, "--rules", "mapreduce"], spark) == 0
    assert spark.read.parquet(out).count() == 9
    assert run(["rank", os.path.join(scratch, "missing"), os.path.join(scratch, "r2")], spark) == 1


def test_ingest_stream_command(spark, dump_folders, scratch):
    from replyclock.schemas import USERS
    from replyclock.streaming import streamed_rows

    _, users_dump = dump_folders
    out, ckpt = os.path.join(scratch, "stream-out"), os.path.join(scratch, "stream-ckpt")
    assert run(["ingest-stream", "users", users_dump, out, ckpt], spark) == 0
    assert streamed_rows(spark, out, USERS).count() == 12
