"""Incremental dump ingestion reads each new file once and matches the batch job."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from replyclock.plans.activity import merge_posts
from replyclock.plans.ranking import rank_answerers
from replyclock.schemas import USERS
from replyclock.sources import xml_dump
from replyclock.streaming import dump_stream, live_ranking, stream_dump, streamed_quarantine, streamed_rows
from replyclock.streaming.batch_tables import BatchTables
from tests.test_xml_dump import USERS_LINES


def _write(folder: str, name: str, lines: list[str]) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_stream_ingests_new_files_once(spark, scratch):
    dump = os.path.join(scratch, "dump")
    os.makedirs(dump)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _write(dump, "users-1.xml", USERS_LINES[:12])
    query = stream_dump(spark, dump, USERS, out, ckpt)
    query.awaitTermination()
    assert streamed_rows(spark, out, USERS).count() == 5
    assert dump_stream.streamed_line_counts(spark, out, USERS).first().total_lines == 12

    _write(dump, "users-2.xml", USERS_LINES[12:])
    query = stream_dump(spark, dump, USERS, out, ckpt)
    query.awaitTermination()
    batch = spark.createDataFrame([(line,) for line in USERS_LINES], "value string")
    got = streamed_rows(spark, out, USERS)
    want = xml_dump.ingest_users(batch)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert streamed_quarantine(spark, out, USERS).count() == 7
    assert dump_stream.streamed_line_counts(spark, out, USERS).collect() == xml_dump.line_counts(batch, USERS).collect()
    assert spark.read.parquet(f"{out}/users").drop("source", "batch", "run").columns == USERS.columns  # nothing but typed rows


def test_stream_keeps_running_with_a_processing_time_trigger(spark, scratch):
    dump = os.path.join(scratch, "dump")
    os.makedirs(dump)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _write(dump, "users-1.xml", USERS_LINES)
    query = stream_dump(spark, dump, USERS, out, ckpt, processing_time="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert streamed_rows(spark, out, USERS).count() == 9
    finally:
        query.stop()


def test_interrupted_batches_count_once(spark, scratch):
    tables, rows = BatchTables(spark, scratch), spark.range(3)
    assert tables.runs().count() == 0
    broken = spark.range(2).select(F.raise_error(F.lit("made to fail")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        tables.add("a", 0, {"first": rows, "second": broken})
    for _ in range(2):  # run again as after a restart, also once it was finished
        tables.add("a", 0, {"first": rows, "second": rows})
    tables.add("a", 1, {"first": rows})
    tables.add("b", 0, {"first": rows})
    assert [tables.read("first", s).count() for s in ("a", "b", None)] == [6, 3, 9]


def _current_ranking(spark, posts, users):
    """The ranking of merged posts, from the batch jobs."""
    rows = [xml_dump.ingest_posts(spark.createDataFrame([(x,) for x in posts], "value string")).where("post_id is not null"),
            xml_dump.ingest_users(spark.createDataFrame([(x,) for x in users], "value string"))]
    return rank_answerers(merge_posts(rows[0]), rows[1]).collect()


def test_ranking_follows_the_files(spark, data_root, scratch):
    lines = {t: [r.value for r in spark.read.parquet(f"{data_root}/odd/{t}_xml.parquet").collect()] for t in ("posts", "users")}
    for table, own in lines.items():
        random.Random(7).shuffle(own)
        os.makedirs(os.path.join(scratch, table))
    seen = {"posts": [], "users": []}
    for step in range(3):
        for table, own in lines.items():
            new = own[step::3]
            spark.createDataFrame([(x,) for x in new], "value string").coalesce(1).write.mode("append").parquet(f"{scratch}/{table}")
            seen[table] += new
        live_ranking.stream_ranking(spark, f"{scratch}/posts", f"{scratch}/users", f"{scratch}/out", f"{scratch}/progress",
                                    source_format="parquet").awaitTermination()
        found = live_ranking.stored_ranking(spark, f"{scratch}/out").collect()
        assert found == _current_ranking(spark, seen["posts"], seen["users"])
    assert len(found) > 3
