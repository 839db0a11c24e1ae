"""Dump ingestion (from_xml) agrees with an independent regex-based reading in SQL."""

from __future__ import annotations

import pytest

from replyclock.plans import dumps
from replyclock.plans.oracle import load_sql
from replyclock.schemas import POSTS, USERS
from replyclock.sources import xml_dump
from tests.sqlcheck import duckdb_rows, first_difference, same_bag, spark_rows

FOLDERS = ("sf0.001", "sf0.01", "odd")


def _ingest(layout):
    table = f"{layout.name}_xml"
    return lambda spark, data_dir: xml_dump.ingest_rows(
        spark.read.parquet(f"{data_dir}/{table}.parquet"), layout
    )


QUERIES = {
    "ingest_posts_xml": _ingest(POSTS),
    "ingest_users_xml": _ingest(USERS),
    "quarantine_xml_lines": dumps.quarantine_xml_lines,
    "ingest_line_counts": dumps.ingest_line_counts,
    "bad_id_report": dumps.bad_id_report,
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_dump_query_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = spark_rows(QUERIES[name](spark, data_dir))
    want = duckdb_rows(data_dir, load_sql(name))
    assert same_bag(got, want), first_difference(got, want)


RANKINGS_FROM_DUMPS = {
    "fastest_answerers_from_dumps": "HIVE",
    "fastest_answerers_millis": "MAPREDUCE",
    "fastest_answerers_any_post_type": "RDD",
}
