"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests import golden


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("replyclock-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    """A fresh scratch folder for files a test writes."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


POST_ATTRS = [("Id", "post_id"), ("PostTypeId", "post_type_id"), ("AcceptedAnswerId", "accepted_answer_id"),
              ("CreationDate", "creation_date"), ("OwnerUserId", "owner_user_id")]
USER_ATTRS = [("Id", "user_id"), ("DisplayName", "display_name")]


def _write_dump(folder: str, root: str, rows: list[dict], attrs) -> str:
    os.makedirs(folder)
    lines = ['<?xml version="1.0" encoding="utf-8"?>', f"<{root}>"]
    lines += [golden.to_dump_line(r, attrs) for r in rows]
    lines += [f"</{root}>", "", '  <row Id="77" PostTypeId="2" Cre']  # a cut-off row
    with open(os.path.join(folder, f"{root}.xml"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return folder


@pytest.fixture
def dump_folders(scratch):
    post_cols = [c for _, c in POST_ATTRS]
    posts = [dict(zip(post_cols, p)) for p in golden.POSTS]
    users = [dict(zip(["user_id", "display_name"], u)) for u in golden.USERS]
    return (
        _write_dump(os.path.join(scratch, "Posts"), "posts", posts, POST_ATTRS),
        _write_dump(os.path.join(scratch, "Users"), "users", users, USER_ATTRS),
    )
