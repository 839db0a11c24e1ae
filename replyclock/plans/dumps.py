"""Jobs over the raw XML dumps.

The dumps arrive either as folders of text files (read with
:func:`~replyclock.sources.xml_dump.read_dump_lines`) or as tables with one
``value`` line per row; every job below works on either, because both are
a DataFrame of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyclock.functions.dates import not_blank
from replyclock.functions.ids import is_long_text
from replyclock.operators.ordering import sort_by_mean
from replyclock.plans import ranking, rankings
from replyclock.rules import HIVE, RankingRules
from replyclock.schemas import POSTS, USERS
from replyclock.session import new_run_folder
from replyclock.sources import xml_dump
from replyclock.sources.tables import read_tables


def dump_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The posts and users dump lines stored as tables ``posts_xml`` and ``users_xml``."""
    posts_lines, users_lines = read_tables(spark, data_dir, "posts_xml", "users_xml")
    return posts_lines, users_lines


def ingest_dump_folders(spark: SparkSession, posts_dump: str, users_dump: str, folder: str,
                        strict_ids: bool = False) -> dict[str, xml_dump.IngestResult]:
    """Ingest both dump folders into typed tables under ``folder``.

    Writes ``posts.parquet``, ``users.parquet`` and the quarantined lines of
    each dump (``posts_quarantine.parquet``, ``users_quarantine.parquet``),
    so the folder can be read back with
    :func:`~replyclock.sources.tables.read_table`, and returns the line
    accounting of each dump.
    """
    results = {}
    dumps = ((POSTS, posts_dump), (USERS, users_dump))
    if strict_ids:  # both dumps, before anything is written
        for layout, path in dumps:
            xml_dump.require_clean_ids(xml_dump.bad_ids(xml_dump.read_dump_lines(spark, path), layout))
    for layout, path in dumps:
        results[layout.name] = xml_dump.ingest_dump(
            spark,
            path,
            layout,
            table_path=f"{folder}/{layout.name}.parquet",
            quarantine_path=f"{folder}/{layout.name}_quarantine.parquet",
        )
    return results


def quarantine_xml_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of either dump that start like a row but cannot be read as one.

    The lines are written as their own Parquet table, apart from any
    ingested table, and the stored rows are returned.
    """
    posts_lines, users_lines = dump_lines(spark, data_dir)
    quarantined = xml_dump.quarantined_lines(posts_lines, POSTS).unionByName(
        xml_dump.quarantined_lines(users_lines, USERS)
    )
    path = f"{new_run_folder(spark, 'quarantine-xml-lines')}/quarantine.parquet"
    quarantined.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def bad_id_report(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Id attributes whose text is present and not blank but not a 64-bit integer.

    With ``strict`` any such id fails the job; the error names the first reported line.
    """
    posts_lines, users_lines = dump_lines(spark, data_dir)
    report = xml_dump.bad_ids(posts_lines, POSTS).unionByName(xml_dump.bad_ids(users_lines, USERS))
    if strict:
        xml_dump.require_clean_ids(report)
    return report


def ingest_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of both dumps accounted for as row, framing, broken or other."""
    posts_lines, users_lines = dump_lines(spark, data_dir)
    return xml_dump.line_counts(posts_lines, POSTS).unionByName(
        xml_dump.line_counts(users_lines, USERS)
    )


# The posts columns a ranking reads.
RANKING_COLUMNS = ("post_id", "post_type_id", "accepted_answer_id", "creation_date", "owner_user_id")


def ranking_input(posts_lines: DataFrame) -> DataFrame:
    """Posts from dump lines, cut to the ranking columns and checkpointed.

    A ranking reads posts twice (questions and answers). Parsing XML is the
    expensive step, so the dump is parsed once and the narrow result — a few
    per cent of the dump's bytes — is written to the checkpoint folder and
    read by both sides.
    """
    return xml_dump.ingest_posts(posts_lines, RANKING_COLUMNS).checkpoint()


def rank_dumps(posts_lines: DataFrame, users_lines: DataFrame, rules: RankingRules,
               ordered: bool = True) -> DataFrame:
    """A ranking computed straight from dump lines (the posts dump is parsed once)."""
    posts = ranking_input(posts_lines)
    users = xml_dump.ingest_users(users_lines, ("user_id", "display_name"))
    return ranking.rank_answerers(posts, users, rules, ordered=ordered)


def store_ranking(ranked: DataFrame, path: str | None = None, table: str | None = None) -> DataFrame:
    """Store a ranking as a Parquet table at ``path`` or as catalog table ``table``.

    Refuses to overwrite an existing table or folder, and returns the stored
    rows, in rank order.
    """
    spark = ranked.sparkSession
    if (path is None) == (table is None):
        raise ValueError("give exactly one of path or table")
    writer = ranked.write.mode("errorifexists")
    if path is not None:
        writer.parquet(path)
        stored = spark.read.parquet(path)
    else:
        writer.saveAsTable(table)
        stored = spark.read.table(table)
    return sort_by_mean(stored)


def fastest_answerers_from_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Hive-rule ranking computed from the raw dumps and stored as a table."""
    posts_lines, users_lines = dump_lines(spark, data_dir)
    ranked = rank_dumps(posts_lines, users_lines, HIVE, ordered=False)
    return store_ranking(ranked, path=new_run_folder(spark, "fastest-answerers-from-dumps"))


def ranking_from_ingested_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both dumps into stored tables once, then rank from those tables alone."""
    posts_lines, users_lines = dump_lines(spark, data_dir)
    folder = new_run_folder(spark, "ranking-from-ingested-tables")
    xml_dump.ingest_posts(posts_lines).write.parquet(f"{folder}/posts.parquet")
    xml_dump.ingest_users(users_lines).write.parquet(f"{folder}/users.parquet")
    return rankings.fastest_answerers(spark, folder)


def _id_failures(rows: DataFrame, dump: str, checks: list[tuple[str, F.Column]]) -> DataFrame:
    """Rows of ``(dump, attribute, raw_text, line)`` for each (attribute, applies) check that fails.

    All checks look at one row together, so the dump is parsed once.
    """
    failures = []
    for attr, applies in checks:
        raw = xml_dump.attribute(attr)
        failures.append(F.when(applies & ~is_long_text(raw), F.struct(F.lit(attr).alias("attribute"), raw.alias("raw_text"))))
    return rows.select(F.col("value").alias("line"), F.inline(F.array_compact(F.array(*failures)))).select(
        F.lit(dump).alias("dump"), "attribute", "raw_text", "line")


def strict_id_failures(posts_lines: DataFrame, users_lines: DataFrame, job: str) -> DataFrame:
    """The id texts on which the original ``job`` (``"mapreduce"`` or ``"rdd"``) would stop.

    MapReduce parses the accepted answer id of a type-1 question with one,
    the own id of a type-2 answer whose owner is integer text, and every
    users id that is not blank. The RDD program parses the accepted answer
    id of any post with a date and an accepted answer, and the id and owner
    of a type-2 answer with a date, an id and an owner; it reads bad users
    ids as 0 instead of stopping. Only row lines are considered.
    """
    used = ("Id", "PostTypeId", "AcceptedAnswerId", "CreationDate", "OwnerUserId")
    posts = xml_dump.classify_lines(posts_lines, POSTS, used).where(F.col("kind") == "row")
    a = xml_dump.attribute
    if job == "mapreduce":
        question = (a("PostTypeId") == "1") & not_blank(a("AcceptedAnswerId"))
        answer = (a("PostTypeId") == "2") & is_long_text(a("OwnerUserId"))
        users = xml_dump.classify_lines(users_lines, USERS, ("Id",)).where(F.col("kind") == "row")
        return _id_failures(posts, "posts", [("AcceptedAnswerId", question), ("Id", answer)]).unionByName(
            _id_failures(users, "users", [("Id", not_blank(a("Id")))])
        )
    if job == "rdd":
        question = not_blank(a("CreationDate")) & not_blank(a("AcceptedAnswerId"))
        answer = (
            not_blank(a("OwnerUserId")) & not_blank(a("CreationDate")) & not_blank(a("Id"))
            & (a("PostTypeId") == "2")
        )
        return _id_failures(
            posts, "posts", [("AcceptedAnswerId", question), ("Id", answer), ("OwnerUserId", answer)]
        )
    raise ValueError(f"unknown job {job!r}")
