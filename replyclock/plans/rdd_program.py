"""The ranking as the single-program job: users path, posts path, output path.

Both dumps are ingested, ranked under the RDD rules (any post type as the
question, blank dates dropped, malformed dates as epoch 0, user 0 left out)
and written as one text file of ``(answer_speed,(user_id,display_name))``
lines in rank order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyclock.operators.ordering import rank_order_columns, with_position
from replyclock.plans.dumps import dump_lines, rank_dumps, strict_id_failures
from replyclock.rules import RDD
from replyclock.session import new_run_folder
from replyclock.sources import records
from replyclock.sources.xml_dump import read_dump_lines, require_clean_ids


def tuple_lines(ranked: DataFrame) -> DataFrame:
    """``(position, line)`` for a ranking: its rows as tuple text, numbered in rank order."""
    positioned = with_position(ranked, rank_order_columns())
    return positioned.select(
        F.col("position").cast("long"), records.tuple_line().alias("line")
    )


def rdd_ranking(spark: SparkSession, users_dump: str | list[str], posts_dump: str | list[str],
                output: str, strict_ids: bool = False) -> DataFrame:
    """Rank from dump folders under the RDD rules and write one file of tuple lines.

    Returns the ranking rows in rank order. Fails if ``output`` exists. Rows
    whose ids are not integer text drop out; with ``strict_ids`` the job
    instead fails before writing, naming the first such line.
    """
    posts_lines = read_dump_lines(spark, posts_dump)
    users_lines = read_dump_lines(spark, users_dump)
    if strict_ids:
        require_clean_ids(strict_id_failures(posts_lines, users_lines, "rdd"))
    ranked = rank_dumps(posts_lines, users_lines, RDD, ordered=False).checkpoint()
    records.write_single_file(tuple_lines(ranked), output)
    return ranked.orderBy(*rank_order_columns())


def ranking_tuple_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RDD ranking of the dumps as numbered tuple lines, also written to one file."""
    posts_lines, users_lines = dump_lines(spark, data_dir)
    ranked = rank_dumps(posts_lines, users_lines, RDD, ordered=False)
    lines = tuple_lines(ranked)
    records.write_single_file(lines, new_run_folder(spark, "ranking-tuple-lines"))
    return lines
