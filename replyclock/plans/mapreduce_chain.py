"""The ranking as four chained jobs that hand over through files.

1. pair questions with accepted answers from the posts dump and write pair
   records;
2. read the pair records back with the users dump, drop pairs under 5 s and
   write each author's mean as user mean records;
3. re-key the user means by mean into a SequenceFile;
4. totally order the staged pairs across five text files, using four split
   points sampled from the means.

Each step is one Spark plan; the files between them are the hand-over
formats of :mod:`replyclock.sources.records`. :func:`mapreduce_ranking` is
the one-plan form: dumps in, the same five files out.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyclock.functions.dates import epoch_millis_or_zero, not_blank
from replyclock.functions.ids import is_long_text, parse_integer
from replyclock.functions.text import FIELD_SEP
from replyclock.operators.aggregation import mean_per_key
from replyclock.operators.ordering import part_of, range_split_points, rank_order_columns, with_position
from replyclock.plans.dumps import dump_lines, rank_dumps, strict_id_failures
from replyclock.rules import MAPREDUCE
from replyclock.schemas import POSTS, USERS
from replyclock.session import new_run_folder
from replyclock.sources import records
from replyclock.sources.xml_dump import attribute, classify_lines, read_dump_lines, require_clean_ids

PARTS = 5
MIN_LATENCY_MS = MAPREDUCE.min_latency


def _row_lines(lines: DataFrame, layout, attributes) -> DataFrame:
    return classify_lines(lines, layout, attributes).where(F.col("kind") == "row")


def question_answer_pairs(posts_lines: DataFrame) -> DataFrame:
    """Job 1 rows: ``(answer_id, question_date, answer_date, owner_id)``.

    A question has PostTypeId text ``1`` and a non-blank AcceptedAnswerId,
    an answer PostTypeId ``2`` and integer OwnerUserId text; they pair when
    the answer's Id equals the accepted id as integers. Dates are the
    decoded texts, empty when absent. Ids that are not integer text leave
    their row out.
    """
    # Both sides read the same parsed rows: parse once, keep the five
    # attributes the job uses, and checkpoint them.
    used = ("Id", "PostTypeId", "AcceptedAnswerId", "CreationDate", "OwnerUserId")
    rows = (
        _row_lines(posts_lines, POSTS, used)
        .select(*[attribute(a).alias(f"_{a}") for a in used])
        .checkpoint()
        .select(F.struct("*").alias("attrs"))
    )
    type_text = attribute("PostTypeId")
    questions = rows.where((type_text == "1") & not_blank(attribute("AcceptedAnswerId"))).select(
        parse_integer(attribute("AcceptedAnswerId")).alias("accepted_answer_id"),
        F.coalesce(attribute("CreationDate"), F.lit("")).alias("question_date"),
    )
    answers = rows.where((type_text == "2") & is_long_text(attribute("OwnerUserId"))).select(
        parse_integer(attribute("Id")).alias("answer_id"),
        F.coalesce(attribute("CreationDate"), F.lit("")).alias("answer_date"),
        parse_integer(attribute("OwnerUserId")).alias("owner_id"),
    )
    pairs = questions.join(answers, questions["accepted_answer_id"] == answers["answer_id"])
    return pairs.select("answer_id", "question_date", "answer_date", "owner_id")


def user_means(pairs: DataFrame, users_lines: DataFrame) -> DataFrame:
    """Job 2 rows: ``(user_id, display_name, answer_speed)`` per users row of an author.

    Dates read as epoch ms, 0 when not valid; pairs under 5000 ms are
    dropped; the mean is exact total / count / 1000.
    """
    speed = epoch_millis_or_zero("answer_date") - epoch_millis_or_zero("question_date")
    kept = pairs.select("owner_id", speed.alias("latency")).where(
        F.col("latency") >= F.lit(MIN_LATENCY_MS).cast("long")
    )
    means = mean_per_key(kept, MAPREDUCE.units_per_second, key="owner_id")
    users = _row_lines(users_lines, USERS, ("Id", "DisplayName")).where(is_long_text(attribute("Id"))).select(
        parse_integer(attribute("Id")).alias("user_id"),
        attribute("DisplayName").alias("display_name"),
    )
    joined = users.join(means, users["user_id"] == means["owner_id"])
    return joined.select("user_id", "display_name", "answer_speed")


def staged_pairs(mean_records: DataFrame) -> DataFrame:
    """Job 3 rows: ``(mean, value)`` from parsed user mean records.

    ``value`` is ``display_name␁user_id␁answer_speed`` with the speed text
    exactly as in the record.
    """
    return mean_records.select(
        F.col("speed_text").cast("double").alias("mean"),
        F.concat(
            F.col("display_name"), F.lit(FIELD_SEP),
            F.col("user_id").cast("string"), F.lit(FIELD_SEP),
            F.col("speed_text"),
        ).alias("value"),
    )


def sort_keys(staged: DataFrame) -> DataFrame:
    """Staged pairs with the sort keys parsed back out of the value text."""
    fields = F.split(F.col("value"), FIELD_SEP)
    return staged.select(
        "mean",
        "value",
        F.get(fields, 1).try_cast("long").alias("user_id"),
        F.get(fields, 0).alias("display_name"),
    )


def split_points(staged: DataFrame, parts: int = PARTS) -> list[float]:
    """The ``parts - 1`` split points of the staged means, as numbers.

    Like a sampled partition file, this is a handful of values, so it is
    brought to the driver and turned into the part of each key.
    """
    row = range_split_points(staged, "mean", parts).orderBy("split").collect()
    return [r["split_value"] for r in row]


def ranked_parts(staged: DataFrame, parts: int = PARTS) -> DataFrame:
    """Job 4 rows: ``(part, position, line)`` in total order by mean, user, name."""
    keyed = sort_keys(staged)
    order = rank_order_columns(speed="mean")
    positioned = with_position(keyed, order)
    splits = split_points(staged, parts)
    return positioned.select(
        part_of(F.col("mean"), splits).alias("part"),
        F.col("position").cast("long"),
        F.col("value").alias("line"),
    )


@dataclass(frozen=True)
class ChainFolders:
    """Where each job of the chain writes."""

    root: str

    @property
    def pairs(self) -> str:
        return f"{self.root}/accepted-pairs"

    @property
    def means(self) -> str:
        return f"{self.root}/mean-latencies"

    @property
    def stage(self) -> str:
        return f"{self.root}/means-by-latency"

    @property
    def final(self) -> str:
        return f"{self.root}/ranked-parts"


def run_pairs_job(posts_lines: DataFrame, out: str) -> DataFrame:
    """Job 1: write pair records to ``out``; returns the pairs."""
    pairs = question_answer_pairs(posts_lines).checkpoint()  # written and returned from one run
    records.write_text(records.pair_record_lines(pairs), out)
    return pairs


def run_means_job(spark: SparkSession, pairs_path: str, users_lines: DataFrame, out: str) -> DataFrame:
    """Job 2: read pair records, write user mean records to ``out``; returns the means."""
    pairs = records.parse_pair_records(spark.read.text(pairs_path))
    means = user_means(pairs, users_lines).checkpoint()
    records.write_text(records.user_mean_record_lines(means), out)
    return means


def run_stage_job(spark: SparkSession, means_path: str, out: str) -> DataFrame:
    """Job 3: re-key user mean records by mean into a SequenceFile; returns it read back."""
    staged = staged_pairs(records.parse_user_mean_records(spark.read.text(means_path)))
    records.write_sequence_file(staged, out)
    return records.read_sequence_file(spark, out)


def run_sort_job(spark: SparkSession, stage_path: str, out: str, parts: int = PARTS) -> DataFrame:
    """Job 4: write the staged values in total order into ``parts`` files; returns the rows."""
    ranked = ranked_parts(records.read_sequence_file(spark, stage_path), parts)
    records.write_ranked_parts(ranked, out, parts)
    return ranked


def run_chain(spark: SparkSession, posts_lines: DataFrame, users_lines: DataFrame,
              folders: ChainFolders, until: int = 4) -> DataFrame:
    """Run jobs 1..``until`` and return the last job's rows."""
    out = run_pairs_job(posts_lines, folders.pairs)
    if until >= 2:
        out = run_means_job(spark, folders.pairs, users_lines, folders.means)
    if until >= 3:
        out = run_stage_job(spark, folders.means, folders.stage)
    if until >= 4:
        out = run_sort_job(spark, folders.stage, folders.final)
    return out


def mapreduce_ranking(spark: SparkSession, posts_dump: str | list[str], users_dump: str | list[str],
                      output: str, parts: int = PARTS, strict_ids: bool = False) -> DataFrame:
    """The MapReduce-rule ranking from dump folders to ``parts`` sorted text files.

    Lines are ``display_name␁user_id␁answer_speed``; reading the files in
    name order gives the ranking. Returns the ranking rows, in rank order.
    Rows whose ids are not integer text drop out; with ``strict_ids`` the
    job instead fails before writing, naming the first such line.
    """
    posts_lines = read_dump_lines(spark, posts_dump)
    users_lines = read_dump_lines(spark, users_dump)
    if strict_ids:
        require_clean_ids(strict_id_failures(posts_lines, users_lines, "mapreduce"))
    ranked = rank_dumps(posts_lines, users_lines, MAPREDUCE, ordered=False).checkpoint()
    splits = split_points(ranked.withColumnRenamed("answer_speed", "mean"), parts)
    lines = ranked.select(
        part_of(F.col("answer_speed"), splits).alias("part"),
        records.ranked_line().alias("line"),
        "answer_speed", "user_id", "display_name",
    )
    records.write_ranked_parts(lines, output, parts, order=("answer_speed", "user_id", "display_name"))
    return ranked.orderBy(*rank_order_columns())


def run_mapreduce_ranking(spark: SparkSession, posts_dump: str, users_dump: str, output: str,
                          strict_ids: bool = False) -> int:
    """Run :func:`mapreduce_ranking`; 0 on success, 1 on failure (reported on stderr)."""
    try:
        mapreduce_ranking(spark, posts_dump, users_dump, output, strict_ids=strict_ids)
    except Exception as exc:  # the exit code is the job's interface
        print(f"mapreduce ranking failed: {exc}", file=sys.stderr)
        return 1
    return 0


# --------------------------------------------------- the chain over dump tables


def _chain(spark: SparkSession, data_dir: str, label: str, until: int) -> DataFrame:
    posts_lines, users_lines = dump_lines(spark, data_dir)
    folders = ChainFolders(new_run_folder(spark, label))
    return run_chain(spark, posts_lines, users_lines, folders, until)


def question_answer_pairs_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 1 over the posts dump: accepted pairs, written as pair records."""
    return _chain(spark, data_dir, "question-answer-pairs", 1)


def user_mean_latency_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs 1-2: each author's mean answer time, written as user mean records."""
    return _chain(spark, data_dir, "user-mean-latency", 2)


def ranking_sequencefile_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs 1-3: user means re-keyed by mean in a SequenceFile, read back."""
    return _chain(spark, data_dir, "ranking-stage", 3)


def ranked_parts_from_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs 1-4: the staged pairs totally ordered across five text files."""
    return _chain(spark, data_dir, "ranked-parts", 4)


def staged_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four split points cutting the staged means into five ranges of similar size."""
    staged = _chain(spark, data_dir, "range-split-points", 3)
    return range_split_points(staged, "mean", PARTS)
