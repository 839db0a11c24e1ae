"""Delimited text records, SequenceFiles and ordered text outputs.

Record layouts (``⇥`` is a tab, ``␁`` is U+0001):

* pair record: ``answer_id⇥question_date␁answer_date␁owner_id␁``
* user mean record: ``user_id⇥display_name␁answer_speed``
* staged pair: SequenceFile of (DoubleWritable mean, Text value)
* ranked line: ``display_name␁user_id␁answer_speed``
* tuple line: ``(answer_speed,(user_id,display_name))``

Text fields are cleaned of tabs, U+0001 and line breaks before writing (see
:func:`~replyclock.functions.text.clean_delimiters`), doubles are printed as
Java prints them, and no writer overwrites an existing folder.

SequenceFiles and the five ranked part files are saved through the RDD API:
a SequenceFile has no DataFrame writer, and only the RDD text writer emits a
file for every partition, empty ones included, which a fixed count of part
files needs. Routing and sorting stay in the JVM; Python only hands the
finished rows to the writer, and they are ranking rows (one per author).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replyclock.functions.ids import long_or_fail
from replyclock.functions.text import FIELD_SEP, KEY_SEP, clean_delimiters, java_double_text

_SPLIT = "[\t\u0001]"


def _text(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return clean_delimiters(F.coalesce(c.cast("string"), F.lit("")))


def _fields(min_fields: int, label: str) -> Column:
    """The fields of a record line; a line with too few fields fails the job."""
    parts = F.split(F.col("value"), _SPLIT)
    return F.when(
        F.size(parts) < min_fields,
        F.raise_error(F.concat(F.lit(f"short {label} record: "), F.col("value"))),
    ).otherwise(parts)


def write_text(lines: DataFrame, path: str) -> None:
    """Write a one-column frame of lines as text; the folder must not exist."""
    lines.write.mode("errorifexists").text(path)


# ---------------------------------------------------------------- pair records


def pair_record_lines(pairs: DataFrame) -> DataFrame:
    """``answer_id⇥question_date␁answer_date␁owner_id␁`` per pair."""
    line = F.concat(
        F.col("answer_id").cast("string"), F.lit(KEY_SEP),
        _text("question_date"), F.lit(FIELD_SEP),
        _text("answer_date"), F.lit(FIELD_SEP),
        F.col("owner_id").cast("string"), F.lit(FIELD_SEP),
    )
    return pairs.select(line.alias("value"))


def parse_pair_records(lines: DataFrame) -> DataFrame:
    """Pair records back to ``(answer_id, question_date, answer_date, owner_id)``."""
    parsed = lines.select(_fields(4, "pair").alias("f"))
    return parsed.select(
        long_or_fail(F.col("f")[0], "answer id").alias("answer_id"),
        F.col("f")[1].alias("question_date"),
        F.col("f")[2].alias("answer_date"),
        long_or_fail(F.col("f")[3], "owner id").alias("owner_id"),
    )


# ----------------------------------------------------------- user mean records


def user_mean_record_lines(means: DataFrame) -> DataFrame:
    """``user_id⇥display_name␁answer_speed``; a null name prints as empty text."""
    line = F.concat(
        F.col("user_id").cast("string"), F.lit(KEY_SEP),
        _text("display_name"), F.lit(FIELD_SEP),
        java_double_text("answer_speed"),
    )
    return means.select(line.alias("value"))


def parse_user_mean_records(lines: DataFrame) -> DataFrame:
    """User mean records back to ``(user_id, display_name, speed_text)``."""
    parsed = lines.select(_fields(3, "user mean").alias("f"))
    return parsed.select(
        long_or_fail(F.col("f")[0], "user id").alias("user_id"),
        F.col("f")[1].alias("display_name"),
        F.col("f")[2].alias("speed_text"),
    )


# --------------------------------------------------------------- SequenceFiles

STAGE_SCHEMA = T.StructType(
    [T.StructField("mean", T.DoubleType(), True), T.StructField("value", T.StringType(), True)]
)


def write_sequence_file(pairs: DataFrame, path: str) -> None:
    """Write ``(mean double, value string)`` rows as an uncompressed SequenceFile.

    Keys become ``DoubleWritable`` and values ``Text``. Fails if ``path`` exists.
    """
    pairs.select("mean", "value").rdd.map(lambda r: (r[0], r[1])).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a (DoubleWritable, Text) SequenceFile as ``(mean, value)``."""
    rdd = spark.sparkContext.sequenceFile(
        path, "org.apache.hadoop.io.DoubleWritable", "org.apache.hadoop.io.Text"
    )
    return spark.createDataFrame(rdd, STAGE_SCHEMA)


# ------------------------------------------------------------- ordered outputs


def ranked_line(name: str = "display_name", user_id: str = "user_id",
                speed_text: Column | None = None) -> Column:
    """``display_name␁user_id␁answer_speed`` with a cleaned name."""
    speed_text = java_double_text("answer_speed") if speed_text is None else speed_text
    return F.concat(
        _text(name), F.lit(FIELD_SEP), F.col(user_id).cast("string"), F.lit(FIELD_SEP), speed_text
    )


def tuple_line(speed: str = "answer_speed", user_id: str = "user_id",
               name: str = "display_name") -> Column:
    """``(answer_speed,(user_id,display_name))``; a null name prints as ``null``."""
    return F.concat(
        F.lit("("), java_double_text(speed), F.lit(",("),
        F.col(user_id).cast("string"), F.lit(","),
        F.coalesce(clean_delimiters(F.col(name)), F.lit("null")), F.lit("))"),
    )


def write_ranked_parts(ranked: DataFrame, path: str, parts: int = 5,
                       order: tuple[str, ...] = ("position",)) -> None:
    """Write ``line`` into exactly ``parts`` files, file ``part`` holding its lines in ``order``.

    ``ranked`` has ``part`` (0 .. parts-1), ``line`` and the ``order``
    columns (nulls sort first). Rows are routed to their part and sorted in
    the JVM; files are named ``part-00000`` onwards and all are written,
    empty or not (the RDD text writer writes every partition), so reading
    them in name order gives the lines in order when parts never decrease
    along ``order``.
    """
    ordered = (
        ranked.repartitionById(parts, F.col("part").cast("int"))
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
        .select("line")
    )
    ordered.rdd.map(lambda r: r[0]).saveAsTextFile(path)


def write_single_file(lines: DataFrame, path: str, order: str = "position") -> None:
    """Write the ``line`` column to one text file in ``order``.

    A single output file needs a single writing task; the sort runs inside it,
    so that the order holds however the partitions before it are placed.
    """
    lines.repartition(1).sortWithinPartitions(order).select("line").write.mode("errorifexists").text(path)
