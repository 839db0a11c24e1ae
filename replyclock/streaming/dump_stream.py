"""Incremental ingestion of dump files as they land in a folder.

Dumps are published as new files over time. Instead of re-reading the whole
folder, a Structured Streaming query reads each new file once and classifies its
lines with the same code as the batch ingestion. Each batch adds to tables of
their own: the typed rows, the broken lines with their dump, and the line counts.
A batch counts once, also when the query is stopped and restarted or an executor
is lost (see :mod:`replyclock.streaming.batch_tables`).

With the default ``availableNow`` trigger the query processes everything
new and stops, which suits a scheduled job; pass ``processing_time`` to keep
it running.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from replyclock.schemas import POSTS, USERS, DumpLayout
from replyclock.session import new_run_folder
from replyclock.sources.xml_dump import KINDS, count_kinds, parsed_lines
from replyclock.streaming.batch_tables import BatchTables


def new_lines(spark: SparkSession, dump_folder: str, source_format: str = "text", max_files_per_trigger: int = 64) -> DataFrame:
    """A stream of the lines of new files. ``source_format`` is ``text`` or that of a table with a ``value`` column."""
    return (spark.readStream.format(source_format).schema("value string")
            .option("maxFilesPerTrigger", max_files_per_trigger).load(dump_folder))


def started(writer: DataStreamWriter, checkpoint_location: str, processing_time: str | None) -> StreamingQuery:
    """Start a query that takes in what is new and stops, or goes on at the given interval."""
    trigger = {"availableNow": True} if processing_time is None else {"processingTime": processing_time}
    return writer.option("checkpointLocation", checkpoint_location).trigger(**trigger).start()


def stream_dump(spark: SparkSession, dump_folder: str, layout: DumpLayout, output: str,
                checkpoint_location: str, max_files_per_trigger: int = 64,
                processing_time: str | None = None, source_format: str = "text") -> StreamingQuery:
    """Start ingesting new files of ``dump_folder`` into tables under ``output``; returns the running query.

    Both dumps may share one ``output``. Its tables are ``posts`` or ``users``,
    ``quarantine`` (dump, line) and ``line_counts``; read them with
    :func:`streamed_rows`, :func:`streamed_quarantine` and :func:`streamed_line_counts`.
    """
    tables = BatchTables(spark, output)

    def store(batch: DataFrame, number: int) -> None:
        lines = parsed_lines(batch, layout).persist(StorageLevel.DISK_ONLY)  # parsed once, written to three tables
        tables.add(layout.name, number, {
            layout.name: lines.where("kind = 'row'").select("row.*"),
            "quarantine": lines.where("kind = 'broken'").select(F.lit(layout.name).alias("dump"), "line"),
            "line_counts": count_kinds(lines, layout)})
        lines.unpersist()

    lines = new_lines(spark, dump_folder, source_format, max_files_per_trigger)
    return started(lines.writeStream.foreachBatch(store), checkpoint_location, processing_time)


def streamed_rows(spark: SparkSession, output: str, layout: DumpLayout) -> DataFrame:
    """The typed table ingested so far."""
    return BatchTables(spark, output).read(layout.name, layout.name)


def streamed_quarantine(spark: SparkSession, output: str, layout: DumpLayout) -> DataFrame:
    """The broken lines set aside so far, as ``(dump, line)``."""
    return BatchTables(spark, output).read("quarantine", layout.name)


def streamed_line_counts(spark: SparkSession, output: str, layout: DumpLayout) -> DataFrame:
    """Lines taken in so far by kind, one row, as the batch ingestion counts them."""
    counts = BatchTables(spark, output).read("line_counts", layout.name)
    return counts.groupBy("dump").agg(*[F.sum(f"{k}_lines").alias(f"{k}_lines") for k in ("total", *KINDS)])


def line_table(data_dir: str, layout: DumpLayout) -> str:
    """The path of a dump's table of lines for a stream.

    Written as a pattern, the path may be a folder of files or a single file; a plain one must be a folder.
    """
    return f"{data_dir.rstrip('/')}/{{{layout.name}_xml}}.parquet"


def ingest_line_tables(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Take in the new files of the line tables ``posts_xml`` and ``users_xml``; a repeat adds only newer files."""
    for layout in (POSTS, USERS):
        stream_dump(spark, line_table(data_dir, layout), layout, f"{folder}/tables", f"{folder}/{layout.name}_progress",
                    source_format="parquet").awaitTermination()


def ingest_dump_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both dumps into typed tables, a quarantine and line counts; returns the posts table."""
    folder = new_run_folder(spark, "ingest-dump-stream")
    ingest_line_tables(spark, data_dir, folder)
    return streamed_rows(spark, f"{folder}/tables", POSTS)
