"""The ranking of answer authors, kept up to date while dump files arrive.

One streaming query reads both dumps. Its state holds the current version of every
post, cut to what a ranking needs, and the users' names, both keyed by id, so that a
late answer, a newer version or a withdrawn acceptance replaces what was there.
After every batch the ranking is computed from this state and stored; files are read
once. A large site's state belongs on disk: set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from replyclock.functions.dates import epoch_millis
from replyclock.operators.ordering import sort_by_mean
from replyclock.plans.ranking import rank_answerers
from replyclock.rules import HIVE
from replyclock.schemas import POSTS, USERS
from replyclock.session import new_run_folder
from replyclock.sources.xml_dump import ingest_posts, ingest_users
from replyclock.streaming.batch_tables import BatchTables
from replyclock.streaming.dump_stream import line_table, new_lines, started

#: Columns of a post by which versions of the same age are compared, in table order, up to the last one a ranking reads.
VERSION = ("post_type_id", "accepted_answer_id", "parent_id", "creation_date", "owner_user_id")


def current_state(posts_lines: DataFrame, users_lines: DataFrame) -> DataFrame:
    """(dump, id, name, version): one row for each post and for each name of a user."""
    posts = ingest_posts(posts_lines, ("post_id", *VERSION, "last_activity_date")).where("post_id is not null").select(
        F.lit(POSTS.name).alias("dump"), F.col("post_id").alias("id"), F.lit(None).cast("string").alias("name"),
        F.struct(epoch_millis("last_activity_date").alias("active"), *VERSION).alias("version"))
    users = ingest_users(users_lines, ("user_id", "display_name")).where("user_id is not null").select(
        F.lit(USERS.name).alias("dump"), F.col("user_id").alias("id"), F.col("display_name").alias("name"),
        F.lit(None).cast(posts.schema["version"].dataType).alias("version"))
    return posts.unionByName(users).groupBy("dump", "id", "name").agg(F.max("version").alias("version"))


def stream_ranking(spark: SparkSession, posts_dump: str, users_dump: str, output: str, checkpoint_location: str,
                   max_files_per_trigger: int = 64, processing_time: str | None = None, source_format: str = "text") -> StreamingQuery:
    """Start keeping the ranking under ``output`` up to date with both dump folders; read it with :func:`stored_ranking`."""
    tables = BatchTables(spark, output)

    def store(state: DataFrame, number: int) -> None:
        state = state.persist(StorageLevel.DISK_ONLY)
        posts = state.where(F.col("dump") == POSTS.name).select(F.col("id").alias("post_id"), "version.*")
        users = state.where(F.col("dump") == USERS.name).select(F.col("id").alias("user_id"), F.col("name").alias("display_name"))
        tables.add("ranking", number, {"ranking": rank_answerers(posts, users, HIVE, ordered=False)})
        state.unpersist()

    lines = [new_lines(spark, path, source_format, max_files_per_trigger) for path in (posts_dump, users_dump)]
    return started(current_state(*lines).writeStream.outputMode("complete").foreachBatch(store), checkpoint_location, processing_time)


def stored_ranking(spark: SparkSession, output: str) -> DataFrame:
    """The ranking after the last batch, in rank order."""
    return sort_by_mean(BatchTables(spark, output).read("ranking", latest=True))


def ranking_kept_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both dumps' tables of lines into a stored ranking; returns it as it stands once all lines are in."""
    folder = new_run_folder(spark, "ranking-kept-current")
    stream_ranking(spark, line_table(data_dir, POSTS), line_table(data_dir, USERS), f"{folder}/tables", f"{folder}/progress",
                   source_format="parquet").awaitTermination()
    return stored_ranking(spark, f"{folder}/tables")
