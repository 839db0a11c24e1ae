"""How long questions wait for a first answer, and how many are waiting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyclock.functions.dates import epoch_seconds
from replyclock.operators.running import with_running_totals
from replyclock.plans.activity import merge_posts, question_waits
from replyclock.session import new_run_folder
from replyclock.sources.tables import read_tables

#: Seconds of the time axis that one task sums up: a day.
DAY = 86_400
#: Waits that a month's summary keeps, evenly spread over their ranks.
SUMMARY_SIZE = 400


def waiting_curve(posts: DataFrame) -> DataFrame:
    """Per hour of waiting in which first answers came: their number, and the share of questions still waiting after it.

    Unanswered questions count as watched until the latest post, and leave the
    questions at risk then (the Kaplan-Meier estimate), so that recent ones don't
    pass for hopeless.
    """
    end = merge_posts(posts, "creation_date").agg(F.max(epoch_seconds("creation_date"))).first()[0]
    answered = F.col("first_wait").isNotNull()
    seen = question_waits(posts).select(F.coalesce("first_wait", F.lit(end) - F.col("question_time")).alias("seconds"), answered.alias("answered"))
    counts = seen.groupBy("seconds").agg(F.count_if("answered").alias("first"), F.count(F.lit(1)).alias("gone"))
    running = with_running_totals(counts.withColumn("own", F.col("gone")), "seconds", DAY, ["gone"])
    total = F.lit(counts.agg(F.sum("gone")).first()[0])
    risk = total - F.col("gone") + F.col("own")
    # Products of shares are sums of logarithms; a share of zero has none and is counted instead.
    steps = running.where("first > 0").select(
        "seconds", "first", F.when(F.col("first") < risk, F.log1p(-F.col("first") / risk)).otherwise(0.0).alias("log_share"),
        (F.col("first") == risk).cast("long").alias("none_left"))
    curve = with_running_totals(steps, "seconds", DAY, ["log_share", "none_left"])
    hours = F.ceil(F.col("seconds") / 3600)
    last = F.max_by(F.when(F.col("none_left") > 0, 0.0).otherwise(F.exp("log_share")), "seconds")
    return curve.groupBy(hours.alias("hours")).agg(F.sum("first").alias("answered_count"), last.alias("waiting_share"))


def open_questions(posts: DataFrame) -> DataFrame:
    """The number of questions without a counted answer, from each second in which it changes."""
    waits = question_waits(posts)
    changes = F.array(F.struct(F.col("question_time").alias("epoch_seconds"), F.lit(1).alias("change")),
                      F.struct((F.col("question_time") + F.col("first_wait")).alias("epoch_seconds"), F.lit(-1).alias("change")))
    changes = waits.select(F.inline(changes)).where("epoch_seconds is not null").groupBy("epoch_seconds").agg(F.sum("change").alias("open_count"))
    return with_running_totals(changes.where("open_count <> 0"), "epoch_seconds", DAY, ["open_count"])


def summarize_months(posts: DataFrame) -> DataFrame:
    """(month, answered_count, waits): of each month's waits at most SUMMARY_SIZE, evenly spread over their ranks."""
    ranks = [(i + 0.5) / SUMMARY_SIZE for i in range(SUMMARY_SIZE)]
    return question_waits(posts).where("first_wait is not null").groupBy("month").agg(
        F.count(F.lit(1)).alias("answered_count"), F.percentile_approx("first_wait", ranks, 20_000).alias("waits"))


def span_medians(summaries: DataFrame) -> DataFrame:
    """Number and median of the waits of every span of months, from the monthly summaries alone.

    A summary misplaces a wait by at most 1/800 of its month's waits, plus the
    1/20000 of the sketch behind it. These errors add up in proportion to the waits,
    so that they stay the same share of a span however many months it joins.
    """
    months = summaries.orderBy("month").toPandas()  # one row of bounded size per calendar month
    values = np.unique(np.concatenate([*map(np.asarray, months["waits"]), np.empty(0)])) if len(months) else np.empty(0)
    shared = summaries.sparkSession.sparkContext.broadcast((months["month"].tolist(), months["answered_count"].tolist(),
                                                            [np.searchsorted(values, w) for w in months["waits"]], values))

    def medians(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, counts, places, axis = shared.value
        for batch in batches:
            for first in batch["id"]:
                weights, total, rows = np.zeros(len(axis)), 0, []
                for last in range(first, len(names)):
                    np.add.at(weights, places[last], counts[last] / len(places[last]))
                    total += counts[last]
                    middle = np.searchsorted(np.cumsum(weights), total / 2)
                    rows.append((names[first], names[last], total, float(axis[min(middle, len(axis) - 1)])))
                yield pd.DataFrame(rows, columns=["first_month", "last_month", "answered_count", "median_wait"])

    spark = summaries.sparkSession
    return spark.range(0, len(months), 1, max(1, min(len(months), 64))).mapInPandas(
        medians, "first_month string, last_month string, answered_count long, median_wait double")


def question_waiting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """What share of questions still waits for a first answer after any number of hours."""
    (posts,) = read_tables(spark, data_dir, "posts")
    return waiting_curve(posts)


def open_questions_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many questions were open at any moment."""
    (posts,) = read_tables(spark, data_dir, "posts")
    return open_questions(posts)


def waits_by_month_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """The median wait over every span of months, from stored monthly summaries."""
    (posts,) = read_tables(spark, data_dir, "posts")
    path = f"{new_run_folder(spark, 'waits-by-month-span')}/months.parquet"
    summarize_months(posts).write.parquet(path)
    return span_medians(spark.read.parquet(path))
