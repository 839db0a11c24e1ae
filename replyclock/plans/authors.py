"""Who answers: steady speed, standing in the community, sittings, loyalty, and rankings of past years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replyclock.functions.dates import epoch_millis, epoch_seconds, is_valid_date
from replyclock.operators.ordering import with_position
from replyclock.operators.pairing import join_accepted_answers, with_latency
from replyclock.operators.selection import ANSWER, QUESTION, keep_min_latency
from replyclock.plans.activity import accepted_pairs, merge_posts
from replyclock.rules import HIVE
from replyclock.sources.tables import read_tables

#: Seconds without an answer that end a sitting, and seconds of an author's time that one task looks at.
PAUSE, STRETCH = 1800, 30 * 86_400
#: Share of a score that is passed on by votes, and the relative change at which scores count as settled.
PASSED_ON, SETTLED = 0.85, 1e-5


def steady_speeds(posts: DataFrame) -> DataFrame:
    """Typical answer times, drawn towards that of all authors the fewer answers an author has.

    Times are compared by their logarithm. The variance within authors and that
    between them tell how far an author's own mean can be trusted.
    """
    authors = accepted_pairs(posts).groupBy("owner_user_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.ln("latency")).alias("mean"), F.var_pop(F.ln("latency")).alias("variance")).checkpoint()
    n, squares, k, mean, within = authors.agg(
        F.sum("n"), F.sum(F.col("n") * F.col("n").cast("double")), F.count(F.lit(1)), F.sum(F.col("n") * F.col("mean")) / F.sum("n"),
        F.sum(F.col("n") * F.col("variance"))).first()
    share = F.lit(0.0)
    if k > 1 and n > k:
        within /= n - k
        apart = authors.agg(F.sum(F.col("n") * (F.col("mean") - mean) ** 2)).first()[0]
        between = (apart - (k - 1) * within) / (n - squares / n)
        if between > 0:
            share = F.col("n") * between / (F.col("n") * between + within)
    steady = F.exp(F.lit(mean) + (F.col("mean") - F.lit(mean)) * share)
    return authors.select("owner_user_id", F.col("n").alias("answer_count"), F.exp("mean").alias("own_time"),
                          steady.alias("steady_time")).orderBy("steady_time", "owner_user_id")


def helper_scores(posts: DataFrame, steps_per_job: int = 4) -> DataFrame:
    """Votes and score of everyone who accepts or gives answers; an accepted answer is a vote that carries the asker's score.

    The scores of people who vote for nobody go to all alike. That only scales
    them, so they are left out of the steps and the scores divided by their sum.
    """
    votes = accepted_pairs(posts, F.col("owner_user_id").alias("asker")).where("asker <> owner_user_id")
    votes = votes.groupBy("asker", F.col("owner_user_id").alias("helper")).agg(F.count(F.lit(1)).alias("votes")).checkpoint()
    given = votes.groupBy("asker").agg(F.sum("votes").alias("given"))
    links = votes.join(given, "asker").select("asker", "helper", (F.lit(PASSED_ON) * F.col("votes") / F.col("given")).alias("share")).checkpoint()
    users = votes.select(F.explode(F.array(F.struct(F.col("asker").alias("user_id"), F.lit(0).alias("votes")),
                                           F.struct(F.col("helper").alias("user_id"), "votes"))).alias("u"))
    users = users.groupBy("u.user_id").agg(F.sum("u.votes").cast("long").alias("votes_received")).checkpoint()
    scores = users.select("user_id", F.lit(1.0).alias("score"))
    while True:
        for _ in range(steps_per_job):
            passed = links.join(scores, F.col("asker") == F.col("user_id")).groupBy(F.col("helper").alias("user_id")).agg(
                F.sum(F.col("share") * F.col("score")).alias("passed"))
            scores = scores.withColumnRenamed("score", "before").join(passed, "user_id", "left").select(
                "user_id", (1.0 + F.coalesce("passed", F.lit(0.0))).alias("score"), "before")
            settled, scores = scores, scores.select("user_id", "score")
        settled = settled.checkpoint()
        total, change = settled.agg(F.sum("score"), F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()
        scores = settled.select("user_id", "score")
        if (change or 0.0) < SETTLED:
            return users.join(scores, "user_id").select("user_id", "votes_received", (F.col("score") / F.lit(total)).alias("score"))


def answer_sessions(posts: DataFrame) -> DataFrame:
    """Answers of an author with less than PAUSE seconds between each and the next, as one row per sitting.

    An author's answers are looked at in stretches of time, so that none has to fit
    into one task. What a stretch has to know of those before it is when the last
    answer came and when the sitting began that may go on.
    """
    answers = merge_posts(posts, "owner_user_id").where((F.col("post_type_id") == ANSWER) & F.col("owner_user_id").isNotNull())
    answers = answers.select("owner_user_id", epoch_seconds("creation_date").alias("at")).where("at is not null").groupBy("owner_user_id", "at").agg(
        F.count(F.lit(1)).alias("n")).withColumn("stretch", F.floor(F.col("at") / STRETCH))
    own = Window.partitionBy("owner_user_id", "stretch").orderBy("at")
    begun = F.when(F.col("at") - F.lag("at").over(own) >= PAUSE, F.col("at"))  # null for the first answer of a stretch
    answers = answers.withColumn("begun", begun)
    stretches = answers.groupBy("owner_user_id", "stretch").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("begun").alias("begun"))
    order = Window.partitionBy("owner_user_id").orderBy("stretch")
    fresh = F.coalesce(F.col("first") - F.lag("last").over(order) >= PAUSE, F.lit(True))
    stretches = stretches.withColumn("opening", F.when(fresh, F.col("first")))
    latest = F.last(F.coalesce("begun", "opening"), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    stretches = stretches.select("owner_user_id", "stretch", F.coalesce("opening", latest).alias("opening"))
    start = F.coalesce(F.max("begun").over(own), "opening")
    return answers.join(stretches, ["owner_user_id", "stretch"]).withColumn("start", start).groupBy("owner_user_id", "start").agg(
        F.max("at").alias("last_seconds"), F.sum("n").alias("answer_count")).select(
        "owner_user_id", F.col("start").alias("first_seconds"), "last_seconds", "answer_count")


def retention(posts: DataFrame) -> DataFrame:
    """Of the people who first posted in a month, how many posted in each month from then on."""
    kept = merge_posts(posts, "owner_user_id").where(F.col("post_type_id").isin(QUESTION, ANSWER) & F.col("owner_user_id").isNotNull())
    month = F.substring("creation_date", 1, 4).cast("int") * 12 + F.substring("creation_date", 6, 2).cast("int") - 1
    kept = kept.where(epoch_seconds("creation_date").isNotNull()).select("owner_user_id", month.alias("month"))
    # A person's months are few, however many posts there are.
    people = kept.groupBy("owner_user_id").agg(F.collect_set("month").alias("months")).withColumn("first", F.array_min("months"))
    active = people.select("first", F.explode("months").alias("month")).groupBy("first", "month").agg(F.count(F.lit(1)).alias("active_count"))
    size = F.max(F.when(F.col("month") == F.col("first"), F.col("active_count"))).over(Window.partitionBy("first"))
    name = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return active.select(name.alias("cohort"), (F.col("month") - F.col("first")).alias("months_later"), "active_count", size.alias("cohort_size"))


def _year(date: str) -> Column:
    """The year of a valid date, else null."""
    return F.when(is_valid_date(date), F.substring(date, 1, 4).cast("int"))


def versions_by_year(posts: DataFrame, low: int, high: int) -> DataFrame:
    """(post_id, version, since, until): the version as which a post stands at the end of each year from `low` to `high`.

    That is the latest one dated in or before the year, or else the oldest.
    """
    active = F.coalesce(epoch_millis("last_activity_date"), F.lit(-(1 << 60)))
    version = [F.col(c) for c in ("post_type_id", "accepted_answer_id", "parent_id", "creation_date", "owner_user_id")]
    # Of a year's versions, its last one holds at its end. Invalid dates come before all years.
    held = posts.groupBy("post_id", F.coalesce(_year("last_activity_date"), F.lit(low - 1)).alias("since")).agg(
        F.max(F.struct(active.alias("order"), *version)).alias("version"), F.max(F.struct((-active).alias("order"), *version)).alias("oldest"))
    by_post = Window.partitionBy("post_id").orderBy("since")
    held = held.withColumn("until", F.coalesce(F.lead("since").over(by_post), F.lit(high + 1)) - 1)
    before = F.when(F.lag("since").over(by_post).isNull(), F.struct(F.col("oldest").alias("version"), F.lit(low).alias("since"),
                                                                    (F.col("since") - 1).alias("until")))
    own = F.struct("version", F.greatest("since", F.lit(low)).alias("since"), "until")
    held = held.select("post_id", F.array_compact(F.array(own, before)).alias("held"))
    return held.select("post_id", F.inline("held")).where("since <= until")


def yearly_rankings(posts: DataFrame) -> DataFrame:
    """The ranking of answer authors at the end of each year, by the version of each post that held then.

    Each pair of versions counts from the first year in which both hold and both
    posts exist to the last one in which both hold. It enters its author's totals
    once when it comes and once when it goes, however many years lie between.
    """
    years = [r[0] for r in posts.select(_year("creation_date").alias("year")).where("year is not null").distinct().collect()]  # calendar years
    low, high = min(years, default=0), max(years, default=0)
    held = versions_by_year(posts, low, high).select(
        "post_id", "version.*", F.greatest("since", _year("version.creation_date")).alias("since"), "until",
        epoch_seconds("version.creation_date").alias("time")).where("time is not null")
    questions = held.where((F.col("post_type_id") == QUESTION) & F.col("accepted_answer_id").isNotNull()).select(
        "accepted_answer_id", F.col("time").alias("question_time"), F.col("since").alias("asked"), F.col("until").alias("asked_until"))
    answers = held.where((F.col("post_type_id") == ANSWER) & F.col("owner_user_id").isNotNull()).select(
        F.col("post_id").alias("answer_id"), "owner_user_id", F.col("time").alias("answer_time"), "since", "until")
    pairs = keep_min_latency(with_latency(join_accepted_answers(questions, answers)), HIVE).select(
        "owner_user_id", "latency", F.greatest("asked", "since").alias("since"), F.least("asked_until", "until").alias("until"))
    comes, goes = (F.struct(year.alias("year"), F.lit(sign).cast("long").alias("n"), (sign * F.col("latency")).alias("seconds"))
                   for year, sign in ((F.col("since"), 1), (F.col("until") + 1, -1)))
    changes = pairs.where("since <= until").select("owner_user_id", F.inline(F.array(comes, goes))).groupBy("owner_user_id", "year").agg(
        F.sum("n").alias("n"), F.sum("seconds").alias("seconds"))
    by_author = Window.partitionBy("owner_user_id").orderBy("year")  # never more rows than years
    totals = changes.select("owner_user_id", F.sum("n").over(by_author).alias("answer_count"), F.sum("seconds").over(by_author).alias("seconds"),
                            "year", (F.coalesce(F.lead("year").over(by_author), F.lit(high + 1)) - 1).alias("last")).where("answer_count > 0")
    ranked = totals.withColumn("year", F.explode(F.sequence("year", "last"))).where(F.col("year").isin(years)).select(
        "year", "owner_user_id", "answer_count", (F.col("seconds") / F.col("answer_count")).alias("answer_speed"))
    ranked = with_position(ranked, [F.col("year"), F.col("answer_speed"), F.col("owner_user_id")])
    firsts = ranked.groupBy("year").agg(F.min("position").alias("first"))
    return ranked.join(firsts, "year").select("year", (F.col("position") - F.col("first") + 1).cast("int").alias("place"),
                                              "owner_user_id", "answer_count", "answer_speed")


def steady_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer authors by typical answer time, those with few answers drawn towards the overall level."""
    (posts,) = read_tables(spark, data_dir, "posts")
    return steady_speeds(posts)


def central_helpers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the community leans on each person."""
    (posts,) = read_tables(spark, data_dir, "posts")
    return helper_scores(posts)


def answering_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sittings in which each author wrote their answers."""
    (posts,) = read_tables(spark, data_dir, "posts")
    return answer_sessions(posts)


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the people who began to post in a month still post later."""
    (posts,) = read_tables(spark, data_dir, "posts")
    return retention(posts)


def rankings_of_past_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking of answer authors as it stood at the end of every year."""
    (posts,) = read_tables(spark, data_dir, "posts")
    return yearly_rankings(posts)
