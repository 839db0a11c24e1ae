"""How likely a new question is to be answered within a day, learned from older questions."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyclock.functions.dates import epoch_seconds
from replyclock.operators.selection import QUESTION
from replyclock.plans.activity import merge_posts, question_waits
from replyclock.sources.tables import read_tables

DAY = 86_400
#: Days before the latest post from which questions are new ones.
NEW_DAYS = 365
#: Columns for the marks of a question, and how strongly their weights may be held back.
MARKS, RESTRAINTS = 1 << 10, (0.02, 0.2, 2.0, 20.0)
#: Share of the older questions, the latest of them, that decides between these.
TRIAL_SHARE = 0.25


def described(posts: DataFrame) -> DataFrame:
    """(question_id, marks, sizes): what is known of a question when it is posted.

    Marks are its tags and its weekday and hour in UTC; sizes are those of its title
    and text and the number of its tags.
    """
    questions = merge_posts(posts, "body").where(F.col("post_type_id") == QUESTION)
    at = epoch_seconds("creation_date")
    tags = F.array_distinct(F.regexp_extract_all(F.coalesce("tags", F.lit("")), F.lit("<([^<>]+)>"), 1))
    times = F.array(F.concat(F.lit("day "), F.pmod(F.floor(at / DAY), F.lit(7))), F.concat(F.lit("hour "), F.pmod(F.floor(at / 3600), F.lit(24))))
    sizes = [F.log1p(F.length(F.coalesce(c, F.lit("")))).alias(f"{c}_size") for c in ("title", "body")]
    return questions.where(at.isNotNull()).select(
        F.col("post_id").alias("question_id"), F.concat(F.transform(tags, lambda t: F.concat(F.lit("tag "), t)), times).alias("marks"),
        *sizes, F.size(tags).cast("double").alias("tags_size"))


def fit(known: DataFrame) -> PipelineModel:
    """A logistic regression from `described` columns to `label`.

    How far weights may depart from zero is what would have served best for the
    latest of the known questions, learned from those before them.
    """
    prepared = Pipeline(stages=[
        HashingTF(inputCol="marks", outputCol="marked", numFeatures=MARKS, binary=True),
        VectorAssembler(inputCols=["marked", "title_size", "body_size", "tags_size"], outputCol="features"),
    ]).fit(known)
    rows = prepared.transform(known).select("question_time", "features", "label").checkpoint()
    split = rows.agg(F.percentile_approx("question_time", 1 - TRIAL_SHARE)).first()[0]
    earlier, later = rows.where(F.col("question_time") < split), rows.where(F.col("question_time") >= split)
    best = RESTRAINTS[-1]
    if earlier.agg(F.count_distinct("label")).first()[0] == 2:
        loss = MulticlassClassificationEvaluator(metricName="logLoss")
        best = min(RESTRAINTS, key=lambda r: loss.evaluate(LogisticRegression(regParam=r).fit(earlier).transform(later)))
    return PipelineModel([prepared, LogisticRegression(regParam=best).fit(rows)])


def quick_chances(posts: DataFrame) -> DataFrame:
    """(question_id, chance, was_quick) for the questions of the last NEW_DAYS days that are at least a day old.

    Only questions that were a day old before these began are learned from. If all
    of them had the same outcome, its share is the chance; without any it is 0.5.
    """
    end = merge_posts(posts, "creation_date").agg(F.max(epoch_seconds("creation_date"))).first()[0] or 0
    cut = end - NEW_DAYS * DAY
    quick = F.coalesce(F.col("first_wait") <= DAY, F.lit(False))
    questions = question_waits(posts).select("question_id", "question_time", quick.alias("was_quick")).join(described(posts), "question_id")
    questions = questions.checkpoint()
    known = questions.where(F.col("question_time") < cut - DAY).withColumn("label", F.col("was_quick").cast("double"))
    new = questions.where((F.col("question_time") >= cut) & (F.col("question_time") <= end - DAY))
    share = known.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        return new.select("question_id", F.lit(0.5 if share is None else share).alias("chance"), "was_quick")
    return fit(known).transform(new).select("question_id", vector_to_array("probability")[1].alias("chance"), "was_quick")


def quick_answer_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of each recent question to be answered within a day."""
    (posts,) = read_tables(spark, data_dir, "posts")
    return quick_chances(posts)
