"""The answer-speed ranking and its intermediate relations.

The plan, for any :class:`~replyclock.rules.RankingRules`:

1. questions and owned answers are cut out of ``posts`` (pushed-down filters,
   pruned columns);
2. each question is joined to its accepted answer and the latency taken;
3. pairs under the minimum are dropped;
4. latencies are totalled per author with map-side combining, so a hot
   author never reaches one task as a group;
5. the per-author means — one small row per author — are joined to the
   users rows and sorted.

Attaching users after aggregating gives the same means as joining every pair
to its users rows first (each users row repeats all of an author's pairs, so
the mean is unchanged) while shuffling one row per author instead of one per
pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replyclock.functions.dates import epoch_millis, is_blank, parse_instant
from replyclock.operators.aggregation import TOTAL_TYPE, latency_totals, mean_from_totals
from replyclock.operators.ordering import sort_by_mean
from replyclock.operators.pairing import join_accepted_answers, join_users, with_latency
from replyclock.operators.selection import (
    ANSWER,
    QUESTION,
    keep_min_latency,
    select_answers,
    select_questions,
    select_users,
)
from replyclock.rules import HIVE, MAPREDUCE, RDD, RankingRules


def kept_pairs(posts: DataFrame, rules: RankingRules) -> DataFrame:
    """Accepted pairs that pass the rules: ``(owner_user_id, latency)``.

    ``latency`` is in the unit of ``rules.precision`` and at least the
    minimum; repeated posts rows multiply.
    """
    pairs = join_accepted_answers(select_questions(posts, rules), select_answers(posts, rules))
    pairs = with_latency(pairs).select("owner_user_id", "latency")
    return keep_min_latency(pairs, rules)


def author_totals(posts: DataFrame, rules: RankingRules) -> DataFrame:
    """``(owner_user_id, answer_count, total_latency, answer_speed)`` per author.

    Every author with a kept pair appears, including 0, -1 and ids absent
    from users; ``answer_speed`` is the mean in seconds.
    """
    totals = latency_totals(kept_pairs(posts, rules))
    return totals.withColumn(
        "answer_speed", mean_from_totals("total_latency", "answer_count", rules.units_per_second)
    )


def rank_answerers(posts: DataFrame, users: DataFrame, rules: RankingRules = HIVE,
                   ordered: bool = True) -> DataFrame:
    """The ranking ``(user_id, display_name, answer_speed)`` under ``rules``."""
    means = author_totals(posts, rules).select("owner_user_id", "answer_speed")
    people = select_users(users, rules)
    joined = join_users(means, people).select("user_id", "display_name", "answer_speed")
    if rules.collapse_duplicate_users:
        # Every row of one (user_id, display_name) has the same speed, so a
        # plain distinct gives one row per pair. The join output is already
        # clustered by user_id, so this needs no further shuffle.
        joined = joined.distinct()
    return sort_by_mean(joined) if ordered else joined


def _rule_time(at: F.Column, blank: F.Column, rules: RankingRules) -> F.Column:
    """A date under ``rules`` from its parsed instant and blank flag."""
    valid = F.unix_seconds(at) if rules.precision == "seconds" else F.unix_millis(at)
    zero, null = F.lit(0).cast("long"), F.lit(None).cast("long")
    missing = zero if rules.on_missing_date == "zero" else null
    malformed = zero if rules.on_malformed_date == "zero" else null
    return F.when(at.isNotNull(), valid).when(blank, missing).otherwise(malformed)


def author_totals_by_rules(posts: DataFrame, rule_sets: dict[str, RankingRules]) -> DataFrame:
    """Per author, the kept-pair count and total latency under several rule sets at once.

    One join of every question with an accepted answer to every owned
    answer — the widest pairing any rule set uses — and one aggregation
    with a ``<name>_count`` / ``<name>_total`` column pair per rule set. Each
    date is parsed once. Compared with one ranking per rule set, this reads
    posts twice instead of twice per rule set and shuffles the pairs once.
    """
    require_type = all(r.require_question_type for r in rule_sets.values())
    q_cond = F.col("accepted_answer_id").isNotNull()
    if require_type:
        q_cond = q_cond & (F.col("post_type_id") == QUESTION)
    questions = posts.where(q_cond).select(
        "accepted_answer_id",
        F.col("post_type_id").alias("q_type"),
        parse_instant("creation_date").alias("q_at"),
        is_blank("creation_date").alias("q_blank"),
    )
    answers = posts.where(
        (F.col("post_type_id") == ANSWER) & F.col("owner_user_id").isNotNull()
    ).select(
        F.col("post_id").alias("answer_id"),
        "owner_user_id",
        parse_instant("creation_date").alias("a_at"),
        is_blank("creation_date").alias("a_blank"),
    )
    pairs = join_accepted_answers(questions, answers)
    kept = []
    for name, rules in rule_sets.items():
        latency = _rule_time(F.col("a_at"), F.col("a_blank"), rules) - _rule_time(
            F.col("q_at"), F.col("q_blank"), rules
        )
        ok = latency >= F.lit(rules.min_latency).cast("long")
        if rules.require_question_type and not require_type:
            ok = ok & (F.col("q_type") == QUESTION)
        kept.append(F.when(ok, latency).alias(name))
    per_pair = pairs.select("owner_user_id", *kept)
    aggs = []
    for name in rule_sets:
        aggs.append(F.count(F.col(name)).alias(f"{name}_count"))
        aggs.append(F.sum(F.col(name).cast(TOTAL_TYPE)).alias(f"{name}_total"))
    return per_pair.groupBy("owner_user_id").agg(*aggs)


def speeds_by_rules(posts: DataFrame, users: DataFrame, rule_sets: dict[str, RankingRules]) -> DataFrame:
    """One row per distinct ``(user_id, display_name)`` with its speed under each rule set.

    A speed is null where the author has no kept pair under that rule set or
    the rule set leaves the user out (user 0 under the RDD rules).
    """
    totals = author_totals_by_rules(posts, rule_sets)
    people = users.where(F.col("user_id").isNotNull()).select("user_id", "display_name")
    joined = join_users(totals, people)
    speeds = []
    for name, rules in rule_sets.items():
        mean = F.when(
            F.col(f"{name}_count") > 0,
            mean_from_totals(f"{name}_total", f"{name}_count", rules.units_per_second),
        )
        if rules.drop_user_zero:
            mean = F.when(F.col("user_id") != 0, mean)
        speeds.append(mean.alias(name))
    out = joined.select("user_id", "display_name", *speeds)
    present = None
    for name in rule_sets:
        cond = F.col(name).isNotNull()
        present = cond if present is None else present | cond
    # Rows of one (user_id, display_name) carry the same speeds.
    return out.where(present).distinct()


def latency_profile(posts: DataFrame, rules: RankingRules = MAPREDUCE,
                    accuracy: int = 10_000) -> DataFrame:
    """Per author, the spread of kept latencies behind a mean, in seconds.

    ``(owner_user_id, answer_count, fastest_seconds, median_seconds,
    p90_seconds, slowest_seconds, answer_speed, epoch_zero_pairs)``. The
    median and 90th percentile come from ``percentile_approx`` (a bounded
    sketch per task, so a hot author's values are never gathered in one
    place; rank error at most count / ``accuracy``); the other columns are
    exact. ``epoch_zero_pairs`` counts kept pairs in which a missing or
    malformed date was read as epoch 0 — the pairs that turn a mean of
    minutes into one of decades under rules that read bad dates as 0.
    """
    require_type = rules.require_question_type
    q_cond = F.col("accepted_answer_id").isNotNull()
    if require_type:
        q_cond = q_cond & (F.col("post_type_id") == QUESTION)
    questions = posts.where(q_cond).select(
        "accepted_answer_id",
        parse_instant("creation_date").alias("q_at"),
        is_blank("creation_date").alias("q_blank"),
    )
    answers = posts.where(
        (F.col("post_type_id") == ANSWER) & F.col("owner_user_id").isNotNull()
    ).select(
        F.col("post_id").alias("answer_id"),
        "owner_user_id",
        parse_instant("creation_date").alias("a_at"),
        is_blank("creation_date").alias("a_blank"),
    )
    pairs = join_accepted_answers(questions, answers).select(
        "owner_user_id",
        (
            _rule_time(F.col("a_at"), F.col("a_blank"), rules)
            - _rule_time(F.col("q_at"), F.col("q_blank"), rules)
        ).alias("latency"),
        (F.col("q_at").isNull() | F.col("a_at").isNull()).alias("zero_date"),
    )
    kept = keep_min_latency(pairs, rules)
    units = float(rules.units_per_second)
    quantiles = F.percentile_approx("latency", F.array(F.lit(0.5), F.lit(0.9)), F.lit(accuracy))
    per_author = kept.groupBy("owner_user_id").agg(
        F.count(F.lit(1)).alias("answer_count"),
        F.min("latency").alias("_min"),
        quantiles.alias("_q"),
        F.max("latency").alias("_max"),
        F.sum(F.col("latency").cast(TOTAL_TYPE)).alias("_total"),
        F.count(F.when(F.col("zero_date"), 1)).alias("epoch_zero_pairs"),
    )
    return per_author.select(
        "owner_user_id",
        "answer_count",
        (F.col("_min") / units).alias("fastest_seconds"),
        (F.col("_q")[0] / units).alias("median_seconds"),
        (F.col("_q")[1] / units).alias("p90_seconds"),
        (F.col("_max") / units).alias("slowest_seconds"),
        mean_from_totals("_total", "answer_count", rules.units_per_second).alias("answer_speed"),
        "epoch_zero_pairs",
    )


def user_latency_sums(posts: DataFrame, rules: RankingRules = RDD) -> DataFrame:
    """Per author: kept answers, total latency in ms and mean seconds (RDD rules)."""
    if rules.precision != "millis":
        raise ValueError("user_latency_sums reports milliseconds; use millisecond rules")
    totals = author_totals(posts, rules)
    return totals.select(
        "owner_user_id",
        "answer_count",
        F.col("total_latency").cast("long").alias("total_latency_ms"),
        "answer_speed",
    )


def answer_time(posts: DataFrame, users: DataFrame, rules: RankingRules = HIVE, salt_buckets: int = 16) -> DataFrame:
    """Every kept pair with each users row of its author: ``(user_id, display_name, speed)``.

    This is the relation that the ranking averages, before averaging. It has
    one row per pair and users row, so it cannot be combined first. Every
    author's pairs are spread over ``salt_buckets`` join keys by a hash of
    the pair, and the narrow users rows are repeated once per bucket, so no
    task receives a hot author's whole group.
    """
    questions = select_questions(posts, rules)
    answers = select_answers(posts, rules)
    pairs = with_latency(join_accepted_answers(questions, answers))
    pairs = keep_min_latency(pairs, rules).select("owner_user_id", "answer_id", "question_time", "latency")
    bucket = F.pmod(F.xxhash64("answer_id", "question_time", "latency"), F.lit(salt_buckets)).cast("int")
    people = select_users(users, rules).withColumn(
        "person_bucket", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
    )
    joined = pairs.withColumn("pair_bucket", bucket).join(
        people,
        (F.col("owner_user_id") == F.col("user_id")) & (F.col("pair_bucket") == F.col("person_bucket")),
    )
    return joined.select("user_id", "display_name", F.col("latency").alias("speed"))


def accepted_answer_pairs(posts: DataFrame) -> DataFrame:
    """Every question row paired with its accepted answer row, before any filter.

    ``latency_ms`` is null unless both creation dates are valid.
    """
    questions = posts.where(
        (F.col("post_type_id") == QUESTION) & F.col("accepted_answer_id").isNotNull()
    ).select(
        F.col("post_id").alias("question_id"),
        "accepted_answer_id",
        F.col("creation_date").alias("question_date"),
    )
    answers = posts.where(F.col("post_type_id") == ANSWER).select(
        F.col("post_id").alias("answer_id"),
        "owner_user_id",
        F.col("creation_date").alias("answer_date"),
    )
    pairs = join_accepted_answers(questions, answers)
    return pairs.select(
        "question_id",
        "answer_id",
        "owner_user_id",
        "question_date",
        "answer_date",
        (epoch_millis("answer_date") - epoch_millis("question_date")).alias("latency_ms"),
    )
