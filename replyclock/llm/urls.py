"""URL filter: rules for known hosts and paths, and character models for all other addresses.

The longest rule that fits decides. Where none fits, two Markov models over the
characters of an address decide, one of accepted and one of rejected addresses,
both counted over all addresses that the rules decide. A model looks at up to ORDER
characters before each one; how far it trusts the longer contexts depends on how
varied they were (Witten-Bell smoothing). The mean difference of the two log
likelihoods per character is compared with a cut that parts a share of the decided
addresses, kept out of the counts, with the fewest mistakes.

The counts are tables that grow with the addresses. Character groups that many
addresses have are looked up in memory, all others are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replyclock.llm.graph import lookup_join
from replyclock.llm.texts import read_table

#: Host and path that an address begins with, and what becomes of it. A rule holds for subdomains too.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
         ("com", "/de/", "block")]
VERDICTS = ("allow", "block")
#: Characters before the one in question, characters there may be, one of so many addresses that sets the cut.
ORDER, ALPHABET, HELD_OUT = 4, 256, 5
#: A group is frequent if it is at least this part of all groups; there can't be more such groups than this.
FREQUENT = 1 << 16
#: Scores are counted in steps of this size to find the cut, from -LIMIT to LIMIT.
STEP, LIMIT = 0.01, 10


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty for null and for anything without `://`."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), path


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as (rule, verdict); null if none does."""
    fits = None
    for own_host, own_path, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        here = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(own_path)
        value = F.struct(F.lit(own_host + own_path).alias("rule"), F.lit(verdict).alias("verdict"))
        fits = F.when(here, value) if fits is None else fits.when(here, value)
    return fits


def character_groups(url: str | Column) -> Column:
    """Each character of an address, and its end, with the ORDER characters before it."""
    marked = F.concat(F.lit("\x02" * ORDER), url, F.lit("\x03"))
    # Each match takes one character and looks ahead at the group that it begins.
    return F.regexp_extract_all(marked, F.lit(f"(?s)(?=(.{{{ORDER + 1}}}))."), 1)


def preferences(groups: DataFrame) -> DataFrame:
    """(group, preference) from (group, allow, block), how often a group is in addresses of either kind.

    The preference is the difference of the log probabilities that the two models
    give to the group's last character after the others.
    """
    levels = [groups.select("group", *VERDICTS)]
    for size in range(ORDER, 0, -1):
        shorter = F.substring("group", -size, size).alias("group")
        levels.append(levels[-1].groupBy(shorter).agg(*[F.sum(v).alias(v) for v in VERDICTS]))
    known = None
    for size, level in enumerate(reversed(levels)):
        level = level.withColumn("context", F.substring("group", 1, size)).withColumn("shorter", F.substring("group", 2, size))
        contexts = level.groupBy("context").agg(*[
            x for v in VERDICTS for x in (F.sum(v).alias(f"{v}_all"), F.count_if(F.col(v) > 0).alias(f"{v}_kinds"))])
        level = level.join(contexts, "context")
        if known is not None:
            level = level.join(known.withColumnRenamed("group", "shorter"), "shorter")
        chances = []
        for v in VERDICTS:
            less = F.lit(1 / ALPHABET) if known is None else F.col(f"{v}_chance")
            total = F.col(f"{v}_all") + F.col(f"{v}_kinds")
            chances.append(F.when(total > 0, (F.col(v) + F.col(f"{v}_kinds") * less) / total).otherwise(less).alias(f"{v}_chance"))
        known = level.select("group", *chances)
    return known.select("group", (F.ln("allow_chance") - F.ln("block_chance")).alias("preference"))


def url_scores(decided: DataFrame) -> DataFrame:
    """(url, score) for the distinct addresses of `decided` (url, verdict); the verdict is null where no rule fits.

    Above zero an address reads more like those allowed, below like those blocked.
    """
    learned = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) != 0
    groups = decided.select(F.explode(character_groups("url")).alias("group"), F.when(learned, F.col("verdict")).alias("verdict"))
    counts = groups.groupBy("group").agg(F.count(F.lit(1)).alias("uses"), *[F.count_if(F.col("verdict") == v).alias(v) for v in VERDICTS])
    counts = counts.checkpoint()
    found = counts.select("group", "uses").join(preferences(counts), "group").checkpoint()
    total = found.agg(F.sum("uses")).first()[0] or 0
    # At most FREQUENT rows, since their uses add up to no more than all.
    frequent = F.broadcast(found.filter(F.col("uses") >= total / FREQUENT).select("group", "preference"))
    parts = decided.select("url").distinct().select("url", F.explode(character_groups("url")).alias("group"))
    rare = parts.join(frequent, "group", "left_anti").join(found.select("group", "preference"), "group")
    sums = [x.groupBy("url").agg(F.sum("preference").alias("total"), F.count(F.lit(1)).alias("n")) for x in (parts.join(frequent, "group"), rare)]
    return sums[0].unionByName(sums[1]).groupBy("url").agg((F.sum("total") / F.sum("n")).alias("score"))


def best_cut(scored: DataFrame) -> float:
    """The score that parts allowed from blocked addresses with the fewest mistakes, both kinds counting alike; 0 if one is missing."""
    step = F.round(F.greatest(F.least(F.col("score"), F.lit(LIMIT)), F.lit(-LIMIT)) / STEP).cast("int")
    counts = scored.filter("verdict is not null").groupBy(step.alias("step")).agg(*[F.count_if(F.col("verdict") == v).alias(v) for v in VERDICTS])
    rows = sorted(map(tuple, counts.collect()))  # one row per step
    allowed, blocked = (sum(r[i] for r in rows) for i in (1, 2))
    if not allowed or not blocked:
        return 0.0
    best, cut, mistakes = 1.0, (rows[0][0] - 0.5) * STEP, 1.0
    for i, (own, allow, block) in enumerate(rows):
        mistakes += allow / allowed - block / blocked
        if mistakes < best:
            following = rows[i + 1][0] if i + 1 < len(rows) else own + 1
            best, cut = mistakes, (own + following) / 2 * STEP
    return cut


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """All columns of pages and `address`: host, path, rule, verdict and score.

    `rule` is null where the models decide. Null and empty addresses have no score
    and are judged as if it were 0. An input column named `address` is replaced.
    """
    host, path = url_parts("url")
    found = pages.drop("address").withColumn("_parts", F.struct(host.alias("host"), path.alias("path")))
    found = found.withColumn("_fits", rule_for(F.col("_parts.host"), F.col("_parts.path"), RULES if rules is None else rules))
    decided = found.filter("url != ''").select("url", "_fits.verdict")
    scores = url_scores(decided).checkpoint()
    held_out = decided.filter(F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0).groupBy("url", "verdict").count()
    cut = best_cut(held_out.join(scores, "url"))
    judged = F.when(F.coalesce("_score", F.lit(0.0)) >= cut, VERDICTS[0]).otherwise(VERDICTS[1])
    found = lookup_join(found, scores.select("url", F.col("score").alias("_score")), "url", "left")
    address = F.struct("_parts.host", "_parts.path", "_fits.rule", F.coalesce("_fits.verdict", judged).alias("verdict"),
                       F.col("_score").alias("score"))
    return found.select(*[c for c in pages.columns if c != "address"], address.alias("address"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to allow or block the address of every page, and why."""
    found = judge_urls(read_table(spark, sf_dir, "pages").select("page_id", "url"))
    return found.select("page_id", "address.*")
