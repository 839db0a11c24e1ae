"""Mixing a corpus to target weights by iterative proportional fitting, with DataFrame functions only.

Tokens are summed per cell (source, language, topic). The cells' weights are then
raked: scaled to meet the source targets, then the language targets, then the
topic targets, and again until all three hold. A document's chance to be sampled
follows from its cell's weight; where a cell would need more tokens than it has,
all its documents stay and carry the rest as a weight above one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replyclock.llm.graph import lookup_join
from replyclock.llm.texts import read_table

#: Topics by text that marks them, tried in this order on the lower-cased text; a text without any is `general`.
TOPIC_MARKS = {"licensing": ["licensed under", "license"], "contact": ["@"], "tables": [" | "]}
#: Without stated targets, a value's target is its token count to this power: below 1, small values gain.
TEMPERATURE = {"source": 0.5, "lang": 0.7, "topic": 0.9}
CHARACTERS_PER_TOKEN = 4
#: Cells joined by broadcast up to this number, by a salted shuffle beyond.
MAX_BROADCAST_CELLS = 50_000


def topic_of(text: Column, marks: dict[str, list[str]] = TOPIC_MARKS) -> Column:
    topic, text = F.lit("general"), F.lower(F.coalesce(text, F.lit("")))
    for name, signs in reversed(marks.items()):
        found = F.lit(False)
        for sign in signs:
            found |= text.contains(sign)
        topic = F.when(found, name).otherwise(topic)
    return topic


def with_cells(documents: DataFrame, marks: dict[str, list[str]] = TOPIC_MARKS) -> DataFrame:
    """Documents with `cell` (source, lang, topic) and `tokens`, an estimate of at least one."""
    tokens = F.greatest(F.ceil(F.length("text") / CHARACTERS_PER_TOKEN), F.lit(1))
    cell = F.struct(F.col("source").alias("source"), F.col("lang").alias("lang"), topic_of(F.col("text"), marks).alias("topic"))
    return documents.withColumns({"cell": cell, "tokens": F.coalesce(tokens, F.lit(1)).cast("long")})


def rake(cells: DataFrame, targets: dict[str, dict[str, float]] | None = None, tolerance: float = 1e-3,
         max_cycles: int = 25) -> DataFrame:
    """(cell, tokens, weight): weights with the total of tokens whose sums meet every target.

    cells has one row per cell, with its tokens. targets may give shares by value
    for `source`, `lang` or `topic`; a value left out gets none, and others follow
    TEMPERATURE. Null is a value like any other, which only the latter can weigh.
    Targets that contradict each other leave the last cycle's weights.
    """
    total = cells.agg(F.sum("tokens")).first()[0]
    raked = cells.select("cell", "tokens", F.col("tokens").cast("double").alias("weight"))
    if not total:
        return raked
    for name in TEMPERATURE:
        relative = _relative_target(name, targets)
        values = cells.groupBy(F.col(f"cell.{name}").alias("value")).agg(F.sum("tokens").alias("held"))
        whole = values.agg(F.sum(relative)).first()[0]
        share = relative * (total / whole) if whole else F.lit(0.0)
        within = Window.partitionBy("value")
        raked = raked.withColumn("value", F.col(f"cell.{name}")).withColumn("held", F.sum("tokens").over(within))
        raked = raked.withColumn(f"to_{name}", share).drop("value", "held")
    for _ in range(max_cycles):
        for name in TEMPERATURE:
            held = F.sum("weight").over(Window.partitionBy(f"cell.{name}"))
            raked = raked.withColumn(f"by_{name}", F.when(held > 0, F.col(f"to_{name}") / held).otherwise(0.0))
            raked = raked.withColumn("weight", F.col("weight") * F.col(f"by_{name}"))
        raked = raked.checkpoint()
        change = F.greatest(*[F.abs(F.col(f"by_{name}") - 1) for name in TEMPERATURE])
        worst = raked.filter("weight > 0").agg(F.max(change)).first()[0]
        if worst is None or worst < tolerance:
            break
    return raked.select("cell", "tokens", "weight")


def _relative_target(name: str, targets: dict[str, dict[str, float]] | None) -> Column:
    """A value's target before scaling, from its columns `value` and `held` (tokens)."""
    if targets and name in targets:
        pairs = [F.lit(x) for value, share in targets[name].items() for x in (value, float(share))]
        return F.coalesce(F.try_element_at(F.create_map(*pairs), F.coalesce("value", F.lit(""))), F.lit(0.0))
    return F.pow("held", F.lit(TEMPERATURE[name]))


def _scale_for(rates: DataFrame, budget: float) -> float:
    """The factor by which rates (capped at one) must grow so that the expected tokens meet the budget."""
    low, high = 0.0, rates.filter("rate > 0").agg(1 / F.min("rate")).first()[0] or 1.0
    # Each pass tries a grid of factors in one aggregation and goes on between the two that enclose the budget.
    for _ in range(5):
        grid = [low + (high - low) * i / 32 for i in range(33)]
        sums = rates.agg(*[F.sum(F.col("tokens") * F.least(F.lit(1.0), F.col("rate") * x)) for x in grid]).first()
        above = next((i for i, x in enumerate(sums) if x is not None and x >= budget), None)
        if not above:
            return grid[above if above is not None else -1]
        low, high = grid[above - 1], grid[above]
    return high


def mix(documents: DataFrame, fraction: float = 0.5, targets: dict[str, dict[str, float]] | None = None, seed: int = 11) -> DataFrame:
    """Sampled rows of documents with `topic`, `tokens`, `keep_probability` and `mix_weight`.

    `fraction` of all tokens is expected to stay. Sampling goes by a hash of
    doc_id, so the same documents stay on every run. mix_weight is 1 unless a
    cell lacks tokens for its target; then it says how often to repeat its
    documents. Input columns with these names, or named `cell`, are replaced. A
    null text counts one token; null source or lang is a value of its own.
    """
    documents = with_cells(documents.drop("cell", "tokens", "topic", "keep_probability", "mix_weight"))
    cells = documents.groupBy("cell").agg(F.sum("tokens").alias("tokens")).checkpoint()
    rates = rake(cells, targets).withColumn("rate", F.col("weight") / F.col("tokens")).checkpoint()
    budget = fraction * (cells.agg(F.sum("tokens")).first()[0] or 0)
    wanted = F.col("rate") * F.lit(_scale_for(rates, budget))
    table = rates.select("cell", F.least(F.lit(1.0), wanted).alias("keep_probability"),
                         F.greatest(F.lit(1.0), wanted).alias("mix_weight")).filter("keep_probability > 0")
    if rates.count() <= MAX_BROADCAST_CELLS:
        mixed = documents.join(F.broadcast(table), "cell")
    else:
        mixed = lookup_join(documents, table, "cell")
    # 53 bits of the hash as a number from 0 to 1.
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return mixed.filter(chance < F.col("keep_probability")).withColumn("topic", F.col("cell.topic")).drop("cell")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents sampled for the mix, half of all tokens, with their weights."""
    return mix(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "source", "lang", "topic", "tokens", "keep_probability", "mix_weight")
