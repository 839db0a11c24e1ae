"""Skew-safe joins and connected components over tables of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Join tasks over which the rows of one key are spread.
SALTS = 8


def lookup_join(rows: DataFrame, table: DataFrame, key: str | list[str], how: str = "inner") -> DataFrame:
    """Join rows to a table that has each key once, with every key's rows spread over SALTS tasks.

    The table is repeated once per salt, so it should be the smaller, narrow side.
    """
    keys = [key] if isinstance(key, str) else key
    salted = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    # The salt follows from the row itself, so a task that runs again deals it the same way.
    salt = F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int")
    return rows.withColumn("_salt", salt).join(salted, [*keys, "_salt"], how).drop("_salt")


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of `links` (a, b), which are numbers; components are named by one of their nodes.

    Randomised contraction: in each round every node joins its neighbour (or
    itself) that comes first in a random order, and links are rewritten between
    the chosen nodes. The number of nodes shrinks by a constant factor a round,
    whatever the shape of the graph, and long chains take no longer. Each round
    is checkpointed, so its tables do not depend on executors that may be lost.
    """
    links = links.select("a", "b").filter("a != b").distinct().checkpoint()
    steps: list[DataFrame] = []
    while not links.isEmpty():
        if len(steps) == max_rounds:
            raise RuntimeError(f"links left after {max_rounds} rounds of contraction")
        seed = F.lit(len(steps))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.min_by("b", F.struct(F.xxhash64("b", seed), "b"))
        chosen = both.groupBy("a").agg(first.alias("b")).select(
            F.col("a").alias("node"),
            F.when(F.struct(F.xxhash64("a", seed), "a") < F.struct(F.xxhash64("b", seed), "b"), F.col("a"))
            .otherwise(F.col("b")).alias("chosen"),
        ).checkpoint()
        steps.append(chosen)
        for end in "ab":
            links = lookup_join(links, chosen.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("chosen", end)
        links = links.filter("a != b").distinct().checkpoint()
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # Follow each node's choices from the last round back to the first.
    final = steps[-1].withColumnRenamed("chosen", "component")
    for chosen in reversed(steps[:-1]):
        final = lookup_join(chosen, final.withColumnRenamed("node", "chosen"), "chosen", "left").select(
            "node", F.coalesce("component", "chosen").alias("component")
        )
    return final
