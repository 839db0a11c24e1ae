"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Every row is a leaf. The leaves of one group, by ascending id, are hashed in pairs
until one node remains, and so are then the groups' nodes. Whoever knows the root
can check a single row with the nodes beside its way up.

Leaves aren't sorted to find their places. Ids are bits of compressed bitmaps: of
64 neighbouring ids only those words are kept that have any, and words of the same
group and number merge by a bitwise or. A directory holds how many leaves come
before each word, level by level, so that no part of it grows with the data. The
rank of an id is then a lookup and the count of lower bits in its word. With ranks
as keys, BLOCK nodes at a time become one array of slots, which is reduced by
several tree levels at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replyclock.llm.texts import id_remainder, read_table
from replyclock.operators.ordering import with_position

#: Tree levels that one step reduces, and the slots of an array that this takes.
LEVELS = 9
BLOCK = 1 << LEVELS
#: Bits of a word's number that one level of the directory resolves, and how many there are.
FANOUT, WORD_BITS = 20, 60
#: The word of null ids, before those of all others.
NO_ID = -(1 << 57) - 1


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def row_digest(*fields: Column) -> Column:
    """Digest of a row's fields, each with its length in bytes before it, so that no two rows read alike; `-` for null."""
    texts = [field.cast("string") for field in fields]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _left(value: int, bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("long"), bits)


def directory(words: DataFrame) -> DataFrame:
    """`words` (tree, word, n, ...) with `before`, the leaves of the tree in all earlier words, and `total`, all of them.

    Words are counted in groups of neighbours, these in groups of their own, and so
    on for all bits of an id. No group has more than 2^FANOUT members.
    """
    levels = [words.select("tree", "word", "n")]
    for _ in range(0, WORD_BITS, FANOUT):
        levels.append(levels[-1].groupBy("tree", F.shiftright("word", FANOUT).alias("word")).agg(F.sum("n").alias("n")))
    every = Window.partitionBy("tree")  # at most one group of negative words and one of others
    known = levels.pop().select("tree", "word", (F.sum("n").over(every.orderBy("word")) - F.col("n")).alias("before"),
                                F.sum("n").over(every).alias("total"))
    while levels:
        level = levels.pop().withColumn("group", F.shiftright("word", FANOUT))
        inside = F.sum("n").over(Window.partitionBy("tree", "group").orderBy("word")) - F.col("n")
        known = level.withColumn("inside", inside).join(known.withColumnRenamed("word", "group"), ["tree", "group"]).select(
            "tree", "word", (F.col("before") + F.col("inside")).alias("before"), "total")
    return words.join(known, ["tree", "word"])


def ranked(leaves: DataFrame) -> DataFrame:
    """`leaves` (tree, id, digest, ...) with `place`, the number of leaves of the same tree before each, and `total`.

    They come by ascending id, null first, and those that share an id by their digest.
    """
    leaves = leaves.withColumn("word", F.coalesce(F.shiftright("id", 6), F.lit(NO_ID)))
    leaves = leaves.withColumn("bit", F.coalesce(F.col("id").bitwiseAND(F.lit(63)).cast("int"), F.lit(0)))
    # A repeated id has one bit and several leaves; those too many are kept beside the word.
    words = leaves.groupBy("tree", "word", "bit").agg(F.count(F.lit(1)).alias("n")).groupBy("tree", "word").agg(
        F.bit_or(_left(1, F.col("bit"))).alias("bits"), F.sum("n").alias("n"),
        F.collect_list(F.when(F.col("n") > 1, F.struct("bit", (F.col("n") - 1).alias("more")))).alias("repeats"))
    found = leaves.join(directory(words.checkpoint()), ["tree", "word"])
    bits = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(_left(-1, F.col("bit")))))
    more = F.aggregate(F.filter("repeats", lambda x: x["bit"] < F.col("bit")), F.lit(0).cast("long"), lambda n, x: n + x["more"])
    found = found.withColumn("place", F.col("before") + bits + more)
    alone = ~F.exists("repeats", lambda x: x["bit"] == F.col("bit"))
    shared = Window.partitionBy("tree", "word", "bit").orderBy("digest")
    repeated = found.filter(~alone).withColumn("place", F.col("place") + F.row_number().over(shared) - 1)
    return found.filter(alone).unionByName(repeated).drop("word", "bit", "bits", "n", "repeats", "before")


def _halved(nodes: Column) -> Column:
    """The level above some nodes: each two after each other become one, and so does a last one without a partner."""
    firsts = F.sequence(F.lit(0), F.greatest(F.size(nodes) - 1, F.lit(0)), F.lit(2))
    return F.transform(firsts, lambda i: digest(F.concat(F.get(nodes, i), F.coalesce(F.get(nodes, i + 1), F.lit("")))))


def reduced(nodes: DataFrame, below: int) -> DataFrame:
    """Blocks (tree, place, total, slots, levels) of nodes that are `below` levels above the leaves.

    `levels` holds the digests of the block's nodes and of up to LEVELS levels over
    them, fewer where the tree ends.
    """
    slot = F.struct((F.col("place") % BLOCK).cast("int").alias("slot"), "digest", "kept")
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("place")).agg(
        F.first("total").alias("total"), F.array_sort(F.collect_list(slot)).alias("slots"))
    # A tree of n leaves has as many levels over them as n - 1 has binary digits.
    height = F.when(F.col("total") > 1, F.length(F.bin(F.col("total") - 1))).otherwise(0) - below
    steps = F.slice(F.array(*map(F.lit, range(LEVELS))), 1, F.greatest(F.lit(0), F.least(height, F.lit(LEVELS))))
    first = F.array(F.transform("slots", lambda x: x["digest"]))
    levels = F.aggregate(steps, first, lambda done, _: F.concat(done, F.array(_halved(F.element_at(done, -1)))))
    return blocks.withColumn("levels", levels).checkpoint()


def build(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of all trees over `nodes` (tree, place, total, digest, kept), from the leaves upwards."""
    steps = [reduced(nodes, 0)]
    largest = steps[0].agg(F.max("total")).first()[0] or 0
    while largest > BLOCK ** len(steps):
        steps.append(reduced(top_nodes(steps[-1]), LEVELS * len(steps)))
    return steps


def top_nodes(blocks: DataFrame) -> DataFrame:
    top = F.get(F.element_at("levels", -1), F.lit(0))
    return blocks.select("tree", "place", "total", top.alias("digest"), F.lit(None).cast("string").alias("kept"))


def paths(steps: list[DataFrame], above: DataFrame) -> DataFrame:
    """`above` (tree, place, path, ...) carried down to the nodes that `steps` were built from, with what these kept.

    `path` lists the nodes beside the way from a node to the root, each with
    whether it comes first; where there is none, nothing is listed but the level.
    """
    for blocks in reversed(steps):
        found = blocks.select("tree", "place", "slots", "levels").join(above.drop("kept"), ["tree", "place"])
        found = found.withColumn("_slot", F.explode("slots"))
        slot, rest = F.col("_slot.slot"), [c for c in above.columns if c not in ("tree", "place", "path", "kept")]
        own = F.transform(F.slice("levels", 1, F.size("levels") - 1), lambda level, i: F.struct(
            F.get(level, F.call_function("shiftright", slot, i).bitwiseXOR(F.lit(1))).alias("digest"),
            (F.call_function("shiftright", slot, i).bitwiseAND(F.lit(1)) == 1).alias("first")))
        above = found.select("tree", (F.col("place") * BLOCK + slot).alias("place"), F.concat(own, "path").alias("path"), *rest,
                             F.col("_slot.kept").alias("kept"))
    return above


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the nodes beside its way up."""
    return F.aggregate(path, leaf, lambda own, x: digest(
        F.when(x["digest"].isNull(), own).when(x["first"], F.concat(x["digest"], own)).otherwise(F.concat(own, x["digest"]))))


def manifest(leaves: DataFrame) -> DataFrame:
    """(kept, digest, subroot, root, path) for each of `leaves` (tree, id, digest, kept); `folded` checks a path.

    `tree` names the leaf's group; groups are in bytewise order, null first. Every
    row is a leaf, also a repeated one. `kept` is handed through and may be a struct.
    """
    named = F.coalesce(F.concat(F.lit("="), "tree"), F.lit(""))  # null first, and apart from an empty name
    nodes = ranked(leaves.withColumn("tree", named))
    kept = F.struct("kept", "digest").alias("kept")
    steps = build(nodes.select("tree", "place", "total", "digest", kept))
    subroots = with_position(top_nodes(steps[-1]).select("tree", "digest"), [F.col("tree")])
    count = subroots.count()
    groups = build(subroots.select(F.lit("").alias("tree"), (F.col("position") - 1).alias("place"), F.lit(count).cast("long").alias("total"),
                                   "digest", F.struct("tree", "digest").alias("kept")))
    top = top_nodes(groups[-1]).select("tree", "place", F.col("digest").alias("root"))
    none = F.array().cast("array<struct<digest: string, first: boolean>>")
    above = paths(groups, top.withColumn("path", none)).select(
        "kept.tree", F.lit(0).cast("long").alias("place"), "path", F.col("kept.digest").alias("subroot"), "root")
    return paths(steps, above).select("kept.kept", "kept.digest", "subroot", "root", "path")


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Manifest of the documents table by language, with a check that notices rows changed on purpose.

    A seventh of the rows, by a checksum of their id, is checked with n_chars one higher.
    """
    documents = read_table(spark, sf_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = [*fields[:3], F.col("n_chars").cast("long") + 1, fields[4]]
    checked = F.when(id_remainder("doc_id", 7) == 0, row_digest(*changed))
    found = manifest(documents.select(F.col("lang").alias("tree"), F.col("doc_id").cast("long").alias("id"), row_digest(*fields).alias("digest"),
                                      F.struct("doc_id", checked.alias("changed")).alias("kept")))
    beside = F.array_join(F.transform("path", lambda x: x["digest"]), "")
    root = folded(F.coalesce("kept.changed", "digest"), F.col("path"))
    return found.select("kept.doc_id", F.col("digest").alias("leaf"), "subroot", "root", digest(beside).alias("proof_sha256"),
                        root.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
