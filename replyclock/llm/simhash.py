"""SimHash near-duplicates, found with covering locality-sensitive hashing.

Each of the 64 fingerprint bits gets a non-zero code of radius + 1 bits, and
each non-zero vector of that length gives a mask: the bits whose code has odd
overlap with it. If two fingerprints differ in at most `radius` bits, some
vector is orthogonal to the codes of all of these, so the two agree on the whole
of that vector's mask. Tables keyed by the masked fingerprints therefore bring
every linked pair together; no pair is missed.

Fingerprints that share a table's bucket are not compared pair by pair. Each
one names the middles it can be linked through there: itself and, for each bit
outside the mask, the fingerprint with this bit flipped. Two fingerprints at
most two bits apart share such a middle, and all that share one are at most two
bits apart. A middle has at most 65 fingerprints around it, so no group grows
with the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyclock.llm.graph import connected_components, lookup_join
from replyclock.llm.texts import read_table, utf8

BITS, RADIUS, SEED = 64, 2, 42
#: Shingles hashed before their bits are counted, so that a long text needs little memory.
_BLOCK = 1 << 15


def masks(radius: int = RADIUS) -> list[int]:
    """2^(radius + 1) - 1 bit masks; any `radius` bits lie wholly outside at least one of them."""
    vectors = range(1, 1 << radius + 1)
    codes = [1 + bit % len(vectors) for bit in range(BITS)]
    return [sum(1 << bit for bit, code in enumerate(codes) if (code & v).bit_count() % 2) for v in vectors]


def simhash(text: bytes, shingle: int = 3) -> int:
    """Fingerprint of a UTF-8 text: each bit is the majority over its word shingles, repeats included.

    ASCII letters are lower-cased; words are separated by ASCII white space. A
    text with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line, size = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - shingle + 1)
    starts = np.concatenate([[0], ends])[:n].tolist()
    ends = (ends[len(words) - n :] - 1).tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, _BLOCK):
        hashes = [size(line[a:b], SEED) for a, b in zip(starts[at : at + _BLOCK], ends[at : at + _BLOCK], strict=True)]
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) for every row; null text counts as empty."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(x, shingle) for x in utf8(texts)], np.uint64).view(np.int64))

    return documents.select("doc_id", hashed("text").alias("fingerprint"))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most two bits apart, directly or over steps of such."""
    tables = F.array(*[
        F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("key"))
        for i, m in enumerate(masks())
    ])
    entries = prints.select("fingerprint").distinct().select("fingerprint", F.inline(tables)).checkpoint()
    shared = entries.groupBy("table", "key").count().filter("count > 1").drop("count")
    crowded = lookup_join(entries, shared, ["table", "key"])
    flips = [F.array(F.lit(0).cast("long"), *[_signed(1 << b) for b in range(BITS) if not m >> b & 1]) for m in masks()]
    flip = F.element_at(F.array(*flips), F.col("table") + 1)
    middles = crowded.select("fingerprint", F.explode(flip).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle")
    )
    around = middles.groupBy("middle").agg(F.sort_array(F.collect_set("fingerprint")).alias("near")).filter("size(near) > 1")
    return around.select(F.col("near")[0].alias("a"), F.explode(F.slice("near", 2, BITS)).alias("b"))


def _signed(bits: int):
    return F.lit(bits - (1 << BITS) if bits >> BITS - 1 else bits).cast("long")


def near_duplicates(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked by fingerprints at most two bits apart.

    component_id is the smallest doc_id that can be reached over such links, a
    document's own id if it stands alone. Repeated rows stay repeated.
    """
    prints = fingerprints(documents, shingle).checkpoint()
    components = connected_components(fingerprint_links(prints)).withColumnRenamed("node", "fingerprint")
    # From here on a class of equal fingerprints is one row, however many documents it has.
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    classes = classes.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    ).checkpoint()
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = lookup_join(classes, smallest, "component").select("fingerprint", "component_id")
    return lookup_join(prints, named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
