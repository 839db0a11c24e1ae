"""Benchmark passages in training text, found through a positional inverted index.

A benchmark item gives phrases: every run of 13 of its words, or all its words if
there are fewer. The corpus is counted first, to learn how frequent the phrases'
words are in it. The index then stores postings (word, document, position) of
these words wherever a phrase's rarest word is near. A search takes the rarest
word's postings as candidate places and intersects them with the postings of the
next rarest words, each moved by the word's offset in the phrase, and then with
those of all its words. Words may also stand a little off their places, so that a
passage with a word put in or left out is still found, as a proximity match.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyclock.llm.texts import read_table, split_words, utf8

PHRASE_WORDS = 13
#: Places by which a phrase's words may be off, seen from its rarest word, in a proximity match.
SLACK = 1
#: Phrases searched for in one pass; a larger benchmark takes several. This bounds what is broadcast.
MAX_PHRASES = 200_000


@dataclass
class Phrases:
    """Phrases with the benchmark items that contain them."""

    items: dict[tuple[bytes, ...], set[str]]

    def words(self) -> set[bytes]:
        return {w for phrase in self.items for w in phrase}


def item_phrases(text: bytes) -> Iterator[tuple[bytes, ...]]:
    words = split_words(text)
    for i in range(max(1, len(words) - PHRASE_WORDS + 1) if words else 0):
        yield tuple(words[i : i + PHRASE_WORDS])


def phrase_blocks(benchmark: DataFrame, max_phrases: int = MAX_PHRASES) -> Iterator[Phrases]:
    """The benchmark's phrases in blocks of bounded size. Null texts have none; a null id is named by empty text."""
    block: dict[tuple[bytes, ...], set[str]] = {}
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce("text", F.lit("")))
    for item, text in rows.toLocalIterator():
        for phrase in item_phrases(text.encode()):
            if phrase not in block and len(block) >= max_phrases:
                yield Phrases(block)
                block = {}
            block.setdefault(phrase, set()).add(item)
    if block:
        yield Phrases(block)


def word_counts(documents: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """How often each of the given words stands in the corpus; words that never do are left out."""
    shared = documents.sparkSession.sparkContext.broadcast(words)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in utf8(batch["text"]):
                counts.update(filter(shared.value.__contains__, split_words(text)))
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    totals = documents.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(word): n for word, n in totals.collect()}


def row_key():
    """Tells apart rows that have the same doc_id but other texts; rows alike in both get the same result."""
    return F.struct("doc_id", F.hash("text").alias("text")).alias("row")


def index_documents(documents: DataFrame, words: dict[bytes, int], rare: set[int], reach: int) -> DataFrame:
    """(row, doc_id, n_words, postings) for every document, written to the checkpoint folder.

    postings holds (word, position) of the numbered words that stand at most
    `reach` words from a rare one. `row` is `row_key`.
    """
    shared = documents.sparkSession.sparkContext.broadcast((words, np.array(sorted(rare), np.int32)))
    posting = pa.struct([("word", pa.int32()), ("position", pa.int32())])

    def postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rare = shared.value
        is_rare = np.zeros(len(number) + 1, bool)
        is_rare[rare] = True
        for batch in batches:
            sizes, found_words, found_at, ends = [], [], [], [0]
            for text in utf8(batch["text"]):
                split = split_words(text)
                ids = np.fromiter(map(number.get, split, repeat(0)), np.int32, len(split))
                before = np.concatenate([[0], np.cumsum(is_rare[ids])])
                places = np.arange(len(ids))
                near = before[np.minimum(places + reach + 1, len(ids))] > before[np.maximum(places - reach, 0)]
                at = np.flatnonzero(near & (ids > 0))
                sizes.append(len(split))
                found_words.append(ids[at])
                found_at.append(at.astype(np.int32))
                ends.append(ends[-1] + len(at))
            if sizes:
                values = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate(found_words)), pa.array(np.concatenate(found_at))], fields=list(posting))
                yield pa.RecordBatch.from_arrays(
                    [batch["row"], batch["doc_id"], pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)],
                    ["row", "doc_id", "n_words", "postings"])

    kind = "row struct<doc_id: long, text: int>, doc_id long, n_words long, postings array<struct<word: int, position: int>>"
    return documents.select(row_key(), "doc_id", "text").mapInArrow(postings, kind).checkpoint()


def find_phrases(documents: DataFrame, phrases: Phrases, slack: int = 0) -> tuple[DataFrame, DataFrame]:
    """Search a block of phrases: the index, and its matches (row, start, length, items, exact).

    With slack 0 only exact phrases match. With more, each word may stand up to
    `slack` words from its place in the phrase, as seen from the phrase's rarest
    word; `exact` tells such matches apart.
    """
    spark = documents.sparkSession
    counts = word_counts(documents, phrases.words())
    number = {w: i for i, w in enumerate(sorted(counts), 1)}
    found = []
    for phrase, items in phrases.items.items():
        if all(w in counts for w in phrase):  # otherwise it stands nowhere
            order = sorted(range(len(phrase)), key=lambda i: (counts[phrase[i]], phrase[i], i))
            found.append((len(found), sorted(items), [{"word": number[phrase[i]], "offset": i} for i in order]))
    rare = {terms[0]["word"] for _, _, terms in found}
    index = index_documents(documents, number, rare, PHRASE_WORDS - 1 + slack)
    table = spark.createDataFrame(found, "phrase int, items array<string>, terms array<struct<word: int, offset: int>>")

    postings = index.select("row", F.inline("postings"))
    first = F.col("terms")[0]
    starts = postings.join(F.broadcast(table.select("phrase", "terms", first["word"].alias("word"))), "word").select(
        "row", "phrase", "terms", (F.col("position") - first["offset"]).alias("start"))
    # The places around a word's own, `slack` to either side, lie in at most two cells of this width.
    cell = lambda position: F.floor(position / F.lit(max(1, 2 * slack)))
    postings = postings.select("row", "word", F.col("position").alias("at"), cell(F.col("position")).alias("cell"))

    def confirmed(places: DataFrame, n_terms: int) -> DataFrame:
        """Places at which the phrase's n rarest words all stand."""
        terms = F.slice("terms", 1, n_terms)
        wanted = places.select("row", "phrase", "start", F.size(terms).alias("n"), first["offset"].alias("rarest"), F.inline(terms))
        place = F.col("start") + F.col("offset")
        around = F.when(F.col("offset") == F.col("rarest"), F.array(cell(place))).otherwise(F.array_distinct(F.array(cell(place - slack), cell(place + slack))))
        wanted = wanted.withColumn("cell", F.explode(around)).drop("rarest")
        # Rows alike in id and text share their postings, and a word may stand at several of its places.
        held = wanted.join(postings, ["row", "word", "cell"]).withColumn("move", F.abs(F.col("at") - place)).filter(
            F.col("move") <= slack).groupBy("row", "phrase", "start", "n", "offset").agg(F.min("move").alias("move"))
        return held.groupBy("row", "phrase", "start", "n").agg(F.count("*").alias("held"), (F.max("move") == 0).alias("exact")
                                                              ).filter("held = n").select("row", "phrase", "start", "exact")

    likely = confirmed(starts.filter("start >= 0") if not slack else starts, 3).drop("exact")
    matches = confirmed(likely.join(F.broadcast(table.select("phrase", "terms")), "phrase"), PHRASE_WORDS)
    named = table.select("phrase", "items", F.size("terms").alias("length"))
    return index, matches.join(F.broadcast(named), "phrase").select("row", "start", "length", "items", "exact")


def contamination(documents: DataFrame, benchmark: DataFrame, max_phrases: int = MAX_PHRASES, slack: int = 0) -> DataFrame:
    """(row, doc_id, n_words, n_hit, items, near_items) per row of documents.

    n_hit counts words inside benchmark phrases, items are the sorted ids of the items
    that have these, and near_items those that only have proximity matches (with slack 0 none).
    Null text has no words; an item whose text is null or has no word matches nothing.
    """
    index, found = None, []
    for block in phrase_blocks(benchmark, max_phrases):
        index, matches = find_phrases(documents, block, slack)
        found.append(matches.checkpoint())
    none = F.array().cast("array<string>")
    if index is None:
        index = index_documents(documents, {}, set(), 0)
        return index.select("row", "doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), none.alias("items"), none.alias("near_items"))
    matches = found[0]
    for more in found[1:]:
        matches = matches.unionByName(more)
    places = matches.filter("exact").select("row", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("position"))
    hits = places.distinct().groupBy("row").agg(F.count("*").alias("n_hit"))
    items = matches.select("row", "exact", F.explode("items").alias("item")).groupBy("row").agg(
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"), F.sort_array(F.collect_set("item")).alias("all_items"))
    found_items = items.withColumn("near_items", F.array_except("all_items", "items"))
    return index.join(found_items.join(hits, "row", "left"), "row", "left").select(
        "row", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """At least a twentieth of the words lies in benchmark phrases."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's overlap with the benchmark; near_items are items of which it only has slightly changed passages."""
    found = contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), slack=SLACK)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"), "near_items")
