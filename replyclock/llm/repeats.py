"""Removal of long passages that occur more than once, over a family of sparse suffix arrays.

A suffix array of every byte of a large corpus would be many times its size.
Here only some suffixes are indexed, chosen by content: each string of the
minimum match length names the smallest hash among the GRAM-byte strings inside
it. Equal strings name the same gram, so a repeat of that length always meets in
the index. Consecutive strings with the same gram form a run, one index entry.

An index level keeps, for each gram, how many runs have it and whether all are
the same text. Batches of documents get levels of their own, and levels of the
same rank merge, so that a corpus of n batches has at most log2(n) + 1 levels.
If all runs of a gram are the same text, every string in them is repeated. Where
runs differ, as at the edges of a repeated passage, the same comparison goes on
with longer grams, which have shorter runs, and ends with single strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyclock.llm.graph import lookup_join
from replyclock.llm.texts import byte_blocks, read_table, utf8
from replyclock.session import new_run_folder

MIN_MATCH = 200
#: Bytes of the grams that are compared first, then where runs differ; the last are whole strings.
GRAMS = (32, 180, MIN_MATCH)
#: Bytes of text hashed at a time; the arrays of a block then fit a core's cache.
BLOCK_BYTES = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1


@lru_cache(maxsize=3)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, for texts of up to `size` bytes."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(size + 1, base, np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


#: A random number for each byte value.
_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Block:
    """Some whole texts, end to end, with hashes of any substring from one pass over them."""

    def __init__(self, texts: list[bytes]) -> None:
        self.starts = np.cumsum([0, *map(len, texts)])
        size = 1 << max(12, int(self.starts[-1]).bit_length())
        forward, self.inverse = _powers(size)
        data = np.frombuffer(b"".join(texts), np.uint8)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * forward[: len(data)], out=self.sums[1:])

    def rows(self, places: np.ndarray) -> np.ndarray:
        """Numbers of the texts that hold these places."""
        return np.searchsorted(self.starts, places, "right") - 1

    def hashes(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        # The low bits of a product know little of the high ones; mix them before comparing sizes.
        found ^= found >> np.uint64(29)
        found *= np.uint64(0xBF58476D1CE4E5B9)
        found ^= found >> np.uint64(32)
        return found


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` consecutive values."""
    n = len(values) - width + 1
    blocks = -(-len(values) // width)
    filled = np.full(blocks * width, _MASK, np.uint64)
    filled[: len(values)] = values
    filled = filled.reshape(blocks, width)
    ahead = np.minimum.accumulate(filled, 1).reshape(-1)
    back = np.minimum.accumulate(filled[:, ::-1], 1)[:, ::-1].reshape(-1)
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


class Runs:
    """The runs of a block of texts: strings start..last (first bytes) that share `gram`.

    Positions count from the start of the block, and `row` tells which text a run
    is in; no run or string crosses texts.
    """

    def __init__(self, block: Block, size: int = GRAMS[0]) -> None:
        n, width = block.starts[-1], MIN_MATCH - size + 1
        self.block, self.width = block, width
        if n < MIN_MATCH:
            self.start = self.last = self.row = np.empty(0, np.int64)
            self.grams = self.least = self.gram = np.empty(0, np.uint64)
            return
        grams = self.grams = block.hashes(slice(0, n - size + 1), slice(size, None))
        least = self.least = sliding_minimum(grams, width) if width > 1 else grams
        # Whole strings stand alone, even if the next one is equal.
        new = np.ones(len(least), bool)
        if width > 1:
            new[1:] = least[1:] != least[:-1]
        # In each text, the places too near its end for a whole string are set apart and left out.
        begin, end = block.starts[:-1], block.starts[1:]
        tail = np.maximum(begin, end - MIN_MATCH + 1)
        cuts = np.concatenate([begin, tail])
        new[cuts[cuts < len(least)]] = True
        start = np.flatnonzero(new)
        last = np.append(start[1:], len(least)) - 1
        row = block.rows(start)
        whole = start < tail[row]
        self.start, self.last, self.row = start[whole], last[whole], row[whole]
        self.gram = least[self.start]

    def content(self, chosen: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Hashes of the bytes that the chosen runs span."""
        return self.block.hashes(self.start[chosen], self.last[chosen] + MIN_MATCH)

    def inner(self, chosen: np.ndarray) -> np.ndarray:
        """Whether a string may repeat within the chosen runs themselves."""
        # Such a repeat makes the run's gram stand both early and late in it, at different places.
        start, last, n = self.start[chosen], self.last[chosen], len(self.least)
        early = np.append(np.flatnonzero(self.grams[:n] == self.least), n)
        late = np.append(-n - self.width, np.flatnonzero(self.grams[self.width - 1 :] == self.least))
        first = early[np.searchsorted(early, start)]
        final = late[np.searchsorted(late, last, "right") - 1]
        return (first <= last) & (final >= start) & (first != final + self.width - 1)

    def strings(self, chosen: np.ndarray) -> np.ndarray:
        """Starts of all strings in the chosen runs."""
        sizes = (self.last - self.start + 1)[chosen]
        skipped = np.cumsum(sizes) - sizes
        return np.repeat(self.start[chosen] - skipped, sizes) + np.arange(sizes.sum())

    def holding(self, strings: np.ndarray) -> np.ndarray:
        """Numbers of the runs that hold any of the strings, given by their starts."""
        return np.unique(np.searchsorted(self.start, strings, "right") - 1)


def among(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which hashes are among the wanted ones; most others are told by their low bits, without a search."""
    low = np.uint64(0xFFFF)
    seen = np.zeros(1 << 16, bool)
    seen[wanted & low] = True
    found = seen[values & low]
    found[found] = np.isin(values[found], wanted)
    return found


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def index_entries(documents: DataFrame, step: int = 0) -> DataFrame:
    """(row, gram, content, inner, times) for the different runs of every text.

    From the second step on, only runs are given that share a string with those
    runs of the step before whose content `_known.open` lists.
    """

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if step:  # only texts with open runs are read again
                batch = batch.filter(pc.greater(pc.list_value_length(pc.struct_field(batch["_known"], "open")), 0))
            texts = utf8(batch["text"])
            for low, high in byte_blocks(texts, BLOCK_BYTES):
                block = Block(texts[low:high])
                runs = Runs(block, GRAMS[step])
                chosen = np.arange(len(runs.start))
                if step:
                    before = Runs(block, GRAMS[step - 1])
                    still_open = _contents(pc.struct_field(batch["_known"], "open"), low, high)
                    chosen = runs.holding(before.strings(among(before.content(), still_open)))
                row, content = runs.row[chosen], runs.content(chosen)
                # Runs of the same text are alike in all else; a text that repeats itself has many.
                order = np.lexsort((content, row))
                row, content, chosen = row[order], content[order], chosen[order]
                first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (content[1:] != content[:-1]))[: len(row)])
                times = np.diff(np.append(first, len(row)))
                yield pa.RecordBatch.from_arrays(
                    [batch["_row"].take(pa.array(row[first] + low)), _signed(runs.gram[chosen[first]]), _signed(content[first]),
                     pa.array(runs.inner(chosen[first])), pa.array(times, pa.int32())],
                    ["row", "gram", "content", "inner", "times"])

    return documents.mapInArrow(entries, "row long, gram long, content long, inner boolean, times int")


class IndexFamily:
    """Levels of an index over batches of documents; level i covers 2^i batches."""

    def __init__(self) -> None:
        self.levels: dict[int, DataFrame] = {}
        self.entries: list[DataFrame] = []

    def add(self, entries: DataFrame) -> None:
        """Index a batch (see `index_entries`), merging levels of equal rank."""
        self.entries.append(entries.select("row", "gram", "content", "times"))
        level, rank = entries.groupBy("gram").agg(
            F.sum("times").alias("runs"), F.min("content").alias("least"), F.max("content").alias("most"),
            F.max("inner").alias("inner")), 0
        while rank in self.levels:
            level = self._merged(level.unionByName(self.levels.pop(rank)))
            rank += 1
        self.levels[rank] = level

    @staticmethod
    def _merged(levels: DataFrame) -> DataFrame:
        return levels.groupBy("gram").agg(
            F.sum("runs").alias("runs"), F.min("least").alias("least"), F.max("most").alias("most"),
            F.max("inner").alias("inner"))

    def repeated(self) -> DataFrame:
        """(row, content, times, alike): runs that share their gram with others, or that may repeat themselves.

        `alike` tells that all runs of the gram are the same text, so that every string in them is repeated.
        """
        grams = reduce(DataFrame.unionByName, self.levels.values())
        grams = self._merged(grams) if len(self.levels) > 1 else grams
        grams = grams.filter("runs > 1 or inner").select("gram", ((F.col("least") == F.col("most")) & (F.col("runs") > 1)).alias("alike"))
        return lookup_join(reduce(DataFrame.unionByName, self.entries), grams, "gram").drop("gram")


def compared_contents(shared: DataFrame) -> DataFrame:
    """(row, content, same, open) from `IndexFamily.repeated`: runs that are repeated, and runs to compare by longer grams.

    Of runs with the same text, one is compared for all. `shared` is read twice.
    """
    contents = shared.groupBy("content").agg(F.sum("times").alias("runs"), F.min("row").alias("row"), F.min("alike").alias("alike"))
    compared = contents.filter("not alike").select("row", "content", F.lit(False).alias("same"), F.lit(True).alias("open"))
    same = lookup_join(shared.select("row", "content"), contents.filter("runs > 1").select("content"), "content")
    return compared.unionByName(same.select("row", "content", F.lit(True).alias("same"), F.lit(False).alias("open")))


def with_known_repeats(documents: DataFrame, batches: int = 1) -> DataFrame:
    """All rows and columns of documents and `_known`, what `find_spans` needs to mark a text's repeated bytes.

    Rows with the same or no doc_id are separate texts. `batches` tells in how many parts to index.
    """
    documents = documents.withColumn("_row", F.xxhash64("doc_id", "text"))
    texts, family = documents.select("_row", "text"), IndexFamily()
    for i in range(batches):
        family.add(index_entries(texts if batches == 1 else texts.filter(F.pmod("_row", F.lit(batches)) == i)))
    spark, folder = documents.sparkSession, new_run_folder(documents.sparkSession, "shared-runs")
    family.repeated().write.parquet(folder)
    known = _by_document(compared_contents(spark.read.parquet(folder))).checkpoint()
    # The same join of whole documents comes again in each step; Spark shuffles the texts once and reads them again.
    for step in range(1, len(GRAMS)):
        family = IndexFamily()
        family.add(index_entries(_with_known(documents, known), step))
        found = family.repeated().select("row", "content", F.col("alike").alias("same"), (~F.col("alike")).alias("open"))
        known = _by_document(found, known)
    return _with_known(documents, known).drop("_row")


def repeated_spans(documents: DataFrame, batches: int = 1) -> DataFrame:
    """All rows and columns of documents and `spans`, the byte ranges [start, end) of the text that are repeated anywhere.

    A byte is in a span if a string of MIN_MATCH bytes covers it that also starts
    at another place, in the same text or another. Null text counts as empty.
    Spans are whole maximal runs of such bytes, in order. An input column named
    `spans` is replaced.
    """

    @F.arrow_udf("array<struct<start: long, end: long>>")
    def spans(texts: pa.Array, known: pa.Array) -> pa.Array:
        row, start, end = find_spans(utf8(texts), pc.struct_field(known, "same"))
        offsets = np.searchsorted(row, np.arange(len(texts) + 1))
        both = pa.StructArray.from_arrays([pa.array(start), pa.array(end)], ["start", "end"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), both)

    return with_known_repeats(documents.drop("spans"), batches).withColumn("spans", spans("text", "_known")).drop("_known")


def kept_parts(texts: list[bytes], known: pa.Array) -> list[list[bytes]]:
    """The parts of each text before, between and after its repeated spans."""
    row, start, end = find_spans(texts, pc.struct_field(known, "same"))
    parts = [[text] for text in texts]
    first = np.flatnonzero(np.append(True, np.diff(row) > 0)[: len(row)])
    for i, j in zip(first.tolist(), [*first[1:].tolist(), len(row)], strict=False):
        parts[row[i]] = outside(texts[row[i]], start[i:j].tolist(), end[i:j].tolist())
    return parts


def outside(text: bytes, starts: list[int], ends: list[int]) -> list[bytes]:
    return [text[a:b] for a, b in zip([0, *ends], [*starts, len(text)], strict=True)]


def without_repeats(documents: DataFrame) -> DataFrame:
    """Documents with repeated passages cut out of `text`; `n_chars`, if there, tells the new length.

    Every row stays, if with empty text. Of a character cut in two, nothing stays.
    """

    @F.arrow_udf("string")
    def shortened(texts: pa.Array, known: pa.Array) -> pa.Array:
        return pa.array(["".join(p.decode("utf-8", "ignore") for p in parts) for parts in kept_parts(utf8(texts), known)], pa.string())

    cut = with_known_repeats(documents).withColumn("text", F.when(F.col("text").isNotNull(), shortened("text", "_known")))
    if "n_chars" in documents.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return cut.select(documents.columns)


def _by_document(found: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """(row, same, open): contents of repeated runs, one list for each step, and those of the last step to compare further."""
    found = found.groupBy("row").agg(
        F.collect_list(F.when(F.col("same"), F.col("content"))).alias("new"),
        F.collect_list(F.when(F.col("open"), F.col("content"))).alias("open"))
    if before is None:
        return found.select("row", F.array("new").alias("same"), "open")
    none = F.array().cast("array<long>")
    return before.drop("open").join(found, "row", "left").select(
        "row", F.concat("same", F.array(F.coalesce("new", none))).alias("same"), F.coalesce("open", none).alias("open"))


def _with_known(documents: DataFrame, known: DataFrame) -> DataFrame:
    known = known.select("row", F.struct("same", "open").alias("_known"))
    return documents.join(known, F.col("_row") == F.col("row"), "left").drop(known["row"])


def _contents(lists: pa.Array, low: int, high: int) -> np.ndarray:
    """The contents in the lists of some rows. What is known of a content holds for every text that has it."""
    return np.unique(lists.slice(low, high - low).flatten().to_numpy(zero_copy_only=False).astype(np.int64)).view(np.uint64)


def find_spans(texts: list[bytes], same: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number of the text, start, end) of each repeated byte range, in order.

    `same` has for each text, or null, a list for each length in GRAMS of the contents of its repeated runs.
    """
    rows, places = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for step, size in enumerate(GRAMS):
        lists = pc.list_element(same, step)
        chosen = np.flatnonzero(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
        lists, own = lists.take(pa.array(chosen)), [texts[i] for i in chosen]
        for low, high in byte_blocks(own, BLOCK_BYTES):
            block = Block(own[low:high])
            runs = Runs(block, size)
            at = runs.strings(among(runs.content(), _contents(lists, low, high)))
            row = block.rows(at)
            rows.append(chosen[row + low])
            places.append(at - block.starts[row])
    row, at = np.concatenate(rows), np.concatenate(places)
    order = np.lexsort((at, row))
    row, at = row[order], at[order]
    first = np.flatnonzero(np.append(True, (np.diff(at) > MIN_MATCH) | (np.diff(row) > 0))[: len(at)])
    final = np.append(first[1:], len(at))[: len(first)] - 1
    return row[first], at[first], at[final] + MIN_MATCH


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: bytes, removed bytes, removed runs and the hash of what is left."""
    found = with_known_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def measured(texts: pa.Array, known: pa.Array) -> pa.Array:
        rows = utf8(texts)
        parts = kept_parts(rows, known)
        kept = [b"".join(x) for x in parts]
        return pa.StructArray.from_arrays(
            [pa.array([len(x) for x in rows], pa.int64()),
             pa.array([len(x) - len(k) for x, k in zip(rows, kept, strict=True)], pa.int64()),
             pa.array([len(x) - 1 for x in parts], pa.int64()),
             pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())],
            ["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return found.select("doc_id", measured("text", "_known").alias("m")).select("doc_id", "m.*")
