"""Document fingerprints by context-triggered piecewise hashing.

A hash of the last few bytes decides where a chunk ends, so an edit moves only
the chunk borders near it. Each chunk gives one character. Two signatures are
kept, for a block size and for twice that, so that texts of somewhat different
length still have one block size in common. Likeness is the share of both
signatures that an optimal alignment matches.

A text that repeats itself may end a chunk in every repeat. Neighbouring chunks then
share a character, so that no signature is longer than LONGEST and yet every byte
counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyclock.llm.texts import read_table, utf8

#: Bytes that decide on a chunk border; smallest block size; signature length aimed at.
CONTEXT, LEAST_BLOCK, SIGNATURE = 7, 4, 64
LONGEST = 4 * SIGNATURE
_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_MIX = np.uint32(0x9E3779B1)


def fingerprint(text: bytes) -> str:
    """`block:signature:signature at twice the block`. An empty text gives empty signatures."""
    block = LEAST_BLOCK
    while block * SIGNATURE < len(text):
        block *= 2
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    rolling = np.zeros(len(data), np.uint32)
    for k in range(min(CONTEXT, len(data))):
        rolling[k:] += data[: len(data) - k] * np.uint32(pow(31, k + 1, 1 << 32))
    rolling *= _MIX
    rolling ^= rolling >> np.uint32(15)
    own, twice = _chunks(rolling, block), _chunks(rolling, 2 * block)
    least = LEAST_BLOCK if len(text) <= LEAST_BLOCK * SIGNATURE else 1  # at 1, every byte ends a chunk
    while len(own) < SIGNATURE // 2 and block > least:  # a text that repeats itself has few contexts that could end a chunk
        block //= 2
        own, twice = _chunks(rolling, block), own
    if len(own) > LONGEST:
        together = 2
        while len(own) > together * LONGEST:
            together *= 2
        block *= together
        own, twice = _joined(own, together), _joined(own, 2 * together)
    return f"{block}:{_written(own)}:{_written(twice)}"


def _chunks(rolling: np.ndarray, block: int) -> np.ndarray:
    """The sum over each chunk's contexts."""
    if not len(rolling):
        return rolling
    ends = np.flatnonzero(rolling % np.uint32(block) == block - 1) + 1
    return np.add.reduceat(rolling, np.concatenate([[0], ends[ends < len(rolling)]]), dtype=np.uint32)


def _joined(chunks: np.ndarray, together: int) -> np.ndarray:
    """Sums of so many chunks each. The order within them doesn't count, as an edit before them may shift it."""
    return np.add.reduceat(chunks, np.arange(0, len(chunks), together), dtype=np.uint32)


def _written(chunks: np.ndarray) -> str:
    """A character for each chunk."""
    return _ALPHABET[chunks * _MIX >> np.uint32(26)].tobytes().decode()


def likeness(a: str, b: str) -> float:
    """0 to 1 from the edit distance of the signatures at a block size that both have; 0 if they share none."""
    if a == b:
        return 1.0
    (block_a, *own_a), (block_b, *own_b) = a.split(":"), b.split(":")
    block_a, block_b = int(block_a), int(block_b)
    pairs = [(x, y) for i, x in enumerate(own_a) for j, y in enumerate(own_b) if block_a << i == block_b << j]
    return max((1 - edit_distance(x, y) / (len(x) + len(y)) for x, y in pairs if x and y), default=0.0)


def edit_distance(a: str, b: str) -> int:
    """Insertions and deletions that turn a into b, by the bit-parallel longest common subsequence."""
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full = state = (1 << len(a)) - 1
    for c in b:
        held = state & places.get(c, 0)
        state = (state + held | state - held) & full
    return len(a) + len(b) - 2 * (len(a) - state.bit_count())


def in_descending_order(documents: DataFrame) -> DataFrame:
    """(doc_id, text, part, copy): documents by descending doc_id, in partitions that follow each other.

    Rows with copy 1 come last in a partition: the document that follows its last
    one, which is the first of the next partition and, after the very last
    document, the very first. Rows with the same id are ordered by their text.
    """
    n = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.5], 10_000)
    cuts = sorted(set(documents.agg(wanted).first()[0] or []))
    part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c >= F.col("doc_id"))) if cuts else F.lit(0)
    heads = documents.groupBy(part.alias("part")).agg(F.max("doc_id").alias("head")).filter("head is not null")
    heads = sorted(tuple(row) for row in heads.collect())  # one id for each partition
    before = F.create_map(*[F.lit(x) for i, (_, head) in enumerate(heads) for x in (head, heads[i - 1][0])])
    also = F.try_element_at(before, F.coalesce("doc_id", F.lit(0))) if heads else F.lit(None).cast("int")
    own = F.struct(part.alias("part"), F.lit(0).alias("copy"))
    places = F.array_compact(F.array(own, F.when(also.isNotNull(), F.struct(also.alias("part"), F.lit(1).alias("copy")))))
    dealt = documents.select("doc_id", "text", F.inline(places)).repartitionById(len(cuts) + 1, F.col("part"))
    return dealt.sortWithinPartitions("copy", F.desc("doc_id"), "text")


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by the beginning of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint of each document and of its `edited` form, with their likeness to it and to the next document.

    Null text counts as empty. A document without any other follows itself.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for doc, text, copy in zip(batch["doc_id"].to_pylist(), utf8(batch["text"]), batch["copy"].to_pylist(), strict=True):
                now = (doc, text.decode(), fingerprint(text), copy)
                if last and not last[3]:
                    rows.append(row(last, now))
                last = now
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
        if last and not last[3]:  # only where ids are null is there no copy at the end
            yield pa.RecordBatch.from_pylist([row(last, last)], schema)

    def row(own: tuple, following: tuple) -> dict:
        text = edited(own[1], following[1]).encode()
        mark = fingerprint(text)
        values = (own[0], len(own[1]), hashlib.sha256(text).hexdigest(), own[2], mark,
                  likeness(own[2], mark), likeness(own[2], following[2]))
        return dict(zip(schema.names, values, strict=True))

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])
    kind = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")
    return in_descending_order(documents).select("doc_id", "text", "copy").mapInArrow(compared, kind)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, tested on edits made from the documents themselves."""
    return compare_with_edits(read_table(spark, sf_dir, "documents"))
