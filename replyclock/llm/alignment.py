"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text into byte ranges. Tokens of the two that share a byte
are linked, and places where tokens of both end cut the text into groups that
either tokenizer can spell alone. Counts of linked ids over the whole corpus then
tell which token of one vocabulary best stands for one of the other, as is needed
to move embeddings or predicted probabilities between models.

In each batch, `pandas.merge_asof`, keyed by document, finds for each token's
first byte the other side's token that covers it. Two ranges overlap exactly if
one covers the first byte of the other, so both directions together give all links.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyclock.llm.texts import byte_blocks, read_table
from replyclock.session import new_run_folder

#: How the byte-level vocabulary's tokenizer splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What stands for a space in the piece vocabulary.
SPACE = "▁"
#: A pair of ids is frequent if it holds at least this part of all links; there can't be more such pairs than this.
FREQUENT = 1 << 17
#: Texts and bytes of text worked on at a time, so that a task needs little memory.
ROWS, BLOCK_BYTES = 500, 1 << 18


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.array([len(x) for x in ids], np.int64)
    return np.fromiter(chain.from_iterable(ids), np.int64, int(counts.sum())), counts


class Vocabulary:
    """Bytes that each id stands for."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)


class BytePairs(Vocabulary):
    """A byte-level vocabulary, from the text of a tokenizer.json file. Special tokens in texts are plain text."""

    def __init__(self, description: str) -> None:
        model = json.loads(description)["model"]
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items()}
        merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
        if merged != sorted(merged) or any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("the vocabulary must hold every byte and have its ids in the order of its merges")
        super().__init__([t for t, _ in sorted(ranks.items(), key=lambda item: item[1])])
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, each after a space, their number in each text, and whether they give its bytes back: always."""
        return *_flat([self._encoding.encode_ordinary(" " + text) for text in texts]), np.ones(len(texts), bool)


class Pieces(Vocabulary):
    """A vocabulary of text pieces with single bytes for all else, from the content of a model file."""

    def __init__(self, model: bytes) -> None:
        self._processor = processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        super().__init__([
            bytes([int(processor.id_to_piece(i)[3:5], 16)]) if processor.is_byte(i)
            else processor.id_to_piece(i).replace(SPACE, " ").encode() for i in range(processor.get_piece_size())])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As `BytePairs.encode`. Texts with the sign for a space don't give their bytes back, nor do a few others."""
        ids = self._processor.encode(texts, num_threads=1)
        exact = [b"".join(map(self.tokens.__getitem__, own)) == b" " + text.encode() for own, text in zip(ids, texts, strict=True)]
        return *_flat(ids), np.array(exact, bool)


@dataclass
class Aligned:
    """Tokens of some texts, end to end, with links between them as numbers of tokens."""

    ids: tuple[np.ndarray, np.ndarray]
    #: Where each text's tokens begin, and where the last one's end.
    starts: tuple[np.ndarray, np.ndarray]
    #: Linked tokens: numbers of the first and of the second side's.
    links: tuple[np.ndarray, np.ndarray]
    #: Whether both tokens of a link end at the same byte, and so end a group.
    closing: np.ndarray

    def link_rows(self) -> np.ndarray:
        """The text of each link."""
        return np.searchsorted(self.starts[0], self.links[0], "right") - 1


def align(texts: list[str], a: Vocabulary, b: Vocabulary) -> Aligned:
    """Tokens of each text after a leading space. A text whose bytes either side can't give back has no tokens."""
    sides = [v.encode(texts) for v in (a, b)]
    exact = np.array([t != "" for t in texts], bool) & sides[0][2] & sides[1][2]
    frames, flat, starts, ends = [], [], [], []
    for vocabulary, (ids, counts, _) in zip((a, b), sides, strict=True):
        ids, counts = ids[np.repeat(exact, counts)], np.where(exact, counts, 0)
        own = np.cumsum(vocabulary.lengths[ids])
        frames.append(pd.DataFrame({"start": own - vocabulary.lengths[ids], "token": np.arange(len(ids)),
                                    "document": np.repeat(np.arange(len(texts)), counts)}))
        flat.append(ids)
        ends.append(own)
        starts.append(np.append(0, np.cumsum(counts)))
    covering = pd.merge_asof(*frames, on="start", by="document", suffixes=("_a", "_b"))
    inside = pd.merge_asof(*frames[::-1], on="start", by="document", suffixes=("_b", "_a"))
    first, second = (inside[f"token_{side}"].to_numpy() for side in "ab")
    new = frames[0]["start"].to_numpy()[first] != inside["start"].to_numpy()  # the others are known from the first direction
    links = [np.concatenate([covering[f"token_{side}"].to_numpy(), own[new]]) for side, own in (("a", first), ("b", second))]
    return Aligned((flat[0], flat[1]), (starts[0], starts[1]), (links[0], links[1]), ends[0][links[0]] == ends[1][links[1]])


@lru_cache(maxsize=4)
def _written(size: int) -> list[str]:
    """Each id below `size` with each sign that can follow it."""
    return [f"{i}{sign}" for i in range(size) for sign in ",|;"]


def group_texts(found: Aligned) -> list[str]:
    """Each text's groups as `a1,a2|b1;a3|b2,b3`: ids of both sides, in order."""
    last = [np.zeros(len(ids), bool) for ids in found.ids]
    for side in (0, 1):
        last[side][found.links[side][found.closing]] = True
    group = [np.cumsum(x) - x for x in last]  # of each token
    sizes = [np.bincount(g, minlength=int(found.closing.sum())) for g in group]
    before = [np.append(0, np.cumsum(x)) for x in sizes]
    # The second side's tokens of a group follow the first side's.
    places = [np.arange(len(group[0])) + before[1][group[0]], np.arange(len(group[1])) + before[0][group[1] + 1]]
    mark = np.zeros(len(group[0]) + len(group[1]), np.int64)
    mark[places[0]] = np.where(last[0], 1, 0)
    mark[places[1]] = np.where(last[1], 2, 0)
    tokens = np.zeros(len(mark), np.int64)
    for side in (0, 1):
        tokens[places[side]] = found.ids[side]
    written = _written(1 << int(tokens.max(initial=0)).bit_length())
    parts = list(map(written.__getitem__, (3 * tokens + mark).tolist()))
    ends = found.starts[0] + found.starts[1]
    return ["".join(parts[i:j])[:-1] for i, j in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


def linked_ids(found: Aligned, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, pair, times) for the different linked ids of each text; a pair is the first id times `size` plus the second."""
    pairs = found.ids[0][found.links[0]] * size + found.ids[1][found.links[1]]
    base = int(pairs.max(initial=0)) + 1
    keys, times = np.unique(found.link_rows() * base + pairs, return_counts=True)
    return keys // base, keys % base, times


@lru_cache(maxsize=1)
def _vocabularies(byte_pairs: str, pieces: bytes) -> tuple[BytePairs, Pieces]:
    """Both vocabularies, read once by each Python process."""
    return BytePairs(byte_pairs), Pieces(pieces)


def aligned_documents(documents: DataFrame, byte_pairs: str, pieces: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups, pairs): how two tokenizers' tokens of each text fit together.

    `byte_pairs` is the path of a byte-level tokenizer.json, `pieces` that of a
    SentencePiece model; the driver reads both. `groups` is the hash of
    `group_texts`, empty without tokens; `pairs` gives the different linked ids
    and how often each is linked. Null and empty texts have no tokens.
    """
    with open(byte_pairs, encoding="utf-8") as description, open(pieces, "rb") as model:
        shared = documents.sparkSession.sparkContext.broadcast((description.read(), model.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _vocabularies(*shared.value)
        for rows in (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS)):
            texts = [t or "" for t in rows["text"].to_pylist()]
            for low, high in byte_blocks(texts, BLOCK_BYTES):
                found = align(texts[low:high], a, b)
                n, links = high - low, found.link_rows()
                row, pairs, times = linked_ids(found, len(b.tokens))
                hashed = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in group_texts(found)]
                offsets = pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32())
                entries = pa.StructArray.from_arrays([pa.array(pairs), pa.array(times, pa.int64())], ["pair", "times"])
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].slice(low, n), *(pa.array(np.diff(s)) for s in found.starts),
                     pa.array(np.bincount(links[found.closing], minlength=n)), pa.array(np.bincount(links, minlength=n)),
                     pa.array(hashed, pa.string()), pa.ListArray.from_arrays(offsets, entries)],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs"])

    return documents.select("doc_id", "text").mapInArrow(
        aligned, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
                 "pairs array<struct<pair: long, times: long>>")


def pair_counts(aligned: DataFrame, size: int) -> DataFrame:
    """(pair, links, best): how often ids are linked in all texts, and whether the second has no more frequent partner."""
    counts = aligned.select(F.inline("pairs")).groupBy("pair").agg(F.sum("times").alias("links"))
    second = (F.col("pair") % size).alias("second")
    most = counts.groupBy(second).agg(F.max("links").alias("most"))
    # One row per id of a vocabulary: never more than `size`.
    return counts.withColumn("second", F.col("pair") % size).join(F.broadcast(most), "second").select(
        "pair", "links", (F.col("links") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame, size: int) -> DataFrame:
    """`aligned`, read from a table, with n_best and count_sum instead of `pairs`.

    n_best tells how many of a text's links are to the most frequent partner of
    their second id, ties included, and count_sum adds up the corpus-wide counts
    of all its links. Frequent pairs are looked up in memory, and only the others
    are joined, so no join key holds many rows.
    """
    counts = pair_counts(aligned, size).checkpoint()
    total = counts.agg(F.sum("links")).first()[0] or 0
    frequent = counts.filter(F.col("links") >= total / FREQUENT)
    table = frequent.orderBy("pair").toPandas()  # at most FREQUENT rows, since their links add up to no more than all
    shared = aligned.sparkSession.sparkContext.broadcast(
        (table["pair"].to_numpy(np.int64), table["links"].to_numpy(np.int64), table["best"].to_numpy(bool)))

    @F.arrow_udf("n_best long, count_sum long, rare array<struct<pair: long, times: long>>")
    def looked_up(lists: pa.Array) -> pa.Array:
        known, links, best = shared.value
        entries = lists.flatten()
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        pair, times = (entries.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
        at = np.minimum(np.searchsorted(known, pair), max(0, len(known) - 1))
        hit = known[at] == pair if len(known) else np.zeros(len(pair), bool)
        sums = []
        for value in (best, links):
            running = np.append(0, np.cumsum(np.where(hit, times * (value[at] if len(known) else 0), 0)))
            edges = np.searchsorted(row, np.arange(len(lists) + 1))
            sums.append(pa.array(np.diff(running[edges]), pa.int64()))
        offsets = pa.array(np.searchsorted(row[~hit], np.arange(len(lists) + 1)), pa.int32())
        rare = pa.ListArray.from_arrays(offsets, entries.filter(pa.array(~hit)))
        return pa.StructArray.from_arrays([*sums, rare], ["n_best", "count_sum", "rare"])

    aligned = aligned.withColumn("_row", F.monotonically_increasing_id()).withColumn("_found", looked_up("pairs")).drop("pairs")
    rare = aligned.select("_row", F.inline("_found.rare")).join(counts, "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"), F.sum(F.col("times") * F.col("links")).alias("_sum"))
    return aligned.join(rare, "_row", "left").select(
        *[c for c in aligned.columns if c[0] != "_"],
        (F.col("_found.n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("_found.count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"))


def align_tokenizers(documents: DataFrame, byte_pairs: str, pieces: str) -> DataFrame:
    """One row per document: tokens, groups and links of two tokenizers (see `aligned_documents`, `with_link_counts`).

    The texts are encoded once; what is linked is written to the shared folder
    of the session and read twice.
    """
    spark, folder = documents.sparkSession, new_run_folder(documents.sparkSession, "token-links")
    aligned_documents(documents, byte_pairs, pieces).write.parquet(folder)
    with open(pieces, "rb") as model:
        size = sentencepiece.SentencePieceProcessor(model_proto=model.read()).get_piece_size()
    return with_link_counts(spark.read.parquet(folder), size)


def token_alignment(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a piece vocabulary over all documents; `tokenizers` defaults to TOKENIZER_DIR."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    found = align_tokenizers(read_table(spark, sf_dir, "documents"), f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
    return found.withColumnRenamed("groups", "groups_sha256")
