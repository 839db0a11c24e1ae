"""Shared helpers: reading the text tables and handing whole texts to numpy in blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text worked on at a time inside a task, so that numpy's temporaries stay small.
BLOCK_BYTES = 1 << 19

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the id's decimal text, modulo the divisor: a stable split of documents into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def sample_ids(rows: DataFrame, n: int, *columns: str) -> DataFrame:
    """At most n rows, chosen by a hash of doc_id: the same rows on every run.

    Only the narrow columns named are sorted; join the result to the texts afterwards.
    """
    return rows.select("doc_id", *columns).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)


def sampled_texts(documents: DataFrame, chosen: DataFrame) -> pd.DataFrame:
    """Texts of the chosen ids, on the driver. `chosen` must come from `sample_ids`, which bounds it."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # A repeated id keeps one row, so that the sample stays within its bound.
    chosen = chosen.dropDuplicates(["doc_id"])
    rows = texts.join(F.broadcast(chosen), "doc_id").toPandas()
    return rows.sort_values(["doc_id", "text"]).drop_duplicates("doc_id").reset_index(drop=True)


def utf8(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null becomes empty."""
    return [x or b"" for x in column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()]


def split_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


def byte_blocks(texts: list[bytes], block: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges [start, end) of texts with about `block` bytes each; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > block:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Adam:
    """Adam steps on a dict of numpy arrays, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float) -> None:
        self.weights, self.rate, self.t = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.t += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            scale = self.rate * np.sqrt(1 - 0.999**self.t) / (1 - 0.9**self.t)
            self.weights[k] -= scale * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)
