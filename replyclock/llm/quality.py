"""Quality classifier: a convolutional network over bytes, trained and applied in numpy.

Learned filters slide over the whole text in overlapping chunks. Each filter
keeps its strongest response anywhere in the document, and a logistic unit
combines these maxima into one probability of good quality.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyclock.llm.texts import Adam, id_remainder, read_table, sample_ids, sampled_texts, sigmoid, utf8

#: Filters read SPAN * STRIDE bytes and move on by STRIDE.
STRIDE, SPAN = 4, 4
EMBEDDING, FILTERS = 3, 16
#: Bytes of a document read at a time. Chunks overlap, so that no filter position is lost.
CHUNK = 1 << 14
#: A position counts as repeated if its four bytes also stand this many bytes before it.
LAGS = range(2, 25)
_AROUND = -(-LAGS[-1] // STRIDE) * STRIDE


@dataclass
class ByteNetwork:
    """Weights of the network. `bytes` embeds each byte value; the last input channel marks repeats."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, seed: int = 7) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        fan = STRIDE * (EMBEDDING + 1) * SPAN
        return cls({
            "bytes": rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
            "filters": rng.normal(0, fan**-0.5, (SPAN, STRIDE * (EMBEDDING + 1), FILTERS)).astype(np.float32),
            "bias": np.zeros(FILTERS, np.float32),
            "out": rng.normal(0, 0.3, FILTERS).astype(np.float32),
            "out_bias": np.zeros(1, np.float32),
        })

    def inputs(self, text: np.ndarray) -> np.ndarray:
        """One row per STRIDE bytes: their embeddings and repeat marks."""
        rows = np.zeros((256, EMBEDDING + 1), np.float32)
        rows[:, :EMBEDDING] = self.weights["bytes"]
        # A row of four floats is looked up as one 16-byte number, which is several times faster.
        x = rows.view(np.complex128)[:, 0].take(text).view(np.float32).reshape(-1, EMBEDDING + 1)
        x[:, EMBEDDING] = repeat_marks(text)
        return x.reshape(-1, STRIDE * (EMBEDDING + 1))

    def responses(self, x: np.ndarray) -> np.ndarray:
        """Every filter at every position."""
        n, w = len(x) - SPAN + 1, self.weights["filters"]
        total = x[:n] @ w[0]
        for k in range(1, SPAN):
            total += x[k : k + n] @ w[k]
        return total

    def pooled(self, text: bytes) -> np.ndarray:
        """The strongest response of each filter over the whole text, chunk by chunk."""
        data, most = padded(text), np.full(FILTERS, -np.inf, np.float32)
        step = CHUNK - (SPAN - 1) * STRIDE
        for at in range(0, max(1, len(data) - (SPAN - 1) * STRIDE), step):
            # A few bytes around the chunk, so that repeats are marked as in the whole text.
            before = min(at, _AROUND)
            x = self.inputs(data[at - before : at + CHUNK + STRIDE])[before // STRIDE :][: CHUNK // STRIDE]
            most = np.maximum(most, self.responses(x).max(0))
        return most

    def score(self, text: bytes) -> float:
        hidden = np.maximum(self.pooled(text) + self.weights["bias"], 0)
        return float(sigmoid(hidden @ self.weights["out"] + self.weights["out_bias"][0]))


def padded(text: bytes) -> np.ndarray:
    """The text as an array, filled up with zero bytes to whole strides and at least one filter position."""
    size = max(SPAN * STRIDE, -(-len(text) // STRIDE) * STRIDE)
    return np.frombuffer(text.ljust(size, b"\0"), np.uint8)


def repeat_marks(text: np.ndarray) -> np.ndarray:
    """1 where four bytes repeat those shortly before them, as in a word said again and again."""
    marks = np.zeros(len(text), bool)
    codes = np.zeros(len(text), np.uint32)
    for k in range(4):
        codes[: len(text) - k] |= text[k:].astype(np.uint32) << np.uint32(8 * k)
    for lag in LAGS:
        marks[lag:] |= codes[lag:] == codes[:-lag]
    return marks & (codes != 0)


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 8, batch: int = 32, seed: int = 7) -> ByteNetwork:
    """Fit the network to whole labelled texts; each batch's gradient flows through the pooled positions."""
    network, rng = ByteNetwork.untrained(seed), np.random.default_rng(seed)
    if not len(texts):
        return network
    w, width = network.weights, EMBEDDING + 1
    adam = Adam(w, 0.01)
    # Both classes weigh the same, whatever their shares.
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    for epoch in range(epochs):
        adam.rate = 0.01 * (1 - epoch / epochs)
        order = rng.permutation(len(texts))
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            windows = np.empty((len(chosen), FILTERS, SPAN * STRIDE), np.uint8)
            marks = np.empty((len(chosen), FILTERS, SPAN * STRIDE), np.float32)
            for i, k in enumerate(chosen):
                data = padded(texts[k])
                x = network.inputs(data)
                at = network.responses(x).argmax(0)[:, None] * STRIDE + np.arange(SPAN * STRIDE)
                windows[i] = data[at]
                marks[i] = x.reshape(-1, width)[at, EMBEDDING]
            x = np.concatenate([w["bytes"][windows], marks[..., None]], -1)
            x = x.reshape(len(chosen), FILTERS, -1)
            flat = w["filters"].reshape(-1, FILTERS)
            raw = np.einsum("dfi,if->df", x, flat) + w["bias"]
            hidden = np.maximum(raw, 0)
            error = (sigmoid(hidden @ w["out"] + w["out_bias"][0]) - labels[chosen]) * weight[chosen] / len(chosen)
            back = error[:, None] * w["out"] * (raw > 0)
            into = (back[:, :, None] * flat.T).reshape(*windows.shape, width)[..., :EMBEDDING]
            embedded = np.zeros_like(w["bytes"])
            np.add.at(embedded, windows, into)
            adam.step({
                "bytes": embedded, "filters": np.einsum("dfi,df->if", x, back).reshape(w["filters"].shape),
                "bias": back.sum(0), "out": hidden.T @ error + 1e-4 * w["out"], "out_bias": np.array([error.sum()]),
            })
    return network


def fit(documents: DataFrame, labels: DataFrame, per_class: int = 1500) -> ByteNetwork:
    """Train on at most `per_class` documents of each label. Labels other than 0 and 1 are ignored."""
    chosen = [sample_ids(labels.filter(F.col("quality") == q), per_class, "quality") for q in (0, 1)]
    rows = sampled_texts(documents, chosen[0].unionByName(chosen[1]))
    return train([x.encode() for x in rows["text"]], rows["quality"].to_numpy(np.float32))


def score(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """All columns of documents and `quality_score` (0 to 1). Null text scores as empty text.

    A column of that name in the input is replaced.
    """
    documents = documents.drop("quality_score")
    shared = documents.sparkSession.sparkContext.broadcast(network.weights)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        ready = ByteNetwork(shared.value)
        return pa.array([ready.score(x) for x in utf8(texts)], pa.float64())

    return documents.withColumn("quality_score", scored("text"))


def learnable_labels(labels: DataFrame) -> DataFrame:
    """Labels outside the held-out fold: ids whose crc32 is no multiple of five."""
    return labels.filter(id_remainder("doc_id", 5) != 0)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; report the fold and the decision at 0.3 beside the score."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    network = fit(documents, learnable_labels(read_table(spark, sf_dir, "labels")))
    return score(documents, network).select(
        "doc_id",
        (id_remainder("doc_id", 5) == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"),
    )
