"""Language identification: a bidirectional gated recurrent network over bytes, in numpy.

The network reads windows of a text forwards and backwards, gives every byte
position a probability for each language, and the document gets the mean over
its positions. It is trained by backpropagation through time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replyclock.llm.texts import Adam, byte_blocks, id_remainder, read_table, sampled_texts, utf8

#: Bytes that the network reads in one window; texts are cut into such windows without gaps.
WINDOW = 64
#: Units for each reading direction.
UNITS = 8
UNDETERMINED = "und"


@dataclass
class LanguageNetwork:
    """`languages` in the order of the outputs; weights by name, `f_` for forwards and `b_` for backwards."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, languages: list[str], seed: int = 7) -> LanguageNetwork:
        rng, w = np.random.default_rng(seed), {}
        for way in "fb":
            # Rows: the update gate's units, the reset gate's, the candidate state's.
            w[f"{way}_byte"] = rng.normal(0, 0.3, (3 * UNITS, 256)).astype(np.float32)
            w[f"{way}_state"] = rng.normal(0, UNITS**-0.5, (3 * UNITS, UNITS)).astype(np.float32)
            w[f"{way}_out"] = rng.normal(0, 0.3, (len(languages), UNITS)).astype(np.float32)
        return cls(languages, w | {"bias": np.zeros((len(languages), 1), np.float32)})

    def read(self, windows: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States after each byte, as (positions, units, windows); `keep` collects what training needs."""
        by_byte, by_state = self.weights[f"{way}_byte"], self.weights[f"{way}_state"]
        n = windows.shape[1]
        states, h = np.empty((len(windows), UNITS, n), np.float32), np.zeros((UNITS, n), np.float32)
        for t in range(len(windows)) if way == "f" else reversed(range(len(windows))):
            # A lookup without bounds checks is several times faster; every byte is in range.
            seen = by_byte.take(windows[t], 1, out=np.empty((3 * UNITS, n), np.float32), mode="clip")
            held = by_state @ h
            gates = seen[: 2 * UNITS]
            gates += held[: 2 * UNITS]
            # The logistic gates as half of one plus tanh.
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            z, r, new = gates[:UNITS], gates[UNITS:], seen[2 * UNITS :]
            new += r * held[2 * UNITS :]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((t, h, z, r, held[2 * UNITS :], new))
            h = np.subtract(h, new, out=states[t])
            h *= z
            h += new
        return states

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """(positions, languages, windows): each position's probability of each language."""
        return self.from_states(self.read(windows, "f"), self.read(windows, "b"))

    def from_states(self, forwards: np.ndarray, backwards: np.ndarray) -> np.ndarray:
        w = self.weights
        logits = w["f_out"] @ forwards
        logits += w["b_out"] @ backwards
        logits += w["bias"]
        logits -= logits.max(1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(1, keepdims=True)
        return logits

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """The mean probabilities over all positions of each text; equal shares for an empty text."""
        sums = np.zeros((len(texts), len(self.languages)))
        for start, end in byte_blocks(texts, 1 << 17):
            sizes = np.array([len(x) for x in texts[start:end]])
            counts = -(-sizes // WINDOW)
            if not counts.sum():
                continue
            data = b"".join(x.ljust(c * WINDOW, b"\0") for x, c in zip(texts[start:end], counts, strict=True))
            windows = np.frombuffer(data, np.uint8).reshape(-1, WINDOW).T
            of_text = np.repeat(np.arange(start, end), counts)
            for at in range(0, windows.shape[1], 2048):  # a very long text comes in several parts
                part = np.ascontiguousarray(windows[:, at : at + 2048])
                total = (self.probabilities(part) * (part != 0)[:, None]).sum(0)
                np.add.at(sums, of_text[at : at + 2048], total.T)
        whole = sums.sum(1, keepdims=True)
        return np.where(whole > 0, sums / np.maximum(whole, 1e-9), 1 / max(1, len(self.languages)))


def gradients(network: LanguageNetwork, windows: np.ndarray, target: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    """Backpropagation through time of the cross-entropy summed over all positions.

    windows (positions, windows); target (windows,) the language's number;
    weight (positions, windows), zero for padding.
    """
    w, kept = network.weights, {"f": [], "b": []}
    states = {way: network.read(windows, way, kept[way]) for way in "fb"}
    error = network.from_states(states["f"], states["b"])
    error[:, target, np.arange(len(target))] -= 1
    error *= weight[:, None]
    slopes = {"bias": error.sum((0, 2))[:, None]}
    one_hot = (windows.reshape(-1, 1) == np.arange(256, dtype=np.uint8)).astype(np.float32)
    for way in "fb":
        slopes[f"{way}_out"] = np.einsum("tkn,tun->ku", error, states[way], optimize=True)
        into = w[f"{way}_out"].T @ error
        seen = np.empty((len(windows), 3 * UNITS, windows.shape[1]), np.float32)
        by_state, later = np.zeros_like(w[f"{way}_state"]), 0
        for t, before, z, r, inner, new in reversed(kept[way]):
            h = into[t] + later
            dn = h * (1 - z) * (1 - new * new)
            # tanh takes the gates' sums unhalved, so their slope is twice that of the logistic function.
            seen[t] = np.concatenate([h * (before - new) * z * (1 - z) * 2, dn * inner * r * (1 - r) * 2, dn])
            held = seen[t].copy()
            held[2 * UNITS :] *= r
            by_state += held @ before.T
            later = h * z + w[f"{way}_state"].T @ held
        slopes[f"{way}_state"] = by_state
        slopes[f"{way}_byte"] = seen.transpose(1, 0, 2).reshape(3 * UNITS, -1) @ one_hot
    return slopes


def train(texts: list[bytes], languages: list[str], steps: int = 250, batch: int = 128, seed: int = 7) -> LanguageNetwork:
    """Fit the network on random windows of the texts; every language weighs the same."""
    names = sorted(set(languages))
    network, rng = LanguageNetwork.untrained(names, seed), np.random.default_rng(seed)
    members = [[x for x, lang in zip(texts, languages, strict=True) if lang == name and x] for name in names]
    members = [(i, m) for i, m in enumerate(members) if m]
    if len(members) < 2:
        return network
    adam = Adam(network.weights, 0.02)
    for step in range(steps):
        adam.rate = 0.02 * (1 - step / steps) + 1e-4
        windows, target = np.zeros((batch, WINDOW), np.uint8), np.empty(batch, int)
        for i in range(batch):
            target[i], own = members[(step * batch + i) % len(members)]
            text = own[rng.integers(len(own))]
            at = int(rng.integers(max(1, len(text) - WINDOW + 1)))
            part = text[at : at + WINDOW]
            windows[i, : len(part)] = np.frombuffer(part, np.uint8)
        weight = (windows != 0).astype(np.float32).T / windows.size
        adam.step(gradients(network, np.ascontiguousarray(windows.T), target, weight))
    return network


def sample_languages(documents: DataFrame, n: int, per_language: int) -> DataFrame:
    """(doc_id, lang) of at most n documents, every language's first ones before any second ones, by a hash of doc_id."""
    known, order = documents.filter("lang is not null").select("doc_id", "lang"), (F.xxhash64("doc_id"), F.col("doc_id"))
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(n)
    # Of a common language only about twice the rows wanted go on, so that no task gets all of them.
    share = order[0] / F.lit(2.0**64) + 0.5
    few = known.join(F.broadcast(sizes), "lang").filter(share * F.col("count") <= 2 * per_language)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    few = few.select("doc_id", "lang", place.alias("place")).filter(F.col("place") <= per_language)
    return few.orderBy("place", *order).limit(n).drop("place")


def fit(documents: DataFrame, max_documents: int = 4000, per_language: int = 1000) -> LanguageNetwork:
    """Train on at most `max_documents` documents, shared evenly by the languages; a table without any gives no languages."""
    rows = sampled_texts(documents, sample_languages(documents, max_documents, per_language))
    return train([x.encode() for x in rows["text"]], list(rows["lang"]))


def identify(documents: DataFrame, network: LanguageNetwork) -> DataFrame:
    """All columns of documents and `language` (code, score).

    A text that is null or has no letter is `und` with score 0. An input column
    named `language` is replaced.
    """
    documents = documents.drop("language")
    shared = documents.sparkSession.sparkContext.broadcast((network.languages, network.weights))

    @F.arrow_udf("code string, score double")
    def labelled(texts: pa.Array) -> pa.Array:
        ready, rows = LanguageNetwork(*shared.value), utf8(texts)
        lettered = np.array([any(c.isalpha() for c in x.decode("utf-8", "ignore")) for x in rows], bool)
        if not ready.languages:
            lettered[:] = False
        codes, scores = np.full(len(rows), UNDETERMINED, object), np.zeros(len(rows))
        if lettered.any():
            p = ready.predict([x for x, ok in zip(rows, lettered, strict=True) if ok])
            codes[lettered] = np.array(ready.languages, object)[p.argmax(1)]
            scores[lettered] = p.max(1)
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(scores)], ["code", "score"])

    return documents.withColumn("language", labelled("text"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify every document's language; ids whose crc32 leaves 2 when divided by four are held out."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder("doc_id", 4) == 2
    network = fit(documents.filter(~held_out))
    return identify(documents.select("doc_id", "text"), network).select(
        "doc_id", held_out.alias("held_out"), F.col("language.code").alias("lang_pred"), F.col("language.score").alias("score")
    )
