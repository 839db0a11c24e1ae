"""Toxicity classifier learned from confirmed toxic texts and unlabelled ones.

Non-negative positive-unlabelled learning: the unlabelled texts hold toxic ones
at a known share (the class prior), so their loss as negatives is corrected by
that share of the positives' loss, and the corrected part is kept from falling
below zero. No text has to be confirmed as harmless.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyclock.llm.texts import Adam, id_remainder, read_table, sample_ids, sampled_texts, sigmoid, split_words, utf8

#: Lengths in bytes of the word beginnings that count as features beside whole words.
STEMS = (6, 7)
#: A feature must stand in so many positive texts, and a text with it must be toxic with this probability at least.
MIN_TEXTS, MIN_POSTERIOR = 3, 0.5


@dataclass
class ToxicityModel:
    """A linear model over words and word beginnings present in a text."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: bytes) -> float:
        get = self.weights.get
        return float(sigmoid(self.bias + sum(get(f, 0.0) for f in features(text))))


def features(text: bytes) -> set[bytes]:
    """Whole words (ending in a space) and word beginnings of a text."""
    words = set(split_words(text))
    found = {w + b" " for w in words}
    for n in STEMS:
        found.update({w[:n] for w in words if len(w) >= n})
    return found


def train(positive: list[bytes], unlabelled: list[bytes], prior: float, max_features: int = 512,
          steps: int = 600) -> ToxicityModel:
    """Minimise the non-negative risk estimate with the logistic loss.

    Without positives every text gets the prior as its score.
    """
    prior = float(np.clip(prior, 1e-3, 0.5))
    model = ToxicityModel({}, float(np.log(prior / (1 - prior))))
    positive, unlabelled = sorted(set(positive)), sorted(set(unlabelled))  # a copy adds no evidence
    n, texts = len(positive), positive + unlabelled
    if not n or not unlabelled:
        return model
    toxic = Counter(f for x in positive for f in features(x))
    toxic = {f: k for f, k in toxic.items() if k >= MIN_TEXTS}
    rest = Counter(f for x in unlabelled for f in features(x) & toxic.keys())
    posterior = {f: prior * k / n / ((rest[f] + 0.5) / len(unlabelled)) for f, k in toxic.items()}
    # A feature has to stand in more positive texts than chance explains, given how many features there are to choose from.
    expected = {f: n * (rest[f] + 0.5) / len(unlabelled) for f in toxic}
    evidence = {f: k * math.log(k / expected[f]) - (k - expected[f]) for f, k in toxic.items()}
    certain = math.log(max(2, len(toxic)))
    kept = sorted((f for f, x in posterior.items() if x >= MIN_POSTERIOR and evidence[f] >= certain), key=lambda f: (-toxic[f], f))
    column = {f: i for i, f in enumerate(kept[:max_features])}
    x = np.zeros((len(texts), len(column)), np.float32)
    for i, text in enumerate(texts):
        x[i, [column[f] for f in features(text) & column.keys()]] = 1
    w = {"w": np.zeros(len(column), np.float32), "b": np.array([model.bias], np.float32)}
    adam, p, u = Adam(w, 0.05), x[:n], x[n:]
    for _ in range(steps):
        sp, su = sigmoid(p @ w["w"] + w["b"]), sigmoid(u @ w["w"] + w["b"])
        slope = {"w": prior * ((sp - 1) @ p) / n + 1e-5 * w["w"], "b": np.array([prior * (sp - 1).mean()])}
        # log(1 + e^g) is the loss of a text taken as negative; its slope is the sigmoid.
        negative_risk = -np.log1p(-su.clip(max=1 - 1e-7)).mean() + prior * np.log1p(-sp.clip(max=1 - 1e-7)).mean()
        if negative_risk > 0:  # below zero it counts as zero, which has no slope
            slope["w"] += su @ u / len(u) - prior * (sp @ p) / n
            slope["b"] += su.mean() - prior * sp.mean()
        adam.step(slope)
        w["w"].clip(min=0, out=w["w"])  # a sign of toxicity never speaks for a text
    return ToxicityModel({f: float(w["w"][i]) for f, i in column.items()}, float(w["b"][0]))


def fit(documents: DataFrame, labels: DataFrame, unlabelled: DataFrame, max_positive: int = 1500,
        max_unlabelled: int = 6000) -> ToxicityModel:
    """Train on at most so many confirmed toxic texts and unlabelled ones.

    `labels` gives the positives and the class prior, the toxic share of the labelled ids.
    """
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    positive = sampled_texts(documents, sample_ids(labels.filter("toxic = 1"), max_positive))
    rest = sampled_texts(documents, sample_ids(unlabelled, max_unlabelled))
    return train([x.encode() for x in positive["text"]], [x.encode() for x in rest["text"]], prior)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of documents and `toxicity` (0 to 1). Null text scores as empty text.

    A column of that name in the input is replaced.
    """
    documents = documents.drop("toxicity")
    shared = documents.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        ready = ToxicityModel(*shared.value)
        return pa.array([ready.score(x) for x in utf8(texts)], pa.float64())

    return documents.withColumn("toxicity", scored("text"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; ids whose crc32 leaves 1 when divided by three are held out from learning."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 3) == 1
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    model = fit(documents, labels, documents.filter(~held_out))
    return score(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
    )
