"""Toxicity scores from confirmed toxic examples and unlabelled text.

Unlabelled text is mostly harmless but not all of it, so it can't serve as
negative examples as it is. Non-negative positive-unlabelled learning corrects
for that: with the share of toxic texts (the class prior) known, the risk on
harmless texts is the risk on all texts less the toxic texts' part of it, and
where that difference turns negative the model has begun to learn the sample by
heart and steps back. The model is linear over the distinct words of a text.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention.llm.words import BORDER, coded, portions, words_of

#: Texts that the model is fitted on: confirmed toxic ones, and unlabelled ones.
TOXIC_SAMPLE = 4_000
UNLABELLED_SAMPLE = 12_000
#: A word counts if so many texts of the sample hold it.
LEAST_TEXTS = 15
STEPS = 200
LEARNING_RATE = 0.05
SPARSITY = 2e-4


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[bytes, float]
    bias: float


def _presence(texts: list[bytes], vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """(text, word) of each known word that a text holds, once."""
    codes = coded(texts, vocabulary)
    text = np.cumsum(codes == BORDER)
    known = codes >= 0
    pairs = np.unique(text[known] * len(vocabulary) + codes[known])
    return pairs // max(len(vocabulary), 1), pairs % max(len(vocabulary), 1)


def _distinct_words(texts: pa.Array) -> pa.Array:
    return pa.array([b" ".join(set(words_of(text.as_py()))) for text in texts], pa.binary())


def fit(toxic: list[bytes], unlabelled: list[bytes], prior: float) -> ToxicityModel:
    """Minimise prior * R(toxic as 1) + max(0, R(unlabelled as 0) - prior * R(toxic as 0)) under logistic loss."""
    if not toxic or not unlabelled:
        return ToxicityModel({}, float(np.log(prior / (1 - prior))) if 0 < prior < 1 else -10.0)
    texts = toxic + unlabelled
    counts = Counter(word for text in texts for word in set(words_of(text)))
    vocabulary = {word: k for k, word in enumerate(sorted(w for w, n in counts.items() if n >= LEAST_TEXTS))}
    text, word = _presence(texts, vocabulary)
    is_toxic = np.arange(len(texts)) < len(toxic)
    weights, bias = np.zeros(len(vocabulary)), float(np.log(prior / (1 - prior)))
    moments = np.zeros((2, len(vocabulary) + 1))
    for step in range(1, STEPS + 1):
        margin = bias + np.bincount(text, weights[word], len(texts))
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_harmless = np.where(is_toxic, -prior / len(toxic), 1 / len(unlabelled))
        harmless_risk = (as_harmless * np.logaddexp(0, margin)).sum()
        if harmless_risk >= 0:
            slope = as_harmless * chance - is_toxic * prior / len(toxic) * (1 - chance)
        else:
            slope = -as_harmless * chance
        gradient = np.append(np.bincount(word, slope[text], len(vocabulary)), slope.sum())
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        scale = np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-5
        change = LEARNING_RATE * moments[0] / (1 - 0.9**step) / scale
        weights, bias = weights - change[:-1], bias - change[-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - LEARNING_RATE * SPARSITY / scale[:-1], 0)
    return ToxicityModel({w: float(weights[k]) for w, k in vocabulary.items() if weights[k]}, float(bias))


def train(docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit a model to ``docs`` of which ``labels`` mark some as toxic (1) or not (0).

    Only rows for which ``usable`` (a condition on the id column) holds take
    part. The toxic examples and the unlabelled texts are fixed samples of at
    most TOXIC_SAMPLE and UNLABELLED_SAMPLE documents, chosen by a hash of
    their ids; the class prior comes from all usable labels.
    """
    marked = labels.where(usable & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, label_col)
    prior = marked.agg(F.avg(label_col)).first()[0] or 0.0
    ids = [
        marked.where(F.col(label_col) == 1).select(F.col(id_col).alias("chosen"), F.lit(True).alias("toxic")).distinct().orderBy(F.xxhash64("chosen"), "chosen").limit(TOXIC_SAMPLE),
        docs.where(usable).select(F.col(id_col).alias("chosen"), F.lit(False).alias("toxic")).distinct().orderBy(F.xxhash64("chosen"), "chosen").limit(UNLABELLED_SAMPLE),
    ]
    chosen = docs.sparkSession.createDataFrame([tuple(r) for part in ids for r in part.collect()], "chosen long, toxic boolean")
    texts = docs.select(F.col(id_col).alias("chosen"), F.col(text_col).cast("binary").alias("text")).where("text is not null")
    rows = texts.join(F.broadcast(chosen), "chosen").select("toxic", F.arrow_udf(_distinct_words, "binary")("text")).toLocalIterator()
    toxic: list[bytes] = []
    unlabelled: list[bytes] = []
    for is_toxic, text in rows:
        (toxic if is_toxic else unlabelled).append(bytes(text))
    return fit(toxic, unlabelled, min(max(prior, 0.001), 0.999))


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """Column of scores from 0 to 1 of whole texts; null and empty texts get the score of no words."""
    vocabulary = {word: k for k, word in enumerate(model.weights)}
    weights = np.array([*model.weights.values(), 0.0])

    @F.arrow_udf("double")
    def column(texts: pa.Array) -> pa.Array:
        scores = []
        for portion in portions(texts.to_pylist()):
            of_text, word = _presence(portion, vocabulary)
            margin = model.bias + np.bincount(of_text, weights[word], len(portion))[: len(portion)]
            scores.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return column(F.col(text).cast("binary"))
