"""Toxicity by multiple-instance learning: sentences judged, documents labelled.

Labels say whether a document is toxic, not where. Each sentence gets a
probability of being toxic, 1 - exp(-sum of its words' weights), and a document
is toxic unless every sentence is harmless (noisy-or). Weights are never
negative, which makes the likelihood of the document labels concave: training
has one optimum and finds the words, hence the sentences, that explain the
labels. A constant leak takes up labels that nothing in the text explains.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.texts import labelled_sample, text_function

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
#: Labelled documents sampled for training; bounds what the session's driver holds.
TRAINING_ROWS = 6000
#: Documents in which a word must occur to get a weight.
LEAST_DOCUMENTS = 5
PENALTY = 2.0
STEPS = 300
SCHEMA = "score double, worst array<struct<start:bigint,end:bigint,score:double>>"


@dataclass
class SentenceModel:
    weights: dict[str, float]
    leak: float = 0.0

    def judge(self, text: str | None) -> tuple[float, list[dict]]:
        """Probability that the text is toxic, and its sentences with any evidence."""
        total, found = self.leak, []
        if text and self.weights:
            lowered = text.lower()
            known = [w for w in WORD.findall(lowered) if w in self.weights]
            if known:
                same = text if len(lowered) != len(text) else lowered  # lowering can change lengths
                for m in SENTENCE.finditer(same):
                    rate = sum(self.weights.get(w, 0.0) for w in {x.lower() for x in WORD.findall(m[0])})
                    if rate:
                        found.append({"start": m.start(), "end": m.end(), "score": 1 - exp(-rate)})
                        total += rate
        return 1 - exp(-total), found


def sentence_counts(text: str | None) -> dict[str, int]:
    """Words of a text and the number of sentences that hold each."""
    return Counter(w for m in SENTENCE.finditer((text or "").lower()) for w in set(WORD.findall(m[0])))


def fit(words: pa.Array, counts: pa.Array, copies: np.ndarray, toxic: np.ndarray) -> SentenceModel:
    """Weights that make the document labels likeliest, by projected gradient steps.

    Every labelled document has a list of its words and one of their :func:`sentence_counts`.
    Documents with an equal number in ``copies`` have the same text and are one example.
    """
    _, first, copy = np.unique(copies, return_index=True, return_inverse=True)
    labels = (np.bincount(copy, 2 * np.asarray(toxic, float) - 1, len(first)) > 0).astype(float)
    words, counts = words.take(first), counts.take(first)
    held = words.flatten().dictionary_encode()
    column, count = held.indices.to_numpy(), counts.flatten().to_numpy()
    row = np.repeat(np.arange(len(first)), words.value_lengths().to_numpy())
    frequent = np.bincount(column, minlength=len(held.dictionary)) >= LEAST_DOCUMENTS
    words = held.dictionary.filter(pa.array(frequent)).to_pylist()
    if not words or not labels.any():
        return SentenceModel({})
    kept = frequent[column]
    row, column, count = row[kept], (np.cumsum(frequent) - 1)[column[kept]], count[kept]
    weights, leak = np.zeros(len(words)), 0.05
    pace = np.zeros(len(words))
    leak_pace = 0.0
    for _ in range(STEPS):
        rate = np.bincount(row, count * weights[column], len(labels)) + leak
        # Slope of the log likelihood in a document's rate.
        slope = np.where(labels == 1, 1 / np.expm1(np.clip(rate, 1e-3, 50)), -1.0)
        gradient = np.bincount(column, count * slope[row], len(words)) - PENALTY
        pace += gradient ** 2
        weights = np.maximum(0, weights + 0.2 * gradient / np.sqrt(pace + 1e-9))
        leak_pace += slope.sum() ** 2
        leak = max(1e-4, leak + 0.05 * slope.sum() / np.sqrt(leak_pace + 1e-9))
    return SentenceModel({w: float(v) for w, v in zip(words, weights) if v > 0.01}, float(leak))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          toxic: str = "toxic") -> SentenceModel:
    """Fit on at most ``TRAINING_ROWS`` labelled documents, picked by a hash of their id.

    Tasks reduce texts to their distinct words, so long texts don't reach the session's driver.
    """
    count = text_function("words array<string>, n array<int>",
                          lambda texts: [(list(c), list(c.values())) for c in map(sentence_counts, texts)])
    rows = (labelled_sample(docs, labels, TRAINING_ROWS, doc_id, text, toxic)
            .select(count(F.col(text)).alias("c"), F.xxhash64(text).alias("copy"), F.col(toxic).alias("toxic"))
            .select("c.words", "c.n", "copy", "toxic").toArrow().combine_chunks())
    column = lambda name: rows[name].combine_chunks()
    return fit(column("words"), column("n"), rows["copy"].to_numpy(), rows["toxic"].to_numpy())


def judge(docs: DataFrame, model: SentenceModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) of every whole text and ``sentences``, where the evidence lies.

    One narrow pass. Null and empty texts get the leak, the share of labels
    that no text explains.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    take = text_function(SCHEMA, lambda texts: [shared.value.judge(t) for t in texts])
    return (docs.withColumn("_judged", take(F.col(text)))
            .withColumns({"score": F.col("_judged.score"), "sentences": F.col("_judged.worst")}).drop("_judged"))
