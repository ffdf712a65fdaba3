"""Language identification with string kernels and Nyström landmarks.

Two texts are similar when they share many character n-grams. The kernel is
the blended spectrum of presences: the number of distinct n-grams of one to
three characters that both texts hold, divided by the geometric mean of what
each holds. Comparing with every training text would be slow, so a few
training texts serve as landmarks: similarities to them, rotated by the
inverse square root of their own kernel matrix, stand in for the full kernel
(Nyström). On these features one ridge regression per language tells it from
the rest. Training uses a bounded sample; scoring covers every whole text with
two matrix products per block of texts.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.texts import sample_by_label, text_function

UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Rows sampled for each language; bounds what the session's driver holds.
PER_LANGUAGE = 250
LANDMARKS = 192
LEAST_LANDMARKS = 8
RIDGE = 1e-2
#: Texts scored together; bounds a worker's presence matrix.
BLOCK = 128


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def spectrum(text: str | None) -> np.ndarray:
    """Sorted codes of the distinct 1- to 3-grams of letters; words are padded with spaces."""
    letters = NOT_LETTERS.sub(" ", text or "").lower().strip()
    if not has_letter(letters):
        return np.empty(0, np.int64)
    codes = np.frombuffer(f"  {letters}  ".encode("utf-32-le"), np.uint32).astype(np.int64)
    threes = np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:])
    twos = np.unique(threes >> 21)
    ones = np.unique(twos >> 21)
    # A length mark in the sign and top bits keeps n-grams of different length apart.
    return np.concatenate([ones - (1 << 62), twos - (1 << 61), threes])


@dataclass
class KernelClassifier:
    grams: np.ndarray  # sorted n-grams of the landmarks
    presence: np.ndarray  # n-grams x landmarks, each column divided by its norm
    weights: np.ndarray  # landmarks x languages
    languages: list[str]

    def similarities(self, spectra: list[np.ndarray]) -> np.ndarray:
        """Kernel values between texts and landmarks, as one matrix product."""
        held = np.zeros((len(spectra), len(self.grams)), np.float32)
        for row, grams in zip(held, spectra):
            at = np.searchsorted(self.grams, grams)
            at[at == len(self.grams)] = 0
            row[at[self.grams[at] == grams]] = 1 / np.sqrt(max(1, len(grams)))
        return held @ self.presence

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score from 0 to 1; ``und`` and 0 for texts without a letter."""
        out: list[tuple[str, float]] = []
        for i in range(0, len(texts), BLOCK):
            spectra = [spectrum(t) for t in texts[i:i + BLOCK]]
            scores = self.similarities(spectra) @ self.weights
            best = scores.argmax(axis=1)
            out += [(self.languages[b], float(np.clip((s[b] + 1) / 2, 0, 1))) if len(g)
                    else (UNKNOWN, 0.0) for g, b, s in zip(spectra, best, scores)]
        return out


def landmark_order(labels: list[str]) -> list[int]:
    """Places of ``labels`` in a random order that takes turns between the languages."""
    turns: Counter = Counter()
    order = []
    for i in np.random.default_rng(5).permutation(len(labels)).tolist():
        turns[labels[i]] += 1
        order.append((turns[labels[i]], i))
    return [i for _, i in sorted(order)]


def fit(spectra: list[np.ndarray], labels: list[str]) -> KernelClassifier | None:
    """Train on the spectra of labelled texts; None when none of them has a letter.

    Every language gives landmarks, at least ``LEAST_LANDMARKS`` where it has so many texts.
    """
    kept = [(g, lang) for g, lang in zip(spectra, labels) if len(g)]
    if not kept:
        return None
    languages = sorted({lang for _, lang in kept})
    order = landmark_order([lang for _, lang in kept])
    landmarks = [kept[i][0] for i in order[:max(LANDMARKS, LEAST_LANDMARKS * len(languages))]]
    grams = np.unique(np.concatenate(landmarks))
    presence = np.zeros((len(grams), len(landmarks)), np.float32)
    for j, mark in enumerate(landmarks):
        presence[np.searchsorted(grams, mark), j] = 1 / np.sqrt(len(mark))
    model = KernelClassifier(grams, presence, np.empty(0), languages)
    values, vectors = np.linalg.eigh((presence.T @ presence).astype(np.float64))
    root = vectors * np.where(values > 1e-6, values, np.inf) ** -0.5
    features = np.concatenate([model.similarities([g for g, _ in kept[i:i + BLOCK]])
                               for i in range(0, len(kept), BLOCK)]) @ root
    target = np.array([[1.0 if lang == own else -1.0 for lang in languages] for _, own in kept])
    gram = features.T @ features + RIDGE * len(kept) / len(landmarks) * np.eye(features.shape[1])
    model.weights = (root @ np.linalg.solve(gram, features.T @ target)).astype(np.float32)
    return model


def train(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text",
          lang: str = "lang") -> KernelClassifier | None:
    """Fit on at most ``2 * PER_LANGUAGE`` sampled rows of each language.

    Tasks reduce texts to their distinct n-grams, so long texts don't reach the session's driver.
    """
    grams = text_function("grams array<bigint>", lambda texts: [(spectrum(t),) for t in texts])
    rows = (sample_by_label(labelled.where(F.col(text).isNotNull()), doc_id, lang, PER_LANGUAGE)
            .select(grams(F.col(text))["grams"].alias("grams"), F.col(lang).alias("lang")).toArrow())
    return fit([np.array(g.values) for g in rows["grams"]], rows["lang"].to_pylist())


def identify(docs: DataFrame, model: KernelClassifier | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` for every whole text, in one narrow pass.

    A null text or one without letters, and every text when there was nothing
    to learn from, gets ``und`` and 0.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    predict = text_function("lang_pred string, score double", lambda t: shared.value.predict(t))
    return (docs.withColumn("_predicted", predict(F.col(text)))
            .withColumns({"lang_pred": F.col("_predicted.lang_pred"),
                          "score": F.col("_predicted.score")}).drop("_predicted"))


def with_letters(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text has a letter; null texts have none."""
    lettered = text_function("found boolean", lambda texts: [(has_letter(t),) for t in texts])
    return docs.where(lettered(F.col(text))["found"])
