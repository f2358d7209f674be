"""Text quality, by a factorisation machine.

A text is described by its hashed words, by its structure (how much of it is
capitals, marks, repeats and so on, in steps) and by its recorded length.  The
machine weighs each of these and, through a few hidden factors, each pair of
them.  The sum over all pairs takes linear time: it is half the difference
between the square of the factors' sum and the sum of their squares.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.text_features import described_texts, first_by_hash, held_out

#: Texts of each label value that training uses at most.
TRAINING_TEXTS = 1500
#: Places for hashed words, and steps into which each measure is cut.
WORD_PLACES, STEPS = 1 << 12, 16
MEASURES = ("length", "recorded length", "capitals", "marks", "lone marks", "digits", "word length",
            "different words", "repeats of the word before", "commonest word", "ends with a mark")
PLACES = WORD_PLACES + STEPS * len(MEASURES)


def measures(text: str, words: list[str], n_chars: float) -> list[float]:
    """The text's structure, each measure from 0 to 1."""
    size, count = max(1, len(text)), max(1, len(words))
    letters = sum(map(str.isalpha, text))
    digits = sum(map(text.count, "0123456789"))
    marks = size - letters - digits - text.count(" ") - text.count("\n")
    scaled = lambda x, most: min(1.0, float(np.log1p(max(0.0, x))) / most)
    return [
        scaled(len(text), 12), scaled(n_chars, 12),
        sum(map(str.isupper, words)) / count, min(1.0, 4 * max(0, marks) / size),
        sum(len(w) == 1 and not w.isalnum() for w in words) / count, min(1.0, 4 * digits / size),
        min(1.0, letters / count / 16), len(set(words)) / count,
        sum(map(str.__eq__, words, words[1:])) / count,
        max(Counter(words).values(), default=0) / count, sum(not w[-1].isalnum() for w in words) / count,
    ]


def describe(text: str | None, n_chars: float | None) -> np.ndarray:
    """The places of a text's features, each of value one over the root of its kind's number."""
    words = (text or "").split()
    own = measures(text or "", words, 0.0 if n_chars is None or n_chars != n_chars else n_chars)
    steps = [WORD_PLACES + STEPS * i + min(STEPS - 1, int(m * STEPS)) for i, m in enumerate(own)]
    hashed = {zlib.crc32(w.encode("utf-8", "replace")) % WORD_PLACES for w in set(words)}
    return np.array(steps + sorted(hashed), np.int32)


class FactorisationMachine:
    """score = logistic(bias + weights . x + sum of factor products over all pairs)."""

    def __init__(self, places: int = PLACES, factors: int = 4, seed: int = 3):
        self.bias, self.weights = 0.0, np.zeros(places)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (places, factors))

    @staticmethod
    def values(features: np.ndarray) -> np.ndarray:
        """Structure counts in full; the words together count as one feature."""
        word = features < WORD_PLACES
        return np.where(word, 1 / np.sqrt(max(1, word.sum())), 1.0)

    def score(self, features: np.ndarray) -> float:
        x, v = self.values(features), self.factors[features]
        pairs = ((x @ v) ** 2 - (x ** 2) @ v ** 2).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights[features] + pairs, -30, 30))))

    def fit(self, texts: list[np.ndarray], good: np.ndarray, passes: int = 40, rate: float = 0.03, decay: float = 1e-4) -> None:
        """Logistic loss over all texts with both labels weighing the same, by Adam."""
        row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        place, x = np.concatenate(texts), np.concatenate([self.values(t) for t in texts])[:, None]
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        share = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum()))
        state = np.column_stack([self.weights, self.factors])
        first, second = np.zeros_like(state), np.zeros_like(state)
        for step in range(1, passes + 1):
            own = state[place]
            sums = np.add.reduceat(x * own, starts)
            squares = np.add.reduceat((x * own[:, 1:]) ** 2, starts).sum(1)
            margin = self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2
            slope = share * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - good)
            by_feature = np.column_stack([x, x * (sums[row, 1:] - x * own[:, 1:])]) * slope[row][:, None]
            change = np.column_stack([np.bincount(place, g, len(state)) for g in by_feature.T]) + decay * state
            first, second = 0.9 * first + 0.1 * change, 0.999 * second + 0.001 * change ** 2
            state = state - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
            self.bias -= 10 * rate * slope.sum()
        self.weights, self.factors = state[:, 0], state[:, 1:]


def described(texts: pd.DataFrame) -> pd.Series:
    return pd.Series([describe(t, n) for t, n in zip(texts["text"], texts["n_chars"])], dtype=object)


def train_on(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """Train on a bounded sample of the texts that ``labels`` (doc_id, quality) marks."""
    known = labels.filter(~held_out(F.col("doc_id")))
    chosen = [first_by_hash(known.filter(F.col("quality") == value).select("doc_id"), TRAINING_TEXTS)
              .withColumn("label", F.lit(value)) for value in (0, 1)]
    sample = described_texts(docs, chosen[0].unionByName(chosen[1]), described, "array<int>",
                             F.struct("text", "n_chars"))
    machine = FactorisationMachine()
    if len(sample):
        machine.fit([np.asarray(d) for d in sample["described"]], sample["label"].to_numpy() == 1)
    return machine


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every text's quality from 0 to 1: doc_id, held_out, score.

    ``docs`` has doc_id, text and n_chars (the recorded length); nothing but
    text and n_chars goes into a score.  Null and empty texts are scored by
    what little they have; without any label, scores are near one half;
    repeated rows are scored alike; further columns are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(train_on(docs, labels))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([sent.value.score(d) for d in described(texts)], dtype="float64")

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       score(F.struct("text", "n_chars")).alias("score"))
