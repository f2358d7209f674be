"""Toxic texts, by non-negative positive-unlabelled learning.

Only texts confirmed as toxic are taken at their word; everything else counts
as unlabelled, toxic or not.  A linear classifier on words is trained to the
risk that such data have once the share of toxic texts is known (the class
prior), with the part for clean texts held at zero or above, which keeps it
from fitting the unlabelled toxic ones as clean.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.text_features import first_by_hash, held_out, words_of
from barflow.llm.work import checkpointed

#: Confirmed texts, and as many unlabelled ones with a telling trait, that the weights are fitted to at most.
TRAINING_TEXTS = 3000
#: A trait counts if it is in this share of the confirmed texts, in clearly more
#: than chance would put there, and if this share of the texts with it are toxic.
LEAST_SHARE, LEAST_TOXIC = 0.003, 0.6
#: Unlabelled texts that each trait is taken to be in besides those seen.
DOUBT = 5


def traits(text: str | None) -> set[str]:
    """A text's different words, and how the longer ones begin."""
    words = set(words_of(text))
    return words | {w[:4] + "-" for w in words if len(w) > 4}


def listed_traits(texts: pd.Series) -> pd.Series:
    return pd.Series([sorted(traits(t)) for t in texts], dtype=object)


class WordScorer:
    """A text's toxicity from 0 to 1: the logistic of its traits' weights."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def score(self, text: str | None) -> float:
        total = self.bias + sum(map(self.weights.get, self.weights.keys() & traits(text)))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def train(texts: list[list[str]], toxic: np.ndarray, prior: float, stands_for: np.ndarray | None = None,
          passes: int = 300, rate: float = 0.05, decay: float = 1e-4) -> WordScorer:
    """Fit weights to texts (as traits) that are confirmed toxic or unlabelled.

    ``prior`` is the share of toxic texts among the unlabelled ones, and
    ``stands_for`` how many texts each row counts as (one, if not given).
    ``decay`` goes with the prior, as the slopes do: rare toxicity is learnt
    as well.  Without a confirmed text, every score is near zero.
    """
    vocabulary = {t: i for i, t in enumerate(sorted({t for text in texts for t in text}))}
    if not vocabulary:
        return WordScorer({}, -5.0)
    row = np.array([r for r, t in enumerate(texts) for _ in t])
    column = np.array([vocabulary[w] for t in texts for w in t])
    weights, bias = np.zeros(len(vocabulary)), 0.0
    times = np.ones(len(texts)) if stands_for is None else stands_for
    share = [np.where(kind, times, 0.0) / max(1, times[kind].sum()) for kind in (toxic, ~toxic)]
    moments = np.zeros((2, len(weights) + 1))
    for step in range(1, passes + 1):
        margin = bias + np.bincount(row, weights[column], len(texts))
        p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))  # the slope of the loss of calling a text clean
        as_clean = np.logaddexp(0, margin)
        clean_risk = (share[1] * as_clean).sum() - prior * (share[0] * as_clean).sum()
        if clean_risk >= 0:
            slope = prior * share[0] * (p - 1) + share[1] * p - prior * share[0] * p
        else:  # fitted too well: go back on the clean part alone
            slope = prior * share[0] * p - share[1] * p
        slope_by_weight = np.append(np.bincount(column, slope[row], len(weights)) + decay * prior * weights, slope.sum())
        moments[0] = 0.9 * moments[0] + 0.1 * slope_by_weight
        moments[1] = 0.999 * moments[1] + 0.001 * slope_by_weight ** 2
        change = rate * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return WordScorer(dict(zip(vocabulary, weights.tolist())), float(bias))


def train_on(docs: DataFrame, labels: DataFrame) -> WordScorer:
    """Train on texts that ``labels`` (doc_id, toxic) confirms as toxic, and others as unlabelled."""
    known = labels.filter(~held_out(F.col("doc_id")))
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    chosen = first_by_hash(known.filter("toxic = 1").select("doc_id"), TRAINING_TEXTS)
    any_text = docs.filter(~held_out(F.col("doc_id"))).select("doc_id", "text")
    described = F.pandas_udf(listed_traits, "array<string>")
    confirmed = checkpointed(any_text.join(F.broadcast(chosen), "doc_id").select("doc_id", described("text").alias("traits")))
    telling, n_texts = telling_traits(confirmed, any_text, prior)
    if not telling:
        return train([], np.array([], bool), prior)

    # Texts without a telling trait are all alike, so one row stands for them
    # and the sample is drawn from the others, however rare those are.
    holding = checkpointed(texts_holding(any_text, telling))
    n_holding = holding.count()
    sample = first_by_hash(holding, TRAINING_TEXTS).toPandas()["traits"]
    known = F.array(*map(F.lit, sorted(telling)))
    toxic = confirmed.orderBy("doc_id").select(F.array_intersect("traits", known).alias("traits")).toPandas()["traits"]
    stands_for = np.repeat([1.0, n_holding / max(1, len(sample)), n_texts - n_holding], [len(toxic), len(sample), 1])
    return train([*map(list, toxic), *map(list, sample), []], np.arange(len(stands_for)) < len(toxic), prior, stands_for)


def texts_holding(texts: DataFrame, wanted: set[str]) -> DataFrame:
    """The ``texts`` (doc_id, text) with any of the wanted traits, and which: doc_id, traits."""
    sent = texts.sparkSession.sparkContext.broadcast(wanted)
    held = F.pandas_udf(lambda texts: pd.Series([sorted(sent.value & traits(t)) for t in texts], dtype=object), "array<string>")
    # Else Spark would move the filter down and search every text twice, in two workers a task.
    return texts.select("doc_id", held.asNondeterministic()("text").alias("traits")).filter(F.size("traits") > 0)


def telling_traits(confirmed: DataFrame, texts: DataFrame, prior: float) -> tuple[set[str], int]:
    """Traits that speak for toxicity, and the number of ``texts``.

    ``confirmed`` (traits) is a bounded sample of toxic texts.  What they have
    in common is counted in all ``texts`` (text), so a trait's rarity there
    does not hide it.
    """
    n_confirmed = max(1, confirmed.count())
    found = dict(confirmed.select(F.explode("traits").alias("trait")).groupBy("trait").agg(F.count("*").alias("texts"))
                 .filter(F.col("texts") >= LEAST_SHARE * n_confirmed).collect())
    if not found:
        return set(), 0
    counts = count_texts(texts, set(found))
    n_texts = max(1, counts.get("", 0))

    def tells(trait: str) -> bool:
        other = counts.get(trait, 0)
        by_chance = n_confirmed * (other + 1) / n_texts
        toxic_share = prior * found[trait] / n_confirmed * n_texts / (other + DOUBT)
        return toxic_share >= LEAST_TOXIC and found[trait] >= by_chance + 4 * by_chance ** 0.5 + 2

    return set(filter(tells, found)), n_texts


def count_texts(texts: DataFrame, wanted: set[str]) -> dict[str, int]:
    """In how many ``texts`` (text) each wanted trait is; under "", how many there are."""
    sent = texts.sparkSession.sparkContext.broadcast(wanted)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            counts[""] += len(batch)
            for text in batch["text"]:
                counts.update(sent.value & traits(text))
        yield pd.DataFrame({"trait": list(counts), "texts": list(counts.values())}).astype({"trait": object, "texts": "int64"})

    return dict(texts.select("text").mapInPandas(counted, "trait string, texts long")
                .groupBy("trait").agg(F.sum("texts").alias("texts")).collect())


def _scorer(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    sent = docs.sparkSession.sparkContext.broadcast(train_on(docs, labels))

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([sent.value.score(t) for t in batch], dtype="float64")

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every text's toxicity: doc_id, held_out, score.

    Nothing but the text goes into a score.  Null and empty texts get that of
    no words; repeated rows are scored alike; further columns are not read.
    """
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), _scorer(docs, labels)(F.col("text")).alias("score"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more."""
    # Else Spark would move the filter down and score every text twice, in two workers a task.
    toxic = _scorer(docs, labels).asNondeterministic()
    return docs.filter(toxic(F.col("text")) < threshold)
