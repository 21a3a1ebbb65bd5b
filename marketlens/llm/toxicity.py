"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Only toxic texts are confirmed; any other text may or may not be toxic. The model is a logistic regression on
the words and word stems a text contains. It minimises the non-negative risk for positive and unlabelled data: with the
share p of toxic texts known, the loss of "not toxic" over clean texts is its loss over unlabelled texts less
p times its loss over toxic ones, and that estimate may not fall below zero.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.labelled import SAMPLE_TEXT_CHARS, fold, labelled_sample

#: Toxic and unlabelled documents used for fitting, at most.
TOXIC_SAMPLE, UNLABELLED_SAMPLE = 2000, 6000
#: A word also counts as its first so many letters, so that the inflected forms of a stem count together.
STEMS = (5, 6, 7)
#: A stem counts if it is in so many sampled toxic texts, or in a hundredth of them if that is more.
LEAST_TEXTS = 3
#: How often a text has a stem: at all, twice, and as these shares of its words.
SHARES = (0.005, 0.01, 0.02, 0.04)
LEVELS = 2 + len(SHARES)
WORD = re.compile(r"[^\W\d_]+")
#: The share of toxic texts, where labels do not tell it.
TOXIC_SHARE = 0.1
STEPS = 300
#: Draws weights to zero.
DECAY = 1e-4


def stem_counts(text: str | None) -> tuple[Counter, int]:
    """How often a whole text has each word and stem, in lower case, and its number of words."""
    words = Counter(WORD.findall((text or "").lower()))
    stems = Counter(words)
    for length in STEMS:
        for word, n in words.items():
            if len(word) > length:
                stems[word[:length]] += n
    return stems, words.total()


def levels(n: int, n_words: int) -> int:
    """The number of levels that n occurrences in n_words words reach."""
    return 1 + (n > 1) + sum(n >= share * n_words for share in SHARES)


@dataclass(frozen=True)
class ToxicityModel:
    """For each stem the logit that its occurrences add, by level, and the logit without any."""

    stems: dict[str, tuple[float, ...]]
    offset: float

    def logit(self, text: str | None) -> float:
        words = Counter(WORD.findall((text or "").lower()))
        found: Counter = Counter()
        for word, n in words.items():
            for stem in (word, *(word[:length] for length in STEMS if len(word) > length)):
                if stem in self.stems:
                    found[stem] += n
        n_words = words.total()
        return self.offset + sum(self.stems[stem][levels(n, n_words) - 1] for stem, n in found.items())


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def train(toxic: list[str], unlabelled: list[str], prior: float) -> ToxicityModel:
    """Fit the weights with Adam on all sampled texts in every step."""
    in_toxic = Counter(stem for text in toxic for stem in stem_counts(text)[0])
    least = max(LEAST_TEXTS, len(toxic) // 100)
    in_toxic = {stem: n for stem, n in in_toxic.items() if n >= least}
    in_others = Counter(stem for text in unlabelled for stem in stem_counts(text)[0] if stem in in_toxic)
    more = 1.5 * len(toxic) / max(1, len(unlabelled))  # as often again as in unlabelled texts, and half more
    chosen = sorted(stem for stem, n in in_toxic.items() if n > more * in_others[stem])
    place = {stem: i * LEVELS for i, stem in enumerate(chosen)}
    n_texts = len(toxic) + len(unlabelled)
    texts, cells = [], []
    for i, text in enumerate(chain(toxic, unlabelled)):
        stems, n_words = stem_counts(text)
        for stem in stems.keys() & place.keys():
            reached = levels(stems[stem], n_words)
            texts += [i] * reached
            cells += range(place[stem], place[stem] + reached)
    row, col = np.array(texts, np.int64), np.array(cells, np.int64)
    n_cells = len(chosen) * LEVELS
    is_toxic = np.arange(n_texts) < len(toxic)
    share = np.where(is_toxic, 1 / len(toxic), 1 / max(1, len(unlabelled)))
    weights = np.zeros(n_cells + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        logits = np.bincount(row, weights[col], n_texts) + weights[-1]
        p = 1 / (1 + np.exp(-logits))
        as_clean = share * _softplus(logits)
        clean_risk = as_clean[~is_toxic].sum() - prior * as_clean[is_toxic].sum()
        # The loss of "toxic" has slope p - 1, that of "not toxic" slope p.
        slope = np.where(is_toxic, -prior * share * p, share * p)
        if clean_risk >= 0:
            slope += np.where(is_toxic, prior * share * (p - 1), 0)
        else:  # the estimate has gone below zero, a sign of overfitting: step back
            slope = -slope
        gradient = np.append(np.bincount(col, slope[row], n_cells), slope.sum()) + DECAY * weights
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    added = np.cumsum(weights[:-1].reshape(-1, LEVELS), axis=1)
    return ToxicityModel(dict(zip(chosen, map(tuple, added.tolist()))), float(weights[-1]))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", toxic_share: float = TOXIC_SHARE) -> ToxicityModel:
    """Fit on documents that ``labels(doc_id, <label>)`` marks 1, and on others as unlabelled text.

    The unlabelled texts must have a known share of toxic ones. Labels of both classes tell it for the documents
    that they cover, so these are sampled. Labels that list mostly or only toxic texts do not: then all ``docs``
    are sampled, with ``toxic_share`` as their share. Without toxic examples every text scores nearly 0.
    """
    n_labels, n_toxic = labels.where(F.col(label).isNotNull()).agg(F.count("*"), F.sum(F.col(label).cast("int"))).first()
    toxic = labelled_sample(docs, labels.where(F.col(label) == 1), label, TOXIC_SAMPLE).toPandas()
    prior = min(0.9, ((n_toxic or 0) + 0.5) / (n_labels + 1))
    if not len(toxic):
        return ToxicityModel({}, float(np.log(prior / (1 - prior))) if n_labels else -5.0)
    known = labels.where(F.col(label).isNotNull())
    if 2 * n_toxic > n_labels:
        known, prior = docs, toxic_share
    known = known.select("doc_id").distinct()
    ids = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(UNLABELLED_SAMPLE)
    short = docs.where(F.length("text") <= SAMPLE_TEXT_CHARS)
    others = short.join(F.broadcast(ids), "doc_id").select("text").toPandas()
    return train(sorted(toxic.text), sorted(others.text), prior)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic; missing and empty texts have no words and score low."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield 1 / (1 + np.exp(-texts.map(model.logit).astype(float)))

    return F.pandas_udf(score, "double")(text)


def document_toxicity(spark: SparkSession, source: str, folds: int = 3, threshold: float = 0.7) -> DataFrame:
    """Score the whole ``documents`` table; documents of fold 1 take no part in fitting and test the model."""
    source = source.rstrip("/")
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    held_out = F.coalesce(fold(F.col("doc_id"), folds) == 1, F.lit(False))
    model = fit(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", toxicity_score(F.col("text"), model).alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
