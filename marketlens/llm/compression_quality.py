"""Text quality by compression: does a text shrink more with a dictionary of good texts or of bad ones?

One zstandard dictionary is built from good and one from bad labelled texts. A text is compressed with both;
the difference of the compressed sizes, divided by the text's size, is turned into the probability that it is
good by a logistic curve fitted on labelled texts that neither dictionary has seen. Text that repeats itself
shrinks to almost nothing with either dictionary, so the curve also takes the compressed share of the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.labelled import fold, labelled_sample

#: Labelled documents of each class used for fitting, at most.
SAMPLE_PER_CLASS = 3000
DICTIONARY_BYTES = 100_000
#: A text is compressed in blocks of this size, since a long text soon teaches the compressor its own style.
BLOCK_BYTES = 2048
LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    """Both dictionaries and a logistic curve: the slopes of a text's two measures, and the offset."""

    good: bytes
    bad: bytes
    slopes: tuple[float, float]
    offset: float

    def measures(self) -> Callable[[str | None], tuple[float, float]]:
        """A function of a text: bytes that the good dictionary saves over the bad one, per byte of text, and
        the logarithm of the share of bytes left by the better of the two."""
        tools = []
        for content in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            tools.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False).compress)
        good, bad = tools

        def measure(text: str | None) -> tuple[float, float]:
            data = (text or "").encode()
            if not data:
                return 0.0, 0.0
            blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
            by_good, by_bad = (sum(len(compress(block)) for block in blocks) for compress in (good, bad))
            return (by_bad - by_good) / len(data), float(np.log(min(by_good, by_bad) / len(data)))

        return measure

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """The probability that each text is good."""
        measure = self.measures()
        values = np.array([measure(text) for text in texts]).reshape(-1, 2)
        return 1 / (1 + np.exp(-(values @ np.array(self.slopes) + self.offset)))


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[tuple[float, float], float]:
    """Slopes and offset of a logistic curve by Newton's method, slightly drawn to flatness."""
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    design = np.c_[(x - x.mean(axis=0)) / scale, np.ones(len(x))]
    weights = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (p - y) + 0.1 * weights
        weights -= np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(3), gradient)
    slopes = weights[:2] / scale
    return tuple(slopes.tolist()), float(weights[2] - slopes @ x.mean(axis=0))


def _dictionary(texts: list[bytes]) -> bytes:
    """A dictionary trained on the texts; too few texts to train on are taken as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[:DICTIONARY_BYTES]


def fit(
    docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = SAMPLE_PER_CLASS
) -> CompressionModel:
    """Fit the model on a sample of ``docs(doc_id, text)`` that ``labels(doc_id, <label>)`` marks 1 or 0.

    Two thirds of the sample make the dictionaries, the rest the curve. Without texts of both classes every
    text scores the share of good ones, or one half if there are none at all.
    """
    sample = labelled_sample(docs, labels, label, per_class).toPandas().sort_values(["label", "text"], ignore_index=True)
    sample = sample[sample.text.str.len() > 0].sample(frac=1, random_state=0)
    held = np.arange(len(sample)) % 3 == 0
    parts = [[t.encode() for t in sample.text[~held & (sample.label == c)]] for c in (1, 0)]
    if not all(parts) or sample.label[held].nunique() < 2:
        share = (sample.label.sum() + 1) / (len(sample) + 2)
        return CompressionModel(b"", b"", (0.0, 0.0), float(np.log(share / (1 - share))))
    model = CompressionModel(*map(_dictionary, parts), (0.0, 0.0), 0.0)
    measure = model.measures()
    x = np.array([measure(text) for text in sample.text[held]])
    y = sample.label[held].to_numpy(float)
    # Sampling by class changes the classes' shares; weights restore them through the offset.
    slopes, offset = _curve(x, y)
    counts = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int")).count().collect()
    shares = dict(map(tuple, counts))
    offset += float(np.log(shares[1] / shares[0]) - np.log(y.mean() / (1 - y.mean())))
    return CompressionModel(model.good, model.bad, slopes, offset)


def quality_score(text: Column, model: CompressionModel) -> Column:
    """The probability that a text is good; missing and empty texts have neither dictionary's style."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts))

    return F.pandas_udf(score, "double")(text)


def document_quality(spark: SparkSession, source: str, folds: int = 5, threshold: float = 0.3) -> DataFrame:
    """Score the whole ``documents`` table; documents of fold 0 take no part in fitting and test the model."""
    source = source.rstrip("/")
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source}/labels.parquet").where(fold(F.col("doc_id"), folds) != 0)
    scored = docs.select("doc_id", quality_score(F.col("text"), fit(docs, labels)).alias("score"))
    held_out = F.coalesce(fold(F.col("doc_id"), folds) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
