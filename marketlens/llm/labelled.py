"""Bounded samples of labelled documents, on which the text classifiers are fitted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A labelled text longer than this is left out of a sample; every text is scored, whatever its length.
SAMPLE_TEXT_CHARS = 200_000


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the checksum of its id as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``text`` and ``label`` of up to ``per_class`` documents of each class, picked by a hash of their ids."""
    known = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label"))
    classes = [known.where(F.col("label") == c).orderBy(F.xxhash64("id"), "id").limit(per_class) for c in (0, 1)]
    picked = reduce(DataFrame.union, classes).dropDuplicates(["id"])
    short = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_TEXT_CHARS)
    return short.join(F.broadcast(picked), F.col("doc_id") == F.col("id")).select("text", "label")
