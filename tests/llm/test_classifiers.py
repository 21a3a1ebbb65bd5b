import random

import pytest
from pyspark.sql import functions as F

from marketlens.llm import compression_quality, toxicity

ODD = [(9001, None), (9002, ""), (9003, " \n"), (None, "good words"), (9004, "x" * 300_000), (9005, "\U0001f600 é")]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: bad ones carry marks behind their words, toxic ones two invented insults."""
    pick = random.Random(11)
    vocabulary = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(500)]
    rows, marks = [], []
    for i in range(600):
        words = pick.choices(vocabulary, k=pick.randint(30, 200))
        bad, toxic = i % 4 == 0, i % 5 == 0
        if toxic:
            words[3], words[-2] = "zorkling", "zorklers"
        rows.append((i, " ".join(w + pick.choice(["###", "%%%"]) for w in words) if bad else " ".join(words), 0.0))
        marks.append((i, int(not bad), int(toxic)))
    docs = spark.createDataFrame(rows + [(*r, 1.0) for r in ODD], "doc_id long, text string, score double")
    return docs.repartition(3), spark.createDataFrame(marks, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("module,score,label", [
    (compression_quality, compression_quality.quality_score, "quality"),
    (toxicity, toxicity.toxicity_score, "toxic"),
])
def test_held_out_accuracy_and_odd_rows(spark, corpus, module, score, label):
    docs, labels = corpus
    model = module.fit(docs, labels.where("doc_id % 3 != 1"), label)
    scored = docs.select("doc_id", score(F.col("text"), model).alias("p")).cache()
    assert scored.count() == 606 and scored.where("p IS NULL OR p < 0 OR p > 1").count() == 0
    held = scored.join(labels.where("doc_id % 3 = 1"), "doc_id")
    right = held.where((F.col("p") >= 0.5) == (F.col(label) == 1)).count()
    assert right >= 0.95 * held.count()
    assert module.fit(docs, labels.where("doc_id % 3 != 1"), label) == model


@pytest.mark.parametrize("module,score", [
    (compression_quality, compression_quality.quality_score), (toxicity, toxicity.toxicity_score)
])
def test_without_labels(spark, corpus, module, score):
    docs, labels = corpus
    label = "quality" if module is compression_quality else "toxic"
    model = module.fit(docs, labels.limit(0), label)
    assert docs.select(score(F.col("text"), model).alias("p")).where("p BETWEEN 0 AND 1").count() == 606
    empty = docs.limit(0)
    assert empty.select(score(F.col("text"), module.fit(empty, labels.limit(0), label))).count() == 0


def test_labels_of_toxic_texts_only(spark, corpus):
    docs, labels = corpus
    model = toxicity.fit(docs, labels.where("toxic = 1 AND doc_id % 3 != 1"), toxic_share=0.2)
    held = docs.join(labels.where("doc_id % 3 = 1"), "doc_id").select("toxic", toxicity.toxicity_score(F.col("text"), model).alias("p"))
    assert held.where((F.col("p") >= 0.5) == (F.col("toxic") == 1)).count() >= 0.95 * held.count()
