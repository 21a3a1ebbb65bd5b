"""Grouping the words of a corpus with their spelling variants: words one character apart.

Pairs of such words are found through pivotal grams. The grams are pairs of neighbouring characters, ordered by
how many words have them. A word's prefix are its rarest grams, three or more, and its pivots two of these that
do not overlap, chosen by dynamic programming to be as rare as possible. One inserted, deleted or replaced
character spoils at most one pivot, so of two near words one has a pivot that is in the other's prefix:

- If the edit lies behind the first pivot, the words agree up to the end of that pivot.
- If not, they agree from the beginning of the second pivot on.

Looking up that common part, with the possible lengths of the rest, leaves few words to compare in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import output_dir

LETTERS = r"[A-Za-zÀ-ÿ]"
#: The common part of two words, whether it is their beginning, and how many characters the rest has.
PARTS = "word string, last long, part string, at_start boolean, rest long"


def word_counts(docs: DataFrame, least_chars: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and its occurrences ``n`` in ``docs(text)``, for words that are long and frequent enough.

    Words are the longest runs of the letters A to Z and of the characters U+00C0 to U+00FF; only A to Z are
    put in lower case.
    """
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least_chars},}}"), F.lit(0))).alias("word"))
    counts = runs.groupBy("word").agg(F.count("*").alias("n"))
    lower = counts.select(F.translate("word", ascii_uppercase, ascii_lowercase).alias("word"), "n")
    return lower.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def choose_pivots(prefix: list[tuple[int, int]]) -> tuple[int, int]:
    """Two places at least two apart with the smallest sum of weights; ``prefix`` are places and weights by place."""
    best = single = None
    ahead = 0
    for place, weight in prefix:
        while prefix[ahead][0] <= place - 2:  # the lightest place that ends before this one
            single = min(single or (math.inf, 0), (prefix[ahead][1], prefix[ahead][0]))
            ahead += 1
        if single:
            best = min(best or (math.inf, 0, 0), (single[0] + weight, single[1], place))
    return best[1], best[2]


def _ranked_prefix(word: str, ranks: dict[str, tuple[int, int]]) -> tuple[int, list[tuple[int, int]]]:
    """The order of the word's third rarest gram, and the places and weights of all grams up to it."""
    grams = [ranks[word[i : i + 2]] for i in range(len(word) - 1)]
    last = sorted(order for order, _ in grams)[2]
    return last, [(place, weight) for place, (order, weight) in enumerate(grams) if order <= last]


def _indexed(batches: Iterator[pd.DataFrame], ranks: dict[str, tuple[int, int]]) -> Iterator[pd.DataFrame]:
    """The parts under which a word is found: up to the end of each gram of its prefix, and from its beginning on."""
    for batch in batches:
        rows = []
        for word in batch["word"]:
            last, prefix = _ranked_prefix(word, ranks)
            for place, _ in prefix:
                rows.append((word, last, word[: place + 2], True, len(word) - place - 2))
                rows.append((word, last, word[place:], False, place))
        yield pd.DataFrame(rows, columns=["word", "last", "part", "at_start", "rest"])


def _asked(batches: Iterator[pd.DataFrame], ranks: dict[str, tuple[int, int]]) -> Iterator[pd.DataFrame]:
    """The parts that a near word shares with a word, given by its two pivots."""
    for batch in batches:
        rows = []
        for word in batch["word"]:
            last, prefix = _ranked_prefix(word, ranks)
            first, second = choose_pivots(prefix)
            for change in (-1, 0, 1):
                rows.append((word, last, word[: first + 2], True, len(word) - first - 2 + change))
                rows.append((word, last, word[second:], False, second + change))
        yield pd.DataFrame(rows, columns=["word", "last", "part", "at_start", "rest"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word``, ``near`` of distinct ``words(word)`` that are one character apart, in both directions.

    An inserted, deleted or replaced character counts. Words need four characters or more.
    """
    grams = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2))).alias("gram"))
    # Letters are few, so the distinct grams are at most some thousands.
    counted = sorted((row.n, row.gram) for row in grams.groupBy("gram").agg(F.count("*").alias("n")).collect())
    ranks = {gram: (order, n) for order, (n, gram) in enumerate(counted)}
    index = words.select("word").mapInPandas(partial(_indexed, ranks=ranks), PARTS)
    asked = words.select("word").mapInPandas(partial(_asked, ranks=ranks), PARTS)
    index = index.withColumnsRenamed({"word": "near", "last": "near_last"})
    # The word whose prefix ends earlier asks: all grams up to there are in the other's prefix.
    met = asked.join(index, ["part", "at_start", "rest"]).where("last <= near_last")
    pairs = met.where(F.levenshtein("word", "near", 1) == 1).select("word", "near")
    return pairs.union(pairs.select("near", "word")).distinct()


def spelling_variants(
    docs: DataFrame, least_chars: int = 6, least_count: int = 5, ratio: int = 5, work_dir: str | None = None
) -> DataFrame:
    """Each frequent word of ``docs(text)`` with the form that it is probably a variant of.

    A word's ``form`` is the most frequent word one character apart (of several the first in code-point order),
    if that is at least ``ratio`` times as frequent; else null. Returns ``word``, ``form``, ``root`` (where the
    forms of forms end; the word itself if it has none), ``n``, ``n_near`` (how many words are one character
    apart) and ``form_n``.

    Words are those of :func:`word_counts`; ``least_chars`` must be 4 or more. Missing and empty texts have none,
    repeated rows count each time, other columns are ignored, and without words there are no rows. Intermediate
    tables go to ``work_dir``, by default a new folder in the cluster's shared one.
    """
    if least_chars < 4 or ratio < 2:
        raise ValueError("words need four characters or more, and forms at least twice their number")
    spark = docs.sparkSession
    work_dir = output_dir(spark, "spelling_variants", work_dir)
    word_counts(docs, least_chars, least_count).write.parquet(f"{work_dir}/words")
    words = spark.read.parquet(f"{work_dir}/words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    first = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("first")
    found = words.join(near.groupBy("word").agg(F.count("*").alias("n_near"), first), "word", "left")
    is_form = -F.col("first.n") >= ratio * F.col("n")
    found.select(
        "word",
        F.when(is_form, F.col("first.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("first.n")).alias("form_n"),
    ).write.parquet(f"{work_dir}/forms")
    forms = spark.read.parquet(f"{work_dir}/forms")

    # Every step from form to form multiplies the number, so there are few; each turn follows twice as many.
    most = forms.agg(F.max("n")).first()[0] or 1
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for turn in range(math.ceil(math.log2(max(2, math.log(most, ratio))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        roots.write.parquet(f"{work_dir}/roots-{turn}")
        roots = spark.read.parquet(f"{work_dir}/roots-{turn}")
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
