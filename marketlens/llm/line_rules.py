"""Quality rules on a document's own text, and on lines that many documents of one host share.

Menus, notices and licence lines repeat across a host's documents. Each document's lines are normalised and
hashed; a line found in too many different documents of the host is boilerplate and is removed. A document
of which too little remains is rejected. Everything runs as built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import output_dir

#: White space between words: the space and the characters 9 to 13.
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SPACES}]+"), "")


def _with_base_figures(docs: DataFrame) -> DataFrame:
    """Add each text's figures and ``lines``: of each line with a word its number, hash and words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.select(
        "doc_id",
        "host",
        text.alias("text"),
        F.transform(_words(text), lambda w: F.xxhash64(w)).alias("hashes"),
        F.split(text, "\n").alias("all_lines"),
    )
    # A word window is hashed from its words' hashes. Sorted, equal windows are neighbours.
    windows = F.transform(
        F.slice("hashes", 1, F.greatest(F.size("hashes") - 2, F.lit(0))),
        lambda h, i: F.struct(
            F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)).alias("h"), i.alias("i")
        ),
    )
    # The raw line's hash finds equal lines; the normalised one ignores case and spacing.
    lines = F.filter(
        F.transform(
            "all_lines",
            lambda line, i: F.struct(
                i.alias("n"),
                F.xxhash64(line).alias("raw"),
                F.xxhash64(F.array_join(_words(F.lower(line)), " ")).alias("h"),
                F.size(_words(line)).alias("words"),
            ),
        ),
        lambda line: line["words"] > 0,
    )
    sizes = words.select(
        "doc_id",
        "host",
        F.xxhash64("text").alias("text_hash"),
        F.size("hashes").cast("long").alias("n_words"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.sort_array(windows).alias("windows"),
        lines.alias("lines"),
    )
    repeated = F.filter(
        "windows",
        lambda w, i: (w["h"] == F.get("windows", i + 1)["h"]) | ((i > 0) & (w["h"] == F.get("windows", i - 1)["h"])),
    )
    places = sizes.withColumn("places", F.sort_array(F.transform(repeated, lambda w: w["i"]))).drop("windows")
    # Repeated windows that overlap share words: each adds only those after the last one's start.
    covered = F.transform("places", lambda p, i: F.when(i == 0, 3).otherwise(F.least(F.lit(3), p - F.get("places", i - 1))))
    return places.select(
        "doc_id",
        "host",
        "text_hash",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct(F.transform("lines", lambda x: x["raw"])))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"),
        F.transform("lines", lambda x: F.struct(x["n"].alias("n"), x["h"].alias("h"), x["words"].alias("words"))).alias("lines"),
    )


def judge_lines(
    docs: DataFrame,
    least_documents: int = 20,
    share: float = 0.0,
    least_left: float = 0.3,
    work_dir: str | None = None,
) -> DataFrame:
    """Judge each row of ``docs(doc_id, host, text)``.

    A line is boilerplate if it is in more than ``least_documents`` different texts of its host and in more
    than ``share`` of them; exact copies count as one text. By default the number alone decides, as a notice
    may be in a small part of a large host's texts. Returned are ``doc_id``, the text's own figures,
    ``base_failed``, ``removed_lines`` (numbers of the boilerplate lines, from 0), ``n_words_left`` and
    ``kept``: the base rules passed and at least ``least_left`` of the words are left. A missing text is
    empty and fails; rows without a host form one; repeated rows are judged alike. Other columns are
    ignored, and an empty table gives no rows. The figures are stored in ``work_dir``, without the texts.
    """
    spark = docs.sparkSession
    path = f"{output_dir(spark, 'line_rules', work_dir)}/figures"
    figures = _with_base_figures(docs.select("doc_id", "host", "text"))
    figures.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    figures = spark.read.parquet(path)

    different = figures.select("host", "text_hash", F.array_distinct(F.transform("lines", lambda x: x["h"])).alias("h"))
    counts = different.select("host", "text_hash", F.explode("h").alias("h")).distinct().groupBy("host", "h")
    frequent = counts.agg(F.count("*").alias("n")).where(F.col("n") > least_documents)
    frequent = frequent.select(F.col("host").alias("line_host"), F.col("h").alias("line_hash"), "n")
    if share > 0:
        hosts = different.select("host", "text_hash").distinct().groupBy("host").agg(F.count("*").alias("texts"))
        frequent = frequent.join(hosts, F.col("host").eqNullSafe(F.col("line_host"))).where(F.col("n") > share * F.col("texts"))
    frequent = frequent.select("line_host", "line_hash")

    lines = figures.select("row", "host", F.explode("lines").alias("line"))
    found = lines.join(frequent, F.col("host").eqNullSafe(F.col("line_host")) & (F.col("line.h") == F.col("line_hash")))
    removed = found.groupBy("row").agg(
        F.sort_array(F.collect_list("line.n")).alias("removed_lines"), F.sum("line.words").alias("removed_words")
    )
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return figures.join(removed, "row", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (left >= least_left * F.col("n_words"))).alias("kept"),
        left.alias("n_words_left"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
    )


def without_lines(text: Column, removed_lines: Column) -> Column:
    """The text less the lines with the given numbers."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(removed_lines, i)), "\n")


def document_line_rules(spark: SparkSession, source: str) -> DataFrame:
    """Judge the whole ``documents`` table, with a document's source as its host."""
    docs = spark.read.parquet(f"{source.rstrip('/')}/documents.parquet")
    return judge_lines(docs.select("doc_id", F.col("source").alias("host"), "text"))
