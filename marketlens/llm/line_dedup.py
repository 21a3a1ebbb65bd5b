"""Removing lines that several documents share, such as notices, signatures and quoted posts.

Lines are exploded with their positions and hashed by their normalised form. A line found in enough different
documents stays only in the one with the largest id; the others are put together again from what lies between
the dropped positions. Only hashes and positions are grouped and joined, so a line that very many documents
share is counted map-side and never gathered in one place.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.session import output_dir

#: White space at the ends of a line that its key leaves out: the space and the characters 9 to 13.
SPACES = " \t\n\x0b\f\r"


def _line_keys(texts: DataFrame, least_chars: int) -> DataFrame:
    """Each long enough line of ``texts(doc_id, text)``: its document, text and position, and the key's hashes.

    Two hashes together make it unlikely that different lines meet, also among very many.
    """
    # The hash is taken first, so that the whole text is not copied beside each of its lines.
    split = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), F.split("text", "\n").alias("lines"))
    lines = split.select("doc_id", "text_hash", F.posexplode("lines").alias("at", "line"))
    trimmed = F.btrim("line", F.lit(SPACES))
    lines = lines.where(F.length(trimmed) >= least_chars)
    lines = lines.withColumn("key", F.translate(trimmed, ascii_uppercase, ascii_lowercase))
    return lines.select("doc_id", "text_hash", "at", F.xxhash64("key").alias("h"), F.hash("key").alias("h2"))


@F.pandas_udf(StringType())
def _without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """Each text without the lines at the dropped positions; a missing text stays missing."""
    return pd.Series(
        [
            text if text is None else "\n".join(np.delete(np.array(text.split("\n"), object), positions))
            for text, positions in zip(texts, dropped)
        ],
        dtype=object,
    )


def without_shared_lines(
    docs: DataFrame, least_chars: int = 20, least_documents: int = 3, work_dir: str | None = None
) -> DataFrame:
    """Drop from ``docs(doc_id, text)`` the lines that at least ``least_documents`` documents hold.

    Lines are compared without white space at their ends and with A to Z in lower case; those of fewer than
    ``least_chars`` characters always stay. Of the documents holding a shared line, the one with the largest id
    keeps all its occurrences. Returns ``doc_id``, ``text``, ``n_lines`` (before dropping) and ``n_dropped``
    for each row.

    A missing or empty text is one empty line. Rows that share an id are one document, as are all rows without
    an id, which come before any id. Other columns are ignored; an empty table gives no rows. The lines' hashes
    are stored in ``work_dir``, by default a new folder in the cluster's shared one.
    """
    spark = docs.sparkSession
    path = f"{output_dir(spark, 'line_dedup', work_dir)}/lines"
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    _line_keys(texts, least_chars).write.parquet(path)
    lines = spark.read.parquet(path)

    held = lines.select("h", "h2", "doc_id").distinct().groupBy("h", "h2")
    shared = held.agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
    shared = shared.where(F.col("documents") >= least_documents).drop("documents")
    found = lines.join(shared, ["h", "h2"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    dropped = found.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("of_text"))
    dropped = dropped.agg(F.sort_array(F.collect_set("at")).alias("dropped"))

    same_text = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("of_text"))
    rows = texts.join(dropped, same_text, "left")
    changed = _without(F.when(F.col("dropped").isNotNull(), F.col("text")), "dropped")
    return rows.select(
        "doc_id",
        F.coalesce(changed, "text").alias("text"),
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def deduplicated_documents(spark: SparkSession, source: str) -> DataFrame:
    """Shared lines of the whole ``documents`` table: counts for each document, and the digest of what stays."""
    docs = spark.read.parquet(f"{source.rstrip('/')}/documents.parquet")
    return without_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
