"""Benchmark passages in training documents, found with a positional inverted index.

The index is a table of segments. Each holds the postings of some neighbouring documents: for every term the
places where it occurs, in order. A phrase is looked up from its rarest term in the segment: that term's
places, less its offset in the phrase, are the candidate starts, and each further list, shifted by its own
offset, keeps those that it agrees with. Most phrases end at a term that the segment lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from marketlens.llm.shingles import text_slices, word_hashes
from marketlens.session import output_dir

#: Words are runs of digits, letters and non-ASCII characters; the other bytes separate them.
BETWEEN_WORDS = ~np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
#: Words after which a segment is closed.
SEGMENT_WORDS = 200_000
#: Characters of benchmark text looked up in one pass over the index.
PASS_CHARS = 1_000_000

SEGMENTS = "first_row long, doc_ids array<long>, n_words array<int>, terms binary, starts binary, places binary"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, doc_ids, texts = (batch.column(i) for i in range(3))
        for first, length in text_slices(texts, 6 * SEGMENT_WORDS):  # a word takes about six bytes
            last = first + length
            hashes, bounds = word_hashes(texts[first:last], BETWEEN_WORDS)
            places = np.argsort(hashes, kind="stable").astype("<u4")
            terms, starts = np.unique(hashes[places], return_index=True)
            yield pa.RecordBatch.from_pydict(
                {
                    "first_row": pa.array([row[first].as_py()], pa.int64()),
                    "doc_ids": pa.array([doc_ids[first:last].to_pylist()], pa.list_(pa.int64())),
                    "n_words": pa.array([np.diff(bounds).tolist()], pa.list_(pa.int32())),
                    "terms": pa.array([terms.tobytes()], pa.binary()),
                    "starts": pa.array([starts.astype("<u4").tobytes()], pa.binary()),
                    "places": pa.array([places.tobytes()], pa.binary()),
                }
            )


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Index the whole texts of ``docs(doc_id, text)`` under ``path`` and return the stored segments."""
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    rows.mapInArrow(_segments, SEGMENTS).write.parquet(path)
    return docs.sparkSession.read.schema(SEGMENTS).parquet(path)


def phrases(texts: pa.Array, words: int) -> list[tuple[np.ndarray, list[int]]]:
    """The distinct windows of ``words`` words, and the texts each occurs in. A shorter text is one window."""
    hashes, bounds = word_hashes(texts, BETWEEN_WORDS)
    found: dict[bytes, tuple[np.ndarray, list[int]]] = {}
    for item, (first, last) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        length = min(words, last - first)
        for at in range(first, last - length + 1) if length else ():
            window = hashes[at : at + length]
            items = found.setdefault(window.tobytes(), (window, []))[1]
            if not items or items[-1] != item:
                items.append(item)
    return list(found.values())


def _near(candidates: np.ndarray, places: np.ndarray, slack: int) -> np.ndarray:
    """Which candidates have one of the sorted places at most ``slack`` away."""
    at = np.searchsorted(places, candidates - slack)
    return (at < len(places)) & (places[np.minimum(at, len(places) - 1)] <= candidates + slack)


def _matches(
    batches: Iterator[pa.RecordBatch], queries: list[tuple[np.ndarray, list[int]]], slack: int
) -> Iterator[pa.RecordBatch]:
    """Each document's matched word spans, joined where they touch, by benchmark item."""
    asked, term_of = np.unique(np.concatenate([window for window, _ in queries]), return_inverse=True)
    cuts = np.cumsum([0] + [len(window) for window, _ in queries])
    for batch in batches:
        for segment in (row for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            terms = np.frombuffer(segment["terms"], np.uint64)
            places = np.frombuffer(segment["places"], "<u4")
            starts = np.append(np.frombuffer(segment["starts"], "<u4").astype(np.int64), len(places))
            bounds = np.cumsum([0] + segment["n_words"])
            if not len(terms):
                continue
            at = np.minimum(np.searchsorted(terms, asked), len(terms) - 1)
            counts = np.where(terms[at] == asked, starts[at + 1] - starts[at], 0)
            rarest = np.minimum.reduceat(counts[term_of], cuts[:-1])
            spans: dict[tuple[int, int], list[tuple[int, int]]] = {}
            for query in np.flatnonzero(rarest):
                window = term_of[cuts[query] : cuts[query + 1]]
                order = np.argsort(counts[window], kind="stable")
                begins = None
                for offset in order.tolist():
                    term = at[window[offset]]
                    listed = places[starts[term] : starts[term + 1]].astype(np.int64)
                    begins = listed - offset if begins is None else begins[_near(begins + offset, listed, slack)]
                    if not len(begins):
                        break
                doc = np.searchsorted(bounds, begins, side="right") - 1
                inside = (begins >= 0) & (begins + len(window) <= bounds[np.minimum(doc + 1, len(bounds) - 1)])
                for begin, d in zip(begins[inside].tolist(), doc[inside].tolist()):
                    begin -= int(bounds[d])
                    for item in queries[query][1]:
                        spans.setdefault((d, item), []).append((begin, begin + len(window)))
            rows = [
                (segment["first_row"] + d, item, a, b) for (d, item), found in spans.items() for a, b in _joined(found)
            ]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "item", "begin", "end"])


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    joined: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if joined and begin <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((begin, end))
    return joined


def find_phrases(index: DataFrame, benchmark: DataFrame, words: int = 10, slack: int = 0) -> DataFrame:
    """Where windows of ``words`` words of ``benchmark(item_id, text)`` occur in the indexed documents.

    With ``slack`` 0 a match is the exact phrase; otherwise each of its words may lie up to so many places
    from where the phrase has it. Returns ``row`` (of the index), ``item_id`` as text, and the matched words'
    ``begin`` and ``end``. The benchmark is read in passes of bounded size, so it may be large.
    """
    spark = index.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_passes = -(-chars // PASS_CHARS)
    found = []
    for i in range(n_passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(n_passes)) == i).toPandas()
        queries = phrases(pa.array(part.text, pa.string()), words)
        if queries:
            matches = index.mapInArrow(partial(_matches, queries=queries, slack=slack), "row long, item long, begin long, end long")
            names = spark.createDataFrame(list(enumerate(part.item_id)), "item long, item_id string")
            found.append(matches.join(F.broadcast(names), "item").select("row", "item_id", "begin", "end"))
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], "row long, item_id string, begin long, end long")


def contamination(
    docs: DataFrame, benchmark: DataFrame, words: int = 10, slack: int = 0, work_dir: str | None = None
) -> DataFrame:
    """For each row of ``docs(doc_id, text)`` the words that lie in a benchmark passage, and whose it is.

    Returns ``doc_id``, ``n_words``, ``n_hit`` and ``item_ids`` (distinct, sorted as text). Missing and empty
    texts have no words and match nothing; repeated rows are reported alike; items without an id go by an
    empty one. Other columns are ignored. The index is stored under ``work_dir``.
    """
    path = output_dir(docs.sparkSession, "phrase_index", work_dir)
    index = build_index(docs, f"{path}/segments")
    find_phrases(index, benchmark, words, slack).write.parquet(f"{path}/matches")
    matches = docs.sparkSession.read.parquet(f"{path}/matches")
    # Passages of several items may overlap: a document's spans, sorted, count from where the last ones ended.
    spans = F.sort_array(F.collect_set(F.struct("begin", "end")))
    hits = matches.groupBy("row").agg(spans.alias("spans"), F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    start = F.struct(F.lit(0).cast(LongType()).alias("n"), F.lit(0).cast(LongType()).alias("reached"))

    def add(total, span):
        new = F.greatest(span["end"] - F.greatest(span["begin"], total["reached"]), F.lit(0))
        return F.struct((total["n"] + new).alias("n"), F.greatest(span["end"], total["reached"]).alias("reached"))

    hits = hits.select("row", F.aggregate("spans", start, add, lambda total: total["n"]).alias("n_hit"), "item_ids")
    rows = index.select("first_row", F.posexplode(F.arrays_zip("doc_ids", "n_words")))
    rows = rows.select((F.col("first_row") + F.col("pos")).alias("row"), "col.doc_ids", "col.n_words")
    return rows.join(hits, "row", "left").select(
        F.col("doc_ids").alias("doc_id"),
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def document_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Look up all ten-word windows of ``benchmark`` in the whole ``documents`` table."""
    source = source.rstrip("/")
    docs, benchmark = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("documents", "benchmark"))
    return contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
