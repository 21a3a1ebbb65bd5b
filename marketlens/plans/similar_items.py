"""The most similar other vectors for every vector, as the base of "similar items" lists.

Vectors are sorted into cells around centres learnt from a sample, and each one is compared with all vectors of
the cells nearest to it. How many cells that takes is measured on the sample. Large cells are compared block by
block, so no task holds a whole one, and equal vectors are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import output_dir

#: Vectors that a cell should hold, on average.
CELL_ROWS = 5_000
#: Vectors of one length that centres are learnt from, and the numbers that they hold together, at most.
SAMPLE_ROWS = 20_000
SAMPLE_NUMBERS = 10_000_000
#: Vectors of the sample whose true neighbours tell how many cells to search, and the share of them to find.
MEASURED_ROWS = 1_000
FOUND_SHARE = 0.97
#: Bytes of vectors in a block. A task compares one block of a cell with another.
BLOCK_BYTES = 16_000_000
#: Rows compared at a time within a block.
SLICE_ROWS = 100

PLACED = "ids array<long>, length int, cells array<int>, unit binary"
FOUND = "query long, similarity array<float>, neighbor_id array<long>"
FOUND_TYPES = pa.schema(
    [("query", pa.int64()), ("similarity", pa.list_(pa.float32())), ("neighbor_id", pa.list_(pa.int64()))]
)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors scaled to length 1. Dividing by the largest number first keeps squares within range."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _largest(values: np.ndarray, n: int) -> np.ndarray:
    """The columns of the ``n`` largest values of each row, largest first."""
    n = min(n, values.shape[1])
    some = np.argpartition(-values, n - 1, axis=1)[:, :n]
    return np.take_along_axis(some, np.argsort(-np.take_along_axis(values, some, 1), axis=1), 1)


def _nearest_cells(unit: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    slices = (unit[at : at + SLICE_ROWS] @ centres.T for at in range(0, len(unit), SLICE_ROWS))
    return np.concatenate([_largest(likeness, n) for likeness in slices])


def fit_cells(sample: np.ndarray, cells: int, neighbours: int) -> tuple[np.ndarray, int]:
    """Centres for unit vectors, and how many of the nearest cells hold ``FOUND_SHARE`` of the neighbours.

    Neighbours within a sample lie farther away than those among all vectors, so the number errs on the high side.
    """
    centres = sample[np.random.default_rng(0).choice(len(sample), cells, replace=False)]
    for _ in range(10):
        own = _nearest_cells(sample, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-9), centres)
    own = _nearest_cells(sample, centres, 1)[:, 0]
    places = []
    for row in range(min(MEASURED_ROWS, len(sample))):
        likeness = sample @ sample[row]
        likeness[row] = -2
        order = np.argsort(-(centres @ sample[row]))
        places.append(np.argsort(order)[own[_largest(likeness[None], neighbours)[0]]])
    return centres, int(np.quantile(np.concatenate(places), FOUND_SHARE, method="higher")) + 1


def _matrix(vectors: pa.ListArray, length: int) -> np.ndarray:
    return _unit(vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, length))


def _place(
    batches: Iterator[pa.RecordBatch], books: dict[int, tuple[np.ndarray, int]]
) -> Iterator[pa.RecordBatch]:
    """Each vector's cells, nearest first. Vectors of a length without centres share one cell."""
    for batch in batches:
        lengths = pc.list_value_length(batch.column("embedding")).to_numpy()
        for length in np.unique(lengths).tolist():
            part = batch.take(pa.array(np.flatnonzero(lengths == length)))
            unit = _matrix(part.column("embedding"), length)
            cells = np.zeros((len(unit), 1), dtype=np.int32)
            if length in books:
                cells = _nearest_cells(unit, *books[length])
            columns = [
                part.column("ids"),
                pa.array([length] * len(unit), pa.int32()),
                pa.array(cells.tolist(), pa.list_(pa.int32())),
                pa.array([row.tobytes() for row in unit], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["ids", "length", "cells", "unit"])


def _compare(members: pa.Table, queries: pa.Table, kept: int) -> pa.Table:
    """The ``kept`` members most similar to each query of a pair of blocks."""
    if not members.num_rows or not queries.num_rows:
        return FOUND_TYPES.empty_table()
    length = members.column("length")[0].as_py()
    stored, asked = (
        np.frombuffer(b"".join(side.column("unit").to_pylist()), dtype=np.float32).reshape(-1, length)
        for side in (members, queries)
    )
    ids = members.column("id").to_numpy()
    similarity, found = [], []
    for at in range(0, len(asked), SLICE_ROWS):
        likeness = asked[at : at + SLICE_ROWS] @ stored.T
        best = _largest(likeness, kept)
        similarity.append(np.take_along_axis(likeness, best, 1).ravel())
        found.append(ids[best].ravel())
    ends = pa.array(np.arange(len(asked) + 1) * min(kept, len(ids)), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(values))) for values in (similarity, found)]
    return pa.Table.from_arrays([queries.column("query").combine_chunks(), *lists], schema=FOUND_TYPES)


def _comparable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has a direction, with two hashes that tell vectors apart."""
    numbers = F.col("embedding")
    odd = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select("vec_id", "embedding").where(~odd & F.exists(numbers, lambda x: x != 0))
    return rows.withColumns({"a": F.xxhash64("embedding"), "b": F.xxhash64(F.lit(1), "embedding")})


def _learn_cells(distinct: DataFrame, cell_rows: int, neighbours: int) -> dict[int, tuple[np.ndarray, int]]:
    """Centres and searched cells for every vector length that has enough vectors for several cells."""
    books = {}
    length = F.size("embedding")
    for size, count in distinct.groupBy(length).count().where(F.col("count") > cell_rows).collect():
        bound = max(100, min(SAMPLE_ROWS, SAMPLE_NUMBERS // size))
        some = distinct.where(length == size).select("embedding").sample(min(1.0, 1.2 * bound / count), seed=1)
        sample = _matrix(some.limit(bound).toArrow().column("embedding").combine_chunks(), size)
        cells = min(-(-count // cell_rows), len(sample) // (2 * neighbours))
        if cells > 1:
            books[size] = fit_cells(sample, cells, neighbours)
    return books


def most_similar(
    vectors: DataFrame, neighbours: int = 10, cell_rows: int = CELL_ROWS, work_dir: str | None = None
) -> DataFrame:
    """The ``neighbours`` most similar others, by cosine, for each row of ``vectors(vec_id, embedding)``.

    Ids are unique. Rows whose vector is missing, empty, all zero, or holds a missing or infinite number or a NaN
    are left out; vectors of different length are not compared. Returns ``vec_id``, ``rank`` (from 1, the most
    similar), ``neighbor_id`` and ``similarity``, with fewer ranks only where fewer others can be compared or
    found. Where one cell holds all vectors of a length the result is exact.
    """
    spark = vectors.sparkSession
    path = output_dir(spark, "similar_items", work_dir)
    rows = _comparable(vectors)
    # One more than asked for, as a row may find itself. Further copies of a vector can add nothing.
    kept = neighbours + 1
    copy = F.row_number().over(Window.partitionBy("a", "b").orderBy("vec_id"))
    copies = rows.withColumn("copy", copy).where(F.col("copy") <= kept).groupBy("a", "b")
    copies.agg(F.sort_array(F.collect_list("vec_id")).alias("ids"), F.first("embedding").alias("embedding")).write.parquet(
        f"{path}/distinct"
    )
    distinct = spark.read.parquet(f"{path}/distinct")
    place = partial(_place, books=_learn_cells(distinct, cell_rows, neighbours))
    distinct.select("ids", "embedding").mapInArrow(place, PLACED).write.parquet(f"{path}/placed")
    # Read once for each side, so that their columns can be told apart.
    stored, asked = (spark.read.parquet(f"{path}/placed") for _ in range(2))

    members = stored.select("length", F.col("cells")[0].alias("cell"), F.explode("ids").alias("id"), "unit")
    # With enough copies of its own, a vector needs no other cell.
    searched = F.when(F.size("ids") == kept, F.slice("cells", 1, 1)).otherwise(F.col("cells"))
    queries = asked.select("length", F.explode(searched).alias("cell"), F.col("ids")[0].alias("query"), "unit")

    def blocks(side: DataFrame, name: str) -> DataFrame:
        needed = F.ceil(F.count("*") * F.col("length") * 4 / BLOCK_BYTES).cast("int")
        return side.groupBy("length", "cell").agg(needed.alias(name))

    # A row for each cell: there is at most one for every `cell_rows` vectors, or for a rare length.
    sizes = F.broadcast(blocks(members, "member_blocks").join(blocks(queries, "query_blocks"), ["length", "cell"]))

    def dealt(side: DataFrame, key: str, own: str, other: str):
        """Each row in one block of its side, once for every block of the other side."""
        here = F.pmod(F.xxhash64(key), F.col(own)).cast("int").alias(f"{own}_number")
        there = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_number")
        rows = side.join(sizes, ["length", "cell"]).select("length", "cell", key, "unit", here, there)
        return rows.groupBy("length", "cell", "member_blocks_number", "query_blocks_number")

    pairs = dealt(members, "id", "member_blocks", "query_blocks").cogroup(
        dealt(queries, "query", "query_blocks", "member_blocks")
    )

    def compare(members: pa.Table, queries: pa.Table) -> pa.Table:
        return _compare(members, queries, kept)

    found = pairs.applyInArrow(compare, FOUND)

    near = F.flatten(F.collect_list(F.arrays_zip("similarity", "neighbor_id")))
    near = found.groupBy("query").agg(F.slice(F.sort_array(near, asc=False), 1, kept).alias("near"))
    answers = distinct.select("a", "b", F.col("ids")[0].alias("query")).join(near, "query").drop("query")
    others = F.filter("near", lambda x: x["neighbor_id"] != F.col("vec_id"))
    ranked = rows.select("vec_id", "a", "b").join(answers, ["a", "b"])
    return ranked.select("vec_id", F.posexplode(F.slice(others, 1, neighbours)).alias("place", "other")).select(
        "vec_id",
        (F.col("place") + 1).alias("rank"),
        "other.neighbor_id",
        F.least(F.col("other.similarity").cast("double"), F.lit(1.0)).alias("similarity"),
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The ten most similar others for every row of the ``embeddings`` table."""
    return most_similar(spark.read.parquet(f"{source.rstrip('/')}/embeddings.parquet"))
