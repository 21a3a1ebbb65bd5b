"""A compact on-disk store of token ids: one concatenated id array with Elias-Fano document boundaries.

Documents are laid out in ascending id order. A stored row is a segment: the ids of neighbouring documents
in one array of 16-bit (or, for large vocabularies, 32-bit) numbers, and two non-decreasing sequences, the
documents' ends and their ids, each in Elias-Fano form. That takes about two bits a document more than the
least possible, and a select structure finds any one boundary without unpacking the rest. Segments are rows
of a Parquet table, so that Spark commits them as a whole and any file system serves them.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tokens import encoder
from marketlens.session import output_dir

#: Tokens after which a segment is closed. A longer document fills a segment of its own.
SEGMENT_TOKENS = 1_000_000
#: Every so many entries, the place of an entry's high bits is stored.
SELECT_STEP = 256

SEGMENTS = (
    "part int, part_start long, n_docs int, n_tokens long, first_id long, id_gaps binary, ends binary, "
    "width int, ids binary"
)
SEGMENT_TYPES = pa.schema(
    [("part", pa.int32()), ("part_start", pa.int64()), ("n_docs", pa.int32()), ("n_tokens", pa.int64())]
    + [("first_id", pa.int64()), ("id_gaps", pa.binary()), ("ends", pa.binary()), ("width", pa.int32())]
    + [("ids", pa.binary())]
)
DOCUMENTS = "doc_id long, part int, part_start long, ids binary"


class EliasFano:
    """A non-decreasing sequence of non-negative integers, read from its packed bytes."""

    HEAD = struct.Struct("<QBQ")

    def __init__(self, data: bytes) -> None:
        self.n, self.low_bits, n_low = self.HEAD.unpack_from(data)
        n_steps = -(-self.n // SELECT_STEP)
        at = self.HEAD.size
        self.steps = np.frombuffer(data, "<u4", n_steps, at)
        self.low = np.frombuffer(data, np.uint8, n_low, at + 4 * n_steps)
        self.high = np.frombuffer(data, np.uint8, -1, at + 4 * n_steps + n_low)

    @classmethod
    def pack(cls, values: np.ndarray) -> bytes:
        """Low bits are stored as they are, high bits as a unary count: two bits a value or fewer."""
        values = np.asarray(values, dtype=np.uint64)
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8))
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, dtype=np.uint8)
        high[places] = 1
        head = cls.HEAD.pack(n, low_bits, len(low))
        return head + places[::SELECT_STEP].astype("<u4").tobytes() + low.tobytes() + np.packbits(high).tobytes()

    def _low(self, first: int, last: int) -> np.ndarray:
        b = self.low_bits
        bits = np.unpackbits(self.low[first * b // 8 : -(-last * b // 8)])[first * b % 8 :][: (last - first) * b]
        return bits.reshape(last - first, b).astype(np.int64) @ (1 << np.arange(b, dtype=np.int64))

    def __getitem__(self, i: int) -> int:
        """Select: the i-th value, from the stored place next before it."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        step = i // SELECT_STEP
        start = int(self.steps[step])
        stop = int(self.steps[step + 1]) if step + 1 < len(self.steps) else 8 * len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[start // 8 : -(-stop // 8)])[start % 8 :])
        return ((start + int(ones[i % SELECT_STEP]) - i) << self.low_bits) + int(self._low(i, i + 1)[0])

    def values(self) -> np.ndarray:
        """All values in order."""
        high = np.flatnonzero(np.unpackbits(self.high)) - np.arange(self.n)
        return (high << self.low_bits) + self._low(0, self.n)


def _segments(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Encode sorted documents into segments; rows without an id come first and get segments of their own."""
    encode = encoder(tokenizer_json)
    width = 2 if max(len(encode.id_bytes) - 1, end_id) < 1 << 16 else 4
    end = np.array([end_id], dtype="<u4").tobytes()
    part = TaskContext.get().partitionId()
    part_start = size = 0
    doc_ids: list[int | None] = []
    texts: list[bytes] = []

    def close() -> pa.RecordBatch:
        ends = np.cumsum([len(ids) // 4 for ids in texts])
        known = doc_ids[0] is not None
        gaps = EliasFano.pack(np.array([i - doc_ids[0] for i in doc_ids], dtype=np.uint64)) if known else None
        ids = np.frombuffer(b"".join(texts), "<u4").astype(f"<u{width}").tobytes()
        row = (part, part_start, len(texts), int(ends[-1]), doc_ids[0], gaps, EliasFano.pack(ends), width, ids)
        columns = [pa.array([value], kind) for value, kind in zip(row, SEGMENT_TYPES.types)]
        return pa.RecordBatch.from_arrays(columns, schema=SEGMENT_TYPES)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if texts and (size >= SEGMENT_TOKENS or (doc_id is None) != (doc_ids[0] is None)):
                yield close()
                part_start, size, doc_ids, texts = part_start + size, 0, [], []
            ids = encode.encode(text.as_py()) + end
            doc_ids.append(doc_id)
            texts.append(ids)
            size += len(ids) // 4
    encode.forget_rare()
    if texts:
        yield close()


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode ``docs(doc_id, text)`` and store the ids under ``path`` in ascending ``doc_id`` order.

    Every text is encoded whole and followed by ``end_id``; a missing or empty text is that id alone. Repeated
    ids keep all their rows, next to each other. Rows without an id come first. Other columns are ignored.
    An empty table gives an empty store.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(partial(_segments, tokenizer_json=tokenizer_json, end_id=end_id), SEGMENTS).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ends = EliasFano(row["ends"]).values()
            starts = np.r_[0, ends[:-1]]
            known = row["id_gaps"] is not None
            doc_ids = EliasFano(row["id_gaps"]).values() + row["first_id"] if known else [None] * row["n_docs"]
            ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4").tobytes()
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "part": pa.array([row["part"]] * len(ends), pa.int32()),
                    "part_start": pa.array(starts + row["part_start"], pa.int64()),
                    "ids": pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
                }
            )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers, with the end id. The store's parts follow each other
    in id order, so a document's start is its place in its part after the sizes of the parts before it.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)
    sizes = segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # a row for each part of the store
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    documents = segments.mapInArrow(_documents, DOCUMENTS).join(F.broadcast(bases), "part")
    return documents.select("doc_id", (F.col("base") + F.col("part_start")).alias("start"), "ids")


def token_store_digest(spark: SparkSession, source: str, tokenizer_file: str | None = None) -> DataFrame:
    """Store the tokens of the whole ``documents`` table, read them back and return a digest of each document.

    Columns: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, so that a consumer can check its copy.
    """
    path = output_dir(spark, "token_store")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_store(spark.read.parquet(f"{source.rstrip('/')}/documents.parquet"), path, tokenizer_file)
    return read_token_store(spark, path).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
