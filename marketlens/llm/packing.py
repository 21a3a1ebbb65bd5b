"""Training sequences without padding: each document is cut into pieces whose lengths are powers of two.

A document's token count is a sum of powers of two up to the context length, so its tokens fall into pieces
of exactly those lengths. Every piece is a sequence of its own; pieces of equal length share a bucket, from
which a trainer draws its batches. No sequence holds tokens of two documents, and none is padded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tokens import encoder
from marketlens.session import output_dir

PIECES = "doc_id long, start long, doc_tokens long, length int, ids binary"
PIECE_TYPES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()), ("length", pa.int32()), ("ids", pa.binary())]
)
#: Bytes of ids in an output batch, about. Worker and executor hold several copies of one.
BATCH_BYTES = 1_000_000


def piece_lengths(n_tokens: int, context: int) -> list[int]:
    """Whole contexts first, then the powers of two that make up the rest, longest first."""
    whole, rest = divmod(n_tokens, context)
    return [context] * whole + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def _batch(columns: tuple[list, ...]) -> pa.RecordBatch:
    arrays = [pa.array(column, kind) for column, kind in zip(columns, PIECE_TYPES.types)]
    return pa.RecordBatch.from_arrays(arrays, schema=PIECE_TYPES)


def _pieces(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, context: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer_json)
    end = end_id.to_bytes(4, "little")
    columns: tuple[list, ...] = ([], [], [], [], [])
    size = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encode.encode(text.as_py()) + end
            n_tokens, start = len(ids) // 4, 0
            for length in piece_lengths(n_tokens, context):
                row = (doc_id, start, n_tokens, length, ids[4 * start : 4 * (start + length)])
                for column, value in zip(columns, row):
                    column.append(value)
                start += length
            size += len(ids)
            if size >= BATCH_BYTES:
                yield _batch(columns)
                columns, size = ([], [], [], [], []), 0
    encode.forget_rare()
    yield _batch(columns)


def pack(
    docs: DataFrame, tokenizer_file: str, path: str | None = None, context: int = 1024, end_id: int = 0
) -> DataFrame:
    """Cut ``docs(doc_id, text)`` into sequences and store them in one folder for each length.

    ``context`` is a power of two. Every text is encoded whole and followed by ``end_id``; a missing or empty
    text is that id alone. Rows without an id, and repeated rows, are packed like any other; other columns are
    ignored. Returns the stored sequences: ``doc_id``, ``start`` (the document's tokens before the piece),
    ``doc_tokens``, ``length``, ``ids`` (little-endian unsigned 32-bit numbers), ``sequence_id`` and
    ``offset``, the piece's place in its sequence.
    """
    if context < 1 or context & (context - 1):
        raise ValueError("the context length must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    spark = docs.sparkSession
    path = output_dir(spark, "packed_sequences", path)
    cut = partial(_pieces, tokenizer_json=tokenizer_json, context=context, end_id=end_id)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows.mapInArrow(cut, PIECES).write.partitionBy("length").parquet(path)
    stored = spark.read.schema(PIECES).parquet(path)
    return stored.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def packing_digest(packed: DataFrame) -> DataFrame:
    """Where each piece lies, with a checksum of its ids instead of the ids."""
    return packed.select(
        "doc_id",
        "start",
        F.col("length").cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_documents(spark: SparkSession, source: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of at most 1024 tokens; one row for each piece."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing_digest(pack(spark.read.parquet(f"{source.rstrip('/')}/documents.parquet"), tokenizer_file))
