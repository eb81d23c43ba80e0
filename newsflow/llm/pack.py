"""Packing documents into training sequences by powers of two.

Each document's token count is written as a sum of powers of two, none above
the sequence length, and the document is cut into pieces of those lengths,
longest first. Every piece is a full sequence of its length, so a sequence
never holds two documents and needs no padding. Sequences of equal length form
a bucket; a trainer draws each batch from one bucket.

An empty or null text is one end token. Rows are packed one by one: repeated
rows and rows that share an identifier, or have none, give separate sequences.
An empty table gives no sequence. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm import tokens
from newsflow.llm.corpus import read_table
from newsflow.llm.digests import crc32_of_ids

SEQUENCE_TOKENS = 1024
END_ID = 0

PIECES = ("doc_id long, start long, length long, doc_tokens long, ids binary")


def split_lengths(counts: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of each document: (document, length), longest piece first.

    ``longest`` is a power of two. 2,500 tokens with pieces of at most 1,024
    become 1,024 + 1,024 + 256 + 128 + 64 + 4.
    """
    whole = counts // longest
    powers = 1 << np.arange(longest.bit_length() - 2, -1, -1, dtype=np.int64)
    repeats = np.column_stack([whole, (counts[:, None] & powers) > 0]).astype(np.int64)
    lengths = np.tile(np.append(longest, powers), len(counts))
    documents = np.repeat(np.arange(len(counts)), len(powers) + 1)
    return np.repeat(documents, repeats.ravel()), np.repeat(lengths, repeats.ravel())


def pack(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS,
         end_id: int = END_ID) -> DataFrame:
    """One row per sequence: its document, place, length and token ids.

    ``docs`` has ``doc_id`` and ``text``. Returns doc_id, start (tokens of the
    document before the piece), length, doc_tokens, ids (little-endian unsigned
    32-bit), sequence_id and offset (always 0: a sequence holds one piece).
    ``sequence_tokens`` must be a power of two.
    """
    if sequence_tokens < 2 or sequence_tokens & (sequence_tokens - 1):
        raise ValueError("sequence_tokens must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.encoder(tokenizer_path).encode
        for batch in batches:
            ids, counts = encode(batch.column(1))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id)
            counts = counts + 1
            doc, length = split_lengths(counts, sequence_tokens)
            stops = np.cumsum(length)
            first = np.cumsum(counts) - counts
            data = pa.py_buffer(ids.astype("<u4"))
            offsets = pa.array(np.append(0, stops * 4), pa.int64())
            column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(length), [None, offsets.buffers()[1], data])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(stops - length - first[doc]),
                 pa.array(length), pa.array(counts[doc]), column.cast(pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return (rows.mapInArrow(cut, PIECES)
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences with one folder per length, the buckets batches are drawn from."""
    sequences.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table; each piece with a checksum in place of its ids."""
    return with_checksums(pack(read_table(spark, folder, "documents"),
                               tokenizer_path or tokens.default_path("byte_bpe_50k.json")))


def with_checksums(sequences: DataFrame) -> DataFrame:
    return sequences.select("doc_id", "start", "length", crc32_of_ids("ids").alias("ids_crc32"),
                            "doc_tokens", "sequence_id", "offset", F.col("length").alias("bucket"))
