"""Token-id files whose ids are stored as compressed byte planes.

Ids are written in blocks of a fixed number. In a block the first bytes of all
ids come first, then all second bytes, and so on; each such plane is compressed
on its own with zstandard. High bytes hardly vary, so their planes shrink to
almost nothing, and a reader opens only the blocks it needs.

A token file is a Parquet table with one row per block, in order: the shard and
block number, the number of ids, the planes, and the index of the block, i.e.
which documents begin in it and where. Shards follow the order of documents, so
a position in the corpus is the ids of earlier shards and blocks plus the place
in the block.

Documents are stored by ascending doc_id, those without one first; rows that
share a doc_id keep separate entries. A null text is an empty one: its entry is
the end token alone. An empty table gives a file without blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.llm import tokens
from newsflow.llm.corpus import read_table
from newsflow.llm.digests import crc32_parts, joined_crc32
from newsflow.session import work_dir

BLOCK_IDS = 1 << 16
END_ID = 0
ID_BYTES = 4

BLOCKS = ("shard int, block long, n_ids long, planes array<binary>, "
          "doc_ids array<long>, doc_starts array<int>")


def to_planes(ids: np.ndarray, compress) -> list[bytes]:
    """The compressed byte planes of a block, lowest byte first."""
    table = ids.astype("<u4").view(np.uint8).reshape(-1, ID_BYTES)
    return [compress(np.ascontiguousarray(table[:, k])) for k in range(ID_BYTES)]


def from_planes(planes: list[bytes], n_ids: int, decompress) -> np.ndarray:
    """The ids of a block from its compressed planes."""
    table = np.empty((n_ids, ID_BYTES), dtype=np.uint8)
    for k, plane in enumerate(planes):
        table[:, k] = np.frombuffer(decompress(plane), dtype=np.uint8)
    return table.reshape(-1).view("<u4")


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str,
                 block_ids: int = BLOCK_IDS, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order into a token file at ``path``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.encoder(tokenizer_path).encode
        compress = zstandard.ZstdCompressor(level=3).compress
        shard = TaskContext.get().partitionId()
        block = 0
        held, names, begins = np.zeros(0, np.uint32), [], np.zeros(0, np.int64)

        def record(ids: np.ndarray, names: list, begins: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "block": pa.array([block], pa.int64()),
                "n_ids": pa.array([len(ids)], pa.int64()),
                "planes": pa.array([to_planes(ids, compress)], pa.list_(pa.binary())),
                "doc_ids": pa.array([names], pa.list_(pa.int64())),
                "doc_starts": pa.array([begins], pa.list_(pa.int32()))})

        for batch in batches:
            ids, counts = encode(batch.column(1))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
            begins = np.concatenate([begins, len(held) + np.cumsum(counts) - counts])
            names = names + batch.column(0).to_pylist()
            held = np.concatenate([held, ids])
            at = 0
            while len(held) - at >= block_ids:
                n = int(np.searchsorted(begins, at + block_ids))
                yield record(held[at:at + block_ids], names[:n], begins[:n] - at)
                names, begins = names[n:], begins[n:]
                at += block_ids
                block += 1
            held, begins = held[at:], begins - at
        if len(held):
            yield record(held, names, begins)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, BLOCKS).write.option("compression", "uncompressed").parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the token file at ``path``, from its stored ids.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers).
    """
    stored = spark.read.schema(BLOCKS).parquet(path)
    # One row per block without its ids: where each block starts in the corpus.
    sizes = stored.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    before = sizes.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before"))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["planes"], row["n_ids"], decompress)
                # What precedes the first document belongs to one of an earlier block.
                edges = np.array([0, *row["doc_starts"], len(ids)], dtype=np.int64)
                n = len(edges) - 1
                first = row["block"] * block_ids
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * n, pa.int32()), pa.array([None, *row["doc_ids"]], pa.int64()),
                     pa.array([False] + [True] * (n - 1)), pa.array(first + edges[:-1]),
                     pa.array(np.diff(edges)), pa.array(crc32_parts(ids, edges), pa.int64()),
                     pa.array([False] * (n - 1) + [True])],
                    names=["shard", "doc_id", "begins", "at", "n", "crc", "last"])

    block_ids = stored.agg(F.max("n_ids")).first()[0] or BLOCK_IDS
    found = stored.mapInArrow(parts, "shard int, doc_id long, begins boolean, at long, n long, crc long, last boolean")
    found = found.where("n > 0")
    # Only a block's first and last stretch can belong to a document that spans blocks.
    edge = F.col("last") | ~F.col("begins")
    whole = found.where(~edge).select("shard", "doc_id", "at", F.col("n").alias("n_tokens"),
                                      F.col("crc").alias("ids_crc32"))

    def join_parts(stretches: pa.Table) -> pa.Table:
        docs = []
        for part in stretches.sort_by("at").to_pylist():
            if part["begins"]:
                docs.append({**part, "parts": []})
            docs[-1]["parts"].append((part["crc"], ID_BYTES * part["n"]))
        return pa.table({
            "shard": pa.array([d["shard"] for d in docs], pa.int32()),
            "doc_id": pa.array([d["doc_id"] for d in docs], pa.int64()),
            "at": pa.array([d["at"] for d in docs], pa.int64()),
            "n_tokens": pa.array([sum(n for _, n in d["parts"]) // ID_BYTES for d in docs], pa.int64()),
            "ids_crc32": pa.array([joined_crc32(d["parts"]) for d in docs], pa.int64())})

    spanning = (found.where(edge).groupBy("shard")
                .applyInArrow(join_parts, "shard int, doc_id long, at long, n_tokens long, ids_crc32 long"))
    return (whole.unionByName(spanning).join(before, "shard")
            .select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))


def stored_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as a token file and read it back."""
    docs = read_table(spark, folder, "documents")
    path = f"{work_dir(spark, 'token-file')}/tokens"
    write_tokens(docs, path, tokenizer_path or tokens.default_path("byte_bpe_50k.json"))
    return read_documents(spark, path)
